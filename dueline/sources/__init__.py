"""Readers and writers for factory folders, delivered files, CSV outputs and stored tables."""

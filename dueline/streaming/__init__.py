"""Structured Streaming jobs for incoming order lines, allocations and site files."""

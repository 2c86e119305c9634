"""Test suite for dueline."""

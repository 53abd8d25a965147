"""Readers and writers for raw and published tables."""

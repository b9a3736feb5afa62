"""Declared schemas, readers and writers for the procurement tables."""

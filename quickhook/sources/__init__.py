"""Declared schemas, feed readers and stored tables."""

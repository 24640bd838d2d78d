"""Batch jobs that read feeds, write tables and are safe to rerun."""

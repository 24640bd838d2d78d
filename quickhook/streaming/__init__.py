"""Structured Streaming jobs that incrementally update tables as feed files arrive.

The feeds contain duplicates and rows that arrive weeks late. No row may be dropped, which rules out a watermark.
Without one, Spark's built-in deduplication and stream-stream joins would keep every key in the state store forever.
These jobs keep their state in date-partitioned tables instead, and each micro-batch reads and rewrites only the
affected dates. All writes are idempotent, so replaying a batch after a restart has no effect.
"""

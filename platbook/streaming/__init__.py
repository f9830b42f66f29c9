"""Structured Streaming jobs that update tables incrementally.

Each job takes streaming DataFrames and returns a writer with its checkpoint configured; the caller sets a trigger
and starts it. Most jobs commit each micro-batch to a table store and use the stored data to identify new records.
This makes batch retries idempotent and means late records are never dropped.
"""

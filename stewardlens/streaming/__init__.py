"""Structured Streaming jobs that incrementally update tables as log files arrive.

Log rows can arrive days late and can be redelivered at any time. A watermark would drop such rows, and
without one Spark's state store would grow unbounded. Each feed therefore keeps its state in its own tables, where
a micro-batch looks up only its own keys and appends only its own results.
"""

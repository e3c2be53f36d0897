"""Structured Streaming jobs over the landed rating feed.

Every job reads the feed with ``readStream`` and keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off: no line is
lost or applied twice. Sinks are either Spark's exactly-once file sink or
per-epoch folders (``batch_id=N``) that a replayed epoch rewrites whole, and
whose readers resolve rows so that a replay cannot double count.
"""

"""Streaming jobs that update tables incrementally as answers arrive.

An answer can arrive months late or be redelivered at any time, so no job here uses a watermark.
Per-answer state is stored in partitioned tables, and each micro-batch reads only the partitions
it needs. Spark's state store is used where the state is small.

Each job streams from an ``inbox``, or replays the warehouse's responses if none is given. Rerun
a job with the same ``output`` to resume from its checkpoint.
"""

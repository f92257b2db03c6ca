"""Structured Streaming jobs for the live feed, corrections and the export directory.

A job is a function that takes a streaming DataFrame and a warehouse and returns configured stream writers. Run them
with ``runner.run_available_now`` or ``runner.run_at_interval``. Each micro-batch is a single warehouse commit.

No job evicts state by watermark. State such as running aggregates and the IDs of stored signals is persisted in
day-partitioned tables, and each micro-batch reads only the affected partitions. Known sender-receiver pairs cannot
be partitioned by day, so they are kept in Spark's state store.
"""

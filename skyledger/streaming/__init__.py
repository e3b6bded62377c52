"""Structured Streaming jobs that incrementally update tables as Parquet files arrive in a landing directory.

Snapshots can arrive days late and cover months of history. Late rows must not be dropped, so there are no
watermarks. Compact aggregates are kept in Spark's on-disk state store. State that grows with the hourly data
is kept in tables partitioned by day and city bucket. A micro-batch reads only the affected partitions and
shuffles only the existing rows that match its keys.

Spark may replay a micro-batch after a restart, so every job's writes are idempotent.
"""

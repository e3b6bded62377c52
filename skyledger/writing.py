"""Partitioned writes that stream rows to their output files without buffering a task's rows in memory."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Each open file has its own buffers. Past this limit, a task sorts its remaining rows, spilling to disk if needed.
_MAX_CONCURRENT_WRITERS = 128

_ACTIVE_WRITES_LOCK = threading.Lock()
_active_writes: Counter[SparkSession] = Counter()


def write_unsorted(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write Parquet partitioned by `partition_cols`, keeping one file open per output partition.

    Spark would otherwise first sort each task's rows by the partition columns, and an hourly row that takes 3 bytes
    in a file takes about 200 bytes in a sort.
    """
    with _enable_concurrent_writers(df.sparkSession):
        df.write.partitionBy(*partition_cols).parquet(path)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent writers until the last overlapping write ends. A limit already set on the session is kept."""
    with _ACTIVE_WRITES_LOCK:
        manages_conf = (
            spark in _active_writes or int(spark.conf.get(MAX_WRITERS_CONF_KEY)) <= 0
        )
        if manages_conf:
            spark.conf.set(MAX_WRITERS_CONF_KEY, _MAX_CONCURRENT_WRITERS)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if manages_conf:
            with _ACTIVE_WRITES_LOCK:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(MAX_WRITERS_CONF_KEY)

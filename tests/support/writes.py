"""Capture the query plans of a job's writes to inspect their sorts and shuffles."""

from __future__ import annotations

from contextlib import contextmanager
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter


class CapturedWrite(NamedTuple):
    path: str
    plan: str
    sorts: list[set[str]]


@contextmanager
def partitioned_writes():
    """Capture partitioned writes in the `with` block, including the input columns of each sort."""
    writes = []
    original_partition_by = DataFrameWriter.partitionBy
    original_parquet = DataFrameWriter.parquet

    def capture_partition_cols(writer, *partition_cols):
        writer.levels = partition_cols
        return original_partition_by(writer, *partition_cols)

    def capture_write(writer, path):
        if getattr(writer, "levels", ()):
            df = writer._df
            execution = writer._df._jdf.queryExecution()
            sorts = list(_find_sorts(execution.optimizedPlan()))
            # When concurrent output writers are disabled, Spark adds a sort on the partition columns.
            if (
                df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
                == "0"
            ):
                sorts.append(set(df.columns))
            writes.append(
                CapturedWrite(path, execution.executedPlan().toString(), sorts)
            )
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "partitionBy", capture_partition_cols)
        patch.setattr(DataFrameWriter, "parquet", capture_write)
        yield writes


def _find_sorts(node):
    if node.nodeName() == "Sort":
        yield set(node.schema().fieldNames())
    children = node.children()
    for index in range(children.size()):
        yield from _find_sorts(children.apply(index))

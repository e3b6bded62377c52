"""Partitioned Parquet storage for a single table, laid out as `write_id=<id>/<field>=<value>/...`."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from skyledger.files import HadoopFileSystem
from skyledger.lake.layout import TableSpec
from skyledger.lake.versions import (
    ALL_PARTITIONS,
    PartitionValues,
    PartitionLocation,
    PartitionFilter,
    TableVersion,
    partition_of,
    parse_partition_path,
)
from skyledger.literals import create_small_df
from skyledger.schemas import TEXT, extend_schema
from skyledger.writing import write_unsorted

_WRITE_ID = "write_id"

# Delimiter and null placeholder for joining partition values into one string. Neither occurs in a partition value.
_SEPARATOR, _NO_LABEL = "\x1f", "\x00"

# Approximate maximum rows per task when the batch's row count is known. Extra tasks are added to use idle cores,
# provided each gets at least `_FAIR_SHARE` rows.
ROWS_PER_TASK = 1_000_000
_FAIR_SHARE = 50_000


class PartitionStore:
    """Reads and writes the partition directories under `path`. Collects only one row per directory to the driver."""

    def __init__(
        self, spark: SparkSession, files: HadoopFileSystem, path: str, spec: TableSpec
    ):
        self._spark = spark
        self._files = files
        self._path = path
        self._spec = spec
        self._levels = [partition.name for partition in spec.partitions]
        extra_cols = [
            name for name in (_WRITE_ID, *self._levels) if name not in spec.columns
        ]
        self._labelled_schema = extend_schema(
            spec.schema, **dict.fromkeys(extra_cols, TEXT)
        )

    def check_layout(self, version: TableVersion) -> TableVersion:
        """Validate that `version` is partitioned as declared and return it. A mismatch would make writes miss rows."""
        for folder in version.folders:
            _, *partition_cols = (
                segment.partition("=")[0] for segment in folder.split("/")
            )
            if partition_cols != self._levels:
                raise ValueError(
                    f"{self._path} is partitioned by {partition_cols}, not by {self._levels}"
                )
        return version

    def read(
        self, version: TableVersion, scope: PartitionFilter = ALL_PARTITIONS
    ) -> DataFrame:
        """Read the partitions of `version` that match `scope`, with columns in schema order."""
        return self.read_labelled(version, scope).select(*self._spec.columns)

    def read_places(
        self, version: TableVersion, locations: Collection[PartitionLocation]
    ) -> DataFrame:
        """Read the rows at `locations`, i.e. those that `version.without(locations)` removes."""
        folders = [
            folder
            for folder in version.folders
            if parse_partition_path(folder) in locations
        ]
        attached = self._scan_attached(
            version,
            self.around([values for write_id, values in locations if not write_id]),
        )
        return self._union([*self._scan(folders), *attached]).select(
            *self._spec.columns
        )

    def read_labelled(
        self, version: TableVersion, scope: PartitionFilter = ALL_PARTITIONS
    ) -> DataFrame:
        """Like `read`, but include the write ID and partition columns required by `places_of`."""
        folders = [
            folder for folder in version.folders if partition_of(folder) in scope
        ]
        return self._union([*self._scan(folders), *self._scan_attached(version, scope)])

    def places_of(self, df: DataFrame) -> set[PartitionLocation]:
        """Return the distinct partition locations of rows read with `read_labelled`."""
        locations = df.select(_WRITE_ID, *self._levels).distinct().collect()
        return {(write_id, tuple(values)) for write_id, *values in locations}

    def scope_of(self, rows: DataFrame) -> PartitionFilter:
        """Build a filter for the partitions that `rows` may belong to, based on the columns available."""
        levels = self._spec.levels_fixed_by(rows.columns)
        if not levels:
            return ALL_PARTITIONS
        values_df = rows.select(
            *(self._spec.partitions[level].label() for level in levels)
        )
        return PartitionFilter(
            levels, frozenset(map(tuple, values_df.distinct().collect()))
        )

    def around(
        self, partitions: Collection[PartitionValues], on: Sequence[str] | None = None
    ) -> PartitionFilter:
        """Build a filter for `partitions`. With `on`, include every partition that may hold a matching join key."""
        return PartitionFilter.around(
            partitions, self._spec.levels_fixed_by(on or self._spec.columns)
        )

    def arranged(self, rows: DataFrame, row_count: int | None = None) -> DataFrame:
        """Add partition columns and shuffle so each small partition goes to one task and large ones are split.

        Spark rebalances by compressed size, which is a poor estimate of sort memory. If `row_count` is given, use
        sample-based range partitioning instead, which bounds task size even within a single partition or city.
        """
        df = self._labelled(rows)
        if row_count is None:
            return df.hint("rebalance", *self._levels)
        usable_cores = min(
            self._spark.sparkContext.defaultParallelism, row_count // _FAIR_SHARE
        )
        num_tasks = max(math.ceil(row_count / ROWS_PER_TASK), usable_cores, 1)
        range_cols = [
            *self._levels,
            *(name for name in self._spec.sort_by if name in rows.columns),
        ]
        hash_cols = (
            field.name
            for field in rows.schema
            if isinstance(field.dataType, NumericType | StringType)
        )
        return df.repartitionByRange(
            num_tasks, *range_cols, F.xxhash64(F.lit(0), *hash_cols)
        )

    def write(
        self,
        rows: DataFrame,
        rebalance: bool = True,
        sort: bool = True,
        row_count: int | None = None,
    ) -> list[str]:
        """Write `rows` under a new write ID and return the non-empty directories.

        If `rebalance` is set, rows are first shuffled with `arranged`. If `sort` is false or the table has no sort
        columns, rows are streamed to their files, so tasks do not need to buffer them.
        """
        expected_dtypes = {
            (field.name, field.dataType.simpleString()) for field in self._spec.schema
        }
        if mismatched := expected_dtypes ^ set(rows.dtypes):
            raise ValueError(
                f"the rows and {self._spec.name} differ in the columns {sorted(mismatched)}"
            )
        write_dir = f"{_WRITE_ID}={uuid.uuid4().hex}"
        df = self._labelled(rows.select(*self._spec.columns))
        if rebalance:
            df = self.arranged(df, row_count)
        if sort and self._spec.sort_by:
            self._sorted(df).write.partitionBy(*self._levels).parquet(
                f"{self._path}/{write_dir}"
            )
        else:
            write_unsorted(df, f"{self._path}/{write_dir}", self._levels)
        if not self._levels and self.read(TableVersion(folders=[write_dir])).isEmpty():
            return []
        return self._below([write_dir])

    def write_nested(
        self,
        nested_df: DataFrame,
        unnest: Callable[[DataFrame], DataFrame],
        row_count: int | None = None,
    ) -> list[str]:
        """Like `write`, but shuffle before unnesting. Also sort before unnesting if the sort columns are present."""
        shuffled_df = self.arranged(nested_df, row_count)
        if set(self._spec.sort_by) <= set(nested_df.columns):
            return self.write(
                unnest(self._sorted(shuffled_df)), rebalance=False, sort=False
            )
        return self.write(unnest(shuffled_df), rebalance=False)

    def on_disk(self) -> list[str]:
        """List the partition directories of all writes, including those that no version references."""
        return self._below(
            [
                name
                for name in self._files.names(self._path)
                if name.startswith(f"{_WRITE_ID}=")
            ]
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        sort_cols = [*self._levels, *self._spec.sort_by]
        return df.sortWithinPartitions(*sort_cols) if sort_cols else df

    def _below(self, folders: list[str]) -> list[str]:
        for partition_col in self._levels:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in self._files.names(f"{self._path}/{parent}")
                if name.startswith(f"{partition_col}=")
            ]
        return folders

    def _scan(self, folders: list[str]) -> list[DataFrame]:
        if not folders:
            return []
        reader = self._spark.read.schema(self._labelled_schema).option(
            "basePath", self._path
        )
        return [reader.parquet(*(f"{self._path}/{folder}" for folder in folders))]

    def _scan_attached(
        self, version: TableVersion, scope: PartitionFilter
    ) -> list[DataFrame]:
        if not version.attached:
            return []
        df = self._labelled(
            self._spark.read.schema(self._spec.schema).parquet(version.attached)
        )
        if version.rewritten:
            df = df.filter(~self._is_in(self.around(version.rewritten)))
        if scope != ALL_PARTITIONS:
            df = df.filter(self._is_in(scope))
        return [df.withColumn(_WRITE_ID, F.lit(None).cast(TEXT))]

    def _union(self, scans: list[DataFrame]) -> DataFrame:
        return (
            reduce(DataFrame.unionByName, scans)
            if scans
            else create_small_df(self._spark, [], self._labelled_schema)
        )

    def _labelled(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {partition.name: partition.label() for partition in self._spec.partitions}
        )

    def _is_in(self, scope: PartitionFilter) -> Column:
        cols = [self._levels[level] for level in scope.levels]
        if len(cols) == 1 and (None,) not in scope.labels:
            # This form of the predicate can be pushed down to the Parquet scan.
            return F.col(*cols).isNotNull() & F.col(*cols).isin(
                [value for (value,) in scope.labels]
            )
        keys = [
            _SEPARATOR.join(_NO_LABEL if value is None else value for value in values)
            for values in scope.labels
        ]
        return F.array_join(
            F.array(*cols).cast("array<string>"), _SEPARATOR, _NO_LABEL
        ).isin(keys)

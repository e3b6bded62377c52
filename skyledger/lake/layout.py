"""Table specifications: names, keys and partitioning."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class PartitionField:
    """One partition directory level, `<name>=<value>`, whose value is derived from a single source column."""

    name: str
    column: str
    to_label: Callable[[Column], Column]

    def label(self) -> Column:
        """Return this field's partition value as a string column."""
        return self.to_label(F.col(self.column)).cast("string")


def by_day(column: str) -> PartitionField:
    """Partition directly by a `YYYY-MM-DD` string column, so filters on it benefit from partition pruning."""
    return PartitionField(column, column, lambda day: day)


def by_date(column: str) -> PartitionField:
    """Partition by the date of a timestamp."""
    return PartitionField(f"{column}_date", column, lambda ts: ts.cast("date"))


def by_week(column: str) -> PartitionField:
    """Partition by the week of a date or timestamp, using that week's Monday as the value."""
    return PartitionField(
        f"{column}_week", column, lambda ts: F.trunc(ts.cast("date"), "week")
    )


def by_month(column: str) -> PartitionField:
    """Partition by the month of a date, timestamp or `YYYY-MM-DD` string."""
    return PartitionField(
        f"{column}_month", column, lambda ts: F.substring(ts.cast("string"), 1, 7)
    )


def by_bucket(column: str, buckets: int) -> PartitionField:
    """Partition a high-cardinality column into a fixed number of hash buckets."""
    return PartitionField(
        f"{column}_bucket_of_{buckets}",
        column,
        lambda value: F.pmod(F.xxhash64(value), buckets),
    )


def by_value(column: str) -> PartitionField:
    """Partition by value. Values that are not path-safe are hashed in the directory name but unchanged in the data."""

    def to_partition_value(value: Column) -> Column:
        text = value.cast("string")
        return F.when(text.rlike(r"\A[a-z0-9_-]{1,64}\z"), text).otherwise(
            F.hex(F.xxhash64(text))
        )

    return PartitionField(f"{column}_value", column, to_partition_value)


@dataclass(frozen=True)
class TableSpec:
    """Specification of a table stored at `<root>/<layer>/<name>`.

    `key` lists the primary key columns, if any. A plain column name in `partition_by` is shorthand for `by_value`.
    Each batch is sorted by `sort_by`, so filters on those columns can skip Parquet row groups. Existing or attached
    rows are not re-sorted when copied.

    If `rebalance` is set, each batch is shuffled by partition before writing. Disable it for tables that only receive
    bulk copies of existing rows: those are already clustered, so each task writes one large file.

    If `by_city` is set and the lake uses city buckets, the bucket is added as the innermost partition level.
    """

    layer: str
    name: str
    schema: StructType
    key: Sequence[str] = ()
    partition_by: Sequence[PartitionField | str] = ()
    sort_by: Sequence[str] = ()
    rebalance: bool = True
    by_city: bool = False

    def __post_init__(self) -> None:
        referenced_cols = {
            *self.key,
            *self.sort_by,
            *(partition.column for partition in self.partitions),
        }
        if missing_cols := referenced_cols - set(self.columns):
            raise ValueError(
                f"{self.layer}/{self.name} has no columns {sorted(missing_cols)}"
            )

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return self.schema.fieldNames()

    @property
    def partitions(self) -> list[PartitionField]:
        """The partition fields, outermost first."""
        return [
            by_value(field) if isinstance(field, str) else field
            for field in self.partition_by
        ]

    def levels_fixed_by(self, columns: Sequence[str]) -> tuple[int, ...]:
        """Return the indices of the partition fields whose source column is in `columns`."""
        return tuple(
            level
            for level, partition in enumerate(self.partitions)
            if partition.column in columns
        )

    def in_city_groups(self, buckets: int) -> TableSpec:
        """Return this spec with a city bucket partition field appended, or unchanged for a single bucket."""
        return (
            replace(self, partition_by=[*self.partition_by, by_bucket("city", buckets)])
            if buckets > 1
            else self
        )

"""Access to the tables under a data lake's root directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from skyledger.files import HadoopFileSystem
from skyledger.lake.layout import TableSpec
from skyledger.lake.table import Table, TableNotFoundError
from skyledger.lake.tables import BUILT_IN_TABLES
from skyledger.operators.selection import (
    Cities,
    build_city_table,
    is_all_cities,
    select_cities,
)

CITY_GROUPS_SETTING = "spark.skyledger.cityGroups"


class Lake:
    """A catalog of tables at `<root>/<layer>/<name>`, where `root` is a local path or a Hadoop URI such as `s3a://`.

    `tables` registers additional tables or overrides the layout of built-in ones.

    If `city_groups` is greater than 1, each daily or monthly partition is bucketed by city, and a write rewrites only
    the buckets containing its cities. For new tables, the bucket count comes from this argument, the value saved by
    `set_city_groups`, or the Spark config `spark.skyledger.cityGroups`, in that order of precedence. It defaults to 1
    and is never inferred from the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Iterable[TableSpec] = (),
        city_groups: int | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)
        self._declared = {(spec.layer, spec.name): spec for spec in tables}
        # Nothing is ever overwritten, so each update is saved as an empty marker directory `<sequence>=<buckets>`.
        self._choices = f"{self.root}/_city_groups"
        saved_groups = max(self._files.names(self._choices), default="").partition("=")[
            2
        ]
        self.city_groups = int(
            city_groups or saved_groups or spark.conf.get(CITY_GROUPS_SETTING, "1")
        )

    def set_city_groups(self, num_buckets: int) -> None:
        """Save the city bucket count for new tables. Use `plans.maintenance.regroup` to also rewrite existing ones."""
        if num_buckets < 1:
            raise ValueError("a lake has at least one group of cities")
        self._files.make_folder(
            f"{self._choices}/{len(self._files.names(self._choices)):06d}={num_buckets}"
        )
        self.city_groups = num_buckets

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, preferring any spec registered under the same layer and name."""
        resolved_spec = self._declared.get((spec.layer, spec.name), spec)
        return Table(
            self.spark, self._files, self.root, resolved_spec, self.city_groups
        )

    def known_tables(self) -> list[Table]:
        """List all built-in and registered tables, including those that have never been written."""
        specs = {
            (spec.layer, spec.name): spec for spec in BUILT_IN_TABLES
        } | self._declared
        return [self.table(spec) for spec in specs.values()]

    def open(self, layer: str, name: str) -> Table:
        """Look up a built-in or registered table by layer and name."""
        for spec in (*self._declared.values(), *BUILT_IN_TABLES):
            if (spec.layer, spec.name) == (layer, name):
                return self.table(spec)
        raise TableNotFoundError(f"no table {layer}/{name} is declared")

    def read(self, layer: str, name: str, cities: Cities = None) -> DataFrame:
        """Read the current version of a table, optionally filtered by city. Raise if the table does not exist."""
        cities_df = (
            None if is_all_cities(cities) else build_city_table(self.spark, cities)
        )
        return select_cities(self.open(layer, name).read(cities_df), cities)

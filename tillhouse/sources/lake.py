"""The lake's layout, ``<root>/<zone>/<table>``, and the write modes that jobs use for its tables."""

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.session import new_scratch_path
from tillhouse.sources import files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_TABLE_METADATA_FILE = "_table.json"
_STALE_MARKER_FILE = ".stale.json"

# Each sale is written several times as it moves through the zones, and IDs compress far better with this codec.
_COMPRESSION = "zstd"

# Partition the sales fact by day so that date filters and merges touch only the relevant partitions.
_SILVER_PARTITIONS = {"sales_unified": "sale_date"}

#: Partition values as strings (an ISO date or a number), or None for the null partition.
Partitions = Collection[str | None]


class IncompleteTableError(RuntimeError):
    """A table or landing was never written, its writer was stopped before the end, or it is out of date."""


def folder_name(name: object) -> str:
    """Return ``name`` as a single path segment, rejecting anything that could allow path traversal."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", str(name)):
        raise ValueError(f"{name!r} cannot name a folder of the lake.")
    return str(name)


def distinct_partitions(df: DataFrame, column: str) -> list[str | None]:
    """Collect the distinct partition values in ``df``: at most one per day or batch, regardless of row count."""
    return [
        row[0]
        for row in df.select(column)
        .distinct()
        .select(F.col(column).cast("string"))
        .collect()
    ]


def partition_filter(column: str, partitions: Partitions) -> Column:
    """Build a predicate from literal partition values so that Spark can prune the other partitions."""
    in_list = ", ".join(
        f"'{folder_name(value)}'" for value in partitions if value is not None
    )
    predicates = [f"{column} IN ({in_list})"] * bool(in_list) + [
        f"{column} IS NULL"
    ] * (None in partitions)
    return F.expr(" OR ".join(predicates) or "false")


@dataclass(frozen=True)
class Table:
    """A directory of data files, optionally partitioned by one column.

    A metadata file next to the data records the schema and partitioning after each write. It makes an empty table
    readable and acts as a commit marker: an overwrite invalidates it until all new rows are written.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    file_format: str = "parquet"

    def is_complete(self) -> bool:
        """Return whether the table has been fully written."""
        return self._note() is not None

    def has_its_layout(self) -> bool:
        """Return whether the table is complete and its stored partitioning matches ``partition_by``."""
        metadata = self._note()
        return metadata is not None and metadata["partition_by"] == self.partition_by

    def is_stale(self) -> bool:
        """Return whether the table is marked as lagging behind an upstream table."""
        return (
            files.read_metadata(self.spark, self.path + _STALE_MARKER_FILE) is not None
        )

    def mark_stale(self) -> None:
        """Block normal reads until :meth:`mark_current`. The marker is stored outside the table and survives writes."""
        if not self.is_stale():
            files.write_note(
                self.spark, self.path + _STALE_MARKER_FILE, {"stale": True}
            )

    def mark_current(self) -> None:
        """Clear the stale marker."""
        files.invalidate_metadata(self.spark, self.path + _STALE_MARKER_FILE)

    def read(self, allow_stale: bool = False) -> DataFrame:
        """Read the table's current contents, with the columns in the order they were written."""
        metadata = self._note()
        if metadata is None:
            raise IncompleteTableError(f"{self.path} is missing or only half written.")
        if not allow_stale and self.is_stale():
            raise IncompleteTableError(f"{self.path} is out of date.")
        schema = StructType.fromJson(metadata["schema"])
        df = self.spark.read.format(self.file_format).schema(schema).load(self.path)
        return (
            df.selectExpr(*(f"`{name}`" for name in schema.names))
            if metadata["partition_by"]
            else df
        )

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read a log table, or return an empty DataFrame with ``schema`` if nothing has been appended yet."""
        return (
            self.read()
            if self.is_complete()
            else self.spark.read.schema(schema).format(self.file_format).load([])
        )

    def withdraw(self) -> None:
        """Invalidate the metadata so that the table is unreadable until it is rewritten. Data files are kept."""
        files.invalidate_metadata(self.spark, f"{self.path}/{_TABLE_METADATA_FILE}")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.withdraw()
        self._writer(df).option("partitionOverwriteMode", "static").save(self.path)
        self._mark_complete(df)

    def append(self, df: DataFrame, partition: date | int | None) -> None:
        """Write one load or batch to its own partition, without a shuffle. A rerun overwrites that partition.

        The partition column comes first in the table schema. None represents a missing date.
        """
        self._write_partition(df, partition)
        partition_col = F.lit(partition).cast(
            "int" if isinstance(partition, int) else "date"
        )
        self._mark_complete(df.select(partition_col.alias(self.partition_by), "*"))

    def replace_partitions(
        self, df: DataFrame, partitions_to_clear: Partitions = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and leave the others unchanged.

        Dynamic overwrite only replaces partitions that receive rows, so list any that should become empty in
        ``partitions_to_clear``. A column that ``df`` adds to the table is null in the other partitions. The table is
        unreadable until all partitions have been written.
        """
        self.withdraw()
        self._writer(df).option("partitionOverwriteMode", "dynamic").save(self.path)
        for partition in partitions_to_clear:
            self._write_partition(df.drop(self.partition_by).limit(0), partition)
        self._mark_complete(df)

    def _write_partition(self, df: DataFrame, partition: object) -> None:
        partition_dir = f"{self.partition_by}={_NULL_PARTITION if partition is None else folder_name(partition)}"
        self._overwriter(df).save(f"{self.path}/{partition_dir}")

    def _note(self) -> dict | None:
        return files.read_metadata(self.spark, f"{self.path}/{_TABLE_METADATA_FILE}")

    def _mark_complete(self, df: DataFrame) -> None:
        metadata = {
            "partition_by": self.partition_by,
            "schema": df.schema.toNullable().jsonValue(),
        }
        if metadata != self._note():
            files.write_note(
                self.spark, f"{self.path}/{_TABLE_METADATA_FILE}", metadata
            )

    def _overwriter(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.format(self.file_format)
            .option("compression", _COMPRESSION)
            .mode("overwrite")
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.partition_by is None:
            return self._overwriter(df)
        # Rebalance so that a small partition produces one file and a large one is split across many tasks.
        rebalanced_df = df.hint("rebalance", self.partition_by)
        return self._overwriter(rebalanced_df).partitionBy(self.partition_by)


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and gold zones under one root path. ``file_format`` is Parquet or ORC."""

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def path(self, *segments: object) -> str:
        """Build a path under the lake root."""
        return "/".join([str(self.root).rstrip("/"), *map(folder_name, segments)])

    def table(self, *segments: object, partition_by: str | None = None) -> Table:
        """Return the table at the given path under the lake root."""
        return Table(self.spark, self.path(*segments), partition_by, self.file_format)

    def silver(self, name: str) -> Table:
        """Return a cleansed table in the silver zone."""
        return self.table("silver", name, partition_by=_SILVER_PARTITIONS.get(name))

    def gold(self, name: str, partition_by: str | None = None) -> Table:
        """Return a reporting table in the gold zone."""
        return self.table("gold", name, partition_by=partition_by)

    def log(self, name: str) -> Table:
        """Return a gold log table, which grows by a few rows per load."""
        return self.gold(name, partition_by="load_date")

    def create_views(self) -> list[str]:
        """Register each up-to-date silver and gold table as the temp view ``<zone>_<table>`` and return the names."""
        tables = {
            f"{zone}_{name}": self.table(zone, name)
            for zone in ("silver", "gold")
            for name in files.list_names(self.spark, self.path(zone))
            if name.isidentifier()
        }
        views = {
            view: table
            for view, table in tables.items()
            if table.is_complete() and not table.is_stale()
        }
        for view in tables.keys() - views.keys():
            self.spark.catalog.dropTempView(view)
        for view, table in views.items():
            table.read().createOrReplaceTempView(view)
        return list(views)

    def stage(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Materialize an intermediate result in a staging table and read it back. The next run overwrites it."""
        table = self.table("staging", name, partition_by=partition_by)
        table.replace(df)
        return table.read()

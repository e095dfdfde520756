"""Merge full snapshots of master data into their silver tables, and record the differences in a change log."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.plans.silver import CLEANSING_SPECS, is_valid_region
from tillhouse.schemas import RAW_COLUMNS
from tillhouse.sources import files
from tillhouse.sources.bronze import load_dates
from tillhouse.sources.csv_exports import CATALOG_EXPORTS, STORE_EXPORTS, CsvExport
from tillhouse.sources.lake import Lake, Table


class Snapshot(NamedTuple):
    """A full snapshot of a master table from one load, before cleansing."""

    load_date: date
    rows: DataFrame


@dataclass(frozen=True)
class SnapshotSource:
    """Snapshot source for one master table. A snapshot consists of all export files with the same load date."""

    export: CsvExport
    #: The column whose old and new values are recorded in the change log.
    watched: str

    def merge(self, lake: Lake, export_files: DataFrame) -> None:
        """Apply all snapshots newer than the last merged one to the silver table, in load date order."""
        markers = files.list_names(lake.spark, self._progress(lake))
        merged_dates = [
            date.fromisoformat(marker.removesuffix(".merged"))
            for marker in markers
            if marker.endswith(".merged")
        ]
        if merged_dates:
            export_files = export_files.filter(F.col("load_date") > max(merged_dates))
        staged_df = lake.stage(
            f"{self.export.dataset}.exports",
            self.export.rows(export_files),
            partition_by="load_date",
        )
        for load_date in load_dates(staged_df):
            self.adopt(
                lake,
                Snapshot(load_date, staged_df.filter(F.col("load_date") == load_date)),
            )

    def latest(self, export_files: DataFrame) -> Snapshot | None:
        """Return the latest non-empty snapshot, if any, without parsing older ones."""
        for load_date in reversed(load_dates(export_files)):
            snapshot_df = self.export.rows(
                export_files.filter(F.col("load_date") == load_date)
            )
            if not snapshot_df.isEmpty():
                return Snapshot(load_date, snapshot_df)
        return None

    def adopt(self, lake: Lake, snapshot: Snapshot) -> None:
        """Cleanse one snapshot and overwrite the silver table with it.

        The change log and its ``.logged`` marker are written before the table is overwritten, so a restart never
        diffs a snapshot against a table that is already updated or only partially written.
        """
        dataset = self.export.dataset
        marker_prefix = f"{self._progress(lake)}/{snapshot.load_date}"
        master = lake.silver(dataset)
        cleansed_df = lake.stage(
            f"{dataset}.snapshot", CLEANSING_SPECS[dataset].clean(snapshot.rows)
        )
        if not files.exists(lake.spark, f"{marker_prefix}.logged"):
            self._change_log(lake).append(
                self.changes(master.read(), cleansed_df), snapshot.load_date
            )
            files.write_note(lake.spark, f"{marker_prefix}.logged", {})
        master.replace(cleansed_df)
        files.write_note(lake.spark, f"{marker_prefix}.merged", {})

    def logged_changes(self, lake: Lake) -> DataFrame:
        """Return the inserts, updates and deletes from every snapshot merged so far."""
        if self._change_log(lake).is_complete():
            return self._change_log(lake).read()
        empty_df = lake.silver(self.export.dataset).read().limit(0)
        return self.changes(empty_df, empty_df).selectExpr(
            "CAST(NULL AS date) AS load_date", "*"
        )

    def changes(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Return the records that differ between two cleansed versions of the table, ignoring rows with a null key."""
        key, *attributes = RAW_COLUMNS[self.export.dataset]

        def pack_attributes(master: DataFrame, alias: str) -> DataFrame:
            return master.filter(F.col(key).isNotNull()).select(
                key, F.struct(*attributes).alias(alias)
            )

        changed_columns_sql = ", ".join(
            f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in attributes
        )
        return (
            pack_attributes(old, "old")
            .join(pack_attributes(new, "new"), key, "full")
            .filter("old IS DISTINCT FROM new")
            .selectExpr(
                key,
                "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change",
                f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
                f"old.{self.watched} AS old_{self.watched}",
                f"new.{self.watched} AS new_{self.watched}",
            )
        )

    def _progress(self, lake: Lake) -> str:
        return lake.path("runs", f"{self.export.dataset}_snapshots")

    def _change_log(self, lake: Lake) -> Table:
        return lake.table(
            "silver", f"{self.export.dataset}_changes", partition_by="load_date"
        )


CATALOG_SNAPSHOTS = SnapshotSource(CATALOG_EXPORTS, watched="unit_price")
STORE_SNAPSHOTS = SnapshotSource(STORE_EXPORTS, watched="region")


def with_affected_sales(store_changes: DataFrame, store_sales: DataFrame) -> DataFrame:
    """Add the count and revenue of the silver store sales that each store change will affect in the next rebuild.

    Sales take their store's region when the fact is built. A store's historical sales are therefore reassigned if
    its valid region changes, added to the fact if it gains one, and removed if it loses it. Other changes affect
    no sales.
    """
    totals = store_sales.groupBy("store_id").agg(
        F.count("*").alias("num_transactions"),
        money_sum("total_amount").alias("revenue"),
    )
    old_region, new_region = (
        F.when(is_valid_region(name), F.col(name))
        for name in ("old_region", "new_region")
    )
    impact_cols = (
        F.coalesce(
            F.when(~old_region.eqNullSafe(new_region), F.col(name)), F.lit(0)
        ).alias(name)
        for name in totals.columns[1:]
    )
    return store_changes.join(totals, "store_id", "left").select(
        *store_changes.columns, *impact_cols
    )

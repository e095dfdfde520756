"""Streaming deduplication that keeps one row per key, at a cost per batch that scales with the batch's size.

Rows are stored in LSM-style levels, where level ``n`` holds the data of ``2**n`` batches. The active levels are the set
bits of the batch count. Compaction works like a binary carry: a batch is merged with all levels below the first free
one and written to that free level. So ``b`` batches leave at most ``log2(b) + 1`` tables, a row is rewritten at most
that many times, and a batch never overwrites a level that it reads. A correction is simply a newer row, which
supersedes the older one on read or during compaction.

Each file in a level covers one key range, and a batch reads only the files whose range contains one of its keys. With
monotonically increasing IDs, all existing files are therefore skipped.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.dedupe import deduplicate_by_key
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import broadcast_if_small, semi_join
from tillhouse.plans.silver import CleansingSpec
from tillhouse.sources import files
from tillhouse.sources.lake import IncompleteTableError, Lake, Table

# Broadcast a batch's resent or corrected keys only if there are at most this many.
_MAX_BROADCAST_KEYS = 1_000_000


def _find_file_for_key(key: str, folder: str, ranges: list[dict]) -> Column:
    """Binary search for the file whose range contains a row's key. Return its path, or null if there is none."""
    range_index = F.from_json(
        F.lit(json.dumps(ranges)),
        "array<struct<first: string, last: string, file: string>>",
    )
    steps = F.lit([1 << bit for bit in reversed(range(len(ranges).bit_length()))])

    def advance(position: Column, step: Column) -> Column:
        return F.when(
            F.get(range_index, position + step)["first"] <= F.col(key), position + step
        ).otherwise(position)

    def resolve_path(position: Column) -> Column:
        key_range = F.get(range_index, position)
        path = F.concat(F.lit(f"{folder}/"), key_range["file"])
        return F.when(F.col(key).between(key_range["first"], key_range["last"]), path)

    return F.aggregate(steps, F.lit(0), advance, resolve_path)


@dataclass(frozen=True)
class DeduplicatedTable:
    """The cleansed, deduplicated table for one streaming source, stored at the lake path given by ``steps``."""

    lake: Lake
    steps: tuple[str, ...]
    cleansing: CleansingSpec

    def read(self) -> DataFrame:
        """Return one row per key as of the last committed batch. The anti-join uses only the corrected keys."""
        metadata = files.read_metadata(
            self.lake.spark, self.lake.path(*self.steps, "batches.json")
        )
        if metadata is None:
            raise IncompleteTableError(
                f"{self.lake.path(*self.steps)} has no finished batch."
            )
        key = self.cleansing.key
        df = union_all(
            self._level(n).read().withColumn("level", F.lit(n))
            for n in self._in_use(metadata["batches"])
        )
        corrections_df = df.filter("is_correction").selectExpr(
            f"{key} AS corrected", "level AS corrected_in"
        )
        is_superseded = F.expr(f"{key} = corrected AND level > corrected_in")
        return df.join(corrections_df, is_superseded, "left_anti").drop(
            "is_correction", "level"
        )

    def record(self, raw_df: DataFrame, batch_id: int) -> DataFrame:
        """Cleanse and upsert a batch. Return the upserted rows (``weight`` 1) and the rows they supersede (-1).

        Ties keep the existing row. Retrying a batch is idempotent until the next one is recorded. The batch is
        matched to existing rows on the key column alone, and full rows are fetched only for the matched keys.
        """
        key = self.cleansing.key
        name = ".".join(self.steps)
        incoming_df = self.lake.stage(f"{name}.arrived", self.cleansing.clean(raw_df))
        changes_df = incoming_df.withColumns(
            {"weight": F.lit(1), "is_correction": F.lit(False)}
        )
        if paths := self.files_with_keys(incoming_df, batch_id):
            stored_df = (
                self.lake.spark.read.format(self.lake.file_format)
                .schema(incoming_df.schema)
                .load(paths)
            )
            matched_keys_df = self.lake.stage(
                f"{name}.contested",
                semi_join(stored_df.select(key), incoming_df, [key]),
            )
            current_df = deduplicate_by_key(
                semi_join(stored_df, matched_keys_df, [key]),
                key,
                self.cleansing.survivor_order,
            )
            window = (
                Window.partitionBy(key)
                .orderBy(*self.cleansing.survivor_order, "weight")
                .rowsBetween(-1, 1)
            )
            window_columns = {
                "winner": F.first("weight").over(window),
                "is_correction": F.count("*").over(window) > 1,
            }
            candidates_df = semi_join(changes_df, matched_keys_df, [key])
            compared_df = union_all(
                [candidates_df, current_df.withColumn("weight", F.lit(-1))]
            ).withColumns(window_columns)
            updates_df = self.lake.stage(
                f"{name}.changes", compared_df.filter("winner = 1").drop("winner")
            )
            changes_df = changes_df.join(
                broadcast_if_small(matched_keys_df, _MAX_BROADCAST_KEYS),
                key,
                "left_anti",
            )
            changes_df = changes_df.unionByName(updates_df)
        self._carry(changes_df.filter("weight = 1").drop("weight"), batch_id)
        return changes_df.drop("is_correction")

    def files_with_keys(self, df: DataFrame, num_batches: int) -> list[str]:
        """Return the files that may contain a key from ``df``, as of ``num_batches`` committed batches."""
        file_lookups = [
            _find_file_for_key(self.cleansing.key, self._level(level).path, ranges)
            for level in self._in_use(num_batches)
            if (
                ranges := files.read_metadata(
                    self.lake.spark, self._ranges_path(level)
                )["ranges"]
            )
        ]
        if not file_lookups:
            return []
        return [
            path
            for (path,) in df.select(F.explode(F.array(*file_lookups)))
            .distinct()
            .collect()
            if path
        ]

    def _carry(self, upserts_df: DataFrame, batch_id: int) -> None:
        key = self.cleansing.key
        target_level = self._in_use(batch_id + 1)[0]
        df = union_all(
            [upserts_df, *(self._level(level).read() for level in range(target_level))]
        ).repartitionByRange(key)
        table = self._level(target_level)
        table.replace(deduplicate_by_key(df, key, self.cleansing.survivor_order))
        compacted_df = (
            self.lake.spark.read.format(table.file_format)
            .schema(upserts_df.schema)
            .load(table.path)
        )
        file_stats = (
            compacted_df.groupBy("_metadata.file_name")
            .agg(F.min(key), F.max(key))
            .collect()
        )
        ranges = [
            {"first": min_key, "last": max_key, "file": name}
            for name, min_key, max_key in file_stats
        ]
        ranges.sort(key=lambda entry: entry["first"])
        files.write_note(
            self.lake.spark, self._ranges_path(target_level), {"ranges": ranges}
        )
        files.write_note(
            self.lake.spark,
            self.lake.path(*self.steps, "batches.json"),
            {"batches": batch_id + 1},
        )

    @staticmethod
    def _in_use(num_batches: int) -> list[int]:
        return [
            level
            for level in range(num_batches.bit_length())
            if num_batches >> level & 1
        ]

    def _level(self, level: int) -> Table:
        return self.lake.table(*self.steps, f"level-{level}")

    def _ranges_path(self, level: int) -> str:
        return f"{self._level(level).path}/_ranges.json"

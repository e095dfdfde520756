"""Deduplicate by key using a fixed sort order, so results do not depend on input order or partitioning."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import build_key_filter, split_by_filter
from tillhouse.session import materialize

#: Writes a DataFrame under the given name and reads it back.
Materializer = Callable[[DataFrame, str], DataFrame]

# A key is hot if its share of rows exceeds 1 / _MAX_HOT_KEYS and its row count exceeds _HOT_KEY_ROW_THRESHOLD.
_MAX_HOT_KEYS = 2000
_HOT_KEY_ROW_THRESHOLD = 100
_SKETCHES_PER_MERGE = 1024


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``, treating null as a regular key.

    Spark applies the rank limit before and after the single shuffle, so each input partition emits at most
    one row per key regardless of skew. Rows are shuffled and returned in key order, which compresses far
    better than hash order in both shuffles and output files.
    """
    row_num = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("_place", row_num).filter("_place = 1").drop("_place")


def build_duplicate_key_filter(df: DataFrame, key: Column) -> DataFrame:
    """Apply ``build_key_filter`` to the duplicate keys. Each task shuffles only its distinct keys and their counts."""
    return build_key_filter(
        df.groupBy(key.alias("key")).count().filter("count > 1"), ["key"]
    )


def split_duplicate_candidates(
    df: DataFrame, key: Column, materializer: Materializer, name: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into potential duplicates and rows with unique keys, which can skip the deduplication shuffle."""
    return split_by_filter(
        df, materializer(build_duplicate_key_filter(df, key), f"{name}-repeats"), [key]
    )


def repartition_with_salting(df: DataFrame, key: Column) -> DataFrame:
    """Repartition by ``_group``, a hash of the key that is salted with the input partition ID for ``_hot`` keys.

    A fixed-size frequent-items sketch, which reads only the key, detects the keys that would overload a task.
    """
    hashed = df.withColumn("_group", F.xxhash64(key))
    sketch_groups = hashed.withColumn(
        "_team", F.expr(f"spark_partition_id() div {_SKETCHES_PER_MERGE}")
    ).groupBy("_team")
    frequent_keys = (
        sketch_groups.agg(
            F.expr(
                f"approx_top_k(_group, {_MAX_HOT_KEYS}, {10 * _MAX_HOT_KEYS}) AS top"
            ),
            F.expr("count(*) AS rows"),
        )
        .selectExpr("rows", "inline(top)")
        .filter(f"count > greatest(rows / {_MAX_HOT_KEYS}, {_HOT_KEY_ROW_THRESHOLD})")
    )
    hot_keys = (
        frequent_keys.groupBy("item")
        .agg(F.sum("count").alias("rows"))
        .orderBy(F.desc("rows"))
        .take(_MAX_HOT_KEYS)
    )
    hot_keys_sql = ", ".join(f"{row.item}L" for row in hot_keys)
    return (
        hashed.withColumn(
            "_hot", F.expr(f"_group IN ({hot_keys_sql})" if hot_keys_sql else "false")
        )
        .withColumn(
            "_group", F.expr("if(_hot, xxhash64(_group, spark_partition_id()), _group)")
        )
        .repartition("_group")
    )


def flag_duplicates_in_group(
    df: DataFrame, key: str, order_by: Sequence[Column], flag_col: str
) -> DataFrame:
    """Flag all but the first row per group in the output of :func:`repartition_with_salting`, without a shuffle.

    The few unflagged rows of a hot key still need to be deduplicated across salted groups. Each task's output is
    sorted by key, which keeps downstream files and shuffles small.
    """
    return df.withColumn(
        flag_col,
        F.row_number().over(Window.partitionBy(key, "_group").orderBy(*order_by)) > 1,
    )


def flag_duplicate_candidates(df: DataFrame, key: Column, flag_col: str) -> DataFrame:
    """Add ``flag_col``, which is false only for rows whose key is guaranteed to be unique.

    This is a cheap prefilter before exact processing of the few duplicate keys: it shuffles only hashes, and a
    collision only causes a false positive. The duplicate hashes are materialized, so Spark broadcasts them if
    they are small and otherwise splits skewed partitions in the join.
    """
    hashed = df.withColumn("_key_hash", F.xxhash64(key))
    duplicate_hashes = materialize(
        hashed.groupBy("_key_hash").count().filter("count > 1").drop("count"),
        "repeated-keys",
    )
    return (
        hashed.join(
            duplicate_hashes.withColumn(flag_col, F.lit(True)), "_key_hash", "left"
        )
        .withColumn(flag_col, F.col(flag_col).isNotNull())
        .drop("_key_hash")
    )

"""Find the exact set of item pairs that co-occur in two or more groups, without self-joining a huge group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import materialize

#: Maximum number of items to collect into a single row for pair generation.
BLOCK_SIZE = 64


def find_cooccurring_pairs(
    memberships: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return pairs ``item_a < item_b`` with at least two groups in common, and that group count as ``shared``.

    ``memberships`` must have distinct ``group`` and ``item`` rows. It is read repeatedly, so materialize it first.

    Groups of up to ``block_size`` items produce a bounded number of pairs per item. Larger groups use prefix
    filtering (Chaudhuri, Ganti and Kaushik, 2006): each item's largest group is skipped. Two items with two
    groups in common are still paired in the smaller one, and the one shared group they may have skipped is
    looked up afterwards. The largest group thus generates no pairs, and the second largest only true matches.
    """
    group_sizes = memberships.groupBy("group").agg(F.count("*").alias("size"))
    large_groups = materialize(
        group_sizes.filter(F.col("size") > block_size), "large-groups"
    )
    small_group_pairs = _generate_pairs_in_row(
        memberships.join(large_groups, "group", "left_anti")
    )
    if large_groups.isEmpty():
        return _count_pairs(small_group_pairs).filter("shared >= 2")

    large_group_items = memberships.join(large_groups, "group").select(
        "item", F.struct("size", "group").alias("group")
    )
    skipped = materialize(
        large_group_items.groupBy("item").agg(F.max("group").alias("group")),
        "skipped-groups",
    )
    prefixes = large_group_items.join(skipped, ["item", "group"], "left_anti")
    pair_counts = _count_pairs(
        small_group_pairs.unionByName(_generate_pairs_by_block(prefixes, block_size))
    )
    return _add_skipped_group(pair_counts, skipped, large_group_items).filter(
        "shared >= 2"
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("shared"))


def _generate_pairs_in_row(memberships: DataFrame) -> DataFrame:
    return (
        memberships.groupBy("group")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .selectExpr("items", "posexplode(items) AS (place, item_b)")
        .selectExpr("explode(slice(items, 1, place)) AS item_a", "item_b")
    )


def _generate_pairs_by_block(memberships: DataFrame, block_size: int) -> DataFrame:
    """Hash each group into blocks of about ``block_size`` items and distribute the block pairs across tasks."""
    block_counts = memberships.groupBy("group").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    blocks = (
        memberships.join(materialize(block_counts, "block-counts"), "group")
        .groupBy("group", F.pmod(F.xxhash64("item"), "blocks").alias("block"))
        .agg(F.collect_list("item").alias("items"))
    )
    replicas = blocks.selectExpr(
        "group",
        "block AS home",
        "items AS guests",
        "explode(sequence(0, block)) AS block",
    )
    return (
        blocks.join(replicas, ["group", "block"])
        .repartition(
            memberships.sparkSession.sparkContext.defaultParallelism,
            "group",
            "block",
            "home",
        )
        .selectExpr("block = home AS at_home", "guests", "explode(items) AS host")
        .selectExpr("at_home", "host", "explode(guests) AS guest")
        .filter("NOT at_home OR host < guest")
        .selectExpr("least(host, guest) AS item_a", "greatest(host, guest) AS item_b")
    )


def _add_skipped_group(
    pair_counts: DataFrame, skipped: DataFrame, large_group_items: DataFrame
) -> DataFrame:
    """Increment ``shared`` if a skipped group contains both items. Only the smaller of a pair's two can."""
    for side in "ab":
        pair_counts = pair_counts.join(
            skipped.toDF(f"item_{side}", f"skipped_{side}"), f"item_{side}", "left"
        )
    return (
        pair_counts.selectExpr(
            "item_a",
            "item_b",
            "shared",
            "if(skipped_a <= skipped_b, skipped_a, skipped_b) AS group",
            "if(skipped_a <= skipped_b, item_b, item_a) AS item",
        )
        .join(
            large_group_items.withColumn("found", F.lit(1)), ["group", "item"], "left"
        )
        .selectExpr("item_a", "item_b", "shared + coalesce(found, 0) AS shared")
    )

"""Tests comparing generic operators with brute-force results on skewed input (one key holds a third of the rows)."""

import random
from collections import Counter
from datetime import date
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import values
from tillhouse.operators import joins, ranking
from tillhouse.operators.calendar import fill_gaps
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedupe import (
    deduplicate_by_key,
    flag_duplicates_in_group,
    flag_duplicate_candidates,
    repartition_with_salting,
)
from tillhouse.operators.frames import explode_range
from tillhouse.operators.pairs import find_cooccurring_pairs

ROWS = [
    (
        "hot" if n % 3 == 0 else None if n % 50 == 1 else f"key {n * n % 701}",
        n * 7919 % 1009,
    )
    for n in range(600)
]
VALUES_BY_KEY = {
    key: sorted(value for other, value in ROWS if other == key) for key, _ in ROWS
}


@pytest.fixture
def rows(spark):
    return create_df(spark, "key string, value int", ROWS)


def test_deduplicate_keeps_first_row_per_key(rows):
    deduplicated_df = deduplicate_by_key(rows, "key", [F.col("value")])
    assert Counter(values(deduplicated_df)) == {
        (key, group[0]): 1 for key, group in VALUES_BY_KEY.items()
    }


def test_deduplicated_rows_are_sorted_by_key_within_partitions(rows):
    keys = [
        row.key or ""
        for row in deduplicate_by_key(
            rows.coalesce(1), "key", [F.col("value")]
        ).collect()
    ]
    assert keys == sorted(key or "" for key in VALUES_BY_KEY)


def test_hot_key_is_salted_and_duplicates_are_flagged_per_group(rows):
    salted_df = repartition_with_salting(rows.union(rows).repartition(6), F.col("key"))
    flagged = values(
        flag_duplicates_in_group(salted_df, "key", [F.col("value")], "later"),
        "key",
        "_group",
        "value",
        "later",
    )
    assert len(flagged) == 2 * len(ROWS)
    assert Counter(key for key, _ in {row[:2] for row in flagged}) == dict.fromkeys(
        VALUES_BY_KEY, 1
    ) | {"hot": 6}
    minima = {row[:2]: row[2] for row in reversed(flagged)}
    assert Counter(row[:3] for row in flagged if not row[3]) == {
        (*group, value): 1 for group, value in minima.items()
    }


def test_flagged_rows_are_sorted_by_key_within_partitions(rows):
    flagged = flag_duplicates_in_group(
        repartition_with_salting(rows, F.col("key")), "key", [F.col("value")], "later"
    )
    keys = [
        (partition, key or "")
        for partition, key, *_ in flagged.select(F.spark_partition_id(), "*").collect()
    ]
    assert len(keys) == len(ROWS) and keys == sorted(keys)


def test_duplicate_keys_are_flagged(rows):
    flagged = flag_duplicate_candidates(rows, F.col("key"), "repeated")
    assert Counter(values(flagged)) == Counter(
        (key, value, len(VALUES_BY_KEY[key]) > 1) for key, value in ROWS
    )


def test_running_totals(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = create_df(session, "key string, value int", ROWS)
    totals = ranking.with_running_totals(
        df, [F.desc("value")], {"total": F.col("value")}, ["key"]
    )
    assert Counter(values(totals)) == Counter(
        (key, value, total, sum(group))
        for key, group in VALUES_BY_KEY.items()
        for value, total in zip(reversed(group), accumulate(reversed(group)))
    )


@pytest.mark.parametrize("most_broadcast", [0, 1000])
def test_semi_join_matches_with_and_without_broadcast(
    spark, rows, monkeypatch, most_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", most_broadcast)
    keys_df = create_df(spark, "key string", [("hot",), ("absent",)])
    assert (
        values(joins.semi_join(rows, keys_df, ["key"]), "value") == VALUES_BY_KEY["hot"]
    )


def test_fill_gaps_extends_each_group_to_global_date_range(spark):
    days = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    series = create_df(
        spark,
        "day date, shop string, sold int",
        [(days[0], "a", 1), (days[2], "a", 3), (days[1], None, 2)],
    )
    filled = values(fill_gaps(series, ["shop"], "day"), "shop", "day", "sold")
    assert filled == [
        *zip("aaa", days, [1, None, 3]),
        *zip([None] * 3, days, [None, 2, None]),
    ]


def test_explode_range_emits_every_position_across_chunks(spark):
    exploded_df = explode_range(
        create_df(spark, "size int", [(1,), (3,), (7,)]), "size", "place", step=3
    )
    assert values(exploded_df) == [
        (size, position) for size in (1, 3, 7) for position in range(1, size + 1)
    ]


@pytest.mark.parametrize("block_size", [3, 64])
def test_cooccurring_pairs_match_brute_force(spark, block_size):
    rng = random.Random(2)
    groups = [
        sorted(rng.sample(range(60), size)) for size in [50, 20, 20, 9, *[3] * 20, 1]
    ]
    members = create_df(
        spark,
        "group int, item int",
        [(n, item) for n, items in enumerate(groups) for item in items],
    )
    pair_counts = Counter(pair for items in groups for pair in combinations(items, 2))
    assert values(find_cooccurring_pairs(members, block_size)) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n > 1
    )


def test_large_group_does_not_cause_pair_explosion(spark):
    large_group = spark.range(200_000).selectExpr("0L AS group", "id AS item")
    members = large_group.union(
        create_df(spark, "group bigint, item bigint", [(1, 5), (1, 7), (1, -1)])
    )
    assert values(find_cooccurring_pairs(members)) == [(5, 7, 2)]


def test_connected_components(spark):
    rng = random.Random(3)
    path_nodes = rng.sample(range(100, 300), 200)
    random_edges = [rng.sample(range(400, 480), 2) for _ in range(60)]
    edges = [*pairwise(path_nodes), *((99, leaf) for leaf in range(99)), *random_edges]
    component = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = component[left] | component[right]
        component |= dict.fromkeys(merged, merged)
    actual = connected_components(create_df(spark, "a int, b int", edges), "a", "b")
    assert values(actual) == sorted(
        (node, min(nodes)) for node, nodes in component.items()
    )

"""Test weighted distribution, resharding and slot assignment with rendezvous hashing."""

from collections import defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.sharding import (
    assign_shards,
    plan_resharding,
    shard_for_key,
    write_shards,
)

NUM_KEYS = 40_000


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {0: 1.0, 5: 2.0, 9: 5.0}
    counts = dict(
        spark.range(NUM_KEYS).groupBy(shard_for_key("id", weights)).count().collect()
    )
    assert counts == pytest.approx(
        {shard: NUM_KEYS * weight / 8 for shard, weight in weights.items()}, rel=0.05
    )


def test_resharding_only_moves_records_to_or_from_changed_shard(spark):
    keys_df = spark.range(NUM_KEYS)
    equal_weights = dict.fromkeys(range(10), 1.0)
    scale_out_moves = plan_resharding(keys_df, 10, 11, "id").collect()
    assert {move.target for move in scale_out_moves} == {10}
    assert sum(move.records for move in scale_out_moves) == pytest.approx(
        NUM_KEYS / 11, rel=0.05
    )
    assert {
        move.source
        for move in plan_resharding(
            keys_df, equal_weights, equal_weights | {3: 0.5}, "id"
        ).collect()
    } == {3}
    assert {
        move.source for move in plan_resharding(keys_df, 10, 9, "id").collect()
    } == {9}


def test_edge_case_rows_get_contiguous_slots_regardless_of_partitioning(spark):
    actual = assign_shards(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)), 3
    ).collect()
    assert_contiguous_slots(actual)
    assert to_multiset(row[:2] for row in actual) == to_multiset(EDGE_CASE_ROWS)
    assert len({(row.doc_id, row.shard) for row in actual}) == len(dict(EDGE_CASE_ROWS))
    assert {row["a.b"] for row in actual} == {"a.b"}
    assert to_multiset(actual) == to_multiset(
        assign_shards(
            with_conflicting_columns(
                create_documents_df(spark, EDGE_CASE_ROWS[::-1], 1)
            ),
            3,
        )
    )
    assert assign_shards(create_documents_df(spark, []), 3).isEmpty()


def test_shards_round_trip_through_parquet(spark, tmp_path):
    write_shards(
        create_documents_df(spark, EDGE_CASE_ROWS), str(tmp_path / "shards"), 3
    )
    actual = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_contiguous_slots(actual)
    assert to_multiset(row[:2] for row in actual) == to_multiset(EDGE_CASE_ROWS)


@pytest.mark.parametrize("shards", [0, {}, {0: 0.0}, {0: float("nan")}])
def test_shards_require_positive_weights(shards):
    with pytest.raises(ValueError, match="positive"):
        shard_for_key("doc_id", shards)


def test_query_assigns_shards_on_sample(spark, sample_dir):
    actual = queries.rendezvous_shards(spark, sample_dir).collect()
    assert_contiguous_slots(actual)
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (doc_id, len(text.encode()) + 16)
        for doc_id, text in read_sample_rows(sample_dir)
    )
    assert {row.shard for row in actual} == set(range(40))
    assert {row.grown_shard for row in actual if row.grown_shard != row.shard} == {40}

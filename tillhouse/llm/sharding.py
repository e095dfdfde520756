"""Assign records to weighted shards by rendezvous hashing (Thaler and Ravishankar, 1998).

Each (key, shard) pair gets an exponentially distributed score with the shard's weight as its rate, and the key goes
to the shard with the lowest score. Shards therefore receive keys in proportion to their weights. A score depends only
on the key, shard and weight, so adding, removing or reweighting a shard only moves records into or out of that shard.
"""

from collections.abc import Mapping
from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import nest_documents, unnest_documents
from tillhouse.operators.ranking import with_row_number

#: A count of equally weighted shards, numbered from 0, or a mapping from shard number to weight.
ShardSpec = int | Mapping[int, float]


def shard_for_key(key: Column | str, shards: ShardSpec) -> Column:
    """Return the shard for a key. Null is a valid key, and changing a key's data type may change its shard."""
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(
        isfinite(weight) and weight > 0 for weight in weights.values()
    ):
        raise ValueError("There must be a shard, and every weight must be positive.")
    entries_sql = ", ".join(
        f"struct({int(shard)} AS shard, {float(weights[shard])!r}D AS weight)"
        for shard in weights
    )

    def score_shard(entry: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key, entry["shard"]), 12) + 0.5
        ) / 2**52
        return F.struct(
            (-F.log(uniform) / entry["weight"]).alias("wait"),
            entry["shard"].alias("shard"),
        )

    return F.array_min(F.transform(F.expr(f"array({entries_sql})"), score_shard))[
        "shard"
    ]


def assign_shards(
    records: DataFrame, shards: ShardSpec, key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key, giving each shard a reproducible pseudorandom order. Rows with the same
    key, including null, share a shard and get consecutive slots. Rows are numbered in sorted ranges, so a shard does
    not have to fit in one task.
    """
    key_col = F.col("document").getField(key)
    sharded = nest_documents(records).withColumn(
        "shard", shard_for_key(key_col, shards)
    )
    order_by = [F.xxhash64(key_col), key_col, F.xxhash64(F.to_json("document"))]
    numbered = with_row_number(sharded, order_by, "number", within=["shard"])
    return unnest_documents(
        numbered, {"shard": F.col("shard"), "slot": F.col("number") - 1}
    )


def plan_resharding(
    records: DataFrame,
    old_shards: ShardSpec,
    new_shards: ShardSpec,
    key: str = "doc_id",
) -> DataFrame:
    """Count the ``records`` that resharding would move from each ``source`` shard to each ``target`` shard."""
    assignments = records.select(
        shard_for_key(key, old_shards).alias("source"),
        shard_for_key(key, new_shards).alias("target"),
    )
    return (
        assignments.filter("source <> target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("records"))
    )


def write_shards(
    records: DataFrame, folder: str, shards: ShardSpec, key: str = "doc_id"
) -> None:
    """Write the output of :func:`assign_shards` to a new folder as Parquet, partitioned by shard and sorted by slot."""
    sharded = assign_shards(records, shards, key).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(folder)

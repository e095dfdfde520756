"""Join helpers that bound broadcast size with a row count check or a bounded-size Bloom filter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Maximum number of key hashes to broadcast. At 8 bytes each, the broadcast table takes tens of megabytes.
MAX_BROADCAST_HASHES = 2_000_000

#: Maximum number of 64-bit words in :func:`build_key_filter`. The false positive rate is 0.7% per million keys.
FILTER_WORDS = 1 << 21


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame with at most ``max_rows`` rows. Larger ones may be shuffled."""
    return F.broadcast(rows) if rows.count() <= max_rows else rows


def _filter_bit_position(key: Sequence[Column | str]) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*key)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    return F.shiftright(key_hash, 6).bitwiseAND(FILTER_WORDS - 1), bit_mask


def build_key_filter(rows: DataFrame, key: Sequence[Column | str]) -> DataFrame:
    """Build a single-hash Bloom filter of the keys in ``rows``, small enough to broadcast at any cardinality."""
    word_index, bit_mask = _filter_bit_position(key)
    return rows.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )


def flag_by_filter(
    rows: DataFrame, key_filter: DataFrame, key: Sequence[Column | str], flag_col: str
) -> DataFrame:
    """Add ``flag_col`` without a shuffle. It is false only if the key is definitely absent from ``key_filter``.

    The key types must match those passed to :func:`build_key_filter`. Null is treated as a regular key value.
    """
    word_index, bit_mask = _filter_bit_position(key)
    is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return (
        rows.join(F.broadcast(key_filter), word_index == F.col("_word"), "left")
        .withColumn(flag_col, is_set)
        .drop("_word", "_bits")
    )


def split_by_filter(
    rows: DataFrame, key_filter: DataFrame, key: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches using a :func:`build_key_filter` result."""
    flagged = flag_by_filter(rows, key_filter, key, "_passes")
    return flagged.filter("_passes").drop("_passes"), flagged.filter(
        "NOT _passes"
    ).drop("_passes")


def _split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    # Cast to common types, because equal values of different types hash differently.
    common_schema = df.select(keys.columns).union(keys).schema
    key_cols = [F.col(field.name).cast(field.dataType) for field in common_schema]
    return split_by_filter(df, build_key_filter(keys, key_cols), key_cols)


def semi_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose join key exists in ``right``, which should be materialized.

    If the row count of ``right`` is small enough, its key hashes are broadcast to prefilter ``left`` during the
    scan, so only matches are shuffled. Otherwise :func:`build_key_filter` is used, with more false positives.
    """
    keys = right.select(*key)
    if keys.count() <= MAX_BROADCAST_HASHES:
        hashes = F.broadcast(keys.select(F.xxhash64(*key).alias("_key_hash")))
        left = left.join(hashes, F.xxhash64(*key) == F.col("_key_hash"), "left_semi")
    else:
        left, _ = _split_by_keys(left, keys)
    return left.join(keys, list(key), "left_semi").select(left.columns)


def anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``left`` rows whose key is not in ``right``, joining only possible matches. Materialize both first."""
    keys = right.select(*key)
    candidates, unmatched = _split_by_keys(left, keys)
    return unmatched.unionByName(candidates.join(keys, list(key), "left_anti"))

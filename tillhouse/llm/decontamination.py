"""Detect benchmark contamination in documents using only DataFrame operations.

1. Split texts into word shingles. Benchmark shingles are the features, weighted by inverse item frequency to
   downweight phrases that many questions share. An item shorter than a shingle becomes a single feature, and
   documents are also shingled at that item's length.
2. Build document windows with as many shingles as an item, starting at each shingle found in an item of that size.
   Compute the SimHash of each window's and item's features. Windows whose feature weight is too low to match any
   item are pruned first, which does not affect the results.
3. Use multi-index hashing (Norouzi, Punjani and Fleet, 2012) to join each window to all same-size items within a
   Hamming radius: two such fingerprints differ by at most ``radius // 8`` bits in at least one of their eight bytes.
4. Verify each candidate pair by computing the exact weighted containment of the item's shingles in the window.

``explode(array(x))`` evaluates an expensive ``x`` once; Spark would otherwise inline it into every filter that uses it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import nest_documents, unnest_documents
from tillhouse.llm.runtime import store
from tillhouse.operators.joins import broadcast_if_small

#: Row limit for broadcasting a benchmark table. With a few numbers per row, this amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

# Integer weights keep sums deterministic regardless of the order of addition.
_FULL_WEIGHT = 1000


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows to benchmark items."""

    shingle_words: int = 5
    #: Minimum fraction of the item's weight that the window must contain.
    similarity: float = 0.8
    #: Maximum Hamming distance between fingerprints. At a similarity of 0.8, the average distance is ten bits.
    radius: int = 15

    def __post_init__(self):
        if not (
            self.shingle_words >= 1
            and 0 < self.similarity <= 1
            and 0 <= self.radius <= 64
        ):
            raise ValueError(
                "Shingles need a word, similarity is above 0 and up to 1, and radius is from 0 to 64."
            )


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingles(texts_df: DataFrame, *widths: int) -> DataFrame:
    """Hash ``text`` into one ``shingle`` per ``owner``, ``width`` and ``position``. Shorter texts yield one shingle."""
    word_exprs = [f"get(words, position + {offset})" for offset in range(max(widths))]
    hash_cases = " ".join(
        f"WHEN {width} THEN xxhash64({', '.join(word_exprs[:width])})"
        for width in widths
    )
    return (
        texts_df.select("owner", _words().alias("words"))
        .withColumn("width", F.explode(F.lit(list(widths))))
        .selectExpr(
            "owner", "words", "width", "posexplode_outer(words) AS (position, word)"
        )
        .filter("position <= greatest(size(words) - width, 0)")
        .selectExpr(
            "owner", "width", "position", f"CASE width {hash_cases} END AS shingle"
        )
    )


def _get_shingle_widths(benchmark_df: DataFrame, shingle_words: int) -> list[int]:
    """Return the full shingle width followed by the distinct word counts of shorter items."""
    lengths_df = benchmark_df.select(F.size(_words()).alias("words")).filter(
        F.col("words").between(1, shingle_words - 1)
    )
    return [
        shingle_words,
        *sorted(n_words for (n_words,) in lengths_df.distinct().collect()),
    ]


def _simhash(features_col: str) -> Column:
    """Compute the SimHash fingerprint of an array of ``(shingle, weight)`` structs."""
    votes = f"aggregate({features_col}, 0L, (sum, each) -> sum + (2 * getbit(each.shingle, bit) - 1) * each.weight)"
    return F.expr(
        f"aggregate(sequence(0, 63), 0L, (bits, bit) -> bits | shiftleft(bigint({votes} > 0), bit))"
    )


def _weight(features_col: str) -> str:
    return f"aggregate({features_col}, 0L, (sum, each) -> sum + each.weight)"


def _broadcast_if_small(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a numeric table and broadcast it if it is within the row limit. Larger tables use a shuffle join."""
    return broadcast_if_small(store(rows, label), MAX_BROADCAST_ROWS)


def _build_item_features(benchmark_df: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the shingle count (``size``), weighted ``features`` and ``fingerprint`` of each distinct item."""
    texts_df = benchmark_df.selectExpr(
        "struct(item_id, xxhash64(item_id, text) AS item) AS owner", "text"
    ).distinct()
    shingles_df = _shingles(texts_df, shingle_words)
    weight = F.ceil(_FULL_WEIGHT / (1 + F.log(F.count_distinct("owner.item"))))
    items_df = (
        shingles_df.join(
            shingles_df.groupBy("shingle").agg(weight.alias("weight")), "shingle"
        )
        .groupBy("owner.item", "owner.item_id")
        .agg(
            F.collect_list(F.struct("shingle", "weight")).alias("features"),
            F.sum("weight").alias("total"),
        )
    )
    return store(
        items_df.withColumns(
            {"size": F.size("features"), "fingerprint": _simhash("features")}
        ),
        "items",
    )


def _build_candidate_windows(
    texts_df: DataFrame, items_df: DataFrame, widths: list[int], config: MatchConfig
) -> DataFrame:
    """Build item-sized candidate windows, each with its ``start`` position and its features in ``content``.

    Features are collected in overlapping tiles of two window lengths, so arrays do not grow with document length.
    """
    features_df = items_df.selectExpr("size", "total", "inline(features)")
    vocabulary_df = features_df.groupBy("shingle", "size", "weight").agg(
        F.min("total").alias("lightest")
    )
    window_features = (
        "filter(content, each -> each.position - start BETWEEN 0 AND size - 1)"
    )
    meets_threshold = (
        f"{_weight('content')} / array_min(content.lightest) >= {config.similarity}D"
    )
    return (
        _shingles(texts_df, *widths)
        .join(_broadcast_if_small(vocabulary_df, "vocabulary"), "shingle")
        .withColumn(
            "tile", F.expr("explode(array(position div size - 1, position div size))")
        )
        .groupBy("owner", "width", "size", "tile")
        .agg(
            F.collect_set(F.struct("position", "shingle", "weight", "lightest")).alias(
                "content"
            )
        )
        .filter(meets_threshold)
        .withColumn(
            "start",
            F.expr(
                "explode(filter(content.position, position -> position div size = tile))"
            ),
        )
        .withColumn("content", F.expr(f"explode(array({window_features}))"))
        .filter(meets_threshold)
        .selectExpr(
            "owner",
            "start",
            "size",
            "transform(content, each -> struct(each.shingle, each.weight)) content",
        )
    )


def _join_within_radius(
    windows: DataFrame, items_df: DataFrame, radius: int
) -> DataFrame:
    """Join each window to every same-size ``item`` whose fingerprint is within a Hamming ``distance`` of ``radius``."""
    block_radius = radius // 8
    flip_masks = ", ".join(
        str(mask) for mask in range(256) if mask.bit_count() <= block_radius
    )
    block_expr = "explode(sequence(0, 7)) AS block"
    index_df = (
        items_df.selectExpr("item", "size", "fingerprint", block_expr)
        .withColumn("flip", F.expr(f"explode(array({flip_masks}))"))
        .withColumn(
            "value", F.expr("(shiftright(fingerprint, 8 * block) & 255) ^ flip")
        )
        .drop("flip")
    )
    block_cases = " ".join(
        f"WHEN bit_count(shiftright(errors, {8 * n}) & 255) <= {block_radius} THEN {n}"
        for n in range(8)
    )
    return (
        windows.withColumn("seen", F.explode(F.array(_simhash("content"))))
        .selectExpr("*", block_expr)
        .withColumn("value", F.expr("shiftright(seen, 8 * block) & 255"))
        .join(
            _broadcast_if_small(index_df, "hamming-index"), ["size", "block", "value"]
        )
        .withColumn("errors", F.expr("seen ^ fingerprint"))
        .filter(f"bit_count(errors) <= {radius} AND block = CASE {block_cases} END")
        .selectExpr("size", "content", "item", "bit_count(errors) AS distance")
    )


def _find_best_matches(
    texts_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the most similar window for each ``owner`` and matched item, breaking ties by earliest position.

    Windows are deduplicated across documents, so identical windows are hashed and verified only once.
    """
    items_df = _build_item_features(benchmark_df, config.shingle_words)
    window_freq, item_freq = (
        f"size({name}) - size(array_remove({name}, each.shingle))"
        for name in ("have", "need")
    )
    overlap_weight = f"aggregate(array_distinct(features), 0L, (sum, each) -> sum + each.weight * least({window_freq}, {item_freq}))"
    windows_df = store(
        _build_candidate_windows(
            texts_df,
            items_df,
            _get_shingle_widths(benchmark_df, config.shingle_words),
            config,
        ),
        "windows",
    )
    verified_df = (
        _join_within_radius(
            windows_df.select("size", "content").distinct(), items_df, config.radius
        )
        .join(items_df.drop("size"), "item")
        .withColumns(
            {"have": F.col("content.shingle"), "need": F.col("features.shingle")}
        )
        .withColumn("similarity", F.expr(f"explode(array({overlap_weight} / total))"))
        .filter(F.col("similarity") >= config.similarity)
        .select("size", "content", "item", "item_id", "similarity", "distance")
    )
    return (
        windows_df.join(verified_df, ["size", "content"])
        .groupBy("owner", "item", "item_id")
        .agg(F.expr("min(struct(-similarity AS loss, start, distance)) AS best"))
        .selectExpr(
            "owner",
            "item_id",
            "-best.loss AS similarity",
            "best.start AS first_word",
            "best.distance",
        )
    )


def _with_owner_key(documents_df: DataFrame) -> DataFrame:
    owner_expr = (
        "struct(document.doc_id AS doc_id, xxhash64(document.text) AS version) AS owner"
    )
    return nest_documents(documents_df).selectExpr(
        owner_expr, "document.text", "document"
    )


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return one row per document and matched benchmark item, with ``doc_id``, ``item_id`` and the best window's
    ``similarity``, ``first_word`` and Hamming ``distance``.

    ``benchmark_df`` must have ``item_id`` and ``text`` columns. Words are lowercased runs of letters and digits, so
    matching ignores case, spacing and punctuation. A word-for-word occurrence is always detected, however short the
    item. Null texts and texts without words never match. Duplicate rows in either input count once.
    """
    return (
        _find_best_matches(_with_owner_key(documents_df), benchmark_df, config)
        .select("owner.doc_id", "*")
        .drop("owner")
    )


def flag_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Add a ``contaminated`` flag and the number of items matched by :func:`find_leaks` (``n_items``) to every row.

    ``item_id`` and ``similarity`` describe the best match, with ties broken by lowest ID, or are null and 0 if none.
    """
    best_match = F.expr("min(struct(-similarity AS loss, item_id)) AS best")
    matches_df = (
        _find_best_matches(_with_owner_key(documents_df), benchmark_df, config)
        .groupBy("owner")
        .agg(best_match, F.count("*").alias("items"))
    )
    result_columns = {
        "contaminated": F.col("items").isNotNull(),
        "n_items": F.coalesce("items", F.lit(0)),
        "item_id": F.col("best.item_id"),
        "similarity": F.coalesce(-F.col("best.loss"), F.lit(0.0)),
    }
    return unnest_documents(
        _with_owner_key(documents_df).join(store(matches_df, "leaks"), "owner", "left"),
        result_columns,
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop rows matched by :func:`find_leaks` and return the rest unchanged. An empty benchmark keeps all rows."""
    contaminated_keys_df = (
        _find_best_matches(_with_owner_key(documents_df), benchmark_df, config)
        .select("owner")
        .distinct()
    )
    return unnest_documents(
        _with_owner_key(documents_df).join(
            store(contaminated_keys_df, "leaks"), "owner", "left_anti"
        )
    )

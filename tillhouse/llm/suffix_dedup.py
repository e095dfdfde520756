"""Exact substring deduplication of a corpus using suffix arrays (based on Lee et al., 2022).

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003) filters out text that provably contains no duplicates.
2. The remaining passages are partitioned into size-bounded shards, with similar passages colocated. Each shard's
   suffix array and LCP array identify its local duplicates and yield its distinct substrings in sorted order.
3. These sorted runs are bucketed by content, so equal substrings from all shards land in the same bucket, where the
   runs are merged using binary search. This avoids pairwise comparison of shards.

Hashes are only used to colocate substrings. Every removal is verified by comparing the actual bytes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.llm import arrays
from tillhouse.llm.corpus import (
    BLOCK_BYTES,
    DOC_KEY_COLUMNS,
    with_document_key,
    select_keyed_texts,
    unnest_documents,
    encode_utf8,
)
from tillhouse.llm.repeats import HashedPositions, buckets_for, find_repeated_spans
from tillhouse.llm.runtime import distribute_library, store, materialize_for_join
from tillhouse.llm.spans import (
    PACKED_SPANS_SCHEMA,
    build_covering_spans,
    merge_document_spans,
    coalesce_spans,
    pack_spans,
)
from tillhouse.llm.suffix_arrays import SortedRun, build_lcp_array, build_suffix_array

#: Bytes of text indexed by one suffix array.
SHARD_BYTES = 1 << 20
#: Bytes of distinct substrings that one task merges at a time.
BUCKET_BYTES = 16 << 20

_PASSAGE_COLUMNS = ["likeness", "doc_rank", "tie", "start", "text"]
_PASSAGE_SCHEMA = (
    "likeness bigint, doc_rank bigint, tie bigint, start bigint, text binary"
)
# Each row holds either a shard's local duplicates in ``spans``, or a fragment: consecutive substrings that are first
# occurrences in the shard, with their suffix array ``ranks`` and an ``anchor`` (minimizer hash) that is the same for
# equal substrings in every shard.
_SHARD_SCHEMA = f"""{PACKED_SPANS_SCHEMA},
    doc_rank bigint, tie bigint, start bigint, anchor bigint, shard bigint, text binary, ranks binary"""


def _split_overlapping_blocks(
    text: bytes, start: int, end: int, length: int
) -> Iterator[tuple[int, bytes]]:
    """Split a byte range into overlapping blocks so that each ``length``-byte substring lies in exactly one block."""
    end = min(end, len(text))
    for block_start in range(start, end - length + 1, BLOCK_BYTES - length):
        yield block_start, text[block_start : min(block_start + BLOCK_BYTES - 1, end)]


def _hash_ngrams(text: bytes, width: int) -> np.ndarray:
    return arrays.window_hashes(np.frombuffer(text, np.uint8), width) * np.uint64(
        arrays.GOLDEN_RATIO_64
    )


def _find_minimizers(
    rows: Iterator[tuple[int, int, bytes]], length: int, width: int
) -> Iterator[tuple[HashedPositions, np.ndarray]]:
    """Select the ``width``-byte n-grams with the minimum hash in each ``length``-byte window."""
    ngrams_per_window = length - width + 1

    def select_minimizers(
        blocks: list[tuple[tuple[int, int, int], bytes]],
    ) -> HashedPositions:
        locations, texts = zip(*blocks)
        bounds = arrays.lengths_to_bounds([len(text) for text in texts])
        hashes = _hash_ngrams(b"".join(texts), width)
        priority = (hashes >> 32).astype(np.uint32)
        window_minima = np.pad(
            arrays.sliding_extreme(np.minimum, priority, ngrams_per_window),
            ngrams_per_window - 1,
        )
        selected = np.flatnonzero(
            priority
            == arrays.sliding_extreme(np.maximum, window_minima, ngrams_per_window)
        )
        block_idx = bounds.searchsorted(selected, "right") - 1
        minimizers = HashedPositions(
            np.array(locations),
            block_idx,
            (selected - bounds[block_idx]).astype(np.uint16),
            hashes[selected],
        )
        return minimizers.take(selected + width <= bounds[block_idx + 1])

    blocks = (
        ((rank, tie, offset), block)
        for rank, tie, text in rows
        for offset, block in _split_overlapping_blocks(text, 0, len(text), length)
    )
    chunks = map(
        select_minimizers,
        arrays.batch_by_size(blocks, lambda block: len(block[1]), BLOCK_BYTES // 2),
    )
    for batch in arrays.batch_by_size(
        chunks, lambda chunk: len(chunk.hash), SHARD_BYTES // 2
    ):
        minimizers = HashedPositions.joined(batch)
        yield minimizers, minimizers.hash >> 8


def _extract_passages(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract each span's text with a MinHash, ``likeness``, that is more likely to match the more passages overlap."""
    passages = (
        (int(_hash_ngrams(block, min(length, 32)).min() >> 1), rank, tie, offset, block)
        for rank, tie, text, spans in arrays.iter_rows(batches)
        for span in spans
        for offset, block in _split_overlapping_blocks(
            text, span["start"], span["end"], length
        )
    )
    for rows in arrays.batch_by_size(passages, lambda row: len(row[-1]), SHARD_BYTES):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*rows)], _PASSAGE_COLUMNS
        )


def _find_candidate_passages(
    texts: DataFrame, length: int, num_buckets: int
) -> DataFrame:
    """Return passages that together cover every occurrence of every repeated substring."""
    width = max(2 * length // 3, 1)
    minimizer_fn = partial(_find_minimizers, length=length, width=width)
    spans = find_repeated_spans(
        texts, minimizer_fn, num_buckets, length - width, length, with_first=True
    )
    candidates = texts.join(
        materialize_for_join(spans, "suspect-spans"), DOC_KEY_COLUMNS
    )
    return store(
        candidates.mapInArrow(
            partial(_extract_passages, length=length), _PASSAGE_SCHEMA
        ),
        "suspect-passages",
    )


def _search_shard(passages: list[tuple], length: int, groups: int) -> pa.Table:
    """Return a shard's duplicate spans and first-occurrence fragments. ``passages`` must be sorted in corpus order."""
    origins = np.array([passage[:3] for passage in passages])
    bounds = arrays.lengths_to_bounds([len(passage[3]) for passage in passages])
    text = b"".join(passage[3] for passage in passages)

    def get_locations(positions: np.ndarray) -> np.ndarray:
        passage_idx = bounds.searchsorted(positions, "right") - 1
        return np.column_stack(
            [
                origins[passage_idx, :2],
                origins[passage_idx, 2] + positions - bounds[passage_idx],
            ]
        )

    suffix_array = build_suffix_array(text, length)
    substring_ids = np.cumsum(
        build_lcp_array(text, suffix_array, length) < length, dtype=np.int32
    )
    is_valid_start = np.ones(len(text), bool)
    is_valid_start[
        arrays.ranges(bounds[1:] - length + 1, np.full(len(passages), length - 1))
    ] = False
    substring_ids = substring_ids[is_valid_start[suffix_array]]
    suffix_array = suffix_array[is_valid_start[suffix_array]]
    earliest = np.minimum.reduceat(suffix_array, arrays.run_bounds(substring_ids)[:-1])
    rank = np.full(len(text), -1, np.int32)
    rank[earliest] = np.arange(len(earliest))

    def find_runs(
        positions: np.ndarray, keys: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each run of consecutive positions with the same passage and key."""
        is_run_start = arrays.run_starts(
            positions - np.arange(len(positions))
        ) | np.isin(positions, bounds, kind="table")
        start_idx = np.flatnonzero(
            is_run_start
            if keys is None
            else is_run_start | arrays.run_starts(keys[positions])
        )
        return positions[start_idx], np.diff(start_idx, append=len(positions))

    starts, sizes = find_runs(np.flatnonzero(is_valid_start & (rank < 0)))
    locations = get_locations(starts)
    duplicate_spans = pack_spans(
        np.column_stack([locations, locations[:, 2] + sizes + length - 1]), groups
    )

    width = max(length // 3, 1)
    anchors = arrays.sliding_extreme(
        np.minimum, _hash_ngrams(text, width), length - width + 1
    ).view(np.int64)
    first_occurrences = np.flatnonzero(rank >= 0)
    starts, sizes = find_runs(first_occurrences, anchors)
    fragments = {
        **dict(zip([*DOC_KEY_COLUMNS, "start"], get_locations(starts).T)),
        "anchor": anchors[starts],
        "shard": np.full(len(starts), xxh3_64_intdigest(origins.tobytes()) >> 1),
        "text": [
            text[start:end]
            for start, end in zip(
                starts.tolist(), (starts + sizes + length - 1).tolist()
            )
        ],
        "ranks": arrays.to_blobs(
            rank[first_occurrences], arrays.lengths_to_bounds(sizes)
        ),
    }
    return pa.concat_tables(
        [pa.table(duplicate_spans), pa.table(fragments)], promote_options="default"
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int, groups: int
) -> Iterator[pa.RecordBatch]:
    distinct_passages = (
        passage[1:] for passage, _ in groupby(arrays.iter_rows(batches))
    )
    for shard in arrays.batch_by_size(
        distinct_passages, lambda passage: len(passage[-1]), shard_bytes
    ):
        yield from _search_shard(sorted(shard), length, groups).to_batches()


def _find_cross_shard_fragments(
    fragments: DataFrame, length: int, bucket_bytes: int
) -> DataFrame:
    """Return the fragments whose anchor occurs in multiple shards, each assigned to a merge ``bucket``.

    An anchor inside a very common line is a hot key that would send all surrounding text to one bucket. To avoid this
    skew, its fragments are exploded into individual substrings, each bucketed by its own hash.
    """
    anchor_sizes = fragments.groupBy("anchor").agg(
        F.sum(F.octet_length("ranks") / 4 * length).alias("load"),
        (F.min("shard") < F.max("shard")).alias("shared"),
    )
    anchor_sizes = materialize_for_join(
        anchor_sizes.filter("shared").drop("shared"), "shared-anchors"
    )
    total_bytes = anchor_sizes.agg(F.sum("load")).first()[0] or 0
    num_buckets = max(
        int(total_bytes / bucket_bytes),
        4 * fragments.sparkSession.sparkContext.defaultParallelism,
    )
    substrings_expr = f"""transform(sequence(0, int(length(ranks) / 4) - 1), i -> struct(
        start + i AS start, substring(text, i + 1, {length}) AS text, substring(ranks, 4 * i + 1, 4) AS ranks
    ))"""
    return (
        fragments.join(anchor_sizes, "anchor")
        .withColumn("hot", F.col("load") > bucket_bytes / 8)
        .selectExpr(
            *DOC_KEY_COLUMNS,
            "shard",
            "anchor",
            "hot",
            f"inline(if(hot, {substrings_expr}, array(struct(start, text, ranks))))",
        )
        .withColumn(
            "bucket",
            F.expr(f"pmod(if(hot, xxhash64(text), xxhash64(anchor)), {num_buckets})"),
        )
        .drop("anchor", "hot")
    )


def _build_sorted_runs(fragments: pa.RecordBatch, length: int) -> Iterator[SortedRun]:
    """Build one run of substrings per shard from a batch of fragments, sorted by suffix array rank."""
    text, text_bounds = arrays.from_blobs(fragments["text"], np.uint8)
    ranks, rank_bounds = arrays.from_blobs(fragments["ranks"], np.int32)
    fragment_idx = np.repeat(np.arange(len(fragments)), np.diff(rank_bounds))
    shard_idx = np.unique(fragments["shard"], return_inverse=True)[1][fragment_idx]
    order = np.argsort(shard_idx << 32 | ranks)
    fragment_idx = fragment_idx[order]
    offsets = order - rank_bounds[fragment_idx]
    locations = np.column_stack(
        [fragments[name] for name in (*DOC_KEY_COLUMNS, "start")]
    )[fragment_idx]
    locations[:, 2] += offsets
    substrings = np.ndarray(len(text) - length + 1, f"S{length}", text, strides=(1,))[
        text_bounds[fragment_idx] + offsets
    ]
    split_points = arrays.run_bounds(shard_idx[order])[1:-1]
    return map(
        SortedRun, np.split(substrings, split_points), np.split(locations, split_points)
    )


def _merge_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[np.ndarray]:
    """Incrementally merge runs of similar size, yielding the locations of all but each substring's first occurrence."""
    stack: list[SortedRun] = []
    for run in (run for batch in batches for run in _build_sorted_runs(batch, length)):
        while stack and len(stack[-1].strings) <= 2 * len(run.strings):
            run, duplicates = run.merge(stack.pop())
            yield duplicates
        stack.append(run)
    while len(stack) > 1:
        run, duplicates = stack.pop().merge(stack.pop())
        stack.append(run)
        yield duplicates


def _find_repeated_strings(
    texts: DataFrame, length: int, shard_bytes: int, bucket_bytes: int
) -> DataFrame:
    # Winnowing selects about six minimizers per ``length`` bytes.
    groups = buckets_for(texts, bytes_per_mark=length / 6 + 1)

    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for duplicates in arrays.batch_by_size(
            _merge_runs(batches, length), len, SHARD_BYTES // 4
        ):
            yield pack_spans(
                build_covering_spans(np.concatenate(duplicates), 0, length), groups
            )

    sort_keys = _PASSAGE_COLUMNS[:-1]
    passages = (
        _find_candidate_passages(texts, length, groups)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    search_fn = partial(
        _search_shards, length=length, shard_bytes=shard_bytes, groups=groups
    )
    shard_results = store(
        passages.mapInArrow(search_fn, _SHARD_SCHEMA), "searched-shards"
    )
    within_shard_spans = shard_results.filter("spans IS NOT NULL").select(
        "group", "spans"
    )
    cross_shard_fragments = _find_cross_shard_fragments(
        shard_results.filter("anchor IS NOT NULL"), length, bucket_bytes
    )
    cross_shard_spans = cross_shard_fragments.groupBy("bucket").applyInArrow(
        merge_bucket, PACKED_SPANS_SCHEMA
    )
    return materialize_for_join(
        merge_document_spans(within_shard_spans.union(cross_shard_spans)),
        "repeated-strings",
    )


def _remaining_parts(text: bytes, spans: list) -> list[bytes]:
    bounds = [0, *(position for span in spans for position in span), len(text)]
    return [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _remaining_bytes(text: bytes | None, spans: list | None) -> bytes | None:
    return b"".join(_remaining_parts(text, spans)) if spans else None


def _remaining_text(text: bytes | None, spans: list | None) -> str | None:
    return (
        "".join(part.decode(errors="ignore") for part in _remaining_parts(text, spans))
        if spans
        else None
    )


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = 100,
    shard_bytes: int = SHARD_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return all rows with duplicate substrings removed from ``text`` and their byte offsets in ``removed_spans``.

    A UTF-8 byte is removed if it is part of a ``length``-byte substring that also starts earlier, either in a document
    with a smaller id or in the same document (occurrences may overlap). Substrings are matched against the original
    input and never cross document boundaries. ``kept_bytes`` holds exactly the remaining bytes, while ``text`` also
    drops partial characters left at span boundaries. Texts that are null or shorter than ``length`` are unchanged.
    Duplicate rows count as one document and all get the same result. ``shard_bytes`` and ``bucket_bytes`` limit
    per-task memory and do not affect the result.
    """
    if not (1 <= length <= BLOCK_BYTES // 2 and 1 <= shard_bytes <= SHARD_BYTES):
        raise ValueError(
            f"length must be from 1 to {BLOCK_BYTES // 2}, and shard_bytes from 1 to {SHARD_BYTES}."
        )
    distribute_library(documents.sparkSession)
    corpus = with_document_key(documents)
    spans = _find_repeated_strings(
        select_keyed_texts(corpus), length, shard_bytes, bucket_bytes
    )
    affected_text = F.when(F.col("spans").isNotNull(), encode_utf8("document.text"))
    text = F.udf(_remaining_text, "string", useArrow=True)(affected_text, "spans")
    kept_bytes = F.udf(_remaining_bytes, "binary", useArrow=True)(
        affected_text, "spans"
    )
    output_columns = {
        "text": F.coalesce(text, "document.text"),
        "removed_spans": coalesce_spans("spans"),
        "kept_bytes": F.coalesce(kept_bytes, encode_utf8("document.text")),
    }
    return unnest_documents(corpus.join(spans, DOC_KEY_COLUMNS, "left"), output_columns)

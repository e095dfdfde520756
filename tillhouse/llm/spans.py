"""Build, pack and merge spans: half-open intervals within documents.

Within tasks, a position is a matrix row of ``doc_rank``, ``tie`` and ``start``. A span adds ``end`` as a fourth column.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    from_delta_blobs,
    resize_batches,
    run_bounds,
    run_starts,
    stable_argsort,
    to_delta_blobs,
)

#: Output schema of :func:`pack_spans`.
PACKED_SPANS_SCHEMA = "group bigint, spans binary"
SPANS_TYPE = "array<struct<start: int, end: int>>"

# Packed spans expand to as much as eight times this size when unpacked.
_MERGE_BATCH_BYTES = 2 << 20


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans and merge those that overlap or are adjacent within a document."""
    spans = spans[np.lexsort(spans.T[2::-1])]
    doc_prefix = np.cumsum(run_starts(spans[:, :2])) << 32
    max_end = np.maximum.accumulate(doc_prefix | spans[:, 3])
    is_span_start = np.ones(len(spans), bool)
    is_span_start[1:] = (doc_prefix | spans[:, 2])[1:] > max_end[:-1]
    return np.column_stack(
        [spans[is_span_start, :3], max_end[np.roll(is_span_start, -1)] & 0xFFFFFFFF]
    )


def build_covering_spans(positions: np.ndarray, before: int, after: int) -> np.ndarray:
    """Expand each position to ``[start - before, start + after)``, clamped at zero, and merge the resulting spans."""
    return merge_spans(
        np.column_stack(
            [
                positions[:, :2],
                np.maximum(positions[:, 2] - before, 0),
                positions[:, 2] + after,
            ]
        )
    )


def pack_spans(spans: np.ndarray, groups: int) -> pa.RecordBatch:
    """Hash-partition spans by document into ``groups`` groups and pack each non-empty group into one row."""
    group_ids = (
        ((spans[:, 0] + spans[:, 1]).view(np.uint64) * np.uint64(GOLDEN_RATIO_64) >> 24)
        % groups
    ).view(np.int64)
    order = stable_argsort(group_ids)
    bounds = run_bounds(group_ids[order])
    return pa.record_batch(
        {
            "group": group_ids[order[bounds[:-1]]],
            "spans": to_delta_blobs(spans[order], bounds),
        }
    )


def unpack_spans(packed_spans: pa.Array) -> np.ndarray:
    """Decode the ``spans`` column produced by :func:`pack_spans`."""
    return from_delta_blobs(packed_spans, columns=4)


def _merge_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = np.empty((0, 4), np.int64)
    for batch in resize_batches(batches, _MERGE_BATCH_BYTES):
        spans = merge_spans(np.concatenate([spans, unpack_spans(batch["spans"])]))
    bounds = run_bounds(spans[:, :2])
    span_structs = pa.StructArray.from_arrays(
        list(spans[:, 2:].T.astype(np.int32)), ["start", "end"]
    )
    span_lists = pa.ListArray.from_arrays(bounds.astype(np.int32), span_structs)
    yield pa.record_batch(
        {
            "doc_rank": spans[bounds[:-1], 0],
            "tie": spans[bounds[:-1], 1],
            "spans": span_lists,
        }
    )


def merge_document_spans(packed_spans: DataFrame) -> DataFrame:
    """Merge :func:`pack_spans` output across tasks into one row per document with sorted, disjoint, non-adjacent ``spans``."""
    return packed_spans.groupBy("group").applyInArrow(
        _merge_group, f"doc_rank bigint, tie bigint, spans {SPANS_TYPE}"
    )


def coalesce_spans(spans_col: str) -> Column:
    """Replace a null span array with an empty one."""
    return F.coalesce(spans_col, F.array().cast(SPANS_TYPE))


def total_span_length(spans_col: str) -> Column:
    """Return the total length of an array of spans, in words or bytes."""
    return F.aggregate(
        spans_col,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )

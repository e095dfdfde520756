"""Find duplicate hashes of positions in a corpus and return the spans around them.

A corpus has roughly one hash per word. One row per hash would take several times the space of the text, so hashes
are shuffled as packed arrays, one per text batch and hash bucket, with delta-encoded document keys. A hash then
takes about eleven bytes, even if no other hash from its document is in the same bucket, and approaches the cost of
a row only when there are more buckets than hashes in a batch.

Each batch is deduplicated map-side and shuffles only the first occurrence of each hash. Each bucket is streamed and
holds one position per hash. Even a passage that makes up a third of the corpus therefore causes no skew on either side.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.arrays import (
    lengths_to_bounds,
    from_blobs,
    from_delta_blobs,
    resize_batches,
    iter_rows,
    run_bounds,
    run_starts,
    stable_argsort,
    to_blobs,
    to_delta_blobs,
)
from tillhouse.llm.corpus import DOC_KEY_COLUMNS
from tillhouse.llm.spans import (
    PACKED_SPANS_SCHEMA,
    build_covering_spans,
    merge_document_spans,
    pack_spans,
    unpack_spans,
)

#: Target number of hashes that a task processes at a time.
HASHES_PER_BUCKET = 1 << 20

_SHUFFLE_SCHEMA = pa.schema(
    {"bucket": pa.int64()}
    | dict.fromkeys(["hashes", "starts", "blocks", "settled"], pa.binary())
)


class HashedPositions(NamedTuple):
    """Positions within text blocks, each with a hash."""

    #: The start position of each block.
    blocks: np.ndarray
    #: For each position: its block index, its 16-bit offset within the block, and its 64-bit hash.
    block: np.ndarray
    start: np.ndarray
    hash: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        """Select the positions at the given indices."""
        return HashedPositions(
            self.blocks, self.block[indices], self.start[indices], self.hash[indices]
        )

    def without_unused_blocks(self) -> Self:
        """Drop unreferenced blocks to save memory."""
        used_blocks, block_ids = np.unique(self.block, return_inverse=True)
        return self._replace(blocks=self.blocks[used_blocks], block=block_ids)

    @classmethod
    def joined(cls, parts: list[Self]) -> Self:
        """Concatenate sets of hashed positions, reindexing their blocks."""
        block_offsets = lengths_to_bounds([len(part.blocks) for part in parts]).tolist()
        reindexed = (
            part._replace(block=part.block + offset)
            for part, offset in zip(parts, block_offsets)
        )
        return cls(*map(np.concatenate, zip(*reindexed)))

    def places(self) -> np.ndarray:
        """Return each position's document key and offset within the document."""
        positions = self.blocks[self.block]
        positions[:, 2] += self.start
        return positions


#: Maps rows of document key and text to batches of hashed positions, with a routing hash per position. Positions match
#: only if both hashes do, so an independent routing hash keeps the collision risk constant as the corpus grows.
PositionHasher = Callable[
    [Iterator[tuple[int, int, bytes]]], Iterator[tuple[HashedPositions, np.ndarray]]
]


def _find_collision_candidates(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that may be duplicates. Most are unique and are ruled out by a single sort."""
    high_bits = hashes >> len(hashes).bit_length()
    order = stable_argsort(high_bits)
    is_run_start = run_starts(high_bits[order])
    return order[~(is_run_start & np.roll(is_run_start, -1))]


@dataclass(frozen=True)
class _HashCounter:
    marker: PositionHasher
    buckets: int
    before: int
    after: int
    with_first: bool

    def settle(self, hashed: HashedPositions) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each hash's first occurrence, and the spans around the duplicates."""
        candidates = _find_collision_candidates(hashed.hash)
        hashes = hashed.hash[candidates]
        positions = hashed.take(candidates).places()
        order = np.lexsort((*positions.T[::-1], hashes))
        positions = positions[order]
        is_run_start = run_starts(hashes[order])
        is_duplicate = ~is_run_start & run_starts(positions)
        if self.with_first:
            is_duplicate |= np.roll(is_duplicate, -1)
        is_first = np.ones(len(hashed.hash), bool)
        is_first[candidates[order]] = is_run_start
        return np.flatnonzero(is_first), build_covering_spans(
            positions[is_duplicate], self.before, self.after
        )

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map side: bucket each batch's first occurrences by routing hash and its duplicate spans by document."""
        for hashed, routing_hashes in self.marker(iter_rows(batches)):
            first_indices, duplicate_spans = self.settle(hashed)
            bucket_ids = (routing_hashes[first_indices] % self.buckets).astype(np.int64)
            order = stable_argsort(bucket_ids)
            hashed = hashed.take(first_indices[order])
            bucket_ids = bucket_ids[order]
            bucket_bounds = run_bounds(bucket_ids)
            block_bounds = run_bounds(bucket_ids << 32 | hashed.block)
            blocks = np.column_stack(
                [hashed.blocks[hashed.block[block_bounds[:-1]]], np.diff(block_bounds)]
            )
            hashes = to_blobs(hashed.hash, bucket_bounds)
            starts = to_blobs(hashed.start, bucket_bounds)
            blocks = to_delta_blobs(blocks, block_bounds.searchsorted(bucket_bounds))
            yield pa.record_batch(
                [
                    bucket_ids[bucket_bounds[:-1]],
                    hashes,
                    starts,
                    blocks,
                    [b""] * len(blocks),
                ],
                _SHUFFLE_SCHEMA,
            )

            groups, spans = pack_spans(duplicate_spans, self.buckets).columns
            yield pa.record_batch(
                [groups, *[[b""] * len(groups)] * 3, spans], _SHUFFLE_SCHEMA
            )

    def receive(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reduce side: yield the spans of duplicates within one bucket, along with those already found map-side."""
        seen = None
        for batch in resize_batches(batches, 16 * HASHES_PER_BUCKET):
            blocks = from_delta_blobs(batch["blocks"], columns=4)
            block_ids = np.repeat(np.arange(len(blocks), dtype=np.int32), blocks[:, 3])
            (starts, _), (hashes, _) = from_blobs(
                batch["starts"], np.uint16
            ), from_blobs(batch["hashes"], np.uint64)
            hashed = HashedPositions(blocks[:, :3], block_ids, starts, hashes)
            hashed = (
                HashedPositions.joined([seen.without_unused_blocks(), hashed])
                if seen
                else hashed
            )
            first_indices, spans = self.settle(hashed)
            seen = hashed.take(first_indices)
            yield pack_spans(
                np.concatenate([spans, unpack_spans(batch["settled"])]), self.buckets
            )


def buckets_for(texts: DataFrame, bytes_per_mark: float) -> int:
    """Return a bucket count that uses all cores and fits each bucket in a task, given one hash per ``bytes_per_mark`` bytes."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        int(total_bytes / bytes_per_mark / HASHES_PER_BUCKET),
        4 * texts.sparkSession.sparkContext.defaultParallelism,
    )


def find_repeated_spans(
    texts: DataFrame,
    hasher: PositionHasher,
    num_buckets: int,
    before: int,
    after: int,
    with_first: bool = False,
) -> DataFrame:
    """Return each document's merged ``spans`` around positions whose hash also occurs at an earlier position.

    Documents without spans are omitted. A position's span is ``[start - before, start + after)``. ``with_first`` also
    includes the first occurrence of each repeated hash. Duplicate input rows produce identical positions, so they do
    not count as repeats of each other.
    """
    # A retried task must produce the same batches, because some of its earlier output may already have been read.
    texts = texts.sortWithinPartitions(*DOC_KEY_COLUMNS)
    counter = _HashCounter(hasher, num_buckets, before, after, with_first)

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from counter.receive(batches)

    bucketed = texts.mapInArrow(counter.send, from_arrow_schema(_SHUFFLE_SCHEMA))
    return merge_document_spans(
        bucketed.groupBy("bucket").applyInArrow(reduce_bucket, PACKED_SPANS_SCHEMA)
    )

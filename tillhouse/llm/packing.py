"""Pack related documents into the same context window for training (based on Staniszewski et al., 2023).

Each window starts with a seed document and is filled with the seed's top unused BM25 neighbours from the whole corpus.
A document that overflows is split at the window boundary, and its remainder seeds another window, so only the last
sequence needs padding.

Many windows are open at once, and their seeds query all index shards as one batch. Texts, tokens and postings stay on
the executors. Hits are assigned to windows on the driver, which holds only a few numbers per document.
"""

from array import array
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    lengths_to_bounds,
    batch_by_size,
    ranges,
    iter_rows,
    stable_argsort,
    to_blobs,
)
from tillhouse.llm.bm25 import (
    DOCUMENT_BYTES,
    POSTINGS_SCHEMA,
    InvertedIndex,
    repartition_evenly,
    build_postings,
)
from tillhouse.llm.corpus import encode_utf8
from tillhouse.llm.runtime import distribute_library, store
from tillhouse.llm.tokenizing import ID_TYPE, encoder_for, broadcast_vocabulary

#: Bytes of text that a task indexes or searches at once.
SHARD_BYTES = 3 << 20

#: Lower and upper bounds on the initial number of seeds per query batch, which is otherwise 1/16 of the documents.
BLOCK_SEEDS = (1024, 4096)

#: Number of hits fetched per query batch. A seed is queried again if all of its hits are already used.
BLOCK_HITS = 1 << 20

_BLOCK_TOKENS = 1 << 24
_PLAN_BYTES = 1 << 22
_DOCUMENTS_PER_PART = 4096
_PARTS_SCHEMA = f"part bigint, doc_ids array<bigint>, doc_tokens binary, token_ids binary, {POSTINGS_SCHEMA}"
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


class _WindowPacker:
    """Assigns documents to windows. An open window is a list of document indices, starting with its seed."""

    def __init__(self, lengths: np.ndarray, window: int):
        self._lengths, self._window = lengths, window
        self._left = lengths.copy()
        self._segments = array("q")
        self.unused = np.ones(len(lengths), bool)
        self.waiting: list[list[int]] = []

    def fill(self, window_docs: list[int], hits: dict[int, np.ndarray]) -> None:
        """Fill a window and its successors until one runs out of unused hits, then queue it for another search."""
        while True:
            ranked_hits = hits.get(window_docs[0], np.empty(0, np.int64))
            candidates = iter(ranked_hits[self.unused[ranked_hits]])
            n_tokens = self._left[window_docs].sum()
            while n_tokens < self._window:
                if (best_hit := next(candidates, None)) is None:
                    self.waiting.append(window_docs)
                    return
                self.unused[best_hit] = False
                window_docs.append(best_hit)
                n_tokens += self._left[best_hit]
            self._close(window_docs, n_tokens % self._window)
            window_docs = window_docs[-1:]

    def release(self) -> None:
        """Return documents from all waiting windows but the first to the candidate pool, for use once it is empty."""
        for window_docs in self.waiting[1:]:
            self.unused[window_docs] = self._left[window_docs] > 0
        del self.waiting[1:]

    def unplaced(self) -> np.ndarray:
        """Return a boolean mask of the documents that can still be a seed or a neighbour."""
        is_unplaced = self.unused.copy()
        is_unplaced[
            [doc_index for window_docs in self.waiting for doc_index in window_docs]
        ] = True
        return is_unplaced

    def finish(self) -> np.ndarray:
        """Close the waiting windows and return each segment's document index, start and length in sequence order."""
        for window_docs in self.waiting:
            self._close(window_docs, 0)
        return np.array(self._segments, np.int64).reshape(-1, 3)

    def _close(self, window_docs: list[int], overflow: int) -> None:
        for doc_index in window_docs:
            if length := self._left[doc_index] - (
                overflow if doc_index == window_docs[-1] else 0
            ):
                self._segments.extend(
                    [
                        doc_index,
                        self._lengths[doc_index] - self._left[doc_index],
                        length,
                    ]
                )
                self._left[doc_index] -= length


def _retrieval_order(
    index: InvertedIndex, lengths: np.ndarray, window: int
) -> np.ndarray:
    """Return all document segments in packing order, greedily filling each window with its seed's top unused hits."""
    packer = _WindowPacker(lengths, window)
    batch_size = max_batch_size = int(np.clip(len(lengths) // 16, *BLOCK_SEEDS))
    while packer.unused.any():
        index.narrow(packer.unplaced())
        seeds = np.array(
            [
                *(window_docs[0] for window_docs in packer.waiting),
                *np.flatnonzero(packer.unused)[:batch_size],
            ]
        )
        seeds = seeds[
            : min(batch_size, 1 + np.cumsum(lengths[seeds]).searchsorted(_BLOCK_TOKENS))
        ]
        top_k = max(BLOCK_HITS // len(seeds), 2)
        unused_before = packer.unused.sum()
        hits = dict(zip(seeds.tolist(), index.search(seeds, packer.unused, top_k)[0]))
        resumed, packer.waiting = (
            packer.waiting[: len(seeds)],
            packer.waiting[len(seeds) :],
        )
        for window_docs in resumed:
            packer.fill(window_docs, hits)
        for seed in seeds[len(resumed) :]:
            if packer.unused[seed]:
                packer.unused[seed] = False
                packer.fill([seed], hits)
        del hits
        # When seeds compete for the same hits, shrink the batch so that each seed fetches more candidates.
        high_contention = 2 * (unused_before - packer.unused.sum()) < len(seeds)
        batch_size = (
            max(batch_size // 2, BLOCK_SEEDS[0] // 4, 1)
            if high_contention
            else min(2 * batch_size, max_batch_size)
        )
        if not packer.unused.any():
            packer.release()
            batch_size = max_batch_size
    return packer.finish()


def _build_index_parts(
    texts: DataFrame,
    n_shards: int,
    shard_bytes: int,
    tokenizer: str | None,
    end_id: int,
) -> DataFrame:
    """Tokenize and index the texts, returning one row per shard part with its document ids, tokens and postings."""
    vocabulary = broadcast_vocabulary(texts.sparkSession, tokenizer)

    def estimate_row_bytes(row: tuple) -> int:
        return max(len(row[1]) + DOCUMENT_BYTES, 2 * shard_bytes // _DOCUMENTS_PER_PART)

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(iter_rows(batches), itemgetter(2)):
            # Split shards over twice the target size into parts. Only very long, very short or duplicate rows cause this.
            for part_id, part_rows in enumerate(
                batch_by_size(rows, estimate_row_bytes, 2 * shard_bytes), shard << 32
            ):
                doc_ids, contents, _ = zip(*part_rows)
                token_ids, bounds = encoder_for(vocabulary.value).encode(
                    contents, end_id
                )
                row = {
                    "doc_tokens": np.diff(bounds).tobytes(),
                    "token_ids": token_ids.tobytes(),
                    **build_postings(contents),
                }
                keys = {
                    "part": [part_id],
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                }
                yield pa.record_batch(
                    keys | {name: [value] for name, value in row.items()}
                )

    partitioned = repartition_evenly(
        texts.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), n_shards)),
        "shard",
        n_shards,
    )
    return partitioned.sortWithinPartitions(
        "shard", F.asc_nulls_last("doc_id"), "text"
    ).mapInArrow(index_shards, _PARTS_SCHEMA)


def _split_into_sequences(
    parts: DataFrame,
    part_offsets: dict[int, int],
    segments: np.ndarray,
    window: int,
    n_shards: int,
) -> DataFrame:
    """Concatenate segments, split them at window boundaries, and spread the sequences evenly over ``n_shards``."""
    segment_bounds = lengths_to_bounds(segments[:, 2])
    sequences_per_shard = int(segment_bounds[-1]) // (window * n_shards) + 1
    placements = np.column_stack([segments, segment_bounds[:-1]])[
        stable_argsort(segments[:, 0])
    ]
    # Broadcast the plan, since the tokens are far larger. Each task loads only the chunks that cover its parts.
    plan_broadcasts, part_plans = {}, zip(
        part_offsets,
        np.split(
            placements, placements[:, 0].searchsorted(list(part_offsets.values())[1:])
        ),
    )
    for chunk in map(
        dict, batch_by_size(part_plans, lambda plan: plan[1].nbytes, _PLAN_BYTES)
    ):
        plan_broadcasts |= dict.fromkeys(
            chunk, parts.sparkSession.sparkContext.broadcast(chunk)
        )

    def split_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part_id, doc_ids, doc_tokens, token_ids in iter_rows(batches):
            doc_indices, starts, lengths, global_starts = (
                plan_broadcasts[part_id].value[part_id].T
            )
            n_windows = (
                (global_starts + lengths - 1) // window - global_starts // window + 1
            )
            segment = np.repeat(np.arange(len(doc_indices)), n_windows)
            sequence = ranges(global_starts // window, n_windows)
            global_start = np.maximum(global_starts[segment], sequence * window)
            length = (
                np.minimum((global_starts + lengths)[segment], (sequence + 1) * window)
                - global_start
            )
            local_doc_index = (doc_indices - doc_indices[0])[segment]
            start = (starts - global_starts)[segment] + global_start
            doc_lengths = np.frombuffer(doc_tokens, np.int64)
            piece_tokens = np.frombuffer(token_ids, ID_TYPE)[
                ranges(lengths_to_bounds(doc_lengths)[local_doc_index] + start, length)
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()).take(local_doc_index),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_lengths[local_doc_index],
                    "sequence_id": sequence // sequences_per_shard << 32
                    | sequence % sequences_per_shard,
                    "offset": global_start % window,
                    "token_ids": to_blobs(piece_tokens, lengths_to_bounds(length)),
                }
            )

    tokens = parts.select("part", "doc_ids", "doc_tokens", "token_ids")
    return tokens.mapInArrow(split_parts, f"{_PIECES_SCHEMA}, token_ids binary")


def pack_documents(
    documents: DataFrame,
    window: int = 1024,
    tokenizer: str | None = None,
    end_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, returning one row per document piece.

    Each document is encoded with the ``tokenizers`` file at ``tokenizer`` and terminated with ``end_id``, giving
    ``doc_tokens`` tokens. Every token belongs to exactly one piece. A piece holds ``length`` tokens from position
    ``start`` as ``token_ids`` (little-endian unsigned 32-bit integers), and is placed at ``offset`` in the sequence
    ``sequence_id``, whose upper 32 bits identify its shard. Both the index and the sequences have one shard per
    ``shard_bytes`` of text. Searches span all shards, so their cost is quadratic in the corpus size.

    Null or empty text is encoded as ``end_id`` alone, and duplicate rows are packed once per occurrence. The result
    is independent of input row order and partitioning.
    """
    if window < 1 or not 1 <= shard_bytes <= 1 << 27:
        raise ValueError(
            "A window has at least one token, and a shard from one byte to 128 MiB."
        )
    spark = documents.sparkSession
    distribute_library(spark)
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        encode_utf8(F.make_valid_utf8("text")).alias("text"),
    )
    (total_bytes,) = texts.agg(
        F.sum(F.octet_length("text").cast("bigint") + DOCUMENT_BYTES)
    ).first()
    if total_bytes is None:
        return spark.createDataFrame([], f"{_PIECES_SCHEMA}, token_ids binary")
    n_shards = (total_bytes + shard_bytes - 1) // shard_bytes
    parts = store(
        _build_index_parts(texts, n_shards, shard_bytes, tokenizer, end_id), "parts"
    )
    index = InvertedIndex(parts)
    lengths = b"".join(
        blob for _, blob in sorted(parts.select("part", "doc_tokens").collect())
    )
    return _split_into_sequences(
        parts,
        index.firsts,
        _retrieval_order(index, np.frombuffer(lengths, np.int64), window),
        window,
        n_shards,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``token_ids`` padded to ``window`` and ordered ``pieces`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "token_ids"))
    )
    concatenated = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, token_ids: F.concat(acc, token_ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.call_function(
                "rpad", concatenated, F.lit(window * ID_TYPE.itemsize), padding
            ).alias("token_ids"),
            F.transform("parts", lambda piece: piece.dropFields("token_ids")).alias(
                "pieces"
            ),
        )
    )

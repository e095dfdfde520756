"""BM25 lexical retrieval (Robertson and Zaragoza, 2009): exact top-k search over an inverted index stored in parts.

A term is a run of ASCII letters, digits and non-ASCII characters, ASCII-lowercased and identified by a 40-bit hash.
"""

from collections.abc import Iterable, Iterator, Sequence
from copy import copy
from functools import cached_property
from itertools import groupby, pairwise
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
    run_bounds,
    slice_hashes,
    stable_argsort,
)
from tillhouse.llm.runtime import configured, store

#: Per-document overhead added to the text size. Limits the number of empty documents in a batch or shard.
DOCUMENT_BYTES = 64

_POSTING_COLUMNS = ["terms", "list_sizes", "holders", "counts", "text_lengths"]
_POSTING_COLUMNS_SCHEMA = ", ".join(f"{name} binary" for name in _POSTING_COLUMNS)

#: Schema of the row returned by :func:`build_postings`.
POSTINGS_SCHEMA = f"n_texts bigint, n_terms bigint, {_POSTING_COLUMNS_SCHEMA}"

# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75

# Terms shared by many queries are scored by matrix multiplication, which is faster than traversing their postings.
_COMMON_TERMS, _COMMON_SHARE = 2048, 0.04

# For all other terms, query IDs are gathered in rows of this width, which is faster than individual lookups.
_QUERIES_PER_ROW = 8

# Query clustering uses the most frequent terms as features, plus every sixteenth term after those.
_MOST_GROUPS = 16
_LEADING_TERMS = 256
_TERM_STEP = 16

# Approximate search cost of one document and target size of a compacted part, both measured in postings.
_TEXT_POSTINGS, _PART_POSTINGS = 256, 1 << 18

# Stream parts to Python as they are read, and assign whole files, which are similar in size, to each task.
_PART_READ_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}

_PARTS_PER_FILE = 4
_TEXTS_PER_BATCH = 16
_QUERIES_PER_STRIPE = 256
_MAX_DOC_NUMBER = (1 << 32) - 1
_DOCUMENT_BITS = 23
_CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0
    for byte in bytes(range(256)).lower()
)


def _hash_terms(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return a flat array of term hashes with per-document offsets."""
    content = b"\0".join([b"", *texts, b""]).translate(_CASE_FOLD_TABLE)
    is_term_byte = np.frombuffer(content, np.uint8) != 0
    boundaries = np.flatnonzero(is_term_byte[1:] != is_term_byte[:-1]) + 1
    starts = boundaries[::2]
    hashes = slice_hashes(content, starts, boundaries[1::2] - starts)
    return (hashes >> 24).view(np.int64), starts.searchsorted(
        lengths_to_bounds([len(text) + 1 for text in texts])
    )


def _count_term_frequencies(
    terms: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of terms, document numbers and term frequencies, sorted by term and document."""
    pairs = np.sort(
        terms << _DOCUMENT_BITS | np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    )
    runs = run_bounds(pairs)
    pairs = pairs[runs[:-1]]
    return pairs >> _DOCUMENT_BITS, pairs & (1 << _DOCUMENT_BITS) - 1, np.diff(runs)


def build_postings(texts: Sequence[bytes]) -> dict[str, int | bytes]:
    """Build one index part: the sorted distinct terms, each with a posting list of documents and term frequencies."""
    terms, bounds = _hash_terms(texts)
    blobs = _pack_postings(*_count_term_frequencies(terms, bounds), np.diff(bounds))
    return {
        "n_texts": len(texts),
        "n_terms": int(bounds[-1]),
        **dict(zip(_POSTING_COLUMNS, blobs)),
    }


def _pack_postings(
    terms: np.ndarray, docs: np.ndarray, counts: np.ndarray, lengths: np.ndarray
) -> Iterator[bytes]:
    """Serialize sorted postings. Each array uses the smallest integer type that fits and ends with a width byte."""
    bounds = run_bounds(terms)
    for values in (terms[bounds[:-1]], np.diff(bounds), docs, counts, lengths):
        dtype = np.min_scalar_type(-1 - int(values.max(initial=0)))
        yield values.astype(dtype).tobytes() + bytes([dtype.itemsize])


def _unpack_postings(*blobs: bytes) -> list[np.ndarray]:
    return [np.frombuffer(memoryview(blob)[:-1], f"i{blob[-1]}") for blob in blobs]


def repartition_evenly(rows: DataFrame, number: str, count: int) -> DataFrame:
    """Repartition ``count`` parts by the zero-based ``number`` column, a few per file and balanced across cores."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_files = min(count, -(-count // (n_cores * _PARTS_PER_FILE)) * n_cores)
    return rows.repartitionById(n_files, (F.col(number) % n_files).cast("int"))


def _iter_large_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Iterate over multi-megabyte rows, copying only one at a time out of its batch."""
    return iter_rows(
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    )


def _fetch_rows(rows: DataFrame) -> Iterator[tuple]:
    """Collect and yield one block's rows, then release buffers Arrow would otherwise retain until the process exits."""
    yield from _iter_large_rows(rows.toArrow().to_batches())
    pa.default_memory_pool().release_unused()


def _frequencies(parts_df: DataFrame) -> DataFrame:
    """Compute corpus-wide document frequencies above 1, as packed ``terms`` and ``frequencies`` arrays."""

    def explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blobs in _iter_large_rows(batches):
            yield pa.record_batch(
                [values.astype(np.int64) for values in _unpack_postings(*blobs)],
                ["term", "size"],
            )

    def pack_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batch_by_size(batches, len, _PART_POSTINGS):
            columns = pa.concat_batches(chunk).sort_by("term").columns
            yield pa.record_batch(
                [[column.to_numpy().tobytes()] for column in columns],
                ["terms", "frequencies"],
            )

    terms_df = parts_df.select("terms", "list_sizes").mapInArrow(
        explode_terms, "term bigint, size bigint"
    )
    frequencies_df = (
        terms_df.groupBy("term")
        .agg(F.sum("size").alias("frequency"))
        .filter("frequency > 1")
    )
    return frequencies_df.mapInArrow(
        pack_frequencies, "terms binary, frequencies binary"
    )


def _top_query_term_indices(query_counts: np.ndarray, limit: int) -> np.ndarray:
    """Return the indices of up to ``limit`` terms that occur in multiple queries, most frequent first."""
    shared = np.flatnonzero(query_counts > 1)
    return shared[
        stable_argsort(query_counts.max(initial=0) - query_counts[shared])[:limit]
    ]


def _estimate_scoring_cost(
    query_counts: np.ndarray, sizes: np.ndarray, threshold: float
) -> np.ndarray:
    """Estimate each term's scoring cost from term-by-group ``query_counts``, assuming documents resemble the queries.

    A match costs 1. Within a group, matrix multiplication caps the cost at that of a term with frequency ``threshold``.
    """
    savings = (
        np.square(column, dtype=float) - (threshold * size) ** 2
        for column, size in zip(query_counts.T, sizes)
    )
    return np.square(query_counts.sum(axis=1), dtype=float) - sum(
        saving.clip(0) for saving in savings
    )


def _groups(size: int, pairs: np.ndarray, threshold: float) -> np.ndarray:
    """Cluster queries by language or topic and return zero-based group labels. Grouping affects only performance.

    Run spherical k-means, repeatedly merge the two closest clusters, and pick the grouping with the lowest cost.
    """
    bounds = run_bounds(pairs >> _DOCUMENT_BITS)
    frequent = _top_query_term_indices(np.diff(bounds), 2 * _COMMON_TERMS)
    sample = np.append(frequent[:_LEADING_TERMS], frequent[_LEADING_TERMS::_TERM_STEP])
    sample_weights = np.where(np.arange(len(sample)) < _LEADING_TERMS, 1, _TERM_STEP)
    features = np.zeros((size, len(sample)), np.float32)
    for column, term in enumerate(sample):
        features[
            pairs[bounds[term] : bounds[term + 1]] & (1 << _DOCUMENT_BITS) - 1, column
        ] = 1

    def assign_clusters(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        labels = np.unique(
            (features @ normalise(centroids).T).argmax(axis=1), return_inverse=True
        )[1]
        return labels, np.eye(labels.max() + 1, dtype=np.float32)[labels].T @ features

    def normalise(centroids: np.ndarray) -> np.ndarray:
        return centroids / np.maximum(
            np.linalg.norm(centroids, axis=1, keepdims=True), 1
        )

    query_counts = assign_clusters(features[:: -(-size // _MOST_GROUPS)])[1]
    groupings = []
    while True:
        labels, query_counts = assign_clusters(query_counts)
        costs = np.minimum(
            _estimate_scoring_cost(query_counts.T, np.bincount(labels), threshold),
            (threshold * size) ** 2,
        )
        groupings.append((costs @ sample_weights, labels))
        if len(query_counts) == 1:
            return min(reversed(groupings), key=itemgetter(0))[1]
        similarity = normalise(query_counts) @ normalise(query_counts).T - 2 * np.eye(
            len(query_counts)
        )
        target, source = divmod(similarity.argmax(), len(query_counts))
        query_counts[target] += query_counts[source]
        query_counts = np.delete(query_counts, source, axis=0)


class _QueryBlock:
    """A block of queries built from sorted, distinct ``pairs`` of term (high bits) and query ID (low bits).

    Similar queries are contiguous, and ``groups`` holds the group offsets. Globally common terms are scored with one
    matrix product. Group-specific terms, which occur in more than a ``threshold`` fraction of a group's queries, use a
    product over the documents most similar to that group. Remaining matches are added from the posting lists, so
    each match counts exactly once regardless of the grouping.

    ``pairs`` is modified in place. The block stays compact and is expanded lazily by the tasks that score it.
    """

    def __init__(
        self,
        size: int,
        pairs: np.ndarray,
        groups: np.ndarray | None = None,
        threshold: float = _COMMON_SHARE,
    ):
        self._size = size
        self._groups = np.array([0, size]) if groups is None else groups
        self._askers = np.empty(len(pairs), np.min_scalar_type(size + _QUERIES_PER_ROW))
        np.bitwise_and(
            pairs, (1 << _DOCUMENT_BITS) - 1, out=self._askers, casting="unsafe"
        )
        pairs >>= _DOCUMENT_BITS
        bounds = run_bounds(pairs)
        self.terms, self._n_askers = pairs[bounds[:-1]], np.diff(bounds).astype(
            self._askers.dtype
        )
        pairs <<= _DOCUMENT_BITS
        pairs |= self._askers

        frequent = _top_query_term_indices(self._n_askers, _MOST_GROUPS * _COMMON_TERMS)
        sizes = np.diff(self._groups)
        offsets = np.empty(
            (len(frequent), len(self._groups)), np.min_scalar_type(-1 - len(pairs))
        )
        for column, group_start in zip(offsets.T, self._groups):
            column[:] = pairs.searchsorted(
                (self.terms[frequent] << _DOCUMENT_BITS) + (group_start - 1), "right"
            )
        query_counts = np.diff(offsets)
        common = np.flatnonzero(
            _estimate_scoring_cost(query_counts, sizes, threshold)
            > (threshold * size) ** 2 + 0.5
        )[:_COMMON_TERMS]
        query_counts[common] = 0
        per_group = [
            np.flatnonzero(is_common)[:_COMMON_TERMS]
            for is_common in (query_counts > threshold * sizes).T
        ]
        # For each matrix product, store its terms and the group offsets into their query ID lists.
        self._common, *self._own = [
            (frequent[selected], offsets[selected]) for selected in (common, *per_group)
        ]

    def _askers_between(self, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        return [
            self._askers[start:end]
            for start, end in zip(starts.ravel().tolist(), ends.ravel().tolist())
        ]

    @cached_property
    def _matrices(self) -> list[np.ndarray]:
        """Term-query incidence matrices: one for common terms over all queries plus padding, then one per group."""

        def build_matrix(
            starts: np.ndarray, ends: np.ndarray, query_start: int, query_end: int
        ) -> np.ndarray:
            incidence = np.zeros((len(starts), query_end - query_start), np.float32)
            for row, query_ids in zip(incidence, self._askers_between(starts, ends)):
                row[query_ids - query_start] = 1
            return incidence

        _, offsets = self._common
        matrices = [
            build_matrix(
                offsets[:, 0],
                offsets[:, -1],
                self._groups[0],
                self._size + _QUERIES_PER_ROW,
            )
        ]
        for group, (_, offsets) in enumerate(self._own):
            matrices.append(
                build_matrix(
                    offsets[:, group],
                    offsets[:, group + 1],
                    *self._groups[group : group + 2],
                )
            )
        return matrices

    @cached_property
    def _asker_rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Query ID lists in fixed-width rows, padded with out-of-range IDs, and the row offsets of the lists.

        The full list for every term comes first, then a list of out-of-group queries for each group-specific term.
        """
        query_ids = [self._askers]
        sizes = [self._n_askers]
        for group, (_, offsets) in enumerate(self._own):
            starts = offsets[:, [0, group + 1]]
            ends = offsets[:, [group, -1]]
            query_ids += self._askers_between(starts, ends)
            sizes.append((ends - starts).sum(axis=1))
        sizes = np.concatenate(sizes)
        bounds = lengths_to_bounds(-(-sizes // _QUERIES_PER_ROW))
        last_slots = np.full(bounds[-1], _QUERIES_PER_ROW - 1, np.uint8)
        last_slots[bounds[1:][sizes > 0] - 1] = (
            sizes[sizes > 0] - 1
        ) % _QUERIES_PER_ROW
        rows = np.tile(
            np.arange(
                self._size, self._size + _QUERIES_PER_ROW, dtype=self._askers.dtype
            ),
            (bounds[-1], 1),
        )
        rows[np.tri(_QUERIES_PER_ROW, dtype=bool).take(last_slots, axis=0)] = (
            np.concatenate(query_ids)
        )
        return rows, bounds

    def scores(
        self,
        n_texts: int,
        term_indices: np.ndarray,
        bounds: np.ndarray,
        docs: np.ndarray,
        weights: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Score every document in a part, returning one score matrix per stripe (fixed-size slice) of queries.

        ``bounds`` delimits the part's posting lists, and ``term_indices`` gives each list's index in ``self.terms``.
        """
        sizes = np.append(np.diff(bounds), 0)

        def gather_postings(
            terms: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            indices = _find_term_indices(term_indices, terms)
            postings = ranges(bounds[indices], sizes[indices])
            return (
                postings,
                docs.take(postings),
                np.repeat(np.arange(len(terms)), sizes[indices]),
            )

        def score_dense(
            n_rows: int,
            postings: np.ndarray,
            rows: np.ndarray,
            columns: np.ndarray,
            incidence: np.ndarray,
        ):
            dense = np.zeros((n_rows, len(incidence)), np.float32)
            dense.reshape(-1)[rows * len(incidence) + columns] = weights.take(postings)
            return dense @ incidence

        common = gather_postings(self._common[0])
        list_ids = np.repeat(term_indices, sizes[:-1])
        padded_scores = score_dense(n_texts, *common, self._matrices[0])
        list_ids[common[0]] = -1

        group_postings = [gather_postings(terms) for terms, _ in self._own]
        similarity = []
        for group, ((_, matched_docs, columns), (_, offsets)) in enumerate(
            zip(group_postings, self._own)
        ):
            fractions = (offsets[:, group + 1] - offsets[:, group]) / (
                self._groups[group + 1] - self._groups[group]
            )
            similarity.append(
                np.bincount(matched_docs, fractions.take(columns), n_texts)
            )
        doc_groups = np.argmax(similarity, axis=0)
        list_offset = len(self.terms)
        for group, ((postings, matched_docs, columns), incidence) in enumerate(
            zip(group_postings, self._matrices[1:])
        ):
            in_group = doc_groups == group
            selected = np.flatnonzero(in_group.take(matched_docs))
            postings, rows, columns = (
                postings[selected],
                (np.cumsum(in_group) - 1)[matched_docs[selected]],
                columns[selected],
            )
            queries = slice(*self._groups[group : group + 2])
            padded_scores[in_group, queries] += score_dense(
                in_group.sum(), postings, rows, columns, incidence
            )
            list_ids[postings] = list_offset + columns
            list_offset += len(incidence)

        self._add_rare(padded_scores, list_ids, docs, weights)
        scores = padded_scores[:, : self._size].T
        return (
            scores[start : start + _QUERIES_PER_STRIPE]
            for start in range(0, self._size, _QUERIES_PER_STRIPE)
        )

    def _add_rare(
        self,
        scores: np.ndarray,
        list_ids: np.ndarray,
        docs: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add each posting's weight to the queries in its list (-1 skips), by document for CPU cache locality."""
        query_rows, bounds = self._asker_rows
        starts = bounds.take(list_ids)
        sizes = bounds[1:].take(list_ids) - starts
        rare = np.flatnonzero(sizes > 0)
        docs = docs.take(rare)
        rare = rare.take(
            docs.astype(np.min_scalar_type(len(scores))).argsort(kind="stable")
        )
        starts = starts.take(rare)
        sizes = sizes.take(rare)
        weights = weights.take(rare)
        posting_bounds = lengths_to_bounds(np.bincount(docs, minlength=len(scores)))
        row_bounds = lengths_to_bounds(sizes)
        starts -= row_bounds[:-1]
        for first_doc in range(0, len(scores), _TEXTS_PER_BATCH):
            offsets = posting_bounds[first_doc : first_doc + _TEXTS_PER_BATCH + 1]
            batch = slice(offsets[0], offsets[-1])
            offsets = row_bounds[offsets]
            row_indices = starts[batch].repeat(sizes[batch]) + np.arange(
                offsets[0], offsets[-1]
            )
            queries = query_rows.take(row_indices, axis=0).reshape(-1).astype(np.intp)
            increments = (
                weights[batch]
                .repeat(_QUERIES_PER_ROW)
                .reshape(-1, _QUERIES_PER_ROW)
                .repeat(sizes[batch], axis=0)
                .ravel()
            )
            for doc_scores, (start, end) in zip(
                scores[first_doc:],
                pairwise(((offsets - offsets[0]) * _QUERIES_PER_ROW).tolist()),
            ):
                np.add.at(doc_scores, queries[start:end], increments[start:end])


def _find_term_indices(sorted_terms: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return the index of each term in ``sorted_terms``, or -1 if it is missing."""
    if not len(sorted_terms):
        return np.full(len(terms), -1)
    indices = sorted_terms.searchsorted(terms)
    return np.where(sorted_terms.take(indices, mode="clip") == terms, indices, -1)


def _best(found: np.ndarray | None, hits: np.ndarray, top_k: int) -> np.ndarray:
    """Return the ``top_k`` largest values per row across both matrices, unsorted."""
    hits = np.hstack([hits] if found is None else [found, hits])
    if hits.shape[1] <= top_k:
        return hits
    hits.partition(-top_k)
    return hits[:, -top_k:].copy()


def _encode_hits(scores: np.ndarray, tiebreakers: np.ndarray) -> np.ndarray:
    """Pack scores (high bits) and tiebreakers into int64. Scores are non-negative, so their bits preserve order."""
    hits = scores.view(np.int32).astype(np.int64, order="C")
    hits <<= 32
    hits |= tiebreakers
    return hits


def _update_top_hits(
    found: np.ndarray | None, scores: np.ndarray, tiebreakers: np.ndarray, top_k: int
) -> np.ndarray:
    """Merge new scores into a stripe's top-k hits, pruning documents that score below every query's cutoff."""
    if found is not None and found.shape[1] == top_k:
        min_scores = (found.min(axis=1) >> 32).astype(np.int32).view(np.float32)
        candidates = np.flatnonzero((scores.T >= min_scores).any(axis=1))
        scores = scores.T[candidates].T
        tiebreakers = tiebreakers[candidates]
    return _best(found, _encode_hits(scores, tiebreakers), top_k)


class InvertedIndex:
    """An inverted index over stored rows that have a unique ``part`` number and the ``POSTINGS_SCHEMA`` columns.

    Documents are numbered from 0 in part order. ``firsts`` maps each part to its first document number.
    Postings are searched without being shuffled. Each query block is broadcast with the IDF of its terms.
    """

    def __init__(self, parts_df: DataFrame):
        stats = sorted(
            parts_df.select("part", "n_texts", "n_terms", "text_lengths").collect()
        )
        *offsets, self.size = lengths_to_bounds([row.n_texts for row in stats]).tolist()
        if self.size > _MAX_DOC_NUMBER:
            raise ValueError(f"An index has at most {_MAX_DOC_NUMBER} texts.")
        self.firsts = {row.part: offset for row, offset in zip(stats, offsets)}
        self._mean_length = max(sum(row.n_terms for row in stats), 1) / max(
            self.size, 1
        )
        self._lengths = np.concatenate(
            [
                np.empty(0, np.int32),
                *_unpack_postings(*(row.text_lengths for row in stats)),
            ]
        )
        self._starts, self._weight = self.firsts, self._lengths.sum()
        # Spark retains metadata for every task and searches run many times, so use one task per core in each stage.
        self._tasks = parts_df.sparkSession.sparkContext.defaultParallelism
        self._parts = parts_df.select("part", *_POSTING_COLUMNS).coalesce(self._tasks)
        self._frequencies = store(_frequencies(parts_df), "frequencies").coalesce(
            self._tasks
        )

    def narrow(self, active_mask: np.ndarray) -> None:
        """Allow pruning of documents outside ``active_mask``. Later searches must not use them as queries or hits.

        Once the active documents hold at most half the indexed tokens, the index is compacted so that searches read
        only their postings. Document numbers and scores are unchanged.
        """
        active_lengths = np.where(active_mask, self._lengths, 0)
        if self._weight <= _PART_POSTINGS or 2 * active_lengths.sum() > self._weight:
            return
        starts = self._starts
        cumulative_costs = lengths_to_bounds(
            active_lengths + active_mask * _TEXT_POSTINGS
        )
        part_costs = dict(
            zip(starts, np.diff(cumulative_costs[[*starts.values(), self.size]]))
        )
        merge_groups = list(batch_by_size(starts, part_costs.get, _PART_POSTINGS))
        part_mapping = {
            part: number
            for number, members in enumerate(merge_groups)
            for part in members
        }
        spark = self._parts.sparkSession
        schema = f"part bigint, {_POSTING_COLUMNS_SCHEMA}"
        broadcast_mask = spark.sparkContext.broadcast(active_mask)

        def filter_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for part, *blobs in _iter_large_rows(batches):
                terms, sizes, docs, counts, lengths = _unpack_postings(*blobs)
                active = np.flatnonzero(broadcast_mask.value[starts[part] :].take(docs))
                row = (
                    part,
                    part_mapping[part],
                    *_pack_postings(
                        terms.repeat(sizes)[active],
                        docs[active],
                        counts[active],
                        lengths,
                    ),
                )
                yield pa.record_batch(
                    [[value] for value in row], ["old_part", "part", *_POSTING_COLUMNS]
                )

        def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, rows in groupby(_iter_large_rows(batches), itemgetter(1)):
                terms, sizes, docs, counts, lengths = zip(
                    *(_unpack_postings(*row[2:]) for row in rows)
                )
                offsets = lengths_to_bounds(list(map(len, lengths)))[:-1].repeat(
                    list(map(len, docs))
                )
                terms, sizes, docs, counts, lengths = map(
                    np.concatenate, (terms, sizes, docs, counts, lengths)
                )
                term_order = terms.argsort(kind="stable")
                order = ranges(lengths_to_bounds(sizes)[term_order], sizes[term_order])
                blobs = _pack_postings(
                    terms[term_order].repeat(sizes[term_order]),
                    (docs + offsets)[order],
                    counts[order],
                    lengths,
                )
                yield pa.record_batch(
                    [[value] for value in (part, *blobs)], ["part", *_POSTING_COLUMNS]
                )

        filtered_df = repartition_evenly(
            self._parts.mapInArrow(filter_postings, f"old_part bigint, {schema}"),
            "part",
            len(merge_groups),
        )
        with configured(spark, _PART_READ_CONF):
            compacted_df = store(
                filtered_df.sortWithinPartitions("old_part").mapInArrow(
                    merge_parts, schema
                ),
                "postings",
            )
        broadcast_mask.destroy()
        self._parts, self._weight = (
            compacted_df.coalesce(self._tasks),
            active_lengths.sum(),
        )
        self._starts = {
            number: starts[members[0]] for number, members in enumerate(merge_groups)
        }

    def search(
        self, queries: np.ndarray, allowed_mask: np.ndarray, top_k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``top_k`` document numbers and scores per query, searching by each query's distinct terms.

        ``queries`` holds unique document numbers. Every document in ``allowed_mask`` is scored in single precision,
        and the mask must select at least one. Hits are sorted by descending score, then ascending document number.
        An allowed query document can match itself.
        """
        with configured(self._parts.sparkSession, _PART_READ_CONF):
            return self._search(queries, allowed_mask, top_k)

    def _search(
        self, queries: np.ndarray, allowed_mask: np.ndarray, top_k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        sc, (query_block, order) = self._parts.sparkSession.sparkContext, self._queries(
            queries, allowed_mask
        )
        broadcast_state = sc.broadcast(
            (query_block, self._rarity(query_block.terms), allowed_mask, self._starts)
        )
        del query_block
        mean_length = self._mean_length
        schema = "stripe bigint, queries bigint, hits binary"

        def search_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block, idf, is_allowed, starts = broadcast_state.value
            # Idle workers retain broadcasts, so cache the expanded block on a copy that is freed when the task ends.
            block, top_hits = copy(block), {}
            for part, *blobs in _iter_large_rows(batches):
                terms, sizes, docs, counts, lengths = _unpack_postings(*blobs)
                part_mask = is_allowed[starts[part] :][: len(lengths)]
                if not part_mask.any():
                    continue
                term_ids = np.repeat(_find_term_indices(block.terms, terms), sizes)
                selected = np.flatnonzero(part_mask.take(docs) & (term_ids >= 0))
                term_ids = term_ids[selected]
                docs = docs[selected].astype(np.intp)
                counts = counts[selected]
                saturated_tf = (
                    counts
                    * (_K1 + 1)
                    / (counts + (_K1 * (1 - _B + _B * lengths / mean_length))[docs])
                )
                weights = (idf[term_ids] * saturated_tf).astype(np.float32)
                bounds = run_bounds(term_ids)
                docs = (np.cumsum(part_mask) - 1)[docs]
                tiebreakers = _MAX_DOC_NUMBER - starts[part] - np.flatnonzero(part_mask)
                matched_terms = term_ids[bounds[:-1]]
                for stripe, scores in enumerate(
                    block.scores(len(tiebreakers), matched_terms, bounds, docs, weights)
                ):
                    top_hits[stripe] = _update_top_hits(
                        top_hits.get(stripe), scores, tiebreakers, top_k
                    )
            for stripe, hits in top_hits.items():
                yield pa.record_batch(
                    {
                        "stripe": [stripe],
                        "queries": [len(hits)],
                        "hits": [hits.tobytes()],
                    }
                )

        def merge_hits(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            hits = None
            for _, size, blob in _iter_large_rows(batches):
                hits = _best(
                    hits, np.frombuffer(blob, np.int64).reshape(size, -1), top_k
                )
            ranked_hits = np.sort(hits)[:, ::-1]
            numbers = _MAX_DOC_NUMBER - ranked_hits.astype(np.uint32)
            scores = (ranked_hits >> 32).astype(np.int32)
            row = {
                "stripe": key[0].as_py(),
                "numbers": numbers.tobytes(),
                "scores": scores.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row])

        stripes = self._parts.mapInArrow(search_parts, schema).groupBy("stripe")
        merged_df = stripes.applyInArrow(
            merge_hits, "stripe bigint, numbers binary, scores binary"
        ).coalesce(self._tasks)
        hits_df = store(merged_df, "hits")
        broadcast_state.destroy()
        shape = len(queries), min(top_k, np.count_nonzero(allowed_mask))
        numbers = np.empty(shape, np.int64)
        scores = np.empty(shape, np.float32)
        for stripe, *blobs in _fetch_rows(hits_df):
            rows = order[stripe * _QUERIES_PER_STRIPE :][:_QUERIES_PER_STRIPE]
            for output, blob, dtype in zip(
                (numbers, scores), blobs, (np.uint32, np.float32)
            ):
                output[rows] = np.frombuffer(blob, dtype).reshape(-1, shape[1])
        return numbers, scores

    def _rarity(self, terms: np.ndarray) -> np.ndarray:
        """Compute the corpus-wide inverse document frequency (IDF) of each term. ``terms`` must be sorted."""
        broadcast_terms = self._parts.sparkSession.sparkContext.broadcast(terms)

        def lookup_frequencies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for blobs in _iter_large_rows(batches):
                corpus_terms, frequencies = (
                    np.frombuffer(blob, np.int64) for blob in blobs
                )
                indices = _find_term_indices(broadcast_terms.value, corpus_terms)
                yield pa.record_batch(
                    {
                        "found": [
                            np.stack(
                                [indices[indices >= 0], frequencies[indices >= 0]]
                            ).tobytes()
                        ]
                    }
                )

        doc_freqs = np.ones(len(terms), np.int64)
        for (blob,) in _fetch_rows(
            self._frequencies.mapInArrow(lookup_frequencies, "found binary")
        ):
            indices, matched_freqs = np.frombuffer(blob, np.int64).reshape(2, -1)
            doc_freqs[indices] = matched_freqs
        broadcast_terms.destroy()
        return np.log1p((self.size - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(
            np.float32
        )

    def _queries(
        self, numbers: np.ndarray, allowed_mask: np.ndarray
    ) -> tuple[_QueryBlock, np.ndarray]:
        """Build a query block sorted by group and length, and return it with each query's index in ``numbers``."""
        if len(numbers) > 1 << _DOCUMENT_BITS:
            raise ValueError(f"A search has at most {1 << _DOCUMENT_BITS} queries.")
        starts = self._starts

        def read_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, *blobs in _iter_large_rows(batches):
                terms, sizes, docs, lengths = _unpack_postings(*blobs)
                query_ids = np.flatnonzero(
                    (numbers >= starts[part]) & (numbers < starts[part] + len(lengths))
                )
                doc_to_query = np.full(len(lengths), -1)
                doc_to_query[numbers[query_ids] - starts[part]] = query_ids
                selected = np.flatnonzero((doc_to_query >= 0).take(docs))
                terms = terms[
                    lengths_to_bounds(sizes)[1:].searchsorted(selected, "right")
                ].astype(np.int64)
                pairs = terms << _DOCUMENT_BITS | doc_to_query[docs[selected]]
                yield pa.record_batch({"pairs": [pairs.tobytes()]})

        postings_df = self._parts.select(
            "part", "terms", "list_sizes", "holders", "text_lengths"
        )
        buffer = bytearray()
        for (blob,) in _fetch_rows(postings_df.mapInArrow(read_terms, "pairs binary")):
            buffer += blob
        pairs = np.frombuffer(buffer, np.int64)
        pairs.sort()
        # Documents shorter than the queries contain each term less often, so dense scoring benefits fewer terms.
        threshold = _COMMON_SHARE * np.sqrt(
            (self._lengths[numbers].mean() + 1)
            / (self._lengths[allowed_mask].mean() + 1)
        )
        groups = _groups(len(numbers), pairs, threshold)
        order = np.lexsort((self._lengths[numbers], groups))
        id_deltas = order.argsort() - np.arange(len(order))
        for chunk in np.array_split(pairs, len(pairs) // _PART_POSTINGS + 1):
            chunk += id_deltas.take(chunk & (1 << _DOCUMENT_BITS) - 1)
        pairs.sort()
        return (
            _QueryBlock(
                len(numbers), pairs, lengths_to_bounds(np.bincount(groups)), threshold
            ),
            order,
        )

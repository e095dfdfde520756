"""Test sequence packing by reassembling document chunks, and BM25 scoring against the reference formula."""

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
    read_sample_rows,
    token_ids,
    with_conflicting_columns,
)
from tillhouse.llm import bm25, packing, queries
from tillhouse.llm.bm25 import POSTINGS_SCHEMA, InvertedIndex, build_postings
from tillhouse.llm.packing import assemble_sequences, pack_documents
from tillhouse.llm.runtime import distribute_library


def sequence_lengths(chunks, window: int) -> list[int]:
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset == lengths[chunk.sequence_id]
            and 0 < chunk.length <= window - chunk.offset
        )
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


def brute_force_scores(texts: list[str]) -> np.ndarray:
    """Compute pairwise BM25 scores for the texts, with queries as rows and documents as columns."""
    term_freqs = [Counter(re.findall(r"[^\W_]+", text.lower())) for text in texts]
    doc_freqs = Counter(term for doc in term_freqs for term in doc)
    avg_doc_length = sum(doc.total() for doc in term_freqs) / len(term_freqs)
    idf = {
        term: math.log(1 + (len(texts) - count + 0.5) / (count + 0.5))
        for term, count in doc_freqs.items()
    }

    def score(query: Counter, doc: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * doc.total() / avg_doc_length)
        return sum(
            idf[term] * doc[term] * 2.2 / (doc[term] + length_norm) for term in query
        )

    return np.array([[score(query, doc) for doc in term_freqs] for query in term_freqs])


def get_search_scores(spark, texts: list[str], docs_per_shard: int) -> np.ndarray:
    distribute_library(spark)
    shards = [
        [text.encode() for text in texts[start : start + docs_per_shard]]
        for start in range(0, len(texts), docs_per_shard)
    ]
    rows = [
        (shard_id, *build_postings(shard).values())
        for shard_id, shard in enumerate(shards)
    ]
    index = InvertedIndex(
        spark.createDataFrame(rows, f"part bigint, {POSTINGS_SCHEMA}")
    )
    doc_indices, scores = index.search(
        np.arange(len(texts)), np.ones(len(texts), bool), len(texts)
    )
    assert (np.diff(scores) <= 0).all()
    return np.take_along_axis(scores, doc_indices.argsort(), axis=1)


def test_shard_scores_use_global_corpus_statistics(spark):
    rng = random.Random(0)
    vocabulary = [
        *generate_text(0, 25).split(),
        "Extraordinarily",
        "extraordinarilyish",
        "A1-b2",
    ]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))) for _ in range(40)]
    assert get_search_scores(spark, texts, 10) == pytest.approx(
        brute_force_scores(texts)
    )


def test_document_frequencies_do_not_collide_in_large_vocabulary(spark):
    texts = ["rare words", "rare words too", " ".join(f"w{i}" for i in range(600_000))]
    assert get_search_scores(spark, texts, 1)[:2] == pytest.approx(
        brute_force_scores(texts)[:2]
    )


def test_index_does_not_store_second_copy_of_postings(spark, monkeypatch):
    stored_columns, original_store = set(), bm25.store
    monkeypatch.setattr(
        bm25,
        "store",
        lambda df, label: stored_columns.update(df.columns)
        or original_store(df, label),
    )
    texts = ["red kettle", "red teapot", "", "blue kettle kettle"]
    assert get_search_scores(spark, texts, 2) == pytest.approx(
        brute_force_scores(texts)
    )
    assert stored_columns and not stored_columns & {"holders", "counts"}


def test_documents_without_terms_score_zero(spark):
    assert not get_search_scores(spark, ["", "?!"], 1).any()


def test_search_uses_bounded_driver_memory(spark):
    distribute_library(spark)
    texts = [
        " ".join(f"w{doc_id % 50 * 1000 + i}" for i in range(1000)).encode()
        for doc_id in range(500)
    ]
    index = InvertedIndex(
        spark.createDataFrame(
            [(0, *build_postings(texts).values())], f"part bigint, {POSTINGS_SCHEMA}"
        )
    )
    index.search(np.arange(1), np.ones(500, bool), 1)
    tracemalloc.start()
    try:
        doc_indices, _ = index.search(np.arange(500), np.ones(500, bool), 10)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert doc_indices.tolist() == [
        list(range(doc_id % 50, 500, 50)) for doc_id in range(500)
    ]
    assert peak_bytes < 36 * 500 * 1000


def test_rare_terms_are_scored_without_materialising_all_matches(monkeypatch):
    texts = [
        " ".join(f"w{doc_id % modulus}x{modulus}" for modulus in range(26, 40))
        for doc_id in range(300)
    ]
    expanded_sizes, original_ranges = [], bm25.ranges
    monkeypatch.setattr(
        bm25,
        "ranges",
        lambda starts, sizes: expanded_sizes.append(sizes.sum())
        or original_ranges(starts, sizes),
    )
    terms, doc_indices, term_freqs = bm25._count_term_frequencies(
        *bm25._hash_terms([text.encode() for text in texts])
    )
    block = bm25._QueryBlock(300, terms << bm25._DOCUMENT_BITS | doc_indices)
    posting_bounds = bm25.run_bounds(terms)
    scores = np.vstack(
        [
            *block.scores(
                300,
                np.arange(len(posting_bounds) - 1),
                posting_bounds,
                doc_indices,
                term_freqs.astype(np.float32),
            )
        ]
    )
    term_sets = [set(text.split()) for text in texts]
    assert scores.tolist() == [
        [len(query & doc) for doc in term_sets] for query in term_sets
    ]
    assert sum(expanded_sizes) < scores.sum() / 2


def test_search_task_count_does_not_scale_with_shuffle_partitions(spark):
    distribute_library(spark)
    session = spark.newSession()
    sc = spark.sparkContext
    session.conf.set("spark.sql.shuffle.partitions", 3 * sc.defaultParallelism)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    postings_row = (0, *build_postings([b"red kettle", b"red teapot"]).values())
    index = InvertedIndex(
        session.createDataFrame([postings_row], f"part bigint, {POSTINGS_SCHEMA}")
    )
    sc.setLocalProperty("spark.jobGroup.id", "search")
    try:
        assert index.search(np.arange(2), np.ones(2, bool), 5)[0].tolist() == [
            [0, 1],
            [1, 0],
        ]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("search")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        <= sc.defaultParallelism
    )


def test_terms_are_multiplied_only_with_queries_in_same_language(spark, monkeypatch):
    # Three synthetic languages share one word, and every tenth document mixes all three.
    rng = random.Random(3)
    languages = [[f"{prefix}{i}" for i in range(150)] for prefix in "xyz"]
    vocabularies = [
        languages[doc_id % 3] if doc_id % 10 else sum(languages, [])
        for doc_id in range(150)
    ]
    texts = [
        " ".join(["the", *rng.choices(vocabulary, k=rng.randint(20, 60))])
        for vocabulary in vocabularies
    ]
    blocks = []
    original_init = bm25._QueryBlock.__init__
    monkeypatch.setattr(
        bm25._QueryBlock,
        "__init__",
        lambda block, *args: blocks.append(block) or original_init(block, *args),
    )
    assert get_search_scores(spark, texts, 40) == pytest.approx(
        brute_force_scores(texts)
    )
    assert sum(matrix.size for matrix in blocks[0]._matrices) < 451 * 150


@pytest.mark.parametrize("share", [0.01, 0.1, 0.3, 2])
def test_scores_are_independent_of_query_grouping(share):
    rng = random.Random(4)
    term_sets = [
        {f"w{doc_id // 25 * 9 + int(rng.expovariate(0.1))}" for _ in range(doc_id % 20)}
        for doc_id in range(90)
    ]
    terms, doc_indices, term_freqs = bm25._count_term_frequencies(
        *bm25._hash_terms([" ".join(doc).encode() for doc in term_sets])
    )
    block = bm25._QueryBlock(
        90,
        terms << bm25._DOCUMENT_BITS | doc_indices,
        np.array([0, 1, 25, 60, 90]),
        share,
    )
    posting_bounds = bm25.run_bounds(terms)
    scores = np.vstack(
        [
            *block.scores(
                90,
                np.arange(len(posting_bounds) - 1),
                posting_bounds,
                doc_indices,
                term_freqs.astype(np.float32),
            )
        ]
    )
    assert scores.tolist() == [
        [len(query & doc) for doc in term_sets] for query in term_sets
    ]


def test_earlier_document_replaces_lowest_hit_on_score_tie():
    hits = bm25._encode_hits(np.array([[3, 2]], np.float32), np.array([5, 4]))
    updated_hits = bm25._update_top_hits(
        hits, np.array([[1, 2]], np.float32), np.array([9, 8]), 2
    )
    assert sorted(updated_hits[0].astype(np.uint32)) == [5, 8]


def test_packed_documents_are_pruned_from_index(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = generate_text(5, 300).split()
    rows = [
        (doc_id, " ".join(rng.choices(vocabulary, k=rng.randint(0, 30))))
        for doc_id in range(200)
    ]
    postings_sizes = []
    original_search = InvertedIndex.search

    def search_spy(index, *args):
        postings_sizes.append(
            sum(len(shard.holders) for shard in index._parts.collect())
        )
        return original_search(index, *args)

    monkeypatch.setattr(packing, "BLOCK_SEEDS", (16, 16))
    expected = to_multiset(
        pack_documents(create_documents_df(spark, rows), 200, shard_bytes=3_000)
    )
    monkeypatch.setattr(bm25, "_PART_POSTINGS", 1_200, raising=False)
    monkeypatch.setattr(bm25, "_TEXT_POSTINGS", 20, raising=False)
    monkeypatch.setattr(InvertedIndex, "search", search_spy)
    assert (
        to_multiset(
            pack_documents(create_documents_df(spark, rows), 200, shard_bytes=3_000)
        )
        == expected
    )
    assert postings_sizes[-1] < 0.6 * postings_sizes[0]


def test_token_chunking_avoids_shuffle_and_preserves_session_config(spark):
    conf_keys = [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.execution.arrow.maxBytesPerBatch",
    ]
    original_values = list(map(spark.conf.get, conf_keys))
    chunks_df = pack_documents(
        create_documents_df(spark, [(1, "one two"), (2, "two three")]),
        4,
        shard_bytes=64,
    )
    assert "Exchange" not in chunks_df._jdf.queryExecution().executedPlan().toString()
    assert sorted(sequence_lengths(chunks_df.collect(), 4)) == [2, 4]
    assert list(map(spark.conf.get, conf_keys)) == original_values


def test_packing_selects_top_scoring_unused_neighbours_across_shards(spark):
    rng = random.Random(2)
    vocabulary = generate_text(2, 900).split()
    texts = [
        " ".join(rng.choices(vocabulary + vocabulary[:20] * 20, k=rng.randint(5, 40)))
        for _ in range(300)
    ]
    chunks_df = pack_documents(
        create_documents_df(spark, list(enumerate(texts))), 256, shard_bytes=4_000
    )
    scores = brute_force_scores(texts)
    unused_mask = np.ones(len(texts), bool)
    for chunk in chunks_df.orderBy("sequence_id", "offset").collect():
        if unused_mask.all():
            seed_doc_id = last_doc_id = chunk.doc_id
        elif chunk.offset == 0:
            seed_doc_id = last_doc_id
        if chunk.doc_id != seed_doc_id:
            assert scores[seed_doc_id, chunk.doc_id] == pytest.approx(
                scores[seed_doc_id, unused_mask].max()
            )
        unused_mask[last_doc_id := chunk.doc_id] = False
    assert not unused_mask.any()


def test_seeds_in_multiple_blocks_retrieve_duplicates_across_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_SEEDS", (16, 16))
    monkeypatch.setattr(packing, "BLOCK_HITS", 64)
    rows = [(doc_id, generate_text(doc_id // 2, 12)) for doc_id in range(80)]
    chunks = (
        pack_documents(create_documents_df(spark, rows), 100, shard_bytes=1_000)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert sum(length < 100 for length in sequence_lengths(chunks, 100)) <= 1
    tokens_by_doc = defaultdict(list)
    for chunk in chunks:
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.token_ids, "<u4").tolist()
    assert tokens_by_doc == {doc_id: token_ids(text) for doc_id, text in rows}
    pairs = [
        (a, b)
        for a, b in zip(chunks, chunks[1:])
        if a.offset == a.start == 0 and b.offset
    ]
    assert (
        pairs and sum(a.doc_id // 2 == b.doc_id // 2 for a, b in pairs) > len(pairs) / 2
    )


def test_seed_searches_again_when_hits_are_exhausted(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_SEEDS", (1, 1))
    monkeypatch.setattr(packing, "BLOCK_HITS", 3)
    rows = [(doc_id, generate_text(doc_id % 2, 10)) for doc_id in range(12)]
    chunks = (
        pack_documents(create_documents_df(spark, rows), shard_bytes=300)
        .orderBy("offset")
        .collect()
    )
    assert [chunk.doc_id % 2 for chunk in chunks] in (
        [0] * 6 + [1] * 6,
        [1] * 6 + [0] * 6,
    )


def test_every_token_of_edge_case_rows_is_packed_exactly_once(spark):
    chunks = pack_documents(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)),
        64,
        shard_bytes=50_000,
    ).collect()
    sequence_lengths(chunks, 64)
    packed_tokens = (
        (chunk.doc_id, chunk.doc_tokens, pos, token)
        for chunk in chunks
        for pos, token in enumerate(
            np.frombuffer(chunk.token_ids, "<u4").tolist(), chunk.start
        )
    )
    encoded_docs = [(doc_id, token_ids(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert to_multiset(packed_tokens) == to_multiset(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded_docs
        for token in enumerate(ids)
    )
    assert to_multiset(chunks) == to_multiset(
        pack_documents(
            create_documents_df(spark, EDGE_CASE_ROWS[::-1], 1), 64, shard_bytes=50_000
        )
    )


def test_adjacent_documents_in_a_sequence_share_a_topic(spark):
    rng = random.Random(1)
    topics = [generate_text(topic_id, 40).split() for topic_id in range(8)]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 8] + ["the"] * 20, k=25)))
        for doc_id in range(240)
    ]
    chunks = (
        pack_documents(create_documents_df(spark, rows), 256)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    pairs = [
        (a, b) for a, b in zip(chunks, chunks[1:]) if a.sequence_id == b.sequence_id
    ]
    assert sum(a.doc_id % 8 == b.doc_id % 8 for a, b in pairs) >= 0.85 * len(pairs)
    assert sum(length < 256 for length in sequence_lengths(chunks, 256)) <= 1


def test_duplicate_documents_do_not_skew_shards(spark):
    rows = [(doc_id, generate_text("copy", 20)) for doc_id in range(600)]
    chunks = pack_documents(
        create_documents_df(spark, rows), shard_bytes=12_000
    ).collect()
    chunks_per_shard = Counter(chunk.sequence_id >> 32 for chunk in chunks)
    assert len(chunks_per_shard) >= 8 and max(chunks_per_shard.values()) < 120


def test_sequences_are_padded_to_window_length(spark):
    chunks_df = pack_documents(
        create_documents_df(spark, [(1, "one two"), (2, "two three")]), 8
    )
    (sequence,) = assemble_sequences(chunks_df, 8, pad_id=9).collect()
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == [
        *token_ids("one two"),
        *token_ids("two three"),
        9,
        9,
    ]
    assert list(map(tuple, sequence.pieces)) == [(0, 3, 1), (3, 3, 2)]
    assert pack_documents(create_documents_df(spark, [])).isEmpty()


def test_query_packs_all_sample_tokens_with_minimal_padding(spark, sample_dir):
    chunks = queries.retrieval_packing(spark, sample_dir).collect()
    packed_token_counts = defaultdict(int)
    encoded_docs = {
        doc_id: np.array(token_ids(text), "<u4")
        for doc_id, text in read_sample_rows(sample_dir)
    }
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        ids = encoded_docs[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            packed_token_counts[chunk.doc_id],
            len(ids),
        )
        assert chunk.ids_crc32 == crc32(ids[chunk.start : chunk.start + chunk.length])
        packed_token_counts[chunk.doc_id] += chunk.length
    lengths = sequence_lengths(chunks, 1024)
    assert packed_token_counts == {
        doc_id: len(ids) for doc_id, ids in encoded_docs.items()
    }
    assert sum(lengths) >= 0.995 * 1024 * len(lengths)

"""Remove word sequences that occur earlier in the corpus, using Rabin-Karp hashes of fixed-length windows."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import lengths_to_bounds, batch_by_size, ranges, window_hashes
from tillhouse.llm.corpus import (
    DOC_KEY_COLUMNS,
    with_document_key,
    select_keyed_texts,
    unnest_documents,
    encode_utf8,
    iter_word_blocks,
)
from tillhouse.llm.repeats import HashedPositions, buckets_for, find_repeated_spans
from tillhouse.llm.runtime import distribute_library, materialize_for_join
from tillhouse.llm.spans import coalesce_spans

#: Number of words that a task hashes per batch.
BATCH_WORDS = 1 << 19

_BYTES_PER_WORD = 6
# Routing hash parameters: a Mersenne prime and one of its primitive roots.
_ROUTE_PRIME, _ROUTE_BASE = 2**31 - 1, 950_706_376


def _hash_windows(
    rows: Iterator[tuple[int, int, bytes]], window: int
) -> Iterator[tuple[HashedPositions, np.ndarray]]:
    blocks = (
        (
            (rank, tie, block_start),
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)),
        )
        for rank, tie, text in rows
        for block_start, words in iter_word_blocks(text, window - 1)
        if len(words) >= window
    )
    for batch in batch_by_size(blocks, lambda block: len(block[1]), BATCH_WORDS):
        positions, tokens = zip(*batch)
        bounds = lengths_to_bounds([len(block_tokens) for block_tokens in tokens])
        window_counts = np.diff(bounds) - window + 1
        tokens, window_starts = np.concatenate(tokens), ranges(
            bounds[:-1], window_counts
        )
        block_ids = np.repeat(np.arange(len(batch)), window_counts)
        offsets = (window_starts - bounds[block_ids]).astype(np.uint16)
        routing_hashes = window_hashes(tokens, window, _ROUTE_BASE, _ROUTE_PRIME)[
            window_starts
        ]
        yield HashedPositions(
            np.array(positions),
            block_ids,
            offsets,
            window_hashes(tokens, window)[window_starts] + routing_hashes,
        ), routing_hashes


def _remove_word_spans(text: bytes | None, spans: list | None) -> bytes | None:
    """Remove the given word spans from the text, including each word's trailing whitespace."""
    if not spans:
        return text
    text_bytes = np.frombuffer(text, np.uint8)
    is_space = (text_bytes == 32) | ((text_bytes >= 9) & (text_bytes <= 13))
    word_starts = np.append(
        np.flatnonzero(~is_space & np.append(True, is_space[:-1])), len(text)
    )
    bounds = [0, *word_starts[np.ravel(spans)], len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def remove_repeated_windows(documents: DataFrame, window: int = 20) -> DataFrame:
    """Return every row with duplicate passages removed from ``text`` and their word offsets in ``removed_spans``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it is part of
    ``window`` consecutive words that also occur earlier, either in a document with a smaller ID or at an earlier offset
    in the same document. Windows are evaluated on the original input and never cross document boundaries. The remaining
    text keeps its whitespace, and texts that are null or shorter than a window are unchanged. Duplicate rows count as
    one document and all get the same result.

    Windows are considered equal if two independent hashes match. The false positive rate is below one window in
    10**13, regardless of corpus size.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    distribute_library(documents.sparkSession)
    corpus = with_document_key(documents)
    texts = select_keyed_texts(corpus)
    spans = find_repeated_spans(
        texts,
        partial(_hash_windows, window=window),
        buckets_for(texts, _BYTES_PER_WORD),
        0,
        window,
    )
    affected_text = F.when(F.col("spans").isNotNull(), encode_utf8("document.text"))
    deduplicated_text = F.udf(_remove_word_spans, "binary", useArrow=True)(
        affected_text, "spans"
    ).cast("string")
    output_columns = {
        "text": F.coalesce(deduplicated_text, "document.text"),
        "removed_spans": coalesce_spans("spans"),
    }
    return unnest_documents(
        corpus.join(
            materialize_for_join(spans, "repeated-windows"), DOC_KEY_COLUMNS, "left"
        ),
        output_columns,
    )

"""Group near-duplicate documents by the SimHash of their word shingles (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.corpus import (
    DOC_KEY_COLUMNS,
    with_document_key,
    unnest_documents,
    encode_utf8,
    iter_word_blocks,
)
from tillhouse.llm.hamming import spanning_links
from tillhouse.llm.runtime import distribute_library, store
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedupe import deduplicate_by_key

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

#: Seed for the shingle hash, chosen to match Spark's ``xxhash64``.
SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash. A bit is set if over half the shingle hashes have it set, counting duplicates.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle is treated as a
    single shingle, and a text with no words has a fingerprint of zero.
    """
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for _, words in iter_word_blocks(text.lower(), shingle_words - 1):
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return fingerprint(text, len(words))
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _cluster_fingerprints(
    corpus: DataFrame, shingle_words: int, max_distance: int, **link_options: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's key and fingerprint, and each distinct fingerprint's group representative (``leader``)."""
    if shingle_words < 1 or not 0 <= max_distance < 32:
        raise ValueError(
            "A shingle has at least one word, and the distance is from 0 to 31 bits."
        )
    distribute_library(corpus.sparkSession)
    simhash_udf = F.udf(
        partial(fingerprint, shingle_words=shingle_words), "bigint", useArrow=True
    )
    hashed = corpus.select(
        *DOC_KEY_COLUMNS,
        "document.doc_id",
        simhash_udf(encode_utf8("document.text")).alias("fingerprint")
    )
    hashed = store(hashed, "fingerprints")
    distinct = store(
        hashed.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
        ),
        "distinct",
    )
    edges = spanning_links(distinct.select("fingerprint"), max_distance, **link_options)
    components = connected_components(edges, "fingerprint", "linked_to").toDF(
        "fingerprint", "component"
    )
    component = F.coalesce("component", "fingerprint")
    members = distinct.join(components, "fingerprint", "left").withColumn(
        "component", component
    )
    # A struct join key forces a separate shuffle on both sides, which lets Spark split a skewed component.
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    join_key = F.struct("component").alias("group")
    return hashed, members.select("fingerprint", "first", join_key).join(
        representatives.select(join_key, "leader"), "group"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    **link_options: int
) -> DataFrame:
    """Return the ``doc_id``, :func:`fingerprint` and ``component_id`` of every row, including duplicate rows.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``. A connected
    component is identified by its smallest document ID, or null if it has none. Null and empty texts count as
    duplicates of each other. Exact duplicates collapse to one fingerprint before the join, however many there are.
    ``link_options`` is passed to :func:`spanning_links`.
    """
    hashed, groups = _cluster_fingerprints(
        with_document_key(documents), shingle_words, max_distance, **link_options
    )
    return hashed.join(groups, "fingerprint").selectExpr(
        "doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    **link_options: int
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest ID, from each :func:`find_near_duplicate_groups` group."""
    corpus = with_document_key(documents)
    _, groups = _cluster_fingerprints(
        corpus, shingle_words, max_distance, **link_options
    )
    representatives = corpus.join(
        groups.filter("first = leader").select("leader.*"), DOC_KEY_COLUMNS, "left_semi"
    )
    with_shared_id = representatives.filter("tie <> 0").withColumn(
        "key", F.struct(*DOC_KEY_COLUMNS)
    )
    deduplicated = deduplicate_by_key(
        with_shared_id, "key", [F.to_json("document")]
    ).drop("key")
    return unnest_documents(representatives.filter("tie = 0").unionByName(deduplicated))

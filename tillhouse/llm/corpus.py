"""Corpus helpers for word splitting, UTF-8 encoding and document sort keys."""

import re
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedupe import flag_duplicate_candidates

#: Key columns added by :func:`with_document_key` to identify and order documents.
DOC_KEY_COLUMNS = ["doc_rank", "tie"]

#: Approximate block size for processing long texts, so that task memory does not grow with text length.
BLOCK_BYTES = 1 << 16

_WHITESPACE_PATTERN = re.compile(rb"\s")


def split_on_whitespace(text: Column | str) -> Column:
    """Split text on ASCII whitespace and drop empty tokens. Null becomes an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]"), "")


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_word_blocks(
    text: bytes, overlap: int = 0
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield ``(word_offset, words)`` blocks, each starting with the last ``overlap`` words of the previous block."""
    position, word_offset, overlap_words = 0, 0, []
    while position < len(text):
        delimiter = _WHITESPACE_PATTERN.search(text, position + BLOCK_BYTES)
        end = delimiter.end() if delimiter else len(text)
        block = overlap_words + text[position:end].split()
        yield word_offset, block
        stride = max(len(block) - overlap, 0)
        position = end
        word_offset = word_offset + stride
        overlap_words = block[stride:]


def nest_documents(documents_df: DataFrame) -> DataFrame:
    """Wrap each row in a ``document`` struct so that intermediate columns cannot collide with input columns."""
    return documents_df.select(F.struct("*").alias("document"))


def unnest_documents(
    df: DataFrame, result_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``document`` struct in field order, replacing or appending columns from ``result_columns``."""
    names = df.schema["document"].dataType.names
    columns = {
        name.lower(): F.col("document").getField(name).alias(name) for name in names
    }
    columns |= {
        name: value.alias(name) for name, value in (result_columns or {}).items()
    }
    return df.select(*columns.values())


def with_document_key(documents_df: DataFrame) -> DataFrame:
    """Apply :func:`nest_documents` and add :data:`DOC_KEY_COLUMNS`, a non-null key shared only by duplicate rows.

    ``tie`` is zero unless the ID is duplicated, so it adds almost no overhead to a compressed shuffle.
    """
    rank = F.coalesce(F.col("document.doc_id").cast("bigint"), F.lit(2**63 - 1))
    flagged_df = flag_duplicate_candidates(
        nest_documents(documents_df).withColumn("doc_rank", rank),
        F.col("doc_rank"),
        "shares_id",
    )
    tiebreaker = F.when(
        F.col("shares_id"), F.xxhash64("document.doc_id", "document.text")
    ).otherwise(0)
    return flagged_df.select("doc_rank", tiebreaker.alias("tie"), "document")


def select_keyed_texts(corpus_df: DataFrame) -> DataFrame:
    """Select the key columns and UTF-8 encoded text from the output of :func:`with_document_key`."""
    return corpus_df.select(
        *DOC_KEY_COLUMNS, encode_utf8("document.text").alias("text")
    )

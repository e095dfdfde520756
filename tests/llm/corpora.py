"""Small test corpora covering edge cases. All of their text is synthetic."""

import os
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.builders import create_df

#: Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "document doc_rank tie spans removed_spans words lines owner shard slot number fingerprint failed_bits n_words "
    "start length content payload original item_id similarity contaminated count key _key_hash _range a.b"
).split()

Rows = Sequence[tuple[int | None, str | None]]


def generate_text(seed: object, n_words: int) -> str:
    """Generate sentences of random words, deterministic and distinct for each seed."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices("abcdefghiklmnoprstuvéß", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 10 + [". ", ".\n"]) for word in words
    ).rstrip()


SHARED_PASSAGE = generate_text("shared", 60)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "Two Words"),
    (-7, generate_text(7, 40) + " " + SHARED_PASSAGE),
    (8, SHARED_PASSAGE + "\n" + generate_text(8, 40)),
    (9, generate_text(9, 90)),
    (10, generate_text(9, 90)),
    (11, generate_text(11, 70)),
    (11, generate_text(11, 70)),
    (12, generate_text("twelve", 50)),
    (12, generate_text("dozen", 50)),
    (None, generate_text(9, 90)),
    (None, generate_text("nameless", 30)),
    (None, None),
    (13, "la " * 400),
    (14, "日本語のテキスト🎵" * 30 + "\x00   é\u0085 <|endoftext|>"),
    (
        15,
        generate_text(15, 30_000)
        + " "
        + SHARED_PASSAGE
        + " "
        + generate_text(15, 12_000),
    ),
    (2**63 - 1, generate_text("last", 25) + " " + SHARED_PASSAGE),
]


def create_documents_df(
    spark: SparkSession, rows: Rows, n_partitions: int = 3
) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows).repartition(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def read_sample_rows(
    sample_dir: str, table_name: str = "documents", columns: int = 2
) -> list[tuple]:
    table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
    return list(zip(*(column.to_pylist() for column in table.columns[:columns])))


def sort_by_id(rows: Rows) -> Rows:
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    loaded_tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    loaded_tokenizer.encode_special_tokens = True
    return loaded_tokenizer


def token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]


def find_repeated_positions(
    sequences: Iterable[Sequence], width: int
) -> list[set[int]]:
    """Find, by brute force, each sequence's positions covered by a previously seen n-gram of length ``width``."""
    seen, repeated_positions = set(), []
    for sequence in sequences:
        repeated_positions.append(set())
        for start in range(len(sequence) - width + 1):
            if (ngram := sequence[start : start + width]) in seen:
                repeated_positions[-1].update(range(start, start + width))
            seen.add(ngram)
    return repeated_positions

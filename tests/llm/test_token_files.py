"""Test token IDs against the reference tokenizer, and lossless round trips through seekable token files."""

import io
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    sort_by_id,
    generate_text,
    token_ids,
    tokenizer,
)
from tillhouse.llm import queries, tokenizing
from tillhouse.llm.token_files import (
    CorruptTokenFileError,
    TokenFile,
    read_token_files,
    write_token_files,
)

TEXT_FRAGMENTS = st.sampled_from(
    [*" \n\t\r\x0b\x1c\x00\x7f \u0085 　a'sZ7.,é語🎵", "  ", "'ll", "<|endoftext|>"]
)


def pack_token_ids(text: str | None) -> bytes:
    return np.array(token_ids(text), "<u4").tobytes()


def encode_texts(encoder: tokenizing.Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode([text.encode() for text in texts], 0)
    return [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def encoder() -> tokenizing.Encoder:
    return tokenizing.Encoder(tokenizer().to_str())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens")
    write_token_files(
        corpora.with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)),
        str(path),
        file_bytes=2_000,
    )
    return path


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_texts(encoder, texts) == list(map(token_ids, texts))


def test_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 100)
    for seed in (1, 2, 1):
        assert encode_texts(encoder, [generate_text(seed, 3_000)]) == [
            token_ids(generate_text(seed, 3_000))
        ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_name = "word_bpe_49k.json"
    texts = ["", "Two  Words\n", generate_text(1, 50)]
    assert encode_texts(
        tokenizing.Encoder(tokenizer(tokenizer_name).to_str()), texts
    ) == [token_ids(text, tokenizer_name) for text in texts]


def test_edge_case_rows_round_trip_in_id_order(spark, folder):
    actual = read_token_files(spark, str(folder)).orderBy("start").collect()
    assert to_multiset((row.doc_id, row.token_ids) for row in actual) == to_multiset(
        (doc_id, pack_token_ids(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in actual] == [
        doc_id for doc_id, _ in sort_by_id(EDGE_CASE_ROWS)
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_reads_only_requested_documents(spark, folder):
    requested_ids_df = create_df(
        spark, "doc_id bigint", [(11,), (11,), (None,), (15,), (404,)]
    )
    expected_df = read_token_files(spark, str(folder)).filter(
        "doc_id IN (11, 15) OR doc_id IS NULL"
    )
    assert to_multiset(
        read_token_files(spark, str(folder), requested_ids_df)
    ) == to_multiset(expected_df)


def test_standard_zstd_decoder_reads_concatenated_token_ids(folder):
    content = min(folder.glob("*.zst")).read_bytes()
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    doc_ids = TokenFile(io.BytesIO(content)).doc_ids
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token_id
        for doc_id in doc_ids
        for token_id in token_ids(dict(EDGE_CASE_ROWS)[doc_id])
    ]


def test_corrupt_frame_does_not_affect_other_frames(folder):
    content = bytearray(min(folder.glob("*.zst")).read_bytes())
    content[40] ^= 0x10
    token_file = TokenFile(io.BytesIO(content))
    assert token_file.tokens(1).tolist() == [0]
    with pytest.raises(CorruptTokenFileError, match="Frame 0"):
        token_file.tokens(0)


def test_rejects_corrupt_trailing_frames_and_truncated_files(folder):
    def read_documents(content: bytes) -> list:
        token_file = TokenFile(io.BytesIO(content))
        return [
            (doc_id, token_file.starts[frame], token_file.tokens(frame).tolist())
            for frame, doc_id in enumerate(token_file.doc_ids)
        ]

    content = min(folder.glob("*.zst")).read_bytes()
    bit_flipped = [
        content[:offset] + bytes([content[offset] ^ 1]) + content[offset:][1:]
        for offset in range(-160, 0)
    ]
    for corrupted in (*bit_flipped, content[:-1], content[1:], b""):
        with pytest.raises(CorruptTokenFileError):
            read_documents(corrupted)


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(create_documents_df(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_on_sample(spark, sample_dir):
    doc_ids, payloads = zip(
        *(
            (doc_id, pack_token_ids(text))
            for doc_id, text in sorted(corpora.read_sample_rows(sample_dir))
        )
    )
    token_counts = [len(payload) // 4 for payload in payloads]
    expected = zip(
        doc_ids, [0, *accumulate(token_counts)], token_counts, map(crc32, payloads)
    )
    assert to_multiset(
        queries.token_files_round_trip(spark, sample_dir)
    ) == to_multiset(expected)

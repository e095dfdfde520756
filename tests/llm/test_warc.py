"""Test page round trips through WARC archives and the handling of corrupt archives."""

import base64
import hashlib
import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from tests.builders import create_df
from tests.llm.corpora import (
    to_multiset,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.warc import (
    extract_pages,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tillhouse.llm.warc_format import (
    ArchiveReader,
    WarcError,
    compress_records,
    format_record,
    parse_record,
    train_dictionary,
)

SCHEMA = "page_id bigint, url string, html string"

# Synthetic pages, including content that mimics WARC record headers.
PAGES = [
    (1, "https://example.com/a", "<p>same</p>"),
    (3, "https://example.com/c", "<p>same</p>"),
    (3, "https://example.com/c", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (4, "https://example.com/d", None),
    (5, "https://example.com/e", ""),
    (6, "https://example.com/f", "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (6, "https://example.com/g", generate_text(6, 100_000)),
    (None, "https://example.com/h", "alone"),
]


def record(number: int = 0, **changes) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:example:{number}>",
        "WARC-Date": "2025-01-01T00:00:00Z",
        "WARC-Target-URI": "https://example.com/",
    }
    overrides = {name.replace("_", "-"): value for name, value in changes.items()}
    return format_record(headers | overrides, generate_text(number, 80).encode())


def read_record_outcomes(content: bytes) -> list:
    return [outcome for _, _, outcome in ArchiveReader(io.BytesIO(content)).records()]


def test_edge_case_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path):
    output_dir = str(tmp_path / "with space")
    write_archives(
        with_conflicting_columns(create_df(spark, SCHEMA, PAGES)).repartition(2),
        output_dir,
        archive_bytes=900,
    )
    pages_df = extract_pages(read_archives(spark, output_dir))
    revisits_df = pages_df.filter("record_type = 'revisit'").select(
        "page_id", "refers_to", "payload_bytes", "payload"
    )
    assert to_multiset(revisits_df) == to_multiset(
        [(1, 3, 11, b""), (None, 3, 11, b""), (4, 5, 0, b"")]
    )
    resolved_df = resolve_revisits(pages_df).selectExpr(
        "page_id", "url", "string(payload)"
    )
    assert to_multiset(resolved_df) == to_multiset(
        (page_id, url, html or "") for page_id, url, html in PAGES
    )
    record_counts = [
        row.records for row in spark.read.parquet(f"{output_dir}/manifest").collect()
    ]
    assert len(record_counts) > 2 and sum(record_counts) == len(PAGES)


def test_small_duplicates_remain_responses_and_urls_cannot_inject_headers(
    spark, tmp_path
):
    pages_df = create_df(
        spark,
        SCHEMA,
        [(1, "https://example.com/é\r\nWARC-Type: revisit", "tiny"), (2, "", "tiny")],
    )
    write_archives(pages_df, str(tmp_path), revisit_bytes=5)
    assert to_multiset(
        extract_pages(read_archives(spark, str(tmp_path))).select("url", "record_type")
    ) == to_multiset(
        [
            ("https://example.com/%C3%A9%0D%0AWARC-Type:%20revisit", "response"),
            (None, "response"),
        ]
    )


def test_output_is_deterministic_regardless_of_row_order(spark, tmp_path):
    for name, rows in {"first": PAGES, "second": PAGES[::-1]}.items():
        write_archives(
            create_df(spark, SCHEMA, rows).coalesce(1),
            str(tmp_path / name),
            datetime(2025, 1, 1, tzinfo=UTC),
        )
    first, second = (path.read_bytes() for path in tmp_path.glob("*/*.warc.zst"))
    assert first == second


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(create_df(spark, SCHEMA, []), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "stored", [bytes, zstandard.compress], ids=["plain", "compressed"]
)
def test_reads_zstd_dictionary_from_leading_frame(stored):
    records = [record(i) for i in range(100)]
    dictionary = train_dictionary(records, 2048)
    frames = b"".join(
        map(zstandard.ZstdCompressor(dict_data=dictionary).compress, records)
    )
    dictionary_bytes = stored(dictionary.as_bytes())
    extension_frame = struct.pack("<II", 0x184D2A51, 3) + b"xyz"
    assert read_record_outcomes(
        struct.pack("<II", 0x184D2A5D, len(dictionary_bytes))
        + dictionary_bytes
        + frames
        + extension_frame
    ) == read_record_outcomes(b"".join(compress_records(records, dictionary)))
    assert read_record_outcomes(
        b"".join(compress_records(records, dictionary))
    ) == list(map(parse_record, records))
    assert all(
        isinstance(outcome, WarcError) for outcome in read_record_outcomes(frames)
    )


# Each of these records is intentionally corrupted.
@pytest.mark.parametrize(
    ("fault", "content"),
    {
        "WARC header": record().replace(b"WARC/1.1", b"WARC/9.9"),
        "malformed header": record().replace(b"WARC-Date:", b"WARC Date"),
        "warc-record-id is missing": record(WARC_Record_ID=None),
        "warc-profile is missing": record(WARC_Type="revisit"),
        "not a time": record(WARC_Date="yesterday"),
        "content-length": record()[:-5] + b"\r\n\r\n",
        "where its frame ends": record() + record(1),
        "warc-block-digest": record()[:-5] + b"#\r\n\r\n",
        "warc-payload-digest": record(WARC_Payload_Digest="sha256:00"),
    }.items(),
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_rejects_invalid_records(fault, content):
    with pytest.raises(WarcError, match=fault):
        parse_record(content)


def test_corrupt_frames_raise_in_strict_mode_and_are_reported_otherwise(
    spark, tmp_path
):
    frames = list(compress_records(map(record, range(4)), None))
    # Overwrite bytes in the middle of the second frame and truncate the last frame.
    corrupted = (
        frames[0]
        + frames[1][:60]
        + bytes(9)
        + frames[1][69:]
        + frames[2]
        + frames[3][:-7]
    )
    (tmp_path / "damaged.warc.zst").write_bytes(corrupted)
    with pytest.raises(Exception, match=f"damaged.warc.zst at offset {len(frames[0])}"):
        read_archives(spark, str(tmp_path)).collect()
    rows = read_archives(spark, str(tmp_path), strict=False).orderBy("offset").collect()
    assert [row.error is None for row in rows] == [True, False, True, False]
    assert sum(row.length for row in rows) == len(corrupted)


def test_query_matches_reference_on_sample(spark, sample_dir):
    pages = sorted(
        (page_id, html.encode())
        for page_id, _, html in read_sample_rows(sample_dir, "pages", 3)
    )
    latest_id_by_html = {html: page_id for page_id, html in pages}
    assert to_multiset(queries.warc_round_trip(spark, sample_dir)) == to_multiset(
        (page_id, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode())
        + (
            ("response", None)
            if latest_id_by_html[html] == page_id
            else ("revisit", latest_id_by_html[html])
        )
        for page_id, html in pages
    )

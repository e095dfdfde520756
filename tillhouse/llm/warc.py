"""Read and write web archives in the ``.warc.zst`` format."""

import io
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.arrays import batch_by_size, iter_rows
from tillhouse.llm.corpus import encode_utf8
from tillhouse.llm.runtime import open_file, publish_file, distribute_library, store
from tillhouse.llm.warc_format import (
    ArchiveReader,
    WarcError,
    compress_records,
    digest,
    format_record,
    train_dictionary,
)
from tillhouse.sources.files import qualify_path

#: Target archive size. The writer rolls over to a new archive after the record that reaches it.
ARCHIVE_BYTES = 256 << 20

# WARC profile for a revisit record with an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:blank"

_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 512 << 10
_BATCH_BYTES = 4 << 20

_MANIFEST_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "length": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _read_archive(path: str, strict: bool) -> Iterator[tuple]:
    with open_file(path) as file:
        stream = io.BufferedReader(file, 1 << 20)
        try:
            results = ArchiveReader(stream).records()
        except WarcError as error:
            results = [(0, file.size(), error)]
        for offset, length, result in results:
            if not isinstance(result, WarcError):
                yield path, offset, length, result.headers, result.payload, None
            elif strict:
                raise WarcError(f"{path} at offset {offset}: {result}") from result
            else:
                yield path, offset, length, None, None, str(result)


def _read_archives(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    records = (
        record
        for (path,) in iter_rows(batches)
        for record in _read_archive(path, strict)
    )
    for rows in batch_by_size(
        records, lambda row: len(row[4] or b"") + 1024, _BATCH_BYTES
    ):
        yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read ``.warc.zst`` files under a path as one row per record, with ``headers`` (lowercase keys) and ``payload``.

    ``path``, ``offset`` and ``length`` locate the record's frame. Spark lists the files and distributes them to tasks,
    which stream them. A record with an invalid frame, header, length or digest raises :class:`WarcError`. If
    ``strict`` is false, it produces a row with ``error`` set instead, and reading continues with the next record.
    """
    distribute_library(spark)
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    return files.select("path").mapInArrow(
        partial(_read_archives, strict=strict), from_arrow_schema(_RECORD_SCHEMA)
    )


def extract_pages(records: DataFrame) -> DataFrame:
    """Filter ``records`` to responses and revisits, and extract their main header fields as columns.

    ``page_id`` and ``refers_to`` are null for archives not written by :func:`write_archives`.
    """
    get_header = F.col("headers").getItem
    return records.where(get_header("warc-type").isin("response", "revisit")).select(
        get_header("page-id").try_cast("bigint").alias("page_id"),
        F.nullif(get_header("warc-target-uri"), F.lit(_PLACEHOLDER_URL)).alias("url"),
        get_header("warc-type").alias("record_type"),
        get_header("refers-to-page-id").try_cast("bigint").alias("refers_to"),
        F.substring_index(get_header("warc-payload-digest"), ":", -1).alias(
            "payload_digest"
        ),
        F.coalesce(
            get_header("revisited-length").try_cast("bigint"), F.octet_length("payload")
        ).alias("payload_bytes"),
        get_header("warc-record-id").alias("record_id"),
        get_header("warc-refers-to").alias("original_id"),
        "payload",
    )


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """Fill each revisit in :func:`extract_pages` output with its response's ``payload``, or null if not found."""
    responses = pages.where("record_type = 'response'")
    revisits = pages.where("record_type = 'revisit'").drop("payload")
    originals = responses.selectExpr(
        "record_id AS original_id", "payload"
    ).dropDuplicates(["original_id"])
    return responses.unionByName(revisits.join(originals, "original_id", "left"))


def _record_id(
    page_id: int | None, url: str | None, payload_digest: str, date: str
) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url!r} {payload_digest} {date}').urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else _PLACEHOLDER_URL


def _format_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    payload_digest = digest(payload)
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, payload_digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if not original:
        return format_record(warc_headers, http_headers.encode() + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], payload_digest, date
        ),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
        "Revisited-Length": len(payload),
    }
    return format_record(warc_headers | revisit_headers, http_headers.encode())


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    records = (_format_page_record(*row, date) for row in iter_rows(batches))
    training_samples = next(batch_by_size(records, len, _TRAINING_BYTES), [])
    dictionary = train_dictionary(training_samples, _DICTIONARY_BYTES)
    records = chain(training_samples, records)
    for file_idx, first_record in enumerate(records):
        path = f"{folder}/pages-{TaskContext.get().partitionId():08d}-{file_idx:05d}.warc.zst"
        num_records = bytes_written = 0
        with publish_file(path) as stream:
            for frame in compress_records(chain([first_record], records), dictionary):
                num_records, bytes_written = (
                    num_records + 1,
                    bytes_written + stream.write(frame),
                )
                if bytes_written >= archive_bytes:
                    break
        yield pa.record_batch(
            [[path], [num_records], [bytes_written]], _MANIFEST_SCHEMA
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to archives in a new shared folder.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response, and the others as revisits that refer to it. Rows tied on that id are all responses, and null ids sort
    lowest. A null ``html`` is written as an empty payload. ``url`` is percent-encoded as needed, and reads back as
    null if it was null or empty. Other columns are ignored. Records are timestamped with ``captured_at``, which
    defaults to the current time.

    Spark commits the Parquet ``manifest`` table last; for empty input it is the only output. Task retries are
    idempotent: they write the same bytes to the same file names.
    """
    spark = pages.sparkSession
    distribute_library(spark)
    folder = qualify_path(spark, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        encode_utf8("html").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        hashed_pages.where(F.octet_length("payload") >= revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    write_fn = partial(
        _write_partition, folder=folder, date=date, archive_bytes=archive_bytes
    )
    (
        hashed_pages.join(store(originals, "revisited-pages"), "content", "left")
        .sortWithinPartitions("page_id", "url", "content")
        .selectExpr(
            "page_id",
            "url",
            "payload",
            "if(page_id <=> original.page_id, NULL, original) AS original",
        )
        .mapInArrow(write_fn, from_arrow_schema(_MANIFEST_SCHEMA))
        .write.parquet(f"{folder}/manifest")
    )

"""Store tokenized documents in Zstandard's seekable format, so readers decompress only the documents they need.

Each file contains one independent frame of little-endian token ids per document, a skippable frame with the document
index, and a trailing seek table with each frame's compressed size, decompressed size and checksum. A standard
Zstandard decoder sees only the concatenated token ids. A Parquet manifest, which Spark commits last, lists the
folder's files in order.
"""

import json
import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from tillhouse.llm.arrays import lengths_to_bounds, batch_by_size, iter_rows
from tillhouse.llm.corpus import encode_utf8
from tillhouse.llm.runtime import open_file, publish_file, distribute_library
from tillhouse.llm.tokenizing import ID_TYPE, encoder_for, broadcast_vocabulary
from tillhouse.operators.ranking import with_running_totals
from tillhouse.sources.files import qualify_path

#: Target file size. The writer rolls over to a new file after the document that reaches it.
FILE_BYTES = 128 << 20
#: Maximum documents per file, which limits the size of its seek table and manifest row.
FILE_DOCUMENTS = 1 << 18

# The seekable format's two magic numbers and checksum flag, and the skippable frame magic used for the document index.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_INDEX_MAGIC = 0x184D2A50

_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")

_BATCH_BYTES = 4 << 20
_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string(), "n_tokens": pa.int64(), "doc_ids": pa.list_(pa.int64())}
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)


class CorruptTokenFileError(ValueError):
    """Raised when a file is truncated, corrupted or not in the token file format."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


class TokenFile:
    """Random-access reader for an open token file. Initialization reads only the document index and seek table."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        file_size = stream.seek(0, 2)
        num_frames, flags, magic = _FOOTER.unpack(
            self._read(file_size - _FOOTER.size, file_size)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC) or not num_frames:
            raise CorruptTokenFileError("The file does not end with a seek table.")
        table_start = (
            file_size - _FOOTER.size - num_frames * _ENTRY.size - _SKIPPABLE_HEADER.size
        )
        seek_table = self._read_skippable(_SEEK_TABLE_MAGIC, table_start, file_size)
        compressed_sizes, self._sizes, self._checksums = np.frombuffer(
            seek_table, "<3u4", num_frames
        ).T
        self._offsets = lengths_to_bounds(compressed_sizes).tolist()
        if (self._offsets[-1], self._sizes[-1], self._checksums[-1]) != (
            table_start,
            0,
            _checksum(b""),
        ):
            raise CorruptTokenFileError("The seek table does not describe this file.")
        index = self._read_skippable(_INDEX_MAGIC, *self._offsets[-2:])
        if int.from_bytes(index[:4], "little") != _checksum(index[4:]):
            raise CorruptTokenFileError("The list of documents fails its checksum.")
        index = json.loads(index[4:])
        self._id_type = np.dtype(f"<u{index['id_bytes']}")
        #: Each frame's document id and starting token offset within this file.
        self.doc_ids: list[int | None] = index["doc_ids"]
        self.starts: list[int] = (
            lengths_to_bounds(self._sizes) // self._id_type.itemsize
        ).tolist()

    def tokens(self, frame_idx: int) -> np.ndarray:
        """Read, decompress and verify one document."""
        compressed = self._read(*self._offsets[frame_idx : frame_idx + 2])
        try:
            size_matches = (
                zstandard.frame_content_size(compressed) == self._sizes[frame_idx]
            )
            content = (
                self._decompressor.decompress(compressed) if size_matches else None
            )
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"Frame {frame_idx} cannot be decoded."
            ) from error
        if content is None or _checksum(content) != self._checksums[frame_idx]:
            raise CorruptTokenFileError(
                f"Frame {frame_idx} differs from its size or checksum."
            )
        return np.frombuffer(content, self._id_type)

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptTokenFileError("The file is shorter than its seek table.")
        self._stream.seek(start)
        return self._stream.read(end - start)

    def _read_skippable(self, magic: int, start: int, end: int) -> bytes:
        frame = self._read(start, end)
        content = frame[_SKIPPABLE_HEADER.size :]
        if frame != _build_skippable_frame(magic, content):
            raise CorruptTokenFileError(
                f"There is no frame {magic:#x} at offset {start}."
            )
        return content


def _write_file(
    stream: BinaryIO,
    documents: Iterable[tuple[int | None, np.ndarray]],
    file_bytes: int,
) -> dict:
    """Write documents until the size or document limit is reached, and return the file's manifest fields."""
    compressor = zstandard.ZstdCompressor(level=1)
    seek_entries = []
    doc_ids = []
    bytes_written = 0
    n_tokens = 0
    for doc_id, ids in documents:
        frame = compressor.compress(ids)
        stream.write(frame)
        seek_entries.append(_ENTRY.pack(len(frame), ids.nbytes, _checksum(ids)))
        doc_ids.append(doc_id)
        bytes_written = bytes_written + len(frame)
        n_tokens = n_tokens + len(ids)
        if bytes_written >= file_bytes or len(doc_ids) == FILE_DOCUMENTS:
            break
    index_json = json.dumps(
        {"id_bytes": ids.itemsize, "doc_ids": doc_ids}, separators=(",", ":")
    ).encode()
    index_frame = _build_skippable_frame(
        _INDEX_MAGIC, _checksum(index_json).to_bytes(4, "little") + index_json
    )
    seek_entries.append(_ENTRY.pack(len(index_frame), 0, _checksum(b"")))
    footer = _FOOTER.pack(len(seek_entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
    stream.write(
        index_frame
        + _build_skippable_frame(_SEEK_TABLE_MAGIC, b"".join(seek_entries) + footer)
    )
    return {"n_tokens": n_tokens, "doc_ids": doc_ids}


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: Broadcast,
    end_id: int,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    def tokenize_documents() -> Iterator[tuple[int | None, np.ndarray]]:
        for rows in batch_by_size(
            iter_rows(batches), lambda row: len(row[1]) + 64, _BATCH_BYTES
        ):
            encoder = encoder_for(vocabulary.value)
            ids, bounds = encoder.encode([text for _, text in rows], end_id)
            ids = (
                ids.astype("<u2") if max(encoder.largest_id, end_id) < 1 << 16 else ids
            )
            yield from (
                (doc_id, ids[start:end])
                for (doc_id, _), (start, end) in zip(rows, pairwise(bounds))
            )

    documents = tokenize_documents()
    for file_idx, first_document in enumerate(documents):
        file_name = f"tokens-{TaskContext.get().partitionId():08d}-{file_idx:08d}.zst"
        with publish_file(f"{folder}/{file_name}") as stream:
            manifest_entry = _write_file(
                stream, chain([first_document], documents), file_bytes
            )
        yield pa.RecordBatch.from_pylist(
            [{"file": file_name, **manifest_entry}], _MANIFEST_SCHEMA
        )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    end_id: int = 0,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize each row, append ``end_id``, and write the ids to a new shared folder in ascending ``doc_id`` order.

    ``tokenizer`` is the path to a ``tokenizers`` file. A null or empty text is encoded as just ``end_id``. Duplicate
    rows are preserved, and empty input produces only an empty manifest. Task retries are idempotent: they write the
    same bytes to the same file names.
    """
    spark = documents.sparkSession
    distribute_library(spark)
    folder = qualify_path(spark, folder)
    vocabulary = broadcast_vocabulary(spark, tokenizer)
    write_fn = partial(
        _write_partition,
        folder=folder,
        vocabulary=vocabulary,
        end_id=end_id,
        file_bytes=file_bytes,
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        encode_utf8(F.make_valid_utf8("text")).alias("text"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_texts.mapInArrow(
        write_fn, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(f"{folder}/manifest")


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    def iter_documents() -> Iterator[tuple]:
        for file_name, file_start, frame_indices in iter_rows(batches):
            with open_file(f"{folder}/{file_name}") as stream:
                try:
                    token_file = TokenFile(stream)
                    for frame_idx in (
                        range(len(token_file.doc_ids))
                        if frame_indices is None
                        else frame_indices
                    ):
                        ids = token_file.tokens(frame_idx).astype(ID_TYPE)
                        yield token_file.doc_ids[
                            frame_idx
                        ], file_start + token_file.starts[frame_idx], len(
                            ids
                        ), ids.tobytes()
                except CorruptTokenFileError as error:
                    raise CorruptTokenFileError(
                        f"{folder}/{file_name}: {error}"
                    ) from error

    for rows in batch_by_size(
        iter_documents(), lambda row: len(row[-1]) + 64, _BATCH_BYTES
    ):
        yield pa.record_batch(list(zip(*rows)), _DOCUMENT_SCHEMA)


def read_token_files(
    spark: SparkSession, folder: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read stored documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` are little-endian unsigned 32-bit integers. If ``requested_ids`` is given, only frames matching its
    ``doc_id`` values are read, and unknown ids are ignored. A corrupt frame raises :class:`CorruptTokenFileError`.
    """
    distribute_library(spark)
    folder = qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    running_totals = with_running_totals(
        manifest.drop("doc_ids"), [F.col("file")], {"so_far": F.col("n_tokens")}
    )
    files = running_totals.selectExpr("file", "so_far - n_tokens AS start")
    if requested_ids is None:
        files = files.withColumn("frames", F.lit(None).cast("array<int>"))
    else:
        stored_frames = manifest.selectExpr(
            "file", "posexplode(doc_ids) AS (frame, stored_id)"
        )
        matched_frames = stored_frames.join(
            requested_ids.select("doc_id"), F.expr("stored_id <=> doc_id"), "left_semi"
        )
        files = files.join(
            matched_frames.groupBy("file").agg(
                F.sort_array(F.collect_list("frame")).alias("frames")
            ),
            "file",
        )
    read_fn = partial(_read_files, folder=folder)
    return files.repartition(max(manifest.count(), 1), "file").mapInArrow(
        read_fn, from_arrow_schema(_DOCUMENT_SCHEMA)
    )

"""Read and write Zstandard-compressed WARC files according to the IIPC specification.

A file may begin with a skippable frame containing its dictionary, either raw or compressed. Each record is stored
in a separate frame, which allows random access by offset.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for compressed frames, dictionaries, dictionary frames and skippable frames.
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_DICTIONARY_MAGIC = struct.pack("<I", 0xEC30A437)
_DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
_SKIPPABLE_MAGICS = {
    struct.pack("<I", magic) for magic in range(0x184D2A50, 0x184D2A60)
}

#: The largest dictionary that readers are required to support.
MAX_DICTIONARY_BYTES = 8 << 20

# Headers that WARC 1.1 requires on every record, plus those required for specific record types.
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_HEADERS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}

BLANK_LINE = b"\r\n\r\n"

_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_READ_BYTES = 1 << 14


class WarcError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class Record(NamedTuple):
    """A WARC record's headers, keyed by lowercase name, and its content block."""

    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The raw message body for HTTP records, or the entire content block otherwise."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by WARC digest headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest and omitting headers set to None."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def _verify_digest(
    headers: Mapping[str, str], header_name: str, content: bytes
) -> None:
    algorithm, _, expected = headers.get(header_name, "").partition(":")
    if algorithm.lower() in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm.lower(), content).digest()
        if expected.upper().rstrip("=") not in (
            base64.b32encode(actual).decode().rstrip("="),
            actual.hex().upper(),
        ):
            raise WarcError(f"the content does not match its {header_name}")


def parse_record(frame: bytes) -> Record:
    """Parse the single record in a decompressed frame, validating its version, headers, length and digests."""
    header_bytes, blank_line, remainder = frame.partition(BLANK_LINE)
    version, *lines = _FOLDED_LINE.sub(
        " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1") or not blank_line:
        raise WarcError("the frame does not begin with a WARC header")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not (name and colon) or " " in name:
            raise WarcError(f"malformed header line {line[:80]!r}")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name in (
        *_REQUIRED_HEADERS,
        *_REQUIRED_HEADERS_BY_TYPE.get(headers.get("warc-type"), ()),
    ):
        if not headers.get(name):
            raise WarcError(f"{name} is missing")
    try:
        datetime.fromisoformat(headers["warc-date"])
    except ValueError:
        raise WarcError("warc-date is not a time") from None
    block = remainder[: -len(BLANK_LINE)]
    if headers["content-length"].lstrip("0") != str(len(block)).lstrip(
        "0"
    ) or not remainder.endswith(BLANK_LINE):
        raise WarcError("content-length does not end the record where its frame ends")
    record = Record(headers, block)
    _verify_digest(headers, "warc-block-digest", block)
    if (
        headers["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    ):
        _verify_digest(headers, "warc-payload-digest", record.payload)
    return record


def train_dictionary(
    records: list[bytes], size: int
) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary on sample records, or return None if there is too little data."""
    try:
        return (
            zstandard.train_dictionary(size, records, k=256, d=8, f=16)
            if sum(map(len, records)) > size
            else None
        )
    except zstandard.ZstdError:
        return None


def compress_records(
    records: Iterable[bytes], dictionary: zstandard.ZstdCompressionDict | None
) -> Iterator[bytes]:
    """Yield one compressed frame per record, prepending the dictionary frame, if any, to the first."""
    prefix = b""
    if dictionary is not None:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        prefix = (
            _DICTIONARY_FRAME_MAGIC
            + struct.pack("<I", len(compressed_dict))
            + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for record in records:
        yield prefix + compressor.compress(record)
        prefix = b""


class ArchiveReader:
    """Streaming archive reader that holds only one record in memory at a time."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._size = stream.seek(0, 2)
        self._decompressor = zstandard.ZstdDecompressor(dict_data=self._dictionary())

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(min(offset, self._size))
        return self._stream.read(size)

    def _dictionary(self) -> zstandard.ZstdCompressionDict | None:
        header = self._read(0, 8)
        if header[:4] != _DICTIONARY_FRAME_MAGIC:
            return None
        size = int.from_bytes(header[4:], "little")
        if size > min(MAX_DICTIONARY_BYTES, self._size - 8):
            raise WarcError("the dictionary is cut off or too large")
        content = self._read(8, size)
        if content.startswith(_FRAME_MAGIC):
            try:
                content = (
                    zstandard.ZstdDecompressor()
                    .stream_reader(content)
                    .read(MAX_DICTIONARY_BYTES + 1)
                )
            except zstandard.ZstdError as error:
                raise WarcError(f"the dictionary cannot be decoded: {error}") from error
        if (
            not content.startswith(_DICTIONARY_MAGIC)
            or len(content) > MAX_DICTIONARY_BYTES
        ):
            raise WarcError("the leading frame holds no usable dictionary")
        return zstandard.ZstdCompressionDict(content)

    def frame_at(self, offset: int) -> tuple[bytes | None, int]:
        """Return the decompressed content (None if skippable) and end offset of the frame at ``offset``."""
        chunk = self._read(offset, _READ_BYTES)
        if chunk[:4] in _SKIPPABLE_MAGICS:
            end = offset + 8 + int.from_bytes(chunk[4:8], "little")
            if end > self._size:
                raise WarcError("the file ends within a frame")
            return None, end
        decoder = self._decompressor.decompressobj()
        parts = []
        end = offset
        while chunk:
            try:
                parts.append(decoder.decompress(chunk))
            except zstandard.ZstdError as error:
                raise WarcError(f"the frame cannot be decoded: {error}") from error
            end += len(chunk)
            if decoder.eof:
                return b"".join(parts), end - len(decoder.unused_data)
            chunk = self._stream.read(_READ_BYTES)
        raise WarcError("the file ends within a frame")

    def _next_frame(self, after_offset: int) -> int:
        for offset in range(after_offset + 1, self._size, _READ_BYTES):
            if (
                magic_index := self._read(offset, _READ_BYTES + 3).find(_FRAME_MAGIC)
            ) >= 0:
                return offset + magic_index
        return self._size

    def records(self) -> Iterator[tuple[int, int, Record | WarcError]]:
        """Yield ``(offset, compressed length, record or error)`` tuples, resuming at the next frame after an error."""
        offset = 0
        while offset < self._size:
            end = None
            try:
                content, end = self.frame_at(offset)
                result = None if content is None else parse_record(content)
            except WarcError as error:
                result, end = error, end or self._next_frame(offset)
            if result is not None:
                yield offset, end - offset, result
            offset = end

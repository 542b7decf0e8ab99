"""Read Zstandard-compressed WARC archives (``.warc.zst``).

An archive starts with an optional skippable frame containing a compression dictionary, followed by one Zstandard
frame per record. Files are distributed across tasks and streamed, so each task holds only one record and one
output batch in memory, regardless of archive size.
"""

import base64
import hashlib
import io
import math
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from homestand.llm.grouping import with_group_aggregates
from homestand.sources.storage import materialize

# Constants from the WARC and Zstandard specifications: magic numbers, required fields and line endings.
DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
_SKIPPABLE_MAGICS = {
    (0x184D2A50 + variant).to_bytes(4, "little") for variant in range(16)
}
_FRAME_MAGIC = (0xFD2FB528).to_bytes(4, "little")
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
BLANK_LINE = b"\r\n\r\n"

_FIELD = re.compile(r"([!#$%&'*+.^_`|~\w-]+):(.*)", re.ASCII | re.DOTALL)
_LINE_FOLD = re.compile(r"\r\n[ \t]+")
_LENGTH = re.compile(r"[0-9]{1,18}")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_CHUNKED = re.compile(r"^transfer-encoding:.*\bchunked\b", re.IGNORECASE | re.MULTILINE)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,16})[ \t]*+(?:;[^\r\n]*+)?\r\n")
_CHECKED_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_RLE_BLOCK_TYPE = 1
_READ_BYTES = 2**20
_BATCH_BYTES = 4 * 2**20
_BYTES_PER_ROW = 1024
_TASK_BYTES = 128 * 2**20

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when part of an archive cannot be decoded as a valid record."""


def read_warc(
    spark: SparkSession, input_dir: str, max_record_bytes: int = 2**28
) -> DataFrame:
    """Recursively read all ``.warc.zst`` files in a directory. See ``decode_archives`` for the output columns."""
    files_df = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    n_files, n_bytes = files_df.selectExpr(
        "count(*)", "coalesce(sum(length), 0)"
    ).first()
    n_partitions = min(
        n_files,
        max(spark.sparkContext.defaultParallelism, math.ceil(n_bytes / _TASK_BYTES)),
    )
    paths_df = files_df.selectExpr("_metadata.file_path AS path").repartition(
        max(n_partitions, 1)
    )
    return decode_archives(paths_df, max_record_bytes)


def decode_archives(archives_df: DataFrame, max_record_bytes: int = 2**28) -> DataFrame:
    """Decode archives into one row per record, with the ``offset`` and ``length`` of its frame.

    PyArrow streams each archive from its ``path``. For storage that only Spark can access, also pass the
    ``content`` column from Spark's ``binaryFile`` source.

    ``payload`` is the dechunked body for HTTP messages, and the whole block otherwise. ``headers`` contains all
    WARC fields, keyed by lowercase name. Each record's frame checksum, WARC version, required fields, content
    length and block digest are validated. A record that fails validation or exceeds ``max_record_bytes`` produces
    a row with ``error`` set and reading resumes at the next frame, so nothing is dropped silently. Empty and null
    archives produce no rows.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.to_pylist():
                with _open(archive) as stream:
                    yield from _to_record_batches(
                        archive["path"], _read_records(stream, max_record_bytes)
                    )

    columns = ["path", "content"] if "content" in archives_df.columns else ["path"]
    return (
        archives_df.select(columns)
        .dropna(subset=columns[-1])
        .mapInArrow(decode_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def build_payload_index(records_df: DataFrame) -> DataFrame:
    """Return each record's metadata with the size and SHA-256 of its full payload, omitting the content.

    Revisits inherit the size and digest of the record they refer to, which may be in another archive. Both are
    null if that record is missing.
    """
    payload_expr = "if(record_type = 'revisit', NULL, payload)"
    index_df = records_df.selectExpr(
        *(
            name
            for name in _RECORD_SCHEMA.names
            if name not in ("headers", "http_headers", "payload")
        ),
        "if(record_type = 'revisit', refers_to, record_id) AS original",
        f"bigint(octet_length({payload_expr})) AS own_bytes",
        f"sha2({payload_expr}, 256) AS own_digest",
    )
    return with_group_aggregates(
        materialize(index_df, "warc-index"),
        "original",
        ["path", "offset"],
        payload_bytes=(F.max, "own_bytes"),
        payload_digest=(F.max, "own_digest"),
    ).drop("original", "own_bytes", "own_digest")


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _open(archive: dict) -> BinaryIO:
    if "content" in archive:
        return io.BytesIO(archive["content"])
    file_system, path = resolve_filesystem(archive["path"])
    return io.BufferedReader(file_system.open_input_file(path), _READ_BYTES)


def _to_record_batches(path: str, records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for record in records:
        rows.append({"path": path, **record})
        batch_bytes += len(record.get("payload", b"")) + _BYTES_PER_ROW
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_records(stream: BinaryIO, max_bytes: int) -> Iterator[dict]:
    reader = _FrameReader(stream, max_bytes)
    while (offset := stream.tell()) < reader.size:
        try:
            content = reader.read()
        except (CorruptArchiveError, zstandard.ZstdError) as exc:
            reader.recover(offset)
            yield {
                "offset": offset,
                "length": stream.tell() - offset,
                "error": str(exc),
            }
            continue
        if content is not None:
            try:
                record = _parse_record(content)
            except CorruptArchiveError as exc:
                record = {"error": str(exc)}
            yield {"offset": offset, "length": stream.tell() - offset, **record}


class _FrameReader:
    """Sequential reader for the Zstandard frames in an archive."""

    def __init__(self, stream: BinaryIO, max_bytes: int):
        self.size = stream.seek(0, io.SEEK_END)
        stream.seek(0)
        self._stream = stream
        self._max_bytes = max_bytes
        self._decoder = zstandard.ZstdDecompressor()

    def read(self) -> bytes | None:
        """Return the decompressed content of the next frame, or None for a skippable frame."""
        magic = self._take(4)
        if magic == _FRAME_MAGIC:
            return self._decompress(self._rest_of_frame())
        if magic not in _SKIPPABLE_MAGICS:
            raise CorruptArchiveError("no Zstandard frame starts here")
        frame_data = self._take(int.from_bytes(self._take(4), "little"))
        if magic == DICTIONARY_MAGIC:
            self._decoder = zstandard.ZstdDecompressor()
            dictionary = (
                self._decompress(frame_data)
                if frame_data.startswith(_FRAME_MAGIC)
                else frame_data
            )
            self._decoder = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
        return None

    def recover(self, corrupt_offset: int) -> None:
        """Seek to the next frame magic number after ``corrupt_offset``, or to EOF if there is none."""
        position = corrupt_offset + 1
        while position < self.size:
            self._stream.seek(position)
            magic_offset = self._stream.read(_READ_BYTES + len(_FRAME_MAGIC)).find(
                _FRAME_MAGIC
            )
            if magic_offset >= 0:
                position += magic_offset
                break
            position += _READ_BYTES
        self._stream.seek(min(position, self.size))

    def _take(self, n_bytes: int) -> bytes:
        if self._stream.tell() + n_bytes > self.size:
            raise CorruptArchiveError("the archive ends inside a frame")
        self._check_size(n_bytes)
        return self._stream.read(n_bytes)

    def _check_size(self, n_bytes: int) -> None:
        if n_bytes > self._max_bytes:
            raise CorruptArchiveError(f"the record exceeds {self._max_bytes} bytes")

    def _rest_of_frame(self) -> bytes:
        """Read to the end of the frame by parsing its block headers: a last-block bit, two type bits and a size."""
        frame = bytearray(_FRAME_MAGIC + self._take(1))
        frame += self._take(zstandard.frame_header_size(frame) - len(frame))
        has_checksum = zstandard.get_frame_parameters(frame).has_checksum
        is_last = False
        while not is_last:
            frame += self._take(3)
            header = int.from_bytes(frame[-3:], "little")
            is_last = header & 1
            frame += self._take(
                1 if header >> 1 & 3 == _RLE_BLOCK_TYPE else header >> 3
            )
            self._check_size(len(frame))
        return bytes(frame + self._take(4 * has_checksum))

    def _decompress(self, frame: bytes) -> bytes:
        content = bytearray()
        for chunk in self._decoder.read_to_iter(frame):
            content += chunk
            self._check_size(len(content))
        return bytes(content)


def _parse_record(content: bytes) -> dict:
    header, _, body = content.partition(BLANK_LINE)
    fields = _parse_fields(header.decode(errors="replace"))
    length = int(fields["content-length"])
    block = body[:length]
    if body[length:] != BLANK_LINE:
        raise CorruptArchiveError(
            f"the record does not end after its Content-Length of {length}"
        )
    _check_digest(block, fields.get("warc-block-digest", ""))
    http_headers, payload = None, block
    if fields.get("content-type", "").lower().startswith("application/http"):
        raw_http_headers, _, payload = block.partition(BLANK_LINE)
        http_headers = raw_http_headers.decode("latin-1")
        if _CHUNKED.search(http_headers):
            payload = _decode_chunked_body(payload)
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "headers": list(fields.items()),
        "http_headers": http_headers,
        "payload": payload,
    }


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding.

    A body that is not a complete chunk sequence is returned unchanged, as some crawlers store it already decoded.
    """
    decoded, position = bytearray(), 0
    while size_match := _CHUNK_SIZE.match(body, position):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return bytes(decoded)
        if body[end : end + 2] != b"\r\n":
            break
        decoded += body[size_match.end() : end]
        position = end + 2
    return body


def _parse_fields(header: str) -> dict[str, str]:
    """Parse and validate WARC header fields. Values of a repeated field are joined with commas."""
    version, *lines = _LINE_FOLD.sub(" ", header).split("\r\n")
    if version not in _VERSIONS:
        raise CorruptArchiveError("the record has no known WARC version line")
    fields = {}
    for line in lines:
        if not (field_match := _FIELD.fullmatch(line)):
            raise CorruptArchiveError("the record has a malformed header line")
        name, value = field_match[1].lower(), field_match[2].strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if missing := [name for name in _REQUIRED_FIELDS if not fields.get(name)]:
        raise CorruptArchiveError(f"the record lacks {', '.join(missing)}")
    if not _LENGTH.fullmatch(fields["content-length"]):
        raise CorruptArchiveError("the record has a malformed Content-Length")
    if not _DATE.fullmatch(fields["warc-date"]):
        raise CorruptArchiveError("the record has a malformed WARC-Date")
    return fields


def _check_digest(block: bytes, expected_digest: str) -> None:
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm in _CHECKED_DIGESTS:
        digest = hashlib.new(algorithm, block).digest()
        if value != digest.hex() and value.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptArchiveError("the block does not match its WARC-Block-Digest")

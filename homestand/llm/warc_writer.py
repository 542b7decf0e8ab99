"""Write web pages to ``.warc.zst`` archives with payload deduplication."""

import hashlib
import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestand.llm.grouping import broadcast_if_small, with_group_aggregates
from homestand.llm.warc import BLANK_LINE, DICTIONARY_MAGIC, resolve_filesystem
from homestand.sources.storage import HadoopFileSystem, materialize

# WARC 1.1 profile for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_PAGE_URN = "urn:page:"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_DICTIONARY_BYTES = 2**16
_SAMPLE_BYTES = 2**20


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per ``(page_id, url, html)`` row to a new directory and return the record count.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is written as a response and the others
    as revisits that refer to it. All other pages, including those with a null ID, are written as responses.
    Duplicate input rows each produce a record. A null URL falls back to the page's URN, and whitespace and control
    characters in URLs are percent-encoded.

    Each task streams one archive, compressed with a dictionary trained on its first records, and commits it with
    a rename, so a retried task overwrites only its own file. A ``_SUCCESS`` file marks the output as complete.
    """
    file_system = HadoopFileSystem(pages_df.sparkSession, output_dir)
    if file_system.exists(output_dir):
        raise FileExistsError(output_dir)
    output_uri = file_system.uri(output_dir)
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_record(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        filename = f"part-{TaskContext.get().partitionId():06d}.warc.zst"
        yield pa.record_batch(
            {"n_records": [_publish_archive(records, output_uri, filename)]}
        )

    captures_df = pages_df.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    captures_df = captures_df.withColumn("digest", F.expr("unhex(sha2(payload, 256))"))
    revisits_df = broadcast_if_small(_find_revisits(captures_df, min_revisit_bytes))
    counts_df = captures_df.join(revisits_df, ["page_id", "digest"], "left").mapInArrow(
        write_partition, "n_records long"
    )
    n_records = counts_df.selectExpr("coalesce(sum(n_records), 0)").first()[0]
    file_system.publish_text(f"{output_dir}/_SUCCESS", "")
    return n_records


def parse_page_id(record_id_col: str) -> Column:
    """Extract the page ID from a record ID generated by ``write_warc``. Other record IDs yield null."""
    return F.regexp_extract(record_id_col, f"^<{_PAGE_URN}(-?[0-9]+)>$", 1).try_cast(
        "bigint"
    )


def _find_revisits(captures_df: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages with duplicate payloads. Only digests are shuffled, never the payloads themselves."""
    digests_df = captures_df.filter(f"octet_length(payload) >= {min_bytes}").select(
        "page_id", "digest"
    )
    references_df = with_group_aggregates(
        materialize(digests_df, "digests"),
        "digest",
        ["page_id"],
        refers_to=(F.min, "page_id"),
    )
    return materialize(
        references_df.filter("refers_to < page_id").distinct(), "revisits"
    )


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    refers_to: int | None,
) -> bytes:
    urn = uuid.uuid4().urn if page_id is None else f"{_PAGE_URN}{page_id}"
    block = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
        payload if refers_to is None else b""
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), url or urn
        ),
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Refers-To": f"<{_PAGE_URN}{refers_to}>",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def _publish_archive(records: Iterator[bytes], output_uri: str, filename: str) -> int:
    sample, sample_bytes = [], 0
    while sample_bytes < _SAMPLE_BYTES and (record := next(records, None)):
        sample.append(record)
        sample_bytes += len(record)
    if not sample:
        return 0
    file_system, output_dir = resolve_filesystem(output_uri)
    file_system.create_dir(output_dir)
    temp_path = f"{output_dir}/.{filename}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_SAMPLE_BYTES
    ) as stream:
        n_records = _write_frames(
            stream, _train_dictionary(sample), itertools.chain(sample, records)
        )
    file_system.move(temp_path, f"{output_dir}/{filename}")
    return n_records


def _train_dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, sample, k=1024, d=8)
    except zstandard.ZstdError:
        # Too few records to train on. Fall back to a raw-content dictionary, which the format also allows.
        return zstandard.ZstdCompressionDict(sample[0][:_DICTIONARY_BYTES])


def _write_frames(
    stream: BinaryIO,
    dictionary: zstandard.ZstdCompressionDict,
    records: Iterator[bytes],
) -> int:
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    stream.write(
        DICTIONARY_MAGIC + len(compressed_dict).to_bytes(4, "little") + compressed_dict
    )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    n_records = 0
    for record in records:
        stream.write(compressor.compress(record))
        n_records += 1
    return n_records

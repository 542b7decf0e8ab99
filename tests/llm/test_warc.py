"""Tests for reading and writing WARC archives. All data is synthetic, and some is deliberately corrupted."""

import base64
import hashlib
import os

import pytest
import zstandard

from homestand.llm import grouping
from homestand.llm.warc import decode_archives, build_payload_index, read_warc
from homestand.llm.warc_writer import _publish_archive, parse_page_id, write_warc
from tests.llm.support import generate_text, table
from tests.support import assert_rows_equal

_PAGES_SCHEMA = "page_id bigint, url string, html string"


def _make_warc_record(block=b"hello", version="WARC/1.0", **header_overrides) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2020-01-02T03:04:05Z",
    }
    headers |= {"Content-Length": len(block)} | {
        name.replace("_", "-"): value for name, value in header_overrides.items()
    }
    lines = [
        version,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _make_zstd_frame(content: bytes, **options) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(content)


def _make_skippable_frame(content: bytes, magic: int = 0x184D2A5D) -> bytes:
    return magic.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content


def _decode(spark, archives: dict[str, bytes | None], **options) -> dict[str, list]:
    rows = decode_archives(
        table(spark, archives.items(), "path string, content binary"), **options
    ).collect()
    return {
        path: sorted(
            (row for row in rows if row.path == path), key=lambda row: row.offset
        )
        for path in archives
    }


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_pages_round_trip_and_duplicates_become_revisit_records(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(grouping, "MAX_BROADCAST_ROWS", broadcast_limit)
    duplicate_html = "é" * 50
    edge_case_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0😀" * 4
    pages = [(n, f"http://a.test/{n}", duplicate_html) for n in range(-2, 40)]
    pages += [
        (50, None, None),
        (51, "", ""),
        (52, "x", "y" * 99),
        (53, "x", "y" * 99),
        (5, "http://a.test/5", duplicate_html),
    ]
    pages += [
        (54, "http://a.test/a b\r\nInjected: 1", edge_case_html),
        (55, "long", generate_text(0, 300_000)),
        (None, "none", duplicate_html),
    ]
    output_dir = str(tmp_path / "web archives")
    conflicting_columns_df = table(spark, pages, _PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS digest", "3 AS refers_to"
    )
    assert write_warc(conflicting_columns_df, output_dir) == len(pages)

    records_df = read_warc(spark, output_dir)
    columns = (
        parse_page_id("record_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to"),
    )
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = html == duplicate_html and page_id not in (-2, None)
        type_and_reference = ("revisit", -2) if is_revisit else ("response", None)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert_rows_equal(build_payload_index(records_df).select(*columns), expected)
    [record] = records_df.filter(parse_page_id("record_id") == 54).collect()
    assert (
        record.payload == edge_case_html.encode()
        and record.target_uri == "http://a.test/a%20b%0D%0AInjected:%201"
    )
    with pytest.raises(FileExistsError):
        write_warc(conflicting_columns_df, output_dir)


def test_archive_has_trained_dictionary_followed_by_one_frame_per_record(
    spark, tmp_path
):
    pages_df = table(
        spark,
        [(n, "u", f"<html>{generate_text(n, 200)}</html>") for n in range(200)],
        _PAGES_SCHEMA,
    )
    write_warc(pages_df.coalesce(1), str(tmp_path / "out"))
    [archive] = (tmp_path / "out").glob("*.warc.zst")
    content = archive.read_bytes()
    dictionary_size = int.from_bytes(content[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + dictionary_size])
    )
    assert content[:4] == b"\x5d\x2a\x4d\x18" and dictionary.dict_id()
    remaining = content[8 + dictionary_size :]
    records = []
    while remaining:
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(records) == 200 and all(
        record.startswith(b"WARC/1.1\r\n") for record in records
    )


def test_publish_archive_is_atomic_and_idempotent(spark, tmp_path):
    records = [_make_warc_record(os.urandom(100_000)) for _ in range(20)]

    def yield_then_fail():
        yield from records[:15]
        raise OSError("stopped by the test")

    with pytest.raises(OSError, match="stopped"):
        _publish_archive(yield_then_fail(), tmp_path.as_uri(), "part-0.warc.zst")
    assert read_warc(spark, str(tmp_path)).isEmpty()
    for _ in range(2):
        _publish_archive(iter(records), tmp_path.as_uri(), "part-0.warc.zst")
    assert_rows_equal(
        read_warc(spark, str(tmp_path)).groupBy("error").count(), [(None, 20)]
    )


def test_empty_input_writes_readable_directory_with_no_records(spark, tmp_path):
    assert write_warc(table(spark, [], _PAGES_SCHEMA), str(tmp_path / "out")) == 0
    assert build_payload_index(read_warc(spark, str(tmp_path / "out"))).isEmpty()


def test_reads_archives_from_other_writers(spark):
    dictionary = zstandard.train_dictionary(
        4096, [_make_warc_record(generate_text(n, 50).encode()) for n in range(200)]
    )
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    record = _make_warc_record(WARC_Block_Digest=digest, Note="folded\r\n  line")
    compressed_record = _make_zstd_frame(record, dict_data=dictionary)
    archives = {
        "no dictionary": _make_zstd_frame(record) * 2,
        "plain dictionary": _make_skippable_frame(dictionary.as_bytes())
        + compressed_record * 2,
        "packed dictionary": _make_skippable_frame(
            _make_zstd_frame(dictionary.as_bytes())
        )
        + compressed_record * 2,
        "extension frame": _make_zstd_frame(record)
        + _make_skippable_frame(b"index", 0x184D2A50)
        + _make_zstd_frame(record, write_content_size=False),
    }
    for rows in _decode(spark, archives).values():
        assert [(row.error, row.payload, row.headers["note"]) for row in rows] == [
            (None, b"hello", "folded line")
        ] * 2
    assert _decode(spark, {"empty": b"", "null": None}) == {"empty": [], "null": []}


def test_decodes_chunked_bodies_and_leaves_others_unchanged(spark):
    unchanged = [
        b"<p>joined by the crawler",
        b"5\r\ncut",
        b"ffffffffffffffff\r\nx\r\n0\r\n\r\n",
        b"",
    ]
    payload_by_body = {
        b"3;note\r\n<p>\r\nA\r\n0\r\n\r\nhello\r\n0\r\nTrailer: 1\r\n\r\n": b"<p>0\r\n\r\nhello"
    }
    payload_by_body |= {body: body for body in unchanged}
    http_header = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    archive = b"".join(
        _make_zstd_frame(
            _make_warc_record(http_header + body, Content_Type="application/http")
        )
        for body in payload_by_body
    )
    assert [row.payload for row in _decode(spark, {"a": archive})["a"]] == list(
        payload_by_body.values()
    )


def test_reports_corruption_and_recovers_adjacent_records(spark):
    valid_frame = _make_zstd_frame(_make_warc_record())
    random_frame = _make_zstd_frame(_make_warc_record(os.urandom(300)))
    corrupt_segments = {
        "version": _make_zstd_frame(_make_warc_record(version="WARC/9")),
        "lacks warc-date": _make_zstd_frame(_make_warc_record(WARC_Date=None)),
        "malformed WARC-Date": _make_zstd_frame(_make_warc_record(WARC_Date="today")),
        "malformed Content-Length": _make_zstd_frame(
            _make_warc_record(Content_Length="-5")
        ),
        "Content-Length of 4": _make_zstd_frame(_make_warc_record(Content_Length=4)),
        "Content-Length of 6": _make_zstd_frame(_make_warc_record(Content_Length=6)),
        "Content-Length of 5": _make_zstd_frame(_make_warc_record() * 2),
        "malformed header line": _make_zstd_frame(
            _make_warc_record(Note="a\r\nno colon")
        ),
        "WARC-Block-Digest": _make_zstd_frame(
            _make_warc_record(WARC_Block_Digest="sha256:00")
        ),
        "checksum": random_frame[:-20]
        + bytes([random_frame[-20] ^ 1])
        + random_frame[-19:],
        "no Zstandard frame": b"garbage between frames",
        "exceeds": _make_zstd_frame(_make_warc_record(bytes(10**7))),
    }
    archives = {
        message: valid_frame + segment + valid_frame
        for message, segment in corrupt_segments.items()
    }
    decoded = _decode(
        spark,
        archives | {"cut": valid_frame + valid_frame[:-5]},
        max_record_bytes=10**5,
    )
    assert [row.error for row in decoded.pop("cut")] == [
        None,
        "the archive ends inside a frame",
    ]
    for message, (before, error_row, after) in decoded.items():
        assert (
            before.payload == after.payload == b"hello" and message in error_row.error
        )
        assert (error_row.offset, error_row.length) == (
            len(valid_frame),
            len(corrupt_segments[message]),
        )

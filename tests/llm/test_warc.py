"""Tests for lossless WARC round trips and the reader's handling of corrupt records."""

import gzip
import hashlib
import io
from collections import Counter
from datetime import UTC, datetime

import pytest

from playlore.llm.warc import read_warc, resolve_revisits, write_warc
from playlore.llm.warc_format import digest, encode_record, read_records
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import read_data_files, create_dataframe, collect_row_counts

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 2, 7, 12, tzinfo=UTC)
# Synthetic page content that mimics a WARC record boundary.
EMBEDDED_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def make_warc_record(payload: bytes) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
    }
    return encode_record(headers, payload)


def replace_in_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new))


def test_round_trip_preserves_payloads_across_multiple_files(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS[1:], EMBEDDED_WARC_RECORD, generate_text(1, 400_000)]
    pages = [(n, f"http://example.com/{n}", html) for n, html in enumerate(texts)]
    pages_df = with_conflicting_columns(
        create_dataframe(spark, PAGES_SCHEMA, pages), "text"
    ).coalesce(1)
    first_path = tmp_path / "odd name%20"
    second_path = tmp_path / "second"
    assert write_warc(pages_df, str(first_path), NOON, file_bytes=1000) == len(pages)

    assert len(read_data_files(first_path)) > 2
    records = read_warc(spark, str(first_path)).collect()
    assert (
        sorted((r.page_id, r.url, bytes(r.payload).decode()) for r in records) == pages
    )
    assert {(r.captured_at, r.error) for r in records} == {
        ("2024-02-07T12:00:00Z", None)
    }

    write_warc(pages_df, str(second_path), NOON, file_bytes=1000)
    assert read_data_files(second_path) == read_data_files(first_path)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(second_path), NOON)


@pytest.mark.parametrize(
    ("least", "empty_copy"), [(0, ("revisit", 1)), (1, ("response", None))]
)
def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, tmp_path, as_if_large, least, empty_copy
):
    pages = [
        (1, None, None),
        (2, "a\r\nWARC-Type: x", ""),
        (None, "b", "né"),
        (None, "c", "alone"),
    ]
    pages += [(5, "d", "né"), (3, "e", "né"), (3, "e", "né")]
    write_warc(
        create_dataframe(spark, PAGES_SCHEMA, pages),
        str(tmp_path),
        NOON,
        min_revisit_bytes=least,
    )
    records_df = resolve_revisits(read_warc(spark, str(tmp_path)))
    assert collect_row_counts(
        records_df, "page_id", "payload_bytes", "record_type", "refers_to"
    ) == Counter(
        [
            (1, 0, "response", None),
            (2, 0, *empty_copy),
            *[(3, 3, "response", None)] * 2,
            (5, 3, "revisit", 3),
            (None, 3, "revisit", 3),
            (None, 5, "response", None),
        ]
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        write_warc(create_dataframe(spark, PAGES_SCHEMA, []), str(tmp_path), NOON) == 0
    )
    assert resolve_revisits(read_warc(spark, str(tmp_path))).collect() == []


@pytest.mark.parametrize("chunk_bytes", [1, 7, 65_536])
@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (
            replace_in_gzip_member(make_warc_record(b"middle"), b"middle", b"muddle"),
            "wrong block digest",
        ),
        (
            replace_in_gzip_member(
                make_warc_record(b"middle"), b"d-Digest: sha1", b"d-Digest: md5"
            ),
            "wrong payload digest",
        ),
        (
            replace_in_gzip_member(
                make_warc_record(b"middle"), b"Length: 6", b"Length: 5"
            ),
            "wrong content length",
        ),
        (
            replace_in_gzip_member(
                make_warc_record(b"middle"), b"Length: 6", b"Length: -6"
            ),
            "wrong content length",
        ),
        (gzip.compress(b"hello"), "no record header"),
        (make_warc_record(b"middle")[:-12], "damaged gzip member"),
        (b"not gzip at all", "damaged gzip member"),
    ],
    ids=range(7),
)
def test_reports_corrupt_record_without_losing_other_records(
    damaged, error, chunk_bytes
):
    first_record = make_warc_record(b"first")
    records = list(
        read_records(
            io.BytesIO(first_record + damaged + make_warc_record(b"last")), chunk_bytes
        )
    )
    assert [r.error for r in records] == [None, error, None]
    assert [r.offset for r in records] == [
        0,
        len(first_record),
        len(first_record + damaged),
    ]
    assert (records[0].payload, records[2].payload) == (b"first", b"last")


def test_reads_folded_headers_hex_digests_and_multi_record_gzip_members():
    hex_digest = hashlib.sha256(b"abc").hexdigest()
    header = (
        f"WARC/1.0\r\nwarc-block-digest:\r\n\tsha256:{hex_digest}\r\ncontent-length: 3"
    )
    raw_record = f"{header}\r\n\r\nabc\r\n\r\n"
    records = read_records(io.BytesIO(gzip.compress(raw_record.encode() * 2)))
    assert [(r.payload, r.error) for r in records] == [(b"abc", None)] * 2

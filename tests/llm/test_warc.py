"""Tests for WARC archives: lossless round trips and recovery from injected corruption."""

import base64
import gzip
import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentscope.llm.queries import warc_round_trip
from rentscope.llm.warc import (
    select_quarantined_gaps,
    select_records,
    scan_archives,
    write_archives,
)
from rentscope.llm.warc_format import encode_record, recover_records
from tests.llm.corpus import TextGenerator, write_corpus_tables, table
from tests.support import assert_rows

TEXT_GENERATOR = TextGenerator(1)
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", TEXT_GENERATOR.prose(300))
        for page_id in range(10, 60)
    ),
    *(
        (page_id, "http://example.org/copy", "<p>é 𝄞</p>")
        for page_id in (9, 3, 3, 70, None)
    ),
    (5, None, None),
    (4, "http://example.org/a b\r\nWARC-Type: é", ""),
    (6, "", "WARC/1.1\r\n\r\n\r\n\0\x1f"),
]


def make_record(record_id, block):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:n:{record_id}>",
        "WARC-Date": "2020",
    }
    return encode_record(fields, block)


def valid_record_ids(entries):
    return [
        int(entry.fields["warc-record-id"][7:-1])
        for entry in entries
        if not entry.problem
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_deduplicates_payloads_with_lowest_page_id_as_response(spark, tmp_path):
    pages = [*PAGES, (8, "http://example.org/long", "long " * 3_500_000)]
    response_ids = {}
    expected = []
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in response_ids else "response"
        expected.append(
            (page_id, len(payload), digest, record_type, response_ids.get(payload))
        )
        response_ids.setdefault(payload, page_id)
    assert_rows(
        warc_round_trip(spark, write_corpus_tables(tmp_path, pages=pages)), expected
    )


def test_pages_round_trip_through_size_limited_gzip_archives(spark, tmp_path):
    pages_df = table(spark, "pages", PAGES).withColumns(
        dict.fromkeys(["key", "payload"], F.lit(0))
    )
    write_archives(pages_df, str(tmp_path / "crawl"), archive_bytes=8000)
    archives = list((tmp_path / "crawl").glob("*.warc.gz"))
    assert (
        len(archives) > 5
        and max(archive.stat().st_size for archive in archives) < 10_000
    )
    assert all(
        gzip.decompress(archive.read_bytes()).startswith(b"WARC/1.1\r\n")
        for archive in archives
    )

    scan_df = scan_archives(spark, str(tmp_path / "crawl"))
    assert select_quarantined_gaps(scan_df).isEmpty()
    records = {
        row.fields["warc-record-id"]: row for row in select_records(scan_df).collect()
    }
    restored = []
    for record_id, row in records.items():
        response = records[row.fields.get("warc-refers-to", record_id)]
        restored.append((str(row.fields.get("page-id")), response.payload.decode()))
    assert sorted(restored) == sorted(
        (str(page_id), html or "") for page_id, _, html in PAGES
    )
    uris = {
        row.fields.get("page-id"): row.fields["warc-target-uri"]
        for row in records.values()
    }
    assert (uris["4"], uris["5"]) == (
        "http://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9",
        "about:blank",
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert_rows(warc_round_trip(spark, write_corpus_tables(tmp_path, pages=[])), [])


def test_reports_corrupt_byte_ranges_and_recovers_later_records(spark, tmp_path):
    first, second, third = (
        gzip.compress(make_record(i, b"content")) for i in (1, 2, 3)
    )
    (tmp_path / "torn.warc.gz").write_bytes(first + second[:-9] + third)
    (tmp_path / "junk.warc").write_bytes(b"not an archive")
    (tmp_path / "empty.warc").write_bytes(b"")
    scan_df = scan_archives(spark, str(tmp_path))
    assert_rows(
        select_records(scan_df).select("offset"), [(0,), (len(first + second) - 9,)]
    )
    gaps_df = select_quarantined_gaps(scan_df).select(
        F.substring_index("archive", "/", -1), "offset", "length", "problem"
    )
    truncation_gap = "torn.warc.gz", len(first), len(second) - 9, "bad gzip member"
    assert_rows(gaps_df, [truncation_gap, ("junk.warc", 0, 14, "no version line")])


@pytest.mark.parametrize(
    ("old", "new", "problem"),
    [
        (b"WARC/1.1", b"WARC/9.9", "no version line"),
        (b"WARC-Date:", b"WARC Date ", "bad header"),
        (b"WARC-Date:", b"WARC-Data:", "no warc-date"),
        (b"Length: 7", b"Length: -7", "bad content-length"),
        (b"Length: 7", b"Length: 70", "wrong content-length"),
        (b"Length: 7", b"Length: 7000", "cut off"),
        (b"content", b"contest", "wrong warc-block-digest"),
        (
            b"WARC-Date:",
            b"WARC-Payload-Digest: md5:00\r\nWARC-Date:",
            "wrong warc-payload-digest",
        ),
    ],
)
@pytest.mark.parametrize("packed", [False, True], ids=["plain", "within one member"])
def test_validation_quarantines_only_the_invalid_record(old, new, problem, packed):
    first, second, third = (make_record(i, b"content") for i in (1, 2, 3))
    archive = first + second.replace(old, new) + third
    entries = list(recover_records(gzip.compress(archive) if packed else archive))
    assert valid_record_ids(entries) == [1, 3]
    assert entries[1].problem == problem
    assert (entries[1].inner_offset if packed else entries[1].offset) == len(first)


def test_parses_folded_headers_and_hex_digests_from_other_writers():
    digest = hashlib.md5(b"hi").hexdigest().encode()
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:n:1>\r\nWARC-Date: 2020\r\n"
    header += (
        b"Note: two\r\n\tlines\r\nWARC-Block-Digest: md5:"
        + digest
        + b"\r\nContent-Length:2"
    )
    (entry,) = recover_records(header + b"\r\n\r\nhi\r\n\r\n")
    assert (entry.problem, entry.fields["note"], entry.payload) == (
        None,
        "two lines",
        b"hi",
    )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 99),
    st.integers(0, 2500),
    st.integers(0, 600),
    st.binary(max_size=20),
)
def test_recovers_intact_records_and_accounts_for_every_byte(
    seed, offset, n_deleted, inserted
):
    rng = random.Random(seed)
    fragments = [b"WARC/1.1\r\n", b"\x1f\x8b\x08", b"\r\n\r\n", rng.randbytes(40)]
    records = [make_record(i, b"".join(rng.choices(fragments, k=5))) for i in range(10)]
    chunks = [
        gzip.compress(record) if rng.random() < 0.5 else record for record in records
    ]
    archive = b"".join(chunks)
    corrupted = archive[:offset] + inserted + archive[offset + n_deleted :]
    entries = list(recover_records(corrupted))

    starts = [sum(map(len, chunks[:i])) for i in range(11)]
    intact_ids = {
        i
        for i in range(10)
        if starts[i + 1] <= offset or offset + n_deleted <= starts[i]
    }
    recovered_ids = {
        entry.fields["warc-record-id"] for entry in entries if not entry.problem
    }
    assert {f"<urn:n:{i}>" for i in intact_ids} <= recovered_ids
    ends = [entry.offset + entry.length for entry in entries]
    assert [*(entry.offset for entry in entries), len(corrupted)] == [0, *ends]

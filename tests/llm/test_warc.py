"""WARC read, write and recovery tests. All pages are synthetic, and the archives are corrupted deliberately."""

import base64
import gzip
import hashlib
import random
import tracemalloc
from datetime import datetime
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_clashing_columns
from tests.support import create_df, records, values
from tillwright.llm import queries
from tillwright.llm.warc import (
    page_index,
    quarantine_log,
    read_archives,
    write_archives,
)
from tillwright.llm.warc_records import (
    CorruptRange,
    WarcRecord,
    serialize_record,
    recover_records,
)
from tillwright.session import BROADCAST_ROWS, HOT_KEY_ROWS

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURE_TIME = datetime(2025, 1, 31, 12)


def make_record(record_id: int, block: bytes) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2025-01-31T12:00:00Z",
    }
    return serialize_record(fields, block)


def recover_entries(
    archive: bytes, limit: int = 1 << 20
) -> list[WarcRecord | CorruptRange]:
    return list(recover_records(pa.BufferReader(archive), limit))


def sha1_base32(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.booleans(),
    st.integers(0, 4),
    st.floats(0, 0.999),
    st.integers(0, 40),
    st.binary(max_size=30),
)
def test_corruption_drops_only_the_affected_record(
    compressed, corrupt_index, offset_ratio, deleted_count, garbage
):
    blocks = [
        random_text(random.Random(seed), 30).encode()
        + b"\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08"
        for seed in range(5)
    ]
    parts = [
        gzip.compress(make_record(*args), mtime=0) if compressed else make_record(*args)
        for args in enumerate(blocks)
    ]
    offset = int(offset_ratio * len(parts[corrupt_index]))
    parts[corrupt_index] = (
        parts[corrupt_index][:offset]
        + garbage
        + parts[corrupt_index][offset + deleted_count :]
    )

    entries = recover_entries(b"".join(parts))
    payloads = [entry.payload for entry in entries if isinstance(entry, WarcRecord)]
    assert payloads in (blocks, blocks[:corrupt_index] + blocks[corrupt_index + 1 :])
    assert [0, *(entry.stop for entry in entries)] == [
        *(entry.start for entry in entries),
        sum(map(len, parts)),
    ]


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (make_record(1, b"hello").replace(b"hello", b"jello"), "bad_digest"),
        (make_record(1, b"hello").replace(b"Length: 5", b"Length: 9"), "bad_length"),
        (make_record(1, b"hello").replace(b"Length: 5", b"Length: 99999"), "truncated"),
        (make_record(1, b"hello").replace(b"Length: 5", b"Length: -5"), "bad_header"),
        (make_record(1, b"hello")[:31], "bad_header"),
        (make_record(1, b"x" * 200), "too_large"),
        (b"junk" * 4095 + b"j", "bad_version"),
        (gzip.compress(make_record(1, b"hello"), mtime=0)[:-6] + bytes(6), "bad_gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_range_reports_offsets_and_failure_reason(damaged, problem):
    corrupt_range, valid_record = recover_entries(
        damaged + make_record(2, b"next"), limit=100
    )
    assert (
        corrupt_range == CorruptRange(0, len(damaged), problem)
        and valid_record.payload == b"next"
    )


def test_reads_mixed_uncompressed_records_and_multi_record_gzip_members():
    inner = make_record(9, b"nested")
    archive = (
        make_record(0, inner)
        + gzip.compress(make_record(1, b"") + make_record(2, b"b"))
        + gzip.compress(b"")
        + make_record(3, b"c")
    )
    assert [entry.payload for entry in recover_entries(archive)] == [
        inner,
        b"",
        b"b",
        b"c",
    ] and recover_entries(b"") == []


def test_skips_only_the_corrupt_record_in_a_gzip_member():
    member = gzip.compress(
        make_record(0, b"a")
        + make_record(1, b"hello").replace(b"hello", b"jello")
        + make_record(2, b"c")
    )
    first, third, corrupt_range, last = recover_entries(member + make_record(3, b"d"))
    assert (first.payload, third.payload, last.payload) == (b"a", b"c", b"d")
    assert corrupt_range == CorruptRange(0, len(member), "bad_digest")


@settings(deadline=None, database=None, max_examples=40)
@given(st.sampled_from([0, 6]), st.floats(0.2, 0.95), st.booleans())
def test_single_member_archive_recovers_records_before_truncation(
    compress_level, keep_ratio, has_next_member
):
    blocks = [random_text(random.Random(seed), 400).encode() for seed in range(100)]
    archive = gzip.compress(
        b"".join(make_record(*args) for args in enumerate(blocks)),
        compress_level,
        mtime=0,
    )
    truncated = archive[: int(keep_ratio * len(archive))]
    trailing_blocks = [b"next"] * has_next_member

    entries = recover_entries(
        truncated
        + b"".join(
            gzip.compress(make_record(100, block), mtime=0) for block in trailing_blocks
        )
    )
    payloads = [entry.payload for entry in entries if isinstance(entry, WarcRecord)]
    recovered_count = len(payloads) - len(trailing_blocks)
    assert (
        payloads == blocks[:recovered_count] + trailing_blocks
        and recovered_count >= 100 * keep_ratio - 10
    )
    assert [
        (entry.start, entry.stop)
        for entry in entries
        if isinstance(entry, CorruptRange)
    ] == [(0, len(truncated))]


def test_truncated_gzip_member_drops_records_without_a_digest():
    member = gzip.compress(
        make_record(0, b"unchecked").replace(b"WARC-Block-Digest", b"Comment") * 3
    )[:-4]
    assert recover_entries(member) == [CorruptRange(0, len(member), "truncated")]


def test_large_gzip_member_is_read_in_bounded_memory():
    archive = pa.BufferReader(
        gzip.compress((make_record(0, bytes(90_000)) + b"junk") * 500, 1)
    )
    tracemalloc.start()
    sizes = [
        len(entry.payload)
        for entry in recover_records(archive, 100_000)
        if isinstance(entry, WarcRecord)
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [90_000] * 500 and peak_bytes < 8 << 20


def test_corrupt_archive_yields_intact_pages_and_quarantine_log(
    spark, tmp_path, caplog
):
    write_archives(
        create_df(
            spark, PAGES_SCHEMA, [(1, "u", "same"), (2, "u", "same"), (3, "u", "own")]
        ),
        f"{tmp_path}/whole",
        CAPTURE_TIME,
    )
    entries = records(read_archives(spark, f"{tmp_path}/whole"), "page_id")
    members = [
        Path(row["archive"].removeprefix("file:")).read_bytes()[
            row["start"] : row["stop"]
        ]
        for row in entries
    ]
    members[0] = members[0][:40] + members[0][50:]
    (tmp_path / "cut up").mkdir()
    (tmp_path / "cut up" / "a.warc.gz").write_bytes(b"".join(members) + members[2][:30])

    recovered_df = read_archives(spark, f"{tmp_path}/cut up")
    end_offsets = list(accumulate(map(len, members)))
    assert values(quarantine_log(recovered_df), "start", "lost_bytes") == [
        (0, end_offsets[0]),
        (end_offsets[2], 30),
    ]
    index_rows = values(
        page_index(recovered_df), "page_id", "record_type", "payload_bytes", "refers_to"
    )
    assert (
        index_rows == [(2, "revisit", None, None), (3, "response", 3, None)]
        and "in 2 gaps" in caplog.text
    )


def test_round_trip_handles_edge_case_rows_and_column_name_collisions(
    spark, configure, tmp_path
):
    configure(BROADCAST_ROWS, 0)
    configure(HOT_KEY_ROWS, 10)
    rows = [
        (page_id, None, html)
        for page_id, html in enumerate([*EDGE_CASE_TEXTS, "long " * 3_400_000])
    ]
    rows += [
        (page_id, "http://a.invalid/x y\r\nWARC-Type: z", "copied")
        for page_id in [None, -(2**63), -(2**63), *range(20, 50)]
    ]
    pages_df = with_clashing_columns(
        create_df(spark, PAGES_SCHEMA, rows), "payload", "content"
    )
    write_archives(
        pages_df,
        f"{tmp_path}/warc",
        CAPTURE_TIME,
        min_revisit_bytes=1,
        records_per_file=7,
    )

    entries_df = read_archives(spark, f"{tmp_path}/warc")
    expected_responses = [
        (page_id, (html or "").encode())
        for page_id, _, html in rows
        if html != "copied" or page_id == -(2**63)
    ]
    assert values(
        entries_df.filter("record_type = 'response'"), "page_id", "payload"
    ) == sorted(expected_responses)
    revisits = values(
        page_index(entries_df).filter("record_type = 'revisit'"),
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "url",
    )
    assert (
        revisits
        == [
            (
                6,
                sha1_base32("copied"),
                -(2**63),
                "http://a.invalid/x%20y%0D%0AWARC-Type:%20z",
            )
        ]
        * 31
    )
    decompressed = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("warc/*.warc.gz")
    ]
    assert sum(
        content.count(b"WARC-Date: 2025-01-31T12:00:00Z\r\n")
        for content in decompressed
    ) == len(rows)
    assert quarantine_log(entries_df).count() == 0

    write_archives(pages_df.limit(0), f"{tmp_path}/none", CAPTURE_TIME)
    assert page_index(read_archives(spark, f"{tmp_path}/none")).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages_df.limit(0), f"{tmp_path}/warc", CAPTURE_TIME)


def test_round_trip_on_a_hadoop_only_file_system(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.archives.link./crawl", tmp_path.as_uri()
    )
    write_archives(
        create_df(spark, PAGES_SCHEMA, [(1, "u", "page")]),
        "viewfs://archives/crawl/warc",
        CAPTURE_TIME,
    )
    assert values(
        read_archives(spark, "viewfs://archives/crawl/warc"), "page_id", "payload"
    ) == [(1, b"page")]


def test_page_archive_report_covers_all_sample_pages(spark, tiny_tables):
    first_id_by_html, expected = {}, []
    for page_id, html in values(
        queries.read(spark, tiny_tables, "pages"), "page_id", "html"
    ):
        type_and_ref = (
            ("revisit", first_id_by_html[html])
            if first_id_by_html.setdefault(html, page_id) != page_id
            else ("response", None)
        )
        expected.append((page_id, len(html.encode()), sha1_base32(html), *type_and_ref))
    assert [
        row[:5] for row in values(queries.page_archive(spark, tiny_tables), "*")
    ] == expected

"""Test that pages round-trip through WARC archives and the merged index lists every record in sorted order."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, timestamp_seconds

from shoptrail.llm.capture_index import (
    get_capture_history,
    merge_capture_index,
    merge_runs,
    url_key,
)
from shoptrail.llm.warc import fetch_capture, read_archives, write_archives
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

URLS = [
    "http://www.Shop.example/a/",
    "https://shop.example:443/a#top",
    "http://b.example/ü x\r\nA: b",
    None,
    "",
]
PAGES = [
    *(
        (
            page_id,
            URLS[page_id % 5],
            f"<p>{generate_text(page_id % 40, 50)}\r\n\r\nWARC/1.1\r\n\r\n",
        )
        for page_id in range(120)
    ),
    *((page_id, "http://odd.example/", html) for page_id, html in EDGE_CASE_TEXTS),
    (None, "http://odd.example/", "one"),
]


def capture_timestamp():
    return timestamp_seconds(1_700_000_000 - col("page_id") % 7 * 3_600)


@settings(database=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_url_key_canonicalizes_urls():
    assert (
        url_key("https://me@www.Shop.example/a/?y=2&x=1#top")
        == "example,shop)/a?x=1&y=2"
    )
    assert [url_key(url) for url in ("http://a.example:8080", "About:Blank")] == [
        "example,a:8080)/",
        "about:blank",
    ]


def test_pages_round_trip_and_index_is_sorted(strained, tmp_path):
    write_archives(
        with_conflicting_columns(table(strained, PAGES, "pages")),
        str(tmp_path),
        capture_timestamp(),
        archive_bytes=3_000,
    )
    captures = read_archives(strained, str(tmp_path))
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = max(
            (
                other_id
                for other_id, _, other_html in PAGES
                if (other_html or "") == (html or "") and other_id
            ),
            default=page_id,
        )
        record_fields = (
            ("response", None, payload)
            if canonical_id == page_id
            else ("revisit", canonical_id, None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert_rows_equal(captures.select(columns), expected)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.glob("*.warc.gz")
    )

    index = merge_capture_index(captures, captures_per_task=10)
    rows = sorted(index.collect(), key=lambda row: (row.index_part, row.index_line))
    keys = [
        (row.url_key, row.timestamp, -(2**63) if row.page_id is None else row.page_id)
        for row in rows
    ]
    assert len(keys) == len(PAGES) and keys == sorted(keys)
    assert len({row.index_part for row in rows if row.url_key == "example,shop)/a"}) > 1
    assert all(
        fetch_capture(str(tmp_path), r.archive, r.offset, r.length).page_id == r.page_id
        for r in rows
    )

    history = get_capture_history(index, "http://shop.example/a").collect()
    assert [row.page_id for row in history] == sorted(
        (n for n in range(120) if n % 5 < 2), key=lambda n: -(n % 7)
    )
    assert history[-1].timestamp == "2023-11-14T22:13:20Z"


def test_small_payloads_skip_deduplication_and_truncated_archive_raises(
    spark, tmp_path
):
    pages = table(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        "pages",
    )
    write_archives(pages, str(tmp_path), capture_timestamp(), min_revisit_bytes=3)
    captures = read_archives(spark, str(tmp_path))
    assert_rows_equal(
        captures.select("page_id", "refers_to"),
        [(1, None), (2, None), (3, 4), (4, None)],
    )
    # Truncate the archive to simulate corruption.
    archive = next(tmp_path.glob("*.warc.gz"))
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(PythonException, match="ends inside"):
        captures.collect()


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_archives(table(spark, [], "pages"), str(tmp_path), capture_timestamp())
    assert merge_capture_index(read_archives(spark, str(tmp_path))).isEmpty()

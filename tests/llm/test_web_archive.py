"""Test WARC archives and their index against a pure-Python sort and by reading the files directly."""

import gzip
import hashlib
import re
from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from platewise.llm import queries
from platewise.llm.run_merge import loser_tree_merge
from platewise.llm.warc_records import url_key
from platewise.llm.web_archive import WebArchive, with_capture_history
from tests.llm.support import PAGES_SCHEMA, with_conflicting_columns
from tests.support.awkward import frame
from tests.support.compare import assert_same_rows

LARGE, SMALL = "é" * 500, "é" * 499 + "."


@given(st.lists(st.lists(st.binary(max_size=2)).map(sorted), min_size=1, max_size=9))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(loser_tree_merge([iter(run) for run in runs])) == sorted(
        line for run in runs for line in run
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://user@WWW.Example.org:443/A?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://m.example.org:8080", "org,example,m:8080)/"),
        ("example.org/é b\r\n", "org,example)/%c3%a9%20b%0d%0a"),
        (None, "about:blank)/"),
    ],
)
def test_url_key_canonicalization(url, key):
    assert url_key(url) == key


def test_pages_round_trip_and_large_duplicates_become_revisits_of_highest_page_id(
    spark, corpus, tmp_path
):
    warc_like_payload = "WARC/1.1\r\n\r\n\x00" * 40_000
    pages = [
        (5, "http://a/", LARGE),
        (9, "http://b/\r\nX: y", LARGE),
        (-1, None, LARGE),
        (None, "", LARGE),
    ]
    pages += [
        (1, "http://a/", SMALL),
        (2, "http://a/", SMALL),
        (3, "é", None),
        (4, "http://a/", ""),
    ]
    pages += [
        (5, "http://a/", LARGE),
        (7, "http://c/", warc_like_payload),
        (7, "http://c/", warc_like_payload),
    ]
    actual = queries.web_archive(
        spark, corpus(pages=pages), f"{tmp_path}/out put"
    ).collect()

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 9) if html == LARGE and page_id != 9 else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    assert_same_rows([row[:5] for row in actual], expected)

    remaining = b"".join(
        gzip.decompress(path.read_bytes())
        for path in tmp_path.glob("out put/warc/*.warc.gz")
    )
    bodies = []
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        assert re.fullmatch(rb"WARC/1\.1(\r\n(WARC|Content)-[\w-]+: [ -~]+)+", header)
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        bodies.append(remaining[:length].partition(b"\r\n\r\n")[2].decode())
        remaining = remaining[length:].removeprefix(b"\r\n\r\n")
    assert sorted(bodies) == sorted(
        [""] * 6 + [LARGE, SMALL, SMALL, warc_like_payload, warc_like_payload]
    )


def test_multi_pass_merge_produces_sorted_capture_history(as_if_huge, tmp_path):
    urls = [
        "http://hot.org/",
        "https://www.hot.org",
        *(f"http://site{n % 40}.org/a{'b' * (n % 3)}" for n in range(4)),
    ]
    fetch_times = [
        datetime(2025, 9, 27) + timedelta(hours=n * 37 % 101) for n in range(300)
    ]
    pages = [
        (n, urls[n % 6] + "?x" * (n % 5 == 0), f"page {n}", f"{fetched_at}Z")
        for n, fetched_at in enumerate(fetch_times)
    ]
    pages_df = with_conflicting_columns(
        frame(as_if_huge, f"{PAGES_SCHEMA}, fetched STRING", pages)
    )
    as_if_huge.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    archive = WebArchive(as_if_huge, tmp_path)
    try:
        archive.write(
            pages_df.repartition(7), captured_at="fetched", fan_in=3, block_lines=4
        )
    finally:
        as_if_huge.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        len(list(tmp_path.glob("warc/*"))) > 3
        and len(list(tmp_path.glob("index/lines/*"))) > 3
    )

    index = sorted(
        with_capture_history(archive.captures()).collect(),
        key=lambda capture: capture.position,
    )
    expected = sorted(
        (url_key(page[1]), f"{fetched_at:%Y%m%d%H%M%S}")
        for page, fetched_at in zip(pages, fetch_times)
    )
    keys = [key for key, _ in expected]
    assert [
        (x.position, x.url_key, x.timestamp, x.capture_no, x.n_captures) for x in index
    ] == [
        (n, key, timestamp, n - keys.index(key) + 1, keys.count(key))
        for n, (key, timestamp) in enumerate(expected)
    ]
    records = archive.with_records(archive.captures("HTTP://hot.org")).collect()
    assert sorted((x.page_id, bytes(x.payload)) for x in records) == [
        (n, f"page {n}".encode()) for n in range(300) if n % 6 < 2 and n % 5
    ]


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert queries.web_archive(spark, corpus()).collect() == []


def test_handles_capture_columns_conflicting_with_internal_and_output_columns(
    spark, tmp_path
):
    archive = WebArchive(spark, tmp_path)
    archive.write(
        frame(spark, PAGES_SCHEMA, [(1, "http://a/", "one"), (2, "http://b/", "two")])
    )
    conflicting_exprs = [
        f"'theirs' AS {name}"
        for name in ("begin", "capture_no", "N_Captures", "page_id", "Payload")
    ]
    result_df = archive.with_records(
        with_capture_history(archive.captures().selectExpr("*", *conflicting_exprs))
    )

    rows = result_df.select(
        "page_id", "payload", "capture_no", "n_captures", "begin"
    ).collect()
    assert_same_rows(rows, [(1, b"one", 1, 1, "theirs"), (2, b"two", 1, 1, "theirs")])

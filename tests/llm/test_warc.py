"""Test WARC archive round trips and the sort order of the merged capture index."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, timestamp_seconds

from daybook.llm.capture_index import (
    capture_histories,
    loser_tree_merge,
    merge_capture_index,
    url_key,
)
from daybook.llm.queries import archived_pages
from daybook.llm.tables import PAGES
from daybook.llm.warc import list_archive_files, read_archives, write_archives
from daybook.llm.warc_records import build_capture_record, read_captures
from tests.llm.support import create_df, with_conflicting_columns
from tests.support.compare import as_tuples

LARGE, SMALL = "é" * 500, "x" * 999
# The header injection and the WARC record embedded in a page are synthetic test data.
EDGE_CASE_PAGES = [
    (1, "http://a.test/1", LARGE),
    (7, "http://a.test/7", LARGE),
    (7, "http://a.test/7", LARGE),
    (None, "http://a.test/0", LARGE),
    (2, "http://a.test/ü b\r\nWARC-Type: revisit", SMALL),
    (3, None, SMALL),
    (4, "", None),
    (-5, "http://a.test/5", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n" * 50_000),
]


def test_edge_case_pages_round_trip_with_matching_digests(spark, tmp_path):
    create_df(spark, EDGE_CASE_PAGES, PAGES.schema).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = []
    for page_id, _, html in EDGE_CASE_PAGES:
        payload = (html or "").encode()
        type_and_ref = ("revisit", 7) if page_id in (1, None) else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    actual = [row[:5] for row in archived_pages(spark, str(tmp_path)).collect()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_sample_pages_round_trip_across_multiple_files(spark, sample_dir, tmp_path):
    pages = PAGES.read(spark, sample_dir)
    archive_dir = tmp_path / "with space"
    captured_at = lit(datetime(2026, 3, 8, 2, 30, tzinfo=UTC))
    write_archives(
        with_conflicting_columns(pages, "digest", "date"),
        str(archive_dir),
        captured_at,
        file_bytes=100_000,
    )
    files = sorted(archive_dir.glob("*.warc.gz"))
    # Simulate an orphan file left by a failed task.
    (archive_dir / "stray.warc.gz").write_bytes(files[0].read_bytes())

    captures = read_archives(list_archive_files(spark, str(archive_dir)))
    restored = captures.filter(col("captured_at") == captured_at).selectExpr(
        "page_id", "url", "string(payload)"
    )
    assert len(files) > 2 and as_tuples(restored) == as_tuples(pages)
    last = captures.orderBy(desc("offset")).first()
    member = (archive_dir / last.file.rpartition("/")[2]).read_bytes()[last.offset :][
        : last.length
    ]
    assert gzip.decompress(member).endswith(last.payload + b"\r\n\r\n")
    with pytest.raises(FileExistsError):
        write_archives(pages, str(archive_dir))


def test_handles_empty_table(spark, tmp_path):
    create_df(spark, [], PAGES.schema).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).collect() == []


def test_rejects_truncated_archive():
    record = build_capture_record(
        1, "http://a.test/", "2026-01-01T00:00:00Z", b"page", None
    )
    with pytest.raises(ValueError, match="ends inside"):
        list(read_captures(io.BytesIO(record + record[:-5])))


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(loser_tree_merge([iter(run) for run in runs])) == sorted(sum(runs, []))


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://user@WWW.Example.com:443/A/?b=2&a=1#top": "com,example)/a?a=1&b=2",
        "http://m.example.com:8080": "com,example,m:8080)/",
        "not a url": "not%20a%20url)/",
        None: ")/",
    }
    urls = create_df(spark, [(url,) for url in expected_keys], "url string")
    assert dict(urls.select("url", url_key(col("url"))).collect()) == expected_keys


def test_index_is_globally_sorted_and_splits_hot_key_across_shards(spark):
    rng = random.Random(1)
    urls = [
        f"http://a.test/{rng.choice([0, rng.randrange(300)])}" for _ in range(3_000)
    ]
    rows = [
        (url, rng.choice([None, -5, 9, 10]), f"f{i % 7}", i)
        for i, url in enumerate(urls)
    ]
    captures = create_df(
        spark, rows, "url string, second long, file string, offset long"
    ).withColumns(
        {"captured_at": timestamp_seconds("second"), "payload_digest": col("file")}
    )
    index = merge_capture_index(captures, run_rows=100, shard_rows=150)
    sorted_index = index.orderBy("shard", "position").select(
        "url_key", "second", "file", "offset"
    )
    assert sorted_index.collect() == as_tuples(
        sorted_index
    ) and sorted_index.count() == len(rows)
    assert index.groupBy("shard").count().agg(F.max("count")).first()[0] < 400
    history = capture_histories(index).filter("url_key = 'test,a)/0'").first()
    assert (history.n_versions, history.begins_at) == (
        7,
        (0, 0),
    ) and history.n_captures > 1_400

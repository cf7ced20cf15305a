"""Tests for lossless WARC round trips and global ordering of the capture index."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.support import generate_text, read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_tuples
from yardmark.llm import queries
from yardmark.llm.capture_index import capture_histories, merge_runs
from yardmark.llm.urls import url_key
from yardmark.llm.warc import read_warc, write_warc

PAGES_SCHEMA = "page_id long, url string, html string, fetched_at timestamp_ntz"


def write_test_archive(spark, output_dir: Path, rows: list[tuple], **options):
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, rows), "payload", "sha1", "date"
    )
    return write_warc(
        pages_df, str(output_dir / "an archive"), F.col("fetched_at"), **options
    )


def expected_records(pages: list[tuple]) -> list[tuple]:
    records = []
    for page_id, html in pages:
        matching_ids = [
            other_id
            for other_id, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        ]
        canonical_id = min(matching_ids, default=None)
        payload = (html or "").encode()
        refers_to = None if canonical_id == page_id else canonical_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        records.append(
            (
                page_id,
                len(payload),
                digest,
                "response" if refers_to is None else "revisit",
                refers_to,
            )
        )
    return records


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic page body and URL that try to inject WARC record delimiters and headers.
    injected_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (5, "http://a/ x\r\nWARC-Type: revisit", injected_html),
        (-3, None, injected_html),
        (7, "b", None),
        (8, "c", ""),
    ]
    rows += [
        (8, "c", ""),
        (None, "d", injected_html),
        (None, "e", "alone"),
        (9, "f", generate_text(1, 400_000)),
    ]
    records_df = read_warc(
        write_test_archive(spark, tmp_path, rows), with_payloads=True
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert_same_rows(
        capture_histories(records_df).select(columns),
        expected_records([row[::2] for row in rows]),
    )
    payloads = {
        bytes(row.payload).decode()
        for row in records_df.filter("record_type = 'response'").collect()
    }
    assert payloads == {row[2] or "" for row in rows}


def test_records_are_standard_gzip_members_at_their_offsets(spark, tmp_path):
    rows = [
        (
            n,
            f"http://a/{n}",
            ["tiny", generate_text(1, 50)][n % 2],
            datetime(2023, 3, 12, 2, 30),
        )
        for n in range(40)
    ]
    manifest_df = write_test_archive(
        spark, tmp_path, rows, min_revisit_bytes=5, archive_bytes=600
    )
    assert manifest_df.count() > 10
    records = read_warc(manifest_df).collect()
    assert Counter(record.record_type for record in records) == {
        "response": 21,
        "revisit": 19,
    }
    for record in records:
        gzip_member = Path(record.archive).read_bytes()[
            record.offset : record.offset + record.length
        ]
        header, _, block = gzip.decompress(gzip_member).decode().partition("\r\n\r\n")
        expected_lines = {
            "WARC/1.1",
            f"Content-Length: {len(block) - 4}",
            "WARC-Date: 2023-03-12T02:30:00Z",
        }
        assert expected_lines <= set(header.split("\r\n"))
        assert ("WARC-Refers-To-Target-URI: http://a/1" in header) == (
            record.record_type == "revisit"
        )


def test_truncated_archive_raises(spark, tmp_path):
    manifest_df = write_test_archive(spark, tmp_path, [(1, "a", generate_text(1, 100))])
    path = Path(manifest_df.first().archive)
    path.write_bytes(path.read_bytes()[:-20])
    with pytest.raises(PythonException, match="ends within the record"):
        read_warc(manifest_df).collect()


def test_capture_histories_are_sorted_across_runs_and_ranges(spark, tmp_path):
    rng = random.Random(8)
    start = datetime(1969, 12, 31)
    urls = ["http://hot.example/"] * 20 + [
        f"https://site{n % 7}.example/{'p' * n}" for n in range(30)
    ]
    rows = [
        (
            n - 100,
            rng.choice(urls),
            rng.choice("aab"),
            start + timedelta(hours=rng.randrange(50)),
        )
        for n in range(600)
    ]
    index_df = capture_histories(
        read_warc(write_test_archive(spark, tmp_path, rows)), run_rows=17, range_rows=40
    )
    captures = index_df.orderBy("position").collect()
    assert [capture.position for capture in captures] == list(range(1, 601))
    assert captures == sorted(captures, key=lambda capture: capture[:3])
    assert {capture.page_id: capture.captured_at for capture in captures} == {
        row[0]: row[3] for row in rows
    }
    for previous, capture in zip([None, *captures], captures):
        same_url_key = previous is not None and previous.url_key == capture.url_key
        assert capture.capture_no == (previous.capture_no + 1 if same_url_key else 1)
        assert capture.changed == (
            not same_url_key or previous.payload_digest != capture.payload_digest
        )


@pytest.mark.parametrize("n_runs", [0, 1, 2, 3, 7, 16, 33])
def test_loser_tree_merges_any_number_of_runs(n_runs):
    rng = random.Random(n_runs)
    runs = [sorted(rng.choices(range(20), k=rng.randrange(9))) for _ in range(n_runs)]
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_equivalent_urls_normalize_to_same_key(spark):
    expected_keys = {
        "https://me@www.A.org:443/x/?b=1&a=2#top": "org,a)/x?a=2&b=1",
        "a.org/x?a=2&b=1": "org,a)/x?a=2&b=1",
        "http://m.a.org:8080": "org,a,m:8080)/",
        None: ")/",
    }
    urls_df = create_df(spark, "url string", [(url,) for url in expected_keys])
    assert (
        dict(collect_tuples(urls_df.select("url", url_key(F.col("url")))))
        == expected_keys
    )


def test_sample_pages_round_trip(spark, data_root):
    pages = [
        (row["page_id"], row["html"]) for row in read_sample_rows(data_root, "pages")
    ]
    captures_df = queries.warc_captures(spark, f"{data_root}/sf0.01")
    assert_same_rows(
        captures_df.select(captures_df.columns[:5]), expected_records(pages)
    )


def test_empty_input_produces_no_captures(spark, tmp_path):
    assert (
        capture_histories(read_warc(write_test_archive(spark, tmp_path, []))).count()
        == 0
    )

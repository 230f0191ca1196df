"""Tests for reading and writing WARC archives, using synthetic pages."""

import gzip
import hashlib
import re

import numpy as np
import pytest
from pyspark.errors import PythonException

from factorloom.llm.warc import coalesce_ranges, read_warc, read_warc_index, write_warc
from tests.llm.corpora import prose, add_conflicting_columns
from tests.support.compare import collect_sorted_rows
from tests.support.dense import table

PAGES = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00😀"
# (page, original page id) pairs. The id is None unless a revisit record is expected.
CASES = [
    *(((n, f"http://example.org/{n}", LARGE), 70) for n in range(40)),
    ((None, "http://example.org/no-id", LARGE), 70),
    *[((70, "http://example.org/ü", LARGE), None)] * 2,
    *(((n, None, SMALL), None) for n in (71, 72)),
    ((73, "", None), None),
    ((74, "http://example.org/empty", ""), None),
    ((-5, "http://example.org/odd", RECORD_LIKE_PAYLOAD), None),
    ((2**62, "http://example.org/long", prose("long", 400_000)), None),
]


@pytest.fixture
def pages(spark):
    return table(spark, [page for page, _ in CASES], PAGES).repartition(3)


@pytest.mark.parametrize("shuffled", [False, True])
def test_edge_case_rows_round_trip(spark, pages, tmp_path, request, shuffled):
    if shuffled:
        request.getfixturevalue("large_scale")
    path = str(tmp_path / "with blank")
    write_warc(
        add_conflicting_columns(pages, "refers_to", "payload_digest", "file"),
        path,
        file_bytes=3000,
    )
    expected = []
    for (page_id, url, html), original_id in CASES:
        payload = (html or "").encode()
        record_type, text = (
            ("revisit", None) if original_id else ("response", html or "")
        )
        digest = hashlib.sha1(payload).hexdigest()
        expected.append(
            (page_id, url, record_type, original_id, len(payload), digest, text)
        )
    assert sorted(collect_sorted_rows(read_warc(spark, path)), key=repr) == sorted(
        expected, key=repr
    )


def test_writes_standard_gzipped_warc_with_valid_index_offsets(spark, pages, tmp_path):
    index_rows = write_warc(
        pages.filter("page_id BETWEEN 30 AND 74"), str(tmp_path / "a")
    ).collect()
    files = {
        path.name: path.read_bytes() for path in (tmp_path / "a" / "files").iterdir()
    }
    assert set(files) == {row.file for row in index_rows}
    for row in index_rows:
        record = gzip.decompress(files[row.file][row.offset : row.offset + row.length])
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\nWARC-Type: " + row.record_type.encode())
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        assert block.endswith(b"\r\n\r\n")
    all_records = b"".join(map(gzip.decompress, files.values()))
    assert all_records.count(b"WARC-Type: warcinfo") == len(files)
    [referenced_id] = set(re.findall(rb"WARC-Refers-To: (\S+)", all_records))
    assert b"WARC-Type: response\r\nWARC-Record-ID: " + referenced_id in all_records


def test_reads_only_selected_records_and_detects_corruption(spark, pages, tmp_path):
    path = str(tmp_path / "a")
    corrupt_entry = write_warc(pages.coalesce(1), path).filter("page_id = 71").first()
    with (tmp_path / "a" / "files" / corrupt_entry.file).open("r+b") as file:
        file.seek(corrupt_entry.offset + corrupt_entry.length // 2)
        file.write(b"deliberate damage")
    intact_index_df = read_warc_index(spark, path).filter("page_id IN (3, 72, 74)")
    assert collect_sorted_rows(
        read_warc(spark, path, intact_index_df).select("page_id")
    ) == [(3,), (72,), (74,)]
    with pytest.raises(PythonException):
        read_warc(spark, path).collect()


def test_coalesces_nearby_ranges_up_to_max_bytes():
    starts = np.array([0, 10, 25, 100, 100, 110, 500, 510])
    ends = np.array([10, 20, 30, 110, 110, 500, 510, 520])
    reads = [
        (group.start, group.stop)
        for group in coalesce_ranges(starts, ends, 5, max_bytes=50)
    ]
    assert reads == [(0, 3), (3, 5), (5, 6), (6, 8)]


def test_escapes_url_to_prevent_header_injection(spark, tmp_path):
    url = "http://example.org/a b\r\nPage-ID: 9"
    index_df = write_warc(table(spark, [(1, url, "x")], PAGES), str(tmp_path / "a"))
    page = read_warc(spark, str(tmp_path / "a")).first()
    assert (page.page_id, page.url) == (1, "http://example.org/a%20b%0D%0APage-ID:%209")
    assert index_df.first().url == url


def test_writes_empty_table_and_rejects_existing_output_dir(spark, pages, tmp_path):
    write_warc(pages.limit(0), str(tmp_path / "a"))
    assert read_warc(spark, str(tmp_path / "a")).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path / "a"))

"""Read and write indexed web archives (WARC).

An archive directory contains ``files/*.warc.gz``, with one gzip member per record, and a Parquet
table ``index`` with the file, offset, length, URL and digest of each page record. Callers select
index rows with ordinary filters and joins, and only those records' byte ranges are fetched.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.arguments import require_at_least
from factorloom.functions.arrow import prepare_worker
from factorloom.functions.columns import column, require_columns
from factorloom.llm.batches import get_id_column, get_text_column
from factorloom.llm.storage import (
    TaskFile,
    create_output_dir,
    open_file,
    resolve_task_uri,
)
from factorloom.llm.warc_records import (
    Page,
    build_info_record,
    build_page_record,
    parse_page,
)
from factorloom.plans.lineage import materialize, write_table
from factorloom.plans.skew import lookup_join, shuffle_partitions
from factorloom.sources.filesystem import child

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
]
_LOCATION_FIELDS = [
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
_INDEX_SCHEMA = pa.schema(_LOCATION_FIELDS + _METADATA_FIELDS)
_PAGE_SCHEMA = pa.schema([*_METADATA_FIELDS, ("html", pa.string())])
# Tells zlib to use the gzip container.
_GZIP_WBITS = 31
# File split size. Records that start in the same split are read by the same task.
_SPLIT_BYTES = 2**24
# Maximum bytes per read, unless a single record is larger.
_READ_BYTES = 2**21
_PAGES_PER_BATCH = 256


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 2**28,
    compression_level: int = 3,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per page to the new directory ``path`` and return the index.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of ``min_revisit_bytes`` or
    more are deduplicated: the page with the largest integer id becomes a response record and the
    rest become revisit records. Rows that tie for that id are all responses, and null ids rank
    lowest. Duplicate rows each get a record, an empty input produces no WARC files, and other
    columns are ignored. Spaces and control characters in URLs are percent-encoded in the records
    but left unchanged in the index.

    Args:
        file_bytes: file size at which a task rolls over to a new file.
        captured_at: capture timestamp for the records; defaults to the current time.
    """
    require_at_least(1, file_bytes=file_bytes)
    require_columns(pages, url_col)
    html = get_text_column(pages, html_col).cast("binary")
    payloads = pages.select(
        get_id_column(pages, id_col).alias("page_id"),
        column(url_col).cast("string").alias("url"),
        F.octet_length(html).cast("long").alias("payload_bytes"),
        F.sha1(html).alias("payload_digest"),
        html.alias("html"),
    )
    output_dir = create_output_dir(pages.sparkSession, path, "files")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = _iter_pages(batches)
        for file_index, page in enumerate(page_iter):
            file, entries = TaskFile(output_dir, file_index, ".warc.gz"), []
            file.write(
                zlib.compress(build_info_record(date), compression_level, _GZIP_WBITS)
            )
            while page:
                member = zlib.compress(
                    build_page_record(page, date), compression_level, _GZIP_WBITS
                )
                entries.append((file.size, len(member), *page[: len(_METADATA_FIELDS)]))
                file.write(member)
                page = next(page_iter, None) if file.size < file_bytes else None
            file_name = file.publish()
            yield _to_record_batch(
                [(file_name, *entry) for entry in entries], _INDEX_SCHEMA
            )

    index = _deduplicate_payloads(payloads, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    return write_table(index, child(path, "index"))


def read_warc_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's index, one row per page, without opening the WARC files."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        child(path, "index")
    )


def read_warc(
    spark: SparkSession,
    path: str,
    index_df: DataFrame | None = None,
    *,
    max_gap: int = 2**16,
) -> DataFrame:
    """Read one WARC record for each row of ``index_df``, which defaults to the full index.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and ``html``, all parsed from the records. A revisit has a null ``html`` and
    the size and SHA-1 of the payload it references. A corrupt record fails the job.

    Args:
        max_gap: records at most this many bytes apart are coalesced into one read.
    """
    require_at_least(0, max_gap=max_gap)
    locations = read_warc_index(spark, path) if index_df is None else index_df
    input_dir = resolve_task_uri(spark, child(path, "files"))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepare_worker()
        for batch in batches:
            rows = zip(*batch.to_pydict().values())
            for file_name, entries in groupby(rows, key=lambda row: row[0]):
                _, starts, lengths = zip(*entries)
                with open_file(input_dir, file_name) as source:
                    yield from _read_ranges(
                        source, np.array(starts), np.array(lengths), max_gap
                    )

    # Set the partition count explicitly: index rows are tiny, so Spark would over-coalesce them.
    split_id = F.expr(f"offset div {_SPLIT_BYTES}")
    return (
        locations.select("file", "offset", "length")
        .repartition(shuffle_partitions(locations), "file", split_id)
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_PAGE_SCHEMA))
    )


def coalesce_ranges(
    starts: np.ndarray, ends: np.ndarray, max_gap: int, max_bytes: int = _READ_BYTES
) -> Iterator[slice]:
    """Coalesce nearby sorted byte ranges, yielding one slice of the input ranges per read."""
    read_start = 0
    for group_stop in [
        *(np.flatnonzero(starts[1:] - ends[:-1] > max_gap) + 1).tolist(),
        len(starts),
    ]:
        while read_start < group_stop:
            size_limit_stop = int(
                np.searchsorted(ends, starts[read_start] + max_bytes, "right")
            )
            read_stop = min(group_stop, max(size_limit_stop, read_start + 1))
            yield slice(read_start, read_stop)
            read_start = read_stop


def _deduplicate_payloads(payloads: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return :class:`Page` rows with duplicate payloads as revisits. Only digests are aggregated."""
    originals = materialize(
        payloads.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    refers_to = "CASE WHEN page_id IS DISTINCT FROM original THEN original END"
    return (
        lookup_join(payloads, originals, "payload_digest", "left")
        .withColumn("refers_to", F.expr(refers_to))
        .withColumn(
            "record_type", F.expr("if(refers_to IS NULL, 'response', 'revisit')")
        )
        .withColumn("html", F.expr("if(refers_to IS NULL, html, NULL)"))
        .select(*Page._fields)
    )


def _iter_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[Page]:
    prepare_worker()
    for batch in batches:
        for start in range(0, len(batch), _PAGES_PER_BATCH):
            yield from map(
                Page, *batch.slice(start, _PAGES_PER_BATCH).to_pydict().values()
            )


def _read_ranges(
    source: pa.NativeFile, starts: np.ndarray, lengths: np.ndarray, max_gap: int
) -> Iterator[pa.RecordBatch]:
    ends = starts + lengths
    for group in coalesce_ranges(starts, ends, max_gap):
        base_offset = int(starts[group.start])
        buffer = memoryview(
            source.read_at(int(ends[group.stop - 1]) - base_offset, base_offset)
        )
        members = (
            buffer[start:end]
            for start, end in zip(
                starts[group] - base_offset, ends[group] - base_offset
            )
        )
        yield _to_record_batch(
            [parse_page(zlib.decompress(member, _GZIP_WBITS)) for member in members],
            _PAGE_SCHEMA,
        )


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(values) for values in zip(*rows)], schema=schema)

"""Tests that streaming matches batch results regardless of batching, order or commit failures."""

import os
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from factorloom import Factorization
from factorloom.queries import streams, streams_sql
from factorloom.queries.preparation_sql import CSV_REJECTS
from factorloom.sources import committed
from factorloom.sources.committed import AppendTable
from factorloom.sources.keyed import KeyedTable
from factorloom.sources.models import ModelStore
from factorloom.streaming.learning import refit_all
from factorloom.streaming.runner import read_parquet_stream
from factorloom.streaming.user_tracking import maintain_user_factors
from tests.support.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.support.dense import to_dense_matrix, create_factors_df, create_ratings_df
from tests.support.matrices import (
    RATINGS_SQL,
    assert_good_fit,
    matrix_of,
    extract_factor_matrices,
)


class StreamingJobHarness:
    """Run a streaming job on an input table whose rows arrive incrementally in random order."""

    def __init__(self, spark, job, source_dir, name, work_dir):
        self.inbox = work_dir / "in" / f"{name}.parquet"
        self.output = work_dir / "out"
        self.inbox.mkdir(parents=True)
        for factors_path in Path(source_dir).glob("*_factors.parquet"):
            shutil.copy(factors_path, self.inbox.parent)
        rows = pq.read_table(Path(source_dir) / f"{name}.parquet")
        self.waiting = rows.take(np.random.default_rng(0).permutation(len(rows)))
        self.run = lambda: job(spark, str(self.inbox.parent), str(self.output))

    def deliver(self, count=None):
        batch = self.waiting[:count]
        pq.write_table(
            batch, self.inbox / f"part-{len(list(self.inbox.iterdir()))}.parquet"
        )
        self.waiting = self.waiting[len(batch) :]

    def run_and_stop(self, monkeypatch, after_commit):
        """Run the job and inject a failure just before or after a micro-batch's final commit."""
        original_create_marker = committed.create_marker

        def fail_on_final_commit(spark, path):
            is_final_commit = "quarantine" not in path and "_cells" not in path
            if after_commit or not is_final_commit:
                original_create_marker(spark, path)
            if is_final_commit:
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch:
            patch.setattr(committed, "create_marker", fail_on_final_commit)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                self.run()


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (streams.stream_convert_ratings, "rating_lines"),
        (streams.stream_play_counts, "plays"),
        (streams.stream_predict, "score_requests"),
        (streams.stream_error_monitor, "ratings"),
        (streams.stream_user_factors, "ratings"),
    ],
)
def test_exactly_once_processing_across_restarts(
    spark, odd_dir, tmp_path, monkeypatch, job, name
):
    harness = StreamingJobHarness(spark, job, odd_dir, name, tmp_path)
    for after_commit in (True, False):
        harness.deliver(len(harness.waiting) // 3)
        harness.run_and_stop(monkeypatch, after_commit)
    harness.deliver()
    assert_matches_sql(
        harness.run(), odd_dir, getattr(streams_sql, job.__name__.upper())
    )
    if name == "rating_lines":
        quarantine = AppendTable(spark, harness.output / "quarantine")
        assert_matches_sql(quarantine.read(), odd_dir, CSV_REJECTS)


def test_online_training_recovers_from_small_initial_batches(
    spark, small_dir, tmp_path, monkeypatch
):
    harness = StreamingJobHarness(
        spark, streams.stream_online_nmf, small_dir, "ratings", tmp_path
    )
    harness.deliver(0)
    assert harness.run().isEmpty()
    for count, after_commit in ((1, True), (30, False)):
        harness.deliver(count)
        harness.run_and_stop(monkeypatch, after_commit)
    harness.deliver(len(harness.waiting) - 100)
    harness.run()
    harness.deliver()
    matrix = matrix_of(small_dir, RATINGS_SQL)
    assert_good_fit(matrix, *extract_factor_matrices(harness.run(), matrix))
    published_versions = [
        version.name for version in ModelStore(spark, harness.output).commits()
    ]
    assert published_versions == [f"batch-{batch_id}" for batch_id in range(5)]


def test_online_training_allocates_components_to_new_users_and_movies(
    spark, small_dir, tmp_path
):
    harness = StreamingJobHarness(
        spark, streams.stream_online_nmf, small_dir, "ratings", tmp_path
    )
    new_id_ratings = harness.waiting
    for col_index, name in enumerate(["user_id", "movie_id"]):
        new_id_ratings = new_id_ratings.set_column(
            col_index, name, pc.add(new_id_ratings[name], 2**50)
        )
    harness.waiting = pa.concat_tables([harness.waiting, new_id_ratings])
    harness.deliver()
    matrix = to_dense_matrix(run_sql(harness.inbox.parent, RATINGS_SQL))
    assert_good_fit(matrix, *extract_factor_matrices(harness.run(), matrix))


def test_online_training_reassigns_component_to_dominant_cell(spark, odd_dir, tmp_path):
    harness = StreamingJobHarness(
        spark, streams.stream_online_nmf, odd_dir, "ratings", tmp_path
    )
    initial_factors = pa.table(
        {"id": range(10), "features": list(np.eye(10, dtype=np.float32))}
    )
    for side in ("user", "movie"):
        pq.write_table(
            initial_factors, harness.inbox.parent / f"{side}_factors.parquet"
        )
    for batch in ([(n, 5.0) for n in range(11)], [(10, 3.5)], [(10, 50.0)]):
        rows = [{"user_id": n, "movie_id": n, "rating": rating} for n, rating in batch]
        harness.waiting = pa.Table.from_pylist(rows, harness.waiting.schema)
        harness.deliver()
        matrix = to_dense_matrix(run_sql(harness.inbox.parent, RATINGS_SQL))
        assert_good_fit(
            matrix, *extract_factor_matrices(harness.run(), matrix), share=0.99
        )


def test_refit_raises_when_not_converged(spark):
    cells = create_ratings_df(spark, [(n % 9, n % 7, 1.0 + n % 5) for n in range(40)])
    with pytest.raises(RuntimeError, match="did not converge"):
        refit_all(cells, Factorization.empty(cells, 3), sweeps=1, tol=1e-12, max_iter=2)


def test_micro_batch_reads_only_affected_partitions(spark, tmp_path, monkeypatch):
    schema = "user long, item long, rating double"
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for batch_id, ids in enumerate([range(200), *([n % 2] for n in range(24))]):
        rows = {"user": ids, "item": [0] * len(ids), "rating": [1.0] * len(ids)}
        pq.write_table(pa.table(rows), input_dir / f"{batch_id}.parquet")
        os.utime(input_dir / f"{batch_id}.parquet", (batch_id, batch_id))
    users_table = KeyedTable(spark, tmp_path / "out", ["id"], snapshot_every=4, parts=8)
    read_file_counts = []

    def fetch_spy(keys_df):
        result_df = KeyedTable.fetch(users_table, keys_df)
        read_file_counts.append(
            sum(users_table.path in file for file in result_df.inputFiles())
        )
        return result_df

    monkeypatch.setattr(users_table, "fetch", fetch_spy)
    stream = read_parquet_stream(spark, input_dir, schema, files_per_batch=1)
    maintain_user_factors(
        stream, create_factors_df(spark, [0], [[1]]), 1, users_table
    ).awaitTermination()
    assert len(read_file_counts) == 24 and max(read_file_counts) == 4
    written_file_counts = [
        len(list(Path(commit.folder).rglob("*.parquet")))
        for commit in users_table.commits()
    ]
    assert written_file_counts[0] == 8 and set(written_file_counts[1:]) == {1}
    entries = collect_sorted_rows(users_table.read().select("id", "entries"))
    assert entries == [(n, 1 + 12 * (n < 2)) for n in range(200)]

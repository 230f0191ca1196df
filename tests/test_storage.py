"""Tests for table commits, model versioning and the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from factorloom.operators.maintenance import merge_latest
from factorloom.plans.concurrency import map_concurrently
from factorloom.plans.lineage import (
    RollingCheckpoint,
    materialize,
    materialize_and_clean_shuffles,
    scratch_scope,
    get_shared_dir,
)
from factorloom.queries import factors, factors_sql, preparation, preparation_sql
from factorloom.queries.inputs import read_usable_ratings
from factorloom.settings import overridden
from factorloom.sources.committed import AppendTable
from factorloom.sources.keyed import KeyedTable
from factorloom.sources.models import ModelStore
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.dense import create_model, table


def create_key_value_df(spark, *rows):
    return table(spark, rows, "key int, value string")


def local_path(uri):
    return Path(uri.removeprefix("file:"))


def test_appends_are_atomic_idempotent_and_preserve_existing_rows(spark, tmp_path):
    append_table = AppendTable(spark, tmp_path / "log")
    with pytest.raises(FileNotFoundError):
        append_table.read()
    append_table.append("first", create_key_value_df(spark, (1, "a")))
    with pytest.raises(KeyboardInterrupt), append_table.commit(
        "second"
    ) as aborted_commit:
        create_key_value_df(spark, (2, "half-written")).write.parquet(
            aborted_commit.folder
        )
        raise KeyboardInterrupt
    append_table.append("second", create_key_value_df(spark, (2, "b")))
    append_table.append("first", create_key_value_df(spark, (1, "again")))
    assert collect_sorted_rows(append_table.read()) == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError):
        append_table.append("../outside", create_key_value_df(spark))


def test_upserts_keep_latest_row_per_key_across_snapshots(spark, tmp_path):
    keyed_table = KeyedTable(spark, tmp_path, ["key"], snapshot_every=2, parts=8)
    keyed_table.upsert("a", create_key_value_df(spark, (1, "a"), (2, "a")))
    keyed_table.upsert("b", create_key_value_df(spark, (2, "b"), (3, "b")))
    keyed_table.upsert("c", create_key_value_df(spark, (2, None)))
    keyed_table.upsert("d", create_key_value_df(spark, (3, "d")))
    keyed_table.upsert("b", create_key_value_df(spark, (1, "again")))
    assert [commit.name for commit in keyed_table.commits()] == [
        "a",
        "b",
        "c",
        "snapshot",
        "d",
    ]
    assert collect_sorted_rows(keyed_table.read()) == [(1, "a"), (2, None), (3, "d")]
    assert collect_sorted_rows(keyed_table.read(as_of="b")) == [
        (1, "a"),
        (2, "b"),
        (3, "b"),
    ]
    assert collect_sorted_rows(keyed_table.changes("d")) == [(3, "d")]


def test_model_store_loads_latest_or_specified_version(spark, tmp_path):
    store = ModelStore(spark, tmp_path)
    store.publish("old", create_model(spark, [[1]], [[2]]))
    store.publish("new", create_model(spark, [[3, 4]], [[5, 6]]))
    assert (store.load().rank, collect_sorted_rows(store.load().items)) == (
        2,
        [(0, [5, 6])],
    )
    assert collect_sorted_rows(store.load(store.commits()[0]).users) == [(0, [1])]


def test_refresh_user_factors_is_idempotent(spark, odd_dir, tmp_path):
    factors.refresh_user_factors(spark, odd_dir, str(tmp_path))
    rerun_df = factors.refresh_user_factors(spark, odd_dir, str(tmp_path))
    assert_matches_sql(rerun_df, odd_dir, factors_sql.REFRESH_USER_FACTORS)


def test_ratings_merge_is_idempotent(spark, odd_dir, tmp_path):
    preparation.upsert_latest_ratings(spark, odd_dir, str(tmp_path))
    ratings_table = KeyedTable(spark, tmp_path, ["user", "item"])
    merge_latest(
        ratings_table,
        "replay",
        read_usable_ratings(spark, odd_dir),
        ["rated_at", "received_at"],
    )
    assert ratings_table.changes("replay").isEmpty()
    rerun_df = preparation.upsert_latest_ratings(spark, odd_dir, str(tmp_path))
    assert_matches_sql(rerun_df, odd_dir, preparation_sql.UPSERT_LATEST_RATINGS)


def test_scratch_tables_are_written_to_shared_dir(spark):
    for file in materialize(spark.range(3)).inputFiles():
        assert local_path(file).is_relative_to(local_path(get_shared_dir(spark)))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = [
            materialize(outer_df),
            *map_concurrently(spark, materialize, [outer_df]),
        ]
        files = [file for df in scoped_dfs for file in df.inputFiles()]
    assert files and not any(local_path(file).exists() for file in files)
    assert outer_df.count() == 3


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_rolling_checkpoint_retains_only_latest_files(spark):
    get_shared_dir(spark)
    checkpoint_dir = local_path(spark.sparkContext.getCheckpointDir())
    existing_paths = set(checkpoint_dir.iterdir())
    checkpoint = RollingCheckpoint()
    df = spark.range(3)
    for _ in range(3):
        df = checkpoint.take(df.selectExpr("id + 1 AS id"))
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert collect_sorted_rows(df) == [(3,), (4,), (5,)]
    checkpoint.release()
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_overridden_config_is_restored(spark):
    key = "spark.sql.adaptive.enabled"
    original_value = spark.conf.get(key)
    with pytest.raises(KeyboardInterrupt), overridden(spark, key, "false"):
        with overridden(spark, key, "false"):
            pass
        assert spark.conf.get(key) == "false"
        raise KeyboardInterrupt
    assert spark.conf.get(key) == original_value


def test_materialize_with_cleanup_preserves_rows_and_removes_shuffle_output(spark):
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()

    def get_shuffle_ids():
        return set(tracker.shuffleStatuses().keys().mkString(" ").split())

    existing_shuffle_ids = get_shuffle_ids()
    result_df = materialize_and_clean_shuffles(
        spark.range(100).selectExpr("id % 4 AS id").groupBy("id").count()
    )
    assert get_shuffle_ids() <= existing_shuffle_ids
    assert sorted(result_df.collect()) == [(key, 25) for key in range(4)]

"""Helpers for measuring the shuffle and output metrics of Spark jobs."""

import uuid
from pathlib import Path


def measure_shuffle_write_bytes(spark, action):
    """Run ``action()`` and return the total shuffle bytes written by its stages."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def measure_shuffle_write_rows(spark, action):
    """Run ``action()`` and return the total shuffle records written by its stages."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def measure_output_rows(spark, action):
    """Run ``action()`` and return the total rows written to tables by its stages."""
    return sum(stage.outputRecords() for stage in _collect_stage_metrics(spark, action))


def _collect_stage_metrics(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    assert stage_ids
    # Spark evicts skipped stages first when the status store is full. Only those may be missing.
    retained_ids = [
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    ]
    assert len(stage_ids) - len(retained_ids) <= sum(
        status_store.job(job.jobId).numSkippedStages() for job in jobs
    )
    return [status_store.lastStageAttempt(stage_id) for stage_id in retained_ids]


def list_shuffle_files(spark):
    """Return the shuffle data files on disk for a local Spark session."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }

"""Fault injection to verify on real data that a job recovers from a crash between writing and committing a batch."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame

from shoptrail.sources.streams import stream_files
from shoptrail.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)


class _CrashingJob(StreamJob):
    """Wraps a job so that it fully writes its first micro-batch, then fails before Spark can commit the batch."""

    def __init__(self, job: StreamJob):
        super().__init__(job.spark, job.folder)
        self.job = job
        self.output_mode = job.output_mode
        self.crashed = False

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.job.prepare(stream)

    def process(self, batch_df: DataFrame, version: int) -> None:
        self.job.process(batch_df, version)
        self.crashed = True
        raise InterruptedError("planned stop of a restart drill")

    def result(self) -> DataFrame:
        return self.job.result()


def crash_after_next_batch(job: StreamJob, stream: DataFrame) -> None:
    """Run `job` so that its next micro-batch is fully written but not committed, and is replayed on restart."""
    crashing_job = _CrashingJob(job)
    try:
        crashing_job.catch_up(stream)
    except StreamingQueryException:
        if not crashing_job.crashed:
            raise


def simulate_crash_recovery(
    job_factory: Callable[[], Job], records: DataFrame, pre_crash_filter: Column
) -> Job:
    """Run a job on the ad-click `records` matching `pre_crash_filter`, crash it, and restart it to process the rest.

    `job_factory` must create the same job on the same folder each time. The restarted job is returned.
    """
    job = job_factory()
    input_path = f"{job.folder}/inbox"
    records.filter(pre_crash_filter).write.parquet(input_path)
    crash_after_next_batch(job, stream_files(job.spark, input_path, "ads_log"))
    records.filter(~pre_crash_filter).write.parquet(input_path, "append")
    return job_factory().catch_up(stream_files(job.spark, input_path, "ads_log"))

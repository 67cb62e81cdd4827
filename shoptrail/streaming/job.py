"""Base classes for streaming jobs: query startup and exactly-once processing across restarts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from shoptrail.folders import claim_folder, list_names
from shoptrail.reuse import stored_meanwhile
from shoptrail.sinks.tables import VersionedTable
from shoptrail.sizing import bounded_tasks

LIVE_TRIGGER_INTERVAL = "4 seconds"

# Use RocksDB so that unbounded state does not have to fit on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = Lock()


class StreamJob(ABC):
    """A streaming query and the tables it maintains under `folder`.

    After a restart, Spark replays an uncommitted micro-batch with the same batch ID. A job uses that ID as the
    version of everything it writes and reads its tables as they were before that version, which makes processing a
    batch idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, version: int) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored result."""

    def start(
        self,
        stream: DataFrame,
        checkpoint: str | None = None,
        every: str | None = LIVE_TRIGGER_INTERVAL,
    ) -> StreamingQuery:
        """Start the query with trigger interval `every`; if it is None, process the available data and stop.

        The tables are tied to one `checkpoint`, by default in the job's folder. The job fails if run with a different
        checkpoint, whose batch IDs would restart from 0, or if the checkpoint is reused with different tables.
        """
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint or f"{self.folder}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._take_read)
        )
        with _temporary_conf_defaults(self.spark, _STATE_STORE_SETTINGS):
            return writer.start()

    def catch_up(self, stream: DataFrame, checkpoint: str | None = None) -> Self:
        """Process all data available in `stream` since the checkpoint, blocking until done."""
        with bounded_tasks(stream.sparkSession):
            self.start(stream, checkpoint, every=None).awaitTermination()
        return self

    def query_id(self) -> str:
        """Return the query ID (set only during a micro-batch). It is stored in the checkpoint and survives restarts."""
        return self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")

    def _take_read(self, batch_df: DataFrame, version: int) -> None:
        owner_folder = f"{self.folder}/query"
        if version > 0 and not list_names(self.spark, owner_folder):
            raise RuntimeError(
                f"the checkpoint is at read {version}, but {self.folder} lacks the earlier reads"
            )
        if not claim_folder(self.spark, owner_folder, self.query_id()):
            raise RuntimeError(
                f"the tables in {self.folder} were written under another checkpoint"
            )
        self.process(batch_df, version)


class StatefulAggregationJob(StreamJob):
    """A job that receives each micro-batch together with the running aggregates for the keys in that batch.

    The aggregates live in Spark's state store: they are partially aggregated before the shuffle and looked up by key,
    so their cost scales with the batch rather than the full history. A batch can be an entire backlog, so its size
    determines the number of tasks.
    """

    output_mode = "update"

    @abstractmethod
    def branches(self, stream: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the row-level stream and the streaming aggregation."""

    @abstractmethod
    def update(self, batch_df: DataFrame, aggregates: DataFrame, version: int) -> None:
        """Update the tables with one micro-batch of the two `branches`."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        records, aggregates = (
            branch.select(struct("*")) for branch in self.branches(stream)
        )
        return records.toDF("row").unionByName(
            aggregates.toDF("running"), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        with stored_meanwhile(batch_df, self.spark, f"{self.folder}/reads/") as staged:
            branches = (
                staged.filter(col(name).isNotNull()).select(f"{name}.*")
                for name in staged.columns
            )
            with bounded_tasks(self.spark, staged.count()):
                self.update(*branches, version)


def append_updates(table: VersionedTable, updates: DataFrame, version: int) -> None:
    """Append the output of a stateful stream.

    A batch that is already stored is still evaluated; otherwise Spark's state store would fall behind.
    """
    if table.has(version):
        updates.write.format("noop").mode("append").save()
    else:
        table.append(updates, version)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the `settings` that are unset in the session, so that a new query inherits them."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)

"""Tables loaded incrementally from log deliveries. Loads are idempotent, so replaying a delivery has no effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    substring,
    when,
)

from shoptrail.concurrency import run_concurrently
from shoptrail.functions.times import parse_action_time, format_time
from shoptrail.operators.sessions import session_summaries, summary_merge_aggs
from shoptrail.sinks.tables import KeyedTable, RunTable, SetTable
from shoptrail.sources.schemas import SCHEMAS


class ActionArchive:
    """Deduplicated archive of actions with a valid timestamp, partitioned by `event_day`."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = SCHEMAS["user_visit_action"]
        self.spark = spark
        self.actions = SetTable(
            spark,
            f"{folder}/actions",
            f"{schema}, event_day string",
            divided_by="event_day",
        )
        self.quarantine = RunTable(spark, f"{folder}/quarantine", schema)

    def load(self, delivery_df: DataFrame, run_id: str) -> None:
        """Append new actions to their day partitions, and quarantine those with invalid timestamps under `run_id`."""
        has_invalid_time = parse_action_time(col("action_time")).isNull()
        valid_df = delivery_df.filter(~has_invalid_time).withColumn(
            "event_day", substring("action_time", 1, len("yyyy-MM-dd"))
        )
        run_concurrently(
            self.spark,
            lambda: self.actions.add(valid_df),
            lambda: self.quarantine.append(
                delivery_df.filter(has_invalid_time), run_id
            ),
        )

    def daily_counts(self) -> DataFrame:
        """Count actions, late-arriving actions and distinct sessions per event day."""
        return (
            self.actions.read()
            .groupBy("event_day")
            .agg(
                count("*").alias("row_count"),
                count_if(col("action_date") > col("event_day")).alias("late_count"),
                count_distinct("session_id").alias("session_count"),
            )
        )


class SessionTable:
    """Table of one summary row per session, updated from deliveries numbered sequentially from 0."""

    def __init__(self, spark: SparkSession, path: str):
        self.summaries = KeyedTable(
            spark,
            path,
            "session_id string",
            "start_second bigint, end_second bigint, step_length bigint, first_delivery bigint, last_delivery bigint",
        )

    def merge(self, delivery_df: DataFrame, delivery_number: int) -> None:
        """Merge a delivery of actions into the session summaries. An already merged delivery is ignored."""
        if delivery_number > 0 and not self.summaries.has(delivery_number - 1):
            raise ValueError(
                f"delivery {delivery_number} cannot be merged before delivery {delivery_number - 1}"
            )
        updates_df = session_summaries(delivery_df).withColumns(
            {
                "first_delivery": lit(delivery_number),
                "last_delivery": lit(delivery_number),
            }
        )
        delivery_aggs = [
            F.min("first_delivery").alias("first_delivery"),
            F.max("last_delivery").alias("last_delivery"),
        ]
        self.summaries.merge(
            updates_df, delivery_number, [*summary_merge_aggs(), *delivery_aggs]
        )

    def read(self) -> DataFrame:
        """Return each session with its `change_kind` in the latest delivery: `kept`, `updated` or `inserted`."""
        last_version = self.summaries.last_version()
        change_kind = when(col("first_delivery") == last_version, "inserted").when(
            col("last_delivery") == last_version, "updated"
        )
        return self.summaries.read().select(
            "session_id",
            format_time(col("start_second")).alias("start_time"),
            format_time(col("end_second")).alias("end_time"),
            "step_length",
            change_kind.otherwise("kept").alias("change_kind"),
        )


def add_to_blacklist(users: DataFrame, path: str) -> DataFrame:
    """Add the `user_id` values of `users` to the blacklist at `path`, and return the deduplicated blacklist."""
    blacklist = SetTable(users.sparkSession, path, SCHEMAS["ad_blacklist"])
    blacklist.add(users.select("user_id"))
    return blacklist.read()

"""Streaming versions of the report's analyses. Actions may arrive out of order, and sessions never time out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    lit,
    sort_array,
    transform,
    when,
)

from shoptrail.functions.times import floor_to_multiple, format_time
from shoptrail.operators import pages
from shoptrail.operators.actions import hot_session_predicate, filter_session_actions
from shoptrail.operators.categories import (
    TOP_CATEGORIES,
    category_counts,
    rank_categories,
)
from shoptrail.operators.sessions import (
    to_partial_summaries,
    bucket_count_aggs,
    summary_merge_aggs,
)
from shoptrail.reuse import cached
from shoptrail.sinks.tables import KeyedTable, VersionedTable
from shoptrail.streaming.job import StatefulAggregationJob, StreamJob, append_updates

_SLICE_SECONDS = 600


def _slice_of(seconds_col: str) -> Column:
    return floor_to_multiple(col(seconds_col), _SLICE_SECONDS).alias("slice")


class SessionStatsJob(StatefulAggregationJob):
    """Maintains total, short and shallow session counts per start hour.

    Session summaries are kept in Spark's state store. For each session in a micro-batch, its previous contribution is
    retracted from the counts and the new one is added, possibly in another bucket or an earlier hour. The last counted
    summary is stored under the time slice of the session's start, and only those slices are scanned.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        summary_schema = "start_second bigint, end_second bigint, step_length bigint"
        counts_schema = "session_count bigint, short_count bigint, shallow_count bigint"
        key_schema = "slice bigint, session_id string"
        self.counted = KeyedTable(
            spark, f"{folder}/counted", key_schema, summary_schema, by_period=True
        )
        self.hours = KeyedTable(
            spark, f"{folder}/hours", "start_hour string", counts_schema, by_period=True
        )

    def branches(self, stream: DataFrame) -> tuple[DataFrame, DataFrame]:
        action_times = filter_session_actions(stream).select("session_id", "second")
        slices = collect_set(_slice_of("second")).alias("slices")
        return action_times, to_partial_summaries(action_times).groupBy(
            "session_id"
        ).agg(*summary_merge_aggs(), slices)

    def update(self, batch_df: DataFrame, state_df: DataFrame, version: int) -> None:
        batch_stats = batch_df.groupBy("session_id").agg(
            F.min("second").alias("first_new"), count("*").alias("new_steps")
        )
        resumed_sessions = state_df.join(batch_stats, "session_id").filter(
            col("step_length") > col("new_steps")
        )
        # If the micro-batch contains a session's earliest action, its previous start could be in any of its slices.
        start_unchanged = col("first_new") > col("start_second")
        candidate_slice = explode(
            when(start_unchanged, array(_slice_of("start_second"))).otherwise(
                col("slices")
            )
        )
        with cached(
            self.counted.read(
                version,
                matching=resumed_sessions.select(
                    candidate_slice.alias("slice"), "session_id"
                ),
            )
        ) as previous_df:
            start_hour = format_time(col("start_second"), "hour").alias("start_hour")
            new_counts, old_counts = (
                summaries.groupBy(start_hour).agg(*bucket_count_aggs())
                for summaries in (state_df, previous_df)
            )
            retractions = old_counts.withColumns(
                {name: -col(name) for name in self.hours.values}
            )
            self.hours.add(new_counts.union(retractions), version)
            self.counted.upsert(
                state_df.select("*", _slice_of("start_second")),
                version,
                instead_of=previous_df,
            )

    def result(self) -> DataFrame:
        return self.hours.read()


class CategoryLeaderboardJob(StreamJob):
    """Maintains the top `k` categories. Spark's state store holds counts for all categories, not just the top `k`."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, k: int = TOP_CATEGORIES):
        super().__init__(spark, folder)
        self.k = k
        counts_schema = "click_count bigint, order_count bigint, pay_count bigint"
        self.counts = KeyedTable(
            spark, f"{folder}/counts", "category_id string", counts_schema
        )
        self.board = VersionedTable(
            spark,
            f"{folder}/board",
            f"rank_no int, category_id string, {counts_schema}",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return category_counts(stream)

    def process(self, batch_df: DataFrame, version: int) -> None:
        append_updates(self.counts, batch_df, version)
        self.board.replace(rank_categories(self.counts.read(), self.k), version)

    def result(self) -> DataFrame:
        return self.board.read()


class PageConversionJob(StatefulAggregationJob):
    """Maintains the conversion rate of each page transition in `flow`.

    A late action can fall between two stored ones and invalidate their transition. For each session in a micro-batch,
    transitions around the new steps are therefore computed with and without them, and the delta is added to the
    counts. Steps are stored by time slice, and Spark's state store tracks each session's active slices. Only slices
    with new steps and their active neighbours are scanned, regardless of session length or history size.
    """

    def __init__(
        self, spark: SparkSession, folder: str, flow: pages.Flow = pages.MAIN_FLOW
    ):
        super().__init__(spark, folder)
        self.flow = flow
        self.steps = VersionedTable(
            spark,
            f"{folder}/steps",
            "slice bigint, session_id string, second bigint, page_id bigint",
            by_period=True,
        )
        self.pairs = KeyedTable(
            spark,
            f"{folder}/pairs",
            "from_page bigint, to_page bigint",
            "transition_count bigint",
        )
        self.rates = VersionedTable(
            spark,
            f"{folder}/rates",
            "page_step string, transition_count bigint, visit_count bigint, rate double",
        )

    def branches(self, stream: DataFrame) -> tuple[DataFrame, DataFrame]:
        steps = pages.page_steps(stream).select(_slice_of("second"), "*")
        return steps, steps.groupBy("session_id").agg(
            sort_array(collect_set("slice")).alias("slices")
        )

    def update(self, batch_df: DataFrame, state_df: DataFrame, version: int) -> None:
        self.steps.append(batch_df, version)
        updated_sessions = (
            batch_df.groupBy("session_id")
            .agg(collect_set("slice").alias("new"))
            .join(state_df, "session_id")
        )
        positions = transform(
            "new", lambda new_slice: array_position("slices", new_slice)
        )
        slice_windows = transform(
            positions, lambda pos: F.slice("slices", greatest(pos - 1, lit(1)), 3)
        )
        lookup_keys = updated_sessions.select(
            explode(array_distinct(flatten(slice_windows))).alias("slice"), "session_id"
        )
        # A gap between the selected slices yields the same spurious transition in both passes, so it cancels out.
        with cached(
            self.steps.read(before=version, matching=lookup_keys).drop("slice")
        ) as old_steps:
            all_steps = batch_df.drop("slice").union(old_steps)
            is_hot_session = hot_session_predicate(all_steps)
            new_transitions, old_transitions = (
                pages.page_transitions(steps, is_hot_session)
                for steps in (all_steps, old_steps)
            )
            deltas = new_transitions.union(
                old_transitions.withColumn("copies", -col("copies"))
            )
            # Transitions outside the flow only count as visits, so collapse them into one row per source page.
            collapsed_deltas = deltas.withColumn(
                "to_page", when(pages.is_flow_transition(self.flow), col("to_page"))
            )
            flow_deltas = collapsed_deltas.filter(
                col("from_page").cast("string").isin([str(page) for page in self.flow])
            )
            self.pairs.add(
                flow_deltas.withColumnRenamed("copies", "transition_count"), version
            )
        self.rates.replace(
            pages.page_conversion(
                pages.attach_page_visits(self.pairs.read()), self.flow
            ),
            version,
        )

    def result(self) -> DataFrame:
        return self.rates.read()

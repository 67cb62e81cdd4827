"""The offline report: five analyses of one audience, written to shared result tables under one task id."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Collection
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, length, lit

from shoptrail.concurrency import once, run_concurrently
from shoptrail.conditions import ConditionsError, parse_conditions
from shoptrail.folders import claim_folder
from shoptrail.operators import categories, pages, sampling, sessions
from shoptrail.operators.actions import hot_session_predicate, get_sessionless_actions
from shoptrail.operators.audience import (
    filter_dates,
    repeat_copies,
    select_actions,
    tag_task,
)
from shoptrail.operators.skew import detect_hot_keys_from_counts
from shoptrail.reuse import materialize
from shoptrail.sinks import jdbc
from shoptrail.sinks.catalog import open_database
from shoptrail.sinks.tables import RunTable
from shoptrail.sources.schemas import SCHEMAS
from shoptrail.sources.tables import scan_table


class _AudienceAnalyses:
    """The five analyses of one audience.

    Set `shared` when running several analyses, to materialize the audience and common intermediate results once.
    A single analysis reads only the log columns it needs, which is cheaper than materializing the audience.
    """

    def __init__(
        self,
        actions: DataFrame,
        users: DataFrame,
        conditions: str,
        seed: int,
        shared: bool,
    ):
        self.conditions = conditions
        self.seed = seed
        self.shared = shared
        self.parsed = parse_conditions(conditions)
        self._in_period = filter_dates(
            actions, self.parsed.start_date, self.parsed.end_date
        )
        self.audience = self._keep(
            select_actions(actions, users, self.parsed), "audience"
        )
        self._summaries = once(
            lambda: self._keep(
                sessions.session_summaries(self.audience), "session-summaries"
            )
        )
        self._leaders = once(
            lambda: self._keep(
                categories.top_categories(self.audience), "top-categories"
            )
        )
        self._hot = once(self._find_hot_sessions)

    def _keep(self, df: DataFrame, label: str) -> DataFrame:
        return materialize(df, label) if self.shared else df

    def _find_hot_sessions(self) -> Column | None:
        if self.shared:
            return detect_hot_keys_from_counts(
                self._summaries(), "session_id", "step_length"
            )
        return hot_session_predicate(self._in_period)

    def session_stats(self) -> DataFrame:
        return sessions.session_stats(self._summaries()).select(
            lit(self.conditions).alias("conditions"), "*"
        )

    def session_sample(self) -> DataFrame:
        summaries = (
            self._summaries()
            if self.shared
            else materialize(self._summaries(), "session-summaries")
        )
        return sampling.sample_sessions(
            self.audience, summaries, self._hot(), seed=self.seed
        )

    def top_categories(self) -> DataFrame:
        return self._leaders()

    def top_category_sessions(self) -> DataFrame:
        return categories.top_category_sessions(self.audience, self._leaders())

    def page_conversion(self) -> DataFrame:
        transitions = pages.page_transitions(
            pages.page_steps(self.audience), self._hot()
        )
        return pages.page_conversion(
            pages.page_transition_counts(transitions), self.parsed.page_flow
        )


class _ResultSpec(NamedTuple):
    compute: Callable[[_AudienceAnalyses], DataFrame]
    subject: str
    columns: str
    control_total: str


# Results with the same subject are written sequentially; different subjects run concurrently.
_RESULT_SPECS = {
    "session_stat_info": _ResultSpec(
        _AudienceAnalyses.session_stats,
        subject="sessions",
        columns=(
            "conditions string, session_count bigint, short_pct double, long_pct double, shallow_pct double, "
            "deep_pct double"
        ),
        control_total="sum(session_count)",
    ),
    "random_session_info": _ResultSpec(
        _AudienceAnalyses.session_sample,
        subject="sessions",
        columns=(
            "start_hour string, draw_no int, session_id string, start_time string, step_length bigint, "
            "visit_length bigint, search_keywords string, click_product_ids string, order_product_ids string, "
            "pay_product_ids string"
        ),
        control_total="count(DISTINCT start_hour)",
    ),
    "category_top10": _ResultSpec(
        _AudienceAnalyses.top_categories,
        subject="categories",
        columns="rank_no int, category_id string, click_count bigint, order_count bigint, pay_count bigint",
        control_total="sum(click_count + order_count + pay_count)",
    ),
    "top10": _ResultSpec(
        _AudienceAnalyses.top_category_sessions,
        subject="categories",
        columns="category_id string, rank_no int, session_id string, click_count bigint",
        control_total="sum(click_count)",
    ),
    "page_conversion": _ResultSpec(
        _AudienceAnalyses.page_conversion,
        subject="pages",
        columns="page_step string, transition_count bigint, visit_count bigint, rate double",
        control_total="sum(transition_count)",
    ),
}

RESULT_TABLES = tuple(_RESULT_SPECS)


class OfflineReport:
    """The report's result tables, stored under one folder.

    Writes are idempotent per task. Rerunning with the same task id writes only the missing results, so an
    interrupted run can be resumed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.tables = {
            name: RunTable(spark, f"{folder}/{name}", f"task_id string, {spec.columns}")
            for name, spec in _RESULT_SPECS.items()
        }
        self.quarantine = RunTable(
            spark,
            f"{folder}/quarantine",
            f"task_id string, {SCHEMAS['user_visit_action']}, verdict string",
        )

    def run(
        self,
        actions: DataFrame,
        users: DataFrame,
        conditions: str,
        task_id: str | None = None,
        results: Collection[str] = RESULT_TABLES,
        seed: int = sampling.DEFAULT_SEED,
    ) -> str:
        """Write `results` for the audience selected by the JSON `conditions`, and return the task id.

        An id is generated if none is given. Malformed conditions are rejected before anything is written, and a
        failed write fails the run.
        """
        task_id = task_id or str(uuid.uuid4())
        missing_results = [
            name for name in results if not self.tables[name].has(task_id)
        ]
        self._register(task_id, conditions)
        analyses = _AudienceAnalyses(
            actions, users, conditions, seed, shared=len(missing_results) > 1
        )

        def write_results(subject: str) -> None:
            for name in missing_results:
                if _RESULT_SPECS[name].subject == subject:
                    self.tables[name].append(
                        tag_task(_RESULT_SPECS[name].compute(analyses), task_id),
                        task_id,
                    )

        def quarantine_sessionless_actions() -> None:
            sessionless_df = get_sessionless_actions(analyses.audience)
            self.quarantine.append(
                tag_task(repeat_copies(sessionless_df), task_id), task_id
            )

        subjects = {_RESULT_SPECS[name].subject for name in results}
        steps = [partial(write_results, subject) for subject in subjects]
        if subjects & {"sessions", "pages"} and not self.quarantine.has(task_id):
            steps.append(quarantine_sessionless_actions)
        run_concurrently(self.spark, *steps)
        return task_id

    def run_on_database(
        self, database: str, conditions: str, task_id: str | None = None
    ) -> str:
        """Call `run` on the tables loaded into `database` by this or an earlier application."""
        open_database(self.spark, database)
        actions, users = (
            scan_table(self.spark, database, name)
            for name in ("user_visit_action", "user_info")
        )
        return self.run(actions, users, conditions, task_id)

    def control_totals(self, task_id: str) -> DataFrame:
        """Return the task's row count and control total for each result table, for reconciling runs."""
        totals = [
            self.tables[name]
            .read(task_id)
            .agg(
                lit(name).alias("result_table"),
                count("*").alias("row_count"),
                coalesce(expr(spec.control_total), lit(0)).alias("total"),
            )
            for name, spec in _RESULT_SPECS.items()
        ]
        return tag_task(reduce(DataFrame.union, totals), task_id)

    def export(self, task_id: str, database: jdbc.Database) -> None:
        """Export the task's results to same-named tables in `database`, skipping tables that already have them."""
        # Some databases do not support equality comparisons on their long text type.
        matches_task_id = col("task_id").startswith(task_id) & (
            length("task_id") == len(task_id)
        )
        for name, table in self.tables.items():
            jdbc.create_table(self.spark, database, name, table.schema)
            if (
                jdbc.read_jdbc(self.spark, database, name)
                .filter(matches_task_id)
                .isEmpty()
            ):
                jdbc.jdbc_append(table.read(task_id), database, name)

    def _register(self, task_id: str, conditions: str) -> None:
        """Record the task's conditions, so that a restart cannot mix the results of two audiences."""
        folder = f"{self.folder}/conditions/run={quote(task_id, safe='')}"
        conditions_hash = hashlib.sha256(
            repr(parse_conditions(conditions)).encode()
        ).hexdigest()
        if not claim_folder(self.spark, folder, f"{conditions_hash}.json", conditions):
            raise ConditionsError(
                f"task {task_id} was started with other conditions; they are recorded in {folder}"
            )

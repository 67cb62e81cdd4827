"""Page navigation analysis. Actions within a session are ordered by time, then by page id."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    get,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
)

from shoptrail.functions.counts import row_weight, total
from shoptrail.functions.text import composite_key
from shoptrail.functions.times import floor_to_multiple
from shoptrail.operators.actions import filter_session_actions
from shoptrail.operators.ranking import descending_key, top_k
from shoptrail.operators.timelines import with_lead_rows

MAIN_FLOW = (1, 2, 3, 4, 5, 6, 7)

Flow = Sequence[int | str]
"""An ordered sequence of page ids. A string id must match the page id's decimal representation exactly."""


def page_steps(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select `session_id`, `second` and `page_id` from valid session actions, plus `by` and `copies` if present."""
    weight_columns = ["copies"] if "copies" in actions.columns else []
    return filter_session_actions(actions).select(
        *by, "session_id", "second", "page_id", *weight_columns
    )


def page_transitions(
    steps: DataFrame, hot: Column | None, by: Sequence[str] = ()
) -> DataFrame:
    """Pair each `page_steps` row with the next row in its session. Apply this before filtering out any pages.

    The output has `from_page`, `from_second`, `to_page` and `to_second` (the last two are null for a session's last
    action), `opens` (true for a session's first action) and `copies`.
    """
    return with_lead_rows(steps, ["session_id", *by], hot).select(
        *by,
        "session_id",
        col("page_id").alias("from_page"),
        col("second").alias("from_second"),
        col("next_1.page_id").alias("to_page"),
        col("next_1.second").alias("to_second"),
        "opens",
        "copies",
    )


def page_step() -> Column:
    """Return the label of a page transition, such as `1_2`."""
    return composite_key("_", "from_page", "to_page").alias("page_step")


def is_flow_transition(flow: Flow) -> Column:
    """Return a predicate that is true when `from_page` and `to_page` are consecutive in `flow`."""
    return page_step().isin(
        [f"{from_page}_{to_page}" for from_page, to_page in pairwise(flow)]
    )


def filter_flow_pages(steps: DataFrame, flow: Flow) -> DataFrame:
    """Filter `steps` to the source pages of the transitions in `flow`."""
    return steps.filter(
        col("page_id").cast("string").isin([str(page) for page in flow[:-1]])
    )


def page_visit_counts(steps: DataFrame, flow: Flow) -> DataFrame:
    """Count actions (not distinct sessions) on the source page of each transition in `flow`."""
    visits = filter_flow_pages(steps, flow).select("page_id", row_weight(steps))
    return visits.groupBy("page_id").agg(F.sum("copies").alias("visit_count"))


def page_pair_counts(transitions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `transition_count` per `from_page` and `to_page`. A null `to_page` represents an exit."""
    return transitions.groupBy(*by, "from_page", "to_page").agg(
        F.sum("copies").alias("transition_count")
    )


def attach_page_visits(pair_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the source page's `visit_count` and the transition `rate` to each page pair, then drop exits.

    Every visit ends in a transition or an exit, so visits can be derived from the pair counts without a second scan.
    """
    visit_count = F.sum("transition_count").over(Window.partitionBy(*by, "from_page"))
    return (
        pair_counts.withColumn("visit_count", visit_count)
        .filter(col("to_page").isNotNull())
        .withColumn("rate", col("transition_count") / col("visit_count"))
    )


def page_transition_counts(transitions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count and rate of every page-to-page transition."""
    return attach_page_visits(page_pair_counts(transitions, by), by)


def page_conversion(transition_counts: DataFrame, flow: Flow = MAIN_FLOW) -> DataFrame:
    """Filter `page_transition_counts` to the transitions in `flow`. Unlike in a funnel, each rate is independent."""
    return transition_counts.filter(is_flow_transition(flow)).select(
        page_step(), "transition_count", "visit_count", "rate"
    )


def page_engagement(transitions: DataFrame) -> DataFrame:
    """Compute views, entries, exits, bounces and mean dwell time (seconds until the next action) per page."""
    is_exit = col("to_page").isNull()
    dwell_seconds = (col("to_second") - col("from_second")) * col("copies")
    return transitions.groupBy(col("from_page").alias("page_id")).agg(
        F.sum("copies").alias("view_count"),
        count_if("opens").alias("entry_count"),
        count_if(is_exit).alias("exit_count"),
        count_if(col("opens") & is_exit).alias("bounce_count"),
        try_divide(F.sum(dwell_seconds), total("copies", ~is_exit)).alias(
            "mean_dwell_seconds"
        ),
    )


def top_page_paths(
    steps: DataFrame, hot: Column | None, path_length: int = 4, k: int = 100
) -> DataFrame:
    """Return the top `k` paths of `path_length` consecutive pages, ranked by session count."""
    pages = [
        col("page_id"),
        *(col(f"next_{offset}.page_id") for offset in range(1, path_length)),
    ]
    paths = (
        with_lead_rows(steps, ["session_id"], hot, ahead=path_length - 1)
        .filter(pages[-1].isNotNull())
        .groupBy(composite_key("_", *pages).alias("page_path"), "session_id")
        .agg(F.sum("copies").alias("path_count"))
        .groupBy("page_path")
        .agg(count("*").alias("session_count"), F.sum("path_count").alias("path_count"))
    )
    top_paths = top_k(
        paths,
        k,
        [descending_key("session_count"), descending_key("path_count"), "page_path"],
    )
    return top_paths.select("rank_no", *paths.columns)


def page_funnel(
    actions: DataFrame, hot: Column | None, flow: Sequence[int] = MAIN_FLOW
) -> DataFrame:
    """Count the sessions that reach each step of `flow` in order, allowing other pages in between.

    A session segment can be summarized as a mapping from starting to ending funnel depth, and these mappings
    compose. `hot` sessions are therefore aggregated per hour in separate tasks, each holding at most one entry per
    second and flow page. Other sessions are processed as a single segment starting at depth 0.
    """
    flow_pages = array(*(lit(page).cast("long") for page in flow))
    steps = page_steps(actions.filter(col("page_id").isin(list(flow))))
    visited = sort_array(collect_set(struct("second", "page_id")))["page_id"].alias(
        "visited"
    )

    def advance_funnel(start_depth: Column) -> Column:
        return aggregate(
            "visited",
            start_depth,
            lambda depth, page: depth
            + page.eqNullSafe(get(flow_pages, depth)).cast("int"),
        )

    regular_sessions = (
        (steps if hot is None else steps.filter(~hot))
        .groupBy("session_id")
        .agg(visited)
    )
    depths = regular_sessions.select(advance_funnel(lit(0)).alias("depth"))
    if hot is not None:
        end_depths = transform(sequence(lit(0), lit(len(flow))), advance_funnel).alias(
            "outcomes"
        )
        hot_depths = (
            steps.filter(hot)
            .groupBy(
                "session_id", floor_to_multiple(col("second"), 3_600).alias("hour")
            )
            .agg(visited)
            .groupBy("session_id")
            .agg(
                sort_array(collect_list(struct("hour", end_depths)))["outcomes"].alias(
                    "hours"
                )
            )
            .select(
                aggregate(
                    "hours", lit(0), lambda depth, mapping: get(mapping, depth)
                ).alias("depth")
            )
        )
        depths = depths.unionByName(hot_depths)

    step_counts = depths.agg(
        array(*(count_if(col("depth") > index) for index in range(len(flow)))).alias(
            "counts"
        )
    )
    return step_counts.select(
        "counts", posexplode("counts").alias("done", "session_count")
    ).select(
        (col("done") + 1).alias("step_no"),
        "session_count",
        try_divide("session_count", get("counts", col("done") - 1)).alias("step_rate"),
    )

"""Page traffic and navigation path analytics over the full action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.times import epoch_seconds
from shoptrail.models import navigation
from shoptrail.operators import pages
from shoptrail.operators.actions import hot_session_predicate
from shoptrail.plans.common import HOLDOUT_START, TRANSITIONS_SQL, timed_sql
from shoptrail.sources.tables import read_actions


def _read_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    actions = read_actions(spark, data_dir)
    return pages.page_transitions(
        pages.page_steps(actions), hot_session_predicate(actions)
    )


def page_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and rate of every page-to-page transition."""
    return pages.page_transition_counts(_read_transitions(spark, data_dir))


PAGE_TRANSITION_COUNTS_SQL = (
    f"WITH {timed_sql()}, {TRANSITIONS_SQL} SELECT * FROM transitions"
)


def page_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits to the source page of each transition in the main flow. Does not require sorting sessions."""
    return pages.page_visit_counts(
        pages.page_steps(read_actions(spark, data_dir)), pages.MAIN_FLOW
    )


PAGE_VISIT_COUNTS_SQL = f"""
WITH {timed_sql()}
SELECT page_id, count(*) AS visit_count FROM timed WHERE page_id BETWEEN 1 AND 6 GROUP BY ALL
"""


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entries, exits, bounces and mean dwell time per page."""
    return pages.page_engagement(_read_transitions(spark, data_dir))


PAGE_ENGAGEMENT_SQL = f"""
WITH {timed_sql()}, {TRANSITIONS_SQL}
SELECT from_page AS page_id, count(*) AS view_count, count(*) FILTER (step_no = 1) AS entry_count,
       count(*) FILTER (to_page IS NULL) AS exit_count,
       count(*) FILTER (step_no = 1 AND to_page IS NULL) AS bounce_count,
       avg(to_sec - from_sec) AS mean_dwell_seconds
FROM steps
GROUP BY ALL
"""


def page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each funnel step of the main page flow in order."""
    actions = read_actions(spark, data_dir)
    return pages.page_funnel(actions, hot_session_predicate(actions))


PAGE_FUNNEL_SQL = f"""
WITH RECURSIVE {timed_sql()}, reached (session_id, step_no, since) AS (
    SELECT session_id, 1, min(sec) FROM timed WHERE page_id = 1 GROUP BY session_id
    UNION ALL
    SELECT session_id, step_no + 1, min(sec)
    FROM reached JOIN timed USING (session_id)
    WHERE page_id = step_no + 1 AND sec >= since AND step_no < 7
    GROUP BY session_id, step_no
)
SELECT step_no::INT AS step_no, count(session_id) AS session_count,
       session_count / nullif(lag(session_count) OVER (ORDER BY step_no), 0) AS step_rate
FROM range(1, 8) AS flow (step_no) LEFT JOIN reached USING (step_no)
GROUP BY step_no
"""


def top_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 four-page paths by session count."""
    actions = read_actions(spark, data_dir)
    return pages.top_page_paths(
        pages.page_steps(actions), hot_session_predicate(actions)
    )


TOP_PAGE_PATHS_SQL = f"""
WITH {timed_sql()}, walked AS (
    SELECT session_id,
           page_id || '_' || lead(page_id, 1) OVER path || '_' || lead(page_id, 2) OVER path
                   || '_' || lead(page_id, 3) OVER path AS page_path
    FROM timed
    WINDOW path AS (PARTITION BY session_id ORDER BY sec, page_id)
), paths AS (
    SELECT page_path, count(DISTINCT session_id) AS session_count, count(*) AS path_count
    FROM walked
    WHERE page_path IS NOT NULL
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY session_count DESC, path_count DESC, page_path)::INT AS rank_no, *
FROM paths
QUALIFY rank_no <= 100
"""


def page_payment_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a visit to each page leads to a payment rather than an exit."""
    return navigation.compute_payment_probabilities(
        navigation.count_action_outcomes(read_actions(spark, data_dir))
    )


def next_page_model(
    spark: SparkSession, data_dir: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Predict the page to prefetch after each page and evaluate the predictions on holdout traffic."""
    return navigation.evaluate_next_page_predictions(
        _read_transitions(spark, data_dir), epoch_seconds(holdout_start)
    )


NEXT_PAGE_MODEL_SQL = f"""
WITH {timed_sql()}, {TRANSITIONS_SQL}, predictions AS (
    SELECT from_page, to_page AS predicted_page
    FROM steps
    WHERE to_sec < {epoch_seconds(HOLDOUT_START)}
    GROUP BY from_page, to_page
    QUALIFY row_number() OVER (PARTITION BY from_page ORDER BY count(*) DESC, to_page) = 1
)
SELECT from_page, predicted_page, count(*) AS test_count, count(*) FILTER (to_page = predicted_page) AS hit_count
FROM steps JOIN predictions USING (from_page)
WHERE to_sec >= {epoch_seconds(HOLDOUT_START)}
GROUP BY ALL
"""

"""Test that models outperform simple baselines on holdout data, without data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, when

from shoptrail.functions.times import epoch_seconds
from shoptrail.models.forecast import forecast_day
from shoptrail.models.payment import score_sessions, train_payment_model
from shoptrail.models.segments import category_profiles
from shoptrail.plans import models
from shoptrail.plans.common import (
    CLICKS_SQL,
    COUNTERS_SQL,
    HOLDOUT_START,
    arrived_before,
    read_clicks,
    timed_sql,
)
from shoptrail.sources.tables import read_actions, read_table
from tests.comparison import assert_rows_equal, query_duckdb
from tests.rows import make_action, make_click_record, write_tables

CUTOFF = epoch_seconds(HOLDOUT_START)


def area_under_roc(positives, negatives):
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def test_payment_model_ranks_paying_sessions_higher(spark, medium_shop):
    scored = models.session_payment_model(spark, medium_shop).collect()
    holdout_sql = f"""WITH {timed_sql()}
                SELECT session_id, count(pay_product_ids) > 0 FROM timed GROUP BY 1 HAVING min(sec) >= {CUTOFF}"""
    assert_rows_equal(
        [row[:2] for row in scored], query_duckdb(medium_shop, holdout_sql)
    )
    assert all(0 <= row.pay_probability <= 1 for row in scored)
    paid, unpaid = (
        [row.pay_probability for row in scored if row.paid is label]
        for label in (True, False)
    )
    assert area_under_roc(paid, unpaid) >= 0.58


def test_payment_model_learns_synthetic_signal_and_scores_all_holdout_sessions(
    spark, tmp_path
):
    train_time = "2024-03-01 10:00:00"
    holdout_time = "2024-03-09 10:00:00"
    rows = [
        make_action(
            f"old-{n}",
            train_time,
            user_id=n % 2,
            pay_product_ids="1" if n % 2 else None,
        )
        for n in range(40)
    ]
    rows += [
        make_action(f"user-{user_id}", holdout_time, user_id=user_id)
        for user_id in (0, 1, 99, None)
    ]
    rows += [
        make_action("old-0", holdout_time),
        make_action(None, holdout_time),
        make_action("timeless", "2024-03-09"),
    ]
    users = [
        {"user_id": 0, "age": 15},
        {"user_id": 1, "age": 35},
        {"user_id": 1, "age": 35},
    ]
    scored_df = models.session_payment_model(
        spark, write_tables(tmp_path, {"user_visit_action": rows, "user_info": users})
    )
    predictions = [
        (row.session_id, row.pay_probability) for row in sorted(scored_df.collect())
    ]
    assert [session_id for session_id, _ in predictions] == [
        "user-0",
        "user-1",
        "user-99",
        "user-None",
    ]
    assert [probability for _, probability in predictions] == pytest.approx(
        [0, 1, 0.5, 0.5], abs=0.1
    )


def test_payment_scores_do_not_depend_on_holdout_labels(strained, awkward_shop):
    def train_and_score(df):
        model = train_payment_model(df, users_df, CUTOFF)
        return score_sessions(model, df, users_df, CUTOFF).drop("paid").collect()

    actions_df = read_actions(strained, awkward_shop)
    users_df = read_table(strained, awkward_shop, "user_info")
    masked_holdout_df = actions_df.withColumn(
        "pay_product_ids",
        when(col("action_time") < HOLDOUT_START, col("pay_product_ids")),
    )
    assert_rows_equal(
        train_and_score(actions_df), train_and_score(masked_holdout_df), tolerance=1e-6
    )


def clicked_products(data_dir):
    train_products = defaultdict(set)
    holdout_products = defaultdict(set)
    clicks_sql = f"""WITH {timed_sql(required="user_id")}
                 SELECT user_id, click_product_id, sec FROM timed WHERE click_product_id <> -1"""
    for user_id, product_id, second in query_duckdb(data_dir, clicks_sql):
        (train_products if second < CUTOFF else holdout_products)[user_id].add(
            product_id
        )
    return train_products, holdout_products


def get_validated_recommendations(spark, data_dir):
    seen, _ = clicked_products(data_dir)
    catalog = set().union(*seen.values())
    recommendations = defaultdict(list)
    for row in sorted(models.product_recommendations(spark, data_dir).collect()):
        recommendations[row.user_id].append(row)
    assert recommendations.keys() <= seen.keys()
    for user_id, products in seen.items():
        rows, candidates = recommendations[user_id], catalog - products
        assert [row.rank_no for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row.product_id for row in rows} & candidates) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    return {
        user_id: {row.product_id for row in rows}
        for user_id, rows in recommendations.items()
    }


def test_recommendations_outperform_popularity_baseline(spark, medium_shop):
    recommended = get_validated_recommendations(spark, medium_shop)
    seen, holdout = clicked_products(medium_shop)
    user_counts = Counter(product for products in seen.values() for product in products)
    popular = sorted(user_counts, key=lambda product: (-user_counts[product], product))
    baseline_hits = sum(
        bool(holdout[user] & set([p for p in popular if p not in seen[user]][:10]))
        for user in seen
    )
    assert (
        sum(bool(holdout[user] & recommended[user]) for user in seen)
        >= 1.5 * baseline_hits
    )


def test_recommendations_match_brute_force_top_k(spark, small_shop):
    brute_force_sql = f"""
        WITH {timed_sql(required="user_id")}, seen AS (
            SELECT user_id, click_product_id AS product_id, max(click_category_id) AS clicked_under FROM timed
            WHERE click_product_id <> -1 AND sec < {CUTOFF} GROUP BY ALL
        ), catalog AS (
            SELECT product_id, sum(n) AS users, max([n, clicked_under])[2] AS category
            FROM (SELECT product_id, clicked_under, count(*) AS n FROM seen GROUP BY ALL) GROUP BY ALL
        ), tastes AS (
            SELECT user_id, category, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS taste
            FROM seen JOIN catalog USING (product_id) GROUP BY user_id, category
        ), scored AS (
            SELECT user_id, product_id, coalesce(taste * users / shelf_users, -1 / users) AS score
            FROM (SELECT DISTINCT user_id FROM seen)
            CROSS JOIN (SELECT *, sum(users) OVER (PARTITION BY category) AS shelf_users FROM catalog)
            LEFT JOIN tastes USING (user_id, category) ANTI JOIN seen USING (user_id, product_id)
        )
        SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS n, product_id, score
        FROM scored QUALIFY n <= 10"""
    assert_rows_equal(
        models.product_recommendations(spark, small_shop),
        query_duckdb(small_shop, brute_force_sql),
    )


def test_recommends_all_unseen_products_when_few_remain(strained, tmp_path):
    clicks = {
        1: range(1_200),
        2: range(3, 1_200),
        3: range(0, 1_180),
        4: [7],
        None: [5_000],
    }
    rows = [
        make_action(
            "s",
            "2024-03-01 10:00:00",
            user_id=user_id,
            click_product_id=product,
            click_category_id=product % 400 - 1,
        )
        for user_id, products in clicks.items()
        for product in products
    ]
    recommended = get_validated_recommendations(
        strained, write_tables(tmp_path, {"user_visit_action": rows})
    )
    assert (recommended[1], recommended[2]) == (set(), {0, 1, 2})


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, medium_shop):
    result = sorted(models.user_segments(spark, medium_shop).collect())
    clicks_sql = """SELECT user_id, click_category_id FROM user_visit_action
                 WHERE user_id IS NOT NULL AND click_category_id <> -1"""
    clicks = Counter(query_duckdb(medium_shop, clicks_sql))
    users, categories = (sorted(set(column)) for column in zip(*clicks, strict=True))
    counts = np.array(
        [[clicks[user, category] for category in categories] for user in users]
    )
    assert [row[:2] for row in result] == list(
        zip(users, counts.sum(axis=1), strict=True)
    )

    profiles = counts / counts.sum(axis=1, keepdims=True)
    segments = np.array([row.segment_no for row in result])
    centroids = np.array(
        [profiles[segments == segment_no].mean(axis=0) for segment_no in range(8)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    assert ((profiles - centroids[segments]) ** 2).sum() <= 0.8 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_segmentation_handles_fewer_profiles_than_segments(spark, tmp_path):
    rows = [
        make_action(None, None, user_id=user, click_category_id=category)
        for user, category in [(1, 5), (2, 5), (2, 5), (3, 6)]
    ]
    result = sorted(
        models.user_segments(
            spark, write_tables(tmp_path, {"user_visit_action": rows})
        ).collect()
    )
    assert result[0].segment_no == result[1].segment_no != result[2].segment_no


def test_high_cardinality_categories_get_unique_feature_indices(spark, tmp_path):
    rows = [
        make_action(None, None, user_id=category, click_category_id=7 * category)
        for category in range(600)
    ]
    profiles_df = category_profiles(
        read_actions(spark, write_tables(tmp_path, {"user_visit_action": rows}))
    )
    assert [row.profile for row in sorted(profiles_df.collect())] == [
        Vectors.sparse(600, {n: 1}) for n in range(600)
    ]


def test_segmentation_separates_three_high_dimensional_profiles(spark, tmp_path):
    clicks = [(user, [1, 55][user % 2]) for user in range(200)] + [
        (200, category) for category in range(600)
    ]
    rows = [
        make_action(None, None, user_id=user, click_category_id=category)
        for user, category in clicks
    ]
    result = sorted(
        models.user_segments(
            spark, write_tables(tmp_path, {"user_visit_action": rows})
        ).collect()
    )
    segments = [row.segment_no for row in result]
    assert segments[:200] == segments[:2] * 100 and len(set(segments)) == 3


def test_forecast_outperforms_hourly_mean_baseline(spark, medium_shop):
    forecast = models.ad_click_forecast(spark, medium_shop).collect()
    area_hours = query_duckdb(
        medium_shop,
        f"WITH {CLICKS_SQL} SELECT area, arrival // 3600000 - {epoch_seconds('2024-03-09') // 3_600} FROM clicks",
    )
    train_counts = Counter(area for area, hour in area_hours if -288 <= hour < 0)
    actual = Counter(area_hours)
    assert_rows_equal(
        [row[:3] for row in forecast],
        [
            (area, hour, actual[area, hour])
            for area in train_counts
            for hour in range(24)
        ],
    )
    assert all(row.predicted_clicks >= 0 for row in forecast)
    total_abs_error = sum(
        abs(row.predicted_clicks - row.actual_clicks) for row in forecast
    )
    assert total_abs_error <= 0.85 * sum(
        abs(train_counts[row.area] / 288 - row.actual_clicks) for row in forecast
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outlier(spark, tmp_path):
    def make_clicks(day, hour, count, area="North"):
        arrival_ms = (epoch_seconds("2024-02-26") + day * 86_400 + hour * 3_600) * 1_000
        return [make_click_record(0, arrival_ms, f"1 {area} Alpha u 1")] * count

    weekend = {5, 6, 12}
    rows = [
        row
        for day in range(13)
        for hour in (9, 20)
        for row in make_clicks(day, hour, hour * (1 + (day in weekend)))
    ]
    rows += (
        make_clicks(2, 3, 500)
        + make_clicks(3, 9, 1, "Rare")
        + make_clicks(12, 9, 1, "New")
        + make_clicks(-1, 9, 1, "Old")
    )
    rows += [make_click_record(0, 0, None), make_click_record(0, 0, "no click")]
    forecast_df = models.ad_click_forecast(
        spark, write_tables(tmp_path, {"ads_log": rows})
    )
    typical_clicks = {("North", 9): 18, ("North", 20): 40}
    expected = [
        (area, hour, *[typical_clicks.get((area, hour), 0)] * 2)
        for area in ("North", "Rare")
        for hour in range(24)
    ]
    assert_rows_equal(forecast_df, [(*row[:3], float(row[3])) for row in expected])


def test_forecast_has_no_leakage_from_target_day(strained, small_shop):
    def predict(df):
        return (
            forecast_day(df, date(2024, 2, 26), date(2024, 3, 9))
            .drop("actual_clicks")
            .collect()
        )

    clicks_df = read_clicks(strained, small_shop)
    assert_rows_equal(
        predict(clicks_df), predict(clicks_df.filter(arrived_before("2024-03-09")))
    )


def test_fraud_scores_flag_heavy_clickers_below_click_limit(spark, medium_shop):
    peak_clicks = dict(
        query_duckdb(
            medium_shop,
            f"WITH {CLICKS_SQL}, {COUNTERS_SQL} SELECT user_id, max(click_count) FROM counters GROUP BY 1",
        )
    )
    scores = {
        row.user_id: row.fraud_score
        for row in models.click_fraud_scores(spark, medium_shop).collect()
    }
    assert scores.keys() == peak_clicks.keys()
    near_limit_scores = [
        scores[user] for user, peak in peak_clicks.items() if 50 < peak <= 100
    ]
    assert min(near_limit_scores) > np.quantile(
        [scores[user] for user, peak in peak_clicks.items() if peak < 10], 0.99
    )


def test_high_fraud_scores_agree_with_manual_reviews(spark, medium_shop):
    scores_df = models.click_fraud_scores(spark, medium_shop)
    flagged_users = {
        row.user_id for row in scores_df.filter("fraud_score > 0.5").collect()
    }
    reviews = query_duckdb(
        medium_shop,
        f"SELECT user_id, verdict FROM '{medium_shop}/click_reviews.parquet'",
    )
    verdict_counts = Counter(
        verdict for user_id, verdict in reviews if user_id in flagged_users
    )
    # Base rate: one third of all reviewed users are labeled as automated.
    assert verdict_counts["automated"] >= max(10, 5 * verdict_counts["human"])


def test_each_fraud_signal_detects_its_pattern(spark, tmp_path):
    hour_ms, day_ms = 3_600_000, 86_400_000
    patterns = {
        "ordinary": [(n * 5 * hour_ms, "North", n) for n in range(12)],
        "peak_ad_day_clicks": [(n * 120_000, "North", 1) for n in range(70)],
        "rapid_share": [(n * 500, "North", n) for n in range(14)],
        "peak_active_hours": [(n * hour_ms, "North", n) for n in range(24)],
        "area_hop_share": [
            (n // 2 * day_ms + n % 2 * 120_000, ["North", "South"][n % 2], n)
            for n in range(14)
        ],
        "clicks_per_action": [(n * day_ms, "North", n) for n in range(80)],
        "listed": [(0, "North", 1)],
    }
    tables = {
        "ads_log": [
            {"log_line": f"{ts} {area} Alpha {user} {ad}"}
            for user, clicks in patterns.items()
            for ts, area, ad in clicks
        ],
        "ad_blacklist": [("listed",)],
        "user_visit_action": [],
    }
    scored_df = models.click_fraud_scores(spark, write_tables(tmp_path, tables))
    assert_rows_equal(
        scored_df.select("user_id", "main_signal"),
        [(user, None if user == "ordinary" else user) for user in patterns],
    )

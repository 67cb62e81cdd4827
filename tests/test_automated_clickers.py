"""Tests for automated clicker detection: features, labels and performance on held-out users."""

from __future__ import annotations

import math
import os
from datetime import UTC, datetime

from pyspark.sql.functions import avg, col

from shoptrail.models.automated_clickers import (
    build_clicker_features,
    get_latest_verdicts,
)
from shoptrail.operators.clicks import parse_ad_clicks
from shoptrail.plans.models import automated_clicker_model
from tests.comparison import assert_rows_equal
from tests.rows import make_df


def test_clicker_features_match_expected_values(strained):
    clicks = [
        (0, "North", 1),
        (0, "NORTH", 1),
        (100, "North", 1),
        (210, "North", 1),
        (211, "South", 2),
    ]
    lines = [
        f"{second * 1_000} {area} Alpha many {ad}"
        for second, area, ad in [*clicks, (7_200, "North", 2)]
    ]
    lines += ["7200000 North Alpha once 1", "no click", None]
    features_df = build_clicker_features(
        parse_ad_clicks(
            make_df(strained, "ads_log", [{"log_line": line} for line in lines])
        )
    )
    early_surprisal = math.log(6 / 4)
    late_surprisal = math.log(6 / 2)
    repeat_clicker_row = (
        "many",
        5,
        1 / 6,
        1 / 7,
        2 / 7,
        1 / 6,
        (4 * early_surprisal + late_surprisal) / 5,
        8 / 35,
        3,
    )
    assert_rows_equal(
        features_df,
        [repeat_clicker_row, ("once", 1, 0.0, 0.0, 0.0, 0.0, late_surprisal, 0.0, 1)],
    )


def test_verdict_comes_from_latest_conclusive_review(spark):
    reviews = [
        ("a", 12, "human"),
        ("a", 11, "automated"),
        ("b", 11, "automated"),
        ("b", 12, "unsure"),
        ("c", 11, None),
    ]
    reviews += [("d", 11, "human"), ("d", 11, "automated")]
    rows = [
        (n, user, datetime(2024, 3, day, tzinfo=UTC), verdict)
        for n, (user, day, verdict) in enumerate(reviews)
    ]
    assert_rows_equal(
        get_latest_verdicts(make_df(spark, "click_reviews", rows)),
        [("a", False), ("b", True), ("d", True)],
    )


def test_model_detects_bots_in_holdout_set(spark):
    scored_df = automated_clicker_model(
        spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    ).filter("held_out")
    positive_rates = dict(
        scored_df.groupBy("automated")
        .agg(avg((col("automated_score") > 0.5).cast("int")))
        .collect()
    )
    assert positive_rates[True] > 0.7 and positive_rates[False] < 0.06, positive_rates

"""Tests for column expressions and row-level validation rules."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, col, lit, struct

from shoptrail.functions.counts import age_band, percent_1dp
from shoptrail.functions.text import (
    counts_to_json,
    exact_long,
    normalize_keyword,
    split_ids,
)
from shoptrail.functions.times import (
    epoch_ms_to_date,
    parse_action_time,
    format_time,
    floor_div,
)
from shoptrail.operators.actions import validate_actions
from shoptrail.operators.clicks import (
    CLICK_FIELDS,
    encode_clicks,
    line_status,
    parse_ad_clicks,
)
from shoptrail.operators.geography import city_counts
from tests.rows import make_action, make_df


def apply_to_values(spark, function, values, data_type="string"):
    df = make_df(spark, f"log_line {data_type}", [(value,) for value in values])
    return dict(
        zip(
            values,
            (row[0] for row in df.select(function(col("log_line"))).collect()),
            strict=True,
        )
    )


def test_parse_action_time_requires_valid_timestamp_in_exact_format(strained):
    expected = {
        "1970-01-01 00:00:01": 1,
        "1969-12-31 23:59:59": -1,
        "2024-03-10 02:30:00": 1_710_037_800,
    }
    expected |= dict.fromkeys(
        [None, "", "2023-02-29 00:00:00", "2024-03-10 24:00:00", "2024-03-10 2:30:00"]
    )
    expected |= dict.fromkeys(
        [
            "2024-03-10T02:30:00",
            "2024-03-10 02:30:00\n",
            "2024-03-10 02:30",
            "２０２４-03-10 02:30:00",
        ]
    )
    assert apply_to_values(strained, parse_action_time, expected) == expected


@pytest.mark.parametrize(
    ("grain", "label"),
    [
        ("second", "2024-03-10 02:30:00"),
        ("minute", "2024-03-10 02:30"),
        ("hour", "2024-03-10 02"),
        ("day", "2024-03-10"),
        ("clock", "02:30"),
    ],
)
def test_format_time_uses_utc_during_session_dst_gap(strained, grain, label):
    assert (
        strained.range(1)
        .select(format_time(col("id") + 1_710_037_800, grain))
        .first()[0]
        == label
    )


def test_floor_division_rounds_negative_values_down(spark):
    assert apply_to_values(
        spark, lambda value: floor_div(value, 10), [-1, 0, 19], "bigint"
    ) == {-1: -1, 0: 0, 19: 1}
    assert apply_to_values(spark, age_band, [-1, 9, 124, None], "int") == {
        -1: -10,
        9: 0,
        124: 120,
        None: None,
    }
    assert apply_to_values(
        spark, lambda ms: epoch_ms_to_date(ms).cast("string"), [-1], "bigint"
    ) == {-1: "1969-12-31"}


def test_percentage_rounds_half_up_and_is_zero_for_zero_denominator(spark):
    assert apply_to_values(
        spark, lambda total: percent_1dp(lit(23), total), [80, 0], "bigint"
    ) == {80: 28.8, 0: 0.0}


def test_split_ids_drops_only_empty_tokens(spark):
    expected = {",1,,1, 2,": ["1", "1", " 2"], "": [], None: None}
    assert apply_to_values(spark, split_ids, expected) == expected


def test_exact_long_accepts_only_canonical_integers(spark):
    expected = {
        "7": 7,
        "-7": -7,
        "07": None,
        " 7": None,
        "+7": None,
        "g7": None,
        "9" * 20: None,
    }
    assert apply_to_values(spark, exact_long, expected) == expected


def test_normalize_keyword_changes_only_case_and_whitespace(spark):
    expected = {
        " Red\t\r\n ÉCLAIR,  ": "red éclair,",
        "\N{NO-BREAK SPACE}X": "\N{NO-BREAK SPACE}x",
    }
    assert apply_to_values(spark, normalize_keyword, expected) == expected


@pytest.mark.parametrize(
    ("shape", "text"),
    [("object", '{"9":2,"é\\"":1}'), ("array", '[{"9":2},{"é\\"":1}]')],
)
def test_counts_to_json_preserves_entry_order(spark, shape, text):
    entries = [
        struct(lit(label).alias("label"), lit(count).alias("count"))
        for label, count in (("9", 2), ('é"', 1))
    ]
    assert (
        spark.range(1).select(counts_to_json(array(*entries), shape)).first()[0] == text
    )


def test_line_status_validates_first_five_fields(spark):
    # Synthetic malformed log lines.
    expected = dict.fromkeys(
        ["1 a b c d", "1234567890123 a b c d  more", "1 a\nb c d e"], "ok"
    )
    expected |= dict.fromkeys(
        ["12345678901234 a b c d", "-1 a b c d", "1.0 a b c d", "١ a b c d"], "bad_ts"
    )
    expected |= dict.fromkeys(
        [None, "", "1 a b c", "1 a b c ", "x a  b c d", " 1 a b c d", "1\ta\tb\tc\td"],
        "missing_field",
    )
    assert apply_to_values(spark, lambda _: line_status(), expected) == expected


def test_click_encoding_round_trips(spark):
    clicks_df = parse_ad_clicks(
        make_df(spark, "log_line string", [("007 Øst a:b 07 x\ny dropped",)])
    )
    messages_df = encode_clicks(clicks_df)
    assert messages_df.first()[0] == "7 Øst a:b 07 x\ny"
    reparsed_df = parse_ad_clicks(messages_df.toDF("log_line"))
    assert (
        reparsed_df.select(*CLICK_FIELDS).first()
        == clicks_df.select(*CLICK_FIELDS).first()
    )


@pytest.mark.parametrize("bad", ["soon", None])
def test_strict_modes_fail_on_bad_input(spark, bad):
    users_df = make_df(spark, "user_info", [{"user_id": 1}])
    valid_time_df = make_df(
        spark, "user_visit_action", [make_action(None, "2024-03-01 10:00:00")]
    )
    assert (
        validate_actions(valid_time_df, users_df, strict=True).first()["verdict"]
        == "no_session"
    )
    with pytest.raises(SparkRuntimeException, match="invalid action_time"):
        validate_actions(
            make_df(spark, "user_visit_action", [make_action("s", bad)]),
            users_df,
            strict=True,
        ).collect()
    with pytest.raises(SparkRuntimeException, match="not an ad click"):
        parse_ad_clicks(
            make_df(spark, "log_line string", [(bad,)]), strict=True
        ).collect()


def test_cities_are_sorted_by_count_then_name(spark):
    cities_df = make_df(
        spark,
        "area string, city_name string",
        [("North", city) for city in ("Gamma", "Zeta", "Beta", "Zeta")],
    )
    assert tuple(city_counts(cities_df, ["area"]).first()) == (
        "North",
        4,
        3,
        {"Zeta": 2, "Beta": 1, "Gamma": 1},
        "Zeta:2,Beta:1,Gamma:1",
    )

"""Forecast a day's ad clicks per area and hour."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
)

from shoptrail.functions.times import HOUR_MS, epoch_ms_to_date, floor_div
from shoptrail.operators.clicks import arrival_ms
from shoptrail.reuse import materialize


def _zero_filled_daily_median(n_days: int, value: Column | str) -> Column:
    """Return an aggregate expression for the median of one value per day, treating missing days as 0."""
    observed = collect_list(value).cast("array<double>")
    values = sort_array(
        concat(observed, array_repeat(lit(0.0), n_days - size(observed)))
    )
    return (values[(n_days - 1) // 2] + values[n_days // 2]) / 2


def _is_weekend(day: date) -> bool:
    return day.weekday() >= 5


def forecast_day(clicks: DataFrame, first_day: date, target_day: date) -> DataFrame:
    """Return predicted and actual clicks for `target_day` by area and arrival hour.

    The training window runs from `first_day` to the day before `target_day`. Each prediction is the product of the
    daily volume for that type of day (weekday or weekend), the area's share and the hour's share. Each factor is a
    median across days, so fraud spikes do not carry into the forecast.
    """
    train_days = [
        first_day + timedelta(offset) for offset in range((target_day - first_day).days)
    ]
    if not train_days:
        raise ValueError(
            "the first day to learn from must lie before the day to forecast"
        )
    similar_days = [
        day for day in train_days if _is_weekend(day) == _is_weekend(target_day)
    ] or train_days

    hour_no = (
        pmod(floor_div(arrival_ms(), HOUR_MS), lit(24)).cast("int").alias("hour_no")
    )
    hourly = clicks.groupBy(
        epoch_ms_to_date(arrival_ms()).alias("day"), hour_no, "area"
    ).agg(count("*").alias("clicks"))
    hourly = materialize(
        hourly.filter(col("day").between(first_day, target_day)), "hourly-clicks"
    )
    history = hourly.filter(col("day") < target_day)
    daily = history.groupBy("day").agg(F.sum("clicks").alias("day_clicks"))

    def compute_median_share(dimension: str) -> DataFrame:
        per_day = (
            history.groupBy("day", dimension)
            .agg(F.sum("clicks").alias("clicks"))
            .join(daily, "day")
        )
        share = _zero_filled_daily_median(
            len(train_days), col("clicks") / col("day_clicks")
        )
        return per_day.groupBy(dimension).agg(share.alias(f"{dimension}_share"))

    volume = (
        daily.filter(col("day").isin(similar_days))
        .agg(_zero_filled_daily_median(len(similar_days), "day_clicks"))
        .scalar()
    )
    return (
        compute_median_share("area")
        .withColumn("hour_no", explode(sequence(lit(0), lit(23))))
        .join(compute_median_share("hour_no"), "hour_no", "left")
        .join(hourly.filter(col("day") == target_day), ["area", "hour_no"], "left")
        .fillna(0)
        .select(
            "area",
            "hour_no",
            col("clicks").alias("actual_clicks"),
            (volume * col("area_share") * col("hour_no_share")).alias(
                "predicted_clicks"
            ),
        )
    )

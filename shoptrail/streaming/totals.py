"""Running totals of non-blacklisted ad clicks by location, and the top ads per area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.concurrency import run_concurrently
from shoptrail.operators.ads import area_ad_totals, top_ads_json, top_area_ads
from shoptrail.operators.clicks import rejected_lines
from shoptrail.operators.fraud import DAILY_CLICK_THRESHOLD
from shoptrail.sinks.tables import KeyedTable
from shoptrail.streaming.bans import BlacklistJob, BlacklistLoader
from shoptrail.streaming.ingest import quarantine_table
from shoptrail.streaming.job import StatefulAggregationJob


class CityTotalsJob(StatefulAggregationJob):
    """Counts clicks per day, area, city and ad after `BlacklistJob` filtering, and quarantines invalid records.

    A micro-batch reads only the totals of the days it affects: at most one row per city and ad for each day,
    regardless of click volume.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        listed: BlacklistLoader | None = None,
        limit: int = DAILY_CLICK_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self.guard = BlacklistJob(spark, folder, listed, limit)
        self.rejects = quarantine_table(spark, f"{folder}/rejects")
        key_schema = "click_day string, area string, city string, ads_id string"
        self.totals = KeyedTable(
            spark, f"{folder}/totals", key_schema, "click_count bigint", by_period=True
        )

    def branches(self, stream: DataFrame) -> tuple[DataFrame, DataFrame]:
        return self.guard.branches(stream)

    def update(self, batch_df: DataFrame, aggregates: DataFrame, version: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.guard.screen(
                batch_df,
                aggregates,
                version,
                lambda deltas: self._count(deltas, version),
            ),
            lambda: self.rejects.append(rejected_lines(batch_df), version),
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    def _count(self, deltas: DataFrame, version: int) -> None:
        self.totals.add(deltas, version)


class AreaTopAdsJob(CityTotalsJob):
    """Extends `CityTotalsJob` to maintain the three most clicked ads per day and area, as JSON.

    Any ad can enter the top three at any time, so the days and areas affected by a micro-batch are re-ranked from
    their full totals. All other rankings are left unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        listed: BlacklistLoader | None = None,
        limit: int = DAILY_CLICK_THRESHOLD,
    ):
        super().__init__(spark, folder, listed, limit)
        self.leaders = KeyedTable(
            spark,
            f"{folder}/leaders",
            "click_day string, area string",
            "top_ads string",
        )

    def result(self) -> DataFrame:
        return self.leaders.read()

    def _count(self, deltas: DataFrame, version: int) -> None:
        super()._count(deltas, version)
        affected_keys = self.totals.changes(version).select(self.leaders.key)
        top_ads = top_ads_json(
            top_area_ads(area_ad_totals(self.totals.read(matching=affected_keys)))
        )
        self.leaders.upsert(top_ads, version, instead_of=affected_keys.distinct())

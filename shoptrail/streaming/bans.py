"""Streaming click fraud detection and blocking.

Clicks are evaluated in batches: 4-second windows of arrival time. A user whose count for one ad and day first exceeds
the limit in a batch is blocked in all later batches. These batches are defined by the data and are independent of
Spark's micro-batches: a micro-batch may hold many batches, part of one, or batches older than ones already processed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, lit

from shoptrail.concurrency import run_concurrently
from shoptrail.functions.counts import total
from shoptrail.functions.times import SECOND_MS, floor_to_multiple
from shoptrail.operators.clicks import arrival_ms, parse_ad_clicks
from shoptrail.operators.fraud import (
    DAILY_CLICK_THRESHOLD,
    COUNTER_KEY,
    detect_blacklist_inclusive,
    drop_blacklisted,
    user_ad_daily_clicks,
)
from shoptrail.operators.skew import lookup_join
from shoptrail.sinks.tables import KeyedTable, SetTable, VersionedTable
from shoptrail.sources.schemas import SCHEMAS
from shoptrail.streaming.job import StatefulAggregationJob, StreamJob, append_updates

BATCH_MS = 4 * SECOND_MS

BlacklistLoader = Callable[[], DataFrame]
"""A callable that reads the current `user_id` values of a stored blacklist."""


def counter_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table of click counts keyed by day, user and ad."""
    return KeyedTable(
        spark,
        path,
        "click_day string, user_id string, ads_id string",
        "click_count bigint",
        True,
    )


class BlacklistJob(StatefulAggregationJob):
    """Maintains the blacklist and the daily counters of unblocked clicks.

    The `listed` users are reloaded before every micro-batch, and new entries are blocked from that micro-batch on.

    Spark counts all clicks per day, user and ad. Until a user is banned, all their clicks are unblocked, so these counts
    drive both the bans and the counters. The filter depends on the job's own output, which a streaming plan cannot
    express, so each micro-batch is joined with the stored bans. Accepted clicks are recorded in a ledger. If a later
    micro-batch shows that a ban started before some of them arrived, they are looked up there and retracted. Stored
    counters are only read to handle such out-of-order data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        listed: BlacklistLoader | None = None,
        limit: int = DAILY_CLICK_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self.listed, self.limit = listed, limit
        self.listings = VersionedTable(spark, f"{folder}/listings", "user_id string")
        self.bans = VersionedTable(
            spark, f"{folder}/bans", "user_id string, banned_batch bigint"
        )
        self.counters = counter_table(spark, f"{folder}/counters")
        self.ledger = VersionedTable(
            spark,
            f"{folder}/ledger",
            "batch bigint, click_day string, user_id string, ads_id string, area string, city string, "
            "after_ban boolean, click_count bigint",
        )

    def branches(self, stream: DataFrame) -> tuple[DataFrame, DataFrame]:
        return stream, user_ad_daily_clicks(parse_ad_clicks(stream))

    def update(self, batch_df: DataFrame, state_df: DataFrame, version: int) -> None:
        self.screen(batch_df, state_df, version, lambda deltas: None)

    def result(self) -> DataFrame:
        return self._blacklist(self.listings.read(), self.bans.read())

    def newly_blocked(self, version: int) -> DataFrame:
        """Return the users banned or newly listed in the latest micro-batch."""
        return self.listings.changes(version).union(
            self.bans.changes(version).select("user_id")
        )

    def screen(
        self,
        batch_df: DataFrame,
        state_df: DataFrame,
        version: int,
        on_deltas: Callable[[DataFrame], None],
    ) -> None:
        """Update the bans and counters for a micro-batch, and pass the changes in unblocked clicks to `on_deltas`.

        The deltas use the ledger's schema; `click_count` is negative for retracted clicks.
        """
        # A retried micro-batch must see the same blacklist as its first attempt.
        if not self.ledger.has(version):
            self._note_listings(version)
        blacklist = self._blacklist(
            self.listings.read(), self.bans.read(before=version)
        )
        clicks = parse_ad_clicks(batch_df).withColumn(
            "batch", floor_to_multiple(arrival_ms(), BATCH_MS)
        )
        grouped_clicks = _filter_unblocked_clicks(clicks, blacklist).groupBy(
            self.ledger.columns[:-1]
        )
        self.ledger.append(grouped_clicks.agg(count("*").alias("click_count")), version)

        deltas = self.ledger.changes(version)
        counters = drop_blacklisted(state_df, blacklist).select(self.counters.columns)
        first_batch, has_late_clicks, max_count = (
            deltas.select("batch", "after_ban")
            .unionByName(counters.select("click_count"), allowMissingColumns=True)
            .agg(F.min("batch"), bool_or("after_ban"), F.max("click_count"))
            .first()
        )
        if has_late_clicks:
            counters = counters.union(
                self.counters.combined_with(deltas.filter("after_ban"), version)
            )
        if has_late_clicks or (max_count or 0) > self.limit:
            stored_clicks = _filter_unblocked_clicks(
                self.ledger.read(before=version).filter(col("batch") >= first_batch),
                blacklist,
            )
            offences = counters.filter(col("click_count") > self.limit)
            self.bans.append(
                self._bans_for(offences, deltas.unionByName(stored_clicks)), version
            )
            current_retractions, stored_retractions = (
                _retract_post_ban_counts(df, self.bans.changes(version))
                for df in (deltas, stored_clicks)
            )
            missing_keys = stored_retractions.select(*COUNTER_KEY).join(
                counters, list(COUNTER_KEY), "left_anti"
            )
            count_dfs = (
                counters,
                self.counters.read(before=version, matching=missing_keys),
                current_retractions,
                stored_retractions,
            )
            combined_counts = reduce(
                DataFrame.union, (df.select(self.counters.columns) for df in count_dfs)
            )
            counters = self.counters.aggregate(combined_counts)
            deltas = deltas.unionByName(current_retractions).unionByName(
                stored_retractions
            )
        run_concurrently(
            self.spark,
            lambda: self.counters.upsert(counters, version),
            lambda: on_deltas(deltas),
        )

    def _note_listings(self, version: int) -> None:
        if self.listed is not None:
            blocked_users = self.listings.read().union(
                self.bans.read().select("user_id")
            )
            new_listings = (
                self.listed()
                .select("user_id")
                .join(blocked_users, "user_id", "left_anti")
            )
            if not new_listings.isEmpty():
                self.listings.append(new_listings.distinct(), version)

    @staticmethod
    def _blacklist(listings: DataFrame, bans: DataFrame) -> DataFrame:
        """Union the disjoint listed and banned users. Late clicks can only move a ban earlier, so keep the earliest."""
        earliest_ban = F.min("banned_batch").alias("banned_batch")
        banned_users = bans.groupBy("user_id").agg(
            lit(False).alias("was_listed"), earliest_ban
        )
        return banned_users.union(listings.select("user_id", lit(True), lit(None)))

    def _bans_for(self, offences: DataFrame, candidate_clicks: DataFrame) -> DataFrame:
        """Find the first batch in which each user exceeded the limit, working backwards from the totals in `offences`.

        `candidate_clicks` are all counted clicks from the micro-batch's first batch on; the limit cannot have been exceeded earlier.
        """
        latest_first_window = Window.partitionBy(*COUNTER_KEY).orderBy(desc("batch"))
        count_after_batch = (
            col("total") - F.sum("clicks").over(latest_first_window) + col("clicks")
        )
        return (
            lookup_join(
                candidate_clicks,
                offences.withColumnRenamed("click_count", "total"),
                list(COUNTER_KEY),
            )
            .groupBy(*COUNTER_KEY, "total", "batch")
            .agg(F.sum("click_count").alias("clicks"))
            .withColumn("count_after_batch", count_after_batch)
            .filter(col("count_after_batch") > self.limit)
            .groupBy("user_id")
            .agg(F.min("batch").alias("banned_batch"))
        )


def _filter_unblocked_clicks(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return unblocked clicks, setting `after_ban` on those that arrived before a ban but are processed after it."""
    is_unblocked = col("was_listed").isNull() | (col("batch") <= col("banned_batch"))
    unblocked_clicks = lookup_join(clicks, blacklist, "user_id", "left").filter(
        is_unblocked
    )
    return unblocked_clicks.withColumn("after_ban", col("was_listed").isNotNull()).drop(
        "was_listed", "banned_batch"
    )


def _retract_post_ban_counts(ledger_entries: DataFrame, bans: DataFrame) -> DataFrame:
    post_ban_entries = lookup_join(ledger_entries, bans, "user_id").filter(
        col("batch") > col("banned_batch")
    )
    return post_ban_entries.withColumn("click_count", -col("click_count")).drop(
        "banned_batch"
    )


class SharedBlacklistJob(BlacklistJob):
    """Filters clicks against the blacklist at `path`, which is shared with other writers, and adds its own bans to it.

    Also tracks the number of counted and blocked clicks per user.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        path: str,
        limit: int = DAILY_CLICK_THRESHOLD,
    ):
        self.shared = SetTable(spark, path, SCHEMAS["ad_blacklist"])
        super().__init__(spark, folder, self.shared.read, limit)
        self.tallies = VersionedTable(
            spark, f"{folder}/tallies", "user_id string, clicks bigint, counted bigint"
        )

    def update(self, batch_df: DataFrame, state_df: DataFrame, version: int) -> None:
        def append_user_counts(deltas: DataFrame) -> None:
            raw_counts = parse_ad_clicks(batch_df).select(
                "user_id", lit(1).alias("clicks"), lit(0).alias("counted")
            )
            user_counts = (
                raw_counts.union(deltas.select("user_id", lit(0), "click_count"))
                .groupBy("user_id")
                .sum()
            )
            self.tallies.append(user_counts.toDF(*self.tallies.columns), version)

        self.screen(batch_df, state_df, version, append_user_counts)
        if self.bans.has(version):
            self.shared.add(self.bans.changes(version).select("user_id"))

    def result(self) -> DataFrame:
        """Return click counts and the original ban source, if any, for each user who clicked or is blacklisted."""
        job_bans = self.bans.read().select("user_id", lit("job").alias("by"))
        ban_sources = job_bans.union(
            self.shared.read().withColumn("by", lit("outside"))
        )
        return (
            self.tallies.read()
            .unionByName(ban_sources, allowMissingColumns=True)
            .groupBy("user_id")
            .agg(
                F.min("by").alias("banned_by"),
                total("counted").alias("counted_clicks"),
                total(col("clicks") - col("counted")).alias("blocked_clicks"),
            )
        )


class InclusiveBlacklistJob(StreamJob):
    """Bans users who reach the limit in the unfiltered stream. With no feedback loop, Spark's state holds the counts."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, limit: int = DAILY_CLICK_THRESHOLD
    ):
        super().__init__(spark, folder)
        self.limit = limit
        self.offences = counter_table(spark, f"{folder}/offences")
        self.blacklist = VersionedTable(spark, f"{folder}/blacklist", "user_id string")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return user_ad_daily_clicks(parse_ad_clicks(stream)).filter(
            col("click_count") >= self.limit
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        append_updates(self.offences, batch_df, version)
        offenders = self.offences.changes(version).select("user_id")
        self.blacklist.append(
            offenders.subtract(self.blacklist.read(matching=offenders)), version
        )

    def result(self) -> DataFrame:
        """Return the stored blacklist joined with each user's offences so far."""
        return self.blacklist.read().join(
            detect_blacklist_inclusive(self.offences.read(), self.limit), "user_id"
        )

"""Key-value serving stores that hold one value per key and field, with last-write-wins semantics.

A store takes entries with the columns `store_key`, `store_field` and `store_value`; a null value deletes the field.
Values are absolute, never increments, so publishing is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from itertools import islice
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from shoptrail.folders import claim_folder
from shoptrail.sinks.tables import KeyedTable

# Keys read by dashboards and the ad server, and the column order of their composite fields.
COUNTERS_KEY = "user:ads:dayclick"
TOTALS_KEY = "day:area:city:adsCount"
TOP_ADS_KEY_PREFIX = "top3_ads_per_day:"
TRENDS_KEY = "last_hour_ads_click"
BLACKLIST_KEY = "blacklist"
COUNTER_FIELD = ("user_id", "ads_id", "click_day")
TOTAL_FIELD = ("click_day", "area", "city", "ads_id")

_COMMANDS_PER_REQUEST = 1_000


class Store(Protocol):
    """Interface for key-value stores that entries can be published to."""

    def is_current(self, writer_id: str, version: int) -> bool:
        """Return whether the store holds what `writer_id` published before `version`, so only a delta is needed."""

    def kv_upsert(self, entries: DataFrame, version: int) -> None:
        """Upsert `entries`, which must be unique by key and field. `version` increases with every publish."""


def to_store_entries(
    df: DataFrame, key: Column | str, field: Column, value: Column
) -> DataFrame:
    """Convert `df` to store entries; a string `key` is treated as a literal."""
    return df.select(
        lit(key).alias("store_key"),
        field.alias("store_field"),
        value.cast("string").alias("store_value"),
    )


class TableStore:
    """A store backed by a Parquet table."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, "store_key string, store_field string", "store_value string"
        )

    def is_current(self, writer_id: str, version: int) -> bool:
        """Return whether the previous version has been applied.

        The first writer owns the version sequence. Others are rejected, as their writes would be mistaken for replays.
        """
        if not claim_folder(self.table.spark, f"{self.table.path}/writer", writer_id):
            raise RuntimeError(
                f"the store in {self.table.path} was filled under another checkpoint"
            )
        return self.table.has(version - 1) and version > 0

    def kv_upsert(self, entries: DataFrame, version: int) -> None:
        """Upsert `entries`, unless `version` has already been applied."""
        self.table.upsert(entries, version)

    def read(self) -> DataFrame:
        """Return the current entries."""
        return self.table.read()


class RedisStore:
    """A store backed by Redis: one hash per key, except for `set_keys`, whose fields are stored as set members.

    `connect` runs in every task and returns a client with the interface of the `redis` package.
    """

    def __init__(
        self, connect: Callable[[], Any], set_keys: Collection[str] = (BLACKLIST_KEY,)
    ):
        self.connect = connect
        self.set_keys = frozenset(set_keys)

    @classmethod
    def from_url(cls, url: str) -> RedisStore:
        """Create a store from a `redis://` URL. The `redis` package must be installed on the executors."""

        def connect() -> Any:
            import redis

            return redis.Redis.from_url(url)

        return cls(connect)

    def is_current(self, writer_id: str, version: int) -> bool:
        """Return True for every version after the first.

        Redis applies every write, so a new writer's first publish simply overwrites the matching entries.
        """
        return version > 0

    def kv_upsert(self, entries: DataFrame, version: int) -> None:
        """Upsert `entries` from the executors, using one connection per partition and pipelined commands."""
        connect, set_keys = self.connect, self.set_keys

        def write_partition(partition: Iterator[Row]) -> None:
            with connect() as client:
                while chunk := list(islice(partition, _COMMANDS_PER_REQUEST)):
                    pipeline = client.pipeline(transaction=False)
                    for key, field, value in chunk:
                        if key in set_keys:
                            (pipeline.srem if value is None else pipeline.sadd)(
                                key, field
                            )
                        elif value is None:
                            pipeline.hdel(key, field)
                        else:
                            pipeline.hset(key, field, value)
                    pipeline.execute()

        entries.select("store_key", "store_field", "store_value").foreachPartition(
            write_partition
        )


def open_store(spark: SparkSession, location: str) -> Store:
    """Return a `RedisStore` if `location` is a Redis URL, otherwise a `TableStore` at that path."""
    is_redis = location.startswith(("redis://", "rediss://"))
    return RedisStore.from_url(location) if is_redis else TableStore(spark, location)

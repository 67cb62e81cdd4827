"""Tests for table sinks: idempotent writes, failed writes, compaction and cleanup."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from shoptrail.folders import create_scratch_folder, get_shared_root
from shoptrail.reuse import cached, checkpoint, materialize
from shoptrail.sinks.tables import KeyedTable, RunTable, SetTable, VersionedTable
from tests.comparison import assert_rows_equal
from tests.rows import make_df
from tests.running import SMALL_TASKS_CONF, session_settings

SCHEMA = "name string, amount bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


def keyed(spark, path):
    return KeyedTable(spark, str(path), "name string", "amount bigint")


def test_upsert_keeps_latest_value_and_deletes_on_null(spark, tmp_path, rows):
    table = keyed(spark, tmp_path)
    table.upsert(rows(("a", 1), ("b", 1), ("c", 1), ("d", 1)), 0)
    table.upsert(rows(("a", 2), ("b", None)), 1, instead_of=rows(("a", 1), ("c", 1)))
    assert_rows_equal(table.read(), [("a", 2), ("d", 1)])
    assert_rows_equal(
        table.read(before=1, matching=rows(("b", 0)).select("name")), [("b", 1)]
    )


def test_add_is_idempotent_per_version(spark, tmp_path, rows):
    table = keyed(spark, tmp_path)
    table.add(rows(("a", 1), ("a", 2), ("b", 5), (None, 1)), 0)
    for _ in range(2):
        table.add(rows(("a", 1), ("b", -5), (None, 1)), 1)
    assert_rows_equal(table.read(), [("a", 4), (None, 2)])


def test_failed_write_is_not_committed(spark, tmp_path, rows):
    failing_df = spark.range(4, numPartitions=4).select(
        lit("x").alias("name"),
        when(col("id") < 3, 1).otherwise(raise_error("lost")).alias("amount"),
    )
    for table, write_id in (
        (keyed(spark, tmp_path / "keyed"), 0),
        (RunTable(spark, str(tmp_path / "runs"), SCHEMA), "run"),
    ):
        with pytest.raises(SparkRuntimeException, match="lost"):
            table.append(failing_df, write_id)
        assert not table.has(write_id)
        table.append(rows(("a", 1)), write_id)
        table.append(rows(("b", 1)), write_id)
        assert_rows_equal(table.read(), [("a", 1)])


def test_compaction_preserves_deletes_and_cleans_up_only_current_run_dirs(
    spark, tmp_path, rows
):
    keyed(spark, tmp_path).upsert(rows(("removed", 1), ("kept", 1)), 0)
    previous_run_paths = set(tmp_path.iterdir())
    table = keyed(spark, tmp_path)
    for version in range(1, 34):
        table.upsert(
            rows(("removed", None) if version == 20 else ("latest", version)), version
        )

    assert_rows_equal(table.read(), [("kept", 1), ("latest", 33)])
    assert_rows_equal(table.read(before=33), [("kept", 1), ("latest", 32)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 4
    assert previous_run_paths < set(tmp_path.iterdir())
    assert not list(tmp_path.glob("v1_1_*"))


def test_replace_supersedes_earlier_versions(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.append(rows(("a", 1)), 0)
    table.append(rows(("a", 1)), 1)
    table.replace(rows(("b", 2)), 2)
    assert_rows_equal(table.read(), [("b", 2)])
    assert_rows_equal(table.read(before=2), [("a", 1), ("a", 1)])


def test_set_table_deduplicates_with_null_safe_equality(spark, tmp_path, rows):
    table = SetTable(spark, str(tmp_path), SCHEMA)
    table.add(rows(("a", None), ("a", None)))
    table.add(rows(("a", None), ("a", 1)))
    assert_rows_equal(table.read(), [("a", None), ("a", 1)])


def test_scratch_folder_is_created_under_shared_root(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert Path(create_scratch_folder(spark, "test")).parent == tmp_path


def test_intermediate_results_survive_loss_of_shuffle_files_and_cached_blocks(spark):
    counts = spark.range(90).groupBy((col("id") % 3).alias("key")).count()
    materialized_dfs = [materialize(counts, "test"), checkpoint(counts)]
    with cached(counts):
        counts.count()
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().removeRdd(rdd_id)
        for df in (*materialized_dfs, counts):
            assert_rows_equal(df, [(0, 30), (1, 30), (2, 30)])


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_set_table_partition_size_is_bounded_for_large_inserts(spark, tmp_path, rows):
    table = SetTable(spark, str(tmp_path), SCHEMA)
    values = [(None, None), *(("a", amount) for amount in range(3_000))]
    with session_settings(spark, SMALL_TASKS_CONF):
        table.add(rows(*values[:1_000]))
        table.add(rows(*values, *values[-10:]))
    assert_rows_equal(table.read(), values)
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.glob("*.parquet"))
        <= 300
    )

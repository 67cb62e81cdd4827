"""Test that task sizing scales with the input and restores the session config afterwards."""

from __future__ import annotations

from contextlib import ExitStack

import pytest

from shoptrail.sizing import ROWS_PER_TASK_SETTING, bounded_tasks
from tests.running import session_settings

MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_restores_session_config_when_contexts_exit_out_of_order(spark):
    with session_settings(
        spark, {ROWS_PER_TASK_SETTING: "10", MAX_PARTITION_BYTES_SETTING: "1g"}
    ):
        original_conf = spark.conf.getAll
        with ExitStack() as outer_stack:
            outer_stack.enter_context(bounded_tasks(spark, 1_000))
            with bounded_tasks(spark, 201):
                assert spark.conf.get(INITIAL_PARTITIONS_SETTING) == "100"
                outer_stack.close()
                assert (
                    spark.conf.get(INITIAL_PARTITIONS_SETTING),
                    spark.conf.get(MAX_PARTITION_BYTES_SETTING),
                ) == ("21", str(8 * 2**20))
        assert spark.conf.getAll == original_conf


def test_preserves_finer_partitioning_and_restores_config_on_error(spark):
    with session_settings(
        spark, {MAX_PARTITION_BYTES_SETTING: "1k", INITIAL_PARTITIONS_SETTING: "500"}
    ):
        original_conf = spark.conf.getAll
        with pytest.raises(InterruptedError), bounded_tasks(spark, 1_000_000):
            assert (
                spark.conf.get(INITIAL_PARTITIONS_SETTING),
                spark.conf.get(MAX_PARTITION_BYTES_SETTING),
            ) == ("500", "1024")
            raise InterruptedError
        assert spark.conf.getAll == original_conf

"""Test warehouse loads, incremental sinks and key-value stores."""

from __future__ import annotations

import json
import subprocess
import sys
import uuid
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import pytest

from shoptrail.plans.common import DEFAULT_CONDITIONS
from shoptrail.plans.report import OFFLINE_REPORT_SQL
from shoptrail.plans.warehouse import action_validation, warehouse_load
from shoptrail.report import OfflineReport
from shoptrail.sinks.catalog import WAREHOUSE_TABLES, create_database, overwrite_table
from shoptrail.sinks.deliveries import ActionArchive, SessionTable, add_to_blacklist
from shoptrail.sinks.stores import RedisStore
from shoptrail.sources.tables import read_actions, read_table
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.rows import make_action, make_df

REPO_ROOT = Path(__file__).resolve().parents[1]


def test_warehouse_load_overwrites_existing_tables(spark, tmp_path, awkward_shop):
    create_database(spark, "replaced", str(tmp_path))
    overwrite_table(spark.range(3), "replaced.user_info")
    for _ in range(2):
        warehouse_load(spark, awkward_shop, "replaced")
    for name in WAREHOUSE_TABLES:
        target_df = spark.table(f"replaced.{name}")
        source_df = read_table(spark, awkward_shop, name)
        assert target_df.dtypes == source_df.dtypes
        assert_rows_equal(target_df, source_df.collect())


def test_warehouse_load_and_report_run_in_separate_processes(
    spark, tmp_path, small_shop, awkward_shop
):
    def run_cli(*args):
        settings = [
            f"spark.sql.warehouse.dir={tmp_path}/warehouse",
            "spark.sql.shuffle.partitions=2",
        ]
        options = ["--master=local[2]", *(f"--conf={setting}" for setting in settings)]
        subprocess.run(
            [sys.executable, "-m", "shoptrail", *options, *args],
            cwd=REPO_ROOT,
            check=True,
            timeout=300,
        )

    create_database(spark, "lasting", f"{tmp_path}/warehouse/lasting.db")
    warehouse_load(spark, awkward_shop, "lasting")
    run_cli("run", "warehouse_load", small_shop, "database=lasting")
    # Simulate an incomplete load, which the report must ignore.
    (tmp_path / "warehouse/lasting.db/user_info.loads/load-3").mkdir()
    task_args = ["--task-id=task-0", f"--conditions={DEFAULT_CONDITIONS}"]
    run_cli("report", "--database=lasting", f"--output={tmp_path}", *task_args)
    assert_matches_sql(
        OfflineReport(spark, str(tmp_path)).control_totals("task-0"),
        small_shop,
        OFFLINE_REPORT_SQL,
    )


def test_validation_preserves_all_rows_and_partitions_by_verdict(
    spark, tmp_path, awkward_shop
):
    action_validation(spark, awkward_shop, output=str(tmp_path))
    verdicts = {
        path.name.removeprefix("verdict=")
        for path in (tmp_path / "checked_actions").glob("verdict=*")
    }
    assert verdicts == {"ok", "no_session", "bad_time", "no_user", "unknown_user"}
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/checked_actions").drop("verdict"),
        read_actions(spark, awkward_shop).collect(),
    )


def test_archive_appends_late_rows_without_rewriting_other_partitions(spark, tmp_path):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / "actions").rglob("*.parquet")
        }

    archive = ActionArchive(spark, str(tmp_path))
    initial_rows = [
        make_action("s", "2024-03-01 10:00:00"),
        make_action("s", "2024-03-02 10:00:00"),
    ]
    archive.load(make_df(spark, "user_visit_action", initial_rows * 2), "first")
    before = get_file_mtimes()

    late_row = make_action("t", "2024-03-02 11:00:00", action_date="2024-03-05")
    second_batch_df = make_df(
        spark,
        "user_visit_action",
        [initial_rows[1], late_row, make_action("t", "2024-03-02")],
    )
    archive.load(second_batch_df, "second")
    after = get_file_mtimes()
    assert before.items() < after.items()
    assert {path.parent.name for path in after.keys() - before.keys()} == {
        "event_day=2024-03-02"
    }

    archive.load(second_batch_df, "second")
    assert get_file_mtimes() == after
    assert_rows_equal(
        archive.daily_counts(), [("2024-03-01", 1, 0, 1), ("2024-03-02", 2, 1, 2)]
    )
    assert_rows_equal(
        archive.quarantine.read().select("action_time"), [("2024-03-02",)]
    )


def test_session_table_merge_is_idempotent_and_enforces_batch_order(spark, tmp_path):
    table = SessionTable(spark, str(tmp_path))
    table.merge(
        make_df(
            spark,
            "user_visit_action",
            [
                make_action("old", "2024-03-01 10:00:00"),
                make_action("both", "2024-03-01 10:00:00"),
            ],
        ),
        0,
    )
    second_batch_df = make_df(
        spark,
        "user_visit_action",
        [
            make_action("both", "2024-03-01 09:00:00"),
            make_action("new", "2024-03-01 10:00:00"),
        ],
    )
    with pytest.raises(ValueError, match="before delivery 1"):
        table.merge(second_batch_df, 2)
    table.merge(second_batch_df, 1)
    table.merge(second_batch_df, 1)
    assert_rows_equal(
        table.read(),
        [
            ("old", "2024-03-01 10:00:00", "2024-03-01 10:00:00", 1, "kept"),
            ("both", "2024-03-01 09:00:00", "2024-03-01 10:00:00", 2, "updated"),
            ("new", "2024-03-01 10:00:00", "2024-03-01 10:00:00", 1, "inserted"),
        ],
    )


def test_blacklist_inserts_only_new_users(spark, tmp_path):
    add_to_blacklist(make_df(spark, "ad_blacklist", [("7",)]), str(tmp_path))
    assert_rows_equal(
        add_to_blacklist(
            make_df(spark, "ad_blacklist", [("7",), ("07",), ("07",)]), str(tmp_path)
        ),
        [("7",), ("07",)],
    )


def test_redis_store_batches_hash_and_set_commands(spark, tmp_path):
    def make_fake_pipeline(transaction):
        queued = []
        commands = {
            name: lambda *args, name=name: queued.append([name, *args])
            for name in ("hset", "hdel", "sadd", "srem")
        }
        return SimpleNamespace(
            **commands,
            execute=lambda: (tmp_path / uuid.uuid4().hex).write_text(
                json.dumps(queued)
            ),
        )

    entries = [
        ("trend", "gone", None),
        ("blacklist", "u", ""),
        ("blacklist", "v", None),
        *(("totals", str(n), "1") for n in range(1_200)),
    ]
    store = RedisStore(
        lambda: nullcontext(SimpleNamespace(pipeline=make_fake_pipeline))
    )
    store.kv_upsert(
        make_df(
            spark, "store_key string, store_field string, store_value string", entries
        ).coalesce(1),
        0,
    )

    requests = [json.loads(path.read_text()) for path in tmp_path.iterdir()]
    assert sorted(map(len, requests)) == [203, 1_000]
    expected = [
        ("hdel", "trend", "gone"),
        ("sadd", "blacklist", "u"),
        ("srem", "blacklist", "v"),
        *(("hset", *entry) for entry in entries[3:]),
    ]
    assert sorted(
        tuple(command) for request in requests for command in request
    ) == sorted(expected)

"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from shoptrail.cli import get_available_jobs, main
from shoptrail.plans.ad_streams import AD_REALTIME_JOB_SQL
from shoptrail.plans.common import DEFAULT_CONDITIONS
from shoptrail.plans.report import OFFLINE_REPORT_SQL
from shoptrail.report import OfflineReport
from shoptrail.sinks.catalog import create_database
from shoptrail.sinks.stores import TableStore
from shoptrail.sources.tables import table_path
from tests.comparison import assert_matches_sql


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_available_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_passes_typed_parameters_and_saves_the_result(spark, small_shop, tmp_path):
    main(
        [
            "run",
            "session_sample_exact",
            small_shop,
            "size=7",
            "--save",
            f"{tmp_path}/sample",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/sample").count() == 7
    with pytest.raises(SystemExit, match="no parameter colour"):
        main(["run", "session_sample_exact", small_shop, "colour=red"])


def test_report_reads_a_loaded_warehouse(spark, small_shop, tmp_path):
    create_database(spark, "shop", f"{tmp_path}/shop")
    main(["run", "warehouse_load", small_shop, "database=shop"])
    main(
        [
            "report",
            "--database",
            "shop",
            "--conditions",
            DEFAULT_CONDITIONS,
            "--output",
            f"{tmp_path}/out",
            "--task-id",
            "task-0",
        ]
    )
    assert_matches_sql(
        OfflineReport(spark, f"{tmp_path}/out").control_totals("task-0"),
        small_shop,
        OFFLINE_REPORT_SQL,
    )


def test_report_rejects_malformed_conditions(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "report",
                "--data-dir",
                str(tmp_path),
                "--conditions",
                "{",
                "--output",
                str(tmp_path),
            ]
        )
    assert "not a JSON object" in capsys.readouterr().err


def test_realtime_writes_results_to_store(spark, small_shop, tmp_path):
    input_args = [
        "--source",
        table_path(small_shop, "ads_log"),
        "--blacklist",
        table_path(small_shop, "ad_blacklist"),
    ]
    output_args = [
        f"--{name}={tmp_path}/{name}" for name in ("store", "state", "checkpoint")
    ]
    main(["realtime", *input_args, *output_args, "--once"])
    assert_matches_sql(
        TableStore(spark, f"{tmp_path}/store").read(), small_shop, AD_REALTIME_JOB_SQL
    )

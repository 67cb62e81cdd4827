"""Clickstream and ad-click analytics for an online shop."""

from __future__ import annotations

import argparse
import importlib
import inspect
import os
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail import plans
from shoptrail.conditions import ConditionsError, parse_conditions
from shoptrail.operators.clicks import parse_ad_clicks
from shoptrail.report import OfflineReport
from shoptrail.session import build_session
from shoptrail.sinks.jdbc import Database
from shoptrail.sinks.stores import open_store
from shoptrail.sinks.topics import publish_clicks
from shoptrail.sources.schemas import SCHEMAS
from shoptrail.sources.streams import read_click_stream
from shoptrail.sources.tables import read_table
from shoptrail.streaming.realtime import RealtimeJob, start_kafka_stream

_MAX_DISPLAY_ROWS = 30


def get_available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs in `shoptrail.plans`, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if module.name != "common"
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _conditions(text: str) -> str:
    try:
        parse_conditions(text)
    except ConditionsError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    subparsers.add_parser("list", help="name and describe the ready-made jobs")

    run_parser = subparsers.add_parser("run", help="run a ready-made job")
    run_parser.set_defaults(handler=_run)
    run_parser.add_argument("job", choices=get_available_jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="the folder of the input tables")
    run_parser.add_argument(
        "parameters",
        type=_pair,
        nargs="*",
        metavar="NAME=VALUE",
        help="further parameters of the job",
    )
    run_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result there as Parquet instead of showing its start",
    )

    report_parser = subparsers.add_parser(
        "report", help="store the five analyses of one audience"
    )
    report_parser.set_defaults(handler=_report)
    source_group = report_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data-dir", help="read the tables from this folder")
    source_group.add_argument(
        "--database", help="read the tables from this catalog database"
    )
    report_parser.add_argument(
        "--conditions",
        type=_conditions,
        required=True,
        help="the task's conditions, as JSON",
    )
    report_parser.add_argument(
        "--output", required=True, help="the folder of the result tables"
    )
    report_parser.add_argument(
        "--task-id", help="new by default; give the id of a stopped run to finish it"
    )
    report_parser.add_argument(
        "--jdbc-url", help="also copy the results to this relational database"
    )

    publish_parser = subparsers.add_parser(
        "publish", help="append the logged ad clicks to a topic, for a replay"
    )
    publish_parser.set_defaults(handler=_publish)
    publish_parser.add_argument(
        "--data-dir", required=True, help="the folder of ads_log"
    )
    publish_parser.add_argument(
        "--topic", required=True, help="a Kafka topic, or a folder"
    )
    publish_parser.add_argument(
        "--kafka-servers", help="the brokers, if it is a Kafka topic"
    )

    realtime_parser = subparsers.add_parser(
        "realtime", help="run the ad-click streaming job"
    )
    realtime_parser.set_defaults(handler=_realtime)
    realtime_parser.add_argument(
        "--source",
        required=True,
        help="a Kafka topic, or a folder that receives ads_log files",
    )
    realtime_parser.add_argument(
        "--kafka-servers", help="the brokers, if the source is a Kafka topic"
    )
    realtime_parser.add_argument(
        "--store", required=True, help="the serving store: a redis:// URL or a folder"
    )
    realtime_parser.add_argument(
        "--state", required=True, help="the folder of the job's own tables"
    )
    realtime_parser.add_argument(
        "--checkpoint", help="the stream's checkpoint, by default in the state folder"
    )
    realtime_parser.add_argument(
        "--blacklist",
        help="a Parquet table of blocked users, read anew for every batch",
    )
    mode_group = realtime_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--once", action="store_true", help="stop after catching up with the source"
    )
    mode_group.add_argument(
        "--group", help="join as this consumer group, at the source's latest offsets"
    )
    return parser


def _database(url: str) -> Database:
    """Build a `Database` with credentials from environment variables, to keep them out of the process list."""
    env_vars = {"user": "SHOPTRAIL_JDBC_USER", "password": "SHOPTRAIL_JDBC_PASSWORD"}
    return Database(
        url,
        {
            name: os.environ[env_var]
            for name, env_var in env_vars.items()
            if env_var in os.environ
        },
    )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = get_available_jobs()[arguments.job]
    job_params = inspect.signature(job).parameters
    converters = {
        "int": int,
        "bool": lambda text: text.lower() == "true",
        "jdbc.Database | None": _database,
    }
    unknown_params = [
        name for name, _ in arguments.parameters if name not in job_params
    ]
    if unknown_params:
        raise SystemExit(
            f"{arguments.job} has no parameter {', '.join(unknown_params)}"
        )
    job_kwargs = {
        name: converters.get(job_params[name].annotation, str)(text)
        for name, text in arguments.parameters
    }
    result_df = job(spark, arguments.data_dir, **job_kwargs)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    report = OfflineReport(spark, arguments.output)
    if arguments.database:
        task_id = report.run_on_database(
            arguments.database, arguments.conditions, arguments.task_id
        )
    else:
        actions_df, users_df = (
            read_table(spark, arguments.data_dir, name)
            for name in ("user_visit_action", "user_info")
        )
        task_id = report.run(
            actions_df, users_df, arguments.conditions, arguments.task_id
        )
    if arguments.jdbc_url:
        report.export(task_id, _database(arguments.jdbc_url))
    report.control_totals(task_id).show(truncate=False)


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    clicks_df = parse_ad_clicks(read_table(spark, arguments.data_dir, "ads_log"))
    publish_clicks(clicks_df, arguments.topic, arguments.kafka_servers)


def _realtime(spark: SparkSession, arguments: argparse.Namespace) -> None:
    def read_blacklist() -> DataFrame:
        return spark.read.schema(SCHEMAS["ad_blacklist"]).parquet(arguments.blacklist)

    job = RealtimeJob(
        spark,
        arguments.state,
        open_store(spark, arguments.store),
        arguments.blacklist and read_blacklist,
    )
    source = arguments.source
    servers = arguments.kafka_servers
    checkpoint = arguments.checkpoint
    if arguments.once:
        job.catch_up(read_click_stream(spark, source, servers), checkpoint)
    elif arguments.group:
        start_kafka_stream(
            job, source, arguments.group, servers, checkpoint
        ).awaitTermination()
    else:
        job.start(
            read_click_stream(spark, source, servers), checkpoint
        ).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        print(
            "\n".join(
                f"{name:30} {inspect.getdoc(job).splitlines()[0]}"
                for name, job in get_available_jobs().items()
            )
        )
    else:
        arguments.handler(
            build_session(arguments.master, dict(arguments.conf)), arguments
        )

"""Streaming jobs produce the same results regardless of batching, event order, restarts and replays."""

from __future__ import annotations

from functools import partial
from zlib import crc32

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count, spark_partition_id

from shoptrail.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, epoch_seconds
from shoptrail.operators import pages
from shoptrail.plans import action_streams, ad_streams
from shoptrail.plans.common import read_clicks
from shoptrail.sinks.deliveries import add_to_blacklist
from shoptrail.sinks.stores import TableStore
from shoptrail.sinks.topics import publish_clicks
from shoptrail.sources.streams import kafka_options, parse_kafka_records, stream_table
from shoptrail.sources.tables import read_table, table_path
from shoptrail.streaming.actions import (
    CategoryLeaderboardJob,
    PageConversionJob,
    SessionStatsJob,
)
from shoptrail.streaming.bans import InclusiveBlacklistJob
from shoptrail.streaming.clickers import (
    AudienceJob,
    ClickSessionizationJob,
    DailyCountersJob,
    ExpiringCountersJob,
)
from shoptrail.streaming.conversion import ConversionJob, clicks_and_orders
from shoptrail.streaming.ingest import DeduplicationJob, IngestJob
from shoptrail.streaming.realtime import RealtimeJob, start_kafka_stream
from shoptrail.streaming.recovery import crash_after_next_batch
from shoptrail.streaming.trends import MinuteCountsJob
from tests.awkward_shop import generate_edge_case_tables
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.rows import make_action, append_file, make_df, make_click_record
from tests.running import (
    SMALL_TASKS_CONF,
    STRESS_CONF,
    run_checks_concurrently,
    session_settings,
)

BASE_TIME_MS = epoch_seconds("2024-03-01 10:00:00") * 1_000

CLICK_STREAM_JOBS = {
    "ingest": (IngestJob, ad_streams.AD_CLICK_INGEST_STREAM_SQL),
    "deduplication": (DeduplicationJob, ad_streams.AD_CLICK_DEDUP_STREAM_SQL),
    "counters": (DailyCountersJob, ad_streams.USER_AD_DAILY_CLICKS_STREAM_SQL),
    "inclusive-blacklist": (
        InclusiveBlacklistJob,
        ad_streams.AD_BLACKLIST_INCLUSIVE_STREAM_SQL,
    ),
    "minutes": (MinuteCountsJob, ad_streams.AD_MINUTE_COUNTS_STREAM_SQL),
    "runs": (ClickSessionizationJob, ad_streams.AD_CLICK_RUNS_STREAM_SQL),
    "audience": (AudienceJob, ad_streams.AD_AUDIENCE_STREAM_SQL),
    "conversion": (ConversionJob, ad_streams.AD_CONVERSION_STREAM_SQL),
}
ACTION_STREAM_JOBS = {
    "session-stats": (SessionStatsJob, action_streams.SESSION_STATS_STREAM_SQL),
    "category-board": (
        CategoryLeaderboardJob,
        action_streams.TOP_CATEGORIES_STREAM_SQL,
    ),
    "page-conversion": (PageConversionJob, action_streams.PAGE_CONVERSION_STREAM_SQL),
}


def run_in_three_batches(job_factory, open_stream, input_dir, scatter_duplicates):
    """Process the edge-case logs in three out-of-order batches, restarting for each and crashing in the second.

    With `scatter_duplicates`, the rows are first sorted by hash so that duplicates land in different batches.
    """
    tables = generate_edge_case_tables()
    if scatter_duplicates:
        tables["ads_log"] = sorted(
            tables["ads_log"], key=lambda row: crc32(repr(row[-1]).encode())
        )
        tables["user_visit_action"] = sorted(
            tables["user_visit_action"], key=lambda row: crc32(repr(row).encode())
        )
    for batch_index in range(3):
        for name in ("ads_log", "user_visit_action"):
            append_file(input_dir, name, tables[name][batch_index::3])
        if batch_index == 1:
            crash_after_next_batch(job_factory(), open_stream())
        else:
            job = job_factory().catch_up(open_stream())
    return job


@pytest.fixture(scope="module", params=["small-state", "large-state", "copies-apart"])
def in_three_reads(request, spark, tmp_path_factory, awkward_shop):
    root = tmp_path_factory.mktemp("streams")
    scatter_duplicates = request.param == "copies-apart"

    def open_stream(name):
        clicks, actions = (
            stream_table(spark, f"{root}/{name}", table)
            for table in ("ads_log", "user_visit_action")
        )
        return (
            clicks_and_orders(clicks, actions)
            if name == "conversion"
            else actions if name in ACTION_STREAM_JOBS else clicks
        )

    def run_job(name, job_class, *args):
        job_factory = partial(job_class, spark, f"{root}/{name}/job", *args)
        return run_in_three_batches(
            job_factory, partial(open_stream, name), root / name, scatter_duplicates
        )

    def check_job(name):
        if name == "whole-job":
            store = TableStore(spark, f"{root}/store")
            job = run_job(
                name,
                RealtimeJob,
                store,
                partial(read_table, spark, awkward_shop, "ad_blacklist"),
            )
            assert_matches_sql(
                store.read(), awkward_shop, ad_streams.AD_REALTIME_JOB_SQL
            )
            assert_matches_sql(
                job.result(), awkward_shop, ad_streams.AD_REALTIME_JOB_SQL
            )
            assert_matches_sql(
                job.places.guard.result(),
                awkward_shop,
                ad_streams.AD_BLACKLIST_STREAM_SQL,
            )
        else:
            job_class, reference_sql = (CLICK_STREAM_JOBS | ACTION_STREAM_JOBS)[name]
            job_args = (
                [read_table(spark, awkward_shop, "user_info")]
                if name == "audience"
                else []
            )
            assert_matches_sql(
                run_job(name, job_class, *job_args).result(),
                awkward_shop,
                reference_sql,
            )

    with session_settings(spark, STRESS_CONF if request.param == "large-state" else {}):
        return run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("name", ["whole-job", *ACTION_STREAM_JOBS, *CLICK_STREAM_JOBS])
def test_job_handles_out_of_order_events_and_recovers_from_crash(in_three_reads, name):
    in_three_reads[name].result()


def append_clicks(data_dir, *clicks, first_offset=0):
    """Append `(ms after BASE_TIME_MS, remaining log fields)` clicks, with arrival time equal to event time."""
    lines = [
        (BASE_TIME_MS + delta_ms, f"{BASE_TIME_MS + delta_ms} {payload}")
        for delta_ms, payload in clicks
    ]
    append_file(
        data_dir,
        "ads_log",
        [
            make_click_record(offset, *line)
            for offset, line in enumerate(lines, first_offset)
        ],
    )


def test_store_updates_blacklist_top_ads_and_sliding_window_per_batch(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/store")
    job = RealtimeJob(spark, f"{tmp_path}/job", store, limit=2)

    def process_batch(*clicks):
        append_clicks(tmp_path, *clicks)
        job.catch_up(stream_table(spark, str(tmp_path), "ads_log"))
        entries = store.read().collect()
        return {
            key: {
                field: value for entry_key, field, value in entries if entry_key == key
            }
            for key, _, _ in entries
        }

    snapshot = process_batch(
        (0, "North Alpha u1 1"),
        (4_000, "North Alpha u1 1"),
        (61_000, "South Delta u1 2"),
        (0, "short"),
    )
    assert "blacklist" not in snapshot
    assert snapshot["top3_ads_per_day:2024-03-01"] == {
        "North": '{"1":2}',
        "South": '{"2":1}',
    }
    assert snapshot["last_hour_ads_click"] == {"1": '{"10:00":2}', "2": '{"10:01":1}'}
    assert_rows_equal(job.places.rejects.read().select("status"), [("missing_field",)])

    # The third click arrives late from a lagging shard: the ban starts after its batch, retracting the South click.
    snapshot = process_batch(
        (5_000, "North Alpha u1 1"),
        (7_999, "North Alpha u1 3"),
        (8_000, "North Alpha u1 4"),
    )
    assert snapshot["blacklist"] == {"u1": ""}
    assert snapshot["user:ads:dayclick"] == {
        "u1:1:2024-03-01": "3",
        "u1:3:2024-03-01": "1",
    }
    assert snapshot["top3_ads_per_day:2024-03-01"] == {"North": '{"1":3,"3":1}'}

    snapshot = process_batch((6_000, "North Beta u1 3"), (HOUR_MS, "North Alpha u1 1"))
    assert snapshot["day:area:city:adsCount"] == {
        "2024-03-01:North:Alpha:1": "3",
        "2024-03-01:North:Alpha:3": "1",
        "2024-03-01:North:Beta:3": "1",
    }
    assert snapshot["last_hour_ads_click"] == {"1": '{"11:00":1}', "2": '{"10:01":1}'}


def test_late_future_and_malformed_clicks_are_quarantined_with_raw_line(
    spark, tmp_path
):
    lines = [
        f"{BASE_TIME_MS + delta_ms} a b u 1"
        for delta_ms in (-600_001, 600_001, -600_000, 600_000)
    ] + ["x a b u 1"]
    append_file(
        tmp_path,
        "ads_log",
        [
            make_click_record(offset, BASE_TIME_MS, line)
            for offset, line in enumerate(lines)
        ],
    )
    minute_counts_job = MinuteCountsJob(spark, f"{tmp_path}/minutes").catch_up(
        stream_table(spark, str(tmp_path), "ads_log")
    )
    ingest_job = IngestJob(spark, f"{tmp_path}/ingest").catch_up(
        stream_table(spark, str(tmp_path), "ads_log")
    )
    assert_rows_equal(
        minute_counts_job.result(),
        [("1", "2024-03-01 09:50", 1), ("1", "2024-03-01 10:10", 1)],
    )
    assert_rows_equal(
        minute_counts_job.untimely.read().select("log_line"), [(lines[0],), (lines[1],)]
    )
    assert_rows_equal(
        ingest_job.rejects.read().select("log_line", "status"), [(lines[4], "bad_ts")]
    )


def test_late_click_merges_two_sessions(spark, tmp_path):
    job = ClickSessionizationJob(spark, f"{tmp_path}/job")
    append_clicks(tmp_path, (0, "a b u 1"), (120_000, "a b u 2"), (180_001, "a b u 2"))
    assert (
        job.catch_up(stream_table(spark, str(tmp_path), "ads_log")).result().count()
        == 3
    )
    append_clicks(tmp_path, (60_000, "a b u 1"))
    assert_rows_equal(
        job.catch_up(stream_table(spark, str(tmp_path), "ads_log")).result(),
        [
            ("u", BASE_TIME_MS, BASE_TIME_MS + 120_000, 3, 2),
            ("u", BASE_TIME_MS + 180_001, BASE_TIME_MS + 180_001, 1, 1),
        ],
    )


def test_watermark_finalizes_old_days_and_quarantines_late_and_future_clicks(
    spark, tmp_path
):
    job = ExpiringCountersJob(spark, f"{tmp_path}/job", forget_after="1 day")
    append_file(
        tmp_path,
        "ads_log",
        [make_click_record(9, BASE_TIME_MS, f"{BASE_TIME_MS + 99 * DAY_MS} a b u 1")],
    )
    for _ in range(2):
        append_clicks(tmp_path, (0, "a b u 1"), (5 * DAY_MS, "a b u 1"))
        job.catch_up(stream_table(spark, str(tmp_path), "ads_log"))
    assert_rows_equal(
        job.result(), [("2024-03-01", "u", "1", 1), ("2024-03-06", "u", "1", 2)]
    )
    assert_rows_equal(
        job.quarantine.read().select("log_offset", "status"),
        [(9, "dated_ahead"), (0, "day_closed")],
    )


def test_pending_click_and_resent_duplicate_both_convert(spark, tmp_path):
    def process_batch(clicks, order_times):
        append_clicks(tmp_path, *clicks)
        append_file(
            tmp_path,
            "user_visit_action",
            [
                make_action("s", time, user_id=7, order_product_ids="1")
                for time in order_times
            ],
        )
        return ad_streams.ad_conversion_stream(spark, str(tmp_path), f"{tmp_path}/job")

    process_batch([(0, "a b 7 1"), (0, "a b 07 1"), (-1, "a b 7 2")], [])
    process_batch(
        [(0, "a b 7 1"), (30 * MINUTE_MS, "a b 7 3"), (30 * MINUTE_MS + 1, "a b 7 3")],
        [],
    )
    expected_counts = [("1", 3, 2), ("2", 1, 0), ("3", 2, 1)]
    assert_rows_equal(
        process_batch([], ["2024-03-01 10:30:00"] * 2),
        [("2024-03-01", *row) for row in expected_counts],
    )


def test_realtime_job_resumes_and_rejects_mismatched_checkpoint_or_output(
    spark, tmp_path
):
    def run_job(store="store", checkpoint="checkpoint", **extra_paths):
        paths = {
            "source": "ads_log.parquet",
            "store": store,
            "checkpoint": checkpoint,
            **extra_paths,
        }
        entries = ad_streams.ad_realtime_job(
            spark, str(tmp_path), **{k: f"{tmp_path}/{v}" for k, v in paths.items()}
        )
        return {field: value for _, field, value in entries.collect()}

    append_file(tmp_path, "ad_blacklist", [])
    append_clicks(tmp_path, *[(0, "North Alpha u 1")] * 101)
    run_job()
    expected = {
        "u": "",
        "u:1:2024-03-01": "101",
        "2024-03-01:North:Alpha:1": "101",
        "North": '{"1":101}',
    }
    for store in ("store", "new-store"):
        append_clicks(tmp_path, (9_000, "North Alpha u 1"))
        assert expected.items() < run_job(store).items()
    append_clicks(tmp_path, (9_000, "North Alpha v 1"))
    with pytest.raises(
        StreamingQueryException, match="filled under another checkpoint"
    ):
        run_job(checkpoint="fresh")
    with pytest.raises(StreamingQueryException, match="lacks the earlier reads"):
        run_job(output="elsewhere")


def test_blacklist_updates_apply_from_next_batch(spark, tmp_path):
    def process_batch(blacklisted_users, *clicks):
        add_to_blacklist(
            make_df(spark, "ad_blacklist", blacklisted_users),
            table_path(str(tmp_path), "ad_blacklist"),
        )
        append_clicks(tmp_path, *clicks)
        entries = ad_streams.ad_realtime_job(spark, str(tmp_path), f"{tmp_path}/job")
        return dict(
            entries.filter("store_key IN ('blacklist', 'user:ads:dayclick')")
            .drop("store_key")
            .collect()
        )

    assert process_batch([("x",)], (0, "a b u 1"), (0, "a b x 1")) == {
        "x": "",
        "u:1:2024-03-01": "1",
    }
    snapshot = process_batch([("u",)], (4_000, "a b u 1"), (4_000, "a b v 1"))
    assert snapshot == {"x": "", "u": "", "u:1:2024-03-01": "1", "v:1:2024-03-01": "1"}


def test_new_consumer_group_skips_backlog_and_reads_new_messages(
    spark, tmp_path, awkward_shop
):
    def tail_topic():
        return ad_streams.ad_live_topic_tail(
            spark, awkward_shop, topic, store=store, output=f"{tmp_path}/job"
        )

    topic = f"{tmp_path}/topic"
    store = f"{tmp_path}/store"
    clicks = read_clicks(spark, awkward_shop)
    publish_clicks(clicks.limit(50), topic)
    assert tail_topic().filter("store_key <> 'blacklist'").isEmpty()
    publish_clicks(clicks, topic)
    tail_topic()
    assert_matches_sql(
        TableStore(spark, store).read(), awkward_shop, ad_streams.AD_REALTIME_JOB_SQL
    )


def test_many_small_batches_are_compacted_without_data_loss(spark, tmp_path):
    for i in range(18):
        append_clicks(tmp_path, (i % 2 * 60_000, "a b u 1"))
    stream = stream_table(spark, str(tmp_path), "ads_log", maxFilesPerTrigger=1)
    result = MinuteCountsJob(spark, f"{tmp_path}/job").catch_up(stream).result()
    assert_rows_equal(
        result, [("1", "2024-03-01 10:00", 9), ("1", "2024-03-01 10:01", 9)]
    )


def test_tables_reject_mismatched_checkpoint(spark, tmp_path):
    append_clicks(tmp_path, (0, "a b u 1"))
    job = IngestJob(spark, f"{tmp_path}/job").catch_up(
        stream_table(spark, str(tmp_path), "ads_log")
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        job.catch_up(
            stream_table(spark, str(tmp_path), "ads_log"),
            checkpoint=f"{tmp_path}/fresh",
        )


def test_consumer_starts_at_the_latest_offsets_and_then_resumes(spark, tmp_path):
    def consume_while_producing(offset):
        job = IngestJob(spark, f"{tmp_path}/job")
        query = start_kafka_stream(
            job, table_path(str(tmp_path), "ads_log"), group="test"
        )
        try:
            append_clicks(tmp_path, (0, "a b u 1"), first_offset=offset)
            # The first call can return early if a directory listing started before the file was written.
            for _ in range(2):
                query.processAllAvailable()
        finally:
            query.stop()
        return sorted(row.log_offset for row in job.result().collect())

    append_clicks(tmp_path, (0, "a b u 1"), (0, "a b u 1"))
    assert consume_while_producing(2) == [2]
    append_clicks(tmp_path, (0, "a b u 1"), first_offset=3)
    assert consume_while_producing(4) == [2, 3, 4]


def test_parses_kafka_messages_into_click_records(spark):
    shard, offset, arrived_at, line = make_click_record(
        3_000_000_000, BASE_TIME_MS, "1 Øst b c d", shard=2
    )
    messages = make_df(
        spark,
        "partition int, offset bigint, timestamp timestamp, value binary",
        [(shard, offset, arrived_at, line.encode())],
    )
    expected = make_df(spark, "ads_log", [(shard, offset, arrived_at, line)])
    assert (
        parse_kafka_records(messages).dtypes,
        parse_kafka_records(messages).collect(),
    ) == (expected.dtypes, expected.collect())
    assert kafka_options("broker:9092", "ads", "dashboard") == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "ads",
        "startingOffsets": "latest",
        "kafka.group.id": "dashboard",
    }


def test_deduplication_prefilters_duplicates_without_sort_or_aggregate(
    spark, tmp_path, capsys
):
    append_clicks(
        tmp_path,
        *((delta_ms, "a b u 1") for i in range(50) for delta_ms in (i, *[0] * 100)),
    )
    job = DeduplicationJob(spark, f"{tmp_path}/job")
    query = job.start(stream_table(spark, str(tmp_path), "ads_log"), every=None)
    query.awaitTermination()
    assert_rows_equal(
        job.result(),
        [(BASE_TIME_MS + delta_ms, "a", "b", "u", "1") for delta_ms in range(50)],
    )
    query.explain()
    plan = capsys.readouterr().out
    assert "Exchange" in plan and "Aggregate" not in plan and "Sort" not in plan
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        == 0
    )


def test_page_transition_partition_size_is_bounded_for_large_backlog(
    spark, tmp_path, monkeypatch
):
    original_page_transitions = pages.page_transitions
    partition_sizes = []

    def spy_page_transitions(steps, hot_keys):
        transitions = original_page_transitions(steps, hot_keys)
        by_partition = transitions.select(
            spark_partition_id().alias("task"), "to_page"
        ).groupBy("task")
        partition_sizes.extend(
            row[1] for row in by_partition.agg(count("to_page")).collect()
        )
        return transitions

    monkeypatch.setattr(pages, "page_transitions", spy_page_transitions)
    visits = [
        make_action(f"s{i}", f"2024-03-01 10:00:0{page}", page)
        for i in range(1_500)
        for page in (1, 2)
    ]
    append_file(tmp_path, "user_visit_action", visits)
    with session_settings(spark, SMALL_TASKS_CONF):
        rates = action_streams.page_conversion_stream(spark, str(tmp_path))
    assert_rows_equal(rates, [("1_2", 1_500, 1_500, 1.0)])
    assert sum(partition_sizes) == 1_500 and max(partition_sizes) <= 200

"""Tests for streaming jobs across micro-batches, restarts and batch replays."""

from datetime import timedelta
from unittest.mock import DEFAULT, Mock

import pytest
from pyspark.errors import StreamingQueryException

from lotpulse import schemas
from lotpulse.jobs.publishing import load_published
from lotpulse.operators.alarms import acknowledge_alarms, alarm_page, recent_alarms
from lotpulse.sources.addresses import stream_source
from lotpulse.sources.stores import open_aggregate_table
from lotpulse.sources.topics import Topic
from lotpulse.streaming import (
    active_alarms,
    alarms,
    bursts,
    feed,
    latches,
    monitor,
    publishing,
    retries,
    silence,
    throttling,
    windows,
)
from lotpulse.streaming.escalations import ESCALATIONS_SCHEMA, stream_alarm_escalations
from lotpulse.streaming.replay import stream_in_batches
from lotpulse.streaming.running import run_with_restarts, await_termination
from lotpulse.streaming.sinks import PROCESSING_TIME_TRIGGER, append_sink
from tests.building import time_at, make_message, messages, make_payload, make_dataframe
from tests.comparing import assert_rows_equal, to_tuples
from tests.runs import make_reading_with_id


def counts(aggregates_df):
    return aggregates_df.select("window_start", "reading_count")


def test_window_stats_include_late_messages_and_are_idempotent_on_replay(
    spark, runs_of, out
):
    target = open_aggregate_table(spark, out, with_counts=True)
    job = runs_of(
        lambda df, checkpoint: windows.stream_window_stats(
            df, target, checkpoint, quarantine=f"{out}-q"
        ),
        schemas.MESSAGES,
    )
    job.deliver(
        [
            make_message(1, make_payload(10, 0.2)),
            make_message(2, make_payload(30, 600)),
            make_message(3, b"?"),
        ]
    )
    job.deliver([make_message(4, make_payload(20, 0.9))])
    job.replay_last_batch()
    expected = [
        (time_at(0), time_at(1), 2, 15.0, 10.0, 20.0),
        (time_at(600), time_at(601), 1, 30.0, 30.0, 30.0),
    ]
    assert_rows_equal(target.read().drop("sensor_type"), expected)
    assert_rows_equal(
        feed.quarantine_table(spark, f"{out}-q").read(),
        [(3, time_at(), "malformed", b"?")],
    )


def test_failed_write_stops_query_and_is_retried_on_restart(
    spark, runs_of, out, monkeypatch
):
    target = open_aggregate_table(spark, out, with_counts=True)
    job = runs_of(
        lambda df, checkpoint: windows.stream_window_stats(df, target, checkpoint),
        schemas.MESSAGES,
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(target, "upsert", lambda df: 1 / 0)
        job.deliver([make_message(1, make_payload(10))])
    job.deliver([make_message(2, make_payload(20))])
    assert_rows_equal(counts(target.read()), [(time_at(0), 2)])


def test_query_restarts_automatically_up_to_restart_limit(spark, out, caplog):
    messages(spark, [make_payload(10), make_payload(20)]).write.parquet(f"{out}-in")
    target = open_aggregate_table(spark, out, with_counts=True)
    target.upsert = Mock(wraps=target.upsert, side_effect=[OSError, OSError, DEFAULT])

    def start_query():
        return windows.stream_window_stats(
            stream_source(spark, f"{out}-in"), target, f"{out}-at"
        )

    with pytest.raises(StreamingQueryException):
        run_with_restarts(start_query, restarts=0)
    with caplog.at_level("INFO", logger="lotpulse"):
        run_with_restarts(start_query, restarts=1, pause=timedelta(0))
    assert_rows_equal(counts(target.read()), [(time_at(0), 2)])
    assert "Restarting" in caplog.text and caplog.text.count(": 2 rows in") == 1


def test_progress_between_failures_resets_restart_count(spark, out, caplog):
    batches = [
        messages(spark, [make_payload(value), b"?"]).coalesce(1) for value in range(5)
    ]
    tables = [
        feed.feed_table(spark, out),
        feed.quarantine_table(spark, f"{out}-q"),
        feed.outbox_table(spark, f"{out}-o"),
    ]
    tables[1].add = Mock(wraps=tables[1].add, side_effect=[OSError, DEFAULT] * 5)
    stream = stream_in_batches(batches, f"{out}-in")
    feed.consume_with_retries(
        stream, *tables, f"{out}-at", pause=timedelta(0), restarts=1
    )
    assert caplog.text.count("Restarting") == 5
    assert [table.read().count() for table in tables] == [5, 5, 0]


@pytest.mark.parametrize("kept", ["feed", "minutes"])
def test_topic_is_read_once_with_quarantine_enabled(spark, runs_of, out, kept):
    def start_query(df, checkpoint):
        if kept == "feed":
            return feed.live_feed(
                df, feed.feed_table(spark, out), quarantine, checkpoint
            )
        target = open_aggregate_table(spark, out)
        return windows.stream_window_stats(
            df, target, checkpoint, quarantine=quarantine.path
        )

    quarantine = feed.quarantine_table(spark, f"{out}-q")
    job = runs_of(start_query, schemas.MESSAGES)
    job.deliver(
        [make_message(1, make_payload(1)), make_message(2, None), make_message(3, None)]
    )
    assert [progress.numInputRows for progress in job.query.recentProgress] == [3]
    assert_rows_equal(quarantine.read().select("message_id"), [(2,), (3,)])


def test_state_store_evicts_rejected_messages_and_retains_windows(
    spark, runs_of, out, monkeypatch
):
    monkeypatch.setattr(windows, "_REJECTS_STAY", timedelta(0))
    target = open_aggregate_table(spark, out, with_counts=True)
    job = runs_of(
        lambda df, checkpoint: windows.stream_window_stats(
            df, target, checkpoint, quarantine=f"{out}-q"
        ),
        schemas.MESSAGES,
    )
    job.deliver(
        [make_message(1, make_payload(1)), make_message(2, b"?"), make_message(3, b"?")]
    )
    job.deliver([make_message(4, b"?")])
    job.deliver([make_message(5, make_payload(1))])
    assert_rows_equal(counts(target.read()), [(time_at(0), 2)])
    state_df = spark.read.format("statestore").load(f"{job.checkpoint}/windows")
    assert_rows_equal(
        state_df.select("key.reject.message_id").where("NOT message_id <=> 4"),
        [(None,)],
    )
    assert spark.read.parquet(f"{out}-q").count() == 3


def test_watermark_evicts_closed_windows_and_drops_late_readings(spark, runs_of, out):
    target = open_aggregate_table(spark, out, with_counts=True)
    job = runs_of(
        lambda df, checkpoint: windows.stream_watermarked_stats(df, target, checkpoint),
        schemas.READINGS,
    )
    job.deliver(
        [
            make_reading_with_id(1, 1.0, 0),
            make_reading_with_id(2, 1.0, 1, event_time=time_at(9999)),
            make_reading_with_id(3, 1.0, 5),
        ]
    )
    job.deliver(
        [
            make_reading_with_id(4, 1.0, 6, event_time=time_at(0)),
            make_reading_with_id(5, 1.0, 6, event_time=time_at(4)),
        ]
    )
    assert_rows_equal(
        counts(target.read()), [(time_at(0), 1), (time_at(4), 1), (time_at(5), 1)]
    )
    assert job.state_rows() == 2


def test_window_is_appended_exactly_once_after_closing(spark, runs_of, out):
    job = runs_of(
        lambda df, checkpoint: windows.stream_closed_windows(df, out, checkpoint),
        schemas.READINGS,
    )
    job.deliver([make_reading_with_id(1, 1.0, 0), make_reading_with_id(2, 1.0, 1.9)])
    assert spark.read.schema(windows.CLOSED_WINDOWS_SCHEMA).parquet(out).isEmpty()
    late_readings = [
        make_reading_with_id(3, 1.0, 1.99, event_time=time_at(0)),
        make_reading_with_id(4, 1.0, 2, event_time=time_at(0)),
    ]
    job.deliver([*late_readings, make_reading_with_id(5, 1.0, 2)])
    job.replay_last_batch()
    assert_rows_equal(counts(spark.read.parquet(out)), [(time_at(0), 2)])


def test_feed_consumers_track_offsets_independently(spark, runs_of, out):
    def consume(sink_path):
        await_termination(
            append_sink(
                feed.read_feed_stream(spark, out), f"{sink_path}-state", path=sink_path
            )
        )
        return spark.read.parquet(sink_path).select(
            "reading_id", "received_at", "metadata"
        )

    tables = feed.feed_table(spark, out), feed.quarantine_table(spark, f"{out}-q")
    job = runs_of(
        lambda df, checkpoint: feed.live_feed(df, *tables, checkpoint), schemas.MESSAGES
    )
    job.deliver(
        [
            make_message(1, make_payload(1, metadata={"note": "x"}), 3),
            make_message(2, make_payload(None)),
        ]
    )
    assert_rows_equal(consume(f"{out}-early"), [(1, time_at(3), [("note", "x")])])
    job.deliver([make_message(3, make_payload(1), 4)])
    job.replay_last_batch()
    for sink_path in (f"{out}-early", f"{out}-late"):
        assert_rows_equal(
            consume(sink_path),
            [(1, time_at(3), [("note", "x")]), (3, time_at(4), None)],
        )
    assert_rows_equal(
        tables[1].read(), [(2, time_at(), "bad_value", make_payload(None))]
    )


def test_alarms_and_alerts_are_written_exactly_once(spark, rules, runs_of, out):
    job = runs_of(
        lambda df, checkpoint: [
            alarms.stream_alarms(df, rules, f"{out}-alarms", f"{checkpoint}/alarms"),
            alarms.alert_outbox(df, f"{out}-outbox", f"{checkpoint}/outbox"),
        ],
        schemas.MESSAGES,
    )
    job.deliver(
        [
            make_message(1, make_payload(2.675, sensor_type="distance")),
            make_message(2, None),
        ]
    )
    job.replay_last_batch()
    job.deliver([make_message(3, make_payload(40))])
    alarms_df = spark.read.parquet(f"{out}-alarms").select("alarm_id", "severity")
    assert_rows_equal(alarms_df, [(1, "warning"), (3, "critical")])
    body = "CRITICAL ALERT: Distance to next car is 2.68cm at A, Floor 1, Section B"
    assert_rows_equal(spark.read.parquet(f"{out}-outbox"), [(1, time_at(), body)])


def test_recent_alarms_are_served_from_streaming_output(spark, rules, runs_of, out):
    job = runs_of(
        lambda df, checkpoint: alarms.stream_alarms(df, rules, out, checkpoint),
        schemas.MESSAGES,
    )
    job.deliver(
        [
            make_message(n, make_payload(value), n // 2)
            for n, value in enumerate([41, 42, 43, 36])
        ]
    )
    acks_df = make_dataframe(spark, schemas.ACKS, [(2, time_at(5))])
    recent_df = recent_alarms(
        acknowledge_alarms(spark.read.parquet(out), acks_df), 2, "critical"
    )
    assert_rows_equal(
        recent_df.select("position", "alarm_id", "acknowledged"),
        [(1, 2, True), (2, 1, False)],
    )


def test_alarm_page_filters_rows_but_not_counts(spark, rules, runs_of, out):
    target = alarms.alarm_table(spark, out)
    job = runs_of(
        lambda df, checkpoint: alarms.stream_reading_alarms(
            df, rules, target, checkpoint
        ),
        schemas.READINGS,
    )
    job.deliver(
        [
            make_reading_with_id(1, 41.0, 1),
            make_reading_with_id(2, 42.0, 5),
            make_reading_with_id(2, 42.0, 5),
        ]
    )
    job.deliver(
        [
            make_reading_with_id(1, 41.0, 1),
            make_reading_with_id(3, 43.0, 2),
            make_reading_with_id(4, 36.0, 9),
        ]
    )
    job.replay_last_batch()
    page_df = alarm_page(
        target.read(),
        make_dataframe(spark, schemas.ACKS, [(2, time_at())]),
        "critical",
        limit=2,
    )
    actual_df = page_df.select(
        "type_filter", "position", "alarm_id", *page_df.columns[-4:]
    )
    assert_rows_equal(
        actual_df,
        [("", 1, 2, True, 2, 1, time_at(9)), ("", 2, 3, False, 2, 1, time_at(9))],
    )


def test_overrides_are_published_once(spark, catalog, runs_of, out):
    topic = Topic.folder(out)
    job = runs_of(
        lambda df, checkpoint: publishing.publish_overrides(
            df, catalog, topic, checkpoint
        ),
        schemas.OVERRIDES,
    )
    job.deliver([(1, "light", 5000.0, time_at()), (2, "ligth", 1.0, time_at())])
    job.replay_last_batch()
    assert_rows_equal(
        load_published(spark, topic).select("reading_id", "value"), [(1, 5000.0)]
    )


def test_retries_extend_dedup_window_and_old_payloads_expire(spark, runs_of, out):
    target = retries.kept_messages_table(spark, out)
    job = runs_of(
        lambda df, checkpoint: retries.drop_retries(df, target, checkpoint),
        schemas.MESSAGES,
    )
    job.deliver(
        [
            make_message(1, b"a", 0),
            make_message(2, b"b", 0),
            make_message(3, None),
            make_message(4, b"a", 10),
        ]
    )
    job.deliver([make_message(5, b"a", 20), make_message(6, None, 20)])
    job.replay_last_batch()
    assert (
        spark.read.parquet(f"{job.checkpoint}/carried").where("batch_id = 1").count()
        == 1
    )
    job.deliver([make_message(7, b"a", 30.1)])
    expected = [(1, b"a"), (2, b"b"), (3, None), (6, None), (7, b"a")]
    assert_rows_equal(target.read().select("message_id", "payload"), expected)


def test_monitor_counters_start_at_zero_and_ignore_batch_order(spark, runs_of, out):
    target = monitor.monitor_table(spark, out)
    job = runs_of(
        lambda df, checkpoint: monitor.stream_monitor_counters(df, target, checkpoint),
        schemas.MESSAGES,
    )
    job.deliver([make_message(1, b"")])
    assert_rows_equal(target.read(), [(0, 0, None, 0.0)])
    job.deliver(
        [make_message(2, make_payload(1), 5.01), make_message(3, make_payload(1), 4)]
    )
    job.deliver(
        [
            make_message(4, make_payload(1, sensor_type="x"), 5),
            make_message(5, make_payload(1), 5),
        ]
    )
    job.replay_last_batch()
    assert_rows_equal(target.read(), [(4, 2, time_at(5.01), 3.0)])


def test_latest_values_use_arrival_order_and_fall_back_to_defaults(
    spark, catalog, runs_of, out
):
    target = monitor.current_values_table(spark, out)
    job = runs_of(
        lambda df, checkpoint: monitor.stream_latest_values(
            df, catalog, target, checkpoint
        ),
        schemas.MESSAGES,
    )
    job.deliver([make_message(8, make_payload(99, 0), 5)])
    job.deliver(
        [
            make_message(7, make_payload(1, 60), 5),
            make_message(9, make_payload(2, 60), 4),
        ]
    )
    latest_values = dict(to_tuples(target.read().select("sensor_type", "value")))
    assert (
        len(latest_values),
        latest_values["temperature"],
        latest_values["humidity"],
    ) == (10, 99.0, 50.0)


def test_chart_buffers_keep_the_last_twenty_points(spark, catalog, runs_of, out):
    buffers = monitor.chart_buffers_table(spark, out)
    job = runs_of(
        lambda df, checkpoint: monitor.stream_trailing_points(
            df, catalog, buffers, checkpoint
        ),
        schemas.MESSAGES,
    )
    points = [make_message(n, make_payload(n), n) for n in range(1, 26)]
    job.deliver([*points[:15], make_message(99, make_payload(7, sensor_type="light"))])
    job.deliver(points[15:])
    job.replay_last_batch()
    expected = [("temperature", n - 5, float(n)) for n in range(6, 26)]
    actual_df = buffers.read().select("sensor_type", "point_number", "value")
    assert_rows_equal(actual_df, [*expected, ("light", 1, 7.0)])


def test_active_alarms_handle_duplicates_and_out_of_order_acks(
    spark, rules, runs_of, out
):
    target = active_alarms.lot_counts_table(spark, out)
    job = runs_of(
        lambda *args: active_alarms.stream_active_alarms(
            *args[:3], rules, target, args[3]
        ),
        schemas.READINGS,
        schemas.OVERRIDES,
        schemas.ACKS,
    )
    job.deliver(
        [make_reading_with_id(1, 45.0, 0), make_reading_with_id(2, 36.0, 0)],
        [],
        [(3, time_at()), (99, time_at())],
    )
    assert_rows_equal(target.read(), [("A", 2, 1, 1, 2)])
    acknowledged_early = make_reading_with_id(3, 45.0, 0, location=None)
    job.deliver(
        [make_reading_with_id(1, 45.0, 0), acknowledged_early],
        [(2, "distance", 0.0, time_at())],
        [],
    )
    job.replay_last_batch()
    assert_rows_equal(target.read(), [("A", 3, 2, 1, 3), (None, 1, 0, 0, 0)])
    job.deliver(
        [acknowledged_early], [], [(2, time_at()), (2, time_at(1)), (3, time_at())]
    )
    assert_rows_equal(target.read(), [("A", 3, 1, 0, 1), (None, 1, 0, 0, 0)])


CRITICAL_AT_START = [
    make_reading_with_id(reading_id, 45.0, 0) for reading_id in (1, 2, 2, 3)
]


def read_escalations(spark, path):
    return (
        spark.read.schema(ESCALATIONS_SCHEMA)
        .parquet(path)
        .select("alarm_id", "deadline")
    )


def test_alarm_is_escalated_when_both_streams_pass_its_deadline(spark, rules, out):
    def append_to_source(name, schema, rows):
        make_dataframe(spark, schema, rows).coalesce(1).write.mode("append").parquet(
            f"{out}-{name}"
        )
        return spark.readStream.schema(schema).parquet(f"{out}-{name}")

    readings_df = append_to_source(
        "readings",
        schemas.READINGS,
        [*CRITICAL_AT_START, make_reading_with_id(4, 20.0, 60)],
    )
    acks_df = append_to_source(
        "acks", schemas.ACKS, [(3, time_at(-1)), (9, time_at(10))]
    )
    query = stream_alarm_escalations(
        readings_df, acks_df, rules, out, f"{out}-state", PROCESSING_TIME_TRIGGER
    )
    try:
        query.processAllAvailable()
        assert_rows_equal(read_escalations(spark, out), [])
        append_to_source("acks", schemas.ACKS, [(1, time_at(15)), (2, time_at(40))])
        query.processAllAvailable()
        assert_rows_equal(
            read_escalations(spark, out), [(2, time_at(15)), (3, time_at(15))]
        )
    finally:
        query.stop()


def test_pending_alarm_state_survives_restart_and_is_then_evicted(
    spark, rules, runs_of, out
):
    job = runs_of(
        lambda readings_df, acks_df, checkpoint: stream_alarm_escalations(
            readings_df, acks_df, rules, out, checkpoint
        ),
        schemas.READINGS,
        schemas.ACKS,
    )
    job.deliver(
        [*CRITICAL_AT_START, make_reading_with_id(4, 20.0, 10)],
        [(3, time_at(-1)), (9, time_at(10))],
    )
    job.deliver(
        [make_reading_with_id(5, 20.0, 60)], [(1, time_at(15)), (2, time_at(40))]
    )
    assert job.state_rows() == 1
    job.replay_last_batch()
    assert_rows_equal(
        read_escalations(spark, out), [(2, time_at(15)), (3, time_at(15))]
    )


def test_late_alarm_merges_bursts_and_heartbeat_closes_open_burst(
    spark, rules, runs_of, out
):
    def read_bursts():
        bursts_df = spark.read.schema(bursts.BURSTS_SCHEMA).parquet(out)
        return bursts_df.select("started_at", "ended_at", "alarm_count")

    job = runs_of(
        lambda readings_df, heartbeats_df, checkpoint: bursts.stream_alarm_bursts(
            readings_df, rules, out, checkpoint, heartbeats=heartbeats_df
        ),
        schemas.READINGS,
        schemas.HEARTBEATS,
    )
    job.deliver(
        [
            make_reading_with_id(1, 45.0, 0),
            make_reading_with_id(2, 45.0, 20),
            make_reading_with_id(3, 45.0, 70),
        ],
        [],
    )
    job.deliver(
        [
            make_reading_with_id(4, 45.0, 70, event_time=time_at(10)),
            make_reading_with_id(5, 20.0, 95),
        ],
        [],
    )
    assert_rows_equal(read_bursts(), [(time_at(0), time_at(20), 3)])
    job.deliver([], [(time_at(200),)])
    assert_rows_equal(
        read_bursts(), [(time_at(0), time_at(20), 3), (time_at(70), time_at(70), 1)]
    )
    assert job.state_rows() == 0


def test_latch_stays_open_across_warnings_duplicates_and_restarts(
    spark, rules, runs_of, out
):
    target = latches.latch_table(spark, out)
    job = runs_of(
        lambda df, checkpoint: latches.stream_latched_alarms(
            df, rules, target, checkpoint
        ),
        schemas.READINGS,
    )
    job.deliver(
        [
            make_reading_with_id(1, 36.0, 1),
            make_reading_with_id(2, 41.0, 2),
            make_reading_with_id(3, 37.0, 3),
        ]
    )
    assert_rows_equal(
        target.read().drop(*schemas.SERIES_KEY), [(2, time_at(2), None, 2, 41.0)]
    )
    job.deliver(
        [
            make_reading_with_id(3, 37.0, 3),
            make_reading_with_id(4, 44.0, 3),
            make_reading_with_id(5, 20.0, 5),
        ]
    )
    job.replay_last_batch()
    job.deliver([make_reading_with_id(5, 20.0, 5), make_reading_with_id(6, 40.0, 6)])
    expected = [(2, time_at(2), time_at(5), 3, 44.0), (6, time_at(6), None, 1, 40.0)]
    assert_rows_equal(target.read().drop(*schemas.SERIES_KEY), expected)


def test_cooldown_and_suppressed_alert_count_persist_across_batches(
    spark, runs_of, out
):
    def make_proximity_reading(reading_id, minute):
        return make_reading_with_id(
            reading_id, 1.0, minute, sensor_type="distance", location=None
        )

    outbox = throttling.sent_alerts_table(spark, out)
    job = runs_of(
        lambda df, checkpoint: throttling.stream_throttled_alerts(
            df, outbox, checkpoint
        ),
        schemas.READINGS,
    )
    job.deliver([make_proximity_reading(1, 0), make_proximity_reading(2, 4)])
    job.deliver([make_proximity_reading(2, 4), make_proximity_reading(3, 9)])
    job.deliver(
        [
            make_proximity_reading(4, 10),
            make_proximity_reading(5, 10),
            make_proximity_reading(6, 25),
        ]
    )
    job.replay_last_batch()
    assert_rows_equal(
        outbox.read().select("reading_id", "held_back"), [(1, 0), (4, 2), (6, 1)]
    )


def test_silent_sensor_is_detected_before_it_resumes_reporting(spark, runs_of, out):
    target = silence.silence_table(spark, out)
    job = runs_of(
        lambda df, checkpoint: silence.stream_silent_sensors(df, target, checkpoint),
        schemas.READINGS,
    )
    job.deliver(
        [
            make_reading_with_id(1, None, 0),
            make_reading_with_id(2, None, 15, sensor_id=None),
        ]
    )
    assert_rows_equal(target.read(), [])
    job.deliver([make_reading_with_id(3, None, 16, sensor_id=None)])
    assert_rows_equal(target.read(), [("s1", time_at(0), time_at(15), None)])
    job.deliver([make_reading_with_id(4, None, 50)])
    job.replay_last_batch()
    assert_rows_equal(target.read(), [("s1", time_at(0), time_at(15), time_at(50))])

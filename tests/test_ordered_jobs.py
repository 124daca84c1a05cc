"""Tests for order-dependent streaming jobs: batching, out-of-order data and per-batch cost."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from lotpulse import schemas
from lotpulse.plans import chains
from lotpulse.queries.registry import get_queries
from lotpulse.streaming import (
    escalations,
    folding,
    latches,
    retries,
    silence,
    throttling,
)
from tests.building import time_at, make_message
from tests.comparing import assert_rows_equal, to_tuples
from tests.runs import make_reading_with_id

ORDERED_QUERIES = (
    "stream_alarm_bursts",
    "stream_alarm_escalations",
    "stream_closed_windows",
    "stream_dedup_messages",
    "stream_latched_alarms",
    "stream_silent_sensors",
    "stream_throttled_alerts",
)


def make_proximity_reading(reading_id, minute):
    return make_reading_with_id(reading_id, 1.0, minute, sensor_type="distance")


def read_late_ids(spark, job, column="reading_id"):
    return spark.read.parquet(f"{job.checkpoint}/late").select(column)


def count_state_rows(spark, job, batch_id):
    return (
        spark.read.parquet(f"{job.checkpoint}/carried")
        .where(f"batch_id = {batch_id}")
        .count()
    )


@pytest.fixture
def throttled(spark, runs_of, out):
    target = throttling.sent_alerts_table(spark, out)
    start_stream = throttling.stream_throttled_alerts
    return (
        runs_of(
            lambda df, checkpoint: start_stream(df, target, checkpoint),
            schemas.READINGS,
        ),
        target,
    )


@pytest.fixture
def latched(spark, rules, runs_of, out):
    target = latches.latch_table(spark, out)
    start_stream = latches.stream_latched_alarms
    return (
        runs_of(
            lambda df, checkpoint: start_stream(df, rules, target, checkpoint),
            schemas.READINGS,
        ),
        target,
    )


@pytest.fixture
def watched(spark, runs_of, out):
    target = silence.silence_table(spark, out)
    start_stream = silence.stream_silent_sensors
    return (
        runs_of(
            lambda df, checkpoint: start_stream(df, target, checkpoint),
            schemas.READINGS,
        ),
        target,
    )


@pytest.fixture
def deduplicated(spark, runs_of, out):
    target = retries.kept_messages_table(spark, out)
    start_stream = retries.drop_retries
    return (
        runs_of(
            lambda df, checkpoint: start_stream(df, target, checkpoint),
            schemas.MESSAGES,
        ),
        target,
    )


@pytest.fixture(scope="module")
def results_by_batches(request, spark, awkward_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name, num_batches):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "2")
        return get_queries()[name](session, awkward_dir, batches=num_batches).toArrow()

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], num_batches)
        for num_batches in (7, 2, 1)
        for test in tests
    ]
    with patch.object(folding, "FULL_COPY_EVERY", 3), ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_query, *case) for case in cases}


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_results_are_independent_of_batch_count(results_by_batches, name):
    single_batch_result, *multi_batch_results = (
        results_by_batches[name, n].result() for n in (1, 2, 7)
    )
    assert len(single_batch_result)
    for result in multi_batch_results:
        assert_rows_equal(result, to_tuples(single_batch_result))


def test_out_of_order_alert_is_reported_as_late(spark, throttled, caplog):
    job, target = throttled
    job.deliver([make_proximity_reading(2, 5), make_proximity_reading(3, 6)])
    job.deliver([make_proximity_reading(1, 5.95), make_proximity_reading(4, 15)])
    job.replay_last_batch()
    assert_rows_equal(target.read().select("reading_id", "held_back"), [(2, 0), (4, 1)])
    assert_rows_equal(read_late_ids(spark, job), [(1,)])
    assert "1 rows of batch 1 came too late" in caplog.text


def test_out_of_order_reading_is_reported_without_opening_latch(spark, latched):
    job, target = latched
    job.deliver([make_reading_with_id(2, 20.0, 5)])
    job.deliver(
        [
            make_reading_with_id(1, 45.0, 1),
            make_reading_with_id(3, 45.0, 1, sensor_id="other"),
        ]
    )
    assert_rows_equal(target.read().select("alarm_id"), [(3,)])
    assert_rows_equal(read_late_ids(spark, job), [(1,)])


def test_out_of_order_heartbeat_does_not_trigger_false_silence_notice(spark, watched):
    job, target = watched
    job.deliver([make_reading_with_id(2, None, 10), make_reading_with_id(3, None, 20)])
    job.deliver(
        [
            make_reading_with_id(1, None, 0),
            make_reading_with_id(4, None, 1, sensor_id="other"),
        ]
    )
    assert_rows_equal(target.read(), [("other", time_at(1), time_at(16), None)])
    assert_rows_equal(read_late_ids(spark, job), [(1,)])


def test_out_of_order_message_outside_dedup_window_is_kept(deduplicated):
    job, target = deduplicated
    job.deliver([make_message(3, b"a", 60), make_message(4, b"b", 60)])
    job.deliver(
        [make_message(1, b"a", 0), make_message(2, b"b", 59), make_message(5, b"a", 65)]
    )
    assert_rows_equal(target.read().select("message_id"), [(1,), (3,), (4,)])


def test_out_of_order_alarm_is_escalated_or_reported_as_late(
    spark, rules, runs_of, out
):
    start_stream = escalations.stream_alarm_escalations
    job = runs_of(
        lambda readings_df, acks_df, checkpoint: start_stream(
            readings_df, acks_df, rules, out, checkpoint
        ),
        schemas.READINGS,
        schemas.ACKS,
    )
    job.deliver([make_reading_with_id(1, 20.0, 30)], [(90, time_at(30))])
    job.deliver(
        [make_reading_with_id(2, 45.0, 29.95), make_reading_with_id(3, 45.0, 5)],
        [(4, time_at(5))],
    )
    job.deliver([make_reading_with_id(5, 20.0, 60)], [(91, time_at(60))])
    assert_rows_equal(
        escalations.open_escalation_table(spark, out).read().select("alarm_id"), [(2,)]
    )
    assert_rows_equal(read_late_ids(spark, job, "alarm_id"), [(3,), (4,)])


def test_throttling_many_dense_bursts_takes_few_passes(throttled, monkeypatch):
    job, target = throttled
    checkpoint_spy = Mock(wraps=chains.checkpointed)
    monkeypatch.setattr(chains, "checkpointed", checkpoint_spy)
    job.deliver(
        [
            make_proximity_reading(index, index // 300 * 11 + index % 300 / 999)
            for index in range(30_000)
        ]
    )
    expected = [(300 * burst, 299 if burst else 0) for burst in range(100)]
    assert_rows_equal(target.read().select("reading_id", "held_back"), expected)
    assert checkpoint_spy.call_count == 7


@pytest.mark.parametrize("name", ["latched", "watched", "deduplicated"])
def test_small_batch_writes_only_changed_state(spark, request, name):
    def make_row(key, minute):
        if name == "deduplicated":
            return make_message(minute * 1000 + key, str(key).encode(), minute)
        return make_reading_with_id(
            minute * 1000 + key, 45.0, minute, sensor_id=str(key)
        )

    job, _ = request.getfixturevalue(name)
    job.deliver([make_row(key, 0) for key in range(1000)])
    job.deliver([make_row(key, 1) for key in range(10)])
    assert [count_state_rows(spark, job, batch_id) for batch_id in (0, 1)] == [1000, 10]


def test_state_snapshots_evict_only_expired_entries(spark, deduplicated, monkeypatch):
    monkeypatch.setattr(folding, "FULL_COPY_EVERY", 2)
    job, target = deduplicated
    for message_id, (body, minute) in enumerate(
        [(b"a", 0), (b"b", 9), (b"c", 11), (b"d", 12)]
    ):
        job.deliver([make_message(message_id, body, minute)])
    assert count_state_rows(spark, job, 2) == 2
    job.deliver([make_message(4, b"b", 13), make_message(5, b"a", 13)])
    job.replay_last_batch()
    job.deliver([make_message(6, b"c", 14), make_message(7, b"d", 14)])
    assert_rows_equal(
        target.read().select("message_id"), [(0,), (1,), (2,), (3,), (5,)]
    )
    assert len(list(Path(job.checkpoint, "carried").glob("batch=*"))) == 3

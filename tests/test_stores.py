"""Tests for write semantics, idempotency and failure recovery of job-managed tables."""

import shutil
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lotpulse import schemas
from lotpulse.jobs import aggregate_store, alarm_store, retention
from lotpulse.operators.history import aggregate_history, hourly_history
from lotpulse.operators.sketches import estimate_active_sensors
from lotpulse.sources.stores import (
    ConnectorTable,
    get_or_create_aggregate_table,
    open_external_aggregate_table,
)
from tests.building import NAN, time_at, reading, readings, make_dataframe
from tests.comparing import assert_rows_equal, to_tuples

MINUTES_PER_DAY = 24 * 60
SENSOR_HOUR_KEY = ("s1", "temperature", time_at())


def window(minute, value, sensor_type="temperature"):
    return (sensor_type, time_at(minute), time_at(minute + 1), value, value, value)


def make_aggregates_df(spark, *rows):
    return make_dataframe(spark, schemas.AGGREGATES, rows)


def list_parquet_files(directory):
    return set(Path(directory).rglob("*.parquet"))


@contextmanager
def killed_in_the_swap(stored, lost_folder):
    """Simulate a crash in the block's first partition overwrite, after one partition is deleted."""

    def failing_overwrite(_):
        shutil.rmtree(f"{stored.path}/{lost_folder}")
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(stored, "_overwrite", failing_overwrite)
        yield


@pytest.fixture
def history(spark, tmp_path):
    df = make_aggregates_df(
        spark, window(0, 1.0), window(1, 2.0), window(MINUTES_PER_DAY, 3.0)
    )
    return get_or_create_aggregate_table(spark, f"{tmp_path}/history", df)


def test_get_or_create_preserves_existing_table(spark, history):
    reopened = get_or_create_aggregate_table(
        spark, history.path, make_aggregates_df(spark, window(5, 9.0))
    )
    assert_rows_equal(
        reopened.read(), [window(0, 1.0), window(1, 2.0), window(MINUTES_PER_DAY, 3.0)]
    )


def test_upsert_replaces_by_key_and_preserves_other_rows_and_partitions(spark, history):
    other_partition_files = list_parquet_files(f"{history.path}/window_date=2025-03-12")
    for _ in range(2):
        history.upsert(make_aggregates_df(spark, window(0, None), window(2, NAN)))
    assert_rows_equal(
        history.read(),
        [window(0, None), window(1, 2.0), window(2, NAN), window(MINUTES_PER_DAY, 3.0)],
    )
    assert other_partition_files and other_partition_files < list_parquet_files(
        history.path
    )


def test_failed_write_leaves_table_unchanged(spark, history):
    original_rows = to_tuples(history.read())
    failing_df = history.read().withColumn(
        "avg_value", F.raise_error("lost").cast("double")
    )
    with pytest.raises(PySparkException):
        history.replace_partitions(failing_df)
    history.create()
    assert_rows_equal(history.read(), original_rows)


@pytest.mark.parametrize("is_reopened", [True, False])
def test_next_writer_completes_interrupted_overwrite(spark, history, is_reopened):
    with killed_in_the_swap(history, "window_date=2025-03-11"):
        history.upsert(make_aggregates_df(spark, window(1, 5.0)))
    if is_reopened:
        history = get_or_create_aggregate_table(spark, history.path)
        assert_rows_equal(
            history.read(),
            [window(0, 1.0), window(1, 5.0), window(MINUTES_PER_DAY, 3.0)],
        )
    history.upsert(make_aggregates_df(spark, window(1, 6.0)))
    history.create()
    assert_rows_equal(
        history.read(), [window(0, 1.0), window(1, 6.0), window(MINUTES_PER_DAY, 3.0)]
    )


def test_task_retries_write_each_row_exactly_once(spark, history):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    updates_df = make_aggregates_df(spark, window(1, 5.0), window(2, 6.0)).repartition(
        2
    )
    history.upsert(updates_df.mapInArrow(fail_first_attempt, schemas.AGGREGATES))
    history.replace_partitions(
        history.read().mapInArrow(fail_first_attempt, schemas.AGGREGATES)
    )
    assert_rows_equal(
        history.read(),
        [window(0, 1.0), window(1, 5.0), window(2, 6.0), window(MINUTES_PER_DAY, 3.0)],
    )


def test_history_range_query_prunes_date_partitions(spark, history):
    for path in list_parquet_files(f"{history.path}/window_date=2025-03-12"):
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"not parquet")
    result_df = aggregate_history(
        history.scan(), "temperature", time_at(1), time_at(60)
    )
    assert_rows_equal(result_df, [(*window(1, 2.0), 1)])


def test_connector_table_writes_only_schema_columns(spark, tmp_path):
    schema = "sensor_type string, max_value double"
    target = ConnectorTable(spark, "parquet", {"path": f"{tmp_path}/t"}, schema)
    target.upsert(make_aggregates_df(spark, window(0, 1.0)))
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/t"), [("temperature", 1.0)])


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_hourly_history_reads_external_table(spark, tmp_path, file_format):
    rows = [
        window(0, 1.0),
        window(1, NAN),
        window(2, 5.0),
        window(60, None),
        window(3, 9.0, "x"),
    ]
    make_aggregates_df(spark, *rows).write.save(f"{tmp_path}/store", file_format)
    external_df = open_external_aggregate_table(
        spark, file_format, path=f"{tmp_path}/store"
    ).read()
    expected = [
        ("temperature", time_at(0), 3, 3.0, 1.0, 5.0),
        ("temperature", time_at(60), 1, None, None, None),
    ]
    assert_rows_equal(hourly_history(external_df, "temperature"), expected)
    assert_rows_equal(
        hourly_history(external_df, start=time_at(3), end=time_at(60)),
        [("x", time_at(0), 1, 9.0, 9.0, 9.0)],
    )


def test_rebuilding_tables_overwrites_previous_run(spark, rules, tmp_path):
    def rebuild_tables(*values):
        readings_df = readings(spark, map(reading, values))
        acks_df = make_dataframe(spark, schemas.ACKS, [])
        alarm_log_df = alarm_store.write_alarm_log(
            readings_df, rules, acks_df, f"{tmp_path}/alarms"
        )
        history_df = aggregate_store.write_zoomable_history(
            readings_df, f"{tmp_path}/history"
        )
        return sorted(to_tuples(alarm_log_df.select("severity"))), to_tuples(
            history_df.select("max_value")
        )

    assert rebuild_tables(36.0, 45.0) == ([("critical",), ("warning",)], [(45.0,)] * 3)
    assert rebuild_tables(37.0) == ([("warning",)], [(37.0,)] * 3)
    assert rebuild_tables() == ([], [])


def test_backfill_reports_changes_and_is_idempotent(spark, history):
    archived_df = readings(spark, [reading(7.0, 1), reading(8.0, 2), reading(NAN, 0)])
    report_df = aggregate_store.backfill_aggregates(archived_df, history)
    aggregate_store.backfill_aggregates(archived_df, history)
    expected = [
        (*window(0, 1.0), "kept", 1.0),
        (*window(1, 7.0), "replaced", 2.0),
        (*window(2, 8.0), "inserted", None),
        (*window(MINUTES_PER_DAY, 3.0), "kept", 3.0),
    ]
    assert_rows_equal(report_df, expected)
    assert_rows_equal(history.read(), [row[:6] for row in expected])


def test_archive_partitions_late_rows_by_event_date_and_ignores_redelivery(
    spark, tmp_path
):
    archive = retention.reading_archive(spark, f"{tmp_path}/archive")
    initial_rows = [
        reading(1.0, metadata={"unit": None}),
        reading(NAN, event_time=None),
        reading(3.0, MINUTES_PER_DAY),
    ]
    retention.archive_readings(readings(spark, initial_rows), archive)
    old_files = list_parquet_files(archive.path)

    with_late_row_df = readings(
        spark, [*initial_rows, reading(4.0, MINUTES_PER_DAY, event_time=time_at(5))]
    )
    retention.archive_readings(with_late_row_df.union(with_late_row_df), archive)
    new_files = list_parquet_files(archive.path)
    retention.archive_readings(with_late_row_df, archive)

    assert_rows_equal(archive.read(), to_tuples(with_late_row_df))
    assert old_files < new_files == list_parquet_files(archive.path)
    assert {path.parent.name for path in new_files - old_files} == {
        "event_date=2025-03-11"
    }


def test_multi_date_load_writes_one_file_per_partition(spark, tmp_path):
    archive = retention.reading_archive(spark, f"{tmp_path}/archive")
    hourly_df = readings(
        spark, [reading(1.0, minute) for minute in range(0, 20 * MINUTES_PER_DAY, 60)]
    )
    retention.archive_readings(hourly_df, archive)
    assert_rows_equal(archive.read(), to_tuples(hourly_df))
    assert len(list_parquet_files(archive.path)) == 20


@pytest.fixture
def expiry(spark, tmp_path):
    """Return raw and summary stores. Raw readings share an event hour but span three arrival dates."""
    values_by_minute = {
        -MINUTES_PER_DAY: 1.0,
        -MINUTES_PER_DAY + 1: None,
        10: 2.0,
        20: 6.0,
        MINUTES_PER_DAY: 11.0,
    }
    df = readings(
        spark,
        [
            reading(v, minute, event_time=time_at())
            for minute, v in values_by_minute.items()
        ],
    )
    raw = retention.raw_store(spark, f"{tmp_path}/raw")
    raw.create(df.union(df))
    return raw, retention.summary_store(spark, f"{tmp_path}/summary")


def test_expiry_rolls_up_old_readings_exactly_once(expiry):
    raw, summary = expiry
    retention.expire_raw_readings(raw, summary, time_at(20))
    files = list_parquet_files(raw.path) | list_parquet_files(summary.path)
    retention.expire_raw_readings(raw, summary, time_at(20))
    assert files == list_parquet_files(raw.path) | list_parquet_files(summary.path)
    assert_rows_equal(raw.read().select("reading_id"), [(4,), (4,), (5,), (5,)])
    assert_rows_equal(
        retention.hourly_summary(summary), [(*SENSOR_HOUR_KEY, 3, 2, 1.5, 1.0, 2.0)]
    )

    retention.expire_raw_readings(raw, summary, time_at(2 * MINUTES_PER_DAY))
    assert raw.read().isEmpty()
    assert_rows_equal(
        retention.hourly_summary(summary), [(*SENSOR_HOUR_KEY, 5, 4, 5.0, 1.0, 11.0)]
    )


def test_interrupted_expiry_does_not_lose_or_double_count_rows(expiry, monkeypatch):
    raw, summary = expiry
    with monkeypatch.context() as patch:
        patch.setattr(raw, "expire", lambda *conditions: None)
        retention.expire_raw_readings(raw, summary, time_at(20))
    retention.expire_raw_readings(raw, summary, time_at(30))
    assert_rows_equal(raw.read().select("reading_id"), [(5,), (5,)])
    assert_rows_equal(
        retention.hourly_summary(summary), [(*SENSOR_HOUR_KEY, 4, 3, 3.0, 1.0, 6.0)]
    )


def test_direct_parquet_read_after_expiry_returns_only_retained_rows(spark, expiry):
    raw, summary = expiry
    retention.expire_raw_readings(raw, summary, time_at(20))
    assert_rows_equal(
        spark.read.parquet(raw.path).select("reading_id"), [(4,), (4,), (5,), (5,)]
    )


def test_expiry_interrupted_during_overwrite_preserves_unexpired_rows(expiry):
    raw, summary = expiry
    with killed_in_the_swap(raw, "received_date=2025-03-11"):
        retention.expire_raw_readings(raw, summary, time_at(20))
    retention.expire_raw_readings(raw, summary, time_at(20))
    assert_rows_equal(raw.read().select("reading_id"), [(4,), (4,), (5,), (5,)])
    assert_rows_equal(
        retention.hourly_summary(summary), [(*SENSOR_HOUR_KEY, 3, 2, 1.5, 1.0, 2.0)]
    )


def test_sketches_merge_across_overlapping_loads(spark, tmp_path):
    def store_sketches(start_id, end_id):
        sensors_df = spark.range(start_id, end_id).select(
            F.col("id").cast("string").alias("sensor_id"),
            F.lit("light").alias("sensor_type"),
            F.timestamp_seconds(F.col("id") % 2 * 3600).alias("received_at"),
        )
        return aggregate_store.store_sensor_sketches(sensors_df, f"{tmp_path}/sketches")

    store_sketches(0, 150_000)
    estimates_df = estimate_active_sensors(store_sketches(100_000, 200_000)).orderBy(
        "resolution"
    )
    counts = [count for (count,) in to_tuples(estimates_df.select("active_sensors"))]
    assert counts == pytest.approx([200_000, 200_000, 100_000, 100_000], rel=0.03)

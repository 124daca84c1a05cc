"""Tests for task memory use when storing, archiving and expiring readings. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from lotpulse.jobs import retention
from lotpulse.operators.wire import get_rejected_messages
from lotpulse.session import temporary_settings
from tests.building import (
    NAN,
    time_at,
    messages,
    assign_reading_ids,
    make_payload,
    reading,
    readings,
)
from tests.comparing import assert_rows_equal, to_tuples
from tests.traffic import measure_max_task_shuffle_rows, measure_peak_task_memory

MINUTES_PER_DAY = 24 * 60
BULKY_ROWS, NOTE_BYTES = 4000, 10_000


@pytest.fixture
def bulky(spark):
    """Return readings with large metadata in a single partition, alternating between two dates."""
    timestamp = F.timestamp_add("HOUR", F.col("id") % 4 * 12, F.lit(time_at()))
    note = F.rpad(F.col("id").cast("string"), NOTE_BYTES, "x")
    df = spark.range(BULKY_ROWS, numPartitions=1).select(
        F.col("id").alias("reading_id"),
        timestamp.alias("event_time"),
        timestamp.alias("received_at"),
        F.create_map(F.lit("note"), note).alias("metadata"),
    )
    return readings(spark, []).unionByName(df, allowMissingColumns=True)


def test_raw_load_and_expiry_use_bounded_task_memory(spark, bulky, tmp_path):
    raw = retention.raw_store(spark, f"{tmp_path}/raw")
    summary = retention.summary_store(spark, f"{tmp_path}/summary")
    original_conf = spark.conf.getAll

    def load_and_expire():
        raw.create(bulky)
        retention.expire_raw_readings(raw, summary, time_at(1))

    assert (
        measure_peak_task_memory(spark, load_and_expire, tmp_path)
        < BULKY_ROWS * NOTE_BYTES / 4
    )
    assert raw.read().count() == BULKY_ROWS * 3 / 4
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("dates", [0, 2, 20])
def test_expiry_preserves_edge_case_and_duplicate_rows_for_any_date_count(
    spark, out, dates
):
    edge_case_fields = {
        "sensor_id": None,
        "sensor_type": "",
        "event_time": None,
        "location": None,
    }
    rows = assign_reading_ids(
        reading(value, day * MINUTES_PER_DAY + minute, **edge_case_fields)
        for minute, value in enumerate([None, NAN, 2.0, 5.0])
        for day in range(dates)
    )
    raw = retention.raw_store(spark, out)
    summary = retention.summary_store(spark, f"{out}-summary")
    raw.create(readings(spark, rows * 2).coalesce(1))
    retention.expire_raw_readings(raw, summary, time_at(3))
    retained_rows = [row for row in rows * 2 if row["received_at"] >= time_at(3)]
    assert_rows_equal(raw.read(), to_tuples(readings(spark, retained_rows)))
    expected_summary = [(None, "", None, 3, 1, 2.0, 2.0, 2.0)] if dates else []
    assert_rows_equal(retention.hourly_summary(summary), expected_summary)


def test_archiving_uses_bounded_task_memory(spark, bulky, tmp_path):
    archive = retention.reading_archive(spark, f"{tmp_path}/archive")
    batch_df = bulky.union(bulky.where(F.col("reading_id") % 100 == 0))
    peak_bytes = measure_peak_task_memory(
        spark, lambda: retention.archive_readings(batch_df, archive), tmp_path
    )
    assert peak_bytes < BULKY_ROWS * NOTE_BYTES / 4
    assert_rows_equal(archive.read().select("reading_id"), zip(range(BULKY_ROWS)))


@pytest.mark.parametrize("is_repeat", [False, True])
def test_archiving_splits_large_file_ids_across_tasks(
    spark, bulky, tmp_path, is_repeat
):
    small_row_group_options = {"compression": "none", "parquet.block.size": 2**20}
    bulky.write.options(**small_row_group_options).parquet(f"{tmp_path}/delivery")
    batch_df = spark.read.parquet(f"{tmp_path}/delivery")
    archive = retention.reading_archive(spark, f"{tmp_path}/archive")

    def archive_batch():
        retention.archive_readings(batch_df, archive)

    if is_repeat:
        archive_batch()
    # Simulate a large table: files aren't split to fill idle cores and stored IDs aren't broadcast.
    large_table_conf = {
        "spark.sql.files.openCostInBytes": "1g",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, large_table_conf):
        assert (
            measure_max_task_shuffle_rows(spark, archive_batch, tmp_path) < BULKY_ROWS
        )
    assert_rows_equal(archive.read().select("reading_id"), zip(range(BULKY_ROWS)))


@pytest.mark.parametrize("lookup_rows", [0, 1000])
def test_archive_deduplicates_edge_case_rows(spark, out, monkeypatch, lookup_rows):
    monkeypatch.setattr("lotpulse.plans.lookups.MAX_LOOKUP_ROWS", lookup_rows)
    initial_rows = [
        reading(None, reading_id=None),
        reading(NAN, reading_id=1, event_time=None, sensor_type=None, location=None),
        reading(
            2.0,
            MINUTES_PER_DAY,
            reading_id=2,
            sensor_type="",
            metadata={"unit": None, "note": ""},
        ),
    ]
    late_rows = [
        reading(3.0, MINUTES_PER_DAY, reading_id=3, event_time=time_at(), metadata={})
    ]
    # A row with a null ID is archived only if its batch does not overlap any stored rows.
    overlapping_rows = initial_rows + late_rows * 2 + [reading(4.0, reading_id=4)]
    archive = retention.reading_archive(spark, out)
    for batch in ([], initial_rows * 2 + initial_rows[-1:] * 500, overlapping_rows, []):
        retention.archive_readings(readings(spark, batch), archive)
    assert_rows_equal(
        archive.read(),
        to_tuples(readings(spark, initial_rows + late_rows + overlapping_rows[-1:])),
    )


def test_readings_recovered_from_quarantine_are_archived_once(spark, out):
    # These malformed payloads are synthetic test data.
    malformed_payloads = [
        make_payload("1.5"),
        make_payload(2, timestamp=None),
        make_payload("12 cm"),
        None,
    ]
    quarantine_df = get_rejected_messages(messages(spark, malformed_payloads))
    archive = retention.reading_archive(spark, out)
    for batch_df in (
        quarantine_df.limit(0),
        quarantine_df.union(quarantine_df),
        quarantine_df,
    ):
        retention.salvage_quarantine(batch_df, archive)
    assert_rows_equal(archive.read().select("value"), [(1.5,), (2.0,)])

"""Tests for deduplication, I/O volume and output format when republishing. All data is synthetic."""

import gzip
import json
from pathlib import Path
from random import Random

import pytest

from lotpulse.jobs.publishing import load_published, republish_readings
from lotpulse.sources.topics import Topic
from tests.building import NAN, assign_reading_ids, reading, readings
from tests.comparing import assert_rows_equal
from tests.traffic import measure_rows_read, measure_shuffle_bytes


def test_unique_readings_are_not_shuffled(spark, out):
    notes = [Random(seed).randbytes(500).hex() for seed in range(2000)]
    rows = assign_reading_ids(reading(1.0, metadata={"note": note}) for note in notes)
    archive_df = readings(spark, rows + rows[::100])
    topic = Topic.folder(out)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: republish_readings(archive_df, topic)
    )
    assert shuffle_bytes < sum(map(len, notes)) / 10
    assert_rows_equal(load_published(spark, topic).select("metadata.note"), zip(notes))


def test_archive_without_duplicates_skips_deduplication_scan(spark, tmp_path):
    rows = assign_reading_ids(reading(1.0, minute) for minute in range(100))
    readings(spark, rows).write.parquet(f"{tmp_path}/archive")
    archive_df = spark.read.parquet(f"{tmp_path}/archive")
    topic = Topic.folder(f"{tmp_path}/topic")
    assert measure_rows_read(
        spark, lambda: republish_readings(archive_df, topic), tmp_path
    ) <= 2 * len(rows)
    assert load_published(spark, topic).count() == len(rows)


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_deduplicates_edge_case_readings_and_drops_invalid_ones(spark, out, copies):
    edge_case_fields = {
        "sensor_id": None,
        "sensor_type": "",
        "location": None,
        "metadata": None,
    }
    rows = [
        reading(1.0, reading_id=None),
        reading(2.0, reading_id=2, **edge_case_fields),
        reading(NAN, reading_id=3),
        reading(None, reading_id=4),
        reading(5.0, reading_id=5, event_time=None),
        reading(6.0, reading_id=6, sensor_type=None),
    ]
    republish_readings(readings(spark, rows * copies), Topic.folder(out))
    published_df = load_published(spark, Topic.folder(out)).select(
        "reading_id", "value"
    )
    assert_rows_equal(published_df, [(None, 1.0), (2, 2.0)] if copies else [])


@pytest.mark.parametrize("words", [1, 1000])
def test_deduplicates_regardless_of_bitmap_saturation(spark, out, monkeypatch, words):
    monkeypatch.setattr("lotpulse.plans.repeats.BITMAP_WORDS", words)
    ids = [None, -(2**63), 2**63 - 1, *range(-300, 300)]
    rows = [
        reading(1.0, reading_id=reading_id) for reading_id in ids + ids[::2] + [7] * 500
    ]
    republish_readings(readings(spark, rows), Topic.folder(out))
    assert_rows_equal(
        load_published(spark, Topic.folder(out)).select("reading_id"), zip(ids)
    )


def test_export_writes_gzipped_json_lines(spark, out):
    rows = [
        reading(minute / 7, minute, metadata={"unit": "°C"}) for minute in range(2000)
    ]
    republish_readings(readings(spark, rows), Topic.folder(out))
    compressed = b"".join(file.read_bytes() for file in Path(out).rglob("part-*"))
    text = gzip.decompress(compressed).decode("utf-8")
    published = sorted(
        (record["value"], record["metadata"])
        for record in map(json.loads, text.splitlines())
    )
    assert published == [(row["value"], row["metadata"]) for row in rows]
    assert len(compressed) < len(text) / 5


def test_topic_supports_mixed_compressed_and_uncompressed_files(spark, out):
    republish_readings(
        readings(spark, [reading(1.0)]), Topic.folder(out, compression="none")
    )
    [file] = Path(out).rglob("part-*")
    assert json.loads(file.read_text(encoding="utf-8"))["value"] == 1.0
    republish_readings(readings(spark, [reading(2.0)]), Topic.folder(out))
    assert_rows_equal(
        load_published(spark, Topic.folder(out)).select("value"), [(1.0,), (2.0,)]
    )

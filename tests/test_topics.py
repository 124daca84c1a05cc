"""Tests for directory-backed topics, including multiple producers and duplicate lines."""

from pathlib import Path

import pytest

from lotpulse import schemas
from lotpulse.jobs.publishing import load_published, publish_samples
from lotpulse.sources.delivery_log import DeliveryLog
from lotpulse.sources.paths import ScratchDirectory, StorePath
from lotpulse.sources.stores import open_aggregate_table
from lotpulse.sources.topics import Topic
from lotpulse.streaming import monitor, publishing, retries
from lotpulse.streaming.running import await_termination
from lotpulse.streaming.sinks import append_sink
from tests.building import (
    time_at,
    assign_reading_ids,
    make_payload,
    reading,
    make_dataframe,
)
from tests.comparing import assert_rows_equal, to_tuples


def read_consumed_messages(spark, topic, path):
    await_termination(append_sink(topic.follow(spark), f"{path}-state", path=path))
    return spark.read.schema(schemas.MESSAGES).parquet(path)


@pytest.mark.parametrize("direction", [1, -1])
def test_consumers_read_from_both_producers_in_either_order(
    spark, catalog, runs_of, out, direction
):
    topic = Topic.folder(out)
    samples_df = make_dataframe(
        spark, schemas.SAMPLES, assign_reading_ids([reading(20.0), reading(21.0)])
    )
    overrides_job = runs_of(
        lambda df, checkpoint: publishing.publish_overrides(
            df, catalog, topic, checkpoint
        ),
        schemas.OVERRIDES,
    )
    producers = [
        lambda: publish_samples(samples_df, catalog, topic),
        lambda: overrides_job.deliver([(1, "light", 5000.0, time_at())]),
    ]
    for produce in producers[::direction]:
        read_consumed_messages(spark, topic, f"{out}-seen")
        produce()
    assert_rows_equal(
        load_published(spark, topic).select("value"), [(20.0,), (21.0,), (5000.0,)]
    )
    consumed_ids = to_tuples(
        read_consumed_messages(spark, topic, f"{out}-seen").select("message_id")
    )
    assert (
        len(consumed_ids) == len(set(consumed_ids)) == spark.read.text(out).count() == 3
    )


def test_override_reaches_aggregates_and_alarms_exactly_once(
    spark, catalog, rules, runs_of, out
):
    topic = Topic.folder(f"{out}-topic")
    aggregate_table = open_aggregate_table(spark, out, with_counts=True)
    job = runs_of(
        lambda samples_df, overrides_df, checkpoint: publishing.run_shared_topic(
            samples_df,
            overrides_df,
            catalog,
            rules,
            topic,
            aggregate_table,
            f"{out}-alarms",
            checkpoint,
        ),
        schemas.SAMPLES,
        schemas.OVERRIDES,
    )
    job.deliver(assign_reading_ids([reading(99.0)]), [])
    job.deliver([], [(1, "temperature", 99.0, time_at())])
    job.replay_last_batch()
    assert_rows_equal(
        aggregate_table.read().select("reading_count", "min_value", "max_value"),
        [(2, 50.0, 99.0)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{out}-alarms").select("value"), [(50.0,), (99.0,)]
    )


def test_duplicate_lines_are_dropped_as_retries_but_kept_as_chart_points(
    spark, catalog, out
):
    Path(out).mkdir()
    Path(out, "sent.jsonl").write_bytes((make_payload(1, reading_id=7) + b"\n") * 3)
    deduplicated_table = retries.kept_messages_table(spark, f"{out}-kept")
    points_table = monitor.chart_buffers_table(spark, f"{out}-points")
    await_termination(
        retries.drop_retries(
            Topic.folder(out).follow(spark), deduplicated_table, f"{out}-1"
        )
    )
    stream = Topic.folder(out).follow(spark)
    await_termination(
        monitor.stream_trailing_points(stream, catalog, points_table, f"{out}-2")
    )
    assert (deduplicated_table.read().count(), points_table.read().count()) == (1, 3)


def test_lines_preserve_raw_bytes_and_get_deterministic_increasing_ids(spark, out):
    Path(out).mkdir()
    Path(out, "empty.jsonl").touch()
    # Deliberately corrupted: the second line is not UTF-8.
    Path(out, "sent.jsonl").write_bytes("é\r\n".encode() + b"\xff{\n\nlast")
    first_df, second_df = (
        read_consumed_messages(spark, Topic.folder(out), f"{out}-{n}") for n in (1, 2)
    )
    lines = [
        line for (line,) in to_tuples(first_df.orderBy("message_id").select("payload"))
    ]
    assert lines == ["é".encode(), b"\xff{", b"", b"last"]
    assert_rows_equal(first_df, to_tuples(second_df))


def test_retry_completes_delivery_after_partial_rename(spark, out, monkeypatch):
    def rename_one_file_then_fail(source, target):
        file = next(Path(str(source)).glob("part-*"))
        Path(str(target)).mkdir()
        file.rename(Path(str(target), file.name))
        raise OSError("stopped")

    log = DeliveryLog(spark, out, "id bigint")
    df = spark.range(0, 3, 1, 3)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StorePath, "rename", rename_one_file_then_fail)
        log.add(df, "first")
    log.add(df, "first")
    assert_rows_equal(log.read(), [(0,), (1,), (2,)])


def test_scratch_directory_rejects_existing_directory(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    with pytest.raises(FileExistsError):
        ScratchDirectory(StorePath(spark, str(tmp_path)), "precious")

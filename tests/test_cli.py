"""End-to-end CLI tests, from publishing samples to the streaming jobs' output tables."""

import pytest
from pyspark.sql import functions as F

from lotpulse import cli, schemas
from lotpulse.sources import addresses
from lotpulse.sources.stores import open_aggregate_table
from lotpulse.sources.topics import from_kafka_records
from lotpulse.streaming.latches import latch_table
from tests.building import (
    time_at,
    messages,
    assign_reading_ids,
    make_payload,
    reading,
    readings,
    make_dataframe,
)
from tests.comparing import assert_rows_equal, to_tuples


def run_cli(command):
    cli.main(command.split())


def test_pipeline_builds_aggregates_and_latches_from_samples(spark, tmp_path):
    samples = assign_reading_ids(
        [reading(20.0, 0), reading(99.0, 0.5), reading(1.0, sensor_type="unknown")]
    )
    make_dataframe(spark, schemas.SAMPLES, samples).coalesce(1).write.parquet(
        f"{tmp_path}/samples"
    )
    topic = f"lines:{tmp_path}/topic"

    run_cli(
        f"batch publish-samples --samples {tmp_path}/samples --catalog standard --dest {topic}"
    )
    run_cli(
        f"stream minute-aggregates --messages {topic} --target {tmp_path}/minutes"
        f" --checkpoint {tmp_path}/c1 --once"
    )
    run_cli(
        f"stream live-feed --messages {topic} --feed {tmp_path}/feed --quarantine {tmp_path}/bad"
        f" --checkpoint {tmp_path}/c2 --once"
    )
    run_cli(
        f"stream latches --readings {tmp_path}/feed --rules standard --target {tmp_path}/latches"
        f" --checkpoint {tmp_path}/c3 --once"
    )

    aggregates_df = open_aggregate_table(spark, f"{tmp_path}/minutes").read()
    assert_rows_equal(
        aggregates_df, [("temperature", time_at(0), time_at(1), 35.0, 20.0, 50.0)]
    )
    latches_df = latch_table(spark, f"{tmp_path}/latches").read()
    max_reading_df = spark.read.parquet(f"{tmp_path}/feed").where("value = 50")
    assert_rows_equal(
        latches_df.select("alarm_id", "worst_value"),
        [(max_reading_df.first().reading_id, 50.0)],
    )


def test_views_read_from_job_output_tables(spark, tmp_path):
    readings(spark, [reading(45.0, 1), reading(36.0, 70)]).write.parquet(
        f"{tmp_path}/readings"
    )
    make_dataframe(spark, schemas.ACKS, [(1, time_at())]).write.parquet(
        f"{tmp_path}/acks"
    )
    store = f"format:json?path={tmp_path}/store"
    (tmp_path / "store").mkdir()

    run_cli(
        f"stream reading-alarms --readings {tmp_path}/readings --rules standard"
        f" --target {tmp_path}/alarms --checkpoint {tmp_path}/state --once"
    )
    run_cli(
        f"view alarm-page --alarms {tmp_path}/alarms --acks {tmp_path}/acks --severity critical"
        f" --output {tmp_path}/page"
    )
    run_cli(f"batch backfill --readings {tmp_path}/readings --table {store}")
    run_cli(
        f"view history --aggregates {store} --start 2025-03-11T01:00 --output {tmp_path}/hours"
    )

    page_df = spark.read.parquet(f"{tmp_path}/page")
    assert_rows_equal(
        page_df.select("alarm_id", "acknowledged", "warning_count"), [(1, True, 1)]
    )
    hourly_df = spark.read.parquet(f"{tmp_path}/hours")
    assert_rows_equal(hourly_df, [("temperature", time_at(60), 1, 36.0, 36.0, 36.0)])


def test_query_accepts_parameters_as_cli_options(spark, fleet_dir, tmp_path):
    run_cli(
        f"query aggregate_history --data {fleet_dir} --output {tmp_path}/out --sensor-type light"
        " --start 2025-03-09T00:00 --end 2025-03-09T03:00+01:00"
    )
    result_df = spark.read.parquet(f"{tmp_path}/out")
    [(sensor_type, row_count)] = to_tuples(result_df.groupBy("sensor_type").count())
    assert sensor_type == "light" and row_count <= 120


@pytest.mark.parametrize("kind", ["query", "batch", "stream"])
def test_help_lists_commands(kind, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run_cli(f"{kind} --help")
    assert exc_info.value.code == 0 and "alarm" in capsys.readouterr().out


def test_addresses_resolve_to_connectors_and_options(spark):
    topic = addresses.open_topic(
        "kafka://one:9092,two:9092/readings?startingOffsets=latest"
    )
    assert topic.format == "kafka"
    assert topic.options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert (topic.options["subscribe"], topic.options["startingOffsets"]) == (
        "readings",
        "latest",
    )
    store = addresses.aggregate_target(spark, "cassandra://telemetry/minutes")
    assert store.options == {"keyspace": "telemetry", "table": "minutes"}


def test_options_set_batch_size_and_window_duration(spark, tmp_path):
    for value in (10, 20, 60):
        messages(spark, [make_payload(value)]).coalesce(1).write.parquet(
            f"{tmp_path}/in", "append"
        )
    run_cli(
        f"stream minute-aggregates --messages {tmp_path}/in?maxFilesPerTrigger=1"
        f" --target {tmp_path}/minutes --checkpoint {tmp_path}/state --duration 300 --once"
    )
    assert len(list(tmp_path.glob("state/*/commits/[0-9]"))) == 3
    windows_df = open_aggregate_table(spark, f"{tmp_path}/minutes").read()
    assert_rows_equal(
        windows_df.select("window_end", "avg_value"), [(time_at(5), 30.0)]
    )


def test_kafka_message_ids_are_unique_and_increase_with_offset(spark):
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    partition_offsets = [(0, 5_000_000_000), (1, 5_000_000_000), (0, 5_000_000_001)]
    records_df = make_dataframe(
        spark, schema, [(*position, time_at(), b"{}") for position in partition_offsets]
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.dtypes == make_dataframe(spark, schemas.MESSAGES, []).dtypes
    sorted_df = messages_df.orderBy("message_id").select(
        "topic_partition", "topic_offset"
    )
    assert to_tuples(sorted_df) == partition_offsets
    assert messages_df.agg(F.count_distinct("message_id")).first()[0] == 3

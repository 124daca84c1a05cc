"""Command-line interface for predefined queries, batch and streaming jobs, and table views."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from lotpulse import schemas
from lotpulse.functions.times import SECOND, format_interval
from lotpulse.jobs import aggregate_store, alarm_store, publishing, retention
from lotpulse.operators.alarms import alarm_page
from lotpulse.operators.history import hourly_history
from lotpulse.queries.registry import get_queries
from lotpulse.session import build_session
from lotpulse.sources import addresses
from lotpulse.sources.addresses import make_batch_reader, make_stream_reader
from lotpulse.streaming import (
    active_alarms,
    alarms,
    bursts,
    escalations,
    feed,
    latches,
    monitor,
    retries,
    silence,
    throttling,
    windows,
)
from lotpulse.streaming.publishing import (
    publish_overrides,
    publish_sample_stream,
    run_shared_topic,
)
from lotpulse.streaming.running import MAX_RESTARTS, RETRY_DELAY, run_with_restarts
from lotpulse.streaming.sinks import AVAILABLE_NOW_TRIGGER

AddressResolver = Callable[[SparkSession, str], object]

_OUTPUT_HELP = "new Parquet folder; without it the first rows are shown"


def utc_time(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


# Resolvers for option values, keyed by job parameter name. Other options pass through unchanged.
_RESOLVERS: dict[str, AddressResolver] = {
    "catalog": addresses.catalog,
    "rules": addresses.rules,
    "destination": lambda _, address: addresses.open_topic(address),
    "topic": lambda _, address: addresses.open_topic(address),
}
_BATCH_RESOLVERS: dict[str, AddressResolver] = _RESOLVERS | {
    "readings": make_batch_reader(schemas.READINGS),
    "samples": make_batch_reader(schemas.SAMPLES),
    "acks": make_batch_reader(schemas.ACKS),
    "quarantine": make_batch_reader(schemas.QUARANTINE),
    "writes": make_batch_reader(schemas.AGGREGATE_WRITES),
    "alarms": make_batch_reader(schemas.ALARMS),
    "aggregates": lambda spark, address: addresses.aggregate_target(
        spark, address
    ).read(),
}
_STREAM_RESOLVERS: dict[str, AddressResolver] = _RESOLVERS | {
    "messages": addresses.stream_source,
    "readings": make_stream_reader(schemas.READINGS),
    "overrides": make_stream_reader(schemas.OVERRIDES),
    "acks": make_stream_reader(schemas.ACKS),
    "heartbeats": make_stream_reader(schemas.HEARTBEATS),
}

# Job name -> (job function, resolvers for its job-specific tables).
BATCH_JOBS: dict[str, tuple[Callable, dict[str, AddressResolver]]] = {
    "publish-samples": (publishing.publish_samples, {}),
    "republish": (publishing.republish_readings, {}),
    "archive": (retention.archive_readings, {"archive": retention.reading_archive}),
    "salvage": (retention.salvage_quarantine, {"archive": retention.reading_archive}),
    "expire": (
        retention.expire_raw_readings,
        {"raw": retention.raw_store, "summary": retention.summary_store},
    ),
    "upsert": (
        aggregate_store.upsert_aggregates,
        {"table": addresses.aggregate_target},
    ),
    "backfill": (
        aggregate_store.backfill_aggregates,
        {"table": addresses.aggregate_target},
    ),
    "zoomable-history": (aggregate_store.write_zoomable_history, {}),
    "sensor-sketches": (aggregate_store.store_sensor_sketches, {}),
    "alarm-log": (alarm_store.write_alarm_log, {}),
}
STREAM_JOBS: dict[str, tuple[Callable, dict[str, AddressResolver]]] = {
    "minute-aggregates": (
        windows.stream_window_stats,
        {"target": addresses.aggregate_target},
    ),
    "live-feed": (
        feed.live_feed,
        {
            "feed": feed.feed_table,
            "quarantine": feed.quarantine_table,
            "outbox": feed.outbox_table,
        },
    ),
    "drop-retries": (retries.drop_retries, {"target": retries.kept_messages_table}),
    "publish-samples": (publish_sample_stream, {}),
    "publish-overrides": (publish_overrides, {}),
    "shared-topic": (run_shared_topic, {"target": addresses.aggregate_target}),
    "alarms": (alarms.stream_alarms, {}),
    "reading-alarms": (alarms.stream_reading_alarms, {"target": alarms.alarm_table}),
    "outbox": (alarms.alert_outbox, {}),
    "monitor": (monitor.stream_monitor_counters, {"target": monitor.monitor_table}),
    "current-values": (
        monitor.stream_latest_values,
        {"target": monitor.current_values_table},
    ),
    "live-series": (
        monitor.stream_trailing_points,
        {"target": monitor.chart_buffers_table},
    ),
    "watermarked-stats": (
        windows.stream_watermarked_stats,
        {"target": addresses.aggregate_target},
    ),
    "closed-windows": (windows.stream_closed_windows, {}),
    "active-alarms": (
        active_alarms.stream_active_alarms,
        {"target": active_alarms.lot_counts_table},
    ),
    "escalations": (escalations.stream_alarm_escalations, {}),
    "bursts": (bursts.stream_alarm_bursts, {}),
    "latches": (latches.stream_latched_alarms, {"target": latches.latch_table}),
    "throttle": (
        throttling.stream_throttled_alerts,
        {"outbox": throttling.sent_alerts_table},
    ),
    "silent-sensors": (
        silence.stream_silent_sensors,
        {"target": silence.silence_table},
    ),
}
VIEWS: dict[str, Callable[..., DataFrame]] = {
    "alarm-page": alarm_page,
    "history": hourly_history,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command in the active Spark session, or in a new one."""
    options = vars(build_parser().parse_args(argv))
    run = options.pop("run")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lotpulse").setLevel(logging.INFO)
    run(SparkSession.getActiveSession() or build_session(), **options)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per query, job and view, with options from its signature."""
    parser = argparse.ArgumentParser(prog="lotpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_group(
        group_name: str, summary: str
    ) -> Callable[[str, Callable], argparse.ArgumentParser]:
        group = subparsers.add_parser(group_name, help=summary).add_subparsers(
            required=True, metavar="NAME"
        )
        return lambda name, function: group.add_parser(
            name, help=function.__doc__.split("\n\n")[0], description=function.__doc__
        )

    add_query = add_group("query", "run a ready-made query over a data folder")
    for name, query in get_queries().items():
        _configure_query_parser(add_query(name, query), query)
    add_batch = add_group(
        "batch", "run a job that publishes messages or maintains a table"
    )
    for name, (job, resolvers) in BATCH_JOBS.items():
        _configure_batch_job_parser(
            add_batch(name, job), job, _BATCH_RESOLVERS | resolvers
        )
    add_stream = add_group("stream", "run a streaming job")
    for name, (job, resolvers) in STREAM_JOBS.items():
        _configure_stream_job_parser(
            add_stream(name, job), job, _STREAM_RESOLVERS | resolvers
        )
    add_view = add_group(
        "view", "show what a screen would, from the tables that the jobs keep"
    )
    for name, view in VIEWS.items():
        _configure_view_parser(add_view(name, view), view)
    return parser


def _configure_query_parser(parser: argparse.ArgumentParser, query: Callable) -> None:
    def run(
        spark: SparkSession, data: str, output: str | None, **parameters: object
    ) -> None:
        _write_or_show(query(spark, data, **parameters), output)

    parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    parser.add_argument("--output", help=_OUTPUT_HELP)
    for parameter in list(inspect.signature(query).parameters.values())[2:]:
        if parameter.kind != parameter.VAR_KEYWORD:
            _add_option(parser, parameter)
    parser.set_defaults(run=run)


def _configure_view_parser(parser: argparse.ArgumentParser, view: Callable) -> None:
    def run(spark: SparkSession, output: str | None, **options: object) -> None:
        _write_or_show(
            view(**_resolve_options(spark, options, _BATCH_RESOLVERS)), output
        )

    parser.add_argument("--output", help=_OUTPUT_HELP)
    for parameter in inspect.signature(view).parameters.values():
        _add_option(parser, parameter)
    parser.set_defaults(run=run)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def _configure_batch_job_parser(
    parser: argparse.ArgumentParser,
    job: Callable,
    resolvers: dict[str, AddressResolver],
) -> None:
    for parameter in inspect.signature(job).parameters.values():
        _add_option(parser, parameter)
    parser.set_defaults(
        run=lambda spark, **options: job(**_resolve_options(spark, options, resolvers))
    )


def _configure_stream_job_parser(
    parser: argparse.ArgumentParser,
    job: Callable,
    resolvers: dict[str, AddressResolver],
) -> None:
    def run(
        spark: SparkSession,
        once: bool,
        every: timedelta,
        restarts: int,
        retry_pause: timedelta,
        **options: object,
    ) -> None:
        trigger = (
            AVAILABLE_NOW_TRIGGER
            if once
            else {"processingTime": format_interval(every)}
        )
        run_with_restarts(
            lambda: job(**_resolve_options(spark, options, resolvers), trigger=trigger),
            restarts,
            retry_pause,
        )

    for parameter in inspect.signature(job).parameters.values():
        if parameter.name != "trigger":
            _add_option(parser, parameter)
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--once", action="store_true", help="stop when caught up"
    )
    trigger_group.add_argument(
        "--every", type=seconds, default=10 * SECOND, help="seconds between batches"
    )
    restarts_help = "times in a row to resume after a failure without finishing a batch"
    parser.add_argument(
        "--restarts", type=int, default=MAX_RESTARTS, help=restarts_help
    )
    parser.add_argument(
        "--retry-pause", type=seconds, default=RETRY_DELAY, metavar="SECONDS"
    )
    parser.set_defaults(run=run)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a parameter, inferring its type from the default or annotation."""
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default in (parameter.empty, None):
        convert = utc_time if parameter.annotation.startswith("datetime") else str
        parser.add_argument(flag, type=convert, required=default is parameter.empty)
    elif isinstance(default, timedelta):
        help_text = f"default: {default.total_seconds():g}"
        parser.add_argument(
            flag, type=seconds, default=default, metavar="SECONDS", help=help_text
        )
    else:
        convert = utc_time if isinstance(default, datetime) else type(default)
        parser.add_argument(
            flag, type=convert, default=default, help="default: %(default)s"
        )


def _resolve_options(
    spark: SparkSession, options: dict, resolvers: dict[str, AddressResolver]
) -> dict:
    return {
        name: resolvers[name](spark, value) if name in resolvers else value
        for name, value in options.items()
        if value is not None
    }

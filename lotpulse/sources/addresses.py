"""Resolve command-line addresses to data sources and sinks."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from lotpulse import schemas
from lotpulse.sources.defaults import default_catalog, default_rules
from lotpulse.sources.stores import (
    UpsertTarget,
    open_aggregate_table,
    open_cassandra_aggregate_table,
    open_external_aggregate_table,
)
from lotpulse.sources.topics import Topic

STANDARD = "standard"
_LINES_PREFIX = "lines:"
_FORMAT_PREFIX = "format:"


def open_topic(address: str) -> Topic:
    """Open `kafka://servers/topic` or `lines:dir` (JSON Lines), with optional `?option=value`."""
    location, options = _split_options(address)
    url = urlsplit(location)
    if url.scheme == "kafka":
        return Topic.kafka(url.netloc, url.path.strip("/"), **options)
    return Topic.folder(location.removeprefix(_LINES_PREFIX), **options)


def stream_source(spark: SparkSession, address: str) -> DataFrame:
    """Stream raw messages from a topic or from a Parquet directory of stored messages."""
    if address.startswith(("kafka://", _LINES_PREFIX)):
        return open_topic(address).follow(spark)
    return make_stream_reader(schemas.MESSAGES)(spark, address)


def aggregate_target(spark: SparkSession, address: str) -> UpsertTarget:
    """Open a sink at `cassandra://keyspace/table`, `format:name?option=value` or a Parquet path."""
    if address.startswith(_FORMAT_PREFIX):
        format_name, options = _split_options(address.removeprefix(_FORMAT_PREFIX))
        return open_external_aggregate_table(spark, format_name, **options)
    url = urlsplit(address)
    if url.scheme == "cassandra":
        return open_cassandra_aggregate_table(spark, url.netloc, url.path.strip("/"))
    return open_aggregate_table(spark, address)


def catalog(spark: SparkSession, address: str) -> DataFrame:
    """Load the sensor catalog from Parquet, or return the built-in catalog for `standard`."""
    if address == STANDARD:
        return default_catalog(spark)
    return make_batch_reader(schemas.CATALOG)(spark, address)


def rules(spark: SparkSession, address: str) -> DataFrame:
    """Load the alarm rules from Parquet, or return the built-in rules for `standard`."""
    if address == STANDARD:
        return default_rules(spark)
    return make_batch_reader(schemas.RULES)(spark, address)


def make_batch_reader(schema: str) -> Callable[[SparkSession, str], DataFrame]:
    """Return a function that reads a Parquet table with the given schema."""
    return lambda spark, path: spark.read.schema(schema).parquet(path)


def make_stream_reader(schema: str) -> Callable[[SparkSession, str], DataFrame]:
    """Return a function that streams from a Parquet directory with the given schema.

    The address may end in reader options, such as `?maxBytesPerTrigger=50g` to process a backlog
    in micro-batches of bounded size.
    """

    def read_stream(spark: SparkSession, address: str) -> DataFrame:
        path, options = _split_options(address)
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
        return reader.options(**options).parquet(path)

    return read_stream


def _split_options(address: str) -> tuple[str, dict[str, str]]:
    location, _, query_string = address.partition("?")
    return location, dict(parse_qsl(query_string))

"""Alarm correlation: incident grouping and root cause ranking for alarm floods."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotpulse.functions.thresholds import is_critical
from lotpulse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    floor_to_period,
    add_duration,
    seconds_between,
    time_range_window,
)
from lotpulse.operators.alarm_patterns import bucket_alarms_by_time
from lotpulse.plans.lookups import join_lookup
from lotpulse.plans.ranks import top_n_per_group
from lotpulse.plans.reuse import checkpointed
from lotpulse.schemas import SECTION_KEY

_CELL_KEYS = [*SECTION_KEY, "sensor_type", "slot"]


def group_alarms_into_incidents(
    readings: DataFrame, rules: DataFrame, max_gap: timedelta = 5 * MINUTE
) -> DataFrame:
    """Assign each alarm to an incident, identified by the incident's minimum alarm id.

    Two alarms in a lot are linked if they are at most `max_gap` apart and share a sensor type or a
    section. An incident is a connected component of the resulting graph.

    Pairwise links are never materialized. Alarms are sessionized into chains by type and by
    section, and a section chain connects the type chains it overlaps. This leaves a graph of type
    chains with at most one node per lot, rule and `max_gap` interval, regardless of alarm volume.
    """
    alarms = checkpointed(bucket_alarms_by_time(readings, rules, max_gap))
    cells = checkpointed(
        alarms.groupBy(*_CELL_KEYS).agg(
            F.min("alarm_id").alias("least_id"),
            F.count("*").alias("alarm_count"),
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
        )
    )
    type_keys = ["parking_lot", "sensor_type"]
    chained = checkpointed(
        cells.join(
            _assign_chain_ids(cells, type_keys, max_gap, "type_chain"),
            [*type_keys, "slot"],
        ).join(
            _assign_chain_ids(cells, SECTION_KEY, max_gap, "section_chain"),
            [*SECTION_KEY, "slot"],
        )
    )
    edges = (
        chained.withColumn(
            "tied_to", F.min("type_chain").over(Window.partitionBy("section_chain"))
        )
        .select(
            "parking_lot",
            floor_to_period("slot", DAY).alias("day"),
            "type_chain",
            "tied_to",
        )
        .distinct()
    )
    components = checkpointed(_find_connected_components(edges))
    labelled = chained.join(components, "type_chain")
    incidents = labelled.groupBy("component").agg(
        F.min("least_id").alias("incident_id"),
        F.sum("alarm_count").alias("incident_size"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )
    incident_by_chain = components.join(incidents, "component")
    incident_by_cell = chained.select(*_CELL_KEYS, "type_chain").join(
        incident_by_chain, "type_chain"
    )
    return join_lookup(
        alarms, checkpointed(incident_by_cell), _CELL_KEYS, "alarm_id"
    ).select("alarm_id", "incident_id", "incident_size", "started_at", "ended_at")


def rank_alarm_root_causes(
    readings: DataFrame,
    rules: DataFrame,
    slot: timedelta = 10 * MINUTE,
    flood_rate: int = 10,
    min_rate: int = 5,
    lookback: timedelta = HOUR,
    limit: int = 5,
) -> DataFrame:
    """Rank the sections and sensor types most likely to have caused each alarm flood in a lot.

    A flood is a run of consecutive slots with at least `min_rate` alarms each and a peak of at
    least `flood_rate`; the defaults are the customary alarm-management limits. A candidate is a
    section and type with an alarm in the flood or the preceding slot. Its evidence is the product of

    * earliness: 1 at the start of the preceding slot, halving with each half slot of delay;
    * novelty: 1 if it had no alarms during `lookback`, halving with each slot in which it had any;
    * weight: the log of its alarm count, with critical alarms counted twice, so that an isolated
      early alarm ranks below a sustained one while a chattering sensor gains little.

    `score` is the candidate's fraction of the flood's total evidence. The top `limit` are returned.
    """
    lookback_window = time_range_window(
        [*SECTION_KEY, "sensor_type"], "slot", -lookback, -slot
    )
    cells = checkpointed(
        bucket_alarms_by_time(readings, rules, slot)
        .groupBy(*_CELL_KEYS)
        .agg(
            F.count("*").alias("alarm_count"),
            F.count_if(is_critical()).alias("critical_count"),
            F.min("event_time").alias("first_alarm_at"),
        )
        .withColumn("busy_slots_before", F.count("*").over(lookback_window))
    )
    flood_keys = ["parking_lot", "flood_start", "flood_end", "flood_alarms"]
    candidates = (
        cells.join(
            _find_alarm_flood_slots(cells, slot, flood_rate, min_rate),
            ["parking_lot", "slot"],
        )
        .groupBy(*flood_keys, "floor", "section", "sensor_type")
        .agg(
            F.min("first_alarm_at").alias("first_alarm_at"),
            F.sum("alarm_count").alias("alarm_count"),
            F.sum("critical_count").alias("critical_count"),
            F.min_by("busy_slots_before", "slot").alias("busy_slots_before"),
        )
    )
    delay = seconds_between(add_duration("flood_start", -slot), "first_alarm_at")
    earliness = F.pow(F.lit(0.5), delay / (slot / 2).total_seconds())
    novelty = F.pow(F.lit(0.5), F.col("busy_slots_before"))
    weight = F.log1p(F.col("alarm_count") + F.col("critical_count"))
    candidates = checkpointed(
        candidates.withColumn("evidence", earliness * novelty * weight)
    )
    totals = candidates.groupBy(*flood_keys).agg(
        F.sum("evidence").alias("all_evidence")
    )
    rank_order = [F.desc("evidence"), *map(F.asc, ["floor", "section", "sensor_type"])]
    return (
        top_n_per_group(candidates, flood_keys, rank_order, limit)
        .join(totals, flood_keys)
        .select(
            *flood_keys,
            "position",
            "floor",
            "section",
            "sensor_type",
            "first_alarm_at",
            "alarm_count",
            "critical_count",
            (F.col("evidence") / F.col("all_evidence")).alias("score"),
        )
    )


def _assign_chain_ids(
    cells: DataFrame, keys: Sequence[str], max_gap: timedelta, output_col: str
) -> DataFrame:
    """Sessionize each key's slots into chains, identified by the first slot's minimum alarm id."""
    slot_window = Window.partitionBy(*keys).orderBy("slot")
    is_same_chain = F.col("started_at") <= add_duration(
        F.lag("ended_at").over(slot_window), max_gap
    )
    return (
        cells.groupBy(*keys, "slot")
        .agg(
            F.min("least_id").alias("least_id"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
        )
        .withColumn("head", F.when(is_same_chain, None).otherwise(F.col("least_id")))
        .select(
            *keys,
            "slot",
            F.last("head", ignorenulls=True).over(slot_window).alias(output_col),
        )
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each type chain with its connected `component`.

    Components are computed per lot and day first, then merged across days using only the few
    chains that appear in more than one day.
    """
    daily = checkpointed(_find_components_per_group(edges, ["parking_lot", "day"]))
    min_component = F.min("component").over(Window.partitionBy("type_chain"))
    cross_day_edges = daily.withColumn("tied_to", min_component).where(
        F.col("component") != F.col("tied_to")
    )
    merged = _find_components_per_group(
        cross_day_edges.withColumn("type_chain", F.col("component")), ["parking_lot"]
    )
    return (
        daily.groupBy("type_chain")
        .agg(F.min("component").alias("tied_to"))
        .join(merged.withColumnRenamed("type_chain", "tied_to"), "tied_to", "left")
        .select("type_chain", F.coalesce("component", "tied_to").alias("component"))
    )


def _find_components_per_group(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run union-find within each group and return each chain with its root as `component`."""

    def label_components(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        parent = {chain: chain for chain in (*pdf["type_chain"], *pdf["tied_to"])}

        def find_root(chain: int) -> int:
            while parent[chain] != chain:
                parent[chain] = parent[parent[chain]]
                chain = parent[chain]
            return chain

        for chain, neighbour in zip(pdf["type_chain"], pdf["tied_to"]):
            parent[find_root(chain)] = find_root(neighbour)
        return pd.DataFrame([(key[0], chain, find_root(chain)) for chain in parent])

    schema = "parking_lot string, type_chain bigint, component bigint"
    return edges.groupBy(*keys).applyInPandas(label_components, schema)


def _find_alarm_flood_slots(
    cells: DataFrame, slot: timedelta, flood_rate: int, min_rate: int
) -> DataFrame:
    """Return one row per flood and slot, including the slot just before the flood."""
    slot_window = Window.partitionBy("parking_lot").orderBy("slot")
    run_id = F.unix_micros("slot") - F.row_number().over(slot_window).cast(
        "bigint"
    ) * to_micros(slot)
    slots = F.sequence(
        F.unix_micros("flood_start") - to_micros(slot),
        F.unix_micros("flood_end") - 1,
        F.lit(to_micros(slot)),
    )
    return (
        cells.groupBy("parking_lot", "slot")
        .agg(F.sum("alarm_count").alias("alarm_count"))
        .where(F.col("alarm_count") >= min_rate)
        .withColumn("stretch", run_id)
        .groupBy("parking_lot", "stretch")
        .agg(
            F.min("slot").alias("flood_start"),
            add_duration(F.max("slot"), slot).alias("flood_end"),
            F.sum("alarm_count").alias("flood_alarms"),
            F.max("alarm_count").alias("peak_rate"),
        )
        .where(F.col("peak_rate") >= flood_rate)
        .withColumn(
            "slot",
            F.explode(F.transform(slots, lambda start: F.timestamp_micros(start))),
        )
    )

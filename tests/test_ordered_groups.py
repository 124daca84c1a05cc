"""Tests that slicing large groups reduces skew without changing results."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lotpulse.plans.as_of import as_of_join
from lotpulse.plans.ordered import build_ordered_groups
from tests.building import time_at, make_dataframe
from tests.comparing import assert_rows_equal

INPUT_SCHEMA = "first string, second string, time timestamp, id bigint, value bigint"
KEYS, ORDER = ["first", "second"], ["time", "id"]


@pytest.fixture(scope="module")
def rows():
    """Return sorted rows. Two large groups have colliding key hashes, and one has a single timestamp."""
    rng = Random(3)
    group_specs = [
        ("x", None, 700, 50),
        (None, "x", 500, 1),
        (None, None, 3, 2),
        ("y", "z", 40, 9),
    ]
    ids = iter(rng.sample(range(-1000, 1000), 1300))
    return [
        (first, second, *row)
        for first, second, size, num_timestamps in group_specs
        for row in sorted(
            (time_at(rng.randrange(num_timestamps)), next(ids), rng.randrange(1000))
            for _ in range(size)
        )
    ]


def with_group_values(rows):
    """Yield each row's id, its index within its group, and all of the group's values."""
    for _, members in groupby(rows, key=lambda row: row[:2]):
        members = list(members)
        for index, row in enumerate(members):
            yield row[3], index, [member[4] for member in members]


def test_slicing_bounds_window_partition_size(spark, rows, tiny_slices):
    groups = build_ordered_groups(
        make_dataframe(spark, INPUT_SCHEMA, rows), KEYS, ORDER
    )
    unbounded_window = groups.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sizes_df = groups.look_back(size=F.count("*").over(unbounded_window)).rows
    assert sizes_df.agg(F.max("size")).first()[0] < 80


def test_look_back_crosses_slice_boundaries(spark, rows, either_slicing):
    groups = build_ordered_groups(
        make_dataframe(spark, INPUT_SCHEMA, rows), KEYS, ORDER, reach=5
    )
    result_df = groups.look_back(earlier=F.lag("value", 5).over(groups.window)).rows
    expected = [
        (id_, ([None] * 5 + values)[i]) for id_, i, values in with_group_values(rows)
    ]
    assert_rows_equal(result_df.select("id", "earlier"), expected)


def test_look_ahead_crosses_slice_boundaries(spark, rows, either_slicing):
    groups = build_ordered_groups(
        make_dataframe(spark, INPUT_SCHEMA, rows), KEYS, ORDER, reach=2
    )
    result_df = groups.look_ahead(later=F.lead("value", 2).over(groups.window)).rows
    expected = [
        (id_, [*values, None, None][i + 2])
        for id_, i, values in with_group_values(rows)
    ]
    assert_rows_equal(result_df.select("id", "later"), expected)


def test_running_aggregates_and_ranks_cross_slice_boundaries(
    spark, rows, either_slicing
):
    groups = build_ordered_groups(
        make_dataframe(spark, INPUT_SCHEMA, rows), KEYS, ORDER
    )
    running = groups.preceding(
        sums={"total": F.col("value")}, maxima={"peak": F.col("value")}
    )
    expected = [
        (id_, sum(values[:i]), max(values[:i], default=None), i + 1, len(values))
        for id_, i, values in with_group_values(rows)
    ]
    assert_rows_equal(
        running.ranked().rows.select("id", "total", "peak", "rank", "group_size"),
        expected,
    )


@pytest.mark.parametrize("begins_below", [0, 10, 300, 1000])
def test_runs_of_any_length_merge_across_slice_boundaries(
    spark, rows, either_slicing, begins_below
):
    runs = []
    for key, members in groupby(rows, key=lambda row: row[:2]):
        for index, (*_, value) in enumerate(members):
            if index == 0 or value < begins_below:
                runs.append((key, []))
            runs[-1][1].append(value)
    value = F.col("value")
    result_df = build_ordered_groups(
        make_dataframe(spark, INPUT_SCHEMA, rows * 2), KEYS, ORDER, has_copies=True
    ).runs(
        value < begins_below,
        sums={"total": value},
        minima={"low": value},
        maxima={"value": value},
    )
    assert_rows_equal(
        result_df, [(*key, sum(run), min(run), max(run)) for key, run in runs]
    )


def test_empty_key_list_forms_single_group(spark, rows, either_slicing):
    ranked_df = (
        build_ordered_groups(make_dataframe(spark, INPUT_SCHEMA, rows), [], ["id"])
        .ranked()
        .rows
    )
    expected = enumerate(sorted(row[3] for row in rows), start=1)
    assert_rows_equal(ranked_df.select("rank", "id"), expected)


def test_as_of_join_matches_latest_entry_at_or_before_timestamp(spark):
    left_rows = [
        ("a", time_at(0), 1),
        ("a", time_at(1), 2),
        ("a", time_at(1), 2),
        ("a", time_at(9), 3),
        (None, time_at(9), 4),
    ]
    history_rows = [
        ("a", time_at(1), 7, "old"),
        ("a", time_at(1), 8, "tied"),
        ("a", time_at(5), 1, None),
    ]
    joined_df = as_of_join(
        make_dataframe(spark, "key string, time timestamp, id bigint", left_rows),
        make_dataframe(
            spark,
            "key string, since timestamp, entry_id bigint, note string",
            [*history_rows, (None, time_at(0), 9, "no key")],
        ),
        ["key"],
        row_order=("time", "id"),
        history_order=("since", "entry_id"),
        into="entry",
    )
    expected = [(1, None, None), (2, 8, "tied"), (3, 1, None), (4, None, None)]
    assert_rows_equal(joined_df.select("id", "entry.entry_id", "entry.note"), expected)

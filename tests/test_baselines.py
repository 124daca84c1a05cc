"""Tests for outlier clipping on large fleets and large series. All readings are synthetic."""

import pytest
from pyspark.sql import functions as F

from lotpulse.operators.baselines import compute_clipped_baselines
from lotpulse.plans import ordered
from lotpulse.plans.lookups import MAX_LOOKUP_ROWS
from lotpulse.session import temporary_settings
from tests.comparing import assert_rows_equal
from tests.traffic import measure_shuffle_bytes


def test_clipping_iterations_do_not_reshuffle_large_fleet_readings(spark, out):
    n_sensors = MAX_LOOKUP_ROWS + 1
    reading_index = F.col("id") % 40
    # Each of the three outliers masks the next smaller one, so clipping takes three rounds.
    value = F.when(reading_index < 3, F.pow(1000.0, reading_index + 1)).otherwise(
        F.sin("id")
    )
    spark.range(40 * n_sensors).select(
        F.col("id").alias("reading_id"),
        F.floor(F.col("id") / 40).cast("string").alias("sensor_id"),
        F.lit("light").alias("sensor_type"),
        value.alias("value"),
    ).write.parquet(out)
    df = spark.read.parquet(out)

    def run_clipping():
        counts_df = (
            compute_clipped_baselines(df)
            .groupBy("reading_count", "kept_count", "rounds")
            .count()
        )
        assert_rows_equal(counts_df, [(40, 37, 3, n_sensors)])

    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert measure_shuffle_bytes(spark, run_clipping) < 2 * measure_shuffle_bytes(
            spark, df.distinct().toArrow
        )


@pytest.mark.parametrize("copies", [2, 3000])
def test_salts_only_large_groups(spark, tiny_slices, copies):
    ids_df = spark.range(5999 + copies).select(F.least("id", F.lit(5999)).alias("id"))
    df = ids_df.withColumn("key", F.when(F.col("id") < 3000, F.col("id") % 1000))
    salted_df = ordered.deduplicate_salted(df, ["key"], "id")
    assert_rows_equal(salted_df.select("id"), [(i,) for i in range(6000)])
    bucket_sizes = salted_df.groupBy("key", "part").count().collect()
    assert {size for key, _, size in bucket_sizes if key is not None} == {3}
    assert max(size for _, _, size in bucket_sizes) < 200

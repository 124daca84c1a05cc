"""Check that results relying on sampling, caching or checkpointing survive executor loss."""

import pytest
from pyspark.sql import functions as F

from lotpulse.queries.registry import get_queries
from tests.losses import assert_recovers


def test_recovery_check_detects_nondeterministic_tasks(spark):
    random_df = spark.range(0, 8, 1, 4).select(
        F.expr("reflect('java.util.UUID', 'randomUUID')")
    )
    with pytest.raises(AssertionError):
        assert_recovers(random_df.repartition(2))


@pytest.mark.parametrize(
    "name", ["alarm_episodes", "late_reading_audit", "recent_alarms"]
)
def test_query_recovers_from_data_loss(spark, awkward_dir, tiny_slices, name):
    assert_recovers(get_queries()[name](spark, awkward_dir))

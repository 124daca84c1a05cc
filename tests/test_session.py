"""Tests for workspace and checkpoint locations and temporary Spark config overrides."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from lotpulse.plans.reuse import checkpointed
from lotpulse.session import (
    SHARED_DIR_SETTING,
    new_workspace_path,
    ensure_shared_dir,
    use_small_partitions,
    temporary_settings,
)


def test_workspaces_and_checkpoints_use_configured_shared_dir(spark):
    shared_dir = Path(spark.conf.get(SHARED_DIR_SETTING))
    first, second = (Path(new_workspace_path(spark, "job")) for _ in range(2))
    assert first != second and first.parents[1] == second.parents[1] == shared_dir

    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    df = checkpointed(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints and df.count() == 3


def test_cluster_requires_shared_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=SHARED_DIR_SETTING):
        ensure_shared_dir(mock_spark)


def test_temporary_settings_are_reverted_on_error(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.lotpulse.example": "on"}
    with pytest.raises(KeyError), temporary_settings(spark, overrides):
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_use_small_partitions_never_increases_max_partition_bytes(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    with temporary_settings(spark, {conf_key: "1k"}), use_small_partitions(spark):
        assert spark.conf.get(conf_key) == "1024"


def test_explicit_settings_override_defaults_in_new_sessions(spark):
    assert (
        spark.newSession().conf.get("spark.sql.session.timeZone") == "America/New_York"
    )

"""Tests for checkpoint and scratch directories and temporary Spark configuration overrides."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from cardlens.session import make_unique_path, pin, get_shared_folder, using_settings


def test_checkpoints_and_scratch_paths_use_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = pin(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert Path(make_unique_path(spark, "trial")).is_relative_to(checkpoint_dir)


def unconfigured_session(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(unconfigured_session("yarn"))


def test_local_mode_defaults_to_temp_checkpoint_dir():
    session = unconfigured_session("local[2]")
    checkpoint_dir = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_using_settings_restores_original_conf(spark):
    original_conf = spark.conf.getAll
    settings = {"spark.sql.shuffle.partitions": "3", "spark.sql.cbo.enabled": "true"}
    with using_settings(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf

"""Test checkpoint directory configuration."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from millrace.session import (
    CHECKPOINT_DIR_CONFIG_KEY,
    reliable_checkpoint,
    get_checkpoint_dir,
)


def mock_session_without_shared_dir(master: str) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = None
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_checkpoints_are_written_to_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert reliable_checkpoint(spark.range(5)).count() == 5
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_CONFIG_KEY):
        get_checkpoint_dir(mock_session_without_shared_dir("yarn"))


def test_local_mode_defaults_to_temp_checkpoint_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = mock_session_without_shared_dir("local[2]")
    get_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(
        str(next(tmp_path.iterdir()))
    )

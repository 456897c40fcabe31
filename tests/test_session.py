"""Tests for resolving scratch and checkpoint directories."""

from unittest.mock import Mock

import pytest

from sunsieve.session import SHARED_FOLDER_SETTING, scratch_folder, shared_folder


def session(master, conf):
    spark = Mock(conf=conf)
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_folder_is_under_configured_shared_folder():
    spark = session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    assert scratch_folder(spark, "trial").startswith("hdfs:///shared/trial-")


def test_cluster_session_requires_shared_folder_setting():
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        shared_folder(session("yarn", {}))


def test_local_session_sets_default_checkpoint_dir():
    spark = session("local[2]", {})
    shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()

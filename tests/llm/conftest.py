"""A session of its own is not needed: these tests only add a checkpoint folder."""

from __future__ import annotations

import pytest


@pytest.fixture(autouse=True)
def checkpoint_folder(spark, tmp_path_factory):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))

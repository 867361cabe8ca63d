from pathlib import Path
from unittest.mock import Mock

import pytest

from callblotter.plans.workspace import (
    CHECKPOINT_DIR_SETTING,
    checkpoint,
    new_scratch_path,
    get_shared_folder,
)


def session_without_shared_folder(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_checkpoints_and_scratch_paths_use_configured_folder(spark):
    shared_folder = spark.conf.get(CHECKPOINT_DIR_SETTING)
    existing_checkpoints = set(Path(shared_folder).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(5))
    assert set(Path(shared_folder).glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 5
    assert new_scratch_path(spark, "trial").startswith(shared_folder)
    assert new_scratch_path(spark, "trial") != new_scratch_path(spark, "trial")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_shared_folder(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_shared_folder(session_without_shared_folder(master))


def test_local_session_falls_back_to_temporary_folder(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(get_shared_folder(session_without_shared_folder("local[2]"))).parent
        == tmp_path
    )

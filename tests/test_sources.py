from types import SimpleNamespace

import pytest

from tests.support import values
from tillwright.sources import files
from tillwright.sources.scratch import checkpoint, create_scratch_folder, scratch_scope


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    outer_dir = create_scratch_folder(spark, "kept")
    with scratch_scope(spark):
        scoped_dir = create_scratch_folder(spark, "spent")
        assert checkpoint(spark.range(3)).count() == 3
        checkpoints = files.list_names(spark, spark.sparkContext.getCheckpointDir())
    assert files.exists(spark, outer_dir) and not files.exists(spark, scoped_dir)
    latest_checkpoint = max(
        checkpoints, key=lambda name: int(name.removeprefix("rdd-"))
    )
    assert latest_checkpoint not in files.list_names(
        spark, spark.sparkContext.getCheckpointDir()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "step"
        )

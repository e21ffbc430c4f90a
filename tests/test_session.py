"""The shared work folder comes from the session."""

from __future__ import annotations

from caseflow.session import shared_dir, work_path


def test_work_paths_live_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = work_path(spark, "layers"), work_path(spark, "layers")
    assert first.startswith(base + "/layers-") and first != second

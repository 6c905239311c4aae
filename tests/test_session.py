"""The shared folder comes from the session setting and is registered for checkpoints."""

from __future__ import annotations

from orderlake.session import fresh_path, shared_dir


def test_shared_dir_is_the_configured_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b and a.startswith(configured.rstrip("/") + "/x-")

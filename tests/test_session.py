"""Tests for the location and cleanup of checkpointed DataFrames."""

from types import SimpleNamespace

import pytest

from tunelake.session import (
    materialize,
    materialize_all,
    materialize_with_count,
    release_checkpoints,
    releasing_stages,
    get_checkpoint_dir,
)
from tunelake.sources.folders import exists


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df, row_count = materialize_with_count(spark.range(5))
    assert row_count == materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_job_releases_only_its_own_checkpoints(spark, tmp_path):
    existing_df = materialize(spark.range(3))
    spark.range(3).write.parquet(f"{tmp_path}/given")
    with releasing_stages():
        checkpoint_files = materialize_all(spark, {"own": existing_df})[
            "own"
        ].inputFiles()
        release_checkpoints(spark.read.parquet(f"{tmp_path}/given"))
    assert checkpoint_files and not any(
        exists(spark, file) for file in checkpoint_files
    )
    assert existing_df.count() == spark.read.parquet(f"{tmp_path}/given").count() == 3

"""Test that scratch tables use the shared directory and jobs clean up only their own files."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from meritline.graph.components import connected_components
from meritline.sources import scratch


def make_fake_session(master, checkpoint_dir=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_requires_checkpoint_dir():
    assert (
        scratch._shared_root(make_fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch._shared_root(make_fake_session("yarn"))


def test_temporary_table_cleanup_preserves_unrelated_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path))
    (tmp_path / "someone-elses").write_text("keep")
    with scratch.temporary_tables(spark) as materialize:
        df = materialize(spark.range(5))
        assert df.count() == 5
        assert all(str(tmp_path) in file for file in df.inputFiles())
    assert [path.name for path in Path(tmp_path).iterdir()] == ["someone-elses"]


def test_iterative_job_deletes_intermediate_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path))
    result = connected_components(spark.range(20).selectExpr("id AS a", "id + 1 AS b"))
    assert {path.as_uri() for path in tmp_path.rglob("*.parquet")} == set(
        result.inputFiles()
    )

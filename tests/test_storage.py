"""Tests for folders, materialized intermediate tables and versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from ordermill.sources.storage import Folder, materialize, shared_folder
from ordermill.sources.versioned import RETAINED_OLD_VERSIONS, VersionedTable
from tests.support import collect_tuples


def test_materialize_writes_to_shared_folder(spark):
    shared_path = shared_folder(spark).path.removeprefix("file:")
    assert all(
        f"{shared_path}/" in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_folder_rejects_ownership_of_existing_directory_and_path_traversal(
    spark, tmp_path
):
    (tmp_path / "theirs").mkdir()
    parent = Folder(spark, tmp_path)
    assert not hasattr(parent / "theirs", "remove")
    with pytest.raises(FileExistsError):
        parent.create("theirs")
    for name in ("..", "../theirs", ""):
        with pytest.raises(ValueError):
            parent.create_unique("mine") / name


def test_failed_write_preserves_previous_version(spark, folder):
    table = VersionedTable(folder)
    table.publish(spark.range(3), mark=1)
    with pytest.raises(PySparkException):
        table.publish(
            spark.range(100).filter(assert_true(col("id") < 99).isNull()), mark=2
        )
    table.write(spark.range(50))

    reopened = VersionedTable(folder)
    assert (reopened.read().count(), reopened.latest().facts) == (3, {"mark": 1})
    reopened.publish(reopened.read().union(spark.range(3, 4)), mark=3)
    assert sorted(collect_tuples(reopened.read())) == [(0,), (1,), (2,), (3,)]


def test_table_prunes_only_versions_it_wrote(spark, folder):
    preexisting_version = VersionedTable(folder).publish(spark.range(1))
    table = VersionedTable(folder)
    for row_count in range(RETAINED_OLD_VERSIONS + 4):
        table.refresh(spark.range(row_count, numPartitions=1))
    assert len(list(table.versions())) == RETAINED_OLD_VERSIONS + 2
    assert Path(preexisting_version.path).exists()
    assert table.superseded() == [preexisting_version.path]


def test_read_before_first_commit_raises_file_not_found(folder):
    with pytest.raises(FileNotFoundError):
        VersionedTable(folder / "nothing").read()

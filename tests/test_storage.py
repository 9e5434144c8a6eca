"""Tests for warehouse releases, other publishing targets and scratch storage."""

import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from fundmix.storage.directory import Directory
from fundmix.storage.scratch import Saved, self_cleaning, shared_folder
from fundmix.storage.target import NoSuchTableError
from fundmix.storage.warehouse import Warehouse
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(rows, "month int, key string, value int")


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.folder.uri)


def test_failed_release_commits_no_changes(warehouse, table):
    warehouse.publish({"one": table((1, "a", 1))})
    failing_df = table((1, "a", 2)).withColumn(
        "value", F.raise_error("stopped").cast("int")
    )
    with pytest.raises(Exception, match="stopped"):
        warehouse.publish({"one": table((1, "a", 2)), "two": failing_df}, "overwrite")
    for reader in (warehouse, reopen_warehouse(warehouse)):
        assert collect_rows(reader.read("one")) == [(1, "a", 1)]
        with pytest.raises(NoSuchTableError):
            reader.read("two")


def test_reader_keeps_snapshot_and_conflicting_write_is_rejected(warehouse, table):
    warehouse.publish({"one": table((1, "a", 1))})
    stale_warehouse = reopen_warehouse(warehouse)
    warehouse.publish({"one": table((1, "a", 2))}, "overwrite")
    assert collect_rows(stale_warehouse.read("one")) == [(1, "a", 1)]
    with pytest.raises(FileExistsError):
        stale_warehouse.publish({"one": table((1, "a", 3))}, "overwrite")
    assert collect_rows(reopen_warehouse(warehouse).read("one")) == [(1, "a", 2)]


def test_upsert_replaces_all_rows_for_matching_keys_and_preserves_other_partitions(
    warehouse, table
):
    with warehouse.release() as release:
        release.replace(
            "t", table((1, "a", 1), (1, "a", 2), (1, "b", 3), (2, "a", 4)), "month"
        )
    replaced_path, unchanged_path = warehouse.locations("t")
    with warehouse.release() as release:
        release.upsert("t", table((1, "a", 5), (3, "c", 6)), ["month", "key"], "month")
    assert_same_rows(
        reopen_warehouse(warehouse).read("t"),
        [(1, "a", 5), (1, "b", 3), (2, "a", 4), (3, "c", 6)],
    )
    assert unchanged_path in warehouse.locations("t")
    assert warehouse.stale_folders() == [replaced_path]


def test_partitions_can_be_replaced_and_emptied(warehouse, table):
    with warehouse.release() as release:
        release.replace("t", table((1, "a", 1), (2, "a", 2), (3, "a", 3)), "month")
    with warehouse.release() as release:
        release.replace_partitions("t", table((1, "b", 4)), "month", also=[2])
    assert_same_rows(warehouse.read("t"), [(1, "b", 4), (3, "a", 3)])


def test_append_allows_new_columns_but_rejects_type_changes(warehouse, table):
    for df in (
        table((1, "a", 1)),
        table((1, "b", 2)).withColumnRenamed("value", "write_id"),
    ):
        with warehouse.release() as release:
            release.append("t", df, "month")
    assert_same_rows(warehouse.read("t"), [(1, "a", 1, None), (1, "b", None, 2)])
    with pytest.raises(
        ValueError, match="value is stored as integer"
    ), warehouse.release() as release:
        release.append(
            "t", table((1, "c", 3)).withColumn("value", F.lit("three")), "month"
        )


@pytest.mark.parametrize("partition_by", [None, "month"])
def test_compaction_merges_files_and_preserves_rows(warehouse, table, partition_by):
    rows = [(1, "a", 1), (1, "a", 1), (1, "b", 2)]
    for row in rows:
        with warehouse.release() as release:
            release.append("t", table(row), partition_by)
    warehouse.compact("t")
    assert_same_rows(warehouse.read("t"), rows)
    assert len(warehouse.read("t").inputFiles()) == 1


@pytest.mark.parametrize("kind", [Warehouse, Directory])
def test_publish_rejects_path_traversal_in_table_name(spark, tmp_path, table, kind):
    with pytest.raises(ValueError, match="cannot name a table"):
        kind(spark, str(tmp_path)).publish({"../elsewhere": table()}, "overwrite")


def test_overwrite_rejects_folder_with_non_spark_files(spark, tmp_path, table):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        Directory(spark, str(tmp_path)).publish({"t": table()}, "overwrite")
    assert (tmp_path / "t" / "notes.txt").read_text() == "mine"


def test_csv_round_trip_preserves_values(spark, tmp_path):
    tokens = [
        "",
        " ",
        "a",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "\x00",
        "#",
        "é",
        "\x85",
    ]
    texts = [
        None,
        *(
            first + second + third
            for first in tokens
            for second in tokens
            for third in tokens
        ),
    ]
    rows = [(text, number, text) for number, text in enumerate(texts)]
    directory = Directory(spark, str(tmp_path))
    directory.replace_csv(
        "t", spark.createDataFrame(rows, "first string, number int, last string")
    )
    assert_same_rows(directory.read_csv("t"), rows)


def test_saved_writes_to_shared_folder_and_discards_only_its_own_files(spark):
    retained = Saved(spark.range(3))
    discarded = Saved(spark.range(4), most=F.max("id"))
    assert (discarded.count, discarded.metrics["most"]) == (4, 3)
    data_file = Path(discarded.rows.inputFiles()[0].removeprefix("file:"))
    assert data_file.is_relative_to(shared_folder(spark).removeprefix("file:"))
    discarded.discard()
    assert not data_file.exists() and retained.rows.count() == 3


def test_self_cleaning_removes_intermediate_data_on_success_and_failure(
    spark, tmp_path, monkeypatch
):
    @self_cleaning
    def run_job(df, depth, should_fail=False):
        saved_df = Saved(run_job(df, depth - 1) if depth else df).rows
        return (
            saved_df.select(F.raise_error("stopped").cast("int"))
            if should_fail
            else saved_df
        )

    monkeypatch.setattr(
        "fundmix.storage.scratch.shared_folder", lambda session: str(tmp_path)
    )
    saved_input = Saved(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        run_job(saved_input.rows, 1, should_fail=True)
    assert (
        run_job(saved_input.rows, 2).count() == saved_input.rows.count() == 3
        and len(list(tmp_path.iterdir())) == 2
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))

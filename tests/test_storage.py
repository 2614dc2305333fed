import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stewardlens.functions.frames import create_literal_df
from stewardlens.sources import files, incremental, scratch
from stewardlens.sources.catalog import Catalog, write_folder, write_folders
from stewardlens.sources.incremental import (
    AppendOnlyTable,
    MergedTable,
    PartitionedTable,
)
from tests.comparing import assert_rows
from tests.stopping import Stopped, inject_failure

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
COLUMNS = {"name": "string", "amount": "bigint", "day": "date"}


@pytest.fixture
def amounts(spark):
    return lambda *records: create_literal_df(spark, records, COLUMNS)


def add_up(stored, new):
    return (
        stored.unionByName(new)
        .groupBy("name", "day")
        .agg(F.sum("amount").alias("amount"))
    )


def test_write_table_overwrites_rows_and_columns_but_keeps_database_comment(
    spark, amounts, tmp_path
):
    catalog = Catalog(spark, "replacing", str(tmp_path))
    catalog.write_table(
        amounts(("a", 1, MONDAY)), "books", "entries", "The owner's \\ first comment"
    )
    stored_df = catalog.write_table(
        amounts(("b", 2, MONDAY)).select("name"), "books", "entries", "Another comment"
    )

    assert_rows(stored_df, [("b",)])
    assert_rows(spark.read.parquet(catalog.folder("books", "entries")), [("b",)])
    assert_rows(spark.table("replacing__books.entries"), [("b",)])
    assert (
        spark.catalog.getDatabase("replacing__books").description
        == "The owner's \\ first comment"
    )


@pytest.mark.parametrize("registered", [True, False])
def test_table_survives_failed_overwrite_and_supports_self_overwrite(
    spark, amounts, tmp_path, registered
):
    catalog = Catalog(spark, "careful", str(tmp_path))

    def write(df):
        if registered:
            return catalog.write_table(df, "books", "t")
        return write_folder(df, catalog.folder("books"), "t")

    stored_df = write(amounts(("a", 1, MONDAY), ("b", 0, MONDAY)))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        write(stored_df.selectExpr("1 / amount AS share"))
    assert_rows(stored_df, [("a", 1, MONDAY), ("b", 0, MONDAY)])
    assert_rows(write(stored_df.selectExpr("upper(name) AS shouted")), [("A",), ("B",)])
    assert [path.name for path in (tmp_path / "careful/books").iterdir()] == ["t"]


def test_table_can_be_relocated_after_old_location_is_deleted(spark, amounts, tmp_path):
    old_folder = files.WorkFolder(spark, str(tmp_path), "first")
    Catalog(spark, "moving", old_folder.path).write_table(
        amounts(("a", 1, MONDAY)), "books", "entries"
    )
    old_folder.remove()
    moved_df = Catalog(spark, "moving", f"{tmp_path}/new home").write_table(
        amounts(("b", 2, MONDAY)), "books", "entries"
    )
    assert_rows(moved_df, [("b", 2, MONDAY)])
    assert list((tmp_path / "new home/moving/books/entries").glob("*.parquet"))


def test_writing_empty_dataframe_creates_table(spark, amounts, tmp_path):
    stored_df = Catalog(spark, "hollow", str(tmp_path)).write_table(
        amounts(), "books", "entries"
    )
    assert (stored_df.columns, stored_df.count()) == (list(COLUMNS), 0)


def test_special_characters_in_names_cause_no_collisions_or_path_traversal(
    spark, amounts, tmp_path
):
    for amount, name in enumerate(["near-miss", "near_miss", ".."]):
        stored_df = Catalog(spark, name, f"{tmp_path}/inside").write_table(
            amounts(("a", amount, MONDAY)), "..", "t"
        )
        assert stored_df.first().amount == amount
    assert [path.name for path in tmp_path.iterdir()] == ["inside"]
    assert len(list((tmp_path / "inside").iterdir())) == 3


def test_folder_with_unrelated_files_is_not_overwritten(spark, amounts, tmp_path):
    (tmp_path / "entries").mkdir()
    (tmp_path / "entries/notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_folders(spark, str(tmp_path), {"entries": amounts()})
    assert (tmp_path / "entries/notes.txt").exists()


def test_relative_location_resolves_against_working_directory(spark, amounts, tmp_path):
    Catalog(spark, "nearby", os.path.relpath(tmp_path)).write_table(
        amounts(("a", 1, MONDAY)), "books", "entries"
    )
    assert list((tmp_path / "nearby/books/entries").glob("*.parquet"))


def test_append_new_deduplicates_within_and_across_batches(spark, amounts, tmp_path):
    table = AppendOnlyTable(spark, f"{tmp_path}/ledger", COLUMNS, "day")
    first_row = ("a", 1, MONDAY)
    second_row = ("b", 2, TUESDAY)
    assert_rows(
        table.append_new(amounts(first_row, first_row), 0, ["name"]), [(*first_row, 0)]
    )
    for _attempt in range(2):
        assert_rows(
            table.append_new(amounts(first_row, second_row), 1, ["name"]),
            [(*second_row, 1)],
        )
    assert_rows(table.append_new(amounts(second_row), 2, ["name"]), [])
    assert_rows(table.read(), [(*first_row, 0), (*second_row, 1)])


def make_totals_ledger(spark, base_dir: Path) -> AppendOnlyTable:
    return AppendOnlyTable(
        spark, f"{base_dir}/totals", COLUMNS, "day", lambda df: add_up(df, df.limit(0))
    )


def test_compaction_bounds_file_count_over_many_batches(spark, amounts, tmp_path):
    table = make_totals_ledger(spark, tmp_path)
    for batch_id in range(50):
        table.append(amounts((None, 1, MONDAY)), batch_id)
        assert (
            len(list(tmp_path.rglob("part-*.parquet"))) <= incremental.SPARE_FILES + 1
        )
    assert_rows(table.current(), [(None, MONDAY, 50)])


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [
        (files.WorkFolder, "hand_over", 2),
        (files, "create_text", 1),
        (PartitionedTable, "replace", 1),
    ],
)
def test_append_is_exactly_once_across_failures_and_compactions(
    spark, amounts, tmp_path, monkeypatch, owner, step, call
):
    monkeypatch.setattr(incremental, "SPARE_FILES", 1)
    pending_batch_ids = [0, 1, 2]

    def load():
        table = make_totals_ledger(spark, tmp_path)
        while pending_batch_ids:
            table.append(amounts((None, 1, MONDAY)), pending_batch_ids[0])
            pending_batch_ids.pop(0)
        return table.current()

    with inject_failure(owner, step, call, after=True), pytest.raises(Stopped):
        load()
    assert_rows(load(), [(None, MONDAY, 3)])


def test_merge_rewrites_only_affected_partitions_and_skips_replayed_batches(
    spark, amounts, tmp_path
):
    table = MergedTable(spark, str(tmp_path), COLUMNS, "day")
    table.merge(
        amounts(("a", 1, MONDAY), ("a", 2, TUESDAY), (None, 5, TUESDAY)), add_up, 0
    )
    monday_files = set((tmp_path / f"day={MONDAY}").iterdir())
    for _attempt in range(2):
        reopened_table = MergedTable(spark, str(tmp_path), COLUMNS, "day")
        reopened_table.merge(amounts(("a", 10, TUESDAY)), add_up, 1, position="so far")

    assert_rows(
        spark.read.parquet(str(tmp_path)),
        [("a", 1, MONDAY), ("a", 12, TUESDAY), (None, 5, TUESDAY)],
    )
    assert set((tmp_path / f"day={MONDAY}").iterdir()) == monday_files
    assert reopened_table.resume() == (1, "so far")
    assert not list(tmp_path.glob("_staging*"))


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [
        (files, "create_text", 1),
        (files, "create_text", 2),
        (files, "create_text", 3),
        (PartitionedTable, "replace", 2),
        (files.WorkFolder, "remove", 1),
    ],
)
def test_merge_recovers_from_failure_at_any_step(
    spark, amounts, tmp_path, owner, step, call
):
    def load():
        table = MergedTable(spark, str(tmp_path), COLUMNS, "day")
        for batch_id, amount in enumerate([1, 10]):
            table.merge(amounts(("a", amount, MONDAY)), add_up, batch_id)
        return table.read()

    with inject_failure(owner, step, call), pytest.raises(Stopped):
        load()
    assert_rows(load(), [("a", 11, MONDAY)])


def test_merge_restores_partition_lost_during_overwrite(spark, amounts, tmp_path):
    table = MergedTable(spark, str(tmp_path), COLUMNS, "day")
    table.merge(amounts(("a", 1, MONDAY), ("b", 2, MONDAY)), add_up, 0)
    with inject_failure(PartitionedTable, "replace"), pytest.raises(Stopped):
        table.merge(amounts(("a", 10, MONDAY)), add_up, 1)
    for partition_file in (tmp_path / f"day={MONDAY}").iterdir():
        partition_file.unlink()
    table.merge(amounts(("a", 100, MONDAY)), add_up, 2)
    assert_rows(table.read(), [("a", 111, MONDAY), ("b", 2, MONDAY)])


def test_iterate_keeps_only_latest_state_in_checkpoint_dir(spark):
    scratch.release_intermediates(spark)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    result_df = scratch.iterate(
        spark.range(4), lambda state_df: state_df.selectExpr("id - 1 AS id"), "id > 0"
    )

    assert_rows(result_df, [(-3,), (-2,), (-1,), (0,)])
    assert len(list(checkpoint_dir.glob("stewardlens-steps-*/step-*"))) == 1
    scratch.release_intermediates(spark)
    assert checkpoint_dir.exists() and not list(
        checkpoint_dir.glob("stewardlens-steps-*")
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

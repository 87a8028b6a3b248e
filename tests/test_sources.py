"""Tests for the table store, file I/O, CSV tables and the shared scratch directory."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from scoopflow.sources import csv_tables
from scoopflow.sources.files import read_files, write_files
from scoopflow.sources.store import Store
from scoopflow.workspace import new_scratch_path, get_checkpoint_dir
from tests.support import (
    assert_same_rows,
    final_plan,
    make_df,
    collect_rows,
    write_files_to_folder,
)


def make_key_value_df(spark, *rows):
    return make_df(spark, rows, "key INT, value STRING")


def test_failed_or_conflicting_commit_leaves_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    stale_store = Store(spark, str(tmp_path))
    store.commit(replace={"t": make_key_value_df(spark, (1, "kept"))})
    replacement_df = make_key_value_df(spark, (2, "lost"))

    def fail_verification(staged_tables):
        raise ValueError(collect_rows(staged_tables["t"]))

    with pytest.raises(Exception, match="halfway"):
        store.commit(
            replace={
                "t": replacement_df,
                "u": spark.range(1).where("assert_true(id > 0, 'halfway') IS NULL"),
            }
        )
    with pytest.raises(ValueError, match="lost"):
        store.commit(replace={"t": replacement_df}, verify=fail_verification)
    with pytest.raises(FileExistsError):
        stale_store.commit(replace={"t": replacement_df})
    assert collect_rows(Store(spark, str(tmp_path))["t"]) == [(1, "kept")]


def test_transaction_is_atomic(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(KeyError), store.transaction() as txn:
        txn.commit(append={"t": make_key_value_df(spark, (1, "lost"))})
        txn.read("absent")
    with store.transaction() as txn:
        txn.commit(append={"t": make_key_value_df(spark, (2, "kept"))})
        txn.commit(append={"u": txn["t"]})
    reopened = Store(spark, str(tmp_path))
    assert reopened.version == 1 and collect_rows(reopened["u"]) == [(2, "kept")]


def test_store_can_be_moved(spark, tmp_path):
    Store(spark, str(tmp_path / "here")).commit(
        append={"t": make_key_value_df(spark, (1, "one"))}
    )
    new_root = (tmp_path / "here").rename(tmp_path / "there")
    assert collect_rows(Store(spark, str(new_root)).fork()["t"]) == [(1, "one")]


def test_fork_does_not_modify_source_store(spark, awkward_dir, store):
    before = sorted(Path(awkward_dir).iterdir())
    store.commit(append={"sucursal": store["sucursal"]})
    assert (
        store["sucursal"].count() == 2 * Store(spark, awkward_dir)["sucursal"].count()
    )
    assert sorted(Path(awkward_dir).iterdir()) == before
    store.reset({"only": "n INT"})
    assert "sucursal" not in store and store["only"].count() == 0


def test_read_files_reads_all_csv_files_non_recursively(spark, tmp_path):
    expected = {
        "a.csv": b"1",
        "empty.csv": b"",
        "_under.csv": b"2",
        ".dot.csv": b"3",
        "b [1] 5%.csv": b"4",
        "ñ+%2F at 10:30.csv": b"8",
        "ñ+%2F #?.csv": b"9",
        "_empty ñ+%20.csv": b"",
        "empty ñ+%20.csv": b"",
    }
    input_dir = Path(
        write_files_to_folder(
            expected | {"other.CSV": b"5", "notes.txt": b"6"}, tmp_path / "in [x]"
        )
    )
    for name in ("archive", "year=2024", "folder.csv"):
        write_files_to_folder({"old.csv": b"7"}, input_dir / name)
    assert (
        dict(
            collect_rows(
                read_files(spark, str(input_dir)).select("file_name", "content")
            )
        )
        == expected
    )
    for name in ("a.csv", "_under.csv", "empty.csv"):
        single_file_df = read_files(spark, str(input_dir / name)).select(
            "file_name", "content"
        )
        assert collect_rows(single_file_df) == [(name, expected[name])]


def test_files_round_trip_on_path_accessible_only_to_spark(spark, mounted):
    files = {"a.csv": "old\n", "_b.csv": "ñ\r\n\n", "c.csv": "3\n"}
    for batch in (files, {"a.csv": "new\n"}):
        files_df = make_df(
            spark, [(name, None, text) for name, text in batch.items()], "order_files"
        )
        assert write_files(files_df, f"{mounted}/out") == len(batch)
    actual_df = read_files(spark, f"{mounted}/out").selectExpr(
        "file_name", "STRING(content)"
    )
    assert dict(collect_rows(actual_df)) == files | batch
    assert "binaryFile" in (plan := final_plan(actual_df)) and "Python" not in plan


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a file name"):
        write_files(
            make_df(spark, [("../out.csv", None, "x")], "order_files"),
            str(tmp_path / "out"),
        )


def test_csv_tables_round_trip(spark, store, tmp_path):
    for table, reader in ("staff_roster", csv_tables.read_roster), (
        "product_catalog",
        csv_tables.read_catalog,
    ):
        csv_tables.write_table(store[table], tmp_path / table)
        assert_same_rows(reader(spark, tmp_path / table), collect_rows(store[table]))


def test_multiline_csv_needs_two_scans_and_one_write(
    spark, tmp_path, configure, saved_plans
):
    configure("spark.sql.files.maxPartitionBytes", "300")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    multiline = "\n\nline, with a comma" * 100
    write_files_to_folder(
        {"1.csv": f'a\nx\n"{multiline}"\n \ny', "2.csv": "a\n", "3.csv": 'a\n"z\n"\n'},
        tmp_path,
    )
    df = csv_tables.read_table(spark, tmp_path, "n BIGINT, a STRING")
    assert_same_rows(df, enumerate(["x", multiline, "y", "z\n"], 1))
    (second_pass,) = saved_plans
    assert second_pass.count("FileScan text") == 1 and "Exchange" not in second_pass
    assert "FileScan text" not in final_plan(df)

    write_files_to_folder({"4.csv": "b\n1\n"}, tmp_path)
    with pytest.raises(ValueError, match="different headers|lacks the required"):
        csv_tables.read_table(spark, tmp_path, "n BIGINT, a STRING")


def test_read_catalog_maps_columns_by_header_and_adds_line_numbers(spark, tmp_path):
    write_files_to_folder(
        {
            "ok.csv": "nombre, ID ,familia,categoria\nB, 7 ,, x\n\nA,?,f,y\n",
            "bad.csv": "ID,nombre\n",
        },
        tmp_path,
    )
    catalog_df = csv_tables.read_catalog(spark, tmp_path / "ok.csv")
    assert_same_rows(catalog_df, [(1, 7, "B", None, " x"), (2, None, "A", "f", "y")])
    with pytest.raises(ValueError, match="familia, categoria"):
        csv_tables.read_catalog(spark, tmp_path / "bad.csv")


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir", "") in new_scratch_path(
        spark, "anything"
    )
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))

"""Tests that executors list, read and archive files in a mounted inbox. Uses synthetic files."""

import os
from datetime import timedelta

import pytest

from scoopflow.sources.files import (
    FILE_METADATA_COLUMNS,
    read_files,
    with_file_metadata,
)
from scoopflow.sources.mounted import CHUNK_BYTES, MountedFolder
from scoopflow.sources.store import Store
from scoopflow.streaming import inbox
from scoopflow.streaming.inbox import InboxConsumer, Inbox
from tests.support import assert_same_rows, collect_rows, write_files_to_folder

ONE_HOUR = timedelta(hours=1)


def consume_inbox(
    spark, base_dir, settle_time=timedelta(0), files_per_batch=10, fail_at=None
):
    """Process the available files once and return the file names and contents of each batch."""
    store = Store(spark, str(base_dir / "store"))
    batches = []

    def record_batch(files_df, marks):
        if len(batches) == fail_at:
            raise OSError("crashed")
        store.commit(
            append={
                "taken": with_file_metadata(files_df).select(FILE_METADATA_COLUMNS)
            },
            marks=marks,
        )
        batches.append(
            sorted(collect_rows(files_df.selectExpr("file_name", "STRING(content)")))
        )

    inbox_config = Inbox(
        f"{base_dir}/in", f"{base_dir}/archive", settle_time, files_per_batch
    )
    InboxConsumer(store, inbox_config, "notes", record_batch, ["taken"]).run()
    return batches


def test_ingests_all_files_without_handling_them_on_driver(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(inbox, "stream_files")
    monkeypatch.delattr(inbox, "Listing")
    ready = {"a.csv": "1", "ñ +%20[x].csv": "2"}
    deferred = {"_b.csv": "3", "c.csv": "", "d:.csv": "4"}
    write_files_to_folder(ready | deferred | {"notes.txt": "5"}, tmp_path / "in")
    write_files_to_folder({"deep.csv": "not ours"}, tmp_path / "in" / "below.csv")
    assert consume_inbox(spark, tmp_path, ONE_HOUR) == [sorted(ready.items())]
    assert set(os.listdir(tmp_path / "in")) == {*deferred, "notes.txt", "below.csv"}

    second_batch = deferred | {"a.csv": "corrected"}
    write_files_to_folder(second_batch, tmp_path / "in")
    assert consume_inbox(spark, tmp_path) == [sorted(second_batch.items())]
    assert set(os.listdir(tmp_path / "in")) == {"notes.txt", "below.csv"}
    archived = [
        (path.name, path.read_text()) for path in tmp_path.glob("archive/**/*.csv")
    ]
    assert_same_rows(archived, [*ready.items(), *second_batch.items()])


def test_failed_run_resumes_batches_oldest_first(spark, tmp_path):
    files = [(f"{n}.csv", str(n)) for n in range(5)]
    write_files_to_folder(dict(files), tmp_path / "in")
    for n, (name, _) in enumerate(files):
        os.utime(tmp_path / "in" / name, (1000 - n, 1000 - n))
    with pytest.raises(Exception, match="crashed"):
        consume_inbox(spark, tmp_path, ONE_HOUR, files_per_batch=2, fail_at=1)
    write_files_to_folder({"new.csv": "x"}, tmp_path / "in")
    assert consume_inbox(spark, tmp_path, ONE_HOUR) == [
        files[1:3],
        files[:1],
        [("new.csv", "x")],
    ]


def test_mounted_folder_matches_spark_file_reader(spark, tmp_path):
    large_files = {f"{n}.csv": str(n) * CHUNK_BYTES for n in range(6)}
    write_files_to_folder(
        large_files | {".a.csv": "1", "b.csv": "", "gone.csv": "2", "c.CSV": "3"},
        tmp_path,
    )
    folder = MountedFolder(spark, str(tmp_path))
    listing = folder.files
    (tmp_path / "gone.csv").rename(tmp_path / "gone.txt")
    assert_same_rows(
        folder.read(listing), collect_rows(read_files(spark, str(tmp_path)))
    )

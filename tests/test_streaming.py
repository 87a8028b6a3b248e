"""Test that streaming results match batch results with out-of-order data and batch retries."""

import random
from collections import Counter
from datetime import timedelta
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from scoopflow.model import INPUT_SCHEMAS
from scoopflow.plans.sheets.stored import load_catalog_index
from scoopflow.sources.files import FILE_METADATA_COLUMNS, Listing, with_file_metadata
from scoopflow.sources.store import Store
from scoopflow.sources.tables import Layout
from scoopflow.streaming import changes, histories, inbox
from scoopflow.streaming.files import (
    clean_arriving_sheets,
    ingest_arriving_files,
)
from scoopflow.streaming.inbox import Inbox
from scoopflow.streaming.runner import start_stream
from tests import awkward
from tests.plain import ReferenceResults
from tests.plain.values import NOW, group_by
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    final_plan,
    collect_rows,
    write_files_to_folder,
    write_tables,
)

NO_SETTLE_TIME = timedelta(0)


class CrashingStore(Store):
    """Store that fails after committing a batch, before Spark checkpoints it as complete."""

    def commit(self, **kwargs):
        super().commit(**kwargs)
        if kwargs.get("marks"):
            raise OSError("crashed")


def run_with_crash_recovery(store, write_half, run_stream):
    """Write half the input, crash after the first batch, then write the rest and restart."""
    write_half(0)
    with pytest.raises(Exception, match="crashed"):
        run_stream(CrashingStore(store.spark, store.root))
    write_half(1)
    recovered_store = Store(store.spark, store.root)
    run_stream(recovered_store)
    return recovered_store


def make_half_writer(files, folder):
    return lambda half: write_files_to_folder(
        dict(list(files.items())[half::2]), folder
    )


def test_sheets_are_cleaned_exactly_once(store, awkward_dir, tmp_path):
    catalog_index = load_catalog_index(store)
    expected = ReferenceResults(awkward_dir)
    recovered_store = run_with_crash_recovery(
        store,
        make_half_writer(awkward.SHEETS, tmp_path),
        lambda s: clean_arriving_sheets(
            s, Inbox(str(tmp_path), settle=NO_SETTLE_TIME), catalog_index
        ),
    )
    assert_same_rows(recovered_store["cleaned_sheets"], expected.clean_sheets())
    expected_rejections = [
        (name, status)
        for name, *_, status in expected.sheet_formats()
        if status != "ok"
    ]
    assert_same_rows(
        recovered_store["rejected_sheets"].select("file_name", "reason"),
        expected_rejections,
    )


def test_ingestion_appends_files_exactly_once_and_records_corrections(store, tmp_path):
    existing_rows = collect_rows(store["order_files"].select("file_name", "content"))
    file_batches = [
        {
            "new.csv": "año",
            "latin.csv": "año".encode("latin-1"),
            "_hidden.csv": "x",
            "no.csv": "",
        },
        {"new.csv": "corrected", "zzport_1.csv": awkward.ORDER_FILES["zzport_1.csv"]},
    ]
    source_inbox = Inbox(f"{tmp_path}/in", settle=NO_SETTLE_TIME)
    recovered_store = run_with_crash_recovery(
        store,
        lambda half: write_files_to_folder(file_batches[half], tmp_path / "in"),
        lambda target: ingest_arriving_files(target, source_inbox, "order_files"),
    )
    new_files = {"new.csv": "año", "latin.csv": "año", "_hidden.csv": "x", "no.csv": ""}
    assert recovered_store["order_files"].dtypes == store["order_files"].dtypes
    assert_same_rows(
        recovered_store["order_files"].drop("modified_at"),
        [*existing_rows, *new_files.items()],
    )
    corrections_df = recovered_store["order_files_corrected"].select(
        "file_name", "content", "revision"
    )
    assert collect_rows(corrections_df) == [("new.csv", "corrected", 1)]


def test_archiving_keeps_inbox_small_without_losing_files(
    spark, tmp_path, mounted, monkeypatch
):
    store = Store(spark, str(tmp_path / "store"))
    listed_names = []
    uploaded_files = []

    def record_batch(files_df, marks):
        ingested_df = with_file_metadata(files_df).selectExpr(
            *FILE_METADATA_COLUMNS, "STRING(content)"
        )
        store.commit(append={"taken": ingested_df}, marks=marks)

    def listing_spy(spark, folder):
        listing = Listing(spark, folder)
        listed_names.extend(row.file_name for row in listing.files.collect())
        return listing

    def upload_and_ingest(files, settle_time=NO_SETTLE_TIME):
        write_files_to_folder(files, tmp_path / "in")
        uploaded_files.extend(files.items())
        listed_names.clear()
        source_inbox = Inbox(f"{mounted}/in", f"{mounted}/archive", settle_time)
        inbox.InboxConsumer(store, source_inbox, "notes", record_batch, ["taken"]).run()

    monkeypatch.setattr(inbox, "Listing", listing_spy)
    upload_and_ingest(
        {"a.csv": "1", "_hidden.csv": "2", "slow.csv": "", "void.csv": ""},
        timedelta(hours=1),
    )
    write_files_to_folder({"deep.csv": "not ours"}, tmp_path / "in" / "below")
    upload_and_ingest({"b.csv": "3"}, timedelta(hours=1))
    # Simulate an upload that keeps writing to its open file handle after the file is archived.
    next(tmp_path.glob("archive/**/slow.csv")).write_text("late")
    uploaded_files[2] = "slow.csv", "late"
    upload_and_ingest({"c.csv": "4", "a.csv": "corrected"})
    upload_and_ingest({"d.csv": "5"})

    assert set(listed_names) <= {"c.csv", "d.csv"}
    assert_same_rows(store["taken"].select("file_name", "content"), uploaded_files)
    assert {path.name for path in tmp_path.glob("in/**/*.csv")} <= {"d.csv", "deep.csv"}
    retained_paths = [*tmp_path.glob("archive/**/*.csv"), *tmp_path.glob("in/*.csv")]
    assert_same_rows(
        [(path.name, path.read_text()) for path in retained_paths], uploaded_files
    )


@pytest.fixture
def skewed(tmp_path, monkeypatch) -> tuple[str, list[dict], int]:
    """Return a data folder, its shuffled changes, and the hot order ID that exceeds the state limit."""
    monkeypatch.setattr(histories, "STATE_CHANGES", 6)
    rng, tables = random.Random(0), awkward.tables()
    source_rows = make_arrow_table(
        tables["order_changes"], INPUT_SCHEMAS["order_changes"]
    ).to_pylist()
    rows_by_seq = {row["seq"]: row for row in source_rows}
    shuffled_rows = rng.sample(list(rows_by_seq.values()), len(rows_by_seq))
    hot_order_id = Counter(row["id_pedido"] for row in shuffled_rows).most_common(1)[0][
        0
    ]
    for row in shuffled_rows[::3]:
        row["id_pedido"] = hot_order_id
    return (
        write_tables(tmp_path / "data", tables | {"order_changes": shuffled_rows}),
        shuffled_rows,
        hot_order_id,
    )


def test_each_change_is_kept_in_state_or_spilled_exactly_once(spark, tmp_path, skewed):
    data_dir, shuffled_rows, hot_order_id = skewed
    all_changes = pq.read_table(f"{data_dir}/order_changes.parquet")
    store = Store(spark, str(tmp_path / "store"))
    output_batches = []

    def record_batch(batch_df, marks):
        output_batches.append(
            collect_rows(batch_df.select("id_pedido", "seq", "is_long"))
        )
        store.commit(marks=marks)

    for n in range(20):
        pq.write_table(
            all_changes[n::20],
            f"{write_files_to_folder({}, tmp_path / 'in')}/{n}.parquet",
        )
        if n in (7, 19):
            stream_df = changes.read_change_stream(
                spark, f"{tmp_path}/in", files_per_batch=1
            )
            histories_df = histories.with_histories(
                stream_df.dropna(subset="id_pedido")
            )
            query = start_stream(histories_df, store, "notes", record_batch)
            query.awaitTermination()
    assert len(output_batches) == 20 and "rocksdb" in str(
        query.lastProgress.stateOperators[0].customMetrics
    )

    in_state, spilled = {}, group_by(
        [row for rows in output_batches for row in rows if row[2]], itemgetter(0)
    )
    for rows in output_batches:
        in_state |= group_by([row for row in rows if not row[2]], itemgetter(0))
    assert hot_order_id in spilled and max(map(len, in_state.values())) <= 6
    assert_same_rows(
        [row[:2] for rows in (in_state | spilled).values() for row in rows],
        [
            (row["id_pedido"], row["seq"])
            for row in shuffled_rows
            if row["id_pedido"] is not None
        ],
    )


def test_orders_share_state_rows_and_only_updated_orders_are_emitted(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    output_batches = []
    order_ids = [*range(-1000, 1000), 2**62]

    def record_batch(batch_df, marks):
        output_batches.append(
            collect_rows(batch_df.select("seq", "id_pedido", "is_new"))
        )
        store.commit(marks=marks)

    initial_rows = list(enumerate(order_ids))
    schema = "seq BIGINT, id_pedido BIGINT"
    for n, rows in enumerate([initial_rows, [initial_rows[3], (5000, 7)]]):
        pq.write_table(
            make_arrow_table(rows, schema),
            f"{write_files_to_folder({}, tmp_path / 'in')}/{n}.parquet",
        )
        stream_df = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
        query = start_stream(
            histories.with_histories(stream_df), store, "notes", record_batch
        )
        query.awaitTermination()

    assert_same_rows(output_batches[0], [(*row, True) for row in initial_rows])
    assert_same_rows(output_batches[1], [(1007, 7, False), (5000, 7, True)])
    assert query.lastProgress.stateOperators[0].numRowsTotal < len(order_ids) / 100


def test_out_of_order_stream_matches_batch_result_after_restart(
    spark, tmp_path, skewed
):
    data_dir, *_ = skewed
    all_changes = pq.read_table(f"{data_dir}/order_changes.parquet")
    store_root = f"{tmp_path}/store"
    Store(spark, data_dir).fork(store_root)
    for n in range(20):
        pq.write_table(
            all_changes[n::20],
            f"{write_files_to_folder({}, tmp_path / 'in')}/{n}.parquet",
        )
        if n in (7, 19):
            stream_df = changes.read_change_stream(
                spark, f"{tmp_path}/in", files_per_batch=1
            )
            changes.track_order_status(
                store := Store(spark, store_root), stream_df
            ).awaitTermination()
    assert store.mark("streams.current_status") == 19
    assert_same_rows(
        store["current_status"], ReferenceResults(data_dir).stream_order_lifecycle()
    )


def test_long_histories_are_replayed_incrementally_for_late_changes(
    spark, tmp_path, skewed, monkeypatch
):
    data_dir, shuffled_rows, hot_order_id = skewed
    store = Store(spark, data_dir).fork()
    original_judge_changes = changes.judge_changes
    replay_counts = []

    def judge_changes_spy(history_df, *tables):
        replay_counts.append(history_df.where(f"id_pedido = {hot_order_id}").count())
        return original_judge_changes(history_df, *tables)

    monkeypatch.setattr(changes, "STRETCH_SEQS", 16)
    monkeypatch.setattr(changes, "judge_changes", judge_changes_spy)
    sorted_rows = sorted(shuffled_rows, key=itemgetter("seq"))
    batch_size = len(shuffled_rows) // 3
    # Every fifth change in the middle third arrives one batch late, and one change is duplicated.
    late_rows = sorted_rows[batch_size : 2 * batch_size : 5]
    on_time_rows = [
        row for row in sorted_rows[batch_size : 2 * batch_size] if row not in late_rows
    ]
    for n, rows in enumerate(
        [
            sorted_rows[:batch_size],
            on_time_rows,
            sorted_rows[2 * batch_size - 1 :] + late_rows,
        ]
    ):
        batch_table = make_arrow_table(rows, INPUT_SCHEMAS["order_changes"])
        pq.write_table(
            batch_table, f"{write_files_to_folder({}, tmp_path / 'in')}/{n}.parquet"
        )
        for start_query in (changes.track_order_status, changes.watch_approvals)[
            : 1 + bool(n)
        ]:
            start_query(
                store, changes.read_change_stream(spark, f"{tmp_path}/in")
            ).awaitTermination()

    expected = ReferenceResults(data_dir)
    assert_same_rows(store["current_status"], expected.stream_order_lifecycle())
    assert_same_rows(
        changes.approval_status(store, NOW), expected.stream_overdue_deliveries()
    )
    assert max(replay_counts) < 0.9 * sum(
        row["id_pedido"] == hot_order_id for row in shuffled_rows
    )
    history_log_dir = (
        Path(store.root.removeprefix("file:")) / "current_status_long_histories"
    )
    logged_seqs = pq.read_table(history_log_dir)["seq"].to_pylist()
    assert len(shuffled_rows) // 4 <= len(logged_seqs) <= len(set(logged_seqs)) + 1


def test_multiple_batches_leave_one_folder_per_order_id_range(
    spark, store, awkward_dir, tmp_path
):
    sorted_changes = pq.read_table(Path(awkward_dir) / "order_changes.parquet").sort_by(
        "id_pedido"
    )
    for n in range(6):
        chunk = sorted_changes.slice(
            n % 3 * (len(sorted_changes) // 3 + 1), len(sorted_changes) // 3 + 1
        )
        pq.write_table(chunk[n // 3 :: 2], tmp_path / f"{n}.parquet")
    stream_df = changes.read_change_stream(spark, str(tmp_path), files_per_batch=1)
    changes.track_order_status(
        store, stream_df, layout=Layout(range_ids=100)
    ).awaitTermination()

    status_df = store["current_status"]
    assert_same_rows(status_df, ReferenceResults(awkward_dir).stream_order_lifecycle())
    partition_dirs = {Path(file).parent for file in status_df.inputFiles()}
    assert len(partition_dirs) == 3 and "Window" not in final_plan(status_df)


def test_running_stream_picks_up_new_files(spark, store, awkward_dir, tmp_path):
    shuffled_changes = pq.read_table(Path(awkward_dir) / "order_changes.parquet")
    stream_df = changes.read_change_stream(spark, str(tmp_path))
    query = changes.count_changes(store, stream_df, every="200 milliseconds")
    try:
        for half in (0, 1):
            pq.write_table(shuffled_changes[half::2], tmp_path / "_upload")
            (tmp_path / "_upload").rename(tmp_path / f"{half}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        store["change_counts"], ReferenceResults(awkward_dir).stream_change_counts()
    )
    assert "rocksdb" in str(query.lastProgress.stateOperators[0].customMetrics)


def test_stream_fails_to_start_when_checkpoint_is_missing(spark, store, tmp_path):
    store.commit(marks={"streams.change_counts": 3})
    with pytest.raises(FileNotFoundError, match="change_counts"):
        changes.count_changes(store, changes.read_change_stream(spark, str(tmp_path)))

"""Tests for which records the change streams reprocess when a change arrives late."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from scoopflow.functions.sql import with_sql_columns
from scoopflow.model import INPUT_SCHEMAS, PLACEHOLDER_SUPPLIER
from scoopflow.sources.store import Store
from scoopflow.streaming import changes, histories
from tests import awkward
from tests.plain import ReferenceResults
from tests.plain.values import NOW
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    write_files_to_folder,
    write_tables,
)

VERDICT_COLUMNS = ["seq", "id_pedido", "outcome", "estado_after", "dni_admin_after"]
ORDERS = [
    {
        "id_pedido": n,
        "estado": "emitido",
        "id_suc": awkward.HARBOUR,
        "dni_empleado": "boss",
    }
    for n in (1, 2, 3)
]


def change(
    seq: int, order_id: int | None, estado: str | None, hours_ago: int = 0
) -> dict:
    """Build a status change event, or a delivery event if no status is given."""
    changed_at = NOW - timedelta(hours=hours_ago)
    kind = "estado" if estado else "entrega"
    timestamps = {"changed_at": changed_at, "received_at": NOW}
    return {
        "seq": seq,
        "id_pedido": order_id,
        "kind": kind,
        "estado": estado,
        **timestamps,
    }


class ChangeStreamHarness:
    """Restarts a stream for each batch and computes reference results for all input so far."""

    def __init__(self, spark, base_dir: Path, start):
        self._folder = base_dir
        self._start = start
        self._arrived = []
        self.store = Store(spark, self._tables("given")).fork()

    def send(self, rows: list[dict]) -> ReferenceResults:
        self._arrived += rows
        inbox = write_files_to_folder({}, self._folder / "in")
        name = str(len(self._arrived))
        pq.write_table(
            make_arrow_table(rows, INPUT_SCHEMAS["order_changes"]),
            f"{inbox}/{name}.parquet",
        )
        self.store = Store(self.store.spark, self.store.root)
        stream_df = changes.read_change_stream(self.store.spark, inbox)
        self._start(self.store, stream_df).awaitTermination()
        return ReferenceResults(self._tables(name))

    def _tables(self, name: str) -> str:
        overrides = {"pedido": ORDERS, "entrega": [], "order_changes": self._arrived}
        return write_tables(self._folder / name, awkward.tables() | overrides)


def test_verdict_is_appended_only_when_new_or_changed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(histories, "STATE_CHANGES", 4)
    monkeypatch.setattr(changes, "STRETCH_SEQS", 8)
    short_histories = [change(5, 1, "preparado"), change(6, 2, "aprobado")]
    long_history = [change(seq, 3, "preparado") for seq in range(10, 40, 4)]
    batches = [
        [
            *short_histories,
            *long_history,
            change(7, None, "aprobado"),
            change(8, 99, None),
        ],
        [
            change(1, 1, "aprobado"),
            change(31, 3, "aprobado"),
            change(7, None, "aprobado"),
            long_history[0],
        ],
        [
            change(2, 1, "entregado"),
            change(27, 3, "aprobado"),
            change(28, 3, "entregado"),
        ],
    ]
    harness = ChangeStreamHarness(spark, tmp_path, changes.record_verdicts)
    verdicts_by_seq = {}
    for rows in batches:
        verdicts = harness.send(rows).stream_change_verdicts()
        for verdict in verdicts:
            if verdicts_by_seq.setdefault(verdict[0], [])[-1:] != [verdict]:
                verdicts_by_seq[verdict[0]].append(verdict)
        assert_same_rows(
            changes.get_current_verdicts(harness.store)[VERDICT_COLUMNS], verdicts
        )

    assert [verdict[2] for verdict in verdicts_by_seq[5]] == [
        "not_approved",
        "applied",
        "not_approved",
    ]
    assert (
        len(verdicts_by_seq[34]) == 3
        and len(verdicts_by_seq[7]) == len(verdicts_by_seq[10]) == 1
    )
    revisions = [
        (*verdict, n)
        for history in verdicts_by_seq.values()
        for n, verdict in enumerate(history, 1)
    ]
    assert_same_rows(
        harness.store["change_verdicts"].select(*VERDICT_COLUMNS, "revision"), revisions
    )

    harness.send(short_histories)
    table_dir = Path(harness.store.root.removeprefix("file:")) / "change_verdicts"
    assert len(list(table_dir.iterdir())) == 3 and pq.read_table(
        table_dir
    ).num_rows == len(revisions)


def test_streamed_delivery_creates_placeholder_when_no_supplier_exists(spark, tmp_path):
    harness = ChangeStreamHarness(spark, tmp_path, changes.apply_arriving_changes)
    harness.store.commit(
        replace={
            "usuario": with_sql_columns(harness.store["usuario"], es_proveedor="false")
        }
    )
    harness.send([change(1, 1, "aprobado"), change(2, 1, "entregado")])
    deliveries_df, users_df = harness.store.read("entrega", "usuario")
    for suppliers_df in deliveries_df.select("dni_proveedor"), users_df.where(
        "es_proveedor"
    ).select("dni"):
        assert_same_rows(suppliers_df, [(PLACEHOLDER_SUPPLIER,)])


def test_long_history_pairs_only_approvals_near_new_changes(
    spark, tmp_path, monkeypatch
):
    pair_approvals = changes._paired_approvals
    input_counts = []
    rng = random.Random(0)

    def spy_paired_approvals(history_df):
        input_counts.append(history_df.count())
        return pair_approvals(history_df)

    monkeypatch.setattr(changes, "_paired_approvals", spy_paired_approvals)
    hours = [hour for hour in range(0, 9000, 24) if not 3800 < hour < 4200]
    statuses = rng.choices(["aprobado", None], [3, 1], k=len(hours))
    first_batch = [change(n, 1, *args) for n, args in enumerate(zip(statuses, hours))]
    # The late change is at hour 4000; these fall on and just outside its pairing window's bounds.
    first_batch += [
        change(1000 + hour, 1, "aprobado", hour)
        for hour in (4073, 4072, 3999, 3928, 3927)
    ]
    first_batch += [
        change(900, 1, None, 3927),
        change(901, 1, None, 3860),
        change(902, 2, "aprobado", 9),
    ]
    harness = ChangeStreamHarness(spark, tmp_path, changes.watch_approvals)
    harness.send(first_batch)
    reference = harness.send([change(903, 1, None, 4000), change(904, 2, None, 1)])

    assert_same_rows(
        changes.approval_status(harness.store, NOW),
        reference.stream_overdue_deliveries(),
    )
    assert input_counts == [len(first_batch), 6]

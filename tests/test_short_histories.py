"""Tests for single-plan validation and columnar state of short histories. Uses synthetic data."""

from datetime import datetime

import pyarrow as pa

from scoopflow.streaming import changes, histories
from tests.support import assert_same_rows
from tests.test_change_state import run_history_stream
from tests.test_late_changes import ChangeStreamHarness, change


def test_batch_of_short_histories_is_validated_in_one_plan(
    spark, tmp_path, saved_plans
):
    harness = ChangeStreamHarness(spark, tmp_path, changes.track_order_status)
    rows = [change(2, 1, "preparado"), change(1, 1, "aprobado"), change(3, 99, None)]
    reference = harness.send([*rows, rows[0]])
    assert_same_rows(
        harness.store["current_status"], reference.stream_order_lifecycle()
    )
    assert sum("admin_ok" in plan for plan in saved_plans) == 1


def test_state_retains_many_orders_and_boundary_ids(spark, tmp_path):
    order_ids = [-(2**63), 2**63 - 1, *range(-5000, 5000, 3)]
    initial_rows = [(seq, order_id, None) for seq, order_id in enumerate(order_ids)]
    late_rows = [(-1 - seq, order_id, "late") for seq, order_id in enumerate(order_ids)]
    output_batches, _ = run_history_stream(
        spark, tmp_path, initial_rows, late_rows + initial_rows
    )
    assert_same_rows(
        output_batches[1], [(*row, row[0] < 0) for row in initial_rows + late_rows]
    )


def test_deserializes_legacy_json_state():
    column_types = {"seq": pa.int64(), "id_pedido": pa.int64(), "note": pa.string()}
    schema = pa.schema({**column_types, "changed_at": pa.timestamp("us")})
    lines = [
        '{"seq":1,"id_pedido":7,"note":"a\\nñ","changed_at":"2025-01-02T03:04:05.000006"}',
        '{"seq":2,"id_pedido":7}',
    ]
    serialized = histories._serialize_histories(
        pa.table({"id_pedido": [7], "changes": ["\n".join(lines)]})
    )
    deserialized = histories._deserialize_histories(serialized, schema)
    assert deserialized.schema == schema
    assert [tuple(row.values()) for row in deserialized.to_pylist()] == [
        (1, 7, "a\nñ", datetime(2025, 1, 2, 3, 4, 5, 6)),
        (2, 7, None, None),
    ]

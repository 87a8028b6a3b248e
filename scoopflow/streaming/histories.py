"""Maintain each order's change history in keyed streaming state.

A late change can reverse the verdicts on all subsequent changes, so a batch needs the full history
of each of its orders. The state store keeps histories on disk, and only those referenced by the
batch are emitted. State never times out, because changes can arrive arbitrarily late. The overhead
of passing a state entry to Python and back far exceeds the cost of one order's few changes, so
``IDS_PER_BLOCK`` consecutive IDs share an entry, stored as a compressed Arrow table. Input and
output are columnar too, so changes are never formatted, parsed or converted to Python objects.

State holds at most ``STATE_CHANGES`` changes per order. A longer history is evicted and emitted to
the caller, which appends it to a table. Later changes for that order pass through without being
stored. When a hot key skews a batch, its changes are spread across many parallel tasks.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import json
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

STATE_CHANGES = 200
IDS_PER_BLOCK = 4096

# Maximum number of changes packed into one shuffled or emitted row.
_CHANGES_PER_BUNDLE = 500
_BUNDLES_PER_BATCH = 200
_BUNDLE_SCHEMA = "block BIGINT, lane BIGINT, flooding ARRAY<BIGINT>, changes BINARY"
_STATE_SCHEMA = "long_ids ARRAY<BIGINT>, histories BINARY"
_FLAG_FIELDS = [pa.field("is_new", pa.bool_()), pa.field("is_long", pa.bool_())]


def with_histories(changes: DataFrame) -> DataFrame:
    """Return the deduplicated history of each order that has a new change.

    Rows are flagged with ``is_long`` and ``is_new``. Orders with only duplicates in the batch are
    omitted. Changes in a long history are emitted only once, though duplicates of them may be
    flagged as new. ``is_long`` depends only on the order's change count, so a reprocessed batch
    yields the same changes.
    """
    change_schema = changes.schema.toNullable()
    bundle = StructType.fromDDL(_BUNDLE_SCHEMA)
    schema = to_arrow_schema(change_schema)
    histories = (
        changes.mapInArrow(
            partial(_bundle_changes, STATE_CHANGES, schema, to_arrow_schema(bundle)),
            bundle,
        )
        .groupBy("block", "lane")
        .applyInPandasWithState(
            _make_state_updater(STATE_CHANGES, schema),
            outputStructType="changes BINARY",
            stateStructType=_STATE_SCHEMA,
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    unbundle = partial(_unbundle_changes, pa.schema([*schema, *_FLAG_FIELDS]))
    rows = histories.mapInArrow(
        unbundle, f"{change_schema.toDDL()}, is_new BOOLEAN, is_long BOOLEAN"
    )
    return rows.select(*changes.columns, "is_long", "is_new")


def _bundle_changes(
    limit: int, schema: pa.Schema, bundle: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate changes and bundle them by block before the shuffle.

    ``lane`` is a salt, and lane 0 routes to the block's state. Hot keys (orders with more than
    ``limit`` changes in one Arrow batch) are spread over other lanes, and lane 0 gets only their IDs.
    """
    for batch in batches:
        grouped = pa.table(batch).cast(schema).group_by(schema.names, use_threads=False)
        rows, bundles, offset = grouped.aggregate([]).sort_by("id_pedido"), [], 0
        hot_ids = _find_orders_over_limit(rows, limit)
        for order_id, block in zip(
            hot_ids, pc.divide(hot_ids, IDS_PER_BLOCK).to_pylist()
        ):
            payloads = _serialize_batches(
                rows.filter(pc.equal(rows["id_pedido"], order_id))
            )
            bundles += [
                (block, 1 + zlib.crc32(payload), [], payload) for payload in payloads
            ]
            bundles.append((block, 0, [order_id.as_py()], b""))
        unsalted_rows = rows.filter(pc.invert(pc.is_in(rows["id_pedido"], hot_ids)))
        block_sizes = pc.value_counts(
            pc.divide(unsalted_rows["id_pedido"], IDS_PER_BLOCK)
        ).flatten()
        for block, size in sorted(zip(*(column.to_pylist() for column in block_sizes))):
            bundles += [
                (block, 0, [], payload)
                for payload in _serialize_batches(unsalted_rows.slice(offset, size))
            ]
            offset += size
        yield pa.RecordBatch.from_struct_array(pa.array(bundles, pa.struct(bundle)))


def _make_state_updater(limit: int, schema: pa.Schema):
    def emit_bundles(rows: pa.Table, is_long: bool) -> Iterator[pd.DataFrame]:
        for payloads in batched(
            _serialize_batches(_with_flag(rows, "is_long", is_long)), _BUNDLES_PER_BATCH
        ):
            yield pd.DataFrame({"changes": payloads})

    def read_bundles(
        bundles: Iterator[pd.DataFrame],
    ) -> Iterator[tuple[list[int], pa.Table]]:
        for pdf in bundles:
            for chunk in batched(
                zip(pdf["flooding"], pdf["changes"]), _BUNDLES_PER_BATCH
            ):
                hot_ids = [
                    int(order_id) for order_ids, _ in chunk for order_id in order_ids
                ]
                yield hot_ids, _with_flag(
                    _deserialize_batches((payload for _, payload in chunk), schema),
                    "is_new",
                    True,
                )

    def update_state(
        key: tuple[int, int], bundles: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if key[1]:
            for _, incoming in read_bundles(bundles):
                yield from emit_bundles(incoming, is_long=True)
            return
        previous_long_ids, serialized = state.getOption or ([], None)
        long_ids = set(previous_long_ids)
        histories = _with_flag(
            _deserialize_histories(serialized, schema), "is_new", False
        )
        for hot_ids, incoming in read_bundles(bundles):
            grouped = pa.concat_tables([histories, incoming]).group_by(
                schema.names, use_threads=False
            )
            histories = grouped.aggregate([("is_new", "all")]).rename_columns(
                incoming.column_names
            )
            long_ids.update(
                hot_ids, _find_orders_over_limit(histories, limit).to_pylist()
            )
            if long_ids:
                is_long = pc.is_in(
                    histories["id_pedido"], pa.array(long_ids, pa.int64())
                )
                yield from emit_bundles(histories.filter(is_long), is_long=True)
                histories = histories.filter(pc.invert(is_long))
        updated_ids = histories["id_pedido"].filter(histories["is_new"])
        if len(updated_ids) or len(long_ids) > len(previous_long_ids):
            state.update(
                (list(long_ids), _serialize_histories(histories.select(schema.names)))
            )
        yield from emit_bundles(
            histories.filter(pc.is_in(histories["id_pedido"], updated_ids)),
            is_long=False,
        )

    return update_state


def _unbundle_changes(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payloads in batched(
            (payload.as_py() for payload in batch["changes"]), _BUNDLES_PER_BATCH
        ):
            yield from _deserialize_batches(
                payloads, schema
            ).combine_chunks().to_batches()


def _find_orders_over_limit(rows: pa.Table, limit: int) -> pa.Array:
    order_ids, counts = pc.value_counts(rows["id_pedido"]).flatten()
    return order_ids.filter(pc.greater(counts, limit))


def _with_flag(rows: pa.Table, name: str, value: bool) -> pa.Table:
    return rows.append_column(name, pa.repeat(value, len(rows)))


def _serialize_batches(rows: pa.Table) -> list[bytes]:
    batches = rows.combine_chunks().to_batches(_CHANGES_PER_BUNDLE)
    return [batch.serialize().to_pybytes() for batch in batches if len(batch)]


def _deserialize_batches(payloads: Iterable[bytes], schema: pa.Schema) -> pa.Table:
    batches = [
        pa.ipc.read_record_batch(payload, schema) for payload in payloads if payload
    ]
    return pa.Table.from_batches(batches, schema)


def _serialize_histories(histories: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, histories.schema, options=options) as writer:
        writer.write(histories.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_histories(serialized: bytes | None, schema: pa.Schema) -> pa.Table:
    """Deserialize a state entry's changes. Legacy entries hold one JSON Lines string per order."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    histories = (
        serialized and pa.ipc.open_stream(serialized, options=options).read_all()
    )
    if not histories:
        return _deserialize_batches([], schema)
    if histories.column_names == schema.names:
        return histories
    json_lines = "\n".join(histories["changes"].to_pylist()).encode()
    json_options = json.ReadOptions(use_threads=False, block_size=len(json_lines) + 1)
    return json.read_json(
        pa.BufferReader(json_lines),
        json_options,
        json.ParseOptions(explicit_schema=schema),
    )

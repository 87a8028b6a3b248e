"""Streaming jobs for order change events, which may arrive late, out of order or duplicated."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scoopflow.functions.dates import hours_between
from scoopflow.functions.sql import with_sql_columns, literal, literals, summarize
from scoopflow.model import INPUT_SCHEMAS
from scoopflow.operators.balance import prepare_lookup
from scoopflow.operators.ordered import previous_value
from scoopflow.operators.revisions import last_revisions, next_revisions
from scoopflow.plans.lifecycle.changes import (
    KINDS,
    HistoryJudge,
    combined_effects,
    judge_changes,
    new_deliveries,
    order_effects,
    with_effects,
)
from scoopflow.plans.people import placeholder_supplier_snapshot, read_people
from scoopflow.sources.edits import StagedStore, editing
from scoopflow.sources.store import Store
from scoopflow.sources.tables import Layout, OrderIds
from scoopflow.streaming.histories import with_histories
from scoopflow.streaming.runner import start_stream
from scoopflow.workspace import run_concurrently, materialize, materialize_with_metrics

DELIVERY_HOURS = 72

# The effects of a long history are summarized per segment of this many sequence numbers.
STRETCH_SEQS = 2**16

_DEADLINE = f"INTERVAL {DELIVERY_HOURS} HOURS"
_ID_RANGE_AGGREGATES = {"lowest": "min(id_pedido)", "highest": "max(id_pedido)"}
_IS_APPROVAL = "(kind = 'estado' AND estado <=> 'aprobado')"
_COUNT_CONDITIONS = {
    "n_changes": "true",
    "n_approvals": _IS_APPROVAL,
    "n_cancellations": "kind = 'estado' AND estado = 'cancelado'",
    "n_deliveries": "kind = 'entrega'",
    "n_late": "received_at > changed_at + INTERVAL 1 HOUR",
}
_SCHEMAS = {
    "change_counts": "id_suc BIGINT, day DATE, "
    + ", ".join(f"{name} BIGINT" for name in _COUNT_CONDITIONS),
    "current_status": """id_pedido BIGINT, estado STRING, dni_admin STRING,
        fecha_recepcion TIMESTAMP_NTZ, n_applied BIGINT, n_rejected BIGINT, last_seq BIGINT""",
    "followed_orders": "id_pedido BIGINT, estado STRING, dni_admin STRING, had_delivery BOOLEAN",
    "approval_waits": """seq BIGINT, id_pedido BIGINT, due_at TIMESTAMP_NTZ, delivery_seq BIGINT,
        wait_hours DOUBLE""",
    "change_verdicts": """seq BIGINT, id_pedido BIGINT, kind STRING, changed_at TIMESTAMP_NTZ,
        outcome STRING, estado_after STRING, dni_admin_after STRING, revision INT""",
}


@dataclass(frozen=True)
class _ChangeBatch:
    """The ``changes`` for the orders in a micro-batch, whose results are written to ``table``.

    ``short`` holds the complete histories from the state store. ``long`` holds the batch's changes
    for the orders in ``long_ids``, whose previously received changes are in ``logged``.
    ``first_seq`` is the lowest sequence number among the new changes.
    """

    table: str
    changes: DataFrame
    short: DataFrame
    long: DataFrame
    ids: OrderIds
    first_seq: int
    logged: DataFrame
    long_ids: OrderIds | None = None


def read_change_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream order changes from the Parquet files in ``folder``, regardless of file age."""
    reader = spark.readStream.schema(INPUT_SCHEMAS["order_changes"])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(folder)


def apply_arriving_changes(
    store: Store, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``pedido`` and ``entrega`` to match ``apply_changes`` on all changes.

    ``followed_orders`` records each order's state before its first change, and each batch replays
    its orders from that state. A late change can therefore revert a status, or a delivery that the
    stream created. Only rows that differ are edited, so a batch of rejected changes rewrites nothing.

    No other job should set the status, administrator or delivery of a tracked order, because the
    order's next change would overwrite them.
    """
    validator = HistoryJudge(read_people(store))

    def apply_batch(batch: _ChangeBatch, draft: StagedStore) -> DataFrame:
        stored_tables = (
            store.of_orders(name, batch.ids)
            for name in ("pedido", "entrega", batch.table)
        )
        orders = materialize(_with_initial_state(*stored_tables))
        initial_states = orders.select("id_pedido", "id_suc", "dni_empleado", "start.*")
        _, effects = _replay_changes(
            batch,
            draft,
            initial_states,
            initial_states.where("had_delivery"),
            validator,
        )
        _apply_effects(draft, orders, materialize(effects), validator.people)
        return orders.where("is_first").select("id_pedido", "start.*")

    histories = with_histories(
        _select_change_requests(changes).where("id_pedido IS NOT NULL")
    )
    return _start_order_stream(store, histories, "followed_orders", apply_batch, every)


def track_order_status(
    store: Store,
    changes: DataFrame,
    every: str | None = None,
    layout: Layout = Layout(),
) -> StreamingQuery:
    """Keep ``current_status`` up to date for every order that has changes.

    A late change can reverse the verdicts on all subsequent changes, so each order in a batch is
    replayed from its stored state. A long history is resumed just before its earliest new change.
    """
    validator = HistoryJudge(read_people(store))

    def recompute_status(batch: _ChangeBatch, draft: StagedStore) -> DataFrame:
        orders, deliveries = (
            store.of_orders(name, batch.ids) for name in ("pedido", "entrega")
        )
        _, effects = _replay_changes(batch, draft, orders, deliveries, validator)
        draft.delete([batch.table], "id_pedido", batch.ids.keys)
        return (
            effects.join(orders, "id_pedido", "left_semi")
            .join(deliveries, "id_pedido", "left")
            .selectExpr(
                "id_pedido",
                "final.*",
                "coalesce(new_delivery.fecha_recepcion, fecha_recepcion) AS fecha_recepcion",
                "n_applied",
                "n_rejected",
                "last_seq",
            )
        )

    histories = with_histories(
        _select_change_requests(changes).where("id_pedido IS NOT NULL")
    )
    return _start_order_stream(
        store, histories, "current_status", recompute_status, every, layout
    )


def record_verdicts(
    store: Store, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each change's outcome (applied, or the rejection reason) to ``change_verdicts``.

    When a late change alters another change's outcome or resulting order state, that verdict is
    appended again with the next ``revision``. The table is append-only, so a batch writes only new
    or revised verdicts, and requesters can be notified of reversals.
    """
    validator = HistoryJudge(read_people(store))

    def compute_verdict_revisions(batch: _ChangeBatch, draft: StagedStore) -> DataFrame:
        orders, deliveries = (
            store.of_orders(name, batch.ids) for name in ("pedido", "entrega")
        )
        verdicts, _ = _replay_changes(batch, draft, orders, deliveries, validator)
        # Validate each change with a null order ID as the only change of an unknown order.
        null_id_changes = with_sql_columns(
            batch.changes.where("id_pedido IS NULL").distinct(), id_pedido="seq"
        )
        rejected = validator.verdicts(
            null_id_changes, orders.limit(0), deliveries.limit(0)
        )
        verdicts = verdicts.unionByName(
            with_sql_columns(rejected, id_pedido="BIGINT(NULL)")
        )
        # Earlier verdicts cannot change, and statistics let Spark skip files that hold only those.
        seq_filter = f"seq >= {batch.first_seq}L"
        existing = store[batch.table].where(seq_filter)
        current = verdicts.where(seq_filter).select(existing.drop("revision").columns)
        replayed = batch.changes.union(batch.logged).where(seq_filter)
        return next_revisions(current, existing, "seq", among=replayed)

    requests = _select_change_requests(changes)
    null_id_requests = with_sql_columns(
        requests.where("id_pedido IS NULL"), is_long="false", is_new="true"
    )
    histories = with_histories(requests.where("id_pedido IS NOT NULL")).unionByName(
        null_id_requests
    )
    return _start_order_stream(
        store, histories, "change_verdicts", compute_verdict_revisions, every
    )


def get_current_verdicts(store: Store) -> DataFrame:
    """Return the latest verdict for each recorded change, reflecting all late arrivals so far."""
    return last_revisions(store["change_verdicts"], "seq")


def watch_approvals(
    store: Store,
    changes: DataFrame,
    every: str | None = None,
    layout: Layout = Layout(),
) -> StreamingQuery:
    """Maintain ``approval_waits``, matching each approval to the next delivery by event time."""
    events = changes.where(f"kind = 'entrega' OR {_IS_APPROVAL}")
    events = events.select("seq", "id_pedido", "kind", "changed_at")
    histories = with_histories(events.where("id_pedido IS NOT NULL"))
    return _start_order_stream(
        store, histories, "approval_waits", _compute_approval_waits, every, layout
    )


def approval_status(store: Store, now: datetime) -> DataFrame:
    """Classify each tracked approval as ``delivered``, ``overdue`` or ``waiting`` as of ``now``."""
    status_expr = f"""CASE
        WHEN delivery_seq IS NOT NULL THEN 'delivered'
        WHEN due_at < {literal(now)} THEN 'overdue'
        ELSE 'waiting'
    END"""
    return with_sql_columns(store["approval_waits"], status=status_expr).drop("due_at")


def count_changes(
    store: Store, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count change requests, valid or not, per branch and day in ``change_counts``.

    Duplicates can arrive arbitrarily late, so the stream deduplicates on ``seq`` without a
    watermark. The deduplication state is kept on disk in RocksDB.
    """
    if "change_counts" not in store:
        store.commit(create={"change_counts": _SCHEMAS["change_counts"]})
    order_branches = (
        store["pedido"].where("id_suc IS NOT NULL").select("id_pedido", "id_suc")
    )

    def update_counts(batch: DataFrame, marks: Mapping[str, int]) -> None:
        order_counts = summarize(
            with_sql_columns(batch, day="DATE(changed_at)").groupBy("id_pedido", "day"),
            **{
                name: f"count_if({condition})"
                for name, condition in _COUNT_CONDITIONS.items()
            },
        )
        order_counts, ids = materialize_with_metrics(
            order_counts, **_ID_RANGE_AGGREGATES
        )
        new_counts = order_counts.join(
            order_branches.where(_id_range_filter(ids)), "id_pedido"
        ).drop("id_pedido")
        totals = summarize(
            store["change_counts"].unionByName(new_counts).groupBy("id_suc", "day"),
            **{name: f"sum({name})" for name in _COUNT_CONDITIONS},
        )
        store.commit(replace={"change_counts": totals}, marks=marks)

    return start_stream(
        changes.dropDuplicates(["seq"]), store, "change_counts", update_counts, every
    )


def _select_change_requests(changes: DataFrame) -> DataFrame:
    return changes.where(f"kind IN ({literals(KINDS)})").drop("received_at")


def _start_order_stream(
    store: Store,
    histories: DataFrame,
    table: str,
    recompute: Callable[[_ChangeBatch, StagedStore], DataFrame],
    every: str | None,
    layout: Layout | None = None,
) -> StreamingQuery:
    """Start a stream that inserts the result of ``recompute`` for each batch into ``table``.

    ``recompute`` is responsible for deleting the rows it supersedes. Histories come from the state
    store, except for the few that exceed its limit, which come from an append-only log. A new table
    is created with ``layout``. Since IDs increase over time, a batch rewrites only the last few
    partitions. A batch containing only duplicates writes no rows.
    """
    log_table = f"{table}_long_histories"
    change_schema = histories.drop("is_long", "is_new").schema
    if table not in store:
        target_table = store.new_table(table, _SCHEMAS[table], layout)
        store.commit(
            create={log_table: change_schema.toDDL()}, attach={table: target_table}
        )

    def process_batch(batch_df: DataFrame, marks: Mapping[str, int]) -> None:
        batch_df, metrics = materialize_with_metrics(
            batch_df, n_long="count_if(is_long)", first="min(IF(is_new, seq, NULL))"
        )
        if metrics["first"] is None:
            store.commit(marks=marks)
            return
        changes = batch_df[change_schema.names]
        long_changes = batch_df.where("is_long")[change_schema.names]
        short_changes = batch_df.where("NOT is_long AND id_pedido IS NOT NULL")[
            change_schema.names
        ]
        ids = OrderIds(batch_df)
        first_seq = metrics["first"]
        batch = _ChangeBatch(
            table,
            changes,
            short_changes,
            long_changes,
            ids,
            first_seq,
            logged=changes.limit(0),
        )
        with editing(store) as draft:
            if metrics["n_long"]:
                long_ids = OrderIds(long_changes)
                batch = replace(
                    batch,
                    logged=store.of_orders(log_table, long_ids),
                    long_ids=long_ids,
                )
                draft.insert(log_table, long_changes)
            draft.insert(table, recompute(batch, draft))
            draft.marks.update(marks)

    return start_stream(histories, store, table, process_batch, every)


def _replay_changes(
    batch: _ChangeBatch,
    draft: StagedStore,
    orders: DataFrame,
    deliveries: DataFrame,
    validator: HistoryJudge,
) -> tuple[DataFrame, DataFrame]:
    """Return the verdicts on the replayed changes and the net effects of each order's history."""
    verdicts = validator.verdicts(batch.short, orders, deliveries)
    effects = order_effects(verdicts)
    if not batch.long_ids:
        return verdicts, effects
    long_verdicts, long_effects = _replay_long_histories(
        batch, draft, orders, deliveries, validator.people
    )
    return verdicts.unionByName(long_verdicts), effects.unionByName(long_effects)


def _replay_long_histories(
    batch: _ChangeBatch,
    draft: StagedStore,
    orders: DataFrame,
    deliveries: DataFrame,
    people: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Replay long histories, reusing the summaries of segments that precede all new changes."""
    history = batch.long
    unchanged_segments = []
    segment_table = f"{batch.table}_stretches"
    if segment_table in draft:
        first_new_seqs = summarize(history.groupBy("id_pedido"), first_new="min(seq)")
        segments = draft.of_orders(segment_table, batch.long_ids).join(
            first_new_seqs, "id_pedido"
        )
        unchanged_segments.append(
            materialize(segments.where("last_seq < first_new").drop("first_new"))
        )
        prior_effects = batch.long_ids.keys.join(
            combined_effects(*unchanged_segments), "id_pedido", "left"
        )
        prior_effects = prepare_lookup(
            with_sql_columns(
                prior_effects, resume_at=f"coalesce(last_seq + 1, {-(2**63)}L)"
            )
        )

        # Log files are roughly ordered by seq, so file statistics skip those that need no replay.
        recent_changes = batch.logged.where(
            f"seq >= {prior_effects.selectExpr('min(resume_at)').first()[0]}L"
        )
        changes_to_replay = recent_changes.join(prior_effects, "id_pedido").where(
            "seq >= resume_at"
        )
        history = history.union(changes_to_replay[history.columns])
        orders = with_effects(orders, prior_effects)
        delivered = prior_effects.where("new_delivery IS NOT NULL")
        deliveries = deliveries.select("id_pedido").union(delivered.select("id_pedido"))

    verdicts = judge_changes(history, orders, deliveries, people)
    replayed_segments = order_effects(
        with_sql_columns(verdicts, stretch=f"seq DIV {STRETCH_SEQS}"), "stretch"
    )
    segments = reduce(
        DataFrame.unionByName,
        unchanged_segments,
        materialize(replayed_segments.drop("stretch")),
    )
    draft.delete([segment_table], "id_pedido", batch.long_ids.keys)
    draft.insert(segment_table, segments)
    return verdicts, combined_effects(segments)


def _with_initial_state(
    orders: DataFrame, deliveries: DataFrame, tracked_orders: DataFrame
) -> DataFrame:
    """Add each order's ``delivery`` and initial state ``start``, defaulting to its current state."""
    delivery_structs = deliveries.selectExpr("id_pedido", "struct(*) AS delivery")
    initial_states = tracked_orders.selectExpr(
        "id_pedido", "struct(estado, dni_admin, had_delivery) AS start"
    )
    return with_sql_columns(
        orders.join(delivery_structs, "id_pedido", "left").join(
            initial_states, "id_pedido", "left"
        ),
        is_first="start IS NULL",
        start="coalesce(start, struct(estado, dni_admin, delivery IS NOT NULL AS had_delivery))",
    )


def _apply_effects(
    draft: StagedStore, orders: DataFrame, effects: DataFrame, people: DataFrame
) -> None:
    """Update the orders and deliveries whose stored state differs from the replayed result."""
    changed_orders = orders.join(effects, "id_pedido").where(
        "NOT final <=> struct(estado, dni_admin)"
    )
    stream_deliveries = orders.where(
        "delivery IS NOT NULL AND NOT start.had_delivery"
    ).select("delivery.*")
    _, expected_deliveries = run_concurrently(
        draft.spark,
        lambda: draft.update("pedido", changed_orders.select("id_pedido", "final.*")),
        lambda: materialize(new_deliveries(orders, effects, people)),
    )
    if supplier_snapshot := placeholder_supplier_snapshot(
        draft.store, expected_deliveries
    ):
        draft.store.commit(replace=supplier_snapshot)
    draft.delete(
        ["entrega"],
        "id_pedido",
        stream_deliveries.subtract(expected_deliveries).select("id_pedido"),
    )
    inserts, metrics = materialize_with_metrics(
        expected_deliveries.subtract(stream_deliveries), n_rows="count(*)"
    )
    if metrics["n_rows"]:
        draft.insert("entrega", inserts)


def _id_range_filter(ids: Mapping[str, int | None]) -> str:
    if ids["lowest"] is None:
        return "false"
    return "id_pedido BETWEEN {lowest}L AND {highest}L".format(**ids)


def _compute_approval_waits(batch: _ChangeBatch, draft: StagedStore) -> DataFrame:
    """Delete the stored approval waits for the batch's orders and return their replacements.

    For long histories, only approvals whose delivery window overlaps the time range of the new
    changes are matched again.
    """
    draft.delete([batch.table], "id_pedido", batch.ids.keys)
    if not batch.long_ids:
        return _paired_approvals(batch.changes)

    by_order = batch.long_ids.matching(batch.changes).groupBy("id_pedido")
    time_ranges = prepare_lookup(
        summarize(
            by_order, opens="min(changed_at)", closes=f"max(changed_at) + {_DEADLINE}"
        )
    )
    logged = batch.logged.join(time_ranges, "id_pedido")
    logged_in_range = logged.where(f"changed_at BETWEEN opens - {_DEADLINE} AND closes")
    paired = _paired_approvals(
        batch.changes.union(logged_in_range[batch.changes.columns])
    )
    existing = draft.store.of_orders(batch.table, batch.long_ids)

    is_affected = "opens IS NULL OR due_at BETWEEN opens AND closes"
    affected = paired.join(time_ranges, "id_pedido", "left").where(is_affected)
    unaffected = existing.join(time_ranges, "id_pedido").where(f"NOT ({is_affected})")
    return affected.unionByName(unaffected).select(paired.columns)


def _paired_approvals(changes: DataFrame) -> DataFrame:
    """Match each approval to the order's next delivery by scanning events in reverse time order."""
    events = with_sql_columns(
        changes.distinct(),
        earliness="TIMESTAMP_NTZ'1970-01-01' - changed_at",
        is_approval="kind = 'estado'",
        precedence="~seq",
    )
    delivery_expr = "IF(is_approval, NULL, struct(seq, changed_at))"
    sort_columns = ["earliness", "is_approval", "precedence"]
    paired = previous_value(
        events, ["id_pedido"], sort_columns, delivery_expr, "next"
    ).where("is_approval")
    with_deadline = with_sql_columns(paired, due_at=f"changed_at + {_DEADLINE}")
    wait_hours = hours_between("changed_at", "next.changed_at")
    return with_deadline.selectExpr(
        "seq",
        "id_pedido",
        "due_at",
        "IF(next.changed_at <= due_at, next.seq, NULL) AS delivery_seq",
        f"IF(next.changed_at <= due_at, {wait_hours}, NULL) AS wait_hours",
    )

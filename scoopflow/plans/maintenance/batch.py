"""Apply maintenance requests of all kinds as a single atomic batch."""

from functools import reduce

from pyspark.sql import DataFrame

from scoopflow.functions.sql import with_sql_columns, literals, summarize
from scoopflow.plans.maintenance import deletes, moves, rekeys
from scoopflow.plans.maintenance.refusals import (
    RejectedRequestsError,
    raise_if_rejected,
    get_rejected_requests,
)
from scoopflow.sources.edits import StagedStore, editing
from scoopflow.sources.store import Store
from scoopflow.workspace import save_table

# Jobs in execution order, each with the request kinds it handles.
STEPS = (
    (moves.transfer, ["transfer_person"]),
    (moves.reassign, ["reassign_order"]),
    (deletes.delete_orders, ["delete_order"]),
    (deletes.delete_people, ["delete_person"]),
    (deletes.delete_unreferenced, deletes.RESTRICTED_KINDS),
    (rekeys.rekey_people, ["rekey_person"]),
    (rekeys.rekey_ids, rekeys.ID_KINDS),
)
TRACKED_TABLES = (
    *("sucursal", "usuario", "pedido", "contiene", "entrega"),
    *("product_catalog", "name_lists"),
)


def apply_batch(
    store: Store | StagedStore, requests: DataFrame, strict: bool = True
) -> DataFrame:
    """Run each job on the previous jobs' results, commit once, and return the rejected requests.

    All requests are first validated against a staged store, without writing anything. If
    ``strict``, any rejection then raises ``RejectedRequestsError``. Otherwise each modified table
    is written once.
    """
    with editing(store) as staged_store:
        rejected_dfs = []
        for job, kinds in STEPS:
            job_requests = requests.where(f"kind IN ({literals(kinds)})")
            rejected_dfs.append(
                get_rejected_requests(job(staged_store, job_requests), job_requests)
            )
        rejected = reduce(DataFrame.union, rejected_dfs)
        if strict:
            raise_if_rejected(rejected)
    return rejected


def dry_run_batch(store: Store, requests: DataFrame) -> DataFrame:
    """Run a strict batch on a fork of the store, then rerun it without the rejected requests.

    Returns one row per attempt and table: whether the attempt was committed, the resulting row
    count, and the number of existing rows that were deleted or modified.
    """
    table_names = [name for name in TRACKED_TABLES if name in store]
    count_dfs = []
    for attempt in (1, 2):
        staged_store, n_rejected = StagedStore(store.fork()), 0
        try:
            apply_batch(staged_store, requests)
            staged_store.commit()
        except RejectedRequestsError as error:
            staged_store, n_rejected = StagedStore(staged_store.store), error.n_refused
            requests = save_table(
                requests.join(error.requests, "request_id", "left_anti")
            )
        attempt_exprs = [f"{attempt} AS attempt", f"{not n_rejected} AS committed"]
        attempt_exprs.append(f"{n_rejected}L AS n_refused")
        count_dfs += [
            _row_count_contributions(store, staged_store, name).selectExpr(
                *attempt_exprs, "*"
            )
            for name in table_names
        ]
    counts = reduce(DataFrame.union, count_dfs)
    return summarize(
        counts.groupBy("attempt", "table_name", "committed", "n_refused"),
        n_rows="sum(n_rows)",
        n_changed="sum(n_changed)",
    )


def _row_count_contributions(
    before: Store, staged_store: StagedStore, name: str
) -> DataFrame:
    """Return partial counts that sum to a table's stored row count and its changed row count."""
    # Track each row's original values, since a rekeyed row may end up identical to a deleted one.
    tracked = staged_store.edited(
        name, with_sql_columns(before[name], _before="struct(*)")
    )
    unchanged = with_sql_columns(
        tracked, _same="struct(* EXCEPT (_before)) = _before"
    ).where("_same")
    table_name_expr = f"'{name}' AS table_name"
    return (
        staged_store.store[name]
        .selectExpr(table_name_expr, "count(*) AS n_rows", "0L AS n_changed")
        .union(before[name].selectExpr(table_name_expr, "0L", "count(*)"))
        .union(unchanged.selectExpr(table_name_expr, "0L", "-count(*)"))
    )

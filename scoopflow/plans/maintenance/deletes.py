"""Restricted deletes, which referencing rows block, and cascading deletes.

If any request is blocked, a ``strict`` run raises ``RejectedRequestsError`` before writing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoopflow.functions.sql import with_sql_columns, literals, summarize
from scoopflow.functions.text import trim_whitespace
from scoopflow.model import ORDER_TABLES, ROLES
from scoopflow.operators.balance import prepare_lookup
from scoopflow.plans.integrity.foreign_keys import existing_keys, count_key_references
from scoopflow.plans.maintenance.refusals import (
    raise_if_rejected,
    get_rejected_requests,
)
from scoopflow.plans.people import has_role_tables, read_people
from scoopflow.sources.edits import StagedStore, editing
from scoopflow.sources.store import Store
from scoopflow.sources.tables import OrderIds

# Maps each restricted delete kind to its parent table (a SQL expression) and request key column.
RESTRICTED_KINDS = {
    "delete_branch": ("'sucursal'", "id_suc"),
    "delete_product": ("'producto'", "id_producto"),
    "delete_category": ("'categoria'", "nombre"),
    "delete_family": ("'familia'", "nombre"),
    "delete_role": (f"IF(nombre IN ({literals(ROLES)}), nombre, NULL)", "dni"),
}
_RESTRICTED_PARENTS = ("sucursal", "producto", "categoria", "familia", *ROLES)
# Maps each parent with a numeric key to its key column and the tables that may hold its rows.
_ID_KEYED_PARENTS = {
    "sucursal": ("id_suc", "sucursal"),
    "producto": ("id_producto", "producto", "product_catalog"),
}
_TARGET_KEY = ["parent", "key"]


def delete_unreferenced(
    store: Store | StagedStore, requests: DataFrame, strict: bool = False
) -> DataFrame:
    """Delete the requested branches, products, categories, families and roles if unreferenced.

    Each request is evaluated independently against the stored tables and reported as
    ``not_found``, ``blocked`` or ``deleted``. Deleting a role does not delete the person.
    """
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN struct({parent} AS parent, STRING({column}) AS key)"
        for kind, (parent, column) in RESTRICTED_KINDS.items()
    )
    delete_requests = with_sql_columns(
        requests.where(f"kind IN ({literals(RESTRICTED_KINDS)})"),
        target=f"CASE kind {when_clauses} END",
    ).select("request_id", "kind", "target.*")
    matched_keys = existing_keys(store, _RESTRICTED_PARENTS).join(
        delete_requests, _TARGET_KEY, "left_semi"
    )
    references = matched_keys.join(
        count_key_references(store, _RESTRICTED_PARENTS), _TARGET_KEY, "left"
    )
    targets = prepare_lookup(
        summarize(
            references.groupBy(_TARGET_KEY), n_references="coalesce(sum(n_rows), 0)"
        )
    )
    report = delete_requests.join(targets, _TARGET_KEY, "left").selectExpr(
        "request_id",
        "kind",
        f"{_outcome_expr('n_references IS NOT NULL')} AS outcome",
        "coalesce(n_references, 0) AS n_references",
    )
    if strict:
        raise_if_rejected(get_rejected_requests(report, requests))
    with editing(store) as staged_store:
        _delete_targets(staged_store, targets.where("n_references = 0"))
    return report


def delete_orders(
    store: Store | StagedStore, requests: DataFrame, strict: bool = False
) -> DataFrame:
    """Delete the requested orders, cascading to lines and deliveries, and return counts per order.

    Order deletes are never blocked, so ``strict`` has no effect. For range-partitioned tables,
    only the ranges containing these orders are read and rewritten.
    """
    delete_requests = requests.where("kind = 'delete_order' AND id_pedido IS NOT NULL")
    report = summarize(delete_requests.groupBy("id_pedido"), n_requests="count(*)")
    ids_to_delete = OrderIds(store.of_orders("pedido", OrderIds(delete_requests)))
    report = report.join(
        with_sql_columns(ids_to_delete.keys, outcome="'deleted'"), "id_pedido", "left"
    )
    for table, count_column in ("contiene", "n_lines"), ("entrega", "n_deliveries"):
        children = store.of_orders(table, ids_to_delete).groupBy("id_pedido")
        report = report.join(
            summarize(children, **{count_column: "count(*)"}), "id_pedido", "left"
        )
    with editing(store) as staged_store:
        staged_store.delete(ORDER_TABLES, "id_pedido", ids_to_delete.keys)
    return report.fillna({"outcome": "not_found", "n_lines": 0, "n_deliveries": 0})


def delete_people(
    store: Store | StagedStore, requests: DataFrame, strict: bool = False
) -> DataFrame:
    """Delete people and their roles, unless an order or delivery references one of those roles."""
    outcomes = evaluate_person_deletes(store, requests)
    if strict:
        raise_if_rejected(
            get_rejected_requests(outcomes, requests.where("kind = 'delete_person'"))
        )
    with editing(store) as staged_store:
        staged_store.delete(
            ["usuario", *ROLES],
            "dni",
            outcomes.where("outcome = 'deleted'").select("dni"),
        )
    return outcomes


def evaluate_person_deletes(
    store: Store | StagedStore, requests: DataFrame
) -> DataFrame:
    """Return the ``delete_people`` outcome for each requested ``dni`` without deleting anything."""
    people = read_people(store)
    requested_ids = (
        requests.where("kind = 'delete_person' AND dni IS NOT NULL")
        .select("dni")
        .distinct()
    )
    references_by_role = summarize(
        count_key_references(store, ROLES).groupBy(F.col("key").alias("dni")),
        **{f"as_{role}": f"sum(IF(parent = '{role}', n_rows, 0))" for role in ROLES},
    )
    n_references_expr = " + ".join(
        f"IF(es_{role}, coalesce(as_{role}, 0), 0)" for role in ROLES
    )
    with_counts = with_sql_columns(
        requested_ids.join(people, "dni", "left").join(
            references_by_role, "dni", "left"
        ),
        n_references=n_references_expr,
    )
    n_roles_expr = " + ".join(f"INT(es_{role})" for role in ROLES)
    return prepare_lookup(
        with_sql_columns(
            with_counts, outcome=_outcome_expr("es_empleado IS NOT NULL")
        ).selectExpr(
            "dni",
            "outcome",
            "n_references",
            f"IF(outcome = 'deleted', {n_roles_expr}, 0) AS n_roles_removed",
        )
    )


def _outcome_expr(exists_expr: str) -> str:
    return f"IF({exists_expr}, IF(n_references > 0, 'blocked', 'deleted'), 'not_found')"


def _delete_targets(staged_store: StagedStore, targets: DataFrame) -> None:
    """Delete ``targets`` from whichever tables hold them in this store."""
    parents = {parent for (parent,) in targets.select("parent").distinct().collect()}

    def select_keys(parent: str, key_expr: str = "key") -> DataFrame:
        return targets.where(f"parent = '{parent}'").selectExpr(key_expr)

    for parent in sorted(parents):
        if parent in _ID_KEYED_PARENTS:
            column, *tables = _ID_KEYED_PARENTS[parent]
            staged_store.delete(
                tables, column, select_keys(parent, "try_cast(key AS BIGINT)")
            )
        elif parent not in ROLES:
            name_expr = f"IF(list_name = '{parent}', {trim_whitespace('nombre')}, NULL)"
            staged_store.delete([parent], "nombre", select_keys(parent))
            staged_store.delete(["name_lists"], name_expr, select_keys(parent))
        elif has_role_tables(staged_store):
            staged_store.delete([parent], "dni", select_keys(parent))
        else:
            flags = {f"es_{parent}": "false"}
            flags |= {"es_encargado": "BOOLEAN(NULL)"} if parent == "empleado" else {}
            staged_store.update(
                "usuario", with_sql_columns(select_keys(parent, "key AS dni"), **flags)
            )

"""Key updates that cascade to every row referencing the key.

A batch is validated against the stored keys and applied as one simultaneous mapping, so changes
never chain. In ``strict`` mode, ``RejectedRequestsError`` is raised before any write if a request
is rejected.
"""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame

from scoopflow.functions.sql import with_sql_columns, literals, summarize
from scoopflow.model import ROLES, RuleViolation
from scoopflow.operators.balance import prepare_lookup, prepare_filtered_lookup
from scoopflow.plans.integrity.constraints import find_duplicate_keys
from scoopflow.plans.integrity.foreign_keys import (
    FOREIGN_KEYS,
    count_key_references,
    parent_keys,
)
from scoopflow.plans.maintenance.refusals import (
    raise_if_rejected,
    get_rejected_requests,
)
from scoopflow.plans.people import read_people
from scoopflow.sources.edits import StagedStore, editing
from scoopflow.sources.store import Store
from scoopflow.sources.tables import OrderIds
from scoopflow.workspace import materialize

# Maps each request kind to its parent table and id column.
ID_KINDS = {
    "rekey_order": ("pedido", "id_pedido"),
    "rekey_product": ("producto", "id_producto"),
    "rekey_branch": ("sucursal", "id_suc"),
}

# Optional tables that hold an id without a declared foreign key.
_OTHER_TABLES_BY_ID = {
    "id_pedido": ("order_sources", "judged_changes"),
    "id_producto": ("product_catalog",),
}

_EXPLODE_OLD_AND_NEW_KEYS = "explode(array(old_key, new_key))"
_DNI_REFERENCE_COLUMNS = {
    "n_issued": "pedido.dni_empleado",
    "n_approved": "pedido.dni_admin",
    "n_supplied": "entrega.dni_proveedor",
    "n_received": "entrega.dni_empleado",
}


def rekey_people(
    store: Store | StagedStore, requests: DataFrame, strict: bool = False
) -> DataFrame:
    """Cascade dni changes to roles, orders and deliveries; count updated references per request."""
    rekey_requests = requests.where("kind = 'rekey_person'")
    evaluated = _validate_rekeys(
        rekey_requests.selectExpr(
            "request_id", "kind", "dni AS old_key", "new_dni AS new_key"
        ),
        store["usuario"].selectExpr("'rekey_person' AS kind", "dni AS key"),
    )
    if strict:
        raise_if_rejected(get_rejected_requests(evaluated, requests))
    applied = evaluated.where("outcome = 'applied'")
    columns = [(table, "dni") for table in ("usuario", *ROLES) if table in store]
    columns += [(fk.table, fk.column) for fk in FOREIGN_KEYS if fk.parent in ROLES]
    role_exprs = ", ".join(f"IF(es_{role}, '{role}', NULL)" for role in ROLES)
    person_roles = read_people(store).selectExpr(
        "dni AS old_key", f"explode(array({role_exprs})) AS parent"
    )
    reference_counts = count_key_references(store, ROLES).withColumnRenamed(
        "key", "old_key"
    )
    with editing(store) as staged:
        if staged.remap(columns, applied.select("old_key", "new_key")):
            changes = applied.join(person_roles, "old_key")
            staged.checks.append(partial(_require_unique_dni, applied))
            staged.checks.append(partial(_require_no_new_orphans, ROLES, changes, None))
    update_counts = summarize(
        reference_counts.join(applied, "old_key").groupBy("request_id"),
        **{
            name: f"sum(IF(child_column = '{column}', n_rows, 0))"
            for name, column in _DNI_REFERENCE_COLUMNS.items()
        },
    )
    return (
        evaluated.select("request_id", "outcome")
        .join(update_counts, "request_id", "left")
        .fillna(0)
    )


def rekey_ids(
    store: Store | StagedStore, requests: DataFrame, strict: bool = False
) -> DataFrame:
    """Cascade order, product and branch id changes; count the updated child rows per request."""

    def case_by_kind(template: str) -> str:
        when_clauses = (
            f"WHEN '{kind}' THEN {template.format(parent=parent, column=column)}"
            for kind, (parent, column) in ID_KINDS.items()
        )
        return f"CASE kind {' '.join(when_clauses)} END"

    rekey_requests = requests.where(f"kind IN ({literals(ID_KINDS)})").selectExpr(
        "request_id",
        "kind",
        f"{case_by_kind('{column}')} AS old_key",
        f"{case_by_kind('new_{column}')} AS new_key",
    )
    orders = OrderIds(
        with_sql_columns(
            rekey_requests.where("kind = 'rekey_order'"),
            id_pedido=_EXPLODE_OLD_AND_NEW_KEYS,
        )
    )
    existing_keys = [
        parent_keys(store, parent, orders).selectExpr(f"'{kind}' AS kind", "key")
        for kind, (parent, _) in ID_KINDS.items()
    ]
    evaluated = _validate_rekeys(rekey_requests, reduce(DataFrame.union, existing_keys))
    if strict:
        raise_if_rejected(get_rejected_requests(evaluated, requests))
    applied = evaluated.where("outcome = 'applied'")

    reference_counts = count_key_references(
        store, [parent for parent, _ in ID_KINDS.values()], among=orders
    )
    changes = with_sql_columns(
        applied, parent=case_by_kind("'{parent}'"), key="STRING(old_key)"
    )
    with editing(store) as staged:
        for kind, (parent, column) in ID_KINDS.items():
            tables = [parent, *(fk.table for fk in FOREIGN_KEYS if fk.parent == parent)]
            tables += _OTHER_TABLES_BY_ID.get(column, ())
            mapping = applied.where(f"kind = '{kind}'").select("old_key", "new_key")
            if staged.remap([(table, column) for table in tables], mapping):
                staged.checks.append(
                    partial(_require_no_new_orphans, [parent], changes, orders)
                )
    update_counts = summarize(
        reference_counts.join(changes, ["parent", "key"]).groupBy("request_id"),
        n_children="sum(n_rows)",
    )
    report = evaluated.select("request_id", "kind", "outcome")
    return report.join(update_counts, "request_id", "left").fillna(0)


def _validate_rekeys(requests: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Add ``outcome``. If valid requests share an old or a new key, only the first is applied."""
    sides = ("old", "new")
    existing_keys = prepare_filtered_lookup(
        existing_keys,
        with_sql_columns(requests, key=_EXPLODE_OLD_AND_NEW_KEYS),
        ["kind", "key"],
    )
    for side in sides:
        key_lookup = existing_keys.selectExpr(
            "kind", f"key AS {side}_key", f"true AS {side}_stored"
        )
        requests = requests.join(key_lookup, ["kind", f"{side}_key"], "left")
    rejection_expr = """CASE
        WHEN old_stored IS NULL THEN 'unknown_key'
        WHEN new_key IS NULL THEN 'missing_value'
        WHEN new_stored THEN 'key_taken'
    END"""
    evaluated = materialize(with_sql_columns(requests, refusal=rejection_expr))
    # A valid request's old key exists and its new key does not, so one lookup serves both joins.
    requested_keys = with_sql_columns(
        evaluated.where("refusal IS NULL"), key=_EXPLODE_OLD_AND_NEW_KEYS
    )
    first_requests = prepare_lookup(
        summarize(
            requested_keys.groupBy("kind", "key"), first_request="min(request_id)"
        )
    )
    for side in sides:
        first_request_lookup = first_requests.toDF(
            "kind", f"{side}_key", f"{side}_first"
        )
        evaluated = evaluated.join(
            first_request_lookup, ["kind", f"{side}_key"], "left"
        )
    has_conflict = "least(old_first, new_first) < request_id"
    outcome_expr = f"coalesce(refusal, IF({has_conflict}, 'conflict', 'applied'))"
    return prepare_lookup(
        evaluated.selectExpr(
            "request_id", "kind", "old_key", "new_key", f"{outcome_expr} AS outcome"
        )
    )


def _require_unique_dni(changes: DataFrame, written: Store) -> None:
    rekeyed_users = written["usuario"].join(
        changes.selectExpr("new_key AS dni"), "dni", "left_semi"
    )
    if not find_duplicate_keys(rekeyed_users, ["dni"]).isEmpty():
        raise RuleViolation("the key changes would give two people one dni")


def _require_no_new_orphans(
    parents: Collection[str],
    changes: DataFrame,
    orders: OrderIds | None,
    written: Store,
) -> None:
    """Raise if an old or new key in ``changes`` is referenced but has no ``parent`` table row."""
    keys = changes.selectExpr(
        "parent", "explode(array(STRING(old_key), STRING(new_key))) AS key"
    )
    orphans = count_key_references(written, parents, orphans=True, among=orders)
    if orphan := orphans.join(keys, ["parent", "key"], "left_semi").first():
        raise RuleViolation(
            f"the key changes would orphan {orphan.key} in {orphan.child_column}"
        )

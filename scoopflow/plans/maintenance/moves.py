"""Move orders and people between branches, applying requests in order.

A request's validity does not depend on earlier requests, so a row's value at any point is that of
the latest valid request before it. In ``strict`` mode, ``RejectedRequestsError`` is raised before
any write if a request is rejected.
"""

from pyspark.sql import DataFrame

from scoopflow.functions.sql import with_sql_columns, summarize
from scoopflow.operators.balance import prepare_lookup, prepare_filtered_lookup
from scoopflow.operators.ordered import previous_value
from scoopflow.plans.maintenance.refusals import (
    raise_if_rejected,
    get_rejected_requests,
)
from scoopflow.plans.people import (
    ACTIVE_ADMIN,
    ACTIVE_MANAGER,
    head_office,
    read_people,
)
from scoopflow.sources.edits import StagedStore, editing
from scoopflow.sources.store import Store
from scoopflow.sources.tables import OrderIds
from scoopflow.workspace import materialize, materialize_with_metrics


def reassign(
    store: Store | StagedStore, requests: DataFrame, strict: bool = False
) -> DataFrame:
    """Update orders' branch and issuer, enforcing the role rules; return each request's outcome."""
    requests = requests.where("kind = 'reassign_order'")
    orders = store.of_orders("pedido", OrderIds(requests))
    people = read_people(store)
    managers = people.where(ACTIVE_MANAGER).selectExpr(
        "dni AS new_dni", "id_suc AS new_id_suc", "true AS manages"
    )
    admins = people.where(ACTIVE_ADMIN).selectExpr(
        "dni AS dni_admin", "true AS is_admin"
    )
    current_values = orders.selectExpr(
        "id_pedido", "dni_admin", "struct(id_suc, dni_empleado) AS stored"
    )
    enriched = (
        _with_branch(requests, store)
        .join(prepare_lookup(current_values), "id_pedido", "left")
        .join(managers, ["new_dni", "new_id_suc"], "left")
        .join(admins, "dni_admin", "left")
    )
    rejection_expr = """CASE
        WHEN stored IS NULL THEN 'unknown_order'
        WHEN new_dni IS NOT NULL AND manages IS NULL THEN 'bad_issuer'
        WHEN dni_admin IS NOT NULL AND is_admin IS NULL THEN 'bad_admin'
        WHEN new_dni IS NULL THEN 'missing_value'
        WHEN known_branch IS NULL THEN 'unknown_branch'
    END"""
    new_value_expr = "struct(new_id_suc AS id_suc, new_dni AS dni_empleado)"
    evaluated = with_sql_columns(
        _evaluate_in_order(enriched, "id_pedido", new_value_expr, rejection_expr),
        outcome="coalesce(refusal, 'applied')",
    )
    if strict:
        raise_if_rejected(
            get_rejected_requests(evaluated.select("request_id", "outcome"), requests)
        )
    rejected = evaluated.where("refusal IS NOT NULL")
    with editing(store) as staged:
        staged.update("pedido", _final_values(evaluated, "id_pedido"))
        _quarantine_requests(staged, "rejected_reassignments", rejected, "id_pedido")
    return evaluated.selectExpr(
        "request_id",
        "outcome",
        "after.id_suc AS id_suc_after",
        "after.dni_empleado AS dni_empleado_after",
    )


def transfer(
    store: Store | StagedStore, requests: DataFrame, strict: bool = False
) -> DataFrame:
    """Transfer people, keeping admins and suppliers at head office; return each request's outcome."""
    current_values = read_people(store).selectExpr(
        "dni", "es_administrador", "es_proveedor", "struct(id_suc) AS stored"
    )
    requests = requests.where("kind = 'transfer_person'")
    enriched = (
        _with_branch(requests, store)
        .join(prepare_filtered_lookup(current_values, requests, ["dni"]), "dni", "left")
        .withColumn("office", head_office(store["sucursal"]))
    )
    rejection_expr = """CASE
        WHEN stored IS NULL THEN 'unknown_person'
        WHEN es_administrador AND (new_id_suc = office) IS NOT TRUE THEN 'admin_must_stay'
        WHEN es_proveedor AND (new_id_suc = office) IS NOT TRUE THEN 'supplier_must_stay'
        WHEN new_id_suc IS NOT NULL AND known_branch IS NULL THEN 'unknown_branch'
    END"""
    evaluated = with_sql_columns(
        _evaluate_in_order(
            enriched, "dni", "struct(new_id_suc AS id_suc)", rejection_expr
        ),
        outcome="IF(before = wanted, 'unchanged', coalesce(refusal, 'moved'))",
    )
    if strict:
        raise_if_rejected(
            get_rejected_requests(evaluated.select("request_id", "outcome"), requests)
        )
    rejected = evaluated.where("outcome NOT IN ('moved', 'unchanged')")
    with editing(store) as staged:
        staged.update("usuario", _final_values(evaluated, "dni"))
        _quarantine_requests(staged, "rejected_transfers", rejected, "dni")
    return evaluated.selectExpr("request_id", "outcome", "after.id_suc AS id_suc_after")


def _with_branch(requests: DataFrame, store: Store | StagedStore) -> DataFrame:
    branches = store["sucursal"].selectExpr(
        "id_suc AS new_id_suc", "true AS known_branch"
    )
    return requests.join(branches, "new_id_suc", "left")


def _evaluate_in_order(
    requests: DataFrame, key: str, new_value_expr: str, rejection_expr: str
) -> DataFrame:
    """Return each request's ``refusal`` reason and its row's values ``before`` and ``after`` it."""
    evaluated = requests.selectExpr(
        "request_id",
        key,
        "stored",
        f"{new_value_expr} AS wanted",
        f"{rejection_expr} AS refusal",
    )
    accepted_value_expr = "IF(refusal IS NULL, wanted, NULL)"
    with_previous = previous_value(
        materialize(evaluated), [key], ["request_id"], accepted_value_expr, "earlier"
    )
    return with_sql_columns(
        with_previous,
        before="coalesce(earlier, stored)",
        after=f"coalesce({accepted_value_expr}, earlier, stored)",
    )


def _final_values(evaluated: DataFrame, key: str) -> DataFrame:
    accepted_by_key = evaluated.where("refusal IS NULL").groupBy(key)
    return summarize(accepted_by_key, final="max_by(wanted, request_id)").select(
        key, "final.*"
    )


def _quarantine_requests(
    staged: StagedStore, table: str, rejected: DataFrame, key: str
) -> None:
    """Append rejected requests to ``table``, skipping those already recorded by earlier runs."""
    rejections = rejected.selectExpr("request_id", key, "outcome AS reason")
    if table in staged:
        rejections = rejections.subtract(staged[table])
    rejections, metrics = materialize_with_metrics(rejections, n_new="count(*)")
    if metrics["n_new"]:
        staged.insert(table, rejections)

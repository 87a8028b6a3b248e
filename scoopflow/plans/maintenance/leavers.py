"""Deactivate departing people who cannot be deleted because past orders reference them."""

from pyspark.sql import DataFrame

from scoopflow.functions.sql import with_sql_columns, summarize
from scoopflow.plans.integrity.roles import find_order_role_violations
from scoopflow.plans.maintenance.deletes import evaluate_person_deletes
from scoopflow.plans.people import ACTIVE_MANAGER, read_people
from scoopflow.sources.store import Store

_IS_OPEN = "estado IN ('emitido', 'aprobado', 'preparado')"


def deactivate(store: Store, requests: DataFrame) -> DataFrame:
    """Deactivate each person whose delete request is blocked, and report the impact.

    ``n_stranded`` counts their open orders that satisfied the role rules before deactivation.
    ``branch_unmanaged`` is true if the branch they managed has no active manager left.
    """
    people = read_people(store)
    users = store["usuario"]
    blocked = evaluate_person_deletes(store, requests).where("outcome = 'blocked'")
    leavers = blocked.selectExpr("dni", "true AS leaves")
    updated = with_sql_columns(
        users.join(leavers, "dni", "left"), activo="IF(leaves, false, activo)"
    )
    store.commit(replace={"usuario": updated.select(users.columns)})

    open_orders = store["pedido"].where(_IS_OPEN)
    valid_orders = open_orders.join(
        find_order_role_violations(open_orders, people), "id_pedido", "left_anti"
    )
    referenced_dnis = valid_orders.selectExpr(
        "explode(array_distinct(array(dni_empleado, dni_admin))) AS dni"
    )
    open_order_counts = summarize(referenced_dnis.groupBy("dni"), n_stranded="count(*)")
    manager_counts = read_people(store).where(ACTIVE_MANAGER).groupBy("id_suc").count()
    return (
        people.join(leavers, "dni")
        .join(open_order_counts, "dni", "left")
        .join(manager_counts, "id_suc", "left")
        .selectExpr(
            "dni",
            "id_suc",
            "IF(activo, 'deactivated', 'already_inactive') AS outcome",
            "coalesce(n_stranded, 0) AS n_stranded",
            f"{ACTIVE_MANAGER} AND id_suc IS NOT NULL AND count IS NULL AS branch_unmanaged",
        )
    )

"""Backfill delivery records for orders that are marked as delivered but have none."""

from datetime import datetime

from pyspark.sql import DataFrame

from scoopflow.functions.sql import literal
from scoopflow.operators.balance import prepare_lookup
from scoopflow.plans.people import (
    default_staff_by_branch,
    default_supplier,
    placeholder_supplier_snapshot,
    read_people,
)
from scoopflow.sources.store import Store
from scoopflow.workspace import materialize


def backfill(store: Store, now: datetime) -> DataFrame:
    """Create the missing deliveries, timestamped ``now``, and return the ``outcome`` per order.

    Orders whose branch has no active employee are skipped and reported as ``no_receiver``.
    """
    people = read_people(store)
    delivered = store["pedido"].where("estado = 'entregado'")
    missing_delivery = delivered.join(
        store.read_or_empty("entrega"), "id_pedido", "left_anti"
    )
    with_staff = missing_delivery.join(
        prepare_lookup(default_staff_by_branch(people)), "id_suc", "left"
    )
    outcomes = materialize(
        with_staff.withColumn("supplier", default_supplier(people)).selectExpr(
            "id_pedido",
            "IF(employee IS NULL, 'no_receiver', 'created') AS outcome",
            "IF(employee IS NULL, NULL, supplier) AS dni_proveedor",
            "employee AS dni_empleado",
            f"IF(employee IS NULL, NULL, {literal(now)}) AS fecha_recepcion",
        )
    )
    new_deliveries = outcomes.where("outcome = 'created'").drop("outcome")
    store.commit(
        append={"entrega": new_deliveries}, replace=placeholder_supplier_snapshot(store)
    )
    return outcomes

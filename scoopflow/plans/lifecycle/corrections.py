"""Correct recorded deliveries, using the same validation rules as for new deliveries.

A delivery only ever moves an order from approved to delivered, and both statuses accept
deliveries. Each request can therefore be validated independently of earlier ones. At any point,
the effective delivery comes from the latest valid request, falling back to the stored delivery.
"""

from pyspark.sql import DataFrame

from scoopflow.functions.sql import with_sql_columns, summarize
from scoopflow.model import RuleViolation
from scoopflow.operators.balance import prepare_filtered_lookup
from scoopflow.operators.ordered import previous_value
from scoopflow.plans.lifecycle.changes import change_events, rejections
from scoopflow.plans.lifecycle.rules import delivery_outcome
from scoopflow.plans.people import read_people
from scoopflow.sources.edits import editing
from scoopflow.sources.store import Store
from scoopflow.sources.tables import OrderIds
from scoopflow.workspace import materialize, materialize_with_metrics


def apply_corrections(
    store: Store, changes: DataFrame, strict: bool = False
) -> DataFrame:
    """Upsert deliveries, treating a request as a correction if its order already has a delivery.

    Returns each correction's ``outcome`` and the resulting values. Rejected corrections go to
    ``rejected_corrections``, or fail a ``strict`` run before anything is written. Previously
    processed requests are skipped, except those that ``apply_changes`` marked as duplicates.
    """
    order_ids = OrderIds(requests := changes.where("kind = 'entrega'"))
    orders = store.of_orders("pedido", order_ids)
    deliveries = store.of_orders("entrega", order_ids)
    if "judged_changes" in store:
        processed = store["judged_changes"].where("outcome <> 'duplicate'")
        requests = requests.join(processed, "seq", "left_anti")
    outcomes, metrics = materialize_with_metrics(
        _validate_corrections(requests, orders, deliveries, read_people(store)),
        n_rejected="count_if(is_correction AND outcome <> 'applied')",
    )
    if strict and metrics["n_rejected"]:
        raise RuleViolation(
            f"{metrics['n_rejected']} corrections break the delivery rules"
        )

    applied_by_order = outcomes.where("outcome = 'applied'").groupBy("id_pedido")
    latest = materialize(summarize(applied_by_order, final="max_by(after, seq)"))
    with editing(store) as staged_store:
        staged_store.update(
            "pedido", latest.selectExpr("id_pedido", "'entregado' AS estado")
        )
        staged_store.delete(["entrega"], "id_pedido", latest.select("id_pedido"))
        staged_store.insert("entrega", latest.select("id_pedido", "final.*"))
        staged_store.insert(
            "judged_changes", outcomes.select("seq", "id_pedido", "outcome")
        )
        staged_store.insert(
            "rejected_changes", rejections(outcomes.where("NOT is_correction"))
        )
        staged_store.insert(
            "rejected_corrections", rejections(outcomes.where("is_correction"))
        )
    return outcomes.where("is_correction").selectExpr(
        "seq",
        "id_pedido",
        "IF(outcome = 'applied', 'corrected', outcome) AS outcome",
        *(
            f"after.{name} AS {name}_after"
            for name in outcomes.schema["after"].dataType.names
        ),
        "estado_after",
    )


def _validate_corrections(
    requests: DataFrame, orders: DataFrame, deliveries: DataFrame, people: DataFrame
) -> DataFrame:
    events = change_events(requests, people)
    for lookup in (
        orders.selectExpr("id_pedido", "id_suc", "struct(estado) AS start"),
        deliveries.selectExpr("id_pedido", "struct(* EXCEPT (id_pedido)) AS stored"),
    ):
        events = events.join(
            prepare_filtered_lookup(lookup, requests, ["id_pedido"]),
            "id_pedido",
            "left",
        )
    delivery_expr = "struct(event.dni_proveedor, event.dni_empleado, event.changed_at AS fecha_recepcion)"
    validated = with_sql_columns(
        events, outcome=delivery_outcome("start.estado", "false")
    ).selectExpr(
        *("seq", "id_pedido", "event.kind", "event.changed_at"),
        *("outcome", "start.estado", "stored"),
        f"IF(outcome = 'applied', {delivery_expr}, NULL) AS granted",
    )
    return with_sql_columns(
        previous_value(
            materialize(validated), ["id_pedido"], ["seq"], "granted", "earlier"
        ),
        is_correction="coalesce(earlier, stored) IS NOT NULL",
        after="coalesce(granted, earlier, stored)",
        estado_after="IF(coalesce(granted, earlier) IS NULL, estado, 'entregado')",
    ).drop("stored", "granted", "earlier", "estado")

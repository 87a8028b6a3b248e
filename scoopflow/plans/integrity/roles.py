"""Role checks for order issuers, approvers and receivers, and for head office membership."""

from pyspark.sql import DataFrame

from scoopflow.functions.sql import with_sql_columns
from scoopflow.plans.people import ACTIVE_EMPLOYEE, head_office


def find_order_role_violations(orders_df: DataFrame, people_df: DataFrame) -> DataFrame:
    """Return orders with an ineligible issuer or signer.

    The issuer must be an active manager of the order's branch. The signer, if any, must be an
    active administrator.
    """
    issuers_df = people_df.selectExpr(
        "dni AS dni_empleado",
        "id_suc AS issuer_branch",
        f"{_eligibility_expr('es_empleado AND es_encargado')} AS issuer",
    )
    admins_df = people_df.selectExpr(
        "dni AS dni_admin", f"{_eligibility_expr('es_administrador')} AS admin"
    )
    validated_df = with_sql_columns(
        orders_df.join(issuers_df, "dni_empleado", "left").join(
            admins_df, "dni_admin", "left"
        ),
        issuer="""CASE
            WHEN dni_empleado IS NULL THEN 'missing'
            WHEN issuer = 'ok' AND (issuer_branch = id_suc) IS NOT TRUE THEN 'wrong_branch'
            ELSE coalesce(issuer, 'unknown_person')
        END""",
        admin="IF(dni_admin IS NULL, 'ok', coalesce(admin, 'unknown_person'))",
    )
    return validated_df.where("issuer <> 'ok' OR admin <> 'ok'").selectExpr(
        "id_pedido",
        "IF(issuer = 'ok', 'bad_admin', 'bad_issuer') AS outcome",
        "IF(issuer = 'ok', dni_admin, dni_empleado) AS dni",
        "IF(issuer = 'ok', admin, issuer) AS detail",
    )


def find_delivery_violations(
    deliveries_df: DataFrame, orders_df: DataFrame, people_df: DataFrame
) -> DataFrame:
    """Return deliveries with an ineligible receiver or an unknown or cancelled order."""
    receivers_df = people_df.selectExpr(
        "dni AS dni_empleado",
        "id_suc AS receiver_branch",
        f"{ACTIVE_EMPLOYEE} AND id_suc IS NOT NULL AS may_receive",
    )
    order_lookup_df = orders_df.selectExpr(
        "id_pedido", "estado", "id_suc AS order_branch", "true AS known"
    )
    outcome_expr = """CASE
        WHEN dni_empleado IS NOT NULL AND may_receive IS NOT TRUE THEN 'receiver_not_active'
        WHEN dni_empleado IS NOT NULL AND NOT receiver_branch <=> order_branch THEN 'wrong_branch'
        WHEN known IS NULL THEN 'unknown_order'
        WHEN estado = 'cancelado' THEN 'order_cancelled'
    END"""
    return (
        deliveries_df.join(receivers_df, "dni_empleado", "left")
        .join(order_lookup_df, "id_pedido", "left")
        .selectExpr(
            "id_pedido", f"{outcome_expr} AS outcome", "order_branch", "receiver_branch"
        )
        .where("outcome IS NOT NULL")
    )


def head_office_role_report(people_df: DataFrame, branches_df: DataFrame) -> DataFrame:
    """Return one row per administrator or supplier role, with the person's head office status."""
    roles_expr = """array(
        IF(es_administrador, 'administrador', NULL), IF(es_proveedor, 'proveedor', NULL))"""
    outcome_expr = """CASE
        WHEN office IS NULL THEN 'no_head_office'
        WHEN id_suc = office THEN 'ok'
        ELSE 'not_head_office'
    END"""
    admins_and_suppliers_df = people_df.where("es_administrador OR es_proveedor")
    return admins_and_suppliers_df.withColumn(
        "office", head_office(branches_df)
    ).selectExpr(
        "dni",
        f"explode(array_compact({roles_expr})) AS role",
        "id_suc",
        f"{outcome_expr} AS outcome",
    )


def _eligibility_expr(role_condition: str) -> str:
    return f"""CASE
        WHEN ({role_condition}) IS NOT TRUE THEN 'wrong_role'
        WHEN activo IS NOT TRUE THEN 'inactive'
        ELSE 'ok'
    END"""

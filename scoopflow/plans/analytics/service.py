"""Branch service-level metrics and staff activity reports."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from scoopflow.functions.dates import hours_between
from scoopflow.functions.sql import with_sql_columns, literal, summarize
from scoopflow.operators.balance import prepare_lookup
from scoopflow.operators.ordered import running_total
from scoopflow.plans.analytics.lines import ISSUE_MONTH, NOT_CANCELLED
from scoopflow.workspace import materialize

# The relative rank error of the lead-time percentiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def with_lead_time(orders_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Add ``dni_proveedor``, ``fecha_recepcion`` and the ``hours`` from issue to receipt.

    ``hours`` is null if the receipt is missing or predates the issue time.
    """
    joined_df = orders_df.join(deliveries_df.drop("dni_empleado"), "id_pedido", "left")
    hours_expr = hours_between("fecha_emision", "fecha_recepcion")
    return with_sql_columns(
        joined_df, hours=f"IF(fecha_recepcion >= fecha_emision, {hours_expr}, NULL)"
    )


def monthly_service_metrics(
    orders_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Count cancelled and delivered orders per branch and month, with exact lead-time statistics."""
    group_cols = ["id_suc", "month"]
    valid_orders_df = orders_df.where(
        "id_suc IS NOT NULL AND fecha_emision IS NOT NULL"
    )
    lead_times_df = with_sql_columns(
        with_lead_time(valid_orders_df, deliveries_df), month=ISSUE_MONTH
    )
    counts_df = materialize(
        summarize(
            lead_times_df.groupBy(*group_cols, "hours"),
            n="count(*)",
            n_cancelled="count_if(estado = 'cancelado')",
            n_delivered="count_if(estado = 'entregado')",
        )
    )
    totals_df = prepare_lookup(
        summarize(
            counts_df.groupBy(group_cols),
            n_orders="sum(n)",
            n_cancelled="sum(n_cancelled)",
            n_delivered="sum(n_delivered)",
            n_timed="sum(IF(hours IS NULL, 0, n))",
            mean_hours="try_divide(sum(hours * n), sum(IF(hours IS NULL, 0, n)))",
        )
    )
    cumulative_df = running_total(
        counts_df.where("hours IS NOT NULL"), group_cols, ["hours"], "n", "up_to"
    )
    quantiles_df = summarize(
        cumulative_df.join(
            totals_df.select(*group_cols, "n_timed"), group_cols
        ).groupBy(group_cols),
        median_hours="min(hours) FILTER (WHERE 2 * up_to >= n_timed)",
        p90_hours="min(hours) FILTER (WHERE 10 * up_to >= 9 * n_timed)",
    )
    return totals_df.join(quantiles_df, group_cols, "left")


def supplier_lead_times(orders_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 lead time per supplier using mergeable sketches."""
    lead_times_df = with_lead_time(orders_df, deliveries_df).where(
        "hours IS NOT NULL AND dni_proveedor IS NOT NULL"
    )
    percentiles_df = summarize(
        lead_times_df.groupBy("dni_proveedor"),
        n_deliveries="count(*)",
        hours=f"approx_percentile(hours, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
    )
    percentile_exprs = [
        f"hours[{index}] AS p{percentile}_hours"
        for index, percentile in enumerate((50, 90, 99))
    ]
    return percentiles_df.selectExpr("dni_proveedor", "n_deliveries", *percentile_exprs)


def daily_backlog(
    orders_df: DataFrame,
    deliveries_df: DataFrame,
    branches_df: DataFrame,
    first_day: date,
    last_day: date,
    grace_days: int = 7,
) -> DataFrame:
    """Count each branch's open and overdue orders at the end of each day.

    An order emits +1 when it opens or becomes overdue and -1 when it is received. A cumulative sum
    of the daily deltas gives the backlog without exploding each order into one row per day.
    """
    valid_orders_df = with_lead_time(
        orders_df.where(NOT_CANCELLED), deliveries_df
    ).where(
        "fecha_emision IS NOT NULL AND NOT (estado <=> 'entregado' AND fecha_recepcion IS NULL)"
    )
    intervals_df = valid_orders_df.selectExpr(
        "id_suc", "DATE(fecha_emision) AS opened", "DATE(fecha_recepcion) AS closed"
    )
    overdue_from = f"date_add(opened, {grace_days + 1})"
    deltas_df = intervals_df.where("closed IS NULL OR closed > opened").selectExpr(
        "id_suc",
        f"""stack(3,
            opened, 1, 0,
            {overdue_from}, 0, INT(closed IS NULL OR closed > {overdue_from}),
            closed, -1, -INT(closed > {overdue_from})) AS (day, open_step, overdue_step)""",
    )
    first_day_sql = literal(first_day)
    last_day_sql = literal(last_day)
    deltas_df = with_sql_columns(
        deltas_df.where(f"day <= {last_day_sql}"), day=f"greatest(day, {first_day_sql})"
    )
    daily_deltas_df = summarize(
        deltas_df.groupBy("id_suc", "day"),
        open_step="sum(open_step)",
        overdue_step="sum(overdue_step)",
    )
    calendar_df = branches_df.selectExpr(
        "id_suc", f"explode(sequence({first_day_sql}, {last_day_sql})) AS day"
    )
    cumulative_window = "OVER (PARTITION BY id_suc ORDER BY day)"
    return calendar_df.join(daily_deltas_df, ["id_suc", "day"], "left").selectExpr(
        "id_suc",
        "day",
        f"sum(coalesce(open_step, 0)) {cumulative_window} AS n_open",
        f"sum(coalesce(overdue_step, 0)) {cumulative_window} AS n_overdue",
    )


def summarize_activity(
    people_df: DataFrame,
    orders_df: DataFrame,
    deliveries_df: DataFrame,
    idle_since: datetime,
) -> DataFrame:
    """Count the orders each person issued, signed, supplied and received, and flag idle people."""
    order_events_expr = (
        "stack(2, 'issued', dni_empleado, 'signed', dni_admin) AS (deed, dni)"
    )
    delivery_events_expr = (
        "stack(2, 'supplied', dni_proveedor, 'received', dni_empleado)"
    )
    events_df = orders_df.selectExpr(
        "fecha_emision AS done_at", order_events_expr
    ).union(deliveries_df.selectExpr("fecha_recepcion", delivery_events_expr))
    count_exprs = {
        f"n_{event_type}": f"count_if(deed = '{event_type}')"
        for event_type in ("issued", "signed", "supplied", "received")
    }
    totals_df = summarize(
        events_df.groupBy("dni"), **count_exprs, last_activity="max(done_at)"
    )
    idle_expr = (
        f"activo IS TRUE AND (last_activity >= {literal(idle_since)}) IS NOT TRUE"
    )
    activity_df = people_df.join(totals_df, "dni", "left").fillna(0, list(count_exprs))
    return activity_df.selectExpr(*totals_df.columns, f"{idle_expr} AS idle")

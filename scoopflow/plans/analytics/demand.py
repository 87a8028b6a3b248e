"""Branch demand reports: totals, rankings, trends and outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoopflow.functions.sql import with_sql_columns, summarize
from scoopflow.operators.balance import prepare_lookup
from scoopflow.plans.analytics.lines import (
    ISSUE_MONTH,
    ISSUE_WEEK,
    NOT_CANCELLED,
    branch_demand,
    product_units,
    filter_valid_lines,
)
from scoopflow.plans.products import deduplicate_products
from scoopflow.workspace import materialize

_OPEN_STATUS_BY_COLUMN = {
    "units_issued": "emitido",
    "units_approved": "aprobado",
    "units_prepared": "preparado",
}


def outstanding_units(
    orders_df: DataFrame,
    lines_df: DataFrame,
    deliveries_df: DataFrame,
    products_df: DataFrame,
) -> DataFrame:
    """Aggregate open, undelivered orders per product.

    Returns units by status, distinct order and branch counts, and the earliest issue time.
    """
    open_orders_df = orders_df.where(
        F.col("estado").isin(*_OPEN_STATUS_BY_COLUMN.values())
    )
    undelivered_df = open_orders_df.join(deliveries_df, "id_pedido", "left_anti")
    order_lookup_df = prepare_lookup(
        undelivered_df.select("id_pedido", "id_suc", "estado", "fecha_emision")
    )
    totals_df = summarize(
        filter_valid_lines(lines_df)
        .join(order_lookup_df, "id_pedido")
        .groupBy("id_producto"),
        **{
            column: f"sum(IF(estado = '{status}', cantidad, 0))"
            for column, status in _OPEN_STATUS_BY_COLUMN.items()
        },
        n_orders="count(DISTINCT id_pedido)",
        n_branches="count(DISTINCT id_suc)",
        oldest_issue="min(fecha_emision)",
    )
    enriched_df = totals_df.join(
        deduplicate_products(products_df), "id_producto", "left"
    )
    return enriched_df.selectExpr(
        "id_producto", "nombre AS producto", *totals_df.columns[1:]
    )


def monthly_rollup(
    orders_df: DataFrame, lines_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Roll up units and distinct orders by month, category and family, marking subtotals with ``*``.

    Distinct counts in a rollup would shuffle every line once per level. Instead, the first row of
    each order, and of each category within it, is flagged so that the counts are additive.
    """
    enriched_df = filter_valid_lines(lines_df).join(
        deduplicate_products(products_df), "id_producto", "left"
    )
    order_units_df = summarize(
        enriched_df.fillna("", ["categoria", "familia"]).groupBy(
            "id_pedido", "categoria", "familia"
        ),
        units="sum(cantidad)",
    )
    valid_orders_df = orders_df.where(f"{NOT_CANCELLED} AND fecha_emision IS NOT NULL")
    lagged_df = with_sql_columns(
        order_units_df.join(
            valid_orders_df.selectExpr("id_pedido", f"{ISSUE_MONTH} AS month"),
            "id_pedido",
        ),
        previous="lag(categoria) OVER (PARTITION BY id_pedido ORDER BY categoria)",
    )
    family_totals_df = summarize(
        lagged_df.groupBy("month", "categoria", "familia"),
        units="sum(units)",
        in_family="count(*)",
        in_category="count_if(previous IS DISTINCT FROM categoria)",
        in_all="count_if(previous IS NULL)",
    )
    rollup_df = summarize(
        family_totals_df.rollup("month", "categoria", "familia"),
        level="3 - bit_count(grouping_id())",
        units="sum(units)",
        by_level="array(sum(in_all), sum(in_all), sum(in_category), sum(in_family))",
    )
    return rollup_df.selectExpr(
        "level",
        "coalesce(date_format(month, 'yyyy-MM'), '*') AS month",
        "coalesce(categoria, '*') AS categoria",
        "coalesce(familia, '*') AS familia",
        "units",
        "by_level[level] AS n_orders",
    )


def top_products(orders_df: DataFrame, lines_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by units per branch and quarter, with their share of the total."""
    demand_df = with_sql_columns(
        branch_demand(orders_df, lines_df),
        quarter="trunc(DATE(fecha_emision), 'quarter')",
    )
    totals_df = summarize(
        demand_df.groupBy("id_suc", "quarter", "id_producto"), units="sum(cantidad)"
    )
    partition_clause = "PARTITION BY id_suc, quarter"
    ranked_df = totals_df.selectExpr(
        "id_suc",
        "quarter",
        f"row_number() OVER ({partition_clause} ORDER BY units DESC, id_producto) AS position",
        "id_producto",
        "units",
        f"units / sum(units) OVER ({partition_clause}) AS share",
    )
    return ranked_df.where(f"position <= {n}")


def weekly_units(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Sum units per branch, product and ``week``. Weeks without demand are omitted."""
    demand_df = with_sql_columns(branch_demand(orders_df, lines_df), week=ISSUE_WEEK)
    return summarize(
        demand_df.groupBy("id_suc", "id_producto", "week"), units="sum(cantidad)"
    )


def weekly_trend(weekly_df: DataFrame) -> DataFrame:
    """Zero-fill missing weeks and add a four-week moving average and a 52-week lag.

    Only weeks with demand are shuffled; each is then exploded to fill the gap that follows it.
    """
    window_spec = "PARTITION BY id_suc, id_producto ORDER BY week"
    spans_df = with_sql_columns(
        weekly_df,
        n_weeks=f"coalesce(datediff(lead(week) OVER ({window_spec}), week) DIV 7, 1)",
    )
    filled_df = with_sql_columns(
        with_sql_columns(spans_df, later="explode(sequence(0, INT(n_weeks) - 1))"),
        week="date_add(week, 7 * later)",
        units="IF(later = 0, units, 0)",
    )
    lagged_sum_expr = " + ".join(
        f"lag(units, {offset}, 0L) OVER ({window_spec})" for offset in (1, 2, 3)
    )
    return filled_df.selectExpr(
        *weekly_df.columns,
        f"(units + {lagged_sum_expr}) / least(row_number() OVER ({window_spec}), 4) AS average_4w",
        f"lag(units, 52) OVER ({window_spec}) AS units_year_ago",
    )


def find_quantity_outliers(
    orders_df: DataFrame, lines_df: DataFrame, factor: float = 5, min_orders: int = 10
) -> DataFrame:
    """Return order quantities above ``factor`` times the median for their branch and product.

    The median is exact and is computed from a frequency table, without collecting orders in a list.
    """
    group_cols = ["id_suc", "id_producto"]
    order_branches_df = orders_df.where("id_suc IS NOT NULL").select(
        "id_pedido", "id_suc"
    )
    quantities_df = materialize(
        product_units(lines_df).join(order_branches_df, "id_pedido")
    )

    partition_clause = "PARTITION BY id_suc, id_producto"
    frequencies_df = with_sql_columns(
        quantities_df.groupBy(*group_cols, "units").count(),
        up_to=f"sum(count) OVER ({partition_clause} ORDER BY units)",
        n_orders=f"sum(count) OVER ({partition_clause})",
    )
    lower_median, upper_median = (
        f"min(IF(2 * up_to {op} n_orders, units, NULL))" for op in (">=", ">")
    )
    stats_df = summarize(
        frequencies_df.where(f"n_orders >= {min_orders}").groupBy(
            *group_cols, "n_orders"
        ),
        median_units=f"({lower_median} + {upper_median}) / 2",
        highest="max(units)",
    )
    outlier_groups_df = prepare_lookup(
        stats_df.where(f"highest > {factor} * median_units")
    )
    outliers_df = quantities_df.join(outlier_groups_df, group_cols).where(
        f"units > {factor} * median_units"
    )
    return outliers_df.select(
        "id_pedido", "id_producto", "id_suc", "units", "median_units", "n_orders"
    )

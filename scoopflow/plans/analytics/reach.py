"""Approximate distinct order and issuer counts per product, from mergeable monthly sketches."""

from pyspark.sql import DataFrame

from scoopflow.functions.sql import summarize
from scoopflow.plans.analytics.lines import ISSUE_MONTH, filter_valid_lines

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
SKETCH_LG_CONFIG_K = 14


def monthly_sketches(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Compute exact line counts and HLL sketches of orders and issuers per product and issue month."""
    # Hash issuer ids because HLL sketches ignore empty strings.
    dated_orders_df = orders_df.where("fecha_emision IS NOT NULL").selectExpr(
        "id_pedido",
        f"{ISSUE_MONTH} AS month",
        "IF(dni_empleado IS NULL, NULL, xxhash64(dni_empleado)) AS issuer",
    )
    return summarize(
        filter_valid_lines(lines_df)
        .join(dated_orders_df, "id_pedido")
        .groupBy("id_producto", "month"),
        n_lines="count(*)",
        orders=f"hll_sketch_agg(id_pedido, {SKETCH_LG_CONFIG_K})",
        issuers=f"hll_sketch_agg(issuer, {SKETCH_LG_CONFIG_K})",
    )


def estimate_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct counts per product for each month and for ``all``, without rescanning lines."""
    periods_df = sketches_df.selectExpr(
        "*", "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS period"
    )
    return summarize(
        periods_df.groupBy("id_producto", "period"),
        n_lines="sum(n_lines)",
        approx_orders="hll_sketch_estimate(hll_union_agg(orders))",
        approx_issuers="hll_sketch_estimate(hll_union_agg(issuers))",
    )

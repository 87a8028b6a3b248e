"""Order lines used in reports: those with a product, a positive quantity and an existing order."""

from pyspark.sql import DataFrame

from scoopflow.functions.sql import summarize

NOT_CANCELLED = "estado IS DISTINCT FROM 'cancelado'"
ISSUE_WEEK = "trunc(DATE(fecha_emision), 'week')"
ISSUE_MONTH = "trunc(DATE(fecha_emision), 'month')"


def filter_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Return lines with an order id, a product id and a positive quantity. Duplicates are kept."""
    return lines_df.where(
        "id_pedido IS NOT NULL AND id_producto IS NOT NULL AND cantidad > 0"
    )


def product_units(lines_df: DataFrame) -> DataFrame:
    """Sum the quantities of valid lines into ``units`` per order and product."""
    return summarize(
        filter_valid_lines(lines_df).groupBy("id_pedido", "id_producto"),
        units="sum(cantidad)",
    )


def branch_demand(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Join valid lines to the non-cancelled orders that have a branch and an issue date."""
    valid_orders_df = orders_df.where(
        f"{NOT_CANCELLED} AND id_suc IS NOT NULL AND fecha_emision IS NOT NULL"
    )
    return filter_valid_lines(lines_df).join(valid_orders_df, "id_pedido")


def order_baskets(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each order that has valid lines, with its distinct products as a sorted ``items`` array.

    Products are deduplicated before the shuffle, so basket size is bounded by the number of
    distinct products regardless of how many lines an order has.
    """
    items_expr = "sort_array(collect_set(id_producto))"
    baskets_df = summarize(
        filter_valid_lines(lines_df).groupBy("id_pedido"), items=items_expr
    )
    return baskets_df.join(orders_df, "id_pedido")

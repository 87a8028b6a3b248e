"""Market basket analysis of products that are ordered together."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame

from scoopflow.operators.balance import prepare_lookup
from scoopflow.operators.sets import Baskets
from scoopflow.plans.analytics.lines import order_baskets


def find_frequent_pairs(
    orders_df: DataFrame, lines_df: DataFrame, min_orders: int = 5
) -> DataFrame:
    """Return confidence and lift, in both directions, for pairs in at least ``min_orders`` baskets."""
    baskets = _build_baskets(orders_df, lines_df)
    frequent_items_df = prepare_lookup(
        baskets.item_counts().where(f"n >= {min_orders}")
    )
    pairs_df = baskets.extensions(
        frequent_items_df.selectExpr("array(item) AS itemset")
    )
    directed_pairs_df = pairs_df.where(f"n >= {min_orders}").selectExpr(
        "stack(2, itemset[0], item, item, itemset[0]) AS (id_producto, other_id)",
        "n AS n_both",
    )
    return (
        directed_pairs_df.join(
            frequent_items_df.toDF("id_producto", "n_own"), "id_producto"
        )
        .join(frequent_items_df.toDF("other_id", "n_other"), "other_id")
        .selectExpr(
            *directed_pairs_df.columns,
            "n_both / n_own AS confidence",
            f"n_both / n_own * {baskets.n_baskets} / n_other AS lift",
        )
    )


def find_frequent_itemsets(
    orders_df: DataFrame,
    lines_df: DataFrame,
    min_support: Fraction = Fraction(1, 100),
    min_orders: int = 5,
) -> DataFrame:
    """Return all itemsets of two or more products that meet ``min_support`` and ``min_orders``."""
    baskets = _build_baskets(orders_df, lines_df)
    itemsets_df = baskets.frequent_sets(
        max(min_orders, ceil(min_support * baskets.n_baskets))
    )
    return itemsets_df.selectExpr(
        "array_join(itemset, ',') AS products",
        "size(itemset) AS set_size",
        "n AS n_orders",
        f"try_divide(n, {baskets.n_baskets}) AS support",
    )


def _build_baskets(orders_df: DataFrame, lines_df: DataFrame) -> Baskets:
    return Baskets(
        order_baskets(orders_df, lines_df).withColumnRenamed("id_pedido", "basket")
    )

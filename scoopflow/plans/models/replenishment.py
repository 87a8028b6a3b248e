"""Predict the replenishment quantity from a branch's current stock.

Branches follow an order-up-to policy: stock plus requested quantity gives the target stock level.
That level is estimated per branch and product and, where data is sparse, shrunk toward the
product's level scaled by branch size. Training is a single aggregation.
"""

from datetime import date

from pyspark.sql import DataFrame

from scoopflow.functions.sql import with_sql_columns, literal, summarize
from scoopflow.operators.balance import prepare_lookup
from scoopflow.plans.models.scoring import ScoringResult, evaluate, rmse
from scoopflow.workspace import materialize_with_metrics

# Weight of the prior, in pseudo-observations, when shrinking an estimate toward a coarser one.
PRIOR_ROWS = 2


def fit_and_score_send_quantity(stock_counts: DataFrame, cutoff: date) -> ScoringResult:
    """Train on the stock counts dated before ``cutoff`` and score the rest."""
    is_train = f"fecha < {literal(cutoff)}"
    requested_filter = f"FILTER (WHERE {is_train} AND mandar > 0)"
    stock_counts, global_stats = materialize_with_metrics(
        stock_counts,
        level=f"coalesce(avg(IF({is_train} AND mandar > 0, stock + mandar, NULL)), 0)",
        mean=f"coalesce(avg(IF({is_train}, mandar, NULL)), 0)",
    )
    pair_stats = summarize(
        stock_counts.groupBy("id_suc", "producto"),
        n_asked=f"count(*) {requested_filter}",
        wanted=f"coalesce(sum(stock + mandar) {requested_filter}, 0)",
        n_learnt=f"count_if({is_train})",
        sent=f"sum(mandar) FILTER (WHERE {is_train})",
    )
    product_window = "OVER (PARTITION BY producto)"
    branch_window = "OVER (PARTITION BY id_suc)"
    prior = f"{PRIOR_ROWS} * {global_stats['level']}D"
    pair_stats = with_sql_columns(
        pair_stats,
        usual=f"(sum(wanted) {product_window} + {prior}) / (sum(n_asked) {product_window} + {PRIOR_ROWS})",
        product_mean=(
            f"coalesce(try_divide(sum(sent) {product_window}, sum(n_learnt) {product_window}), "
            f"{global_stats['mean']}D)"
        ),
    )
    branch_scale = f"try_divide(sum(wanted) {branch_window} + {prior}, sum(n_asked * usual) {branch_window} + {prior})"
    level_expr = f"(wanted + {PRIOR_ROWS} * usual * coalesce({branch_scale}, 1)) / (n_asked + {PRIOR_ROWS})"
    target_levels = prepare_lookup(
        pair_stats.selectExpr(
            "id_suc", "producto", "product_mean", f"{level_expr} AS level"
        )
    )
    holdout = stock_counts.where(f"NOT {is_train}").join(
        target_levels, ["id_suc", "producto"]
    )
    return evaluate(
        "amount to send",
        with_sql_columns(
            holdout, predicted_mandar="round(greatest(level - stock, 0), 6)"
        ),
        ["file_name", "producto", "mandar", "predicted_mandar"],
        rmse=rmse("mandar", "predicted_mandar"),
        rmse_of_product_mean=rmse("mandar", "product_mean"),
    )

"""Top-down forecast of weekly demand.

Series per branch and product are too sparse to show seasonality, so the chain-wide total is
forecast first, from the same weeks last year and year-over-year growth. It is then allocated to
products by their recent and year-ago sales, and to branches by their long-run share of each product.

For robustness to outliers, chain-wide figures are medians of weekly totals and shares are averages
of weekly shares. No week is dropped, but a single anomalous order is not mistaken for a trend.
"""

from datetime import date

from pyspark.sql import DataFrame

from scoopflow.functions.sql import with_sql_columns, literal, summarize
from scoopflow.operators.balance import prepare_lookup
from scoopflow.plans.models.scoring import ScoringResult, evaluate, rmse
from scoopflow.workspace import materialize

WEEKS_PER_YEAR = 52
RECENT_WEEKS = 8
# Last year's value for a week is smoothed over this many weeks on either side.
SEASON_RADIUS = 2

_RECENT_WINDOW = -RECENT_WEEKS, -1
_RECENT_WINDOW_LAST_YEAR = -RECENT_WEEKS - WEEKS_PER_YEAR, -1 - WEEKS_PER_YEAR
_SEASONAL_WINDOW = (
    f"step - {WEEKS_PER_YEAR + SEASON_RADIUS}",
    f"step - {WEEKS_PER_YEAR - SEASON_RADIUS}",
)
_DECAYED_SHARE = f"share * pow(0.5, -ahead / {WEEKS_PER_YEAR})"


def forecast_demand(
    weekly: DataFrame, first_week: date, n_weeks: int = 4
) -> ScoringResult:
    """Forecast ``n_weeks`` from Monday ``first_week`` for branch-product pairs with prior orders."""
    if first_week.weekday():
        raise ValueError(f"{first_week} is not a Monday")
    weeks = materialize(
        with_sql_columns(
            weekly, ahead=f"INT(datediff(week, {literal(first_week)}) DIV 7)"
        )
    )
    totals = prepare_lookup(
        summarize(weeks.where("ahead < 0").groupBy("ahead"), total="sum(units)")
    )
    weeks = with_sql_columns(weeks.join(totals, "ahead", "left"), share="units / total")
    products = _product_shares(weeks, n_weeks).join(
        _forecast_chain_totals(totals, n_weeks), "step"
    )
    actuals_exprs = ", ".join(
        _sum_between("units", step, step) for step in range(n_weeks)
    )
    pairs = summarize(
        weeks.groupBy("id_suc", "id_producto"),
        weight=f"sum({_DECAYED_SHARE})",
        last_week=_sum_between("units", -1, -1),
        actuals=f"array({actuals_exprs})",
    )
    pairs_with_history = pairs.where("weight IS NOT NULL")
    pair_steps = pairs_with_history.selectExpr(
        "*", "posexplode(actuals) AS (step, actual_units)"
    )
    forecast_expr = "chain_units * product_share * try_divide(weight, product_weight)"
    forecasts = with_sql_columns(
        pair_steps.join(prepare_lookup(products), ["id_producto", "step"]),
        week=f"date_add({literal(first_week)}, 7 * step)",
        forecast_units=f"round(coalesce({forecast_expr}, 0), 6)",
    )
    return evaluate(
        "weekly demand",
        forecasts,
        ["id_suc", "id_producto", "week", "actual_units", "forecast_units"],
        rmse=rmse("actual_units", "forecast_units"),
        rmse_of_zero=rmse("actual_units", "0"),
        rmse_of_last_week=rmse("actual_units", "last_week"),
    )


def _forecast_chain_totals(totals: DataFrame, n_weeks: int) -> DataFrame:
    """Forecast ``chain_units`` per ``step``, using the recent median without a year of history."""

    def median_between(start: str | int, end: str | int) -> str:
        return f"median(IF(ahead BETWEEN {start} AND {end}, total, NULL))"

    seasonal_expr = f"{median_between(*_SEASONAL_WINDOW)} * {median_between(*_RECENT_WINDOW)} / {median_between(*_RECENT_WINDOW_LAST_YEAR)}"
    has_full_year = f"min(ahead) <= {_RECENT_WINDOW_LAST_YEAR[0]}"
    return summarize(
        _explode_horizon(totals, n_weeks).groupBy("step"),
        chain_units=f"coalesce(IF({has_full_year}, {seasonal_expr}, NULL), {median_between(*_RECENT_WINDOW)})",
    )


def _product_shares(weeks: DataFrame, n_weeks: int) -> DataFrame:
    """Return each product's ``product_share`` of chain-wide units for each forecast ``step``."""
    history = summarize(
        weeks.where("ahead < 0").groupBy("id_producto", "ahead"), share="sum(share)"
    )
    products = summarize(
        _explode_horizon(history, n_weeks).groupBy("id_producto", "step"),
        shares=f"{_sum_between('share', *_RECENT_WINDOW)} + {_sum_between('share', *_SEASONAL_WINDOW)}",
        product_weight=f"sum({_DECAYED_SHARE})",
    )
    share_expr = "try_divide(shares, sum(shares) OVER (PARTITION BY step))"
    return with_sql_columns(products, product_share=share_expr)


def _explode_horizon(df: DataFrame, n_weeks: int) -> DataFrame:
    return with_sql_columns(df, step=f"explode(sequence(0, {n_weeks - 1}))")


def _sum_between(column: str, start: str | int, end: str | int) -> str:
    return f"sum(IF(ahead BETWEEN {start} AND {end}, {column}, 0))"

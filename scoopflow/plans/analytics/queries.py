"""Named reports over the order history in a data directory."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from scoopflow.model import REPORTING_TIME
from scoopflow.plans.analytics import baskets, demand, reach, service
from scoopflow.plans.products import read_products
from scoopflow.sources.store import Store, create_dry_run_store
from scoopflow.workspace import new_scratch_path


def production_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units of each product that head office has yet to deliver to branches."""
    store = Store(spark, data_dir)
    return demand.outstanding_units(
        *store.read("pedido", "contiene", "entrega"), read_products(store)
    )


def demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered units by month, category and family, with subtotals."""
    store = Store(spark, data_dir)
    return demand.monthly_rollup(
        *store.read("pedido", "contiene"), read_products(store)
    )


def top_products_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most ordered products per branch and quarter."""
    return demand.top_products(*_read_orders_and_lines(spark, data_dir))


def weekly_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled weekly demand per branch and product, with moving average and 52-week lag."""
    return demand.weekly_trend(
        demand.weekly_units(*_read_orders_and_lines(spark, data_dir))
    )


def unusual_order_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order quantities far above the branch's median, which are likely data entry errors."""
    return demand.find_quantity_outliers(*_read_orders_and_lines(spark, data_dir))


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent product pairs, used to plan picking and detect missing order lines."""
    return baskets.find_frequent_pairs(*_read_orders_and_lines(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent product itemsets, as candidates for standard packs."""
    return baskets.find_frequent_itemsets(*_read_orders_and_lines(spark, data_dir))


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and issuers per product, monthly and overall, from stored sketches."""
    store = create_dry_run_store(spark, data_dir)
    store.commit(
        replace={
            "product_reach": reach.monthly_sketches(*store.read("pedido", "contiene"))
        }
    )
    return reach.estimate_reach(store["product_reach"])


def branch_service_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellations, deliveries and lead times per branch and month."""
    return service.monthly_service_metrics(
        *Store(spark, data_dir).read("pedido", "entrega")
    )


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail lead times per supplier over the full history."""
    return service.supplier_lead_times(
        *Store(spark, data_dir).read("pedido", "entrega")
    )


def daily_order_backlog(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Count open and overdue orders per branch and day.

    The report ends yesterday and covers that day's calendar year and the previous one.
    """
    yesterday = now.date() - timedelta(days=1)
    tables = Store(spark, data_dir).read("pedido", "entrega", "sucursal")
    return service.daily_backlog(
        *tables, first_day=date(yesterday.year - 1, 1, 1), last_day=yesterday
    )


def staff_activity(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Summarize activity per person.

    Active people are flagged as idle if they have no activity in the current month or the three
    preceding calendar months.
    """
    year, month_index = divmod(12 * now.year + now.month - 1 - 3, 12)
    tables = Store(spark, data_dir).read("usuario", "pedido", "entrega")
    return service.summarize_activity(
        *tables, idle_since=datetime(year, month_index + 1, 1)
    )


def _read_orders_and_lines(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return Store(spark, data_dir).read("pedido", "contiene")

"""Named queries that train on a data directory's earlier records and score the later ones."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from scoopflow.plans.analytics.demand import weekly_units
from scoopflow.plans.models.forecast import forecast_demand
from scoopflow.plans.models.orders import cancellation_model, lead_time_model
from scoopflow.plans.models.replenishment import fit_and_score_send_quantity
from scoopflow.plans.models.segments import segment_branches
from scoopflow.plans.sheets.stored import load_stock_counts
from scoopflow.sources.store import Store, create_dry_run_store
from scoopflow.workspace import new_scratch_path


def forecast_weekly_demand(
    spark: SparkSession, data_dir: str, first_week: date = date(2025, 12, 1)
) -> DataFrame:
    """Return four weeks of forecast and actual demand per branch and product."""
    weekly = weekly_units(*Store(spark, data_dir).read("pedido", "contiene"))
    return forecast_demand(weekly, first_week).rows


def predict_lead_time(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 6, 1)
) -> DataFrame:
    """Return each held-out order's lead time as predicted at issue, alongside the actual value."""
    tables = Store(spark, data_dir).read("pedido", "contiene", "entrega")
    return lead_time_model(
        *tables, cutoff, new_scratch_path(spark, "lead-time-model")
    ).rows


def predict_cancellation(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 4, 1)
) -> DataFrame:
    """Predict how likely head office is to cancel each held-out order, to prioritize reviews."""
    tables = Store(spark, data_dir).read("pedido", "contiene")
    return cancellation_model(
        *tables, cutoff, new_scratch_path(spark, "cancellation-model")
    ).rows


def predict_send_quantity(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 12, 1)
) -> DataFrame:
    """Predict each held-out sheet row's send quantity from stock, alongside the requested one."""
    return fit_and_score_send_quantity(
        load_stock_counts(Store(spark, data_dir)), cutoff
    ).rows


def cluster_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster branches by product mix, and write the centroids to ``segment_profiles``."""
    store = create_dry_run_store(spark, data_dir)
    segments = segment_branches(*store.read("pedido", "contiene"))
    store.commit(replace={"segment_profiles": segments.profiles})
    return segments.branches

"""Named queries that dry-run a data directory's ``order_changes`` against its orders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scoopflow.model import REPORTING_TIME
from scoopflow.plans.lifecycle.backfill import backfill
from scoopflow.plans.lifecycle.corrections import apply_corrections
from scoopflow.plans.people import read_people
from scoopflow.sources.store import create_dry_run_store
from scoopflow.workspace import materialize


def correct_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an order's subsequent deliveries as corrections and return the outcome of each."""
    store = create_dry_run_store(spark, data_dir)
    return apply_corrections(store, store["order_changes"])


def backfill_deliveries(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Backfill missing delivery records for delivered orders and return the outcome per order."""
    return backfill(create_dry_run_store(spark, data_dir), now)

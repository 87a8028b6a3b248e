"""Named queries that dry-run a load against a data directory's tables and return its report."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scoopflow.functions.sql import literal
from scoopflow.model import PLACEHOLDER_SUPPLIER, REPORTING_TIME
from scoopflow.plans.loading import catalog, sample_roster
from scoopflow.plans.loading.from_sheets import load_sheets
from scoopflow.plans.loading.recovery import recover_items
from scoopflow.plans.sheets.stored import load_sheets_and_index
from scoopflow.sources.store import Store, create_dry_run_store, create_scratch_store
from scoopflow.sources.tables import Layout
from scoopflow.workspace import run_concurrently, materialize, new_scratch_path

JDBC_URL_SETTING = "spark.scoopflow.jdbcUrl"

# In queries that load in two runs, the first run only gets files modified before this time.
FIRST_RUN_CUTOFF = datetime(2025, 11, 1)

_MASTER_INPUTS = ("name_lists", "product_catalog", "sucursal", "staff_roster")


def load_categories_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the category and family lists into empty tables and return the names with their ids."""
    return catalog.load_names(
        create_scratch_store(spark), Store(spark, data_dir)["name_lists"]
    )


def generate_roster(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME, seed: int = 0
) -> DataFrame:
    """Generate a loadable synthetic staff roster for all branches, write it as CSV and return it."""
    roster = sample_roster.invent_roster(
        Store(spark, data_dir)["sucursal"], now.date(), seed
    )
    return sample_roster.write_roster(roster, new_scratch_path(spark, "roster"))


def _incremental_batches(files: DataFrame) -> list[DataFrame]:
    return [files.where(f"modified_at < {literal(FIRST_RUN_CUTOFF)}"), files]

"""Named queries that validate the stored tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from scoopflow.plans.integrity import constraints, foreign_keys, roles
from scoopflow.plans.people import read_people
from scoopflow.sources.store import Store


def check_required_and_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return not-null and domain constraint violations in the stored tables."""
    return constraints.find_value_violations(Store(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values that violate the single-column, composite and address unique constraints."""
    return constraints.find_unique_key_violations(Store(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign key values across all tables in the store."""
    orphans_df = foreign_keys.count_key_references(
        Store(spark, data_dir), foreign_keys.PARENT_TABLES, orphans=True
    )
    return orphans_df.selectExpr("child_column", "key AS missing_value", "n_rows")


def check_order_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with an ineligible issuer or administrator, along with the reason."""
    store = Store(spark, data_dir)
    return roles.find_order_role_violations(store["pedido"], read_people(store))


def check_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored deliveries with an ineligible receiver or a missing or cancelled order."""
    store = Store(spark, data_dir)
    return roles.find_delivery_violations(
        *store.read("entrega", "pedido"), read_people(store)
    )


def check_head_office_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each administrator and supplier belongs to head office."""
    store = Store(spark, data_dir)
    return roles.head_office_role_report(read_people(store), store["sucursal"])

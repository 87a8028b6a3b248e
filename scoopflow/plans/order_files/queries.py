"""Named queries over the ``order_files`` table of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from scoopflow.plans.loading.catalog import get_catalog
from scoopflow.plans.order_files import audits, reading
from scoopflow.plans.order_files.branches import BranchDirectory, select_signers
from scoopflow.plans.people import read_people
from scoopflow.sources.store import Store, create_dry_run_store


def order_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all order files, normalized to the nine canonical columns."""
    return reading.to_canonical_rows(_read_split_files(Store(spark, data_dir)))


def stage_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a positive quantity (truncated to an integer) or an invalid one."""
    return reading.explode_items(_read_split_files(Store(spark, data_dir)))


def order_file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order file's issue timestamp and the source it was derived from."""
    dated_files = reading.with_issue_time(_read_split_files(Store(spark, data_dir)))
    return dated_files.select("file_name", "fecha_emision", "source")


def order_file_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order file's branch from its content, its file name or the fallbacks."""
    store = Store(spark, data_dir)
    directory = BranchDirectory(
        store["sucursal"], read_people(store), store["name_lists"]
    )
    files = reading.with_branch_text(_read_split_files(store)).select(
        "file_name", "branch_text"
    )
    return directory.locate(files)


def branch_signers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee, administrator and supplier assigned to each branch's loaded orders."""
    store = Store(spark, data_dir)
    return select_signers(store["sucursal"], read_people(store)).drop("dni_receptor")


def order_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header layout, when it was first seen and its number of unknown columns."""
    return audits.header_layouts(_read_split_files(Store(spark, data_dir)))


def audit_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog products missing from each cleaned order file, by id and by name.

    Both per-file counts are reported in the ``missing_product_counts`` table.
    """
    store = create_dry_run_store(spark, data_dir)
    audit = audits.CatalogAudit(
        _read_split_files(store), store["product_catalog"]
    ).saved()
    store.commit(replace={"missing_product_counts": audit.missing_counts()})
    return audit.missing_products()


def missing_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog products missing from each cleaned order file, by id and by name."""
    store = Store(spark, data_dir)
    return audits.CatalogAudit(
        _read_split_files(store), store["product_catalog"]
    ).missing_counts()


def _read_split_files(store: Store) -> DataFrame:
    return reading.split_order_files(store["order_files"])


def _staged(store: Store) -> DataFrame:
    return reading.explode_items(_read_split_files(store)).where("status = 'staged'")

"""Load sheets, the catalog and file rules from a store and prepare them for cleaning."""

from pyspark.sql import DataFrame

from scoopflow.plans.order_files.branches import FileRules
from scoopflow.plans.sheets import stock
from scoopflow.plans.sheets.matching import CatalogIndex, index_catalog
from scoopflow.plans.sheets.reading import Sheets, read_sheets
from scoopflow.sources.store import Store
from scoopflow.workspace import run_concurrently


def load_catalog_index(store: Store) -> CatalogIndex:
    """Build the catalog index from the store's ``product_catalog`` and aliases."""
    return index_catalog(*store.read("product_catalog", "name_lists"))


def file_rules(store: Store) -> FileRules:
    """Load the rules that map file names to branch ids."""
    return FileRules.by_id(*store.read("name_lists", "sucursal"))


def load_sheets_and_index(
    store: Store, table: str = "raw_sheets"
) -> tuple[Sheets, CatalogIndex]:
    """Read the store's sheets and build its catalog index concurrently."""
    sheets, index = run_concurrently(
        store.spark,
        lambda: read_sheets(store[table]),
        lambda: load_catalog_index(store),
    )
    return sheets, index


def load_stock_counts(store: Store) -> DataFrame:
    """Load stock counts from the store's sheets that have both a branch and a date."""
    (sheets, index), rules = run_concurrently(
        store.spark, lambda: load_sheets_and_index(store), lambda: file_rules(store)
    )
    return stock.stock_counts(stock.branch_rows(sheets.rows, index, rules))

"""End-to-end pipeline from raw sheets to cleaned files to stored orders."""

from datetime import datetime

from pyspark.sql import DataFrame

from scoopflow.plans.loading.orders import OrderLoader
from scoopflow.plans.sheets.cleaning import CLEANED_PREFIX, write_cleaned
from scoopflow.plans.sheets.matching import CatalogIndex
from scoopflow.plans.sheets.reading import Sheets
from scoopflow.sources.store import Store


def load_sheets(
    store: Store,
    sheets: Sheets,
    index: CatalogIndex,
    loader: OrderLoader,
    cleaned_dir: str,
    now: datetime,
) -> DataFrame:
    """Write cleaned sheets to ``cleaned_dir``, load them, and return the new order lines.

    A line's quantity is its stock plus the amount to send. Cleaning lowercases categories, so
    products in capitalised categories only match with a lenient loader; a strict one rejects them.
    """
    write_cleaned(sheets, index, cleaned_dir, quarantine=store)
    run = loader.load_folder(cleaned_dir, now)
    new_lines = store["contiene"].where(f"id_pedido >= {run.first_id}L")
    return new_lines.join(run.files, "id_pedido").selectExpr(
        f"regexp_replace(file_name, '^{CLEANED_PREFIX}', '') AS file_name",
        "id_producto",
        "id_pedido",
        "id_suc",
        "fecha_emision",
        "cantidad",
    )

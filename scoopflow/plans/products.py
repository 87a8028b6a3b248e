"""Read the product catalog in a common schema from either loaded tables or raw exported lists."""

from pyspark.sql import DataFrame

from scoopflow.functions.sql import summarize
from scoopflow.functions.text import trim_whitespace
from scoopflow.sources.store import Store


def read_products(store: Store) -> DataFrame:
    """Return products with ``line_no``, ``id_producto`` and name, family and category strings."""
    if "producto" not in store:
        return store["product_catalog"]
    products = store["producto"]
    for table in ("familia", "categoria"):
        products = products.join(
            store[table].withColumnRenamed("nombre", table), f"id_{table}", "left"
        )
    return products.selectExpr(
        "id_producto AS line_no", "id_producto", "nombre", "familia", "categoria"
    )


def read_names(store: Store, table: str) -> DataFrame:
    """Return the trimmed ``categoria`` or ``familia`` names. Exported lists may have duplicates."""
    if table in store:
        return store[table].select("nombre")
    list_entries = store["name_lists"].where(f"list_name = '{table}'")
    return list_entries.selectExpr(f"{trim_whitespace('nombre')} AS nombre")


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Keep the first line per ``id_producto``, with its name, family and category trimmed."""
    trimmed_fields = ", ".join(
        f"{trim_whitespace(name)} AS {name}"
        for name in ("nombre", "familia", "categoria")
    )
    deduplicated = summarize(
        products.groupBy("id_producto"),
        first=f"min_by(struct({trimmed_fields}), line_no)",
    )
    return deduplicated.select("id_producto", "first.*")

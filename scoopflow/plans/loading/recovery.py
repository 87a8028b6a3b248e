"""Retry order items quarantined by earlier loads, using lenient product matching."""

from pyspark.sql import DataFrame

from scoopflow.functions.sql import with_sql_columns, summarize
from scoopflow.model import get_store_columns
from scoopflow.plans.loading.catalog import get_catalog
from scoopflow.plans.order_files.items import ProductFinder
from scoopflow.sources.store import Store
from scoopflow.sources.tables import OrderIds
from scoopflow.workspace import materialize, materialize_with_metrics

_ITEM_KEY = ["file_name", "row_no"]
_LINE_KEY = ["id_pedido", "id_producto"]


def quarantined_items(store: Store) -> DataFrame:
    """Return the ``rejected_items`` that have not been recovered yet."""
    if "recovered_items" not in store:
        return store["rejected_items"]
    return store["rejected_items"].join(
        store["recovered_items"], _ITEM_KEY, "left_anti"
    )


def recover_items(store: Store) -> DataFrame:
    """Match quarantined items to products, ignoring case and accents, and append the new lines.

    The source files are not reread. An item's ``outcome`` is the first applicable of
    ``bad_quantity``, ``unmatched``, ``ambiguous`` (multiple products match), ``no_order`` (its
    order was deleted), ``already_listed`` (the order already has that product, or gets it from an
    earlier row) and ``recovered``. For the last two, ``stored_cantidad`` is the line's quantity as
    read back from the store.

    New lines are committed atomically with their entries in ``recovered_items``, so retries are
    idempotent. Existing lines are never modified, and all other items stay in quarantine.
    """
    sources = store["order_sources"].select("file_name", "id_pedido")
    items = quarantined_items(store).join(sources, "file_name")
    matched = ProductFinder(get_catalog(store), lenient=True).resolve(items)
    failure_expr = """CASE
        WHEN reason = 'bad_quantity' THEN reason
        WHEN size(product_ids) = 0 THEN 'unmatched'
        WHEN size(product_ids) > 1 THEN 'ambiguous'
    END"""
    match_results = materialize(
        with_sql_columns(matched, failure=failure_expr).selectExpr(
            *(*_ITEM_KEY, "id_pedido", "cantidad", "failure"),
            "IF(failure IS NULL, product_ids[0], NULL) AS id_producto",
        )
    )

    order_ids = OrderIds(match_results.where("failure IS NULL"))
    existing_orders = store.of_orders("pedido", order_ids).selectExpr(
        "id_pedido", "true AS has_order"
    )
    existing_lines = summarize(
        store.of_orders("contiene", order_ids).groupBy(_LINE_KEY), listed="true"
    )
    first_rows = summarize(
        match_results.where("failure IS NULL").groupBy(_LINE_KEY),
        first_row="min(row_no)",
    )
    outcome_expr = """CASE
        WHEN failure IS NOT NULL THEN failure
        WHEN has_order IS NULL THEN 'no_order'
        WHEN listed OR first_row < row_no THEN 'already_listed'
        ELSE 'recovered'
    END"""
    enriched = match_results.join(existing_orders, "id_pedido", "left").join(
        existing_lines, _LINE_KEY, "left"
    )
    outcomes, metrics = materialize_with_metrics(
        with_sql_columns(
            enriched.join(first_rows, _LINE_KEY, "left"), outcome=outcome_expr
        ),
        n_recovered="count_if(outcome = 'recovered')",
    )
    if metrics["n_recovered"]:
        recovered = outcomes.where("outcome = 'recovered'")
        lines = recovered.select(get_store_columns("contiene"))
        store.commit(
            append={"contiene": lines, "recovered_items": recovered.select(_ITEM_KEY)}
        )

    lines = store.of_orders("contiene", order_ids).groupBy(_LINE_KEY)
    return outcomes.join(
        summarize(lines, stored_cantidad="max(cantidad)"), _LINE_KEY, "left"
    ).select(*_ITEM_KEY, "id_pedido", "outcome", "id_producto", "stored_cantidad")

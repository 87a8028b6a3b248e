"""Categories, families and products. Stored rows always win over incoming ones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from scoopflow.functions.sql import with_sql_columns, literals, summarize
from scoopflow.functions.text import trim_whitespace
from scoopflow.model import get_store_columns
from scoopflow.operators.balance import prepare_lookup
from scoopflow.operators.claims import greedy_deduplicate
from scoopflow.plans.loading.quarantine import Quarantine
from scoopflow.sources.store import Store
from scoopflow.workspace import materialize

NAME_TABLES = ("categoria", "familia")

# A product without a family never conflicts by name.
_NAME_KEY = "concat(id_categoria, '|', id_familia, '|', nombre)"


@dataclass(frozen=True)
class Catalog:
    """The ``categoria``, ``familia`` and ``producto`` tables."""

    categories: DataFrame
    families: DataFrame
    products: DataFrame


def get_catalog(store: Store) -> Catalog:
    """The store's catalog or, without one, what loading its lists and product file would give."""
    if "producto" in store:
        return Catalog(*store.read("categoria", "familia", "producto"))
    categories, families = _split_name_tables(
        prepare_lookup(new_names(store["name_lists"]))
    ).values()
    rows = _validate_products(store["product_catalog"], categories, families)
    winners = greedy_deduplicate(
        rows.where("refusal IS NULL"), "line_no", ["id_producto", "name_key"]
    )
    return Catalog(categories, families, winners.select(get_store_columns("producto")))


def new_names(name_lists: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The distinct trimmed category and family names not yet ``stored``, with their new ``id``.

    The lists are kept by hand, so a window per list is enough to number their distinct names.
    """
    names = with_sql_columns(name_lists, nombre=trim_whitespace("nombre")).where(
        f"list_name IN ({literals(NAME_TABLES)}) AND nombre <> ''"
    )
    names = names.selectExpr("list_name", "nombre", "BIGINT(NULL) AS id", "line_no")
    if stored is not None:
        names = names.unionByName(stored, allowMissingColumns=True)
    distinct = summarize(
        names.groupBy("list_name", "nombre"), held="max(id)", line_no="min(line_no)"
    )
    next_id = """coalesce(max(held) OVER (PARTITION BY list_name), 0)
        + count_if(held IS NULL) OVER (PARTITION BY list_name ORDER BY line_no)"""
    numbered = with_sql_columns(distinct, id=next_id).where("held IS NULL")
    return numbered.select("list_name", "nombre", "id", "line_no")


def load_names(store: Store, name_lists: DataFrame) -> DataFrame:
    """Add the absent names to ``categoria`` and ``familia``, and return them."""
    stored = [
        store.read_or_empty(table).selectExpr(
            f"'{table}' AS list_name", "nombre", f"id_{table} AS id"
        )
        for table in NAME_TABLES
    ]
    added = materialize(new_names(name_lists, DataFrame.union(*stored)))
    store.commit(append=_split_name_tables(added))
    return added


def load_products(store: Store, product_file: DataFrame) -> DataFrame:
    """Insert products as if line by line, and return every line with its ``outcome``.

    A line is refused for a ``missing_value``, an ``unknown_category``, or because an earlier
    product has its id (``duplicate_id``) or its name, category and family (``duplicate_name``).
    An unknown family only raises ``family_warning``. A line that an earlier run inserted is
    ``already_stored``.
    """
    rows = materialize(_validate_products(product_file, *store.read(*NAME_TABLES)))
    stored = with_sql_columns(store.read_or_empty("producto"), name_key=_NAME_KEY)
    free = (
        rows.where("refusal IS NULL")
        .join(stored, "id_producto", "left_anti")
        .join(stored, "name_key", "left_anti")
    )
    winners = greedy_deduplicate(free, "line_no", ["id_producto", "name_key"])
    holders = prepare_lookup(
        winners.unionByName(stored, allowMissingColumns=True).selectExpr(
            "id_producto",
            "name_key",
            "struct(line_no, nombre, id_categoria, id_familia) AS holder",
        )
    )
    outcome = """CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN holder.line_no = line_no THEN 'inserted'
        WHEN holder = struct(BIGINT(NULL) AS line_no, nombre, id_categoria, id_familia)
            THEN 'already_stored'
        WHEN holder IS NOT NULL AND (holder.line_no > line_no) IS NOT TRUE THEN 'duplicate_id'
        ELSE 'duplicate_name'
    END"""
    judged = rows.join(holders.drop("name_key"), "id_producto", "left").selectExpr(
        "line_no",
        *get_store_columns("producto"),
        f"{outcome} AS outcome",
        "family_warning",
    )
    refused = judged.where("outcome NOT IN ('inserted', 'already_stored')")
    reasons = refused.withColumnRenamed("outcome", "reason")
    kept = Quarantine.of_input(store, product_file, rejected_products=reasons)
    inserted = judged.where("outcome = 'inserted'").select(
        get_store_columns("producto")
    )
    store.commit(append={"producto": inserted, **kept.tables}, marks=kept.marks)
    return judged


def _split_name_tables(names: DataFrame) -> dict[str, DataFrame]:
    return {
        table: names.where(f"list_name = '{table}'").selectExpr(
            f"id AS id_{table}", "nombre"
        )
        for table in NAME_TABLES
    }


def _validate_products(
    rows: DataFrame, categories: DataFrame, families: DataFrame
) -> DataFrame:
    """Resolve each line's names and add the ``refusal`` that it earns on its own, if any."""
    tidy = with_sql_columns(
        rows,
        **{name: trim_whitespace(name) for name in ("nombre", "familia", "categoria")},
    )
    resolved = tidy.join(
        categories.toDF("id_categoria", "categoria"), "categoria", "left"
    ).join(families.toDF("id_familia", "familia"), "familia", "left")
    refusal = """CASE
        WHEN id_producto IS NULL OR nombre IS NULL OR nombre = '' THEN 'missing_value'
        WHEN id_categoria IS NULL THEN 'unknown_category'
    END"""
    return resolved.selectExpr(
        "line_no",
        *get_store_columns("producto"),
        f"{_NAME_KEY} AS name_key",
        f"{refusal} AS refusal",
        "(familia <> '' AND id_familia IS NULL) IS TRUE AS family_warning",
    )

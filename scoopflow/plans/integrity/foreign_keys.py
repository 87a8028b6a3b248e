"""Foreign key definitions shared by integrity checks, restricted deletes and cascades."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from scoopflow.functions.sql import summarize
from scoopflow.functions.text import trim_whitespace
from scoopflow.model import ROLES
from scoopflow.plans.people import read_people
from scoopflow.plans.products import read_names, read_products
from scoopflow.sources.store import Store
from scoopflow.sources.tables import OrderIds

_NAME_KEYED_PARENTS = ("categoria", "familia")


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must reference a key in ``parent``."""

    table: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("usuario", "id_suc", "sucursal"),
    ForeignKey("product_catalog", "categoria", "categoria"),
    ForeignKey("product_catalog", "familia", "familia"),
    ForeignKey("pedido", "id_suc", "sucursal"),
    ForeignKey("pedido", "dni_empleado", "empleado"),
    ForeignKey("pedido", "dni_admin", "administrador"),
    ForeignKey("contiene", "id_pedido", "pedido"),
    ForeignKey("contiene", "id_producto", "producto"),
    ForeignKey("entrega", "id_pedido", "pedido"),
    ForeignKey("entrega", "dni_proveedor", "proveedor"),
    ForeignKey("entrega", "dni_empleado", "empleado"),
)
PARENT_TABLES = tuple(dict.fromkeys(fk.parent for fk in FOREIGN_KEYS))


def read_table_for_checks(store: Store, table: str) -> DataFrame:
    """Read a table with the schema the checks expect, regardless of how it is stored."""
    readers = {"usuario": read_people, "product_catalog": read_products}
    return readers[table](store) if table in readers else store[table]


def parent_keys(store: Store, parent: str, among: OrderIds | None = None) -> DataFrame:
    """Return a parent table's distinct ``key`` values. For orders, ``among`` optionally filters ids."""
    if parent == "pedido" and among:
        return store.of_orders(parent, among).selectExpr("id_pedido AS key")
    if parent in ROLES:
        return read_people(store).where(f"es_{parent}").selectExpr("dni AS key")
    if parent in _NAME_KEYED_PARENTS:
        return read_names(store, parent).toDF("key").distinct()
    if parent == "producto":
        return read_products(store).selectExpr("id_producto AS key").distinct()
    return store[parent].selectExpr(
        f"{'id_suc' if parent == 'sucursal' else 'id_pedido'} AS key"
    )


def existing_keys(store: Store, parents: Collection[str]) -> DataFrame:
    """Return the distinct (``parent``, ``key``) pairs of ``parents``, with keys cast to strings."""
    key_dfs = [
        parent_keys(store, parent).selectExpr(f"'{parent}' AS parent", "STRING(key)")
        for parent in parents
    ]
    return reduce(DataFrame.union, key_dfs)


def count_key_references(
    store: Store,
    parents: Collection[str],
    orphans: bool = False,
    among: OrderIds | None = None,
) -> DataFrame:
    """Count the child rows that reference each key of ``parents``.

    Returns ``child_column``, ``parent``, ``key`` (as a string) and ``n_rows``. If ``orphans`` is
    true, only keys missing from the parent are returned. ``among`` restricts order references to
    the given ids.

    Child rows are aggregated before the join, so each key is joined once regardless of skew.
    """
    count_dfs = []
    for fk in FOREIGN_KEYS:
        if fk.parent not in parents:
            continue
        is_name_keyed = fk.parent in _NAME_KEYED_PARENTS
        key_expr = trim_whitespace(fk.column) if is_name_keyed else fk.column
        filter_by_order = among and fk.parent == "pedido"
        child_df = (
            store.of_orders(fk.table, among)
            if filter_by_order
            else read_table_for_checks(store, fk.table)
        )
        keys_df = child_df.selectExpr(f"{key_expr} AS key").dropna()
        key_counts_df = summarize(keys_df.groupBy("key"), n_rows="count(*)")
        if orphans and is_name_keyed:
            key_counts_df = key_counts_df.where("key <> ''")
        if orphans:
            key_counts_df = key_counts_df.join(
                parent_keys(store, fk.parent, among), "key", "left_anti"
            )
        count_dfs.append(
            key_counts_df.selectExpr(
                f"'{fk.table}.{fk.column}' AS child_column",
                f"'{fk.parent}' AS parent",
                "STRING(key)",
                "n_rows",
            )
        )
    return reduce(DataFrame.union, count_dfs)

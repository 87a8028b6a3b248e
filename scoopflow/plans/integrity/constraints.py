"""Declarative not-null, domain and unique constraints, validated over entire tables."""

from functools import reduce

from pyspark.sql import DataFrame

from scoopflow.functions.sql import literals, summarize
from scoopflow.functions.text import blank_to_null
from scoopflow.model import ORDER_STATUSES, get_store_columns
from scoopflow.plans.integrity.foreign_keys import read_table_for_checks
from scoopflow.sources.store import Store

REQUIRED_COLUMNS = {
    "sucursal": ["nombre", "calle", "localidad", "cp"],
    "usuario": ["nombre", "activo", "es_encargado"],
    "pedido": ["estado", "fecha_emision", "id_suc", "dni_empleado"],
    "contiene": get_store_columns("contiene"),
    "entrega": get_store_columns("entrega"),
}
# Columns that are required only when the mapped condition is true.
CONDITIONALLY_REQUIRED_COLUMNS = {"es_encargado": "es_empleado"}

# Null values pass these checks.
DOMAIN_CHECKS = {
    "sucursal": {"numero": "numero > 0"},
    "pedido": {"estado": f"estado IN ({literals(ORDER_STATUSES)})"},
    "contiene": {"cantidad": "cantidad > 0"},
}

ROW_KEYS = {
    "sucursal": ["id_suc"],
    "usuario": ["dni"],
    "pedido": ["id_pedido"],
    "contiene": ["id_pedido", "id_producto"],
    "entrega": ["id_pedido"],
}

# Maps each constraint name to its table and key expressions. Keys containing a null never conflict.
UNIQUE_KEYS = {
    "usuario_mail": ("usuario", ["mail"]),
    "contiene_key": ("contiene", ["id_pedido", "id_producto"]),
    "producto_id": ("product_catalog", ["id_producto"]),
    "producto_name": (
        "product_catalog",
        [blank_to_null(column) for column in ("nombre", "categoria", "familia")],
    ),
    "sucursal_address": (
        "sucursal",
        [
            "nombre",
            "calle",
            "numero",
            "coalesce(piso, '')",
            "coalesce(depto, '')",
            "localidad",
            "cp",
        ],
    ),
}


def find_value_violations(store: Store) -> DataFrame:
    """Count violating rows per table, row key, column and rule (``not_null`` or ``domain``)."""
    violations_df = reduce(
        DataFrame.union,
        [_table_value_violations(store, table) for table in REQUIRED_COLUMNS],
    )
    return summarize(violations_df.groupBy(violations_df.columns), n_rows="count(*)")


def find_unique_key_violations(store: Store) -> DataFrame:
    """Return the duplicated key values for each unique constraint."""
    violation_dfs = [
        find_duplicate_keys(read_table_for_checks(store, table), key_exprs).selectExpr(
            f"'{constraint_name}' AS constraint_name", "*"
        )
        for constraint_name, (table, key_exprs) in UNIQUE_KEYS.items()
    ]
    return reduce(DataFrame.union, violation_dfs)


def find_duplicate_keys(df: DataFrame, key_exprs: list[str]) -> DataFrame:
    """Return ``key_value`` and ``n_rows`` for each duplicate key, ignoring keys containing a null."""
    key_cols = [f"part_{index}" for index in range(len(key_exprs))]
    keys_df = df.selectExpr(*key_exprs).toDF(*key_cols).dropna()
    key_strings_sql = ", ".join(f"STRING({column})" for column in key_cols)
    duplicates_df = summarize(keys_df.groupBy(key_cols), n_rows="count(*)").where(
        "n_rows > 1"
    )
    return duplicates_df.selectExpr(
        f"concat_ws('|', {key_strings_sql}) AS key_value", "n_rows"
    )


def _table_value_violations(store: Store, table: str) -> DataFrame:
    """Evaluate all not-null and domain rules for a table in a single scan."""
    violation_conditions = [
        (
            column,
            "not_null",
            f"{column} IS NULL AND {CONDITIONALLY_REQUIRED_COLUMNS.get(column, 'true')}",
        )
        for column in REQUIRED_COLUMNS[table]
    ] + [
        (column, "domain", f"NOT ({check})")
        for column, check in DOMAIN_CHECKS.get(table, {}).items()
    ]
    violations_sql = ", ".join(
        f"IF({condition}, struct('{column}' AS column_name, '{rule}' AS rule), NULL)"
        for column, rule, condition in violation_conditions
    )
    row_key_sql = ", ".join(
        f"coalesce(STRING({column}), '')" for column in ROW_KEYS[table]
    )
    invalid_df = read_table_for_checks(store, table).where(
        " OR ".join(condition for *_, condition in violation_conditions)
    )
    return invalid_df.selectExpr(
        f"'{table}' AS table_name",
        f"concat_ws('/', {row_key_sql}) AS row_key",
        f"inline(array_compact(array({violations_sql})))",
    )

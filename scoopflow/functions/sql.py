"""Helpers for composing Spark SQL expressions."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

# Escape dollar signs to prevent the SQL parser from substituting ``${name}`` variables.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str | date | datetime) -> str:
    """Format ``value`` as a SQL literal. Datetimes become ``TIMESTAMP_NTZ``."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return f"'{value.translate(_ESCAPES)}'"


def literals(values: Iterable[str]) -> str:
    """Format ``values`` as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def full_match(value: str, pattern: str) -> str:
    """Check whether the entire ``value`` matches a regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({value} RLIKE {literal(anchored)})"


def with_sql_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, each defined by a SQL expression over the input columns."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_sql_columns_once(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns while preventing the optimizer from inlining their expressions into
    downstream filters and lambdas, where they would be evaluated repeatedly.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def summarize(rows: DataFrame | GroupedData, /, **aggregates: str) -> DataFrame:
    """Aggregate a DataFrame or grouped data, with one SQL aggregate per output column."""
    return rows.agg(*[F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()])

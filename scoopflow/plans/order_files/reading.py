"""Parse order files whose headers vary from file to file.

Each file remains a single row while its header, date and branch are resolved, avoiding a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from scoopflow.functions.dates import parse_order_date, parse_order_timestamp
from scoopflow.functions.delimited import parse_csv_with_header
from scoopflow.functions.quantities import sum_truncated_quantities
from scoopflow.functions.sql import (
    with_sql_columns,
    with_sql_columns_once,
    let,
    literals,
)
from scoopflow.functions.text import decode_text, trim_whitespace
from scoopflow.session import limit_arrow_batch_size
from scoopflow.sources.files import filter_csv_files, with_file_metadata

# Canonical column names and the alternative headers that map to each.
HEADER_SYNONYMS = {
    "id": ("id_producto", "producto_id"),
    "producto": ("nombre_producto", "item", "nombre"),
    "categoria": ("cat",),
    "familia": ("fam",),
    "sucursal": (),
    "cantidad": ("cant", "qty", "unidades"),
    "fecha": ("fecha_emision", "timestamp"),
    "dni_empleado": ("empleado_dni", "dni_emp", "dniemp"),
    "dni_admin": ("admin_dni", "dni_adm", "dniadm"),
}


def split_order_files(files: DataFrame) -> DataFrame:
    """Parse each ``*.csv`` file into a single row. ``content`` may be string or binary.

    ``header`` holds the cells of the first record and ``records`` the trimmed cells of the rest.
    For each header cell, ``names`` holds its normalized name, ``feeds`` its canonical column or
    null, and ``sources`` the index to read values from (the last one for duplicate headers).
    ``at_<column>`` is that index for the leftmost header that maps to the column.
    """
    limit_arrow_batch_size(files.sparkSession)
    is_binary = isinstance(files.schema["content"].dataType, BinaryType)
    text = F.expr(decode_text("content") if is_binary else "content")
    split_files = with_file_metadata(filter_csv_files(files)).withColumn(
        "split", parse_csv_with_header(text)
    )
    names_expr = (
        f"transform(split.header, cell -> lower({trim_whitespace('cell')})) AS names"
    )
    split_files = split_files.selectExpr(
        "* EXCEPT (content, split)", "split.*", names_expr
    )

    synonym_cases = " ".join(
        f"WHEN name IN ({literals([column, *synonyms])}) THEN '{column}'"
        for column, synonyms in HEADER_SYNONYMS.items()
    )
    split_files = with_sql_columns_once(
        split_files,
        feeds=f"transform(names, name -> CASE {synonym_cases} END)",
        sources="transform(header, h -> INT(size(header) - array_position(reverse(header), h)))",
    )
    positions = {
        f"at_{column}": f"get(sources, INT(array_position(feeds, '{column}')) - 1)"
        for column in HEADER_SYNONYMS
    }
    unknown_positions = (
        "array_distinct(filter(sources, (position, i) -> feeds[i] IS NULL))"
    )
    quantity_position = positions["at_cantidad"]
    return with_sql_columns_once(
        split_files,
        **positions,
        at_amounts=f"IF({quantity_position} IS NULL, {unknown_positions}, array({quantity_position}))",
    )


def cell_at(position: str) -> str:
    """Return SQL for the cell of ``record`` at ``position``, defaulting to an empty string."""
    return f"coalesce(get(record, {position}), '')"


def to_canonical_rows(split_files: DataFrame) -> DataFrame:
    """Return one row per record with the nine canonical columns, numbered from 1 per file."""
    records = split_files.selectExpr(
        "*", "posexplode_outer(records) AS (index, record)"
    )
    columns = [f"{cell_at(f'at_{column}')} AS {column}" for column in HEADER_SYNONYMS]
    return records.where("index IS NOT NULL").selectExpr(
        "file_name", "index + 1 AS row_no", *columns
    )


def with_items(split_files: DataFrame) -> DataFrame:
    """Add ``items``, an array of the records whose quantity is positive or invalid.

    The quantity comes from the quantity column or, if absent, the sum of all unknown columns.
    """
    text_fields = ", ".join(
        f"{cell_at(f'at_{column}')} AS {column}"
        for column in ("producto", "categoria", "familia")
    )
    status_expr = "IF(units IS NULL, 'bad_quantity', 'staged') AS status"
    item_expr = let(
        "units",
        _quantity_expr(),
        f"IF(units <= 0, NULL, struct(i + 1 AS row_no, {status_expr}, {text_fields}, units AS cantidad))",
    )
    return with_sql_columns(
        split_files,
        items=f"array_compact(transform(records, (record, i) -> {item_expr}))",
    )


def explode_items(split_files: DataFrame) -> DataFrame:
    """Explode each file's ``items`` into one row per item."""
    items = with_items(split_files).selectExpr("file_name", "inline_outer(items)")
    return items.where("row_no IS NOT NULL")


def with_issue_time(split_files: DataFrame) -> DataFrame:
    """Add ``fecha_emision`` and its ``source``.

    Use the first non-blank date value if it parses as a plain date. Otherwise, fall back to the
    first record with a positive quantity and a parseable timestamp.
    """
    raw_date = cell_at("at_fecha")
    first_date = (
        f"aggregate(records, '', (text, record) -> IF(text = '', {raw_date}, text), "
        f"text -> {parse_order_date('text')})"
    )
    staged_time = let(
        "time",
        let("text", raw_date, parse_order_timestamp("text")),
        f"IF(time IS NOT NULL AND {_quantity_expr()} > 0, time, NULL)",
    )
    first_staged_time = (
        f"aggregate(records, stated, (found, record) -> coalesce(found, {staged_time}))"
    )
    dated_files = with_sql_columns(
        with_sql_columns(split_files, stated=first_date),
        fecha_emision=f"IF(stated IS NULL AND at_fecha IS NOT NULL, {first_staged_time}, stated)",
    )
    source_expr = """CASE
        WHEN stated IS NOT NULL THEN 'first_value'
        WHEN fecha_emision IS NOT NULL THEN 'staged_row'
        ELSE 'none'
    END"""
    return with_sql_columns(dated_files, source=source_expr).drop("stated")


def with_branch_text(split_files: DataFrame) -> DataFrame:
    """Add ``branch_text``: the file's only distinct non-blank branch value, otherwise null."""
    branch_cells = f"transform(records, record -> {cell_at('at_sucursal')})"
    distinct_branches = f"array_remove(array_distinct({branch_cells}), '')"
    single_branch = let(
        "named", distinct_branches, "IF(size(named) = 1, named[0], NULL)"
    )
    return with_sql_columns(
        split_files, branch_text=f"IF(at_sucursal IS NULL, NULL, {single_branch})"
    )


def _quantity_expr() -> str:
    return sum_truncated_quantities(
        f"transform(at_amounts, position -> {cell_at('position')})"
    )

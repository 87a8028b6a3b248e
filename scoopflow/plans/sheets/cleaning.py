"""Aggregate matched cells into one row per sheet and product, and write cleaned CSV files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from scoopflow.functions.quantities import parse_quantity
from scoopflow.functions.sql import with_sql_columns, literal, summarize
from scoopflow.operators.balance import repartition_across_cores
from scoopflow.plans.loading.quarantine import new_refusals
from scoopflow.plans.sheets.matching import CatalogIndex, match_cells
from scoopflow.plans.sheets.reading import Sheets, explode_cells, read_sheets
from scoopflow.sources.files import read_files, write_files
from scoopflow.sources.store import Store
from scoopflow.workspace import run_concurrently, materialize_with_metrics

logger = logging.getLogger(__name__)

CLEANED_PREFIX = "pedidos_suc_"
CLEANED_HEADER = "producto_id,producto,familia,categoria,pozo,salon,mandar,fecha"
CLEANED_COLUMNS = [
    "file_name",
    "producto",
    "id_producto",
    "familia",
    "categoria",
    "pozo",
    "salon",
    "mandar",
    "fecha",
    "position",
]
QUARANTINE_FOLDER = "_quarantine"

_CSV_LINE = """to_csv(
    struct(id_producto, producto, familia, categoria, pozo, salon, mandar, fecha),
    map('dateFormat', 'dd/MM/yyyy', 'emptyValue', '', 'escape', '"',
        'ignoreLeadingWhiteSpace', 'false', 'ignoreTrailingWhiteSpace', 'false'))"""


@dataclass(frozen=True)
class CleaningRun:
    """Result of a cleaning run: the rows written and the counts of parsed and failed sheets."""

    rows: DataFrame
    n_good: int
    n_failed: int


def extract_product_matches(sheets: DataFrame, index: CatalogIndex) -> DataFrame:
    """Return each product match with its ``pozo``, ``salon`` and ``mandar`` quantities.

    Records are scanned left to right. A match consumes its quantity cells, so a product name in
    one of those cells is ignored. Unparseable quantities default to 0, and the ``*_unreadable``
    columns flag the non-empty cells that failed to parse.
    """
    send_offset = index.rules.narrow_send_cell
    candidates = match_cells(explode_cells(sheets), index).join(
        index.products.select("match_key", "narrow"), "match_key"
    )
    preceding_spans = f"""collect_list(array(col_no, col_no + IF(narrow, {send_offset}, 3))) OVER (
        PARTITION BY row_no, file_name ORDER BY col_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    last_consumed_col = (
        "aggregate(spans, -1, (used, span) -> IF(span[0] > used, span[1], used))"
    )
    matches = with_sql_columns(candidates, spans=preceding_spans).where(
        f"col_no > {last_consumed_col}"
    )
    cell_exprs = {
        "pozo": "IF(narrow, '', next_1)",
        "salon": "IF(narrow, '', next_2)",
        "mandar": f"IF(narrow, next_{send_offset}, next_3)",
    }
    matches = matches.selectExpr(
        "* EXCEPT (spans)",
        *(f"{cell_exprs[name]} AS {name}_cell" for name in cell_exprs),
    )
    return with_sql_columns(
        with_sql_columns(
            matches, **{name: parse_quantity(f"{name}_cell") for name in cell_exprs}
        ),
        pozo="coalesce(pozo, 0)",
        salon="IF(narrow, NULL, coalesce(salon, 0))",
        mandar="coalesce(mandar, 0)",
        **{
            f"{name}_unreadable": f"{name}_cell <> '' AND {name} IS NULL"
            for name in cell_exprs
        },
    )


def build_cleaned_rows(sheets: DataFrame, index: CatalogIndex) -> DataFrame:
    """Return one row per sheet and product, with summed quantities and the sheet-level columns."""
    sheet_columns = [
        name for name in sheets.columns if name not in ("tokens", "status")
    ]
    totals = summarize(
        extract_product_matches(sheets, index).groupBy(*sheet_columns, "match_key"),
        pozo="sum(pozo)",
        salon="sum(salon)",
        mandar="sum(mandar)",
    )
    position_expr = "row_number() OVER (PARTITION BY file_name ORDER BY categoria, familia, producto)"
    enriched = totals.join(index.products, "match_key").drop(
        "match_key", "narrow", "n_rows"
    )
    return with_sql_columns(enriched, position=position_expr)


def clean_folder(source: str, out_dir: str, index: CatalogIndex) -> CleaningRun:
    """Clean every ``*.csv`` sheet in ``source`` (non-recursive) and write to ``out_dir``."""
    sheets = read_sheets(read_files(index.products.sparkSession, source))
    return write_cleaned(sheets, index, out_dir)


def clean_file(source: str, out_path: str, index: CatalogIndex) -> CleaningRun:
    """Clean one sheet. ``out_path`` is a file if it ends in ``.csv``, otherwise a directory."""
    sheets = read_sheets(read_files(index.products.sparkSession, source))
    if sheets.n_good + sheets.n_failed != 1:
        raise ValueError(f"{source} is not a single *.csv sheet")
    if not out_path.endswith(".csv"):
        return write_cleaned(sheets, index, out_path)
    parent_dir, separator, file_name = out_path.rpartition("/")
    return write_cleaned(
        sheets, index, parent_dir + separator or ".", output_name=file_name
    )


def write_cleaned(
    sheets: Sheets,
    index: CatalogIndex,
    out_dir: str,
    quarantine: Store | None = None,
    output_name: str | None = None,
) -> CleaningRun:
    """Write ``pedidos_suc_<sheet>.csv`` for every parsed sheet, including those with no products.

    Sheets that fail to parse are appended to the ``rejected_sheets`` table of ``quarantine``, which
    defaults to a store in the ``_quarantine`` subdirectory of ``out_dir``.
    """
    spark = sheets.rows.sparkSession
    quarantine = quarantine or Store(spark, f"{out_dir}/{QUARANTINE_FOLDER}")
    file_name_expr = (
        literal(output_name) if output_name else f"'{CLEANED_PREFIX}' || file_name"
    )

    def write_valid_sheets() -> DataFrame:
        rows = build_cleaned_rows(sheets.rows, index).select(CLEANED_COLUMNS)
        rows, metrics = materialize_with_metrics(rows, n_rows="count(*)")
        write_files(
            with_sql_columns(
                _render_csv(sheets.rows, rows, **metrics), file_name=file_name_expr
            ),
            out_dir,
        )
        return rows

    def quarantine_failed_sheets() -> None:
        if rejected := new_refusals(quarantine, rejected_sheets=sheets.failed()):
            quarantine.commit(append=rejected)

    rows, _ = run_concurrently(spark, write_valid_sheets, quarantine_failed_sheets)
    logger.info("cleaned %d sheets; %d failed", sheets.n_good, sheets.n_failed)
    return CleaningRun(rows, sheets.n_good, sheets.n_failed)


def _render_csv(sheets: DataFrame, rows: DataFrame, n_rows: int) -> DataFrame:
    headers = sheets.where("status = 'ok'").selectExpr(
        "file_name", "0 AS position", f"'{CLEANED_HEADER}' AS line"
    )
    lines = headers.union(rows.selectExpr("file_name", "position", _CSV_LINE))
    content_expr = r"array_join(sort_array(collect_list(struct(position, line))).line, '\n') || '\n'"
    lines_by_sheet = repartition_across_cores(
        lines, "file_name", n_rows=n_rows
    ).groupBy("file_name")
    return summarize(lines_by_sheet, content=content_expr)

"""Parse raw sheet bytes into a grid of cells indexed by row and column, without a shuffle."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoopflow.functions.dates import extract_first_date, has_date_label
from scoopflow.functions.delimited import detect_delimiter, parse_sheet
from scoopflow.functions.sql import with_sql_columns, with_sql_columns_once
from scoopflow.functions.text import decode_text
from scoopflow.session import limit_arrow_batch_size
from scoopflow.sources.files import (
    FILE_METADATA_COLUMNS,
    filter_csv_files,
    with_file_metadata,
)
from scoopflow.workspace import materialize_table_with_metrics

# Search only the heading for the sheet date; dates further down belong to unrelated notes.
HEADING_BYTES = 20_000
HEADING_LINES = 30

# Matches tokens with at least three letters.
HAS_MIN_LETTERS = "token RLIKE '^(?:[^a-z]*+[a-z]){3}'"


@dataclass(frozen=True)
class Sheets:
    """Parsed sheets, materialised so that repeated scans are cheap.

    ``rows`` has one row per sheet: ``file_name``, ``modified_at``, ``status``, ``fecha`` and the
    grid of normalised ``tokens``, which is empty unless the status is ``ok``. ``files`` has each
    sheet's ``FILE_METADATA_COLUMNS`` and status. Both are backed by one Parquet table, where
    repeated tokens compress well and column pruning skips the grids when they are not needed.
    """

    rows: DataFrame
    files: DataFrame
    n_good: int
    n_failed: int

    def failed(self) -> DataFrame:
        """Return the sheets that failed to parse, with the ``reason``."""
        failed_sheets = self.rows.where("status <> 'ok'")
        return failed_sheets.selectExpr("file_name", "modified_at", "status AS reason")


def read_sheets(files: DataFrame) -> Sheets:
    """Parse and normalise the ``*.csv`` files in ``files`` and extract their dates."""
    parsed = with_file_metadata(with_sheet_date(parse_sheets(files)))
    df, metrics = materialize_table_with_metrics(
        parsed.select(*FILE_METADATA_COLUMNS, "status", "fecha", "tokens"),
        n_good="count_if(status = 'ok')",
        n_failed="count_if(status <> 'ok')",
    )
    return Sheets(
        df.drop("length", "checksum"),
        df.select(*FILE_METADATA_COLUMNS, "status"),
        **metrics,
    )


def parse_sheets(files: DataFrame, as_written: bool = False) -> DataFrame:
    """Add ``encoding``, ``delimiter``, ``status``, ``tokens`` and, if ``as_written``, raw ``grid``.

    The status is ``empty``, ``bad_quote``, ``too_wide`` (a record has more cells than the first)
    or ``ok``.
    """
    limit_arrow_batch_size(files.sparkSession)
    sheets = with_sql_columns_once(
        filter_csv_files(files),
        encoding="IF(is_valid_utf8(STRING(content)), 'utf-8', 'latin-1')",
        delimiter=detect_delimiter("content"),
    )
    has_byte_order_mark = "encoding = 'utf-8' AND startswith(content, X'EFBBBF')"
    text = F.expr(
        decode_text(f"IF({has_byte_order_mark}, substring(content, 4), content)")
    )
    parsed = sheets.withColumn("split", parse_sheet(text, "delimiter", as_written))
    return parsed.selectExpr("* EXCEPT (split)", "split.*")


def with_sheet_date(files: DataFrame) -> DataFrame:
    """Add ``fecha``, the heading's first date, and ``labelled``, true if its line has a date label.

    A date on a line containing the word "fecha" takes precedence over earlier unlabelled dates.
    """
    heading = decode_text(f"substring(content, 1, {HEADING_BYTES})")
    lines = rf"slice(split({heading}, '\r\n|\n|\r', {HEADING_LINES + 1}), 1, {HEADING_LINES})"
    labelled_date = extract_first_date(
        f"filter(heading, text -> {has_date_label('text')})"
    )
    with_date = with_sql_columns(
        with_sql_columns(files, heading=lines), fecha=labelled_date
    )
    return with_sql_columns(
        with_date,
        fecha=f"coalesce(fecha, {extract_first_date('heading')})",
        labelled="fecha IS NOT NULL",
    ).drop("heading")


def explode_cells(sheets: DataFrame) -> DataFrame:
    """Explode sheets into one row per non-blank cell, adding ``row_no``, ``col_no`` and ``token``.

    ``next_1`` to ``next_3`` hold the tokens to its right, or empty strings past the record's end.
    """
    records = sheets.selectExpr(
        "* EXCEPT (tokens)", "posexplode_outer(tokens) AS (row_no, record)"
    )
    cells = records.selectExpr("*", "posexplode_outer(record) AS (col_no, token)")
    next_token_exprs = [
        f"coalesce(get(record, col_no + {n}), '') AS next_{n}" for n in (1, 2, 3)
    ]
    return cells.where("token <> ''").selectExpr("* EXCEPT (record)", *next_token_exprs)


def count_tokens(cells: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct ``token`` as ``n_cells``."""
    return cells.groupBy("token").count().withColumnRenamed("count", "n_cells")

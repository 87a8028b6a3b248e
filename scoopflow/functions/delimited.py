"""Parsers for whole CSV files whose dialect and column count vary from file to file.

Spark's CSV reader requires a single dialect and schema for all files and does not preserve record
positions, so each file is parsed within its own row. Delimiter detection runs in Spark. Quote-aware
splitting uses the standard library's C parser, which is several times faster than JVM regexes.
"""

import csv
import io
from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from scoopflow.functions.sql import let, literals
from scoopflow.functions.text import WHITESPACE, normalize_values

# Listed in tie-break order.
DELIMITERS = ",\t;|"
DEFAULT_DELIMITER = ";"
SNIFF_SAMPLE_BYTES = 4096

_FIELD_SIZE_LIMIT = 2**31 - 1
# Python lists use far more memory than Arrow arrays, so limit how many files are held as lists.
_FILES_PER_BATCH = 16
# Parsed cells use many times the memory of the raw text, so yield after this many input bytes.
_CHUNK_BYTES = 2**20
_RECORD = ArrayType(StringType())
_ARROW_RECORD = pa.list_(pa.string())
_GRID = ArrayType(_RECORD)
_ARROW_GRID = pa.list_(_ARROW_RECORD)


def detect_delimiter(content: str) -> str:
    """Detect the delimiter whose non-zero per-line count is shared by the most leading lines."""
    lines = rf"split(decode(substring({content}, 1, {SNIFF_SAMPLE_BYTES}), 'ISO-8859-1'), '\n')"
    counts_per_line = "transform(lines, line -> octet_length(line) - octet_length(replace(line, mark)))"
    n_matching_lines = "size(counts) - size(array_remove(counts, n))"
    frequencies = f"transform(array_distinct(counts), n -> {n_matching_lines})"
    score = let(
        "counts", f"array_remove({counts_per_line}, 0)", f"array_max({frequencies})"
    )
    candidates = f"array({literals(DELIMITERS)})"
    scores = let("lines", lines, f"transform({candidates}, mark -> {score})")
    best_delimiter = (
        f"get({candidates}, INT(array_position(scores, array_max(scores))) - 1)"
    )
    return let("scores", scores, f"coalesce({best_delimiter}, '{DEFAULT_DELIMITER}')")


def parse_sheet(
    text: Column | str, delimiter: Column | str, as_written: bool = False
) -> Column:
    """Parse a headerless sheet into a ``status`` and a grid of normalised ``tokens``.

    If ``as_written`` is set, the result also includes the raw cells as ``grid``.
    """
    fields = {"status": StringType(), "tokens": _GRID} | (
        {"grid": _GRID} if as_written else {}
    )

    def parse_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, delimiters in batches:
            for chunk in _pieces(texts, delimiters):
                status, cells = _parse_files(
                    chunk, _parse_strict_grid, pa.string(), _ARROW_GRID
                )
                columns = [status, normalize_values(cells), cells]
                yield pa.StructArray.from_arrays(columns[: len(fields)], list(fields))

    return_type = StructType([StructField(*field) for field in fields.items()])
    return F.arrow_udf(parse_batches, return_type)(text, delimiter)


def parse_csv_with_header(text: Column | str) -> Column:
    """Parse comma-separated text into its raw ``header`` and trimmed, non-empty ``records``.

    Malformed quoting is tolerated: an unclosed quote extends to the end of the input, and text
    after a closing quote is kept.
    """

    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in _pieces(texts):
                headers, grids = _parse_files(
                    chunk, _parse_header_and_records, _ARROW_RECORD, _ARROW_GRID
                )
                cells = pc.utf8_trim(grids.values.values, WHITESPACE)
                records = pa.ListArray.from_arrays(grids.values.offsets, cells)
                columns = [headers, pa.ListArray.from_arrays(grids.offsets, records)]
                yield pa.StructArray.from_arrays(columns, ["header", "records"])

    return F.arrow_udf(
        parse_batches, StructType().add("header", _RECORD).add("records", _GRID)
    )(text)


def _pieces(texts: pa.Array, *other_columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Split a batch into consecutive chunks, ending each once it reaches ``_CHUNK_BYTES``."""
    start = n_bytes = 0
    for stop, size in enumerate(pc.binary_length(texts).fill_null(0).to_pylist(), 1):
        n_bytes += size
        if n_bytes >= _CHUNK_BYTES or stop == len(texts):
            yield [values[start:stop] for values in (texts, *other_columns)]
            start, n_bytes = stop, 0


def _parse_files(
    columns: list[pa.Array], read: Callable[..., tuple], *output_types: pa.DataType
) -> list[pa.Array]:
    """Apply ``read`` to each file and return the results as one array per output field."""
    row_type = pa.struct(
        {str(position): dtype for position, dtype in enumerate(output_types)}
    )
    chunks = batched(
        map(read, *(values.to_pylist() for values in columns)), _FILES_PER_BATCH
    )
    return pa.concat_arrays([pa.array(chunk, row_type) for chunk in chunks]).flatten()


def _parse_header_and_records(text: str) -> tuple[list[str], list[list[str]]]:
    header, *records = _read_csv_records(text) or [[]]
    return header, list(filter(None, records))


def _parse_strict_grid(text: str, delimiter: str) -> tuple[str, list[list[str]]]:
    """Return the parse status and, if it is ``ok``, the records without trailing empty cells."""
    if not text.strip():
        return "empty", []
    try:
        records = _read_csv_records(text, delimiter=delimiter, strict=True)
    except csv.Error:
        return "bad_quote", []
    if max(map(len, records)) > len(next(filter(None, records))):
        return "too_wide", []
    for record in records:
        while record and not record[-1]:
            record.pop()
    return "ok", records


def _read_csv_records(text: str, **dialect) -> list[list[str]]:
    csv.field_size_limit(_FIELD_SIZE_LIMIT)
    return list(csv.reader(io.StringIO(text, newline=""), **dialect))

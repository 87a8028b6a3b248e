"""Test helpers for reading, writing and comparing small tables without Spark."""

import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from scoopflow.model import INPUT_SCHEMAS, parse_column_types

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<BIGINT>": pa.list_(pa.int64()),
}


def sample_dir(scale: str) -> Path:
    """Return the sample data folder for a scale factor, such as ``sf0.001``."""
    return Path(os.environ["TEST_DATA_DIR"]) / scale


class Tables:
    """A folder's input tables, lazily loaded as lists of plain Python objects."""

    def __init__(self, folder: Path | str):
        self.folder = Path(folder)

    def __getattr__(self, name: str) -> list[SimpleNamespace]:
        if name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        records = pq.read_table(self.folder / f"{name}.parquet").to_pylist()
        setattr(self, name, [SimpleNamespace(**record) for record in records])
        return getattr(self, name)


def make_arrow_table(rows: Iterable[tuple | Mapping], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling missing values with null."""
    types = {
        name: _ARROW_TYPES[sql_type]
        for name, sql_type in parse_column_types(schema).items()
    }
    records = [
        row if isinstance(row, Mapping) else dict(zip(types, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(types))


def make_df(
    spark: SparkSession, rows: Iterable[tuple | Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(rows, INPUT_SCHEMAS.get(schema, schema))
    )


def write_tables(
    folder: Path, tables: Mapping[str, Iterable], base_folder: Path | None = None
) -> str:
    """Write all input tables, appending the given rows to those from ``base_folder`` if set."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        table = make_arrow_table(tables.get(name, []), schema)
        if base_folder:
            base_table = pq.read_table(base_folder / f"{name}.parquet").cast(
                table.schema
            )
            table = pa.concat_tables([base_table, table])
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as a list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(statement: str, folder: Path | str) -> tuple[list[str], list[tuple]]:
    """Run a statement in DuckDB against a folder's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(actual, key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        is_equal = len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        )
        assert (
            is_equal
        ), f"{row} is not {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    extra = (actual_rows[len(expected_rows) :] + expected_rows[len(actual_rows) :])[:3]
    assert (
        not extra
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}, such as {extra}"


def write_files_to_folder(files: Mapping[str, bytes | str], folder: Path) -> str:
    """Write files to a folder, creating it if needed."""
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def records_to_tuples(records: Iterable[SimpleNamespace]) -> list[tuple]:
    """Convert records loaded by ``Tables`` to tuples."""
    return [tuple(vars(record).values()) for record in records]


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def plan_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Execute ``df`` and return ``metric`` for each node whose description contains ``operator``."""
    (df := df.select("*")).collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    values = []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif operator in node.simpleString(100) and node.metrics().contains(metric):
            values.append(node.metrics().apply(metric).value())
        nodes += map(node.children().apply, range(node.children().size()))
    return values


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""
    return sum(plan_metrics(df, "Exchange", "shuffleRecordsWritten"))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs and type(ours) is type(theirs)

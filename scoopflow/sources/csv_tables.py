"""CSV tables with headers and declared schemas: the catalog, name lists, branches and roster."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from scoopflow.functions.sql import literal
from scoopflow.functions.text import trim_whitespace
from scoopflow.model import INPUT_SCHEMAS, parse_column_types
from scoopflow.sources.csv_records import DIALECT, POSITION_COLUMN, CsvFile


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the product catalog, accepting ``ID`` as an alias for ``id_producto``."""
    return read_table(
        spark, path, INPUT_SCHEMAS["product_catalog"], synonyms={"ID": "id_producto"}
    )


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read the staff roster, preserving raw values."""
    return read_table(spark, path, INPUT_SCHEMAS["staff_roster"])


def read_branches(spark: SparkSession, path: str) -> DataFrame:
    """Read the branch list, assigning ids in row order if there is no ``id_suc`` column."""
    return read_table(
        spark, path, INPUT_SCHEMAS["sucursal"], optional=("numero", "piso", "depto")
    )


def read_name_lists(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read and union one file per list name, each with ``nombre`` and an optional ``target``."""
    schema = "line_no BIGINT, nombre STRING, target STRING"
    list_dfs = [
        read_table(spark, path, schema, optional=["target"]).selectExpr(
            "line_no", f"{literal(name)} AS list_name", "nombre", "target"
        )
        for name, path in paths.items()
    ]
    empty_df = spark.createDataFrame([], INPUT_SCHEMAS["name_lists"]).limit(0)
    return reduce(DataFrame.union, list_dfs, empty_df)


def read_table(
    spark: SparkSession,
    path: str,
    schema: str,
    synonyms: Mapping[str, str] | None = None,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV file, or a directory of files sharing a header, matching columns by trimmed name.

    The schema's first column is the row number, generated from 1 if the file lacks it. Any other
    missing column raises an error unless listed in ``optional``. Values that cannot be cast to
    their declared type become null.
    """
    csv_file = CsvFile(spark, str(path))
    headers = [name.strip() for name in csv_file.columns]
    source_columns = {
        (synonyms or {}).get(name, name): "`{}`".format(column.replace("`", "``"))
        for name, column in zip(headers, csv_file.columns)
    }
    types = parse_column_types(schema)
    position_column, *data_columns = types
    require_columns(
        source_columns,
        [name for name in data_columns if name not in optional],
        str(path),
    )

    def cast_column(name: str) -> str:
        source = source_columns.get(name, "STRING(NULL)")
        value = source if types[name] == "STRING" else trim_whitespace(source)
        return f"try_cast({value} AS {types[name]}) AS {name}"

    if position_column in source_columns:
        return csv_file.records().selectExpr(*map(cast_column, types))
    return csv_file.records(numbered=True).selectExpr(
        f"{POSITION_COLUMN} AS {position_column}", *map(cast_column, data_columns)
    )


def write_table(rows: DataFrame, folder: str) -> None:
    """Write a new directory of CSV files with headers that round-trips through ``read_table``."""
    rows.write.options(**DIALECT).csv(str(folder))


def require_columns(
    columns: Collection[str], required: Sequence[str], source: str
) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``source``."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise ValueError(f"{source} lacks the required columns {', '.join(missing)}")

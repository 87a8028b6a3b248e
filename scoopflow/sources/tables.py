"""Parquet table versions and their registration in the Spark catalog.

Tables of orders, lines or deliveries can be partitioned by order ID range and bucketed by order ID.
They are then read as catalog tables whose partitions point to their data folders. This lets Spark
prune partitions during lookups, and join or group by order without a shuffle.
"""

import threading
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from hashlib import sha256
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoopflow.functions.sql import with_sql_columns, literal, literals
from scoopflow.operators.key_sets import KeySet
from scoopflow.sources.paths import Location
from scoopflow.workspace import new_scratch_path

ORDER_KEY = "id_pedido"
RANGE_COLUMN = "id_range"

# A single task joins and groups a whole bucket, so the bucket count must scale with the row count.
BUCKET_ROWS = 750_000
# Ranges are sized so that each bucket file covers at least this many IDs.
IDS_PER_FILE = 2**15

# Database for the external tables over store folders. Dropping it does not delete any data files.
FILES_DATABASE = "scoopflow_files"

_CATALOG_LOCK = threading.Lock()


@dataclass(frozen=True)
class Layout:
    """A partition spec: ``range_ids`` consecutive IDs per partition, optionally in ``n_buckets``.

    Partition values wrap around at ``n_ranges``, which bounds the partition count for sparse IDs.
    """

    range_ids: int = 2**20
    n_buckets: int | None = None
    n_ranges: int = 4096

    def __post_init__(self):
        if (
            min(
                self.range_ids,
                self.n_ranges,
                1 if self.n_buckets is None else self.n_buckets,
            )
            < 1
        ):
            raise ValueError(f"the sizes of {self} must be positive")

    @classmethod
    def bucketed_for(cls, n_rows: int, min_buckets: int = 1) -> Self:
        """Return a layout for ``n_rows`` with at most roughly ``BUCKET_ROWS`` rows per bucket."""
        n_buckets = max(min_buckets, -(-n_rows // BUCKET_ROWS))
        return cls(max(cls.range_ids, n_buckets * IDS_PER_FILE), n_buckets)

    def range_of(self, order_id: str = ORDER_KEY) -> str:
        """Return the SQL expression that maps an order ID to its partition value."""
        return (
            f"INT(pmod(coalesce({order_id}, 0) DIV {self.range_ids}L, {self.n_ranges}))"
        )

    def write(self, rows: DataFrame, path: str) -> list[str]:
        """Write rows to a new folder and return the partition paths."""
        spark = rows.sparkSession
        partitioned_df = with_sql_columns(rows, **{RANGE_COLUMN: self.range_of()})
        partitioned_df = with_sql_columns(
            partitioned_df, _bucket=f"pmod(hash({ORDER_KEY}), {self.n_buckets or 1})"
        )
        writer = (
            partitioned_df.hint("rebalance", RANGE_COLUMN, "_bucket")
            .drop("_bucket")
            .write.partitionBy(RANGE_COLUMN)
        )
        if self.n_buckets:
            # Bucketed writes require a catalog table. An external table keeps its files when dropped.
            temp_table = f"{ensure_files_database(spark)}.written_{uuid.uuid4().hex}"
            bucketed_writer = writer.bucketBy(self.n_buckets, ORDER_KEY).sortBy(
                ORDER_KEY
            )
            bucketed_writer.saveAsTable(temp_table, format="parquet", path=path)
            spark.sql(f"DROP TABLE {temp_table}")
        else:
            writer.parquet(path)
        return [f"{path}/{folder}" for folder in Location(spark, path).subfolders()]


@dataclass(frozen=True)
class Table:
    """A table version, defined by its data ``paths``. New paths are created under ``home``."""

    home: str
    schema: str
    paths: Sequence[str] = ()
    layout: Layout | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, without the partition column."""
        return self.scan(spark).drop(RANGE_COLUMN) if self.layout else self.scan(spark)

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read all rows, including the partition column if the table is partitioned."""
        if not self.paths:
            schema = (
                f"{self.schema}, {RANGE_COLUMN} INT" if self.layout else self.schema
            )
            return spark.createDataFrame([], schema).limit(0)
        if self.layout:
            return spark.sql(self.query(spark))
        return spark.read.schema(self.schema).parquet(*self.paths)

    def query(self, spark: SparkSession) -> str:
        """Register the paths in the catalog and return SQL for this version's rows and partitions.

        All versions of a table share one catalog table, with a partition for each folder. Each
        version filters on its own partitions, so readers never see data added for another version.
        """
        table_name = f"{ensure_files_database(spark)}.{self.home.rpartition('/')[2]}"
        table_name += f"_{short_digest(f'{self.home} {self.schema} {self.layout}')}"
        input_paths = [path for path in self.paths if path.endswith(".parquet")]
        folders = {
            short_digest(path): path for path in self.paths if path not in input_paths
        }
        n_buckets = self.layout and self.layout.n_buckets
        bucket_clause = f"CLUSTERED BY ({ORDER_KEY}) SORTED BY ({ORDER_KEY}) INTO {n_buckets} BUCKETS"
        partition_specs = " ".join(
            f"PARTITION (folder = '{digest}', {RANGE_COLUMN} = {_parse_range_partition(path)}) LOCATION {literal(path)}"
            for digest, path in folders.items()
        )
        version_filter = f"folder IN ({literals(folders or [''])})"
        selects = [f"SELECT * EXCEPT (folder) FROM {table_name} WHERE {version_filter}"]
        with _CATALOG_LOCK:
            spark.sql(f"""
                CREATE TABLE IF NOT EXISTS {table_name} ({self.schema}, folder STRING, {RANGE_COLUMN} INT)
                USING parquet PARTITIONED BY (folder, {RANGE_COLUMN}) {bucket_clause if n_buckets else ""}
                LOCATION {literal(self.home)}""")
            if partition_specs:
                spark.sql(
                    f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}"
                )
            # A pre-existing input table may be a single file, which cannot be a partition location.
            for path in input_paths:
                input_table = f"{table_name}_{short_digest(path)}"
                source_clause = f"USING parquet LOCATION {literal(path)}"
                spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {input_table} ({self.schema}) {source_clause}"
                )
                selects.append(f"SELECT *, 0 FROM {input_table}")
        return " UNION ALL ".join(selects)

    def new_path(self) -> str:
        """Return a unique folder path that no version uses yet."""
        return f"{self.home}/{uuid.uuid4().hex}"

    def plus(self, paths: Iterable[str]) -> Self:
        """Return a new version with the given data paths appended."""
        return replace(self, paths=[*self.paths, *paths])

    def without(self, ranges: Collection[int]) -> Self:
        """Return a new version without the given range partitions."""
        return replace(
            self,
            paths=[
                path
                for path in self.paths
                if _parse_range_partition(path) not in ranges
            ],
        )


class OrderIds(KeySet):
    """The set of order IDs in a DataFrame, used for lookups in potentially much larger tables."""

    def __init__(self, rows: DataFrame):
        ids_df = rows.selectExpr(f"BIGINT({ORDER_KEY})").dropna()
        super().__init__(
            ids_df, lowest=f"min({ORDER_KEY})", highest=f"max({ORDER_KEY})"
        )
        min_id = self.found["lowest"]
        max_id = self.found["highest"]
        self._between = (
            f"{ORDER_KEY} BETWEEN {min_id}L AND {max_id}L" if self.size else "false"
        )

    def scan(self, table: Table) -> DataFrame:
        """Return ``Table.scan`` pruned to these orders. May include rows from other orders.

        Parquet statistics skip data outside the min/max ID range. For partitioned tables, dynamic
        partition pruning also skips the partitions in between that contain none of the IDs.
        """
        df = table.scan(self.keys.sparkSession).where(self._between)
        if not table.layout:
            return df
        # Dynamic partition pruning needs a filter on the build side. The layout bounds the number
        # of ranges, so the broadcast stays small.
        ranges_df = self.keys.where(self._between).selectExpr(
            f"{table.layout.range_of()} AS {RANGE_COLUMN}"
        )
        return df.join(F.broadcast(ranges_df.distinct()), RANGE_COLUMN, "left_semi")


def ensure_files_database(spark: SparkSession) -> str:
    """Create ``FILES_DATABASE`` if it does not exist and return its name."""
    with _CATALOG_LOCK:
        if not spark.catalog.databaseExists(FILES_DATABASE):
            placeholder_location = literal(new_scratch_path(spark, "database"))
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {FILES_DATABASE} LOCATION {placeholder_location}"
            )
    return FILES_DATABASE


def storage_ddl(rows: DataFrame) -> str:
    """Return the storage schema of ``rows`` as a DDL string."""
    return ", ".join(f"`{column}` {dtype}" for column, dtype in rows.dtypes)


def short_digest(text: str) -> str:
    """Return a truncated SHA-256 hash, used to identify a path in catalog names."""
    return sha256(text.encode()).hexdigest()[:20]


def _parse_range_partition(path: str) -> int:
    folder = path.rpartition("/")[2]
    return (
        int(folder.removeprefix(f"{RANGE_COLUMN}="))
        if folder.startswith(f"{RANGE_COLUMN}=")
        else 0
    )

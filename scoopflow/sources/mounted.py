"""Parallel I/O for many small files in a folder mounted on the driver and all executors.

On such a ``file:`` path, Spark's file stream checks each file several times and then moves it, all
in a single driver thread. This takes longer than processing the files and does not scale with more
executors. Here, one task lists only the file names and all other work is distributed across tasks.
"""

import os
from collections.abc import Iterator
from contextlib import suppress
from functools import cached_property, partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scoopflow.operators.balance import repartition_across_cores
from scoopflow.sources.paths import Location
from scoopflow.workspace import materialize, materialize_with_metrics

# Approximate number of bytes read per task and emitted per Arrow batch, respectively.
TASK_BYTES = 32 * 2**20
CHUNK_BYTES = 2**20

_NAMES_PER_BATCH = 10_000
_METADATA_SCHEMA = pa.schema(
    {"file_name": pa.string(), "millis": pa.int64(), "length": pa.int64()}
)
_CONTENT_SCHEMA = _METADATA_SCHEMA.append(pa.field("content", pa.binary()))
_METADATA_DDL = "file_name STRING, millis BIGINT, length BIGINT"
_COLUMNS = (
    "file_name",
    "CAST(timestamp_millis(millis) AS TIMESTAMP_NTZ) AS modified_at",
    "length",
)


def is_mounted(location: Location) -> bool:
    """Return whether Spark resolves the location to a local path, which Python tasks can open too."""
    return location.uri.startswith("file:")


class MountedFolder:
    """The ``*.csv`` files directly in a folder, including empty and hidden ones, like ``Listing``.

    Files that the sender removes or renames after they are listed are skipped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Location(spark, path).path

    @cached_property
    def files(self) -> DataFrame:
        """The ``file_name``, ``modified_at`` and ``length`` of all files, cached on first access."""
        single_partition_df = self._spark.range(1, numPartitions=1)
        names_df = single_partition_df.mapInArrow(
            partial(_names, self._root), "file_name STRING"
        )
        metadata_df = repartition_across_cores(names_df, "file_name").mapInArrow(
            partial(_read_metadata, self._root), _METADATA_DDL
        )
        return materialize(metadata_df.selectExpr(*_COLUMNS))

    def read(self, files_df: DataFrame) -> DataFrame:
        """Read the current metadata and ``content`` of the given files from the listing."""
        files_df, metrics = materialize_with_metrics(
            files_df.select("file_name", "length"), n_bytes="sum(length)"
        )
        n_cores = self._spark.sparkContext.defaultParallelism
        n_tasks = n_cores * ((metrics["n_bytes"] or 0) // (n_cores * TASK_BYTES) + 1)
        names_df = files_df.select("file_name").repartition(n_tasks, "file_name")
        contents_df = names_df.mapInArrow(
            partial(_read_contents, self._root), f"{_METADATA_DDL}, content BINARY"
        )
        return contents_df.selectExpr(*_COLUMNS, "content")

    def move(self, files_df: DataFrame, folder: str) -> None:
        """Move files to another folder on the same file system. Fails if a destination exists."""
        move_batches = partial(
            _move_files, self._root, Location(self._spark, folder).path
        )
        names_df = repartition_across_cores(files_df.select("file_name"), "file_name")
        names_df.mapInArrow(move_batches, names_df.schema).write.format("noop").mode(
            "append"
        ).save()


def _path(root: str, name: str) -> bytes:
    """Build a UTF-8 encoded path, regardless of the executor's locale."""
    return f"{root}/{name}".encode()


def _names(root: str, _: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with os.scandir(root.encode()) as entries:
        names = (e.name for e in entries if e.name.endswith(b".csv") and e.is_file())
        for chunk in batched(names, _NAMES_PER_BATCH):
            yield pa.record_batch(
                {"file_name": [name.decode(errors="replace") for name in chunk]}
            )


def _read_metadata(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for name in batch["file_name"].to_pylist():
            with suppress(FileNotFoundError):
                file_stat = os.stat(_path(root, name))
                rows.append((name, file_stat.st_mtime_ns // 10**6, file_stat.st_size))
        yield _to_record_batch(rows, _METADATA_SCHEMA)


def _read_contents(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, n_bytes = [], 0
        for name in batch["file_name"].to_pylist():
            with suppress(FileNotFoundError), open(
                _path(root, name), "rb", buffering=0
            ) as file:
                # Get the mtime first, so a write during the read is detected as a later change.
                mtime_ms, content = (
                    os.fstat(file.fileno()).st_mtime_ns // 10**6,
                    file.read(),
                )
                rows.append((name, mtime_ms, len(content), content))
                n_bytes += len(content)
            if n_bytes >= CHUNK_BYTES:
                yield _to_record_batch(rows, _CONTENT_SCHEMA)
                rows, n_bytes = [], 0
        yield _to_record_batch(rows, _CONTENT_SCHEMA)


def _move_files(
    root: str, target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Move files from ``root`` to ``target``, skipping missing ones so task retries are idempotent."""
    for batch in batches:
        os.makedirs(target.encode(), exist_ok=True)
        for name in batch["file_name"].to_pylist():
            # Files written through Hadoop have a sidecar checksum file.
            for file_name in (f".{name}.crc", name):
                src = _path(root, file_name)
                dst = _path(target, file_name)
                if not os.path.lexists(src):
                    continue
                if os.path.lexists(dst):
                    raise FileExistsError(
                        f"{root}/{file_name} cannot become {target}/{file_name}"
                    )
                os.rename(src, dst)
        yield batch


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

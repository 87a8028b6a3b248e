"""Read and write small CSV files as DataFrames of ``file_name``, ``modified_at`` and ``content``.

File names identify the branch and order, so files are read whole and written under exact names.
Listing and reading use Spark's ``binaryFile`` source and work on any file system Spark supports.
Large archives are best stored as Parquet with these three columns, which every job accepts.
"""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from scoopflow.functions.sql import with_sql_columns, summarize
from scoopflow.operators.balance import prepare_lookup, spread
from scoopflow.operators.key_sets import KeySet
from scoopflow.session import limit_arrow_batch_size, clone_session
from scoopflow.sources.paths import Location, escape_glob
from scoopflow.workspace import materialize, materialize_with_metrics, new_scratch_path

IS_CSV = "endswith(file_name, '.csv')"
FILE_METADATA_COLUMNS = ["file_name", "modified_at", "length", "checksum"]

# Spark's default file open cost of 4 MB would limit each task to a few dozen files.
OPEN_COST_BYTES = 32 * 2**10

# File names are hashed into buckets so that a scan opens only the buckets with requested files.
NUM_NAME_BUCKETS = 2**16

# File system schemes on which executors can write a file under an exact name.
ARROW_SCHEMES = ("file", "hdfs", "s3", "s3a", "s3n", "gs", "abfs", "abfss")

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_FILE_NAME_EXPR = (
    "url_decode(replace(substring_index(_metadata.file_path, '/', -1), '+', '%2B'))"
)
# Spark treats names starting with "_" or "." as hidden, and Hadoop cannot open names with a colon.
_SPECIAL_NAMES_GLOB = "{[_.]*,*:*}"


class Listing:
    """A listing of a single ``*.csv`` file, or of all such files directly in a folder.

    ``files`` provides ``file_name``, ``modified_at`` and ``length`` without opening any file.
    Spark's source skips empty files and special names (hidden or containing a colon). These few
    are looked up individually and, on read, copied to the shared scratch folder under safe names.
    """

    def __init__(self, spark: SparkSession, path: str):
        location = Location(spark, path)
        self._spark = spark
        self._session = _small_file_session(spark)
        self.folder, file_name = (
            location.split() if location.is_file() else (location, None)
        )
        listed = self._scan(location.uri)
        self._usual = _select_folder_files(listed, self.folder.uri)

        special_names = [
            name
            for name in self.folder.file_names(_SPECIAL_NAMES_GLOB)
            if file_name in (None, name)
        ]
        skipped_names = {*special_names, *self._passed_over(listed)}
        self._others = {
            name: self.folder.time_and_length(name)
            for name in skipped_names
            if name.endswith(".csv")
        }
        self.files = self._facts_of_others().unionByName(self._usual.drop("content"))

    def read(self, wanted: DataFrame | None = None) -> DataFrame:
        """Return ``files`` with their ``content``, optionally limited to the names in ``wanted``."""
        if wanted is None:
            return self._with_content(self._usual, list(self._others))
        bucket_expr = f"pmod(xxhash64(file_name), {NUM_NAME_BUCKETS})"
        wanted, metrics = materialize_with_metrics(
            wanted.select("file_name"), lots=f"collect_set({bucket_expr})"
        )
        regular_df = self._usual.where(
            f"{bucket_expr} IN ({', '.join(map(str, metrics['lots'])) or 'NULL'})"
        )
        skipped_rows = (
            self._facts_of_others().join(wanted, "file_name").collect()
            if self._others
            else []
        )
        contents_df = self._with_content(
            regular_df, [row.file_name for row in skipped_rows]
        )
        return contents_df.join(wanted, "file_name", "left_semi")

    def _scan(self, uri: str) -> DataFrame:
        # Recursive lookup disables partition discovery; ``_select_folder_files`` prunes subfolders.
        reader = self._session.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        return reader.load(
            escape_glob(uri), pathGlobFilter="*.csv", recursiveFileLookup=True
        )

    def _passed_over(self, listed: DataFrame) -> list[str]:
        """Return the names of files that Spark lists but skips. The full listing stays in the JVM."""
        jvm = self._session._jvm
        paths = self._session._jsparkSession.createDataset(
            jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
                listed._jdf.inputFiles()
            ),
            jvm.org.apache.spark.sql.Encoders.STRING(),
        )
        children_df = DataFrame(paths.toDF(), self._session).where(
            _direct_child_filter("value", self.folder.uri)
        )
        scanned_df = listed.where(_regular_file_filter(self.folder.uri)).select(
            "_metadata.file_path"
        )
        basename_expr = "substring_index(path, '/', -1)"
        name_dfs = (
            df.toDF("path").selectExpr(basename_expr)
            for df in (children_df, scanned_df)
        )
        return [unquote(name) for (name,) in DataFrame.subtract(*name_dfs).collect()]

    def _facts_of_others(self) -> DataFrame:
        columns = (
            [list(self._others), *zip(*self._others.values())]
            if self._others
            else [[]] * 3
        )
        column_types = {
            "file_name": pa.string(),
            "millis": pa.int64(),
            "length": pa.int64(),
        }
        metadata_df = self._spark.createDataFrame(
            pa.table(columns, schema=pa.schema(column_types))
        )
        modified_at_expr = (
            "CAST(timestamp_millis(millis) AS TIMESTAMP_NTZ) AS modified_at"
        )
        return metadata_df.selectExpr("file_name", modified_at_expr, "length")

    def _with_content(self, usual: DataFrame, skipped_names: list[str]) -> DataFrame:
        metadata_df = self._facts_of_others()
        scratch_dir = new_scratch_path(self._spark, "copies")
        non_empty_names = [name for name in skipped_names if self._others[name][1]]
        if not non_empty_names:
            return with_sql_columns(metadata_df, content="X''").unionByName(usual)
        for i, name in enumerate(non_empty_names):
            self.folder.copy(name, Location(self._spark, f"{scratch_dir}/{i}.csv"))
        name_lookup = pa.table(
            {"n": range(len(non_empty_names)), "file_name": non_empty_names}
        )
        names_df = self._spark.createDataFrame(name_lookup)
        copied_df = self._scan(scratch_dir).selectExpr(
            f"BIGINT(replace({_FILE_NAME_EXPR}, '.csv')) AS n", "content"
        )
        contents_df = metadata_df.join(
            names_df.join(copied_df, "n").drop("n"), "file_name", "left"
        )
        return with_sql_columns(
            contents_df, content="coalesce(content, X'')"
        ).unionByName(usual)


def read_files(
    spark: SparkSession, path: str, known: DataFrame | None = None
) -> DataFrame:
    """Read a ``*.csv`` file, or all those directly in a folder, including empty and hidden files.

    Files listed in ``known`` with the same name, modification time and length are not read.
    """
    listing = Listing(spark, path)
    return listing.read(
        None if known is None else filter_new_or_modified(listing.files, known)
    )


def filter_csv_files(files_df: DataFrame) -> DataFrame:
    """Filter to ``*.csv`` files and distribute them across cores.

    Input with a ``length`` column comes from a file listing and is already distributed.
    """
    csv_df = files_df.where(IS_CSV)
    return csv_df if "length" in files_df.columns else spread(csv_df, "file_name")


def with_file_metadata(files_df: DataFrame) -> DataFrame:
    """Add the remaining ``FILE_METADATA_COLUMNS``, which later runs use to recognise a file."""
    return with_sql_columns(
        files_df, length="BIGINT(octet_length(content))", checksum="xxhash64(content)"
    )


def filter_new_or_modified(files_df: DataFrame, known: DataFrame | None) -> DataFrame:
    """Return files that are new, or whose modification time or listed length differs from ``known``."""
    if known is None:
        return files_df
    join_keys = [
        name
        for name in ("file_name", "modified_at", "length")
        if name in files_df.columns
    ]
    return files_df.join(known.select(join_keys), join_keys, "left_anti")


def filter_records_for_files(files_df: DataFrame, known: DataFrame) -> DataFrame:
    """Filter a large ``known`` table to the given files without shuffling the unmatched rows."""
    return prepare_lookup(KeySet(files_df.select("file_name")).matching(known))


def changed_files(files_df: DataFrame, known: DataFrame) -> DataFrame:
    """Return the ``FILE_METADATA_COLUMNS`` of ``known`` files whose content has changed."""
    candidates_df = with_file_metadata(
        filter_new_or_modified(files_df, known).join(known, "file_name", "left_semi")
    )
    return candidates_df.select(FILE_METADATA_COLUMNS).join(
        known, ["file_name", "checksum"], "left_anti"
    )


def stream_files(
    spark: SparkSession, folder: str, files_per_batch: int, archive: str | None = None
) -> DataFrame:
    """Stream ``*.csv`` files as they arrive in a folder, skipping empty files and special names.

    If ``archive`` is set, Spark moves each batch's files there, under their full path, when the
    next batch starts. In that mode it tracks only one week of files and ignores any older ones.
    """
    location = Location(spark, folder)
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
    if archive:
        # With recursive lookup, Spark would also archive files in subfolders without reading them.
        if partitions := location.subfolders("*=*"):
            raise ValueError(
                f"Spark would take {partitions[0]} for a partition of {location.uri}"
            )
        options = {"cleanSource": "archive", "sourceArchiveDir": archive}
    reader = (
        _small_file_session(spark)
        .readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    reader = reader.options(
        **options, pathGlobFilter="*.csv", maxFilesPerTrigger=files_per_batch
    )
    return _select_folder_files(reader.load(escape_glob(location.uri)), location.uri)


def write_files(files_df: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to ``file_name`` in ``folder`` and return the number of files.

    Executors write each file atomically and overwrite any existing file of that name, so task
    retries and corrected sheets are safe to rewrite. For schemes outside ``ARROW_SCHEMES``, files
    are written by Spark's text sink and then renamed, so they always end with a newline.
    """
    location = Location(files_df.sparkSession, folder)
    error_expr = "raise_error(file_name || ' is a path, not a file name')"
    name_expr = f"IF(contains(file_name, '/'), {error_expr}, file_name) AS file_name"
    files_df = files_df.selectExpr(name_expr, "BINARY(content) AS content")
    if urlparse(location.uri).scheme not in ARROW_SCHEMES:
        return _write_via_text_writer(files_df, location)
    filesystem, root = _arrow_location(location.uri)
    filesystem.create_dir(root)
    limit_arrow_batch_size(files_df.sparkSession)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_py())
                filesystem.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"n_files": [batch.num_rows]})

    counts_df = files_df.mapInArrow(write_batches, "n_files BIGINT")
    return summarize(counts_df, n_files="sum(n_files)").first().n_files or 0


def _write_via_text_writer(files_df: DataFrame, location: Location) -> int:
    spark = files_df.sparkSession
    staging_dir = f"{location.uri}/_drafts-{uuid.uuid4().hex}"
    indexed_df = materialize(
        with_sql_columns(files_df, n="monotonically_increasing_id()")
    )
    text_expr = (
        "STRING(substring(content, 1, length(content) - INT(endswith(content, X'0A'))))"
    )
    indexed_df.selectExpr("n", text_expr).write.partitionBy("n").text(staging_dir)
    for file_id, name in indexed_df.select("n", "file_name").toLocalIterator():
        partition_dir = Location(spark, f"{staging_dir}/n={file_id}")
        if location.exists(name):
            location.move(name, partition_dir, "replaced")
        partition_dir.move(*partition_dir.file_names("part-*"), location, name)
    return indexed_df.count()


def _select_folder_files(binary_files_df: DataFrame, uri: str) -> DataFrame:
    return binary_files_df.where(_regular_file_filter(uri)).selectExpr(
        f"{_FILE_NAME_EXPR} AS file_name",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS modified_at",
        *("length", "content"),
    )


def _regular_file_filter(uri: str) -> str:
    """Build a metadata-only predicate, which Spark can apply before opening any file."""
    return f"{_direct_child_filter('_metadata.file_path', uri)} AND NOT contains({_FILE_NAME_EXPR}, ':')"


def _direct_child_filter(path: str, uri: str) -> str:
    return f"regexp_count({path}, '[^/]+') = {len(re.findall('[^/]+', uri)) + 1}"


def _small_file_session(spark: SparkSession) -> SparkSession:
    n_cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.files.openCostInBytes": str(OPEN_COST_BYTES),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_cores),
        # Archive synchronously in the stream's thread, so no moves are in flight after it stops.
        "spark.sql.streaming.fileSource.cleaner.numThreads": "0",
    }
    return clone_session(spark, settings)


def _arrow_location(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))

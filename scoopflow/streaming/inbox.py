"""Ingest the files that branches upload to an inbox folder, and optionally archive them.

Files should appear atomically, by a rename or an upload. Spark's file source ingests those
immediately. A file that is empty, or whose name starts with "_" or ".", may still be in transit, so
a backfill scan ingests it only once it has been unchanged for the settle time. The scan also
detects files that were modified after ingestion.

When an archive is configured, Spark moves the files of completed batches to a numbered archive
directory (a "shelf"), and settled files that Spark will never ingest are archived as well. Spark
also archives empty files without reading them, so the backfill scans the archive directories
instead of the inbox, and marks each one complete once all its files are recorded. Each cycle
therefore lists only the new files and the previous batch, regardless of the total file count.

For a mounted folder, executor tasks stat, read and move the files, which Spark's file source would
do sequentially on the driver. The stream then reads manifests of new files, one per batch, stored
with its checkpoint. Each cycle archives everything it has ingested, leaving only files in transit.
"""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from scoopflow.functions.sql import with_sql_columns, literal
from scoopflow.model import INPUT_SCHEMAS
from scoopflow.operators.ordered import number_rows
from scoopflow.sources.files import (
    FILE_METADATA_COLUMNS,
    Listing,
    filter_records_for_files,
    stream_files,
    filter_new_or_modified,
)
from scoopflow.sources.mounted import MountedFolder, is_mounted
from scoopflow.sources.paths import Location, escape_glob
from scoopflow.sources.store import Store
from scoopflow.streaming.runner import BatchHandler, start_stream
from scoopflow.workspace import materialize, materialize_with_metrics, save_table

FILES_PER_BATCH = 50_000
SETTLE_TIME = timedelta(minutes=10)

_ARRIVAL_SCHEMA = "file_name STRING, length BIGINT"
_IS_INGESTIBLE = "length > 0 AND NOT file_name RLIKE '^[_.]|:'"


@dataclass(frozen=True)
class Inbox:
    """Configuration for a watched ``folder``. Files are moved only if ``archive`` is set.

    The archive must be outside the folder, on the same file system and dedicated to this inbox.
    Files are never deleted.
    """

    folder: str
    archive: str | None = None
    settle: timedelta = SETTLE_TIME
    files_per_batch: int = FILES_PER_BATCH


@dataclass(frozen=True)
class InboxConsumer:
    """Passes inbox files to ``handle``, which must track each in one of the ``records`` tables."""

    store: Store
    inbox: Inbox
    name: str
    handle: BatchHandler
    records: Sequence[str]

    def run(self, every: str | None = None) -> None:
        """Process all available files once, or poll at an interval such as "1 minute".

        If no file has arrived yet, ``handle`` is called with an empty batch to create its tables.
        """
        spark = self.store.spark
        folder = Location(spark, self.inbox.folder)
        if self.inbox.archive and self._shelf(0).startswith(f"{folder.uri}/"):
            raise ValueError(f"the archive must lie outside the inbox {folder.uri}")
        if self.inbox.archive and is_mounted(folder) != is_mounted(
            Location(spark, self._shelf(0))
        ):
            raise ValueError(
                f"the archive must lie on the file system of the inbox {folder.uri}"
            )
        poll_interval = (
            every and spark.sql(f"SELECT INTERVAL {literal(every)}").first()[0]
        )
        while True:
            if self.inbox.archive:
                self._catch_up_and_archive(folder)
            else:
                self._catch_up(folder)
            if self._known() is None:
                self.handle(
                    spark.createDataFrame([], INPUT_SCHEMAS["raw_sheets"]).limit(0), {}
                )
            if not poll_interval:
                return
            time.sleep(poll_interval.total_seconds())

    def _catch_up(self, folder: Location) -> None:
        if is_mounted(folder):
            self._stream_arrivals(MountedFolder(self.store.spark, folder.uri))
        else:
            self._stream()
        self._sweep(folder.uri)

    def _catch_up_and_archive(self, folder: Location) -> None:
        progress_key = f"streams.{self.name}.open_shelf"
        start_index = self.store.mark(progress_key, 0)
        if is_mounted(folder):
            self._take_and_shelve_in_tasks(folder, start_index)
        else:
            self._take_and_shelve(folder, start_index)

        archive_indices = range(start_index, self._unused_shelf(start_index))
        pending_indices = [
            n for n in archive_indices if not self._sweep(self._shelf(n) + folder.path)
        ]
        if (
            first_pending := min(pending_indices, default=archive_indices.stop)
        ) > start_index:
            self.store.commit(marks={progress_key: first_pending})

    def _take_and_shelve_in_tasks(self, folder: Location, start_index: int) -> None:
        mounted = MountedFolder(self.store.spark, folder.uri)
        self._stream_arrivals(mounted)
        pending_files = self._unrecorded(
            mounted.files.where(f"NOT {self._is_settled()}"), self._known()
        )
        archive_dir = self._shelf(self._unused_shelf(start_index)) + folder.path
        mounted.move(
            mounted.files.join(pending_files, "file_name", "left_anti"), archive_dir
        )

    def _take_and_shelve(self, folder: Location, start_index: int) -> None:
        spark = self.store.spark
        previously_ingested = self._known()
        had_batch = self._stream(self._shelf(self._unused_shelf(start_index)))

        # Spark will still archive its latest batch, but no other files.
        settled_files = materialize(
            Listing(spark, folder.uri).files.where(self._is_settled())
        )
        files_to_archive = self._unrecorded(settled_files, self._known())
        if had_batch:
            files_to_archive = files_to_archive.union(
                settled_files.subtract(
                    self._unrecorded(settled_files, previously_ingested)
                )
            )
        archive_dir = Location(
            spark, self._shelf(self._unused_shelf(start_index)) + folder.path
        )
        for (file_name,) in files_to_archive.select("file_name").toLocalIterator():
            folder.move(file_name, archive_dir, file_name)

    def _stream_arrivals(self, folder: MountedFolder) -> None:
        """Ingest complete files with new names, plus any left over from an interrupted run."""
        store = self.store
        stream_name = f"{self.name}_arrivals"
        manifest_dir = Location(
            store.spark, f"{store.stream_folder(stream_name)}/lists"
        )
        self._list_arrivals(folder.files.where(_IS_INGESTIBLE), manifest_dir)
        if not manifest_dir.exists("."):
            return
        reader = store.spark.readStream.schema(_ARRIVAL_SCHEMA)
        reader = reader.options(maxFilesPerTrigger=1, maxFileAge="36500d")

        def process_batch(manifest: DataFrame, marks: Mapping[str, int]) -> None:
            self.handle(materialize(folder.read(manifest)), marks)

        manifest_stream = reader.parquet(escape_glob(manifest_dir.uri))
        start_stream(
            manifest_stream, store, stream_name, process_batch
        ).awaitTermination()

    def _list_arrivals(self, files: DataFrame, manifest_dir: Location) -> None:
        """Write one manifest per batch of files not yet ingested or in a manifest, oldest first."""
        store = self.store
        known_name_dfs = [
            store[name].select("file_name") for name in self.records if name in store
        ]
        if manifest_dir.exists("."):
            manifests = store.spark.read.schema(_ARRIVAL_SCHEMA).parquet(
                escape_glob(manifest_dir.uri)
            )
            known_name_dfs.append(manifests.select("file_name"))
        if known_name_dfs:
            known_files = filter_records_for_files(
                files, reduce(DataFrame.union, known_name_dfs)
            )
            files = files.join(known_files, "file_name", "left_anti")
        files, metrics = materialize_with_metrics(files, n_files="count(*)")
        batch_size = self.inbox.files_per_batch
        batches = [files] if metrics["n_files"] else []
        if metrics["n_files"] > batch_size:
            numbered_files = save_table(
                number_rows(files, ["modified_at", "file_name"], "turn", after=-1)
            )
            offsets = range(0, metrics["n_files"], batch_size)
            batches = (
                numbered_files.where(f"turn BETWEEN {n} AND {n + batch_size - 1}")
                for n in offsets
            )
        for batch in batches:
            batch["file_name", "length"].coalesce(1).write.mode("append").parquet(
                manifest_dir.uri
            )

    def _stream(self, archive_dir: str | None = None) -> bool:
        """Ingest all files available to Spark's file source and return whether any batch ran."""
        store = self.store
        inbox = self.inbox
        progress_key = f"streams.{self.name}"
        file_stream = stream_files(
            store.spark, inbox.folder, inbox.files_per_batch, archive_dir
        )
        last_batch_id = store.mark(progress_key)

        def process_batch(files: DataFrame, marks: Mapping[str, int]) -> None:
            self.handle(materialize(files), marks)

        start_stream(file_stream, store, self.name, process_batch).awaitTermination()
        return store.mark(progress_key) != last_batch_id

    def _sweep(self, folder: str) -> bool:
        """Backfill settled files that are new or modified. Return True if no files are pending."""
        if not (location := Location(self.store.spark, folder)).exists("."):
            return True
        listing_cls = MountedFolder if is_mounted(location) else Listing
        listing = listing_cls(self.store.spark, folder)
        ingested = self._known()
        unprocessed, metrics = materialize_with_metrics(
            with_sql_columns(
                self._unrecorded(listing.files, ingested), settled=self._is_settled()
            ),
            n_settled="count_if(settled)",
            n_waiting="count_if(NOT settled)",
        )
        if metrics["n_settled"]:
            self.handle(materialize(listing.read(unprocessed.where("settled"))), {})
        return not metrics["n_waiting"]

    def _known(self) -> DataFrame | None:
        store = self.store
        tables = [
            store[name].select(FILE_METADATA_COLUMNS)
            for name in self.records
            if name in store
        ]
        return reduce(DataFrame.union, tables) if tables else None

    @staticmethod
    def _unrecorded(files: DataFrame, ingested: DataFrame | None) -> DataFrame:
        return (
            files
            if ingested is None
            else filter_new_or_modified(
                files, filter_records_for_files(files, ingested)
            )
        )

    def _is_settled(self) -> str:
        seconds = self.inbox.settle.total_seconds()
        return f"TIMESTAMP(modified_at) <= now() - INTERVAL {seconds:f} SECONDS"

    def _shelf(self, number: int) -> str:
        return f"{Location(self.store.spark, self.inbox.archive).uri}/{number:06d}"

    def _unused_shelf(self, start: int) -> int:
        archive = Location(self.store.spark, self.inbox.archive)
        return next(n for n in count(start) if not archive.exists(f"{n:06d}"))

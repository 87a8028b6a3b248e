"""Ingest raw files, clean sheets and load orders as branches upload them to an inbox folder.

A file that is modified after ingestion is reported rather than ingested again.
"""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from scoopflow.functions.sql import with_sql_columns
from scoopflow.functions.text import decode_text
from scoopflow.model import INPUT_SCHEMAS, parse_column_types
from scoopflow.plans.loading.orders import OrderLoader
from scoopflow.plans.loading.quarantine import new_refusals
from scoopflow.plans.sheets.cleaning import CLEANED_COLUMNS, build_cleaned_rows
from scoopflow.plans.sheets.matching import CatalogIndex
from scoopflow.plans.sheets.reading import read_sheets
from scoopflow.sources.files import (
    FILE_METADATA_COLUMNS,
    changed_files,
    filter_records_for_files,
    with_file_metadata,
)
from scoopflow.sources.store import Store
from scoopflow.streaming.inbox import InboxConsumer, Inbox

FILE_TABLES = ("raw_sheets", "varied_sheets", "order_files")


def ingest_arriving_files(
    store: Store, inbox: Inbox, table: str, every: str | None = None
) -> None:
    """Append each new file's full content to one of the ``FILE_TABLES``, which may be non-empty.

    Reports on sheets and order files read these tables, so they scan a few Parquet files instead of
    listing and opening the source files. Each file name is ingested once. Different content that
    arrives later under the same name is stored as a revision in ``<table>_corrected``. Order files
    are stored as decoded text.
    """
    if table not in FILE_TABLES:
        raise ValueError(
            f"table must be one of {', '.join(FILE_TABLES)}, not {table!r}"
        )
    tracking_table = f"{table}_taken"
    corrected_table = f"{table}_corrected"
    schema = INPUT_SCHEMAS[table]
    content_expr = (
        "content"
        if parse_column_types(schema)["content"] == "BINARY"
        else decode_text("content")
    )
    if table not in store:
        store.commit(create={table: schema})
    if tracking_table not in store:
        store.commit(
            append={
                tracking_table: with_file_metadata(store[table]).select(
                    FILE_METADATA_COLUMNS
                )
            }
        )

    def ingest_batch(files: DataFrame, marks: Mapping[str, int]) -> None:
        ingested = filter_records_for_files(files, store[tracking_table])
        incoming = with_sql_columns(
            with_file_metadata(files), content=content_expr
        ).select(*FILE_METADATA_COLUMNS, "content")
        new_files = incoming.join(ingested, "file_name", "left_anti")
        modified_files = incoming.join(
            changed_files(files, ingested), "file_name", "left_semi"
        )
        tables = {
            table: new_files,
            tracking_table: new_files,
            **new_refusals(store, **{corrected_table: modified_files}),
        }
        store.commit(append=tables, marks=marks)

    InboxConsumer(
        store,
        inbox,
        f"collect_{table}",
        ingest_batch,
        [tracking_table, corrected_table],
    ).run(every)


def clean_arriving_sheets(
    store: Store, inbox: Inbox, catalog_index: CatalogIndex, every: str | None = None
) -> None:
    """Append each new sheet's rows to ``cleaned_sheets``, or quarantine it in ``rejected_sheets``.

    A sheet whose content changes after ingestion is recorded in ``changed_sheets``.
    """

    def clean_batch(files: DataFrame, marks: Mapping[str, int]) -> None:
        quarantined = {}
        if "seen_sheets" in store:
            seen = filter_records_for_files(files, store["seen_sheets"])
            quarantined["changed_sheets"] = changed_files(files, seen)
            files = files.join(seen, "file_name", "left_anti")
        sheets = read_sheets(files)
        tables = {
            "cleaned_sheets": build_cleaned_rows(sheets.rows, catalog_index).select(
                CLEANED_COLUMNS
            ),
            "seen_sheets": sheets.files,
            **new_refusals(store, rejected_sheets=sheets.failed(), **quarantined),
        }
        store.commit(append=tables, marks=marks)

    tracking_tables = ["seen_sheets", "changed_sheets"]
    InboxConsumer(store, inbox, "clean_sheets", clean_batch, tracking_tables).run(every)


def load_arriving_orders(
    store: Store,
    inbox: Inbox,
    loader: OrderLoader,
    clock: Callable[[], datetime] = datetime.now,
    every: str | None = None,
) -> None:
    """Load each new order file with ``loader``, using ``clock`` to fill in missing dates."""

    def load_batch(files: DataFrame, marks: Mapping[str, int]) -> None:
        loader.load(files, clock(), marks=marks)

    tracking_tables = ["order_sources", "rejected_files", "changed_files"]
    InboxConsumer(store, inbox, "load_orders", load_batch, tracking_tables).run(every)

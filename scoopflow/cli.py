"""Command-line interface: ``python -m scoopflow <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from scoopflow.model import INPUT_SCHEMAS, STORE_SCHEMAS
from scoopflow.plans.analytics.documents import order_documents, write_documents
from scoopflow.plans.lifecycle.backfill import backfill
from scoopflow.plans.lifecycle.changes import apply_changes
from scoopflow.plans.lifecycle.corrections import apply_corrections
from scoopflow.plans.loading.database_orders import merge_order_files
from scoopflow.plans.loading.history import (
    HISTORY_TABLES,
    check_history,
    import_history,
)
from scoopflow.plans.loading.mirroring import mirror_store
from scoopflow.plans.loading.named_database import open_to_sql
from scoopflow.plans.loading.orders import MODES, OrderLoader
from scoopflow.plans.loading.publishing import publish_master_data, publish_orders
from scoopflow.plans.loading.rebuild import REBUILD_MODES, Inputs, rebuild
from scoopflow.plans.loading.recovery import recover_items
from scoopflow.plans.loading.sample_roster import invent_roster, write_roster
from scoopflow.plans.maintenance import batch, deletes, leavers, moves, rekeys, storage
from scoopflow.plans.products import read_products
from scoopflow.plans.registry import discover_queries
from scoopflow.plans.sheets.cleaning import clean_file, clean_folder
from scoopflow.plans.sheets.matching import CatalogIndex, index_catalog
from scoopflow.session import get_session
from scoopflow.sources import csv_tables
from scoopflow.sources.database import Database
from scoopflow.sources.files import read_files
from scoopflow.sources.store import Store
from scoopflow.sources.tables import Layout
from scoopflow.sources.versions import open_version, table_changes
from scoopflow.streaming import changes
from scoopflow.streaming.files import (
    FILE_TABLES,
    clean_arriving_sheets,
    ingest_arriving_files,
    load_arriving_orders,
)
from scoopflow.streaming.inbox import SETTLE_TIME, Inbox

MAINTENANCE_JOBS = {
    "delete-unreferenced": deletes.delete_unreferenced,
    "delete-orders": deletes.delete_orders,
    "delete-people": deletes.delete_people,
    "rekey-people": rekeys.rekey_people,
    "rekey-ids": rekeys.rekey_ids,
    "reassign-orders": moves.reassign,
    "transfer-people": moves.transfer,
    "all": batch.apply_batch,
}
CHANGE_STREAMS = {
    "apply": changes.apply_arriving_changes,
    "status": changes.track_order_status,
    "verdicts": changes.record_verdicts,
    "counts": changes.count_changes,
    "approvals": changes.watch_approvals,
}

Arguments = argparse.Namespace

_ARGUMENTS = {
    "source": {"help": "the folder or file to read"},
    "out": {"help": "the folder to write; for one sheet it may also be a *.csv path"},
    "step": {"choices": REBUILD_MODES},
    "job": {"choices": MAINTENANCE_JOBS},
    "stream": {"choices": CHANGE_STREAMS},
    "name": {
        "metavar": "name",
        "help": "one of: %(choices)s",
        "choices": discover_queries(),
    },
    "table": {"choices": FILE_TABLES},
    "tables": {"nargs": "+"},
    "stored": {
        "metavar": "table",
        "help": "one of: %(choices)s",
        "choices": STORE_SCHEMAS,
    },
    "--since": {
        "type": int,
        "help": "a version of the store; by default the one before the last",
    },
    "--as-of": {"type": int, "help": "a version of the store; by default the last"},
    "url": {"help": "JDBC URL of the database"},
    "statement": {"help": "a query over the store's eleven tables"},
    "--database": {
        "default": "orders",
        "help": "the name under which SQL sees the store",
    },
    "--archive": {
        "help": "a folder outside the inbox to which files are moved once taken"
    },
    "--range-ids": {
        "type": int,
        "default": Layout.range_ids,
        "help": "order ids per partition",
    },
    "--buckets": {
        "type": int,
        "help": "buckets by order id in each partition; by default none",
    },
    "--store": {"required": True, "help": "a store, or a folder of <table>.parquet"},
    "--products": {"help": "CSV with ID, nombre, familia, categoria"},
    "--categories": {"help": "CSV with nombre"},
    "--families": {"help": "CSV with nombre"},
    "--aliases": {"help": "CSV with nombre (a normalised spelling) and target"},
    "--file-rules": {
        "help": "CSV with nombre (part of a file name) and target (a branch name)"
    },
    "--branches": {
        "help": "CSV with nombre, calle, numero, piso, depto, localidad, cp"
    },
    "--roster": {"help": "CSV of people"},
    "--orders": {"help": "folder of order files"},
    "--mode": {
        "choices": MODES,
        "default": "issued",
        "help": "starting statuses of new orders",
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the current time; by default the clock's",
    },
    "--lenient": {
        "action": "store_true",
        "help": "ignore case and accents in item names",
    },
    "--strict": {"action": "store_true", "help": "write nothing if any row is refused"},
    "--seed": {"type": int, "default": 0},
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; else catch up and stop"
    },
    "--settle": {
        "type": lambda seconds: timedelta(seconds=float(seconds)),
        "default": SETTLE_TIME,
        "help": "seconds for which an empty or hidden file must stay unchanged to be taken",
    },
    "--save": {
        "help": "a new folder for the whole result as Parquet; else its start is shown"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show or save the DataFrame it returns, if any."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("scoopflow").setLevel(logging.INFO)
    report = arguments.run(get_session(), arguments)
    if report is not None and arguments.save:
        report.write.parquet(arguments.save)
    elif report is not None:
        report.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scoopflow")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Arguments], DataFrame | None],
        arg_names: str,
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    input_args = (
        "--categories --families --products --branches --roster --orders --file-rules"
    )
    load_args = "source --store --file-rules --mode --lenient"
    layout_args = "--range-ids --buckets"
    watch_args = "--every --settle --archive"
    add_command("clean", _clean_sheets, "source out --products --aliases")
    add_command(
        "rebuild",
        _rebuild_store,
        f"step --store {input_args} {layout_args} --mode --now --save",
    )
    add_command("load-orders", _load_orders, f"{load_args} --now --save")
    add_command("recover-items", _recover_items, "--store --save")
    add_command(
        "import-history", _import_history, "source --store --strict --now --save"
    )
    add_command("apply-changes", _apply_changes, "source --store --strict --save")
    add_command(
        "correct-deliveries", _correct_deliveries, "source --store --strict --save"
    )
    add_command("backfill", _backfill_deliveries, "--store --now --save")
    add_command("maintain", _run_maintenance, "job source --store --strict --save")
    add_command(
        "deactivate-leavers", _deactivate_blocked_users, "source --store --save"
    )
    add_command("publish", _publish, "url --store --now --save")
    add_command("mirror", _sync_database, "url --store --save")
    add_command("changes", _diff_table_versions, "stored --store --since --save")
    add_command("merge-orders", _merge_orders, "source url --file-rules --now")
    add_command("export", _export_orders, "out --store")
    add_command("invent-roster", _generate_roster, "out --branches --seed --now")
    add_command("watch-files", _watch_files, f"table source --store {watch_args}")
    add_command(
        "watch-sheets",
        _watch_sheets,
        f"source --store --products --aliases {watch_args}",
    )
    add_command("watch-orders", _watch_orders, f"{load_args} {watch_args}")
    add_command("watch-changes", _watch_changes, "stream source --store --every")
    add_command("lay-out", _partition_tables, f"--store {layout_args} --save")
    add_command("sql", _run_sql, "statement --store --database --as-of --save")
    add_command("compact", _compact_tables, "tables --store")
    add_command("query", _run_query, "name --store --now --save")
    return parser


def _clean_sheets(spark: SparkSession, arguments: Arguments) -> None:
    """Clean a manually filled sheet, or a folder of them, and write the result as CSV."""
    job = clean_file if arguments.source.endswith(".csv") else clean_folder
    job(arguments.source, arguments.out, _index(spark, arguments))


def _rebuild_store(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Recreate the eleven tables (schema), populate them (data), or do both (all)."""
    inputs = None
    if arguments.step != "schema":
        _require_options(
            arguments,
            "categories",
            "families",
            "products",
            "branches",
            "roster",
            "orders",
        )
        inputs = Inputs(
            _load_name_lists(spark, arguments),
            csv_tables.read_catalog(spark, arguments.products),
            csv_tables.read_branches(spark, arguments.branches),
            csv_tables.read_roster(spark, arguments.roster),
            read_files(spark, arguments.orders),
        )
    store = Store(spark, arguments.store)
    layout = Layout(arguments.range_ids, arguments.buckets)
    return rebuild(
        store, arguments.step, inputs, _resolve_now(arguments), arguments.mode, layout
    )


def _load_orders(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Incrementally load new order files from a folder into the store."""
    loader = _build_order_loader(Store(spark, arguments.store), arguments)
    return loader.load_folder(arguments.source, _resolve_now(arguments)).report()


def _recover_items(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Retry quarantined order items with case- and accent-insensitive matching."""
    return recover_items(Store(spark, arguments.store))


def _import_history(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Append new, valid rows from a folder's pedido, contiene and entrega Parquet tables."""
    store = Store(spark, arguments.store)
    history = {
        name: spark.read.parquet(f"{arguments.source}/{name}.parquet")
        for name in HISTORY_TABLES
    }
    return import_history(
        store, check_history(store, _resolve_now(arguments), history), arguments.strict
    )


def _apply_changes(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Apply a Parquet table of status changes and deliveries."""
    changes_df = _read_source(spark, arguments, "order_changes")
    return apply_changes(
        Store(spark, arguments.store), changes_df, strict=arguments.strict
    )


def _correct_deliveries(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Upsert deliveries from a Parquet table of changes, correcting existing records."""
    changes_df = _read_source(spark, arguments, "order_changes")
    return apply_corrections(
        Store(spark, arguments.store), changes_df, arguments.strict
    )


def _backfill_deliveries(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Backfill missing delivery records for delivered orders."""
    return backfill(Store(spark, arguments.store), _resolve_now(arguments))


def _run_maintenance(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Apply one or all types of request (deletes, key changes, moves) from a Parquet table."""
    requests_df = _read_source(spark, arguments, "maintenance_requests")
    job = MAINTENANCE_JOBS[arguments.job]
    return job(Store(spark, arguments.store), requests_df, arguments.strict)


def _deactivate_blocked_users(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Deactivate users whose requested deletion is blocked by their orders or deliveries."""
    requests_df = _read_source(spark, arguments, "maintenance_requests")
    return leavers.deactivate(Store(spark, arguments.store), requests_df)


def _publish(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Append valid orders to a database, along with master data if the store has all tables."""
    store = Store(spark, arguments.store)
    database = Database(spark, arguments.url)
    if all(name in store for name in STORE_SCHEMAS):
        publish_master_data(database, store)
    return publish_orders(
        database, check_history(store, _resolve_now(arguments)).loaded()
    )


def _sync_database(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Replicate the store's inserts, updates and deletes since the last sync to a database."""
    return mirror_store(Database(spark, arguments.url), Store(spark, arguments.store))


def _diff_table_versions(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """List a table's rows that were inserted, deleted or updated since an earlier version."""
    store = Store(spark, arguments.store)
    base_version = (
        max(store.version - 1, 0) if arguments.since is None else arguments.since
    )
    return table_changes(open_version(store, base_version), store, arguments.stored)


def _merge_orders(spark: SparkSession, arguments: Arguments) -> None:
    """Load a folder's new order files into a database that already contains the master data."""
    files = read_files(spark, arguments.source)
    name_lists = _load_name_lists(spark, arguments)
    merge_order_files(
        Database(spark, arguments.url), files, name_lists, _resolve_now(arguments)
    )


def _export_orders(spark: SparkSession, arguments: Arguments) -> None:
    """Write every order as a nested JSON document."""
    store = Store(spark, arguments.store)
    tables = store.read("pedido", "contiene", "entrega", "sucursal")
    write_documents(order_documents(*tables, read_products(store)), arguments.out)


def _generate_roster(spark: SparkSession, arguments: Arguments) -> None:
    """Generate a synthetic, loadable staff roster for a list of branches."""
    _require_options(arguments, "branches")
    branches = csv_tables.read_branches(spark, arguments.branches)
    write_roster(
        invent_roster(branches, _resolve_now(arguments).date(), arguments.seed),
        arguments.out,
    )


def _watch_files(spark: SparkSession, arguments: Arguments) -> None:
    """Ingest incoming files, unparsed, into the raw table that their reports read."""
    store = Store(spark, arguments.store)
    ingest_arriving_files(
        store, _build_inbox(arguments), arguments.table, arguments.every
    )


def _watch_sheets(spark: SparkSession, arguments: Arguments) -> None:
    """Clean sheets and load them into the store as they arrive in a folder."""
    store = Store(spark, arguments.store)
    catalog_index = _index(spark, arguments)
    clean_arriving_sheets(
        store, _build_inbox(arguments), catalog_index, arguments.every
    )


def _watch_orders(spark: SparkSession, arguments: Arguments) -> None:
    """Load order files as they arrive in a folder."""
    store = Store(spark, arguments.store)
    load_arriving_orders(
        store,
        _build_inbox(arguments),
        _build_order_loader(store, arguments),
        every=arguments.every,
    )


def _watch_changes(spark: SparkSession, arguments: Arguments) -> None:
    """Stream order changes from Parquet files as they arrive in a folder."""
    change_stream = changes.read_change_stream(spark, arguments.source)
    start_query = CHANGE_STREAMS[arguments.stream]
    start_query(
        Store(spark, arguments.store), change_stream, arguments.every
    ).awaitTermination()


def _partition_tables(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Partition orders, order lines and deliveries by id range, with optional bucketing."""
    store = Store(spark, arguments.store)
    storage.lay_out(store, Layout(arguments.range_ids, arguments.buckets))
    return storage.range_report(store)


def _run_sql(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a Spark SQL query that references the store's tables as <database>.<table>."""
    store = Store(spark, arguments.store)
    snapshot = (
        store if arguments.as_of is None else open_version(store, arguments.as_of)
    )
    open_to_sql(snapshot.fork(), arguments.database)
    return spark.sql(arguments.statement)


def _compact_tables(spark: SparkSession, arguments: Arguments) -> None:
    """Compact tables fragmented by many small commits."""
    storage.compact(Store(spark, arguments.store), *arguments.tables)


def _run_query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a named report, check or dry run without modifying the store."""
    query = discover_queries()[arguments.name]
    query_kwargs = (
        {"now": _resolve_now(arguments)}
        if "now" in inspect.signature(query).parameters
        else {}
    )
    return query(spark, arguments.store, **query_kwargs)


def _read_source(spark: SparkSession, arguments: Arguments, table: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(arguments.source)


def _build_inbox(arguments: Arguments) -> Inbox:
    return Inbox(arguments.source, arguments.archive, arguments.settle)


def _index(spark: SparkSession, arguments: Arguments) -> CatalogIndex:
    _require_options(arguments, "products")
    catalog = csv_tables.read_catalog(spark, arguments.products)
    return index_catalog(catalog, _load_name_lists(spark, arguments))


def _build_order_loader(store: Store, arguments: Arguments) -> OrderLoader:
    use_stored_lists = not arguments.file_rules and "name_lists" in store
    name_lists = (
        store["name_lists"]
        if use_stored_lists
        else _load_name_lists(store.spark, arguments)
    )
    return OrderLoader(store, name_lists, arguments.mode, arguments.lenient)


def _load_name_lists(spark: SparkSession, arguments: Arguments) -> DataFrame:
    options = {
        "categoria": "categories",
        "familia": "families",
        "alias": "aliases",
        "file_rule": "file_rules",
    }
    paths = {name: vars(arguments).get(option) for name, option in options.items()}
    return csv_tables.read_name_lists(
        spark, {name: path for name, path in paths.items() if path}
    )


def _resolve_now(arguments: Arguments) -> datetime:
    return arguments.now or datetime.now()


def _require_options(arguments: Arguments, *options: str) -> None:
    missing = [f"--{option}" for option in options if not getattr(arguments, option)]
    if missing:
        raise SystemExit(f"this command needs {', '.join(missing)}")

"""A versioned store of Parquet tables with atomic multi-table commits.

Spark writes every change to a new folder. A small numbered manifest, published last, lists the
folders that make up each table, so readers never see partial writes from a failed job.
Data is never overwritten or deleted, and earlier versions remain readable.
"""

import json
import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from copy import copy
from dataclasses import asdict
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoopflow.model import INPUT_SCHEMAS, STORE_SCHEMAS
from scoopflow.sources.paths import Location
from scoopflow.sources.tables import RANGE_COLUMN, Layout, OrderIds, Table, storage_ddl
from scoopflow.sources.views import SQL_ENABLED_KEY, publish_version
from scoopflow.workspace import run_concurrently, new_scratch_path

logger = logging.getLogger(__name__)


class Store:
    """A snapshot of the tables under ``root``: the latest version when opened, plus its own commits.

    In a folder without manifests, each ``<name>.parquet`` is read as a table. Only one writer is
    supported at a time; a commit fails if another job has committed since the snapshot was taken.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Location(spark, root)
        self.root = self._folder.uri
        self.version = self._latest_version()
        self._is_draft = False
        self._state: dict[str, Any] = {
            "base": ".",
            "since": 0,
            "tables": {},
            "marks": {},
        }
        if self.version:
            self._state = json.loads(
                self._folder.read_text(_manifest_path(self.version))
            )

    def fork(self, root: str | None = None) -> Self:
        """Create a shallow clone of this store at ``root``, which defaults to a scratch folder.

        No data is copied, and commits to the fork do not affect this store.
        """
        forked = type(self)(self.spark, root or new_scratch_path(self.spark, "store"))
        if forked.version:
            raise FileExistsError(f"{forked.root} already holds a store")
        base = self._state["base"] and self._locate(self._state["base"])
        tables = {
            name: forked._entry_for(self.table(name)) for name in self._state["tables"]
        }
        forked._publish({**self._state, "base": base, "tables": tables})
        logger.info("forked %s to %s", self.root, forked.root)
        return forked

    def __contains__(self, name: str) -> bool:
        return self._entry(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        if (table := self.table(name)) is None:
            raise KeyError(f"{self.root} has no table {name}")
        return table.read(self.spark)

    def table(self, name: str) -> Table | None:
        """Return a table's storage metadata, or None if the table does not exist."""
        if (entry := self._entry(name)) is None:
            return None
        layout = entry.get("layout") and Layout(**entry["layout"])
        return self.new_table(name, entry["schema"], layout).plus(
            map(self._locate, entry["paths"])
        )

    def new_table(self, name: str, schema: str, layout: Layout | None = None) -> Table:
        """Return an empty, uncommitted table."""
        return Table(f"{self.root}/{name}", schema, layout=layout)

    def of_orders(self, name: str, order_ids: OrderIds) -> DataFrame:
        """Return the rows for the given orders. Few other rows are read, and none are shuffled."""
        table = self.table(name) or self.new_table(name, STORE_SCHEMAS[name])
        return order_ids.matching(order_ids.scan(table).drop(RANGE_COLUMN))

    def near_orders(self, name: str, order_ids: OrderIds) -> DataFrame:
        """Approximate ``of_orders`` without a shuffle. May include a few rows from other orders."""
        table = self.table(name) or self.new_table(name, STORE_SCHEMAS[name])
        return order_ids.likely(order_ids.scan(table).drop(RANGE_COLUMN))

    def get(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist."""
        return self[name] if name in self else None

    def read(self, *names: str) -> list[DataFrame]:
        """Read the named tables."""
        return [self[name] for name in names]

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table in ``STORE_SCHEMAS``, or return an empty DataFrame if it is not loaded yet."""
        return (self.table(name) or self.new_table(name, STORE_SCHEMAS[name])).read(
            self.spark
        )

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a progress marker that an earlier commit saved along with its data."""
        return self._state["marks"].get(name, default)

    def stream_folder(self, name: str) -> str:
        """Return the checkpoint location for a stream into this store. It changes after a reset."""
        return f"{self.root}/_streams/{name}-{self._state['since']}"

    def commit(
        self,
        *,
        create: Mapping[str, str] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        attach: Mapping[str, Table] | None = None,
        marks: Mapping[str, Any] | None = None,
        verify: Callable[[Self], None] | None = None,
    ) -> None:
        """Atomically commit changes to multiple tables and progress markers.

        ``create`` maps table names to schemas and creates or recreates them empty. ``attach`` takes
        tables returned by ``write``. ``verify`` receives a preview of the written store and can
        raise to abort the commit.
        """
        tables = {
            name: self.new_table(name, ddl) for name, ddl in (create or {}).items()
        }
        tables, replace = {**tables, **(attach or {})}, replace or {}

        write_tasks = {}
        for name, df in {**replace, **(append or {})}.items():
            table = tables.get(name) or self.table(name)
            if name in replace or table is None:
                table = self.new_table(name, storage_ddl(df), table and table.layout)
            write_tasks[name] = partial(self.write, name, table, df)
        tables.update(
            zip(write_tasks, run_concurrently(self.spark, *write_tasks.values()))
        )

        entries = {name: self._entry_for(table) for name, table in tables.items()}
        state = {**self._state, "tables": self._state["tables"] | entries}
        state["marks"] = {**state["marks"], **(marks or {})}
        if verify:
            preview = copy(self)
            preview._state = state
            verify(preview)
        self._publish(state)

    @contextmanager
    def transaction(self) -> Iterator[Self]:
        """Yield a draft store whose commits are published atomically unless the block raises."""
        draft = copy(self)
        draft._is_draft = True
        yield draft
        self._publish(draft._state)

    def write(self, name: str, table: Table, df: DataFrame) -> Table:
        """Write ``df`` and return an uncommitted version of ``table`` with those rows appended."""
        df = df.to(StructType.fromDDL(table.schema))
        path = table.new_path()
        if table.layout:
            return table.plus(table.layout.write(df, path))
        self.write_part(name, df, path)
        return table.plus([path])

    def reset(self, schemas: Mapping[str, str]) -> None:
        """Reset the store to only the given empty tables and clear its progress markers."""
        tables = {name: {"schema": ddl, "paths": []} for name, ddl in schemas.items()}
        marks = {SQL_ENABLED_KEY: self.mark(SQL_ENABLED_KEY)}
        self._publish(
            {"base": None, "since": self.version + 1, "tables": tables, "marks": marks}
        )

    def write_part(self, name: str, df: DataFrame, path: str) -> None:
        """Write a new data folder for table ``name``."""
        df.write.parquet(path)

    def _publish(self, state: dict[str, Any]) -> None:
        if not self._is_draft:
            self._folder.publish_text(
                _manifest_path(self.version + 1), json.dumps(state)
            )
        self.version, self._state = self.version + 1, state
        if self.mark(SQL_ENABLED_KEY) and not self._is_draft:
            publish_version(self.spark, self.root, self.table)

    def _entry_for(self, table: Table) -> dict[str, Any]:
        root_prefix = f"{self.root}/"
        paths = [
            f"./{p.removeprefix(root_prefix)}" if p.startswith(root_prefix) else p
            for p in table.paths
        ]
        layout = table.layout and asdict(table.layout)
        return {"schema": table.schema, "paths": paths, "layout": layout}

    def _locate(self, path: str) -> str:
        """Resolve a manifest path. The store's own paths are relative so it can be moved or copied."""
        return self.root + path[1:] if path.startswith(".") else path

    def _entry(self, name: str) -> dict[str, Any] | None:
        tables = self._state["tables"]
        base = self._state["base"]
        if base and name not in tables and name in INPUT_SCHEMAS:
            folder = self._folder if base == "." else Location(self.spark, base)
            if folder.exists(f"{name}.parquet"):
                return {
                    "schema": INPUT_SCHEMAS[name],
                    "paths": [f"{base}/{name}.parquet"],
                }
        return tables.get(name)

    def _latest_version(self) -> int:
        """Find the latest manifest by exponential search, as version numbers have no gaps."""
        version, step = 0, 1
        while step:
            if self._folder.exists(_manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def create_dry_run_store(spark: SparkSession, data_dir: str) -> Store:
    """Fork the tables in ``data_dir`` to a scratch folder so jobs can run without modifying them."""
    return Store(spark, data_dir).fork()


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch folder."""
    return Store(spark, new_scratch_path(spark, "store"))


def _manifest_path(version: int) -> str:
    return f"_manifests/{version:06d}.json"

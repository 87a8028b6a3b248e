"""Staged deletes, updates and inserts that are written in a single commit.

Each edit is a small lookup table of keys that is joined to the stored rows on read, so later steps
see its effect before anything is written. On commit, each affected table is written once. For
partitioned tables, only the affected partitions are rewritten.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoopflow.functions.sql import with_sql_columns
from scoopflow.operators.balance import materialize_with_broadcast_hint
from scoopflow.sources.store import Store
from scoopflow.sources.tables import (
    ORDER_KEY,
    RANGE_COLUMN,
    OrderIds,
    Table,
    storage_ddl,
)
from scoopflow.workspace import run_concurrently


@dataclass(frozen=True)
class _Edit:
    """An update of rows whose ``key`` matches a lookup ``_key``, or a delete if ``values`` is empty."""

    key: str
    lookup: DataFrame
    values: dict[str, str]

    def applied_to(self, df: DataFrame) -> DataFrame:
        condition = F.expr(f"{self.key} = _key")
        if not self.values:
            return df.join(self.lookup, condition, "left_anti")
        updates = {
            name: f"IF(_key IS NULL, {name}, {expr})"
            for name, expr in self.values.items()
        }
        return with_sql_columns(
            df.join(self.lookup, condition, "left"), **updates
        ).select(df.columns)


class StagedStore:
    """A view of a store with pending edits applied. Updates and deletes skip missing tables."""

    def __init__(self, store: Store):
        self.spark, self.store = store.spark, store
        self.marks: dict[str, Any] = {}
        self.checks: list[Callable[[Store], None]] = []
        self._edits: dict[str, list[_Edit]] = defaultdict(list)
        self._inserts: dict[str, list[DataFrame]] = defaultdict(list)

    def __contains__(self, name: str) -> bool:
        return name in self.store

    def __getitem__(self, name: str) -> DataFrame:
        return self.edited(name, self.store[name])

    def of_orders(self, name: str, order_ids: OrderIds) -> DataFrame:
        """Return the rows for the given orders, with pending edits applied."""
        updates_order_key = any(
            ORDER_KEY in edit.values for edit in self._edits.get(name, ())
        )
        stored_df = (
            self.store[name]
            if updates_order_key
            else order_ids.scan(self.store.table(name)).drop(RANGE_COLUMN)
        )
        return order_ids.matching(self.edited(name, stored_df))

    def edited(self, name: str, stored_df: DataFrame) -> DataFrame:
        """Apply pending edits to ``stored_df``, keeping extra columns, and append pending inserts."""
        edited_df = reduce(
            lambda df, edit: edit.applied_to(df), self._edits.get(name, ()), stored_df
        )
        return reduce(DataFrame.unionByName, self._inserts.get(name, ()), edited_df)

    def delete(self, tables: Iterable[str], key: str, keys_df: DataFrame) -> int:
        """Delete rows whose ``key`` expression matches a value in the single-column ``keys_df``."""
        return self._add(keys_df.toDF("_key"), [(table, key, {}) for table in tables])

    def update(self, table: str, updates_df: DataFrame) -> int:
        """Update columns from ``updates_df``. Its first column is the join key and must be unique."""
        key, *columns = updates_df.columns
        lookup_df = updates_df.toDF("_key", *(f"_new_{name}" for name in columns))
        return self._add(
            lookup_df, [(table, key, {name: f"_new_{name}" for name in columns})]
        )

    def remap(self, columns: Iterable[tuple[str, str]], mapping_df: DataFrame) -> int:
        """Replace values in each (table, column) using the (old, new) pairs in ``mapping_df``."""
        edits = [(table, column, {column: "_new"}) for table, column in columns]
        return self._add(mapping_df.toDF("_key", "_new"), edits)

    def insert(self, table: str, df: DataFrame) -> None:
        """Stage rows for insertion. The table is created on commit if it does not exist."""
        self._inserts[table].append(df)

    def commit(self) -> None:
        """Write all edits and publish them if the ``checks`` pass on the written tables."""
        names = list({**self._edits, **self._inserts})
        versions = run_concurrently(
            self.spark, *(partial(self._write, name) for name in names)
        )
        written_tables = {name: table for name, table in zip(names, versions) if table}

        def run_checks(preview: Store) -> None:
            run_concurrently(
                self.spark, *(partial(check, preview) for check in self.checks)
            )

        if written_tables or self.marks:
            self.store.commit(
                attach=written_tables, marks=self.marks, verify=run_checks
            )

    def _add(
        self, lookup_df: DataFrame, edits: list[tuple[str, str, dict[str, str]]]
    ) -> int:
        """Stage the edits and return the number of lookup keys. An empty lookup is a no-op."""
        lookup_df, n_keys, _ = materialize_with_broadcast_hint(lookup_df)
        for table, key, values in edits:
            if n_keys and table in self.store:
                self._edits[table].append(edit := _Edit(key, lookup_df, values))
                if table in self._inserts:
                    self._inserts[table] = list(
                        map(edit.applied_to, self._inserts[table])
                    )
        return n_keys

    def _write(self, name: str) -> Table | None:
        inserts = self._inserts.get(name, [])
        table = self.store.table(name) or self.store.new_table(
            name, storage_ddl(inserts[0])
        )
        affected_ranges = (
            self._reached_ranges(table, self._edits[name])
            if name in self._edits
            else set()
        )
        if affected_ranges and table.layout:
            stored_df = (
                table.scan(self.spark)
                .where(F.col(RANGE_COLUMN).isin(affected_ranges))
                .drop(RANGE_COLUMN)
            )
            return self.store.write(
                name, table.without(affected_ranges), self.edited(name, stored_df)
            )
        if affected_ranges:
            return self.store.write(name, replace(table, paths=()), self[name])
        if inserts:
            return self.store.write(name, table, reduce(DataFrame.unionByName, inserts))
        return None

    def _reached_ranges(self, table: Table, edits: list[_Edit]) -> set[int]:
        """Return the range partitions affected by the edits. An unpartitioned table is one range.

        Checking stored rows is sufficient, since the first edit to match a row sees it unmodified.
        """
        if table.layout and all(edit.key == ORDER_KEY for edit in edits):
            ids_df = reduce(
                DataFrame.union, (edit.lookup.select("_key") for edit in edits)
            )
            df = OrderIds(ids_df.toDF(ORDER_KEY)).scan(table)
        else:
            df = table.scan(self.spark)
        for i, edit in enumerate(edits):
            keys_df = edit.lookup.selectExpr(f"_key AS _key_{i}")
            df = df.join(keys_df, F.expr(f"{edit.key} = _key_{i}"), "left")
        affected_df = df.where(
            " OR ".join(f"_key_{i} IS NOT NULL" for i in range(len(edits)))
        )
        if not table.layout:
            return set() if affected_df.isEmpty() else {0}
        return {
            range_id
            for (range_id,) in affected_df.select(RANGE_COLUMN).distinct().collect()
        }


@contextmanager
def editing(target: Store | StagedStore) -> Iterator[StagedStore]:
    """Yield a ``StagedStore`` and commit it unless the block raises.

    If ``target`` is already a ``StagedStore``, the caller remains responsible for committing it.
    """
    if isinstance(target, StagedStore):
        yield target
    else:
        yield (staged_store := StagedStore(target))
        staged_store.commit()

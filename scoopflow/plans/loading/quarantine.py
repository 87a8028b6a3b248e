"""Quarantine the rows rejected by loads, exactly once per input.

Quarantine tables are append-only. Each row carries the sequence number of its source ``input``,
and the input's digest is recorded in the same commit, so reloading the same input is a no-op.

Rejected files are tracked by name instead, and can be retried. Their rows carry a ``revision``,
which increases whenever a file is rejected with different content or for a different reason.
"""

from collections.abc import Iterable
from hashlib import sha256
from typing import Self

from pyspark.sql import DataFrame

from scoopflow.functions.sql import with_sql_columns
from scoopflow.operators.revisions import next_revisions
from scoopflow.sources.store import Store
from scoopflow.sources.tables import Table
from scoopflow.workspace import save_iteration

LAST_INPUT_MARKER = "quarantined.last_input"


def input_digest(columns: Iterable[str], n_rows: str = "1") -> str:
    """Return a SQL aggregate expression that fingerprints an input regardless of row order."""
    row_hash = (
        f"xxhash64({', '.join(f'`{name}`, `{name}` IS NULL' for name in columns)})"
    )
    xor_checksum = f"bit_xor(IF({n_rows} % 2 = 1, {row_hash}, 0))"
    return f"concat_ws(' ', sum({n_rows}), {xor_checksum}, sum({n_rows} * pmod({row_hash}, {2**16})))"


def with_input_number(store: Store, df: DataFrame) -> DataFrame:
    """Add the ``input`` column, a sequence number that increases with each load."""
    return with_sql_columns(df, input=f"{store.mark(LAST_INPUT_MARKER, 0) + 1}L")


def new_refusals(store: Store, **rejected_files: DataFrame) -> dict[str, DataFrame]:
    """Return the rows to append per file quarantine table, omitting existing tables with none."""
    tables = {}
    for name, rows in rejected_files.items():
        if name not in store:
            tables[name] = next_revisions(rows, None, "file_name")
            continue
        rows, n_rows = save_iteration(rows)
        if n_rows:
            rows, n_rows = save_iteration(
                next_revisions(rows, store[name], "file_name")
            )
        if n_rows:
            tables[name] = rows
    return tables


class Quarantine:
    """The ``tables`` and ``marks`` to commit for one input's rejected rows.

    Each entry in ``tables`` is either a DataFrame to append or an uncommitted ``Table`` that
    already contains the rows.
    """

    def __init__(self, store: Store, digest: str, **rejected: DataFrame | Table):
        marker = f"quarantined.{sha256(f'{list(rejected)} {digest}'.encode()).hexdigest()[:20]}"
        self.marks, self.tables = {}, {}
        if not store.mark(marker):
            self.marks = dict.fromkeys(
                (marker, LAST_INPUT_MARKER), store.mark(LAST_INPUT_MARKER, 0) + 1
            )
            for name, records in rejected.items():
                self.tables[name] = (
                    records
                    if isinstance(records, Table)
                    else with_input_number(store, records)
                )

    @classmethod
    def of_input(cls, store: Store, input_df: DataFrame, **rejected: DataFrame) -> Self:
        """Create a quarantine for a small input, scanning it again to compute its digest."""
        return cls(
            store,
            input_df.selectExpr(input_digest(input_df.columns)).first()[0],
            **rejected,
        )

"""Tests for scans, shuffles, rewrites and SQL on partitioned and bucketed order tables."""

import re
from pathlib import Path

import pytest
from scoopflow.plans.integrity.foreign_keys import count_key_references
from scoopflow.sources import tables
from scoopflow.sources.edits import editing
from scoopflow.sources.store import Store, create_scratch_store
from tests.support import (
    assert_same_rows,
    make_df,
)

N_ORDERS, FIRST = 10_000, 5_000_000_000


def requests(spark, kind: str, *targets: dict):
    rows = [
        {"request_id": n, "kind": kind, **target} for n, target in enumerate(targets)
    ]
    return make_df(spark, rows, "maintenance_requests")


def written(store: Store, pattern: str) -> list[str]:
    root = Path(store.root.removeprefix("file:"))
    return sorted(
        path.relative_to(root).parts[0] for path in root.glob(f"[!_]*/{pattern}")
    )


def test_edits_apply_on_top_of_earlier_uncommitted_edits(spark):
    store = create_scratch_store(spark)
    store.commit(
        append={
            "t": make_df(spark, [(1, "a"), (2, "b"), (None, "c")], "k INT, v STRING")
        }
    )
    with editing(store) as txn:
        txn.insert("t", make_df(spark, [(3, "d")], "k INT, v STRING"))
        txn.remap(
            [("t", "k"), ("absent", "k")],
            make_df(spark, [(1, 2), (2, 9)], "a INT, b INT"),
        )
        txn.delete(["t"], "k", make_df(spark, [(2,)], "k INT"))
        txn.update("t", make_df(spark, [(3, None)], "k INT, v STRING"))
        assert store["t"].count() == 3
    assert_same_rows(store["t"], [(9, "b"), (None, "c"), (3, None)])

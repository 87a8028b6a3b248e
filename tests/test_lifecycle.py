"""Tests for the order state machine and for applying changes atomically and idempotently."""

import random
from itertools import product

import pytest

from scoopflow.model import RuleViolation
from scoopflow.plans.integrity.foreign_keys import PARENT_TABLES, count_key_references
from scoopflow.plans.lifecycle.backfill import backfill
from scoopflow.plans.lifecycle.corrections import apply_corrections
from tests.plain import ReferenceResults
from tests.plain.values import NOW
from tests.support import assert_same_rows, collect_rows

VERDICT_COLUMNS = ["seq", "id_pedido", "outcome", "estado_after", "dni_admin_after"]


def test_backfill_is_idempotent(store):
    before = collect_rows(store["entrega"])
    created = collect_rows(
        backfill(store, NOW).where("outcome = 'created'").drop("outcome")
    )
    assert created and backfill(store, NOW).where("outcome = 'created'").isEmpty()
    assert_same_rows(store["entrega"], before + created)


def test_corrections_are_idempotent_and_strict_failure_commits_nothing(
    store, awkward_dir
):
    changes_df = store["order_changes"]
    version = store.version
    with pytest.raises(RuleViolation):
        apply_corrections(store, changes_df, strict=True)
    assert store.version == version

    apply_corrections(store, changes_df)
    assert apply_corrections(store, changes_df).isEmpty()
    statuses, deliveries, verdicts = ReferenceResults(awkward_dir).corrected()
    assert_same_rows(store["pedido"].select("id_pedido", "estado"), statuses.items())
    assert_same_rows(
        store["entrega"], [(key, *values) for key, values in deliveries.items()]
    )
    rejected = [verdict[:3] for verdict in verdicts if verdict[2] != "corrected"]
    assert_same_rows(
        store["rejected_corrections"].select("seq", "id_pedido", "reason"), rejected
    )

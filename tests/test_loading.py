"""Tests for load job output and for safe handling of reruns and interruptions."""

import os
from datetime import date

import pytest
from scoopflow.model import STORE_SCHEMAS
from scoopflow.plans.integrity import queries as checks
from scoopflow.plans.loading import catalog
from scoopflow.plans.people import ensure_supplier, read_people
from scoopflow.sources.csv_tables import read_roster
from scoopflow.sources.store import create_scratch_store
from tests import awkward
from tests.plain import ReferenceResults
from tests.plain.values import PLACEHOLDER
from tests.support import assert_same_rows, make_df, collect_rows


@pytest.fixture(scope="module")
def answers(awkward_dir):
    return ReferenceResults(awkward_dir)


def test_existing_names_keep_their_ids(spark):
    store = create_scratch_store(spark)
    catalog.load_names(
        store, make_df(spark, [(5, "familia", "b"), (6, "familia", "c")], "name_lists")
    )
    incoming_df = make_df(
        spark,
        [(1, "familia", "a"), (2, "familia", " c"), (3, "categoria", "c")],
        "name_lists",
    )
    assert_same_rows(
        catalog.load_names(store, incoming_df),
        [("familia", "a", 3, 1), ("categoria", "c", 1, 3)],
    )
    assert_same_rows(store["familia"], [(1, "b"), (2, "c"), (3, "a")])


def test_product_load_is_idempotent_and_quarantines_rejected_rows(store, answers):
    catalog.load_names(store, store["name_lists"])
    expected = list(answers.load_products())
    assert_same_rows(catalog.load_products(store, store["product_catalog"]), expected)
    rejected = [(row[0], row[5]) for row in expected if row[5] != "inserted"]
    assert_same_rows(store["rejected_products"].select("line_no", "reason"), rejected)

    catalog.load_products(store, store["product_catalog"])
    assert_same_rows(
        store["producto"], [row[1:5] for row in expected if row[5] == "inserted"]
    )
    assert store["rejected_products"].count() == len(rejected)


def test_placeholder_supplier_is_added_once_at_head_office(store):
    assert not ensure_supplier(store)
    store.commit(replace={"usuario": store["usuario"].where("NOT es_proveedor")})
    assert ensure_supplier(store) and not ensure_supplier(store)
    suppliers_df = (
        read_people(store).where("es_proveedor").select("dni", "id_suc", "activo")
    )
    assert collect_rows(suppliers_df) == [(PLACEHOLDER, awkward.OFFICE, True)]


@pytest.mark.parametrize(
    ("load", "source", "quarantine"),
    [
        (catalog.load_products, "product_catalog", "rejected_products"),
    ],
)
def test_quarantine_retains_rows_from_previous_loads(
    spark, store, load, source, quarantine
):
    store.commit(create={name: STORE_SCHEMAS[name] for name in catalog.NAME_TABLES})
    for blank_line_no in (-1, -2, -1):
        load(store, make_df(spark, [(blank_line_no,)], source))
    assert sorted(row[0] for row in collect_rows(store[quarantine])) == [-2, -1]

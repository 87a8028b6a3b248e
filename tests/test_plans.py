"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from scoopflow.operators import balance
from scoopflow.plans.registry import discover_queries
from tests.support import final_plan

UNSCALABLE_OPERATORS = (
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Exchange SinglePartition"
)


@pytest.fixture
def plan_of(spark, awkward_dir, monkeypatch, configure):
    """Return a function that gets a query's final plan with small-input repartitioning disabled."""
    monkeypatch.setattr(balance, "SPLIT_BYTES", 0)
    configure("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: final_plan(discover_queries()[name](spark, awkward_dir))


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("sheet_cells", 0),
        ("sheet_dates", 0),
        ("stage_order_items", 0),
        ("order_file_dates", 0),
        ("sheet_product_hits", 1),
        ("missing_product_counts", 1),
        ("weekly_demand_trend", 2),
    ],
)
def test_plan_has_expected_shuffles_and_parses_files_at_most_once(
    plan_of, name, n_shuffles
):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) == n_shuffles
    assert plan.count("ArrowEvalPython [split(") <= 1
    assert not re.search(UNSCALABLE_OPERATORS, plan)


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("top_products_per_branch")
    assert "GreaterThan(cantidad,0)" in plan
    assert (
        "<id_pedido:bigint,estado:string,fecha_emision:timestamp_ntz,id_suc:bigint>"
        in plan
    )


def test_reports_do_not_materialize_unused_results(plan_of, saved_plans):
    assert (
        plan_of("sheets_left_out").count("ArrowEvalPython [split(") == 1
        and not saved_plans
    )


def test_listing_unusable_sheets_does_not_read_materialized_tokens(
    plan_of, saved_plans
):
    plan_of("branch_daily_demand")
    (plan,) = [plan for plan in saved_plans if "no_branch" in plan]
    assert "FileScan parquet" in plan and "tokens" not in plan


@pytest.mark.parametrize("name", ["branch_daily_demand"])
def test_intermediate_plans_avoid_unscalable_operators(plan_of, saved_plans, name):
    assert not re.search(UNSCALABLE_OPERATORS, plan_of(name) + "".join(saved_plans))

"""Test approximate results: sketches against exact aggregates, and models on holdout data."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime

import numpy as np
import pytest

from scoopflow.functions.sql import with_sql_columns
from scoopflow.plans.analytics import queries
from scoopflow.plans.analytics.demand import weekly_units
from scoopflow.plans.models import queries as models
from scoopflow.plans.models.forecast import forecast_demand
from scoopflow.plans.models.orders import cancellation_model, lead_time_model
from scoopflow.plans.models.replenishment import fit_and_score_send_quantity
from scoopflow.plans.models.segments import segment_branches
from scoopflow.plans.sheets.stored import load_stock_counts
from scoopflow.sources.store import Store
from scoopflow.workspace import materialize
from tests.plain import ReferenceResults
from tests.plain.values import group_by
from tests.support import assert_same_rows, make_df, collect_rows, run_sql, sample_dir

ORDER_LINES_SQL = "contiene JOIN pedido USING (id_pedido) WHERE id_producto IS NOT NULL AND cantidad > 0"


@pytest.fixture(scope="module")
def folder():
    return str(sample_dir("sf0.01"))


@pytest.fixture(scope="module")
def history(spark, folder):
    return Store(spark, folder)


def test_approx_product_reach_is_within_tolerance(spark, folder):
    _, exact = run_sql(
        f"""SELECT id_producto, coalesce(strftime(fecha_emision, '%Y-%m'), 'all'), count(*),
            count(DISTINCT id_pedido), count(DISTINCT dni_empleado)
        FROM {ORDER_LINES_SQL} AND fecha_emision IS NOT NULL
        GROUP BY id_producto, ROLLUP (strftime(fecha_emision, '%Y-%m'))""",
        folder,
    )
    estimated = sorted(collect_rows(queries.approx_product_reach(spark, folder)))
    assert [row[:3] for row in estimated] == [row[:3] for row in sorted(exact)]
    for estimated_row, exact_row in zip(estimated, sorted(exact)):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_approx_lead_time_quantiles_have_bounded_rank_error(spark, folder):
    _, exact = run_sql(
        """SELECT dni_proveedor, list_sort(list(epoch(fecha_recepcion - fecha_emision) / 3600))
        FROM entrega JOIN pedido USING (id_pedido)
        WHERE dni_proveedor IS NOT NULL AND fecha_recepcion >= fecha_emision GROUP BY 1""",
        folder,
    )
    estimated = sorted(collect_rows(queries.approx_lead_time_quantiles(spark, folder)))
    assert [row[:2] for row in estimated] == [
        (dni, len(hours)) for dni, hours in sorted(exact)
    ]
    for (_, n, *estimates), (_, hours) in zip(estimated, sorted(exact)):
        for quantile, value in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(bisect_left(hours, value) + 1, bisect_right(hours, value) + 1)
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.005 * n + 1


def test_frequent_product_sets_are_complete(spark, folder):
    _, rows = run_sql(
        f"SELECT id_producto, list(id_pedido) FROM {ORDER_LINES_SQL} GROUP BY 1", folder
    )
    orders_by_item = {item: set(orders) for item, orders in rows}
    n_baskets = len(set().union(*orders_by_item.values()))
    expected = []
    stack = [((item,), orders) for item, orders in orders_by_item.items()]
    while stack:
        prefix, orders = stack.pop()
        for item in (item for item in orders_by_item if item > prefix[-1]):
            itemset = (*prefix, item)
            baskets = orders & orders_by_item[item]
            if len(baskets) >= max(5, n_baskets / 100):
                stack.append((itemset, baskets))
                expected.append(
                    (
                        ",".join(map(str, itemset)),
                        len(itemset),
                        len(baskets),
                        len(baskets) / n_baskets,
                    )
                )
    assert_same_rows(queries.frequent_product_sets(spark, folder), expected)


def test_forecast_beats_baselines_without_data_leakage(history):
    weekly_df = weekly_units(*history.read("pedido", "contiene"))
    first_week = date(2025, 12, 1)
    scored = forecast_demand(weekly_df, first_week)
    metrics = scored.metrics
    assert metrics["rmse"] < min(metrics["rmse_of_zero"], metrics["rmse_of_last_week"])
    train_only = forecast_demand(weekly_df.where("week < '2025-12-01'"), first_week)
    assert_same_rows(
        train_only.rows.drop("actual_units"),
        collect_rows(scored.rows.drop("actual_units")),
    )
    assert scored.rows.where("(forecast_units >= 0) IS NOT TRUE").isEmpty()


def test_forecast_weekly_demand_covers_all_series_and_beats_baselines(spark, folder):
    units_sql = "coalesce(sum(cantidad) FILTER (date_trunc('week', fecha_emision) = {}), 0)::BIGINT"
    _, expected = run_sql(
        f"""SELECT id_suc, id_producto, week, {units_sql.format("week")}, {units_sql.format("week - 7")}
        FROM (SELECT DATE '2025-12-01' + 7 * range::INT AS week FROM range(4)), {ORDER_LINES_SQL}
            AND estado IS DISTINCT FROM 'cancelado' AND id_suc IS NOT NULL
        GROUP BY ALL HAVING min(fecha_emision) < '2025-12-01' ORDER BY ALL""",
        folder,
    )
    rows = sorted(collect_rows(models.forecast_weekly_demand(spark, folder)))
    assert [row[:4] for row in rows] == [row[:4] for row in expected]
    actual, last_week = np.array([row[3:] for row in expected]).T
    error = np.linalg.norm(actual - [row[4] for row in rows])
    assert error < min(np.linalg.norm(actual), np.linalg.norm(actual - last_week))


def test_predict_lead_time_covers_holdout_orders_and_beats_median(spark, folder):
    hours_sql = "epoch(fecha_recepcion - fecha_emision) / 3600"
    source_sql = "pedido JOIN entrega USING (id_pedido) WHERE fecha_recepcion >= fecha_emision AND"
    _, ((median,),) = run_sql(
        f"SELECT median({hours_sql}) FROM {source_sql} fecha_recepcion < '2025-06-01'",
        folder,
    )
    _, holdout = run_sql(
        f"SELECT id_pedido, {hours_sql} FROM {source_sql} fecha_emision >= '2025-06-01'",
        folder,
    )
    rows = collect_rows(models.predict_lead_time(spark, folder))
    assert_same_rows([row[:2] for row in rows], holdout)
    _, actual, predicted = np.array(rows).T
    assert np.abs(actual - predicted).mean() <= 0.85 * np.abs(actual - median).mean()


def test_predict_cancellation_covers_closed_holdout_orders(spark, folder):
    _, holdout = run_sql(
        """SELECT id_pedido, estado = 'cancelado' FROM pedido
        WHERE estado IN ('cancelado', 'entregado') AND fecha_emision >= '2025-04-01'""",
        folder,
    )
    assert_same_rows(
        models.predict_cancellation(spark, folder).drop("probability"), holdout
    )


def test_predict_send_quantity_covers_holdout_counts_and_beats_mean(spark, folder):
    counts = [
        c
        for c in ReferenceResults(folder).cleaned
        if None not in (c.salon, c.fecha, c.id_suc)
    ]
    splits = group_by(counts, lambda count: count.fecha >= date(2025, 12, 1))
    rows = collect_rows(models.predict_send_quantity(spark, folder))
    holdout = [
        (count.file_name, count.producto, count.mandar) for count in splits[True]
    ]
    assert_same_rows([row[:3] for row in rows], holdout)
    train_by_product = group_by(splits[False], lambda count: count.producto)
    means = [
        np.mean([c.mandar for c in train_by_product[row[1]] or splits[False]])
        for row in rows
    ]
    actual, predicted = np.array([row[2:] for row in rows]).T
    assert np.linalg.norm(actual - predicted) <= 0.85 * np.linalg.norm(actual - means)


def test_forecast_is_robust_to_outlier_order(history):
    weekly_df = weekly_units(*history.read("pedido", "contiene"))
    outlier_df = with_sql_columns(
        weekly_df, units="IF(id_suc = 5 AND week = '2025-11-03', 10000, 1) * units"
    )
    metrics = forecast_demand(outlier_df, date(2025, 12, 1)).metrics
    assert metrics["rmse"] < min(metrics["rmse_of_zero"], metrics["rmse_of_last_week"])


@pytest.mark.parametrize("back_dated", ["false", "id_pedido % 3 = 0"])
def test_lead_time_model_beats_median_baseline(history, tmp_path, back_dated):
    issued_at_sql = f"IF({back_dated}, TIMESTAMP_NTZ'2024-12-04', fecha_emision)"
    tables = with_sql_columns(
        history["pedido"], fecha_emision=issued_at_sql
    ), *history.read("contiene", "entrega")
    scored = lead_time_model(*tables, datetime(2025, 6, 1), str(tmp_path / "model"))
    _, actual, predicted = np.array(collect_rows(scored.rows)).T
    assert scored.metrics["mae"] == pytest.approx(np.abs(actual - predicted).mean())
    assert (
        scored.metrics["mae"] <= 0.85 * scored.metrics["mae_of_median"]
        and predicted.min() >= 0
    )


def test_cancelled_orders_rank_above_delivered_orders(history, tmp_path):
    scored = cancellation_model(
        *history.read("pedido", "contiene"),
        datetime(2025, 4, 1),
        str(tmp_path / "model"),
    )
    _, cancelled, probability = np.array(collect_rows(scored.rows)).T
    auc = (
        np.sign(probability[cancelled == 1, None] - probability[cancelled == 0]).mean()
        + 1
    ) / 2
    assert scored.metrics["auc"] == pytest.approx(auc) and auc >= 0.65


def test_send_quantity_model_beats_product_mean_without_label_leakage(history):
    counts_df = materialize(load_stock_counts(history))
    cutoff = date(2025, 12, 1)
    scored = fit_and_score_send_quantity(counts_df, cutoff)
    assert scored.metrics["rmse"] <= 0.85 * scored.metrics["rmse_of_product_mean"]
    masked = fit_and_score_send_quantity(
        with_sql_columns(counts_df, mandar="IF(fecha < '2025-12-01', mandar, 99)"),
        cutoff,
    )
    assert_same_rows(
        masked.rows.drop("mandar"), collect_rows(scored.rows.drop("mandar"))
    )


def test_segments_are_compact_converged_and_deterministic(history, folder):
    orders_df, lines_df = history.read("pedido", "contiene")
    result = sorted(collect_rows(models.cluster_branches(history.spark, folder)))
    assert_same_rows(
        segment_branches(orders_df, lines_df.repartition(7)).branches, result
    )

    _, totals = run_sql(
        f"SELECT id_suc, id_producto, sum(cantidad) FROM {ORDER_LINES_SQL} GROUP BY ALL",
        folder,
    )
    units = {(branch, item): n for branch, item, n in totals}
    branches, _, segments, distances = map(np.array, zip(*result))
    product_mixes = np.array(
        [
            [units.get((b, item), 0) for item in {item for _, item in units}]
            for b in branches
        ]
    )
    profiles = product_mixes / product_mixes.sum(axis=1, keepdims=True)
    centroids = np.array([profiles[segments == n].mean(axis=0) for n in (1, 2, 3, 4)])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(dict.fromkeys(segments)) == [1, 2, 3, 4]
    assert (centroid_distances.argmin(axis=1) + 1 == segments).all()
    assert distances == pytest.approx(centroid_distances.min(axis=1))
    assert (distances**2).sum() <= 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_identical_product_mixes_share_a_segment(spark):
    orders_df = make_df(spark, [(n, None, None, n) for n in (1, 2, 3)], "pedido")
    lines_df = make_df(spark, [(1, 7, 1), (2, 8, 2), (3, 7, 3)], "contiene")
    segments = segment_branches(orders_df, lines_df)
    assert_same_rows(
        segments.branches, [(1, 1, 1, 0.0), (2, 2, 2, 0.0), (3, 3, 1, 0.0)]
    )
    assert_same_rows(segments.profiles.where("share > 0"), [(1, 7, 1.0), (2, 8, 1.0)])


def test_near_identical_product_mixes_leave_no_empty_segments(spark):
    mixes = [(1, 0)] * 30 + [(0, 1), (1000, 1), (1_000_000, 1)]
    orders_df = make_df(
        spark, [(n, None, None, n) for n in range(len(mixes))], "pedido"
    )
    lines = [
        (n, item, units)
        for n, mix in enumerate(mixes)
        for item, units in enumerate(mix)
    ]
    branches_df = segment_branches(
        orders_df, make_df(spark, lines, "contiene")
    ).branches
    assert [row[2] for row in sorted(collect_rows(branches_df))] == [1] * 30 + [2, 3, 4]


def test_product_mixes_contain_only_ordered_products(spark):
    orders_df = make_df(spark, [(n, None, None, n) for n in (1, 2, 3)], "pedido")
    large_order_lines = [(3, item, 1) for item in range(100, 2100)]
    lines_df = make_df(
        spark, [(1, 7, 4), (2, 7, 3), (2, 8, 1), *large_order_lines], "contiene"
    )
    segments = segment_branches(orders_df, lines_df, n_segments=2)
    assert_same_rows(
        segments.profiles.where("segment = 1"), [(1, 7, 0.875), (1, 8, 0.125)]
    )
    distances = [row[3] for row in sorted(collect_rows(segments.branches))]
    assert distances == pytest.approx([2**0.5 / 8, 2**0.5 / 8, 0])
    assert segment_branches(orders_df, lines_df.limit(0)).branches.isEmpty()

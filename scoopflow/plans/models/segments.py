"""Segment branches by product mix.

Mixes are sparse: each lists only the products its branch ordered, rather than the full catalog.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoopflow.functions.sql import with_sql_columns, summarize
from scoopflow.operators.balance import prepare_lookup
from scoopflow.operators.ordered import number_rows
from scoopflow.plans.analytics.lines import filter_valid_lines
from scoopflow.workspace import run_concurrently, materialize, materialize_with_metrics

# k-means converges to a local optimum, so run it with several seeds and keep the best model.
SEEDS = (1, 2, 3, 4)
PROFILES_PER_TASK = 10_000


@dataclass(frozen=True)
class Segments:
    """Each branch's ``segment`` and ``distance``, and each segment's mean ``share`` per product.

    A segment's profile omits products that none of its branches ordered.
    """

    branches: DataFrame
    profiles: DataFrame


def segment_branches(
    orders: DataFrame, lines: DataFrame, n_segments: int = 4
) -> Segments:
    """Cluster branches by each product's share of units; number segments by lowest branch id."""
    order_lines = filter_valid_lines(lines).join(
        orders.where("id_suc IS NOT NULL"), "id_pedido"
    )
    totals = summarize(
        order_lines.groupBy("id_suc", "id_producto"), units="sum(cantidad)"
    )
    totals = materialize(totals)
    product_indices = number_rows(
        totals.select("id_producto").distinct(), ["id_producto"], "axis", after=-1
    )
    branch_items = summarize(
        totals.join(product_indices, "id_producto").groupBy("id_suc"),
        items="sort_array(collect_list(struct(axis, id_producto, units)))",
        units="sum(units)",
    )
    mix_fields = "item.axis AS axis, item.id_producto AS id_producto, item.units / units AS own_share"
    profiles, metrics = materialize_with_metrics(
        branch_items.selectExpr(
            "id_suc", "units", f"transform(items, item -> struct({mix_fields})) AS mix"
        ),
        n_branches="count(*)",
        n_products="max(element_at(mix, -1).axis) + 1",
    )
    clustered = materialize(_assign_clusters(profiles, n_segments, **metrics))

    clusters = summarize(
        clustered.groupBy("cluster"), first="min(id_suc)", size="count(*)"
    )
    sorted_clusters = sorted(clusters.collect(), key=lambda row: row["first"])
    ids, sizes = (
        ", ".join(str(row[name]) for row in sorted_clusters)
        for name in ("cluster", "size")
    )
    segment_expr = (
        f"INT(array_position(CAST(array({ids}) AS ARRAY<INT>), cluster)) AS segment"
    )
    branch_shares = clustered.selectExpr("id_suc", "units", segment_expr, "inline(mix)")
    mean_expr = (
        f"sum(own_share) / element_at(CAST(array({sizes}) AS ARRAY<BIGINT>), segment)"
    )
    centroids = prepare_lookup(
        summarize(branch_shares.groupBy("segment", "id_producto"), share=mean_expr)
    )
    return Segments(_centroid_distances(branch_shares, centroids), centroids)


def _centroid_distances(branch_shares: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each branch's distance to its centroid, summing absent products as a single term."""
    centroid_stats = summarize(
        centroids.groupBy("segment"), n_all="count(*)", all_squares="sum(share * share)"
    )
    branch_stats = summarize(
        branch_shares.join(centroids, ["segment", "id_producto"]).groupBy(
            "id_suc", "units", "segment"
        ),
        n_own="count(*)",
        own_squares="sum(share * share)",
        gaps="sum(pow(own_share - share, 2))",
    )
    absent_squares_expr = "IF(n_own = n_all, 0, greatest(all_squares - own_squares, 0))"
    return branch_stats.join(centroid_stats, "segment").selectExpr(
        "id_suc", "units", "segment", f"sqrt(gaps + {absent_squares_expr}) AS distance"
    )


def _assign_clusters(
    profiles: DataFrame, n_segments: int, n_branches: int, n_products: int
) -> DataFrame:
    """Add ``cluster``. Partition and sort by branch id, as initialization depends on row layout."""
    k = profiles.select("mix").distinct().limit(n_segments).count()
    if k < 2:
        return with_sql_columns(profiles, cluster="0")
    repartitioned = profiles.repartition(-(-n_branches // PROFILES_PER_TASK), "id_suc")
    features = _sparse_vector(n_products, "mix.axis", "mix.own_share")
    vectors = materialize(
        repartitioned.sortWithinPartitions("id_suc").withColumn("features", features)
    )
    # With fewer init steps than segments, near-identical profiles can leave a segment empty.
    params = {
        "k": k,
        "initSteps": k,
        "tol": 0,
        "maxIter": 1000,
        "predictionCol": "cluster",
    }
    estimators = [KMeans(seed=seed, **params) for seed in SEEDS]
    models = run_concurrently(
        profiles.sparkSession,
        *[partial(estimator.fit, vectors) for estimator in estimators],
    )
    best_model = min(
        models,
        key=lambda m: (-sum(map(bool, m.summary.clusterSizes)), m.summary.trainingCost),
    )
    return best_model.transform(vectors).drop("features")


def _sparse_vector(size: int, indices: str, values: str) -> Column:
    """Build a sparse vector column via JSON, since MLlib has no column function to create one."""
    fields = f"0 AS type, {size} AS size, {indices} AS indices, {values} AS values"
    vector_json = F.expr(f"to_json(struct(struct({fields}) AS vector))")
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]

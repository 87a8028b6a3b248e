"""Identity resolution, for use before correcting ids or loading a roster."""

from pyspark.sql import DataFrame

from scoopflow.functions.sql import with_sql_columns, summarize
from scoopflow.functions.text import blank_to_null
from scoopflow.operators.balance import prepare_lookup
from scoopflow.operators.graph import resolve_chains, connected_components
from scoopflow.workspace import materialize


def resolve_latest_ids(requests: DataFrame) -> DataFrame:
    """Resolve each corrected dni to its final value, flagging circular chains.

    If a dni has several corrections, only the first is followed.
    """
    corrections = requests.where("kind = 'rekey_person' AND dni <> new_dni")
    edges = summarize(corrections.groupBy("dni"), target="min_by(new_dni, request_id)")
    return resolve_chains(edges.withColumnRenamed("dni", "source")).selectExpr(
        "source AS dni",
        "target AS final_dni",
        "INT(hops) AS n_hops",
        "hops IS NULL AS circular",
    )


def identity_clusters(roster: DataFrame, people: DataFrame) -> DataFrame:
    """Cluster roster lines and stored people by shared dni or email; return each line's cluster.

    Records that share a value are linked to a single hub record, so the edge count grows linearly
    rather than quadratically, even when millions of records use the same placeholder email.
    """
    records = roster.select("line_no", "dni", "mail").union(
        people.selectExpr("NULL", "dni", "mail")
    )
    records = materialize(
        with_sql_columns(
            records,
            node="monotonically_increasing_id()",
            mail=f"lower({blank_to_null('mail')})",
        )
    )
    identifiers = records.selectExpr(
        "node", "posexplode(array(dni, mail)) AS (field, value)"
    ).dropna()
    hubs = summarize(
        identifiers.groupBy("field", "value"), hub="min(node)", n_records="count(*)"
    )
    edges = identifiers.join(
        prepare_lookup(hubs.where("n_records > 1")), ["field", "value"]
    )
    components = materialize(
        connected_components(edges.selectExpr("node AS a", "hub AS b"))
    )

    with_components = records.select("node", "line_no").join(components, "node", "left")
    clusters = summarize(
        with_components.where("component IS NOT NULL").groupBy("component"),
        cluster_line="min(line_no)",
        n_lines="count(line_no)",
        n_stored="count_if(line_no IS NULL)",
    )
    return (
        with_components.where("line_no IS NOT NULL")
        .join(prepare_lookup(clusters), "component", "left")
        .selectExpr(
            "line_no",
            "coalesce(cluster_line, line_no) AS cluster_line",
            "coalesce(n_lines, 1) AS n_lines",
            "coalesce(n_stored, 0) AS n_stored",
        )
    )

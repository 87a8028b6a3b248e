"""Reference SQL for selected queries, written in the DuckDB dialect against the input tables.

The statements favor readability over scalability. Tests validate the Spark jobs against them.
"""

from importlib import resources


def get_query_sql(area: str, query_name: str) -> str:
    """Return the reference SQL for ``query_name`` in the ``scoopflow.plans.<area>`` package."""
    return (
        resources.files(f"scoopflow.plans.{area}") / "sql" / f"{query_name}.sql"
    ).read_text("utf-8")

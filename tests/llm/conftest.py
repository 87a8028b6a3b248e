"""Shared fixtures for the corpus tests."""

import duckdb
import pytest


@pytest.fixture
def run_statement():
    """Provide a function that queries a data directory with DuckDB and returns (columns, rows)."""

    def run_query(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
        with duckdb.connect() as connection:
            for name in "documents", "benchmark":
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
            result = connection.sql(sql)
            return result.columns, result.fetchall()

    return run_query

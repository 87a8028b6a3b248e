"""Materialize intermediate results so that they survive executor loss.

All data is written under the shared directory configured by ``spark.checkpoint.dir``.
"""

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SCRATCH_ENV_VAR = "SCOOPFLOW_SCRATCH"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, setting it if necessary.

    ``spark.checkpoint.dir`` is required except in local mode, which falls back to the
    ``SCOOPFLOW_SCRATCH`` environment variable and then to a directory inside the warehouse.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
        sc.setCheckpointDir(
            configured_dir or os.environ.get(SCRATCH_ENV_VAR) or default_dir
        )
    elif (
        configured_dir
        and urlparse(configured_dir).path.strip("./") not in sc.getCheckpointDir()
    ):
        sc.setCheckpointDir(configured_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so that multiple plans can read it without recomputing it."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate named SQL aggregates over them in the same pass."""
    return _save_with_metrics(materialize, rows, aggregates)


def save_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, enabling column pruning."""
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_table_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize_with_metrics``, but write a scratch table, which suits wide rows."""
    return _save_with_metrics(save_table, rows, aggregates)


def save_iteration(rows: DataFrame, predicate: str = "true") -> tuple[DataFrame, int]:
    """Write one iteration's result to a scratch table and count the rows matching ``predicate``.

    A checkpoint inherits the optimizer's size estimate, which every self-join squares until
    planning takes longer than execution. Writing a table resets the estimate to the actual size.
    """
    saved_df, metrics = materialize_table_with_metrics(rows, n=f"count_if({predicate})")
    return saved_df, metrics["n"]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _save_with_metrics(
    save_fn: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    aggregates: dict[str, str],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    metric_exprs = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return save_fn(rows.observe(observation, *metric_exprs)), observation.get

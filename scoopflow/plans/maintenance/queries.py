"""Named queries that dry-run a data directory's ``maintenance_requests`` against its tables."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scoopflow.model import REPORTING_TIME
from scoopflow.plans.lifecycle.backfill import backfill
from scoopflow.plans.maintenance import (
    batch,
    deletes,
    identities,
    leavers,
    moves,
    rekeys,
)
from scoopflow.sources.edits import editing
from scoopflow.sources.store import Store, create_dry_run_store
from scoopflow.sources.tables import Layout
from scoopflow.sources.versions import order_change_feed


def reassign_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign orders to another branch or issuer, revalidating the role rules."""
    return _dry_run(moves.reassign, spark, data_dir)


def transfer_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer people between branches, keeping administrators and suppliers at head office."""
    return _dry_run(moves.transfer, spark, data_dir)


def delete_restricted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete branches, products, categories, families and roles only if they are unreferenced."""
    return _dry_run(deletes.delete_unreferenced, spark, data_dir)


def delete_orders_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete orders together with their lines and deliveries."""
    return _dry_run(deletes.delete_orders, spark, data_dir)


def delete_people_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete people and their roles, unless an order or delivery references one of those roles."""
    return _dry_run(deletes.delete_people, spark, data_dir)


def rekey_people_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct people's ids and cascade each change to their roles, orders and deliveries."""
    return _dry_run(rekeys.rekey_people, spark, data_dir)


def rekey_ids_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renumber orders, products and branches and cascade the new ids to all child rows."""
    return _dry_run(rekeys.rekey_ids, spark, data_dir)


def deactivate_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deactivate people who cannot be deleted, and report the affected open orders and branches."""
    return _dry_run(leavers.deactivate, spark, data_dir)


def apply_maintenance_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all requests as a strict batch, retry without rejected ones; report changes per table."""
    store = Store(spark, data_dir)
    return batch.dry_run_batch(store, store["maintenance_requests"])


def changed_order_rows(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Backfill deliveries, then reassign and delete orders; return the resulting change feed.

    Inserts, updates and deletes come from diffing the two versions, as for any downstream replica.
    """
    store = create_dry_run_store(spark, data_dir)
    backfill(store, now)
    with editing(store) as staged:
        moves.reassign(staged, store["maintenance_requests"])
        deletes.delete_orders(staged, store["maintenance_requests"])
    return order_change_feed(Store(spark, data_dir), store)


def follow_dni_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each corrected id to the last id in its correction chain, if the chain terminates."""
    return identities.resolve_latest_ids(Store(spark, data_dir)["maintenance_requests"])


def person_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster roster rows and stored people linked by a shared id or email, for review."""
    return identities.identity_clusters(
        *Store(spark, data_dir).read("staff_roster", "usuario")
    )


def _dry_run(
    job: Callable[[Store, DataFrame], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    store = create_dry_run_store(spark, data_dir)
    return job(store, store["maintenance_requests"])

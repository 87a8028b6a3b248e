"""Shared helpers for reading and updating people and their roles.

Business rules use a denormalized schema: one row per person with boolean role flags. A store holds
either that schema or ``usuario`` plus three role tables. Null flags are treated as false.
"""

from pyspark.sql import Column, DataFrame

from scoopflow.functions.sql import with_sql_columns, literal, summarize
from scoopflow.model import (
    HEAD_OFFICE_NAME,
    PLACEHOLDER_SUPPLIER,
    PLACEHOLDER_SUPPLIER_NAME,
    ROLES,
    get_store_columns,
)
from scoopflow.sources.store import Store

ACTIVE_EMPLOYEE = "(activo AND es_empleado) IS TRUE"
ACTIVE_MANAGER = "(activo AND es_empleado AND es_encargado) IS TRUE"
ACTIVE_ADMIN = "(activo AND es_administrador) IS TRUE"


def read_people(store: Store) -> DataFrame:
    """Return one row per person in the store, with role flags."""
    people = store["usuario"]
    if not has_role_tables(store):
        return people
    for role in ROLES:
        people = people.join(
            with_sql_columns(store[role], **{f"es_{role}": "true"}), "dni", "left"
        )
    return people.fillna(False, [f"es_{role}" for role in ROLES])


def has_role_tables(store: Store) -> bool:
    """Return whether roles are stored in separate tables rather than as flags on ``usuario``."""
    return "empleado" in store


def split_roles(people: DataFrame) -> dict[str, DataFrame]:
    """Normalize ``people`` into ``usuario`` and the three role tables."""
    role_tables = {
        role: people.where(f"es_{role}").select(get_store_columns(role))
        for role in ROLES
    }
    return {"usuario": people.select(get_store_columns("usuario")), **role_tables}


def people_snapshot(store: Store, people: DataFrame) -> dict[str, DataFrame]:
    """Return the replacement tables that persist ``people`` in the store's existing schema."""
    return split_roles(people) if has_role_tables(store) else {"usuario": people}


def head_office(branches: DataFrame) -> Column:
    """Return the head office id as a scalar subquery, which is null if there is none."""
    head_offices = branches.where(f"nombre = {literal(HEAD_OFFICE_NAME)}")
    return summarize(head_offices, head_office="min(id_suc)").scalar()


def default_supplier(people: DataFrame) -> Column:
    """Return the supplier for system-generated deliveries as a scalar subquery."""
    supplier_expr = f"coalesce(min(dni), {literal(PLACEHOLDER_SUPPLIER)})"
    return summarize(people.where("es_proveedor"), supplier=supplier_expr).scalar()


def default_staff_by_branch(people: DataFrame) -> DataFrame:
    """Return the lowest active manager, employee and admin ``dni`` per ``id_suc``, null included."""
    return summarize(
        people.where("activo").groupBy("id_suc"),
        manager=f"min(dni) FILTER (WHERE {ACTIVE_MANAGER})",
        employee=f"min(dni) FILTER (WHERE {ACTIVE_EMPLOYEE})",
        admin=f"min(dni) FILTER (WHERE {ACTIVE_ADMIN})",
    )


def ensure_supplier(store: Store) -> bool:
    """Add the placeholder supplier at head office if no supplier exists; return True if added."""
    tables = placeholder_supplier_snapshot(store)
    if (
        not tables
        or store["sucursal"].where(f"nombre = {literal(HEAD_OFFICE_NAME)}").isEmpty()
    ):
        return False
    store.commit(replace=tables)
    return True


def placeholder_supplier_snapshot(
    store: Store, deliveries: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Return replacement tables that upsert the placeholder supplier, at head office if it exists.

    The result is empty if a supplier already exists, or if ``deliveries`` is given but has no rows.
    """
    people = read_people(store)
    if not people.where("es_proveedor").isEmpty():
        return {}
    if deliveries is not None and deliveries.isEmpty():
        return {}
    placeholder = with_sql_columns(
        store.spark.range(1).select(
            head_office(store.read_or_empty("sucursal")).alias("id_suc")
        ),
        dni=literal(PLACEHOLDER_SUPPLIER),
        nombre=literal(PLACEHOLDER_SUPPLIER_NAME),
        activo="true",
        **{f"es_{role}": "false" for role in ROLES},
    )
    all_people = people.unionByName(placeholder.join(people, "dni", "left_anti"), True)
    updated_people = with_sql_columns(
        all_people, es_proveedor=f"dni = {literal(PLACEHOLDER_SUPPLIER)}"
    )
    return people_snapshot(store, updated_people)

"""Table schemas and constants for the order system.

Table and column names use the business's Spanish terms; see the glossary in the README.
"""

from datetime import datetime

ORDER_STATUSES = ("emitido", "aprobado", "preparado", "entregado", "cancelado")
ROLES = ("empleado", "administrador", "proveedor")
ORDER_TABLES = ("pedido", "contiene", "entrega")
HEAD_OFFICE_NAME = "Casa Central"

# Default supplier recorded on deliveries when no user has the supplier role.
PLACEHOLDER_SUPPLIER = "30-00000000-0"
PLACEHOLDER_SUPPLIER_NAME = "Proveedor Default"

# Default as-of time for named queries, fixed so that reruns are reproducible.
REPORTING_TIME = datetime(2026, 1, 1)

# Schemas of the eleven store tables, in dependency order (parents before children).
STORE_SCHEMAS = {
    "categoria": "id_categoria BIGINT, nombre STRING",
    "familia": "id_familia BIGINT, nombre STRING",
    "producto": "id_producto BIGINT, nombre STRING, id_categoria BIGINT, id_familia BIGINT",
    "sucursal": (
        "id_suc BIGINT, nombre STRING, calle STRING, numero INT, piso STRING, depto STRING, "
        "localidad STRING, cp STRING"
    ),
    "usuario": (
        "dni STRING, nombre STRING, fecha_nacimiento DATE, mail STRING, id_suc BIGINT, "
        "activo BOOLEAN"
    ),
    "empleado": "dni STRING, es_encargado BOOLEAN",
    "administrador": "dni STRING",
    "proveedor": "dni STRING",
    "pedido": (
        "id_pedido BIGINT, estado STRING, fecha_emision TIMESTAMP_NTZ, id_suc BIGINT, "
        "dni_empleado STRING, dni_admin STRING"
    ),
    "contiene": "id_pedido BIGINT, id_producto BIGINT, cantidad INT",
    "entrega": (
        "id_pedido BIGINT, dni_proveedor STRING, dni_empleado STRING, fecha_recepcion TIMESTAMP_NTZ"
    ),
}

PRIMARY_KEYS = {table: [schema.split()[0]] for table, schema in STORE_SCHEMAS.items()}
PRIMARY_KEYS["contiene"] = ["id_pedido", "id_producto"]

# Input tables that a data directory may contain as ``<name>.parquet``. Historical exports store
# user roles as flags on ``usuario`` instead of in the three role tables.
INPUT_SCHEMAS = {
    "raw_sheets": "file_name STRING, modified_at TIMESTAMP_NTZ, content BINARY",
    "varied_sheets": "file_name STRING, modified_at TIMESTAMP_NTZ, content BINARY",
    "order_files": "file_name STRING, modified_at TIMESTAMP_NTZ, content STRING",
    "product_catalog": (
        "line_no BIGINT, id_producto BIGINT, nombre STRING, familia STRING, categoria STRING"
    ),
    "name_lists": "line_no BIGINT, list_name STRING, nombre STRING, target STRING",
    "staff_roster": (
        "line_no BIGINT, dni STRING, nombre STRING, fecha_nacimiento STRING, mail STRING, "
        "id_suc STRING, activo STRING, tipo STRING, es_encargado STRING"
    ),
    "sucursal": STORE_SCHEMAS["sucursal"],
    "usuario": (
        f"{STORE_SCHEMAS['usuario']}, es_empleado BOOLEAN, es_encargado BOOLEAN, "
        "es_administrador BOOLEAN, es_proveedor BOOLEAN"
    ),
    "pedido": STORE_SCHEMAS["pedido"],
    "contiene": STORE_SCHEMAS["contiene"],
    "entrega": STORE_SCHEMAS["entrega"],
    "order_changes": (
        "seq BIGINT, id_pedido BIGINT, kind STRING, estado STRING, dni_admin STRING, "
        "dni_proveedor STRING, dni_empleado STRING, changed_at TIMESTAMP_NTZ, "
        "received_at TIMESTAMP_NTZ"
    ),
    "maintenance_requests": (
        "request_id BIGINT, requested_at TIMESTAMP_NTZ, kind STRING, id_pedido BIGINT, "
        "id_producto BIGINT, id_suc BIGINT, dni STRING, nombre STRING, new_id_pedido BIGINT, "
        "new_id_producto BIGINT, new_id_suc BIGINT, new_dni STRING, note STRING"
    ),
}


class RuleViolation(ValueError):
    """Raised when a job finds rows that violate the store's constraints. Nothing is written."""


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema string into an ordered mapping of column name to type."""
    return dict(field.split() for field in schema.split(","))


def get_store_columns(table_name: str) -> list[str]:
    """Return the column names of a store table."""
    return list(parse_column_types(STORE_SCHEMAS[table_name]))

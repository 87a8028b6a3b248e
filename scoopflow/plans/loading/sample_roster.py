"""Generate a loadable synthetic staff roster, for trying the system without real personal data."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from scoopflow.functions.sql import with_sql_columns, literal, literals
from scoopflow.model import get_store_columns
from scoopflow.plans.people import head_office
from scoopflow.sources.csv_tables import write_table
from scoopflow.workspace import run_concurrently, materialize

GIVEN_NAMES = (
    "Ana",
    "Bruno",
    "Celia",
    "Darío",
    "Elena",
    "Facundo",
    "Inés",
    "Julián",
    "Lucía",
    "Tomás",
)
SURNAMES = (
    "Acosta",
    "Benítez",
    "Cabrera",
    "Godoy",
    "Ledesma",
    "Molina",
    "Paz",
    "Ríos",
    "Sosa",
    "Vega",
)
ROLE_FOLDERS = {
    "empleado": "empleados",
    "administrador": "administradores",
    "proveedor": "proveedores",
}


@dataclass(frozen=True)
class Position:
    """A job type with its headcount and age ranges. ``manager`` is randomised when None."""

    tipo: str
    active: bool
    headcount: tuple[int, int]
    ages: tuple[int, int] = (18, 65)
    manager: bool | None = False


# Employees work at every branch, the other roles at head office only.
STAFFING = (
    Position("empleado", active=True, headcount=(3, 3), manager=True),
    Position("empleado", active=True, headcount=(5, 5)),
    Position("empleado", active=False, headcount=(1, 3), manager=None),
    Position("administrador", active=True, headcount=(4, 4), ages=(25, 65)),
    Position("administrador", active=False, headcount=(1, 1), ages=(25, 65)),
    Position("proveedor", active=True, headcount=(2, 2)),
    Position("proveedor", active=False, headcount=(1, 1), ages=(18, 40)),
)


def invent_roster(branches: DataFrame, today: date, seed: int = 0) -> DataFrame:
    """Generate staff for every branch. Values are hashed from the seed, branch, position and seat,
    so they do not depend on partitioning. The dni embeds the last three, which keeps it unique.
    """

    def random_int(salt: str, upper_bound: str | int, seat: str = "seat") -> str:
        return f"INT(pmod(xxhash64({seed}L, id_suc, post_no, {seat}, '{salt}'), {upper_bound}))"

    def random_choice(salt: str, choices: tuple[str, ...]) -> str:
        return f"array({literals(choices)})[{random_int(salt, len(choices))}]"

    positions = (
        branches.select("id_suc", head_office(branches).alias("head_office"))
        .selectExpr(
            "*",
            f"inline(array({', '.join(map(_position_struct, enumerate(STAFFING)))}))",
        )
        .where("tipo = 'empleado' OR id_suc = head_office")
    )
    headcount_expr = (
        f"fewest + {random_int('headcount', 'most - fewest + 1', seat='0')}"
    )
    seats = with_sql_columns(positions, seat=f"explode(sequence(1, {headcount_expr}))")
    people = with_sql_columns(
        seats,
        dni=f"concat(1000 + {random_int('dni', 9000)}, post_no, seat, replace(STRING(id_suc), '-', '0'))",
        born_by=f"add_months({literal(today)}, -12 * youngest)",
        born_after=f"add_months({literal(today)}, -12 * (oldest + 1))",
    )
    return people.selectExpr(
        "dni",
        f"concat_ws(' ', {random_choice('given', GIVEN_NAMES)}, {random_choice('first', SURNAMES)}, "
        f"{random_choice('second', SURNAMES)}) AS nombre",
        f"date_sub(born_by, {random_int('born', 'datediff(born_by, born_after)')}) AS fecha_nacimiento",
        "concat('persona', dni, '@example.com') AS mail",
        "id_suc",
        "activo",
        "tipo",
        f"coalesce(manager, {random_int('manager', 2)} = 0) AS es_encargado",
    )


def write_roster(roster: DataFrame, out_dir: str) -> DataFrame:
    """Write the roster, and a matching table per role, as directories of CSV files."""
    roster = materialize(roster)
    tables = {"usuarios": roster}
    for role, folder in ROLE_FOLDERS.items():
        tables[folder] = roster.where(f"tipo = '{role}'").select(
            get_store_columns(role)
        )
    write_tasks = [
        partial(write_table, df, f"{out_dir}/{name}") for name, df in tables.items()
    ]
    run_concurrently(roster.sparkSession, *write_tasks)
    return roster


def _position_struct(numbered: tuple[int, Position]) -> str:
    index, position = numbered
    manager = "NULL" if position.manager is None else position.manager
    return f"""struct(
        {index} AS post_no, '{position.tipo}' AS tipo, {position.active} AS activo,
        BOOLEAN({manager}) AS manager, {position.headcount[0]} AS fewest, {position.headcount[1]} AS most,
        {position.ages[0]} AS youngest, {position.ages[1]} AS oldest)"""

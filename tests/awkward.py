"""Edge-case rows that can be appended to the sample tables or used on their own.

All names, IDs and email addresses are synthetic, and the malformed files are intentional.
"""

import random
from datetime import datetime, timedelta
from itertools import count, product

from scoopflow.model import ORDER_STATUSES

START = datetime(2025, 10, 20, 9)
OFFICE = 901
HARBOUR = 902
HILL = 903
DESERTED = 904

_SHEET_HEADER = (
    "Puerto,,,Fecha:,{},,,,,,\n,pozo,salon,mandar,,hay,,mandar,,hay,mandar\n"
)
_PLAIN_SHEET = _SHEET_HEADER.format("5/10/25") + "Lima ácida,1,1/2,2\nMora,0,0,3\n"

SHEETS = {
    "zzport_plain.csv": _PLAIN_SHEET.encode(),
    "zzport_copy.csv": _PLAIN_SHEET.encode(),
    "zzport_latin.csv": _PLAIN_SHEET.upper()
    .replace(",", ";")
    .replace("\n", "\r")
    .encode("latin-1"),
    "zzport_marked.csv": _PLAIN_SHEET.replace(",", "\t").encode("utf-8-sig"),
    "zzport later (1) 50%.csv": (
        _SHEET_HEADER.format("9.10.2025") + "Lima acida,0,0,1\nMora,2,,\n"
    ).encode(),
    "_zzport_hidden.csv": (
        _SHEET_HEADER.format("7-10-25") + "Mora,-1/4,hay,1 1/2"
    ).encode(),
    "zzport_quoted.csv": (
        b'a|b|c|d\nMora|"1,5"|"x|""y""\r\nz"|-1 1/2\n\n5" cone|""|"""|"\n|||\nq|w|e|r'
    ),
    "zzport_overlaps.csv": (
        _SHEET_HEADER.format("31/02/2025")
        + "Mora,Mora,Mora,Mora,Mora,1,2,3,Lima acida,4\n"
        + "x,Cono,Mora,7,Mora,1,Cono,2,Cono,9,8\n"
        + "Mora,1e1,.5,3.,Mora,1/0,1e999,½,Mora,２,+1\n"
    ).encode(),
    "zzport_sections.csv": (
        "01/02/69 y 3/4/68,,,,,,,,\nTacitas DIET:,,,,Salsas,,,,Tartas\n"
        "Bananas,1,2,3,Choco,1,2,,Mora\nMora al agua,,4,,Dulce d/ leche,,5,,Mora tarta\n"
        "Otros,,,,Cuadrados,,,,Cajas\nMora,,1,1,Brownie,,6,,Mora\n"
        "Tortas heladas,,,,Postre envasado\nMora,1,1,1,Tiramisú,,2\n"
    ).encode(),
    "zzport_typos.csv": (
        _SHEET_HEADER.format("x1/2/25 1/2-25 1 2 25 1/2/025 1/2/0000 _3/3/25 4/4/2025")
        + "Lima\u00a0 acidda,1\nLima acid,1\nLimo acid,1\nSabor gemelo c,2\nPi\ufffda dulce,3\n"
        + "a\0b 😀 nulo\nab 😀 nulo\n\u0301\n¨x\n"
    ).encode(),
    "zzport_long_note.csv": (
        f'3/3/25,"{"nota, larga " * 3000}"\nx\n'
        f'"{"ñ" * 4000}a"\n"{"ñ" * 4000}b"\nfecha 4/4/25\nMora,1'
    ).encode(),
    "zzport_late_date.csv": ("Mora,1\n" * 30 + "fecha,1/1/25\n").encode(),
    "zzport_no_products.csv": b"\n\nfechas 1/1/25,b\nFECHA 2/2/25",
    "zzport_one_column.csv": b"Mora\nLima acida",
    "zzport_empty.csv": b"",
    "zzport_blank.csv": "\ufeff \u2003\r\n\t".encode(),
    "zzport_unclosed.csv": b'Mora,"1\n',
    "zzport_runs_on.csv": b'Mora,"1"2\n',
    "zzport_wide.csv": b"\nMora,1\nMora,1,\n",
    "zzport_shouted.CSV": _PLAIN_SHEET.encode(),
}

_ORDER_HEADER = "producto,cat,fam,cant,fecha\n"
ORDER_FILES = {
    "zzport_1.csv": _ORDER_HEADER
    + "MORA,zumos,,2.9,1/2/69\nLima ácida,zumos,otra,1e1,\n",
    "zzport_002.csv": _ORDER_HEADER
    + "Mora,zumos,,0,mañana\nMora,zumos,,1,2025-1-2 3:4:5\n",
    "zzport_99999999999999999999.csv": _ORDER_HEADER
    + "Mora,Zumos,,1,31/4/2025\nCono,bolsas,,1,3/4/2025 7:05",
    "zzport_bad_times.csv": _ORDER_HEADER
    + "a,,,1,2025-01-01 24:00:00\nb,,,1,2025-01-01 10:00:60\nc,,,1,1/1/25\nd,,,1,0000-01-01\n",
    "zzport_twice.csv": _ORDER_HEADER + "Mora,zumos,,1,\nmora,zumos,,2,\n",
    "zzport_namesakes.csv": _ORDER_HEADER + "Doble,zumos,,1,2025-3-4\n",
    "zzport_family.csv": _ORDER_HEADER + "Doble,zumos,rojos,1,\nMora,zumos,verdes,1,\n",
    "zzport_extremes.csv": "item,a,b\n"
    + "x,2147483647,0\nx,2147483647,1\nx,2147483648,-5\nx,-NaN,1\nx,1e400,\nx,.5,.5\n"
    + 'x,-1.9,3\nx,"1,5",1/2\nx,1d,2f\nx,2147483647.9,\nx,-2147483647,-1\nx,+Infinity\n',
    "zzport_headers.csv": 'nombre, Item ,nombre,x,x, X,,"c,d"\r\n'
    + "a,b,c,1,2,4,8,16,32\r\n\r\nshort\r\n \r\n",
    "zzport_quotes.csv": 'producto,cant\n"a""b"c"d,1\n5" cone,2\n"two\nlines",3\n"open,4\nrest,5\n',
    "zzport_cleaned.csv": "producto_id,producto\n09001,  MORA\n9002\n",
    "zzport_header_only.csv": "producto_id,producto,familia,categoria,pozo,salon,mandar,fecha\n",
    "zzport_empty.csv": "",
    ".zzport_hidden.csv": _ORDER_HEADER + "Mora,zumos,,1,\n",
    "by_town_ñ.csv": "sucursal,cant\n COSTA ,0\n,1\n",
    "two_branches.csv": "sucursal\nCerro\ncerro\n",
    "no_manager.csv": "sucursal\nCerro\n",
    "nobody.csv": "sucursal\nDesierto\n",
    "zzport.txt": _ORDER_HEADER,
}

CATALOG = [
    (9001, "Mora", "rojos", "zumos"),
    (9002, "\u2003Lima ácida\t", None, " zumos"),
    (9003, "Cono", "", "bolsas"),
    (9004, "Diet mora", "ninguna", "diet"),
    (9005, "Mora tarta", None, "zumos"),
    (9006, "Sabor gemelo a", None, "zumos"),
    (9007, "Sabor gemelo b", None, "zumos"),
    (9008, "Piña dulce", None, "Zumos Fríos"),
    (9009, "Doble", "rojos", "zumos"),
    (9010, "Doble", "rojos", "zumos"),
    (9010, "Doble", "verdes", "zumos"),
    (9009, "Triple", "rojos", "zumos"),
    (9011, "Triple", "rojos", "zumos"),
    (9012, 'Copa "d\'or", ${x} \\', None, "zumos"),
    (9013, "", None, "zumos"),
]

NAME_LISTS = [
    ("categoria", "zumos", None),
    ("categoria", "bolsas\u00a0", None),
    ("categoria", "Zumos Fríos", None),
    ("categoria", "sin uso", None),
    ("familia", "rojos", None),
    ("familia", "verdes", None),
    ("file_rule", "zzport", "nowhere"),
    ("file_rule", "zzport", "PUERTO"),
    ("file_rule", "it's \\ ${odd}", "Cerro"),
    ("otra", "zumos", "zumos"),
]

BRANCHES = [
    (OFFICE, "Casa Central", "Uno", 1, None, None, "Centro", "1"),
    (HARBOUR, "Puerto", "Dos", 2, None, "", "Costa", "2"),
    (HILL, "Cerro", "Tres", None, None, None, "Sierra", "3"),
    (DESERTED, "Desierto", "Cuatro", -4, None, None, "Arena", "4"),
    (905, "Puerto", "Dos", 2, "", None, "Costa", "2"),
    (906, "Cerro", "Tres", None, None, None, "Sierra", "3"),
]

# dni, branch, active, employee, manager, administrator, supplier
PEOPLE = [
    ("boss", HARBOUR, True, True, True, False, False),
    ("chief", OFFICE, True, True, True, True, False),
    ("admin", OFFICE, True, False, None, True, True),
    ("retired", OFFICE, False, False, None, True, True),
    ("aide", HARBOUR, True, True, None, False, False),
    ("climber", HILL, True, True, False, False, False),
    ("drifter", None, True, True, True, False, False),
    ("lost", 999, True, True, True, False, False),
    ("unsure", HARBOUR, None, True, True, False, False),
    ("guest", HARBOUR, True, False, True, False, False),
    ("unused", OFFICE, True, True, False, False, True),
]


def tables(seed: int = 1) -> dict[str, list]:
    """Return edge-case rows for each input table, with high IDs to avoid sample data collisions."""
    rng = random.Random(seed)
    orders, deliveries = orders_in_every_state()
    arrival_times = (START + timedelta(days=3 * (n // 2)) for n in count())
    return {
        "raw_sheets": [
            (name, next(arrival_times), content) for name, content in SHEETS.items()
        ],
        "order_files": [
            (name, next(arrival_times), content)
            for name, content in ORDER_FILES.items()
        ],
        "product_catalog": _with_line_numbers(CATALOG),
        "name_lists": _with_line_numbers(NAME_LISTS),
        "staff_roster": _with_line_numbers(conflicting_roster(rng, 150)),
        "sucursal": BRANCHES,
        "usuario": [
            (dni, "Test", None, f"{dni}@example.com", *rest) for dni, *rest in PEOPLE
        ],
        "pedido": orders,
        "contiene": _lines(rng, [order[0] for order in orders]),
        "entrega": deliveries,
        "order_changes": random_changes(rng, [order[0] for order in orders], 1500),
        "maintenance_requests": _random_requests(
            rng, [order[0] for order in orders[:6]]
        ),
    }


def orders_in_every_state() -> tuple[list[tuple], list[tuple]]:
    """Build orders and deliveries for every combination of status, admin, delivery and issuer."""
    orders, deliveries = [], []
    states = product(
        [*ORDER_STATUSES, "Emitido", None], [None, "admin", "retired"], [False, True]
    )
    issuers = [(HARBOUR, "boss")] * 3 + [(HARBOUR, "aide"), (None, "drifter")]
    for index, ((status, admin, is_delivered), issuer) in enumerate(
        product(states, issuers)
    ):
        issued_at = START + timedelta(hours=12 * (index // 4), microseconds=index // 40)
        orders.append((9_000_000_000 + index, status, issued_at, *issuer, admin))
        if is_delivered:
            deliveries.append(
                (
                    orders[-1][0],
                    "admin",
                    "aide",
                    issued_at + timedelta(days=index % 11 - 1),
                )
            )
    return orders, deliveries


def random_changes(
    rng: random.Random, order_ids: list[int], n_changes: int
) -> list[tuple]:
    """Generate valid and invalid change events, with duplicates and out-of-order timestamps."""
    changes = []
    for seq in range(9_000_000_000, 9_000_000_000 + n_changes):
        event_time = datetime(2025, 12, 29) - timedelta(
            hours=24 * rng.choice([0, 1, 3, 4, 60, 63])
        )
        change = (
            seq,
            rng.choice([*order_ids, None, 1]),
            rng.choice(["estado"] * 6 + ["entrega"] * 2 + ["otro"]),
            rng.choice(
                [
                    *ORDER_STATUSES,
                    "emitido",
                    "aprobado",
                    "preparado",
                    "preparado",
                    "x",
                    None,
                ]
            ),
            rng.choice(
                [None, None, "admin", "admin", "chief", "chief", "retired", "nobody"]
            ),
            rng.choice([None, "admin", "retired", "retired", "boss"]),
            rng.choice(
                [None, "aide", "aide", "boss", "boss", "climber", "drifter", "unsure"]
            ),
            event_time,
            event_time + timedelta(seconds=rng.choice([0, 3600, 3601, 500_000])),
        )
        changes += [change] * rng.choice([1, 1, 1, 2])
    rng.shuffle(changes)
    return changes


def conflicting_roster(rng: random.Random, n_rows: int) -> list[tuple]:
    """Generate roster rows, without line numbers, with colliding IDs and email addresses."""
    id_pool = range(n_rows // 3)
    return [
        (
            rng.choice(
                [None, "guest", "chief", "drifter", *(f"0{n}" for n in id_pool)]
            ),
            rng.choice([None, *['Test "quoted",\nname '] * 20]),
            rng.choice([None, "1990-2-3", "1990-02-30", *["1990-02-03"] * 20]),
            rng.choice(
                [
                    None,
                    " Boss@example.com",
                    "boss@example.com",
                    *(f"{n}@example.org" for n in id_pool),
                ]
            ),
            rng.choice(["1e1", "9" * 30, " +902 ", "902.0", *["12", "901", "902"] * 3]),
            rng.choice([" true", *["TRUE", "false"] * 10]),
            rng.choice(
                [None, "Empleado", *["empleado", "administrador", "proveedor"] * 2]
            ),
            rng.choice(["True", "False"]),
        )
        for _ in range(n_rows)
    ]


def _with_line_numbers(rows: list[tuple]) -> list[tuple]:
    return [(9_000_000 + 3 * index, *row) for index, row in enumerate(rows)]


def _lines(rng: random.Random, order_ids: list[int]) -> list[tuple]:
    lines = [
        (None, None, None),
        (order_ids[0], 9001, 2**31 - 1),
        (order_ids[0], 9001, 2**31 - 1),
    ]
    for order_id in order_ids:
        item_ids = [9001 + n for n in range(7) if rng.random() < 0.9]
        lines += [
            (order_id, item_id, rng.choice([2] * 30 + [0, 11, None]))
            for item_id in item_ids
        ]
        lines += lines[-1:] * rng.randrange(2)
    return lines


def _random_requests(rng: random.Random, order_ids: list[int]) -> list[tuple]:
    entities = ("order", "person", "role", "product", "branch", "category", "family")
    actions = [f"delete_{entity}" for entity in entities] + [
        "transfer_person",
        "reassign_order",
    ] * 3
    actions += [
        f"rekey_{entity}" for entity in ("person", "order", "product", "branch")
    ]
    key_choices = [
        [None, 1, 2, *order_ids],
        [None, 1, 9001, 9009, 9012],
        [None, 12, 999, OFFICE, HARBOUR, HARBOUR, DESERTED],
    ]
    dnis = [None, "new-1", "new-2", "new-3", *(person[0] for person in PEOPLE)]
    names = [
        None,
        "empleado",
        "administrador",
        "proveedor",
        "sucursal",
        "sin uso",
        "zumos",
        "rojos",
    ]
    column_choices = [
        actions,
        *key_choices,
        dnis,
        names,
        *key_choices,
        dnis + ["boss"] * 4,
    ]
    return [
        (9_000_000_000 + n, START, *map(rng.choice, column_choices)) for n in range(600)
    ]

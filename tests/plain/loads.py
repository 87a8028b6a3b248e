"""Reference implementations that parse order files and run the loads sequentially, row by row."""

import csv
import io
import re
from collections import Counter
from datetime import datetime
from functools import cached_property
from itertools import count
from types import SimpleNamespace as Record

from tests.plain.changes import STATUSES
from tests.plain.sheets import SheetReference
from tests.plain.values import (
    DECIMAL_PATTERN,
    NOW,
    PLACEHOLDER,
    group_by,
    sort_by_line_no,
    parse_csv_records,
    parse_timestamp,
    token_of,
)

# Canonical order file columns and their accepted header synonyms.
COLUMN_SYNONYMS = {
    "id": ("id_producto", "producto_id"),
    "producto": ("nombre_producto", "item", "nombre"),
    "categoria": ("cat",),
    "familia": ("fam",),
    "sucursal": (),
    "cantidad": ("cant", "qty", "unidades"),
    "fecha": ("fecha_emision", "timestamp"),
    "dni_empleado": ("empleado_dni", "dni_emp", "dniemp"),
    "dni_admin": ("admin_dni", "dni_adm", "dniadm"),
}
HEADER_TO_COLUMN = {
    name: column
    for column, synonyms in COLUMN_SYNONYMS.items()
    for name in (column, *synonyms)
}
ROLES = ("empleado", "administrador", "proveedor")


def parse_integer_quantity(cells: list[str]) -> int | None:
    numbers = [float(cell) for cell in cells if DECIMAL_PATTERN.fullmatch(cell)]
    if any(re.fullmatch("[+-]?(nan|inf|infinity)", cell.lower()) for cell in cells):
        return None
    if (
        any(abs(number) >= 2**31 for number in numbers)
        or abs(sum(map(int, numbers))) >= 2**31
    ):
        return None
    return sum(map(int, numbers))


def read_order_file(file: Record) -> Record:
    header, *records = parse_csv_records(file.content) or [[]]
    columns = [HEADER_TO_COLUMN.get(cell.strip().lower()) for cell in header]
    unmapped = {cell for cell, column in zip(header, columns) if column is None}
    rows = []
    for row_no, record in enumerate(filter(None, records), 1):
        cells = dict(
            zip(header, [cell.strip() for cell in record] + [""] * len(header))
        )
        values = {
            c: cells[header[columns.index(c)]] if c in columns else ""
            for c in COLUMN_SYNONYMS
        }
        amounts = (
            [values["cantidad"]]
            if "cantidad" in columns
            else [cells[h] for h in unmapped]
        )
        units = parse_integer_quantity(amounts)
        rows.append(
            Record(**values, at=(file.file_name, row_no), cells=cells, units=units)
        )
    staged = [row for row in rows if (row.units or 0) > 0]
    return Record(**vars(file), header=header, feeds=columns, rows=rows, staged=staged)


def issue_time(file: Record) -> tuple:
    first_date = next((row.fecha for row in file.rows if row.fecha), "")
    if issued_at := parse_timestamp(first_date, "%d/%m/%Y", "%d/%m/%y", "%Y-%m-%d"):
        return issued_at, "first_value"
    formats = ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d", "%d/%m/%Y", "%d/%m/%Y %H:%M")
    issued_at = next(
        filter(None, (parse_timestamp(row.fecha, *formats) for row in file.staged)),
        None,
    )
    return issued_at, "staged_row" if issued_at else "none"


def strip(text: str | None) -> str | None:
    return text and text.strip()


class LoadAnswers(SheetReference):
    @cached_property
    def files(self) -> list[Record]:
        sorted_files = sorted(self.order_files, key=lambda file: file.file_name)
        return [
            read_order_file(file)
            for file in sorted_files
            if file.file_name.endswith(".csv")
        ]

    @cached_property
    def name_ids(self) -> dict[str, dict[str, int]]:
        ids = {}
        for table in ("categoria", "familia"):
            names = dict.fromkeys(
                filter(None, (row.nombre.strip() for row in self.listed(table)))
            )
            ids[table] = dict(zip(names, count(1)))
        return ids

    @cached_property
    def judged_products(self) -> list[Record]:
        products, seen_ids, seen_names = [], set(), set()
        for row in sort_by_line_no(self.product_catalog):
            trimmed = {
                col: strip(getattr(row, col))
                for col in ("nombre", "familia", "categoria")
            }
            p = Record(**{**vars(row), **trimmed})
            p.id_categoria = self.name_ids["categoria"].get(p.categoria)
            p.id_familia = self.name_ids["familia"].get(p.familia)
            p.name = p.nombre, p.id_categoria, p.id_familia
            if p.id_producto is None or not p.nombre:
                p.outcome = "missing_value"
            elif p.id_categoria is None:
                p.outcome = "unknown_category"
            elif p.id_producto in seen_ids:
                p.outcome = "duplicate_id"
            elif p.id_familia and p.name in seen_names:
                p.outcome = "duplicate_name"
            else:
                p.outcome = "inserted"
                seen_ids.add(p.id_producto)
                seen_names.add(p.name)
            products.append(p)
        return products

    @cached_property
    def staff(self) -> dict[int, Record]:
        active = [person for person in self.usuario if person.activo]

        def get_min_dni_by_role(people: list[Record]) -> Record:
            return Record(
                manager=min(
                    (p.dni for p in people if p.es_empleado and p.es_encargado),
                    default=None,
                ),
                employee=min((p.dni for p in people if p.es_empleado), default=None),
                admin=min((p.dni for p in people if p.es_administrador), default=None),
            )

        by_branch = group_by(active, lambda person: person.id_suc)
        return {
            "any": get_min_dni_by_role(active),
            **{
                b.id_suc: get_min_dni_by_role(by_branch[b.id_suc])
                for b in self.sucursal
            },
        }

    @cached_property
    def office(self) -> int | None:
        return min(
            (b.id_suc for b in self.sucursal if b.nombre == "Casa Central"),
            default=None,
        )

    @cached_property
    def orders(self) -> list[Record]:
        id_sequence = count(
            max((order.id_pedido for order in self.pedido), default=0) + 1
        )
        orders, fallback_staff = [], self.staff["any"]
        for file in self.files:
            o = Record(
                **vars(file), id_suc=self.locate(file)[1], issuer=None, id_pedido=None
            )
            o.issued = issue_time(file)[0] or NOW
            lines = [
                (p, row.units) for row in file.staged for p in self.products_named(row)
            ]
            if branch_staff := self.staff.get(o.id_suc):
                o.issuer = (
                    branch_staff.manager
                    or branch_staff.employee
                    or fallback_staff.employee
                )
                o.admin = branch_staff.admin or fallback_staff.admin
            if not branch_staff:
                o.outcome = "no_branch"
            elif not o.issuer or not o.admin:
                o.outcome = "no_staff"
            elif not branch_staff.manager:
                o.outcome = "bad_issuer"
            elif len(dict(lines)) < len(lines):
                o.outcome = "repeated_product"
            else:
                o.outcome, o.id_pedido = "loaded", next(id_sequence)
            o.lines = dict(lines) if o.outcome == "loaded" else {}
            o.size = len(o.lines), sum(o.lines.values())
            orders.append(o)
        return orders

    @cached_property
    def loaded(self) -> list[Record]:
        return [order for order in self.orders if order.outcome == "loaded"]

    @cached_property
    def merged_roster(self) -> tuple[list[tuple], list[Record]]:
        people = {person.dni: Record(**vars(person)) for person in self.usuario}
        seen_emails = {person.mail for person in self.usuario} - {None}
        branch_ids = {branch.id_suc for branch in self.sucursal}
        report = []
        for line in sort_by_line_no(self.staff_roster):
            incoming, role = self._person_of(line), None
            person = people.get(line.dni, incoming)
            if incoming is None:
                outcome = "bad_value"
            elif person is incoming and incoming.mail in seen_emails:
                outcome = "mail_taken"
            elif person is incoming and incoming.id_suc not in branch_ids:
                outcome = "unknown_branch"
            elif line.tipo in ROLES[1:] and (
                self.office is None or person.id_suc != self.office
            ):
                outcome = "not_head_office"
            elif line.tipo == "administrador" and person.es_administrador:
                outcome = "duplicate_admin"
            else:
                outcome = "inserted" if person is incoming else "known_person"
                people[line.dni] = person
                seen_emails |= {person.mail} - {None}
                if line.tipo in ROLES and not getattr(person, f"es_{line.tipo}"):
                    role = line.tipo
                    setattr(person, f"es_{role}", True)
                if role == "empleado":
                    person.es_encargado = line.es_encargado.lower() == "true"
            report.append((line.line_no, line.dni, outcome, role))
        return report, list(people.values())

    def locate(self, file: Record) -> tuple:
        branch_names = {row.sucursal for row in file.rows} - {""}
        name = branch_names.pop() if len(branch_names) == 1 else None
        branch_ids = [branch.id_suc for branch in self.sucursal]
        candidates_by_method = {
            "name": [
                b.id_suc
                for b in self.sucursal
                if name
                and name.lower()
                in ((b.nombre or "").lower(), (b.localidad or "").lower())
            ],
            "file_rule": {self.branch_by_rule(file.file_name)} - {None},
            "staffed": [
                i for i in branch_ids if self.staff[i].manager and self.staff[i].admin
            ],
            "any": branch_ids,
        }
        matches = (
            (min(ids), method) for method, ids in candidates_by_method.items() if ids
        )
        return name, *next(matches, (None, "none"))

    def products_named(
        self, row: Record, category_key=str, name_key=str.lower
    ) -> list[int]:
        family_id = self.name_ids["familia"].get(row.familia)
        return [
            p.id_producto
            for p in self.judged_products
            if p.outcome == "inserted"
            and category_key(p.categoria) == category_key(row.categoria)
            and name_key(p.nombre) == name_key(row.producto)
            and family_id in (None, p.id_familia)
        ]

    def order_file_rows(self):
        rows = (row for file in self.files for row in file.rows)
        return [
            (*row.at, *(getattr(row, column) for column in COLUMN_SYNONYMS))
            for row in rows
        ]

    def stage_order_items(self):
        for row in (row for file in self.files for row in file.rows):
            if row.units is None or row.units > 0:
                status = "staged" if row.units else "bad_quantity"
                yield *row.at, status, row.producto, row.categoria, row.familia, row.units

    def order_file_dates(self):
        return [(file.file_name, *issue_time(file)) for file in self.files]

    def order_file_branches(self):
        return [(file.file_name, *self.locate(file)) for file in self.files]

    def resolve_order_items(self):
        for row in (row for file in self.files for row in file.staged):
            ids = self.products_named(row)
            yield from (
                (*row.at, id_producto, "resolved", row.units) for id_producto in ids
            )
            if not ids:
                category_exists = row.categoria in self.name_ids["categoria"]
                yield *row.at, None, (
                    "unknown_product" if category_exists else "unknown_category"
                ), row.units

    def order_load_losses(self):
        staged = [row for file in self.files for row in file.staged]
        for categoria, rows in group_by(staged, lambda row: row.categoria).items():
            unmatched = [row for row in rows if not self.products_named(row)]
            recoverable = [
                row for row in unmatched if self.products_named(row, token_of, token_of)
            ]
            totals = [
                (len(subset), sum(row.units for row in subset))
                for subset in (rows, unmatched, recoverable)
            ]
            yield categoria, *sum(totals, ())

    def order_file_layouts(self):
        def get_layout_key(file: Record) -> tuple:
            return "|".join(cell.strip().lower() for cell in file.header), len(
                file.header
            )

        for key, files in group_by(self.files, get_layout_key).items():
            columns, mtimes = files[0].feeds, [file.modified_at for file in files]
            present = [
                column in columns for column in ("producto", "categoria", "cantidad")
            ]
            n_rows = sum(len(file.rows) for file in files)
            yield *key, columns.count(None), *present, len(files), n_rows, min(
                mtimes
            ), max(mtimes)

    def audit_catalog_coverage(self):
        for file in self.files:
            if {"producto_id", "producto"} <= set(file.header):
                ids = {row.cells["producto_id"] for row in file.rows}
                names = {token_of(row.cells["producto"]) for row in file.rows}
                for line in self.product_catalog:
                    id_missing = (
                        line.id_producto is None or str(line.id_producto) not in ids
                    )
                    name_missing = token_of(line.nombre) not in names
                    if id_missing or name_missing:
                        yield file.file_name, line.line_no, line.id_producto, id_missing, name_missing

    def missing_product_counts(self):
        missing_by_file = group_by(self.audit_catalog_coverage(), lambda row: row[0])
        for file in self.files:
            if {"producto_id", "producto"} <= set(file.header):
                rows = missing_by_file[file.file_name]
                yield file.file_name, sum(row[3] for row in rows), sum(
                    row[4] for row in rows
                )

    def load_products(self):
        for p in self.judged_products:
            yield p.line_no, p.id_producto, *p.name, p.outcome, bool(
                p.familia and not p.id_familia
            )

    def load_people(self):
        return self.merged_roster[0]

    def load_orders(self):
        for o in self.orders:
            estado = "emitido" if o.outcome == "loaded" else None
            header = o.id_pedido, estado, o.id_suc, o.issuer, o.issued
            yield o.file_name, o.outcome, *header, len(o.staged), *o.size

    def order_load_summary(self):
        for key, orders in group_by(
            self.orders, lambda o: (o.id_suc, o.outcome)
        ).items():
            yield *key, *map(sum, zip(*((1, len(o.staged), *o.size) for o in orders)))

    def unloaded_order_items(self):
        loaded_files = {order.file_name for order in self.loaded}
        outcomes = {item[:2]: item[3] for item in self.resolve_order_items()}
        for file_name, row_no, status, *values in self.stage_order_items():
            reason = outcomes.get((file_name, row_no), status)
            if file_name in loaded_files and reason != "resolved":
                yield file_name, row_no, *values, reason

    def load_orders_with_status(self):
        status_quota = iter(["aprobado", "aprobado", "cancelado"])
        supplier = min(
            (p.dni for p in self.usuario if p.es_proveedor), default=PLACEHOLDER
        )
        for o in self.loaded:
            stem = o.file_name.removesuffix(".csv")
            digits = stem[len(stem.rstrip("0123456789")) :]
            file_no = int(digits) if digits and int(digits) < 2**63 else None
            estado = {1: "entregado", 2: "preparado"}.get(file_no) or next(
                status_quota, "emitido"
            )
            admin = None if estado == "emitido" else o.admin
            delivery = (
                (supplier, self.staff[o.id_suc].employee)
                if file_no == 1
                else (None, None)
            )
            yield o.file_name, o.id_pedido, file_no, estado, admin, *delivery

    def sheets_to_order_lines(self):
        cleaned = group_by(self.cleaned, lambda row: row.file_name)
        load_stage = type(self)(self.folder)
        load_stage.order_files = []
        for name in (
            name for name, sheet in self.sheets.items() if sheet.status == "ok"
        ):
            buffer = io.StringIO()
            rows = [
                (r.producto, r.familia, r.categoria, r.fecha, *r.amounts)
                for r in cleaned[name]
            ]
            csv.writer(buffer).writerows(
                [("producto", "familia", "categoria", "fecha", *"abc"), *rows]
            )
            file = Record(
                file_name=f"pedidos_suc_{name}", sheet=name, content=buffer.getvalue()
            )
            load_stage.order_files.append(file)
        for o in load_stage.loaded:
            for id_producto, units in o.lines.items():
                yield o.sheet, id_producto, o.id_pedido, o.id_suc, o.issued, units

    @cached_property
    def rebuilt(self) -> "LoadAnswers":
        """Return a copy with only the branches and people that load successfully, and no orders."""
        store = type(self)(self.folder)
        branches_by_address = {}
        for b in sorted(self.sucursal, key=lambda branch: branch.id_suc):
            required = b.nombre, b.calle, b.localidad, b.cp
            if None not in required and (b.numero is None or b.numero > 0):
                address = (*required, b.numero, b.piso or "", b.depto or "")
                branches_by_address.setdefault(address if b.numero else b.id_suc, b)
        store.sucursal, store.usuario, store.pedido = (
            list(branches_by_address.values()),
            [],
            [],
        )
        store.usuario = store.merged_roster[1]
        return store

    def in_two_runs(self) -> list[tuple[int, int, Record]]:
        """Assign each loaded order an id and run; files modified from November 2025 go in run 2."""
        runs = [(1 + (o.modified_at >= datetime(2025, 11, 1)), o) for o in self.loaded]
        ids = [order.id_pedido for order in self.loaded]
        return [
            (order_id, *run)
            for order_id, run in zip(ids, sorted(runs, key=lambda run: run[0]))
        ]

    def recover_quarantined_items(self):
        for id_pedido, _, order in self.in_two_runs():
            lines = dict(order.lines)
            for row in order.rows:
                if row.units is None:
                    yield *row.at, id_pedido, "bad_quantity", None, None
                elif row.units > 0 and not self.products_named(row):
                    product, *other_matches = self.products_named(
                        row, token_of, token_of
                    ) or [None]
                    if product is None or other_matches:
                        yield *row.at, id_pedido, (
                            "ambiguous" if other_matches else "unmatched"
                        ), None, None
                        continue
                    outcome = "already_listed" if product in lines else "recovered"
                    yield *row.at, id_pedido, outcome, product, lines.setdefault(
                        product, row.units
                    )

    def merge_staged_orders_in_database(self):
        for id_pedido, run_no, o in self.rebuilt.in_two_runs():
            for product, units in (o.lines or {None: None}).items():
                yield o.file_name, product, run_no, id_pedido, o.id_suc, o.issuer, o.issued, units

    def publish_master_data_to_database(self):
        def make_row(table: str, key: object, *values: object) -> tuple:
            return table, str(key), *values, *[None] * (8 - len(values))

        for table, ids in self.name_ids.items():
            yield from (make_row(table, key, name) for name, key in ids.items())
        inserted = (p for p in self.judged_products if p.outcome == "inserted")
        yield from (make_row("producto", p.id_producto, *p.name) for p in inserted)
        yield from (
            make_row("sucursal", b.id_suc, b.nombre) for b in self.rebuilt.sucursal
        )
        for p in self.rebuilt.usuario:
            yield make_row(
                "usuario",
                p.dni,
                p.nombre,
                None,
                None,
                p.id_suc,
                p.mail,
                p.born,
                p.activo,
            )
            for role in (role for role in ROLES if getattr(p, f"es_{role}")):
                yield make_row(
                    role,
                    p.dni,
                    *[None] * 7,
                    p.es_encargado if role == "empleado" else None,
                )

    @cached_property
    def imported(self) -> "LoadAnswers":
        """Return a copy with only the orders, lines and deliveries that satisfy all constraints."""
        staff = {
            r: {p.dni for p in self.usuario if getattr(p, f"es_{r}")} for r in ROLES
        }
        branch_ids = {branch.id_suc for branch in self.sucursal}
        product_ids = {product.id_producto for product in self.product_catalog} - {None}
        store = type(self)(self.folder)
        store.pedido = [
            o
            for o in self.pedido
            if o.estado in STATUSES and o.fecha_emision and o.id_suc in branch_ids
            if o.dni_empleado in staff["empleado"]
            if o.dni_admin is None or o.dni_admin in staff["administrador"]
        ]
        store.lines = {order.id_pedido: {} for order in store.pedido}
        for line in sorted(self.contiene, key=lambda line: line.cantidad or 0):
            if line.id_pedido in store.lines and line.id_producto in product_ids:
                if (line.cantidad or 0) > 0:
                    store.lines[line.id_pedido][line.id_producto] = line.cantidad
        store.entrega = [
            e
            for e in self.entrega
            if e.id_pedido in store.lines and e.fecha_recepcion
            if e.dni_proveedor in staff["proveedor"]
            and e.dni_empleado in staff["empleado"]
        ]
        return store

    def append_order_history(self):
        store = self.imported
        delivered_ids = {e.id_pedido for e in self.imported.entrega}
        first_run_ids = {
            o.id_pedido for o in store.pedido if o.fecha_emision < datetime(2025, 7, 1)
        }
        file_orders = dict(enumerate(self.loaded, max(first_run_ids, default=0) + 1))
        for key, o in file_orders.items():
            yield key, 2, o.file_name, "emitido", o.id_suc, *o.size, False, key in store.lines
        for key, o in (
            (o.id_pedido, o) for o in store.pedido if o.id_pedido not in file_orders
        ):
            totals = len(store.lines[key]), sum(store.lines[key].values())
            run_no = 1 if key in first_run_ids else 3
            yield key, run_no, None, o.estado, o.id_suc, *totals, key in delivered_ids, False

    def query_store_with_sql(self):
        store = self.imported
        branches = {branch.id_suc: branch.nombre for branch in self.sucursal}
        taxonomy = {
            p.id_producto: (p.categoria, p.familia if p.id_familia else "")
            for p in self.judged_products
            if p.outcome == "inserted"
        }
        for stage, change_kinds in (1, ()), (2, ("estado", "entrega")):
            lines = [
                ((o.id_suc, o.estado, *taxonomy.get(product, ("", ""))), o, units)
                for o in store.replayed(*change_kinds)[0]
                for product, units in store.lines[o.id_pedido].items()
            ]
            for key, group in group_by(lines, lambda line: line[0]).items():
                orders = {order.id_pedido: order for _, order, _ in group}.values()
                people = {
                    "es_encargado": {order.dni_empleado for order in orders},
                    "es_administrador": {order.dni_admin for order in orders},
                    "es_proveedor": {order.delivery[0] for order in orders}
                    - {PLACEHOLDER},
                }
                role_counts = [
                    sum(store.holds(d, "activo", f) for d in people[f]) for f in people
                ]
                totals = sum(line[2] for line in group), len(orders)
                n_deliveries = sum(order.delivery[2] is not None for order in orders)
                yield stage, *key, branches[key[0]], *totals, n_deliveries, *role_counts

    def rebuild_store(self):
        store = self.rebuilt
        row_counts = Counter(
            {
                role: sum(getattr(p, f"es_{role}") for p in store.usuario)
                for role in ROLES
            }
        )
        if not row_counts["proveedor"] and store.office is not None:
            row_counts.update(["proveedor", "usuario"])
        row_counts.update({table: len(ids) for table, ids in self.name_ids.items()})
        row_counts.update(
            producto=sum(p.outcome == "inserted" for p in self.judged_products),
            sucursal=len(store.sucursal),
            usuario=len(store.usuario),
            pedido=len(store.loaded),
            contiene=sum(len(order.lines) for order in store.loaded),
            entrega=0,
        )
        return list(row_counts.items())

    @staticmethod
    def _person_of(line: Record) -> Record | None:
        branch_id = (line.id_suc or "").strip()
        dob = line.fecha_nacimiento
        if (
            None in (line.dni, line.nombre)
            or not re.fullmatch(r"[+-]?[0-9]+(\.0)?", branch_id)
            or {str(line.activo).lower(), str(line.es_encargado).lower()}
            - {"true", "false"}
            or (
                dob is not None
                and (len(dob) != 10 or not parse_timestamp(dob, "%Y-%m-%d"))
            )
        ):
            return None
        person = Record(
            dni=line.dni, mail=line.mail, id_suc=int(branch_id.removesuffix(".0"))
        )
        person.activo, person.es_encargado = line.activo.lower() == "true", None
        person.nombre, person.born = (
            line.nombre,
            dob and parse_timestamp(dob, "%Y-%m-%d").date(),
        )
        vars(person).update({f"es_{role}": False for role in ROLES})
        return person

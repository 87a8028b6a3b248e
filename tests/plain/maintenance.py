"""In-memory reference implementation for applying a batch of maintenance requests."""

from tests.plain.changes import ChangeReference

TABLES = (
    "sucursal",
    "usuario",
    "pedido",
    "contiene",
    "entrega",
    "product_catalog",
    "name_lists",
)
ROLE_REFERENCES = {
    "empleado": ("pedido.dni_empleado", "entrega.dni_empleado"),
    "administrador": ("pedido.dni_admin",),
    "proveedor": ("entrega.dni_proveedor",),
}
# Key columns for each entity: the primary key first, then the foreign keys that reference it.
KEY_COLUMNS = {
    "person": (
        "usuario.dni",
        *(column for refs in ROLE_REFERENCES.values() for column in refs),
    ),
    "order": ("pedido.id_pedido", "contiene.id_pedido", "entrega.id_pedido"),
    "product": ("product_catalog.id_producto", "contiene.id_producto"),
    "branch": ("sucursal.id_suc", "usuario.id_suc", "pedido.id_suc"),
}


class MaintenanceReference(ChangeReference):
    def values(self, *columns: str) -> set:
        refs = [column.split(".") for column in columns]
        return {
            vars(row)[name] for table, name in refs for row in getattr(self, table)
        } - {None}

    def blocked_people(self) -> set[str]:
        refs = (
            (role, dni)
            for role, cols in ROLE_REFERENCES.items()
            for dni in self.values(*cols)
        )
        referenced_dnis = {dni for role, dni in refs if self.holds(dni, f"es_{role}")}
        return referenced_dnis & {
            request.dni for request in self.requests("delete_person")
        }

    def may_sign(
        self, issuer: str | None, branch: int | None, admin: str | None
    ) -> bool:
        is_manager = (
            branch is not None and self.works_at(issuer, "es_encargado") == branch
        )
        return is_manager and (
            admin is None or self.holds(admin, "activo", "es_administrador")
        )

    def deactivate_leavers(self):
        leavers = self.blocked_people()
        managed_branches = {
            self.works_at(dni, "es_encargado") for dni in set(self.people) - leavers
        }
        open_order_signers = [
            (order.dni_empleado, order.dni_admin)
            for order in self.pedido
            if order.estado in ("emitido", "aprobado", "preparado")
            and self.may_sign(order.dni_empleado, order.id_suc, order.dni_admin)
        ]
        for person in map(self.people.get, leavers):
            outcome = "deactivated" if person.activo else "already_inactive"
            n_blocked_orders = sum(
                person.dni in signers for signers in open_order_signers
            )
            is_unmanaged = self.works_at(person.dni, "es_encargado") not in {
                None,
                *managed_branches,
            }
            yield person.dni, person.id_suc, outcome, n_blocked_orders, is_unmanaged

    def apply_maintenance_batch(self):
        rejected_ids = set()
        for attempt in (1, 2):
            batch = _MaintenanceBatch(self.folder)
            requests = [
                r for r in self.maintenance_requests if r.request_id not in rejected_ids
            ]
            snapshots = {
                t: [(row, dict(vars(row))) for row in getattr(batch, t)] for t in TABLES
            }
            rejected_ids = batch.carry_out(requests)
            for table, rows in snapshots.items():
                remaining = set(map(id, getattr(batch, table)))
                n_changed = sum(
                    id(row) not in remaining or vars(row) != old for row, old in rows
                )
                row_counts = (
                    (len(rows), 0) if rejected_ids else (len(remaining), n_changed)
                )
                yield attempt, table, not rejected_ids, len(rejected_ids), *row_counts


class _MaintenanceBatch(MaintenanceReference):
    """A private copy of the tables. Each step mutates them and yields the rejected request IDs."""

    def carry_out(self, requests: list) -> set[int]:
        self.maintenance_requests = requests
        return {
            *self.move(),
            *self.delete_with_children(),
            *self.delete_unused(),
            *self.rekey(),
        }

    def drop(self, column: str, values: set) -> None:
        table, name = column.split(".")
        setattr(
            self,
            table,
            [r for r in getattr(self, table) if vars(r)[name] not in values],
        )

    def move(self):
        transfers = zip(self.requests("transfer_person"), list(self.transfer_people()))
        for r, (_, outcome, _) in transfers:
            if outcome == "moved":
                self.people[r.dni].id_suc = r.new_id_suc
            elif outcome not in ("unchanged", "unknown_person"):
                yield r.request_id
        orders = {o.id_pedido: o for o in self.pedido}
        branches = self.values("sucursal.id_suc")
        for r in (r for r in self.requests("reassign_order") if r.id_pedido in orders):
            order = orders[r.id_pedido]
            if r.new_id_suc in branches and self.may_sign(
                r.new_dni, r.new_id_suc, order.dni_admin
            ):
                order.id_suc, order.dni_empleado = r.new_id_suc, r.new_dni
            else:
                yield r.request_id

    def delete_with_children(self):
        requested_order_ids = {r.id_pedido for r in self.requests("delete_order")}
        order_ids_to_delete = requested_order_ids & self.values("pedido.id_pedido")
        for column in KEY_COLUMNS["order"]:
            self.drop(column, order_ids_to_delete)
        blocked_dnis = self.blocked_people()
        requests = self.requests("delete_person")
        yield from (r.request_id for r in requests if r.dni in blocked_dnis)
        self.drop("usuario.dni", {r.dni for r in requests} - blocked_dnis)
        self.people = {person.dni: person for person in self.usuario}

    def delete_unused(self):
        for name, request_type in (
            ("categoria", "delete_category"),
            ("familia", "delete_family"),
        ):
            referenced = {
                value.strip() for value in self.values(f"product_catalog.{name}")
            }
            entries = [
                e
                for e in self.name_lists
                if e.list_name == name and e.nombre is not None
            ]
            for r in self.requests(request_type):
                line_numbers = {
                    e.line_no for e in entries if e.nombre.strip() == r.nombre
                }
                if line_numbers and r.nombre in referenced:
                    yield r.request_id
                else:
                    self.drop("name_lists.line_no", line_numbers)
        for entity in ("product", "branch"):
            parent, *children = KEY_COLUMNS[entity]
            referenced, name = (
                self.values(parent) & self.values(*children),
                parent.split(".")[1],
            )
            requested = {
                r.request_id: vars(r)[name] for r in self.requests(f"delete_{entity}")
            }
            yield from (
                request_id for request_id, key in requested.items() if key in referenced
            )
            self.drop(parent, set(requested.values()) - referenced - {None})
        for r in self.requests("delete_role"):
            if r.nombre in ROLE_REFERENCES and self.holds(r.dni, f"es_{r.nombre}"):
                if r.dni in self.values(*ROLE_REFERENCES[r.nombre]):
                    yield r.request_id
                else:
                    setattr(self.people[r.dni], f"es_{r.nombre}", False)

    def rekey(self):
        for entity, key_columns in KEY_COLUMNS.items():
            existing_keys = self.values(key_columns[0])
            key_name = key_columns[0].split(".")[1]
            key_mapping, reserved_keys = {}, set()
            for r in self.requests(f"rekey_{entity}"):
                old, new = vars(r)[key_name], vars(r)[f"new_{key_name}"]
                is_valid = (
                    old in existing_keys
                    and new is not None
                    and new not in existing_keys
                )
                if is_valid and not reserved_keys & {old, new}:
                    key_mapping[old] = new
                elif old in existing_keys:
                    yield r.request_id
                reserved_keys |= {old, new} if is_valid else set()
            for table, column in (key_column.split(".") for key_column in key_columns):
                for row in map(vars, getattr(self, table)):
                    row[column] = key_mapping.get(row[column], row[column])

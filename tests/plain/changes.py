"""Reference implementations that apply order changes and maintenance requests sequentially."""

from functools import cached_property
from itertools import pairwise
from types import SimpleNamespace as Record

from tests.plain.values import NOW, PLACEHOLDER, clusters, group_by
from tests.support import Tables

STATUSES = ("emitido", "aprobado", "preparado", "entregado", "cancelado")

# Rejection reason for the transition from the key's status to each of STATUSES; "-" means allowed.
REJECTION_REASONS = {
    "emitido": "- - not_approved not_approved cancel_needs_admin",
    "aprobado": "back_to_issued - - - cancel_too_late",
    "preparado": "back_to_issued - not_approved not_approved cancel_too_late",
    "entregado": "back_to_issued already_delivered not_approved not_approved cancel_too_late",
    "cancelado": "already_cancelled already_cancelled not_approved not_approved -",
}


class ChangeReference(Tables):
    @cached_property
    def people(self) -> dict[str, Record]:
        return {person.dni: person for person in self.usuario}

    @cached_property
    def changes(self) -> list[Record]:
        changes_by_seq = {change.seq: change for change in self.order_changes}
        return [changes_by_seq[seq] for seq in sorted(changes_by_seq)]

    def holds(self, dni: str | None, *flags: str) -> bool:
        return dni in self.people and all(
            getattr(self.people[dni], flag) for flag in flags
        )

    def works_at(self, dni: str | None, *flags: str) -> int | None:
        return (
            self.people[dni].id_suc
            if self.holds(dni, "activo", "es_empleado", *flags)
            else None
        )

    def status_verdict(self, order: Record | None, change: Record) -> str:
        if order is None:
            return "unknown_order"
        if order.estado not in STATUSES or change.estado not in STATUSES:
            return "bad_status"
        if (order.estado, order.dni_admin) != (change.estado, change.dni_admin):
            reason = REJECTION_REASONS[order.estado].split()[
                STATUSES.index(change.estado)
            ]
            assigns_admin = order.dni_admin is None and change.dni_admin is not None
            if reason != "-" and not (reason == "cancel_needs_admin" and assigns_admin):
                return reason
        if (
            order.id_suc is None
            or self.works_at(order.dni_empleado, "es_encargado") != order.id_suc
        ):
            return "bad_issuer"
        if change.dni_admin is None or self.holds(
            change.dni_admin, "activo", "es_administrador"
        ):
            return "applied"
        return "bad_admin"

    def delivery_verdict(self, order: Record | None, change: Record) -> str:
        if change.dni_empleado is not None:
            if (branch_id := self.works_at(change.dni_empleado)) is None:
                return "receiver_not_active"
            if order is None or branch_id != order.id_suc:
                return "wrong_branch"
        if order is None:
            return "unknown_order"
        violations = {
            "order_cancelled": order.estado == "cancelado",
            "missing_value": None in (change.dni_proveedor, change.dni_empleado),
            "duplicate": order.delivery,
            "unknown_supplier": not self.holds(change.dni_proveedor, "es_proveedor"),
            "not_approved": order.estado not in ("aprobado", "entregado"),
        }
        return next(
            (reason for reason, failed in violations.items() if failed), "applied"
        )

    def replayed(self, *kinds: str) -> tuple[list[Record], list[tuple]]:
        """Replay changes; return the final orders and each change's outcome and resulting state."""
        deliveries = {e.id_pedido: tuple(vars(e).values())[1:] for e in self.entrega}
        orders = {
            order.id_pedido: Record(**vars(order), outcomes=[]) for order in self.pedido
        }
        for order in orders.values():
            order.delivery = deliveries.get(order.id_pedido)
            order.versions = [
                (order.estado, order.dni_admin, None, order.fecha_emision)
            ]
        supplier = min(
            (p.dni for p in self.usuario if p.es_proveedor), default=PLACEHOLDER
        )
        staff_by_branch = group_by(self.people, self.works_at)
        results = []
        for change in (change for change in self.changes if change.kind in kinds):
            order = orders.get(change.id_pedido)
            validate = (
                self.status_verdict
                if change.kind == "estado"
                else self.delivery_verdict
            )
            outcome = validate(order, change)
            if outcome == "applied" and change.kind == "entrega":
                order.estado = "entregado"
                order.delivery = (
                    change.dni_proveedor,
                    change.dni_empleado,
                    change.changed_at,
                )
            elif outcome == "applied":
                assigns_admin = order.dni_admin is None and change.dni_admin is not None
                auto_approve = assigns_admin and change.estado == "emitido"
                order.estado = "aprobado" if auto_approve else change.estado
                order.dni_admin = change.dni_admin
                if order.estado == "entregado" and not order.delivery:
                    order.delivery = (
                        supplier,
                        min(staff_by_branch[order.id_suc]),
                        change.changed_at,
                    )
            new_state = (order.estado, order.dni_admin) if order else (None, None)
            results.append((change.seq, change.id_pedido, outcome, *new_state))
            if order:
                order.outcomes.append(outcome == "applied")
                order.last_seq = change.seq
                if new_state != order.versions[-1][:2]:
                    order.versions.append((*new_state, change.seq, change.changed_at))
        for order in orders.values():
            order.delivery = order.delivery or (None, None, None)
            order.counts = order.outcomes.count(True), order.outcomes.count(False)
        return list(orders.values()), results

    def apply_status_changes(self):
        return self.replayed("estado")[1]

    def register_deliveries(self):
        return [result[:-1] for result in self.replayed("entrega")[1]]

    def corrected(self) -> tuple[dict, dict, list[tuple]]:
        """Return the final statuses, the final deliveries and the outcome of each correction."""
        deliveries = {e.id_pedido: tuple(vars(e).values())[1:] for e in self.entrega}
        orders = {
            order.id_pedido: Record(**vars(order), delivery=None)
            for order in self.pedido
        }
        results = []
        for c in (change for change in self.changes if change.kind == "entrega"):
            order, is_correction = orders.get(c.id_pedido), c.id_pedido in deliveries
            outcome = self.delivery_verdict(order, c).replace("applied", "corrected")
            if outcome == "corrected":
                order.estado = "entregado"
                deliveries[c.id_pedido] = c.dni_proveedor, c.dni_empleado, c.changed_at
            if is_correction:
                new_state = *deliveries[c.id_pedido], order and order.estado
                results.append((c.seq, c.id_pedido, outcome, *new_state))
        return (
            {order_id: order.estado for order_id, order in orders.items()},
            deliveries,
            results,
        )

    def correct_deliveries(self):
        return self.corrected()[2]

    def apply_order_changes(self):
        for o in self.replayed("estado", "entrega")[0]:
            yield o.id_pedido, o.estado, o.dni_admin, *o.delivery, *o.counts

    def order_status_history(self):
        for order in self.replayed("estado", "entrega")[0]:
            end_times = [version[-1] for version in order.versions[1:]] + [None]
            for version_no, (version, valid_to) in enumerate(
                zip(order.versions, end_times), 1
            ):
                yield order.id_pedido, version_no, *version, valid_to, valid_to is None

    def stream_order_lifecycle(self):
        for o in self.replayed("estado", "entrega")[0]:
            if o.outcomes:
                yield o.id_pedido, o.estado, o.dni_admin, o.delivery[
                    2
                ], *o.counts, o.last_seq

    def stream_apply_changes(self):
        return [row[:-2] for row in self.apply_order_changes()]

    def stream_change_verdicts(self):
        return self.replayed("estado", "entrega")[1]

    def stream_change_counts(self):
        branches = {order.id_pedido: order.id_suc for order in self.pedido}
        groups = group_by(
            self.changes, lambda c: (branches.get(c.id_pedido), c.changed_at.date())
        )
        for (branch_id, day), changes in groups.items():
            statuses = [change.estado for change in changes if change.kind == "estado"]
            n_deliveries = sum(change.kind == "entrega" for change in changes)
            n_late = sum(
                (c.received_at - c.changed_at).total_seconds() > 3600 for c in changes
            )
            if branch_id is not None:
                request_counts = statuses.count("aprobado"), statuses.count("cancelado")
                yield branch_id, day, len(
                    changes
                ), *request_counts, n_deliveries, n_late

    def stream_overdue_deliveries(self):
        deliveries = group_by(
            (c for c in self.changes if c.kind == "entrega"), lambda c: c.id_pedido
        )
        for c in self.changes:
            if (c.kind, c.estado) != ("estado", "aprobado") or c.id_pedido is None:
                continue
            lags = [
                ((d.changed_at - c.changed_at).total_seconds() / 3600, d.seq)
                for d in deliveries[c.id_pedido]
            ]
            hours, seq = min(
                (lag for lag in lags if 0 <= lag[0] <= 72), default=(None, None)
            )
            pending = (
                "overdue"
                if (NOW - c.changed_at).total_seconds() > 72 * 3600
                else "waiting"
            )
            yield c.seq, c.id_pedido, seq, hours, (
                pending if seq is None else "delivered"
            )

    def requests(self, kind: str) -> list[Record]:
        matching = [
            request for request in self.maintenance_requests if request.kind == kind
        ]
        return sorted(matching, key=lambda request: request.request_id)

    def transfer_people(self):
        branch_by_dni = {person.dni: person.id_suc for person in self.usuario}
        head_office_ids = sorted(
            b.id_suc for b in self.sucursal if b.nombre == "Casa Central"
        )[:1]
        valid_branch_ids = {None, *(branch.id_suc for branch in self.sucursal)}
        for r in self.requests("transfer_person"):
            outside_head_office = r.new_id_suc not in head_office_ids
            violations = {
                "unknown_person": r.dni not in branch_by_dni,
                "unchanged": branch_by_dni.get(r.dni) == r.new_id_suc,
                "admin_must_stay": outside_head_office
                and self.holds(r.dni, "es_administrador"),
                "supplier_must_stay": outside_head_office
                and self.holds(r.dni, "es_proveedor"),
                "unknown_branch": r.new_id_suc not in valid_branch_ids,
            }
            outcome = next(
                (reason for reason, failed in violations.items() if failed), "moved"
            )
            if outcome == "moved":
                branch_by_dni[r.dni] = r.new_id_suc
            yield r.request_id, outcome, branch_by_dni.get(r.dni)

    def follow_dni_chains(self):
        next_dni = {}
        for r in self.requests("rekey_person"):
            if None not in (r.dni, r.new_dni) and r.dni != r.new_dni:
                next_dni.setdefault(r.dni, r.new_dni)
        for start in next_dni:
            dni, visited = start, set()
            while dni in next_dni and dni not in visited:
                visited.add(dni)
                dni = next_dni[dni]
            yield (
                (start, None, None, True)
                if dni in next_dni
                else (start, dni, len(visited), False)
            )

    def person_identity_clusters(self):
        records = dict(enumerate(self.staff_roster + self.usuario))
        by_dni = group_by(records, lambda i: records[i].dni)
        by_email = group_by(
            records, lambda i: (records[i].mail or "").strip().lower() or None
        )
        match_groups = [
            ids
            for index in (by_dni, by_email)
            for key, ids in index.items()
            if key is not None
        ]
        for members in clusters(
            records, (edge for ids in match_groups for edge in pairwise(ids))
        ):
            lines = [records[i].line_no for i in members if i < len(self.staff_roster)]
            cluster_id = min(lines, default=None)
            yield from (
                (line, cluster_id, len(lines), len(members) - len(lines))
                for line in lines
            )

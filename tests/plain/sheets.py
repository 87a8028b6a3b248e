"""Cell-by-cell reference implementation of sheet cleaning and its reports."""

import csv
import re
from collections import Counter
from functools import cached_property
from itertools import combinations, groupby, pairwise
from types import SimpleNamespace as Record

from tests.plain.values import (
    parse_amount,
    clusters,
    group_by,
    sort_by_line_no,
    nearest,
    one_edit_apart,
    parse_csv_records,
    decode_content,
    parse_timestamp,
    token_of,
)
from tests.support import Tables

# Categories whose panel has no back-stock column, and the titles that start a section.
NARROW_CATEGORIES = (
    "diet",
    "salsas",
    "cuadrados",
    "chocolates",
    "postre envasado",
    "agregados",
    "bolsas",
    "insumos",
    "utiles",
    "para postre",
)
TITLES = (
    "tartas",
    "tortas heladas",
    "tortas",
    "cajas",
    "salsas",
    "cuadrados",
    "postre envasado",
)


def detect_delimiter(content: bytes) -> str:
    def score(delimiter: str) -> int:
        counts = (
            line.count(delimiter.encode()) for line in content[:4096].split(b"\n")
        )
        return max(Counter(filter(None, counts)).values(), default=0)

    best = max(",\t;|", key=score)
    return best if score(best) else ";"


def parse_grid(content: bytes) -> tuple[str, list[list[str]]]:
    text = decode_content(content)[1]
    if not text.strip():
        return "empty", []
    try:
        grid = parse_csv_records(text, delimiter=detect_delimiter(content), strict=True)
    except csv.Error:
        return "bad_quote", []
    widths = [len(record) for record in grid if record]
    return ("too_wide", []) if max(widths) > widths[0] else ("ok", grid)


def extract_date(content: bytes) -> tuple:
    candidates = []
    for line in re.split("\r\n|\r|\n", decode_content(content[:20000])[1])[:30]:
        is_labelled = "fecha" in re.findall(r"\w+", line.lower())
        for match in re.finditer(
            r"(?<!\w)\d\d?([-/.\s])\d\d?[-/.\s]\d{2,4}(?!\w)", line
        ):
            if match[1] in "-/.":
                formats = [match[1].join(["%d", "%m", year]) for year in ("%Y", "%y")]
                if timestamp := parse_timestamp(match[0], *formats):
                    candidates.append((timestamp.date(), is_labelled))
    return max(candidates, key=lambda candidate: candidate[1], default=(None, False))


def match_title(token: str) -> str | None:
    if token == "diet" or all(word in token for word in ("tacita", "diet")):
        return "diet"
    return next(
        (title.replace(" ", "_") for title in TITLES if token.startswith(title)), None
    )


def rewrites(section: str | None, token: str) -> list[str]:
    match section, token:
        case "diet", _:
            return [
                re.sub(
                    "^diet bananas$",
                    "diet banana",
                    "diet " + token.removesuffix(" al agua"),
                )
            ]
        case "tartas", _:
            return [token.removesuffix(" tarta") + " tarta"]
        case "salsas", "chocolate" | "choco":
            return ["salsa chocolate", "salsa de chocolate"]
        case "salsas", _ if "dulce" in token and "leche" in token:
            return ["salsa dulce de leche", "salsa de dulce de leche"]
        case "cuadrados", "brownie":
            return [
                "cuadradito brownie",
                "cuadraditos brownie",
                "cuadradito de brownie",
            ]
        case "postre_envasado", "tiramisu":
            return ["tiramisu postre", "postre tiramisu"]
    return []


def total(values: list) -> float | None:
    return None if None in values else sum(values, 0.0)


def unreadable(token: str) -> bool:
    return bool(token) and parse_amount(token)[1] is None


class SheetReference(Tables):
    @cached_property
    def sheets(self) -> dict[str, Record]:
        sheets = {
            f.file_name: Record(**vars(f))
            for f in self.raw_sheets
            if f.file_name[-4:] == ".csv"
        }
        for sheet in sheets.values():
            sheet.status, sheet.grid = parse_grid(sheet.content)
            sheet.fecha, sheet.labelled = extract_date(sheet.content)
            sheet.id_suc = self.branch_by_rule(sheet.file_name)
        return sheets

    @cached_property
    def cells(self) -> list[Record]:
        cells = []
        for name, sheet in self.sheets.items():
            headings = {}
            for row_no, record in enumerate(sheet.grid):
                tokens = [token_of(cell) for cell in record] + [""] * 3
                for col_no, token in enumerate(tokens):
                    if not token:
                        continue
                    if match_title(token):
                        headings[col_no] = match_title(token), row_no
                    cell = Record(
                        at=(name, row_no, col_no), text=record[col_no], token=token
                    )
                    cell.section, cell.title_row = headings.get(col_no, (None, None))
                    cell.right = tokens[col_no + 1 : col_no + 4]
                    cell.is_name = row_no >= 2 and col_no in (0, 4, 8)
                    cells.append(cell)
        return cells

    @cached_property
    def aliases(self) -> dict[str, str]:
        return {
            row.nombre: row.target
            for row in self.listed("alias")
            if row.target is not None
        }

    @cached_property
    def keyed(self) -> dict[str, list[Record]]:
        products = [
            row
            for row in sort_by_line_no(self.product_catalog)
            if (row.nombre or "").strip()
        ]
        return dict(group_by(products, lambda row: self.aliased(token_of(row.nombre))))

    @cached_property
    def matches(self) -> dict[str, tuple]:
        matches = {}
        for token in {cell.token for cell in self.cells}:
            score, key = nearest(self.aliased(token), self.keyed, 0.88)
            matches[token] = (
                {None: "none", 1.0: "exact"}.get(score, "fuzzy"),
                key,
                score,
            )
        return matches

    @cached_property
    def hits(self) -> list[Record]:
        hits = []
        for _, row_cells in groupby(self.cells, lambda cell: cell.at[:2]):
            next_col = 0
            for cell in row_cells:
                method, key = self.meaning(cell)
                if key is None or cell.at[2] < next_col:
                    continue
                is_narrow = self.product(key)[3] in NARROW_CATEGORIES
                next_col = cell.at[2] + (3 if is_narrow else 4)
                tokens = ["", "", cell.right[1]] if is_narrow else cell.right
                pozo, salon, mandar = (
                    parse_amount(token)[1] or 0.0 for token in tokens
                )
                hit = Record(
                    **vars(cell), key=key, method=method, narrow=is_narrow, read=tokens
                )
                hit.amounts = pozo, None if is_narrow else salon, mandar
                hits.append(hit)
        return hits

    @cached_property
    def cleaned(self) -> list[Record]:
        rows = []
        for (name, key), hits in group_by(
            self.hits, lambda hit: (hit.at[0], hit.key)
        ).items():
            row = Record(**vars(self.sheets[name]))
            row.id_producto, row.producto, row.familia, row.categoria = self.product(
                key
            )
            row.amounts = tuple(
                total(column) for column in zip(*(hit.amounts for hit in hits))
            )
            row.pozo, row.salon, row.mandar = row.amounts
            rows.append(row)
        return sorted(
            rows,
            key=lambda row: (row.file_name, row.categoria, row.familia, row.producto),
        )

    @cached_property
    def stock_series(self) -> dict[tuple, list[Record]]:
        counts = [
            row
            for row in self.cleaned
            if None not in (row.salon, row.fecha, row.id_suc)
        ]
        counts.sort(key=lambda row: (row.fecha, row.modified_at, row.file_name))
        return {
            key: list({row.fecha: row for row in rows}.values())
            for key, rows in group_by(
                counts, lambda row: (row.id_suc, row.producto)
            ).items()
        }

    def listed(self, list_name: str) -> list[Record]:
        rows = sort_by_line_no(self.name_lists)
        return [
            row for row in rows if row.list_name == list_name and row.nombre is not None
        ]

    def branch_by_rule(self, file_name: str) -> int | None:
        for rule in self.listed("file_rule"):
            if rule.target is not None and rule.nombre in file_name.lower():
                branches = [b for b in self.sucursal if b.nombre is not None]
                if ids := [
                    b.id_suc
                    for b in branches
                    if b.nombre.lower() == rule.target.lower()
                ]:
                    return min(ids)
        return None

    def aliased(self, token: str) -> str:
        return self.aliases.get(token, token)

    def product(self, key: str) -> tuple:
        row = self.keyed[key][-1]
        return (
            row.id_producto,
            row.nombre.strip(),
            (row.familia or "").strip(),
            token_of(row.categoria),
        )

    def meaning(self, cell: Record) -> tuple:
        matched_keys = [
            key
            for key in rewrites(cell.section, self.aliased(cell.token))
            if key in self.keyed
        ]
        return (
            ("section", matched_keys[0])
            if matched_keys
            else self.matches[cell.token][:2]
        )

    def sheet_formats(self):
        return [
            (
                name,
                decode_content(sheet.content)[0],
                detect_delimiter(sheet.content),
                sheet.status,
            )
            for name, sheet in self.sheets.items()
        ]

    def sheet_dates(self):
        return [
            (name, sheet.fecha, sheet.labelled) for name, sheet in self.sheets.items()
        ]

    def sheet_cells(self):
        return [(*cell.at, cell.text, cell.token) for cell in self.cells]

    def sheet_sections(self):
        return [
            (*cell.at, cell.section, cell.title_row)
            for cell in self.cells
            if cell.section
        ]

    def catalog_match_keys(self):
        return [
            (key, *self.product(key), len(rows)) for key, rows in self.keyed.items()
        ]

    def match_tokens(self):
        token_counts = Counter(cell.token for cell in self.cells)
        return [(token, n, *self.matches[token]) for token, n in token_counts.items()]

    def parse_sheet_quantities(self):
        token_counts = Counter(cell.token for cell in self.cells)
        return [(token, n, *parse_amount(token)) for token, n in token_counts.items()]

    def match_section_cells(self):
        matches = [(cell, *self.meaning(cell)) for cell in self.cells]
        return [
            (*cell.at, cell.section, key)
            for cell, method, key in matches
            if method == "section"
        ]

    def sheet_product_hits(self):
        return [(*hit.at, hit.key, hit.method, *hit.amounts) for hit in self.hits]

    def clean_sheets(self):
        return [
            (
                name,
                r.producto,
                r.id_producto,
                r.familia,
                r.categoria,
                *r.amounts,
                r.fecha,
                position,
            )
            for name, rows in group_by(self.cleaned, lambda row: row.file_name).items()
            for position, r in enumerate(rows, 1)
        ]

    def stream_clean_sheets(self):
        return [
            (r.file_name, r.producto, r.id_producto, *r.amounts, r.fecha)
            for r in self.cleaned
        ]

    def sheet_run_report(self):
        cell_counts = Counter(cell.at[0] for cell in self.cells)
        hits_by_file = group_by(self.hits, lambda hit: hit.at[0])
        for name in (file.file_name for file in self.raw_sheets):
            method_counts = Counter(hit.method for hit in hits_by_file[name])
            yield (
                name,
                self.sheets[name].status if name in self.sheets else "ignored",
                cell_counts[name],
                *(method_counts[method] for method in ("section", "exact", "fuzzy")),
                len({hit.key for hit in hits_by_file[name]}),
                sum(
                    unreadable(token)
                    for hit in hits_by_file[name]
                    for token in hit.read
                ),
            )

    def sheet_quantity_losses(self):
        for key, hits in group_by(self.hits, lambda hit: hit.key).items():
            out_of_panel = [
                parse_amount(hit.right[2])[1] or 0 for hit in hits if hit.narrow
            ]
            misplaced = [amount for amount in out_of_panel if amount > 0]
            total_requested = total([hit.amounts[2] for hit in hits])
            n_unreadable = sum(unreadable(hit.read[2]) for hit in hits)
            yield key, len(hits), total_requested, n_unreadable, len(misplaced), total(
                misplaced
            )

    def suggest_aliases(self):
        names = [
            c
            for c in self.cells
            if c.is_name and len(re.findall("[a-z]", c.token)) >= 3
        ]
        unmatched = [
            c for c in names if not match_title(c.token) and self.meaning(c)[1] is None
        ]
        for token, cells in group_by(unmatched, lambda cell: cell.token).items():
            score, key = nearest(self.aliased(token), self.keyed, 0.6)
            yield token, len(cells), len({cell.at[0] for cell in cells}), key, score

    def spelling_clusters(self):
        counts = Counter(
            cell.token for cell in self.cells if cell.is_name and len(cell.token) >= 6
        )
        indexes = [
            group_by(counts, lambda t: t[:3]),
            group_by(counts, lambda t: t[-3:]),
        ]
        pairs = (
            pair
            for index in indexes
            for block in index.values()
            for pair in combinations(block, 2)
        )
        for members in clusters(
            counts, (pair for pair in pairs if one_edit_apart(*pair))
        ):
            canonical = min(members, key=lambda token: (-counts[token], token))
            yield from (
                (token, counts[token], canonical, len(members)) for token in members
            )

    def resent_sheets(self):
        cells = group_by(self.cells, lambda cell: cell.at[0])
        groups = group_by(
            cells, lambda name: frozenset((*c.at[1:], c.token) for c in cells[name])
        )
        for names in groups.values():
            sheets = [self.sheets[name] for name in names]
            original, *duplicates = sorted(
                sheets, key=lambda s: (s.modified_at, s.file_name)
            )
            for dup in duplicates:
                yield dup.file_name, original.file_name, len(
                    sheets
                ), dup.content == original.content

    def sheets_left_out(self):
        for name, sheet in self.sheets.items():
            if sheet.status != "ok":
                yield name, sheet.status
            elif None in (sheet.id_suc, sheet.fecha):
                yield name, "no_branch" if sheet.id_suc is None else "no_date"

    def branch_daily_demand(self):
        valid_rows = [
            row for row in self.cleaned if None not in (row.id_suc, row.fecha)
        ]
        groups = group_by(
            valid_rows, lambda r: (r.id_suc, r.fecha, r.producto, r.id_producto)
        )
        for key, rows in groups.items():
            yield *key, len(rows), *map(total, zip(*(row.amounts for row in rows)))

    def merge_latest_stock(self):
        for key, (*_, latest) in self.stock_series.items():
            yield *key, latest.fecha, latest.file_name, latest.pozo + latest.salon, latest.mandar

    def stock_consumption(self):
        for key, counts in self.stock_series.items():
            for previous, current in pairwise(counts):
                consumed = sum(previous.amounts) - current.pozo - current.salon
                days = (current.fecha - previous.fecha).days
                yield *key, current.fecha, previous.fecha, days, consumed, consumed / days

    def stockout_streaks(self):
        for key, counts in self.stock_series.items():
            runs = [
                (is_stockout, list(run))
                for is_stockout, run in groupby(counts, lambda c: c.pozo + c.salon <= 0)
            ]
            next_starts = [run[0].fecha for _, run in runs[1:]] + [None]
            for (is_stockout, run), restock_date in zip(runs, next_starts):
                if is_stockout:
                    total_requested = total([count.mandar for count in run])
                    yield *key, run[0].fecha, run[-1].fecha, len(
                        run
                    ), total_requested, restock_date

"""Tests for sheet cleaning output and its downstream jobs. Uses synthetic sheets."""

import csv
import io
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest

from scoopflow.plans.sheets import layouts, queries, stock
from scoopflow.plans.sheets.cleaning import CLEANED_HEADER, clean_file, clean_folder
from scoopflow.plans.sheets.matching import SheetRules, index_catalog
from scoopflow.plans.sheets.reading import read_sheets
from scoopflow.plans.sheets.stored import load_catalog_index, file_rules
from scoopflow.sources.store import Store
from tests import awkward
from tests.plain import ReferenceResults
from tests.plain.sheets import parse_grid
from tests.plain.values import parse_amount, token_of
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    sample_dir,
    records_to_tuples,
    write_files_to_folder,
    write_tables,
)


@pytest.fixture(scope="module")
def index(spark, awkward_dir):
    return load_catalog_index(Store(spark, awkward_dir))


def test_clean_folder_writes_one_sorted_file_per_readable_sheet(
    spark, awkward_dir, index, tmp_path
):
    reference = ReferenceResults(awkward_dir)
    output_dir = tmp_path / "out"
    result = clean_folder(
        write_files_to_folder(awkward.SHEETS, tmp_path / "in"), str(output_dir), index
    )
    assert_same_rows(result.rows, reference.clean_sheets())

    failed = [
        (name, sheet.status)
        for name, sheet in reference.sheets.items()
        if sheet.status != "ok"
    ]
    valid_names = set(reference.sheets) - set(dict(failed))
    assert (result.n_good, result.n_failed) == (len(valid_names), len(failed))
    rejected_df = Store(spark, f"{output_dir}/_quarantine")["rejected_sheets"]
    assert_same_rows(rejected_df.select("file_name", "reason"), failed)
    assert {file.name for file in output_dir.iterdir()} == {
        "_quarantine",
        *(f"pedidos_suc_{n}" for n in valid_names),
    }
    for name in valid_names:
        expected_rows = [
            (
                r.id_producto,
                r.producto,
                r.familia,
                r.categoria,
                *r.amounts,
                r.fecha and f"{r.fecha:%d/%m/%Y}",
            )
            for r in reference.cleaned
            if r.file_name == name
        ]
        header, *lines = (
            (output_dir / f"pedidos_suc_{name}").read_text("utf-8").splitlines()
        )
        assert header == CLEANED_HEADER
        assert list(csv.reader(lines)) == [
            ["" if v is None else str(v) for v in row] for row in expected_rows
        ]


def test_clean_file_uses_custom_output_path_and_rules(store, tmp_path):
    sheet = 'fecha 2/1/25,,,\nCono,1,,3\n"Copa ""d\'or"", ${x} \\",1/4,,2\n'
    write_files_to_folder({"one.csv": sheet}, tmp_path)
    index = index_catalog(
        *store.read("product_catalog", "name_lists"), SheetRules(narrow_send_cell=3)
    )
    clean_file(str(tmp_path / "one.csv"), str(tmp_path / "out" / "tidy.csv"), index)
    assert (tmp_path / "out" / "tidy.csv").read_text("utf-8").splitlines()[1:] == [
        "9003,Cono,,bolsas,0.0,,3.0,02/01/2025",
        '9012,"Copa ""d\'or"", ${x} \\",,zumos,0.25,0.0,2.0,02/01/2025',
    ]


def test_catalog_missing_required_column_is_rejected(store):
    with pytest.raises(ValueError, match="familia"):
        index_catalog(store["product_catalog"].drop("familia"), store["name_lists"])


@pytest.mark.parametrize("first", ["<", ">="])
def test_stock_upsert_is_idempotent_and_order_independent(
    spark, awkward_dir, store, index, first
):
    files_df = store["raw_sheets"]
    rules = file_rules(store)
    stock.upsert_latest_stock(
        store, files_df.where(f"modified_at {first} '2025-10-28'"), index, rules
    )
    for _ in range(2):
        merged_df = stock.upsert_latest_stock(
            Store(spark, store.root), files_df, index, rules
        )
        assert_same_rows(merged_df, ReferenceResults(awkward_dir).merge_latest_stock())


def learn_layouts(store, index, sheets: dict[str, str]) -> layouts.Layouts:
    files = [(name, awkward.START, text.encode()) for name, text in sheets.items()]
    parsed_df = read_sheets(make_df(store.spark, files, "raw_sheets")).rows
    return layouts.infer_layouts(
        layouts.with_template(parsed_df, store["name_lists"]), index
    )


def test_layout_is_inferred_and_applied_per_branch_template(store, index):
    with_header = "Puerto,,,,,,\n,,enviar,hay,,,pozo\n,Mora,5,1,Cono,,7\n,Lima acida,6,2,Doble,,8\n"
    headerless = "Mora,1,,3\nLima acida,2,,4\n"
    inferred = learn_layouts(
        store, index, {"zzport.csv": with_header, "x.csv": headerless}
    )
    assert [row[1:5] for row in sorted(collect_rows(inferred.columns))] == [
        (0, 0, "name", "products"),
        (1, 0, "stock", "position"),
        (3, 0, "send", "position"),
        (1, 1, "name", "products"),
        (2, 1, "send", "caption"),
        (3, 1, "stock", "caption"),
        (4, 4, "name", "products"),
        (6, 4, "back_stock", "caption"),
    ]
    amounts_df = layouts.read_by_layout(inferred, index).where(
        "producto IN ('Mora', 'Cono')"
    )
    assert_same_rows(
        amounts_df.drop("id_producto"),
        [
            ("x.csv", "Mora", 1.0, 3.0),
            ("zzport.csv", "Mora", 1.0, 5.0),
            ("zzport.csv", "Cono", 7.0, 0.0),
        ],
    )


def test_reads_sparse_and_misaligned_amounts_and_ignores_preprinted_numbers(
    store, index
):
    sparse = "Mora,1,2,\n" * 29 + "Doble,1,2,7\n"
    sheets = {
        "sparse.csv": sparse,
        "zzport_sparse.csv": ",pozo,salon,mandar\n" + sparse,
        "zzport_own.csv": ",precio,hay,,pedir,\nMora,90,1,,2,Cono\nDoble,80,3,4,,Triple\n",
        "zzport_shifted.csv": ",Mora,90,5,,6,Cono\n,Doble,80,7,,Mora,Triple\n",
        "printed_1.csv": ",,Mora,501,1,2,12\n,,Doble,502,3,,12\n",
        "printed_2.csv": ",,Mora,501,4,,12\n,,Doble,502,5,6,12\n",
    }
    amounts_df = layouts.read_by_layout(learn_layouts(store, index, sheets), index)
    totals_df = amounts_df.groupBy("file_name").sum("stock", "mandar")
    totals = {row[0]: row[1:] for row in collect_rows(totals_df)}
    assert [totals[name] for name in sheets] == [
        (90, 7),
        (90, 7),
        (4, 6),
        (12, 6),
        (4, 2),
        (9, 6),
    ]


def test_standard_template_is_inferred_from_sample_sheets(spark, mixed_dir):
    layouts_df = queries.infer_sheet_layouts(spark, mixed_dir)
    assert layouts_df.columns[:5] == [
        "template",
        "col_no",
        "name_col",
        "role",
        "evidence",
    ]
    cell_counts = collect_rows(
        layouts_df.where("role = 'send'").groupBy("col_no").sum("n_cells")
    )
    assert {
        col_no for col_no, _ in sorted(cell_counts, key=lambda row: -row[1])[:3]
    } == {3, 7, 10}


def read_by_captions(data_dir: str) -> dict[tuple, list[float]]:
    """Return stock and send totals per sheet and product, using only the column headers."""
    reference = ReferenceResults(data_dir)
    totals = defaultdict(lambda: [0.0, 0.0])
    reference.raw_sheets = reference.varied_sheets
    stock_labels = {"pozo", "salon", "deposito", "vitrina", "hay", "quedan"}
    send_labels = {"mandar", "enviar", "pedir"}
    products = {cell.at: reference.meaning(cell)[1] for cell in reference.cells}
    for name, sheet in reference.sheets.items():
        grid = [[token_of(cell) for cell in record] for record in sheet.grid]
        header_candidates = (
            record for record in grid[:5] if not any(parse_amount(c)[1] for c in record)
        )
        header = next(
            (record for record in header_candidates if send_labels & set(record)), []
        )
        for start, end in pairwise(
            [0, *(n + 1 for n, c in enumerate(header) if c in send_labels)]
        ):
            positions = product(range(len(grid)), range(start, end))
            product_cells = [
                (row, col) for row, col in positions if products.get((name, row, col))
            ]
            name_col = min((col for _, col in product_cells), default=None)
            for row in (row for row, col in product_cells if col == name_col):
                amounts = totals[
                    name, reference.product(products[name, row, name_col])[1]
                ]
                for label, token in list(zip(header, grid[row]))[name_col + 1 : end]:
                    if label in stock_labels | send_labels:
                        amounts[label in send_labels] += parse_amount(token)[1] or 0
    return totals


def test_varied_sheet_quantities_match_header_based_reference(spark):
    expected = read_by_captions(data_dir := str(sample_dir("sf0.01")))
    actual = {
        row[:2]: row[3:]
        for row in collect_rows(queries.varied_sheet_quantities(spark, data_dir))
    }
    files_with_header = {name for name, _ in expected}
    keys = expected.keys() | {key for key in actual if key[0] in files_with_header}
    n_equal = sum(
        key in expected and actual.get(key) == pytest.approx(expected[key])
        for key in keys
    )
    assert (
        n_equal >= 0.99 * len(keys) > 1000
    ), f"{n_equal} of {len(keys)} rows are equal"


def test_varied_sheet_quantities_match_with_and_without_headers(
    spark, mixed_dir, tmp_path
):
    reference = ReferenceResults(mixed_dir)
    files = []
    expected = Counter()
    for sheet in reference.varied_sheets:
        grid = [list(map(token_of, record)) for record in parse_grid(sheet.content)[1]]
        headers = [
            record for record in grid[:5] if {"mandar", "enviar", "pedir"} & set(record)
        ]
        if not headers or not sheet.file_name.endswith(".csv"):
            continue
        send_cols = [
            n
            for n, token in enumerate(headers[0])
            if token in ("mandar", "enviar", "pedir")
        ]
        for record, (start, send_col) in product(grid, pairwise([-1, *send_cols])):
            name = next(filter(None, record[start + 1 : send_col]), None)
            if name == "cedron" and len(record) > send_col:
                expected[sheet.file_name] += parse_amount(record[send_col])[1] or 0
        headerless = io.StringIO()
        padded = (
            record + [""] * (40 - len(record))
            for record in grid
            if record != headers[0]
        )
        csv.writer(headerless, delimiter="|").writerows(padded)
        files.append((sheet.file_name, sheet.modified_at, sheet.content))
        files.append(
            (
                f"{sheet.file_name}.csv",
                sheet.modified_at,
                headerless.getvalue().encode(),
            )
        )

    lookup_tables = {
        name: records_to_tuples(getattr(reference, name))
        for name in ("product_catalog", "name_lists")
    }
    data_dir = write_tables(tmp_path, lookup_tables | {"varied_sheets": files})
    actual = {
        row[:2]: row[3:]
        for row in collect_rows(queries.varied_sheet_quantities(spark, data_dir))
    }
    original = {
        key: amounts
        for key, amounts in actual.items()
        if not key[0].endswith(".csv.csv")
    }
    matches = [
        actual.get((f"{key[0]}.csv", key[1])) == pytest.approx(original[key])
        for key in original
    ]
    assert sum(matches) >= 0.99 * len(original) > 1000
    send_amounts = {
        name: amounts[1]
        for (name, item), amounts in original.items()
        if token_of(item) == "cedron"
    }
    assert expected.total() and all(
        send_amounts[name] >= amount for name, amount in expected.items()
    )

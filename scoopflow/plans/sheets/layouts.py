"""Infer each branch's sheet layouts so that quantities can be read without fixed offsets.

A name column has names in consecutive rows and more names than quantities. The columns to its
right, up to the next name column, make up its panel. A branch's sheets are grouped into forms by
their name columns and captions, so a shifted sheet or a new template is a separate form.

A column's role comes from its caption; sheets without captions inherit them from other sheets of
the same branch. Failing that, numbers that repeat across sheets are treated as preprinted values
such as prices, and the last remaining column holds the quantity to send. A single quantity is
enough for a column to be considered in use.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from scoopflow.functions.quantities import parse_quantity
from scoopflow.functions.sql import with_sql_columns, literals, summarize
from scoopflow.operators.balance import prepare_lookup
from scoopflow.plans.order_files.branches import FileRules
from scoopflow.plans.sheets.matching import CatalogIndex, match_cells
from scoopflow.plans.sheets.reading import HAS_MIN_LETTERS, explode_cells
from scoopflow.workspace import save_table

# Normalized captions (column headers) that branches use for each column role.
CAPTIONS_BY_ROLE = {
    "name": ("producto", "articulo"),
    "back_stock": ("pozo", "deposito"),
    "shop_stock": ("salon", "vitrina"),
    "stock": ("hay", "quedan", "stock"),
    "send": ("mandar", "enviar", "pedir"),
    "other": ("cod.", "codigo", "precio", "minimo", "caja x"),
}
UNKNOWN_TEMPLATE = "(no branch)"

_COLUMN_KEY = ["template", "form", "name_col", "col_no"]
_PANEL_WINDOW = "OVER (PARTITION BY form, name_col)"


@dataclass(frozen=True)
class Layouts:
    """Inferred layouts: ``cells`` tagged with their form, and one ``columns`` row per used column.

    Each column has a ``role`` and its panel's ``name_col``. ``evidence`` records how the role was
    inferred. ``confidence`` is the fraction of the column's cells consistent with the role, halved
    if the role was inferred from position alone.
    """

    cells: DataFrame
    columns: DataFrame


def with_template(sheets: DataFrame, name_lists: DataFrame) -> DataFrame:
    """Keep the parsed sheets and add ``template``, the branch name resolved by the file rules."""
    labeled_sheets = FileRules.by_name(name_lists).assign(
        sheets.where("status = 'ok'"), "template"
    )
    return labeled_sheets.fillna(UNKNOWN_TEMPLATE, ["template"])


def infer_layouts(sheets: DataFrame, index: CatalogIndex) -> Layouts:
    """Group the sheets into forms and infer the role of each form's columns."""
    cells = save_table(_panel_cells(sheets, index))
    forms = save_table(_assign_sheet_forms(cells))
    cells_with_form = cells.join(forms.select("file_name", "form"), "file_name")
    captions = (
        forms.select("form", "captions")
        .distinct()
        .selectExpr("form", "inline(captions)")
    )
    profiles = _profile_columns(cells_with_form).join(
        captions, ["form", "col_no"], "left"
    )
    return Layouts(cells_with_form, _with_roles(profiles))


def read_by_layout(layouts: Layouts, index: CatalogIndex) -> DataFrame:
    """Return ``stock`` and ``mandar`` per sheet and product, using the inferred column roles."""
    roles = prepare_lookup(layouts.columns.select(*_COLUMN_KEY, "role"))
    cells = layouts.cells.where("match_key IS NOT NULL").join(roles, _COLUMN_KEY)
    totals = summarize(
        cells.groupBy("file_name", "match_key"),
        stock="coalesce(sum(amount) FILTER (WHERE endswith(role, 'stock')), 0)",
        mandar="coalesce(sum(amount) FILTER (WHERE role = 'send'), 0)",
    )
    enriched = totals.join(index.products, "match_key")
    return enriched.select("file_name", "producto", "id_producto", "stock", "mandar")


def _panel_cells(sheets: DataFrame, index: CatalogIndex) -> DataFrame:
    """Return caption cells and each product's panel cells, tagged with its ``match_key``."""
    caption_cases = " ".join(
        f"WHEN token IN ({literals(captions)}) THEN '{role}'"
        for role, captions in CAPTIONS_BY_ROLE.items()
    )
    raw_cells = explode_cells(sheets).select(
        "template", "file_name", "row_no", "col_no", "token"
    )
    cells = with_sql_columns(
        match_cells(raw_cells, index, keep_unmatched=True),
        amount=parse_quantity("token"),
        caption=f"CASE {caption_cases} END",
    )
    by_row = "PARTITION BY file_name, row_no"
    by_column = "PARTITION BY file_name, col_no"
    first_product = "min(IF(match_key IS NULL, NULL, {})) OVER (PARTITION BY file_name)"
    # Only header rows have captions; in later rows, words like "hay" are entered in place of a quantity.
    is_header_row = f"row_no < {first_product.format('row_no')} AND count(amount) OVER ({by_row}) = 0"
    cells = with_sql_columns(
        cells,
        named=f"match_key IS NOT NULL OR caption IS NULL AND {HAS_MIN_LETTERS}",
        caption=f"IF({is_header_row}, caption, NULL)",
        first_col=first_product.format("col_no"),
    )
    prev_name_row = f"lag(IF(named, row_no, NULL)) OVER ({by_column} ORDER BY row_no)"
    cells = with_sql_columns(
        cells, listed=f"named AND {prev_name_row} = row_no - 1 OR col_no = first_col"
    )
    is_name_column = f"""coalesce(
        bool_or(caption = 'name') OVER ({by_column}),
        bool_or(listed) OVER ({by_column})
            AND count_if(named) OVER ({by_column}) > count(amount) OVER ({by_column}))"""
    cells = with_sql_columns(
        with_sql_columns(cells, is_name=is_name_column),
        name_col="max(IF(is_name, col_no, NULL)) OVER (PARTITION BY file_name ORDER BY col_no)",
    )
    panel_row_window = f"OVER ({by_row}, name_col ORDER BY col_no)"
    cells = with_sql_columns(
        cells,
        match_key=f"max(IF(is_name, match_key, NULL)) {panel_row_window}",
        next_filled=f"lead(IF(amount IS NULL, NULL, col_no)) {panel_row_window} <=> col_no + 1",
    )
    panel_cells = cells.where(
        "name_col IS NOT NULL AND coalesce(match_key, caption) IS NOT NULL"
    )
    value_columns = ["match_key", "amount", "next_filled", "caption"]
    return panel_cells.select(
        "template", "file_name", "name_col", "col_no", *value_columns
    )


def _assign_sheet_forms(cells: DataFrame) -> DataFrame:
    """Return each sheet's ``form`` and its own or inherited ``captions``.

    A sheet without captions inherits the most common ones among its branch's sheets with the same
    name columns, falling back to those with the same spacing between name columns.
    """
    sheets = summarize(
        cells.groupBy("template", "file_name"),
        origin="min(name_col)",
        panels="sort_array(collect_set(name_col))",
        own="sort_array(collect_set(IF(caption IS NULL, NULL, struct(col_no, caption))))",
    )
    shift_captions = (
        "transform({}, c -> struct(c.col_no {} origin AS col_no, c.caption AS caption))"
    )
    panel_offsets = "transform(panels, name_col -> name_col - origin)"
    sheets = enriched = save_table(
        with_sql_columns(
            sheets, panels=panel_offsets, own=shift_captions.format("own", "-")
        )
    )
    fallback_keys = {
        "alike": ["template", "panels", "origin"],
        "shifted": ["template", "panels"],
    }
    for name, join_keys in fallback_keys.items():
        caption_counts = (
            sheets.where("size(own) > 0").groupBy(*join_keys, "own").count()
        )
        most_common = summarize(
            caption_counts.groupBy(join_keys), **{name: "max(struct(count, own)).own"}
        )
        enriched = enriched.join(prepare_lookup(most_common), join_keys, "left")
    captions_expr = shift_captions.format(
        "IF(size(own) > 0, own, coalesce(alike, shifted))", "+"
    )
    return with_sql_columns(enriched, captions=captions_expr).selectExpr(
        "file_name", "captions", "xxhash64(template, origin, panels, captions) AS form"
    )


def _profile_columns(cells: DataFrame) -> DataFrame:
    """Compute per-column counts and ``agreement``, the rate of equal same-product quantity pairs."""
    value_counts = summarize(
        cells.groupBy(*_COLUMN_KEY, "match_key", "amount"),
        n_cells="count(*)",
        n_captions="count(caption)",
        n_amounts="count(amount)",
        n_with_next="count_if(amount IS NOT NULL AND next_filled)",
    )
    count_aggs = {
        name: f"sum({name})" for name in value_counts.columns if name.startswith("n_")
    }
    pair_count = "sum(n_amounts * (n_amounts - 1D))"
    product_stats = summarize(
        value_counts.groupBy(*_COLUMN_KEY, "match_key"),
        **count_aggs,
        equal_pairs=pair_count,
    )
    agreement_expr = f"coalesce(try_divide(sum(equal_pairs), {pair_count}), 0)"
    return summarize(
        product_stats.groupBy(_COLUMN_KEY), **count_aggs, agreement=agreement_expr
    )


def _with_roles(profiles: DataFrame) -> DataFrame:
    used_columns = with_sql_columns(profiles, is_name="col_no = name_col").where(
        "is_name OR n_amounts > 0 OR caption IS NOT NULL"
    )
    is_stable = f"agreement > 0.5 AND 2 * n_amounts > max(IF(is_name, n_cells, 0)) {_PANEL_WINDOW}"
    # Every panel has a stock column and a send column, so only additional ones can be preprinted.
    is_preprinted = (
        f"steady AND count_if(NOT is_name AND NOT steady) {_PANEL_WINDOW} >= 2"
    )
    used_columns = with_sql_columns(
        with_sql_columns(used_columns, steady=is_stable), printed=is_preprinted
    )
    is_unassigned = "NOT is_name AND caption IS NULL AND NOT printed"
    used_columns = with_sql_columns(
        used_columns,
        send_col=f"""coalesce(
            min(IF(caption = 'send', col_no, NULL)) {_PANEL_WINDOW},
            max(IF({is_unassigned}, col_no, NULL)) {_PANEL_WINDOW})""",
        first_stock=f"min(IF({is_unassigned} OR endswith(caption, 'stock'), col_no, NULL)) {_PANEL_WINDOW}",
    )
    # Some send quantities are entered in the blank column to the left, leaving the send cell empty.
    is_misaligned_send = f"""col_no = send_col - 1 AND col_no > first_stock AND 2 * n_with_next < n_amounts
        AND n_amounts <= max(IF(col_no = send_col, n_amounts, 0)) {_PANEL_WINDOW}"""
    role_and_evidence = f"""CASE
        WHEN is_name THEN array('name', 'products')
        WHEN caption IS NOT NULL THEN array(caption, 'caption')
        WHEN printed THEN array('other', 'repetition')
        WHEN col_no = send_col OR {is_misaligned_send} THEN array('send', 'position')
        ELSE array('stock', 'position')
    END"""
    match_ratio = "IF(is_name, n_cells, n_amounts + n_captions) / n_cells"
    return with_sql_columns(used_columns, verdict=role_and_evidence).selectExpr(
        "template",
        "col_no",
        "name_col",
        "verdict[0] AS role",
        "verdict[1] AS evidence",
        "n_cells",
        f"{match_ratio} * IF(verdict[1] = 'position', 0.5D, 1D) AS confidence",
        "form",
    )

"""Data quality reports on values lost in cleaning, missing aliases and duplicate sheets."""

from pyspark.sql import DataFrame

from scoopflow.functions.quantities import parse_quantity, classify_quantity_format
from scoopflow.functions.sql import with_sql_columns, summarize
from scoopflow.operators.balance import repartition_across_cores, prepare_lookup
from scoopflow.operators.graph import connected_components
from scoopflow.operators.spelling import single_edit_edges
from scoopflow.plans.sheets.matching import (
    CatalogIndex,
    match_cells,
    match_spellings,
    with_cutoff,
)
from scoopflow.plans.sheets.reading import (
    HAS_MIN_LETTERS,
    explode_cells,
    count_tokens,
    parse_sheets,
)
from scoopflow.sources.files import IS_CSV
from scoopflow.workspace import materialize

# In the standard template, names are in the first column of each panel, below the two heading rows.
IS_NAME_COLUMN = "col_no IN (0, 4, 8)"
IS_BELOW_HEADING = "row_no >= 2"

SUGGESTION_CUTOFF = 0.6
MIN_CLUSTERED_NAME_LENGTH = 6


def parse_quantities(tokens: DataFrame) -> DataFrame:
    """Parse each ``token`` as a number, adding its format as ``form`` and value as ``quantity``."""
    parsed = with_sql_columns(tokens, quantity=parse_quantity("token"))
    format_expr = classify_quantity_format("token", "quantity")
    return parsed.selectExpr(*tokens.columns, f"{format_expr} AS form", "quantity")


def build_run_report(
    files: DataFrame, sheets: DataFrame, matches: DataFrame
) -> DataFrame:
    """Report per-file status and counts of cells, matches by method, products and parse errors."""
    method_counts = {
        f"n_{name}": f"count_if(method = '{name}')"
        for name in ("section", "exact", "fuzzy")
    }
    unreadable_expr = (
        "sum(INT(pozo_unreadable) + INT(salon_unreadable) + INT(mandar_unreadable))"
    )
    product_stats = summarize(
        matches.groupBy("file_name", "match_key"),
        **method_counts,
        n_unreadable=unreadable_expr,
    )
    file_stats = summarize(
        product_stats.groupBy("file_name"),
        **{name: f"sum({name})" for name in method_counts},
        n_products="count(*)",
        n_unreadable="sum(n_unreadable)",
    )
    processed = sheets.selectExpr(
        "file_name",
        "status",
        "BIGINT(size(array_remove(flatten(tokens), ''))) AS n_cells",
    )
    ignored = files.where(f"NOT {IS_CSV}").selectExpr("file_name", "'ignored'", "0L")
    return processed.union(ignored).join(file_stats, "file_name", "left").fillna(0)


def quantity_losses(matches: DataFrame) -> DataFrame:
    """Aggregate, per product, order quantities that are unparseable or outside a narrow panel."""
    with_misplaced = with_sql_columns(
        matches, beyond=f"IF(narrow, {parse_quantity('next_3')}, NULL)"
    )
    return summarize(
        with_misplaced.groupBy("match_key"),
        n_hits="count(*)",
        mandar="sum(mandar)",
        n_unreadable="count_if(mandar_unreadable)",
        n_misplaced="count_if(beyond > 0)",
        misplaced_amount="sum(greatest(beyond, 0))",
    )


def alias_suggestions(sheets: DataFrame, index: CatalogIndex) -> DataFrame:
    """Return unmatched names with their frequency and closest product, if one meets the cutoff."""
    cells = match_cells(
        explode_cells(sheets).where(IS_NAME_COLUMN), index, keep_unmatched=True
    )
    unmatched = cells.where(
        f"{IS_BELOW_HEADING} AND {HAS_MIN_LETTERS} AND match_key IS NULL AND title IS NULL"
    )
    per_sheet = unmatched.groupBy("file_name", "token").count()
    name_counts = summarize(
        per_sheet.groupBy("token"), n_cells="sum(count)", n_sheets="count(*)"
    )
    return match_spellings(
        name_counts, with_cutoff(index, SUGGESTION_CUTOFF)
    ).selectExpr("token", "n_cells", "n_sheets", "match_key AS suggested_key", "score")


def cluster_spellings(cells: DataFrame) -> DataFrame:
    """Cluster names linked by single edits and label each cluster with its most common spelling."""
    names = cells.where(
        f"{IS_NAME_COLUMN} AND {IS_BELOW_HEADING} AND length(token) >= {MIN_CLUSTERED_NAME_LENGTH}"
    )
    token_counts = repartition_across_cores(count_tokens(names), "token")
    nodes = materialize(
        with_sql_columns(token_counts, node="monotonically_increasing_id()")
    )
    components = connected_components(
        single_edit_edges(nodes.withColumnRenamed("token", "word"))
    )
    labelled = nodes.join(components, "node", "left")
    labelled = materialize(
        with_sql_columns(labelled, component="coalesce(component, node)")
    )
    clusters = summarize(
        labelled.groupBy("component"),
        main_token="min(struct(-n_cells, token)).token",
        cluster_size="count(*)",
    )
    return labelled.join(prepare_lookup(clusters), "component").drop(
        "component", "node"
    )


def find_duplicate_sheets(files: DataFrame) -> DataFrame:
    """Find sheets whose normalised cells duplicate an earlier sheet. Only digests are shuffled."""
    non_blank_cells = """flatten(transform(tokens, (record, row_no) -> filter(
        transform(record, (token, col_no) -> struct(row_no AS r, col_no AS c, token AS t)),
        cell -> cell.t <> '')))"""
    digests = materialize(
        parse_sheets(files).selectExpr(
            f"sha2(to_json({non_blank_cells}), 256) AS cells_digest",
            "struct(modified_at, file_name, sha2(content, 256) AS bytes_digest) AS sheet",
        )
    )
    non_empty = digests.where("cells_digest <> sha2('[]', 256)")
    groups = summarize(
        non_empty.groupBy("cells_digest"), original="min(sheet)", n_copies="count(*)"
    )
    duplicates = non_empty.join(
        prepare_lookup(groups.where("n_copies > 1")), "cells_digest"
    )
    return duplicates.where("sheet.file_name <> original.file_name").selectExpr(
        "sheet.file_name",
        "original.file_name AS original_file",
        "n_copies",
        "sheet.bytes_digest = original.bytes_digest AS same_bytes",
    )

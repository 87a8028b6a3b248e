"""Named queries over the ``raw_sheets`` and ``varied_sheets`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from scoopflow.operators.balance import spread
from scoopflow.plans.sheets import layouts, quality, stock
from scoopflow.plans.sheets.cleaning import extract_product_matches
from scoopflow.plans.sheets.matching import CatalogIndex, match_cells, match_spellings
from scoopflow.plans.sheets.reading import (
    explode_cells,
    count_tokens,
    parse_sheets,
    with_sheet_date,
)
from scoopflow.plans.sheets.sections import cells_in_sections
from scoopflow.plans.sheets.stored import (
    load_catalog_index,
    file_rules,
    load_sheets_and_index,
    load_stock_counts,
)
from scoopflow.sources.files import IS_CSV
from scoopflow.sources.store import Store, create_dry_run_store
from scoopflow.workspace import run_concurrently

_CELL_KEY = ["file_name", "row_no", "col_no"]


def sheet_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's encoding, delimiter and parse status."""
    parsed = parse_sheets(Store(spark, data_dir)["raw_sheets"])
    return parsed.select("file_name", "encoding", "delimiter", "status")


def sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalised value of every non-blank cell in the parseable sheets."""
    parsed = parse_sheets(Store(spark, data_dir)["raw_sheets"], as_written=True)
    return explode_cells(parsed).selectExpr(
        *_CELL_KEY, "grid[row_no][col_no] AS cell", "token"
    )


def sheet_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells at or below a section title, with their section."""
    section_cells = cells_in_sections(
        parse_sheets(Store(spark, data_dir)["raw_sheets"])
    )
    return section_cells.select(*_CELL_KEY, "section", "title_row")


def sheet_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date from each sheet's heading, including sheets that fail to parse."""
    files = spread(Store(spark, data_dir)["raw_sheets"].where(IS_CSV), "file_name")
    return with_sheet_date(files).select("file_name", "fecha", "labelled")


def parse_sheet_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct token in the sheets as a quantity."""
    return quality.parse_quantities(count_tokens(_read_cells(spark, data_dir)))


def catalog_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog by match key, showing key collisions between products."""
    return load_catalog_index(Store(spark, data_dir)).products.drop("narrow")


def match_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each distinct token in the sheets to a product, ignoring sections."""
    index = load_catalog_index(Store(spark, data_dir))
    tokens = count_tokens(_read_cells(spark, data_dir))
    matched = match_spellings(tokens, index)
    return matched.select("token", "n_cells", "method", "match_key", "score")


def match_section_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells matched to a product by a section rule."""
    sheets, index = load_sheets_and_index(Store(spark, data_dir))
    matched = match_cells(explode_cells(sheets.rows), index)
    return matched.where("method = 'section'").select(
        *_CELL_KEY, "section", "match_key"
    )


def sheet_product_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product match with its quantities and source cell."""
    sheets, index = load_sheets_and_index(Store(spark, data_dir))
    matches = extract_product_matches(sheets.rows, index)
    return matches.select(*_CELL_KEY, "match_key", "method", "pozo", "salon", "mandar")


def sheet_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cleaning metrics per file, so that low-quality or failed sheets can be sent back."""
    store = Store(spark, data_dir)
    sheets, index = load_sheets_and_index(store)
    return quality.build_run_report(
        store["raw_sheets"], sheets.rows, extract_product_matches(sheets.rows, index)
    )


def sheet_quantity_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per product, the order quantities lost to parse errors or the narrow layout."""
    sheets, index = load_sheets_and_index(Store(spark, data_dir))
    return quality.quantity_losses(extract_product_matches(sheets.rows, index))


def suggest_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest product for each name in the sheets that has no catalog match."""
    sheets, index = load_sheets_and_index(Store(spark, data_dir))
    return quality.alias_suggestions(sheets.rows, index)


def spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spelling variants of each name, so that one alias decision covers them all."""
    return quality.cluster_spellings(_read_cells(spark, data_dir))


def resent_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheets resubmitted under another file name, which would create duplicate orders."""
    return quality.find_duplicate_sheets(Store(spark, data_dir)["raw_sheets"])


def infer_sheet_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the name, stock and order quantity columns of each branch's template."""
    return _infer_layouts_with_index(Store(spark, data_dir), "raw_sheets")[0].columns


def quantities_by_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract stock and order quantities per sheet and product using the inferred layouts."""
    return layouts.read_by_layout(
        *_infer_layouts_with_index(Store(spark, data_dir), "raw_sheets")
    )


def varied_sheet_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the layouts and column roles for branches that use custom templates."""
    return _infer_layouts_with_index(Store(spark, data_dir), "varied_sheets")[0].columns


def varied_sheet_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract stock and order quantities per product from sheets that fixed offsets cannot read."""
    return layouts.read_by_layout(
        *_infer_layouts_with_index(Store(spark, data_dir), "varied_sheets")
    )


def branch_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock and order quantities by branch, date and product.

    Rejected sheets are written to the ``sheets_left_out`` table.
    """
    store = create_dry_run_store(spark, data_dir)
    (sheets, index), rules = run_concurrently(
        spark, lambda: load_sheets_and_index(store), lambda: file_rules(store)
    )
    rejected = {"sheets_left_out": stock.sheets_left_out(sheets.rows, rules)}
    cleaned, _ = run_concurrently(
        spark,
        lambda: stock.branch_rows(sheets.rows, index, rules),
        lambda: store.commit(replace=rejected),
    )
    return stock.daily_demand(cleaned)


def sheets_left_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheets excluded from demand and stock reports, with the rejection reason."""
    store = Store(spark, data_dir)
    sheets = with_sheet_date(parse_sheets(store["raw_sheets"]))
    return stock.sheets_left_out(sheets, file_rules(store))


def merge_latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest stock count per branch and product, batched by arrival month."""
    store = create_dry_run_store(spark, data_dir)
    index, rules = run_concurrently(
        spark, lambda: load_catalog_index(store), lambda: file_rules(store)
    )
    return stock.upsert_latest_stock(store, store["raw_sheets"], index, rules)


def stock_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumption per branch and product between consecutive stock counts."""
    return stock.compute_consumption(load_stock_counts(Store(spark, data_dir)))


def stockout_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a branch reported a product as out of stock."""
    return stock.find_stockouts(load_stock_counts(Store(spark, data_dir)))


def _read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_cells(parse_sheets(Store(spark, data_dir)["raw_sheets"]))


def _infer_layouts_with_index(
    store: Store, table: str
) -> tuple[layouts.Layouts, CatalogIndex]:
    sheets, index = load_sheets_and_index(store, table)
    templated = layouts.with_template(sheets.rows, store["name_lists"])
    return layouts.infer_layouts(templated, index), index

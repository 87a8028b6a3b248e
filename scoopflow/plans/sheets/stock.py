"""Per-branch stock and demand time series derived from the sheets."""

from pyspark.sql import DataFrame

from scoopflow.functions.sql import (
    with_sql_columns,
    with_sql_columns_once,
    literal,
    summarize,
)
from scoopflow.plans.order_files.branches import FileRules
from scoopflow.plans.sheets.cleaning import build_cleaned_rows
from scoopflow.plans.sheets.matching import CatalogIndex
from scoopflow.plans.sheets.reading import read_sheets
from scoopflow.sources.store import Store
from scoopflow.workspace import materialize

_ARRIVAL_COLUMNS = ["file_name", "modified_at"]
_HAS_BRANCH_AND_DATE = "id_suc IS NOT NULL AND fecha IS NOT NULL"
_ARRIVAL_MONTH = "trunc(DATE(modified_at), 'month')"
# With at most one count per day, window partition size is bounded by the number of days.
_SERIES_WINDOW = "OVER (PARTITION BY id_suc, producto ORDER BY fecha)"


def branch_rows(sheets: DataFrame, index: CatalogIndex, rules: FileRules) -> DataFrame:
    """Return cleaned rows for sheets with a date and a file name that resolves to an ``id_suc``."""
    return build_cleaned_rows(
        rules.assign(sheets, "id_suc").where(_HAS_BRANCH_AND_DATE), index
    )


def sheets_left_out(sheets: DataFrame, rules: FileRules) -> DataFrame:
    """Return the sheets that ``branch_rows`` rejects, with the ``reason``."""
    reason_expr = """CASE
        WHEN status <> 'ok' THEN status
        WHEN id_suc IS NULL THEN 'no_branch'
        WHEN fecha IS NULL THEN 'no_date'
    END"""
    validated = with_sql_columns_once(
        rules.assign(sheets, "id_suc"), reason=reason_expr
    )
    return validated.select("file_name", "reason").where("reason IS NOT NULL")


def daily_demand(df: DataFrame) -> DataFrame:
    """Sum stock and order quantities across sheets by branch, date and product."""
    return summarize(
        df.groupBy("id_suc", "fecha", "producto", "id_producto"),
        n_sheets="count(*)",
        pozo="sum(pozo)",
        salon="sum(salon)",
        mandar="sum(mandar)",
    )


def stock_counts(df: DataFrame) -> DataFrame:
    """Return the branch rows that report ``stock``, which excludes narrow-layout categories."""
    return df.where("salon IS NOT NULL").selectExpr(
        "id_suc",
        "producto",
        "fecha",
        "modified_at",
        "file_name",
        "pozo + salon AS stock",
        "mandar",
    )


def compute_consumption(counts: DataFrame) -> DataFrame:
    """Compute consumption between consecutive stock counts, assuming orders were delivered."""
    with_previous = with_sql_columns(
        _get_latest_counts(counts, "id_suc", "producto", "fecha"),
        previous_fecha=f"lag(fecha) {_SERIES_WINDOW}",
        used=f"lag(stock + mandar) {_SERIES_WINDOW} - stock",
    )
    return with_previous.where("previous_fecha IS NOT NULL").selectExpr(
        "id_suc",
        "producto",
        "fecha",
        "previous_fecha",
        "datediff(fecha, previous_fecha) AS n_days",
        "used",
        "used / datediff(fecha, previous_fecha) AS used_per_day",
    )


def find_stockouts(counts: DataFrame) -> DataFrame:
    """Find each streak of consecutive out-of-stock counts and its restock date."""
    with_streak_id = with_sql_columns(
        _get_latest_counts(counts, "id_suc", "producto", "fecha"),
        spell=f"count_if(stock > 0) {_SERIES_WINDOW}",
        next_fecha=f"lead(fecha) {_SERIES_WINDOW}",
    )
    return summarize(
        with_streak_id.where("stock <= 0").groupBy("id_suc", "producto", "spell"),
        first_fecha="min(fecha)",
        last_fecha="max(fecha)",
        n_counts="count(*)",
        mandar="sum(mandar)",
        restocked_on="max_by(next_fecha, fecha)",
    ).drop("spell")


def upsert_latest_stock(
    store: Store, files: DataFrame, index: CatalogIndex, rules: FileRules
) -> DataFrame:
    """Upsert stock counts into ``latest_stock``, one batch per arrival month, and return the table.

    Each batch records its sheets in ``merged_sheets`` in the same commit, so later runs skip
    exactly those sheets regardless of arrival order. An older count never overwrites a newer one.
    """
    if "merged_sheets" in store:
        files = files.join(store["merged_sheets"], _ARRIVAL_COLUMNS, "left_anti")
    sheets = with_sql_columns(read_sheets(files).rows, month=_ARRIVAL_MONTH)
    counts = stock_counts(branch_rows(sheets, index, rules))
    if "latest_stock" not in store:
        store.commit(create={"latest_stock": counts.schema.simpleString()})
    with_month = with_sql_columns(counts, month=_ARRIVAL_MONTH)
    latest_counts = materialize(
        _get_latest_counts(with_month, "month", "id_suc", "producto")
    )
    for (month,) in sorted(sheets.select("month").distinct().collect()):
        batch_sheets, batch_counts = (
            df.where(f"month = {literal(month)}") for df in (sheets, latest_counts)
        )
        combined = store["latest_stock"].unionByName(batch_counts.drop("month"))
        store.commit(
            replace={
                "latest_stock": _get_latest_counts(combined, "id_suc", "producto")
            },
            append={"merged_sheets": batch_sheets.select(_ARRIVAL_COLUMNS)},
        )
    return store["latest_stock"].drop("modified_at")


def _get_latest_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Return the latest count per key by date, breaking ties by arrival time, then file name."""
    order_columns = ("fecha", "modified_at", "file_name", "stock", "mandar")
    fields = ", ".join(name for name in order_columns if name not in keys)
    return summarize(counts.groupBy(*keys), top=f"max(struct({fields}))").select(
        *keys, "top.*"
    )

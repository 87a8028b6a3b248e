"""Audit order files for header schema drift and for products missing from cleaned files."""

from typing import Self

from pyspark.sql import DataFrame

from scoopflow.functions.sql import with_sql_columns, with_sql_columns_once, summarize
from scoopflow.functions.text import normalize_text
from scoopflow.operators.balance import prepare_lookup
from scoopflow.operators.ordered import number_rows
from scoopflow.plans.order_files.reading import cell_at
from scoopflow.workspace import materialize


def header_layouts(parsed_files: DataFrame) -> DataFrame:
    """Summarize each header layout: recognized columns, file and row counts, first and last seen."""
    file_layouts = with_sql_columns(
        parsed_files,
        layout="array_join(names, '|')",
        n_columns="size(header)",
        n_unknown="size(header) - size(array_compact(feeds))",
        has_product="array_position(feeds, 'producto') > 0",
        has_category="array_position(feeds, 'categoria') > 0",
        has_quantity="array_position(feeds, 'cantidad') > 0",
    )
    return summarize(
        file_layouts.groupBy("layout", "n_columns"),
        n_unknown="max(n_unknown)",
        has_product="bool_or(has_product)",
        has_category="bool_or(has_category)",
        has_quantity="bool_or(has_quantity)",
        n_files="count(*)",
        n_rows="sum(size(records))",
        first_seen="min(modified_at)",
        last_seen="max(modified_at)",
    )


class CatalogAudit:
    """Check which catalog lines each file in the cleaned layout references, by id and by name.

    Cells are joined to their matching catalog lines. The lines are numbered, so each file's missing
    lines can be found with an array difference instead of a cross join with the catalog.
    """

    def __init__(self, parsed_files: DataFrame, catalog: DataFrame):
        numbered = number_rows(catalog, ["line_no"], "slot")
        self._lines = prepare_lookup(
            numbered.select(
                "slot", "line_no", "id_producto", normalize_text("nombre").alias("name")
            )
        )
        self._n_lines = self._lines.count()
        self._met = _match_catalog_lines(parsed_files, self._lines)

    def saved(self) -> Self:
        """Materialize the matches so that both reports can run without rereading the files."""
        self._met = materialize(self._met)
        return self

    def missing_products(self) -> DataFrame:
        """Return the catalog lines missing from each file by id, by name, or both."""
        all_slots_expr = f"array_remove(sequence(0L, {self._n_lines}L), 0L)"
        missing_slots_expr = (
            f"explode(array_except({all_slots_expr}, array_intersect(by_id, by_name)))"
        )
        flagged = with_sql_columns(
            with_sql_columns(self._met, slot=missing_slots_expr),
            missing_by_id="NOT array_contains(by_id, slot)",
            missing_by_name="NOT array_contains(by_name, slot)",
        )
        return flagged.join(self._lines, "slot").select(
            "file_name", "line_no", "id_producto", "missing_by_id", "missing_by_name"
        )

    def missing_counts(self) -> DataFrame:
        """Count each file's missing catalog lines by id and by name; zero for a complete file."""
        return self._met.selectExpr(
            "file_name",
            f"{self._n_lines}L - size(by_id) AS n_missing_by_id",
            f"{self._n_lines}L - size(by_name) AS n_missing_by_name",
        )


def _match_catalog_lines(
    parsed_files: DataFrame, catalog_lines: DataFrame
) -> DataFrame:
    with_positions = with_sql_columns_once(
        parsed_files,
        id_column="get(sources, INT(array_position(header, 'producto_id')) - 1)",
        name_column="get(sources, INT(array_position(header, 'producto')) - 1)",
    )
    cleaned_files = with_positions.where(
        "id_column IS NOT NULL AND name_column IS NOT NULL"
    )
    records = with_sql_columns(cleaned_files, record="explode_outer(records)")
    cells = with_sql_columns(
        records, id_text=cell_at("id_column"), name=cell_at("name_column")
    )
    cells = cells.withColumn("name", normalize_text("name"))
    file_keys = cells.selectExpr(
        "file_name",
        "posexplode_outer(IF(record IS NULL, NULL, array(id_text, name))) AS (way, text)",
    )
    catalog_keys = catalog_lines.selectExpr(
        "slot", "posexplode(array(STRING(id_producto), name)) AS (way, text)"
    )
    return summarize(
        file_keys.join(catalog_keys, ["way", "text"], "left").groupBy("file_name"),
        by_id="collect_set(IF(way = 0, slot, NULL))",
        by_name="collect_set(IF(way = 1, slot, NULL))",
    )

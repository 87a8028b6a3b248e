"""Section title detection and section-specific rewrite rules for short product names.

For example, "banana" in the diet section resolves to "diet banana", and "brownie" in the
"cuadrados" (squares) section is a different product from the brownie ice cream.
"""

from pyspark.sql import DataFrame

from scoopflow.functions.sql import (
    with_sql_columns,
    with_sql_columns_once,
    literal,
    literals,
)
from scoopflow.plans.sheets.reading import explode_cells

# Title prefixes for every section except diet. The first match determines the section name.
TITLE_PREFIXES = (
    "tartas",
    "tortas heladas",
    "tortas",
    "cajas",
    "salsas",
    "cuadrados",
    "postre envasado",
)

# Section, predicate on the aliased token ``base``, and candidate catalog names in priority order.
FIXED_REWRITES = (
    (
        "salsas",
        "contains(base, 'dulce') AND contains(base, 'leche')",
        ("salsa dulce de leche", "salsa de dulce de leche"),
    ),
    (
        "salsas",
        "base IN ('chocolate', 'choco')",
        ("salsa chocolate", "salsa de chocolate"),
    ),
    (
        "cuadrados",
        "base = 'brownie'",
        ("cuadradito brownie", "cuadraditos brownie", "cuadradito de brownie"),
    ),
    ("postre_envasado", "base = 'tiramisu'", ("tiramisu postre", "postre tiramisu")),
)

# Sections that rewrite every name, with the expression deriving the catalog name from ``base``.
_FLAVOUR_EXPR = r"regexp_replace(base, ' al agua\\z', '')"
DYNAMIC_REWRITES = {
    "diet": f"'diet ' || IF({_FLAVOUR_EXPR} = 'bananas', 'banana', {_FLAVOUR_EXPR})",
    "tartas": "IF(endswith(base, ' tarta'), base, base || ' tarta')",
}

# The fixed rewrite predicates are mutually exclusive.
MAX_CANDIDATES = len(DYNAMIC_REWRITES) + max(len(names) for *_, names in FIXED_REWRITES)


def title_section(token: str) -> str:
    """Return a SQL expression for the section that ``token`` starts, null if it is not a title."""
    prefix_cases = " ".join(
        f"WHEN startswith({token}, {literal(prefix)}) THEN {literal(prefix.replace(' ', '_'))}"
        for prefix in TITLE_PREFIXES
    )
    is_diet = (
        f"{token} = 'diet' OR contains({token}, 'tacita') AND contains({token}, 'diet')"
    )
    return f"CASE WHEN {is_diet} THEN 'diet' {prefix_cases} END"


def section_candidates() -> str:
    """Build a SQL array of (``section``, ``candidate``) structs for ``base``, in priority order."""
    dynamic_candidates = ", ".join(
        f"struct('{section}' AS section, {name_expr} AS candidate)"
        for section, name_expr in DYNAMIC_REWRITES.items()
    )
    fixed_candidates = [
        f"transform(IF({condition}, array({literals(names)}), array()), "
        f"name -> struct('{section}' AS section, name AS candidate))"
        for section, condition, names in FIXED_REWRITES
    ]
    return f"concat(array({dynamic_candidates}), {', '.join(fixed_candidates)})"


def with_sections(cells: DataFrame) -> DataFrame:
    """Add each cell's ``section`` and ``title_row``, both null above the column's first title.

    Each ``title`` is forward-filled down its column until the next one. Cells stay partitioned by
    sheet, so downstream steps per record or per product need no further shuffle.
    """
    window = (
        "OVER (PARTITION BY col_no, file_name ORDER BY row_no ROWS UNBOUNDED PRECEDING)"
    )
    return with_sql_columns(
        cells.repartition("file_name"),
        section=f"last(title, true) {window}",
        title_row=f"max(IF(title IS NULL, NULL, row_no)) {window}",
    )


def cells_in_sections(sheets: DataFrame) -> DataFrame:
    """Return cells at or below a title. Most columns hold only quantities and skip the shuffle."""
    is_title = f"octet_length(token) > 3 AND {title_section('token')} IS NOT NULL"
    title_positions = (
        f"transform(record, (token, col_no) -> IF({is_title}, col_no, NULL))"
    )
    title_columns = f"array_distinct(array_compact(flatten(transform(tokens, record -> {title_positions}))))"
    cells = explode_cells(with_sql_columns_once(sheets, titled=title_columns)).where(
        "array_contains(titled, col_no)"
    )
    section_cells = with_sections(
        with_sql_columns(cells.drop("titled"), title=title_section("token"))
    )
    return section_cells.where("section IS NOT NULL")

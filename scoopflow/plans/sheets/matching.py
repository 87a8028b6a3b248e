"""Match sheet cells to catalog products.

Matching runs once per distinct token. The resulting lookup table is then joined back to the cells.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoopflow.functions.sql import (
    with_sql_columns,
    with_sql_columns_once,
    literals,
    summarize,
)
from scoopflow.functions.text import normalize_text, trim_whitespace
from scoopflow.operators.balance import (
    repartition_across_cores,
    join_with_hot_keys,
    materialize_with_broadcast_hint,
)
from scoopflow.operators.gram_index import NGramIndex
from scoopflow.operators.spelling import find_closest_key, build_fuzzy_index
from scoopflow.plans.sheets.reading import count_tokens
from scoopflow.plans.sheets.sections import (
    MAX_CANDIDATES,
    section_candidates,
    title_section,
    with_sections,
)
from scoopflow.sources.csv_tables import require_columns

# Normalized categories whose panel has no back-stock column.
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


@dataclass(frozen=True)
class SheetRules:
    """Configuration for sheet cleaning.

    ``narrow_send_cell`` is the offset (2 or 3) from a narrow product's name to its quantity to
    send. ``quantity_losses`` reports the quantities missed with the chosen offset.
    """

    fuzzy_cutoff: float = 0.88
    narrow_categories: tuple[str, ...] = NARROW_CATEGORIES
    narrow_send_cell: int = 2

    def __post_init__(self):
        if self.narrow_send_cell not in (2, 3):
            raise ValueError("narrow_send_cell must be 2 or 3")


@dataclass(frozen=True)
class CatalogIndex:
    """The catalog keyed by ``match_key``, a fuzzy index over those keys, and the alias table."""

    products: DataFrame
    spellings: DataFrame | NGramIndex
    aliases: DataFrame
    rules: SheetRules


def index_catalog(
    catalog: DataFrame, name_lists: DataFrame, rules: SheetRules | None = None
) -> CatalogIndex:
    """Index the catalog by normalized, alias-resolved name, keeping the last row per key."""
    rules = rules or SheetRules()
    required_columns = ["line_no", "id_producto", "nombre", "familia", "categoria"]
    require_columns(catalog.columns, required_columns, "the catalog")
    alias_entries = name_lists.where(
        "list_name = 'alias' AND nombre IS NOT NULL AND target IS NOT NULL"
    )
    aliases = summarize(
        alias_entries.groupBy("nombre"), target="max_by(target, line_no)"
    )
    aliases = aliases.toDF("token", "base")

    normalized = catalog.where(f"{trim_whitespace('nombre')} <> ''").withColumns(
        {"token": normalize_text("nombre"), "categoria": normalize_text("categoria")}
    )
    product_struct = f"""struct(
        id_producto,
        {trim_whitespace("nombre")} AS producto,
        coalesce({trim_whitespace("familia")}, '') AS familia,
        categoria,
        array_contains(array({literals(rules.narrow_categories)}), categoria) AS narrow)"""
    deduplicated = summarize(
        apply_aliases(normalized, aliases).groupBy("base"),
        latest=f"max_by({product_struct}, line_no)",
        n_rows="count(*)",
    )
    products, n_keys, _ = materialize_with_broadcast_hint(
        deduplicated.selectExpr("base AS match_key", "latest.*", "n_rows")
    )
    fuzzy_index = build_fuzzy_index(products, "match_key", rules.fuzzy_cutoff, n_keys)
    return CatalogIndex(products, fuzzy_index, aliases, rules)


def with_cutoff(index: CatalogIndex, cutoff: float) -> CatalogIndex:
    """Return a copy of ``index`` with its fuzzy index rebuilt for a new similarity cutoff."""
    fuzzy_index = build_fuzzy_index(
        index.products, "match_key", cutoff, index.products.count()
    )
    return replace(
        index, spellings=fuzzy_index, rules=replace(index.rules, fuzzy_cutoff=cutoff)
    )


def apply_aliases(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``base``: the alias target of ``token``, or the token itself. Aliases are not transitive."""
    return with_sql_columns(
        df.join(aliases, "token", "left"), base="coalesce(base, token)"
    )


def match_spellings(tokens: DataFrame, index: CatalogIndex) -> DataFrame:
    """Add ``base``, ``match_key``, ``score`` and ``method``. ``token`` must be unique."""
    aliased = apply_aliases(repartition_across_cores(tokens, "token"), index.aliases)
    catalog_keys = index.products.selectExpr("match_key AS base", "match_key AS exact")
    with_exact_match = with_sql_columns(
        aliased.join(catalog_keys, "base", "left"),
        missed="IF(exact IS NULL, base, NULL)",
    )
    return find_closest_key(
        with_exact_match, "missed", index.spellings, index.rules.fuzzy_cutoff
    ).selectExpr(
        *aliased.columns,
        "coalesce(exact, closest.key) AS match_key",
        "IF(exact IS NULL, closest.score, 1D) AS score",
        "IF(exact IS NULL, IF(closest IS NULL, 'none', 'fuzzy'), 'exact') AS method",
    )


def match_cells(
    cells: DataFrame, index: CatalogIndex, keep_unmatched: bool = False
) -> DataFrame:
    """Add each cell's ``section``, ``match_key`` and match ``method`` (section, exact or fuzzy).

    Unless ``keep_unmatched`` is set, cells that can neither match a product nor start a section are
    filtered out before the shuffle. The result is partitioned by sheet.
    """
    token_lookup = _build_token_lookup(count_tokens(cells), index)
    if not keep_unmatched:
        is_relevant = "match_key IS NOT NULL OR title IS NOT NULL OR size(rewrites) > 0"
        token_lookup = (
            with_sql_columns_once(token_lookup, useful=is_relevant)
            .where("useful")
            .drop("useful")
        )
    cells_with_section = with_sections(
        join_with_hot_keys(cells, token_lookup, "token", "n_cells")
    )
    section_match = (
        "get(rewrites.candidate, INT(array_position(rewrites.section, section)) - 1)"
    )
    matched = with_sql_columns(
        cells_with_section,
        match_key=f"coalesce({section_match}, match_key)",
        method=f"IF({section_match} IS NULL, method, 'section')",
    ).drop("rewrites", "n_cells")
    return matched if keep_unmatched else matched.where("match_key IS NOT NULL")


def _build_token_lookup(tokens: DataFrame, index: CatalogIndex) -> DataFrame:
    """Return each token's direct match and its section ``rewrites`` in the catalog, best first."""
    with_candidates = with_sql_columns_once(
        match_spellings(tokens, index), candidates=section_candidates()
    )
    key_columns = [f"known_{i}" for i in range(MAX_CANDIDATES)]
    for i, key_column in enumerate(key_columns):
        catalog_keys = index.products.selectExpr(f"match_key AS {key_column}")
        with_candidates = with_candidates.join(
            catalog_keys,
            F.expr(f"{key_column} = get(candidates, {i}).candidate"),
            "left",
        )
    return with_candidates.selectExpr(
        "token",
        "n_cells",
        "match_key",
        "method",
        f"{title_section('token')} AS title",
        f"filter(candidates, option -> option.candidate IN ({', '.join(key_columns)})) AS rewrites",
    )

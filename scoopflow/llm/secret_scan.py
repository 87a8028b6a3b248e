"""Detect and mask credentials using known regex patterns and randomness tests.

Everything runs as Spark SQL array expressions within a single row, so there is no shuffle. The cost
is near-linear in text length, regardless of how many secrets the text contains.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoopflow.functions.sql import with_sql_columns_once, let, literal
from scoopflow.llm.randomness import discovery_cutoff, infer_encoding, language_p_value


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose capture ``group`` is a secret if it has at least ``min_length`` characters.

    The group must end where the match ends.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
RANDOM_KIND = "random"
FALSE_DISCOVERY_RATE = 0.05

# Runs of at least 16 base64 or base64url characters, and alphanumeric runs of 16+ within them.
_CANDIDATE_TOKEN = (
    "(?<![A-Za-z0-9])(?:(?<![+/])[A-Za-z0-9+/]{16,}+(?![_-])|[A-Za-z0-9_-]{16,})"
)
_SUBTOKEN = "[A-Za-z0-9]{16,}"
_SPANS_TYPE = "ARRAY<STRUCT<start: INT, rank: INT, stop: INT, kind: STRING>>"


def scan_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id`` and ``spans`` (``kind``, ``start``, exclusive ``stop``).

    Offsets are zero-based and count code points. Spans are sorted by start, then in
    ``SECRET_PATTERNS`` order, and spans from different patterns may overlap. Tokens that pass the
    randomness tests are added with kind ``random`` unless a pattern match covers them. The
    alphanumeric subtokens of each token are tested too, which catches a key after a prefix or at
    the end of a path. The false discovery rate is controlled per document, and separately for
    letter-only tokens so that long words don't cause a key to be missed.

    By default a pattern's span covers only the secret. With ``whole_matches`` it covers the full
    match, so the span of an assignment starts at the variable name.

    Null and empty texts have no spans. Rows are scanned independently, so null or duplicate ids
    have no effect. Other columns are ignored, and empty input returns an empty result.
    """
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    return with_sql_columns_once(
        texts, spans=_find_all_spans(false_discovery_rate, whole_matches)
    ).drop("text")


def mask_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each span found by ``scan_secrets`` with ``mask``, keeping all rows and columns.

    Overlapping or adjacent spans are merged into one mask, and ``n_chars`` is updated if present.
    Rows with no spans, including those with null text, are unchanged.
    """

    def slice_text(start: str, stop: str) -> str:
        # UTF-32 is fixed-width, so the cost of a slice depends on its length, not its offset.
        byte_slice = f"substring(wide, 4 * {start} + 1, 4 * ({stop} - {start}))"
        return f"decode(X'0000FEFF' || {byte_slice}, 'UTF-32')"

    parts = f"""transform(spans, (span, i) -> CASE
        WHEN i = 0 THEN {slice_text("0", "span.start")} || {literal(mask)}
        WHEN span.start <= covered[i - 1] THEN ''
        ELSE {slice_text("covered[i - 1]", "span.start")} || {literal(mask)} END)"""
    masked = f"array_join({parts}, '') || substring(text, element_at(covered, -1) + 1)"
    masked = let(
        "wide",
        "encode(text, 'UTF-32')",
        let("covered", _running_max_stop("spans"), masked),
    )
    masked = let(
        "spans",
        _find_all_spans(false_discovery_rate),
        f"IF(size(spans) = 0, NULL, {masked})",
    )
    masked_df = with_sql_columns_once(
        docs.selectExpr("text", "struct(*) AS document"),
        masked=f"IF(text <> '', {masked}, NULL)",
    )
    document = F.col("document").withField("text", F.coalesce("masked", "text"))
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars", F.coalesce(F.length("masked"), "document.n_chars")
        )
    return masked_df.select(document.alias("document")).select("document.*")


def _find_all_spans(false_discovery_rate: float, whole_matches: bool = False) -> str:
    span_exprs = [
        _find_pattern_spans(pattern, rank, whole_matches)
        for rank, pattern in enumerate(SECRET_PATTERNS)
    ]
    span_exprs.append(_find_random_spans(false_discovery_rate))
    concat_args = ", ".join(f"CAST({spans} AS {_SPANS_TYPE})" for spans in span_exprs)
    keep_condition = (
        f"span.kind <> '{RANDOM_KIND}' OR i = 0 OR span.stop > covered[i - 1]"
    )
    filtered = let(
        "covered",
        _running_max_stop("ordered"),
        f"filter(ordered, (span, i) -> {keep_condition})",
    )
    spans = let("ordered", f"sort_array(concat({concat_args}))", filtered)
    fields = "span.kind AS kind, span.start AS start, span.stop AS stop"
    return f"transform({spans}, span -> struct({fields}))"


def _find_pattern_spans(
    secret_pattern: SecretPattern, rank: int, whole_matches: bool
) -> str:
    secret = f"regexp_extract(hit.token, {literal(secret_pattern.pattern)}, {secret_pattern.group})"
    matches = f"filter({_find_matches(secret_pattern.pattern)}, hit -> length({secret}) >= {secret_pattern.min_length})"
    start = f"hit.stop - length({'hit.token' if whole_matches else secret})"
    span = (
        f"struct({start} AS start, {rank}, hit.stop AS stop, '{secret_pattern.kind}')"
    )
    return f"transform({matches}, hit -> {span})"


def _find_random_spans(false_discovery_rate: float) -> str:
    scored_subtoken = _score_candidate(
        "part.token", "hit.stop - length(hit.token) + part.stop", "whole.p"
    )
    subtokens = f"filter({_find_matches(_SUBTOKEN, 'hit.token')}, part -> part.token <> hit.token)"
    with_subtokens = (
        f"array(whole) || transform({subtokens}, part -> {scored_subtoken})"
    )
    match_candidates = let(
        "whole",
        _score_candidate("hit.token", "hit.stop", "DOUBLE(NULL)"),
        with_subtokens,
    )
    candidates = f"array_compact(flatten(transform({_find_matches(_CANDIDATE_TOKEN)}, hit -> {match_candidates})))"

    cutoffs = ", ".join(
        discovery_cutoff(
            f"filter(trials, t -> t.family = {family}).p", false_discovery_rate
        )
        for family in (0, 1)
    )
    significant = "filter(trials, t -> t.p <= cutoffs[t.family] AND (t.outer <= cutoffs[0]) IS NOT TRUE)"
    return let(
        "trials", candidates, let("cutoffs", f"array({cutoffs})", f"{significant}.span")
    )


def _score_candidate(token: str, stop: str, parent_p_value: str) -> str:
    """Return SQL for a token's ``span``, test ``family``, p-value ``p`` and ``outer``.

    ``outer`` is the p-value of the enclosing token, or null if there is none.
    """
    span = f"struct({stop} - length({token}) AS start, {len(SECRET_PATTERNS)}, {stop} AS stop, '{RANDOM_KIND}')"
    candidate = f"""struct({span} AS span, INT(encoding.is_wordlike) AS family,
        {language_p_value(token, "encoding")} AS p, {parent_p_value} AS outer)"""
    return let(
        "encoding", infer_encoding(token), f"IF(encoding IS NULL, NULL, {candidate})"
    )


def _find_matches(pattern: str, text: str = "text") -> str:
    """Return SQL for each match's ``token`` and ``stop``, a prefix sum of gap and match lengths."""
    gaps = f"IF(size(tokens) = 0, NULL, split({text}, {literal(pattern)}))"
    lengths = let(
        "gaps", gaps, "transform(tokens, (token, i) -> length(gaps[i]) + length(token))"
    )
    stops = _prefix_scan(lengths, "{} + {}")
    matches = f"zip_with(tokens, {stops}, (token, stop) -> struct(token AS token, stop AS stop))"
    return let("tokens", f"regexp_extract_all({text}, {literal(pattern)}, 0)", matches)


def _running_max_stop(spans: str) -> str:
    """Return SQL for the running maximum of the spans' ``stop`` offsets."""
    return _prefix_scan(f"{spans}.stop", "greatest({}, {})")


def _prefix_scan(values: str, combine: str) -> str:
    """Return SQL for an array's running sum or max, doubling the stride on each pass."""
    combined = combine.format("value", "so_far[i - shiftleft(1, pass)]")
    scan_step = f"transform(so_far, (value, i) -> IF(i < shiftleft(1, pass), value, {combined}))"
    passes = "sequence(0, INT(log2(size(series) + 1)))"
    return let(
        "series", values, f"aggregate({passes}, series, (so_far, pass) -> {scan_step})"
    )

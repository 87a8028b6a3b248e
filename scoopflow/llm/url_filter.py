"""Classify URLs by site rules, falling back to a term blocklist when no rule matches.

A single Aho-Corasick automaton finds all blocklist terms in one pass over a URL, so the cost is
independent of the number of terms. No shuffle is required.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from scoopflow.functions.sql import with_sql_columns, literal
from scoopflow.llm.batches import map_text_batches

# Terms that are enough on their own to flag adult, gambling, pharma, spam and piracy sites.
STRICT_TERMS = (
    *("porn", "porno", "xxx", "hentai", "camgirls", "sex cam", "x rated", "adult x"),
    *("casino", "casinos", "sportsbook"),
    *("viagra", "cialis", "no prescription"),
    *("link farm", "buy followers", "payday loans"),
    *("warez", "keygen"),
)
# Terms from the same categories and from ad networks that also appear on legitimate sites.
TOPIC_TERMS = (
    *("adult", "sex", "sexy", "nude", "escort", "escorts", "erotic", "dating"),
    *("bet", "bets", "betting", "poker", "slots", "roulette", "jackpot", "lottery"),
    *("pills", "pharmacy", "steroids"),
    *("spam", "backlinks", "replica", "forex", "loans"),
    *("ads", "adserver", "popunder", "affiliate"),
    *("torrent", "crack", "cracked"),
)
# Common words that are suspicious in combination with a topic term.
SPAM_TERMS = (
    *("free", "cheap", "win", "bonus", "cash", "buy"),
    *("hot", "live", "cam", "videos"),
    *("click", "track", "tracker", "farm"),
)

_SEPARATORS = re.compile(r"[\W_]+")
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class TermBlocklist:
    """Blocks URLs with a strict term, or distinct soft terms whose weights reach ``soft_limit``.

    A single soft term never blocks a URL, regardless of its weight.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(TOPIC_TERMS, 2.0)
        | dict.fromkeys(SPAM_TERMS, 1.0)
    )
    soft_limit: float = 3.0


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a lowercase host and its subdomains, under a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: TermBlocklist = TermBlocklist(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and matched terms per page.

    The host is parsed after the first ``://``. A URL that is null or lacks that separator gets an
    empty host and path, but is still searched for terms. The longest matching rule wins, with ties
    going to the earlier rule; if none matches, ``vocabulary`` determines the verdict. Rows are
    classified independently, so null or duplicate ids have no effect. Other columns are ignored,
    and empty input gives empty output.
    """
    classified_df = _apply_url_rules(
        pages_df.select("page_id", "url"), rules, vocabulary
    )
    return classified_df.select(
        "page.page_id", "host", "path", "rule", "verdict", "terms.*"
    )


def drop_blocked_urls(
    pages_df: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: TermBlocklist = TermBlocklist(),
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, with all columns unchanged."""
    return (
        _apply_url_rules(pages_df, rules, vocabulary)
        .where("verdict = 'allow'")
        .select("page.*")
    )


def find_blocklist_terms(url_col: Column | str, vocabulary: TermBlocklist) -> Column:
    """Return a URL's distinct ``strict_terms`` and ``soft_terms``, and the total ``soft_weight``.

    Matching is case-insensitive and runs after percent-decoding. Any punctuation matches the space
    in a phrase. A term must not be adjacent to a letter, so "essex" and "alphabet" do not match.
    """
    is_strict_by_term = dict.fromkeys(vocabulary.soft, False) | dict.fromkeys(
        vocabulary.strict, True
    )
    automaton = ahocorasick.Automaton()
    for term, is_strict in is_strict_by_term.items():
        automaton.add_word(
            _normalize_text(term), (len(_normalize_text(term)), term, is_strict)
        )
    automaton.make_automaton()

    def match_terms(url: str) -> tuple[list[str], list[str], float]:
        text = f" {_normalize_text(unquote(url))} "
        matches = {
            term: is_strict
            for end, (length, term, is_strict) in (
                automaton.iter(text) if len(automaton) else ()
            )
            if not (text[end - length].isalpha() or text[end + 1].isalpha())
        }
        soft_terms = sorted(term for term in matches if not matches[term])
        return (
            sorted(filter(matches.get, matches)),
            soft_terms,
            sum(map(vocabulary.soft.get, soft_terms)),
        )

    terms_type = pa.list_(pa.string())
    result_type = pa.struct(
        {
            "strict_terms": terms_type,
            "soft_terms": terms_type,
            "soft_weight": pa.float64(),
        }
    )
    return map_text_batches(
        lambda urls: pa.array(map(match_terms, urls.to_pylist()), result_type),
        url_col,
        "strict_terms ARRAY<STRING>, soft_terms ARRAY<STRING>, soft_weight DOUBLE",
    )


def _apply_url_rules(
    pages_df: DataFrame, rules: Sequence[SiteRule], vocabulary: TermBlocklist
) -> DataFrame:
    extract_template = "regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {})"
    parsed_df = pages_df.selectExpr(
        "struct(*) AS page",
        "url",
        f"translate({extract_template.format(1)}, '{_CAPITALS}', '{_CAPITALS.lower()}') AS host",
        f"{extract_template.format(2)} AS path",
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))

    def build_case_expr(values: Sequence[str], default: str) -> str:
        when_clauses = " ".join(
            f"WHEN endswith('.' || host, {literal('.' + rule.host)}) "
            f"AND startswith(path, {literal(rule.path)}) THEN {literal(value)}"
            for rule, value in zip(sorted_rules, values)
        )
        return f"CASE {when_clauses} ELSE {default} END" if rules else default

    block_condition = f"""size(terms.strict_terms) > 0
        OR size(terms.soft_terms) > 1 AND terms.soft_weight >= {vocabulary.soft_limit}D"""
    return with_sql_columns(
        parsed_df.withColumn("terms", find_blocklist_terms("url", vocabulary)),
        rule=build_case_expr([rule.name for rule in sorted_rules], "STRING(NULL)"),
        verdict=build_case_expr(
            [rule.verdict for rule in sorted_rules],
            f"IF({block_condition}, 'block', 'allow')",
        ),
    )


def _normalize_text(text: str) -> str:
    return _SEPARATORS.sub(" ", text.lower()).strip()

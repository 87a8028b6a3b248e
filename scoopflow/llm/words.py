"""Spark SQL expression builders for word tokenization."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from scoopflow.functions.sql import let, literal


def extract_lowercase_words(text_expr: str, pattern: str) -> str:
    """Build SQL that lowercases ASCII letters only, then extracts all matches of ``pattern``."""
    translate_expr = f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
    lower_expr = f"IF(octet_length({text_expr}) = length({text_expr}), lower({text_expr}), {translate_expr})"
    return f"regexp_extract_all(coalesce({lower_expr}, ''), {literal(pattern)}, 0)"


def rewrite_words(text_expr: str, pattern: str, segment_expr: str) -> str:
    """Build SQL that rewrites a text by concatenating the results of ``segment_expr``.

    ``segment_expr`` is evaluated for each match of ``pattern`` and once more after the last. It can
    reference the match index ``i``, the preceding text ``gap`` and the match array ``written``.
    """
    segments = (
        f"transform(split({text_expr}, {literal(pattern)}), (gap, i) -> {segment_expr})"
    )
    matches = f"regexp_extract_all({text_expr}, {literal(pattern)}, 0)"
    return let("written", matches, f"array_join({segments}, '')")


def listed(characters: Iterable[str]) -> str:
    """Escape Latin-1 characters for a regex character class.

    Java matches individually listed characters much faster than ranges.
    """
    return "".join(rf"\x{ord(character):02X}" for character in characters)

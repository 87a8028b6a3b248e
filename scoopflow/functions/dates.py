"""Parsers for the date formats that branches use. Invalid dates and times parse to null."""

from scoopflow.functions.sql import full_match, literal

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d?-\d\d?"
_SLASHED_DATE = rf"\d\d?/\d\d?/{_YEAR}"
_WORD_CHARACTER = r"[\p{L}\p{N}_]"
_SEPARATOR = r"[-/.\p{IsWhite_Space}]"
_DATE_LIKE = rf"\p{{Nd}}{{1,2}}{_SEPARATOR}\p{{Nd}}{{1,2}}{_SEPARATOR}\p{{Nd}}{{2,4}}"


def parse_day_first_date(text: str, separators: str = "-/.") -> str:
    """Parse a day-month-year date that uses one of ``separators`` consistently.

    Two-digit years 69 to 99 map to 19xx, and the rest to 20xx.
    """
    pattern = rf"\d\d?([{separators}])\d\d?\1(?:{_YEAR}|\d\d)"
    with_19xx_year = _regexp_replace(text, r"(?<=\D)(69|[7-9]\d)\z", "19$1")
    with_full_year = _regexp_replace(with_19xx_year, r"(?<=\D)(\d\d)\z", "20$1")
    return f"IF({full_match(text, pattern)}, try_cast({_reorder_year_first(with_full_year)} AS DATE), NULL)"


def extract_first_date(lines: str) -> str:
    """Extract the first valid day-first date between word boundaries from an array of lines."""
    candidates = (
        f"regexp_extract_all(line, {literal(_whole_word_pattern(_DATE_LIKE))}, 0)"
    )
    first_in_line = f"get(array_compact(transform({candidates}, day -> {parse_day_first_date('day')})), 0)"
    return f"aggregate({lines}, DATE(NULL), (found, line) -> coalesce(found, {first_in_line}))"


def has_date_label(line: str) -> str:
    """Check whether ``line`` contains the whole word "fecha", ignoring case."""
    return f"({line} RLIKE {literal(_whole_word_pattern('(?i:fecha)'))})"


def parse_order_date(text: str) -> str:
    """Parse ``day/month/year`` (2- or 4-digit year) or ``year-month-day`` as midnight that day."""
    iso_date = f"IF({full_match(text, _ISO_DATE)}, try_cast({text} AS DATE), NULL)"
    return f"CAST(coalesce({parse_day_first_date(text, '/')}, {iso_date}) AS TIMESTAMP_NTZ)"


def parse_order_timestamp(text: str) -> str:
    """Parse ``year-month-day [hour:minute:second]`` or ``day/month/year [hour:minute]``."""
    is_iso = full_match(text, rf"{_ISO_DATE}(?: \d\d?:\d\d?:\d\d?)?")
    is_day_first = full_match(text, rf"{_SLASHED_DATE}(?: \d\d?:\d\d?)?")
    iso_text = f"CASE WHEN {is_iso} THEN {text} WHEN {is_day_first} THEN {_reorder_year_first(text)} END"
    return f"try_cast({iso_text} AS TIMESTAMP_NTZ)"


def hours_between(start: str, end: str) -> str:
    """Return fractional hours between two naive timestamps, regardless of session time zone."""
    return f"(DOUBLE(CAST({end} - {start} AS DECIMAL(18, 6))) / 3600)"


def _whole_word_pattern(pattern: str) -> str:
    """Wrap ``pattern`` in word boundaries.

    The leading lookahead avoids running the much costlier lookbehind at every character.
    """
    return f"(?={pattern})(?<!{_WORD_CHARACTER}){pattern}(?!{_WORD_CHARACTER})"


def _reorder_year_first(text: str) -> str:
    return _regexp_replace(text, r"\A(\d+)\D(\d+)\D(\d+)", "$3-$2-$1")


def _regexp_replace(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"

"""Scalar parsing and matching helpers that use only the Python standard library."""

import csv
import difflib
import io
import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from contextlib import suppress
from datetime import datetime
from functools import cache

NOW = datetime(2026, 1, 1)
PLACEHOLDER = "30-00000000-0"
DECIMAL_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)

csv.field_size_limit(2**30)


@cache
def token_of(text: str | None) -> str:
    cleaned = " ".join((text or "").replace("\N{REPLACEMENT CHARACTER}", "ñ").split())
    decomposed = unicodedata.normalize("NFKD", cleaned)
    combining_marks = {
        ord(char): None for char in decomposed if unicodedata.combining(char)
    }
    return decomposed.translate(combining_marks).lower()


def parse_amount(token: str) -> tuple[str, float | None]:
    """Parse a manually entered amount and return its format and numeric value."""
    text = token.replace(",", ".")
    if DECIMAL_PATTERN.fullmatch(text) and math.isfinite(float(text)):
        return "number", float(text)
    if re.fullmatch(r"-?(\d+ )?\d+/0*[1-9]\d*", text, re.ASCII):
        *whole, numerator, denominator = map(float, re.split("[ /]", text))
        return "mixed" if whole else "fraction", sum(whole) + numerator / denominator
    return "unreadable", None


def parse_timestamp(text: str, *formats: str) -> datetime | None:
    if text.isascii() and not re.search(r"\s\s|\t|[-/] ", text):
        for pattern in formats:
            with suppress(ValueError):
                return datetime.strptime(text, pattern)
    return None


def decode_content(content: bytes) -> tuple[str, str]:
    with suppress(UnicodeDecodeError):
        return "utf-8", content.decode("utf-8-sig")
    return "latin-1", content.decode("latin-1")


def parse_csv_records(text: str, **dialect) -> list[list[str]]:
    return list(csv.reader(io.StringIO(text, newline=""), **dialect))


def nearest(
    text: str, keys: Iterable[str], cutoff: float
) -> tuple[float | None, str | None]:
    """Return the similarity score and key of the best fuzzy match at or above the cutoff."""
    matcher = difflib.SequenceMatcher(None, "", text, autojunk=False)
    scores = []
    for key in keys:
        matcher.set_seq1(key)
        if matcher.real_quick_ratio() >= cutoff and matcher.quick_ratio() >= cutoff:
            scores.append((matcher.ratio(), key))
    return max((entry for entry in scores if entry[0] >= cutoff), default=(None, None))


def group_by(rows: Iterable, key: Callable) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def sort_by_line_no(rows: Iterable) -> list:
    return sorted(rows, key=lambda row: row.line_no)


def clusters(nodes: Iterable, edges: Iterable[tuple]) -> list[set]:
    """Find connected components using breadth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited, components = set(nodes), []
    while unvisited:
        members, frontier = set(), {unvisited.pop()}
        while frontier:
            members |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - members
        unvisited -= members
        components.append(members)
    return components


def one_edit_apart(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    pos = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return (
        a[pos + 1 :] == b[pos + 1 :]
        or a[pos + 1 :] == b[pos:]
        or a[pos:] == b[pos + 1 :]
    )

"""Parsers for manually entered and machine-generated quantities."""

from scoopflow.functions.sql import full_match

MAX_QUANTITY = 2**31 - 1

_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_SHEET_QUANTITY = _DECIMAL.replace(r"\.", "[.,]") + r"|-?\d++(?: \d++)?/\d++"
_NOT_FINITE = r"(?i)[+-]?(?:nan|inf|infinity)"


def parse_quantity(token: str) -> str:
    """Parse a normalised sheet cell such as ``1,5``, ``3/4`` or ``1 1/2``; null if invalid.

    The fraction of a mixed number is added to its signed whole part: ``-1 1/2`` is -0.5.
    """
    whole_part = _try_cast_double(
        f"IF(contains({token}, ' '), substring_index({token}, ' ', 1), '0')"
    )
    numerator = _try_cast_double(
        f"substring_index(substring_index({token}, '/', 1), ' ', -1)"
    )
    denominator = _try_cast_double(f"substring_index({token}, '/', -1)")
    decimal = _try_cast_double(f"replace({token}, ',', '.')")
    fraction = f"{whole_part} + try_divide({numerator}, {denominator})"
    value = f"IF(contains({token}, '/'), {fraction}, {decimal})"
    # x % Infinity is x for finite x and NaN otherwise, so non-finite values become null.
    finite_value = f"nanvl({value} % DOUBLE('Infinity'), NULL)"
    return f"IF({token} <> '' AND {full_match(token, _SHEET_QUANTITY)}, {finite_value}, NULL)"


def classify_quantity_format(token: str, quantity: str) -> str:
    """Classify the format of ``token``, given its ``parse_quantity`` result as ``quantity``."""
    return f"""CASE
        WHEN {quantity} IS NULL THEN 'unreadable'
        WHEN contains({token}, ' ') THEN 'mixed'
        WHEN contains({token}, '/') THEN 'fraction'
        ELSE 'number'
    END"""


def sum_truncated_quantities(cells: str) -> str:
    """Sum an array of trimmed cells, truncating each toward zero first.

    Text that is not a plain decimal counts as 0. The result is null if any cell is non-finite,
    or if a cell or the sum overflows a 32-bit quantity.
    """
    truncated = f"""CASE
        WHEN {full_match("amount", _DECIMAL)} THEN try_cast({_try_cast_double("amount")} AS BIGINT)
        WHEN {full_match("amount", _NOT_FINITE)} THEN NULL
        ELSE 0L
    END"""
    in_range = f"BETWEEN -{MAX_QUANTITY} AND {MAX_QUANTITY}"
    return f"""aggregate(
        transform({cells}, amount -> {truncated}),
        0L,
        (total, units) -> IF(units {in_range}, total + units, NULL),
        total -> IF(total {in_range}, INT(total), NULL))"""


def _try_cast_double(text: str) -> str:
    return f"try_cast({text} AS DOUBLE)"

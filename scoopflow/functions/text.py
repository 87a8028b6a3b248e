"""Helpers for decoding, trimming and normalising manually entered text."""

import unicodedata
from itertools import filterfalse

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scoopflow.functions.sql import literal

# All Unicode whitespace characters; the ideographic space U+3000 is the highest code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def decode_text(content: str) -> str:
    """Decode binary ``content`` as UTF-8, falling back to Latin-1 if any of it is invalid."""
    as_utf8 = f"CAST({content} AS STRING)"
    return f"IF(is_valid_utf8({as_utf8}), {as_utf8}, decode({content}, 'ISO-8859-1'))"


def trim_whitespace(text: str) -> str:
    """Trim Unicode whitespace from both ends. The built-in ``trim`` only removes spaces."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def blank_to_null(text: str) -> str:
    """Trim ``text`` and return null if the result is empty."""
    return f"nullif({trim_whitespace(text)}, '')"


def normalize_text(text: Column | str) -> Column:
    """Normalise text for name matching: collapse whitespace, strip accents and lowercase.

    U+FFFD is treated as ``ñ``, the character usually lost in a lossy export. Null becomes
    an empty string.
    """
    return F.arrow_udf(normalize_values, StringType())(text)


def normalize_values(values: pa.Array) -> pa.Array:
    """Normalise an Arrow array of strings, or of nested non-null lists, like ``normalize_text``.

    Spark has no Unicode decomposition, so each batch's distinct values are processed in Python.
    """
    if pa.types.is_list(values.type):
        return pa.ListArray.from_arrays(values.offsets, normalize_values(values.values))
    encoded = values.fill_null("").dictionary_encode()
    normalized = [_normalize_string(text) for text in encoded.dictionary.to_pylist()]
    return pa.array(normalized, values.type).take(encoded.indices)


def _normalize_string(text: str) -> str:
    text = " ".join(text.replace("\N{REPLACEMENT CHARACTER}", "ñ").split())
    if not text.isascii():
        text = "".join(
            filterfalse(unicodedata.combining, unicodedata.normalize("NFKD", text))
        )
    return text.lower()

"""Small test corpora. All texts are synthetic, and some are deliberate edge cases."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from scoopflow.functions.sql import with_sql_columns
from tests.support import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

# Column and variable names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "row_key",
        "row_no",
        "document",
        "page",
        "piece",
        "place",
        "size",
        "count",
        "counts",
    ),
    *(
        "kind",
        "kept",
        "keep_id",
        "limits",
        "text_sha256",
        "fingerprint",
        "component",
        "digest",
    ),
    *(
        "spans",
        "tokens",
        "score",
        "toxic",
        "ids",
        "start",
        "length",
        "host",
        "verdict",
        "i",
        "x",
    ),
    *(
        "words",
        "width",
        "window",
        "both",
        "is_hit",
        "suspect",
        "_block",
        "word",
        "features",
    ),
)
INSULTS = ("blockhead", "nincompoop", "dunderhead", "ninny")

_SYLLABLES = ("ka", "lo", "mi", "ru", "sé", "ta", "vo", "zu", "pe", "ña", "gu", "fa")


def prose(seed: int, n_words: int = 120, syllables: tuple[int, int] = (1, 4)) -> str:
    """Generate text from random pseudo-words, with one ten-word sentence per line."""
    rng = random.Random(seed)
    words = (rng.choices(_SYLLABLES, k=rng.randint(*syllables)) for _ in range(n_words))
    return "".join(
        "".join(word) + (" " if n % 10 else ".\n") for n, word in enumerate(words, 1)
    )


def abusive(seed: int, n_words: int = 120) -> str:
    """Generate ``prose`` text with three insults inserted at random positions."""
    rng = random.Random(seed)
    words = prose(seed, n_words).split(" ")
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r ",
    "One",
    "two  WORDS",
    " Ünï 😀 İstanbul\u00a0ΑΣ 漢字かな\u2003e\u0301 \u0301 \x00 \x07 \x1c \x85 ▁ ▁▁x \ufffd\r\n\r\n",
    "it's <s> </s> <unk> <0x41> <|endoftext|> 1,234.5 ### a\n\n a\na\na",
    "a" * 5000 + " " * 100,
    "again and " * 400,
    prose(-1, 40_000),
)


def edge_case_documents(first_id: int = 1_000_000) -> list[tuple]:
    """Return each edge-case text twice, with distinct IDs and no language or source."""
    return list(enumerate(EDGE_CASE_TEXTS * 2, first_id))


def table(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "documents"
) -> DataFrame:
    """Build a multi-partition DataFrame with an extra column per name in ``CLASHING_COLUMNS``."""
    df = make_df(spark, rows, SCHEMAS[table_name]).repartition(3)
    return with_sql_columns(df, **dict.fromkeys(CLASHING_COLUMNS, "'extra'"))


def unchanged(result_df: DataFrame, input_df: DataFrame) -> list[tuple]:
    """Assert that a filter preserved the schema and extra columns; return the first two columns."""
    rows = result_df.collect()
    assert result_df.dtypes == input_df.dtypes
    assert all(row[name] == "extra" for row in rows for name in CLASHING_COLUMNS)
    return [row[:2] for row in rows]


def write_data_folder(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)

"""Remove lines that many documents share, such as banners and licence notices.

Most lines occur once, and a pair of Bloom filters excludes those without a shuffle. Only candidate
duplicates are shuffled, as SHA-256 digests, to count them exactly and pick the document that keeps
each line.

The most frequent lines are broadcast with that document's id and removed map-side. A text is
shuffled only when a less frequent line has to be removed from it.
"""

from hashlib import sha256
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoopflow.functions.sql import with_sql_columns, let, summarize
from scoopflow.llm.batches import map_text_batches, to_utf8_bytes
from scoopflow.llm.bloom import MAX_FILTER_BYTES, find_duplicate_candidates
from scoopflow.llm.joins import ROW_KEY, sparse_left_join, select_hot_keys
from scoopflow.workspace import save_iteration, save_table

_KEEP_ID_AGGREGATES = {"first": "min(doc_id)", "last": "max(doc_id)"}


def remove_common_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return each ``doc_id`` with its cleaned ``text``, original ``n_lines`` and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing A to Z. A line with at least
    ``min_chars`` characters that occurs in at least ``min_docs`` documents is kept only in the
    first or last of them by id, which retains all its occurrences. The Bloom filter size affects
    shuffle volume, never the result.

    A null or empty text counts as one empty line. Rows that share an id count as one document, as
    do all rows with a null id, which are never chosen to keep a line over another document. Every
    row gets its own result. Other columns are ignored, and empty input returns no rows.
    """
    keep_id_agg = _KEEP_ID_AGGREGATES[keep]
    lines, n_lines = save_iteration(_hash_long_lines(docs, min_chars))
    candidates = save_table(find_duplicate_candidates(lines, n_lines, max_filter_bytes))

    counts_per_doc = candidates.groupBy("digest", "row_key.doc_id").count()
    line_stats = summarize(
        counts_per_doc.groupBy("digest"),
        n_docs="count(*)",
        uses="sum(count)",
        id=keep_id_agg,
    )
    common_lines = save_table(line_stats.where(f"n_docs >= {min_docs}"))
    hot_lines = select_hot_keys(common_lines, "digest", "uses")
    cold_lines = candidates.join(F.broadcast(hot_lines), "digest", "left_anti").join(
        common_lines, "digest"
    )
    lines_to_drop = summarize(
        cold_lines.where("NOT row_key.doc_id <=> id").groupBy("row_key"),
        dropped="collect_set(line_no)",
    )

    texts = docs.selectExpr(ROW_KEY, "coalesce(text, '') AS text")
    kept_lines = (
        "transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i])"
    )
    cleaned_text = let(
        "lines", r"split(text, '\n')", rf"array_join({kept_lines}, '\n')"
    )
    joined = sparse_left_join(texts, lines_to_drop, "row_key").withColumn(
        "found", _locate_lines(hot_lines, min_chars)
    )
    hot_lines_to_drop = "filter(found, line -> NOT line.id <=> row_key.doc_id).line_no"
    return with_sql_columns(
        joined, dropped=f"coalesce(dropped, array()) || {hot_lines_to_drop}"
    ).selectExpr(
        "row_key.doc_id",
        f"IF(size(dropped) = 0, text, {cleaned_text}) AS text",
        r"octet_length(text) - octet_length(replace(text, '\n')) + 1L AS n_lines",
        "BIGINT(size(dropped)) AS n_dropped",
    )


def _hash_long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return ``row_key``, ``line_no`` and ``digest`` for each line long enough to be removed."""
    line_type = pa.struct({"line_no": pa.int32(), "digest": pa.binary()})

    def hash_batch(texts: pa.Array) -> pa.Array:
        digests = (_line_digests(text, min_chars) for text in to_utf8_bytes(texts))
        return pa.array(digests, pa.list_(line_type))

    lines = map_text_batches(
        hash_batch, "text", "ARRAY<STRUCT<line_no: INT, digest: BINARY>>"
    )
    return docs.select(F.expr(ROW_KEY), lines.alias("lines")).select(
        "row_key", F.inline("lines")
    )


def _locate_lines(lines: DataFrame, min_chars: int) -> Column:
    """Locate a bounded set of lines in ``text``, each with the document ``id`` that keeps it."""
    keep_ids = dict(zip(*lines.select("digest", "id").toArrow().to_pydict().values()))
    line_type = pa.struct({"line_no": pa.int32(), "id": pa.int64()})

    def locate_in_text(text: bytes) -> list[tuple[int, int | None]]:
        return [
            (line_no, keep_ids[digest])
            for line_no, digest in _line_digests(text, min_chars)
            if digest in keep_ids
        ]

    def locate_in_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(locate_in_text, to_utf8_bytes(texts)), pa.list_(line_type))

    return map_text_batches(
        locate_in_batch, "text", "ARRAY<STRUCT<line_no: INT, id: BIGINT>>"
    )


def _line_digests(text: bytes, min_chars: int) -> list[tuple[int, bytes]]:
    normalized = enumerate(line.strip() for line in text.lower().split(b"\n"))
    return [
        (line_no, sha256(line).digest())
        for line_no, line in normalized
        if len(line.decode()) >= min_chars
    ]

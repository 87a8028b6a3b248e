"""Parallel reader for large CSV files with a header and multiline quoted fields.

Spark reads such a file in a single task, since a split may start inside a quoted field. This reader
uses two passes. The first summarises each split for both possible initial quote states: whether it
ends inside quotes, and how many records start in it. A prefix scan over the summaries gives each
split its actual initial state and first record number. The second pass assembles lines into
numbered records within each partition, so only the few records that span a split or batch boundary
are shuffled.
"""

import re
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoopflow.functions.sql import with_sql_columns, full_match, literal, summarize
from scoopflow.session import clone_session
from scoopflow.sources.paths import Location
from scoopflow.workspace import save_table

DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
POSITION_COLUMN = "_position"

# With an unused null sentinel, empty fields read as null and quoted empty fields as empty strings.
_READ_OPTIONS = {**DIALECT, "nullValue": "￾", "enforceSchema": "false"}
_QUOTED_FIELD_PREFIX = '"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = (
    f'(?:(?:{_QUOTED_FIELD_PREFIX}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PREFIX}'
)
_HEADER_WITH_BARE_CR = re.compile(rb'(?:"[^"\0]*+"|[^"\r\n\0])*+\r(?!\n)')
_MAX_HEADER_BYTES = 2**20

_SUMMARY_SCHEMA = """file STRING, start BIGINT, size BIGINT,
    ends_inside ARRAY<INT>, n_records ARRAY<BIGINT>, opens BOOLEAN"""
_RECORD_SCHEMA = (
    "file STRING, number BIGINT, position BIGINT, turn ARRAY<BIGINT>, record STRING"
)

Split = tuple[str, int, int]
# State at the start of a split: (in quotes, prior records in this file, records in prior files).
ParserState = tuple[int, int, int]


class CsvFile:
    """A CSV file, or a directory of files sharing a header, with the raw header in ``columns``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._schema = (
            spark.read.options(**_READ_OPTIONS).csv(path, multiLine=True).schema
        )
        self.columns: list[str] = self._schema.names

    def records(self, numbered: bool = False) -> DataFrame:
        """Return the non-blank records, with a 1-based ``POSITION_COLUMN`` if ``numbered``."""
        lines, line_end = self._lines()
        summaries = sorted(
            lines.drop("value").mapInArrow(_summarize_splits, _SUMMARY_SCHEMA).collect()
        )
        if not numbered and not any(summary.opens for summary in summaries):
            return self._spark.read.options(**_READ_OPTIONS).csv(
                self._path, self._schema
            )

        starts = self._spark.sparkContext.broadcast(
            _compute_split_start_states(summaries)
        )
        assemble = partial(_assemble_records, line_end=line_end)
        fragments = save_table(
            lines.mapInArrow(
                lambda batches: assemble(batches, starts.value), _RECORD_SCHEMA
            )
        )
        sorted_fragments = "sort_array(collect_list(struct(turn, record))).record"
        reassembled = summarize(
            fragments.where("turn IS NOT NULL").groupBy("file", "number", "position"),
            record=f"array_join({sorted_fragments}, {literal(line_end)})",
        )
        complete = fragments.where("turn IS NULL").drop("turn").union(reassembled)
        parsed = with_sql_columns(
            complete, record=r"regexp_replace(record, '\r\\z', '')"
        ).withColumn("cells", F.from_csv("record", self._schema.toDDL(), _READ_OPTIONS))
        has_multiple_files = len({summary.file for summary in summaries}) > 1
        if (
            has_multiple_files
            and parsed.where("number = 1").select("cells").distinct().count() > 1
        ):
            raise ValueError(f"the files in {self._path} have different headers")
        records = parsed.where("number > 1").selectExpr(
            "cells.*", f"position AS {POSITION_COLUMN}"
        )
        return records if numbered else records.drop(POSITION_COLUMN)

    def _lines(self) -> tuple[DataFrame, str]:
        """Return the lines with their split metadata and quote flags, and the line separator.

        ``opens`` and ``stays`` indicate whether a line ends inside quotes when it starts outside
        or inside them, respectively.
        """
        # Both passes must see the same splits, even if the cluster scales up between them.
        parallelism = str(self._spark.sparkContext.defaultParallelism)
        reader = clone_session(
            self._spark, {"spark.sql.files.minPartitionNum": parallelism}
        ).read
        files = reader.text(self._path).inputFiles()
        head = Location(self._spark, unquote(min(files))).read_start(_MAX_HEADER_BYTES)
        line_end = "\r" if _HEADER_WITH_BARE_CR.match(head) else "\n"
        has_quote = "contains(value, chr(34))"
        lines = reader.text(self._path, lineSep=line_end).selectExpr(
            "value",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS start",
            "_metadata.file_block_length AS size",
            f"{has_quote} AND {full_match('value', _ENDS_IN_QUOTES)} AS opens",
            f"NOT {has_quote} OR {full_match('(chr(34) || value)', _ENDS_IN_QUOTES)} AS stays",
            f"{full_match('value', r'[\x00-\x20]*+')} AS blank",
        )
        return (
            self._spark.createDataFrame([], lines.schema).limit(0).union(lines),
            line_end,
        )


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split, chunks in groupby(_batches_by_split(batches), lambda chunk: chunk[0]):
        end_states = [0, 1]
        n_records = [0, 0]
        has_open_quote = False
        for _, lines in chunks:
            has_open_quote = has_open_quote or lines["opens"].true_count > 0
            for state in (0, 1):
                in_quotes, starts_record = _track_quote_state(lines, end_states[state])
                end_states[state], n_records[state] = (
                    in_quotes[-1],
                    n_records[state] + starts_record.sum(),
                )
        values = [*split, np.array(end_states, np.int32), n_records, has_open_quote]
        names = ["file", "start", "size", "ends_inside", "n_records", "opens"]
        yield pa.record_batch([[value] for value in values], names)


def _compute_split_start_states(summaries: list[tuple]) -> dict[Split, ParserState]:
    """Compute each split's start state by a prefix scan of the sorted summaries, one per split."""
    starts, n_in_prior_files = {}, 0
    for _, file_summaries in groupby(summaries, lambda summary: summary[0]):
        in_quotes = n_in_file = 0
        for *split, end_states, n_records, _ in file_summaries:
            starts[tuple(split)] = (in_quotes, n_in_file, n_in_prior_files)
            in_quotes, n_in_file = (
                end_states[in_quotes],
                n_in_file + n_records[in_quotes],
            )
        n_in_prior_files += max(n_in_file - 1, 0)
    return starts


def _assemble_records(
    batches: Iterator[pa.RecordBatch],
    starts: Mapping[Split, ParserState],
    line_end: str,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per complete record or record fragment, with ``turn`` as the fragment order."""
    for split, chunks in groupby(_batches_by_split(batches), lambda chunk: chunk[0]):
        state, n_in_file, n_in_prior_files = starts[split]
        for chunk_index, (_, lines) in enumerate(chunks):
            in_quotes, starts_record = _track_quote_state(lines, state)
            in_record = (in_quotes[:-1] == 1) | starts_record
            record_numbers, first_indices = np.unique(
                (n_in_file + starts_record.cumsum())[in_record], return_index=True
            )
            offsets = np.append(first_indices, in_record.sum()).astype(np.int32)
            record_lines = pa.ListArray.from_arrays(
                offsets, lines["value"].filter(in_record)
            )
            is_fragment = (
                in_quotes[:-1][in_record][first_indices]
                | in_quotes[1:][in_record][offsets[1:] - 1]
            )
            columns = {
                "file": pa.repeat(split[0], len(record_numbers)),
                "number": record_numbers,
                "position": n_in_prior_files + record_numbers - 1,
                "turn": pa.array([None, [split[1], chunk_index]]).take(is_fragment),
                "record": pc.binary_join(record_lines, line_end),
            }
            yield pa.record_batch(columns)
            state = in_quotes[-1]
            n_in_file = n_in_file + starts_record.sum()


def _batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Split, pa.RecordBatch]]:
    """Slice the batches at split boundaries and yield each slice with its split."""
    for batch in batches:
        file_ids = batch["file"].dictionary_encode().indices
        boundaries = np.flatnonzero(np.diff(file_ids) | np.diff(batch["start"])) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            split = (batch[name][start].as_py() for name in ("file", "start", "size"))
            yield tuple(split), batch[start:stop]


def _track_quote_state(
    lines: pa.RecordBatch, initial_state: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the quote state before each line and after the last, and a mask of record starts.

    Each line preserves the state, toggles it, or resets it to a fixed value. The state after a line
    is therefore the value of the last reset, flipped once for each toggle since.
    """
    opens, stays, blank = (
        np.asarray(lines[name]) for name in ("opens", "stays", "blank")
    )
    n_toggles = np.cumsum(opens & ~stays)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays, np.arange(len(opens)), -1)
    )
    base_state = np.where(
        last_reset < 0, initial_state, opens[last_reset] + n_toggles[last_reset]
    )
    in_quotes = np.append(initial_state, (base_state + n_toggles) % 2)
    return in_quotes, (in_quotes[:-1] == 0) & ~blank

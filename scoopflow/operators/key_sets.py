"""Filter a large table by a set of keys while avoiding a shuffle of the non-matching rows.

Key sets within the broadcast limit use a broadcast join. Larger ones broadcast a Bloom filter
instead, and only rows that pass it are shuffled for the exact join. Everything runs as Spark SQL.
"""

from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from scoopflow.functions.sql import with_sql_columns, summarize
from scoopflow.operators.balance import (
    max_broadcast_bytes,
    materialize_with_broadcast_hint,
)
from scoopflow.workspace import save_table

# With this many keys per block of eight 64-bit words, the false positive rate is about 0.1%.
KEYS_PER_BLOCK = 32
BLOCK_BYTES = 96

_WORD_COLUMNS = [f"_word_{n}" for n in range(8)]
_BIT_MASKS = [
    f"shiftleft(1L, INT(shiftright(_bits, {6 * n}) & 63))"
    for n in range(len(_WORD_COLUMNS))
]


class BloomFilter:
    """A split-block Bloom filter over the ``n_keys`` rows of ``keys_df``, stored as a block table.

    The filter grows with the key count up to the broadcast limit, which by default fits 20 million
    keys. Beyond that the false positive rate increases, but there are never false negatives.
    """

    def __init__(self, keys_df: DataFrame, n_keys: int):
        max_blocks = max_broadcast_bytes(keys_df.sparkSession) // BLOCK_BYTES
        n_blocks = max(1, min(n_keys // KEYS_PER_BLOCK + 1, max_blocks))
        hash_expr = f"xxhash64({', '.join(keys_df.columns)})"
        self._place = {
            "_block": f"pmod({hash_expr}, {n_blocks})",
            "_bits": f"xxhash64({hash_expr})",
        }
        word_aggs = {
            word: f"bit_or({mask})" for word, mask in zip(_WORD_COLUMNS, _BIT_MASKS)
        }
        blocks_df = summarize(
            with_sql_columns(keys_df, **self._place).groupBy("_block"), **word_aggs
        )
        self._blocks = F.broadcast(save_table(blocks_df))

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add ``flag_col``, true if a row passes. Key column types must match the filter's keys."""
        probed_df = with_sql_columns(df, **self._place).join(
            self._blocks, "_block", "left"
        )
        all_bits_set = " AND ".join(
            f"({word} & {mask}) <> 0" for word, mask in zip(_WORD_COLUMNS, _BIT_MASKS)
        )
        return with_sql_columns(
            probed_df, **{flag_col: f"({all_bits_set}) IS TRUE"}
        ).drop(*self._place, *_WORD_COLUMNS)

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus possible false positives."""
        return self.mark(df, "_passes").where("_passes").drop("_passes")


class KeySet:
    """The distinct rows of ``keys_df``, materialized once for membership tests by column name.

    ``found`` holds the results of any named SQL ``aggregates`` over the distinct keys, computed in
    the same pass.
    """

    def __init__(self, keys_df: DataFrame, **aggregates: str):
        keys_df = keys_df.distinct()
        observation = Observation()
        if aggregates:
            metrics = (F.expr(sql).alias(name) for name, sql in aggregates.items())
            keys_df = keys_df.observe(observation, *metrics)
        self.keys, self.size, self._is_small = materialize_with_broadcast_hint(keys_df)
        self.found = observation.get if aggregates else {}

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add ``flag_col``, true for all rows with a matching key and for any false positives."""
        if not self._is_small:
            return self._filter.mark(df, flag_col)
        flagged_df = df.join(
            with_sql_columns(self.keys, **{flag_col: "true"}), self.keys.columns, "left"
        )
        return flagged_df.fillna(False, flag_col)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows with a matching key."""
        candidates_df = df if self._is_small else self._filter.passing(df)
        return candidates_df.join(self.keys, self.keys.columns, "left_semi").select(
            df.columns
        )

    def likely(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus possible false positives, without a shuffle."""
        return (
            self.matching(df)
            if self._is_small
            else self._filter.passing(df)[df.columns]
        )

    @cached_property
    def _filter(self) -> BloomFilter:
        return BloomFilter(self.keys, self.size)

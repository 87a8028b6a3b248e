"""Helpers for applying Python functions to a column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from scoopflow.session import limit_arrow_batch_size

# Target size of each slice of a batch, in bytes for strings or in elements for lists.
SLICE_SIZE = 2 * 2**20


def map_batches(
    func: Callable[[pa.Array], pa.Array], values: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to a column in batches. It must return an array as long as its input."""

    @frugal
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices(batch):
                yield func(batch[row_slice])

    # Mark as nondeterministic so the optimizer does not inline the UDF everywhere it is referenced.
    return F.arrow_udf(apply, return_type).asNondeterministic()(values)


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``map_batches`` to a text column, treating null as an empty string.

    Texts can be as large as whole files, so this also limits the active session's Arrow batch
    size to the one used for files.
    """
    limit_arrow_batch_size(SparkSession.active())
    return map_batches(func, F.coalesce(text, F.lit("")), return_type)


def slices(values: pa.Array, weight: int = 1) -> Iterator[slice]:
    """Yield consecutive slices of roughly ``SLICE_SIZE``, without splitting any value.

    Each value's size is multiplied by ``weight``, to allow for memory-intensive operations.
    """
    if not len(values):
        return
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_func(values).fill_null(0).to_numpy()
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = np.flatnonzero(np.diff(offsets * weight // SLICE_SIZE)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(values)]):
        yield slice(start, stop)


def frugal(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Run a task with Arrow on the system allocator, as NumPy is, then release unused memory.

    Workers are reused across stages and would otherwise retain the peak usage of both allocators.
    """

    @wraps(task)
    def wrapper(*args) -> Iterator:
        default_pool = pa.default_memory_pool()
        system_pool = pa.system_memory_pool()
        pa.set_memory_pool(system_pool)
        try:
            yield from task(*args)
        finally:
            pa.set_memory_pool(default_pool)
            default_pool.release_unused()
            system_pool.release_unused()

    return wrapper


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert strings to bytes, whose ``split``, ``strip`` and ``lower`` are ASCII-only."""
    return texts.cast(pa.large_binary()).to_pylist()


def group_into_lists(
    owners: np.ndarray, values: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Group ``values`` into one list per index from 0 to ``n_groups - 1``.

    ``owners`` holds the group index of each value and must be sorted.
    """
    offsets = np.searchsorted(owners, np.arange(n_groups + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

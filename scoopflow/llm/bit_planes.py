"""Exact integer inner products using the Method of Four Russians.

Each candidate is stored as two's complement bit planes, packed eight dimensions per byte. For each
group of eight dimensions, an anchor has a lookup table with the sums of all 256 subsets of its
components. Each byte of a plane indexes into that table, and the inner product is the sum of the
lookups, each shifted by its plane's bit position.
"""

import numpy as np
import pyarrow as pa

DIMENSIONS_PER_GROUP = 8

# Scores that overflow a bigint are clamped to plus or minus this value.
MAX_SCORE = 2**63 - 1

# Sized so that a tile's sums fit in the CPU cache with a few hundred anchors.
CANDIDATES_PER_TILE = 512


def pack_planes(vectors: pa.ListArray) -> pa.StructArray:
    """Encode vectors of integer-valued doubles as ``n_planes`` and ``planes``, sign plane first."""
    sizes = vectors.value_lengths().to_numpy()
    offsets = vectors.offsets.to_numpy()
    components = vectors.values.to_numpy(zero_copy_only=False)
    n_planes = np.zeros(len(vectors), np.int32)
    planes = np.empty(len(vectors), object)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        values = components[offsets[rows, None] + np.arange(size)]
        n_planes[rows] = (
            np.frexp(np.maximum(values, -values - 1).max(axis=1, initial=0))[1] + 1
        )
        for bit_width in np.unique(n_planes[rows]):
            mask = n_planes[rows] == bit_width
            # Halving a double is exact, so this works for components of any magnitude.
            bits = (
                np.floor(np.ldexp(values[mask], -plane)) % 2 > 0
                for plane in range(bit_width)
            )
            packed = np.hstack(
                [np.packbits(plane, 1, "little") for plane in bits][::-1]
            )
            planes[rows[mask]] = np.fromiter(map(bytes, packed), object)
    return pa.StructArray.from_arrays(
        [n_planes, pa.array(planes)], ["n_planes", "planes"]
    )


class SubsetSumTables:
    """Lookup tables for anchor vectors of integer-valued doubles. Short vectors are zero-padded."""

    def __init__(self, anchors: pa.ListArray):
        sizes = anchors.value_lengths().to_numpy()
        n_groups = -(-sizes.max() // DIMENSIONS_PER_GROUP)
        values = np.zeros((len(anchors), n_groups * DIMENSIONS_PER_GROUP))
        values[np.arange(values.shape[1]) < sizes[:, None]] = (
            anchors.flatten().to_numpy()
        )
        self._greatest_sum = int(np.abs(values).clip(max=2.0**63).sum(axis=1).max())
        dtype = _narrowest_int_dtype(self._greatest_sum)
        int_values = (
            np.frompyfunc(int, 1, 1)(values)
            if dtype is object
            else values.astype(dtype)
        )

        groups = int_values.T.reshape(n_groups, DIMENSIONS_PER_GROUP, 1, len(anchors))
        self._tables = np.zeros(
            (n_groups, 2**DIMENSIONS_PER_GROUP, len(anchors)), dtype
        )
        for bit in range(DIMENSIONS_PER_GROUP):
            self._tables[:, 2**bit : 2 ** (bit + 1)] = (
                self._tables[:, : 2**bit] + groups[:, bit]
            )

    def scores(self, planes: np.ndarray) -> np.ndarray:
        """Return one row of scores per anchor, given bytes of shape (candidate, plane, group)."""
        dtype = _narrowest_int_dtype(self._greatest_sum << planes.shape[1])
        scores = np.empty((self._tables.shape[2], len(planes)), dtype)
        for start in range(0, len(planes), CANDIDATES_PER_TILE):
            tile = slice(start, start + CANDIDATES_PER_TILE)
            sign_plane, *value_planes = (
                planes[tile].transpose(1, 2, 0).astype(np.intp, order="C")
            )
            total = -self._look_up(sign_plane).astype(dtype)
            for plane in value_planes:
                total <<= 1
                total += self._look_up(plane)
            scores[:, tile] = total.T
        if dtype is object:
            return scores.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)
        return scores

    def _look_up(self, plane: np.ndarray) -> np.ndarray:
        sums = np.zeros((plane.shape[1], self._tables.shape[2]), self._tables.dtype)
        for table, subset_indices in zip(self._tables, plane):
            sums += table.take(subset_indices, axis=0)
        return sums


def _narrowest_int_dtype(bound: int) -> type:
    """Return the narrowest int dtype that fits ``bound`` plus one spare bit, else ``object``."""
    valid_dtypes = (
        dtype
        for dtype in (np.int16, np.int32, np.int64)
        if 2 * bound < np.iinfo(dtype).max
    )
    return next(valid_dtypes, object)

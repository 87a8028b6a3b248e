"""Histogram-based bin packing: plan which chunk sizes share a sequence, and how often.

Based on Krell et al., "Efficient sequence packing without cross-contamination" (2021). The cost
depends on the number of distinct sizes, not on the number of chunks.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Layout:
    """A packing pattern for ``repeats`` sequences; ``sizes`` maps chunk size to count in each."""

    sizes: dict[int, int]
    repeats: int


def plan_layouts(histogram: np.ndarray) -> list[Layout]:
    """Return layouts that hold exactly ``histogram[size]`` chunks of each size from 1 to capacity.

    The sequence capacity is the last index of the histogram.
    """
    solved_layouts, remaining = solve_layouts(histogram)
    return solved_layouts + plan_greedy_layouts(remaining)


def solve_layouts(histogram: np.ndarray) -> tuple[list[Layout], np.ndarray]:
    """Fit full layouts by least squares and return them with the histogram of remaining chunks."""
    sizes, counts = enumerate_exact_fits(len(histogram) - 1)
    is_feasible = (histogram[sizes] >= counts).all(axis=1)
    sizes = sizes[is_feasible]
    counts = counts[is_feasible]
    repeats = non_negative_least_squares(sizes, counts, histogram)

    layouts, remaining = [], histogram.copy()
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        size_counts = Counter(np.repeat(sizes[index], counts[index]).tolist())
        layouts += _allocate_layout(remaining, size_counts, round(repeats[index]))
    return layouts, remaining


def plan_greedy_layouts(histogram: np.ndarray) -> list[Layout]:
    """Build layouts from the largest chunks that fit, repeating each as often as counts allow."""
    layouts, remaining = [], histogram.copy()
    while remaining.any():
        free_space, size_counts = len(remaining) - 1, {}
        for size in np.flatnonzero(remaining)[::-1].tolist():
            if size <= free_space:
                size_counts[size] = min(int(remaining[size]), free_space // size)
                free_space -= size * size_counts[size]
        layouts += _allocate_layout(remaining, size_counts, int(remaining.sum()))
    return layouts


def enumerate_exact_fits(capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Enumerate combinations that fill a sequence exactly, as rows of three sizes and their counts.

    This covers all combinations of up to three chunks, plus any number of chunks of at most two
    sizes. The latter are needed to fill a long sequence with short documents.
    """
    small, middle = np.triu_indices(capacity // 2 + 1)
    triples = np.stack([small, middle, capacity - small - middle], axis=1)
    triples = triples[(small > 0) & (np.diff(triples) > 0).all(axis=1)]

    divisors = [[] for _ in range(capacity + 1)]
    for size in range(1, capacity + 1):
        for multiple in range(size, capacity + 1, size):
            divisors[multiple].append(size)
    combinations = [
        (size, 0, 0, capacity // size, 0, 0) for size in divisors[capacity]
    ] + [
        (first, second, 0, split // first, (capacity - split) // second, 0)
        for split in range(1, capacity)
        for first in divisors[split]
        for second in divisors[capacity - split]
        if first < second
    ]
    sizes, counts = np.hsplit(np.array(combinations), 2)
    return np.vstack([triples, sizes]), np.vstack([np.ones_like(triples), counts])


def non_negative_least_squares(
    sizes: np.ndarray, counts: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Solve for the repeat count of each combination that best approximates the histogram.

    Uses the Lawson-Hanson active-set method. It selects no more combinations than there are sizes,
    so rounding the repeat counts to integers introduces little error.
    """
    observed_sizes = np.flatnonzero(histogram)
    target = histogram[observed_sizes].astype(float)
    residual = np.zeros(len(histogram))
    directions = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    selected, repeats = np.zeros(0, int), np.zeros(0)
    basis = np.zeros((0, len(observed_sizes)))
    gram = np.zeros((0, 0))
    for _ in range(3 * len(observed_sizes) if len(sizes) else 0):
        residual[observed_sizes] = target - repeats @ basis
        gains = np.einsum("ij,ij->i", directions, residual[sizes])
        best = gains.argmax()
        if gains[best] <= 1e-7 * target.max():
            break
        row = np.bincount(sizes[best], counts[best], len(histogram))[observed_sizes]
        selected = np.append(selected, best)
        repeats = np.append(repeats, 0)
        basis = np.vstack([basis, row])
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = basis @ row
        while ((unconstrained := np.linalg.solve(gram, basis @ target)) < 0).any():
            # Step towards the unconstrained solution until the first repeat count reaches zero.
            negative = np.flatnonzero(unconstrained < 0)
            steps = repeats[negative] / (repeats[negative] - unconstrained[negative])
            keep_mask = np.arange(len(selected)) != negative[steps.argmin()]
            repeats = np.maximum(repeats + steps.min() * (unconstrained - repeats), 0)[
                keep_mask
            ]
            selected = selected[keep_mask]
            basis = basis[keep_mask]
            gram = gram[keep_mask][:, keep_mask]
        repeats = unconstrained
    return np.bincount(selected, repeats, len(sizes))


def _allocate_layout(
    remaining: np.ndarray, size_counts: dict[int, int], max_repeats: int
) -> list[Layout]:
    """Allocate up to ``max_repeats`` identical sequences, decrementing ``remaining`` in place."""
    repeats = min(
        max_repeats,
        *(int(remaining[size]) // count for size, count in size_counts.items()),
    )
    for size, count in size_counts.items():
        remaining[size] -= count * repeats
    return [Layout(dict(size_counts), repeats)] if repeats else []

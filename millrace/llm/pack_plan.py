"""Sequence packing plans using non-negative least squares (Krell, Kosec, Perez and Fitzgibbon, 2021).

Planning uses only the length histogram, so its cost depends on the context length rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

Pattern = tuple[int, ...]
"""The lengths of the segments packed into one sequence."""

_STEPS_PER_LENGTH = 10


def plan_sequences(
    histogram: Mapping[int, int], context_length: int, depth: int = 3
) -> Counter[Pattern]:
    """Return pattern counts that pack every segment exactly once, with no pattern exceeding `context_length`.

    Repeat counts for all combinations of up to `depth` lengths that exactly fill a sequence are fitted to the histogram
    and rounded. Segments left over after rounding are packed greedily, with no depth limit.
    """
    remaining = Counter(histogram)
    combinations = [
        pattern + (0,) * (depth - len(pattern))
        for pattern in _combinations(
            sorted(remaining, reverse=True), context_length, depth
        )
    ]
    target_counts = np.zeros(context_length + 1)
    target_counts[list(remaining)] = list(remaining.values())
    repeats = solve_repeats(
        np.array(combinations, np.intp).reshape(-1, depth), target_counts
    )

    plan: Counter[Pattern] = Counter()
    for idx in sorted(np.flatnonzero(repeats), key=lambda idx: -repeats[idx]):
        pattern = tuple(filter(None, combinations[idx]))
        plan[pattern] = min(
            round(repeats[idx]),
            *(remaining[length] // pattern.count(length) for length in pattern),
        )
        for length in pattern:
            remaining[length] -= plan[pattern]
    return plan + _pack_best_fit_decreasing(remaining, context_length)


def solve_repeats(combinations: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Find the repeat counts x >= 0 that minimise |Ax - target_counts|, where A[l, c] counts length l in combination c.

    Uses the Lawson-Hanson active-set method. The solution has at most one combination per distinct length, so rounding
    has little effect. Length 0 is padding for shorter combinations and is ignored.
    """
    repeats = np.zeros(len(combinations))
    if not len(combinations):
        return repeats
    num_lengths = np.count_nonzero(target_counts)
    slots = np.ascontiguousarray(combinations.T)
    active_set = _ActiveSet(combinations, len(target_counts), num_lengths + 1)
    for _ in range(_STEPS_PER_LENGTH * num_lengths):
        residual = target_counts - active_set.pieces(
            active_set.members, active_set.repeats
        )
        gradient = sum(residual.take(slot) for slot in slots)
        best_idx = int(gradient.argmax())
        if gradient[
            best_idx
        ] <= 1e-9 * target_counts.max() + 1e-3 or not active_set.add(
            best_idx, gradient[best_idx]
        ):
            break
    repeats[active_set.members] = active_set.repeats
    return repeats


class _ActiveSet:
    """The active combinations and their optimal repeat counts. `factor @ factor.T` is their inverse Gram matrix."""

    def __init__(
        self, combinations: np.ndarray, histogram_size: int, capacity: int
    ) -> None:
        self._combinations = combinations
        self._lengths = histogram_size
        self._storage = np.zeros((capacity, capacity))
        self.members = np.zeros(0, np.intp)
        self.repeats = np.zeros(0)

    @property
    def factor(self) -> np.ndarray:
        return self._storage[: len(self.members), : len(self.members)]

    def pieces(self, members: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """Return the number of segments of each length used by the given combinations and repeat counts."""
        lengths = self._combinations[members]
        counts = np.bincount(
            lengths.ravel(), np.repeat(repeats, lengths.shape[1]), self._lengths
        )
        counts[0] = 0
        return counts

    def add(self, member: int, gradient: float) -> bool:
        """Add a combination and drop any whose repeat count falls to zero. Return False if it is linearly dependent."""
        column = self.pieces(np.array([member]), np.ones(1))
        dot_products = column[self._combinations[self.members]].sum(axis=1)
        nonzero = np.flatnonzero(dot_products)
        projection = dot_products[nonzero] @ self.factor[nonzero]
        schur_complement = column @ column - projection @ projection
        if schur_complement < 1e-9:
            return False
        direction = np.append(-np.einsum("ij,j->i", self.factor, projection), 1)
        self.members, self.repeats = np.append(self.members, member), np.append(
            self.repeats, 0
        )
        self.factor[-1] = 0
        self.factor[:, -1] = direction / np.sqrt(schur_complement)
        solution = self.repeats + direction * gradient / schur_complement
        while (negative := np.flatnonzero(solution < 0)).size:
            step_sizes = self.repeats[negative] / (
                self.repeats[negative] - solution[negative]
            )
            self.repeats = np.maximum(
                self.repeats + step_sizes.min() * (solution - self.repeats), 0
            )
            solution = self._remove(negative[step_sizes.argmin()], solution)
        self.repeats = solution
        return True

    def _remove(self, idx: int, solution: np.ndarray) -> np.ndarray:
        """Remove a member and return the new solution. A Householder reflection moves its row into the last column."""
        factor = self.factor
        reflector = factor[idx].copy()
        inv_gram_column = np.einsum("ij,j->i", factor, reflector)
        solution = solution - inv_gram_column * solution[idx] / inv_gram_column[idx]
        signed_norm = np.copysign(np.sqrt(inv_gram_column[idx]), reflector[-1])
        reflector[-1] += signed_norm
        factor -= np.outer(
            inv_gram_column + signed_norm * factor[:, -1],
            2 * reflector / (reflector @ reflector),
        )
        for values in (factor, solution, self.members, self.repeats):
            values[idx] = values[-1]
        self.members, self.repeats = self.members[:-1], self.repeats[:-1]
        return solution[:-1]


def _combinations(lengths: list[int], total: int, depth: int) -> Iterator[Pattern]:
    """Yield all non-increasing patterns of up to `depth` lengths that sum to `total`. `lengths` must be descending."""
    length_set = set(lengths)

    def extend(start: int, remaining: int, depth: int) -> Iterator[Pattern]:
        if remaining in length_set and remaining <= lengths[start]:
            yield (remaining,)
        for idx in range(start, len(lengths) if depth > 1 else start):
            if lengths[idx] * depth < remaining:
                break
            if lengths[idx] < remaining:
                yield from (
                    (lengths[idx], *rest)
                    for rest in extend(idx, remaining - lengths[idx], depth - 1)
                )

    return extend(0, total, depth)


def _pack_best_fit_decreasing(
    histogram: Mapping[int, int], context_length: int
) -> Counter[Pattern]:
    """Pack segments using best-fit decreasing, filling all sequences with the same pattern at once."""
    sequences: list[tuple[int, Pattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_idx = bisect_left(sequences, (length,))
            free_space, pattern, count = (
                sequences.pop(best_idx)
                if best_idx < len(sequences)
                else (context_length, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(count, remaining // per_sequence)
            insort(
                sequences,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if pattern and num_filled < count:
                insort(sequences, (free_space, pattern, count - num_filled))
            remaining -= num_filled * per_sequence
    plan: Counter[Pattern] = Counter()
    for _, pattern, count in sequences:
        plan[pattern] += count
    return plan

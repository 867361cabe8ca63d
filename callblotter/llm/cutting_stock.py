"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

The input is a histogram, so runtime depends only on the bin capacity and not on the number of items.
`demand[size]` is the number of items to pack for each size from 1 to the capacity; `demand[0]` is unused. A pattern
is a vector of item counts, indexed like `demand`, that fits into one bin.
"""

import numpy as np

TOLERANCE = 2e-4

_COLUMNS_PER_PRICING = 48
_PRICINGS_PER_SIZE = 20
_EPSILON = 1e-9


def plan_bins(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that satisfy the demand exactly.

    The solution of the LP relaxation is rounded down. The residual demand, less than one bin per pattern,
    is packed with best-fit decreasing.
    """
    residual, plan = demand.astype(np.int64), []
    for pattern, fractional_bins in zip(*solve_lp_relaxation(demand)):
        used = pattern > 0
        n_bins = min(
            int(fractional_bins + _EPSILON),
            int((residual[used] // pattern[used]).min()),
        )
        if n_bins:
            plan.append((pattern, n_bins))
            residual -= n_bins * pattern
    return plan + [(pattern, 1) for pattern in _best_fit_decreasing(residual)]


def solve_lp_relaxation(
    demand: np.ndarray, tolerance: float = TOLERANCE
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional bin counts that meet the demand, within a relative `tolerance` of the optimum.

    Uses the revised simplex method. The pricing subproblem is a knapsack over the dual values, which finds
    patterns with negative reduced cost. The iteration limit guards against cycling. Every iterate is feasible,
    so reaching the limit can only result in extra padding.
    """
    capacity = len(demand) - 1
    sizes = np.flatnonzero(demand)
    basis, inverse, solution = _build_initial_basis(sizes, demand[sizes], capacity)
    lower_bound = sizes @ demand[sizes] / capacity
    for _ in range(_PRICINGS_PER_SIZE * len(sizes)):
        duals = inverse.sum(axis=0)
        columns = find_best_patterns(sizes, duals, capacity)
        lower_bound = max(lower_bound, solution.sum() / (columns[0] @ duals))
        if solution.sum() <= lower_bound * (1 + tolerance):
            break
        for column in columns:
            direction = _express_in_basis(inverse, column)
            if direction.sum() > 1 + _EPSILON:
                ratios = np.divide(
                    solution,
                    direction,
                    out=np.full(len(solution), np.inf),
                    where=direction > 1e-7,
                )
                pivot_row = ratios.argmin()
                solution = np.maximum(solution - ratios[pivot_row] * direction, 0)
                basis[pivot_row], solution[pivot_row] = column, ratios[pivot_row]
                _pivot(inverse, direction, pivot_row)
    patterns = np.zeros((len(sizes), capacity + 1), np.int64)
    patterns[:, sizes] = basis
    return patterns, solution


def find_best_patterns(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return high-value patterns as item counts for each of the ascending `sizes`. The first pattern is optimal.

    A single unbounded knapsack DP table gives the best pattern containing each size, yielding many columns at once.
    """
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    for free_space, n_fitting in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right")
    ):
        candidate_values = (
            duals[:n_fitting] + best_value[free_space - sizes[:n_fitting]]
        )
        if n_fitting and candidate_values[best_idx := candidate_values.argmax()] > 0:
            best_value[free_space], best_item[free_space] = (
                candidate_values[best_idx],
                best_idx,
            )

    seed_items = np.argsort(-(duals + best_value[capacity - sizes]), kind="stable")[
        :_COLUMNS_PER_PRICING
    ]
    patterns = np.zeros((len(seed_items), len(sizes)), np.int64)
    for pattern, item in zip(patterns, seed_items):
        free_space = capacity
        while item >= 0:
            pattern[item] += 1
            free_space -= sizes[item]
            item = best_item[free_space]
    return patterns


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a greedy basis, its inverse and the basic solution. Each pattern exhausts the demand for one size."""
    basis = np.eye(len(sizes), dtype=np.int64)
    inverse = np.eye(len(sizes))
    solution = np.zeros(len(sizes))
    residual = demand.astype(float)
    pending = list(range(len(sizes)))
    while pending:
        pattern = np.zeros(len(sizes), np.int64)
        free_space = capacity
        for item in reversed(pending):
            pattern[item], free_space = divmod(free_space, sizes[item])
        used = np.flatnonzero(pattern)
        pivot_row = used[(residual[used] / pattern[used]).argmin()]
        basis[pivot_row], solution[pivot_row] = (
            pattern,
            residual[pivot_row] / pattern[pivot_row],
        )
        _pivot(inverse, _express_in_basis(inverse, pattern), pivot_row)
        residual = np.maximum(residual - solution[pivot_row] * pattern, 0)
        pending.remove(pivot_row)
    return basis, inverse, solution


def _express_in_basis(inverse: np.ndarray, pattern: np.ndarray) -> np.ndarray:
    """Express `pattern` as a linear combination of the basis patterns."""
    used = np.flatnonzero(pattern)
    return inverse[:, used] @ pattern[used]


def _pivot(inverse: np.ndarray, direction: np.ndarray, pivot_row: int) -> None:
    """Update `inverse` in place as the pattern with this `direction` enters the basis at `pivot_row`."""
    scaled_row = inverse[pivot_row] / direction[pivot_row]
    affected_rows = np.flatnonzero(np.abs(direction) > 1e-13)
    inverse[affected_rows] -= np.outer(direction[affected_rows], scaled_row)
    inverse[pivot_row] = scaled_row


def _best_fit_decreasing(demand: np.ndarray) -> list[np.ndarray]:
    capacity = len(demand) - 1
    patterns, free_space = [], np.empty(0, np.int64)
    for size in np.repeat(np.arange(capacity + 1), demand)[::-1]:
        if not (free_space >= size).any():
            patterns.append(np.zeros(capacity + 1, np.int64))
            free_space = np.append(free_space, capacity)
        best_bin = np.where(free_space >= size, free_space, capacity + 1).argmin()
        patterns[best_bin][size] += 1
        free_space[best_bin] -= size
    return patterns

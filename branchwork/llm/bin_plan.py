"""Bin-packing planner that packs items into fixed-capacity sequences using only a histogram of item lengths.

Implements the linear grouping scheme of Fernandez de la Vega and Lueker (1981). Large items are sorted into groups of
equal cardinality and rounded up to their group's maximum length. For these few sizes, a linear programme (LP) chooses
how often to use each configuration. Actual lengths then replace the rounded sizes, and small items are placed by best
fit. Running time and plan size are bounded by the sequence capacity, regardless of the number of items.
"""

import logging
from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np

log = logging.getLogger(__name__)

# Small-item thresholds to try, as fractions of the capacity. The higher one leaves more items for filling gaps, and
# the lower one includes more items in the LP.
SMALL_ITEM_FRACTIONS = (1 / 4, 1 / 8)

# Relative optimality gap at which the LP is considered solved.
_TOLERANCE = 2e-4

# Closing that gap can take thousands of pricing rounds, long after the last significant improvement.
MAX_PRICING_ROUNDS = 200


class PackingPattern(NamedTuple):
    """A multiset of item ``lengths`` and the number of ``sequences`` packed with it."""

    lengths: Counter
    sequences: int


def plan_packing_patterns(
    histogram: Mapping[int, int],
    capacity: int,
    num_groups: int = 400,
    most_pricings: int | None = MAX_PRICING_ROUNDS,
) -> list[PackingPattern]:
    """Return packing patterns that cover ``histogram`` exactly, using the fewest sequences found.

    Each LP stops after ``most_pricings`` pricing rounds, or runs to convergence if it is None. Every item is packed
    either way, and the logged lower bound shows the most sequences that an optimal plan could save.
    """

    def count_sequences(plan: list[PackingPattern]) -> int:
        return sum(pattern.sequences for pattern in plan)

    best_plan = min(
        (
            _build_plan(histogram, capacity, num_groups, fraction, most_pricings)
            for fraction in SMALL_ITEM_FRACTIONS
        ),
        key=count_sequences,
    )
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    log.info(
        "Planned %d sequences, where the tokens alone would fill %d",
        count_sequences(best_plan),
        lower_bound,
    )
    return best_plan


def _build_plan(
    histogram: Mapping[int, int],
    capacity: int,
    num_groups: int,
    small_fraction: float,
    most_pricings: int | None,
) -> list[PackingPattern]:
    full_patterns = (
        [PackingPattern(Counter([capacity]), histogram[capacity])]
        if histogram.get(capacity)
        else []
    )
    large_items = {
        length: count
        for length, count in histogram.items()
        if small_fraction * capacity < length < capacity
    }
    queues = linear_groups(large_items, num_groups)
    demands = {size: sum(count for _, count in queue) for size, queue in queues.items()}
    configurations = optimise_configurations(demands, capacity, most_pricings)
    patterns = [
        pattern
        for config in configurations
        for pattern in _assign_actual_lengths(config, queues)
    ]

    remaining = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_items and length < capacity
        }
    )
    for queue in queues.values():
        for length, count in queue:
            remaining[length] += count
    return full_patterns + pack_best_fit(patterns, remaining, capacity)


def linear_groups(histogram: Mapping[int, int], num_groups: int) -> dict[int, deque]:
    """Map each rounded-up size to a queue of its ``[length, count]`` entries, longest first."""
    items_per_group = -(-sum(histogram.values()) // num_groups)
    queues, free_slots = defaultdict(deque), 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, items_per_group
            num_assigned = min(count, free_slots)
            queues[size].append([length, num_assigned])
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return dict(queues)


def optimise_configurations(
    demands: Mapping[int, int], capacity: int, most_pricings: int | None
) -> list[PackingPattern]:
    """Solve the packing's LP relaxation by simplex with column generation, and round the solution down.

    Rounding down leaves less than one sequence per size unpacked.
    """
    if not demands:
        return []
    sizes = np.array(list(demands))
    basis = np.diag(capacity // sizes).astype(float)
    basis_inv = np.diag(1 / basis.diagonal())
    solution = basis_inv @ np.array(list(demands.values()), float)
    lower_bound = sum(size * count for size, count in demands.items()) / capacity
    for _ in islice(repeat(None), most_pricings):
        dual_prices = basis_inv.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        lower_bound = max(
            lower_bound, solution.sum() / max((candidates @ dual_prices).max(), 1)
        )
        if solution.sum() <= lower_bound * (1 + _TOLERANCE):
            break
        for _ in sizes:
            values = candidates @ dual_prices
            if values.max() <= 1 + 1e-9:
                break
            entering = candidates[values.argmax()]
            nonzero = np.flatnonzero(entering)
            direction = basis_inv[:, nonzero] @ entering[nonzero]
            ratios = np.divide(
                solution,
                direction,
                out=np.full(len(sizes), np.inf),
                where=direction > 1e-7,
            )
            leaving = ratios.argmin()
            solution = np.maximum(solution - ratios[leaving] * direction, 0)
            pivot_row = basis_inv[leaving] / direction[leaving]
            changed_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            basis_inv[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
            basis_inv[leaving], solution[leaving], basis[leaving] = (
                pivot_row,
                ratios[leaving],
                entering,
            )
            dual_prices += (1 - values.max()) * pivot_row
    else:
        gap = solution.sum() / lower_bound - 1
        log.warning(
            "Ended a programme after %d pricings, at most %.3f%% above its optimum",
            most_pricings,
            100 * gap,
        )
    return [
        PackingPattern(
            +Counter(dict(zip(sizes.tolist(), configuration.astype(int).tolist()))),
            int(count),
        )
        for configuration, count in zip(basis, np.floor(solution + 1e-6))
        if count
    ]


def pack_best_fit(
    patterns: list[PackingPattern], histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Add the items in ``histogram`` to ``patterns`` by best-fit decreasing, opening new sequences as needed."""
    patterns_by_residual = defaultdict(list)
    residuals = []

    def add_pattern(lengths: Counter, num_sequences: int) -> None:
        if num_sequences:
            residual = capacity - sum(
                length * count for length, count in lengths.items()
            )
            if not patterns_by_residual[residual]:
                insort(residuals, residual)
            patterns_by_residual[residual].append(
                PackingPattern(lengths, num_sequences)
            )

    for pattern in patterns:
        add_pattern(*pattern)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if (index := bisect_left(residuals, length)) < len(residuals):
                residual = residuals[index]
                lengths, num_sequences = patterns_by_residual[residual].pop()
                if not patterns_by_residual[residual]:
                    del residuals[index]
            else:
                residual, lengths, num_sequences = capacity, Counter(), count
            items_per_sequence = min(residual // length, count)
            num_used = min(num_sequences, count // items_per_sequence)
            add_pattern(lengths + Counter({length: items_per_sequence}), num_used)
            add_pattern(lengths, num_sequences - num_used if lengths else 0)
            count -= items_per_sequence * num_used
    return [
        pattern for residual in residuals for pattern in patterns_by_residual[residual]
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return, for each size, the highest-priced configuration containing it, using one shared knapsack table."""
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for size_index, (size, price) in enumerate(
        zip(sizes.tolist(), dual_prices.tolist())
    ):
        while size <= capacity:
            candidate_values = best_values[:-size] + price
            is_better = candidate_values > best_values[size:] + 1e-12
            np.copyto(best_values[size:], candidate_values, where=is_better)
            np.copyto(last_item[size:], size_index, where=is_better)
            size, price = 2 * size, 2 * price
    configurations = np.eye(len(sizes))
    residuals = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[residuals] >= 0)):
        added_items = last_item[residuals[active_rows]]
        configurations[active_rows, added_items] += 1
        residuals[active_rows] -= sizes[added_items]
    return configurations


def _assign_actual_lengths(
    configuration: PackingPattern, queues: Mapping[int, deque]
) -> Iterator[PackingPattern]:
    """Fill a configuration's slots with actual lengths from the queues, yielding runs of identical sequences.

    The smallest slot is left open for the best-fit pass. Its original item still fits, but a longer one can then use
    the slack left by rounding, which would be too little for any small item.
    """
    fixed_slots = configuration.lengths - Counter([min(configuration.lengths)])
    remaining = configuration.sequences
    while remaining and (
        slots := {size: count for size, count in fixed_slots.items() if queues[size]}
    ):
        num_sequences = max(
            1,
            min(
                remaining,
                *(queues[size][0][1] // count for size, count in slots.items()),
            ),
        )
        lengths = Counter()
        for size in Counter(slots).elements():
            if queue := queues[size]:
                lengths[queue[0][0]] += 1
                queue[0][1] -= num_sequences
                if not queue[0][1]:
                    queue.popleft()
        remaining -= num_sequences
        yield PackingPattern(lengths, num_sequences)

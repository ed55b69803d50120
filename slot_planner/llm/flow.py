"""Budget allocation for a data mixture, using totals per source and per membership pattern."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
SourcePattern = tuple[Source, ...]
Flows = dict[SourcePattern, dict[Source, int]]

# Each epoch is split into this many steps; the cost per word increases after each one.
COST_STEPS_PER_EPOCH = 16


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate a budget by weight, capping each source at ``max_epochs`` epochs and redistributing the excess."""
    weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(weights.values())
    for source in sorted(weights, key=lambda source: sizes[source] / weights[source]):
        target = min(
            remaining_budget * weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source] = float(target)
        remaining_budget = remaining_budget - target
        remaining_weight = remaining_weight - weights[source]
    return targets


def solve_min_cost_flow(
    sizes: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> Flows:
    """Return the number of words each pattern supplies to each of its sources in a min-cost max-flow solution.

    A pattern's cost per word increases with the epochs consumed, so repetition is spread as evenly
    as the overlaps allow. Only these supply arcs have costs, so the successive shortest path algorithm
    reduces to adding their capacity step by step and augmenting until no path remains.
    """
    demand = {source: quotas.get(source, 0) for pattern in sizes for source in pattern}
    inflow: dict[Source, dict[SourcePattern, int]] = {
        source: defaultdict(int) for source in demand
    }
    pruned: set[Source] = set()

    def augment(start: SourcePattern, supply: int) -> int:
        """Push flow along one augmenting path, rerouting supply between sources, and return the amount pushed."""
        paths = {source: [(start, source)] for source in start if source not in pruned}
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            path = paths[source]
            if demand[source]:
                reverse_arcs = [
                    (pattern, previous)
                    for (_, previous), (pattern, _) in zip(path, path[1:])
                ]
                flow = min(
                    supply,
                    demand[source],
                    *(inflow[previous][pattern] for pattern, previous in reverse_arcs),
                )
                for pattern, target in path:
                    inflow[target][pattern] += flow
                for pattern, previous in reverse_arcs:
                    inflow[previous][pattern] -= flow
                demand[source] -= flow
                return flow
            for pattern in (
                pattern for pattern, flow in inflow[source].items() if flow
            ):
                for neighbour in (
                    neighbour
                    for neighbour in pattern
                    if neighbour not in paths and neighbour not in pruned
                ):
                    paths[neighbour] = [*path, (pattern, neighbour)]
                    queue.append(neighbour)
        # No later augmenting path can pass through these sources either, so prune them.
        pruned.update(paths)
        return 0

    for step in range(max_epochs * COST_STEPS_PER_EPOCH):
        for pattern, size in sizes.items():
            supply = (
                size * (step + 1) // COST_STEPS_PER_EPOCH
                - size * step // COST_STEPS_PER_EPOCH
            )
            while supply and (pushed := augment(pattern, supply)):
                supply -= pushed
    return {
        pattern: {
            source: inflow[source][pattern]
            for source in pattern
            if inflow[source][pattern]
        }
        for pattern in sizes
    }

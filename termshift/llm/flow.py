"""Plan a data mix from aggregates: allocate per-source quotas and fill them by min-cost flow."""

from collections import deque
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction

# Number of steps by which the repetition cost increases per pass over a pattern's documents.
_STEPS_PER_PASS = 8


def allocate_capped_targets(
    sizes: Mapping[Hashable, int],
    weights: Mapping[Hashable, float],
    budget: int,
    max_repeats: int,
) -> dict[Hashable, Fraction]:
    """Allocate the budget by weight, redistributing any excess over a source's repeat cap."""
    targets = dict.fromkeys(sizes, Fraction(0))
    weight = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(weight.values())
    for source in sorted(weight, key=lambda source: sizes[source] / weight[source]):
        fair_share = remaining_budget * weight[source] / remaining_weight
        targets[source] = min(fair_share, Fraction(max_repeats * sizes[source]))
        remaining_budget = remaining_budget - targets[source]
        remaining_weight = remaining_weight - weight[source]
    return targets


def min_cost_flow(
    patterns: Sequence[tuple[Sequence[Hashable], int]],
    quotas: Mapping[Hashable, int],
    max_repeats: int,
) -> list[dict[Hashable, int]]:
    """Return the number of words that each ``(sources, size)`` pattern supplies to each source.

    Words flow from a pattern to any of its sources, up to that source's quota. The cost per word
    grows as its pattern is repeated, which balances the load across overlapping sources. Only edges
    into a pattern have a cost, so successive shortest paths uses the cheapest capacity step first
    and pushes it along any residual path, rerouting earlier flow to other sources. Quotas are
    filled as far as pattern capacity allows.
    """
    flows = [dict.fromkeys(sources, 0) for sources, _ in patterns]
    unmet_quotas = dict(quotas)
    patterns_by_source: dict[Hashable, list[int]] = {source: [] for source in quotas}
    for pattern_idx, flow in enumerate(flows):
        for source in flow:
            patterns_by_source[source].append(pattern_idx)
    # Patterns with no residual path to an unmet quota. Additional flow never creates one.
    exhausted: set[int] = set()

    def push_flow(start: int, amount: int) -> int:
        """Push up to ``amount`` along one shortest residual path and return the amount pushed."""
        predecessors = {start: None}
        queue = deque([start])
        visited_sources = set()
        while queue:
            pattern = queue.popleft()
            for source in flows[pattern]:
                if unmet_quotas[source]:
                    return augment(predecessors, pattern, source, amount)
                if source not in visited_sources:
                    visited_sources.add(source)
                    for neighbor in patterns_by_source[source]:
                        if flows[neighbor][source] and neighbor not in predecessors:
                            predecessors[neighbor] = (pattern, source)
                            queue.append(neighbor)
        exhausted.update(predecessors)
        return 0

    def augment(
        predecessors: dict, last_pattern: int, sink: Hashable, amount: int
    ) -> int:
        path, pattern = [], last_pattern
        while predecessors[pattern]:
            prev_pattern, source = predecessors[pattern]
            path.append((prev_pattern, pattern, source))
            pattern = prev_pattern
        amount = min(
            amount, unmet_quotas[sink], *(flows[idx][source] for _, idx, source in path)
        )
        for prev_pattern, pattern, source in path:
            flows[prev_pattern][source] += amount
            flows[pattern][source] -= amount
        flows[last_pattern][sink] += amount
        unmet_quotas[sink] -= amount
        return amount

    for step in range(max_repeats * _STEPS_PER_PASS):
        for pattern_idx, (_, size) in enumerate(patterns):
            capacity = (
                size * (step + 1) // _STEPS_PER_PASS - size * step // _STEPS_PER_PASS
            )
            while capacity and pattern_idx not in exhausted:
                capacity -= push_flow(pattern_idx, capacity)
    return flows

"""Minimum-cost flow for the transportation problem, using successive shortest paths."""

import numpy as np


def solve_min_cost_flow(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the flow from each source to each sink, given integer unit costs.

    The flow routes all supply at minimum total cost without exceeding any sink's capacity.
    """
    if supplies.sum() > capacities.sum():
        raise ValueError(
            f"capacities of {capacities.sum()} can't hold {supplies.sum()}"
        )
    remaining_supply = supplies.astype(np.int64)
    remaining_capacity = capacities.astype(np.int64)
    flow = np.zeros(costs.shape, np.int64)
    while remaining_supply.any():
        sources, sinks = _shortest_path(
            remaining_supply > 0, remaining_capacity > 0, costs, flow > 0
        )
        # Augmenting adds flow from each source to its sink and cancels the next source's flow to it.
        reverse_edges = (sources[1:], sinks[:-1])
        bottleneck = min(
            remaining_supply[sources[0]],
            remaining_capacity[sinks[-1]],
            *flow[reverse_edges],
        )
        flow[sources, sinks] += bottleneck
        flow[reverse_edges] -= bottleneck
        remaining_supply[sources[0]] -= bottleneck
        remaining_capacity[sinks[-1]] -= bottleneck
    return flow


def _shortest_path(
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
    costs: np.ndarray,
    has_flow: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sources and sinks on a shortest path in the residual network (Bellman-Ford)."""
    reverse_costs = np.where(has_flow, -costs, np.inf)
    source_dist = np.where(has_supply, 0.0, np.inf)
    sink_dist = np.full(len(has_capacity), np.inf)
    source_pred = np.full(len(has_supply), -1)
    sink_pred = np.full(len(has_capacity), -1)

    def relax(
        candidates: np.ndarray, distances: np.ndarray, predecessors: np.ndarray
    ) -> bool:
        best = candidates.min(axis=0)
        improved = best < distances
        distances[improved], predecessors[improved] = (
            best[improved],
            candidates.argmin(axis=0)[improved],
        )
        return improved.any()

    while relax(source_dist[:, None] + costs, sink_dist, sink_pred):
        relax((reverse_costs + sink_dist).T, source_dist, source_pred)

    path = []
    sink = np.where(has_capacity, sink_dist, np.inf).argmin()
    while sink >= 0:
        path.append((sink_pred[sink], sink))
        sink = source_pred[sink_pred[sink]]
    sources, sinks = np.array(path[::-1]).T
    return sources, sinks

"""Minimum-cost flow from sources to capacity-limited sinks, using successive shortest paths."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from landgauge.errors import ParameterError


def min_cost_flow(
    supplies: Sequence[int], capacities: Sequence[int], costs: np.ndarray
) -> np.ndarray:
    """Return the source-to-sink flow matrix that routes all supply at minimum total cost.

    ``costs[source, sink]`` is the cost per unit of flow and must be a non-negative integer.
    """
    excess = np.array(supplies, np.int64)
    residual_capacity = np.array(capacities, np.int64)
    if excess.sum() > residual_capacity.sum():
        raise ParameterError(
            f"Capacities of {residual_capacity.sum()} in all cannot hold {excess.sum()}."
        )
    flow = np.zeros(costs.shape, np.int64)
    # Saturate zero-cost edges first. This is optimal for the amount routed and avoids most path searches.
    for source, sink in zip(*np.nonzero(costs == 0), strict=True):
        flow[source, sink] = min(excess[source], residual_capacity[sink])
        excess[source] -= flow[source, sink]
        residual_capacity[sink] -= flow[source, sink]
    while excess.any():
        sources, sinks = _find_augmenting_path(
            excess > 0, residual_capacity > 0, flow > 0, costs
        )
        reverse_edges = sources[:-1], sinks[1:]
        bottleneck = min(
            excess[sources[-1]], residual_capacity[sinks[0]], *flow[reverse_edges]
        )
        flow[sources, sinks] += bottleneck
        flow[reverse_edges] -= bottleneck
        excess[sources[-1]] -= bottleneck
        residual_capacity[sinks[0]] -= bottleneck
    return flow


def _find_augmenting_path(
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
    has_flow: np.ndarray,
    costs: np.ndarray,
) -> tuple[list[int], list[int]]:
    """Run Bellman-Ford on the residual graph and return the shortest path's sources and sinks in reverse order."""
    source_cost = np.where(has_supply, 0.0, np.inf)
    sink_cost = np.full(len(has_capacity), np.inf)
    prev_sink = np.full(len(has_supply), -1)
    prev_source = np.full(len(has_capacity), -1)
    while True:
        forward = source_cost[:, None] + costs
        improved = forward.min(axis=0) < sink_cost
        sink_cost[improved], prev_source[improved] = (
            forward.min(axis=0)[improved],
            forward.argmin(axis=0)[improved],
        )
        backward = np.where(has_flow, sink_cost - costs, np.inf)
        improved = backward.min(axis=1) < source_cost
        if not improved.any():
            break
        source_cost[improved], prev_sink[improved] = (
            backward.min(axis=1)[improved],
            backward.argmin(axis=1)[improved],
        )
    sources, sinks = [], []
    sink = int(np.where(has_capacity, sink_cost, np.inf).argmin())
    while sink >= 0:
        sinks.append(sink)
        sources.append(int(prev_source[sink]))
        sink = int(prev_sink[sources[-1]])
    return sources, sinks

"""Estimate the linear order of a route's stops from the driving times between them."""

from collections import Counter, defaultdict
from heapq import heappop, heappush

import numpy as np

# An edge in the stop graph: (src stop, dst stop, median travel seconds, observed trip count).
Hop = tuple[int, int, int, int]

# Per-sweep penalty on hops with few trips, which may come from an incorrect position.
DOUBTS = (0, 0, 1, 1, 8, 8, 64, 64)
REFINEMENT_PASSES = 4
# Scale of the Cauchy loss: hops with a much larger relative error have little influence.
TOLERANCE = 0.3


def estimate_stop_offsets(hops: list[Hop]) -> list[tuple[int, int]]:
    """Return sorted ``(seconds from the first terminal, stop)`` for the busiest stop's component.

    The stop farthest from any given stop is likely a terminal, so repeated farthest-stop sweeps
    generate candidate layouts. Each is refined against all hops, and the lowest-loss one is used.
    """
    neighbours = defaultdict(list)
    trip_counts = Counter()
    for src, dst, length, trips in hops:
        neighbours[src].append((dst, length, trips))
        neighbours[dst].append((src, length, trips))
        trip_counts.update({src: trips, dst: trips})
    travel_times = _compute_travel_times(
        neighbours, max(trip_counts, key=trip_counts.get), 0
    )
    layouts = []
    for penalty in DOUBTS:
        travel_times = _compute_travel_times(
            neighbours, max(travel_times, key=travel_times.get), penalty
        )
        layouts.append(_refine_offsets(dict(travel_times), neighbours))
    _, offsets = min(layouts, key=lambda layout: layout[0])
    terminal = min(min(offsets, key=offsets.get), max(offsets, key=offsets.get))
    return sorted(
        (abs(offset - offsets[terminal]), stop) for stop, offset in offsets.items()
    )


def _compute_travel_times(
    neighbours: dict, start: int, penalty: float
) -> dict[int, int]:
    travel_times, heap = {}, [(0.0, 0, start)]
    while heap:
        cost, seconds, stop = heappop(heap)
        if stop not in travel_times:
            travel_times[stop] = seconds
            for neighbour, length, trips in neighbours[stop]:
                heappush(
                    heap,
                    (
                        cost + length * (1 + penalty / trips),
                        seconds + length,
                        neighbour,
                    ),
                )
    return travel_times


def _refine_offsets(
    offsets: dict[int, int], neighbours: dict
) -> tuple[float, dict[int, int]]:
    """Refine ``offsets`` in place by coordinate descent; return the total loss and the offsets."""
    for _ in range(REFINEMENT_PASSES):
        total_loss = 0.0
        for stop, offset in offsets.items():
            neighbour_ids, lengths, trips = np.array(neighbours[stop]).T
            neighbour_offsets = np.array(
                [offsets[neighbour] for neighbour in neighbour_ids]
            )
            candidates = np.concatenate(
                [[offset], neighbour_offsets - lengths, neighbour_offsets + lengths]
            )
            errors = (
                np.abs(candidates[:, None] - neighbour_offsets) / lengths - 1
            ) / TOLERANCE
            losses = np.log1p(errors**2) @ trips
            offsets[stop] = int(candidates[losses.argmin()])
            total_loss += losses.min()
    return total_loss, offsets

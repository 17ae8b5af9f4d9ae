"""BagMinHash signatures of multisets (Ertl, KDD 2018).

Weights are integer counts, which map to the discrete levels 1, 2, 3, ... Each element has one
Poisson process per level, whose points are assigned to random signature slots. For each slot, a
bag's signature stores the minimum arrival time over the levels covered by its weights. Two bags
then match in a slot with probability ``sum(min(a, b)) / sum(max(a, b))``, their weighted Jaccard
similarity.

To avoid iterating over every level, a range of levels is modeled as one process with the summed
rate, and is bisected only while its next point could still lower the signature. All random values
are derived by hashing the element and the range, so points are consistent across bags.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fareflow.llm.words import GOLDEN_RATIO_64, expand_counts, mix64

Bag = tuple[np.ndarray, np.ndarray]

_ELEMENT_BATCH_SIZE = 2**17


class _Processes(NamedTuple):
    """Current state of Poisson processes, each covering levels ``low + 1`` to ``low + width``."""

    bag: np.ndarray
    element: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    width: np.ndarray
    point: np.ndarray
    time: np.ndarray

    def only(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(values.take(indices) for values in self))


def _start_processes(bag, element, weight, low, width, start_time) -> _Processes:
    """Create processes at their first point after ``start_time``.

    ``2 * low + width`` uniquely identifies the level range.
    """
    point = mix64(element ^ mix64((2 * low + width).view(np.uint64)))
    return _Processes(
        bag,
        element,
        weight,
        low,
        width,
        point,
        start_time + _exponential_waiting_time(point) / width,
    )


def _exponential_waiting_time(point: np.ndarray) -> np.ndarray:
    """Derive an exponential waiting time from a point's high bits; the low bits select its slot."""
    return -np.log(((point >> 16).view(np.int64) + 0.5) * 2.0**-48)


def _split_processes(processes: _Processes) -> _Processes:
    """Bisect each range. A random half inherits the point; the other restarts from its time."""
    half_width = processes.width // 2
    offset = (mix64(processes.point ^ half_width.view(np.uint64)) & 1).view(
        np.int64
    ) * half_width
    inherited = processes._replace(low=processes.low + offset, width=half_width)
    restarted = _start_processes(
        *processes[:3], processes.low + half_width - offset, half_width, processes.time
    )
    children = _Processes(*map(np.concatenate, zip(inherited, restarted)))
    return children.only(children.low < children.weight)


def compute_signatures(bags: Sequence[Bag], num_slots: int) -> np.ndarray:
    """Compute a signature of ``num_slots`` arrival times for each bag, one row per bag.

    Each bag is a pair of arrays: distinct hashes and their positive counts.
    """
    signatures = np.full((len(bags), num_slots), np.inf)
    elements, weights = map(np.concatenate, zip(*bags))
    bag_ids = np.repeat(np.arange(len(bags)), [len(counts) for _, counts in bags])
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        _add_elements(signatures, bag_ids[batch], elements[batch], weights[batch])
    return signatures


def _add_elements(
    signatures: np.ndarray,
    bag_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Update the per-slot minimums in ``signatures`` in place with a batch of elements."""
    num_slots = signatures.shape[1]

    def update_signatures(bag: np.ndarray, point: np.ndarray, time: np.ndarray) -> None:
        slot = ((point & 0xFFFF) * num_slots >> 16).view(np.int64)
        np.minimum.at(
            signatures.reshape(-1), (bag * num_slots + slot).ravel(), time.ravel()
        )

    # Use the root ranges 1, 2, 3-4, 5-8, ... so that a count of 1 needs no splitting.
    element_idx, root_idx = expand_counts(np.frexp(weights - 1)[1] + 1)
    low = (1 << root_idx) >> 1
    processes = _start_processes(
        bag_ids[element_idx],
        elements[element_idx],
        weights[element_idx],
        low,
        np.maximum(low, 1),
        0.0,
    )

    leaves = [processes.only(np.zeros(0, bool))]
    while len(processes.bag):
        within_weight = processes.low + processes.width <= processes.weight
        update_signatures(
            processes.bag,
            processes.point,
            np.where(within_weight, processes.time, np.inf),
        )
        active = processes.time < signatures.max(axis=1)[processes.bag]
        leaves.append(processes.only(active & (processes.width == 1)))
        processes = _split_processes(processes.only(active & (processes.width > 1)))

    # Advance single-level processes in batches of doubling size until their arrival times
    # reach the maximum of the bag's signature.
    bag, *_, seed, time = map(np.concatenate, zip(*leaves))
    num_drawn = 1
    while len(bag):
        points = mix64(
            seed
            + np.arange(num_drawn, 2 * num_drawn, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
        )
        times = time + np.cumsum(_exponential_waiting_time(points), axis=0)
        update_signatures(bag, points, times)
        active = np.flatnonzero(times[-1] < signatures.max(axis=1)[bag])
        bag, seed, time, num_drawn = (
            bag[active],
            seed[active],
            times[-1][active],
            2 * num_drawn,
        )


def weighted_jaccard(left: Bag, right: Bag) -> float:
    """Return the exact weighted Jaccard similarity of two bags, or 1 if both are empty.

    Hashes must be sorted in ascending order.
    """
    (left_hashes, left_counts), (right_hashes, right_counts) = left, right
    if not len(left_hashes) or not len(right_hashes):
        return float(len(left_hashes) == len(right_hashes))
    idx = np.minimum(right_hashes.searchsorted(left_hashes), len(right_hashes) - 1)
    intersection = np.minimum(left_counts, right_counts[idx])[
        right_hashes[idx] == left_hashes
    ].sum()
    return intersection / (left_counts.sum() + right_counts.sum() - intersection)

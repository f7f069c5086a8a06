"""The generalised pigeonhole principle for Hamming search (Qin et al., ICDE 2018).

Split the 64 bits into m parts with thresholds t1..tm of -1 or more. If these sum to d - m + 1,
two fingerprints within distance d are within ti in at least one part i. Any such allocation is
valid, so each query picks the one with the lowest estimated cost. A part with -1 isn't probed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np

N_BITS = 64

# Candidate counts are estimated from exact histograms of slices of at most this many bits.
SLICE_BITS = 11

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 64

PROBES_PER_BATCH = 1 << 19

BitPositions = tuple[int, ...]


def to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant first."""
    octets = np.ascontiguousarray(fingerprints).view(np.uint8).reshape(-1, 8)
    return np.unpackbits(octets, axis=1, bitorder="little")


def project_bits(bits: np.ndarray, positions: BitPositions) -> np.ndarray:
    """Pack the bits at ``positions`` into one integer for each row of a bit matrix."""
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def choose_n_parts(n_rows: int, max_distance: int) -> int:
    """Return the number of parts that minimises the cost for ``n_rows`` uniform fingerprints.

    Fewer, wider parts need more probes but produce fewer false positives. The count is capped so
    that the thresholds always have enough slack to shift away from a skewed part.
    """

    def estimate_cost(n_parts: int) -> float:
        width = N_BITS // n_parts
        budgets = np.array_split(range(max_distance + 1), n_parts)
        n_probes = sum(
            math.comb(width, d) for budget in budgets for d in range(len(budget))
        )
        return n_probes * (PROBE_COST + n_rows / 2**width)

    return min(range(2, max(max_distance // 2, 1) + 2), key=estimate_cost)


def group_bits(
    pair_counts: np.ndarray, n_rows: int, n_parts: int
) -> list[BitPositions]:
    """Greedily group the most correlated bits into parts of near-equal width.

    ``pair_counts[i, j]`` counts the rows that have both bits set. Concentrating the skew in a few
    parts lets a query skip those in which its value is frequent.
    """
    means = np.diag(pair_counts) / n_rows
    stds = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(pair_counts / n_rows - np.outer(means, means)) / np.outer(
        stds, stds
    )
    unassigned, parts = list(range(N_BITS)), []
    for width in map(len, np.array_split(unassigned, n_parts)):
        part = []
        while len(part) < width:
            scores = correlation[np.ix_(unassigned, part or unassigned)].sum(axis=1)
            part.append(unassigned.pop(int(scores.argmax())))
        parts.append(tuple(part))
    return parts


def split_into_slices(part: BitPositions) -> list[BitPositions]:
    """Split a part into slices that are narrow enough for a histogram."""
    return [
        part[start : start + SLICE_BITS] for start in range(0, len(part), SLICE_BITS)
    ]


def slice_histograms(fingerprints: np.ndarray, parts: list[BitPositions]) -> np.ndarray:
    """Return a histogram of the fingerprints' values for each slice of each part."""
    bits = to_bit_matrix(fingerprints)
    values = (
        project_bits(bits, slice_)
        for part in parts
        for slice_ in split_into_slices(part)
    )
    return np.array([np.bincount(value, minlength=1 << SLICE_BITS) for value in values])


def allocate_thresholds(costs: np.ndarray, n_units: int) -> np.ndarray:
    """Find each query's minimum-cost allocation of ``n_units`` by dynamic programming.

    ``costs[part, u, query]`` is the cost of assigning u units (threshold u - 1) to a part. The
    result holds the allocated units, indexed by part and query.
    """
    n_parts, n_choices, n_queries = costs.shape
    min_costs = np.full((n_units + 1, n_queries), np.inf)
    min_costs[0] = 0
    choices = []
    for part_costs in costs:
        choice_costs = np.full((n_choices, *min_costs.shape), np.inf)
        for units in range(min(n_choices, n_units + 1)):
            choice_costs[units, units:] = (
                min_costs[: n_units + 1 - units] + part_costs[units]
            )
        min_costs = choice_costs.min(axis=0)
        choices.append(choice_costs.argmin(axis=0))

    allocation = np.empty((n_parts, n_queries), np.int64)
    remaining = np.full(n_queries, n_units)
    for part in reversed(range(n_parts)):
        allocation[part] = choices[part][remaining, np.arange(n_queries)]
        remaining -= allocation[part]
    return allocation


@dataclass(frozen=True)
class ProbePlan:
    """The ``parts`` of an index, and the ``histograms`` of their slices over all its entries."""

    parts: list[BitPositions]
    histograms: np.ndarray
    max_distance: int

    def buckets(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return bucket ids by part and fingerprint, each encoding the part's value and index."""
        bits = to_bit_matrix(fingerprints)
        return np.array(
            [
                self._bucket(project_bits(bits, part), i)
                for i, part in enumerate(self.parts)
            ]
        )

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return thresholds by part and query, minimising expected probe and verification cost."""
        n_units = self.max_distance + 1
        n_radii = math.ceil(n_units / len(self.parts)) + 1
        bits = to_bit_matrix(fingerprints)
        histograms = iter(self.histograms)
        costs = np.zeros((len(self.parts), n_radii + 1, len(fingerprints)))
        for part, part_costs in zip(self.parts, costs):
            # Estimate the entry count at each distance in this part, assuming independent slices.
            entry_counts = np.zeros((n_radii, len(fingerprints)))
            entry_counts[0] = self.histograms[0].sum()
            for slice_ in split_into_slices(part):
                fractions = _compute_distance_distribution(next(histograms), n_radii)[
                    :, project_bits(bits, slice_)
                ]
                entry_counts = np.array(
                    [
                        (entry_counts[: d + 1] * fractions[d::-1]).sum(axis=0)
                        for d in range(n_radii)
                    ]
                )
            n_probes = np.array(
                [[math.comb(len(part), d)] for d in range(n_radii)], float
            )
            part_costs[1:] = np.cumsum(entry_counts + PROBE_COST * n_probes, axis=0)
        return allocate_thresholds(costs, n_units) - 1

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of bucket ids to probe, paired with their query fingerprints."""
        bits = to_bit_matrix(fingerprints)
        for index, (part, thresholds) in enumerate(
            zip(self.parts, self.thresholds(fingerprints))
        ):
            values = project_bits(bits, part)
            for radius in np.unique(thresholds[thresholds >= 0]).tolist():
                masks = _generate_flip_masks(len(part), radius)
                rows = np.flatnonzero(thresholds == radius)
                n_batches = min(
                    math.ceil(len(rows) * len(masks) / PROBES_PER_BATCH), len(rows)
                )
                for batch_rows in np.array_split(rows, n_batches):
                    bucket_ids = self._bucket(
                        (values[batch_rows, None] ^ masks).ravel(), index
                    )
                    yield bucket_ids, np.repeat(fingerprints[batch_rows], len(masks))

    def _bucket(self, values: np.ndarray, part_index: int) -> np.ndarray:
        return values * len(self.parts) + part_index


def _compute_distance_distribution(histogram: np.ndarray, n_radii: int) -> np.ndarray:
    """Return the fraction of entries at each exact Hamming distance from each slice value."""
    fractions = np.zeros((n_radii, len(histogram)))
    fractions[0] = histogram / histogram.sum()
    for bit in range(SLICE_BITS):
        fractions[1:] += fractions[:-1, np.arange(len(histogram)) ^ (1 << bit)]
    return fractions


@cache
def _generate_flip_masks(width: int, radius: int) -> np.ndarray:
    """Return all masks of ``width`` bits with at most ``radius`` bits set."""
    bit_masks = [1 << bit for bit in range(width)]
    return np.array(
        [sum(combo) for n in range(radius + 1) for combo in combinations(bit_masks, n)]
    )

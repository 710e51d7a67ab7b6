"""Hamming distance self-join on 64-bit fingerprints, using the generalised pigeonhole principle (Qin et al. 2018).

The bits are split into m partitions, with thresholds of at least -1 that sum to d - m + 1. Two fingerprints within
Hamming distance d are then within the threshold in at least one partition. Any such allocation finds every pair, so
each fingerprint uses the one with the fewest estimated candidates: it can skip a partition where it falls in a hot
bucket and search a wider radius in another. Estimates affect only performance, never the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelwright.functions.frames import aggregate
from panelwright.functions.joins import CountedCheckpoint

FINGERPRINT_BITS = 64
LANE_ROWS = 1024
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 20

_NUM_HISTOGRAM_CELLS = 2**16
# A bucket's histogram cell is the XOR of one code per set bit, so flipping a bit XORs the cell with that bit's code.
_CELL_CODES = (
    np.random.default_rng(0).permutation(_NUM_HISTOGRAM_CELLS - 1)[:FINGERPRINT_BITS]
    + 1
)
_ROWS_PER_BATCH = 2**18
_PROBE_SCHEMA = "part int, bucket bigint, lane bigint, fingerprint bigint"


@dataclass(frozen=True)
class BitPartition:
    """A subset of fingerprint bits, with two lookup tables indexed by a bucket's histogram cell.

    ``costs[t + 1]`` estimates the cost of searching at threshold t. Each bucket is split into ``2 ** lane_bits``
    sub-buckets (lanes).
    """

    bits: list[int]
    costs: np.ndarray
    lane_bits: np.ndarray


def find_pairs_within_distance(
    fingerprints: DataFrame,
    max_distance: int,
    num_partitions: int | None = None,
    lane_rows: int = LANE_ROWS,
) -> DataFrame:
    """Return all distinct ``fingerprint`` pairs (``one`` > ``other``) within Hamming distance ``max_distance``.

    Fingerprints are deduplicated first, so the number of pairs per fingerprint is bounded by the distance alone.
    ``num_partitions`` defaults to the bit partition count with the lowest estimated cost. Buckets with more than
    about ``lane_rows`` fingerprints are split across tasks, never truncated.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"The distance must be between 0 and {FINGERPRINT_BITS - 1} bits."
        )
    distinct_fingerprints = CountedCheckpoint(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    num_partitions = num_partitions or choose_bit_partition_count(
        distinct_fingerprints.counts["rows"], max_distance
    )
    # The broadcast plan holds a few tables of 65,536 cells per bit partition, regardless of data size.
    plan = fingerprints.sparkSession.sparkContext.broadcast(
        [
            vars(partition)
            for partition in plan_partitions(
                distinct_fingerprints, num_partitions, max_distance, lane_rows
            )
        ]
    )

    def generate_index_rows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for values in _iter_uint64_fingerprints(batches):
            for partition_id, fields in enumerate(plan.value):
                yield from _generate_probes(
                    values, partition_id, BitPartition(**fields), flips=0, slack=0
                )

    def generate_probe_rows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partitions = [BitPartition(**fields) for fields in plan.value]
        for values in _iter_uint64_fingerprints(batches):
            thresholds = allocate_thresholds(
                [
                    partition.costs[:, _hash_to_cells(values, partition.bits)]
                    for partition in partitions
                ]
            )
            for partition_id, partition in enumerate(partitions):
                for flips in range(thresholds[partition_id].max() + 1):
                    yield from _generate_probes(
                        values[thresholds[partition_id] >= flips],
                        partition_id,
                        partition,
                        flips,
                        max_distance - flips,
                    )

    probe_rows = distinct_fingerprints.rows.mapInArrow(
        generate_probe_rows, _PROBE_SCHEMA
    ).withColumnRenamed("fingerprint", "one")
    index_rows = distinct_fingerprints.rows.mapInArrow(
        generate_index_rows, _PROBE_SCHEMA
    ).withColumnRenamed("fingerprint", "other")
    candidates = probe_rows.join(
        index_rows.hint("merge"), ["part", "bucket", "lane"]
    ).select("one", "other")
    return candidates.filter(
        f"one > other AND bit_count(one ^ other) <= {max_distance}"
    ).distinct()


def choose_bit_partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the bit partition count with the lowest estimated cost.

    More partitions need fewer probes but have larger buckets, so larger corpora favour fewer partitions.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = FINGERPRINT_BITS // num_partitions
        radii = (
            len(chunk)
            for chunk in np.array_split(range(max_distance + 1), num_partitions)
        )
        num_probes = sum(
            comb(width, flips) for radius in radii for flips in range(radius)
        )
        return num_probes * (PROBE_COST + num_fingerprints / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def plan_partitions(
    distinct_fingerprints: CountedCheckpoint,
    num_partitions: int,
    max_distance: int,
    lane_rows: int,
) -> list[BitPartition]:
    """Partition the bits and estimate bucket sizes from two fixed-size aggregates over all fingerprints."""
    total = distinct_fingerprints.counts["rows"]
    joint_probs = _count_bit_pairs(distinct_fingerprints.rows) / max(total, 1)
    bit_groups = group_correlated_bits(joint_probs, num_partitions)
    bit_probs = np.diag(joint_probs)
    match_probs = bit_probs**2 + (1 - bit_probs) ** 2
    partitions = []
    for bits, histogram in zip(
        bit_groups, _build_cell_histograms(distinct_fingerprints.rows, bit_groups)
    ):
        # Many buckets share a cell, so only the excess over mean + 4 standard deviations counts as a hot bucket.
        excess_counts = np.maximum(
            histogram
            - total / _NUM_HISTOGRAM_CELLS
            - 4 * np.sqrt(total / _NUM_HISTOGRAM_CELLS),
            0,
        )
        cost_per_probe = PROBE_COST + total * match_probs[bits].prod()
        cost_by_distance = np.zeros((max_distance + 1, _NUM_HISTOGRAM_CELLS))
        cost_by_distance[0] = excess_counts + cost_per_probe
        for bit in bits:
            cost_by_distance[1:] += cost_by_distance[:-1][
                :, np.arange(_NUM_HISTOGRAM_CELLS) ^ _CELL_CODES[bit]
            ]
        costs = np.vstack(
            [np.zeros(_NUM_HISTOGRAM_CELLS), cost_by_distance.cumsum(axis=0)]
        ).astype(np.float32)
        lane_bits = np.minimum(
            np.ceil(np.log2(np.maximum(excess_counts / lane_rows, 1))),
            FINGERPRINT_BITS - len(bits),
        )
        partitions.append(BitPartition(bits, costs, lane_bits.astype(np.int8)))
    return partitions


def group_correlated_bits(
    joint_probs: np.ndarray, num_partitions: int
) -> list[list[int]]:
    """Greedily build equal-width partitions, each time adding the bit most correlated with the current group.

    ``joint_probs[i, j]`` is the fraction of fingerprints with both bits set. Grouping correlated bits concentrates
    redundancy in a few partitions that searches can skip, and keeps the others selective.
    """
    bit_probs = np.diag(joint_probs)
    std_products = np.sqrt(
        np.outer(bit_probs * (1 - bit_probs), bit_probs * (1 - bit_probs))
    )
    covariance = np.abs(joint_probs - np.outer(bit_probs, bit_probs))
    is_constant = np.diag(std_products) == 0
    correlation = np.divide(
        covariance,
        std_products,
        out=np.outer(is_constant, is_constant).astype(float),
        where=std_products > 0,
    )
    remaining_bits = list(range(FINGERPRINT_BITS))
    groups = []
    for chunk in np.array_split(range(FINGERPRINT_BITS), num_partitions):
        group: list[int] = []
        for _ in chunk:
            group.append(
                remaining_bits.pop(
                    int(
                        correlation[np.ix_(remaining_bits, group or remaining_bits)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost valid thresholds per partition and fingerprint, using dynamic programming.

    ``costs[p][u, f]`` is the cost for fingerprint f of allocating u units (threshold u - 1) to partition p.
    A valid allocation sums to a budget of the distance plus one, which is the last row index of each table.
    """
    budget = len(costs[0]) - 1
    fingerprint_indices = np.arange(costs[0].shape[1])
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: units + 1] + min_costs[units::-1] for units in range(budget + 1)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining_budget = np.full(len(fingerprint_indices), budget)
    allocation = []
    for choice in reversed(choices):
        allocation.append(choice[remaining_budget, fingerprint_indices])
        remaining_budget = remaining_budget - allocation[-1]
    return np.array([remaining_budget, *reversed(allocation)]) - 1


def _generate_probes(
    values: np.ndarray,
    partition_id: int,
    partition: BitPartition,
    flips: int,
    slack: int,
) -> Iterator[pa.RecordBatch]:
    """Yield probe rows for the buckets exactly ``flips`` bits away and their lanes within ``slack`` bits.

    A lane id consists of parities of the bits outside the partition, with each bit contributing to one parity.
    If two fingerprints differ in at most ``slack`` of those bits, their lane ids also differ in at most ``slack``
    bits. The larger the bucket, the smaller the fraction of it that a probe is compared against.
    """
    outside_bits = [bit for bit in range(FINGERPRINT_BITS) if bit not in partition.bits]
    partition_mask = np.uint64(sum(1 << bit for bit in partition.bits))
    for row_indices, buckets in _enumerate_bit_flips(
        values & partition_mask, partition.bits, flips
    ):
        probe_values = values[row_indices]
        lane_bits = partition.lane_bits[_hash_to_cells(buckets, partition.bits)]
        for width in np.unique(lane_bits).tolist():
            selected = np.flatnonzero(lane_bits == width)
            parity_codes = {
                bit: 1 << position % width
                for position, bit in enumerate(outside_bits)
                if width
            }
            base_lanes = _xor_fold(probe_values[selected], parity_codes).astype(
                np.uint64
            )
            for distance in range(min(slack, width) + 1):
                for probe_indices, lanes in _enumerate_bit_flips(
                    base_lanes, range(width), distance
                ):
                    columns = (
                        buckets[selected[probe_indices]],
                        lanes,
                        probe_values[selected[probe_indices]],
                    )
                    arrays = [
                        np.full(len(lanes), partition_id, np.int32),
                        *(column.view(np.int64) for column in columns),
                    ]
                    yield pa.record_batch(
                        arrays, ["part", "bucket", "lane", "fingerprint"]
                    )


def _enumerate_bit_flips(
    values: np.ndarray, bits: Iterable[int], flips: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (source indices, flipped values) for every way to flip ``flips`` of the ``bits``."""
    masks = np.array(
        [
            sum(1 << bit for bit in flipped_bits)
            for flipped_bits in combinations(bits, flips)
        ],
        np.uint64,
    )
    for start in range(0, len(values) * len(masks), _ROWS_PER_BATCH):
        row_indices, mask_indices = np.divmod(
            np.arange(start, min(start + _ROWS_PER_BATCH, len(values) * len(masks))),
            len(masks),
        )
        yield row_indices, values[row_indices] ^ masks[mask_indices]


def _xor_fold(values: np.ndarray, codes: dict[int, int]) -> np.ndarray:
    """Return the XOR of the codes for each value's set bits."""
    folded = np.zeros(len(values), np.int64)
    for bit, code in codes.items():
        folded ^= (values.view(np.int64) >> bit & 1) * code
    return folded


def _hash_to_cells(values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return _xor_fold(values, {bit: _CELL_CODES[bit] for bit in bits})


def _iter_uint64_fingerprints(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    return (
        batch["fingerprint"].to_numpy().view(np.uint64)
        for batch in batches
        if len(batch)
    )


def _count_bit_pairs(fingerprints: DataFrame) -> np.ndarray:
    """Return the co-occurrence matrix: for each pair of bits, the number of fingerprints with both set."""

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
        for values in _iter_uint64_fingerprints(batches):
            bits = (
                values[:, None] >> np.arange(FINGERPRINT_BITS, dtype=np.uint64) & 1
            ).astype(float)
            counts += bits.T @ bits
        yield pa.record_batch(
            {"bit": np.arange(FINGERPRINT_BITS), "counts": list(counts)}
        )

    partial_counts = fingerprints.mapInArrow(
        compute_partial_counts, "bit bigint, counts array<double>"
    )
    totals = aggregate(
        partial_counts,
        ["bit"],
        f"array({', '.join(f'sum(counts[{bit}])' for bit in range(FINGERPRINT_BITS))})",
    )
    counts = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
    for bit, row in totals.collect():
        counts[bit] = row
    return counts


def _build_cell_histograms(
    fingerprints: DataFrame, bit_groups: Sequence[Sequence[int]]
) -> np.ndarray:
    """Count the fingerprints per histogram cell for each bit group."""

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(bit_groups), _NUM_HISTOGRAM_CELLS), np.int64)
        for values in _iter_uint64_fingerprints(batches):
            counts += [
                np.bincount(
                    _hash_to_cells(values, bits), minlength=_NUM_HISTOGRAM_CELLS
                )
                for bits in bit_groups
            ]
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = aggregate(
        fingerprints.mapInArrow(compute_partial_counts, "cell bigint, n bigint"),
        ["cell"],
        "sum(n) AS n",
    ).toArrow()
    counts = np.zeros((len(bit_groups), _NUM_HISTOGRAM_CELLS))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts

"""Hamming distance similarity search over 64-bit fingerprints, using the generalised pigeonhole principle.

Based on Qin et al., "GPH: Similarity Search in Hamming Space" (2018). Split the bits into m partitions and assign
any thresholds of -1 or more that sum to `max_distance - m + 1`. Two fingerprints within `max_distance` are then
within the threshold of at least one partition. Thresholds are chosen per fingerprint to minimise its estimated
candidate count, so it can skip probing a hot bucket. Estimates affect only the cost, never the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.joins import skew_aware_join
from stewardlens.llm.batches import (
    chunk_by_size,
    concat_ranges,
    run_offsets,
    rebatch_by_key,
)
from stewardlens.llm.sums import sum_over_partitions

BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50
# Candidate counts are estimated from exact histograms over at most this many bits.
HISTOGRAM_BITS = 13
# Hot buckets are verified in tiles of about this many index entries by this many probes.
TILE_SIZE = 512
# Maximum number of probes or candidate pairs that a task holds in memory at once.
WORKING_ROWS = 1 << 19


def hamming_ball_size(width: int, radius: int) -> int:
    """Return the number of `width`-bit values within Hamming distance `radius` of a given value."""
    return sum(comb(width, distance) for distance in range(radius + 1))


def choose_partition_count(count: int, max_distance: int) -> int:
    """Return the cheapest bit partition count for `count` uniform fingerprints. Larger inputs get fewer partitions."""

    def estimate_cost(num_parts: int) -> float:
        width = BITS // num_parts
        num_probes = sum(
            hamming_ball_size(width, len(units) - 1)
            for units in np.array_split(range(max_distance + 1), num_parts)
        )
        return (num_parts + num_probes) * PROBE_COST + num_probes * count / 2 ** (
            BITS / num_parts
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(correlation: np.ndarray, num_parts: int) -> list[list[int]]:
    """Split the bits into equal-width partitions, greedily adding the bit most correlated with each partition."""
    abs_corr = np.abs(correlation) * (1 - np.eye(BITS))
    unassigned, partitions = list(range(BITS)), []
    for width in map(len, np.array_split(unassigned, num_parts)):
        bits = []
        while len(bits) < width:
            bits.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, bits or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds by dynamic programming, with shape (partitions, fingerprints).

    `costs[partition, threshold + 1, fingerprint]` covers thresholds from -1 to the maximum distance.
    """
    num_parts, num_thresholds, count = costs.shape
    min_costs, backpointers = costs[0], []
    for part_costs in costs[1:]:
        options = [
            part_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(num_thresholds)
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    allocation = np.empty((num_parts, count), int)
    remaining = np.full(count, num_thresholds - 1)
    for part in range(num_parts - 1, 0, -1):
        allocation[part] = backpointers[part - 1][remaining, np.arange(count)]
        remaining = remaining - allocation[part]
    allocation[0] = remaining
    return allocation - 1


def _build_bit_mask(bits) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def _project_bits(values: np.ndarray, bits: list[int]) -> np.ndarray:
    return sum(
        (values >> bit & 1) << position for position, bit in enumerate(bits)
    ).astype(np.int64)


def _chunk_bits(bits: list[int]) -> list[list[int]]:
    return [
        bits[start : start + HISTOGRAM_BITS]
        for start in range(0, len(bits), HISTOGRAM_BITS)
    ]


def _unsigned_fingerprints(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _compute_distance_histograms(
    frequencies: np.ndarray, max_distance: int
) -> np.ndarray:
    """Convert relative frequencies into the fraction of fingerprints at each exact distance from each value."""
    table = np.zeros((max_distance + 1, len(frequencies)), np.float32)
    values = np.arange(len(frequencies))
    table[0] = frequencies
    for bit in range(HISTOGRAM_BITS):
        table[1:] += table[:-1, values ^ 1 << bit]
    return table


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and per-chunk tables for estimating candidate counts. Its size does not grow with the data."""

    count: int
    max_distance: int
    partitions: list[list[int]]
    tables: list[list[np.ndarray]]

    def costs(self, values: np.ndarray, part: int) -> np.ndarray:
        """Estimate each threshold's cost per fingerprint in one partition, assuming its bit chunks are independent."""
        bits = self.partitions[part]
        distances = range(self.max_distance + 1)
        chunk_tables = zip(_chunk_bits(bits), self.tables[part])
        pmf, *other_pmfs = (
            table[:, _project_bits(values, chunk)] for chunk, table in chunk_tables
        )
        for other_pmf in other_pmfs:
            pmf = np.array(
                [
                    (pmf[: distance + 1] * other_pmf[distance::-1]).sum(axis=0)
                    for distance in distances
                ]
            )
        probe_counts = np.array(
            [[hamming_ball_size(len(bits), distance)] for distance in distances], float
        )
        return np.vstack(
            [
                np.zeros(len(values)),
                self.count * pmf.cumsum(axis=0) + PROBE_COST * probe_counts,
            ]
        )

    def signatures(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one index entry per fingerprint and partition, plus a probe for each bucket within its threshold."""

        def emit_rows(
            values: np.ndarray, part: int, flip_masks: list[np.uint64], is_probe: bool
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_by_size(
                np.full(len(values), len(flip_masks)), WORKING_ROWS
            ):
                buckets = (
                    (values[chunk, None] & _build_bit_mask(self.partitions[part]))
                    ^ np.array(flip_masks)
                ).ravel()
                columns = {
                    "part": np.full(len(buckets), part, np.int8),
                    "bucket": buckets.view(np.int64),
                    "probe": np.full(len(buckets), is_probe),
                    "fingerprint": np.repeat(values[chunk], len(flip_masks)).view(
                        np.int64
                    ),
                }
                yield pa.record_batch(columns)

        for values in map(_unsigned_fingerprints, batches):
            costs = np.array(
                [self.costs(values, part) for part in range(len(self.partitions))]
            )
            for part, thresholds in enumerate(allocate_thresholds(costs)):
                yield from emit_rows(values, part, [_build_bit_mask([])], False)
                flip_masks = []
                for threshold in range(thresholds.max(initial=-1) + 1):
                    flip_masks += map(
                        _build_bit_mask, combinations(self.partitions[part], threshold)
                    )
                    yield from emit_rows(
                        values[thresholds == threshold], part, flip_masks, True
                    )


def plan_search(
    fingerprints: DataFrame, count: int, max_distance: int, num_parts: int
) -> SearchPlan:
    """Build a search plan from the bit correlations and partition histograms of all `count` fingerprints."""

    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        bits = (
            _unsigned_fingerprints(batch)[:, None] >> np.arange(BITS, dtype=np.uint64)
            & 1
        ).astype(float)
        return bits.T @ bits

    joint_probs = sum_over_partitions(
        fingerprints, partial(map, count_cooccurrences), (BITS, BITS)
    ) / max(count, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stds = np.sqrt(covariance.diagonal()) + 1e-9
    partitions = group_correlated_bits(covariance / np.outer(stds, stds), num_parts)
    chunks = [chunk for bits in partitions for chunk in _chunk_bits(bits)]

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        projections = (
            _project_bits(_unsigned_fingerprints(batch), chunk) for chunk in chunks
        )
        return np.array(
            [
                np.bincount(values, minlength=1 << HISTOGRAM_BITS)
                for values in projections
            ]
        )

    counts = sum_over_partitions(
        fingerprints,
        partial(map, compute_histograms),
        (len(chunks), 1 << HISTOGRAM_BITS),
    )
    tables = (
        _compute_distance_histograms(histogram / max(count, 1), max_distance)
        for histogram in counts
    )
    return SearchPlan(
        count,
        max_distance,
        partitions,
        [[next(tables) for _ in _chunk_bits(bits)] for bits in partitions],
    )


def _assign_tiles(signatures: DataFrame, tile_side: int) -> DataFrame:
    """Salt each bucket into a grid of entries (rows) by probes (columns), so each pair lands in one small tile."""
    grid_sizes = signatures.groupBy("part", "bucket").agg(
        F.expr(f"count_if(NOT probe) DIV {tile_side} + 1 AS height"),
        F.expr(f"count_if(probe) DIV {tile_side} + 1 AS width"),
    )
    joined = skew_aware_join(
        signatures,
        grid_sizes.filter("height > 1 OR width > 1"),
        ["part", "bucket"],
        "left",
    )
    salted = joined.fillna({"height": 1, "width": 1}).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), IF(probe, width, height)) AS own",
        "explode(sequence(0, IF(probe, height, width) - 1)) AS other",
    )
    tile_expr = (
        "xxhash64(part, bucket, IF(probe, other, own), IF(probe, own, other)) AS tile"
    )
    return salted.selectExpr(tile_expr, "probe", "fingerprint")


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each (left, right) pair in place, in a union-find forest with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's probes with its index entries and yield a spanning forest of the matching pairs."""
    for tiles in rebatch_by_key(batches, "tile"):
        values = _unsigned_fingerprints(tiles)
        is_probe = tiles["probe"].to_numpy()
        offsets = run_offsets(tiles["tile"].to_numpy())
        probes = np.flatnonzero(is_probe)
        tile_indices = np.searchsorted(offsets, probes, "right") - 1
        starts = offsets[tile_indices]
        entry_counts = np.add.reduceat(~is_probe, offsets[:-1], dtype=int)[tile_indices]
        nodes, node_ids = np.unique(values.view(np.int64), return_inverse=True)
        roots = np.arange(len(nodes))
        for chunk in chunk_by_size(entry_counts, WORKING_ROWS):
            left = np.repeat(probes[chunk], entry_counts[chunk])
            right = concat_ranges(starts[chunk], entry_counts[chunk])
            # Each fingerprint finds all of its neighbours, so only the edges to smaller fingerprints are needed.
            is_match = (
                np.bitwise_count(values[left] ^ values[right]) <= max_distance
            ) & (node_ids[left] > node_ids[right])
            _union_sets(roots, node_ids[left[is_match]], node_ids[right[is_match]])
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"source": nodes[non_roots], "target": nodes[roots[non_roots]]}
        )


def find_spanning_edges(
    fingerprints: DataFrame,
    count: int,
    max_distance: int,
    num_parts: int | None = None,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (`source`, `target`) with the same connected components as all pairs within `max_distance`.

    `fingerprints` holds `count` distinct values of `fingerprint` and is read several times. The full set of pairs
    is never materialized, so a dense cluster of near duplicates produces few edges.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    plan = plan_search(
        fingerprints,
        count,
        max_distance,
        num_parts or choose_partition_count(count, max_distance),
    )
    signatures = fingerprints.mapInArrow(
        plan.signatures, "part byte, bucket long, probe boolean, fingerprint long"
    )
    tiles = (
        _assign_tiles(signatures, tile_side)
        .repartition("tile")
        .sortWithinPartitions("tile", "probe")
    )
    return tiles.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance),
        "source long, target long",
    )

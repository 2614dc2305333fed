import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from stewardlens.llm import hamming, plans, simhash
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    read_parquet_rows,
    with_changed_words,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes: list[int], edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def brute_force_components(
    fingerprints: list[int], max_distance: int
) -> dict[int, frozenset]:
    return find_connected_components(
        fingerprints,
        (
            pair
            for pair in product(fingerprints, fingerprints)
            if (pair[0] ^ pair[1]).bit_count() <= max_distance
        ),
    )


def expected_groups(rows) -> Counter:
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = brute_force_components(fingerprints, 4)
    min_doc_ids = {}
    for doc_id, value in sorted(
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ):
        min_doc_ids.setdefault(components[value], doc_id)
    return Counter(
        (doc_id, f"{value:016x}", min_doc_ids.get(components[value]))
        for (doc_id, _), value in zip(rows, fingerprints)
    )


def make_clustered_fingerprints() -> np.ndarray:
    """Build fingerprint chains with steps around the distance threshold, a dense cluster, and a group sharing 40 bits."""
    rng, fingerprints = np.random.default_rng(0), []
    for value in rng.integers(2**64, size=60, dtype=np.uint64).tolist():
        for num_flips in rng.integers(1, 8, size=6):
            fingerprints.append(
                value := value
                ^ sum(1 << bit for bit in rng.permutation(64)[:num_flips].tolist())
            )
    fingerprints += [
        fingerprints[0] ^ sum(1 << bit for bit in rng.permutation(64)[:3].tolist())
        for _ in range(400)
    ]
    fingerprints += [
        fingerprints[1] ^ low_bits
        for low_bits in rng.integers(1 << 24, size=300).tolist()
    ]
    return np.unique(np.array(fingerprints, np.uint64))


def make_fingerprint_df(spark, fingerprints: np.ndarray):
    return spark.createDataFrame(
        pa.table({"fingerprint": fingerprints.view(np.int64)})
    ).coalesce(2)


def test_edge_case_groups_match_brute_force(odd_documents):
    assert to_multiset(simhash.near_duplicate_groups(odd_documents)) == expected_groups(
        EDGE_CASE_ROWS
    )


def test_corpus_groups_match_brute_force(spark, company):
    assert to_multiset(plans.near_duplicates(spark, company)) == expected_groups(
        read_parquet_rows(company, "documents", "doc_id", "text")
    )


@pytest.mark.parametrize(
    ("distance", "parts"), [(4, 2), (4, 3), (4, 5), (6, 4), (0, 1)]
)
def test_spanning_edges_preserve_connected_components(spark, distance, parts):
    fingerprints = make_clustered_fingerprints()
    edges = hamming.find_spanning_edges(
        make_fingerprint_df(spark, fingerprints),
        len(fingerprints),
        distance,
        parts,
        tile_side=64,
    ).collect()
    actual = find_connected_components(
        fingerprints.tolist(), ((src % 2**64, dst % 2**64) for src, dst in edges)
    )
    assert actual == brute_force_components(fingerprints.tolist(), distance)
    assert len(edges) < 10 * len(fingerprints)


def test_skewed_bit_partitions_are_not_probed(spark):
    fingerprints = np.unique(
        np.random.default_rng(0).integers(1 << 38, size=20_000, dtype=np.uint64)
    )
    plan = hamming.plan_search(
        make_fingerprint_df(spark, fingerprints), len(fingerprints), 4, 5
    )
    thresholds = hamming.allocate_thresholds(
        np.array([plan.costs(fingerprints, partition) for partition in range(5)])
    )
    constant_partitions = [
        partition for partition, bits in enumerate(plan.partitions) if min(bits) >= 38
    ]
    assert constant_partitions and (thresholds[constant_partitions] == -1).all()


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((3, 5, 50)).cumsum(axis=1)
    for row, thresholds in enumerate(hamming.allocate_thresholds(costs).T):
        valid_allocations = [
            allocation
            for allocation in product(range(5), repeat=3)
            if sum(allocation) == 4
        ]
        assert tuple(thresholds + 1) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, row].sum(),
        )


def test_correlated_bits_share_a_partition():
    bit_groups = np.arange(64) % 4
    partitions = hamming.group_correlated_bits(
        -0.9 * (bit_groups[:, None] == bit_groups), 4
    )
    assert sorted(map(sorted, partitions)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


def test_bit_partition_count_decreases_with_corpus_size():
    assert [
        hamming.choose_partition_count(count, 4) for count in (10**3, 10**8, 10**10)
    ] == [5, 3, 2]


def test_deduplication_keeps_one_full_row_per_group_and_shuffles_texts_once(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    near_duplicates = [
        (100 + seed, with_changed_words(generate_text(50, 2000), 1, seed))
        for seed in range(20)
    ]
    docs = documents(spark, EDGE_CASE_ROWS + near_duplicates)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert (
        get_physical_plan(deduplicated_df)
        .partition("LocalTableScan")[0]
        .count("Exchange")
        == 1
    )
    expected = [1, 3, 6, 7, 8, 9, 10, 10, None, -(2**63), 2**63 - 1, 100]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input_returns_no_groups(no_documents):
    assert simhash.near_duplicate_groups(no_documents).isEmpty()

"""Test the lineage graph reports against brute-force results on topologies that stress iterative algorithms."""

from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise, product
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest

from stewardlens.functions.times import DAY, HOUR
from stewardlens.graph import ancestry
from stewardlens.operators import dependencies
from stewardlens.sources import scratch
from stewardlens.sources.relations import CATALOG_TABLES, SCHEMA_TAGS, TABLE_LINEAGE
from tests.comparing import assert_rows
from tests.rows import NOW, make_lineage_row, listed, make_schema_tag


def _make_table_names(schema: str, count: int) -> list[str]:
    return [f"main.{schema}.t{i:03}" for i in range(count)]


def _build_cyclic_graph() -> set[tuple[str, str]]:
    rng = Random(0)
    ring = _make_table_names("ring", 40)
    mesh = _make_table_names("mesh", 50)
    linked_cycles = _make_table_names("beads", 12)
    layers = _make_table_names("layers", 18)
    return {
        *pairwise(_make_table_names("chain", 150)),
        *pairwise(["main.into.ring", *ring, ring[0], "main.after.ring"]),
        *(tuple(rng.sample(mesh, 2)) for _ in range(70)),
        *pairwise([*_make_table_names("closed", 7), "main.closed.t000"]),
        *pairwise(["main.closed.t003", *_make_table_names("below_closed", 20)]),
        *pairwise(linked_cycles),
        *zip(linked_cycles[1::3], linked_cycles[::3], strict=True),
        *(
            edge
            for offset in range(0, 15, 3)
            for edge in product(
                layers[offset : offset + 3], layers[offset + 3 : offset + 6]
            )
        ),
        (layers[0], layers[-1]),
        *product(_make_table_names("spoke_in", 15), ["main.hub.～"]),
        *product(["main.hub.～", "main.hub.😀"], _make_table_names("spoke_out", 15)),
        *product([*mesh[:12], "main.spoke_out.t000"], ["main.mesh.hub"]),
        *product(["main.mesh.hub"], mesh[8:22]),
    }


RESTRICTED_VAULT = make_schema_tag("vault", "restricted", kind="sensitivity")
EDGES = _build_cyclic_graph()
NODES = sorted({name for edge in EDGES for name in edge})
PREDECESSORS = {
    node: [source for source, target in EDGES if target == node] for node in NODES
}


def _compute_distances(edges) -> dict[str, dict[str, int]]:
    successors = defaultdict(list)
    for source, target in edges:
        successors[source].append(target)
    distances = {}
    for origin in NODES:
        hops, queue = {origin: 0}, [origin]
        for node in queue:
            unvisited = [target for target in successors[node] if target not in hops]
            hops |= dict.fromkeys(unvisited, hops[node] + 1)
            queue += unvisited
        distances[origin] = hops
    return distances


HOPS = _compute_distances(EDGES)
STRONGLY_CONNECTED_COMPONENTS = {
    node: [other for other in HOPS[node] if node in HOPS[other]] for node in NODES
}


@pytest.fixture
def log(table):
    ignored_rows = [
        make_lineage_row("main.self.fed", "main.self.fed"),
        make_lineage_row(NODES[0], NODES[0]),
        make_lineage_row("read", None),
        make_lineage_row(None, "load"),
    ]
    return table(
        TABLE_LINEAGE,
        *ignored_rows,
        *[make_lineage_row(*edge) for edge in sorted(EDGES)] * 2,
    )


def test_downstream_impact(table, log):
    stale_nodes = NODES[::7]
    tables_df = table(
        CATALOG_TABLES,
        *(listed(node, NOW - DAY if node in stale_nodes else NOW) for node in NODES),
    )
    expected = [
        (origin, node, hops)
        for origin in stale_nodes
        for node, hops in HOPS[origin].items()
        if hops
    ]
    assert_rows(dependencies.lineage_downstream_impact(log, tables_df, NOW), expected)


@pytest.mark.parametrize("hub_targets", [ancestry.HUB_TARGETS, 2])
def test_root_sources(log, monkeypatch, hub_targets):
    monkeypatch.setattr(ancestry, "HUB_TARGETS", hub_targets)
    expected = []
    for node in filter(PREDECESSORS.get, NODES):
        ancestors = [
            (HOPS[other][node], other) for other in NODES if HOPS[other].get(node)
        ]
        roots = [(hops, other) for hops, other in ancestors if not PREDECESSORS[other]]
        hops, nearest_root = min(roots, default=(None, None))
        expected.append((node, len(ancestors), len(roots), nearest_root, hops))
    assert_rows(dependencies.lineage_root_sources(log), expected)


def test_rebuild_order(log):
    blocked_nodes = {
        descendant
        for node in NODES
        if len(STRONGLY_CONNECTED_COMPONENTS[node]) > 1
        for descendant in HOPS[node]
    }

    @cache
    def get_topological_level(node: str) -> int | None:
        return (
            None
            if node in blocked_nodes
            else 1 + max(map(get_topological_level, PREDECESSORS[node]), default=-1)
        )

    assert_rows(
        dependencies.lineage_rebuild_order(log),
        [
            (node, len(PREDECESSORS[node]), get_topological_level(node))
            for node in NODES
        ],
    )


def test_cycles(log):
    expected = [
        (node, min(component), len(component))
        for node, component in STRONGLY_CONNECTED_COMPONENTS.items()
        if len(component) > 1
    ]
    assert_rows(dependencies.find_lineage_cycles(log), expected)


def test_components(log):
    undirected_distances = _compute_distances(EDGES | {edge[::-1] for edge in EDGES})
    expected = [
        (node, min(component), len(component))
        for node, component in undirected_distances.items()
    ]
    assert_rows(dependencies.lineage_components(log), expected)


@pytest.mark.parametrize("iterations", [3, 20])
def test_importance_matches_pagerank(log, iterations):
    scores = dict.fromkeys(NODES, 1 / len(NODES))
    for _ in range(iterations):
        contributions = Counter()
        for node, score in scores.items():
            recipients = PREDECESSORS[node] or NODES
            contributions.update(dict.fromkeys(recipients, score / len(recipients)))
        scores = {
            node: 0.15 / len(NODES) + 0.85 * contributions[node] for node in NODES
        }
    dependent_counts = Counter(source for source, _ in EDGES)
    expected = [(node, dependent_counts[node], score) for node, score in scores.items()]
    assert_rows(dependencies.compute_table_importance(log, iterations), expected)


def test_finds_cycle_between_long_chains_in_few_iterations(table):
    chain = _make_table_names("chain", 600)
    lineage_df = table(
        TABLE_LINEAGE,
        make_lineage_row(chain[301], chain[300]),
        *(make_lineage_row(*edge) for edge in pairwise(chain)),
    )
    with patch.object(scratch, "Saved", wraps=scratch.Saved) as saved_spy:
        assert_rows(
            dependencies.find_lineage_cycles(lineage_df),
            [(chain[300], chain[300], 2), (chain[301], chain[300], 2)],
        )
    assert saved_spy.call_count <= 30


@pytest.mark.parametrize(
    "report",
    [
        dependencies.lineage_root_sources,
        dependencies.lineage_rebuild_order,
        dependencies.lineage_components,
    ],
)
def test_long_chain_takes_few_iterations(table, report):
    lineage_df = table(
        TABLE_LINEAGE,
        *(
            make_lineage_row(*edge)
            for edge in pairwise(_make_table_names("chain", 500))
        ),
    )
    with patch.object(scratch, "Saved", wraps=scratch.Saved) as saved_spy:
        assert report(lineage_df).count() >= 499
    assert saved_spy.call_count <= 12


def test_hub_in_large_cycle_avoids_all_pairs_expansion(spark, table):
    """Materializing every pair of these tables would produce ten billion rows."""
    num_spokes = 100_000
    lineage_df = spark.range(num_spokes).selectExpr(
        """stack(4, 'main.s.hub', 'spoke' || id, 'spoke' || id, 'main.s.hub', 'spoke' || id, 'leaf' || id,
                    'main.s.root', 'spoke0') AS (source_table_full_name, target_table_full_name)"""
    )
    root_sources_df = dependencies.lineage_root_sources(lineage_df)
    assert_rows(
        root_sources_df.groupBy("ancestor_count", "root_count", "nearest_root").count(),
        [
            (num_spokes + 1, 1, "main.s.root", num_spokes + 1),
            (num_spokes + 2, 1, "main.s.root", num_spokes),
        ],
    )
    impact_df = dependencies.lineage_downstream_impact(
        lineage_df, table(CATALOG_TABLES, listed("main.s.root", None)), NOW
    )
    assert_rows(
        impact_df.groupBy("hops").count(),
        [(1, 1), (2, 2), (3, num_spokes - 1), (4, num_spokes - 1)],
    )


def test_long_chain_downstream_of_large_hub_takes_few_iterations(table):
    hub_edges = [
        *product(_make_table_names("source", 1100), ["main.s.hub"]),
        *product(["main.s.hub"], _make_table_names("target", 1100)),
    ]
    lineage_df = table(
        TABLE_LINEAGE,
        *(
            make_lineage_row(*edge)
            for edge in [
                *hub_edges,
                *pairwise(["main.s.hub", *_make_table_names("chain", 500)]),
            ]
        ),
    )
    stale_tables_df = table(CATALOG_TABLES, listed("main.source.t000", None))
    with patch.object(scratch, "Saved", wraps=scratch.Saved) as saved_spy:
        impact_df = dependencies.lineage_downstream_impact(
            lineage_df, stale_tables_df, NOW
        )
        assert_rows(impact_df.selectExpr("count(*)", "max(hops)"), [(1601, 501)])
        root_sources_df = dependencies.lineage_root_sources(lineage_df).filter(
            "table_full_name = 'main.chain.t499'"
        )
        assert_rows(
            root_sources_df, [("main.chain.t499", 1600, 1100, "main.source.t000", 501)]
        )
    assert saved_spy.call_count <= 40


def test_intermediate_rows_scale_linearly_with_edges_for_many_hubs(spark):
    """Every source has a second target and every target a second source. All pairs would be eight million rows."""
    lineage_df = spark.range(50 * 400).selectExpr(
        """stack(4, 'source' || id, 'hub' || id % 50, 'hub' || id % 50, 'target' || id, 'source' || id, 'aside' || id,
                    'extra' || id, 'target' || id) AS (source_table_full_name, target_table_full_name)"""
    )
    with patch.object(scratch, "Saved", wraps=scratch.Saved) as saved_spy:
        summary_df = (
            dependencies.lineage_root_sources(lineage_df)
            .groupBy("ancestor_count", "root_count", "root_hops")
            .count()
        )
        assert_rows(
            summary_df, [(1, 1, 1, 20_000), (400, 400, 1, 50), (402, 401, 1, 20_000)]
        )
    assert (
        sum(call.args[1] for call in saved_spy.call_args_list) < 5 * lineage_df.count()
    )


def test_chain_propagation_writes_only_deltas_and_retains_one_checkpoint(spark, table):
    chain = _make_table_names("chain", 20)
    spokes = _make_table_names("spoke", 1000)
    edges = [
        ("main.vault.keys", chain[0]),
        *product(chain[:1], spokes),
        *pairwise(chain),
        (chain[-1], chain[5]),
    ]
    lineage_df = table(
        TABLE_LINEAGE,
        *(make_lineage_row(*edge, NOW + i * HOUR) for i, edge in enumerate(edges)),
    )
    scratch.release_intermediates(spark)
    with patch.object(scratch, "Saved", wraps=scratch.Saved) as saved_spy:
        exposed_df = dependencies.trace_restricted_data(
            lineage_df, table(SCHEMA_TAGS, RESTRICTED_VAULT)
        )
    assert_rows(
        exposed_df,
        [(target, NOW + i * HOUR) for i, (_, target) in enumerate(edges[:-1])],
    )
    assert sum(call.args[1] for call in saved_spy.call_args_list) < 4 * len(edges)
    assert (
        len(
            list(
                Path(spark.conf.get("spark.checkpoint.dir")).glob(
                    "stewardlens-steps-*/step-*"
                )
            )
        )
        == 1
    )


def test_restricted_data_propagates_only_forward_in_time(table):
    def at_hour(hour: int):
        return NOW + hour * HOUR

    lineage_df = table(
        TABLE_LINEAGE,
        make_lineage_row("main.vault.keys", "direct", at_hour(5)),
        make_lineage_row("main.vault.keys", "detour", at_hour(1)),
        make_lineage_row("detour", "further", at_hour(1)),
        make_lineage_row("further", "direct", at_hour(2)),
        make_lineage_row("direct", "after_shortcut", at_hour(3)),
        make_lineage_row("direct", "after_shortcut", at_hour(6)),
        make_lineage_row("direct", "copied_too_early", at_hour(1)),
        make_lineage_row("after_shortcut", "detour", at_hour(4)),
        make_lineage_row("direct", "main.vault.archive", at_hour(7)),
        make_lineage_row("main.vault.keys", None, at_hour(0)),
    )
    tags_df = table(SCHEMA_TAGS, RESTRICTED_VAULT)
    assert_rows(
        dependencies.trace_restricted_data(lineage_df, tags_df),
        [
            ("detour", at_hour(1)),
            ("further", at_hour(1)),
            ("direct", at_hour(2)),
            ("after_shortcut", at_hour(3)),
        ],
    )

"""Exact ancestor counts for every node, computed while enumerating as few ancestors as possible.

A node with one parent derives its stats from that parent, so ancestor searches start only from *chain heads*: nodes
where paths begin or merge. Each search stops at *hubs*, the nodes with a high out-degree. Hub ancestors are
enumerated once per distinct set of reached hubs and shared by all heads that reach that set.
"""

from pyspark.sql import DataFrame

from stewardlens.functions.frames import union_by_name
from stewardlens.functions.joins import blocked_join, skew_aware_join
from stewardlens.graph.basics import compute_degrees, aggregate_by, reverse_edges
from stewardlens.graph.paths import find_roots, shortest_paths
from stewardlens.session import run_in_parallel
from stewardlens.sources.scratch import materialize

HUB_TARGETS = 32


def _find_chain_heads(nodes: DataFrame, chain_edges: DataFrame) -> DataFrame:
    """Return each `node` with its chain head as `origin` and the distance to that head as `steps`.

    For a cycle with no incoming edges, the smallest node is chosen as the head.
    """
    root_search = find_roots(chain_edges)
    heads = nodes.filter("in_degree != 1").select("node")
    descendants = root_search.rows.filter("NOT climbing")
    if root_search.count:
        unresolved = root_search.rows.filter("climbing")
        cycle_nodes = unresolved.join(
            unresolved.selectExpr("top AS node").distinct(), "node"
        )
        cycle_heads = cycle_nodes.selectExpr("least AS node").distinct()
        acyclic_edges = chain_edges.join(unresolved, "node", "left_semi").join(
            cycle_heads, "node", "left_anti"
        )
        heads = union_by_name(heads, cycle_heads)
        descendants = union_by_name(descendants, find_roots(acyclic_edges).rows)
    self_paths = heads.selectExpr("node", "node AS origin", "0L AS steps")
    return materialize(
        union_by_name(
            self_paths, descendants.selectExpr("node", "top AS origin", "steps")
        )
    )


def _find_ancestors(
    edges: DataFrame, origins: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Pair each `origin` with itself and its ancestors as `node`, adding `hops`, `is_root` and `is_hub`."""
    paths = shortest_paths(reverse_edges(edges), origins)
    paths_with_self = union_by_name(
        paths, origins.selectExpr("origin", "origin AS node", "0 AS hops")
    )
    return materialize(
        skew_aware_join(
            paths_with_self, nodes.select("node", "is_root", "is_hub"), ["node"]
        )
    )


def _expand_hub_ancestors(
    head_ancestors: DataFrame, hub_ancestors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a digest (`hubs`) of the hub set each `origin` reaches, and each set's hubs and their ancestors."""
    reached_hubs = head_ancestors.filter("is_hub")
    digest = "struct(bit_xor(xxhash64(1, node)) AS one, bit_xor(xxhash64(2, node)) AS other) AS hubs"
    hub_sets = materialize(aggregate_by(reached_hubs, ["origin"], digest))
    members = (
        skew_aware_join(reached_hubs, hub_sets, ["origin"])
        .selectExpr("hubs", "node AS origin")
        .distinct()
    )
    shared_ancestors = (
        blocked_join(members, hub_ancestors, ["origin"])
        .select("hubs", "node", "is_root")
        .distinct()
    )
    return hub_sets, materialize(shared_ancestors)


def _find_nearest_roots(
    head_ancestors: DataFrame, hub_ancestors: DataFrame
) -> DataFrame:
    def select_nearest(paths: DataFrame) -> DataFrame:
        return aggregate_by(paths, ["origin"], "min(struct(hops, node)) AS nearest")

    hub_roots = select_nearest(hub_ancestors.filter("is_root")).withColumnRenamed(
        "origin", "node"
    )
    roots_via_hubs = skew_aware_join(
        head_ancestors.filter("is_hub"), hub_roots, ["node"]
    )
    roots_via_hubs = roots_via_hubs.selectExpr(
        "origin", "nearest.node", "hops + nearest.hops AS hops"
    )
    return select_nearest(
        union_by_name(head_ancestors.filter("is_root"), roots_via_hubs)
    )


def _with_added_ancestor_count(
    heads: DataFrame, cycle_nodes: DataFrame, chain_edges: DataFrame
) -> DataFrame:
    """Add `added`: the node count along the chain from the head, excluding `cycle_nodes` (already its ancestors)."""
    affected = skew_aware_join(
        heads.filter("steps > 0"),
        cycle_nodes.select("origin").distinct(),
        ["origin"],
        "left_semi",
    )
    acyclic_edges = chain_edges.join(affected, "node", "left_semi").join(
        cycle_nodes, "node", "left_anti"
    )
    overrides = union_by_name(
        cycle_nodes.selectExpr("node", "0L AS added"),
        find_roots(acyclic_edges).rows.selectExpr("node", "steps AS added"),
    )
    return heads.join(overrides, "node", "left").selectExpr(
        "node", "origin", "steps", "coalesce(added, steps) AS added"
    )


def compute_ancestry_stats(edges: DataFrame) -> DataFrame:
    """Compute `ancestor_count`, `root_count`, `nearest_root` and `root_hops` for every non-root `node`.

    A root has no incoming edges. Ties for the nearest root are broken by the smallest node ID.
    """
    edges = materialize(edges)
    is_hub = f"in_degree > 0 AND out_degree >= {HUB_TARGETS} AS is_hub"
    nodes = materialize(
        compute_degrees(edges).selectExpr(
            "node", "in_degree", "in_degree = 0 AS is_root", is_hub
        )
    )
    parent_edges = edges.selectExpr("target AS node", "source AS parent")
    chain_edges = skew_aware_join(
        parent_edges, nodes.filter("in_degree = 1"), ["node"], "left_semi"
    )
    heads = _find_chain_heads(nodes, chain_edges)
    hubs = nodes.filter("is_hub").selectExpr("node AS origin")

    edges_to_non_hubs = skew_aware_join(
        edges, hubs.toDF("target"), ["target"], "left_anti"
    )
    searches = [
        (edges_to_non_hubs, heads.filter("steps = 0").select("origin")),
        (edges, hubs),
    ]
    head_ancestors, hub_ancestors = run_in_parallel(
        edges.sparkSession, lambda search: _find_ancestors(*search, nodes), searches
    )
    hub_sets, shared_ancestors = _expand_hub_ancestors(head_ancestors, hub_ancestors)

    def join_shared_ancestors(pairs: DataFrame, how: str) -> DataFrame:
        return skew_aware_join(
            skew_aware_join(pairs, hub_sets, ["origin"], "left"),
            shared_ancestors,
            ["hubs", "node"],
            how,
        )

    count_exprs = ("count(*) AS members", "count_if(is_root) AS roots")
    partial_stats = union_by_name(
        aggregate_by(
            join_shared_ancestors(head_ancestors, "left_anti"), ["origin"], *count_exprs
        ),
        skew_aware_join(
            hub_sets, aggregate_by(shared_ancestors, ["hubs"], *count_exprs), ["hubs"]
        ),
        _find_nearest_roots(head_ancestors, hub_ancestors),
    )
    head_stats = aggregate_by(
        partial_stats,
        ["origin"],
        "sum(members) AS members",
        "sum(roots) AS roots",
        "min(nearest) AS nearest",
    )

    descendants = heads.filter("steps > 0")
    cycle_nodes = union_by_name(
        descendants.join(head_ancestors, ["origin", "node"], "left_semi"),
        join_shared_ancestors(descendants, "left_semi"),
    )
    chain_offsets = _with_added_ancestor_count(
        heads, materialize(cycle_nodes.select("origin", "node").distinct()), chain_edges
    )
    node_stats = skew_aware_join(chain_offsets, head_stats, ["origin"]).selectExpr(
        "node",
        "members + added - 1 AS ancestor_count",
        "roots AS root_count",
        "nearest.node AS nearest_root",
        "CAST(nearest.hops + steps AS int) AS root_hops",
    )
    return node_stats.filter("ancestor_count > 0")

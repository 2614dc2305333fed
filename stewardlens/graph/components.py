"""Connected and strongly connected components."""

from pyspark.sql import DataFrame

from stewardlens.functions.frames import union_by_name
from stewardlens.functions.joins import skew_aware_join
from stewardlens.graph.basics import aggregate_by
from stewardlens.graph.paths import longest_paths
from stewardlens.sources.scratch import Saved, iterate, save

# Up to this depth, source and sink nodes are trimmed one layer at a time, which is fastest for shallow graphs.
MAX_TRIM_ITERATIONS = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with the smallest node in its weakly connected component as `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until each component is a star. Edges are oriented from a node to a smaller `parent`.
    """

    def get_min_parents(parent_edges: DataFrame) -> DataFrame:
        return aggregate_by(parent_edges, ["node"], "min(parent) AS least")

    def apply_star_steps(parent_edges: DataFrame) -> DataFrame:
        grandparents = get_min_parents(parent_edges).toDF("parent", "above")
        large_star = skew_aware_join(
            parent_edges, grandparents, ["parent"], "left"
        ).selectExpr(
            "node", "coalesce(above, parent) AS parent", "above IS NOT NULL AS moved"
        )
        small_star = skew_aware_join(
            large_star, get_min_parents(large_star), ["node"]
        ).selectExpr(
            "IF(parent = least, node, parent) AS node",
            "least AS parent",
            "moved OR parent != least AS moved",
        )
        return aggregate_by(small_star, ["node", "parent"], "any(moved) AS active")

    parent_edges = edges.selectExpr(
        "greatest(source, target) AS node",
        "least(source, target) AS parent",
        "true AS active",
    )
    stars = iterate(parent_edges, apply_star_steps).selectExpr(
        "node", "parent AS component"
    )
    return union_by_name(
        stars, stars.selectExpr("component AS node", "component").distinct()
    )


def _trim_acyclic_edges(edges: DataFrame) -> Saved:
    """Keep the edges on or between cycles, dropping paths that only lead into or out of them."""

    def filter_edges(graph: Saved, sources: DataFrame, targets: DataFrame) -> Saved:
        filtered = skew_aware_join(
            graph.rows, sources.toDF("source"), ["source"], "left_semi"
        )
        filtered = save(
            skew_aware_join(
                filtered, targets.toDF("target"), ["target"], "left_semi"
            ).select("source", "target")
        )
        graph.folder.remove()
        return filtered

    graph, previous_count = save(edges.select("source", "target")), None
    for _ in range(MAX_TRIM_ITERATIONS):
        if graph.count in (0, previous_count):
            return graph
        previous_count = graph.count
        graph = filter_edges(
            graph,
            graph.rows.select("target").distinct(),
            graph.rows.select("source").distinct(),
        )

    # Any remaining dangling paths are long. Trim them with one search over forward and reversed copies of the graph.
    tagged_edges = graph.rows.selectExpr(
        "stack(2, '>' || source, '>' || target, '<' || target, '<' || source)"
    )
    cycle_reachable = longest_paths(tagged_edges.toDF("source", "target")).filter(
        "depth IS NULL"
    )
    downstream, upstream = (
        cycle_reachable.filter(f"node LIKE '{prefix}%'").selectExpr(
            "substring(node, 2)"
        )
        for prefix in "><"
    )
    return filter_edges(graph, downstream, upstream)


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node that reaches it (`upstream`) and that it reaches (`downstream`).

    Labels propagate along edges and, by pointer jumping, from a node to all nodes that have it as their label.
    """
    directed_edges = edges.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (forward, sender, node)"
    )

    def propagate(labels: DataFrame) -> DataFrame:
        routes = union_by_name(
            directed_edges,
            labels.filter("label != node").selectExpr(
                "forward", "label AS sender", "node"
            ),
        )
        messages = routes.join(
            labels.selectExpr("forward", "node AS sender", "label"),
            ["forward", "sender"],
        )
        candidates = union_by_name(
            labels.selectExpr("forward", "node", "label", "label AS held"),
            messages.drop("sender"),
        )
        return aggregate_by(
            candidates,
            ["forward", "node"],
            "min(label) AS label",
            "min(label) < min(held) AS active",
        )

    neighbours = union_by_name(
        directed_edges, directed_edges.selectExpr("forward", "sender", "sender AS node")
    )
    initial_labels = aggregate_by(
        neighbours,
        ["forward", "node"],
        "least(min(sender), node) AS label",
        "true AS active",
    )
    return aggregate_by(
        iterate(initial_labels, propagate),
        ["node"],
        "min(label) FILTER (WHERE forward) AS upstream",
        "min(label) FILTER (WHERE NOT forward) AS downstream",
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and an opaque `component` ID shared by mutually reachable nodes.

    Every node on a cycle is included; others may be omitted or appear as singletons. A node whose upstream and
    downstream labels match belongs to that label's component. Edges whose endpoints have different labels cross
    components, so they are removed and the search repeats on the rest. The transitive closure is never built.
    """
    # Prefix node IDs with a hash to randomize their order, which keeps the number of passes low.
    hashed_edges = edges.selectExpr(
        *(
            f"concat(hex(xxhash64({column})), ' ', {column}) AS {column}"
            for column in edges.columns
        )
    )
    components = [
        hashed_edges.selectExpr("source AS node", "source AS component").limit(0)
    ]
    remaining = _trim_acyclic_edges(hashed_edges)
    while remaining.count:
        labels = _propagate_min_labels(remaining.rows)
        components.append(
            labels.filter("upstream = downstream").selectExpr(
                "node", "upstream AS component"
            )
        )
        unassigned = labels.filter("upstream != downstream")
        same_label_edges = remaining.rows.join(
            unassigned.withColumnsRenamed({"node": "source"}), "source"
        ).join(
            unassigned.withColumnsRenamed({"node": "target"}),
            ["target", "upstream", "downstream"],
        )
        remaining = _trim_acyclic_edges(same_label_edges)
    return union_by_name(*components).selectExpr(
        "substring(node, instr(node, ' ') + 1) AS node", "component"
    )

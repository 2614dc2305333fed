"""Shortest, longest and time-respecting paths."""

from pyspark.sql import DataFrame

from stewardlens.functions.frames import union_by_name
from stewardlens.functions.joins import BLOCK_ROWS, blocked_join, skew_aware_join
from stewardlens.graph.basics import aggregate_by
from stewardlens.session import run_in_parallel
from stewardlens.sources.scratch import (
    TieredResultStore,
    Saved,
    iterate,
    read_union,
    save,
    temporary,
)

# A path, and whether it ends at a node with many targets.
PATH_KEY = ["origin", "node", "at_hub"]


def _aggregate_min_hops(paths: DataFrame) -> DataFrame:
    return aggregate_by(paths, PATH_KEY, "min(hops) AS hops")


def _filter_improved_candidates(
    offers: DataFrame, known: DataFrame, key: list[str], cost: str
) -> DataFrame:
    """The least offer for each key, where it beats all that is known."""
    both = offers.selectExpr(*key, cost, "NULL AS held").union(
        known.selectExpr(*key, "NULL", cost)
    )
    best = aggregate_by(both, key, f"min({cost}) AS {cost}", "min(held) AS held")
    return best.filter(f"held IS NULL OR {cost} < held").drop("held")


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Jumps twice as long, through the nodes that only one jump arrives at. So there are never more than before."""
    arrivals = aggregate_by(
        jumps.filter("NOT at_hub"), ["target"], "count(*) AS ways", "min(node) AS start"
    )
    through = skew_aware_join(
        jumps,
        arrivals.filter("ways = 1").selectExpr("target AS node", "start"),
        ["node"],
    )
    longer = through.filter("start != target").selectExpr(
        "start AS node", "target", "at_hub", "2 * span AS span"
    )
    return longer.distinct()


def _should_double_jumps(levels: list[Saved]) -> bool:
    """Jumps along chains grow fewer as they double. Those around rings do not, but are useless once they lap them."""
    count = levels[-1].count
    span = 2 ** (len(levels) - 1)
    return count > 2 * span or (span > 1 and 1 < count < levels[-2].count)


def _expand_frontier(frontier: DataFrame, jumps: DataFrame) -> DataFrame:
    """Each path followed by each jump. The few paths that end at a hub make many, so their work is spread."""
    ends, at_hubs = (
        frontier.filter(kind).drop("at_hub") for kind in ("NOT at_hub", "at_hub")
    )
    onward = ends.join(jumps, "node")
    if not at_hubs.isEmpty():
        onward = onward.unionByName(blocked_join(at_hubs, jumps, ["node"]))
    return onward.filter("origin != target").selectExpr(
        "origin", "target AS node", "at_hub", "hops + span AS hops"
    )


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """`origin`, `node` and `hops` for every other node that an `origin` reaches.

    The search spreads from the origins only, and each step writes only the paths that it shortened. Alongside,
    ever longer jumps are laid over the stretches where no paths merge, so a chain is crossed in a logarithmic
    number of steps wherever it lies, and a hub never pairs its sources with its targets.
    """
    hubs = (
        aggregate_by(edges, ["source"], f"count(*) > {BLOCK_ROWS} AS at_hub")
        .filter("at_hub")
        .toDF("target", "at_hub")
    )
    marked = skew_aware_join(edges, hubs, ["target"], "left")
    jumps = [
        save(
            marked.selectExpr(
                "source AS node", "target", "at_hub IS TRUE AS at_hub", "1 AS span"
            )
        )
    ]
    first_hops = (
        jumps[0].rows.toDF(*PATH_KEY, "hops").join(origins, "origin", "left_semi")
    )
    known = TieredResultStore(frontier := save(first_hops), _aggregate_min_hops)
    while frontier.count:
        steps = [
            lambda: _filter_improved_candidates(
                _expand_frontier(frontier.rows, read_union(jumps)),
                known.rows,
                PATH_KEY,
                "hops",
            )
        ]
        if _should_double_jumps(jumps):
            steps.append(lambda: _double_jumps(jumps[-1].rows))
        frontier, *longer = run_in_parallel(
            edges.sparkSession, lambda step: save(step()), steps
        )
        known.add(frontier)
        jumps += longer
    for level in jumps:
        level.folder.remove()
    return _aggregate_min_hops(known.rows).drop("at_hub")


def find_roots(links: DataFrame) -> Saved:
    """Follow each `node`'s single `parent` up to the `top`, which has none, and count the `steps`.

    A node on or below a ring stays `climbing`, and these are counted. Its `top` is then some node on the ring, and
    for a node on the ring `least` names the ring's least node. Every iteration goes four times as far.
    """
    inner = links.selectExpr("node AS parent", "true AS climbing")
    start = skew_aware_join(links, inner, ["parent"], "left").fillna(
        {"climbing": False}
    )
    state = save(
        start.selectExpr(
            "node", "parent AS top", "1L AS steps", "node AS least", "climbing"
        ),
        "climbing",
    )
    span, longest = 1, state.count + 1
    while state.count and span <= longest:
        above = state.rows.toDF("top", "higher", "more", "lesser", "unfinished")
        further = state.rows
        for _ in range(3):
            further = skew_aware_join(further, above, ["top"], "left").selectExpr(
                "node",
                "coalesce(higher, top) AS top",
                "steps + coalesce(more, 0) AS steps",
                "least(least, lesser) AS least",
                "unfinished IS TRUE AS climbing",
            )
        previous = state
        state = save(further, "climbing")
        span = 4 * span
        previous.folder.remove()
    return state


def longest_paths(edges: DataFrame) -> DataFrame:
    """Every `node` with the `depth` of the longest path into it; null on a cycle or downstream of one.

    The state is a set of bounds, each saying that a node lies at least `steps` deeper than its `parent`, or
    than the top if that is null. A parent that itself waits on at most one node is replaced by its own
    bounds. That settles nodes from the top and halves chains, and the state never outgrows the graph.
    """

    def substitute(bounds: DataFrame) -> DataFrame:
        parents = aggregate_by(
            bounds.withColumnsRenamed({"parent": "above"}).withColumnsRenamed(
                {"node": "parent"}
            ),
            ["parent"],
            "count(above) AS waiting",
            "max(above) AS above",
            "max(steps) FILTER (WHERE above IS NOT NULL) AS from_above",
            "max(steps) FILTER (WHERE above IS NULL) AS from_top",
        ).filter("waiting <= 1")
        rewritten = skew_aware_join(
            bounds.filter("parent IS NOT NULL"), parents, ["parent"], "left"
        ).selectExpr(
            "node",
            "waiting <=> 0 AS active",
            """stack(2, IF(waiting IS NULL, parent, above), steps + coalesce(from_above, 0),
                        NULL, steps + coalesce(from_top, 0)) AS (parent, steps)""",
        )
        both = union_by_name(rewritten, bounds.filter("parent IS NULL").drop("active"))
        # Around a cycle the steps double without end, so they are held at a size that cannot overflow.
        return aggregate_by(
            both,
            ["node", "parent"],
            f"least(max(steps), {2**60}) AS steps",
            "any(active) AS active",
        )

    start = union_by_name(
        edges.selectExpr(
            "target AS node", "source AS parent", "1L AS steps", "true AS active"
        ),
        edges.selectExpr("source AS node", "0L AS steps").distinct(),
    )
    depth = "IF(count(parent) = 0, CAST(max(steps) AS int), NULL) AS depth"
    return aggregate_by(iterate(start, substitute), ["node"], depth)


def earliest_arrival_times(flows: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Every `node` that is reached from `arrivals`, with the earliest time `since` which it has been.

    `arrivals` has one `since` per `node`. `flows` are edges with a `time`, and one carries something onward
    only if that had arrived at its source by then. Each step takes one hop from the nodes that improved, and
    writes only those that it improves. Whenever the number of steps has doubled, the flows that can no longer
    improve their target are dropped.
    """

    def earliest(reached: DataFrame) -> DataFrame:
        return aggregate_by(reached, ["node"], "min(since) AS since")

    frontier, pruned, hops = save(arrivals), None, 0
    known = TieredResultStore(frontier, earliest)
    while frontier.count:
        hops += 1
        if hops >= 4 and hops.bit_count() == 1:
            useful = skew_aware_join(
                flows, earliest(known.rows).toDF("target", "held"), ["target"], "left"
            )
            previous = pruned
            pruned = save(useful.filter("held IS NULL OR time < held").drop("held"))
            flows = pruned.rows
            if previous:
                previous.folder.remove()
        carried = flows.join(
            frontier.rows.withColumnRenamed("node", "source"), "source"
        ).filter("time >= since")
        with temporary(
            earliest(carried.selectExpr("target AS node", "time AS since"))
        ) as offers:
            # Saved on their own, a few offers are broadcast, and what is known needs no shuffle.
            frontier = save(
                _filter_improved_candidates(
                    offers,
                    known.rows.join(offers, "node", "left_semi"),
                    ["node"],
                    "since",
                )
            )
        known.add(frontier)
    if pruned:
        pruned.folder.remove()
    return known.finish()

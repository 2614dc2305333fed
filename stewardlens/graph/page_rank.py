"""PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.frames import union_by_name
from stewardlens.functions.joins import skew_aware_join
from stewardlens.graph.basics import compute_degrees, aggregate_by
from stewardlens.sources.scratch import materialize

# Number of iterations to run as one Spark job between checkpoints.
CHECKPOINT_INTERVAL = 5


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each node's degrees and PageRank `score` after a fixed number of iterations from uniform scores.

    Dangling nodes (no outgoing edges) distribute their score to all nodes. Together with damping, this adds the
    same amount to every node in each iteration, so the final score is a weighted sum of the mass received after
    0, 1, 2, ... steps when every node starts with unit mass. No global sum is needed between steps, and the state
    shrinks as mass exits through dangling nodes. The weights are derived from the constraint that scores sum to 1.
    """
    edges = materialize(edges)
    nodes = materialize(compute_degrees(edges))
    out_weights = nodes.filter("out_degree > 0").selectExpr(
        "node", f"{damping}D / out_degree AS share"
    )
    transitions = edges.withColumnsRenamed({"source": "node"}).join(out_weights, "node")
    state = nodes.selectExpr("*", "1D AS mass", "0 AS step")
    checkpoints = [state]
    for batch_start in range(0, iterations, CHECKPOINT_INTERVAL):
        transitions = materialize(transitions).filter("target IS NOT NULL")
        batch_states = []
        for step in range(
            batch_start + 1, min(batch_start + CHECKPOINT_INTERVAL, iterations) + 1
        ):
            contributions = skew_aware_join(transitions, state, ["node"]).selectExpr(
                "target AS node", "mass * share AS mass"
            )
            state = aggregate_by(
                contributions, ["node"], "sum(mass) AS mass", f"{step} AS step"
            )
            batch_states.append(state)
        checkpoints.append(materialize(union_by_name(*batch_states)))
        state = checkpoints[-1].filter(
            F.col("step") == batch_start + CHECKPOINT_INTERVAL
        )
        # A node with no mass after a step never receives any again, so prune its outgoing edges.
        transitions = transitions.join(state, "node", "left_semi")

    all_states = union_by_name(*checkpoints)
    mass_by_step = dict(aggregate_by(all_states, ["step"], "sum(mass)").collect())
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * mass_by_step.get(step, 0.0)
            for step, weight in enumerate(weights, start=1)
        )
        weights.insert(0, (1 - propagated_mass) / mass_by_step.get(0, 1.0))
    weighted = all_states.withColumn(
        "mass", F.col("mass") * F.get(F.lit(weights), "step")
    )
    agg_exprs = (
        "max(in_degree) AS in_degree",
        "max(out_degree) AS out_degree",
        "sum(mass) AS score",
    )
    return aggregate_by(weighted, ["node"], *agg_exprs)

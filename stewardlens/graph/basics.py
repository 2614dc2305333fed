"""Shared helpers for the graph algorithms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate_by(df: DataFrame, keys: list[str], *agg_exprs: str) -> DataFrame:
    """Group by `keys` and apply the given SQL aggregate expressions."""
    return df.groupBy(keys).agg(*map(F.expr, agg_exprs))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the `source` and `target` of every edge."""
    return edges.selectExpr("target AS source", "source AS target")


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Compute the `in_degree` and `out_degree` of every `node`."""
    endpoints = edges.selectExpr(
        "stack(2, target, true, source, false) AS (node, inward)"
    )
    return aggregate_by(
        endpoints,
        ["node"],
        "count_if(inward) AS in_degree",
        "count_if(NOT inward) AS out_degree",
    )

"""Analyses of the full lineage graph. These trigger Spark jobs when called; see `stewardlens.graph`.

The graph has one edge per distinct (source, target) table pair in the lineage log, excluding self-loops. It may
contain cycles, and its depth is unbounded.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.joins import skew_aware_join
from stewardlens.functions.names import SCHEMA_KEY, extract_schema_key, table_full_name
from stewardlens.graph.ancestry import compute_ancestry_stats
from stewardlens.graph.basics import compute_degrees, reverse_edges
from stewardlens.graph.components import (
    connected_components,
    strongly_connected_components,
)
from stewardlens.graph.page_rank import page_rank
from stewardlens.graph.paths import (
    earliest_arrival_times,
    longest_paths,
    shortest_paths,
)
from stewardlens.operators import events, lineage, snapshots
from stewardlens.sources.scratch import materialize, temporary

# Tag name and value that mark a schema as containing restricted data.
SENSITIVITY_TAG = "sensitivity"
RESTRICTED = "restricted"


def lineage_downstream_impact(
    table_lineage: DataFrame, tables: DataFrame, as_of: datetime
) -> DataFrame:
    """Return all tables downstream of each Stale or Critical table, with the shortest path length in hops."""
    outdated_tables = snapshots.find_outdated_tables(tables, as_of).select(
        table_full_name().alias("origin")
    )
    paths = shortest_paths(lineage.edges(table_lineage), outdated_tables)
    return paths.toDF("stale_table", "downstream_table", "hops")


def lineage_root_sources(table_lineage: DataFrame) -> DataFrame:
    """Return each derived table's upstream table count, root source count and nearest root source."""
    return compute_ancestry_stats(lineage.edges(table_lineage)).withColumnsRenamed(
        {"node": "table_full_name"}
    )


def lineage_rebuild_order(table_lineage: DataFrame) -> DataFrame:
    """Assign each table a rebuild `wave` in topological order, or null if it is blocked by a cycle."""
    edges = materialize(lineage.edges(table_lineage))
    return (
        compute_degrees(edges)
        .join(longest_paths(edges), "node")
        .selectExpr(
            "node AS table_full_name", "in_degree AS source_count", "depth AS wave"
        )
    )


def _label_components(members: DataFrame, prefix: str) -> DataFrame:
    """Label each component of two or more tables with its minimum table name and its size."""
    component_stats = members.groupBy("component").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    return skew_aware_join(
        members, component_stats.filter("size > 1"), ["component"]
    ).selectExpr(
        "node AS table_full_name", f"least AS {prefix}_id", f"size AS {prefix}_size"
    )


def find_lineage_cycles(table_lineage: DataFrame) -> DataFrame:
    """Find groups of tables with circular dependencies (strongly connected components)."""
    return _label_components(
        strongly_connected_components(lineage.edges(table_lineage)), "cycle"
    )


def lineage_components(table_lineage: DataFrame) -> DataFrame:
    """Find connected components: groups of tables that can be migrated or reassigned independently."""
    return _label_components(
        connected_components(lineage.edges(table_lineage)), "component"
    )


def compute_table_importance(
    table_lineage: DataFrame, iterations: int = 20
) -> DataFrame:
    """Score how much of the catalog depends on each table, using PageRank on the reversed lineage graph."""
    scores = page_rank(reverse_edges(lineage.edges(table_lineage)), iterations)
    return scores.selectExpr(
        "node AS table_full_name", "in_degree AS dependent_count", "score AS importance"
    )


def trace_restricted_data(
    table_lineage: DataFrame, schema_tags: DataFrame
) -> DataFrame:
    """Find tables in unrestricted schemas that restricted data may have reached, with the earliest exposure time.

    Propagation respects event time: a copy made before the data reached its source does not expose the target.
    """
    restricted_schemas = schema_tags.filter(
        (F.col("tag_name") == SENSITIVITY_TAG) & (F.col("tag_value") == RESTRICTED)
    )
    flow_columns = ["source", "target", "time"]
    flows = (
        lineage.filter_table_to_table_events(table_lineage)
        .select(lineage.SOURCE_COLUMN, lineage.TARGET_COLUMN, "event_time")
        .toDF(*flow_columns)
    )
    flows_to_unrestricted = (
        flows.distinct()
        .select(*flow_columns, *extract_schema_key("target"))
        .join(restricted_schemas, SCHEMA_KEY, "left_anti")
        .select(*flow_columns, *extract_schema_key("source"))
        .join(restricted_schemas, SCHEMA_KEY, "left")
        .select(*flow_columns, F.col("tag_name").isNotNull().alias("leak"))
    )
    with temporary(flows_to_unrestricted) as materialized_flows:
        direct_leaks = (
            materialized_flows.filter("leak")
            .groupBy("target")
            .agg(F.min("time"))
            .toDF("node", "since")
        )
        exposed_tables = earliest_arrival_times(
            materialized_flows.filter("NOT leak").select(flow_columns), direct_leaks
        )
    return exposed_tables.toDF("table_full_name", "exposed_since")


def restricted_data_readers(exposed_tables: DataFrame, audit: DataFrame) -> DataFrame:
    """Summarize each user's reads of the tables from `trace_restricted_data`, at or after their exposure time."""
    reads = events.once(
        events.reads(audit), "object_accessed", "user_email", "event_time"
    )
    return (
        skew_aware_join(
            reads.withColumnsRenamed({"object_accessed": "table_full_name"}),
            exposed_tables,
            ["table_full_name"],
        )
        .filter(F.col("event_time") >= F.col("exposed_since"))
        .groupBy("table_full_name", "user_email", "exposed_since")
        .agg(
            F.count("*").alias("read_count"),
            F.min("event_time").alias("first_read"),
            F.max("event_time").alias("last_read"),
        )
    )

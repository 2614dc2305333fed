"""Reports on transitive table lineage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stewardlens.operators import dependencies
from stewardlens.plans.fragments import AUDIT_CTE, EDGES_CTE, PATHS_CTE, TABLES_CTE
from stewardlens.plans.presets import AS_OF
from stewardlens.sources.reader import read_tables
from stewardlens.sources.relations import (
    AUDIT_LOG,
    CATALOG_TABLES,
    SCHEMA_TAGS,
    TABLE_LINEAGE,
)


def lineage_downstream_impact(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List all potentially outdated tables downstream of each Stale or Critical table."""
    return dependencies.lineage_downstream_impact(
        *read_tables(spark, source, TABLE_LINEAGE, CATALOG_TABLES), as_of
    )


LINEAGE_DOWNSTREAM_IMPACT_SQL = f"""
WITH RECURSIVE {TABLES_CTE}, {PATHS_CTE}
SELECT origin AS stale_table, node AS downstream_table, hops FROM paths
WHERE origin <> node AND origin IN (SELECT full_name FROM physical WHERE freshness_status <> 'Fresh')
"""


def lineage_root_sources(spark: SparkSession, source: str) -> DataFrame:
    """Trace each derived table upstream to its root source tables."""
    return dependencies.lineage_root_sources(*read_tables(spark, source, TABLE_LINEAGE))


LINEAGE_ROOT_SOURCES_SQL = f"""
WITH RECURSIVE {PATHS_CTE},
ancestry AS (SELECT *, origin NOT IN (SELECT target FROM edges) AS is_root FROM paths WHERE origin <> node)
SELECT node AS table_full_name, count(*) AS ancestor_count, count(*) FILTER (is_root) AS root_count,
       first(origin ORDER BY hops, origin) FILTER (is_root) AS nearest_root, min(hops) FILTER (is_root) AS root_hops
FROM ancestry GROUP BY node
"""


def lineage_rebuild_order(spark: SparkSession, source: str) -> DataFrame:
    """Topologically sort tables into waves so that each is rebuilt after all of its sources."""
    return dependencies.lineage_rebuild_order(
        *read_tables(spark, source, TABLE_LINEAGE)
    )


LINEAGE_REBUILD_ORDER_SQL = f"""
WITH RECURSIVE {PATHS_CTE},
blocked AS (SELECT node FROM paths WHERE origin IN (SELECT origin FROM paths WHERE origin = node)),
usable AS (FROM edges WHERE target NOT IN (FROM blocked)),
walks(node, steps) AS (
    SELECT node, 0 FROM nodes WHERE node NOT IN (SELECT target FROM edges)
    UNION SELECT target, steps + 1 FROM walks JOIN usable ON source = node)
SELECT node AS table_full_name, (SELECT count(*) FROM edges WHERE target = node) AS source_count, wave
FROM nodes NATURAL LEFT JOIN (SELECT node, max(steps) AS wave FROM walks GROUP BY node)
"""


def lineage_cycles(spark: SparkSession, source: str) -> DataFrame:
    """Find groups of tables with circular dependencies, which have no valid rebuild order."""
    return dependencies.find_lineage_cycles(*read_tables(spark, source, TABLE_LINEAGE))


LINEAGE_CYCLES_SQL = f"""
WITH RECURSIVE {PATHS_CTE}
SELECT there.origin AS table_full_name, min(there.node) AS cycle_id, count(*) AS cycle_size
FROM paths there JOIN paths back ON back.origin = there.node AND back.node = there.origin GROUP BY ALL
"""


def lineage_components(spark: SparkSession, source: str) -> DataFrame:
    """Group tables into connected components that can be migrated or reassigned independently."""
    return dependencies.lineage_components(*read_tables(spark, source, TABLE_LINEAGE))


LINEAGE_COMPONENTS_SQL = f"""
WITH RECURSIVE {EDGES_CTE},
links AS (SELECT source, target FROM edges UNION SELECT target, source FROM edges),
tagged(node, tag) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT target, min(sender.tag)
    FROM tagged sender JOIN links ON source = sender.node JOIN recurring.tagged held ON held.node = target
    WHERE sender.tag < held.tag GROUP BY target)
SELECT node AS table_full_name, tag AS component_id, count(*) OVER (PARTITION BY tag) AS component_size FROM tagged
"""


def table_importance(spark: SparkSession, source: str) -> DataFrame:
    """Score each table by PageRank on the reversed lineage graph to prioritize maintenance."""
    return dependencies.compute_table_importance(
        *read_tables(spark, source, TABLE_LINEAGE)
    )


TABLE_IMPORTANCE_SQL = f"""
WITH RECURSIVE {EDGES_CTE},
shares AS (SELECT source, target, 1 / count(*) OVER (PARTITION BY target) AS portion FROM edges),
scores(iteration, node, score) AS (
    SELECT 0, node, 1 / count(*) OVER () FROM nodes
    UNION ALL
    SELECT iteration + 1, node,
           (0.15 + 0.85 * sum(if(node IN (SELECT target FROM edges), 0, score)) OVER ()) / count(*) OVER ()
           + 0.85 * ifnull(received, 0)
    FROM scores
    LEFT JOIN (SELECT source, sum(score * portion) AS received FROM scores JOIN shares ON target = node GROUP BY source)
        ON source = node
    WHERE iteration < 20)
SELECT node AS table_full_name, (SELECT count(*) FROM edges WHERE source = node) AS dependent_count,
       score AS importance
FROM scores WHERE iteration = 20
"""


def restricted_data_spread(spark: SparkSession, source: str) -> DataFrame:
    """Find unrestricted tables that may contain restricted data, with their earliest exposure time."""
    return dependencies.trace_restricted_data(
        *read_tables(spark, source, TABLE_LINEAGE, SCHEMA_TAGS)
    )


RESTRICTED_DATA_SPREAD_SQL = """
WITH RECURSIVE
guarded AS (
    SELECT [catalog_name, schema_name] FROM schema_tags WHERE tag_name = 'sensitivity' AND tag_value = 'restricted'),
flows AS (
    SELECT DISTINCT source_table_full_name AS source, target_table_full_name AS target, event_time
    FROM table_lineage WHERE source || target IS NOT NULL),
reached(node, since) AS (
    SELECT target, min(event_time) FROM flows WHERE string_split(source, '.')[:2] IN (FROM guarded) GROUP BY target
    UNION SELECT target, min(event_time) FROM reached JOIN flows ON source = node AND event_time >= since
    GROUP BY target)
SELECT node AS table_full_name, min(since) AS exposed_since
FROM reached WHERE string_split(node, '.')[:2] NOT IN (FROM guarded) GROUP BY node
"""


def restricted_data_readers(spark: SparkSession, source: str) -> DataFrame:
    """Find users who read an unrestricted table after restricted data may have propagated to it."""
    (audit_df,) = read_tables(spark, source, AUDIT_LOG)
    return dependencies.restricted_data_readers(
        restricted_data_spread(spark, source), audit_df
    )


RESTRICTED_DATA_READERS_SQL = f"""
WITH {AUDIT_CTE}
SELECT table_full_name, user_email, exposed_since, count(*) AS read_count, min(event_time) AS first_read,
       max(event_time) AS last_read
FROM ({RESTRICTED_DATA_SPREAD_SQL}) JOIN happenings ON object_accessed = table_full_name
WHERE is_read AND event_time >= exposed_since GROUP BY ALL
"""

"""Reports on direct table lineage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stewardlens.operators import lineage
from stewardlens.plans.fragments import (
    CATALOG_LINEAGE_CTE,
    EDGES_CTE,
    OWNERS_CTE,
    LOOKBACK_START_SQL,
    TABLES_CTE,
)
from stewardlens.plans.presets import AS_OF, CATALOG
from stewardlens.sources.reader import read_tables
from stewardlens.sources.relations import CATALOG_TABLES, SCHEMA_TAGS, TABLE_LINEAGE


def _read_all_lineage_events(
    spark: SparkSession, source: str, catalog: str, as_of: datetime
) -> DataFrame:
    return lineage.lineage_events(
        *read_tables(spark, source, TABLE_LINEAGE), catalog, as_of, limit=None
    )


def lineage_events(
    spark: SparkSession, source: str, *, catalog: str = CATALOG, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest 500 lineage events in the last 30 days that read from or write to a catalog."""
    return lineage.lineage_events(
        *read_tables(spark, source, TABLE_LINEAGE), catalog, as_of
    )


LINEAGE_EVENTS_SQL = f"""
WITH {CATALOG_LINEAGE_CTE}
SELECT source_table_full_name, target_table_full_name, source_table_catalog, source_table_schema,
       target_table_catalog, target_table_schema, entity_type, event_time
FROM touching ORDER BY event_time DESC, 1, 2, entity_type, 3, 4, 5, 6 LIMIT 500
"""


def lineage_details(
    spark: SparkSession, source: str, *, catalog: str = CATALOG, as_of: datetime = AS_OF
) -> DataFrame:
    """Export all lineage events involving a catalog in the last 30 days."""
    return lineage.lineage_details(
        _read_all_lineage_events(spark, source, catalog, as_of)
    )


LINEAGE_DETAILS_SQL = f"""
WITH {CATALOG_LINEAGE_CTE} SELECT source_table_full_name, target_table_full_name, entity_type, event_time FROM touching
"""


def most_derived_tables(
    spark: SparkSession, source: str, *, catalog: str = CATALOG, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank target tables by the number of lineage events involving a catalog in the last 30 days."""
    return lineage.most_derived_tables(
        _read_all_lineage_events(spark, source, catalog, as_of)
    )


MOST_DERIVED_TABLES_SQL = f"""
WITH {CATALOG_LINEAGE_CTE}
SELECT target_table_full_name, count(*) AS edge_count, rank() OVER (ORDER BY count(*) DESC) AS table_rank
FROM touching GROUP BY target_table_full_name
"""


def lineage_by_entity_type(
    spark: SparkSession, source: str, *, catalog: str = CATALOG, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the lineage events involving a catalog in the last 30 days, grouped by workload type."""
    return lineage.lineage_by_entity_type(
        _read_all_lineage_events(spark, source, catalog, as_of)
    )


LINEAGE_BY_ENTITY_TYPE_SQL = f"""
WITH {CATALOG_LINEAGE_CTE} SELECT entity_type, count(*) AS event_count FROM touching GROUP BY ALL
"""


def cross_owner_data_flows(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize data flows between tables with different owners in the last 30 days."""
    return lineage.cross_owner_data_flows(
        *read_tables(spark, source, TABLE_LINEAGE, SCHEMA_TAGS), as_of
    )


CROSS_OWNER_DATA_FLOWS_SQL = f"""
WITH {OWNERS_CTE}
SELECT giver.business_owner AS source_owner, taker.business_owner AS target_owner, count(*) AS event_count,
       count(DISTINCT (source_table_full_name, target_table_full_name)) AS edge_count,
       count(DISTINCT source_table_full_name) AS source_table_count, max(event_time) AS last_seen
FROM table_lineage
LEFT JOIN owners giver ON giver.catalog_name = source_table_catalog AND giver.schema_name = source_table_schema
LEFT JOIN owners taker ON taker.catalog_name = target_table_catalog AND taker.schema_name = target_table_schema
WHERE event_date >= {LOOKBACK_START_SQL} AND source_table_full_name || target_table_full_name IS NOT NULL
  AND source_owner IS DISTINCT FROM target_owner
GROUP BY ALL
"""


def tables_behind_sources(spark: SparkSession, source: str) -> DataFrame:
    """Find derived tables that need a rebuild because a direct source was updated more recently."""
    return lineage.tables_behind_sources(
        *read_tables(spark, source, TABLE_LINEAGE, CATALOG_TABLES)
    )


TABLES_BEHIND_SOURCES_SQL = f"""
WITH {TABLES_CTE}, {EDGES_CTE}
SELECT built.table_catalog, built.table_schema, built.table_name, count(*) AS newer_sources,
       first(source ORDER BY feeding.last_altered DESC, source) AS newest_source,
       max(date_sub('hour', built.last_altered, feeding.last_altered)) AS hours_behind
FROM edges JOIN physical feeding ON feeding.full_name = source JOIN physical built ON built.full_name = target
WHERE feeding.last_altered > built.last_altered GROUP BY ALL
"""


def overdue_refreshes(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find regularly refreshed tables that have been idle for over three times their average refresh interval."""
    return lineage.find_overdue_refreshes(
        *read_tables(spark, source, TABLE_LINEAGE), as_of
    )


OVERDUE_REFRESHES_SQL = """
WITH writes AS (
    SELECT DISTINCT target_table_full_name AS table_full_name, event_time::DATE AS written
    FROM table_lineage WHERE table_full_name IS NOT NULL),
gaps AS (SELECT *, written - lag(written) OVER (PARTITION BY table_full_name ORDER BY written) AS gap FROM writes)
SELECT table_full_name, count(*) AS write_days, max(written) AS last_write, avg(gap) AS usual_gap_days,
       (DATE '2025-03-05' - last_write)::INT AS idle_days
FROM gaps GROUP BY table_full_name HAVING write_days >= 5 AND idle_days > 3 * usual_gap_days
"""

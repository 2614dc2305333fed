"""Reports on table freshness and the usage of stale tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stewardlens.operators import freshness
from stewardlens.plans.fragments import (
    AUDIT_CTE,
    OWNED_OBJECTS_CTE,
    LOOKBACK_START_SQL,
    TABLE_READS_CTE,
)
from stewardlens.plans.presets import AS_OF
from stewardlens.sources.reader import read_tables
from stewardlens.sources.relations import (
    AUDIT_LOG,
    CATALOG_TABLES,
    QUERY_HISTORY,
    SCHEMA_TAGS,
    TABLE_LINEAGE,
)

TABLE_USAGE_INPUTS = (
    CATALOG_TABLES,
    SCHEMA_TAGS,
    AUDIT_LOG,
    TABLE_LINEAGE,
    QUERY_HISTORY,
)


def table_freshness(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify each owned physical table as Fresh, Stale or Critical by hours since its last update."""
    return freshness.table_freshness(
        *read_tables(spark, source, CATALOG_TABLES, SCHEMA_TAGS), as_of
    )


TABLE_FRESHNESS_SQL = f"""
WITH {OWNED_OBJECTS_CTE}
SELECT table_catalog, table_schema, table_name, table_type, last_altered, last_altered_by,
       hours_since_update, freshness_status, business_owner
FROM owned_tables ORDER BY last_altered DESC NULLS LAST
"""


def table_count(spark: SparkSession, source: str) -> DataFrame:
    """Count the physical tables in all owned schemas."""
    return freshness.table_count(table_freshness(spark, source))


TABLE_COUNT_SQL = (
    f"WITH {OWNED_OBJECTS_CTE} SELECT count(*) AS total_tables FROM owned_tables"
)


def freshness_issue_count(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the owned physical tables that are Stale or Critical."""
    return freshness.freshness_issue_count(table_freshness(spark, source, as_of=as_of))


FRESHNESS_ISSUE_COUNT_SQL = f"""
WITH {OWNED_OBJECTS_CTE} SELECT count(*) AS freshness_issues FROM owned_tables WHERE freshness_status IN ('Stale', 'Critical')
"""


def freshness_distribution(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the owned physical tables per freshness status."""
    return freshness.freshness_distribution(table_freshness(spark, source, as_of=as_of))


FRESHNESS_DISTRIBUTION_SQL = f"""
WITH {OWNED_OBJECTS_CTE} SELECT freshness_status, count(*) AS table_count FROM owned_tables GROUP BY ALL
"""


def freshness_details(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return table freshness details for the ownership page."""
    return freshness.freshness_details(table_freshness(spark, source, as_of=as_of))


FRESHNESS_DETAILS_SQL = f"""
WITH {OWNED_OBJECTS_CTE}
SELECT table_schema, table_name, last_altered, hours_since_update, freshness_status, last_altered_by
FROM owned_tables
"""


def unused_tables(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find deprecation candidates: physical tables with no logged reads in the last 30 days."""
    return freshness.find_unused_tables(
        *read_tables(spark, source, *TABLE_USAGE_INPUTS), as_of
    )


UNUSED_TABLES_SQL = f"""
WITH {OWNED_OBJECTS_CTE}, {TABLE_READS_CTE}
SELECT table_catalog, table_schema, table_name, business_owner, last_altered, max(used_at) AS last_used
FROM physical NATURAL LEFT JOIN owners NATURAL LEFT JOIN uses
GROUP BY ALL HAVING last_used IS NULL OR last_used < {LOOKBACK_START_SQL}
"""


def unlisted_tables(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find tables that were read in the last 30 days but are missing from the catalog snapshot."""
    return freshness.unlisted_tables(
        *read_tables(spark, source, *TABLE_USAGE_INPUTS), as_of
    )


UNLISTED_TABLES_SQL = f"""
WITH {OWNED_OBJECTS_CTE}, {TABLE_READS_CTE},
missing AS (SELECT string_split(full_name, '.') AS pieces, used_at FROM uses NATURAL ANTI JOIN listed)
SELECT pieces[1] AS table_catalog, pieces[2] AS table_schema, pieces[3] AS table_name, business_owner,
       max(used_at) AS last_used
FROM missing LEFT JOIN owners ON catalog_name = pieces[1] AND schema_name = pieces[2]
WHERE len(pieces) = 3 GROUP BY ALL HAVING last_used >= {LOOKBACK_START_SQL}
"""


def stale_tables_in_use(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find tables that were read after becoming stale."""
    return freshness.stale_tables_in_use(
        *read_tables(spark, source, CATALOG_TABLES, SCHEMA_TAGS, AUDIT_LOG), as_of
    )


STALE_TABLES_IN_USE_SQL = f"""
WITH {OWNED_OBJECTS_CTE}, {AUDIT_CTE}
SELECT table_catalog, table_schema, table_name, business_owner, freshness_status, count(*) AS stale_reads,
       count(DISTINCT user_email) AS reader_count, max(event_time) AS last_read
FROM physical NATURAL LEFT JOIN owners JOIN happenings ON object_accessed = full_name
WHERE freshness_status <> 'Fresh' AND is_read AND event_date >= {LOOKBACK_START_SQL}
  AND ifnull(last_altered <= event_time - INTERVAL 1 DAY, true)
GROUP BY ALL
"""

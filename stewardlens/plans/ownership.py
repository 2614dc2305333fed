"""Reports on schemas and their owners."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardlens.operators import ownership
from stewardlens.plans.fragments import (
    AUDIT_CTE,
    OWNED_OBJECTS_CTE,
    OWNERS_CTE,
    LOOKBACK_START_SQL,
)
from stewardlens.plans.presets import AS_OF, CATALOG
from stewardlens.sources.reader import read_tables
from stewardlens.sources.relations import (
    AUDIT_LOG,
    CATALOG_TABLES,
    SCHEMA_PRIVILEGES,
    SCHEMA_TAGS,
    SCHEMATA,
)

OWNERSHIP_INPUTS = (SCHEMA_TAGS, SCHEMATA, CATALOG_TABLES, SCHEMA_PRIVILEGES, AUDIT_LOG)


def owned_schemas(spark: SparkSession, source: str) -> DataFrame:
    """List schemas that have a business owner, with their description and physical table count."""
    return ownership.owned_schemas(
        *read_tables(spark, source, SCHEMA_TAGS, SCHEMATA, CATALOG_TABLES)
    )


OWNED_SCHEMAS_SQL = f"""
WITH {OWNED_OBJECTS_CTE}
SELECT catalog_name, schema_name, business_owner, comment AS schema_description, created AS schema_created,
       count(table_name) AS table_count
FROM schemata NATURAL JOIN owners NATURAL LEFT JOIN physical GROUP BY ALL
"""


def owner_facet(
    spark: SparkSession, source: str, *, catalog: str = CATALOG
) -> DataFrame:
    """List every owner with their schema count in `catalog` to populate the owner filter."""
    schemas_df = ownership.get_owned_schema_metadata(
        *read_tables(spark, source, SCHEMA_TAGS, SCHEMATA)
    )
    return ownership.owner_facet(schemas_df, F.col("catalog_name") == catalog)


OWNER_FACET_SQL = f"""
WITH {OWNERS_CTE}
SELECT business_owner, count(*) FILTER (catalog_name = 'core_prod') AS match_count
FROM schemata NATURAL JOIN owners GROUP BY ALL
"""


def schema_count(
    spark: SparkSession, source: str, *, owner: str | None = None
) -> DataFrame:
    """Count the owned schemas, optionally filtered by owner."""
    schemas_df = ownership.get_owned_schema_metadata(
        *read_tables(spark, source, SCHEMA_TAGS, SCHEMATA)
    )
    return ownership.schema_count(schemas_df, owner)


SCHEMA_COUNT_SQL = f"SELECT count(*) AS schemas_owned FROM ({OWNED_SCHEMAS_SQL})"


def schema_details(
    spark: SparkSession, source: str, *, owner: str | None = None
) -> DataFrame:
    """Return owned schema details for the ownership page, optionally filtered by owner."""
    return ownership.schema_details(owned_schemas(spark, source), owner)


SCHEMA_DETAILS_SQL = f"SELECT * EXCLUDE (schema_created) FROM ({OWNED_SCHEMAS_SQL})"


def owner_scorecard(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize schemas, tables, freshness issues, grants and 30-day access activity in one row per owner."""
    return ownership.owner_scorecard(
        *read_tables(spark, source, *OWNERSHIP_INPUTS), as_of
    )


OWNER_SCORECARD_SQL = f"""
WITH {OWNED_OBJECTS_CTE}, {AUDIT_CTE},
held AS (SELECT owners.* FROM owners NATURAL JOIN schemata WHERE business_owner IS NOT NULL),
recent AS (FROM happenings WHERE is_access AND event_date >= {LOOKBACK_START_SQL})
FROM (SELECT business_owner, count(*) AS schema_count FROM held GROUP BY ALL)
NATURAL JOIN (
    SELECT business_owner, count(table_name) AS table_count,
           count(*) FILTER (freshness_status <> 'Fresh') AS freshness_issues
    FROM held NATURAL LEFT JOIN physical GROUP BY ALL)
NATURAL JOIN (
    SELECT business_owner, count(grantee) AS grant_count FROM held NATURAL LEFT JOIN schema_privileges GROUP BY ALL)
NATURAL JOIN (
    SELECT business_owner, count(event_id) AS access_events, count(DISTINCT user_email) AS unique_users
    FROM held NATURAL LEFT JOIN recent GROUP BY ALL)
"""


def ownership_gaps(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find gaps the owner reports cannot show: missing, blank or inactive owners, and tags on dropped schemas."""
    return ownership.find_ownership_gaps(
        *read_tables(spark, source, *OWNERSHIP_INPUTS), as_of
    )


OWNERSHIP_GAPS_SQL = f"""
WITH {OWNED_OBJECTS_CTE}, {AUDIT_CTE},
known AS (SELECT catalog_name, schema_name FROM schemata UNION SELECT catalog_name, schema_name FROM owners),
rated AS (
    SELECT catalog_name, schema_name,
           CASE WHEN schemata.schema_name IS NULL THEN 'dropped_schema'
                WHEN owners.schema_name IS NULL THEN 'untagged'
                WHEN replace(ifnull(business_owner, ''), ' ', '') = '' THEN 'blank_owner'
                WHEN NOT EXISTS (FROM deliveries WHERE user_email = business_owner AND event_date >= {LOOKBACK_START_SQL})
                THEN 'inactive_owner' END AS gap,
           business_owner
    FROM known NATURAL LEFT JOIN schemata NATURAL LEFT JOIN owners),
with_tables AS (SELECT rated.*, count(table_name) AS table_count FROM rated NATURAL LEFT JOIN physical GROUP BY ALL)
SELECT with_tables.*, count(grantee) AS grant_count
FROM with_tables NATURAL LEFT JOIN schema_privileges WHERE gap IS NOT NULL GROUP BY ALL
"""


def ownership_history(spark: SparkSession, source: str) -> DataFrame:
    """Build the SCD Type 2 history of schema ownership from the audit log, with a read count per period."""
    return ownership.build_ownership_history(*read_tables(spark, source, AUDIT_LOG))


OWNERSHIP_HISTORY_SQL = f"""
WITH {AUDIT_CTE},
changes AS (
    SELECT params['catalog_name'] AS catalog_name, params['schema_name'] AS schema_name,
           params['tag_value'] AS business_owner, event_time, event_id
    FROM happenings
    WHERE succeeded AND action_name = 'setSchemaTag' AND params['tag_name'] = 'business_owner'
      AND params['catalog_name'] IS NOT NULL AND params['schema_name'] IS NOT NULL),
openings AS (
    FROM changes WINDOW w AS (PARTITION BY catalog_name, schema_name ORDER BY event_time, event_id)
    QUALIFY row_number() OVER w = 1 OR lag(business_owner) OVER w IS DISTINCT FROM business_owner),
periods AS (
    SELECT catalog_name, schema_name, row_number() OVER w AS period_no, business_owner,
           event_time AS valid_from, lead(event_time) OVER w AS valid_to
    FROM openings WINDOW w AS (PARTITION BY catalog_name, schema_name ORDER BY event_time, event_id))
SELECT periods.*,
       count(*) FILTER (event_time >= valid_from AND (valid_to IS NULL OR event_time < valid_to)) AS read_count
FROM periods NATURAL LEFT JOIN (FROM happenings WHERE is_read) GROUP BY ALL
"""

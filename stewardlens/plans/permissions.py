"""Reports on grants."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stewardlens.operators import permissions
from stewardlens.plans.fragments import (
    AUDIT_CTE,
    OWNED_OBJECTS_CTE,
    OWNERS_CTE,
    LOOKBACK_START_SQL,
)
from stewardlens.plans.presets import AS_OF
from stewardlens.sources.reader import read_tables
from stewardlens.sources.relations import AUDIT_LOG, SCHEMA_PRIVILEGES, SCHEMA_TAGS


def schema_permissions(spark: SparkSession, source: str) -> DataFrame:
    """List every grant on an owned schema together with the schema's owner."""
    return permissions.schema_permissions(
        *read_tables(spark, source, SCHEMA_PRIVILEGES, SCHEMA_TAGS)
    )


SCHEMA_PERMISSIONS_SQL = (
    f"WITH {OWNED_OBJECTS_CTE} SELECT * EXCLUDE (catalog_name) FROM owned_grants"
)


def grant_count(spark: SparkSession, source: str) -> DataFrame:
    """Count the grants on all owned schemas."""
    return permissions.grant_count(schema_permissions(spark, source))


GRANT_COUNT_SQL = (
    f"WITH {OWNED_OBJECTS_CTE} SELECT count(*) AS total_grants FROM owned_grants"
)


def permission_details(spark: SparkSession, source: str) -> DataFrame:
    """Return details of the grants on owned schemas for the ownership page."""
    return permissions.permission_details(schema_permissions(spark, source))


PERMISSION_DETAILS_SQL = f"""
WITH {OWNED_OBJECTS_CTE} SELECT schema_name, grantee, privilege_type, grantor, is_grantable FROM owned_grants
"""


def grants_by_grantee(spark: SparkSession, source: str) -> DataFrame:
    """Count the grants on owned schemas per grantee and privilege, and rank the grantees by their total."""
    return permissions.grants_by_grantee(schema_permissions(spark, source))


GRANTS_BY_GRANTEE_SQL = f"""
WITH {OWNED_OBJECTS_CTE}
FROM (SELECT grantee, privilege_type, count(*) AS grant_count FROM owned_grants GROUP BY ALL)
NATURAL JOIN (
    SELECT grantee, count(*) AS grantee_total, rank() OVER (ORDER BY count(*) DESC) AS grantee_rank
    FROM owned_grants GROUP BY grantee)
"""


def effective_schema_access(spark: SparkSession, source: str) -> DataFrame:
    """Compute each grantee's effective read, write and grant permissions per schema."""
    return permissions.compute_effective_schema_access(
        *read_tables(spark, source, SCHEMA_PRIVILEGES, SCHEMA_TAGS)
    )


EFFECTIVE_SCHEMA_ACCESS_SQL = f"""
WITH {OWNERS_CTE},
holders AS (
    SELECT catalog_name, schema_name, grantee, list(DISTINCT privilege_type) AS held,
           count(*) FILTER (is_grantable = 'YES') > 0 AS can_grant
    FROM schema_privileges GROUP BY ALL)
SELECT catalog_name, schema_name, grantee, business_owner, len(held) AS privilege_count,
       held @> ['ALL PRIVILEGES'] OR held @> ['USE SCHEMA', 'SELECT'] AS can_read,
       held @> ['ALL PRIVILEGES'] OR held @> ['USE SCHEMA', 'MODIFY'] AS can_write, can_grant
FROM holders NATURAL LEFT JOIN owners
"""


def unused_grants(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find revocation candidates: users' schema read grants that have not been used in the last 30 days."""
    return permissions.unused_grants(
        *read_tables(spark, source, SCHEMA_PRIVILEGES, SCHEMA_TAGS, AUDIT_LOG), as_of
    )


UNUSED_GRANTS_SQL = f"""
WITH {OWNERS_CTE}, {AUDIT_CTE}
SELECT catalog_name, schema_name, grantee, business_owner, max(event_time) AS last_read
FROM schema_privileges NATURAL LEFT JOIN owners
NATURAL LEFT JOIN (SELECT *, user_email AS grantee FROM deliveries WHERE is_read)
WHERE privilege_type IN ('SELECT', 'ALL PRIVILEGES') AND contains(grantee, '@')
GROUP BY ALL HAVING last_read IS NULL OR last_read < {LOOKBACK_START_SQL}
"""


def grant_drift(spark: SparkSession, source: str) -> DataFrame:
    """Detect drift between the privilege snapshot and the permission changes in the audit log."""
    return permissions.detect_grant_drift(
        *read_tables(spark, source, SCHEMA_PRIVILEGES, AUDIT_LOG)
    )


GRANT_DRIFT_SQL = f"""
WITH {AUDIT_CTE},
changes AS (
    SELECT params['catalog_name'] AS catalog_name, params['schema_name'] AS schema_name,
           params['grantee'] AS grantee, params['privilege_type'] AS privilege_type,
           if(params['change'] = 'add', 'missing', 'not_revoked') AS drift,
           event_time AS changed_at, user_email AS changed_by, event_id
    FROM deliveries WHERE succeeded AND action_name = 'updatePermissions' AND params['change'] IN ('add', 'remove')),
latest AS (
    SELECT DISTINCT ON (catalog_name, schema_name, grantee, privilege_type) * EXCLUDE (event_id)
    FROM changes WHERE catalog_name || schema_name || grantee || privilege_type IS NOT NULL
    ORDER BY changed_at DESC, event_id DESC),
held AS (FROM schema_privileges WHERE inherited_from = 'NONE' OR inherited_from IS NULL)
FROM latest NATURAL ANTI JOIN held WHERE drift = 'missing'
UNION ALL FROM latest NATURAL SEMI JOIN held WHERE drift = 'not_revoked'
"""

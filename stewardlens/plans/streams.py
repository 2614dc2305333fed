"""Streaming jobs. Each incrementally processes new log files and returns its output table.

When rerun with the same `output`, a job resumes from its checkpoint. If `every` is set, it keeps running and
polls for new files at that trigger interval.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stewardlens.plans.fragments import AUDIT_CTE, CATALOG_ACTIVITY_CTE, OWNERS_CTE
from stewardlens.plans.presets import CATALOG, resolve_output_folder
from stewardlens.sources.reader import read_tables
from stewardlens.sources.relations import SCHEMA_TAGS
from stewardlens.streaming.audit import (
    AuditArchive,
    DeniedAccessAlerts,
    GrantFirstUse,
    LastAccess,
    OwnerActivity,
)
from stewardlens.streaming.lineage import LineageEdges
from stewardlens.streaming.workload import QueryActivity


def stream_audit_archive(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain a flattened, deduplicated archive of audit events, and quarantine invalid records."""
    return AuditArchive(spark, resolve_output_folder(spark, output)).run(source, every)


STREAM_AUDIT_ARCHIVE_SQL = f"""
WITH {AUDIT_CTE}
SELECT event_id, event_time, event_date, user_email, action_name, object_accessed, service_name,
       source_ip_address, status_code
FROM happenings WHERE service_name || action_name IS NOT NULL
"""


def stream_owner_activity(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain hourly access and denial counts for each owner's schemas."""
    (tags,) = read_tables(spark, source, SCHEMA_TAGS)
    return OwnerActivity(spark, resolve_output_folder(spark, output), tags).run(
        source, every
    )


STREAM_OWNER_ACTIVITY_SQL = f"""
WITH {AUDIT_CTE}, {OWNERS_CTE}
SELECT business_owner, date_trunc('hour', event_time) AS hour_start, count(*) AS access_count,
       count(*) FILTER (is_denial) AS denied_count
FROM happenings NATURAL JOIN owners WHERE is_access AND business_owner IS NOT NULL GROUP BY ALL
"""


def stream_denied_access_alerts(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Record alerts for users with five or more access denials in a ten-minute sliding window."""
    return DeniedAccessAlerts(spark, resolve_output_folder(spark, output)).run(
        source, every
    )


STREAM_DENIED_ACCESS_ALERTS_SQL = f"""
WITH {AUDIT_CTE},
windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5])) AS window_start
    FROM happenings WHERE is_denial AND user_email IS NOT NULL)
SELECT user_email, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS denied_count,
       count(DISTINCT object_accessed) AS object_count
FROM windowed GROUP BY ALL HAVING denied_count >= 5
"""


def stream_last_access(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain a table of each object's first and last read timestamps and its most recent reader."""
    return LastAccess(spark, resolve_output_folder(spark, output)).run(source, every)


STREAM_LAST_ACCESS_SQL = f"""
WITH {AUDIT_CTE}
SELECT object_accessed, min(event_time) OVER (PARTITION BY object_accessed) AS first_read, event_time AS last_read,
       user_email AS last_user, source_ip_address AS last_ip
FROM deliveries WHERE is_read AND object_accessed IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY object_accessed ORDER BY event_time DESC, event_id DESC) = 1
"""


def stream_grant_first_use(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain a table of new grants, each with the grantee's first read of the schema within one day, if any."""
    return GrantFirstUse(spark, resolve_output_folder(spark, output)).run(source, every)


STREAM_GRANT_FIRST_USE_SQL = f"""
WITH {AUDIT_CTE},
given AS (
    SELECT event_id AS grant_event_id, params['catalog_name'] AS catalog_name, params['schema_name'] AS schema_name,
           params['grantee'] AS grantee, event_time AS granted_at
    FROM happenings WHERE succeeded AND action_name = 'updatePermissions' AND params['change'] = 'add')
SELECT given.*, if(event_time <= granted_at + INTERVAL 1 DAY, event_time, NULL) AS first_read
FROM given ASOF LEFT JOIN (FROM deliveries WHERE is_read) seen
    ON seen.catalog_name = given.catalog_name AND seen.schema_name = given.schema_name AND user_email = grantee
    AND granted_at <= event_time
WHERE given.catalog_name || given.schema_name || grantee IS NOT NULL
"""


def stream_lineage_edges(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain the distinct table lineage edges with their first-seen and last-seen timestamps."""
    return LineageEdges(spark, resolve_output_folder(spark, output)).run(source, every)


STREAM_LINEAGE_EDGES_SQL = """
SELECT source_table_full_name, target_table_full_name, count(*) AS event_count, min(event_time) AS first_seen,
       max(event_time) AS last_seen,
       first(entity_type ORDER BY event_time DESC, entity_type NULLS LAST) AS last_entity_type
FROM table_lineage WHERE source_table_full_name || target_table_full_name IS NOT NULL GROUP BY ALL
"""


def stream_query_activity(
    spark: SparkSession,
    source: str,
    *,
    catalog: str = CATALOG,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain daily per-user totals of finished queries on a catalog."""
    return QueryActivity(spark, resolve_output_folder(spark, output), catalog).run(
        source, every
    )


STREAM_QUERY_ACTIVITY_SQL = f"WITH {CATALOG_ACTIVITY_CTE} FROM daily_activity"

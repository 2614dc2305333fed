"""Audit log reports. Only `audit_trail` is limited to the latest events; the others have no event limit."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardlens.functions.times import DateRange, in_date_range
from stewardlens.operators import access, audit
from stewardlens.plans.fragments import (
    AUDIT_CTE,
    OWNED_OBJECTS_CTE,
    OWNERS_CTE,
    LOOKBACK_START_SQL,
    AUDIT_TRAIL_CTE,
)
from stewardlens.plans.presets import AS_OF, AUDIT_DATES
from stewardlens.sources.reader import read_tables
from stewardlens.sources.relations import AUDIT_LOG, CATALOG_TABLES, SCHEMA_TAGS


def _read_full_audit_trail(
    spark: SparkSession, source: str, as_of: datetime
) -> DataFrame:
    return audit.audit_trail(*read_tables(spark, source, AUDIT_LOG), as_of, limit=None)


def audit_trail(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List the latest 1000 catalog access events in the last 30 days, with user, action and object."""
    return audit.audit_trail(*read_tables(spark, source, AUDIT_LOG), as_of)


AUDIT_TRAIL_SQL = f"""
WITH {AUDIT_TRAIL_CTE}
SELECT event_time, event_date, user_email, action_name, object_accessed, service_name, source_ip_address, status_code
FROM trail ORDER BY 1 DESC, 2, 3, 4, 5, 6, 7, 8 LIMIT 1000
"""


def audit_date_facet(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    dates: DateRange | None = AUDIT_DATES,
) -> DataFrame:
    """List event dates in the last 30 days for a date filter, counting only events in the selected range."""
    return audit.audit_date_facet(
        _read_full_audit_trail(spark, source, as_of),
        in_date_range(F.col("event_date"), dates),
    )


AUDIT_DATE_FACET_SQL = f"""
WITH {AUDIT_TRAIL_CTE}
SELECT event_date, count(*) FILTER (event_date BETWEEN '2025-02-17' AND '2025-02-23') AS match_count
FROM trail GROUP BY ALL
"""


def audit_event_count(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    dates: DateRange | None = None,
) -> DataFrame:
    """Count catalog access events in the last 30 days."""
    return audit.audit_event_count(_read_full_audit_trail(spark, source, as_of), dates)


AUDIT_EVENT_COUNT_SQL = (
    f"WITH {AUDIT_TRAIL_CTE} SELECT count(*) AS audit_events FROM trail"
)


def audit_unique_users(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    dates: DateRange | None = None,
) -> DataFrame:
    """Count catalog access events and their distinct users in the last 30 days."""
    return audit.audit_unique_users(_read_full_audit_trail(spark, source, as_of), dates)


AUDIT_UNIQUE_USERS_SQL = f"""
WITH {AUDIT_TRAIL_CTE} SELECT count(*) AS audit_events, count(DISTINCT user_email) AS unique_users FROM trail
"""


def audit_daily_actions(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    dates: DateRange | None = None,
) -> DataFrame:
    """Count catalog access events per day and action in the last 30 days."""
    return audit.audit_daily_actions(
        _read_full_audit_trail(spark, source, as_of), dates
    )


AUDIT_DAILY_ACTIONS_SQL = f"""
WITH {AUDIT_TRAIL_CTE}
SELECT event_time::DATE::TIMESTAMP AS event_day, action_name, count(*) AS event_count FROM trail GROUP BY ALL
"""


def audit_top_users(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    dates: DateRange | None = None,
) -> DataFrame:
    """Rank all users by catalog access count in the last 30 days."""
    return audit.audit_top_users(_read_full_audit_trail(spark, source, as_of), dates)


AUDIT_TOP_USERS_SQL = f"""
WITH {AUDIT_TRAIL_CTE}
SELECT user_email, count(*) AS access_count, rank() OVER (ORDER BY count(*) DESC) AS user_rank
FROM trail GROUP BY user_email
"""


def audit_action_distribution(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    dates: DateRange | None = None,
) -> DataFrame:
    """Count catalog access events per action in the last 30 days."""
    return audit.audit_action_distribution(
        _read_full_audit_trail(spark, source, as_of), dates
    )


AUDIT_ACTION_DISTRIBUTION_SQL = f"WITH {AUDIT_TRAIL_CTE} SELECT action_name, count(*) AS event_count FROM trail GROUP BY ALL"


def audit_details(
    spark: SparkSession, source: str, *, dates: DateRange | None = AUDIT_DATES
) -> DataFrame:
    """Export all catalog access events in the selected date range for auditing, with no lookback limit."""
    return audit.audit_details(
        audit.audit_trail_since(*read_tables(spark, source, AUDIT_LOG), since=None),
        dates,
    )


AUDIT_DETAILS_SQL = f"""
WITH {AUDIT_CTE}
SELECT event_time, user_email, action_name, object_accessed, source_ip_address, status_code
FROM deliveries WHERE is_access AND event_date BETWEEN '2025-02-17' AND '2025-02-23'
"""


def owner_access_report(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report access and denial counts per user for each owner's schemas in the last 30 days."""
    return access.owner_access_report(
        *read_tables(spark, source, AUDIT_LOG, SCHEMA_TAGS), as_of
    )


OWNER_ACCESS_REPORT_SQL = f"""
WITH {OWNERS_CTE}, {AUDIT_CTE}
SELECT catalog_name, schema_name, user_email, business_owner, count(*) AS access_count,
       count(*) FILTER (is_denial) AS denied_count, count(DISTINCT object_accessed) AS object_count,
       min(event_time) AS first_access, max(event_time) AS last_access
FROM happenings NATURAL JOIN owners
WHERE is_access AND event_date >= {LOOKBACK_START_SQL} AND business_owner IS NOT NULL GROUP BY ALL
"""


def top_tables_per_owner(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List each owner's five most-read tables of the last 30 days."""
    return access.top_tables_per_owner(
        *read_tables(spark, source, AUDIT_LOG, CATALOG_TABLES, SCHEMA_TAGS), as_of
    )


TOP_TABLES_PER_OWNER_SQL = f"""
WITH {OWNED_OBJECTS_CTE}, {AUDIT_CTE},
counted AS (
    SELECT business_owner, table_catalog, table_schema, table_name, count(*) AS read_count,
           count(DISTINCT user_email) AS reader_count
    FROM listed NATURAL JOIN owners JOIN happenings ON object_accessed = full_name
    WHERE is_read AND event_date >= {LOOKBACK_START_SQL} AND business_owner IS NOT NULL GROUP BY ALL)
SELECT business_owner,
       row_number() OVER (
           PARTITION BY business_owner ORDER BY read_count DESC, table_catalog, table_schema, table_name
       )::INT AS place,
       * EXCLUDE (business_owner)
FROM counted QUALIFY place <= 5
"""


def access_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize each user's events so that activity can be investigated one session at a time."""
    return access.access_sessions(*read_tables(spark, source, AUDIT_LOG))


ACCESS_SESSIONS_SQL = f"""
WITH {AUDIT_CTE},
paused AS (
    SELECT *, event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE AS after_pause
    FROM happenings WHERE user_email IS NOT NULL WINDOW w AS (PARTITION BY user_email ORDER BY event_time, event_id)),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_email ORDER BY event_time, event_id) AS sitting
    FROM paused)
SELECT user_email, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS event_count,
       count(*) FILTER (is_denial) AS denied_count, count(DISTINCT object_accessed) AS object_count
FROM numbered GROUP BY user_email, sitting
"""

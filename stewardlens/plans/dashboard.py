"""Jobs that refresh the dashboard's datasets and pages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stewardlens.functions.times import DateRange
from stewardlens.jobs import dashboard
from stewardlens.operators.quality import count_table_rows
from stewardlens.plans.audit import AUDIT_TRAIL_SQL
from stewardlens.plans.fragments import OWNED_OBJECTS_CTE
from stewardlens.plans.freshness import TABLE_FRESHNESS_SQL
from stewardlens.plans.lineage import LINEAGE_EVENTS_SQL
from stewardlens.plans.ownership import OWNED_SCHEMAS_SQL
from stewardlens.plans.permissions import SCHEMA_PERMISSIONS_SQL
from stewardlens.plans.presets import (
    AS_OF,
    CATALOG,
    OWNER,
    PAGE_DATES,
    resolve_output_folder,
)
from stewardlens.plans.usage import (
    CONSUMPTION_BY_PRODUCT_SQL,
    CONSUMPTION_SQL,
    QUERY_ACTIVITY_SQL,
)


def refresh_dashboard(
    spark: SparkSession,
    source: str,
    *,
    catalog: str = CATALOG,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Overwrite the seven dashboard datasets and return their row counts."""
    datasets = dashboard.refresh_dashboard(
        spark, source, resolve_output_folder(spark, output), catalog, as_of
    )
    return count_table_rows(datasets, "dataset")


REFRESH_DASHBOARD_SQL = f"""
SELECT 'owned_schemas' AS dataset, count(*) AS row_count FROM ({OWNED_SCHEMAS_SQL})
UNION ALL SELECT 'schema_permissions', count(*) FROM ({SCHEMA_PERMISSIONS_SQL})
UNION ALL SELECT 'table_freshness', count(*) FROM ({TABLE_FRESHNESS_SQL})
UNION ALL SELECT 'audit_trail', count(*) FROM ({AUDIT_TRAIL_SQL})
UNION ALL SELECT 'lineage_events', count(*) FROM ({LINEAGE_EVENTS_SQL})
UNION ALL SELECT 'query_activity', count(*) FROM ({QUERY_ACTIVITY_SQL})
UNION ALL SELECT 'consumption', count(*) FROM ({CONSUMPTION_SQL})
"""


def ownership_page(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    owner: str | None = OWNER,
    output: str | None = None,
) -> DataFrame:
    """Write the ownership page and its detail tables, and return the metrics for all its widgets."""
    return dashboard.ownership_page(
        spark, source, resolve_output_folder(spark, output), as_of, owner
    )


OWNERSHIP_PAGE_SQL = f"""
WITH {OWNED_OBJECTS_CTE}, held AS (FROM schemata NATURAL JOIN owners)
SELECT 'grants_by_grantee' AS widget, grantee AS label, privilege_type AS series, count(*) AS value
FROM owned_grants GROUP BY ALL
UNION ALL SELECT 'owner_facet', business_owner, NULL, count(*) FROM held GROUP BY business_owner
UNION ALL SELECT 'schema_count', NULL, NULL, count(*) FROM held WHERE business_owner = 'data.steward@corp.example'
UNION ALL SELECT 'table_count', NULL, NULL, count(*) FROM owned_tables
UNION ALL SELECT 'grant_count', NULL, NULL, count(*) FROM owned_grants
UNION ALL SELECT 'freshness_issue_count', NULL, NULL, count(*) FROM owned_tables WHERE freshness_status <> 'Fresh'
UNION ALL SELECT 'freshness_distribution', freshness_status, NULL, count(*) FROM owned_tables GROUP BY 2
"""


def access_page(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    dates: DateRange | None = PAGE_DATES,
    output: str | None = None,
) -> DataFrame:
    """Write the access page from the latest 1000 access events, and return the metrics for all its widgets."""
    return dashboard.access_page(
        spark, source, resolve_output_folder(spark, output), as_of, dates
    )


ACCESS_PAGE_SQL = f"""
WITH newest AS (SELECT *, event_date BETWEEN '2025-03-04' AND '2025-03-05' AS chosen FROM ({AUDIT_TRAIL_SQL})),
shown AS (FROM newest WHERE chosen)
SELECT 'audit_daily_actions' AS widget, event_time::DATE AS figure_date, action_name AS label, count(*) AS value
FROM shown GROUP BY ALL
UNION ALL SELECT 'audit_date_facet', event_date, NULL, count(*) FILTER (chosen) FROM newest GROUP BY event_date
UNION ALL SELECT 'audit_event_count', NULL, NULL, count(*) FROM shown
UNION ALL SELECT 'audit_unique_users', NULL, NULL, count(DISTINCT user_email) FROM shown
UNION ALL SELECT 'audit_top_users', NULL, user_email, count(*) FROM shown GROUP BY user_email
UNION ALL SELECT 'audit_action_distribution', NULL, action_name, count(*) FROM shown GROUP BY action_name
"""


def lineage_usage_page(
    spark: SparkSession,
    source: str,
    *,
    catalog: str = CATALOG,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Write the lineage and usage page and its detail table, and return the metrics for all its widgets."""
    return dashboard.lineage_usage_page(
        spark, source, resolve_output_folder(spark, output), catalog, as_of
    )


LINEAGE_USAGE_PAGE_SQL = f"""
WITH newest AS ({LINEAGE_EVENTS_SQL}), activity AS ({QUERY_ACTIVITY_SQL})
SELECT 'consumption_by_product' AS widget, usage_date AS figure_date, billing_origin_product AS label,
       total_dbus AS value
FROM ({CONSUMPTION_BY_PRODUCT_SQL})
UNION ALL SELECT 'most_derived_tables', NULL, target_table_full_name, count(*) FROM newest GROUP BY 3
UNION ALL SELECT 'lineage_by_entity_type', NULL, entity_type, count(*) FROM newest GROUP BY entity_type
UNION ALL SELECT 'most_active_users', NULL, user_name, sum(query_count) FROM activity GROUP BY user_name
UNION ALL SELECT 'daily_query_volume', query_date::DATE, NULL, sum(query_count) FROM activity GROUP BY query_date
"""

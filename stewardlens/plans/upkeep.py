"""Input data quality checks and batch jobs for table maintenance."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stewardlens.functions.frames import cast_decimals_to_double
from stewardlens.jobs import consumption, metadata
from stewardlens.operators import audit, events, quality
from stewardlens.operators.metadata import get_grant_requests
from stewardlens.plans.fragments import AUDIT_CTE
from stewardlens.plans.presets import AS_OF, LOAD_DATES, resolve_output_folder
from stewardlens.sources.reader import read_tables
from stewardlens.sources.relations import (
    AUDIT_LOG,
    QUERY_HISTORY,
    SCHEMA_PRIVILEGES,
    SCHEMA_TAGS,
    SCHEMATA,
    SYSTEM_TABLES,
    TABLE_LINEAGE,
)


def check_inputs(spark: SparkSession, source: str) -> DataFrame:
    """Validate the eight system tables against their declared schemas and count nulls in each required column."""
    tables = zip(SYSTEM_TABLES, read_tables(spark, source, *SYSTEM_TABLES), strict=True)
    return quality.compute_column_completeness(
        {relation.name: df.select(*relation.required) for relation, df in tables}
    )


CHECK_INPUTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{relation.name}' AS relation, '{column}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER ({column} IS NULL) AS null_count FROM {relation.name}"
    for relation in SYSTEM_TABLES
    for column in relation.required
)


def log_health(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Check that the audit and lineage logs are readable, and count their rows since the day before `as_of`."""
    return audit.log_health(
        *read_tables(spark, source, AUDIT_LOG, TABLE_LINEAGE), as_of
    )


LOG_HEALTH_SQL = """
SELECT unnest(['audit', 'table_lineage']) AS system_table,
       unnest([(SELECT count(*) FROM audit_log WHERE event_date > '2025-03-03'),
               (SELECT count(*) FROM table_lineage WHERE event_date > '2025-03-03')]) AS row_count
"""


def audit_delivery_quality(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicate, late-arriving and anonymous audit events per date."""
    return quality.audit_delivery_quality(*read_tables(spark, source, AUDIT_LOG))


AUDIT_DELIVERY_QUALITY_SQL = """
SELECT event_date, count(DISTINCT event_id) AS event_count, count(*) - event_count AS repeated_deliveries,
       count(DISTINCT event_id) FILTER (event_time < event_date) AS late_events,
       count(DISTINCT event_id) FILTER (user_identity.email IS NULL) AS anonymous_events
FROM audit_log GROUP BY event_date
"""


def apply_schema_tags(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the logged tag changes into a stored copy of the tag table, so each schema has its latest tags."""
    tags, audit_log = read_tables(spark, source, SCHEMA_TAGS, AUDIT_LOG)
    return metadata.apply_schema_tags(
        events.get_tag_changes(audit_log), resolve_output_folder(spark, output), tags
    )


APPLY_SCHEMA_TAGS_SQL = f"""
WITH {AUDIT_CTE},
changes AS (
    SELECT params['catalog_name'] AS catalog_name, params['schema_name'] AS schema_name,
           params['tag_name'] AS tag_name, params['tag_value'] AS tag_value, event_time, event_id
    FROM deliveries WHERE succeeded AND action_name = 'setSchemaTag')
SELECT DISTINCT ON (catalog_name, schema_name, tag_name) catalog_name, schema_name, tag_name, tag_value
FROM (FROM changes UNION ALL BY NAME FROM schema_tags)
WHERE catalog_name || schema_name || tag_name IS NOT NULL
ORDER BY event_time DESC NULLS LAST, event_id DESC
"""


def apply_grants(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Apply the logged grant requests to a stored copy of the privilege table, quarantining failed requests."""
    privileges, schemata, audit_log = read_tables(
        spark, source, SCHEMA_PRIVILEGES, SCHEMATA, AUDIT_LOG
    )
    result = metadata.apply_grants(
        get_grant_requests(audit_log),
        schemata,
        resolve_output_folder(spark, output),
        privileges,
    )
    return result.privileges


APPLY_GRANTS_SQL = f"""
WITH {AUDIT_CTE},
requested AS (
    SELECT params['catalog_name'] AS catalog_name, params['schema_name'] AS schema_name,
           params['grantee'] AS grantee, params['privilege_type'] AS privilege_type,
           first(user_email ORDER BY event_time, event_id) AS asked_by
    FROM deliveries WHERE succeeded AND action_name = 'updatePermissions' AND params['change'] = 'add'
    GROUP BY 1, 2, 3, 4)
FROM schema_privileges
UNION ALL
SELECT *, 'NO', 'NONE' FROM requested NATURAL SEMI JOIN schemata NATURAL ANTI JOIN schema_privileges
WHERE grantee || privilege_type IS NOT NULL
"""


def lineage_from_runs(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Add one row per source table of each finished write statement to a stored lineage log."""
    return metadata.record_lineage(
        *read_tables(spark, source, QUERY_HISTORY), resolve_output_folder(spark, output)
    )


LINEAGE_FROM_RUNS_SQL = """
WITH inputs AS (
    SELECT DISTINCT statement_id, unnest(source_tables) AS source, target_table, entity_type, start_time
    FROM query_history WHERE execution_status = 'FINISHED' AND target_table IS NOT NULL),
pieces AS (
    SELECT *, if(len(string_split(source, '.')) = 3, string_split(source, '.'), NULL) AS read,
           if(len(string_split(target_table, '.')) = 3, string_split(target_table, '.'), NULL) AS written
    FROM inputs WHERE source IS NOT NULL)
SELECT statement_id, read[1] AS source_table_catalog, read[2] AS source_table_schema,
       source AS source_table_full_name, written[1] AS target_table_catalog, written[2] AS target_table_schema,
       target_table AS target_table_full_name, entity_type, start_time AS event_time, start_time::DATE AS event_date
FROM pieces
"""


def consumption_incremental_merge(
    spark: SparkSession,
    source: str,
    *,
    through: Sequence[date | None] = LOAD_DATES,
    output: str | None = None,
) -> DataFrame:
    """Merge new billing records into the daily consumption table, one incremental load per ingestion cutoff date."""
    (billing,) = read_tables(spark, source, consumption.BILLING_RECORDS)
    table = consumption.DailyConsumption(spark, resolve_output_folder(spark, output))
    for cutoff_date in through:
        table.load(billing, cutoff_date)
    return cast_decimals_to_double(table.read())


CONSUMPTION_INCREMENTAL_MERGE_SQL = """
SELECT usage_date, sku_name, billing_origin_product, sum(usage_quantity)::DOUBLE AS total_dbus,
       count(*) AS record_count,
       max(1 + (ingestion_date > '2025-01-31')::INT + (ingestion_date > '2025-02-28')::INT) AS last_run
FROM billing_usage GROUP BY ALL
"""

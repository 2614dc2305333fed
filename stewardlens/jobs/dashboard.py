"""Build the governance dashboard: seven datasets and three pages of metrics and detail tables."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardlens.functions.frames import cast_decimals_to_double, union_by_name
from stewardlens.functions.times import DateRange, in_date_range
from stewardlens.operators import (
    audit,
    freshness,
    lineage,
    ownership,
    permissions,
    usage,
    workload,
)
from stewardlens.sources.catalog import write_folder, write_folders
from stewardlens.sources.reader import read_tables
from stewardlens.sources.relations import (
    AUDIT_LOG,
    BILLING_USAGE,
    CATALOG_TABLES,
    QUERY_HISTORY,
    SCHEMA_PRIVILEGES,
    SCHEMA_TAGS,
    SCHEMATA,
    TABLE_LINEAGE,
)
from stewardlens.sources.scratch import materialize


@dataclass(frozen=True)
class PageLayout:
    """The output schema (column names and types) shared by all widgets on a page."""

    columns: dict[str, str]

    def widget(self, name: str, report: DataFrame, **column_map: str) -> DataFrame:
        """Project a report onto the page schema.

        `column_map` maps page columns to report columns. Unmapped page columns are null.
        """
        exprs = (
            f"CAST({column_map.get(column, 'NULL')} AS {dtype}) AS {column}"
            for column, dtype in self.columns.items()
        )
        return report.selectExpr(f"'{name}' AS widget", *exprs)


def _build_ownership_datasets(
    spark: SparkSession, source: str, as_of: datetime
) -> dict[str, DataFrame]:
    tags, schemata, privileges, tables = read_tables(
        spark, source, SCHEMA_TAGS, SCHEMATA, SCHEMA_PRIVILEGES, CATALOG_TABLES
    )
    return {
        "owned_schemas": ownership.owned_schemas(tags, schemata, tables),
        "schema_permissions": permissions.schema_permissions(privileges, tags),
        "table_freshness": freshness.table_freshness(tables, tags, as_of),
    }


def _build_audit_trail(spark: SparkSession, source: str, as_of: datetime) -> DataFrame:
    return audit.audit_trail(*read_tables(spark, source, AUDIT_LOG), as_of)


def _build_activity_datasets(
    spark: SparkSession, source: str, catalog: str, as_of: datetime
) -> dict[str, DataFrame]:
    table_lineage, history, billing = read_tables(
        spark, source, TABLE_LINEAGE, QUERY_HISTORY, BILLING_USAGE
    )
    return {
        "lineage_events": lineage.lineage_events(table_lineage, catalog, as_of),
        "query_activity": workload.query_activity(history, catalog, as_of),
        "consumption": usage.consumption(billing, as_of),
    }


def refresh_dashboard(
    spark: SparkSession, source: str, output: str, catalog: str, as_of: datetime
) -> dict[str, DataFrame]:
    """Overwrite the seven datasets under `output` using a single as-of time and return the stored datasets.

    All eight system tables are validated before anything is overwritten.
    """
    datasets = {
        **_build_ownership_datasets(spark, source, as_of),
        "audit_trail": _build_audit_trail(spark, source, as_of),
        **_build_activity_datasets(spark, source, catalog, as_of),
    }
    return write_folders(
        spark,
        output,
        {name: cast_decimals_to_double(df) for name, df in datasets.items()},
    )


def ownership_page(
    spark: SparkSession,
    source: str,
    output: str,
    as_of: datetime,
    owner: str | None = None,
) -> DataFrame:
    """Write the ownership page and its three detail tables under `output` and return the page's metrics.

    The `owner` filter applies only to the schema count and the schema list. Grant and table metrics are
    computed from the stored detail tables, so metrics and details are always consistent.
    """
    schemas, all_grants, all_tables = _build_ownership_datasets(
        spark, source, as_of
    ).values()
    details = {
        "schema_details": ownership.schema_details(schemas, owner),
        "permission_details": permissions.permission_details(all_grants),
        "freshness_details": freshness.freshness_details(all_tables),
    }
    _, grants, tables = write_folders(spark, output, details).values()
    widget = PageLayout(
        {"label": "string", "series": "string", "value": "bigint"}
    ).widget
    metrics = union_by_name(
        widget(
            "owner_facet",
            ownership.owner_facet(schemas),
            label="business_owner",
            value="match_count",
        ),
        widget(
            "schema_count",
            ownership.schema_count(schemas, owner),
            value="schemas_owned",
        ),
        widget("table_count", freshness.table_count(tables), value="total_tables"),
        widget("grant_count", permissions.grant_count(grants), value="total_grants"),
        widget(
            "freshness_issue_count",
            freshness.freshness_issue_count(tables),
            value="freshness_issues",
        ),
        widget(
            "grants_by_grantee",
            permissions.count_grants_per_privilege(grants),
            label="grantee",
            series="privilege_type",
            value="grant_count",
        ),
        widget(
            "freshness_distribution",
            freshness.freshness_distribution(tables),
            label="freshness_status",
            value="table_count",
        ),
    )
    return write_folder(metrics, output, "ownership_page")


def access_page(
    spark: SparkSession,
    source: str,
    output: str,
    as_of: datetime,
    date_range: DateRange | None = None,
) -> DataFrame:
    """Write the access page and its detail table under `output` and return the page's metrics.

    The page covers only the latest events. They are materialized so that all widgets are consistent and the
    audit log is scanned once. `date_range` filters them further.
    """
    trail = materialize(_build_audit_trail(spark, source, as_of))
    facet = audit.audit_date_facet(
        trail, in_date_range(F.col("event_date"), date_range)
    )
    widget = PageLayout(
        {"figure_date": "date", "label": "string", "value": "bigint"}
    ).widget
    metrics = union_by_name(
        widget(
            "audit_date_facet", facet, figure_date="event_date", value="match_count"
        ),
        widget(
            "audit_event_count",
            audit.audit_event_count(trail, date_range),
            value="audit_events",
        ),
        widget(
            "audit_unique_users",
            audit.audit_unique_users(trail, date_range),
            value="unique_users",
        ),
        widget(
            "audit_daily_actions",
            audit.audit_daily_actions(trail, date_range),
            figure_date="event_day",
            label="action_name",
            value="event_count",
        ),
        widget(
            "audit_top_users",
            audit.accesses_per_user(trail, date_range),
            label="user_email",
            value="access_count",
        ),
        widget(
            "audit_action_distribution",
            audit.audit_action_distribution(trail, date_range),
            label="action_name",
            value="event_count",
        ),
    )
    write_folder(audit.audit_details(trail, date_range), output, "audit_details")
    return write_folder(metrics, output, "access_page")


def lineage_usage_page(
    spark: SparkSession, source: str, output: str, catalog: str, as_of: datetime
) -> DataFrame:
    """Write the lineage and usage page and its detail table under `output` and return the page's metrics.

    The lineage widgets aggregate the stored detail table, so they all use the same set of latest events.
    """
    latest_events, activity, consumption = _build_activity_datasets(
        spark, source, catalog, as_of
    ).values()
    events = write_folder(
        lineage.lineage_details(latest_events), output, "lineage_details"
    )
    widget = PageLayout(
        {"figure_date": "date", "label": "string", "value": "double"}
    ).widget
    metrics = union_by_name(
        widget(
            "most_derived_tables",
            lineage.count_events_per_target(events),
            label=lineage.TARGET_COLUMN,
            value="edge_count",
        ),
        widget(
            "lineage_by_entity_type",
            lineage.lineage_by_entity_type(events),
            label="entity_type",
            value="event_count",
        ),
        widget(
            "consumption_by_product",
            usage.consumption_by_product(consumption),
            figure_date="usage_date",
            label=usage.PRODUCT_COLUMN,
            value="total_dbus",
        ),
        widget(
            "most_active_users",
            workload.count_queries_per_user(activity),
            label="user_name",
            value="query_count",
        ),
        widget(
            "daily_query_volume",
            workload.daily_query_volume(activity),
            figure_date="query_date",
            value="query_count",
        ),
    )
    return write_folder(metrics, output, "lineage_usage_page")

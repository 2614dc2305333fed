"""Test batch job outputs, failure recovery and idempotency."""

import logging
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stewardlens.functions.times import DAY
from stewardlens.jobs import dashboard, marts, metadata, sample_catalog
from stewardlens.jobs.consumption import DailyConsumption
from stewardlens.operators import events
from stewardlens.operators.metadata import get_grant_requests
from stewardlens.plans import audit, freshness, lineage, ownership, permissions, usage
from stewardlens.sources.catalog import METADATA_SCHEMA, Catalog
from stewardlens.sources.incremental import MergedTable
from stewardlens.sources.reader import InputError, read_tables
from stewardlens.sources.relations import (
    AUDIT_LOG,
    BILLING_USAGE,
    QUERY_HISTORY,
    SCHEMA_PRIVILEGES,
    SCHEMA_TAGS,
    SCHEMATA,
    TABLE_LINEAGE,
)
from tests import awkward
from tests.comparing import assert_matches_sql, assert_rows
from tests.rows import (
    NOW,
    grant,
    grant_change,
    schema,
    make_query_history_row,
    make_schema_tag,
    make_tag_change_event,
    write_source_tables,
)
from tests.stopping import Stopped, inject_failure


def test_sample_catalog_recovers_from_failure_and_writes_metadata(
    spark, tmp_path, caplog
):
    catalog = Catalog(spark, "demo", f"{tmp_path}/catalogs")
    grants = (*sample_catalog.GRANTS, ("no_such_schema", "interns", "SELECT"))
    with inject_failure(sample_catalog, "store_derived_tables"), pytest.raises(Stopped):
        sample_catalog.setup_sample_catalog(catalog, 1, NOW, grants)
    assert "derive_marts: failed" in caplog.text

    setup = sample_catalog.setup_sample_catalog(catalog, 2, NOW + DAY, grants)
    successful_steps = dict.fromkeys(
        ["create_schemas", "tag_owners", "fill_tables", "derive_marts"], "done"
    )
    assert setup.outcomes == successful_steps | {
        "grant_access": "done, but 2 grants failed"
    }
    assert_rows(
        setup.inventory.selectExpr("count(*)", "sum(source_count)", "max(row_count)"),
        [(11, 7, 20000)],
    )
    assert spark.table("demo__sales_data.customer_ltv").count() == 1000
    assert_rows(
        spark.read.parquet(catalog.folder(METADATA_SCHEMA, "schemata")).select(
            "created"
        ),
        [(NOW,)] * 4,
    )

    page_df = dashboard.ownership_page(
        spark, catalog.folder(METADATA_SCHEMA), f"{tmp_path}/page", NOW
    )
    assert_rows(
        page_df.filter("label IS NULL").select("widget", "value"),
        [
            ("schema_count", 4),
            ("table_count", 11),
            ("grant_count", 16),
            ("freshness_issue_count", 0),
        ],
    )


def test_rebuild_overwrites_marts_without_duplicating_lineage(
    spark, company, awkward_company, tmp_path
):
    catalog = Catalog(spark, "shop", str(tmp_path))
    first_run_rows = marts.rebuild_business_marts(
        catalog, awkward_company, NOW
    ).collect()
    with inject_failure(Catalog, "write_table", call=3), pytest.raises(Stopped):
        marts.rebuild_business_marts(catalog, company, NOW)
    assert_rows(
        marts.rebuild_business_marts(catalog, awkward_company, NOW), first_run_rows
    )

    (lineage_df,) = read_tables(spark, catalog.folder(METADATA_SCHEMA), TABLE_LINEAGE)
    assert lineage_df.count() == lineage_df.distinct().count() == 4 + 4 + 2 + 2
    assert_rows(
        lineage_df.filter(
            "target_table_full_name = 'shop.marketing_data.campaign_roi'"
        ).select("source_table_full_name"),
        [("shop.marketing_data.campaigns",), ("shop.marketing_data.leads",)],
    )


def test_mart_refresh_reads_catalog_tables_without_rewriting_them(spark, tmp_path):
    catalog = Catalog(spark, "edited", str(tmp_path))
    sample_catalog.setup_sample_catalog(catalog, 1, NOW)
    catalog.write_table(
        catalog.read_table(marts.SALES, "orders").withColumn("amount", F.lit(2)),
        marts.SALES,
        "orders",
    )
    original_files = set(tmp_path.rglob("part-*"))
    with inject_failure(Catalog, "write_table", call=3), pytest.raises(Stopped):
        marts.refresh_catalog_marts(catalog, NOW)

    mart_metrics = {
        row.mart: row[1:] for row in marts.refresh_catalog_marts(catalog, NOW).collect()
    }
    assert (mart_metrics["order_summary"], mart_metrics["customer_ltv"]) == (
        (1, 225, 10_000),
        (2, 500, 10_000),
    )
    assert catalog.read_table(METADATA_SCHEMA, TABLE_LINEAGE.name).count() == 7
    assert {path.parent.name for path in original_files if not path.exists()} == {
        *mart_metrics,
        TABLE_LINEAGE.name,
    }


def test_missing_input_fails_before_writing_output(spark, tmp_path):
    available_tables = [
        table
        for table in awkward.tables(seed=1)
        if table[0].name not in ("budgets", "billing_usage")
    ]
    source = write_source_tables(tmp_path / "in", available_tables)
    output = tmp_path / "out"
    with pytest.raises(InputError, match="budgets"):
        marts.rebuild_business_marts(
            Catalog(spark, "unbuilt", str(output)), source, NOW
        )
    with pytest.raises(InputError, match="billing_usage"):
        dashboard.refresh_dashboard(spark, source, str(output), "core_prod", NOW)
    with pytest.raises(InputError, match="unbuilt.sales_data.orders"):
        marts.refresh_catalog_marts(Catalog(spark, "unbuilt", str(output)), NOW)
    assert not output.exists()


def test_dashboard_writes_complete_datasets_and_detail_tables(
    spark, company, awkward_company, tmp_path
):
    output, day = str(tmp_path), date(2025, 3, 4)
    dashboard.refresh_dashboard(
        spark, awkward_company, output, "core_prod", NOW - 9 * DAY
    )
    dashboard.refresh_dashboard(spark, company, output, "core_prod", NOW)
    dashboard.ownership_page(spark, company, output, NOW, "data.steward@corp.example")
    dashboard.access_page(spark, company, output, NOW, (day, day))
    dashboard.lineage_usage_page(spark, company, output, "core_prod", NOW)

    expected = {
        "owned_schemas": ownership.OWNED_SCHEMAS_SQL,
        "schema_permissions": permissions.SCHEMA_PERMISSIONS_SQL,
        "table_freshness": freshness.TABLE_FRESHNESS_SQL,
        "audit_trail": audit.AUDIT_TRAIL_SQL,
        "lineage_events": lineage.LINEAGE_EVENTS_SQL,
        "query_activity": usage.QUERY_ACTIVITY_SQL,
        "consumption": usage.CONSUMPTION_SQL,
        "schema_details": f"FROM ({ownership.SCHEMA_DETAILS_SQL}) WHERE business_owner = 'data.steward@corp.example'",
        "permission_details": permissions.PERMISSION_DETAILS_SQL,
        "freshness_details": freshness.FRESHNESS_DETAILS_SQL,
        "audit_details": f"""
            SELECT * EXCLUDE (event_date, service_name) FROM ({audit.AUDIT_TRAIL_SQL}) WHERE event_date = '{day}'""",
        "lineage_details": f"SELECT COLUMNS('full_name'), entity_type, event_time FROM ({lineage.LINEAGE_EVENTS_SQL})",
    }
    for name, sql in expected.items():
        assert_matches_sql(spark.read.parquet(f"{output}/{name}"), sql, company)


def test_tag_changes_merge_into_stored_tags(table, tmp_path):
    snapshot_df = table(
        SCHEMA_TAGS,
        make_schema_tag("sales", "old"),
        make_schema_tag("sales", "42", kind="cost_center"),
        make_schema_tag("hr", "old"),
    )

    def apply_changes(*changes: dict):
        stored_df = metadata.apply_schema_tags(
            events.get_tag_changes(table(AUDIT_LOG, *changes)),
            str(tmp_path),
            snapshot_df,
        )
        return stored_df.select("schema_name", "tag_value")

    apply_changes(
        make_tag_change_event(NOW, "newest", "hr"),
        make_tag_change_event(NOW - DAY, "late", "hr"),
        make_tag_change_event(NOW, "no", status=403),
    )
    second_batch = (
        make_tag_change_event(NOW, "tied"),
        make_tag_change_event(NOW, None),
        make_tag_change_event(NOW, "", "unlisted"),
    )
    for _ in range(2):
        assert_rows(
            apply_changes(*second_batch),
            [("sales", None), ("sales", "42"), ("hr", "newest"), ("unlisted", "")],
        )


def test_tag_merge_ignores_outdated_change_and_applies_newer_snapshot(table, tmp_path):
    def apply_change(change: dict, *snapshot_rows: dict):
        updates_df = events.get_tag_changes(table(AUDIT_LOG, change))
        return metadata.apply_schema_tags(
            updates_df, str(tmp_path), table(SCHEMA_TAGS, *snapshot_rows)
        )

    apply_change(
        make_tag_change_event(NOW, "newest"),
        make_schema_tag("sales", "listed"),
        make_schema_tag("hr", "listed"),
    )
    stored_df = apply_change(
        make_tag_change_event(NOW - DAY, "late"),
        make_schema_tag("sales", "listed"),
        make_schema_tag("hr", "relisted"),
        make_schema_tag("ops", "added"),
    )
    assert_rows(
        stored_df.select("schema_name", "tag_value"),
        [("sales", "newest"), ("hr", "relisted"), ("ops", "added")],
    )


def test_incremental_grants_match_single_batch(table, tmp_path):
    def apply_requests(requests: list[dict], *snapshot_rows: dict):
        requests_df = get_grant_requests(table(AUDIT_LOG, *requests))
        snapshot_df = table(SCHEMA_PRIVILEGES, *snapshot_rows)
        return metadata.apply_grants(
            requests_df, table(SCHEMATA, schema()), str(tmp_path), snapshot_df
        ).privileges

    existing_grants = [
        grant("heir", "SELECT", inherited_from=origin) for origin in ("CATALOG", "NONE")
    ]
    apply_requests(
        [
            grant_change(NOW, by="second", grantee="new"),
            grant_change(grantee="listed later"),
        ],
        existing_grants[0],
    )
    stored_df = apply_requests(
        [grant_change(NOW - DAY, by="first", grantee="new")],
        *existing_grants,
        grant("listed later", "SELECT"),
    )
    assert_rows(
        stored_df.select("grantee", "grantor", "inherited_from"),
        [
            ("heir", None, "CATALOG"),
            ("heir", None, "NONE"),
            ("new", "first", "NONE"),
            ("listed later", None, None),
        ],
    )


def test_apply_grants_is_idempotent_and_reports_failures(table, tmp_path, caplog):
    snapshot_df = table(
        SCHEMA_PRIVILEGES, grant("heir", "SELECT", inherited_from="CATALOG")
    )
    audit_df = table(
        AUDIT_LOG,
        grant_change(grantee="heir"),
        grant_change(NOW, by="second", grantee="new"),
        grant_change(NOW - DAY, by="first", grantee="new"),
        grant_change(change="remove", grantee="new"),
        grant_change(schema_name="unknown"),
        grant_change(grantee=None),
    )
    for _ in range(2):
        with caplog.at_level(logging.WARNING):
            result = metadata.apply_grants(
                get_grant_requests(audit_df),
                table(SCHEMATA, schema()),
                str(tmp_path),
                snapshot_df,
            )
        assert_rows(
            result.privileges.select(
                "grantee", "grantor", "is_grantable", "inherited_from"
            ),
            [("heir", None, None, "CATALOG"), ("new", "first", "NO", "NONE")],
        )
        assert_rows(
            result.failures.select("failure"),
            [("unknown schema",), ("missing grantee",)],
        )
    assert "2 grant requests failed" in caplog.text


def test_overlapping_query_histories_produce_deduplicated_lineage_for_reports(
    spark, table, tmp_path
):
    queries = [
        make_query_history_row(
            target_table="core_prod.s.out", source_tables=[name, name, None]
        )
        for name in "abc"
    ]
    for history in (queries[:2], queries[1:], queries):
        metadata.record_lineage(table(QUERY_HISTORY, *history), str(tmp_path))
    assert_rows(
        lineage.most_derived_tables(spark, str(tmp_path)), [("core_prod.s.out", 3, 1)]
    )


def make_usage_row(
    record_id: int | None, usage_date: date, ingestion_date: date, units: str | None
) -> dict:
    quantity = units and Decimal(units)
    return {
        "record_id": record_id,
        "usage_date": usage_date,
        "ingestion_date": ingestion_date,
        "usage_quantity": quantity,
    }


@pytest.mark.parametrize("step", ["merge", "replace"])
def test_late_records_for_loaded_dates_are_counted_once_after_failure(
    spark, table, tmp_path, step
):
    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)
    initial_rows = [
        make_usage_row(1, monday, monday, "1"),
        make_usage_row(2, monday, tuesday, "10"),
    ]
    full_billing_df = table(
        BILLING_USAGE,
        *initial_rows,
        make_usage_row(3, monday, tuesday, "100"),
        make_usage_row(4, monday, monday, "1000"),
    )
    DailyConsumption(spark, str(tmp_path)).load(table(BILLING_USAGE, *initial_rows))
    with inject_failure(MergedTable, step), pytest.raises(Stopped):
        DailyConsumption(spark, str(tmp_path)).load(full_billing_df)
    for _ in range(2):
        consumption = DailyConsumption(spark, str(tmp_path))
        consumption.load(full_billing_df)
        assert_rows(consumption.read(), [(monday, None, None, 1111, 4, 2)])


def test_late_billing_records_are_deduplicated(spark, table, tmp_path):
    day = NOW.date()
    consumption = DailyConsumption(spark, str(tmp_path))
    initial_row = make_usage_row(1, day, day, "1")
    late_row = make_usage_row(2, day, day, "10")
    consumption.load(table(BILLING_USAGE, initial_row))
    consumption.load(table(BILLING_USAGE, initial_row, late_row, late_row))
    assert_rows(consumption.read(), [(day, None, None, 11, 2, 2)])


def test_rejects_billing_record_with_null_id(spark, table, tmp_path):
    with pytest.raises(InputError, match="record_id"):
        DailyConsumption(spark, str(tmp_path)).load(
            table(BILLING_USAGE, make_usage_row(None, NOW.date(), NOW.date(), "1"))
        )


def test_correction_updates_past_date_without_double_counting(spark, table, tmp_path):
    january = date(2025, 1, 9)
    february = date(2025, 2, 9)
    records = [
        (january, january, "0.1"),
        (january, february, "-0.1"),
        (february, february, None),
    ]
    billing_df = table(
        BILLING_USAGE,
        *(
            make_usage_row(record_id, *record)
            for record_id, record in enumerate(records)
        ),
    )
    for cutoff_date in (january, january, february, None, february, january):
        consumption = DailyConsumption(spark, str(tmp_path))
        consumption.load(billing_df, cutoff_date)
    assert consumption.table.resume().position == february.isoformat()
    assert_rows(
        consumption.read(),
        [(january, None, None, 0, 2, 2), (february, None, None, None, 1, 2)],
    )

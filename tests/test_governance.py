"""Test ownership, freshness and grant reports on datasets small enough to verify by hand."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from stewardlens.functions.times import DAY, HOUR
from stewardlens.operators import freshness, ownership, permissions
from stewardlens.sources.relations import (
    AUDIT_LOG,
    CATALOG_TABLES,
    QUERY_HISTORY,
    SCHEMA_PRIVILEGES,
    SCHEMA_TAGS,
    SCHEMATA,
    TABLE_LINEAGE,
)
from tests.comparing import assert_rows
from tests.rows import (
    NOW,
    make_audit_event,
    make_lineage_row,
    grant,
    grant_change,
    listed,
    schema,
    make_query_history_row,
    make_schema_tag,
    make_tag_change_event,
)

SECOND = timedelta(seconds=1)
LOOKBACK_START = datetime(2025, 2, 3)


def test_owned_schemas_require_tag_and_schema_in_same_catalog(table):
    owned_df = ownership.owned_schemas(
        table(
            SCHEMA_TAGS,
            make_schema_tag("sales"),
            make_schema_tag("views", None),
            make_schema_tag("dropped"),
            make_schema_tag("untagged", kind="Business_Owner"),
        ),
        table(
            SCHEMATA,
            schema("sales"),
            schema("sales", "other"),
            schema("views"),
            schema("untagged"),
        ),
        table(
            CATALOG_TABLES,
            listed("main.sales.a"),
            listed("other.sales.a"),
            listed("main.views.v", kind="VIEW"),
        ),
    )
    assert_rows(
        owned_df.select("schema_name", "business_owner", "table_count"),
        [("sales", "ann", 1), ("views", None, 0)],
    )
    assert_rows(ownership.owner_facet(owned_df, F.lit(False)), [("ann", 0), (None, 0)])
    assert_rows(ownership.schema_count(owned_df, "nobody"), [(0,)])
    assert_rows(
        ownership.schema_details(owned_df, "ann"), [("main", "sales", "ann", None, 1)]
    )


def test_freshness_boundaries_and_order(table):
    ages = [-1.5 * HOUR, DAY - SECOND, DAY, 3 * DAY - SECOND, 3 * DAY]
    tables = [
        listed("main.sales.unknown", None),
        *(listed(f"main.sales.{age}", NOW - age) for age in reversed(ages)),
    ]
    freshness_df = freshness.table_freshness(
        table(CATALOG_TABLES, *tables), table(SCHEMA_TAGS, make_schema_tag()), NOW
    )
    assert freshness_df.select("hours_since_update", "freshness_status").collect() == [
        (-1, "Fresh"),
        (23, "Fresh"),
        (24, "Stale"),
        (71, "Stale"),
        (72, "Critical"),
        (None, "Critical"),
    ]


def test_read_in_audit_lineage_or_query_history_marks_table_as_used(table):
    names = (
        "audited",
        "traced",
        "queried",
        "refused",
        "failed",
        "written",
        "forgotten",
    )
    unused_df = freshness.find_unused_tables(
        table(CATALOG_TABLES, *(listed(f"main.sales.{name}") for name in names)),
        table(SCHEMA_TAGS),
        table(
            AUDIT_LOG,
            make_audit_event(LOOKBACK_START, target="main.sales.audited"),
            make_audit_event(
                LOOKBACK_START - SECOND,
                target="main.sales.forgotten",
                event_date=NOW.date(),
            ),
            make_audit_event(target="main.sales.refused", status=403),
        ),
        table(
            TABLE_LINEAGE, make_lineage_row("main.sales.traced", "main.sales.written")
        ),
        table(
            QUERY_HISTORY,
            make_query_history_row(source_tables=[None, "main.sales.queried"]),
            make_query_history_row(
                source_tables=["main.sales.failed"], execution_status="FAILED"
            ),
        ),
        NOW,
    )
    assert_rows(
        unused_df.select("table_name", "last_used"),
        [
            ("refused", None),
            ("failed", None),
            ("written", None),
            ("forgotten", LOOKBACK_START - SECOND),
        ],
    )


def test_detects_each_ownership_gap_type(table):
    gaps_df = ownership.find_ownership_gaps(
        table(
            SCHEMA_TAGS,
            make_schema_tag("fine", "ann"),
            make_schema_tag("dropped", None),
            make_schema_tag("blank", "  "),
            make_schema_tag("tab", "\t"),
        ),
        table(SCHEMATA, *map(schema, ["fine", "untagged", "blank", "tab"])),
        table(CATALOG_TABLES, listed("main.dropped.a")),
        table(SCHEMA_PRIVILEGES, grant("bob", "SELECT", "blank")),
        table(
            AUDIT_LOG, make_audit_event(user="ann", status=403, service_name="signOn")
        ),
        NOW,
    )
    assert_rows(
        gaps_df.select("schema_name", "gap", "table_count", "grant_count"),
        [
            ("dropped", "dropped_schema", 1, 0),
            ("untagged", "untagged", 0, 0),
            ("blank", "blank_owner", 0, 1),
            ("tab", "inactive_owner", 0, 0),
        ],
    )


def test_reads_are_attributed_to_owner_at_event_time(table):
    next_day = NOW + DAY
    duplicate_read = make_audit_event(next_day)
    audit_df = table(
        AUDIT_LOG,
        make_audit_event(NOW - SECOND),
        make_audit_event(NOW),
        make_tag_change_event(NOW, "ann"),
        make_tag_change_event(NOW + 5 * HOUR, "ann"),
        make_audit_event(next_day - SECOND),
        make_tag_change_event(next_day, "bob"),
        make_tag_change_event(next_day, None),
        make_tag_change_event(next_day + DAY, None),
        duplicate_read,
        duplicate_read,
    )
    assert_rows(
        ownership.build_ownership_history(audit_df).drop("catalog_name", "schema_name"),
        [
            (1, "ann", NOW, next_day, 2),
            (2, "bob", next_day, next_day, 0),
            (3, None, next_day, None, 1),
        ],
    )


def test_same_schema_name_across_catalogs_yields_duplicate_permission_rows(table):
    permissions_df = permissions.schema_permissions(
        table(
            SCHEMA_PRIVILEGES,
            grant("bob", "SELECT"),
            grant("bob", "SELECT", catalog="other"),
        ),
        table(SCHEMA_TAGS, make_schema_tag(), make_schema_tag(catalog="other")),
    )
    assert_rows(
        permissions_df, [("sales", "bob", "SELECT", None, None, None, "ann")] * 2
    )


def test_select_and_modify_require_use_schema(table):
    privileges_df = table(
        SCHEMA_PRIVILEGES,
        grant("locked out", "SELECT"),
        grant("locked out", "MODIFY", is_grantable="YES"),
        grant("reader", "SELECT"),
        grant("reader", "USE SCHEMA", inherited_from="CATALOG"),
        grant("admin", "ALL PRIVILEGES"),
    )
    access_df = permissions.compute_effective_schema_access(
        privileges_df, table(SCHEMA_TAGS)
    )
    assert_rows(
        access_df.select("grantee", "can_read", "can_write", "can_grant"),
        [
            ("locked out", False, False, True),
            ("reader", True, False, False),
            ("admin", True, True, False),
        ],
    )


def test_grant_drift_uses_only_latest_change(table):
    drift_df = permissions.detect_grant_drift(
        table(
            SCHEMA_PRIVILEGES,
            grant("kept", "SELECT"),
            grant("heir", "SELECT", inherited_from="CATALOG"),
        ),
        table(
            AUDIT_LOG,
            *(grant_change(grantee=name) for name in ("kept", "gone", "heir")),
            *(grant_change(change="remove", grantee=name) for name in ("kept", "gone")),
        ),
    )
    assert_rows(
        drift_df.select("grantee", "drift"),
        [("kept", "not_revoked"), ("heir", "missing")],
    )

"""Check reports against hand-computed results so that correctness does not rely solely on the library's reference SQL."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from stewardlens.cli import discover_commands
from stewardlens.functions.times import DAY, HOUR, MICROSECOND
from stewardlens.sources.relations import SYSTEM_TABLES
from tests.comparing import assert_rows
from tests.rows import (
    NOW,
    make_audit_event,
    make_lineage_row,
    grant,
    listed,
    schema,
    make_query_history_row,
    make_schema_tag,
    write_source_tables,
)

ANN = "ann@corp.example"
BOB = "bob@corp.example"
CAT = "cat@corp.example"
ORDERS = "main.sales.orders"
STAFF = "main.hr.staff"
TODAY, CUTOFF = NOW.date(), datetime(2025, 2, 3)
BEFORE_CUTOFF = CUTOFF - MICROSECOND


@pytest.fixture
def report(spark, tmp_path):
    """Return a callable that runs a plan on the given system table rows. Omitted tables are empty."""

    def run_report(name: str, **tables: list[dict]):
        source = write_source_tables(
            tmp_path,
            [(relation, tables.get(relation.name, [])) for relation in SYSTEM_TABLES],
        )
        return discover_commands()[name](spark, source)

    return run_report


def test_owner_scorecard(report):
    result_df = report(
        "owner_scorecard",
        schemata=[schema("sales"), schema("hr"), schema("empty")],
        schema_tags=[
            make_schema_tag("sales"),
            make_schema_tag("hr"),
            make_schema_tag("unlisted"),
            make_schema_tag("empty", "bob"),
        ],
        catalog_tables=[
            listed(ORDERS, NOW - DAY),
            listed(STAFF),
            listed("main.sales.view", None, "VIEW"),
        ],
        schema_privileges=[
            grant("readers", "SELECT"),
            grant("readers", "SELECT", "unlisted"),
        ],
        audit_log=[
            *[make_audit_event()] * 2,
            make_audit_event(target=STAFF, status=403),
            make_audit_event(user=None),
            make_audit_event(BEFORE_CUTOFF, BOB),
        ],
    )
    assert_rows(result_df, [("ann", 2, 2, 1, 1, 3, 1), ("bob", 1, 0, 0, 0, 0, 0)])


def test_owner_access_report(report):
    audit_rows = [
        *[make_audit_event(CUTOFF)] * 2,
        make_audit_event(target="main.sales", status=401),
        make_audit_event(user=None, status=404),
    ]
    audit_rows += [
        make_audit_event(BEFORE_CUTOFF),
        make_audit_event(target="orders"),
        make_audit_event(target=STAFF),
    ]
    assert_rows(
        report(
            "owner_access_report",
            schema_tags=[make_schema_tag(), make_schema_tag("hr", None)],
            audit_log=audit_rows,
        ),
        [
            ("main", "sales", ANN, "ann", 2, 1, 2, CUTOFF, NOW),
            ("main", "sales", None, "ann", 1, 0, 1, NOW, NOW),
        ],
    )


def test_top_tables_per_owner(report):
    table_names = [f"main.sales.{letter}" for letter in "abcdeZ"]
    audit_rows = [make_audit_event(target=name) for name in table_names] + [
        make_audit_event(user=None, target=table_names[4])
    ] * 2
    audit_rows += [
        make_audit_event(target=table_names[3], status=403),
        make_audit_event(target="main.sales.unlisted"),
    ]
    result_df = report(
        "top_tables_per_owner",
        schema_tags=[make_schema_tag()],
        catalog_tables=list(map(listed, table_names)),
        audit_log=audit_rows,
    )
    assert_rows(
        result_df.select("place", "table_name", "read_count", "reader_count"),
        [
            (1, "e", 2, 1),
            (2, "Z", 1, 1),
            (3, "a", 1, 1),
            (4, "b", 1, 1),
            (5, "c", 1, 1),
        ],
    )


def test_stale_tables_in_use(report):
    result_df = report(
        "stale_tables_in_use",
        schema_tags=[make_schema_tag()],
        catalog_tables=[
            listed(ORDERS, NOW - 2 * DAY),
            listed(STAFF, None),
            listed("main.sales.unread", None),
        ],
        audit_log=[
            make_audit_event(NOW - DAY - MICROSECOND, BOB),
            make_audit_event(NOW - DAY),
            make_audit_event(),
            make_audit_event(CUTOFF, target=STAFF),
        ],
    )
    expected = [
        ("sales", "orders", "ann", "Stale", 2, 1, NOW),
        ("hr", "staff", None, "Critical", 1, 1, CUTOFF),
    ]
    assert_rows(result_df, [("main", *row) for row in expected])


def test_unused_grants(report):
    grants = [
        grant(ANN, "SELECT"),
        grant(BOB, "SELECT"),
        grant(BOB, "ALL PRIVILEGES"),
        grant(CAT, "SELECT", "hr"),
    ]
    result_df = report(
        "unused_grants",
        schema_tags=[make_schema_tag()],
        schema_privileges=[*grants, grant("readers", "SELECT"), grant(CAT, "MODIFY")],
        audit_log=[
            make_audit_event(CUTOFF),
            make_audit_event(BEFORE_CUTOFF, BOB),
            make_audit_event(user=CAT, target=STAFF, status=403),
        ],
    )
    assert_rows(
        result_df,
        [("main", "sales", BOB, "ann", BEFORE_CUTOFF), ("main", "hr", CAT, None, None)],
    )


def test_cross_owner_data_flows(report):
    lineage_rows = [
        make_lineage_row(ORDERS, STAFF),
        make_lineage_row(ORDERS, STAFF),
        make_lineage_row(ORDERS, "main.hr.pay", CUTOFF),
        make_lineage_row("main.x.a", ORDERS),
    ]
    lineage_rows += [
        make_lineage_row(ORDERS, "main.sales.copy"),
        make_lineage_row("main.x.a", "main.y.b"),
        make_lineage_row(STAFF, ORDERS, BEFORE_CUTOFF),
    ]
    result_df = report(
        "cross_owner_data_flows",
        schema_tags=[make_schema_tag(), make_schema_tag("hr", "bob")],
        table_lineage=lineage_rows,
    )
    assert_rows(result_df, [("ann", "bob", 3, 2, 1, NOW), (None, "ann", 1, 1, 1, NOW)])


def test_tables_behind_sources(report):
    last_modified = {
        "main.s.b": NOW + 2.5 * HOUR,
        "main.s.a": NOW + 2.5 * HOUR,
        "main.s.equal": NOW,
        "main.s.unknown": None,
    }
    result_df = report(
        "tables_behind_sources",
        catalog_tables=[
            listed(ORDERS),
            *(listed(name, modified_at) for name, modified_at in last_modified.items()),
        ],
        table_lineage=[make_lineage_row(name, ORDERS) for name in last_modified] * 2,
    )
    assert_rows(result_df, [("main", "sales", "orders", 2, "main.s.a", 2)])


def test_grants_by_grantee(report):
    grants = [
        grant("a", "SELECT"),
        grant("a", "SELECT", inherited_from="CATALOG"),
        grant("b", "SELECT"),
    ]
    grants += [
        grant("b", "MODIFY"),
        grant("c", "SELECT"),
        grant("c", "SELECT", "untagged"),
    ]
    assert_rows(
        report(
            "grants_by_grantee",
            schema_tags=[make_schema_tag(value=None)],
            schema_privileges=grants,
        ),
        [
            ("a", "SELECT", 2, 2, 1),
            ("b", "SELECT", 1, 2, 1),
            ("b", "MODIFY", 1, 2, 1),
            ("c", "SELECT", 1, 1, 3),
        ],
    )


def test_most_active_users(report):
    queries = [
        (NOW, "ann", "core_prod"),
        (CUTOFF, "ann", "core-prod"),
        (NOW, None, "core_prod"),
        (NOW, None, "core_prod"),
    ]
    queries += [
        (NOW, "bob", "core_prod"),
        (NOW, "bob", "CORE_PROD"),
        (BEFORE_CUTOFF, "bob", "core_prod"),
    ]
    history_rows = [
        make_query_history_row(start_time, user, statement_text=text)
        for start_time, user, text in queries
    ]
    assert_rows(
        report("most_active_users", query_history=history_rows),
        [("ann", 2, 1), (None, 2, 1), ("bob", 1, 3)],
    )


def test_unlisted_tables(report):
    result_df = report(
        "unlisted_tables",
        schema_tags=[make_schema_tag()],
        catalog_tables=[listed(ORDERS)],
        audit_log=[
            make_audit_event(),
            make_audit_event(CUTOFF, target="main.sales.ghost"),
            make_audit_event(target="main.sales"),
        ],
        table_lineage=[
            make_lineage_row("main.sales.ghost", None),
            make_lineage_row("main.sales.gone", None, BEFORE_CUTOFF),
        ],
        query_history=[make_query_history_row(CUTOFF, source_tables=[STAFF])],
    )
    assert_rows(
        result_df,
        [("main", "sales", "ghost", "ann", NOW), ("main", "hr", "staff", None, CUTOFF)],
    )


def test_restricted_data_readers(report):
    result_df = report(
        "restricted_data_readers",
        schema_tags=[make_schema_tag("hr", "restricted", kind="sensitivity")],
        table_lineage=[make_lineage_row(STAFF, ORDERS, CUTOFF)],
        audit_log=[
            make_audit_event(BEFORE_CUTOFF, BOB),
            make_audit_event(CUTOFF),
            *[make_audit_event()] * 2,
            make_audit_event(status=403),
            make_audit_event(target=STAFF),
        ],
    )
    assert_rows(result_df, [(ORDERS, ANN, CUTOFF, 2, CUTOFF, NOW)])


def test_schema_upkeep_cost(report):
    result_df = report(
        "schema_upkeep_cost",
        schema_tags=[make_schema_tag()],
        billing_usage=[
            {"usage_date": TODAY, "warehouse_id": 1, "usage_quantity": Decimal(100)}
        ],
        query_history=[
            make_query_history_row(ms=1, target_table=ORDERS),
            make_query_history_row(
                ms=2, target_table=ORDERS, execution_status="FAILED"
            ),
            make_query_history_row(ms=2, target_table=STAFF),
            make_query_history_row(ms=5),
        ],
    )
    assert_rows(
        result_df, [("main", "sales", "ann", 2, 30.0), ("main", "hr", None, 1, 20.0)]
    )


def test_audit_delivery_quality(report):
    audit_rows = [
        *[make_audit_event()] * 3,
        make_audit_event(NOW - DAY, event_date=TODAY),
        make_audit_event(user=None),
        make_audit_event(NOW - DAY),
    ]
    assert_rows(
        report("audit_delivery_quality", audit_log=audit_rows),
        [(TODAY, 3, 2, 1, 1), (TODAY - DAY, 1, 0, 0, 0)],
    )


def test_recurring_query_patterns(report):
    cases_by_pattern = {
        "select ? , ?.? from t1 where é1 = ?": (
            "SELECT 'it''s -- x' , 1.5/* ' */FROM t1\r\nWHERE é1 = 'open",
            2,
        ),
        "- - Ä 1a ?": ("-/**/- Ä 1a '' -- to the end /*", 3),
        "?": ("'" + "a''" * 30_000 + "' /* never closed", 2),
        "": (" -- nothing", 2),
    }
    statements = [
        text for text, run_count in cases_by_pattern.values() for _ in range(run_count)
    ] + ["once", *["<redacted>", None] * 2]
    result_df = report(
        "recurring_query_patterns",
        query_history=[
            make_query_history_row(statement_text=text) for text in statements
        ],
    )
    assert_rows(
        result_df,
        [
            (pattern, run_count, 1, 1000 * run_count, None, NOW)
            for pattern, (_, run_count) in cases_by_pattern.items()
        ],
    )


def test_refresh_failure_incidents(report):
    outcomes = [
        (0, "FINISHED"),
        (1, "FAILED"),
        (2, "CANCELED"),
        (3, "FAILED"),
        (4, "FINISHED"),
        (4, "FAILED"),
    ]
    writes = [
        make_query_history_row(
            NOW + hour * HOUR, target_table=ORDERS, execution_status=status
        )
        for hour, status in outcomes
    ]
    reads = [
        make_query_history_row(NOW + hour * HOUR, source_tables=[ORDERS, ORDERS])
        for hour in (0, 1, 3.5, 4, 5, 99)
    ]
    assert_rows(
        report(
            "refresh_failure_incidents",
            schema_tags=[make_schema_tag()],
            query_history=writes + reads,
        ),
        [
            (
                writes[1]["statement_id"],
                ORDERS,
                "ann",
                NOW + HOUR,
                NOW + 4 * HOUR,
                2,
                2,
            ),
            (writes[5]["statement_id"], ORDERS, "ann", NOW + 4 * HOUR, None, 1, 3),
        ],
    )


def test_first_sample_customer(spark):
    # The 32-bit Murmur3 hash of eight zero bytes, with seed 42, is -1670924195.
    created_date = date(2023, 1, 1) + timedelta(1670924195 % 730)
    customer_df = discover_commands()["gen_customers"](spark, None, size=1).filter(
        "customer_id = 0"
    )
    assert_rows(
        customer_df,
        [
            (
                0,
                "Customer_0",
                "customer0@example.com",
                "Enterprise",
                "US-West",
                created_date,
            )
        ],
    )

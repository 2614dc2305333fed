"""Tests for audit, lineage, query and usage reports, using inputs small enough to verify by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from stewardlens.functions.times import DAY, HOUR, MICROSECOND
from stewardlens.operators import access, audit, lineage, usage, workload
from stewardlens.sources.relations import (
    AUDIT_LOG,
    BILLING_USAGE,
    QUERY_HISTORY,
    SCHEMA_TAGS,
    TABLE_LINEAGE,
)
from tests.comparing import assert_rows
from tests.rows import (
    NOW,
    make_audit_event,
    make_lineage_row,
    make_query_history_row,
    make_schema_tag,
)

LOOKBACK_START = datetime(2025, 2, 3)
TODAY = NOW.date()


def make_usage_row(
    day: date,
    units: str | None,
    warehouse_id: int | None = 1,
    product: str | None = "SQL",
) -> dict:
    quantity = None if units is None else Decimal(units)
    return {
        "usage_date": day,
        "usage_quantity": quantity,
        "warehouse_id": warehouse_id,
        "billing_origin_product": product,
    }


def test_object_falls_back_from_full_name_to_name(table):
    log_df = table(
        AUDIT_LOG,
        make_audit_event(params={"full_name_arg": "full", "name": "short"}),
        make_audit_event(params={"full_name_arg": None, "name": "short"}),
        make_audit_event(params={}),
        make_audit_event(request_params=None),
    )
    assert_rows(
        audit.audit_trail(log_df, NOW).select("object_accessed"),
        [("full",), ("short",), (None,), (None,)],
    )


def test_lookback_has_inclusive_start_and_no_upper_bound(table):
    log_df = table(
        AUDIT_LOG,
        make_audit_event(LOOKBACK_START - MICROSECOND),
        make_audit_event(LOOKBACK_START),
        make_audit_event(NOW + 9 * DAY),
    )
    assert audit.audit_trail(log_df, NOW).select("event_time").collect() == [
        (NOW + 9 * DAY,),
        (LOOKBACK_START,),
    ]


def test_limit_breaks_timestamp_ties_independently_of_partitioning(table):
    log_df = table(
        AUDIT_LOG,
        make_audit_event(user=None),
        *(make_audit_event(user=f"user{i:04}") for i in range(1000)),
    )
    for num_partitions in (1, 7):
        users = [
            row.user_email
            for row in audit.audit_trail(
                log_df.repartition(num_partitions), NOW
            ).collect()
        ]
        assert users == [f"user{i:04}" for i in range(1000)]
    assert audit.audit_trail(log_df, NOW, limit=None).count() == 1001


def test_date_filter_is_applied_after_limit(table):
    trail_df = audit.audit_trail(
        table(
            AUDIT_LOG,
            make_audit_event(NOW),
            make_audit_event(NOW - DAY),
            make_audit_event(NOW - DAY - HOUR),
        ),
        NOW,
        limit=2,
    )
    assert_rows(audit.audit_event_count(trail_df, (TODAY - DAY, TODAY - DAY)), [(1,)])


def test_null_user_is_ranked_but_excluded_from_distinct_count(table):
    trail_df = audit.audit_trail(
        table(
            AUDIT_LOG,
            make_audit_event(user="ann"),
            make_audit_event(user=None),
            make_audit_event(user_identity=None),
        ),
        NOW,
    )
    assert_rows(audit.audit_unique_users(trail_df), [(3, 1)])
    assert_rows(audit.audit_top_users(trail_df), [(None, 2, 1), ("ann", 1, 2)])


def test_session_spans_days_when_gaps_equal_timeout(table):
    gap = timedelta(minutes=30)
    session_end = NOW + 99 * gap
    after_timeout = make_audit_event(
        session_end + gap + MICROSECOND, target=None, status=403
    )
    log_df = table(
        AUDIT_LOG,
        after_timeout,
        after_timeout,
        *(make_audit_event(NOW + n * gap, target=f"t{n % 3}") for n in range(100)),
    )
    assert_rows(
        access.access_sessions(log_df).drop("user_email"),
        [
            (NOW, session_end, 100, 0, 3),
            (after_timeout["event_time"], after_timeout["event_time"], 1, 1, 0),
        ],
    )


@pytest.mark.parametrize("gap", [timedelta(seconds=7), timedelta(minutes=30), DAY])
def test_object_is_counted_once_per_session_regardless_of_time_alignment(table, gap):
    step, events, expected = gap / 4, [], []
    for offset in range(8):
        user, times = f"user{offset}", [
            NOW + (offset + steps) * step for steps in (0, 1, 6, 7, 10, 14, 18)
        ]
        events += [
            make_audit_event(time, user, target)
            for time, target in zip(times, ["a", "a", "a", "b", None, "A", "a"])
        ]
        expected += [
            (user, times[0], times[1], 2, 0, 1),
            (user, times[2], times[-1], 5, 0, 3),
        ]
    assert_rows(
        access.access_sessions(table(AUDIT_LOG, *events, *events), gap), expected
    )


def make_duplicate_events() -> list[dict]:
    """Build seven synthetic events for one user with shared or null IDs, each delivered twice."""
    return 2 * [
        make_audit_event(event_id=1),
        make_audit_event(event_id=1, status=403),
        make_audit_event(event_id=1, target="main.sales."),
        make_audit_event(NOW - MICROSECOND, event_id=1),
        make_audit_event(event_id=None),
        make_audit_event(event_id=None, target=""),
        make_audit_event(event_id=None, request_params=None, response=None),
    ]


def test_sessions_drop_only_exact_duplicates_and_events_with_null_user_or_time(table):
    invalid_events = [
        make_audit_event(user=None),
        make_audit_event(user_identity=None),
        make_audit_event(event_time=None),
    ]
    assert_rows(
        access.access_sessions(
            table(
                AUDIT_LOG,
                *make_duplicate_events(),
                *invalid_events,
                make_audit_event(user="", target=None),
            )
        ),
        [
            ("ann@corp.example", NOW - MICROSECOND, NOW, 7, 1, 3),
            ("", NOW, NOW, 1, 0, 0),
        ],
    )
    assert_rows(access.access_sessions(table(AUDIT_LOG)), [])


def test_owner_report_drops_only_exact_duplicates_and_keeps_events_with_null_user_or_time(
    table,
):
    incomplete_events = [
        make_audit_event(user=None),
        make_audit_event(user_identity=None),
        make_audit_event(event_time=None),
        make_audit_event(user="", event_time=None),
    ]
    log_df = table(
        AUDIT_LOG,
        *make_duplicate_events(),
        *incomplete_events,
        *incomplete_events,
        make_audit_event(target="main"),
    )
    expected = [
        ("main", "sales", "ann@corp.example", "ann", 6, 1, 2, NOW - MICROSECOND, NOW),
        ("main", "sales", None, "ann", 2, 0, 1, NOW, NOW),
        ("main", "sales", "", "ann", 1, 0, 1, None, None),
    ]
    for num_tags in (0, 1, 2):
        assert_rows(
            access.owner_access_report(
                log_df, table(SCHEMA_TAGS, *[make_schema_tag()] * num_tags), NOW
            ),
            expected * num_tags,
        )
    assert_rows(
        access.owner_access_report(
            table(AUDIT_LOG), table(SCHEMA_TAGS, make_schema_tag()), NOW
        ),
        [],
    )


def test_underscore_in_catalog_name_is_wildcard_unless_literal(table):
    lineage_df = table(
        TABLE_LINEAGE,
        make_lineage_row(None, "a_b.s.t"),
        make_lineage_row("a-b.s.t", None),
        make_lineage_row("a_bc.s.t", None),
        make_lineage_row(None, None),
    )
    history_df = table(
        QUERY_HISTORY,
        *(
            make_query_history_row(statement_text=text)
            for text in ("x\n-- a_b", "a-b", "A_B", None)
        ),
    )
    for literal, num_matches in ((False, 2), (True, 1)):
        assert (
            lineage.lineage_events(lineage_df, "a_b", NOW, literal=literal).count()
            == num_matches
        )
        assert_rows(
            workload.query_activity(history_df, "a_b", NOW, literal=literal),
            [("ann", datetime(2025, 3, 5), num_matches, float(num_matches), None)],
        )


def test_adjacent_queries_do_not_overlap_and_multi_day_queries_count_each_day(table):
    hour_ms = 3_600_000
    history_df = table(
        QUERY_HISTORY,
        make_query_history_row(NOW, ms=hour_ms),
        make_query_history_row(NOW + HOUR, ms=35 * hour_ms),
        make_query_history_row(NOW + DAY, ms=1500),
        make_query_history_row(NOW + DAY + 3 * HOUR, ms=1500),
        make_query_history_row(NOW, ms=0),
    )
    assert_rows(
        workload.compute_peak_concurrency(history_df),
        [(1, TODAY, 1, NOW, 43200.0), (1, TODAY + DAY, 2, NOW + DAY, 86400.0)],
    )


def test_chargeback_is_proportional_to_query_duration_and_sums_to_billed_usage(table):
    billing_df = table(
        BILLING_USAGE,
        make_usage_row(TODAY, "10"),
        make_usage_row(TODAY, "-2"),
        make_usage_row(TODAY, "5", None),
        make_usage_row(TODAY - DAY, "1"),
    )
    history_df = table(
        QUERY_HISTORY,
        make_query_history_row(ms=1),
        make_query_history_row(ms=2),
        make_query_history_row(user="bob", ms=1),
        make_query_history_row(user=None),
    )
    assert_rows(
        usage.compute_usage_chargeback(billing_df, history_df, NOW),
        [("ann", 2, 6.0), ("bob", 1, 2.0), (None, 0, 6.0)],
    )


def test_trend_fills_missing_days_and_resets_running_total_each_month(table):
    start_date = date(2025, 2, 26)
    end_date = date(2025, 3, 5)
    billing_df = table(
        BILLING_USAGE,
        make_usage_row(start_date, "7"),
        make_usage_row(end_date, "14"),
        make_usage_row(date(2025, 3, 1), None, product=None),
    )
    trend = {
        (row[0], row[1]): row[2:]
        for row in usage.compute_consumption_trend(billing_df).collect()
    }

    assert len(trend) == 2 * 8
    assert trend["SQL", start_date + DAY] == (0, 3.5, 7, None)
    assert trend["SQL", end_date] == (14, 2.0, 14, 7)
    assert trend[None, start_date] == (0, 0.0, 0, None)


def test_overdue_threshold_depends_on_table_refresh_interval(table):
    def make_refresh_events(
        table_name: str, interval_days: int, idle_days: int
    ) -> list[dict]:
        return [
            make_lineage_row(
                None, table_name, NOW - (idle_days + interval_days * n) * DAY
            )
            for n in range(5)
        ] * 2

    lineage_df = table(
        TABLE_LINEAGE,
        *make_refresh_events("daily", 1, 4),
        *make_refresh_events("just in time", 1, 3),
        *make_refresh_events("weekly", 7, 20),
    )
    assert_rows(
        lineage.find_overdue_refreshes(lineage_df, NOW),
        [("daily", 5, TODAY - 4 * DAY, 1.0, 4)],
    )

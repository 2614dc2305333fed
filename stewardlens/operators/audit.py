"""Audit trail and related reports. These count raw log rows, so redelivered events are not deduplicated."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.frames import union_by_name
from stewardlens.functions.times import (
    LOOKBACK_DAYS,
    DateRange,
    lookback_start_date,
    day_start,
    in_date_range,
)
from stewardlens.functions.windows import newest, with_rank
from stewardlens.operators import events
from stewardlens.operators.events import ACCESS_ACTIONS, CATALOG_SERVICE

LATEST_EVENTS_LIMIT = 1000

TRAIL_COLUMNS = [
    "event_time",
    "event_date",
    "user_email",
    "action_name",
    "object_accessed",
    "service_name",
    "source_ip_address",
    "status_code",
]


def audit_trail_since(
    audit: DataFrame,
    since: date | None,
    service: str = CATALOG_SERVICE,
    actions: Sequence[str] = ACCESS_ACTIONS,
) -> DataFrame:
    """Return catalog access events with an `event_date` on or after `since`, including failed attempts."""
    return events.get_access_events(audit, since, actions, service).select(
        TRAIL_COLUMNS
    )


def audit_trail(
    audit: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    service: str = CATALOG_SERVICE,
    actions: Sequence[str] = ACCESS_ACTIONS,
    limit: int | None = LATEST_EVENTS_LIMIT,
) -> DataFrame:
    """Return the latest `limit` accesses in the lookback window, newest first, or all of them unordered if None.

    Ties are broken by the remaining columns, so the result does not depend on how the log is partitioned.
    """
    trail = audit_trail_since(audit, lookback_start_date(as_of, days), service, actions)
    return (
        trail
        if limit is None
        else newest(trail, "event_time", limit, ties=TRAIL_COLUMNS[1:])
    )


def _filter_by_date_range(trail: DataFrame, date_range: DateRange | None) -> DataFrame:
    return trail.filter(in_date_range(F.col("event_date"), date_range))


def audit_date_facet(trail: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Count the events matching `predicate` for each date in the trail, including dates with no matches."""
    matches = F.lit(True) if predicate is None else predicate
    return trail.groupBy("event_date").agg(F.count_if(matches).alias("match_count"))


def audit_event_count(
    trail: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Count the events in the date range."""
    return _filter_by_date_range(trail, date_range).agg(
        F.count("*").alias("audit_events")
    )


def audit_unique_users(
    trail: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Return the event count and the exact count of distinct non-null users in the date range."""
    return _filter_by_date_range(trail, date_range).agg(
        F.count("*").alias("audit_events"),
        F.count_distinct("user_email").alias("unique_users"),
    )


def audit_daily_actions(
    trail: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Count events per action and day of `event_time`, which can be earlier than `event_date`."""
    return (
        _filter_by_date_range(trail, date_range)
        .groupBy(day_start(F.col("event_time")).alias("event_day"), "action_name")
        .agg(F.count("*").alias("event_count"))
    )


def accesses_per_user(
    trail: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Count events per user. Events with a null user form one group."""
    return (
        _filter_by_date_range(trail, date_range)
        .groupBy("user_email")
        .agg(F.count("*").alias("access_count"))
    )


def audit_top_users(trail: DataFrame, date_range: DateRange | None = None) -> DataFrame:
    """Rank the users from `accesses_per_user` by access count. Ties share a rank."""
    return with_rank(accesses_per_user(trail, date_range), "access_count", "user_rank")


def audit_action_distribution(
    trail: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Count events per action."""
    return (
        _filter_by_date_range(trail, date_range)
        .groupBy("action_name")
        .agg(F.count("*").alias("event_count"))
    )


def audit_details(trail: DataFrame, date_range: DateRange | None = None) -> DataFrame:
    """Return the individual events in the date range."""
    return _filter_by_date_range(trail, date_range).drop("event_date", "service_name")


def log_health(
    audit: DataFrame, table_lineage: DataFrame, as_of: datetime, days: int = 1
) -> DataFrame:
    """Count recent rows in the audit and lineage logs. A log with no recent rows reports 0."""
    is_recent = F.col("event_date") >= lookback_start_date(as_of, days)
    logs = {"audit": audit, "table_lineage": table_lineage}
    return union_by_name(
        *(
            log.filter(is_recent).agg(
                F.lit(name).alias("system_table"), F.count("*").alias("row_count")
            )
            for name, log in logs.items()
        )
    )

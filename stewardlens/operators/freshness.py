"""Reports on table freshness and usage, including stale tables that are still being read."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.frames import union_by_name
from stewardlens.functions.names import (
    SCHEMA_KEY,
    TABLE_KEY,
    table_full_name,
    extract_table_name_part,
)
from stewardlens.functions.times import (
    DAY,
    HOUR,
    LOOKBACK_DAYS,
    lookback_start_date,
    timestamp_literal,
)
from stewardlens.operators import events, snapshots, workload
from stewardlens.operators.snapshots import FRESH_HOURS, STALE_HOURS


def table_freshness(
    tables: DataFrame,
    schema_tags: DataFrame,
    as_of: datetime,
    fresh_hours: int = FRESH_HOURS,
    stale_hours: int = STALE_HOURS,
) -> DataFrame:
    """Classify physical tables in owned schemas as Fresh, Stale or Critical, most recently altered first."""
    return (
        snapshots.with_schema_key(
            snapshots.classify_table_freshness(tables, as_of, fresh_hours, stale_hours)
        )
        .join(snapshots.get_schema_owners(schema_tags), SCHEMA_KEY)
        .select(
            *TABLE_KEY,
            "table_type",
            "last_altered",
            "last_altered_by",
            "hours_since_update",
            "freshness_status",
            "business_owner",
        )
        .orderBy(F.desc_nulls_last("last_altered"), *TABLE_KEY)
    )


def table_count(freshness: DataFrame) -> DataFrame:
    """Count the tables in the freshness report."""
    return freshness.agg(F.count("*").alias("total_tables"))


def freshness_issue_count(freshness: DataFrame) -> DataFrame:
    """Count the tables whose status is not Fresh."""
    return freshness.agg(
        F.count_if(F.col("freshness_status") != "Fresh").alias("freshness_issues")
    )


def freshness_distribution(freshness: DataFrame) -> DataFrame:
    """Count tables per freshness status, omitting statuses with no tables."""
    return freshness.groupBy("freshness_status").agg(F.count("*").alias("table_count"))


def freshness_details(freshness: DataFrame) -> DataFrame:
    """List each table's freshness status, with who last altered it and when."""
    return freshness.select(
        "table_schema",
        "table_name",
        "last_altered",
        "hours_since_update",
        "freshness_status",
        "last_altered_by",
    )


def _with_owner(tables: DataFrame, schema_tags: DataFrame) -> DataFrame:
    return snapshots.with_schema_key(tables).join(
        snapshots.get_schema_owners(schema_tags), SCHEMA_KEY, "left"
    )


def get_last_read_times(
    audit: DataFrame,
    table_lineage: DataFrame,
    query_history: DataFrame,
    since: date | None = None,
) -> DataFrame:
    """Return the latest read time (`last_used`) per `full_name` across all three logs, on or after `since`.

    In any time zone, `event_date` is no earlier than the day the event occurred, so older partitions are pruned.
    """
    min_event_date = since and since - DAY
    if min_event_date:
        table_lineage = table_lineage.filter(F.col("event_date") >= min_event_date)
    reads = union_by_name(
        events.reads(audit, min_event_date).selectExpr(
            "object_accessed AS full_name", "event_time"
        ),
        table_lineage.selectExpr("source_table_full_name AS full_name", "event_time"),
        workload.finished(query_history).selectExpr(
            "explode(source_tables) AS full_name", "start_time AS event_time"
        ),
    )
    filtered_reads = (
        reads.filter(F.col("event_time") >= timestamp_literal(since))
        if since
        else reads
    )
    return filtered_reads.groupBy("full_name").agg(
        F.max("event_time").alias("last_used")
    )


def find_unused_tables(
    tables: DataFrame,
    schema_tags: DataFrame,
    audit: DataFrame,
    table_lineage: DataFrame,
    query_history: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Find deprecation candidates: physical tables with no reads in any log during the lookback window."""
    unused_tables = (
        snapshots.filter_physical_tables(tables)
        .withColumn("full_name", table_full_name())
        .join(
            get_last_read_times(audit, table_lineage, query_history),
            "full_name",
            "left",
        )
        .filter(
            F.col("last_used").isNull()
            | (F.col("last_used") < timestamp_literal(lookback_start_date(as_of, days)))
        )
    )
    return _with_owner(unused_tables, schema_tags).select(
        *TABLE_KEY, "business_owner", "last_altered", "last_used"
    )


def unlisted_tables(
    tables: DataFrame,
    schema_tags: DataFrame,
    audit: DataFrame,
    table_lineage: DataFrame,
    query_history: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Find tables read during the lookback window but missing from the snapshot, and so from freshness reports."""
    name_parts = (
        extract_table_name_part(F.col("full_name"), index).alias(name)
        for index, name in enumerate(TABLE_KEY)
    )
    missing_tables = (
        get_last_read_times(
            audit, table_lineage, query_history, lookback_start_date(as_of, days)
        )
        .join(
            tables.select(table_full_name().alias("full_name")),
            "full_name",
            "left_anti",
        )
        .select(*name_parts, "last_used")
        .dropna()
    )
    return _with_owner(missing_tables, schema_tags).select(
        *TABLE_KEY, "business_owner", "last_used"
    )


def stale_tables_in_use(
    tables: DataFrame,
    schema_tags: DataFrame,
    audit: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Find Stale or Critical tables that were read during the lookback window while no longer Fresh."""
    reads = events.once(
        events.reads(audit, lookback_start_date(as_of, days)),
        "object_accessed",
        "user_email",
        "event_time",
    )
    outdated_tables = snapshots.find_outdated_tables(tables, as_of).withColumn(
        "object_accessed", table_full_name()
    )
    fresh_until = F.col("last_altered") + F.lit(FRESH_HOURS * HOUR)
    stale_read_stats = (
        reads.join(outdated_tables, "object_accessed")
        .filter(F.col("last_altered").isNull() | (F.col("event_time") >= fresh_until))
        .groupBy(*TABLE_KEY, "freshness_status")
        .agg(
            F.count("*").alias("stale_reads"),
            F.count_distinct("user_email").alias("reader_count"),
            F.max("event_time").alias("last_read"),
        )
    )
    return _with_owner(stale_read_stats, schema_tags).select(
        *TABLE_KEY,
        "business_owner",
        "freshness_status",
        "stale_reads",
        "reader_count",
        "last_read",
    )

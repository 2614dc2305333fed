"""Detect recurring query patterns and consecutive write failures in the query history."""

import string
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.frames import union_by_name
from stewardlens.functions.joins import skew_aware_join
from stewardlens.functions.names import SCHEMA_KEY, extract_schema_key
from stewardlens.functions.times import LOOKBACK_DAYS
from stewardlens.functions.windows import with_running_aggregate
from stewardlens.operators import snapshots, workload
from stewardlens.sources.scratch import materialize

# Placeholder for redacted statement text in the query history.
REDACTED = "<redacted>"

_NAME_CHARACTER = r"A-Za-z_\x80-\x{10FFFF}"
# Comments and strings can contain each other's delimiters, so one pass first reduces both to their opening delimiter.
_NORMALIZATION_RULES = (
    (r"(?s)(--)[^\n]*+|(/\*).*?(?:\*/|\z)|(')(?:[^']++|'')*+'?", "$1$2$3"),
    (rf"'|(?<![0-9{_NAME_CHARACTER}])[0-9]++(?![{_NAME_CHARACTER}])", "?"),
    (r"(?:--|/\*|[ \t\r\n]++)++", " "),
)


def normalize_statement(text: Column) -> Column:
    """Strip comments, collapse whitespace, lowercase ASCII and replace string and numeric literals with `?`."""
    for pattern, replacement in _NORMALIZATION_RULES:
        text = F.regexp_replace(text, pattern, replacement)
    return F.trim(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def recurring_query_patterns(
    query_history: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    min_statements: int = 2,
) -> DataFrame:
    """Return usage metrics for patterns with at least `min_statements` finished statements in the lookback window."""
    return (
        workload.finished(workload.filter_recent_statements(query_history, as_of, days))
        .filter(F.col("statement_text") != REDACTED)
        .groupBy(normalize_statement(F.col("statement_text")).alias("pattern"))
        .agg(
            F.count("*").alias("query_count"),
            F.count_distinct("executed_by").alias("user_count"),
            F.sum("total_duration_ms").alias("total_duration_ms"),
            F.sum("read_rows").alias("total_rows_read"),
            F.max("start_time").alias("last_run"),
        )
        .filter(F.col("query_count") >= min_statements)
    )


def _build_failure_timelines(query_history: DataFrame) -> DataFrame:
    """Return read and write events, keyed by table `name`, for tables with at least one failed write."""
    writes = query_history.filter(
        "target_table IS NOT NULL AND execution_status IN ('FINISHED', 'FAILED')"
    ).selectExpr(
        "target_table AS name",
        "start_time",
        "statement_id",
        "execution_status = 'FAILED' AS failed",
    )
    reads = workload.finished(query_history).selectExpr(
        "explode(array_distinct(source_tables)) AS name", "start_time", "1L AS reads"
    )
    tables_with_failures = writes.filter("failed").select("name").distinct()
    return skew_aware_join(
        union_by_name(writes, reads), tables_with_failures, ["name"], "left_semi"
    )


def refresh_failure_incidents(
    query_history: DataFrame, schema_tags: DataFrame
) -> DataFrame:
    """Group each table's consecutive failed writes into incidents, with recovery time and reads during the incident.

    Failures are grouped by the next successful write. The read count is the difference in a running total between
    onset and recovery, which avoids joining reads to writes. Calling this function triggers Spark jobs.
    """
    timeline = materialize(_build_failure_timelines(query_history))
    window_args = {"keys": ["name"], "time": "start_time"}
    writes_first = [F.asc_nulls_last("statement_id")]
    with_read_counts = with_running_aggregate(
        timeline,
        "reads_before",
        F.sum,
        F.col("reads"),
        **window_args,
        ties=writes_first,
    )
    writes = materialize(
        with_read_counts.filter("failed IS NOT NULL").fillna({"reads_before": 0})
    )

    write_event = F.struct("start_time", "statement_id", "reads_before")
    successful_write = F.when(~F.col("failed"), write_event)
    incidents = (
        with_running_aggregate(
            writes,
            "recovery",
            F.min,
            successful_write,
            **window_args,
            ties=[F.desc("statement_id")],
            backward=True,
        )
        .filter("failed")
        .groupBy("name", "recovery")
        .agg(F.min(write_event).alias("onset"), F.count("*").alias("failure_count"))
    )
    read_totals = timeline.groupBy("name").agg(F.count("reads").alias("all_reads"))
    return (
        skew_aware_join(incidents, read_totals, ["name"])
        .select("*", *extract_schema_key("name"))
        .join(snapshots.get_schema_owners(schema_tags), SCHEMA_KEY, "left")
        .selectExpr(
            "onset.statement_id AS first_statement_id",
            "name AS table_full_name",
            "business_owner",
            "onset.start_time AS failed_since",
            "recovery.start_time AS recovered_at",
            "failure_count",
            "coalesce(recovery.reads_before, all_reads) - onset.reads_before AS reads_meanwhile",
        )
    )

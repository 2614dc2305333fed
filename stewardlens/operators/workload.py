"""Workload metrics from the query history: user activity and warehouse concurrency."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stewardlens.functions.names import contains_catalog
from stewardlens.functions.times import (
    HOUR,
    LOOKBACK_DAYS,
    MICROSECOND,
    MILLISECOND,
    lookback_start_date,
    day_start,
    time_bucket_index,
    time_bucket_start,
    timestamp_literal,
)
from stewardlens.functions.windows import with_rank


def finished(query_history: DataFrame) -> DataFrame:
    """Return the statements that completed successfully."""
    return query_history.filter(F.col("execution_status") == "FINISHED")


def filter_recent_statements(
    query_history: DataFrame, as_of: datetime, days: int
) -> DataFrame:
    """Return the statements that started in the lookback window."""
    return query_history.filter(
        F.col("start_time") >= timestamp_literal(lookback_start_date(as_of, days))
    )


def get_table_write_runs(query_history: DataFrame) -> DataFrame:
    """Return finished statements that wrote to a table, in the schema expected by `build_lineage_from_runs`."""
    return (
        finished(query_history)
        .filter(F.col("target_table").isNotNull())
        .select(
            "statement_id", "target_table", "source_tables", "entity_type", "start_time"
        )
        .toDF("statement_id", "target", "sources", "entity_type", "event_time")
    )


def get_statement_activity(
    query_history: DataFrame, catalog: str, literal: bool = False
) -> DataFrame:
    """Return the user, day and activity metrics of each finished statement that mentions `catalog`.

    The catalog is a LIKE pattern, in which an underscore matches any character, unless `literal` is set.
    """
    return (
        finished(query_history)
        .filter(contains_catalog(F.col("statement_text"), catalog, literal))
        .selectExpr(
            "executed_by AS user_name",
            "CAST(start_time AS date) AS day",
            "1L AS query_count",
            "total_duration_ms",
            "read_rows AS total_rows_read",
        )
    )


def aggregate_daily_activity(activity: DataFrame) -> DataFrame:
    """Sum activity per user and day. The output keeps the input schema, so totals can be re-aggregated exactly."""
    metric_columns = ("query_count", "total_duration_ms", "total_rows_read")
    return activity.groupBy("user_name", "day").agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )


def format_activity_report(daily_totals: DataFrame) -> DataFrame:
    """Format daily totals for reporting, with the day as a timestamp and the duration in seconds."""
    return daily_totals.select(
        "user_name",
        day_start(F.col("day")).alias("query_date"),
        "query_count",
        (F.col("total_duration_ms") / 1000).alias("total_duration_secs"),
        "total_rows_read",
    )


def query_activity(
    query_history: DataFrame,
    catalog: str,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    literal: bool = False,
) -> DataFrame:
    """Sum queries, duration and rows read per user and day for statements that mention `catalog`, newest first."""
    daily_totals = aggregate_daily_activity(
        get_statement_activity(
            filter_recent_statements(query_history, as_of, days), catalog, literal
        )
    )
    return format_activity_report(daily_totals).orderBy(
        F.desc("query_date"), "user_name"
    )


def count_queries_per_user(activity: DataFrame) -> DataFrame:
    """Sum the query counts from `query_activity` per user, across all days."""
    return activity.groupBy("user_name").agg(F.sum("query_count").alias("query_count"))


def most_active_users(activity: DataFrame) -> DataFrame:
    """Rank users by their `count_queries_per_user` total. Ties share a rank."""
    return with_rank(count_queries_per_user(activity), "query_count", "user_rank")


def daily_query_volume(activity: DataFrame) -> DataFrame:
    """Sum the query counts from `query_activity` per day, across all users."""
    return activity.groupBy("query_date").agg(F.sum("query_count").alias("query_count"))


def compute_peak_concurrency(query_history: DataFrame) -> DataFrame:
    """Compute peak query concurrency, its first occurrence and total busy time per warehouse and day.

    Intervals are half-open, so back-to-back queries do not overlap. Queries are split at hour boundaries, so
    each warehouse-hour starts from zero and gets an independent sweep-line pass. This spreads a skewed
    warehouse across many tasks. Time arithmetic is in microseconds.
    """
    micros_per_hour = HOUR // MICROSECOND
    concurrency_deltas = (
        query_history.filter("warehouse_id IS NOT NULL AND total_duration_ms > 0")
        .withColumn("begins", time_bucket_index(F.col("start_time"), MICROSECOND))
        .withColumn(
            "ends",
            F.col("begins") + F.col("total_duration_ms") * (MILLISECOND // MICROSECOND),
        )
        .withColumn(
            "hour",
            F.expr(
                f"explode(sequence(begins div {micros_per_hour}, (ends - 1) div {micros_per_hour}))"
            ),
        )
        .selectExpr(
            "warehouse_id",
            "hour",
            f"stack(2, greatest(begins, hour * {micros_per_hour}), 1, least(ends, (hour + 1) * {micros_per_hour}), -1) AS (at, step)",
        )
    )
    hour_window = Window.partitionBy("warehouse_id", "hour").orderBy("at")
    busy_intervals = (
        concurrency_deltas.groupBy("warehouse_id", "hour", "at")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "running": F.sum("step").over(hour_window),
                "until": F.lead("at").over(hour_window),
            }
        )
        .filter(F.col("running") > 0)
    )
    first_peak = F.min(F.struct((-F.col("running")).alias("depth"), "at"))
    return busy_intervals.groupBy(
        "warehouse_id",
        time_bucket_start(F.col("hour"), HOUR).cast("date").alias("run_date"),
    ).agg(
        F.max("running").alias("peak_queries"),
        time_bucket_start(first_peak["at"], MICROSECOND).alias("peak_at"),
        (F.sum(F.col("until") - F.col("at")) / 1e6).alias("busy_secs"),
    )

"""Data access reports by owner, and user sessionization. Redelivered events are deduplicated."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stewardlens.functions.names import (
    SCHEMA_KEY,
    TABLE_KEY,
    extract_schema_key,
    table_full_name,
)
from stewardlens.functions.times import (
    HOUR,
    LOOKBACK_DAYS,
    lookback_start_date,
    time_bucket_index,
)
from stewardlens.operators import events, snapshots

SESSION_GAP = timedelta(minutes=30)
USER_PERIOD_KEY = ["user_email", "period"]


def owner_access_report(
    audit: DataFrame, schema_tags: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Report accesses, denials, distinct objects, and first and last access time per owned schema and user.

    Events are partitioned by object, user and hour. This spreads a hot account or table across tasks while still
    allowing partial aggregation of repeated accesses before the next shuffle. Catalog and schema are parsed from
    the object name only after aggregating to one row per object and user.
    """
    recent_events = events.get_access_events(
        audit, lookback_start_date(as_of, days)
    ).withColumn("hour", time_bucket_index(F.col("event_time"), HOUR))
    partition_cols = ["object_accessed", "user_email", "hour"]
    object_stats = (
        events.once(
            recent_events,
            *partition_cols,
            "denied",
            "event_time",
            together=partition_cols
        )
        .groupBy("object_accessed", "user_email")
        .agg(
            F.count("*").alias("access_count"),
            F.count_if("denied").alias("denied_count"),
            F.min("event_time").alias("first_access"),
            F.max("event_time").alias("last_access"),
        )
    )
    metrics = {
        "access_count": F.sum("access_count"),
        "denied_count": F.sum("denied_count"),
        "object_count": F.count("object_accessed"),
        "first_access": F.min("first_access"),
        "last_access": F.max("last_access"),
    }
    return (
        object_stats.groupBy(*extract_schema_key("object_accessed"), "user_email")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(snapshots.get_non_null_owners(schema_tags), SCHEMA_KEY)
        .select(*SCHEMA_KEY, "user_email", "business_owner", *metrics)
    )


def top_tables_per_owner(
    audit: DataFrame,
    tables: DataFrame,
    schema_tags: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    top_n: int = 5,
) -> DataFrame:
    """Return each owner's most-read tables and views, breaking ties by name.

    Spark keeps only the first `top_n` rows per owner in each task before the shuffle, so an owner of a large
    part of the catalog does not cause skew.
    """
    read_counts = (
        events.once(
            events.reads(audit, lookback_start_date(as_of, days)),
            "object_accessed",
            "user_email",
        )
        .groupBy("object_accessed")
        .agg(
            F.count("*").alias("read_count"),
            F.count_distinct("user_email").alias("reader_count"),
        )
    )
    rank_window = Window.partitionBy("business_owner").orderBy(
        F.desc("read_count"), *TABLE_KEY
    )
    return (
        snapshots.with_schema_key(tables)
        .join(read_counts, F.col("object_accessed") == table_full_name())
        .join(snapshots.get_non_null_owners(schema_tags), SCHEMA_KEY)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("business_owner", "place", *TABLE_KEY, "read_count", "reader_count")
    )


def _sessionize_by_period(deduped_events: DataFrame, gap: timedelta) -> DataFrame:
    """Return `session_start` and `session_end` for each user session, with one row per `period` that has its events.

    Events are grouped into time buckets of length `gap`, so a bucket never contains more than one session.
    Sessions are then derived from one row per user and bucket. With the default gap, even a continuously active
    service account adds only 48 rows per day to its window partition.
    """
    user_window = Window.partitionBy("user_email").orderBy("first_event")
    idle_time = F.col("first_event") - F.lag("last_event").over(user_window)
    return (
        deduped_events.groupBy(
            *USER_PERIOD_KEY, time_bucket_index(F.col("event_time"), gap)
        )
        .agg(
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
        .withColumn("opens_session", idle_time.isNull() | (idle_time > F.lit(gap)))
        .withColumn(
            "opens_period", F.col("period") != F.lag("period").over(user_window)
        )
        .withColumn(
            "session_start",
            F.max(F.when(F.col("opens_session"), F.col("first_event"))).over(
                user_window
            ),
        )
        .withColumn(
            "session_end",
            F.max("last_event").over(Window.partitionBy("user_email", "session_start")),
        )
        .filter("opens_session OR opens_period")
        .select(*USER_PERIOD_KEY, "session_start", "session_end")
    )


def access_sessions(audit: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each user's events across all services, splitting on inactivity longer than `gap`.

    Events are shuffled once, by user and period (twice the gap), which spreads a hot account across tasks.
    Deduplication and the session join reuse that partitioning. Distinct objects are counted within the partition
    for single-period sessions; only sessions that span periods shuffle their object names again.
    """
    event_time, start, end, object_name = map(
        F.col, ("event_time", "session_start", "session_end", "object_accessed")
    )
    period = 2 * gap
    user_events = events.flatten(audit).filter(
        "user_email IS NOT NULL AND event_time IS NOT NULL"
    )
    # Apply the join's null filter here so both branches below reuse one shuffle and the log is scanned once.
    user_events = user_events.withColumn(
        "period", time_bucket_index(event_time, period)
    ).filter("period IS NOT NULL")
    deduped_events = events.once(
        user_events,
        *USER_PERIOD_KEY,
        "object_accessed",
        "event_time",
        "denied",
        together=USER_PERIOD_KEY
    )
    object_window = Window.partitionBy(*USER_PERIOD_KEY, "object_accessed").orderBy(
        event_time
    )
    is_first_access = object_name.isNotNull() & (
        F.col("previous_use").isNull() | (F.col("previous_use") < start)
    )
    is_single_period = time_bucket_index(start, period) == time_bucket_index(
        end, period
    )
    object_count = F.count_if(is_single_period & is_first_access) + F.count_distinct(
        F.when(~is_single_period, object_name)
    )
    return (
        deduped_events.withColumn("previous_use", F.lag(event_time).over(object_window))
        .join(_sessionize_by_period(deduped_events, gap), USER_PERIOD_KEY)
        .filter(event_time.between(start, end))
        .groupBy("user_email", "session_start", "session_end")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if("denied").alias("denied_count"),
            object_count.alias("object_count"),
        )
    )

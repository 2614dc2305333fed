"""Reports on direct (single-hop) lineage. See `dependencies` for transitive lineage."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.names import (
    TABLE_KEY,
    in_catalog,
    table_full_name,
    extract_table_name_part,
)
from stewardlens.functions.times import (
    HOUR,
    LOOKBACK_DAYS,
    as_utc,
    lookback_start_date,
    elapsed_units,
)
from stewardlens.functions.windows import newest, with_rank
from stewardlens.operators import snapshots

RECENT_EVENTS_LIMIT = 500

SOURCE_COLUMN = "source_table_full_name"
TARGET_COLUMN = "target_table_full_name"
SCHEMA_COLUMNS = [
    "source_table_catalog",
    "source_table_schema",
    "target_table_catalog",
    "target_table_schema",
]


def filter_table_to_table_events(table_lineage: DataFrame) -> DataFrame:
    """Keep events with both a source and a target table, excluding read-only events and external loads."""
    return table_lineage.filter(
        F.col(SOURCE_COLUMN).isNotNull() & F.col(TARGET_COLUMN).isNotNull()
    )


def edges(table_lineage: DataFrame) -> DataFrame:
    """Return distinct (`source`, `target`) table dependencies, excluding self-loops."""
    return (
        table_lineage.select(SOURCE_COLUMN, TARGET_COLUMN)
        .toDF("source", "target")
        .filter("source != target")
        .distinct()
    )


def lineage_events(
    table_lineage: DataFrame,
    catalog: str,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    limit: int | None = RECENT_EVENTS_LIMIT,
    literal: bool = False,
) -> DataFrame:
    """Return the latest `limit` events in the lookback window that read from or write to a catalog, newest first.

    If `limit` is None, return all matching events unordered. Unless `literal` is set, `catalog` is a LIKE
    pattern, in which an underscore matches any character.
    """
    catalog_events = (
        table_lineage.filter(F.col("event_date") >= lookback_start_date(as_of, days))
        .filter(
            in_catalog(F.col(SOURCE_COLUMN), catalog, literal)
            | in_catalog(F.col(TARGET_COLUMN), catalog, literal)
        )
        .select(
            SOURCE_COLUMN, TARGET_COLUMN, *SCHEMA_COLUMNS, "entity_type", "event_time"
        )
    )
    tiebreakers = [SOURCE_COLUMN, TARGET_COLUMN, "entity_type", *SCHEMA_COLUMNS]
    return (
        catalog_events
        if limit is None
        else newest(catalog_events, "event_time", limit, tiebreakers)
    )


def lineage_details(events: DataFrame) -> DataFrame:
    """List the source, target, entity type and time of each lineage event."""
    return events.select(SOURCE_COLUMN, TARGET_COLUMN, "entity_type", "event_time")


def count_events_per_target(events: DataFrame) -> DataFrame:
    """Count lineage events (not distinct sources) per target. Read-only events are grouped under a null target."""
    return events.groupBy(TARGET_COLUMN).agg(F.count("*").alias("edge_count"))


def most_derived_tables(events: DataFrame) -> DataFrame:
    """Rank the targets from `count_events_per_target` by event count. Ties share a rank."""
    return with_rank(count_events_per_target(events), "edge_count", "table_rank")


def lineage_by_entity_type(events: DataFrame) -> DataFrame:
    """Count lineage events per workload type (`entity_type`)."""
    return events.groupBy("entity_type").agg(F.count("*").alias("event_count"))


def build_lineage_from_runs(runs: DataFrame) -> DataFrame:
    """Explode each run into one lineage row per distinct source.

    `runs` must have `target`, `sources`, `entity_type` and `event_time`. Other columns, such as an ID, pass through
    as the leading output columns. Names not in `catalog.schema.table` format get a null catalog and schema.
    """
    passthrough_columns = [
        name
        for name in runs.columns
        if name not in ("target", "sources", "entity_type", "event_time")
    ]
    table_name_columns = [
        column
        for side in ("source", "target")
        for column in (
            extract_table_name_part(F.col(side), 0).alias(f"{side}_table_catalog"),
            extract_table_name_part(F.col(side), 1).alias(f"{side}_table_schema"),
            F.col(side).alias(f"{side}_table_full_name"),
        )
    ]
    return (
        runs.withColumn("source", F.explode(F.array_distinct("sources")))
        .filter(F.col("source").isNotNull())
        .select(
            *passthrough_columns,
            *table_name_columns,
            "entity_type",
            "event_time",
            F.col("event_time").cast("date").alias("event_date"),
        )
    )


def cross_owner_data_flows(
    table_lineage: DataFrame,
    schema_tags: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Summarize data flows between different owners. Unowned schemas are grouped under a null owner."""
    edge_stats = (
        filter_table_to_table_events(table_lineage)
        .filter(F.col("event_date") >= lookback_start_date(as_of, days))
        .groupBy(SOURCE_COLUMN, TARGET_COLUMN, *SCHEMA_COLUMNS)
        .agg(F.count("*").alias("events"), F.max("event_time").alias("last_seen"))
    )
    for side in ("source", "target"):
        join_keys = [f"{side}_table_catalog", f"{side}_table_schema"]
        owners = snapshots.get_schema_owners(schema_tags).toDF(
            *join_keys, f"{side}_owner"
        )
        edge_stats = edge_stats.join(owners, join_keys, "left")
    return (
        edge_stats.filter("source_owner IS DISTINCT FROM target_owner")
        .groupBy("source_owner", "target_owner")
        .agg(
            F.sum("events").alias("event_count"),
            F.count_distinct(SOURCE_COLUMN, TARGET_COLUMN).alias("edge_count"),
            F.count_distinct(SOURCE_COLUMN).alias("source_table_count"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def tables_behind_sources(table_lineage: DataFrame, tables: DataFrame) -> DataFrame:
    """Find physical tables that need a rebuild because a direct source was altered more recently."""
    physical_tables = snapshots.filter_physical_tables(tables)
    sources = physical_tables.select(
        table_full_name().alias("source"), F.col("last_altered").alias("source_altered")
    )
    targets = physical_tables.select(
        table_full_name().alias("target"), *TABLE_KEY, "last_altered"
    )
    newest_first_key = F.struct(
        (F.col("last_altered") - F.col("source_altered")).alias("lead"), "source"
    )
    return (
        edges(table_lineage)
        .join(sources, "source")
        .join(targets, "target")
        .filter(F.col("source_altered") > F.col("last_altered"))
        .groupBy(TABLE_KEY)
        .agg(
            F.count("*").alias("newer_sources"),
            F.min(newest_first_key)["source"].alias("newest_source"),
            F.max(
                elapsed_units(F.col("last_altered"), F.col("source_altered"), HOUR)
            ).alias("hours_behind"),
        )
    )


def find_overdue_refreshes(
    table_lineage: DataFrame,
    as_of: datetime,
    min_write_days: int = 5,
    interval_multiplier: float = 3.0,
) -> DataFrame:
    """Find regularly written tables with no writes for over `interval_multiplier` times their refresh interval.

    Unlike fixed freshness thresholds, this avoids flagging a weekly table on most days of the week. The refresh
    interval is the mean number of days between the table's distinct write dates.
    """
    write_date = F.col("event_time").cast("date")
    return (
        table_lineage.filter(F.col(TARGET_COLUMN).isNotNull())
        .groupBy(F.col(TARGET_COLUMN).alias("table_full_name"))
        .agg(
            F.count_distinct(write_date).alias("write_days"),
            F.min(write_date).alias("first_write"),
            F.max(write_date).alias("last_write"),
        )
        .filter(F.col("write_days") >= min_write_days)
        .withColumn(
            "usual_gap_days",
            F.try_divide(
                F.datediff("last_write", "first_write"), F.col("write_days") - 1
            ),
        )
        .withColumn("idle_days", F.datediff(F.lit(as_utc(as_of).date()), "last_write"))
        .filter(F.col("idle_days") > interval_multiplier * F.col("usual_gap_days"))
        .drop("first_write")
    )

"""Schema ownership reports: owned schemas, owner scorecards, ownership gaps and history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.frames import union_by_name
from stewardlens.functions.joins import skew_aware_join
from stewardlens.functions.names import SCHEMA_KEY, extract_schema_key
from stewardlens.functions.numbers import total
from stewardlens.functions.times import LOOKBACK_DAYS, lookback_start_date
from stewardlens.functions.windows import with_running_aggregate
from stewardlens.operators import events, snapshots
from stewardlens.sources.scratch import materialize


def get_owned_schema_metadata(schema_tags: DataFrame, schemata: DataFrame) -> DataFrame:
    """Return the owner, description and creation time of each existing schema with an owner tag."""
    return schemata.join(
        snapshots.get_schema_owners(schema_tags), SCHEMA_KEY
    ).selectExpr(
        *SCHEMA_KEY,
        "business_owner",
        "comment AS schema_description",
        "created AS schema_created"
    )


def owned_schemas(
    schema_tags: DataFrame, schemata: DataFrame, tables: DataFrame
) -> DataFrame:
    """Return `get_owned_schema_metadata` with each schema's physical table count, which may be 0."""
    schemas_with_counts = get_owned_schema_metadata(schema_tags, schemata).join(
        snapshots.count_tables_per_schema(tables), SCHEMA_KEY, "left"
    )
    return schemas_with_counts.fillna({"table_count": 0})


def owner_facet(schemas: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Count the schemas matching `predicate` per owner, including owners with no matches."""
    is_match = F.lit(True) if predicate is None else predicate
    return schemas.groupBy("business_owner").agg(
        F.count_if(is_match).alias("match_count")
    )


def _filter_by_owner(schemas: DataFrame, owner: str | None) -> DataFrame:
    return (
        schemas if owner is None else schemas.filter(F.col("business_owner") == owner)
    )


def schema_count(schemas: DataFrame, owner: str | None = None) -> DataFrame:
    """Count owned schemas, optionally filtered by owner."""
    return _filter_by_owner(schemas, owner).agg(F.count("*").alias("schemas_owned"))


def schema_details(schemas: DataFrame, owner: str | None = None) -> DataFrame:
    """List owned schemas, optionally filtered by owner."""
    return _filter_by_owner(schemas, owner).select(
        *SCHEMA_KEY, "business_owner", "schema_description", "table_count"
    )


def owner_scorecard(
    schema_tags: DataFrame,
    schemata: DataFrame,
    tables: DataFrame,
    schema_privileges: DataFrame,
    audit: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Count schemas, tables, freshness issues, grants, and recent access events and their distinct users per owner.

    Each input is pre-aggregated to per-schema metrics, which are unioned so that owners are joined only once.
    """
    table_stats = (
        snapshots.with_schema_key(snapshots.classify_table_freshness(tables, as_of))
        .groupBy(SCHEMA_KEY)
        .agg(
            F.count("*").alias("table_count"),
            F.count_if(F.col("freshness_status") != "Fresh").alias("freshness_issues"),
        )
    )
    user_access_counts = (
        events.once(
            events.get_access_events(audit, lookback_start_date(as_of, days)),
            *extract_schema_key("object_accessed"),
            "user_email"
        )
        .groupBy(*SCHEMA_KEY, "user_email")
        .agg(F.count("*").alias("access_events"))
    )
    schema_metrics = union_by_name(
        schemata.select(*SCHEMA_KEY, F.lit(1).alias("schema_count")),
        table_stats,
        snapshots.count_per_schema(schema_privileges, "grant_count"),
        user_access_counts,
    )
    owners = snapshots.get_non_null_owners(schema_tags).join(
        schemata, SCHEMA_KEY, "left_semi"
    )
    sum_columns = (
        "schema_count",
        "table_count",
        "freshness_issues",
        "grant_count",
        "access_events",
    )
    return (
        skew_aware_join(schema_metrics, owners, SCHEMA_KEY)
        .groupBy("business_owner")
        .agg(
            *(total(name).alias(name) for name in sum_columns),
            F.count_distinct("user_email").alias("unique_users")
        )
    )


def find_ownership_gaps(
    schema_tags: DataFrame,
    schemata: DataFrame,
    tables: DataFrame,
    schema_privileges: DataFrame,
    audit: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Find schemas with missing or invalid ownership, with their table and grant counts.

    `gap` is the first match among `dropped_schema` (an orphaned owner tag), `untagged`, `blank_owner`, and
    `inactive_owner` (the owner has no audit events in the lookback window).
    """
    active_users = (
        audit.filter(F.col("event_date") >= lookback_start_date(as_of, days))
        .selectExpr("user_identity.email AS business_owner", "true AS active")
        .distinct()
    )
    gap_reason = (
        F.when(F.col("listed").isNull(), "dropped_schema")
        .when(F.col("tagged").isNull(), "untagged")
        .when(F.coalesce(F.trim("business_owner"), F.lit("")) == "", "blank_owner")
        .when(F.col("active").isNull(), "inactive_owner")
    )
    tagged_schemas = snapshots.get_schema_owners(schema_tags).withColumn(
        "tagged", F.lit(True)
    )
    all_schemas = schemata.selectExpr(*SCHEMA_KEY, "true AS listed").join(
        tagged_schemas, SCHEMA_KEY, "full"
    )
    return (
        skew_aware_join(all_schemas, active_users, ["business_owner"], "left")
        .select(*SCHEMA_KEY, gap_reason.alias("gap"), "business_owner")
        .filter(F.col("gap").isNotNull())
        .join(snapshots.count_tables_per_schema(tables), SCHEMA_KEY, "left")
        .join(
            snapshots.count_per_schema(schema_privileges, "grant_count"),
            SCHEMA_KEY,
            "left",
        )
        .fillna({"table_count": 0, "grant_count": 0})
    )


def _get_owner_changes(audit: DataFrame) -> DataFrame:
    """Return owner tag changes, excluding no-op updates that repeat the schema's previous owner."""
    changes = events.get_tag_changes(audit).filter(
        F.col("tag_name") == snapshots.OWNER_TAG
    )
    with_previous = with_running_aggregate(
        materialize(events.once(changes, *SCHEMA_KEY, "event_time", "tag_value")),
        "previous",
        F.max,
        F.struct("event_time", "event_id", "tag_value"),
        keys=SCHEMA_KEY,
        time="event_time",
        ties=["event_id"],
    )
    return with_previous.filter(
        "previous IS NULL OR previous.tag_value IS DISTINCT FROM tag_value"
    ).drop("previous")


def build_ownership_history(audit: DataFrame) -> DataFrame:
    """Build each schema's ownership history (SCD Type 2), with a read count per period.

    A period includes `valid_from` and excludes `valid_to`, which is null for the current one. Reads and owner
    changes are unioned into one timeline, where a read's period is the running count of preceding changes. This
    avoids a range join between reads and periods. Owner changes are materialized eagerly.
    """
    owner_changes = materialize(_get_owner_changes(audit))
    reads = events.once(
        events.reads(audit), *extract_schema_key("object_accessed"), "event_time"
    )
    matched_reads = skew_aware_join(
        reads, owner_changes.select(SCHEMA_KEY).distinct(), SCHEMA_KEY, "left_semi"
    )
    timeline = union_by_name(
        owner_changes.withColumn("opens", F.lit(1)),
        matched_reads.withColumn("opens", F.lit(0)),
    )
    with_change_count = with_running_aggregate(
        timeline,
        "opened_before",
        F.sum,
        F.nullif(F.col("opens"), F.lit(0)),
        keys=SCHEMA_KEY,
        time="event_time",
        ties=[F.desc("opens"), "event_id"],
    )
    # An owner change belongs to two periods: it closes the current one (step 0) and opens the next (step 1).
    period_events = with_change_count.withColumn(
        "step", F.explode(F.sequence(F.lit(0), "opens"))
    )
    is_period_start = F.col("step") == 1
    is_period_end = F.col("step") < F.col("opens")
    return (
        period_events.withColumn(
            "period_no", F.coalesce("opened_before", F.lit(0)) + F.col("step")
        )
        .filter(F.col("period_no") > 0)
        .groupBy(*SCHEMA_KEY, "period_no")
        .agg(
            F.max(F.when(is_period_start, F.col("tag_value"))).alias("business_owner"),
            F.max(F.when(is_period_start, F.col("event_time"))).alias("valid_from"),
            F.max(F.when(is_period_end, F.col("event_time"))).alias("valid_to"),
            F.count_if(F.col("opens") == 0).alias("read_count"),
        )
    )

"""Streaming feeds built from the audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardlens.functions.frames import union_by_name
from stewardlens.functions.joins import skew_aware_join
from stewardlens.functions.names import SCHEMA_KEY, extract_schema_key
from stewardlens.functions.times import DAY, hour_start, month_start
from stewardlens.functions.windows import with_running_aggregate
from stewardlens.operators import events, snapshots
from stewardlens.operators.permissions import GRANTEE_KEY
from stewardlens.session import run_in_parallel
from stewardlens.sources import files
from stewardlens.sources.incremental import AppendOnlyTable, hash_bucket
from stewardlens.sources.relations import AUDIT_LOG, text
from stewardlens.sources.scratch import temporary
from stewardlens.streaming.feed import Feed, AggregateFeed

AUDIT_EVENTS = AUDIT_LOG.requiring("event_id")
EVENT_COLUMNS = {"event_id": "bigint", "event_time": "timestamp_ntz"}


class AuditArchive(Feed):
    """Archives the flattened, deduplicated audit log, partitioned by `event_date`.

    Events missing a service or action name are written to `quarantine` with the reason.
    """

    name = "audit_archive"
    log = AUDIT_EVENTS
    columns = {
        **EVENT_COLUMNS,
        "event_date": "date",
        **text(
            "user_email",
            "action_name",
            "object_accessed",
            "service_name",
            "source_ip_address",
        ),
        "status_code": "int",
    }

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.archive = AppendOnlyTable(
            spark, files.join(self.folder, "archive"), self.columns, "event_date"
        )
        quarantine_cols = {**self.columns, "reason": "string", "event_month": "date"}
        self.quarantine = AppendOnlyTable(
            spark, files.join(self.folder, "quarantine"), quarantine_cols, "event_month"
        )

    def select(self, df: DataFrame) -> DataFrame:
        null_checks = (
            F.when(F.col(name).isNull(), f"missing {name}")
            for name in ("service_name", "action_name")
        )
        reason = F.nullif(F.concat_ws(", ", *null_checks), F.lit(""))
        return events.flatten(df).select(*self.columns, reason.alias("reason"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = batch_df.filter("reason IS NOT NULL").withColumn(
            "event_month", month_start(F.col("event_date"))
        )
        writes = {
            self.archive: batch_df.filter("reason IS NULL").drop("reason"),
            self.quarantine: invalid_df,
        }
        run_in_parallel(
            self.spark,
            lambda table: table.append_new(writes[table], batch_id, ["event_id"]),
            writes,
        )

    def read(self) -> DataFrame:
        return self.archive.current()


class OwnerActivity(AggregateFeed):
    """Counts accesses and denials per business owner and clock hour.

    Redelivered events are deduplicated against a table of previously seen events. Each event is attributed to
    the owner of its schema at processing time.
    """

    name = "owner_activity"
    log = AUDIT_EVENTS
    columns = {
        "business_owner": "string",
        "hour_start": "timestamp_ntz",
        "access_count": "bigint",
        "denied_count": "bigint",
        "day": "date",
    }
    partition = "day"

    def __init__(self, spark: SparkSession, output: str, schema_tags: DataFrame):
        super().__init__(spark, output)
        self.owners = snapshots.get_non_null_owners(schema_tags)
        seen_cols = {
            **EVENT_COLUMNS,
            "business_owner": "string",
            "denied": "boolean",
            "day": "date",
        }
        self.seen = AppendOnlyTable(
            spark, files.join(self.folder, "seen"), seen_cols, "day"
        )

    def select(self, df: DataFrame) -> DataFrame:
        day = F.col("event_time").cast("date").alias("day")
        access_df = events.get_access_events(df).select(
            *EVENT_COLUMNS, *extract_schema_key("object_accessed"), "denied", day
        )
        return access_df.dropna(subset=SCHEMA_KEY)

    def totals(self, df: DataFrame) -> DataFrame:
        return df.groupBy("business_owner", "hour_start", "day").agg(
            F.sum("access_count").alias("access_count"),
            F.sum("denied_count").alias("denied_count"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with_owner_df = batch_df.join(self.owners, SCHEMA_KEY).drop(*SCHEMA_KEY)
        increments_df = self.seen.append_new(
            with_owner_df, batch_id, ["event_id"]
        ).withColumns(
            {
                "hour_start": hour_start(F.col("event_time")),
                "access_count": F.lit(1),
                "denied_count": F.col("denied").cast("int"),
            }
        )
        super().store(increments_df, batch_id)


class DeniedAccessAlerts(AggregateFeed):
    """Emits an alert for each user and sliding window with at least `min_denials` access denials.

    A late-arriving denial can trigger an alert, so all denials are retained, partitioned by the start date of each of
    their windows. Only the (user, window) pairs affected by a batch are recounted, and the highest count is kept.
    """

    name = "denied_access_alerts"
    log = AUDIT_EVENTS
    window = {"windowDuration": "10 minutes", "slideDuration": "5 minutes"}
    key = {
        "user_email": "string",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "day": "date",
    }
    columns = {**key, "denied_count": "bigint", "object_count": "bigint"}
    partition = "day"

    def __init__(self, spark: SparkSession, output: str, min_denials: int = 5):
        super().__init__(spark, output)
        self.min_denials = min_denials
        denial_cols = {**self.key, "event_id": "bigint", "object_accessed": "string"}
        self.denials = AppendOnlyTable(
            spark, files.join(self.folder, "denials"), denial_cols, "day"
        )

    def select(self, df: DataFrame) -> DataFrame:
        return (
            events.flatten(df)
            .filter(
                F.col("status_code").isin(*events.REFUSALS)
                & F.col("user_email").isNotNull()
            )
            .select(
                "event_id",
                "user_email",
                "object_accessed",
                F.window("event_time", **self.window),
            )
            .selectExpr(
                "*",
                "window.start AS window_start",
                "window.end AS window_end",
                "date(window.start) AS day",
            )
            .drop("window")
        )

    def totals(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(
            *(F.max(name).alias(name) for name in ("denied_count", "object_count"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_denials_df = self.denials.append_new(
            batch_df, batch_id, ["event_id", "window_start"]
        )
        with temporary(new_denials_df.select(*self.key).distinct()) as affected_keys_df:
            denials_df = self.denials.read(self.denials.partitions_of(affected_keys_df))
            counts_df = (
                skew_aware_join(
                    denials_df,
                    affected_keys_df,
                    ["user_email", "window_start"],
                    "left_semi",
                )
                .groupBy(*self.key)
                .agg(
                    F.count("*").alias("denied_count"),
                    F.count_distinct("object_accessed").alias("object_count"),
                )
            )
            self.table.append(
                counts_df.filter(F.col("denied_count") >= self.min_denials), batch_id
            )


class LastAccess(AggregateFeed):
    """Tracks each object's first and last read times, with the user and IP address of the last read.

    The last read is chosen by event time and then event ID, so arrival order and duplicates do not affect the result.
    """

    name = "last_access"
    log = AUDIT_EVENTS
    columns = {
        "object_accessed": "string",
        "first_read": "timestamp_ntz",
        "last_read": "timestamp_ntz",
        "last_event_id": "bigint",
        **text("last_user", "last_ip"),
        "bucket": "int",
    }
    partition = "bucket"

    def select(self, df: DataFrame) -> DataFrame:
        reads_df = events.reads(df).filter(F.col("object_accessed").isNotNull())
        return reads_df.selectExpr(
            "object_accessed",
            "event_time AS first_read",
            "event_time AS last_read",
            "event_id AS last_event_id",
            "user_email AS last_user",
            "source_ip_address AS last_ip",
        )

    def totals(self, df: DataFrame) -> DataFrame:
        latest_read = F.max(
            F.struct("last_read", "last_event_id", "last_user", "last_ip")
        )
        return (
            df.groupBy("object_accessed")
            .agg(F.min("first_read").alias("first_read"), latest_read.alias("last"))
            .select(
                "object_accessed",
                "first_read",
                "last.*",
                hash_bucket("object_accessed").alias("bucket"),
            )
        )

    def read(self) -> DataFrame:
        return super().read().drop("last_event_id")


def _match_grants_to_first_reads(timeline_df: DataFrame) -> DataFrame:
    """Return each grant in a timeline of grants and reads, with the grantee's first read in the next 24 hours.

    A running minimum in reverse time order finds the next read without comparing each grant with every read.
    """
    is_read = F.col("grant_event_id").isNull()
    with_next_read_df = with_running_aggregate(
        timeline_df,
        "next_read",
        F.min,
        F.when(is_read, F.col("event_time")),
        keys=GRANTEE_KEY,
        time="event_time",
        ties=[is_read.desc()],
        backward=True,
    )
    is_within_day = F.col("next_read") <= F.col("event_time") + F.lit(DAY)
    return with_next_read_df.filter(~is_read).withColumns(
        {
            "granted_at": F.col("event_time"),
            "first_read": F.when(is_within_day, F.col("next_read")),
        }
    )


class GrantFirstUse(AggregateFeed):
    """Tracks each new grant and the grantee's first read of that schema in the following 24 hours.

    Either event can arrive first, so both are stored in a state table partitioned by day. New reads are matched to the
    same grantee's stored grants, and new grants to their stored reads. The earliest read found for a grant is kept.
    """

    name = "grant_first_use"
    log = AUDIT_EVENTS
    grant = {"grant_event_id": "bigint", **text(*GRANTEE_KEY), "day": "date"}
    columns = {**grant, "granted_at": "timestamp_ntz", "first_read": "timestamp_ntz"}
    partition = "day"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        seen_cols = {**self.grant, "event_time": "timestamp_ntz"}
        self.seen = AppendOnlyTable(
            spark, files.join(self.folder, "seen"), seen_cols, "day"
        )

    def select(self, df: DataFrame) -> DataFrame:
        additions_df = events.get_permission_changes(df).filter(
            F.col("change") == "add"
        )
        grants_df = additions_df.selectExpr(
            "event_id AS grant_event_id", *GRANTEE_KEY, "event_time"
        )
        reads_df = events.reads(df).select(
            *extract_schema_key("object_accessed"), "user_email", "event_time"
        )
        timeline_df = union_by_name(
            grants_df, reads_df.withColumnsRenamed({"user_email": "grantee"})
        )
        return timeline_df.dropna(subset=GRANTEE_KEY).withColumn(
            "day", F.col("event_time").cast("date")
        )

    def totals(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.grant, "granted_at").agg(
            F.min("first_read").alias("first_read")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_read = F.col("grant_event_id").isNull()
        with temporary(batch_df.distinct()) as new_df:
            self.seen.append(new_df, batch_id)
            days = {
                day + offset * DAY
                for day in self.seen.partitions_of(new_df)
                for offset in (-1, 0, 1)
            }
            history_df = (
                self.seen.read(days)
                .filter(F.col("batch_id") != batch_id)
                .withColumn("is_read", is_read)
            )
            keys_df = new_df.select(
                *GRANTEE_KEY, (~is_read).alias("is_read")
            ).distinct()
            with temporary(
                union_by_name(
                    new_df,
                    skew_aware_join(history_df, keys_df, keys_df.columns, "left_semi"),
                )
            ) as timeline_df:
                super().store(
                    _match_grants_to_first_reads(timeline_df).filter(
                        "batch_id IS NULL OR first_read IS NOT NULL"
                    ),
                    batch_id,
                )

"""Streaming feeds built from the lineage log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.times import MICROSECOND, time_bucket_index
from stewardlens.operators import lineage
from stewardlens.operators.lineage import SOURCE_COLUMN, TARGET_COLUMN
from stewardlens.sources.incremental import hash_bucket
from stewardlens.sources.relations import TABLE_LINEAGE, text
from stewardlens.streaming.feed import AggregateFeed


class LineageEdges(AggregateFeed):
    """Tracks the event count, first and last seen times, and latest entity type of each table-to-table edge."""

    name = "lineage_edges"
    log = TABLE_LINEAGE
    columns = {
        **text(SOURCE_COLUMN, TARGET_COLUMN),
        "event_count": "bigint",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
        "last_entity_type": "string",
        "bucket": "int",
    }
    partition = "bucket"

    def select(self, df: DataFrame) -> DataFrame:
        return lineage.filter_table_to_table_events(df).selectExpr(
            SOURCE_COLUMN,
            TARGET_COLUMN,
            "1L AS event_count",
            "event_time AS first_seen",
            "event_time AS last_seen",
            "entity_type AS last_entity_type",
        )

    def totals(self, df: DataFrame) -> DataFrame:
        # Order by last_seen descending, breaking ties by entity type ascending with nulls last.
        sort_key = F.struct(
            -time_bucket_index(F.col("last_seen"), MICROSECOND),
            F.isnull("last_entity_type"),
            "last_entity_type",
        )
        return (
            df.groupBy(SOURCE_COLUMN, TARGET_COLUMN)
            .agg(
                F.sum("event_count").alias("event_count"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.min(sort_key)["last_entity_type"].alias("last_entity_type"),
            )
            .withColumn("bucket", hash_bucket(SOURCE_COLUMN, TARGET_COLUMN))
        )

"""Data quality checks for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.frames import union_by_name
from stewardlens.operators import events


def count_table_rows(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return each table's `row_count`, with the table name in `name_column`."""
    counts = (
        df.agg(F.lit(name).alias(name_column), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return union_by_name(*counts)


def compute_column_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row and null counts for every column, in a single pass over each table."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        non_null_counts = F.map_from_arrays(
            F.lit(df.columns), F.array(*map(F.count, df.columns))
        )
        return (
            df.agg(
                F.lit(name).alias("relation"),
                F.count("*").alias("row_count"),
                non_null_counts.alias("filled"),
            )
            .select(
                "relation",
                "row_count",
                F.explode("filled").alias("column_name", "value_count"),
            )
            .selectExpr(
                "relation",
                "column_name",
                "row_count",
                "row_count - value_count AS null_count",
            )
        )

    return union_by_name(*(profile_table(name, df) for name, df in tables.items()))


def audit_delivery_quality(audit: DataFrame) -> DataFrame:
    """Count distinct events, duplicate deliveries, late-arriving events and anonymous events per `event_date`.

    Reports that count raw log rows overcount each date by its `repeated_deliveries`.
    """
    is_late = F.col("event_date") > F.col("event_time").cast("date")
    return (
        events.flatten(audit)
        .groupBy(
            "event_id",
            "event_date",
            is_late.alias("late"),
            F.isnull("user_email").alias("anonymous"),
        )
        .agg(F.count("*").alias("deliveries"))
        .groupBy("event_date")
        .agg(
            F.count("*").alias("event_count"),
            F.sum(F.col("deliveries") - 1).alias("repeated_deliveries"),
            F.count_if("late").alias("late_events"),
            F.count_if("anonymous").alias("anonymous_events"),
        )
    )

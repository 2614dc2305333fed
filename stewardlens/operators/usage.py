"""Compute consumption in DBUs: totals, trends and chargeback.

Quantities stay decimals so that a retraction exactly cancels the original record. No pricing is applied.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardlens.functions.names import SCHEMA_KEY, extract_schema_key
from stewardlens.functions.numbers import total
from stewardlens.functions.times import LOOKBACK_DAYS, lookback_start_date, month_start
from stewardlens.operators import snapshots, workload

PRODUCT_COLUMN = "billing_origin_product"
CONSUMPTION_KEY = ["usage_date", "sku_name", PRODUCT_COLUMN]


def consumption(
    billing_usage: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Sum DBUs per day, SKU and product over the lookback window, newest first."""
    return (
        billing_usage.filter(F.col("usage_date") >= lookback_start_date(as_of, days))
        .groupBy(CONSUMPTION_KEY)
        .agg(F.sum("usage_quantity").alias("total_dbus"))
        .orderBy(F.desc("usage_date"), "sku_name", PRODUCT_COLUMN)
    )


def consumption_by_product(sku_usage: DataFrame) -> DataFrame:
    """Sum DBUs per day and product across all SKUs."""
    return sku_usage.groupBy("usage_date", PRODUCT_COLUMN).agg(
        F.sum("total_dbus").alias("total_dbus")
    )


def aggregate_daily_product_usage(billing_usage: DataFrame) -> DataFrame:
    """Return `total_dbus` for each product and day with records, or 0 if all their quantities are null."""
    return billing_usage.groupBy(PRODUCT_COLUMN, "usage_date").agg(
        total("usage_quantity").alias("total_dbus")
    )


def fill_missing_dates(
    daily_usage: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Zero-fill `aggregate_daily_product_usage` output for each product from `start_date` through `end_date`."""
    product_window = Window.partitionBy(PRODUCT_COLUMN).orderBy("usage_date")
    date_ranges = daily_usage.withColumns(
        {
            "begins": F.when(
                F.lag("usage_date").over(product_window).isNull(), start_date
            ).otherwise(F.col("usage_date")),
            "ends": F.coalesce(
                F.date_sub(F.lead("usage_date").over(product_window), 1), end_date
            ),
        }
    )
    return date_ranges.withColumn(
        "offset", F.expr("explode(sequence(0, datediff(ends, begins)))")
    ).selectExpr(
        PRODUCT_COLUMN,
        "begins + offset AS usage_date",
        "IF(begins + offset = usage_date, total_dbus, 0) AS total_dbus",
    )


def compute_consumption_trend(billing_usage: DataFrame) -> DataFrame:
    """Return daily DBUs per product with the 7-day moving average, month-to-date total and week-over-week change.

    Every product has a row for every date in the log's range. The windows run over these daily totals, so
    partition size depends on the number of days rather than the number of billing records.
    """
    start_date, end_date = (
        billing_usage.agg(agg_fn("usage_date")).scalar() for agg_fn in (F.min, F.max)
    )
    product_window = Window.partitionBy(PRODUCT_COLUMN).orderBy("usage_date")
    month_window = Window.partitionBy(
        PRODUCT_COLUMN, month_start(F.col("usage_date"))
    ).orderBy("usage_date")
    rolling_7d_window = product_window.rowsBetween(-6, Window.currentRow)
    return fill_missing_dates(
        aggregate_daily_product_usage(billing_usage), start_date, end_date
    ).withColumns(
        {
            "avg_7d": F.sum("total_dbus").over(rolling_7d_window).cast("double")
            / F.count("*").over(rolling_7d_window),
            "month_to_date": F.sum("total_dbus").over(month_window),
            "week_change": F.col("total_dbus")
            - F.lag("total_dbus", 7).over(product_window),
        }
    )


def _allocate_usage(
    billing_usage: DataFrame,
    query_history: DataFrame,
    as_of: datetime,
    days: int,
    *group_columns: Column
) -> DataFrame:
    """Allocate each warehouse's daily `units` to queries grouped by `group_columns`, in proportion to duration.

    Unattributed units are kept with null group columns, so the allocations sum to the billed total. The window
    runs over one pre-aggregated row per group, warehouse and day, rather than one row per query.
    """
    join_keys = ["warehouse_id", "usage_date"]
    warehouse_usage = (
        billing_usage.filter(F.col("usage_date") >= lookback_start_date(as_of, days))
        .groupBy(join_keys)
        .agg(total("usage_quantity").cast("double").alias("units"))
    )
    queries = (
        workload.filter_recent_statements(query_history, as_of, days)
        .filter("warehouse_id IS NOT NULL AND total_duration_ms > 0")
        .withColumn("usage_date", F.col("start_time").cast("date"))
    )
    duration_shares = (
        queries.groupBy(*join_keys, *group_columns)
        .agg(F.count("*").alias("queries"), F.sum("total_duration_ms").alias("ms"))
        .withColumn(
            "share", F.col("ms") / F.sum("ms").over(Window.partitionBy(join_keys))
        )
    )
    return warehouse_usage.join(duration_shares, join_keys, "left").withColumn(
        "units", F.expr("units * coalesce(share, 1)")
    )


def compute_usage_chargeback(
    billing_usage: DataFrame,
    query_history: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Allocate DBUs in the lookback window to users by query duration. Unattributed DBUs get a null `user_name`."""
    queries_with_user = query_history.filter(F.col("executed_by").isNotNull())
    return (
        _allocate_usage(
            billing_usage,
            queries_with_user,
            as_of,
            days,
            F.col("executed_by").alias("user_name"),
        )
        .groupBy("user_name")
        .agg(
            total("queries").alias("query_count"), F.sum("units").alias("charged_dbus")
        )
    )


def schema_upkeep_cost(
    billing_usage: DataFrame,
    query_history: DataFrame,
    schema_tags: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the DBUs spent writing to each schema's tables in the lookback window, including failed writes."""
    return (
        _allocate_usage(
            billing_usage,
            query_history,
            as_of,
            days,
            *extract_schema_key("target_table")
        )
        .dropna(subset=SCHEMA_KEY)
        .groupBy(SCHEMA_KEY)
        .agg(
            F.sum("queries").alias("write_count"), F.sum("units").alias("charged_dbus")
        )
        .join(snapshots.get_schema_owners(schema_tags), SCHEMA_KEY, "left")
        .select(*SCHEMA_KEY, "business_owner", "write_count", "charged_dbus")
    )

"""Approximate aggregations that scan a log once and shuffle mergeable sketches instead of rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.times import LOOKBACK_DAYS
from stewardlens.operators import events, workload

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
REGISTER_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# A frequent-items sketch that tracks m items overcounts by less than this factor times N / m.
OVERCOUNT_FACTOR = 3

# Per-partition frequent-items sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256


def _get_catalog_requests(audit_log: DataFrame) -> DataFrame:
    return events.flatten(
        audit_log.filter(F.col("service_name") == events.CATALOG_SERVICE)
    )


def estimate_rolling_unique_users(
    audit_log: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct catalog users over each trailing window in `window_days`, for every date with users.

    Builds one HyperLogLog sketch per date, then merges it into every window that includes that date.
    """
    daily_sketches = (
        _get_catalog_requests(audit_log)
        .filter(F.col("user_email").isNotNull())
        .groupBy("event_date")
        .agg(F.hll_sketch_agg(F.xxhash64("user_email"), REGISTER_BITS).alias("users"))
    )

    def estimate_unique_users(days: int) -> Column:
        merged_sketch = F.hll_union_agg(F.when(F.col("age") < days, F.col("users")))
        return F.hll_sketch_estimate(merged_sketch).alias(f"users_{days}d")

    return (
        daily_sketches.withColumn(
            "age", F.explode(F.lit(list(range(max(window_days)))))
        )
        .groupBy(F.date_add("event_date", "age").alias("event_date"))
        .agg(F.min("age").alias("age"), *map(estimate_unique_users, window_days))
        .filter(F.col("age") == 0)
        .drop("age")
    )


def estimate_query_latency(
    query_history: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    percentiles: tuple[int, ...] = (50, 95, 99),
) -> DataFrame:
    """Estimate duration percentiles of finished queries per warehouse. Values are observed, not interpolated."""
    quantiles = F.percentile_approx(
        "total_duration_ms", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        workload.finished(workload.filter_recent_statements(query_history, as_of, days))
        .filter(F.col("total_duration_ms").isNotNull())
        .groupBy("warehouse_id")
        .agg(
            F.count("*").alias("query_count"),
            *(
                quantiles[index].alias(f"p{percent}_ms")
                for index, percent in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(audit_log: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return objects that receive at least `1 / inverse_support` of catalog requests, with estimated counts.

    Counts are never underestimated, so there are no false negatives. They are overestimated by less than a
    quarter of the threshold, so objects just below the threshold may appear as false positives.
    """
    max_items_tracked = 4 * OVERCOUNT_FACTOR * inverse_support
    return (
        _get_catalog_requests(audit_log)
        .filter(F.col("object_accessed").isNotNull())
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.expr(
                f"approx_top_k_accumulate(object_accessed, {max_items_tracked}) AS sketch"
            ),
            F.count("*").alias("requests"),
        )
        # Group by a constant because a global aggregate fails in a task that has no sketch to merge.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("requests").alias("requests"),
        )
        .selectExpr(
            "requests", f"inline(approx_top_k_estimate(sketch, {2 * inverse_support}))"
        )
        .filter(F.col("count") * inverse_support >= F.col("requests"))
        .selectExpr("item AS object_accessed", "count AS estimated_count")
    )

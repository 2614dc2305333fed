"""Sketch-based estimates, similarity search and machine learning models."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardlens.models import anomalies, durations, forecast, leads, owners, profiles
from stewardlens.operators import affinity, sketches
from stewardlens.plans.fragments import AUDIT_CTE
from stewardlens.plans.presets import AS_OF, LEAD_SPLIT_DATE, QUERY_SPLIT_DATE
from stewardlens.sources.reader import read_tables
from stewardlens.sources.relations import (
    AUDIT_LOG,
    BILLING_USAGE,
    CAMPAIGNS,
    CATALOG_TABLES,
    LEADS,
    QUERY_HISTORY,
    SCHEMA_TAGS,
    SCHEMATA,
    TABLE_LINEAGE,
)


def approx_rolling_unique_users(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily, weekly and 30-day rolling counts of distinct catalog users for each date."""
    return sketches.estimate_rolling_unique_users(
        *read_tables(spark, source, AUDIT_LOG)
    )


def approx_query_latency(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate median and tail query latency per warehouse over the last 30 days."""
    return sketches.estimate_query_latency(
        *read_tables(spark, source, QUERY_HISTORY), as_of
    )


def approx_hot_objects(spark: SparkSession, source: str) -> DataFrame:
    """Find heavy hitters (objects with at least 0.1% of catalog requests) and estimate their request counts."""
    return sketches.find_heavy_hitters(*read_tables(spark, source, AUDIT_LOG))


def similar_users(spark: SparkSession, source: str) -> DataFrame:
    """Find user pairs that could share an access group, based on the Jaccard similarity of the objects they read."""
    return affinity.similar_users(*read_tables(spark, source, AUDIT_LOG))


SIMILAR_USERS_SQL = f"""
WITH {AUDIT_CTE},
habits AS (
    SELECT *, count(*) OVER (PARTITION BY user_email) AS objects
    FROM (SELECT DISTINCT user_email, object_accessed FROM deliveries
          WHERE is_read AND user_email || object_accessed IS NOT NULL)
    QUALIFY objects >= 5)
SELECT a.user_email AS user_a, b.user_email AS user_b, count(*) AS shared_objects,
       count(*) / (a.objects + b.objects - count(*)) AS similarity
FROM habits a JOIN habits b ON a.object_accessed = b.object_accessed AND a.user_email < b.user_email
GROUP BY a.user_email, b.user_email, a.objects, b.objects HAVING similarity >= 0.5
"""


def consumption_forecast(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast two weeks of daily DBU usage per product from its trend and weekly seasonality."""
    return forecast.consumption_forecast(
        *read_tables(spark, source, BILLING_USAGE), as_of
    )


CONSUMPTION_FORECAST_SQL = """
WITH past AS (
    SELECT billing_origin_product, usage_date - DATE '2025-03-05' AS x, usage_quantity FROM billing_usage WHERE x < 0),
calendar AS (SELECT billing_origin_product, unnest(range(min(x), 0)) AS x FROM past GROUP BY billing_origin_product),
daily AS (
    SELECT billing_origin_product, x, (x % 7 + 7) % 7 AS phase, ifnull(sum(usage_quantity), 0)::DOUBLE AS y
    FROM (FROM calendar UNION ALL BY NAME FROM past) GROUP BY ALL),
centred AS (
    SELECT *, avg(x) OVER w AS mean_x, avg(y) OVER w AS mean_y
    FROM daily WINDOW w AS (PARTITION BY billing_origin_product, phase)),
lines AS (
    SELECT DISTINCT ON (billing_origin_product, phase) *, count(*) OVER w AS history_days,
           sum((x - mean_x) * (y - mean_y)) OVER w / sum((x - mean_x) ** 2) OVER w AS slope
    FROM centred WINDOW w AS (PARTITION BY billing_origin_product))
SELECT billing_origin_product, DATE '2025-03-05' + ahead::INT AS forecast_date,
       greatest(mean_y + slope * (ahead - mean_x), 0) AS forecast_dbus, history_days
FROM (SELECT *, phase + unnest([0, 7]) AS ahead FROM lines WHERE history_days >= 14)
"""


def lead_qualification_model(
    spark: SparkSession, source: str, *, split: date = LEAD_SPLIT_DATE
) -> DataFrame:
    """Train on leads before `split` and predict the qualification probability of the remaining leads."""
    return leads.lead_qualification(
        *read_tables(spark, source, LEADS, CAMPAIGNS), split
    )


def query_duration_model(
    spark: SparkSession, source: str, *, split: date = QUERY_SPLIT_DATE
) -> DataFrame:
    """Train on queries before `split` and compare predicted and actual durations for the remaining queries."""
    return durations.query_slowdowns(*read_tables(spark, source, QUERY_HISTORY), split)


def user_access_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Cluster users into four profiles by their catalog action distribution and report how well each user fits."""
    return profiles.user_access_profiles(*read_tables(spark, source, AUDIT_LOG))


def unusual_access_detection(spark: SparkSession, source: str) -> DataFrame:
    """Flag days when a user's request volume, hours, IP addresses, objects or denials deviate from their baseline."""
    scored_df = anomalies.detect_access_anomalies(
        *read_tables(spark, source, AUDIT_LOG)
    )
    return scored_df.orderBy(
        F.desc_nulls_last("anomaly_score"), "user_email", "activity_date"
    )


def suggest_schema_owners(spark: SparkSession, source: str) -> DataFrame:
    """Suggest an owner for each unowned schema using a model trained on owned schemas' changes, usage and lineage."""
    input_dfs = read_tables(
        spark, source, SCHEMATA, SCHEMA_TAGS, CATALOG_TABLES, AUDIT_LOG, TABLE_LINEAGE
    )
    return owners.suggest_schema_owners(*input_dfs)

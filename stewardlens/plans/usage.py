"""Reports on query activity and compute consumption."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stewardlens.functions.frames import cast_decimals_to_double
from stewardlens.operators import affinity, statements, usage, workload
from stewardlens.plans.fragments import (
    CATALOG_ACTIVITY_CTE,
    OWNERS_CTE,
    LOOKBACK_START_SQL,
)
from stewardlens.plans.presets import AS_OF, CATALOG
from stewardlens.sources.reader import read_tables
from stewardlens.sources.relations import BILLING_USAGE, QUERY_HISTORY, SCHEMA_TAGS


def query_activity(
    spark: SparkSession, source: str, *, catalog: str = CATALOG, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate a catalog's finished query count, duration and rows read by user and day for the last 30 days."""
    return workload.query_activity(
        *read_tables(spark, source, QUERY_HISTORY), catalog, as_of
    )


QUERY_ACTIVITY_SQL = f"""
WITH {CATALOG_ACTIVITY_CTE} FROM daily_activity WHERE query_date >= {LOOKBACK_START_SQL} ORDER BY query_date DESC
"""


def most_active_users(
    spark: SparkSession, source: str, *, catalog: str = CATALOG, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank all users by their finished query count on a catalog in the last 30 days."""
    return workload.most_active_users(
        query_activity(spark, source, catalog=catalog, as_of=as_of)
    )


MOST_ACTIVE_USERS_SQL = f"""
SELECT *, rank() OVER (ORDER BY query_count DESC) AS user_rank
FROM (SELECT user_name, sum(query_count)::BIGINT AS query_count FROM ({QUERY_ACTIVITY_SQL}) GROUP BY user_name)
"""


def daily_query_volume(
    spark: SparkSession, source: str, *, catalog: str = CATALOG, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the finished queries on a catalog for each of the last 30 days."""
    return workload.daily_query_volume(
        query_activity(spark, source, catalog=catalog, as_of=as_of)
    )


DAILY_QUERY_VOLUME_SQL = f"""
SELECT query_date, sum(query_count)::BIGINT AS query_count FROM ({QUERY_ACTIVITY_SQL}) GROUP BY query_date
"""


def warehouse_peak_concurrency(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily peak query concurrency per warehouse for capacity planning."""
    return workload.compute_peak_concurrency(*read_tables(spark, source, QUERY_HISTORY))


WAREHOUSE_PEAK_CONCURRENCY_SQL = """
WITH runs AS (
    SELECT warehouse_id, start_time, start_time + to_milliseconds(total_duration_ms) AS end_time
    FROM query_history WHERE warehouse_id IS NOT NULL AND total_duration_ms > 0),
days AS (SELECT *, unnest(range(start_time::DATE::TIMESTAMP, end_time, INTERVAL 1 DAY)) AS midnight FROM runs),
steps AS (
    SELECT warehouse_id, midnight, greatest(start_time, midnight) AS moment, 1 AS step FROM days
    UNION ALL SELECT warehouse_id, midnight, least(end_time, midnight + INTERVAL 1 DAY), -1 FROM days),
levels AS (
    SELECT *, sum(step) OVER w AS running, epoch_us(lead(moment) OVER w) - epoch_us(moment) AS lasting
    FROM steps WINDOW w AS (PARTITION BY warehouse_id, midnight ORDER BY moment))
SELECT warehouse_id, midnight::DATE AS run_date, max(running)::BIGINT AS peak_queries,
       first(moment ORDER BY running DESC, moment) AS peak_at, sum(lasting)::DOUBLE / 1e6 AS busy_secs
FROM levels WHERE running > 0 GROUP BY ALL
"""


def tables_read_together(spark: SparkSession, source: str) -> DataFrame:
    """Find table pairs frequently read by the same query, as candidates for a shared data mart."""
    return affinity.tables_read_together(*read_tables(spark, source, QUERY_HISTORY))


TABLES_READ_TOGETHER_SQL = """
WITH inputs AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS popularity
    FROM (SELECT DISTINCT statement_id, executed_by, unnest(source_tables) AS name
          FROM query_history WHERE execution_status = 'FINISHED')
    WHERE name IS NOT NULL)
SELECT a.name AS table_a, b.name AS table_b, count(*) AS statement_count,
       count(DISTINCT a.executed_by) AS user_count,
       count(*) * (SELECT count(DISTINCT statement_id) FROM inputs) / (a.popularity * b.popularity) AS lift
FROM inputs a JOIN inputs b ON a.statement_id = b.statement_id AND a.name < b.name
GROUP BY a.name, b.name, a.popularity, b.popularity HAVING count(*) >= 3
"""


def consumption(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Sum DBUs by day, SKU and product for the last 30 days."""
    return cast_decimals_to_double(
        usage.consumption(*read_tables(spark, source, BILLING_USAGE), as_of)
    )


CONSUMPTION_SQL = f"""
SELECT usage_date, sku_name, billing_origin_product, sum(usage_quantity)::DOUBLE AS total_dbus
FROM billing_usage WHERE usage_date >= {LOOKBACK_START_SQL} GROUP BY ALL ORDER BY 1 DESC
"""


def consumption_by_product(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Sum DBUs by day and product for the last 30 days."""
    consumption_by_sku = usage.consumption(
        *read_tables(spark, source, BILLING_USAGE), as_of
    )
    return cast_decimals_to_double(usage.consumption_by_product(consumption_by_sku))


CONSUMPTION_BY_PRODUCT_SQL = f"""
SELECT usage_date, billing_origin_product, sum(usage_quantity)::DOUBLE AS total_dbus
FROM billing_usage WHERE usage_date >= {LOOKBACK_START_SQL} GROUP BY ALL
"""


def consumption_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily DBUs per product with a 7-day moving average, month-to-date total and week-over-week change."""
    return cast_decimals_to_double(
        usage.compute_consumption_trend(*read_tables(spark, source, BILLING_USAGE))
    )


CONSUMPTION_TREND_SQL = """
WITH calendar AS (
    SELECT billing_origin_product,
           unnest((SELECT generate_series(min(usage_date), max(usage_date), INTERVAL 1 DAY) FROM billing_usage))::DATE
               AS usage_date
    FROM (SELECT DISTINCT billing_origin_product FROM billing_usage)),
daily AS (
    SELECT billing_origin_product, usage_date, ifnull(sum(usage_quantity), 0) AS units
    FROM (FROM calendar UNION ALL BY NAME FROM billing_usage) GROUP BY ALL)
SELECT billing_origin_product, usage_date, units::DOUBLE AS total_dbus,
       avg(units) OVER (w ROWS 6 PRECEDING) AS avg_7d,
       sum(units) OVER (PARTITION BY billing_origin_product, last_day(usage_date) ORDER BY usage_date)::DOUBLE
           AS month_to_date,
       (units - lag(units, 7) OVER w)::DOUBLE AS week_change
FROM daily WINDOW w AS (PARTITION BY billing_origin_product ORDER BY usage_date)
"""


def usage_chargeback(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Allocate the last 30 days of warehouse consumption to users in proportion to their query duration."""
    return usage.compute_usage_chargeback(
        *read_tables(spark, source, BILLING_USAGE, QUERY_HISTORY), as_of
    )


USAGE_CHARGEBACK_SQL = f"""
WITH pools AS (
    SELECT warehouse_id, usage_date, ifnull(sum(usage_quantity), 0)::DOUBLE AS units
    FROM billing_usage WHERE usage_date >= {LOOKBACK_START_SQL} GROUP BY ALL),
claims AS (
    SELECT warehouse_id, start_time::DATE AS usage_date, executed_by,
           total_duration_ms / sum(total_duration_ms) OVER (PARTITION BY warehouse_id, start_time::DATE) AS portion
    FROM query_history WHERE executed_by IS NOT NULL AND total_duration_ms > 0)
SELECT executed_by AS user_name, count(portion) AS query_count, sum(units * ifnull(portion, 1)) AS charged_dbus
FROM pools NATURAL LEFT JOIN claims GROUP BY ALL
"""


def schema_upkeep_cost(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the DBUs consumed by write statements per schema and owner for the last 30 days."""
    return usage.schema_upkeep_cost(
        *read_tables(spark, source, BILLING_USAGE, QUERY_HISTORY, SCHEMA_TAGS), as_of
    )


SCHEMA_UPKEEP_COST_SQL = f"""
WITH {OWNERS_CTE},
pools AS (
    SELECT warehouse_id, usage_date, ifnull(sum(usage_quantity), 0)::DOUBLE AS units
    FROM billing_usage WHERE usage_date >= {LOOKBACK_START_SQL} GROUP BY ALL),
claims AS (
    SELECT warehouse_id, start_time::DATE AS usage_date, string_split(target_table, '.')[1] AS catalog_name,
           string_split(target_table, '.')[2] AS schema_name,
           total_duration_ms / sum(total_duration_ms) OVER (PARTITION BY warehouse_id, start_time::DATE) AS portion
    FROM query_history WHERE total_duration_ms > 0)
SELECT catalog_name, schema_name, business_owner, count(*) AS write_count, sum(units * portion) AS charged_dbus
FROM pools NATURAL JOIN claims NATURAL LEFT JOIN owners WHERE schema_name IS NOT NULL GROUP BY ALL
"""


def recurring_query_patterns(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Group the last 30 days of statements by normalized text, ignoring literals, comments and formatting."""
    return statements.recurring_query_patterns(
        *read_tables(spark, source, QUERY_HISTORY), as_of
    )


RECURRING_QUERY_PATTERNS_SQL = rf"""
WITH lexed AS (
    SELECT *, regexp_extract_all(
        statement_text, $$(?s)--[^\n]*|/\*.*?(?:\*/|\z)|'(?:[^']|'')*'?|(?:\w|[^\x00-\x7f])+|.$$) AS tokens
    FROM query_history
    WHERE execution_status = 'FINISHED' AND start_time >= {LOOKBACK_START_SQL} AND statement_text != '<redacted>'),
masked AS (
    SELECT *, [CASE WHEN token[:2] IN ('--', '/*') THEN ' '
                    WHEN regexp_matches(token, $$^'|^[0-9]+\z$$) THEN '?'
                    ELSE translate(token, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END
               FOR token IN tokens] AS kept
    FROM lexed)
SELECT trim(regexp_replace(array_to_string(kept || [' '], ''), '[ \t\r\n]+', ' ', 'g'), ' ') AS pattern,
       count(*) AS query_count, count(DISTINCT executed_by) AS user_count,
       sum(total_duration_ms)::BIGINT AS total_duration_ms, sum(read_rows)::BIGINT AS total_rows_read,
       max(start_time) AS last_run
FROM masked GROUP BY 1 HAVING query_count >= 2
"""


def refresh_failure_incidents(spark: SparkSession, source: str) -> DataFrame:
    """Group each table's consecutive failed writes into incidents, with recovery time and read count per incident."""
    return statements.refresh_failure_incidents(
        *read_tables(spark, source, QUERY_HISTORY, SCHEMA_TAGS)
    )


REFRESH_FAILURE_INCIDENTS_SQL = f"""
WITH {OWNERS_CTE},
writes AS (
    SELECT target_table, statement_id, start_time, execution_status = 'FAILED' AS failed,
           count(*) FILTER (NOT failed) OVER onward AS successes_ahead,
           min(start_time) FILTER (NOT failed) OVER onward AS recovered_at
    FROM query_history WHERE target_table IS NOT NULL AND execution_status IN ('FINISHED', 'FAILED')
    WINDOW onward AS (PARTITION BY target_table ORDER BY start_time DESC, statement_id DESC)),
spells AS (
    SELECT target_table AS name, recovered_at, min(start_time) AS failed_since, count(*) AS failure_count,
           first(statement_id ORDER BY start_time, statement_id) AS first_statement_id
    FROM writes WHERE failed GROUP BY target_table, successes_ahead, recovered_at),
reads AS (
    SELECT unnest(list_distinct(source_tables)) AS read, start_time
    FROM query_history WHERE execution_status = 'FINISHED')
SELECT first_statement_id, name AS table_full_name, business_owner, failed_since, recovered_at, failure_count,
       (SELECT count(*) FROM reads
        WHERE read = name AND start_time >= failed_since AND (start_time < recovered_at) IS NOT FALSE
       ) AS reads_meanwhile
FROM spells LEFT JOIN owners
    ON catalog_name = string_split(name, '.')[1] AND schema_name = string_split(name, '.')[2]
"""

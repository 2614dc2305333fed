"""Plans for the individual business marts and the jobs that materialize them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stewardlens.functions.frames import cast_decimals_to_double
from stewardlens.jobs import marts as mart_jobs
from stewardlens.operators import marts
from stewardlens.plans.presets import AS_OF, resolve_output_folder
from stewardlens.sources import order_system
from stewardlens.sources.catalog import Catalog
from stewardlens.sources.reader import read_tables
from stewardlens.sources.relations import BUDGETS, CAMPAIGNS, LEADS, LEDGER_TXNS

CUSTOMER_REGIONS_CTE = """
buyers AS (FROM customer LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey)"""


def order_summary(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate order counts, revenue and status counts by region, month and product category."""
    customers_df, orders_df = order_system.read_sales(spark, source)
    return marts.order_summary(orders_df, customers_df)


ORDER_SUMMARY_SQL = f"""
WITH {CUSTOMER_REGIONS_CTE}
SELECT r_name AS region, make_timestamp(year(o_orderdate), month(o_orderdate), 1, 0, 0, 0) AS "month",
       o_orderpriority AS product_category, count(*) AS order_count, fsum(o_totalprice) AS total_revenue,
       favg(o_totalprice) AS avg_order_value, count(*) FILTER (o_orderstatus = 'F') AS completed_orders,
       count(*) FILTER (o_orderstatus = 'O') AS cancelled_orders
FROM orders LEFT JOIN buyers ON c_custkey = o_custkey GROUP BY ALL
"""


def customer_ltv(spark: SparkSession, source: str) -> DataFrame:
    """Compute each customer's order count, lifetime value, and first and last order dates."""
    return marts.customer_ltv(*order_system.read_sales(spark, source))


CUSTOMER_LTV_SQL = f"""
WITH {CUSTOMER_REGIONS_CTE}
SELECT c_custkey AS customer_id, c_name AS name, c_mktsegment AS segment, r_name AS region,
       count(o_orderkey) AS total_orders, fsum(ifnull(o_totalprice, 0)) AS lifetime_value,
       min(o_orderdate)::DATE AS first_order_date, max(o_orderdate)::DATE AS last_order_date
FROM buyers LEFT JOIN orders ON o_custkey = c_custkey GROUP BY ALL
"""


def campaign_roi(spark: SparkSession, source: str) -> DataFrame:
    """Compute each campaign's total leads, qualified leads and cost per lead."""
    return marts.campaign_roi(*read_tables(spark, source, CAMPAIGNS, LEADS))


CAMPAIGN_ROI_SQL = """
SELECT *, sign(spend) * ((200 * abs(spend::HUGEINT) + total_leads) // nullif(2 * total_leads, 0)) / 100 AS cost_per_lead
FROM (
    SELECT campaign_id, name AS campaign_name, channel, spend,
           (SELECT count(*) FROM leads WHERE campaign_id = campaigns.campaign_id) AS total_leads,
           (SELECT count(*) FROM leads WHERE campaign_id = campaigns.campaign_id AND stage = 'Qualified')
               AS qualified_leads
    FROM campaigns)
"""


def budget_variance(spark: SparkSession, source: str) -> DataFrame:
    """Compare each budget with the debits booked for its department and fiscal year."""
    return cast_decimals_to_double(
        marts.budget_variance(*read_tables(spark, source, BUDGETS, LEDGER_TXNS))
    )


BUDGET_VARIANCE_SQL = """
SELECT *, budget_allocated - actual_spend AS variance,
       sign(budget_allocated) * ((2000 * actual_spend::HUGEINT + abs(budget_allocated::BIGINT))
                                 // nullif(2 * abs(budget_allocated::BIGINT), 0)) / 10 AS utilization_pct
FROM (
    SELECT department, fiscal_year, allocated AS budget_allocated, spent::DOUBLE AS budget_spent,
           (SELECT ifnull(sum(abs(amount::BIGINT)), 0)::BIGINT FROM ledger_txns
            WHERE type = 'debit' AND category = department
              AND fiscal_year = if(txn_date BETWEEN '2024-01-01' AND '2024-12-31', 'FY2024', 'FY2025')) AS actual_spend
    FROM budgets)
"""


def rebuild_business_marts(
    spark: SparkSession,
    source: str,
    *,
    catalog: str = "trial",
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Overwrite all four marts in a catalog, record their lineage, and return each mart's row count and total."""
    return mart_jobs.rebuild_business_marts(
        Catalog(spark, catalog, resolve_output_folder(spark, output)), source, as_of
    )


REBUILD_BUSINESS_MARTS_SQL = f"""
SELECT 'order_summary' AS mart, count(*) AS row_count, ifnull(fsum(total_revenue), 0) AS total
FROM ({ORDER_SUMMARY_SQL})
UNION ALL SELECT 'customer_ltv', count(*), ifnull(fsum(lifetime_value), 0) FROM ({CUSTOMER_LTV_SQL})
UNION ALL SELECT 'campaign_roi', count(*), ifnull(fsum(total_leads), 0) FROM ({CAMPAIGN_ROI_SQL})
UNION ALL SELECT 'budget_variance', count(*), ifnull(fsum(actual_spend), 0) FROM ({BUDGET_VARIANCE_SQL})
"""


def refresh_catalog_marts(
    spark: SparkSession,
    source: str,
    *,
    catalog: str = "sample",
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the four marts of a catalog stored under `source` from that catalog's current tables."""
    return mart_jobs.refresh_catalog_marts(Catalog(spark, catalog, source), as_of)

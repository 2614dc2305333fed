"""Sample tables, scaled to the ledger row count in `source`, and the job that sets up the sample catalog."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stewardlens.functions.frames import cast_decimals_to_double
from stewardlens.jobs import sample_catalog
from stewardlens.operators.samples import generate_sample_table
from stewardlens.plans.fragments import SCALE_FACTOR_SQL, build_hashed_ids_sql
from stewardlens.plans.presets import AS_OF, resolve_output_folder
from stewardlens.sources.catalog import Catalog
from stewardlens.sources.reader import read_tables
from stewardlens.sources.relations import LEDGER_TXNS

LEDGER_ROWS_PER_SCALE_FACTOR = 4000


def _infer_scale_factor(spark: SparkSession, source: str) -> int:
    (ledger,) = read_tables(spark, source, LEDGER_TXNS)
    return max(ledger.count() // LEDGER_ROWS_PER_SCALE_FACTOR, 1)


def _generate_sample(
    spark: SparkSession, source: str, table_name: str, size: int | None
) -> DataFrame:
    return cast_decimals_to_double(
        generate_sample_table(
            spark, table_name, size or _infer_scale_factor(spark, source)
        )
    )


def gen_customers(
    spark: SparkSession, source: str, *, size: int | None = None
) -> DataFrame:
    """Generate the sample customers."""
    return _generate_sample(spark, source, "customers", size)


GEN_CUSTOMERS_SQL = f"""
SELECT id AS customer_id, 'Customer_' || id AS name, 'customer' || id || '@example.com' AS email,
       ['Enterprise', 'Mid-Market', 'SMB', 'Startup'][id % 4 + 1] AS segment,
       ['US-West', 'US-East', 'EMEA', 'APAC', 'LATAM'][id % 5 + 1] AS region,
       DATE '2023-01-01' + (h0 % 730)::INT AS created_date
FROM {build_hashed_ids_sql(500, 0)}
"""


def gen_orders(
    spark: SparkSession, source: str, *, size: int | None = None
) -> DataFrame:
    """Generate the sample orders."""
    return _generate_sample(spark, source, "orders", size)


GEN_ORDERS_SQL = f"""
SELECT id AS order_id, (h0 % (500 * {SCALE_FACTOR_SQL}))::INT AS customer_id,
       DATE '2024-01-01' + (h1000 % 430)::INT AS order_date, (50 + h2000 % 9950)::INT AS amount,
       ['US-West', 'US-East', 'EMEA', 'APAC', 'LATAM'][id % 5 + 1] AS region,
       CASE id % 7 WHEN 5 THEN 'pending' WHEN 6 THEN 'cancelled' ELSE 'completed' END AS status,
       ['Platform License', 'Professional Services', 'Training'][id % 3 + 1] AS product_category
FROM {build_hashed_ids_sql(5000, 0, 1000, 2000)}
"""


def gen_campaigns(
    spark: SparkSession, source: str, *, size: int | None = None
) -> DataFrame:
    """Generate the sample marketing campaigns."""
    return _generate_sample(spark, source, "campaigns", size)


GEN_CAMPAIGNS_SQL = f"""
SELECT id AS campaign_id, 'Campaign_' || id AS name,
       ['Email', 'Paid Search', 'Social Media', 'Webinar'][id % 4 + 1] AS channel, (1000 + h0 % 49000)::INT AS spend,
       DATE '2024-01-01' + (h100 % 365)::INT AS start_date, start_date + (14 + h200 % 60)::INT AS end_date,
       if(id % 3 = 0, 'completed', 'active') AS status
FROM {build_hashed_ids_sql(100, 0, 100, 200)}
"""


def gen_leads(
    spark: SparkSession, source: str, *, size: int | None = None
) -> DataFrame:
    """Generate the sample sales leads."""
    return _generate_sample(spark, source, "leads", size)


GEN_LEADS_SQL = f"""
SELECT id AS lead_id, (h0 % (100 * {SCALE_FACTOR_SQL}))::INT AS campaign_id, 'Lead_' || id AS name,
       'lead' || id || '@prospect.com' AS email, (h500 % 100)::INT AS score,
       ['Qualified', 'Nurturing', 'New'][id % 3 + 1] AS stage, DATE '2024-01-01' + (h600 % 430)::INT AS created_date
FROM {build_hashed_ids_sql(2000, 0, 500, 600)}
"""


def gen_transactions(
    spark: SparkSession, source: str, *, size: int | None = None
) -> DataFrame:
    """Generate the sample ledger transactions."""
    return _generate_sample(spark, source, "transactions", size)


GEN_TRANSACTIONS_SQL = f"""
SELECT id AS txn_id, printf('ACC-%04d', h0 % 200) AS account_id, DATE '2024-01-01' + (h1000 % 430)::INT AS txn_date,
       [h2000 % 50000, -(h3000 % 25000)][id % 2 + 1]::INT AS amount,
       ['Revenue', 'COGS', 'OpEx', 'CapEx', 'Payroll', 'Marketing'][id % 6 + 1] AS category,
       ['credit', 'debit'][id % 2 + 1] AS type
FROM {build_hashed_ids_sql(10000, 0, 1000, 2000, 3000)}
"""


def gen_budgets(
    spark: SparkSession, source: str, *, size: int | None = None
) -> DataFrame:
    """Generate the sample budgets."""
    return _generate_sample(spark, source, "budgets", size)


GEN_BUDGETS_SQL = f"""
SELECT id AS budget_id, ['Engineering', 'Sales', 'Marketing', 'Finance', 'HR'][id % 5 + 1] AS department,
       if(id < 5, 'FY2024', 'FY2025') AS fiscal_year, (100000 + h0 % 900000)::INT AS allocated,
       allocated * (40 + h100 % 55) / 100 AS spent
FROM {build_hashed_ids_sql(10, 0, 100)}
"""


def gen_employees(
    spark: SparkSession, source: str, *, size: int | None = None
) -> DataFrame:
    """Generate the sample employees."""
    return _generate_sample(spark, source, "employees", size)


GEN_EMPLOYEES_SQL = f"""
SELECT id AS employee_id, 'Employee_' || id AS name,
       ['Engineering', 'Sales', 'Marketing', 'Finance', 'HR'][id % 5 + 1] AS department,
       ['Senior', 'Mid', 'Junior'][id % 3 + 1] AS level, DATE '2020-01-01' + (h0 % 1800)::INT AS hire_date,
       if(id % 10 = 0, 'inactive', 'active') AS status
FROM {build_hashed_ids_sql(300, 0)}
"""


def setup_sample_catalog(
    spark: SparkSession,
    source: str,
    *,
    catalog: str = "sample",
    size: int | None = None,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Set up a sample catalog with owners, tables, grants and marts, and return its table inventory."""
    target = Catalog(spark, catalog, resolve_output_folder(spark, output))
    return sample_catalog.setup_sample_catalog(
        target, size or _infer_scale_factor(spark, source), as_of
    ).inventory


SETUP_SAMPLE_CATALOG_SQL = f"""
SELECT schema_name, table_name, business_owner, grants::BIGINT AS grant_count, sources::BIGINT AS source_count,
       base_rows * if(table_name = 'order_summary', 1, {SCALE_FACTOR_SQL}) AS row_count
FROM (VALUES ('sales_data', 'customers', 0, 500), ('sales_data', 'orders', 0, 5000),
             ('sales_data', 'order_summary', 1, 225), ('sales_data', 'customer_ltv', 2, 500),
             ('marketing_data', 'campaigns', 0, 100), ('marketing_data', 'leads', 0, 2000),
             ('marketing_data', 'campaign_roi', 2, 100), ('finance_data', 'transactions', 0, 10000),
             ('finance_data', 'budgets', 0, 10), ('finance_data', 'budget_variance', 2, 10),
             ('hr_data', 'employees', 0, 300)) held(schema_name, table_name, sources, base_rows)
NATURAL JOIN (VALUES ('sales_data', 'alice.johnson@acme.com', 6), ('marketing_data', 'bob.smith@acme.com', 4),
                     ('finance_data', 'alice.johnson@acme.com', 4), ('hr_data', 'carol.davis@acme.com', 2)
             ) owned(schema_name, business_owner, grants)
"""

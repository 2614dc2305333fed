"""Synthetic business tables at a configurable scale.

Every value is derived from the row ID, so the output is deterministic across runs and partition layouts,
and is generated without a shuffle.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Row count of each table at size 1.
BASE_ROWS = {
    "customers": 500,
    "orders": 5000,
    "campaigns": 100,
    "leads": 2000,
    "transactions": 10000,
    "budgets": 10,
    "employees": 300,
}

# Categorical values, assigned round-robin by row ID. Repeating a value increases its weight.
SEGMENTS = ("Enterprise", "Mid-Market", "SMB", "Startup")
REGIONS = ("US-West", "US-East", "EMEA", "APAC", "LATAM")
ORDER_STATUSES = ("completed",) * 5 + ("pending", "cancelled")
PRODUCT_CATEGORIES = ("Platform License", "Professional Services", "Training")
CHANNELS = ("Email", "Paid Search", "Social Media", "Webinar")
CAMPAIGN_STATUSES = ("completed", "active", "active")
LEAD_STAGES = ("Qualified", "Nurturing", "New")
LEDGER_CATEGORIES = ("Revenue", "COGS", "OpEx", "CapEx", "Payroll", "Marketing")
ENTRY_TYPES = ("credit", "debit")
DEPARTMENTS = ("Engineering", "Sales", "Marketing", "Finance", "HR")
LEVELS = ("Senior", "Mid", "Junior")
EMPLOYEE_STATUSES = ("inactive",) + ("active",) * 9

# Use one task per core as long as the rows per task stay within these bounds.
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 10_000_000


def _generate_table(
    spark: SparkSession, n: int, id_column: str, **columns: Column
) -> DataFrame:
    num_partitions = max(
        min(spark.sparkContext.defaultParallelism, n // MIN_ROWS_PER_TASK),
        n // MAX_ROWS_PER_TASK,
        1,
    )
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return spark.range(n, numPartitions=num_partitions).select(
        F.col("id").alias(id_column), *aliased_columns
    )


def _pseudorandom_int(upper_bound: int, salt: int = 0) -> Column:
    """Hash the row ID to an integer in `[0, upper_bound)`. The hash is cast to bigint so `abs` cannot overflow."""
    return (F.abs(F.hash(F.col("id") + salt).cast("bigint")) % upper_bound).cast("int")


def _pseudorandom_date(start_date: date, days: int, salt: int = 0) -> Column:
    return F.date_add(F.lit(start_date), _pseudorandom_int(days, salt))


def _cycle_values(values: Sequence[str]) -> Column:
    return F.get(F.lit(list(values)), (F.col("id") % len(values)).cast("int"))


def _format_id(prefix: str, suffix: str = "") -> Column:
    return F.concat(F.lit(prefix), F.col("id").cast("string"), F.lit(suffix))


def gen_customers(spark: SparkSession, n: int = BASE_ROWS["customers"]) -> DataFrame:
    """Generate `n` customers with creation dates spanning two years."""
    return _generate_table(
        spark,
        n,
        "customer_id",
        name=_format_id("Customer_"),
        email=_format_id("customer", "@example.com"),
        segment=_cycle_values(SEGMENTS),
        region=_cycle_values(REGIONS),
        created_date=_pseudorandom_date(date(2023, 1, 1), 730),
    )


def gen_orders(
    spark: SparkSession,
    n: int = BASE_ROWS["orders"],
    n_customers: int = BASE_ROWS["customers"],
) -> DataFrame:
    """Generate `n` orders distributed across `n_customers` customers."""
    return _generate_table(
        spark,
        n,
        "order_id",
        customer_id=_pseudorandom_int(n_customers),
        order_date=_pseudorandom_date(date(2024, 1, 1), 430, salt=1000),
        amount=50 + _pseudorandom_int(9950, salt=2000),
        region=_cycle_values(REGIONS),
        status=_cycle_values(ORDER_STATUSES),
        product_category=_cycle_values(PRODUCT_CATEGORIES),
    )


def gen_campaigns(spark: SparkSession, n: int = BASE_ROWS["campaigns"]) -> DataFrame:
    """Generate `n` marketing campaigns, each lasting at least two weeks."""
    start_date = _pseudorandom_date(date(2024, 1, 1), 365, salt=100)
    return _generate_table(
        spark,
        n,
        "campaign_id",
        name=_format_id("Campaign_"),
        channel=_cycle_values(CHANNELS),
        spend=1000 + _pseudorandom_int(49000),
        start_date=start_date,
        end_date=F.date_add(start_date, 14 + _pseudorandom_int(60, salt=200)),
        status=_cycle_values(CAMPAIGN_STATUSES),
    )


def gen_leads(
    spark: SparkSession,
    n: int = BASE_ROWS["leads"],
    n_campaigns: int = BASE_ROWS["campaigns"],
) -> DataFrame:
    """Generate `n` sales leads distributed across `n_campaigns` campaigns."""
    return _generate_table(
        spark,
        n,
        "lead_id",
        campaign_id=_pseudorandom_int(n_campaigns),
        name=_format_id("Lead_"),
        email=_format_id("lead", "@prospect.com"),
        score=_pseudorandom_int(100, salt=500),
        stage=_cycle_values(LEAD_STAGES),
        created_date=_pseudorandom_date(date(2024, 1, 1), 430, salt=600),
    )


def gen_transactions(
    spark: SparkSession, n: int = BASE_ROWS["transactions"]
) -> DataFrame:
    """Generate `n` ledger entries across 200 accounts. Credits are positive and debits negative."""
    entry_type = _cycle_values(ENTRY_TYPES)
    return _generate_table(
        spark,
        n,
        "txn_id",
        account_id=F.concat(
            F.lit("ACC-"), F.lpad(_pseudorandom_int(200).cast("string"), 4, "0")
        ),
        txn_date=_pseudorandom_date(date(2024, 1, 1), 430, salt=1000),
        amount=F.when(
            entry_type == "credit", _pseudorandom_int(50000, salt=2000)
        ).otherwise(-_pseudorandom_int(25000, salt=3000)),
        category=_cycle_values(LEDGER_CATEGORIES),
        type=entry_type,
    )


def gen_budgets(spark: SparkSession, n: int = BASE_ROWS["budgets"]) -> DataFrame:
    """Generate `n` budgets, 40 to 94 percent spent. Each department's first budget is for the closed fiscal year."""
    allocated = 100000 + _pseudorandom_int(900000)
    percent_spent = 40 + _pseudorandom_int(55, salt=100)
    return _generate_table(
        spark,
        n,
        "budget_id",
        department=_cycle_values(DEPARTMENTS),
        fiscal_year=F.when(F.col("id") < len(DEPARTMENTS), "FY2024").otherwise(
            "FY2025"
        ),
        allocated=allocated,
        spent=((allocated * percent_spent).cast("decimal(12,0)") / 100).cast(
            "decimal(14,2)"
        ),
    )


def gen_employees(spark: SparkSession, n: int = BASE_ROWS["employees"]) -> DataFrame:
    """Generate `n` employees, with every tenth marked inactive."""
    return _generate_table(
        spark,
        n,
        "employee_id",
        name=_format_id("Employee_"),
        department=_cycle_values(DEPARTMENTS),
        level=_cycle_values(LEVELS),
        hire_date=_pseudorandom_date(date(2020, 1, 1), 1800),
        status=_cycle_values(EMPLOYEE_STATUSES),
    )


def generate_sample_table(
    spark: SparkSession, table_name: str, size: int = 1
) -> DataFrame:
    """Generate a `BASE_ROWS` table at scale factor `size`. Tables at the same scale have referential integrity."""
    row_counts = {table: base_count * size for table, base_count in BASE_ROWS.items()}
    generators = {
        "customers": gen_customers,
        "orders": partial(gen_orders, n_customers=row_counts["customers"]),
        "campaigns": gen_campaigns,
        "leads": partial(gen_leads, n_campaigns=row_counts["campaigns"]),
        "transactions": gen_transactions,
        "budgets": gen_budgets,
        "employees": gen_employees,
    }
    return generators[table_name](spark, row_counts[table_name])

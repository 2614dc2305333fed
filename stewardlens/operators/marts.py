"""Sales, marketing and finance summaries.

Fact tables are aggregated before joining to their dimensions, so a high-volume customer or campaign
contributes only a few rows and does not skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.numbers import rounded_ratio
from stewardlens.functions.times import day_start, month_start

# Transactions dated in the closed year count toward that year's budget. All others, including earlier or undated
# ones, are booked against the open year.
CLOSED_YEAR = 2024
CLOSED_FISCAL_YEAR = "FY2024"
OPEN_FISCAL_YEAR = "FY2025"


def order_summary(orders: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Aggregate order metrics by region, month and product category. Revenue includes orders of any status.

    Region comes from `customers` if provided (null for unmatched customers), and from the order otherwise.
    """
    aggregations = {
        "order_count": F.count("*"),
        "total_revenue": F.sum("amount"),
        "priced_orders": F.count("amount"),
        "completed_orders": F.count_if(F.col("status") == "completed"),
        "cancelled_orders": F.count_if(F.col("status") == "cancelled"),
    }
    group_keys = ["region", "month", "product_category"]
    totals = (
        orders.withColumn("month", month_start(F.col("order_date")))
        .groupBy(group_keys if customers is None else ["customer_id", *group_keys[1:]])
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
    )
    if customers is not None:
        totals_with_region = totals.join(
            customers.select("customer_id", "region"), "customer_id", "left"
        )
        totals = totals_with_region.groupBy(group_keys).agg(
            *(F.sum(name).alias(name) for name in aggregations)
        )
    return totals.withColumn("month", day_start(F.col("month"))).selectExpr(
        *group_keys,
        "order_count",
        "total_revenue",
        "try_divide(total_revenue, priced_orders) AS avg_order_value",
        "completed_orders",
        "cancelled_orders",
    )


def customer_ltv(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each customer's order count, lifetime value, and first and last order dates."""
    order_stats = orders.groupBy("customer_id").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("amount").alias("lifetime_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return (
        customers.select("customer_id", "name", "segment", "region")
        .join(order_stats, "customer_id", "left")
        .withColumns(
            {
                name: F.coalesce(name, F.lit(0))
                for name in ("total_orders", "lifetime_value")
            }
        )
    )


def campaign_roi(campaigns: DataFrame, leads: DataFrame) -> DataFrame:
    """Compute each campaign's total leads, qualified leads and cost per lead (null if it has no leads)."""
    lead_counts = leads.groupBy("campaign_id").agg(
        F.count("lead_id").alias("total_leads"),
        F.count_if(F.col("stage") == "Qualified").alias("qualified_leads"),
    )
    return (
        campaigns.selectExpr("campaign_id", "name AS campaign_name", "channel", "spend")
        .join(lead_counts, "campaign_id", "left")
        .fillna({"total_leads": 0, "qualified_leads": 0})
        .withColumn(
            "cost_per_lead", rounded_ratio(F.col("spend"), F.col("total_leads"), 2)
        )
    )


def budget_variance(budgets: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compare each budget with the debits in its fiscal year whose category matches its department.

    Budgets that share a department and year are each assigned the full spend. Utilization is null if there is
    no allocation.
    """
    fiscal_year = F.when(
        F.year("txn_date") == CLOSED_YEAR, CLOSED_FISCAL_YEAR
    ).otherwise(OPEN_FISCAL_YEAR)
    debit_totals = (
        transactions.filter(F.col("type") == "debit")
        .groupBy(
            F.col("category").alias("department"), fiscal_year.alias("fiscal_year")
        )
        .agg(F.sum(F.abs(F.col("amount").cast("bigint"))).alias("actual_spend"))
    )
    allocated = F.col("budget_allocated")
    actual = F.col("actual_spend")
    return (
        budgets.selectExpr(
            "department",
            "fiscal_year",
            "allocated AS budget_allocated",
            "spent AS budget_spent",
        )
        .join(debit_totals, ["department", "fiscal_year"], "left")
        .fillna({"actual_spend": 0})
        .withColumns(
            {
                "variance": allocated - actual,
                "utilization_pct": rounded_ratio(actual * 100, allocated, 1),
            }
        )
    )


def deduplicate_leads(leads: DataFrame) -> DataFrame:
    """Deduplicate leads and add each lead's `import_count`. Assumes rows with the same `lead_id` are identical."""
    return leads.groupBy(leads.columns).agg(F.count("*").alias("import_count"))

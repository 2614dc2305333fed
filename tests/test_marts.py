from datetime import date, datetime

from stewardlens.operators import marts, samples
from stewardlens.sources.relations import (
    BUDGETS,
    CAMPAIGNS,
    CUSTOMERS,
    LEADS,
    ORDERS,
    TRANSACTIONS,
)
from tests.comparing import assert_rows

LEAP_DAY = date(2024, 2, 29)


def test_revenue_includes_cancelled_orders_and_average_ignores_null_amounts(table):
    order = {
        "order_id": 1,
        "customer_id": 1,
        "order_date": LEAP_DAY,
        "region": "shipped to",
    }
    orders_df = table(
        ORDERS,
        order | {"amount": 30, "status": "cancelled"},
        order | {"amount": 10},
        order,
    )
    customers_df = table(
        CUSTOMERS, {"customer_id": 1, "region": "lives in"}, {"customer_id": 2}
    )
    expected_values = (datetime(2024, 2, 1), None, 3, 40.0, 20.0, 0, 1)

    assert_rows(marts.order_summary(orders_df), [("shipped to", *expected_values)])
    assert_rows(
        marts.order_summary(orders_df, customers_df), [("lives in", *expected_values)]
    )
    assert_rows(
        marts.customer_ltv(customers_df, orders_df).drop("name", "segment", "region"),
        [(1, 3, 40.0, LEAP_DAY, LEAP_DAY), (2, 0, 0.0, None, None)],
    )


def test_cost_per_lead_rounds_half_up(table):
    campaigns_df = table(
        CAMPAIGNS, {"campaign_id": 1, "spend": 201}, {"campaign_id": 2, "spend": 5}
    )
    leads_df = table(
        LEADS, *[{"lead_id": 1, "campaign_id": 1, "stage": "qualified"}] * 200
    )
    assert_rows(
        marts.campaign_roi(campaigns_df, leads_df).select(
            "total_leads", "qualified_leads", "cost_per_lead"
        ),
        [(200, 0, 1.01), (0, 0, None)],
    )


def test_early_and_undated_debits_default_to_open_fiscal_year(table):
    debit = {"category": "HR", "type": "debit", "amount": -10}
    transactions_df = table(
        TRANSACTIONS,
        debit,
        debit | {"txn_date": date(2023, 12, 31), "amount": 5},
        debit | {"txn_date": LEAP_DAY, "amount": -(2**31)},
        debit | {"type": "credit"},
    )
    budgets_df = table(
        BUDGETS,
        {"department": "HR", "fiscal_year": "FY2024", "allocated": 0},
        {"department": "HR", "fiscal_year": "FY2025", "allocated": 240},
    )
    assert_rows(
        marts.budget_variance(budgets_df, transactions_df).select(
            "fiscal_year", "actual_spend", "variance", "utilization_pct"
        ),
        [("FY2024", 2**31, -(2**31), None), ("FY2025", 15, 225, 6.3)],
    )


def test_sample_tables_at_same_scale_have_referential_integrity(spark):
    customers_df, orders_df, campaigns_df, leads_df = (
        samples.generate_sample_table(spark, name, size=3)
        for name in ("customers", "orders", "campaigns", "leads")
    )
    ltv_df = marts.customer_ltv(customers_df, orders_df)
    assert_rows(
        ltv_df.selectExpr("sum(total_orders)", "sum(lifetime_value)"),
        marts.order_summary(orders_df).selectExpr(
            "sum(order_count)", "sum(total_revenue)"
        ),
    )
    assert ltv_df.filter("customer_id >= 1000 AND total_orders > 0").count() > 490
    assert_rows(
        marts.campaign_roi(campaigns_df, leads_df).selectExpr(
            "count(*)", "sum(total_leads)"
        ),
        [(300, 6000)],
    )

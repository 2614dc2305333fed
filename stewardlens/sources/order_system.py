"""Map an order system's TPC-H export to the customer and order schemas used by the marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardlens.sources.reader import read_tables
from stewardlens.sources.relations import NATION, RAW_CUSTOMER, RAW_ORDERS, REGION

EXPORT_TABLES = (RAW_CUSTOMER, NATION, REGION, RAW_ORDERS)

# The export has no status code for cancellations, so open orders are reported as cancelled.
ORDER_STATUSES = {"F": "completed", "P": "pending", "O": "cancelled"}


def _build_customers(
    customer_df: DataFrame, nation_df: DataFrame, region_df: DataFrame
) -> DataFrame:
    """Return one row per customer with their nation's region, which is null if either lookup has no match."""
    nation_region_df = nation_df.join(
        region_df, F.col("n_regionkey") == F.col("r_regionkey")
    )
    return customer_df.join(
        nation_region_df, F.col("c_nationkey") == F.col("n_nationkey"), "left"
    ).selectExpr(
        "c_custkey AS customer_id",
        "c_name AS name",
        "c_mktsegment AS segment",
        "r_name AS region",
    )


def _build_orders(raw_orders_df: DataFrame) -> DataFrame:
    """Return one row per order, without a region column. The order priority is used as the product category."""
    status_map = F.map_from_arrays(
        F.lit(list(ORDER_STATUSES)), F.lit(list(ORDER_STATUSES.values()))
    )
    return raw_orders_df.withColumn(
        "status", F.try_element_at(status_map, "o_orderstatus")
    ).selectExpr(
        "o_orderkey AS order_id",
        "o_custkey AS customer_id",
        "CAST(o_orderdate AS date) AS order_date",
        "o_totalprice AS amount",
        "status",
        "o_orderpriority AS product_category",
    )


def read_sales(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Read the customers and orders from the export in `source`."""
    customer_df, nation_df, region_df, raw_orders_df = read_tables(
        spark, source, *EXPORT_TABLES
    )
    return _build_customers(customer_df, nation_df, region_df), _build_orders(
        raw_orders_df
    )

"""Build the four business marts in a catalog and record their lineage."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.frames import create_literal_df, union_by_name
from stewardlens.functions.numbers import total
from stewardlens.functions.times import as_utc
from stewardlens.operators import lineage, marts
from stewardlens.session import run_in_parallel
from stewardlens.sources import order_system
from stewardlens.sources.catalog import METADATA_SCHEMA, Catalog
from stewardlens.sources.reader import read_tables
from stewardlens.sources.relations import (
    BUDGETS,
    CAMPAIGNS,
    LEADS,
    LEDGER_TXNS,
    TABLE_LINEAGE,
)

SALES = "sales_data"
MARKETING = "marketing_data"
FINANCE = "finance_data"
PEOPLE = "hr_data"

SCHEMA_COMMENTS = {
    SALES: "Customers, their orders, and the revenue marts",
    MARKETING: "Campaigns, the leads they bring, and their cost",
    FINANCE: "The ledger, budgets, and how the two compare",
    PEOPLE: "The people employed",
    METADATA_SCHEMA: "What this catalog holds, who owns it, and how it was derived",
}

# The column of each mart whose sum can be reconciled with the raw tables.
CONTROL_TOTALS = {
    "order_summary": "total_revenue",
    "customer_ltv": "lifetime_value",
    "campaign_roi": "total_leads",
    "budget_variance": "actual_spend",
}

# (schema, operator, source tables) for each mart. Source tables are in the same schema as the mart.
MART_DEFINITIONS = (
    (SALES, marts.order_summary, ("orders",)),
    (SALES, marts.customer_ltv, ("customers", "orders")),
    (MARKETING, marts.campaign_roi, ("campaigns", "leads")),
    (FINANCE, marts.budget_variance, ("budgets", "transactions")),
)


@dataclass(frozen=True)
class Table:
    """A table to write and the names of its source tables in the same schema."""

    schema: str
    name: str
    rows: DataFrame
    sources: tuple[str, ...] = ()


def write_tables(catalog: Catalog, tables: list[Table]) -> dict[str, DataFrame]:
    """Create or replace the tables in parallel and return the stored tables keyed by name."""

    def write_table(table: Table) -> tuple[str, DataFrame]:
        return table.name, catalog.write_table(
            table.rows, table.schema, table.name, SCHEMA_COMMENTS[table.schema]
        )

    return dict(run_in_parallel(catalog.spark, write_table, tables))


def store_derived_tables(
    catalog: Catalog, tables: list[Table], as_of: datetime
) -> dict[str, DataFrame]:
    """Write the tables, then write `table_lineage` with one edge per source-target pair."""
    stored_tables = write_tables(catalog, tables)
    full_names = [
        [catalog.full_name(table.schema, name) for name in (table.name, *table.sources)]
        for table in tables
    ]
    runs = create_literal_df(
        catalog.spark,
        [(target, sources, "JOB", as_utc(as_of)) for target, *sources in full_names],
        {
            "target": "string",
            "sources": "array<string>",
            "entity_type": "string",
            "event_time": "timestamp_ntz",
        },
    )
    lineage_spec = Table(
        METADATA_SCHEMA, TABLE_LINEAGE.name, lineage.build_lineage_from_runs(runs)
    )
    return stored_tables | write_tables(catalog, [lineage_spec])


def derive_marts(source_tables: dict[str, DataFrame]) -> list[Table]:
    """Build the specs for the four marts from a catalog's source tables, keyed by name."""
    return [
        Table(
            schema,
            build_mart.__name__,
            build_mart(*(source_tables[name] for name in sources)),
            sources,
        )
        for schema, build_mart, sources in MART_DEFINITIONS
    ]


def _compute_control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    return union_by_name(
        *(
            tables[name].agg(
                F.lit(name).alias("mart"),
                F.count("*").alias("row_count"),
                total(column).alias("total"),
            )
            for name, column in CONTROL_TOTALS.items()
        )
    )


def refresh_catalog_marts(catalog: Catalog, as_of: datetime) -> DataFrame:
    """Rebuild the four marts and their lineage from the catalog's current tables, leaving other tables unchanged.

    Returns each stored mart's lineage source count, row count and control total. A missing source table or
    column fails the job before any mart is overwritten.
    """
    schemas = {
        name: schema for schema, _, sources in MART_DEFINITIONS for name in sources
    }
    sources = run_in_parallel(
        catalog.spark,
        lambda name: (name, catalog.read_table(schemas[name], name)),
        schemas,
    )
    stored_tables = store_derived_tables(catalog, derive_marts(dict(sources)), as_of)
    edges_by_mart = stored_tables[TABLE_LINEAGE.name].groupBy(
        F.substring_index(lineage.TARGET_COLUMN, ".", -1).alias("mart")
    )
    return edges_by_mart.agg(
        F.count_distinct(lineage.SOURCE_COLUMN).alias("source_count")
    ).join(_compute_control_totals(stored_tables), "mart")


def rebuild_business_marts(catalog: Catalog, source: str, as_of: datetime) -> DataFrame:
    """Rebuild the four marts from the raw exports in `source` and return their row counts and control totals.

    Every source is checked for its required columns before any mart is overwritten.
    """
    customers, orders = order_system.read_sales(catalog.spark, source)
    campaigns, leads, budgets, ledger = read_tables(
        catalog.spark, source, CAMPAIGNS, LEADS, BUDGETS, LEDGER_TXNS
    )
    order_sources = tuple(relation.name for relation in order_system.EXPORT_TABLES)
    tables = [
        Table(
            SALES,
            "order_summary",
            marts.order_summary(orders, customers),
            order_sources,
        ),
        Table(
            SALES, "customer_ltv", marts.customer_ltv(customers, orders), order_sources
        ),
        Table(
            MARKETING,
            "campaign_roi",
            marts.campaign_roi(campaigns, leads),
            (CAMPAIGNS.name, LEADS.name),
        ),
        Table(
            FINANCE,
            "budget_variance",
            marts.budget_variance(budgets, ledger),
            (BUDGETS.name, LEDGER_TXNS.name),
        ),
    ]
    totals = _compute_control_totals(store_derived_tables(catalog, tables, as_of))
    return totals.withColumn("total", F.col("total").cast("double"))

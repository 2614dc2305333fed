"""Derive schema ownership, physical tables and table freshness from catalog snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.names import SCHEMA_KEY
from stewardlens.functions.times import HOUR, elapsed_units, timestamp_literal

# The tag that identifies a schema's owner, and the table types that store their own data.
OWNER_TAG = "business_owner"
PHYSICAL_TYPES = ("MANAGED", "EXTERNAL")

# Table age thresholds: Fresh below FRESH_HOURS, Stale below STALE_HOURS, otherwise Critical.
FRESH_HOURS = 24
STALE_HOURS = 72


def get_schema_owners(schema_tags: DataFrame) -> DataFrame:
    """Return `business_owner` for every schema with the owner tag, even if its value is null or blank."""
    owner_tags = schema_tags.filter(F.col("tag_name") == OWNER_TAG)
    return owner_tags.select(*SCHEMA_KEY, F.col("tag_value").alias("business_owner"))


def get_non_null_owners(schema_tags: DataFrame) -> DataFrame:
    """Return the rows of `get_schema_owners` with a non-null owner."""
    return get_schema_owners(schema_tags).filter(F.col("business_owner").isNotNull())


def filter_physical_tables(tables: DataFrame) -> DataFrame:
    """Keep managed and external tables, excluding views and foreign tables."""
    return tables.filter(F.col("table_type").isin(*PHYSICAL_TYPES))


def with_schema_key(tables: DataFrame) -> DataFrame:
    """Add `catalog_name` and `schema_name`, the join key used by the other snapshots."""
    return tables.selectExpr(
        "*", "table_catalog AS catalog_name", "table_schema AS schema_name"
    )


def count_per_schema(df: DataFrame, count_column: str) -> DataFrame:
    """Count rows per schema as `count_column`. Schemas with no rows are omitted."""
    return df.groupBy(SCHEMA_KEY).agg(F.count("*").alias(count_column))


def count_tables_per_schema(tables: DataFrame) -> DataFrame:
    """Count physical tables per schema as `table_count`. Schemas with no physical tables are omitted."""
    return count_per_schema(
        with_schema_key(filter_physical_tables(tables)), "table_count"
    )


def classify_table_freshness(
    tables: DataFrame,
    as_of: datetime,
    fresh_hours: int = FRESH_HOURS,
    stale_hours: int = STALE_HOURS,
) -> DataFrame:
    """Return physical tables with `hours_since_update` and `freshness_status` added.

    A future `last_altered` is Fresh. A null one is Critical, as there is no evidence that the table is maintained.
    """
    age_hours = F.col("hours_since_update")
    status = (
        F.when(age_hours < fresh_hours, "Fresh")
        .when(age_hours < stale_hours, "Stale")
        .otherwise("Critical")
    )
    return (
        filter_physical_tables(tables)
        .withColumn(
            "hours_since_update",
            elapsed_units(F.col("last_altered"), timestamp_literal(as_of), HOUR),
        )
        .withColumn("freshness_status", status)
    )


def find_outdated_tables(tables: DataFrame, as_of: datetime) -> DataFrame:
    """Return the physical tables classified as Stale or Critical."""
    return classify_table_freshness(tables, as_of).filter(
        F.col("freshness_status") != "Fresh"
    )

"""Set up a sample catalog with owners, grants and lineage for trying out the reports."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.frames import create_literal_df
from stewardlens.functions.names import SCHEMA_KEY, table_full_name
from stewardlens.functions.times import as_utc, timestamp_literal
from stewardlens.jobs import metadata
from stewardlens.jobs.marts import (
    FINANCE,
    MARKETING,
    PEOPLE,
    SALES,
    SCHEMA_COMMENTS,
    Table,
    derive_marts,
    store_derived_tables,
    write_tables,
)
from stewardlens.operators import lineage, quality, samples, snapshots
from stewardlens.operators.events import GRANT_KEY
from stewardlens.operators.permissions import ALL_PRIVILEGES, SELECT, USE_SCHEMA
from stewardlens.session import run_in_parallel
from stewardlens.sources.catalog import METADATA_SCHEMA, Catalog
from stewardlens.sources.relations import (
    CATALOG_TABLES,
    SCHEMA_TAGS,
    SCHEMATA,
    TABLE_LINEAGE,
    text,
)

log = logging.getLogger(__name__)

Grant = tuple[str, str, str]

# Owners, tables and group privileges for each schema of the sample company.
OWNERS = {
    SALES: "alice.johnson@acme.com",
    MARKETING: "bob.smith@acme.com",
    FINANCE: "alice.johnson@acme.com",
    PEOPLE: "carol.davis@acme.com",
}
TABLES = {
    SALES: ("customers", "orders"),
    MARKETING: ("campaigns", "leads"),
    FINANCE: ("transactions", "budgets"),
    PEOPLE: ("employees",),
}
GRANTS: tuple[Grant, ...] = (
    (SALES, "data-analysts", SELECT),
    (SALES, "data-engineers", ALL_PRIVILEGES),
    (SALES, "finance-team", SELECT),
    (MARKETING, "data-analysts", SELECT),
    (MARKETING, "data-engineers", SELECT),
    (FINANCE, "finance-team", ALL_PRIVILEGES),
    (FINANCE, "data-analysts", SELECT),
    (PEOPLE, "hr-team", ALL_PRIVILEGES),
)


@dataclass(frozen=True)
class SetupResult:
    """The outcome of each setup step and an inventory read back from the stored catalog."""

    outcomes: dict[str, str]
    inventory: DataFrame


def _run_steps(catalog: Catalog, outcomes: dict[str, str], **steps: Callable) -> list:
    """Run independent steps in parallel, log each outcome and return their results."""

    def run_step(name: str):
        try:
            result = steps[name]()
        except Exception:
            log.error("%s: failed", name)
            raise
        log.info("%s: done", name)
        outcomes[name] = "done"
        return result

    return run_in_parallel(catalog.spark, run_step, steps)


def _create_schemas(catalog: Catalog, as_of: datetime) -> DataFrame:
    for schema in OWNERS:
        catalog.create_schema(schema, SCHEMA_COMMENTS[schema])
    rows = [(catalog.name, schema, SCHEMA_COMMENTS[schema], as_of) for schema in OWNERS]
    schemas = create_literal_df(catalog.spark, rows, SCHEMATA.required)
    return metadata.register_schemas(schemas, catalog.folder(METADATA_SCHEMA))


def _build_changes_df(
    catalog: Catalog, rows: list[tuple], columns: dict[str, str], as_of: datetime
) -> DataFrame:
    return create_literal_df(catalog.spark, rows, columns).withColumn(
        "seq", F.struct(timestamp_literal(as_of), F.lit(0))
    )


def _tag_owners(catalog: Catalog, as_of: datetime) -> DataFrame:
    rows = [
        (catalog.name, schema, snapshots.OWNER_TAG, owner)
        for schema, owner in OWNERS.items()
    ]
    updates = _build_changes_df(catalog, rows, SCHEMA_TAGS.required, as_of)
    return metadata.apply_schema_tags(updates, catalog.folder(METADATA_SCHEMA))


def _grant_access(
    catalog: Catalog, schemata: DataFrame, grants: tuple[Grant, ...], as_of: datetime
) -> metadata.GrantResult:
    """Apply each grant and its required USE SCHEMA privilege, with the schema owner as grantor."""
    rows = [
        (catalog.name, schema, grantee, privilege, OWNERS.get(schema))
        for schema, grantee, requested_privilege in grants
        for privilege in (USE_SCHEMA, requested_privilege)
    ]
    requests = _build_changes_df(catalog, rows, text(*GRANT_KEY, "grantor"), as_of)
    return metadata.apply_grants(requests, schemata, catalog.folder(METADATA_SCHEMA))


def _build_table_listing(
    catalog: Catalog, tables: list[Table], as_of: datetime
) -> Table:
    rows = [
        (
            catalog.name,
            table.schema,
            table.name,
            "EXTERNAL",
            as_of,
            OWNERS[table.schema],
        )
        for table in tables
    ]
    return Table(
        METADATA_SCHEMA,
        CATALOG_TABLES.name,
        create_literal_df(catalog.spark, rows, CATALOG_TABLES.required),
    )


def _build_inventory(
    tables: dict[str, DataFrame],
    names: list[str],
    tags: DataFrame,
    privileges: DataFrame,
) -> DataFrame:
    source_counts = lineage.count_events_per_target(tables[TABLE_LINEAGE.name]).toDF(
        "full_name", "source_count"
    )
    return (
        snapshots.with_schema_key(tables[CATALOG_TABLES.name])
        .withColumn("full_name", table_full_name())
        .join(
            quality.count_table_rows(
                {name: tables[name] for name in names}, "table_name"
            ),
            "table_name",
        )
        .join(snapshots.get_schema_owners(tags), SCHEMA_KEY, "left")
        .join(snapshots.count_per_schema(privileges, "grant_count"), SCHEMA_KEY, "left")
        .join(source_counts, "full_name", "left")
        .select(
            "schema_name",
            "table_name",
            "business_owner",
            "grant_count",
            "source_count",
            "row_count",
        )
        .fillna(0)
    )


def setup_sample_catalog(
    catalog: Catalog, size: int, as_of: datetime, grants: tuple[Grant, ...] = GRANTS
) -> SetupResult:
    """Create and tag four schemas, populate seven tables of the given size, grant access and build four marts.

    Catalog metadata is written to `information_schema`, which the ownership reports can read. Failed grants
    are reported and skipped. Any other failure aborts the run, which is safe to retry.
    """
    if size < 1:
        raise ValueError("the size must be at least 1")
    as_of = as_utc(as_of)
    outcomes: dict[str, str] = {}
    raw_specs = [
        Table(schema, name, samples.generate_sample_table(catalog.spark, name, size))
        for schema, names in TABLES.items()
        for name in names
    ]
    schemata, tags, raw_tables = _run_steps(
        catalog,
        outcomes,
        create_schemas=lambda: _create_schemas(catalog, as_of),
        tag_owners=lambda: _tag_owners(catalog, as_of),
        fill_tables=lambda: write_tables(catalog, raw_specs),
    )
    mart_specs = derive_marts(raw_tables)
    listing_spec = _build_table_listing(catalog, raw_specs + mart_specs, as_of)
    grant_result, stored_marts = _run_steps(
        catalog,
        outcomes,
        grant_access=lambda: _grant_access(catalog, schemata, grants, as_of),
        derive_marts=lambda: store_derived_tables(
            catalog, [*mart_specs, listing_spec], as_of
        ),
    )
    if grant_result.failure_count:
        outcomes["grant_access"] = (
            f"done, but {grant_result.failure_count} grants failed"
        )
    names = [table.name for table in raw_specs + mart_specs]
    return SetupResult(
        outcomes,
        _build_inventory(
            raw_tables | stored_marts, names, tags, grant_result.privileges
        ),
    )

"""Apply tag changes and grants to the catalog snapshots. Access is recorded, not enforced.

Changes are ordered by a `seq` column of any orderable type. If the target table also has this column, it stores
the `seq` of the change that produced each row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.names import SCHEMA_KEY
from stewardlens.operators import events
from stewardlens.operators.events import GRANT_KEY, TAG_KEY
from stewardlens.operators.permissions import NOT_INHERITED


def add_schemas(schemata: DataFrame, schemas: DataFrame) -> DataFrame:
    """Append the given schemas to `schemata`, skipping those that already exist."""
    return schemata.select(schemas.columns).unionByName(
        schemas.join(schemata, SCHEMA_KEY, "left_anti")
    )


def apply_schema_tags(schema_tags: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update for each tag into `schema_tags`, even if it sets a null value."""
    latest_updates = (
        updates.groupBy(TAG_KEY)
        .agg(F.max(F.struct("seq", "tag_value")).alias("last"))
        .select(*TAG_KEY, "last.*")
    )
    columns = [name for name in schema_tags.columns if name in latest_updates.columns]
    return (
        schema_tags.join(latest_updates, TAG_KEY, "left_anti")
        .select(columns)
        .union(latest_updates.select(columns))
    )


def get_grant_requests(audit: DataFrame) -> DataFrame:
    """Return deduplicated grant requests from the audit log, with the caller as `grantor`."""
    additions = events.get_permission_changes(audit).filter(F.col("change") == "add")
    return events.once(
        additions, *GRANT_KEY, F.col("user_email").alias("grantor"), "seq"
    )


def validate_grant_requests(requests: DataFrame, schemata: DataFrame) -> DataFrame:
    """Add a `failure` column with each request's validation error, or null if the request is valid."""
    missing_key_errors = (
        F.when(F.col(name).isNull(), f"missing {name}") for name in GRANT_KEY
    )
    failure_reason = F.coalesce(
        *missing_key_errors, F.when(F.col("listed").isNull(), "unknown schema")
    )
    known_schemas = schemata.selectExpr(*SCHEMA_KEY, "true AS listed")
    return requests.join(known_schemas, SCHEMA_KEY, "left").select(
        *requests.columns, failure_reason.alias("failure")
    )


def apply_grants(schema_privileges: DataFrame, grants: DataFrame) -> DataFrame:
    """Deduplicate grants, keeping the earliest grantor, and append those missing from `schema_privileges`.

    Existing rows are unchanged, and nothing is revoked.
    """
    new_grants = (
        grants.groupBy(GRANT_KEY)
        .agg(F.min(F.struct("seq", "grantor")).alias("first"))
        .select(*GRANT_KEY, "first.*")
        .join(schema_privileges, GRANT_KEY, "left_anti")
        .withColumns(
            {"is_grantable": F.lit("NO"), "inherited_from": F.lit(NOT_INHERITED)}
        )
    )
    columns = [name for name in schema_privileges.columns if name in new_grants.columns]
    return schema_privileges.select(columns).union(new_grants.select(columns))

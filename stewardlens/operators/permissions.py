"""Reports on schema grants, effective access, unused grants and grant drift."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.names import SCHEMA_KEY, extract_schema_key
from stewardlens.functions.times import (
    LOOKBACK_DAYS,
    lookback_start_date,
    timestamp_literal,
)
from stewardlens.functions.windows import with_rank
from stewardlens.operators import events, snapshots
from stewardlens.operators.events import GRANT_KEY

# Privilege names as they appear in the catalog, and the `inherited_from` value of a direct schema grant.
USE_SCHEMA = "USE SCHEMA"
SELECT = "SELECT"
MODIFY = "MODIFY"
ALL_PRIVILEGES = "ALL PRIVILEGES"
NOT_INHERITED = "NONE"

GRANTEE_KEY = [*SCHEMA_KEY, "grantee"]


def schema_permissions(
    schema_privileges: DataFrame, schema_tags: DataFrame
) -> DataFrame:
    """Return all grants on owned schemas, with the schema owner.

    The catalog column is omitted, so schemas with the same name can produce duplicate rows, which are retained.
    """
    return schema_privileges.join(
        snapshots.get_schema_owners(schema_tags), SCHEMA_KEY
    ).select(
        "schema_name",
        "grantee",
        "privilege_type",
        "grantor",
        "is_grantable",
        "inherited_from",
        "business_owner",
    )


def grant_count(permissions: DataFrame) -> DataFrame:
    """Count all grants."""
    return permissions.agg(F.count("*").alias("total_grants"))


def permission_details(permissions: DataFrame) -> DataFrame:
    """List each grant with its grantor and whether it is grantable to others."""
    return permissions.select(
        "schema_name", "grantee", "privilege_type", "grantor", "is_grantable"
    )


def count_grants_per_privilege(permissions: DataFrame) -> DataFrame:
    """Count grants per grantee and privilege."""
    return permissions.groupBy("grantee", "privilege_type").agg(
        F.count("*").alias("grant_count")
    )


def grants_by_grantee(permissions: DataFrame) -> DataFrame:
    """Return `count_grants_per_privilege` with each grantee's total and rank by that total. Ties share a rank."""
    counts = count_grants_per_privilege(permissions)
    totals = counts.groupBy("grantee").agg(F.sum("grant_count").alias("grantee_total"))
    ranked = counts.join(with_rank(totals, "grantee_total", "grantee_rank"), "grantee")
    return ranked.orderBy("grantee_rank", "grantee", "privilege_type")


def _has_privilege(privilege: str) -> Column:
    return F.bool_or(F.col("privilege_type") == privilege)


def compute_effective_schema_access(
    schema_privileges: DataFrame, schema_tags: DataFrame
) -> DataFrame:
    """Aggregate individual grants into effective permissions per grantee and schema.

    SELECT and MODIFY take effect only together with USE SCHEMA. Groups are not expanded into members.
    """
    effective_access = schema_privileges.groupBy(GRANTEE_KEY).agg(
        F.count_distinct("privilege_type").alias("privilege_count"),
        (
            _has_privilege(ALL_PRIVILEGES)
            | (_has_privilege(USE_SCHEMA) & _has_privilege(SELECT))
        ).alias("can_read"),
        (
            _has_privilege(ALL_PRIVILEGES)
            | (_has_privilege(USE_SCHEMA) & _has_privilege(MODIFY))
        ).alias("can_write"),
        F.bool_or(F.col("is_grantable").eqNullSafe("YES")).alias("can_grant"),
    )
    return effective_access.join(
        snapshots.get_schema_owners(schema_tags), SCHEMA_KEY, "left"
    ).select(
        *GRANTEE_KEY,
        "business_owner",
        "privilege_count",
        "can_read",
        "can_write",
        "can_grant",
    )


def unused_grants(
    schema_privileges: DataFrame,
    schema_tags: DataFrame,
    audit: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Find users with read privileges on a schema but no reads from it during the lookback window.

    Group grants are excluded because the audit log identifies only the individual user.
    """
    read_grantees = (
        schema_privileges.filter(F.col("privilege_type").isin(SELECT, ALL_PRIVILEGES))
        .filter(F.col("grantee").contains("@"))
        .select(GRANTEE_KEY)
        .distinct()
    )
    last_reads = (
        events.reads(audit)
        .groupBy(
            *extract_schema_key("object_accessed"), F.col("user_email").alias("grantee")
        )
        .agg(F.max("event_time").alias("last_read"))
    )
    return (
        read_grantees.join(last_reads, GRANTEE_KEY, "left")
        .filter(
            F.col("last_read").isNull()
            | (F.col("last_read") < timestamp_literal(lookback_start_date(as_of, days)))
        )
        .join(snapshots.get_schema_owners(schema_tags), SCHEMA_KEY, "left")
        .select(*GRANTEE_KEY, "business_owner", "last_read")
    )


def detect_grant_drift(schema_privileges: DataFrame, audit: DataFrame) -> DataFrame:
    """Find grants whose snapshot state does not match their latest change in the audit log.

    `drift` is `missing` for a grant that was added but is absent from the snapshot, and `not_revoked` for one that
    was removed but is still present. Grants inherited from the catalog do not count as present.
    """
    latest_changes = (
        events.get_permission_changes(audit)
        .dropna(subset=GRANT_KEY)
        .groupBy(GRANT_KEY)
        .agg(F.max(F.struct("seq", "change", "user_email")).alias("last"))
    )
    direct_grants = (
        schema_privileges.filter(
            F.coalesce("inherited_from", F.lit(NOT_INHERITED)) == NOT_INHERITED
        )
        .selectExpr(*GRANT_KEY, "true AS held")
        .distinct()
    )
    was_added = F.col("last.change") == "add"
    return (
        latest_changes.join(direct_grants, GRANT_KEY, "left")
        .filter(was_added != F.col("held").isNotNull())
        .select(
            *GRANT_KEY,
            F.when(was_added, "missing").otherwise("not_revoked").alias("drift"),
            F.col("last.seq.event_time").alias("changed_at"),
            F.col("last.user_email").alias("changed_by"),
        )
    )

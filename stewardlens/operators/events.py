"""Extract access, read, tag change and permission change events from the audit log.

The log has one row per event delivery, so an event can appear more than once. Rows with the same
`event_id` are duplicates. The filters here retain them; use `once` to deduplicate.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardlens.functions.names import SCHEMA_KEY

# Values as they appear in the audit log: the catalog service name, the actions that count as object access,
# and the subset of those actions that read a table.
CATALOG_SERVICE = "unityCatalog"
ACCESS_ACTIONS = (
    "getTable",
    "createTable",
    "deleteTable",
    "getSchema",
    "createSchema",
    "alterSchema",
    "generateTemporaryTableCredential",
    "updatePermissions",
    "getPermissions",
)
READ_ACTIONS = ("getTable", "generateTemporaryTableCredential")

SUCCESS = 200
REFUSALS = (401, 403)

TAG_KEY = [*SCHEMA_KEY, "tag_name"]
GRANT_KEY = [*SCHEMA_KEY, "grantee", "privilege_type"]

# A sort task also holds the results derived from its events, so it gets less data than an input task.
# Adaptive query execution would size partitions by compressed bytes, underestimating highly repetitive events.
SORT_TASKS_PER_INPUT_TASK = 4


def flatten(audit: DataFrame) -> DataFrame:
    """Add `user_email`, `object_accessed`, `status_code` and `denied` from the nested columns."""
    return audit.selectExpr(
        "*",
        "user_identity.email AS user_email",
        "coalesce(request_params['full_name_arg'], request_params['name']) AS object_accessed",
        "response.status_code AS status_code",
        f"(response.status_code IN {REFUSALS}) IS TRUE AS denied",
    )


def get_access_events(
    audit: DataFrame,
    since: date | None = None,
    actions: Sequence[str] = ACCESS_ACTIONS,
    service: str = CATALOG_SERVICE,
) -> DataFrame:
    """Return flattened catalog requests of any status matching `actions`, with `event_date` on or after `since`."""
    requests = audit.filter(
        (F.col("service_name") == service) & F.col("action_name").isin(*actions)
    )
    return flatten(requests.filter(F.col("event_date") >= since) if since else requests)


def reads(audit: DataFrame, since: date | None = None) -> DataFrame:
    """Return flattened successful table reads with `event_date` on or after `since`."""
    return get_access_events(audit, since, READ_ACTIONS).filter(
        F.col("status_code") == SUCCESS
    )


def once(
    events: DataFrame, *columns: Column | str, together: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate events, returning `event_id` and the given columns.

    Only these columns are shuffled, and since they include the ID, no user or object can skew the shuffle.

    `together` specifies a subset of the columns to repartition by instead. Each partition is then sorted by those
    keys and the remaining columns in the given order, so downstream windows and joins on them need no extra shuffle
    or sort. Include a short time bucket in the keys, or all events of a high-volume user land in one partition.
    """
    deliveries = events.select("event_id", *columns)
    if not together:
        return deliveries.distinct()
    default_parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        default_parallelism,
        SORT_TASKS_PER_INPUT_TASK * deliveries.rdd.getNumPartitions(),
    )
    other_columns = [name for name in deliveries.columns[1:] if name not in together]
    # A window buffers its rows, so keep window partitions much smaller than shuffle partitions.
    dedup_window = Window.partitionBy(*together, *other_columns).orderBy("event_id")
    # Duplicates share a rank, which equals the row number of the first occurrence.
    is_first = F.row_number().over(dedup_window) == F.rank().over(dedup_window)
    return (
        deliveries.repartition(num_partitions, *together)
        .withColumn("_first", is_first)
        .filter("_first")
        .drop("_first")
    )


def parameters(*names: str) -> list[Column]:
    """Extract request parameters as columns with the same names. Missing parameters are null."""
    return [F.col("request_params")[name].alias(name) for name in names]


def _get_successful_requests(
    audit: DataFrame, action: str, names: Sequence[str]
) -> DataFrame:
    requests = get_access_events(audit, actions=[action]).filter(
        F.col("status_code") == SUCCESS
    )
    sort_key = F.struct("event_time", "event_id").alias("seq")
    return requests.select(
        *parameters(*names), "event_id", "event_time", "user_email", sort_key
    )


def get_tag_changes(audit: DataFrame) -> DataFrame:
    """Return successful schema tag changes with no nulls in `TAG_KEY`. `seq` is the ordering key."""
    return _get_successful_requests(
        audit, "setSchemaTag", [*TAG_KEY, "tag_value"]
    ).dropna(subset=TAG_KEY)


def get_permission_changes(audit: DataFrame) -> DataFrame:
    """Return successful grant and revoke requests, including incomplete ones. `seq` is the ordering key."""
    changes = _get_successful_requests(
        audit, "updatePermissions", [*GRANT_KEY, "change"]
    )
    return changes.filter(F.col("change").isin("add", "remove"))

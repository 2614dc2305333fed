"""Incrementally update the schema, tag, privilege and lineage tables. Each can be used as a report source."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.frames import union_by_name
from stewardlens.functions.names import SCHEMA_KEY
from stewardlens.operators import lineage, metadata, workload
from stewardlens.operators.events import GRANT_KEY, TAG_KEY
from stewardlens.sources import files
from stewardlens.sources.catalog import write_folder
from stewardlens.sources.incremental import (
    CombineFn,
    AppendOnlyTable,
    MergedTable,
    hash_bucket,
)
from stewardlens.sources.relations import (
    SCHEMA_PRIVILEGES,
    SCHEMA_TAGS,
    SCHEMATA,
    TABLE_LINEAGE,
    Relation,
)
from stewardlens.sources.scratch import materialize, save

log = logging.getLogger(__name__)

# Storage type of the `seq` column, which orders change events.
CHANGE_SEQUENCE_TYPE = "struct<event_time:timestamp_ntz,event_id:bigint>"


@dataclass(frozen=True)
class GrantResult:
    """The stored privilege table after a run, and the run's failed requests with the reason for each."""

    privileges: DataFrame
    failures: DataFrame
    failure_count: int


def _merge(
    location: str, columns: dict[str, str], updates: DataFrame, combine: CombineFn
) -> DataFrame:
    """Merge `updates` into the table at `location` using `combine` and return the stored table."""

    def with_bucket(df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", hash_bucket(*SCHEMA_KEY))

    table = MergedTable(
        updates.sparkSession, location, {**columns, "bucket": "int"}, "bucket"
    )
    progress = table.resume()
    if progress.batch_id is None:
        updates = combine(table.read([]), updates)
    table.merge(
        with_bucket(updates),
        lambda existing, incoming: with_bucket(combine(existing, incoming)),
        progress.next_batch,
    )
    return table.read().drop("bucket")


def _upsert(
    output: str,
    relation: Relation,
    key: list[str],
    snapshot: DataFrame | None,
    changes: DataFrame,
    apply_changes: CombineFn,
) -> DataFrame:
    """Upsert an optional snapshot and change events into a relation's stored table.

    Rows written by a change keep their `seq` and are reapplied together with incoming changes. Other rows are
    overwritten by snapshot rows with the same key. The result therefore matches a single pass, regardless of
    how the changes are batched or ordered.
    """

    def combine(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        snapshot_rows = incoming.filter("seq IS NULL")
        base_rows = union_by_name(
            existing.filter("seq IS NULL").join(snapshot_rows, key, "left_anti"),
            snapshot_rows,
        )
        return apply_changes(
            base_rows, union_by_name(existing, incoming).filter("seq IS NOT NULL")
        )

    updates = changes.withColumn("seq", F.col("seq").cast(CHANGE_SEQUENCE_TYPE))
    if snapshot is not None:
        updates = union_by_name(updates, snapshot.select(*relation.required))
    columns = {**relation.required, "seq": CHANGE_SEQUENCE_TYPE}
    return _merge(files.join(output, relation.name), columns, updates, combine).drop(
        "seq"
    )


def register_schemas(schemas: DataFrame, output: str) -> DataFrame:
    """Insert new schemas into `<output>/schemata`, leaving existing ones unchanged, and return the stored table."""
    return _merge(
        files.join(output, SCHEMATA.name),
        SCHEMATA.required,
        schemas,
        metadata.add_schemas,
    )


def apply_schema_tags(
    updates: DataFrame, output: str, snapshot: DataFrame | None = None
) -> DataFrame:
    """Upsert `snapshot` and tag updates into `<output>/schema_tags` and return the stored table."""
    return _upsert(
        output,
        SCHEMA_TAGS,
        TAG_KEY,
        snapshot,
        materialize(updates),
        metadata.apply_schema_tags,
    )


def apply_grants(
    requests: DataFrame,
    schemata: DataFrame,
    output: str,
    snapshot: DataFrame | None = None,
) -> GrantResult:
    """Upsert `snapshot` and the requested grants into `<output>/schema_privileges`.

    Invalid requests are written to `<output>/failed_grants` and do not fail the run.
    """
    validated = save(
        metadata.validate_grant_requests(requests, schemata),
        counting="failure IS NOT NULL",
    )
    failures = write_folder(
        validated.rows.filter("failure IS NOT NULL").drop("seq"),
        output,
        "failed_grants",
    )
    if validated.count:
        log.warning(
            "%d grant requests failed; see %s",
            validated.count,
            files.join(output, "failed_grants"),
        )
    valid_requests = validated.rows.filter("failure IS NULL")
    privileges = _upsert(
        output,
        SCHEMA_PRIVILEGES,
        GRANT_KEY,
        snapshot,
        valid_requests,
        metadata.apply_grants,
    )
    return GrantResult(privileges, failures, validated.count)


def record_lineage(query_history: DataFrame, output: str) -> DataFrame:
    """Append the lineage of table-writing statements to `<output>/table_lineage` and return the full table.

    Rows already in the table are skipped, so successive query histories may overlap.
    """
    columns = {"statement_id": "bigint", **TABLE_LINEAGE.required}
    table = AppendOnlyTable(
        query_history.sparkSession,
        files.join(output, TABLE_LINEAGE.name),
        columns,
        "event_date",
    )
    edges = lineage.build_lineage_from_runs(
        workload.get_table_write_runs(query_history)
    )
    table.append_new(
        edges, batch_id=time.time_ns(), key=["statement_id", lineage.SOURCE_COLUMN]
    )
    return table.current()

"""Streaming results must match batch results regardless of arrival order, micro-batch boundaries and restarts."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stewardlens.functions.times import DAY, MICROSECOND
from stewardlens.plans import streams
from stewardlens.sources.files import WorkFolder
from stewardlens.sources.reader import InputError
from stewardlens.sources.relations import (
    AUDIT_LOG,
    QUERY_HISTORY,
    SCHEMA_TAGS,
    TABLE_LINEAGE,
)
from stewardlens.streaming.audit import AuditArchive, DeniedAccessAlerts, GrantFirstUse
from stewardlens.streaming.lineage import LineageEdges
from tests import awkward
from tests.comparing import assert_matches_sql, assert_rows
from tests.rows import (
    NOW,
    append_log_file,
    make_audit_event,
    make_lineage_row,
    grant_change,
    make_schema_tag,
    write_source_tables,
)
from tests.stopping import inject_failure

STREAM_SOURCES = {
    "stream_audit_archive": AUDIT_LOG,
    "stream_owner_activity": AUDIT_LOG,
    "stream_denied_access_alerts": AUDIT_LOG,
    "stream_last_access": AUDIT_LOG,
    "stream_grant_first_use": AUDIT_LOG,
    "stream_lineage_edges": TABLE_LINEAGE,
    "stream_query_activity": QUERY_HISTORY,
}


@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_stream_matches_batch_result_after_out_of_order_input_and_crash(
    spark, tmp_path, name
):
    tables = {relation.name: records for relation, records in awkward.tables(seed=2)}
    log_relation = STREAM_SOURCES[name]
    plan = getattr(streams, name)
    source = write_source_tables(
        tmp_path / "in", [(SCHEMA_TAGS, tables[SCHEMA_TAGS.name])]
    )

    def ingest_batch(batch_index: int):
        append_log_file(
            tmp_path / "in", log_relation, tables[log_relation.name][batch_index::3]
        )
        return plan(spark, source, output=f"{tmp_path}/out")

    ingest_batch(0)
    with inject_failure(WorkFolder, "hand_over", after=True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        ingest_batch(1)
    assert_matches_sql(ingest_batch(2), getattr(streams, f"{name.upper()}_SQL"), source)


@pytest.mark.parametrize(
    "name", [name for name, relation in STREAM_SOURCES.items() if relation is AUDIT_LOG]
)
def test_invalid_and_duplicate_batches_leave_result_unchanged(spark, tmp_path, name):
    events = [
        grant_change(),
        make_audit_event(),
        *(make_audit_event(status=403) for _ in range(5)),
    ]
    source = write_source_tables(tmp_path / "in", [(SCHEMA_TAGS, [make_schema_tag()])])
    for batch in (events, [make_audit_event(action=None)], events):
        append_log_file(tmp_path / "in", AUDIT_LOG, batch)
        result_df = getattr(streams, name)(spark, source, output=f"{tmp_path}/out")
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, getattr(streams, f"{name.upper()}_SQL"), source)


def make_single_day_rows(relation, row_ids: range) -> list[dict]:
    """Build rows that share one date and have distinct keys."""
    if relation is TABLE_LINEAGE:
        return [
            make_lineage_row(f"source{row_id}", f"target{row_id}") for row_id in row_ids
        ]
    return [
        (
            grant_change(grantee=f"user{row_id}")
            if row_id % 3 == 0
            else make_audit_event(
                user=f"user{row_id}",
                target=f"main.sales.t{row_id}",
                status=200 if row_id % 3 == 1 else 403,
            )
        )
        for row_id in row_ids
    ]


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, relation in STREAM_SOURCES.items()
        if relation is not QUERY_HISTORY
    ],
)
def test_small_batch_does_not_shuffle_or_rewrite_large_state(spark, tmp_path, name):
    log_relation = STREAM_SOURCES[name]
    source = write_source_tables(tmp_path / "in", [(SCHEMA_TAGS, [make_schema_tag()])])
    block_manager_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def ingest_batch(row_ids: range) -> tuple[set[Path], set[Path]]:
        append_log_file(
            tmp_path / "in", log_relation, make_single_day_rows(log_relation, row_ids)
        )
        getattr(streams, name)(spark, source, output=f"{tmp_path}/out")
        shuffle_files = {
            path
            for local_dir in block_manager_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }
        return set((tmp_path / "out").rglob("part-*.parquet")), shuffle_files

    before = ingest_batch(range(60_000))
    after = ingest_batch(range(60_000, 60_100))
    assert before[0] < after[0]
    assert sum(pq.read_metadata(path).num_rows for path in after[0] - before[0]) <= 200
    assert (
        sum(path.stat().st_size for path in after[1] - before[1] if path.exists())
        < 100_000
    )


def test_archive_partitions_by_date_and_quarantines_invalid_events_once(
    spark, tmp_path
):
    invalid_events = [
        make_audit_event(action=None),
        make_audit_event(action=None, service_name=None),
    ]
    stream = AuditArchive(spark, f"{tmp_path}/out")
    stream.run(
        append_log_file(
            tmp_path / "in",
            AUDIT_LOG,
            [
                make_audit_event(NOW),
                make_audit_event(NOW - DAY),
                *invalid_events,
                *invalid_events,
            ],
        )
    )

    partitions = sorted(
        path.name
        for path in (tmp_path / "out/audit_archive/archive").glob("event_date=*")
    )
    assert partitions == ["event_date=2025-03-04", "event_date=2025-03-05"]
    assert_rows(
        stream.quarantine.read().select("reason"),
        [("missing action_name",), ("missing service_name, missing action_name",)],
    )


def test_stream_rejects_log_without_event_id_column(spark, table, tmp_path):
    table(AUDIT_LOG, make_audit_event()).drop("event_id").write.parquet(
        f"{tmp_path}/in/audit_log"
    )
    with pytest.raises(InputError, match="audit_log lacks required column event_id"):
        AuditArchive(spark, f"{tmp_path}/out").run(f"{tmp_path}/in")


def test_stream_starts_on_empty_folder_and_reads_date_partitioned_log(
    spark, table, tmp_path
):
    (tmp_path / "in/audit_log").mkdir(parents=True)
    stream = AuditArchive(spark, f"{tmp_path}/out")
    assert stream.run(f"{tmp_path}/in").isEmpty()
    table(AUDIT_LOG, make_audit_event()).write.parquet(
        f"{tmp_path}/in/audit_log", "append", partitionBy="event_date"
    )
    assert_rows(stream.run(f"{tmp_path}/in").select("event_date"), [(NOW.date(),)])


def test_stream_returns_same_result_from_json_files_and_catalog_table(
    spark, table, tmp_path
):
    audit_df = table(
        AUDIT_LOG,
        make_audit_event(),
        make_audit_event(user_identity=None, params={"name": "orders"}),
    )
    audit_df.write.json(f"{tmp_path}/in/audit_log.json")
    spark.sql("CREATE SCHEMA arriving")
    audit_df.write.saveAsTable("arriving.audit_log")

    json_result_df = AuditArchive(spark, f"{tmp_path}/from_files").run(f"{tmp_path}/in")
    assert json_result_df.count() == 2
    assert_rows(
        AuditArchive(spark, f"{tmp_path}/from_table").run("arriving"), json_result_df
    )


def test_late_denied_event_triggers_alert_for_window_spanning_midnight(spark, tmp_path):
    midnight = datetime(2025, 3, 5)
    minute = timedelta(minutes=1)
    denied_events = [
        make_audit_event(midnight + offset * minute, status=403)
        for offset in (-5, -1, 0, 1, 4)
    ]
    stream = DeniedAccessAlerts(spark, f"{tmp_path}/out")

    assert stream.run(
        append_log_file(
            tmp_path / "in",
            AUDIT_LOG,
            [*denied_events[:4], make_audit_event(NOW + 400 * DAY, status=403)],
        )
    ).isEmpty()
    assert_rows(
        stream.run(append_log_file(tmp_path / "in", AUDIT_LOG, denied_events[3:])),
        [("ann@corp.example", midnight - 5 * minute, midnight + 5 * minute, 5, 1)],
    )


def test_reads_match_grants_regardless_of_arrival_order(spark, tmp_path):
    grant_times = [NOW + MICROSECOND, NOW, NOW - DAY, NOW - DAY - MICROSECOND]
    stream = GrantFirstUse(spark, f"{tmp_path}/out")

    def ingest_and_get_first_reads(*records: dict) -> list:
        first_use_df = stream.run(append_log_file(tmp_path / "in", AUDIT_LOG, records))
        return [
            row.first_read
            for row in first_use_df.orderBy("granted_at", ascending=False).collect()
        ]

    assert ingest_and_get_first_reads(make_audit_event(NOW)) == []
    assert ingest_and_get_first_reads(*map(grant_change, grant_times)) == [
        None,
        NOW,
        NOW,
        None,
    ]
    assert ingest_and_get_first_reads(make_audit_event(NOW + DAY)) == [
        NOW + DAY,
        NOW,
        NOW,
        None,
    ]


def test_running_stream_processes_new_files_in_micro_batches(spark, tmp_path):
    for _ in range(2):
        source = append_log_file(
            tmp_path / "in", TABLE_LINEAGE, [make_lineage_row("a", "b")]
        )
    stream = LineageEdges(spark, f"{tmp_path}/out")
    query = stream.start(source, every=timedelta(milliseconds=100), max_batch_bytes=1)
    try:
        query.processAllAvailable()
        append_log_file(
            tmp_path / "in",
            TABLE_LINEAGE,
            [make_lineage_row("a", "b", NOW - DAY, entity_type="DASHBOARD")],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(stream.table.read().select("batch_id"), [(0,), (1,), (2,)])
    assert_rows(stream.read(), [("a", "b", 3, NOW - DAY, NOW, "JOB")])

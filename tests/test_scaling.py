"""Tests for the physical plan properties that let reports scale to large and skewed tables."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.joins import blocked_join, skew_aware_join
from stewardlens.operators import access, affinity, events
from stewardlens.plans import audit, freshness, lineage, usage
from stewardlens.sources.relations import AUDIT_LOG, SCHEMA_TAGS
from tests.comparing import get_physical_plan
from tests.rows import NOW, make_audit_event, make_schema_tag


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    """Execute the query and sum the given metric across all of its shuffle exchanges."""

    def sum_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})


@pytest.mark.parametrize(
    ("plan", "column"),
    [
        (audit.audit_top_users, "event_date"),
        (audit.owner_access_report, "event_date"),
        (lineage.most_derived_tables, "event_date"),
        (usage.query_activity, "start_time"),
        (usage.consumption, "usage_date"),
        (usage.usage_chargeback, "start_time"),
        (usage.schema_upkeep_cost, "start_time"),
        (usage.recurring_query_patterns, "start_time"),
    ],
)
def test_lookback_filter_is_pushed_down_to_single_scan(spark, company, plan, column):
    pushed_filters = re.findall(
        r"PushedFilters: (.*), ReadSchema", executed_plan(plan(spark, company))
    )
    assert (
        sum(
            f"GreaterThanOrEqual({column},2025-02-03" in filters
            for filters in pushed_filters
        )
        == 1
    )


def test_sessionization_scans_log_once(spark, company):
    assert executed_plan(audit.access_sessions(spark, company)).count("FileScan") == 1


def test_short_session_events_are_shuffled_once(table, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    audit_rows = [
        make_audit_event(NOW + timedelta(minutes=n), f"user{user}", f"t{n}")
        for n in range(50)
        for user in range(40)
    ]
    sessions_df = access.access_sessions(table(AUDIT_LOG, *audit_rows))
    assert (
        len(audit_rows)
        <= sum_shuffle_metric(sessions_df, "shuffleRecordsWritten")
        < 1.2 * len(audit_rows)
    )


def test_owner_report_preaggregates_repeated_accesses_before_later_shuffles(
    table, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    accesses = [(NOW + timedelta(minutes=n), f"main.sales.t{n % 5}") for n in range(50)]
    audit_rows = [
        make_audit_event(time, f"user{user}", target)
        for time, target in accesses
        for user in range(40)
    ]
    report_df = access.owner_access_report(
        table(AUDIT_LOG, *audit_rows), table(SCHEMA_TAGS, make_schema_tag()), NOW
    )
    assert (
        len(audit_rows)
        <= sum_shuffle_metric(report_df, "shuffleRecordsWritten")
        < 1.3 * len(audit_rows)
    )


@pytest.fixture
def most_events_in_a_task(configure, monkeypatch):
    """Return a callable that counts the events in the largest deduplicated partition. Build a report before calling it."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    deduplicate, deduped_dfs = events.once, []
    monkeypatch.setattr(
        events,
        "once",
        lambda *args, **kwargs: deduped_dfs.append(deduplicate(*args, **kwargs))
        or deduped_dfs[-1],
    )
    return lambda: max(
        row["count"]
        for row in deduped_dfs[0].groupBy(F.spark_partition_id()).count().collect()
    )


def test_sessionization_distributes_long_session_across_partitions(
    table, most_events_in_a_task
):
    audit_df = table(
        AUDIT_LOG,
        *(make_audit_event(NOW + timedelta(minutes=3 * n)) for n in range(2000)),
    )
    assert access.access_sessions(audit_df).select(
        "event_count", "object_count"
    ).collect() == [(2000, 1)]
    assert most_events_in_a_task() < 2000 / 3


@pytest.mark.parametrize(
    ("seconds_apart", "objects"), [(180, 1), (1, 500)], ids=["polling", "crawling"]
)
def test_owner_report_distributes_skewed_user_across_partitions(
    table, most_events_in_a_task, seconds_apart, objects
):
    audit_rows = [
        make_audit_event(
            NOW + timedelta(seconds=n * seconds_apart),
            target=f"main.sales.t{n % objects}",
        )
        for n in range(2000)
    ]
    report_df = access.owner_access_report(
        table(AUDIT_LOG, *audit_rows), table(SCHEMA_TAGS, make_schema_tag()), NOW
    )
    assert report_df.select("access_count", "object_count").collect() == [
        (2000, objects)
    ]
    assert most_events_in_a_task() < 2000 / 3


def test_unlisted_tables_pushes_date_filter_down_to_both_logs(spark, company):
    assert (
        get_physical_plan(freshness.unlisted_tables(spark, company)).count(
            "GreaterThanOrEqual(event_date,"
        )
        == 2
    )


def test_unique_users_prunes_request_params_and_response_columns(spark, company):
    (read_schema,) = re.findall(
        r"ReadSchema: (.*)", get_physical_plan(audit.audit_unique_users(spark, company))
    )
    assert (
        "user_identity" in read_schema
        and "request_params" not in read_schema
        and "response" not in read_schema
    )


@pytest.mark.parametrize("plan", [audit.audit_trail, lineage.lineage_events])
def test_latest_events_are_selected_without_shuffle(spark, company, plan):
    physical_plan = get_physical_plan(plan(spark, company))
    assert "TakeOrderedAndProject" in physical_plan and "Exchange" not in physical_plan


def test_top_tables_applies_window_group_limit_before_shuffle(spark, company):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(audit.top_tables_per_owner(spark, company)),
    )


def test_skew_aware_join_splits_hot_key_when_plain_join_does_not(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    facts_df = spark.range(50_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 = 0, id, 0) AS key"
    )
    key_counts_df = facts_df.groupBy("key").count()

    def aggregate_by_key(joined_df: DataFrame) -> DataFrame:
        return joined_df.groupBy("key").agg(F.sum(F.col("id") / F.col("count")))

    assert "skew=true" not in executed_plan(
        aggregate_by_key(facts_df.join(key_counts_df, "key"))
    )
    assert "skew=true" in executed_plan(
        aggregate_by_key(skew_aware_join(facts_df, key_counts_df, ["key"]))
    )


def pairs_per_task(pairs: DataFrame) -> list[int]:
    return [
        row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize("sizes", [(7901, 50), (50, 7901), (2000, 2000)])
def test_blocked_join_distributes_hot_key_without_losing_pairs(spark, sizes):
    left_df, right_df = (
        spark.range(-99, size).selectExpr("id", "least(id, 0) AS key") for size in sizes
    )
    pair_counts = pairs_per_task(blocked_join(left_df, right_df, ["key"]))
    assert sum(pair_counts) == sizes[0] * sizes[1] + 99
    assert max(pair_counts) < sum(pair_counts) / 3


@pytest.mark.parametrize("search", ["sets", "tables"])
def test_pair_searches_distribute_large_group_across_partitions(
    spark, monkeypatch, search
):
    joined_dfs = []
    monkeypatch.setattr(
        affinity,
        "blocked_join",
        lambda *args: joined_dfs.append(blocked_join(*args)) or joined_dfs[-1],
    )
    if search == "sets":
        pairs_df = affinity.find_similar_sets(
            spark.range(1000).selectExpr("id AS owner", "0 AS item"), 1.0
        )
    else:
        sources_expr = (
            "transform(sequence(1, 1000), number -> 't' || number) AS source_tables"
        )
        history_df = spark.range(3).selectExpr(
            "'FINISHED' AS execution_status", "'ann' AS executed_by", sources_expr
        )
        pairs_df = affinity.tables_read_together(history_df)
    assert pairs_df.count() == 1000 * 999 / 2
    assert joined_dfs and all(
        max(pair_counts) < sum(pair_counts) / 3
        for pair_counts in map(pairs_per_task, joined_dfs)
    )

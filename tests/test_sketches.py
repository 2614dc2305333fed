"""Compare sketch-based estimates with exact results from DuckDB."""

from bisect import bisect_left, bisect_right

import pytest

from stewardlens.operators import sketches
from stewardlens.plans import estimates
from stewardlens.plans.fragments import AUDIT_CTE, LOOKBACK_START_SQL
from stewardlens.sources.reader import read_tables
from stewardlens.sources.relations import AUDIT_LOG
from tests.comparing import connect
from tests.rows import make_audit_event


@pytest.fixture(params=["large_company", "awkward_company"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_values(source: str, sql: str) -> dict:
    with connect(source) as connection:
        return dict(connection.sql(sql).fetchall())


def test_rolling_unique_users_are_within_five_percent(spark, source):
    exact_counts = query_exact_values(
        source,
        f"""WITH {AUDIT_CTE},
        seen AS (SELECT DISTINCT event_date, user_email FROM deliveries WHERE in_catalog AND user_email IS NOT NULL)
        SELECT today, [count(DISTINCT user_email) FILTER (event_date = today),
                       count(DISTINCT user_email) FILTER (event_date > today - 7), count(DISTINCT user_email)]
        FROM (SELECT DISTINCT event_date AS today FROM seen) JOIN seen ON event_date BETWEEN today - 29 AND today
        GROUP BY today""",
    )
    approx_counts = {
        day: counts
        for day, *counts in estimates.approx_rolling_unique_users(
            spark, source
        ).collect()
    }
    assert approx_counts.keys() == exact_counts.keys()
    for day, counts in approx_counts.items():
        assert counts == pytest.approx(exact_counts[day], rel=0.05)


def test_latency_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    durations = query_exact_values(
        source,
        f"""SELECT warehouse_id, list(total_duration_ms ORDER BY total_duration_ms) FROM query_history
        WHERE execution_status = 'FINISHED' AND start_time >= {LOOKBACK_START_SQL} AND total_duration_ms IS NOT NULL GROUP BY 1""",
    )
    result = estimates.approx_query_latency(spark, source).collect()
    assert {row[0]: row[1] for row in result} == {
        warehouse: len(values) for warehouse, values in durations.items()
    }
    for warehouse, count, *quantiles in result:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = bisect_left(durations[warehouse], value) + 1
            max_rank = bisect_right(durations[warehouse], value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


@pytest.mark.parametrize("one_in", [100, 1000])
def test_heavy_hitters_have_no_false_negatives_and_bounded_overcount(
    spark, configure, source, one_in
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    exact_counts = query_exact_values(
        source,
        f"""WITH {AUDIT_CTE} SELECT object_accessed, count(*) FROM deliveries
        WHERE in_catalog AND object_accessed IS NOT NULL GROUP BY 1""",
    )
    threshold = sum(exact_counts.values()) / one_in
    (audit_df,) = read_tables(spark, source, AUDIT_LOG)
    approx_counts = dict(
        sketches.find_heavy_hitters(audit_df.repartition(5), one_in).collect()
    )

    assert (
        approx_counts.keys()
        >= {name for name, count in exact_counts.items() if count >= threshold}
        != set()
    )
    for name, estimate in approx_counts.items():
        assert (
            0.75 * threshold
            <= exact_counts[name]
            <= estimate
            <= exact_counts[name] + 0.25 * threshold
        )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark, table):
    requests_df = spark.range(1_000_000).selectExpr(
        "map('name', string(CASE WHEN id % 1000 < 3 THEN id % 1000 WHEN id % 2000 = 7 THEN 7 ELSE id END)) AS params"
    )
    template = table(AUDIT_LOG, make_audit_event()).selectExpr("struct(*)").scalar()
    audit_df = requests_df.select(
        template.withField("request_params", requests_df.params).alias("row")
    ).select("row.*")
    approx_counts = dict(sketches.find_heavy_hitters(audit_df).collect())
    assert approx_counts.keys() == {"0", "1", "2"}
    assert all(1000 <= count <= 1250 for count in approx_counts.values())

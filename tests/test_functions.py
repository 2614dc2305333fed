from datetime import date, datetime, timedelta, timezone
from random import Random

import pytest
from pyspark.sql import functions as F

from stewardlens.functions import names, times
from stewardlens.functions.frames import create_literal_df
from stewardlens.functions.numbers import rounded_ratio
from stewardlens.functions.windows import (
    with_rank,
    with_row_number,
    with_running_aggregate,
)
from tests.comparing import assert_rows
from tests.rows import NOW


def test_time_arithmetic_ignores_dst_in_session_time_zone(spark):
    dst_gap_timestamp = times.timestamp_literal(datetime(2025, 3, 9, 2, 30))
    result_df = spark.range(1).select(
        times.hour_start(dst_gap_timestamp),
        times.day_start(dst_gap_timestamp),
        times.elapsed_units(
            times.timestamp_literal(date(2025, 3, 9)), dst_gap_timestamp, times.HOUR
        ),
        times.hour_start(times.timestamp_literal(datetime(1969, 12, 31, 23, 59))),
    )
    assert_rows(
        result_df,
        [
            (
                datetime(2025, 3, 9, 2),
                datetime(2025, 3, 9),
                2,
                datetime(1969, 12, 31, 23),
            )
        ],
    )


def test_lookback_starts_from_the_utc_date():
    evening_in_new_york = datetime(2025, 3, 4, 22, tzinfo=timezone(timedelta(hours=-5)))
    assert times.lookback_start_date(evening_in_new_york, 30) == date(2025, 2, 3)


def test_extract_schema_key_returns_first_two_name_parts(spark):
    expected = [
        ("a.b", "a", "b"),
        ("a.b.c.d", "a", "b"),
        ("a.", "a", ""),
        ("..c", "", ""),
        ("bare", "bare", None),
        (None, None, None),
    ]
    input_df = create_literal_df(
        spark, [row[:1] for row in expected], {"name": "string"}
    )
    assert_rows(input_df.select("name", *names.extract_schema_key("name")), expected)


def test_ratio_rounds_half_away_from_zero(spark):
    expected = [
        (201, 200, 1.01),
        (-201, 200, -1.01),
        (2, 3, 0.67),
        (5, 0, None),
        (None, 1, None),
        (2**62, 2**61, 2.0),
    ]
    input_df = create_literal_df(
        spark, [row[:2] for row in expected], {"top": "bigint", "bottom": "bigint"}
    )
    assert_rows(
        input_df.select("*", rounded_ratio(F.col("top"), F.col("bottom"), 2)), expected
    )


def test_rank_matches_brute_force(spark):
    rng = Random(0)
    counts = [
        1,
        2,
        3,
        4,
        7,
        8,
        2**62,
        2**62,
        *(rng.randrange(1, 2 ** rng.randrange(1, 12)) for _ in range(300)),
    ]
    ranked_df = with_rank(
        create_literal_df(spark, enumerate(counts), {"id": "int", "n": "bigint"}),
        "n",
        "place",
    )
    expected = [
        (index, n, 1 + sum(other > n for other in counts))
        for index, n in enumerate(counts)
    ]
    assert ranked_df.collect() == sorted(expected, key=lambda row: row[2])


@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize(("aggregate", "brute_force"), [(F.sum, sum), (F.min, min)])
def test_running_aggregate_matches_brute_force_per_key(
    spark, aggregate, brute_force, backward
):
    rng = Random(0)
    records = [
        (
            index,
            rng.choice(["a", "a", "b", None]),
            NOW + timedelta(minutes=20 * rng.randrange(30)),
            value,
        )
        for index, value in enumerate(
            rng.choice([None, None, rng.randrange(100)]) for _ in range(200)
        )
    ]
    input_df = create_literal_df(
        spark,
        records,
        {"id": "int", "key": "string", "at": "timestamp_ntz", "value": "bigint"},
    )
    order_kwargs = {"time": "at", "ties": ["id"], "backward": backward}
    actual_df = with_running_aggregate(
        input_df, "so_far", aggregate, F.col("value"), keys=["key"], **order_kwargs
    )

    sorted_records = sorted(
        records, key=lambda row: (NOW - row[2] if backward else row[2] - NOW, row[0])
    )
    expected = []
    for position, row in enumerate(sorted_records):
        preceding_values = [
            value
            for _, key, _, value in sorted_records[:position]
            if key == row[1] and value is not None
        ]
        expected.append(
            (*row, brute_force(preceding_values) if preceding_values else None)
        )
    assert_rows(actual_df, expected)


def test_row_numbers_follow_sort_order_when_hot_key_spans_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    input_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, id % 7, 3) AS key", "xxhash64(id) AS value"
    )
    numbered_df = with_row_number(input_df, "number", "key", F.desc("value"))
    rows = sorted(
        numbered_df.withColumn("task", F.spark_partition_id()).collect(),
        key=lambda row: (row.key, -row.value),
    )
    assert [row.number for row in rows] == list(range(1, 30_001))
    assert len({row.task for row in rows if row.key == 3}) > 1
    assert with_row_number(input_df.filter("false"), "number", "key").isEmpty()

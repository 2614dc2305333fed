"""Ranking, top-k and running aggregates that avoid sorting a whole table or a hot key in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stewardlens.functions.frames import union_by_name
from stewardlens.functions.times import HOUR, time_bucket_index
from stewardlens.sources.scratch import materialize

MAX_TOP_K_TASKS = 8192


def preceding_rows_window(
    partition_by: Sequence[str], *order_by: Column | str
) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def newest(df: DataFrame, time: str, limit: int, ties: Sequence[str]) -> DataFrame:
    """Return the latest `limit` rows by descending `time`, breaking ties by `ties` (ascending, nulls last).

    Each task computes a local top-k, and a single task merges the results. Coalescing bounds the size of that
    merge regardless of the table's file count, without a shuffle.
    """
    return (
        df.coalesce(MAX_TOP_K_TASKS)
        .orderBy(F.desc(time), *map(F.asc_nulls_last, ties))
        .limit(limit)
    )


def with_rank(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add and sort by `rank_col`: 1 plus the number of rows with a greater `count_col` (a positive integer).

    Only the distinct counts are ranked. They are bucketed by bit length, and every row also counts toward an
    offset row in each lower bucket, so buckets can be ranked independently. Counts that sum to N have at most
    sqrt(2N) distinct values (1.5 million for a trillion events), which bounds the broadcast size.
    """
    bit_length = F.length(F.bin(count_col))
    frequencies = (
        df.select(count_col, F.explode(F.sequence(F.lit(1), bit_length)).alias("band"))
        .groupBy(
            "band",
            F.when(F.col("band") == bit_length, F.col(count_col)).alias(count_col),
        )
        .agg(F.count("*").alias("tally"))
    )
    preceding_count = F.sum("tally").over(
        preceding_rows_window(["band"], F.desc_nulls_first(count_col))
    )
    ranks = frequencies.select(
        count_col, (F.coalesce(preceding_count, F.lit(0)) + 1).alias(rank_col)
    )
    return (
        df.join(F.broadcast(ranks), count_col)
        .select(*df.columns, rank_col)
        .orderBy(rank_col, *df.columns)
    )


def with_row_number(df: DataFrame, name: str, *order_by: Column | str) -> DataFrame:
    """Add a global, 1-based row number as column `name`. Ties in `order_by` are broken arbitrarily.

    Each task sorts and numbers one range partition, regardless of skew in the leading sort columns. The
    partitions are materialized eagerly so that the numbering is stable after executor loss. Only one
    offset per shuffle partition is broadcast.
    """
    id_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed = materialize(df.orderBy(*order_by).withColumns(id_cols))
    partition_stats = indexed.groupBy("_range").agg(
        F.min("_place").alias("first"), F.count("*").alias("size")
    )
    preceding_count = F.coalesce(
        F.sum("size").over(preceding_rows_window([], "_range")), F.lit(0)
    )
    offsets = partition_stats.select(
        "_range", (preceding_count + 1 - F.col("first")).alias("_offset")
    )
    numbered = indexed.join(F.broadcast(offsets), "_range").withColumn(
        name, F.col("_place") + F.col("_offset")
    )
    return numbered.drop(*id_cols, "_offset")


def with_running_aggregate(
    df: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    time: str,
    ties: Sequence[Column | str] = (),
    backward: bool = False,
) -> DataFrame:
    """Add column `name` with the aggregate of `value` over preceding rows with the same keys (null if none).

    Rows are ordered by `time` (descending if `backward`), then by `ties`. `agg_func` must be able to merge its
    own partial results, like `F.sum`, `F.min` and `F.max`. The window is partitioned by key and hour to spread
    hot keys across tasks, and each partition starts with a carry-over row that aggregates all preceding hours.
    """
    direction = F.desc if backward else F.asc
    bucket_keys = [*keys, "_hour"]
    bucketed = df.withColumns(
        {
            "_hour": time_bucket_index(F.col(time), HOUR),
            "_value": value,
            "_head": F.lit(False),
        }
    )
    carry_over = (
        bucketed.groupBy(bucket_keys)
        .agg(agg_func("_value").alias("_value"))
        .withColumn(
            "_value",
            agg_func("_value").over(preceding_rows_window(keys, direction("_hour"))),
        )
        .filter(F.col("_value").isNotNull())
        .withColumn("_head", F.lit(True))
    )
    window = preceding_rows_window(bucket_keys, F.desc("_head"), direction(time), *ties)
    return (
        union_by_name(bucketed, carry_over)
        .withColumn(name, agg_func("_value").over(window))
        .filter(~F.col("_head"))
        .select(*df.columns, name)
    )

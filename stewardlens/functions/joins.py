"""Joins that keep tasks balanced when the join keys are skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Target number of rows per block, for each key and each side of a many-to-many join.
BLOCK_ROWS = 128
PAIRS_PER_TASK = 5_000_000


def skew_aware_join(
    df: DataFrame, other: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join like `df.join(other, keys, how)`, but let adaptive query execution (AQE) split hot keys across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream step relies on the
    join's partitioning. That fails when a side was just grouped by the join keys, or the result is grouped by
    them next. A redundant join key forces dedicated shuffles for the join. A small side is still broadcast.
    """
    left, right = (side.withColumn("_key_hash", F.hash(*keys)) for side in (df, other))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def blocked_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Perform a many-to-many inner join, distributing the output of each hot key across tasks.

    AQE sizes tasks by their input, so it misses keys with few input rows but high fan-out. For these keys, each
    side is split into blocks by row hash (so rows should be distinct), and each pair of blocks is joined
    separately. The output rows are counted eagerly to set an explicit partition count, which prevents
    Spark from coalescing the partitions again.
    """
    tagged = left.select(*keys, F.lit(True).alias("_left")).unionByName(
        right.select(*keys, F.lit(False).alias("_left"))
    )
    key_counts = tagged.groupBy(keys).agg(
        F.expr("count_if(_left) AS _row"), F.expr("count_if(NOT _left) AS _column")
    )
    num_pairs = key_counts.selectExpr("coalesce(sum(1D * _row * _column), 0)").first()[
        0
    ]
    num_partitions = max(
        left.sparkSession.sparkContext.defaultParallelism,
        int(num_pairs // PAIRS_PER_TASK),
    )
    hot_keys = key_counts.filter(
        f"least(_row, _column) > 0 AND greatest(_row, _column) > {BLOCK_ROWS}"
    )
    block_counts = hot_keys.select(
        *keys,
        *(
            F.ceil(F.col(axis) / BLOCK_ROWS).alias(f"{axis}s")
            for axis in ("_row", "_column")
        ),
    )

    def salt(df: DataFrame, hashed_axis: str, replicated_axis: str) -> DataFrame:
        with_block_counts = skew_aware_join(df, block_counts, keys, "left").fillna(
            {"_rows": 1, "_columns": 1}
        )
        return with_block_counts.select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), f"{hashed_axis}s").alias(hashed_axis),
            F.expr(f"explode(sequence(0, {replicated_axis}s - 1))").alias(
                replicated_axis
            ),
        ).repartition(num_partitions, *salted_keys)

    salted_keys = [*keys, "_row", "_column"]
    return (
        salt(left, "_row", "_column")
        .join(salt(right, "_column", "_row").hint("merge"), salted_keys)
        .drop(*salted_keys[-2:])
    )

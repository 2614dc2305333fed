"""Helpers for building and combining DataFrames."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for presentation. Call this only after all exact arithmetic is done."""
    decimal_cols = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: dict[str, str]
) -> DataFrame:
    """Create a small DataFrame from `rows` and a mapping of column names to SQL types.

    The rows are embedded as a literal in the query plan, so unlike `createDataFrame` this starts no Python workers.
    """
    rows_json = json.dumps(
        [dict(zip(schema, row, strict=True)) for row in rows], default=str
    )
    fields = ", ".join(f"`{name}`: {dtype}" for name, dtype in schema.items())
    parsed = F.from_json(
        F.lit(rows_json), f"array<struct<{fields}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))

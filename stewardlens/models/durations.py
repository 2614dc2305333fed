"""Predict query duration from workload features."""

from datetime import date
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.times import timestamp_literal
from stewardlens.models.linear import clip, fit_least_squares
from stewardlens.operators import workload
from stewardlens.sources.scratch import materialize

# Linear spline knots on log10(rows read), where the slope of the fit may change.
SPLINE_KNOTS = (1, 2, 3, 4, 5, 6)

# Shrinkage prior: a warehouse with this many training queries has its correction halved.
WAREHOUSE_PRIOR_QUERIES = 100

MAX_LOG_DURATION_MS = log(2**63)


def _build_workload_features() -> list[Column]:
    log_rows = F.log10(F.greatest("read_rows", F.lit(0)) + 1.0)
    source_count = F.greatest(F.size(F.array_distinct("source_tables")), F.lit(0))
    return [
        log_rows,
        *(F.greatest(log_rows - knot, F.lit(0.0)) for knot in SPLINE_KNOTS),
        F.isnull("read_rows"),
        F.log1p(source_count),
        source_count == 0,
        F.isnotnull("target_table"),
    ]


def query_slowdowns(query_history: DataFrame, split_date: date) -> DataFrame:
    """Return the expected duration and slowdown ratio of each finished query from `split_date` onward.

    Log duration is regressed on rows read, source count and whether a table is written, using earlier queries
    as training data. Each warehouse's median residual then corrects for its speed and for the effect of
    outliers on the fit. The result is empty if there is no training data.
    """
    queries = workload.finished(query_history).filter(F.col("total_duration_ms") > 0)
    train_df = queries.filter(F.col("start_time") < timestamp_literal(split_date))
    scoring_df = queries.filter(F.col("start_time") >= timestamp_literal(split_date))
    log_ms = F.log("total_duration_ms")
    if train_df.select("start_time").isEmpty():
        prediction = F.lit(0.0)
        scoring_df = scoring_df.limit(0)
    else:
        prediction = fit_least_squares(train_df, _build_workload_features(), log_ms)

    shrinkage_factor = F.count("*") / (F.count("*") + WAREHOUSE_PRIOR_QUERIES)
    # An exact median keeps a count per distinct value; rounding to two decimals limits these to a few thousand.
    residuals = train_df.select(
        "warehouse_id", (F.rint(100 * (log_ms - prediction)) / 100).alias("error")
    )
    corrections = materialize(
        residuals.groupBy("warehouse_id").agg(
            (shrinkage_factor * F.median("error")).alias("correction")
        )
    )
    expected_ms = F.exp(
        clip(
            prediction + F.coalesce("correction", F.lit(0.0)), 0.0, MAX_LOG_DURATION_MS
        )
    )
    return (
        scoring_df.join(corrections, "warehouse_id", "left")
        .select("statement_id", "total_duration_ms", expected_ms.alias("expected_ms"))
        .withColumn("slowdown", F.col("total_duration_ms") / F.col("expected_ms"))
    )

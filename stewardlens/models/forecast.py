"""Forecast compute consumption from a linear trend and weekly seasonality."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stewardlens.functions.times import DAY, as_utc
from stewardlens.operators import usage
from stewardlens.operators.usage import PRODUCT_COLUMN

# Two weeks give two observations per weekday, the minimum to separate the trend from the weekday effect.
MIN_HISTORY_DAYS = 14


def consumption_forecast(
    billing_usage: DataFrame, as_of: datetime, horizon_days: int = 14
) -> DataFrame:
    """Forecast each product's daily DBUs for `horizon_days` days, starting on the as-of date.

    The model is a linear regression with one slope and an intercept per weekday, fitted to the complete days
    since the product's first use. It has a closed form: the slope pools the covariances within weekdays,
    and each weekday's line passes through that weekday's means. All products are fitted in one aggregation.
    """
    today = as_utc(as_of).date()
    daily_usage = usage.aggregate_daily_product_usage(
        billing_usage.filter(F.col("usage_date") < today)
    )
    history = usage.fill_missing_dates(
        daily_usage, F.col("usage_date"), F.lit(today - DAY)
    ).select(
        PRODUCT_COLUMN,
        F.datediff("usage_date", F.lit(today)).alias("day"),
        F.col("total_dbus").cast("double").alias("units"),
    )
    product_window = Window.partitionBy(PRODUCT_COLUMN)
    weekday_stats = (
        history.groupBy(PRODUCT_COLUMN, F.pmod("day", 7).alias("weekday"))
        .agg(
            F.count("*").alias("days"),
            F.avg("day").alias("mean_day"),
            F.avg("units").alias("mean_units"),
            F.regr_sxy("units", "day").alias("covariation"),
            F.regr_sxx("units", "day").alias("variation"),
        )
        .withColumn("history_days", F.sum("days").over(product_window))
        .withColumn(
            "slope",
            F.try_divide(
                F.sum("covariation").over(product_window),
                F.sum("variation").over(product_window),
            ),
        )
    )
    prediction = F.col("mean_units") + F.col("slope") * (
        F.col("day") - F.col("mean_day")
    )
    return (
        weekday_stats.filter(
            (F.col("history_days") >= MIN_HISTORY_DAYS)
            & (F.col("weekday") < horizon_days)
        )
        .withColumn(
            "day", F.explode(F.sequence("weekday", F.lit(horizon_days - 1), F.lit(7)))
        )
        .select(
            PRODUCT_COLUMN,
            F.date_add(F.lit(today), "day").alias("forecast_date"),
            F.greatest(prediction, F.lit(0.0)).alias("forecast_dbus"),
            "history_days",
        )
    )

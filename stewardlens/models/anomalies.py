"""Detect anomalies in each user's daily activity relative to their own baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.numbers import total
from stewardlens.functions.windows import preceding_rows_window
from stewardlens.operators import events

# Prior standard deviation per signal, combined with the user's own so that a low-variance history does not
# make every small change look extreme. Volume is log-scaled; the other signals are fractions of events.
SIGNAL_SCALES = {
    "volume": 0.5,
    "new_hours": 0.2,
    "new_addresses": 0.25,
    "new_objects": 0.15,
    "refusals": 0.1,
}

# Pseudocount added to the denominator of the daily rates, so a single unusual event does not flag the day.
ORDINARY_EVENTS = 3

HOURS_PER_BLOCK = 3

# Minimum z-score for a signal to be reported as a reason.
REASON_THRESHOLD = 1.75


def compute_daily_signals(audit: DataFrame) -> DataFrame:
    """Compute `event_count`, log-scaled `volume` and the rates in `SIGNAL_SCALES` per user and day.

    A time-of-day block, address or object is new on the first day it appears in the user's events. Events are
    pre-aggregated by day, so window partitions hold at most one row per day of the log.
    """
    user_events = events.flatten(audit).filter(F.col("user_email").isNotNull())
    deduped_events = events.once(
        user_events,
        "user_email",
        "event_time",
        "source_ip_address",
        "object_accessed",
        "denied",
    )
    unpivoted = deduped_events.selectExpr(
        "user_email",
        "CAST(event_time AS date) AS activity_date",
        "denied",
        f"""stack(3, 'new_hours', string(hour(event_time) div {HOURS_PER_BLOCK}),
                     'new_addresses', source_ip_address,
                     'new_objects', object_accessed) AS (trait, value)""",
    )
    value_key = ["user_email", "trait", "value"]
    daily_counts = (
        unpivoted.filter(F.col("value").isNotNull())
        .groupBy(*value_key, "activity_date")
        .agg(F.count("*").alias("events"), F.count_if("denied").alias("denials"))
        .withColumn(
            "new",
            F.count("*").over(preceding_rows_window(value_key, "activity_date")) == 0,
        )
    )

    # Every event falls in exactly one time-of-day block, so those rows sum to the daily totals.
    is_hour_row = F.col("trait") == "new_hours"
    event_count = total(F.when(is_hour_row, F.col("events")))

    def compute_smoothed_rate(
        name: str, condition: Column, count_col: str = "events"
    ) -> Column:
        return (
            total(F.when(condition, F.col(count_col))) / (event_count + ORDINARY_EVENTS)
        ).alias(name)

    novelty_signals = ("new_hours", "new_addresses", "new_objects")
    return daily_counts.groupBy("user_email", "activity_date").agg(
        event_count.alias("event_count"),
        F.log1p(event_count).alias("volume"),
        *(
            compute_smoothed_rate(name, F.col("new") & (F.col("trait") == name))
            for name in novelty_signals
        ),
        compute_smoothed_rate("refusals", is_hour_row, "denials"),
    )


def detect_access_anomalies(
    audit: DataFrame, threshold: float = 4.0, min_history_days: int = 5
) -> DataFrame:
    """Score each user's active days against their earlier active days and flag anomalies.

    Each `<signal>_score` is a z-score floored at 0, and `anomaly_score` is the L2 norm of those scores. The
    baseline uses only earlier days, so a day's score is stable as the log grows. Days with fewer than
    `min_history_days` of history get a null score and are not flagged.
    """
    history_window = preceding_rows_window(["user_email"], "activity_date")
    daily_signals = compute_daily_signals(audit).withColumn(
        "history_days", F.count("*").over(history_window)
    )

    def compute_z_score(signal: str) -> Column:
        # Everything is new on a user's first day, so exclude that day from the novelty baselines.
        baseline = (
            F.when(F.col("history_days") > 0, F.col(signal))
            if signal.startswith("new_")
            else F.col(signal)
        )
        stddev = F.sqrt(
            F.var_pop(baseline).over(history_window) + SIGNAL_SCALES[signal] ** 2
        )
        z_score = F.greatest(
            (F.col(signal) - F.avg(baseline).over(history_window)) / stddev, F.lit(0.0)
        )
        return F.when(F.col("history_days") >= min_history_days, z_score).alias(
            f"{signal}_score"
        )

    scores = {signal: F.col(f"{signal}_score") for signal in SIGNAL_SCALES}
    reasons = F.concat_ws(
        ", ",
        *(
            F.when(score >= REASON_THRESHOLD, signal)
            for signal, score in scores.items()
        ),
    )
    return (
        daily_signals.select(
            "user_email",
            "activity_date",
            "event_count",
            "history_days",
            *map(compute_z_score, SIGNAL_SCALES),
        )
        .withColumn("anomaly_score", F.sqrt(sum(score**2 for score in scores.values())))
        .withColumn(
            "flagged", F.coalesce(F.col("anomaly_score") >= threshold, F.lit(False))
        )
        .withColumn("reasons", F.when(F.col("flagged"), reasons))
    )

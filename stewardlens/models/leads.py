"""Predict which sales leads will qualify."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.joins import skew_aware_join
from stewardlens.models.linear import fit_logistic
from stewardlens.sources.scratch import materialize

CATEGORICAL_FEATURES = ("band", "channel")

# Number of folds for out-of-fold target encoding, which prevents target leakage. Otherwise a rare category
# would appear to predict the same labels that its encoding was computed from.
FOLDS = 5


def _build_lead_features(leads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Deduplicate leads and build labels and features. Categories are wrapped in structs for null-safe joins."""
    return (
        leads.selectExpr(
            "lead_id", "campaign_id", "score", "stage = 'Qualified' AS qualified"
        )
        .distinct()
        .join(
            campaigns.select("campaign_id", "channel", "spend"), "campaign_id", "left"
        )
        .selectExpr(
            "lead_id",
            "campaign_id",
            "qualified",
            "struct(floor(score / 10)) AS band",
            "pmod(score, 10) - 4.5D AS within_band",
            "struct(channel) AS channel",
            "floor(log2(spend)) AS spend_class",
        )
    )


def _with_target_encoding(df: DataFrame, outcome_counts: DataFrame) -> DataFrame:
    """Add the smoothed, out-of-fold log-odds of qualifying for each categorical feature."""
    log_odds = F.expr(
        "ln((sum(IF(qualified, leads, 0)) + 1) / (sum(IF(qualified, 0, leads)) + 1))"
    )
    out_of_fold = outcome_counts.withColumn(
        "fold", F.expr(f"explode(array_remove(sequence(0, {FOLDS}), fold))")
    )
    for feature in CATEGORICAL_FEATURES:
        encodings = out_of_fold.groupBy(feature, "fold").agg(
            log_odds.alias(f"{feature}_odds")
        )
        df = skew_aware_join(df, encodings, [feature, "fold"], "left")
    global_log_odds = outcome_counts.agg(log_odds).first()[0]
    return df.fillna(
        global_log_odds or 0.0, [f"{feature}_odds" for feature in CATEGORICAL_FEATURES]
    )


def lead_qualification(
    leads: DataFrame, campaigns: DataFrame, split_date: date
) -> DataFrame:
    """Predict the qualification probability of leads created from `split_date` onward, training on earlier leads.

    The logistic regression uses the target-encoded score band and channel, the score within the band, and the
    campaign's spend. Training leads are pre-aggregated by feature combination, so the cost of fitting does
    not grow with the number of leads.
    """
    train_df = _build_lead_features(
        leads.filter((F.col("created_date") < split_date) & F.col("stage").isNotNull()),
        campaigns,
    )
    fold = F.pmod(F.hash("lead_id"), F.lit(FOLDS)).alias("fold")
    outcome_counts = materialize(
        train_df.groupBy(
            fold, *CATEGORICAL_FEATURES, "within_band", "spend_class", "qualified"
        ).agg(F.count("*").alias("leads"))
    )
    features = [
        *map(F.col, ("band_odds", "channel_odds", "within_band", "spend_class")),
        F.isnull("spend_class"),
    ]
    probability = fit_logistic(
        _with_target_encoding(outcome_counts, outcome_counts),
        features,
        F.col("qualified"),
        F.col("leads"),
    )

    scoring_df = _build_lead_features(
        leads.filter(F.col("created_date") >= split_date), campaigns
    ).withColumn("fold", F.lit(FOLDS))
    return _with_target_encoding(scoring_df, outcome_counts).select(
        "lead_id", "campaign_id", probability.alias("probability")
    )

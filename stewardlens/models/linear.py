"""Linear models fitted with MLlib and returned as plain column expressions, so scoring is a projection."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardlens.sources.scratch import temporary

# A small ridge penalty keeps coefficients finite under collinearity or perfect class separation.
RIDGE_PENALTY = 1e-4

# Log-odds are clipped to this magnitude to keep probabilities strictly between 0 and 1.
MAX_LOG_ODDS = 15.0


def clip(value: Column, low: float, high: float) -> Column:
    """Clip `value` to the range [`low`, `high`]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _to_numeric_features(features: Sequence[Column]) -> list[Column]:
    return [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]


def _build_training_df(
    df: DataFrame, features: list[Column], label: Column, weight: Column
) -> DataFrame:
    return df.select(
        array_to_vector(F.array(*features)).alias("features"),
        label.cast("double").alias("label"),
        weight.cast("double").alias("weight"),
    )


def _linear_predictor(model, features: list[Column]) -> Column:
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    return sum(
        (feature * coefficient for feature, coefficient in terms if coefficient),
        F.lit(model.intercept),
    )


def fit_least_squares(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit `label` in one pass over a non-empty `df` and return the prediction column. Null features become 0."""
    features = _to_numeric_features(features)
    model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(
        _build_training_df(df, features, label, F.lit(1))
    )
    return _linear_predictor(model, features)


def fit_logistic(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | None = None,
) -> Column:
    """Fit a logistic regression and return the probability that `label` is true. Null features become 0.

    One positive and one negative example with all-zero features act as a prior, so the fit also succeeds on
    empty or single-class input.
    """
    features = _to_numeric_features(features)
    prior_df = _build_training_df(
        df.sparkSession.range(2, numPartitions=1),
        [F.lit(0.0)] * len(features),
        F.col("id"),
        F.lit(1),
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-3
    )
    with temporary(
        _build_training_df(
            df, features, label, F.lit(1) if weight is None else weight
        ).union(prior_df)
    ) as train_df:
        model = estimator.fit(train_df)
    return 1 / (
        1
        + F.exp(-clip(_linear_predictor(model, features), -MAX_LOG_ODDS, MAX_LOG_ODDS))
    )

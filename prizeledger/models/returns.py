"""Predict which auditors will participate again within a year."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prizeledger.models.holdout import TEST_MONTHS, first_test_month
from prizeledger.session import materialize

# Lookback windows, in months, for the recent contest count features.
_LOOKBACK_MONTHS = (3, 6, 12, 24)


def predict_returning_handles(dated_awards: DataFrame) -> DataFrame:
    """Predict the return ``probability`` of each handle seen before the test period, alongside the ``returned`` label.

    A logistic regression is trained with a cutoff one year earlier, so that no test period data leaks
    into its features or labels.
    """
    monthly_activity = materialize(
        dated_awards.groupBy("handle_norm", "month_index").agg(
            F.count_distinct("contest").alias("contests"),
            F.sum("award_usd").alias("usd"),
        )
    )
    test_start = first_test_month(monthly_activity)
    train_df = materialize(
        _build_features_as_of(monthly_activity, test_start - TEST_MONTHS)
    )
    test_df = _build_features_as_of(monthly_activity, test_start)
    train_count, positive_count = train_df.agg(
        F.count("*"), F.count_if("returned")
    ).first()
    if 0 < positive_count < train_count:
        labelled_df = train_df.withColumn("label", F.col("returned").cast("double"))
        model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(labelled_df)
        test_df = test_df.withColumn("probability", _predicted_probability(model))
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        test_df = test_df.withColumn(
            "probability", F.lit((positive_count + 1) / (train_count + 2))
        )
    return test_df.select("handle_norm", "prior_contests", "returned", "probability")


def _predicted_probability(model: LogisticRegressionModel) -> Column:
    """Build a column expression for the model's predicted probability from ``features``.

    ``model.transform`` would send the training summary to the tasks, and with it the session, which cannot be
    serialized once any of its queries has observed metrics.
    """
    features = vector_to_array(F.col("features"))
    terms = [
        features[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _build_features_as_of(monthly_activity: DataFrame, cutoff: int) -> DataFrame:
    """Build each handle's features from the months before ``cutoff``, labelled by participation in the following year."""
    months_ago = F.lit(cutoff) - F.col("month_index")
    is_before_cutoff = months_ago > 0

    def sum_before_cutoff(col_name: str, lookback: int | None = None) -> Column:
        return F.sum(
            F.when(
                (
                    is_before_cutoff
                    if lookback is None
                    else months_ago.between(1, lookback)
                ),
                F.col(col_name),
            ).otherwise(0)
        )

    feature_exprs = [
        F.min(F.when(is_before_cutoff, months_ago)),
        F.max(F.when(is_before_cutoff, months_ago)),
        F.count_if(is_before_cutoff),
        sum_before_cutoff("contests"),
        *[sum_before_cutoff("contests", lookback) for lookback in _LOOKBACK_MONTHS],
        F.greatest(sum_before_cutoff("usd"), F.lit(0)),
    ]
    return (
        monthly_activity.groupBy("handle_norm")
        .agg(
            sum_before_cutoff("contests").alias("prior_contests"),
            F.bool_or(months_ago.between(1 - TEST_MONTHS, 0)).alias("returned"),
            F.array(*[F.log1p(expr.cast("double")) for expr in feature_exprs]).alias(
                "features"
            ),
        )
        .where(F.col("prior_contests") > 0)
        .withColumn("features", array_to_vector(F.col("features")))
    )

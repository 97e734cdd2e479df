"""Forecast the number of auditors in a contest from its announcement."""

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prizeledger.models.holdout import first_test_month
from prizeledger.operators.ledger import is_dated
from prizeledger.schemas import MONEY
from prizeledger.session import materialize

# Matches the first number in an announced amount and its optional k/m suffix.
_AMOUNT_PATTERN = r"(?i)(\d[\d,]*+(?:\.\d++)?)([km]\b)?"

_LEAGUE_SLOTS = 64


def forecast_turnout(valid_awards: DataFrame, contests: DataFrame) -> DataFrame:
    """Return the actual and predicted number of handles for each contest in the test period.

    A ridge regression is trained on earlier contests to predict log turnout from prize pool, duration and
    league. Missing numeric features are zero-filled and flagged with an indicator, so every contest gets a forecast.
    """
    turnouts = valid_awards.groupBy("contest").agg(
        F.count_distinct("handle_norm").alias("actual_handles")
    )
    duration_days = F.datediff("end_date", "start_date")
    numeric_features = {
        "pool": F.log1p(_parse_announced_usd(F.col("amount"))),
        "length": F.log1p(F.when(duration_days >= 0, duration_days)),
    }
    feature_exprs = {
        name: F.coalesce(value, F.lit(0.0)) for name, value in numeric_features.items()
    }
    feature_exprs |= {
        f"no_{name}": value.isNull().cast("double")
        for name, value in numeric_features.items()
    }
    contest_features = materialize(
        turnouts.join(contests.where(is_dated()), "contest")
        .withColumns(feature_exprs)
        .select(
            "contest",
            "actual_handles",
            "month_index",
            F.lower("league").alias("league"),
            *feature_exprs,
        )
    )
    hashed_df = FeatureHasher(
        inputCols=["league"], outputCol="leagues", numFeatures=_LEAGUE_SLOTS
    ).transform(contest_features)
    assembled_df = VectorAssembler(
        inputCols=[*feature_exprs, "leagues"], outputCol="features"
    ).transform(hashed_df)

    is_train = F.col("month_index") < first_test_month(contest_features)
    train_df = assembled_df.where(is_train).withColumn("label", F.log("actual_handles"))
    test_df = assembled_df.where(~is_train)
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        # The training set is empty or its label is constant, so there is nothing to fit.
        test_df = test_df.withColumn("prediction", F.lit(min_label or 0.0))
    else:
        test_df = (
            LinearRegression(regParam=0.01, solver="normal")
            .fit(train_df)
            .transform(test_df)
        )
    predicted_handles = F.exp(F.greatest("prediction", F.lit(0.0)))
    return test_df.select(
        "contest", "actual_handles", predicted_handles.alias("predicted_handles")
    )


def _parse_announced_usd(amount: Column) -> Column:
    """Parse the announced prize pool in USD. Unlike the stored prize pool, this handles ``$31.5k`` and ``900 USD``."""
    number = (
        F.replace(F.regexp_extract(amount, _AMOUNT_PATTERN, 1), F.lit(","))
        .try_cast(MONEY)
        .cast("double")
    )
    suffix = F.lower(F.regexp_extract(amount, _AMOUNT_PATTERN, 2))
    return F.when(
        amount.rlike(r"(?i)\$|USD"),
        number * F.when(suffix == "k", 1e3).when(suffix == "m", 1e6).otherwise(1),
    )

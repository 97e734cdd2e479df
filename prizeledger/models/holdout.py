"""Time-based train/test split for the forecasting models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEST_MONTHS = 12


def first_test_month(df: DataFrame, months: int = TEST_MONTHS) -> int:
    """Return the first ``month_index`` of the test period, which ends with the latest month in ``df``."""
    latest_month = df.agg(F.max("month_index")).first()[0]
    return (latest_month or 0) - months + 1

"""Output type conversion for query results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply this last, after all aggregation, rounding and ranking."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})

"""Join helpers that tolerate skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Bloom filter has a fixed size of 2**18 64-bit words, regardless of the number of keys.
_BLOOM_WORD_BITS = 18


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key, using null-safe equality.

    Spark broadcasts ``table`` if it is under the session's broadcast threshold. Otherwise both sides
    are shuffled, and adaptive query execution (AQE) splits skewed partitions. AQE skips this if an
    aggregate before or after the join shares the join's partitioning. Null-safe equality gives the
    join a distinct partitioning, so the skew join optimization can always apply.
    """
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches against ``keys_df``.

    Only a bitmap of the key hashes is broadcast, so ``key_col`` must have the same type in both DataFrames. Rows with
    equal keys end up in the same output. The false positive rate grows by about 6% per million distinct keys.
    """
    key_hash = F.xxhash64(key_col)
    word_index = F.shiftrightunsigned(key_hash, 64 - _BLOOM_WORD_BITS)
    bit_offset = (
        F.shiftrightunsigned(key_hash, 58 - _BLOOM_WORD_BITS).bitwiseAND(63).cast("int")
    )
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    bloom_df = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return rows.join(bloom_df, might_contain, "left_semi"), rows.join(
        bloom_df, might_contain, "left_anti"
    )


def with_global_aggregates(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to each row using a scalar subquery, avoiding a single-partition window.

    This scans ``rows`` twice; materialize it first if it is expensive to compute.
    """
    subquery = rows.agg(
        F.struct(*[value.alias(name) for name, value in aggregates.items()])
    ).scalar()
    return rows.withColumn("_overall", subquery).select(*rows.columns, "_overall.*")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

"""Row numbers, ranks and ids over tables and groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prizeledger.operators.joins import lookup
from prizeledger.session import materialize

SortOrder = Sequence[Column | str]

# The 64-bit key range is split into blocks of 2**14 values, which are grouped into two further levels of blocks.
# That leaves 17 bits for the top level, so no window partition in `add_running_total` exceeds 2**17 rows.
_BLOCK_BITS = (14, 16, 17)
_TOP_BITS = 17


def top(df: DataFrame, n: int, order: SortOrder) -> DataFrame:
    """Return the first ``n`` rows in ``order``, with their ``position``. Each task emits at most ``n`` rows."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    )


def top_n_per_group(
    df: DataFrame, n: int, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``position``.

    Spark pushes a constant limit of up to 1,000 on ``row_number`` below the shuffle, so a
    large group shuffles only ``n`` rows per input partition.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).where(F.col("position") <= n)


def add_positions(df: DataFrame, order: SortOrder, by: Sequence[str] = ()) -> DataFrame:
    """Add ``position``, the 1-based row number in ``order`` within each group, and ``group_size``.

    The rows are range-partitioned and sorted, so a large group spans many partitions. Each row's
    position is its index in its partition plus the group's row count in earlier partitions. The sort
    is materialized because Spark resamples the partition bounds on every evaluation.
    """
    sorted_df = materialize(
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*by)
    preceding_row_count = F.sum("_rows").over(group_window.orderBy("_part")) - F.col(
        "_rows"
    )
    partition_offsets = (
        sorted_df.groupBy(*by, "_part")
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(
            *by,
            "_part",
            (preceding_row_count + 1 - F.col("_first")).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    # Without groups there is one row per partition, so broadcast. With groups, let the materialized size decide.
    partition_offsets = (
        materialize(partition_offsets) if by else F.broadcast(partition_offsets)
    )
    return (
        lookup(sorted_df, partition_offsets, [*by, "_part"])
        .withColumn("position", F.col("_place") + F.col("_shift"))
        .drop("_part", "_place", "_shift")
    )


def ranks(
    df: DataFrame, value_col: str, id_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the group with a strictly greater ``value_col``.

    ``id_col`` breaks ties in the sort, which spreads a large set of tied rows over many tasks.
    """
    numbered_df = add_positions(df, [F.desc(value_col), id_col], by)
    value_ranks = numbered_df.groupBy(*by, value_col).agg(
        F.min("position").alias("rank")
    )
    return lookup(
        numbered_df.drop("position", "group_size"), value_ranks, [*by, value_col]
    )


def add_running_total(
    df: DataFrame,
    key: str,
    value: Column,
    name: str,
    by: Sequence[str] = (),
    spread: int = (1 << 64) - 1,
) -> DataFrame:
    """Add the cumulative sum of ``value``, ordered by an integer ``key`` that is unique within its group.

    Rows are summed within blocks of adjacent keys, and each block is offset by the total of
    the preceding blocks. The result is lazy and needs no sampling. It reads ``df`` twice, the
    second time only for the key and the value; materialize it first if it is expensive to compute.

    If the key range (maximum minus minimum) is known, pass it as ``spread`` to skip unneeded block levels.
    """
    num_levels = sum(
        spread >> (_TOP_BITS + sum(_BLOCK_BITS[:level])) > 0
        for level in range(len(_BLOCK_BITS))
    )
    return _blockwise_running_total(df, key, value, name, by, _BLOCK_BITS[:num_levels])


def add_dense_ids(
    df: DataFrame,
    key: str,
    by: Sequence[str] = (),
    name: str = "id",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of each group consecutively from 1, ordered by a unique integer ``key``.

    If ``df`` is expensive to compute, pass a materialized table of just its ``keys`` so it is read only once.
    """
    return _blockwise_running_total(df, key, F.lit(1), name, by, _BLOCK_BITS, keys)


def _blockwise_running_total(
    df: DataFrame,
    key: str,
    value: Column,
    name: str,
    by: Sequence[str],
    block_bits: Sequence[int],
    keys: DataFrame | None = None,
) -> DataFrame:
    def cumulative_sum(*partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(key)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window)

    if not block_bits:
        return df.withColumn(name, cumulative_sum(*by))
    block_col = f"_block{len(block_bits)}"
    # With a nullable block id, Spark would infer a different filter at each level and rescan the input for each.
    block_id = F.shiftright(F.coalesce(key, F.lit(0)), block_bits[0])
    df = df.withColumn(block_col, block_id)
    totals_input = keys.withColumn(block_col, block_id) if keys else df
    block_totals = totals_input.groupBy(*by, block_col).agg(
        F.sum(value).alias("_total")
    )
    block_offsets = _blockwise_running_total(
        block_totals, block_col, F.col("_total"), "_through", by, block_bits[1:]
    ).select(*by, block_col, (F.col("_through") - F.col("_total")).alias("_carried"))
    # The window has already partitioned the rows by block, so this join shuffles only the block offsets.
    return (
        df.withColumn(name, cumulative_sum(*by, block_col))
        .join(block_offsets.hint("merge"), [*by, block_col])
        .withColumn(name, F.col(name) + F.col("_carried"))
        .drop(block_col, "_carried")
    )

"""Uniform random shuffle into shards of exact sizes, using only DataFrame operations.

Rows are assigned to source partitions. A communication matrix specifies how many rows each partition sends to
each shard; it is sampled from the multivariate hypergeometric distribution that a uniform permutation would
induce. Each partition permutes its rows and splits them according to its row of the matrix, the rows
are exchanged, and each shard permutes the rows it receives (Gustedt, "Efficient sampling of random
permutations", 2008).

Partition assignment and all randomness are derived from hashes, so task retries are deterministic and
the result does not depend on how the input is split into files.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prizeledger.llm.columns import inclusive_range, let, uniform
from prizeledger.llm.tables import wrap_rows, prepare_join_side, unwrap_rows
from prizeledger.operators.ordering import add_positions
from prizeledger.session import materialize

# Number of matrix bisection levels between repartitions.
_LEVELS_PER_STAGE = 5

# By Hoeffding's bound, n draws deviate from their mean by over this multiple of sqrt(n) with probability below 1e-30.
_MAX_STDDEVS = 6

# A source partition is skewed if its row count exceeds the target by more than this factor.
_SKEW_FACTOR = 2


def assign_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
    rows_per_partition: int = 50_000,
    min_partitions: int = 512,
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous zero-based ``slot`` within it. Shard sizes differ by at most one.

    Every row gets a unique position, including duplicate rows and rows with null keys or text. With fewer
    rows than shards, the last shards are empty. Existing ``shard`` and ``slot`` columns are replaced.

    Rows are hashed to source partitions by the ``key`` columns. Skewed keys, such as null or the key of a
    heavily duplicated row, are redistributed in an extra pass. No task sorts an entire shard.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    num_rows = df.count()
    levels = (
        max(min_partitions, math.ceil(num_rows / rows_per_partition)) - 1
    ).bit_length()
    source_rows, source_sizes = assign_source_partitions(
        df, key, 1 << levels, _SKEW_FACTOR * rows_per_partition, seed
    )
    shard_sizes = [
        (num_rows + num_shards - 1 - shard) // num_shards for shard in range(num_shards)
    ]
    matrix = sample_communication_matrix(source_sizes, levels, shard_sizes, seed)
    boundaries = materialize(
        matrix.select("source", _prefix_sums(F.col("counts")).alias("cuts"))
    )

    def assign_destinations(positions: DataFrame) -> DataFrame:
        """Map each position (``place``) in a permuted source to a ``shard`` and a bucket of slots (``stretch``)."""
        shuffle_key = F.xxhash64(F.lit(seed), F.lit("mix"), "source", "place")
        bucket = F.pmod(shuffle_key, F.lit(math.ceil((1 << levels) / num_shards)))
        shard = _find_interval(F.col("place"), F.col("cuts"), num_shards)
        return positions.withColumns(
            {"shard": shard, "stretch": bucket, "redraw": shuffle_key}
        ).drop("cuts")

    # Destinations depend only on positions, so bucket sizes can be computed without rescanning the input.
    all_positions = boundaries.select(
        "*", F.explode(inclusive_range(0, F.col("cuts")[num_shards] - 1)).alias("place")
    )
    rows_before = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stretch")
    ) - F.col("count")
    bucket_offsets = (
        assign_destinations(all_positions)
        .groupBy("shard", "stretch")
        .count()
        .withColumn("first_slot", rows_before)
    )

    source_window = Window.partitionBy("source").orderBy("draw", _content_hash(df))
    bucket_window = Window.partitionBy("shard", "stretch").orderBy(
        "redraw", "source", "place"
    )
    permuted = source_rows.withColumn(
        "place", F.row_number().over(source_window).cast("long") - 1
    )
    sharded = (
        assign_destinations(permuted.join(boundaries, "source"))
        .withColumn("slot", F.row_number().over(bucket_window) - 1)
        .join(materialize(bucket_offsets), ["shard", "stretch"])
        .withColumn("slot", F.col("first_slot") + F.col("slot"))
    )
    return unwrap_rows(sharded, "shard", "slot")


def write_shards(sharded: DataFrame, location: str) -> None:
    """Write the output of :func:`assign_shards` partitioned by shard, with file names sorting in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(location)


def assign_source_partitions(
    df: DataFrame, key: Sequence[str], num_partitions: int, crowded_rows: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return each wrapped ``row`` with its hash (``draw``) and ``source`` partition, and the ``count`` per source.

    Rows are hashed by key. Rows in a source with more than ``crowded_rows`` rows are rehashed, salted with their
    content and their position in content order. Only identical rows can swap positions, so the result is deterministic.
    """
    source = F.pmod("draw", F.lit(num_partitions))
    source_rows = wrap_rows(
        df, draw=F.xxhash64(F.lit(seed), F.lit("deal"), *key)
    ).withColumn("source", source)
    source_sizes = materialize(source_rows.groupBy("source").count())
    skewed_sources = source_sizes.where(F.col("count") > crowded_rows).select("source")
    if skewed_sources.isEmpty():
        return source_rows, source_sizes

    skewed_sources = prepare_join_side(skewed_sources)
    # Materialize the generated ids before shuffling on them, since a task retry could produce different ones.
    skewed_rows = materialize(
        source_rows.join(skewed_sources, "source", "left_semi").select(
            "row",
            F.xxhash64("draw", _content_hash(df)).alias("draw"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    salted_rows = add_positions(skewed_rows, ["draw", "serial"]).select(
        "row", F.xxhash64("draw", "position").alias("draw")
    )
    source_rows = source_rows.join(skewed_sources, "source", "left_anti").unionByName(
        salted_rows.withColumn("source", source)
    )
    return source_rows, source_rows.groupBy("source").count()


def sample_communication_matrix(
    source_sizes: DataFrame, levels: int, shard_sizes: Sequence[int], seed: int
) -> DataFrame:
    """Sample ``counts``, the number of rows sent to each shard, for each ``source`` from 0 to ``2 ** levels - 1``.

    ``source_sizes`` has ``source`` and ``count``. The range of sources is bisected down to single sources, and each
    step splits the per-shard counts between the two halves with one multivariate hypergeometric sample.
    """
    all_sources = source_sizes.sparkSession.range(1 << levels).toDF("source")
    sizes_by_source = F.sort_array(
        F.collect_list(F.struct("source", F.coalesce("count", F.lit(0)).alias("count")))
    )
    spans = all_sources.join(source_sizes, "source", "left").agg(
        F.min("source").alias("source"),
        sizes_by_source["count"].alias("sizes"),
        F.lit(list(shard_sizes)).cast("array<long>").alias("counts"),
    )
    source = F.col("source")
    counts = F.col("counts")
    half = F.shiftright(F.size("sizes"), 1)
    lower_sizes = F.slice("sizes", 1, half)
    upper_sizes = F.slice("sizes", half + 1, half)

    def make_span(*fields: Column) -> Column:
        return F.struct(
            *[field.alias(name) for field, name in zip(fields, spans.columns)]
        )

    halves = let(
        _sample_multivariate_hypergeometric(
            counts, _array_sum(lower_sizes), F.xxhash64(F.lit(seed), source, half)
        ),
        lambda sample: F.array(
            make_span(source, lower_sizes, sample),
            make_span(
                source + half,
                upper_sizes,
                F.zip_with(counts, sample, lambda a, b: a - b),
            ),
        ),
    )
    for level in range(levels):
        if level and level % _LEVELS_PER_STAGE == 0:
            spans = spans.repartition(1 << level, "source")
        spans = spans.select(F.inline(halves))
    return spans.select("source", "counts")


def sample_hypergeometric(
    successes: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement from ``total`` items with ``successes``.

    Uses the Gumbel-max trick: iterate over the outcomes, update the log-probability by the ratio of consecutive
    terms, and take the argmax after adding Gumbel noise. This avoids factorials and normalization.
    """
    mean = draws.cast("double") * successes / F.greatest(total, F.lit(1))
    max_deviation = _MAX_STDDEVS * F.sqrt(F.least(draws, successes))
    lower_bound = F.greatest(
        F.lit(0), draws + successes - total, F.floor(mean - max_deviation)
    )
    upper_bound = F.least(draws, successes, F.ceil(mean + max_deviation))

    def make_state(log_weight: Column, best: Column) -> Column:
        return F.struct(log_weight.alias("log_weight"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return F.struct(score.alias("height"), outcome.alias("outcome"))

    def step(acc: Column, k: Column) -> Column:
        ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (total - successes - draws + k + 1)
        )
        noisy_score = acc["log_weight"] - F.log(-F.log(uniform(seed, k)))
        return make_state(
            acc["log_weight"] + F.log(ratio),
            F.greatest(acc["best"], make_candidate(noisy_score, k)),
        )

    initial = make_state(F.lit(0.0), make_candidate(F.lit(-math.inf), lower_bound))
    return F.aggregate(F.sequence(lower_bound, upper_bound), initial, step)["best"][
        "outcome"
    ]


def _sample_multivariate_hypergeometric(
    counts: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of ``draws`` items come from each group in ``counts``, with one conditional draw per group."""

    def make_state(
        remaining_total: Column, remaining_draws: Column, samples: Column
    ) -> Column:
        return F.struct(
            remaining_total.alias("total"),
            remaining_draws.alias("wanted"),
            samples.alias("taken"),
        )

    def step(acc: Column, count: Column) -> Column:
        return let(
            sample_hypergeometric(
                count,
                acc["total"],
                acc["wanted"],
                F.xxhash64(seed, F.size(acc["taken"])),
            ),
            lambda sample: make_state(
                acc["total"] - count,
                acc["wanted"] - sample,
                F.array_append(acc["taken"], sample),
            ),
        )

    return F.aggregate(
        counts,
        make_state(_array_sum(counts), draws, F.array().cast("array<long>")),
        step,
    )["taken"]


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _prefix_sums(values: Column) -> Column:
    initial = F.array(F.lit(0).cast("long"))
    return F.aggregate(
        values, initial, lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x)
    )


def _find_interval(position: Column, boundaries: Column, num_intervals: int) -> Column:
    """Binary search for the last index at which ``boundaries`` is at most ``position``."""

    def step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundaries, index + stride) <= position, index + stride
        ).otherwise(index)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(num_intervals.bit_length()))]),
        F.lit(0),
        step,
    )


def _content_hash(df: DataFrame) -> Column:
    """Hash a wrapped row to break ties on its key. Maps and variants are cast to string, as Spark cannot hash them."""
    fields = [
        (
            F.col("row")[name].cast("string")
            if "map<" in dtype or "variant" in dtype
            else F.col("row")[name]
        )
        for name, dtype in df.dtypes
    ]
    return F.xxhash64(*fields, *[field.isNull() for field in fields])

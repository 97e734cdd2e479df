"""Exact nearest neighbour search, pruned by segment statistics at several resolutions.

When two vectors are split into the same segments, their squared distance is at least the sum over segments of
length * ((difference of means) ** 2 + (difference of standard deviations) ** 2), and finer segments give
a tighter bound (Hwang, Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding",
2012). Since 2 * inner product = sum of squared norms - squared distance, the same statistics give an upper
bound on the inner product. A pair is pruned at the first resolution that shows it cannot beat the query's
current k-th best. Only pairs that pass the finest resolution are scored exactly.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prizeledger.operators.ordering import top_n_per_group
from prizeledger.session import materialize

METRICS = ("inner_product", "squared_distance")

# Ratio of candidate block size to query bundle size.
_BUNDLES_PER_BLOCK = 64

# Number of queries and candidates compared at a time within a task.
_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 1024

# Number of candidates used to seed the threshold of a query that has none. All candidates are still scanned.
_SEED_CANDIDATES = 4096

# Bounds are widened by this fraction of the squared norms, which far exceeds their floating-point error.
_BOUND_TOLERANCE = 1e-9
_INT64_MAX = np.iinfo(np.int64).max


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or contains a null, NaN or infinity."""
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    metric: str = "inner_product",
    exclude_self: bool = True,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return up to ``k`` nearest candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Candidates are ranked by highest inner product or lowest
    squared distance, with ties broken by smaller ``vec_id``. With ``exclude_self``, a query never matches its own id.

    Rows with a null id, vector or component are dropped. Duplicate ids are resolved by keeping the smallest vector.
    Shorter vectors are zero-padded. Scores are clamped to the 64-bit range. Other columns are ignored.
    If either input is empty, so is the result.

    Candidates are hash-partitioned into blocks of about ``block_values`` components, materialized once as one row
    per block. Queries are sent to each block in bundles that stream through the task; nothing is broadcast. Each
    bundle searches one block first, then uses each query's ``k``-th best merit as its threshold for all other blocks.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive, and the metric one of {METRICS}.")
    by_distance = metric == "squared_distance"
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    candidate_blocks, num_blocks = _materialize_vector_blocks(candidates, block_values)
    # With fewer blocks than cores, replicate each block across several tasks.
    num_replicas = math.ceil(parallelism / num_blocks)
    query_bundles, _ = _materialize_vector_blocks(
        queries, math.ceil(block_values / _BUNDLES_PER_BLOCK), at_least=parallelism
    )
    candidate_blocks = candidate_blocks.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
    query_bundles = query_bundles.selectExpr(
        "block AS bundle",
        f"int(block DIV {num_blocks} % {num_replicas}) AS share",
        "rows",
    )
    first_block = F.col("bundle") % num_blocks

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block = searcher = None
        for batch in batches:
            for block, bundle, rows in zip(
                batch["block"].to_pylist(), batch["bundle"], batch["rows"]
            ):
                vectors = pa.Table.from_struct_array(rows.values)
                if not bundle.is_valid:
                    current_block = block
                    searcher = BlockSearch(vectors, k, by_distance, exclude_self)
                elif block == current_block:
                    yield from searcher.best(vectors).to_batches()

    def search_blocks(routed_bundles: DataFrame) -> DataFrame:
        # Partitions are small but compute-heavy, so adaptive query execution must not coalesce them by size.
        task_id = F.col("block") * num_replicas + F.col("share")
        partitioned = candidate_blocks.unionByName(
            routed_bundles, True
        ).repartitionById(min(num_blocks * num_replicas, 16 * parallelism), task_id)
        return partitioned.sortWithinPartitions(task_id, "bundle").mapInArrow(
            search_partition, "query_id long, vec_id long, merit long"
        )

    matches = search_blocks(query_bundles.withColumn("block", first_block))
    if num_blocks > 1:
        matches = materialize(matches)
        other_blocks = F.explode(
            F.array_remove(F.sequence(F.lit(0), F.lit(num_blocks - 1)), first_block)
        )
        matches = matches.union(
            search_blocks(
                _with_thresholds(query_bundles, matches, k).withColumn(
                    "block", other_blocks
                )
            )
        )
    score = -F.col("merit") if by_distance else F.col("merit")
    return top_n_per_group(
        matches, k, ["query_id"], [F.desc("merit"), "vec_id"]
    ).select(
        "query_id", F.col("position").alias("rank"), "vec_id", score.alias("score")
    )


def _materialize_vector_blocks(
    vectors: DataFrame, block_values: int, at_least: int = 1
) -> tuple[DataFrame, int]:
    """Materialize the valid vectors as one ``rows`` array per ``block``, and return them with the block count."""
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    valid_vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).where(is_valid)
    num_blocks = max(
        at_least,
        math.ceil(
            (valid_vectors.agg(F.sum(F.size("vector") + 1)).first()[0] or 0)
            / block_values
        ),
    )
    row = F.struct("vec_id", "vector", F.lit(None).cast("long").alias("threshold"))
    grouped = valid_vectors.groupBy(
        F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int").alias("block")
    )
    return materialize(grouped.agg(F.collect_list(row).alias("rows"))), num_blocks


def _with_thresholds(query_bundles: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Set each query's ``threshold`` to its ``k``-th best merit, or null if it has fewer than ``k`` matches."""
    thresholds = (
        matches.groupBy("query_id")
        .agg(F.when(F.count("*") == k, F.min("merit")))
        .toDF("vec_id", "threshold")
    )
    queries = (
        query_bundles.select("bundle", "share", F.inline("rows"))
        .drop("threshold")
        .join(thresholds, "vec_id", "left")
    )
    row = F.struct("vec_id", "vector", "threshold")
    return queries.groupBy("bundle", "share").agg(F.collect_list(row).alias("rows"))


@dataclass(frozen=True)
class Block:
    """Vectors sorted by id, with their squared norms and their segment statistics from coarse to fine.

    For a query, ``to_beat`` is the merit that a candidate must exceed.
    """

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    to_beat: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table, width: int) -> "Block":
        """Build a block from ``vec_id``, ``vector`` (zero-padded to ``width``) and an optional ``threshold``."""
        vectors = np.zeros((len(rows), width), np.int64)
        lengths = pc.list_value_length(rows["vector"]).to_numpy()
        vectors[np.arange(width) < lengths[:, None]] = pc.list_flatten(
            rows["vector"]
        ).to_numpy()
        order = np.lexsort([*vectors.T[::-1], rows["vec_id"].to_numpy()])
        ids, first_indices = np.unique(
            rows["vec_id"].to_numpy()[order], return_index=True
        )
        vectors = vectors[order[first_indices]]
        float_vectors = vectors.astype(float)
        lengths = {
            max(2, math.ceil(width / 4**level)) for level in range(width.bit_length())
        }
        levels = [
            segment_statistics(float_vectors, length)
            for length in sorted(lengths, reverse=True)
        ]
        # Subtract 1 because a candidate that equals the threshold can still win the tie-break on id.
        thresholds = (
            rows["threshold"]
            if "threshold" in rows.column_names
            else pa.nulls(len(rows), pa.int64())
        )
        exclusive_thresholds = (
            thresholds.fill_null(-_INT64_MAX).to_numpy()[order[first_indices]] - 1
        )
        return cls(
            ids,
            vectors,
            (float_vectors * float_vectors).sum(axis=1),
            exclusive_thresholds,
            levels,
        )

    def __getitem__(self, rows: slice) -> "Block":
        levels = [level[rows] for level in self.levels]
        return Block(
            self.ids[rows],
            self.vectors[rows],
            self.norms[rows],
            self.to_beat[rows],
            levels,
        )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return per-segment means and standard deviations, scaled so that distances between them are the lower bounds."""
    starts = np.arange(0, vectors.shape[1], length)
    sizes = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    squared_deviations = np.add.reduceat(
        (vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack([means * np.sqrt(sizes), np.sqrt(squared_deviations)])


class BlockSearch:
    """Searches one block of candidates, reusing its precomputed statistics across queries."""

    def __init__(
        self, candidate_rows: pa.Table, k: int, by_distance: bool, exclude_self: bool
    ):
        self._offered = candidate_rows
        self._options = (k, by_distance, exclude_self)
        self._candidates = Block.of(candidate_rows, _max_dimension(candidate_rows))

    def best(self, query_rows: pa.Table) -> pa.Table:
        """Return the top ``k`` candidates per query by ``merit``: the inner product or negated squared distance."""
        if _max_dimension(query_rows) > self._candidates.vectors.shape[1]:
            self._candidates = Block.of(self._offered, _max_dimension(query_rows))
        queries = Block.of(query_rows, self._candidates.vectors.shape[1])
        batches = [
            queries[start : start + _QUERY_BATCH_SIZE]
            for start in range(0, len(queries.ids), _QUERY_BATCH_SIZE)
        ]
        matches = np.hstack(
            [
                _scan_candidates(batch, self._candidates, *self._options)
                for batch in batches
            ]
        )
        return pa.table(dict(zip(("query_id", "vec_id", "merit"), matches)))


def _max_dimension(rows: pa.Table) -> int:
    return max(1, pc.max(pc.list_value_length(rows["vector"])).as_py())


def prune_by_bounds(
    queries: Block, candidates: Block, thresholds: np.ndarray, by_distance: bool
) -> np.ndarray:
    """Return a mask of the pairs whose upper bound on merit reaches the query's threshold at every resolution."""
    norm_sums = queries.norms[:, None] + candidates.norms
    # Maximum squared distance at which a pair still reaches the threshold.
    max_distance = (
        -thresholds[:, None] if by_distance else norm_sums - 2 * thresholds[:, None]
    ) + _BOUND_TOLERANCE * norm_sums
    # The statistics preserve norms, so their squared distance is `norm_sums` minus twice their inner product.
    min_product = (norm_sums - max_distance) / 2
    mask = np.ones(norm_sums.shape, bool)
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        if np.count_nonzero(mask) * query_stats.shape[1] > mask.size:
            # While many pairs remain, a dense matrix product is cheaper than gathering them by index.
            mask &= query_stats @ candidate_stats.T >= min_product
        else:
            rows, columns = np.nonzero(mask)
            mask[rows, columns] = (
                np.einsum("ij,ij->i", query_stats[rows], candidate_stats[columns])
                >= min_product[rows, columns]
            )
    return mask


def _scan_candidates(
    queries: Block, candidates: Block, k: int, by_distance: bool, exclude_self: bool
) -> np.ndarray:
    """Scan the candidates in batches for each query's top ``k``, raising the thresholds after each batch."""
    top_k = np.empty((3, 0), np.int64)
    thresholds = queries.to_beat.copy()
    if thresholds.min() < -_INT64_MAX and len(candidates.ids) > 2 * k:
        seed_candidates = candidates[: max(_SEED_CANDIDATES, 2 * k)]
        thresholds = np.maximum(
            thresholds,
            _compute_initial_thresholds(
                queries, seed_candidates, k + exclude_self, by_distance
            )
            - 1,
        )
    for start in range(0, len(candidates.ids), _CANDIDATE_BATCH_SIZE):
        batch = candidates[start : start + _CANDIDATE_BATCH_SIZE]
        mask = prune_by_bounds(
            queries,
            batch,
            np.where(thresholds < -_INT64_MAX, -np.inf, thresholds),
            by_distance,
        )
        if exclude_self:
            mask &= queries.ids[:, None] != batch.ids
        rows, columns = np.nonzero(mask)
        merits = _exact_merits(queries, batch, rows, columns, by_distance)
        # The comparison is strict because later candidates have larger ids and lose ties.
        top_k = np.hstack(
            [
                top_k,
                np.stack([rows, batch.ids[columns], merits])[
                    :, merits > thresholds[rows]
                ],
            ]
        )
        top_k = top_k[:, np.lexsort([top_k[1], -top_k[2], top_k[0]])]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
        thresholds[top_k[0, ranks == k]] = top_k[2, ranks == k]
        top_k = top_k[:, ranks <= k]
    return np.stack([queries.ids[top_k[0]], top_k[1], top_k[2]])


def _compute_initial_thresholds(
    queries: Block, candidates: Block, count: int, by_distance: bool
) -> np.ndarray:
    """Return a merit per query that at least ``count`` candidates reach, by scoring those with the best bounds."""
    bounds = (
        2 * queries.levels[-1] @ candidates.levels[-1].T
        - by_distance * candidates.norms
    )
    num_scored = min(4 * count, len(candidates.ids))
    columns = np.argpartition(-bounds, num_scored - 1, axis=1)[:, :num_scored].ravel()
    merits = _exact_merits(
        queries,
        candidates,
        np.repeat(np.arange(len(bounds)), num_scored),
        columns,
        by_distance,
    )
    return np.sort(merits.reshape(-1, num_scored), axis=1)[:, -count]


def _exact_merits(
    queries: Block,
    strip: Block,
    rows: np.ndarray,
    columns: np.ndarray,
    by_distance: bool,
) -> np.ndarray:
    def score_pairs(pairs: slice | np.ndarray, dtype: type) -> np.ndarray:
        left = queries.vectors[rows[pairs]].astype(dtype, copy=False)
        right = strip.vectors[columns[pairs]].astype(dtype, copy=False)
        return (
            -((left - right) ** 2).sum(axis=1)
            if by_distance
            else (left * right).sum(axis=1)
        )

    merits = np.empty(len(rows), np.int64)
    may_overflow = queries.norms[rows] + strip.norms[columns] > _INT64_MAX / 4
    for start in range(0, len(rows), _CANDIDATE_BATCH_SIZE):
        pairs = slice(start, start + _CANDIDATE_BATCH_SIZE)
        merits[pairs] = score_pairs(
            pairs, object if may_overflow[pairs].any() else np.int64
        ).clip(-_INT64_MAX, _INT64_MAX)
    return merits

"""Find the edges between leaves of a star that comparison with its centre did not resolve.

Only a leaf outside its star's largest component (flagged as ``stray``) can add an edge. Three steps reduce the number
of comparisons without losing any edge:

1. Filter out leaves with too many unique shingles, and merge stars that have nearly the same leaves.
2. Compare the remaining leaves in tiles (pairs of blocks), using parity bitmaps at most 1/16 the size of their shingle
   sets. Bits differ only where shingles do, so the bitmaps give an upper bound on the overlap of two sets (Sandes,
   Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins with bitwise operations", 2020).
3. Join the full shingle sets only to the leaves that pass the bitmap filter, and return a spanning forest per tile.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prizeledger.llm.minhash import alike
from prizeledger.operators.joins import lookup
from prizeledger.session import materialize

# Approximate number of shingles per block. A tile holds two blocks of leaves.
BLOCK_SHINGLES = 200_000

# Added to each leaf's shingle count when sizing blocks, to bound the number of leaves per block.
_LEAF_OVERHEAD = 100

# A star is merged into another that contains at least this fraction of its leaves.
_STAR_MERGE_THRESHOLD = 0.9

_TILE_KEY = ["centre", "low", "high"]


def link_similar_leaves(
    leaves: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return edges ``(a, b)`` between the components (``label``) of similar leaves within each star."""
    split_stars = (
        leaves.groupBy("centre")
        .agg((F.min("label") < F.max("label")).alias("divided"))
        .where("divided")
    )
    leaves = materialize(lookup(leaves, split_stars, "centre", "left_semi"))
    leaf_sets = shingle_sets.toDF("leaf", "shingles")
    isolated_leaves = _find_isolated_leaves(
        leaf_sets.join(leaves, "leaf", "left_semi"), min_percent
    )
    leaves = materialize(
        _merge_stars(materialize(leaves.join(isolated_leaves, "leaf", "left_anti")))
    )

    def filter_tile(tile: pa.Table) -> pa.Table:
        return tile.filter(_link_candidate_mask(tile, min_percent)).drop_columns(
            ["block", "size", "bitmap"]
        )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _tile_links(tile, min_percent)

    tiles = _assign_tiles(
        leaves, _with_bitmaps(leaf_sets.join(leaves, "leaf", "left_semi"))
    )
    candidates = tiles.groupBy(*_TILE_KEY).applyInArrow(
        filter_tile, tiles.drop("block", "size", "bitmap").schema
    )
    return (
        candidates.join(leaf_sets, "leaf")
        .groupBy(*_TILE_KEY)
        .applyInArrow(find_edges, "a long, b long")
    )


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which a bit is set if an odd number of shingles map to it.

    The length is a power of two, with two to four bits per shingle and a minimum of 64.
    """
    n_bits = max(64, 1 << (2 * len(shingles)).bit_length())
    return np.packbits(np.bincount(shingles % n_bits, minlength=n_bits) % 2).tobytes()


def _find_isolated_leaves(leaf_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the leaves with too many unique shingles to be similar to any other leaf.

    This prunes, in linear time, the large stars caused by a widely quoted passage.
    """
    return (
        leaf_sets.select(
            "leaf",
            F.size("shingles").cast("long").alias("size"),
            F.explode("shingles").alias("shingle"),
        )
        .groupBy("shingle")
        .agg(
            F.min("leaf").alias("leaf"),
            F.min("size").alias("size"),
            F.count("*").alias("holders"),
        )
        .where("holders = 1")
        .groupBy("leaf", "size")
        .count()
        .where(100 * (F.col("size") - F.col("count")) < min_percent * F.col("size"))
        .select("leaf")
    )


def _merge_stars(leaves: DataFrame) -> DataFrame:
    """Reassign each whole star to the smallest centre of nearly all its leaves, so they are compared only once."""
    min_centres = leaves.groupBy("leaf").agg(F.min("centre").alias("home"))
    merges = (
        leaves.join(min_centres, "leaf")
        .groupBy("centre", "home")
        .count()
        .groupBy("centre")
        .agg(
            F.when(
                F.max("count") >= _STAR_MERGE_THRESHOLD * F.sum("count"),
                F.max_by("home", "count"),
            ).alias("home")
        )
    )
    return (
        lookup(leaves, merges, "centre")
        .withColumn("centre", F.coalesce("home", "centre"))
        .drop("home")
        .distinct()
    )


def _with_bitmaps(leaf_sets: DataFrame) -> DataFrame:
    def compute_bitmaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bitmaps = pa.array(
                [parity_bitmap(row.values.to_numpy()) for row in batch["shingles"]],
                pa.binary(),
            )
            yield pa.record_batch(
                {
                    "leaf": batch["leaf"],
                    "size": batch["shingles"].value_lengths(),
                    "bitmap": bitmaps,
                }
            )

    return leaf_sets.mapInArrow(compute_bitmaps, "leaf long, size int, bitmap binary")


def _assign_tiles(leaves: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Assign each leaf to a ``block`` and replicate it to every tile (``low``, ``high``) that includes that block."""
    total_weight = F.sum("weight")
    max_weight = F.max("weight")
    layouts = (
        leaves.groupBy("centre", "label")
        .agg(F.sum(F.col("n_shingles") + _LEAF_OVERHEAD).alias("weight"))
        .groupBy("centre")
        .agg(
            F.max_by("label", F.struct("weight", "label")).alias("main_label"),
            F.ceil((total_weight - max_weight) / BLOCK_SHINGLES).alias("stray_blocks"),
            F.ceil(max_weight / BLOCK_SHINGLES).alias("main_blocks"),
        )
        .where("stray_blocks > 0")
    )
    # Stray blocks are numbered first and paired with every block. Two blocks of the main component are never paired.
    is_stray = F.col("label") != F.col("main_label")
    n_stray = F.col("stray_blocks")
    n_main = F.col("main_blocks")
    block = F.when(is_stray, F.pmod(F.xxhash64("leaf"), n_stray)).otherwise(
        n_stray + F.pmod(F.xxhash64("leaf"), n_main)
    )
    paired = F.sequence(
        F.lit(0), F.when(is_stray, n_stray + n_main).otherwise(n_stray) - 1
    )
    return (
        lookup(leaves, layouts, "centre")
        .join(bitmaps, "leaf")
        .select(
            "centre",
            *bitmaps.columns,
            "label",
            is_stray.alias("stray"),
            block.alias("block"),
            F.explode(paired),
        )
        .withColumns(
            {"low": F.least("block", "col"), "high": F.greatest("block", "col")}
        )
        .drop("col")
    )


def _link_candidate_mask(tile: pa.Table, min_percent: int) -> np.ndarray:
    """Return a mask of leaves that pass the bitmap filter against a leaf of another component in the paired block."""
    blocks, labels, sizes = (
        tile[name].to_numpy().astype(np.int64) for name in ("block", "label", "size")
    )
    paired_blocks = tile["low"][0].as_py() + tile["high"][0].as_py() - blocks
    bitmaps = [
        np.frombuffer(bitmap, np.uint64) for bitmap in tile["bitmap"].to_pylist()
    ]
    widths = np.array(list(map(len, bitmaps)))
    is_candidate = np.zeros(len(tile), bool)
    for width, block in set(zip(widths.tolist(), paired_blocks.tolist())):
        # XOR-folding a longer bitmap gives the bitmap that its set would have at this width.
        others = np.flatnonzero((blocks == block) & (widths >= width))
        folded = [
            np.bitwise_xor.reduce(bitmaps[other].reshape(-1, width)) for other in others
        ]
        folded = np.array(folded, np.uint64).reshape(-1, width)
        for leaf in np.flatnonzero((paired_blocks == block) & (widths == width)):
            size_sums = sizes[others] + sizes[leaf]
            hamming = np.bitwise_count(folded ^ bitmaps[leaf]).sum(1, np.int64)
            matches = others[
                alike((size_sums - hamming) // 2, size_sums, min_percent)
                & (labels[others] != labels[leaf])
            ]
            is_candidate[matches] = True
            is_candidate[leaf] |= len(matches) > 0
    return is_candidate


def _tile_links(tile: pa.Table, min_percent: int) -> pa.Table:
    """Compare each ``stray`` leaf with all leaves in the tile and return a spanning forest of matching components."""
    shingle_sets = tile["shingles"].combine_chunks()
    offsets = (
        shingle_sets.offsets.to_numpy().astype(np.int64)
        - shingle_sets.offsets[0].as_py()
    )
    distinct_shingles, shingle_ids = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True
    )
    sizes = np.diff(offsets)
    labels = tile["label"].to_numpy().copy()
    edges = []
    for leaf in np.flatnonzero(tile["stray"].to_numpy()):
        in_leaf = np.zeros(len(distinct_shingles), bool)
        in_leaf[shingle_ids[offsets[leaf] : offsets[leaf + 1]]] = True
        overlaps = np.add.reduceat(in_leaf[shingle_ids], offsets[:-1], dtype=np.int64)
        min_label, *other_labels = np.unique(
            labels[alike(overlaps, sizes + sizes[leaf], min_percent)]
        ).tolist()
        edges += [{"a": label, "b": min_label} for label in other_labels]
        labels[np.isin(labels, other_labels)] = min_label
    return pa.Table.from_pylist(edges, pa.schema({"a": pa.int64(), "b": pa.int64()}))

"""Cluster near-duplicate documents using MinHash LSH buckets and star-shaped candidate edges.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket becomes a star graph: the document with the smallest id is the centre, and every other one is a leaf
   with one edge to it. A document thus adds at most one edge per band, however large its buckets are.
3. Candidate edges are verified on the full shingle sets, and the verified edges give connected components.
4. Two leaves can be similar even if neither is similar to the centre. So when a star's leaves span several
   components, each leaf outside the largest becomes a centre in turn (see :mod:`strays`).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prizeledger.llm.components import map_to_components, find_connected_components
from prizeledger.llm.minhash import MinHash, alike
from prizeledger.llm.strays import link_similar_leaves
from prizeledger.llm.tables import wrap_rows, prepare_join_side, unwrap_rows
from prizeledger.operators.joins import lookup
from prizeledger.session import materialize


def near_duplicates(
    docs: DataFrame, min_percent: int = 75, scheme: MinHash = MinHash()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs`` (``doc_id``, ``text``).

    Words are split on ASCII whitespace, with A-Z lowercased. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least ``min_percent``. ``component_id`` is the smallest ``doc_id`` in the
    connected component, and that document is ``kept``. There are no false positives, and a link is missed only if
    its two documents share no bucket. For a lower threshold, configure ``scheme`` with more or shorter bands.

    A null or blank text has no shingles and no links. A row with a null ``doc_id`` has no links either: it is
    kept, with a null component. Duplicate rows each get the same result, texts are never truncated, and
    empty input yields an empty result. Other columns are ignored.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100.")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = materialize(scheme.sketches(texts))
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    representatives = (
        sketches.where(is_eligible)
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("original"), F.first("buckets").alias("buckets"))
    )

    star_edges = materialize(build_star_edges(representatives))
    candidate_ids = star_edges.select(
        F.explode(F.array("centre", "leaf")).alias("doc_id")
    ).distinct()
    shingle_sets = materialize(
        scheme.sets(
            texts.join(
                prepare_join_side(candidate_ids), "doc_id", "left_semi"
            ).distinct()
        )
    )
    components = find_connected_components(
        _verify_candidate_pairs(star_edges, shingle_sets, min_percent)
    )
    labelled_leaves = map_to_components(
        star_edges.withColumn("label", F.col("leaf")), "label", components
    )
    merged_components = find_connected_components(
        link_similar_leaves(labelled_leaves, shingle_sets, min_percent)
    )

    assignments = lookup(
        sketches, representatives.select("digest", "original"), "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.when(is_eligible, F.col("original"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
    )
    assignments = map_to_components(
        map_to_components(assignments, "component_id", components),
        "component_id",
        merged_components,
    )
    return assignments.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = 75, scheme: MinHash = MinHash()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`near_duplicates` keeps, with all columns and one row per non-null id."""
    duplicate_ids = materialize(
        near_duplicates(docs, min_percent, scheme)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
        .where("doc_id IS NOT NULL AND (rows > 1 OR NOT kept)")
    )
    rows = wrap_rows(docs, doc_id=F.col("doc_id"))
    deduplicated = rows.join(
        prepare_join_side(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    retained_duplicate_ids = duplicate_ids.where("kept")
    if not retained_duplicate_ids.isEmpty():
        deduplicated = deduplicated.unionByName(
            rows.join(retained_duplicate_ids, "doc_id", "left_semi").dropDuplicates(
                ["doc_id"]
            )
        )
    return unwrap_rows(deduplicated)


def build_star_edges(representatives: DataFrame) -> DataFrame:
    """Return the distinct edges from each ``leaf`` to the ``centre`` of each of its buckets, with its shingle count."""
    bucket_members = representatives.select(
        F.col("original").alias("leaf"),
        "n_shingles",
        F.explode("buckets").alias("bucket"),
    )
    centres = (
        bucket_members.groupBy("bucket")
        .agg(F.min("leaf").alias("centre"), F.count("*").alias("members"))
        .where("members > 1")
    )
    return (
        lookup(bucket_members, centres, "bucket")
        .where("leaf != centre")
        .select("centre", "leaf", "n_shingles")
        .distinct()
    )


def _verify_candidate_pairs(
    star_edges: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    pairs = lookup(
        star_edges.join(shingle_sets.toDF("leaf", "leaf_set"), "leaf"),
        shingle_sets.toDF("centre", "centre_set"),
        "centre",
    )
    intersection_size = F.size(F.array_intersect("leaf_set", "centre_set")).cast("long")
    is_similar = alike(
        intersection_size,
        F.size("leaf_set").cast("long") + F.size("centre_set"),
        min_percent,
    )
    return pairs.where(is_similar).select(
        F.col("leaf").alias("a"), F.col("centre").alias("b")
    )

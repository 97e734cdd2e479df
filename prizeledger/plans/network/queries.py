"""Queries on the graph of handles that report the same issues."""

from pyspark.sql import DataFrame, SparkSession

from prizeledger.operators import network
from prizeledger.operators.overlaps import FinderGraph
from prizeledger.sources.tables import read_awards


def _load_finder_graph(spark: SparkSession, data_dir: str) -> FinderGraph:
    return FinderGraph.from_awards(read_awards(spark, data_dir))


def co_finder_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of handles with at least three issues in common."""
    return network.find_co_finder_pairs(_load_finder_graph(spark, data_dir))


def similar_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of handles with near-identical issue sets, as candidate duplicate accounts."""
    return network.find_similar_handles(_load_finder_graph(spark, data_dir))


def co_finder_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely teams: connected components of handles with heavily overlapping reports."""
    return network.find_co_finder_groups(_load_finder_graph(spark, data_dir))


def handle_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each handle's centrality in the graph of shared issues."""
    return network.compute_handle_centrality(_load_finder_graph(spark, data_dir))

"""Queries that suggest and analyse links using abstract similarity or graph structure, without a classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.operators import graph, similarity
from pairscore.queries.text import prepared_papers
from pairscore.sources.tables import Tables


def similar_paper_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of papers whose abstracts have a cosine similarity of at least 0.97."""
    return similarity.similar_pairs(prepared_papers(Tables(spark, folder)))


def nearest_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each paper's ten approximate nearest neighbours by abstract similarity, as candidate citations."""
    return similarity.nearest_neighbours(prepared_papers(Tables(spark, folder)))


def pair_graph_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each candidate pair's degree and common-neighbour features from the training citations."""
    tables = Tables(spark, folder)
    return graph.compute_neighbour_features(
        tables.read("test_pairs"),
        tables.read("train_pairs").filter(F.col("label") == 1),
    )


def two_hop_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find potentially missing citations: pairs linked by a two-hop citation path but no direct citation."""
    return graph.find_two_hop_candidates(Tables(spark, folder).read("citation_edges"))


def citation_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each paper's citation counts and PageRank, a prior for being cited."""
    return graph.compute_pagerank(Tables(spark, folder).read("citation_edges"))


def citation_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the weakly connected components of the citation graph."""
    return graph.connected_components(Tables(spark, folder).read("citation_edges"))

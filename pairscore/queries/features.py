"""Queries that compute features for pairs of papers and build training and test examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.functions import vectors
from pairscore.operators import audits, features, pairs
from pairscore.operators.text import TEXT_FIELDS, clean_papers
from pairscore.plans.preparation import Examples, store_examples
from pairscore.queries.text import cleaned_papers, prepared_papers
from pairscore.sources.scratch import materialize, new_scratch_path
from pairscore.sources.tables import PAIR_KEY, Tables


def attach_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Join each labeled pair to the preprocessed attributes of its citing and cited papers."""
    tables = Tables(spark, folder)
    papers = prepared_papers(tables).select(
        "id",
        "year",
        F.concat_ws(" ", "title_tokens").alias("title"),
        "authors",
        "journal",
        F.concat_ws(" ", "abstract_tokens").alias("abstract"),
        vectors.value_sum("tf_idf").alias("weight_sum"),
    )
    materialized = materialize(papers, "papers", compression="zstd")
    return pairs.attach_endpoints(
        tables.read("train_pairs"),
        materialized.drop("weight_sum"),
        materialized,
        texts=TEXT_FIELDS,
    )


def label_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Label each candidate pair 1 if it is a ground-truth citation, otherwise 0."""
    tables = Tables(spark, folder)
    return pairs.label_candidates(
        tables.read("test_pairs"), tables.read("citation_edges")
    )


def binarize_label(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each training label to 1.0 for a citation and 0.0 for any other number."""
    return pairs.binarize_label(Tables(spark, folder).read("train_pairs"))


def common_title_words(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cleaned title tokens shared by the papers in each labeled pair, including duplicates."""
    tables = Tables(spark, folder)
    return _compare(tables, cleaned_papers(tables), "common_title_words")


def common_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Count the author names shared by the papers in each labeled pair, using exact string matching."""
    tables = Tables(spark, folder)
    return _compare(tables, clean_papers(tables.read("papers")), "common_authors")


def common_abstract_words(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cleaned abstract tokens shared by the papers in each labeled pair, including duplicates."""
    tables = Tables(spark, folder)
    return _compare(tables, cleaned_papers(tables), "common_abstract_words")


def year_gap_and_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each labeled pair's year difference (null if unknown) and same-journal flag."""
    tables = Tables(spark, folder)
    return _compare(
        tables, clean_papers(tables.read("papers")), "year_difference", "same_journal"
    )


def training_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 0/1 label and the five pair features for each labeled pair whose papers have valid years."""
    tables = Tables(spark, folder)
    return features.build_examples(
        tables.read("train_pairs"), features.profile_papers(cleaned_papers(tables))
    )


def test_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the five pair features for the candidate pairs, labeled from the ground-truth citations."""
    profiles = features.profile_papers(cleaned_papers(Tables(spark, folder)))
    return features.build_examples(
        label_candidates(spark, folder), profiles, thin=False
    )


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the training and test examples and summarize each 10,005-dimensional feature vector."""
    vector_col = "features"
    index_weighted_values = F.zip_with(
        vectors.slots(vector_col),
        vectors.values(vector_col),
        lambda index, value: (index + 1) * value,
    )
    return materialize_examples(Tables(spark, folder)).both.select(
        "example_set",
        *PAIR_KEY,
        "label",
        F.size(F.array_remove(vectors.values(vector_col), 0.0)).alias("nonzero_slots"),
        vectors.value_sum(vector_col).alias("value_sum"),
        vectors.array_sum(index_weighted_values).alias("slot_weighted_sum"),
    )


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well each pair feature alone separates positive from negative training examples."""
    return audits.profile_features(
        training_examples(spark, folder), list(features.PAIR_FEATURES)
    )


def pair_text_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cosine similarity of the abstract TF-IDF vectors for each labeled pair."""
    tables = Tables(spark, folder)
    return features.text_cosine(tables.read("train_pairs"), prepared_papers(tables))


def materialize_examples(tables: Tables) -> Examples:
    """Write the stored graph's training and test examples to a new table."""
    train_test_pairs = features.build_train_test_examples(
        *map(tables.read, ("train_pairs", "test_pairs", "citation_edges"))
    )
    return store_examples(
        tables.read_texts("papers"),
        train_test_pairs,
        tables.stop_words(),
        new_scratch_path(tables.spark, "examples"),
    )


def _compare(tables: Tables, papers: DataFrame, *feature_names: str) -> DataFrame:
    return features.compare_papers(
        tables.read("train_pairs").select(*PAIR_KEY),
        features.profile_papers(papers, feature_names),
    )

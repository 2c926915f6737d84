"""Queries that extract author names, tokens and TF-IDF weights from the stored papers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.functions import vectors
from pairscore.operators import sampling, text
from pairscore.operators.text import TextWeights
from pairscore.plans.preparation import store_prepared_papers
from pairscore.sources.lines import parse_papers
from pairscore.sources.scratch import new_scratch_path
from pairscore.sources.tables import PAPER_COLUMNS, Tables

_TOKEN_OUTPUT_EXPRS = (
    "id",
    "concat_ws(' ', title_tokens) AS title_tokens",
    "size(title_tokens) AS title_count",
    "concat_ws(' ', abstract_tokens) AS abstract_tokens",
    "size(abstract_tokens) AS abstract_count",
)


def sample_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible 10% random sample of the papers for cheaper runs."""
    return sampling.sample_parquet_rows(Tables(spark, folder).read("papers"))


def fill_missing_text(spark: SparkSession, folder: str) -> DataFrame:
    """Replace null titles, authors, journals and abstracts with empty strings."""
    return text.fill_missing_text(Tables(spark, folder).read("papers"))


def split_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each paper's comma-separated author field into one row per entry, numbered from 1."""
    authors = text.clean_papers(Tables(spark, folder).read("papers")).select(
        "id", F.posexplode_outer("author_names")
    )
    return authors.select(
        "id", (F.col("pos") + 1).alias("author_no"), F.col("col").alias("author")
    )


def tokenize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the space-joined lowercase tokens and token count of each title and abstract."""
    return text.clean_papers(Tables(spark, folder).read_texts("papers")).selectExpr(
        *_TOKEN_OUTPUT_EXPRS
    )


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the space-joined tokens and token count of each title and abstract after stop word removal."""
    return cleaned_papers(Tables(spark, folder)).selectExpr(*_TOKEN_OUTPUT_EXPRS)


def hashed_term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the term frequencies of each cleaned abstract over 10,000 hash buckets."""
    counts = text.explode_vector(
        text.with_term_frequencies(cleaned_papers(Tables(spark, folder))), "tf"
    )
    return counts.select("id", "bucket", F.col("value").cast("int").alias("tf"))


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inverse document frequency and hash collision statistics of each bucket."""
    tables = Tables(spark, folder)
    papers, weights = fitted_weights(tables)
    collisions = text.bucket_collision_stats(
        text.clean_papers(papers, weights.stop_words)
    )
    buckets = weights.table(spark).select("bucket", "df", "idf")
    return buckets.join(collisions, "bucket", "left").fillna(
        0, ["occurrences", "distinct_tokens"]
    )


def tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each abstract's TF-IDF weight per bucket, with IDF fitted on all papers."""
    return _explode_tf_idf(prepared_papers(Tables(spark, folder)))


def prepare_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Preprocess all papers once, store them with the fitted weights, and return summary statistics per row."""
    tables = Tables(spark, folder)
    prepared = store_prepared_papers(
        tables.read_texts("papers"),
        tables.stop_words(),
        new_scratch_path(spark, "prepared"),
    )
    return prepared.select(
        *PAPER_COLUMNS,
        F.size("author_names").alias("author_count"),
        F.size("title_tokens").alias("title_count"),
        F.size("abstract_tokens").alias("abstract_count"),
        F.size(vectors.values("tf_idf")).alias("bucket_count"),
        vectors.value_sum("tf_idf").alias("weight_sum"),
    )


def weigh_new_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stored papers' saved IDF weights to delivered abstracts, for compatibility with existing models."""
    tables = Tables(spark, folder)
    weights_path = new_scratch_path(spark, "weights")
    fitted_weights(tables)[1].save(spark, weights_path)
    return _explode_tf_idf(
        TextWeights.load(spark, weights_path).transform(
            parse_papers(tables.read_texts("paper_lines"))
        )
    )


def cleaned_papers(tables: Tables) -> DataFrame:
    """Return the stored papers with author lists and cleaned tokens."""
    return text.clean_papers(tables.read_texts("papers"), tables.stop_words())


def fitted_weights(tables: Tables) -> tuple[DataFrame, TextWeights]:
    """Return the stored papers and the IDF weights fitted on them."""
    papers = tables.read_texts("papers")
    return papers, TextWeights.fit(papers, tables.stop_words())


def prepared_papers(tables: Tables) -> DataFrame:
    """Fit IDF weights on the stored papers and return the cleaned papers with their TF-IDF vectors."""
    papers, weights = fitted_weights(tables)
    return weights.transform(papers)


def _explode_tf_idf(prepared: DataFrame) -> DataFrame:
    return text.explode_vector(prepared, "tf_idf").withColumnRenamed("value", "weight")

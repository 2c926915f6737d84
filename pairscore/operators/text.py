"""Text preprocessing: extract author lists, tokens and TF-IDF vectors from raw papers."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct, HashingTF, StopWordsRemover
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.functions import text, vectors

BUCKETS = 10_000
TEXT_FIELDS = ("title", "authors", "journal", "abstract")

# Sentinel bucket added to every paper, so that the same aggregation also counts the papers.
ALL_PAPERS_BUCKET = -1


def english_stop_words() -> tuple[str, ...]:
    """Return Spark's default English stop words."""
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def fill_missing_text(papers: DataFrame) -> DataFrame:
    """Replace a null title, author list, journal or abstract with an empty string. The year is left unchanged."""
    return papers.fillna("", list(TEXT_FIELDS))


def clean_papers(papers: DataFrame, stop_words: Sequence[str] = ()) -> DataFrame:
    """Fill missing text and add the arrays ``author_names``, ``title_tokens`` and ``abstract_tokens``.

    Stop words are removed; token order and duplicates are preserved. Missing text yields a single
    empty element, so two papers that both lack a field have that element in common.
    """
    return fill_missing_text(papers).withColumns(
        {
            "author_names": text.author_names("authors"),
            "title_tokens": text.tokens("title", stop_words),
            "abstract_tokens": text.tokens("abstract", stop_words),
        }
    )


def with_term_frequencies(
    cleaned_papers: DataFrame, buckets: int = BUCKETS
) -> DataFrame:
    """Add ``tf``, a sparse vector of ``abstract_tokens`` counts per hash bucket."""
    return HashingTF(
        inputCol="abstract_tokens", outputCol="tf", numFeatures=buckets
    ).transform(cleaned_papers)


def document_frequencies(
    papers_with_tf: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the papers (``df``) in each non-empty ``bucket`` and in ``ALL_PAPERS_BUCKET``. Supports streaming input."""
    bucket = F.explode(F.concat(F.array(F.lit(ALL_PAPERS_BUCKET)), vectors.slots("tf")))
    return (
        papers_with_tf.select(*group_cols, bucket.alias("bucket"))
        .groupBy(*group_cols, "bucket")
        .agg(F.count("*").alias("df"))
    )


def bucket_collision_stats(
    cleaned_papers: DataFrame, buckets: int = BUCKETS
) -> DataFrame:
    """Summarise hash collisions per non-empty bucket: ``occurrences``, ``distinct_tokens`` and ``top_token``."""
    # With a plain explode, Spark would add a filter on the array's size and tokenize every paper twice.
    tokens = cleaned_papers.selectExpr(
        "explode_outer(abstract_tokens) AS token"
    ).filter("token IS NOT NULL")
    vocabulary = tokens.groupBy("token").count()
    hashed = with_term_frequencies(
        vocabulary.withColumn("abstract_tokens", F.array("token")), buckets
    )
    return hashed.groupBy(vectors.slots("tf")[0].alias("bucket")).agg(
        F.sum("count").alias("occurrences"),
        F.count("*").alias("distinct_tokens"),
        F.min(F.struct(-F.col("count"), "token"))["token"].alias("top_token"),
    )


def explode_vector(papers: DataFrame, vector_col: str) -> DataFrame:
    """Explode each paper's vector into one row of ``id``, ``bucket`` and ``value`` per stored entry."""
    return papers.select("id", F.inline(vectors.entries(vector_col))).toDF(
        "id", "bucket", "value"
    )


@dataclass(frozen=True, eq=False)
class TextWeights:
    """A fitted TF-IDF model for abstracts: the stop words and the document frequency of each bucket.

    Its size depends on the number of buckets, not the number of papers.
    """

    stop_words: tuple[str, ...]
    paper_rows: int
    df: np.ndarray

    @classmethod
    def fit(
        cls, papers: DataFrame, stop_words: Sequence[str], buckets: int = BUCKETS
    ) -> "TextWeights":
        """Fit document frequencies on all rows, including duplicates and rows without an id."""
        return cls.fit_counted(
            with_term_frequencies(clean_papers(papers, stop_words), buckets), stop_words
        )

    @classmethod
    def fit_counted(
        cls, papers_with_tf: DataFrame, stop_words: Sequence[str]
    ) -> "TextWeights":
        """Fit on papers that already have a ``tf`` column."""
        return cls.from_frequencies(
            document_frequencies(papers_with_tf),
            stop_words,
            vectors.width(papers_with_tf, "tf"),
        )

    @classmethod
    def from_frequencies(
        cls, frequencies: DataFrame, stop_words: Sequence[str], buckets: int
    ) -> "TextWeights":
        """Build the model by collecting the result of ``document_frequencies`` (at most ``buckets + 1`` rows)."""
        table = frequencies.toArrow()
        bucket_ids = table["bucket"].to_numpy()
        counts = table["df"].to_numpy()
        is_term_bucket = bucket_ids != ALL_PAPERS_BUCKET
        doc_freqs = np.zeros(buckets, dtype=np.int64)
        doc_freqs[bucket_ids[is_term_bucket]] = counts[is_term_bucket]
        return cls(tuple(stop_words), int(counts[~is_term_bucket].sum()), doc_freqs)

    @classmethod
    def from_table(cls, weights: DataFrame, stop_words: Sequence[str]) -> "TextWeights":
        """Rebuild the model from the output of ``table``."""
        table = weights.toArrow().sort_by("bucket")
        return cls(
            tuple(stop_words), table["paper_rows"][0].as_py(), table["df"].to_numpy()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextWeights":
        """Load a model written by ``save``."""
        stop_words = (
            spark.read.schema("word string")
            .parquet(f"{path}/stop_words")
            .toArrow()["word"]
            .to_pylist()
        )
        return cls.from_table(spark.read.parquet(f"{path}/buckets"), stop_words)

    @property
    def buckets(self) -> int:
        """The number of hash buckets, which is also the vector size."""
        return len(self.df)

    @property
    def idf(self) -> np.ndarray:
        """The smoothed inverse document frequency of each bucket."""
        return np.log((self.paper_rows + 1) / (self.df + 1))

    def transform(self, papers: DataFrame) -> DataFrame:
        """Apply ``clean_papers`` to raw papers and add ``tf_idf``, the abstract's unnormalised TF-IDF vector."""
        return self.weigh(
            with_term_frequencies(clean_papers(papers, self.stop_words), self.buckets)
        )

    def weigh(self, term_frequencies: DataFrame, suffix: str = "") -> DataFrame:
        """Apply the IDF weights, replacing the column ``tf{suffix}`` with ``tf_idf{suffix}``."""
        tf_col = f"tf{suffix}"
        tf_idf_col = f"tf_idf{suffix}"
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf), inputCol=tf_col, outputCol=tf_idf_col
        )
        return scaler.transform(term_frequencies).drop(tf_col)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row of ``bucket``, ``df``, ``paper_rows`` and ``idf`` per bucket, including empty buckets."""
        columns = {
            "bucket": np.arange(self.buckets, dtype=np.int32),
            "df": self.df,
            "paper_rows": np.full(self.buckets, self.paper_rows, dtype=np.int64),
            "idf": self.idf,
        }
        return spark.createDataFrame(pa.table(columns))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights and the stop words as two small Parquet tables in a new directory."""
        self.table(spark).coalesce(1).write.parquet(f"{path}/buckets")
        words = pa.table({"word": pa.array(self.stop_words, pa.string())})
        spark.createDataFrame(words).coalesce(1).write.parquet(f"{path}/stop_words")

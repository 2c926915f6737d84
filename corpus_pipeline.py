"""Turn raw documents into training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage. Every stage
except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.llm.jaccard_join import drop_near_duplicates
from pairscore.llm.mixing import apply_mix
from pairscore.llm.quality_rules import apply_quality_rules
from pairscore.llm.queries import read_table, plan_standard_mix, pack_standard_sequences
from pairscore.llm.secret_scan import SecretScanner
from pairscore.sources.scratch import materialize
from pairscore.sources.tables import repartition_small_scan


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass every quality rule. Null and empty texts fail as too short; duplicates share one outcome."""
    return (
        apply_quality_rules(docs.select("text", F.struct("*").alias("row")))
        .filter("kept")
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, at 80% Jaccard similarity of five-word shingles.

    Rows with the same id count as one document, null ids are dropped, and all documents without words are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder and update ``n_chars`` where the text changed. All rows are kept."""
    wrapped_df = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    redacted_df = SecretScanner.for_corpus(docs).redact(wrapped_df, path="source")
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.expr("if(size(secrets) > 0, length(text), row.n_chars)")
        )
    return redacted_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix, emitting each document 0 to 2 times. Null counts as a separate source."""
    return apply_mix(docs, plan_standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of token ``ids`` with power-of-two lengths."""
    return pack_standard_sequences(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, repartition_small_scan(docs), sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new Parquet table, which gets a partition per sequence length"
    )
    args = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), args.tables).write.partitionBy(
        "length"
    ).parquet(args.output)


if __name__ == "__main__":
    main()

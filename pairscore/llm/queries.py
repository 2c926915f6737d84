"""Predefined queries over a directory containing the Parquet tables ``documents``, ``labels`` and ``pages``."""

import os
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.llm.html_extraction import extract_main_text
from pairscore.llm.jaccard_join import link_documents
from pairscore.llm.mixing import plan_mix
from pairscore.llm.packing import pack_documents
from pairscore.llm.quality_classifier import QualityClassifier
from pairscore.llm.quality_rules import apply_quality_rules
from pairscore.llm.secret_scan import SecretScanner
from pairscore.llm.substring_dedup import remove_repeated_passages
from pairscore.llm.words import split_into_words
from pairscore.sources.tables import repartition_small_scan

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it across all cores if it consists of only a few small files."""
    return repartition_small_scan(read_table(spark, data_dir, table_name))


def plan_standard_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix of 150% of all words, cycling source weights through 3, 1, 2 and using each document at most twice."""
    return plan_mix(
        documents,
        lambda sources: list(islice(cycle((3, 1, 2)), len(sources))),
        total_share=1.5,
        max_repeats=2,
    )


def pack_standard_sequences(documents: DataFrame) -> DataFrame:
    """Build sequences of up to 2,048 byte-level BPE token ids, using the tokenizer in ``TOKENIZER_DIR``.

    Each sequence contains a single piece of one document, so ``offset`` is always 0.
    """
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    sequences = pack_documents(
        documents, tokenizer_path, END_OF_DOCUMENT_ID, max_length=2048
    )
    piece_columns = (
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
    )
    return sequences.selectExpr(
        *piece_columns, "sequence_id", "0L AS offset", "batch", "ids"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count, at 85% Jaccard similarity of four-word shingles."""
    return link_documents(read_texts(spark, data_dir), shingle_words=4, min_percent=85)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its host's boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document, with its source's size and target."""
    plan = plan_standard_mix(read_texts(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(read_texts(spark, data_dir), min_words=50)
    digest = F.sha2(F.array_join(split_into_words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def redacted_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with credentials redacted, along with their original spans and the candidate count."""
    documents = read_texts(spark, data_dir).select("doc_id", "text", "source")
    redacted = SecretScanner.for_corpus(documents).redact(documents, path="source")
    return redacted.selectExpr(
        "doc_id",
        "n_candidates",
        "bigint(size(secrets)) AS n_secrets",
        "secrets",
        "text",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it fails the length or repetition rule, and the overall result."""
    evaluated = apply_quality_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["length", "repeated_words"])
    ).alias("base_failed")
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, base_failed, "kept", "failed_rules"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with a 20% holdout and return each document's quality probability and prediction at a 0.3 threshold."""
    documents = read_texts(spark, data_dir).select("doc_id", "text")
    is_held_out = "crc32(string(doc_id)) % 5 = 0"
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(f"NOT {is_held_out}")
        .selectExpr("doc_id", "quality AS label")
    )
    scored = QualityClassifier.fit(documents, labels).transform(documents)
    return scored.selectExpr(
        "doc_id",
        f"{is_held_out} AS held_out",
        "score",
        "int(score >= 0.3D) AS predicted",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the standard sequences, with a checksum of its token ids."""
    return pack_standard_sequences(read_texts(spark, data_dir)).drop("ids")

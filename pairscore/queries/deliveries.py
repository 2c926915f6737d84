"""Queries that read, validate and merge a delivery of raw lines, and audit the stored graph."""

from pyspark.sql import DataFrame, SparkSession

from pairscore.operators import audits
from pairscore.plans import deliveries
from pairscore.sources import lines
from pairscore.sources.scratch import new_scratch_path
from pairscore.sources.tables import Tables

PAIR_FORMATS = {
    "train_lines": lines.LABELED_PAIRS,
    "test_lines": lines.CANDIDATE_PAIRS,
    "citation_lines": lines.TRUTH_EDGES,
}


def read_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the delivered paper file into six string columns."""
    path = lines.write_lines(
        Tables(spark, folder).read("paper_lines"), new_scratch_path(spark, "paper-file")
    )
    return lines.read_papers(spark, path)


def read_labeled_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the delivered training file into labeled pairs, quarantining malformed lines."""
    return _read_pair_file(Tables(spark, folder), "train_lines")


def read_candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the delivered file of candidate pairs, quarantining malformed lines."""
    return _read_pair_file(Tables(spark, folder), "test_lines")


def read_truth_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the delivered tab-separated file of ground-truth citations, quarantining malformed lines."""
    return _read_pair_file(Tables(spark, folder), "citation_lines")


def validate_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Count the malformed, duplicate and unusable lines in each delivered file."""
    tables = Tables(spark, folder)
    pair_lines = {
        name: (tables.read(name), pair_format)
        for name, pair_format in PAIR_FORMATS.items()
    }
    return audits.validate_delivery(
        tables.read("paper_lines"), pair_lines, tables.read("papers")
    )


def upsert_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered papers into the stored papers, marking each row as inserted, updated or kept."""
    tables = Tables(spark, folder)
    papers = deliveries.merged_papers(spark, new_scratch_path(spark, "graph"))
    return papers.merge(tables.read("paper_lines"), initial=tables.read("papers"))


def merge_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Merge and deduplicate the stored and delivered citations, flagging the new ones."""
    tables = Tables(spark, folder)
    citations = deliveries.merged_citations(spark, new_scratch_path(spark, "graph"))
    return citations.merge(
        tables.read("citation_lines"), initial=tables.read("citation_edges")
    )


def audit_pair_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the training and test pairs dropped or duplicated while building examples, by cause."""
    tables = Tables(spark, folder)
    pair_tables = {name: tables.read(name) for name in ("train_pairs", "test_pairs")}
    return audits.pair_losses(tables.read("papers"), pair_tables)


def audit_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Find training pairs whose labels conflict with each other or with the ground-truth citations."""
    tables = Tables(spark, folder)
    return audits.find_label_conflicts(
        tables.read("train_pairs"), tables.read("citation_edges")
    )


def _read_pair_file(tables: Tables, table_name: str) -> DataFrame:
    work_dir = new_scratch_path(tables.spark, "pair-file")
    path = lines.write_lines(tables.read(table_name), f"{work_dir}/lines")
    return lines.read_pairs(
        tables.spark,
        path,
        PAIR_FORMATS[table_name],
        quarantine=f"{work_dir}/quarantine",
    )

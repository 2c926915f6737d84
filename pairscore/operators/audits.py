"""Data quality checks to run on the input before modeling."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.functions.text import publication_year
from pairscore.operators.curves import compute_exact_curve, summarize_curve
from pairscore.operators.pairs import attach_endpoints
from pairscore.sources.lines import (
    PairFormat,
    is_non_blank_line,
    paper_fields,
    parse_papers,
)
from pairscore.sources.scratch import materialize
from pairscore.sources.tables import PAIR_KEY


def validate_delivery(
    paper_lines: DataFrame,
    pair_lines: Mapping[str, tuple[DataFrame, PairFormat]],
    stored_papers: DataFrame,
) -> DataFrame:
    """Return one row of data quality counts for ``paper_lines`` and for each table in ``pair_lines``.

    ``unreadable`` counts unparseable lines and ``repeats`` counts duplicates after the first occurrence. ``unusable``
    counts papers without an id or a valid year, and pairs that reference a paper that is neither delivered nor stored.
    """
    paper = F.col("paper")
    # Compare papers by digest to avoid shuffling their text.
    papers = paper_lines.select(
        F.when(is_non_blank_line(), paper_fields()).alias("paper")
    ).select(
        F.lit("paper_lines").alias("table_name"),
        F.sha2(F.to_json(paper), 256).alias("content"),
        (
            paper.isNotNull()
            & (paper["id"].isNull() | publication_year("paper.year").isNull())
        ).alias("unusable"),
    )
    pairs = _union_tables(
        lines.select(
            F.lit(name).alias("table_name"),
            F.when(
                pair_format.readable(),
                F.concat_ws(pair_format.separator, *pair_format.fields().values()),
            ).alias("content"),
            *(pair_format.fields()[key].alias(key) for key in PAIR_KEY),
        )
        for name, (lines, pair_format) in pair_lines.items()
    )

    is_unreadable = F.col("content").isNull()
    line_count = F.col("line_count")
    content_counts = (
        _union_tables([papers, pairs])
        .groupBy("table_name", "content")
        .agg(F.count("*").alias("line_count"), F.count_if("unusable").alias("unusable"))
        .withColumns(
            {
                "unreadable": F.when(is_unreadable, line_count),
                "repeats": F.when(~is_unreadable, line_count - 1),
            }
        )
    )
    paper_ids = (
        parse_papers(paper_lines)
        .select("id")
        .union(stored_papers.select("id"))
        .distinct()
    )
    orphan_pairs = (
        attach_endpoints(
            pairs.filter(~is_unreadable).drop("content"),
            paper_ids.withColumn("known", F.lit(True)),
            how="left",
        )
        .filter(F.col("known_from").isNull() | F.col("known_to").isNull())
        .select("table_name", F.lit(1).alias("unusable"))
    )
    count_columns = ("line_count", "unreadable", "repeats", "unusable")
    return _sum_counts_by_table(
        _union_tables([content_counts, orphan_pairs]),
        ["paper_lines", *pair_lines],
        count_columns,
    )


def pair_losses(papers: DataFrame, pair_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of each pair table that are dropped or fan out when building examples, by cause.

    Example counts are derived from the row count per paper id, without building the examples.
    """
    paper_counts = papers.groupBy("id").agg(
        F.count(publication_year("year")).alias("dated")
    )
    pairs = _union_tables(
        table.select(F.lit(name).alias("table_name"), *PAIR_KEY)
        for name, table in pair_tables.items()
    )
    example_count = F.col("dated_from") * F.col("dated_to")
    count_columns = {
        "pair_rows": F.lit(1),
        "unknown_paper": example_count.isNull().cast("int"),
        "invalid_year": (example_count == 0).cast("int"),
        "multiplied": (example_count > 1).cast("int"),
        "examples": example_count,
    }
    return _sum_counts_by_table(
        attach_endpoints(pairs, paper_counts, how="left").withColumns(count_columns),
        pair_tables,
        count_columns,
    )


def find_label_conflicts(train_pairs: DataFrame, citations: DataFrame) -> DataFrame:
    """Return pairs labeled 1 that are not known citations, and known citations with a label other than 1."""
    label = F.col("label")
    combined = _union_tables(
        [
            train_pairs.select(*PAIR_KEY, label),
            citations.select(*PAIR_KEY, F.lit(True).alias("cited")),
        ]
    )
    label_counts = combined.groupBy(*PAIR_KEY).agg(
        F.count_if(label == 1).alias("positive_rows"),
        F.count_if(label != 1).alias("negative_rows"),
        (F.count("cited") > 0).alias("in_truth"),
    )
    return label_counts.filter(
        F.when(F.col("in_truth"), F.col("negative_rows")).otherwise(
            F.col("positive_rows")
        )
        > 0
    )


def profile_features(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's mean per label, maximum value and univariate ROC AUC."""
    unpivoted = examples.unpivot("label", list(features), "feature", "value")
    histogram = materialize(
        unpivoted.groupBy("feature", "value", "label").count(), "feature-histogram"
    )
    histogram = histogram.withColumn("score", F.col("value").cast("double"))

    def mean_for_label(label: int):
        row_count = F.when(F.col("label") == label, F.col("count"))
        return F.sum(row_count * F.col("score")) / F.sum(row_count)

    stats = histogram.groupBy("feature").agg(
        mean_for_label(1).alias("mean_pos"),
        mean_for_label(0).alias("mean_neg"),
        F.max("value").alias("max_value"),
    )
    summary = summarize_curve(
        compute_exact_curve(histogram, ["feature"], weight="count"), ["feature"]
    )
    roc_auc = summary.filter(
        (F.col("positives") > 0) & (F.col("negatives") > 0)
    ).select("feature", "roc_area")
    all_features = _names_to_df(examples.sparkSession, "feature", features)
    return all_features.join(stats, "feature", "left").join(roc_auc, "feature", "left")


def _union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def _names_to_df(spark: SparkSession, column: str, names: Iterable[str]) -> DataFrame:
    return spark.tvf.explode(F.lit(list(names))).toDF(column)


def _sum_counts_by_table(
    df: DataFrame, table_names: Iterable[str], count_columns: Iterable[str]
) -> DataFrame:
    """Sum the count columns per ``table_name``. Empty tables get zeros."""
    padded = _union_tables(
        [df, _names_to_df(df.sparkSession, "table_name", table_names)]
    )
    return padded.groupBy("table_name").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns)
    )

"""Expanding-window backtest: predict each year's pairs using only papers and pairs from earlier years.

Naive Bayes needs only feature sums, and IDF weights only scale them. Raw counts are therefore aggregated by
year in one pass, and each year's model is derived from cumulative sums instead of being fitted separately.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairscore.functions import vectors
from pairscore.functions.text import publication_year
from pairscore.learners.linear import LinearModel, NaiveBayes, with_probability
from pairscore.operators.features import (
    PAIR_FEATURES,
    build_examples,
    profile_papers,
    with_features,
)
from pairscore.operators.reports import SUMMARY_METRICS, margin_report
from pairscore.operators.text import (
    BUCKETS,
    ALL_PAPERS_BUCKET,
    TextWeights,
    clean_papers,
    with_term_frequencies,
    document_frequencies,
)
from pairscore.sources.scratch import (
    REPEATED_VECTOR_WRITE_OPTIONS,
    Scratch,
    materialize,
)
from pairscore.tasks import SparseRows

# Every task receives the models for all years (80 kB each), so input with more distinct years is rejected.
MAX_YEARS = 2_500


def backtest_by_year(
    papers: DataFrame, pairs: DataFrame, stop_words: Sequence[str]
) -> DataFrame:
    """Return one row of metrics per ``test_year`` except the first. An example's year is that of its later paper."""
    with Scratch(papers.sparkSession, "backtest") as scratch:
        papers_with_tf = with_term_frequencies(
            clean_papers(papers, stop_words)
        ).withColumn("published", publication_year("year"))
        dated_profiles = profile_papers(
            papers_with_tf, keep=["tf", "published"]
        ).dropna(subset="published")
        profiles = scratch.materialize(dated_profiles, compression="zstd")
        assembled = with_features(
            build_examples(pairs, profiles, ["published"]), [*PAIR_FEATURES, "tf_to"]
        )
        year_expr = "greatest(published_from, published_to) AS published"
        examples = scratch.materialize(
            assembled.selectExpr(year_expr, "label", "features"),
            **REPEATED_VECTOR_WRITE_OPTIONS,
        )

        years = sorted(
            year
            for (year,) in examples.select("published")
            .distinct()
            .limit(MAX_YEARS + 1)
            .collect()
        )
        if len(years) > MAX_YEARS:
            raise ValueError(f"A backtest may span at most {MAX_YEARS} distinct years.")
        # Index of the first year whose training window includes the row.
        known_from = F.size(
            F.filter(
                vectors.double_array(years or [0]),
                lambda year: year <= F.col("published"),
            )
        )
        examples, profiles = (
            df.withColumn("known_from", known_from) for df in (examples, profiles)
        )
        train_sizes, models = _yearly_models(examples, profiles, max(len(years), 1))

        scored = examples.filter("known_from > 1").withColumn(
            "margin", _margins(models, F.col("known_from") - 1)
        )
        predictions = scratch.materialize(with_probability(scored).drop("features"))
        train_count = F.element_at(
            vectors.double_array(train_sizes), F.col("known_from")
        ).cast("long")
        report = margin_report(predictions, ["published", "known_from"]).withColumn(
            "train_examples", train_count
        )
        return materialize(
            report.selectExpr(
                "published AS test_year", "train_examples", *SUMMARY_METRICS
            ),
            "report",
        )


def _yearly_models(
    examples: DataFrame, profiles: DataFrame, num_years: int
) -> tuple[np.ndarray, list[LinearModel]]:
    """Return each year's training set size and model, with the IDF weights included in the coefficients."""
    doc_freqs, label_counts = np.zeros((num_years + 1, BUCKETS + 1)), np.zeros(
        (num_years + 1, 2)
    )
    feature_sums = np.zeros((num_years + 1, 2, len(PAIR_FEATURES) + BUCKETS))
    year_index, bucket_ids, paper_counts = (
        column.to_numpy()
        for column in document_frequencies(profiles, ["known_from"]).toArrow()
    )
    doc_freqs[year_index, bucket_ids] = paper_counts
    totals = examples.groupBy("known_from", F.expr("int(label)")).agg(
        F.count("*"), Summarizer.sum(F.col("features"))
    )
    for year_index, label, count, slot_sums in totals.collect():
        label_counts[year_index, label], feature_sums[year_index, label] = (
            count,
            slot_sums.toArray(),
        )

    doc_freqs, label_counts, feature_sums = (
        np.cumsum(yearly, axis=0)[:num_years]
        for yearly in (doc_freqs, label_counts, feature_sums)
    )
    models = []
    for year_index in range(num_years):
        idf = TextWeights(
            (),
            doc_freqs[year_index, ALL_PAPERS_BUCKET],
            doc_freqs[year_index, :BUCKETS],
        ).idf
        scale = np.append(np.ones(len(PAIR_FEATURES)), idf)
        model = NaiveBayes().from_sums(
            label_counts[year_index], feature_sums[year_index] * scale
        )
        models.append(LinearModel(model.weights * scale, model.bias))
    return label_counts.sum(axis=1), models


def _margins(models: Sequence[LinearModel], chosen: Column) -> Column:
    weights = np.stack([model.weights for model in models])
    biases = np.array([model.bias for model in models])

    @F.arrow_udf("double")
    def compute_margins(
        model_indices: pa.Array, slots: pa.Array, values: pa.Array
    ) -> pa.Array:
        rows = SparseRows.from_arrow(slots, values)
        model_indices = model_indices.to_numpy()
        terms = (
            weights[np.repeat(model_indices, rows.lengths), rows.slots] * rows.values
        )
        return pa.array(
            biases[model_indices]
            + np.bincount(rows.row_of_entry(), terms, len(model_indices))
        )

    return compute_margins(
        chosen, vectors.slots("features"), vectors.values("features")
    )

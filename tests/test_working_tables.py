"""Tests that queries store their large intermediate tables compactly."""

from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.ml.linalg import Vectors

from pairscore.functions import text
from pairscore.learners import Logistic, RandomForest
from pairscore.plans import backtest, training
from pairscore.queries import models, streams
from pairscore.streaming import scoring
from tests.costs import make_synthetic_graph


def get_compression_codecs(df):
    file_metadata = [pq.read_metadata(urlparse(path).path) for path in df.inputFiles()]
    return {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_row_groups
    }


def test_forest_feature_importance_uses_zstd_compressed_examples(
    spark, small_graph, monkeypatch
):
    codecs = set()
    original_importances = RandomForest.importances

    def importances_spy(forest, train_df):
        codecs.update(get_compression_codecs(train_df))
        return original_importances(forest, train_df.limit(0))

    monkeypatch.setattr(RandomForest, "importances", importances_spy)
    models.forest_feature_importance(spark, small_graph)
    assert codecs == {"ZSTD"}


def test_saved_model_scoring_uses_zstd_compressed_papers(
    spark, small_graph, monkeypatch
):
    monkeypatch.setattr(models, "Scorer", Mock())
    monkeypatch.setattr(
        models,
        "score_candidates",
        lambda candidates, papers, *dirs: get_compression_codecs(papers),
    )
    assert models.score_with_saved_model(spark, small_graph) == {"ZSTD"}


def test_stream_scoring_uses_zstd_compressed_profiles(spark, small_graph, monkeypatch):
    paper_filter_spy = Mock(wraps=scoring.papers_named_by)
    monkeypatch.setattr(scoring, "papers_named_by", paper_filter_spy)
    streams.stream_score_candidates(spark, small_graph)
    assert get_compression_codecs(paper_filter_spy.call_args.args[1]) == {"ZSTD"}


def test_stream_scoring_reuses_training_profiles(spark, small_graph, monkeypatch):
    tokens_spy = Mock(wraps=text.tokens)
    monkeypatch.setattr(text, "tokens", tokens_spy)
    assert not streams.stream_score_candidates(spark, small_graph).isEmpty()
    assert [call.args[0] for call in tokens_spy.call_args_list] == ["title", "abstract"]


def test_rank_by_margin_uses_zstd_compressed_margins(spark):
    rows = [(str(n), "0", float(n % 2), Vectors.dense(n)) for n in range(4)]
    examples = spark.createDataFrame(rows, ["src_id", "dst_id", "label", "features"])
    assert get_compression_codecs(
        training.rank_by_margin(Logistic(), examples, examples)
    ) == {"ZSTD"}


def test_backtest_uses_zstd_compressed_examples_and_profiles(spark, monkeypatch):
    codecs = set()
    original_yearly_models = backtest._yearly_models

    def yearly_models_spy(examples, profiles, years):
        codecs.update(
            get_compression_codecs(examples), get_compression_codecs(profiles)
        )
        return original_yearly_models(examples, profiles, years)

    monkeypatch.setattr(backtest, "_yearly_models", yearly_models_spy)
    backtest.backtest_by_year(*make_synthetic_graph(spark, papers=10), ())
    assert codecs == {"ZSTD"}


def test_naive_bayes_model_uses_profiles_with_tf_but_not_tf_idf(
    spark, small_graph, monkeypatch
):
    assemble_spy = Mock(wraps=models.assemble_features)
    monkeypatch.setattr(models, "assemble_features", assemble_spy)
    assert models.naive_bayes_model(spark, small_graph).count() == 20_010
    assert {"tf", "tf_idf"}.intersection(assemble_spy.call_args.args[1].columns) == {
        "tf"
    }

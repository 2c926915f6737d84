"""Test the quality classifier's held-out accuracy, and its components on inputs with known results."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pairscore.llm import queries, word_vectors
from pairscore.llm.quality_classifier import Network, QualityClassifier
from pairscore.llm.word_vectors import WordVectors
from tests.comparing import sorted_rows
from tests.llm import corpora


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_predicts_held_out_labels_without_leakage(
    spark, sample_folder, sample_rows, tmp_path
):
    scored = queries.quality_scores(spark, sample_folder).toArrow()
    rows = {row["doc_id"]: row for row in scored.to_pylist()}
    labels = sample_rows("labels")
    assert len(rows) == len(sample_rows("documents"))
    assert all(row["held_out"] == is_held_out(doc_id) for doc_id, row in rows.items())
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows.values()
    )
    for quality, min_recall in ((0, 0.8), (1, 0.95)):
        labelled = [
            rows[label["doc_id"]] for label in labels if label["quality"] == quality
        ]
        assert (
            np.mean(
                [row["predicted"] == quality for row in labelled if row["held_out"]]
            )
            >= min_recall
        )

    flipped_labels = [
        {**label, "quality": label["quality"] ^ is_held_out(label["doc_id"])}
        for label in labels
    ]
    docs_without_metadata = [
        {**row, "lang": "", "source": ""} for row in reversed(sample_rows("documents"))
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(docs_without_metadata), tmp_path / "documents.parquet"
    )
    assert sorted_rows(queries.quality_scores(spark, str(tmp_path))) == sorted_rows(
        scored
    )


def test_words_with_same_context_get_same_vector(spark):
    texts = ["the cat sleeps", "the dog sleeps", "buy pills now", "sleeps owl the"]
    model = WordVectors.fit(
        corpora.make_documents(spark, dict(enumerate(texts))), dimensions=256
    )
    vectors = dict(
        zip((word.decode() for word in model.vocabulary.to_pylist()), model.vectors)
    )
    assert vectors["cat"] @ vectors["dog"] == pytest.approx(1)
    assert (
        abs(vectors["cat"] @ vectors["pills"]) < 0.4
        and abs(vectors["cat"] @ vectors["owl"]) < 0.4
    )


def test_rare_word_vectors_depend_on_context_not_last_letter(spark):
    texts = [
        "the cat sleeps",
        "the dog sleeps",
        "buy zqxt now",
        *["the sleeps buy now"] * 3,
    ]
    model = WordVectors.fit(
        corpora.make_documents(spark, dict(enumerate(texts))), words=4
    )
    cat, dog, gibberish = model.pool(pa.array(["cat", "dog", "zqxt"]))[:, :64]
    assert cat @ dog == pytest.approx(1) and abs(cat @ gibberish) < 0.4


def test_embedding_table_has_requested_size_and_is_unaffected_by_early_flushes(
    spark, monkeypatch
):
    documents = corpora.make_documents(spark, {1: "a b " * 40_000, 2: "a b c d e"})
    labels = spark.createDataFrame([], "doc_id long, label int")
    model = QualityClassifier.fit(documents, labels, words=2, hashed_rows=500).vectors
    assert (len(model.vocabulary), len(model.vectors)) == (2, 502)
    monkeypatch.setattr(word_vectors, "_WORDS_PER_SUM", 1)
    assert (
        WordVectors.fit(documents, words=2, hashed_rows=500).vectors == model.vectors
    ).all()


def test_network_learns_nonlinear_boundary_and_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(13)
    features = rng.normal(size=(12_000, 2))
    true_probs = 1 / (1 + np.exp(-4 * features[:, 0] * features[:, 1]))
    labels = (rng.random(len(true_probs)) < true_probs) * 1.0
    network = Network.fit(features[:4000], labels[:4000], units=16, seed=0)
    overconfident = replace(network, output=5 * network.output)
    calibrated = overconfident.calibrated(features[4000:8000], labels[4000:8000])
    assert (
        np.abs(overconfident.probabilities(features) - true_probs)[8000:].mean() > 0.1
    )
    assert np.abs(calibrated.probabilities(features) - true_probs)[8000:].mean() < 0.04


def test_scores_every_row_by_text_with_edge_case_rows_and_labels(spark):
    rng = random.Random(14)
    texts = [
        separator.join(corpora.generate_words(rng, 80, vocabulary=50))
        for separator in [" ", " | "] * 30
    ]
    texts += [*corpora.EDGE_CASE_TEXTS, " ".join(corpora.generate_words(rng, 100_000))]
    rows = corpora.with_edge_case_ids(dict(enumerate(texts)))
    documents = corpora.with_conflicting_columns(corpora.make_documents(spark, rows))
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(40)] * 2 + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (999, 1),
    ]
    classifier = QualityClassifier.fit(
        documents, spark.createDataFrame(labels, "doc_id long, label int"), 30
    )
    scored = classifier.transform(documents).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {row.text or "" for row in scored}
    )
    assert all(
        (row.score > 0.5) == (row.doc_id % 2 == 0)
        for row in scored
        if row.doc_id in range(40, 60)
    )


def test_score_defaults_to_half_without_training_examples(spark):
    empty_df = corpora.make_documents(spark, {})
    classifier = QualityClassifier.fit(
        empty_df, spark.createDataFrame([], "doc_id long, label int")
    )
    assert classifier.transform(empty_df).collect() == []
    assert (
        classifier.transform(corpora.make_documents(spark, {1: "some text"}))
        .first()
        .score
        == 0.5
    )

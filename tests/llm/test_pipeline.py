"""Test each pipeline stage on a corpus with injected test cases. The credential in the corpus is synthetic."""

import random
from collections import Counter

import corpus_pipeline
from pairscore.llm.secret_scan import REDACTION_MARKER
from pairscore.sources.scratch import materialize
from tests.llm import corpora


def test_each_stage_processes_full_output_of_previous_stage(spark):
    rng = random.Random(15)
    clean = {
        doc_id: " ".join(corpora.generate_words(rng, rng.randrange(100, 300)))
        for doc_id in range(90)
    }
    leak_template = clean[7] + ' token = "{}"'
    injected = {
        7: leak_template.format("".join(rng.choices("0123456789abcdef", k=40))),
        100: clean[1],
        101: " ".join(corpora.apply_random_edits(rng, clean[2].split(), 1)),
        102: "### ".join(clean[3].split()),
        **dict(enumerate(corpora.EDGE_CASE_TEXTS, 200)),
    }
    rows = [*(clean | injected).items(), (4, clean[4]), (None, clean[5])]
    docs = original = corpora.with_conflicting_columns(
        corpora.make_documents(spark, rows)
    )

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""), name)
        assert name == "packing" or docs.dtypes == original.dtypes
        results[name] = docs.collect()

    assert Counter(row.doc_id for row in results["quality_rules"]) == Counter(
        [*clean, 4, None, 100, 101]
    )
    assert sorted(row.doc_id for row in results["near_duplicates"]) == list(clean)
    assert {row.doc_id: row.text for row in results["secret_scan"]} == clean | {
        7: leak_template.format(REDACTION_MARKER)
    }
    assert all(row.n_chars == len(row.text) for row in results["secret_scan"])
    before, after = (
        sum(len(row.text.split()) for row in results[name])
        for name in ("secret_scan", "source_mix")
    )
    assert abs(after - 1.5 * before) < 10
    packed_counts = Counter(row.doc_id for row in results["packing"] if row.start == 0)
    assert (
        packed_counts == Counter(row.doc_id for row in results["source_mix"])
        and max(packed_counts.values()) == 2
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpora.make_documents(spark, {}).write.parquet(str(tmp_path / "documents.parquet"))
    sequences = corpus_pipeline.run(spark, str(tmp_path))
    assert sequences.collect() == [] and {"sequence_id", "ids"} <= set(
        sequences.columns
    )

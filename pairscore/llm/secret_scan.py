"""Credential detection and redaction: regexes find candidates, and a random forest filters out false positives."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairscore.llm.arrays import split_text_batches
from pairscore.llm.documents import join_sparse
from pairscore.llm.secret_candidates import PREFILTER_PATTERN, describe, find_candidates
from pairscore.llm.secret_starter import CODE_WORDS, generate_synthetic_findings
from pairscore.llm.words import get_frequent_words
from pairscore.sources.scratch import materialize

REDACTION_MARKER = "[SECRET]"
DICTIONARY_SIZE = 20_000

_CANDIDATE_SCHEMA = (
    "row_key long, doc_id long, path string, kind string, start long, end long,"
    " value string, before string, after string, features array<double>"
)
_FEATURE_INPUT_COLUMNS = ("value", "before", "after", "path")


@dataclass(frozen=True)
class SecretScanner:
    """A secret classifier made up of a fitted random forest, its feature dictionary and a score threshold."""

    forest: RandomForestClassificationModel
    dictionary: frozenset[str]
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        words: Iterable[str] = (),
        n_trees: int = 40,
        max_depth: int = 10,
        seed: int = 0,
    ) -> "SecretScanner":
        """Train on ``value``, ``before``, ``after``, ``path`` and ``is_secret``, e.g. from reviewed ``scan`` output.

        ``words`` extends the dictionary. Findings with a null value or label are ignored; both classes must be present.
        """
        labelled = findings.dropna(subset=["value", "is_secret"])
        if labelled.select("is_secret").distinct().count() < 2:
            raise ValueError(
                "A scanner needs both true and false findings to learn from."
            )
        dictionary = frozenset(word.lower() for word in (*words, *CODE_WORDS))

        @F.arrow_udf("array<double>")
        def featurize(
            value: pa.Array, before: pa.Array, after: pa.Array, path: pa.Array
        ) -> pa.Array:
            return _extract_features([value, before, after, path], dictionary)

        label = F.col("is_secret").cast("double").alias("label")
        examples = labelled.select(
            array_to_vector(featurize(*_FEATURE_INPUT_COLUMNS)).alias("features"), label
        ).persist()
        try:
            return cls(
                RandomForestClassifier(
                    numTrees=n_trees, maxDepth=max_depth, seed=seed
                ).fit(examples),
                dictionary,
            )
        finally:
            examples.unpersist()

    @classmethod
    def for_corpus(
        cls, documents: DataFrame, findings: DataFrame | None = None
    ) -> "SecretScanner":
        """Fit on ``findings`` (synthetic by default), using the corpus's frequent words as the dictionary."""
        words = get_frequent_words(documents, DICTIONARY_SIZE, "^[a-z]{4,12}$")
        return cls.fit(
            (
                generate_synthetic_findings(documents.sparkSession, words)
                if findings is None
                else findings
            ),
            words,
        )

    def scan(self, documents: DataFrame, path: str | None = None) -> DataFrame:
        """Return one row per candidate in the full ``text``, without a shuffle. ``path`` names a file path column.

        The output has ``doc_id``, ``path``, the ``SecretCandidate`` fields, ``score``, ``is_secret``, and a ``row_key``
        that distinguishes rows with the same id. Null and empty texts have no candidates; a null path adds no signal.
        """
        texts = documents.select(
            _row_key(path),
            F.col("doc_id").cast("long"),
            _path_column(path).cast("string").alias("path"),
            "text",
        )
        # Extract candidates and features in one step so each task needs only one Python worker.
        candidates = texts.mapInArrow(
            partial(_extract_candidates, dictionary=self.dictionary), _CANDIDATE_SCHEMA
        )
        scored = self.forest.transform(
            candidates.withColumn("features", array_to_vector(F.col("features")))
        )
        score = vector_to_array(F.col("probability"))[1]
        columns = candidates.drop("features").columns
        return scored.select(
            *columns, score.alias("score"), (score >= self.threshold).alias("is_secret")
        )

    def redact(
        self,
        documents: DataFrame,
        path: str | None = None,
        marker: str = REDACTION_MARKER,
    ) -> DataFrame:
        """Replace each secret in ``text`` with ``marker``, and add or overwrite ``n_candidates`` and ``secrets``.

        ``secrets`` lists each secret's ``start``, ``end``, ``kind`` and ``score``, with offsets into the original text.
        All rows are returned, including duplicates. Null texts and texts without secrets are unchanged.
        Secret values are never persisted.
        """
        predictions = self.scan(documents, path).select(
            "row_key", "start", "end", "kind", "score", "is_secret"
        )
        predictions = materialize(predictions, "secret-verdicts")
        secrets_expr = "sort_array(collect_list(struct(start, end, kind, score)) FILTER (WHERE is_secret)) AS secrets"
        spans = _resolve_overlaps(predictions.distinct())
        summaries = spans.groupBy("row_key").agg(
            F.count("*").alias("n_candidates"), F.expr(secrets_expr)
        )

        keyed = documents.drop("n_candidates", "secrets").select(
            _row_key(path), F.struct("*").alias("row")
        )
        joined = join_sparse(
            keyed,
            materialize(summaries, "secrets"),
            "row_key",
            "left",
            keys_of=predictions,
        )
        annotated = joined.selectExpr(
            "row.*",
            "ifnull(n_candidates, 0) AS n_candidates",
            "ifnull(secrets, array()) AS secrets",
        )
        return annotated.withColumn(
            "text", _redact_text(F.col("text"), F.col("secrets"), marker)
        )


def _path_column(column_name: str | None) -> Column:
    return F.col(column_name) if column_name else F.lit(None)


def _row_key(path: str | None) -> Column:
    return F.xxhash64("doc_id", "text", _path_column(path)).alias("row_key")


def _extract_candidates(
    batches: Iterator[pa.RecordBatch], dictionary: frozenset[str]
) -> Iterator[pa.RecordBatch]:
    prefiltered = (
        batch.filter(pc.match_substring_regex(batch["text"], PREFILTER_PATTERN))
        for batch in batches
    )
    for chunk in split_text_batches(prefiltered):
        matches = [
            (row, candidate)
            for row, text in enumerate(chunk["text"].to_pylist())
            for candidate in find_candidates(text)
        ]
        if matches:
            metadata = chunk.drop_columns("text").take([row for row, _ in matches])
            candidates = pa.RecordBatch.from_pylist(
                [candidate._asdict() for _, candidate in matches]
            )
            combined = pa.record_batch(
                metadata.columns + candidates.columns,
                metadata.column_names + candidates.column_names,
            )
            yield combined.append_column(
                "features",
                _extract_features(
                    combined.select(_FEATURE_INPUT_COLUMNS).columns, dictionary
                ),
            )


def _extract_features(columns: list[pa.Array], dictionary: frozenset[str]) -> pa.Array:
    rows = zip(*(column.fill_null("").to_pylist() for column in columns))
    return pa.array(
        [list(map(float, describe(*row, dictionary))) for row in rows],
        pa.list_(pa.float64()),
    )


def _resolve_overlaps(predictions: DataFrame) -> DataFrame:
    """Extend spans with the same start to their maximum end, then trim any overlap with earlier secrets.

    A span that is fully covered by earlier secrets is no longer marked as a secret.
    """
    start_window = Window.partitionBy("row_key").orderBy("start")
    extended = predictions.withColumn(
        "end", F.max("end").over(start_window.rangeBetween(0, 0))
    )
    priority_window = Window.partitionBy("row_key").orderBy(
        "start", F.desc("score"), "kind"
    )
    covered_end = F.max(F.expr("if(is_secret, end, 0)")).over(
        priority_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed = extended.withColumn("start", F.greatest("start", covered_end))
    return trimmed.withColumn("is_secret", F.expr("is_secret AND start < end"))


def _redact_text(text: Column, secrets: Column, marker: str) -> Column:
    starts = F.array_prepend(secrets["end"], 0)
    ends = F.array_append(secrets["start"], F.length(text).cast("long"))
    clean_segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.when(F.size(secrets) > 0, F.array_join(clean_segments, marker)).otherwise(
        text
    )

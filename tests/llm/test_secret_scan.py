"""Test the secret scanner on findings outside its training data. All credentials here are synthetic."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from pairscore.llm import queries
from pairscore.llm.secret_candidates import dictionary_coverage
from pairscore.llm.secret_scan import REDACTION_MARKER, SecretScanner
from pairscore.llm.secret_starter import generate_synthetic_findings
from tests.comparing import assert_rows
from tests.llm import corpora

HEX = "0123456789abcdef"
BASE62 = string.ascii_letters + string.digits
# Each case is a line template, followed by the alphabet and length of the random value to insert.
LEAKS = [
    ("DB_PASSWORD={}", BASE62, 14),
    ("client.connect(secret_key='{}')", BASE62 + "+/", 40),
    ("curl -H 'X-Api-Key: {}' localhost", HEX, 32),
    ("postgres://admin:{}@db.test/main", BASE62, 18),
    (
        "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END RSA PRIVATE KEY-----",
        BASE62 + "+/",
        640,
    ),
]
HARMLESS = [
    ("fixed in commit {} last week", HEX, 40),
    ("image@sha256:{}", HEX, 64),
    ("api_key = 'your_api_key_here'{}", HEX, 0),
    ("password: ${{DATABASE_PASSWORD}}{}", HEX, 0),
    ("token = xxxxxxxxxxxxxxxxxxxxxxxx{}", HEX, 0),
    ("new DefaultRequestHandlerFactory(){}", HEX, 0),
    ("parcel number {}", string.digits, 22),
]


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.fit(generate_synthetic_findings(spark))


def test_classifier_flags_secrets_and_rejects_false_positives(spark, scanner):
    rng, texts = random.Random(10), {}
    for i in range(25 * len(LEAKS + HARMLESS)):
        template, alphabet, length = case = (LEAKS + HARMLESS)[
            i % len(LEAKS + HARMLESS)
        ]
        line = template.format("".join(rng.choices(alphabet, k=length)))
        texts[2 * i + (case in LEAKS)] = " ".join(
            [*corpora.generate_words(rng, 9), line, *corpora.generate_words(rng, 9)]
        )
    findings = scanner.scan(corpora.make_documents(spark, texts)).toPandas()
    assert sorted(findings.doc_id) == sorted(texts)
    assert all(
        texts[row.doc_id][row.start : row.end] == row.value
        for row in findings.itertuples()
    )
    flagged_rate = findings.is_secret.groupby(findings.doc_id % 2).mean()
    assert flagged_rate[1] >= 0.97 and flagged_rate[0] <= 0.03


def test_redacts_only_secrets_in_edge_case_long_and_duplicate_rows(
    spark, scanner, as_if_large
):
    rng = random.Random(11)
    keys = ["".join(rng.choices(HEX, k=40)) for _ in range(2)]
    leak_template = (
        " ".join(corpora.generate_words(rng, 100_000))
        + '\n\U0001d4d0é token = "{}" and\tpassword={}'
    )
    clean = [
        *enumerate(corpora.EDGE_CASE_TEXTS),
        (50, "another text under the same id"),
    ]
    leaks = [(50, leak_template), (50, leak_template), (None, "secret: {}")]
    rows = clean + [(doc_id, text.format(*keys)) for doc_id, text in leaks]
    redacted = scanner.redact(
        corpora.with_conflicting_columns(corpora.make_documents(spark, rows)),
        path="source",
    )
    assert len(set(redacted.columns)) == len(redacted.columns)
    expected = clean + [
        (doc_id, text.format(REDACTION_MARKER, REDACTION_MARKER))
        for doc_id, text in leaks
    ]
    assert_rows(redacted.select("doc_id", "text"), expected)


def test_redacts_quoted_value_up_to_closing_quote(spark, scanner):
    # These passwords and the token are synthetic test data.
    passwords = [
        "Xk29fLq&8ZtP4w",
        "Xk2&9fLq8ZtP",
        "r7T 4mQz9 Lp2W",
        "b3,Vn8;Kd5Rw1q",
        "Xk29fLq8ZtP4w then some words",
    ]
    leaks = [
        (line, value)
        for line in ('password = "{}" next', "{{'secret': '{}', 'a': 'b'}}")
        for value in passwords
    ]
    leaks += [
        ('password = "{}"', r"Xk2\"9f'Lq8ZtP"),
        ('password = "{} is\nnot "closed"', "Xk29fLq8ZtP4w"),
    ]
    leaks += [
        ('ask("password: "); secret = "{}"', "Xk2&9fLq8ZtP"),
        ('password = "{}enter your password here"', ""),
    ]
    texts = [line.format(value) for line, value in leaks]
    token = "ghp_" + "".join(random.Random(13).choices(BASE62, k=36))
    texts.append(
        f'key = "use the value {token} {"for every request to the server " * 4}"'
    )
    redacted = scanner.redact(corpora.make_documents(spark, dict(enumerate(texts))))
    *redacted_lines, redacted_prose = (
        row.text for row in redacted.orderBy("doc_id").collect()
    )
    assert redacted_lines == [
        line.format(value and REDACTION_MARKER) for line, value in leaks
    ]
    assert token not in redacted_prose and redacted_prose.count(REDACTION_MARKER) == 1


def test_classifier_learns_path_features_from_reviewed_findings(spark):
    true_findings = (
        generate_synthetic_findings(spark, rows=400)
        .where("is_secret")
        .withColumn("path", F.lit("src/app.py"))
    )
    dismissed = true_findings.withColumns(
        {"path": F.lit("tests/fixtures/app.py"), "is_secret": F.lit(False)}
    )
    trained_scanner = SecretScanner.fit(true_findings.union(dismissed))
    text = "token = " + "".join(random.Random(12).choices(HEX, k=40))
    files = spark.createDataFrame(
        [(1, text, "lib/main.go"), (2, text, "spec/main.go")],
        ["doc_id", "text", "file"],
    )
    assert_rows(
        trained_scanner.scan(files, path="file").select("doc_id", "is_secret"),
        [(1, True), (2, False)],
    )
    with pytest.raises(ValueError, match="both true and false"):
        SecretScanner.fit(true_findings)


def test_redacts_only_secret_tokens_in_sample_corpus(
    spark, sample_folder, sample_texts
):
    expected = [
        (doc_id, *re.subn('(?i)(?<=token = ")[0-9a-f]{40}', REDACTION_MARKER, text))
        for doc_id, text in sample_texts.items()
    ]
    assert any(count for _, _, count in expected)
    assert_rows(
        queries.redacted_texts(spark, sample_folder).select(
            "doc_id", "text", "n_secrets"
        ),
        expected,
    )


def test_coverage_counts_overlapping_words_once():
    assert (
        dictionary_coverage(
            "xPassWordy9", frozenset({"pass", "password", "wordy", "xp"})
        )
        == 9 / 11
    )

"""Command-line interface. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
from collections.abc import Sequence
from importlib import import_module

from pyspark.sql import SparkSession

from pairscore.learners import ShapeSearch
from pairscore.operators.sampling import SAMPLE_SEED
from pairscore.operators.text import BUCKETS, english_stop_words
from pairscore.plans.citation_job import DEFAULT_LEARNER, JOB_LEARNERS, run_citation_job
from pairscore.plans.preparation import DeliveryFiles, InputOptions
from pairscore.plans.scoring import Scorer, score_candidates
from pairscore.sources.lines import (
    CANDIDATE_PAIRS,
    LABELED_PAIRS,
    read_pairs,
    read_papers,
)
from pairscore.sources.tables import collect_words


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.run(SparkSession.builder.getOrCreate(), args)


def _run_predict(spark: SparkSession, args: argparse.Namespace) -> None:
    files = DeliveryFiles(args.papers, args.train, args.test, args.truth)
    input_options = InputOptions(
        stop_words=_stop_words(spark, args),
        buckets=args.buckets,
        sample_fraction=args.sample_fraction,
        sample_seed=args.sample_seed,
        strict=args.strict,
        escape=args.escape,
    )
    result = run_citation_job(spark, files, args.output, args.learner, input_options)
    result.report.show(100, truncate=False, vertical=True)


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    papers = read_papers(spark, args.papers, args.escape)
    pairs = read_pairs(
        spark, args.train, LABELED_PAIRS, f"{args.output}/quarantine", args.strict
    )
    scorer = Scorer.fit(
        papers,
        pairs,
        _stop_words(spark, args),
        JOB_LEARNERS[args.learner],
        args.buckets,
    )
    scorer.save(spark, args.output)


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    papers = read_papers(spark, args.papers, args.escape)
    pairs = read_pairs(
        spark, args.test, CANDIDATE_PAIRS, f"{args.output}/quarantine", args.strict
    )
    score_candidates(pairs, papers, args.model, f"{args.output}/scores")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    module_name, _, query_name = args.name.partition(".")
    result = getattr(import_module(f"pairscore.queries.{module_name}"), query_name)(
        spark, args.tables
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _stop_words(spark: SparkSession, args: argparse.Namespace) -> Sequence[str]:
    return (
        collect_words(spark.read.text(args.stop_words))
        if args.stop_words
        else english_stop_words()
    )


def _build_parser() -> argparse.ArgumentParser:
    common, training, scoring = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    common.add_argument(
        "--papers",
        required=True,
        help="CSV of id, year, title, authors, journal, abstract",
    )
    common.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    common.add_argument(
        "--strict",
        action="store_true",
        help="fail on an unreadable line instead of setting it aside",
    )
    common.add_argument(
        "--escape",
        choices=["\\", '"'],
        default="\\",
        help="what precedes a quote in a quoted field",
    )
    training.add_argument(
        "--buckets",
        type=int,
        default=BUCKETS,
        help="the width of the hashed text weights",
    )
    training.add_argument(
        "--train",
        required=True,
        help="lines of: citing id, space, cited id, space, label",
    )
    training.add_argument(
        "--stop-words",
        help="one lower-case word per line (default: Spark's English list)",
    )
    scoring.add_argument(
        "--test", required=True, help="lines of: citing id, space, cited id"
    )

    parser = argparse.ArgumentParser(
        prog="pairscore", description="Predict which papers cite which."
    )
    subparsers = parser.add_subparsers(required=True)

    predict = subparsers.add_parser(
        "predict", parents=[common, training, scoring], help="train, score and report"
    )
    predict.add_argument(
        "--truth", required=True, help="lines of: citing id, tab, cited id"
    )
    predict.add_argument("--learner", choices=JOB_LEARNERS, default=DEFAULT_LEARNER)
    predict.add_argument(
        "--sample-fraction",
        type=float,
        default=1.0,
        help="the share of the papers to use",
    )
    predict.add_argument("--sample-seed", type=int, default=SAMPLE_SEED)
    predict.set_defaults(run=_run_predict)

    train = subparsers.add_parser(
        "train", parents=[common, training], help="fit a model and save it"
    )
    learners_without_truth = [
        name
        for name, learner in JOB_LEARNERS.items()
        if not isinstance(learner, ShapeSearch)
    ]
    train.add_argument(
        "--learner", choices=learners_without_truth, default=DEFAULT_LEARNER
    )
    train.set_defaults(run=_run_train)

    score = subparsers.add_parser(
        "score", parents=[common, scoring], help="score candidates with a saved model"
    )
    score.add_argument("--model", required=True, help="the output folder of train")
    score.set_defaults(run=_run_score)

    query = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of Parquet tables"
    )
    query.add_argument(
        "name",
        help="module and function in pairscore.queries, such as evaluation.curve_areas",
    )
    query.add_argument("tables", help="the folder of the tables")
    query.add_argument(
        "--output",
        help="write the result to this new Parquet table instead of showing its top",
    )
    query.set_defaults(run=_run_query)
    return parser

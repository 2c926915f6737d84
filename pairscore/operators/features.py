"""Feature engineering for paper pairs: five pairwise features plus the cited paper's TF-IDF weights.

Per-paper values are computed once in a profile and reused for every pair that includes the paper.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairscore.functions import vectors
from pairscore.functions.bags import pack, shared_items, to_bag, unpack
from pairscore.functions.measures import safe_divide_sql
from pairscore.functions.text import has_words, publication_year
from pairscore.operators.pairs import (
    attach_endpoints,
    attach_for_comparison,
    binarize_label,
    label_candidates,
)
from pairscore.operators.text import TextWeights
from pairscore.sources.tables import PAIR_KEY


class PairFeature(NamedTuple):
    """A pairwise feature: its source column in the cleaned papers, per-paper transform and comparison function."""

    source: str
    profile: Callable[[str], Column]
    compare: Callable[[str, str], Column]


# The order matches the leading elements of the feature vector.
PAIR_FEATURES = {
    "common_title_words": PairFeature("title_tokens", to_bag, shared_items),
    "common_authors": PairFeature("author_names", to_bag, shared_items),
    "common_abstract_words": PairFeature("abstract_tokens", to_bag, shared_items),
    "year_difference": PairFeature(
        "year", publication_year, lambda left, right: F.expr(f"abs({left} - {right})")
    ),
    "same_journal": PairFeature(
        "journal", F.expr, lambda left, right: F.expr(f"int({left} <=> {right})")
    ),
}


def profile_papers(
    cleaned_papers: DataFrame,
    features: Sequence[str] = tuple(PAIR_FEATURES),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each paper's ``id``, its inputs to the selected ``PAIR_FEATURES``, and the ``keep`` columns."""
    profile_columns = {
        name: PAIR_FEATURES[name].profile(PAIR_FEATURES[name].source)
        for name in features
    }
    return cleaned_papers.withColumns(profile_columns).selectExpr(
        "id", *profile_columns, *keep
    )


def compare_papers(
    pairs: DataFrame,
    profiles: DataFrame,
    shared_columns: Sequence[str] = (),
    maps: Sequence[str] = (),
    thin: bool = True,
) -> DataFrame:
    """Add the profiled features to each pair, plus the cited profile's other columns with the suffix ``_to``.

    ``shared_columns`` are also joined from the citing profile, with the suffix ``_from``. Those also listed
    in ``maps`` may be pruned to the keys present in the cited profile. The features are
    symmetric. ``year_difference`` is null if either year is invalid.

    With ``thin=False``, the citing paper's full bags are joined to each pair. This avoids one join and all
    Python processing, but shuffles more data per pair.
    """
    features = [name for name in PAIR_FEATURES if name in profiles.columns]
    feature_exprs = {
        name: PAIR_FEATURES[name].compare(f"{name}_from", f"{name}_to")
        for name in features
    }
    bag_columns = [
        name for name in features if PAIR_FEATURES[name].compare is shared_items
    ]
    if thin:
        feature_exprs |= {
            name: shared_items(f"{name}_from", f"{name}_to", packed=True)
            for name in bag_columns
        }
        joined = attach_for_comparison(
            pairs,
            profiles,
            [*features, *shared_columns],
            bag_columns,
            maps,
            keep_packed=True,
        )
    else:
        packed = profiles.withColumns({name: pack(name) for name in bag_columns})
        unpack_exprs = {
            f"{name}_{side}": unpack(f"{name}_{side}")
            for name in bag_columns
            for side in ("from", "to")
        }
        joined = attach_endpoints(
            pairs, packed.select("id", *features, *shared_columns), packed
        ).withColumns(unpack_exprs)
    return joined.withColumns(feature_exprs).drop(
        *(f"{name}_{side}" for name in features for side in ("from", "to"))
    )


def build_examples(
    pairs: DataFrame,
    profiles: DataFrame,
    shared_columns: Sequence[str] = (),
    maps: Sequence[str] = (),
    thin: bool = True,
) -> DataFrame:
    """Return the complete examples from ``compare_papers``, with the label binarized if present.

    An example can only be incomplete because of an invalid year or a null label, so those rows are
    filtered out before the joins.
    """
    if "label" in pairs.columns:
        pairs = binarize_label(pairs.filter("label IS NOT NULL"))
    return compare_papers(
        pairs,
        profiles.filter("year_difference IS NOT NULL"),
        shared_columns,
        maps,
        thin,
    )


def assemble_features(
    pairs: DataFrame, profiles: DataFrame, weights: TextWeights | None = None
) -> DataFrame:
    """Build examples with an unscaled ``features`` vector: the five pair features, then the cited paper's ``tf_idf``.

    If ``weights`` is given, profiles may have ``tf`` instead. Counts are cheaper to shuffle and are weighted afterwards.
    """
    examples = build_examples(pairs, profiles)
    if weights and "tf_idf" not in profiles.columns:
        examples = weights.weigh(examples, "_to")
    return with_features(examples, [*PAIR_FEATURES, "tf_idf_to"]).drop("tf_idf_to")


def with_features(examples: DataFrame, input_columns: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector that concatenates the given numeric and vector columns."""
    is_vector = {
        field.name: isinstance(field.dataType, VectorUDT) for field in examples.schema
    }
    # VectorAssembler stores a name for every element. Keep only the size so the names don't bloat each task and file.
    num_features = sum(
        vectors.width(examples, name) if is_vector[name] else 1
        for name in input_columns
    )
    assembled = VectorAssembler(
        inputCols=list(input_columns), outputCol="features"
    ).transform(examples)
    return assembled.withMetadata("features", {"ml_attr": {"num_attrs": num_features}})


def build_train_test_examples(
    train_pairs: DataFrame, test_pairs: DataFrame, citations: DataFrame
) -> DataFrame:
    """Union training pairs and labeled test pairs, tagged by ``example_set``, so that they share the paper joins."""
    train = train_pairs.selectExpr("'train' AS example_set", *PAIR_KEY, "label")
    return train.union(
        label_candidates(test_pairs, citations).selectExpr("'test'", *PAIR_KEY, "label")
    )


def text_cosine(pairs: DataFrame, prepared_papers: DataFrame) -> DataFrame:
    """Add ``cosine``, the TF-IDF cosine similarity of the two abstracts; 0 if either has no words or a zero vector."""
    papers = prepared_papers.withColumns(
        input_columns := cosine_input_columns()
    ).select("id", *input_columns)
    return with_cosine(attach_endpoints(pairs, papers)).select(*pairs.columns, "cosine")


def cosine_input_columns() -> dict[str, Column]:
    """Return the per-paper columns required by ``with_cosine``, derived from ``abstract_tokens`` and ``tf_idf``."""
    norm = F.when(has_words("abstract_tokens"), vectors.length("tf_idf"))
    return {"weights": vectors.as_map("tf_idf"), "length": norm}


def with_cosine(pairs: DataFrame) -> DataFrame:
    """Add ``cosine`` to pairs that have the ``cosine_input_columns`` of both papers."""
    with_dot_product = pairs.withColumn(
        "dot", vectors.dot("weights_from", "weights_to")
    )
    return with_dot_product.withColumn(
        "cosine", F.expr(safe_divide_sql("dot", "length_from * length_to"))
    ).drop("dot")

"""Check that pair comparison shuffles each paper once, plus little more than the shared items of each pair."""

from pyspark.sql import functions as F

from pairscore.functions import vectors
from pairscore.functions.bags import (
    pack,
    filter_bag_by_sketch,
    shared_items,
    sketch,
    unpack,
)
from pairscore.operators.features import (
    assemble_features,
    build_examples,
    profile_papers,
)
from pairscore.operators.pairs import attach_endpoints, attach_for_comparison
from pairscore.operators.text import TEXT_FIELDS, clean_papers
from pairscore.plans.preparation import weighed_profiles
from pairscore.sources.tables import PAIR_KEY, PAIR_SCHEMA, PAPER_SCHEMA
from tests.comparing import assert_same_table
from tests.costs import bytes_moved, make_synthetic_graph


def test_sketch_has_no_false_negatives_and_few_false_positives(spark):
    shared = [f"both{n}" for n in range(10)] + [""]
    bags = [
        tuple(shared + [f"{side}{n}" for n in range(size)] for side in "ab")
        for size in (0, 100, 5_000)
    ]
    df = spark.createDataFrame(
        bags, "one array<string>, other array<string>"
    ).withColumn("bits", sketch("other"))
    filtered = [
        items for (items,) in df.select(filter_bag_by_sketch("one", "bits")).collect()
    ]
    assert all(items[: len(shared)] == shared for items in filtered)
    assert len(filtered[1]) < len(shared) + 15


def test_sketch_filter_preserves_intersections_with_duplicate_and_hot_keys(
    spark, without_broadcasts
):
    bags = [
        ("1", "abc"),
        ("2", "bcd"),
        ("2", "axy"),
        ("3", "cx"),
        ("3", "cx"),
        ("4", ""),
        (None, "a"),
    ]
    papers = spark.createDataFrame(
        [(key, [*bag]) for key, bag in bags] + [("5", None)],
        "id string, bag array<string>",
    )
    ids = ["1", "2", "3", "4", "5", "unknown", None]
    pairs = spark.createDataFrame(
        [(src, dst) for src in ids for dst in ids] + [("1", "2")] * 2_500, PAIR_SCHEMA
    )
    joins = attach_for_comparison(pairs, papers, ["bag"], ["bag"]), attach_endpoints(
        pairs, papers
    )
    assert_same_table(
        *(
            joined.selectExpr(*PAIR_KEY, "array_intersect(bag_from, bag_to) AS shared")
            for joined in joins
        )
    )


def test_feature_assembly_joins_reuse_one_shuffle_of_papers(
    spark, without_broadcasts, capsys
):
    papers = spark.createDataFrame(
        [(str(n), "2020", "a b", "C. Wu", "J", f"c d{n}") for n in range(3)],
        PAPER_SCHEMA,
    )
    with weighed_profiles(papers, ()) as (_, profiles):
        examples = assemble_features(
            spark.createDataFrame([("0", "1"), ("2", "1")], PAIR_SCHEMA), profiles
        )
        assert [row.common_abstract_words for row in examples.collect()] == [1, 1]
        examples.explain()
    assert (
        capsys.readouterr()
        .out.partition("== Initial Plan ==")[0]
        .count("FileScan parquet")
        == 1
    )


def test_pack_unpack_round_trip(spark):
    bags = [
        None,
        [],
        [""],
        ["", ""],
        ["a,", ",b", ",", "a,, 1"],
        ["\tC. Wu ", "\t", "\n", "é𝄞"],
    ]
    df = spark.createDataFrame([(bag,) for bag in bags], "bag array<string>")
    assert [
        bag
        for (bag,) in df.select(pack("bag").alias("packed"))
        .select(unpack("packed"))
        .collect()
    ] == bags


def test_pair_comparison_shuffles_fewer_bytes_than_raw_token_arrays(
    spark, without_broadcasts
):
    papers, pairs = make_synthetic_graph(spark)
    bags = clean_papers(papers).selectExpr("id", "abstract_tokens AS bag")
    with bytes_moved(spark) as baseline_bytes:
        bags.repartition("id").collect()
    with bytes_moved(spark) as comparison_bytes:
        assert (
            len(
                attach_for_comparison(
                    pairs.filter("label = 1"), bags, ["bag"], ["bag"]
                ).collect()
            )
            == 500
        )
    assert comparison_bytes["shuffled"] < baseline_bytes["shuffled"]


def test_filtered_weights_preserve_dot_products_with_fewer_entries(
    spark, without_broadcasts
):
    papers, pairs = make_synthetic_graph(spark, papers=50, words=110)
    with weighed_profiles(papers.union(papers.filter("id = '1'")), ()) as (_, profiles):
        weighted = profiles.withColumn("weights", vectors.as_map("tf_idf"))
        columns = (
            *PAIR_KEY,
            vectors.dot("weights_from", "weights_to"),
            F.size("weights_from"),
        )
        variants = (
            build_examples(pairs, weighted, ["weights"], map_columns)
            for map_columns in (["weights"], [])
        )
        filtered, unfiltered = (
            sorted(examples.select(*columns).collect()) for examples in variants
        )
    assert [row[:3] for row in filtered] == [row[:3] for row in unfiltered]
    assert sum(row[3] for row in filtered) < sum(row[3] for row in unfiltered) / 4


def test_text_compression_is_lossless_and_reduces_shuffle(spark, without_broadcasts):
    papers, pairs = make_synthetic_graph(spark)
    edge_cases = [
        ("1", None, None, "é𝄞\0", "", None),
        ("2", "", "", None, None, "b"),
        (None, "", "a", "", "", ""),
    ]
    papers = papers.union(spark.createDataFrame(edge_cases, PAPER_SCHEMA))
    pairs = pairs.select(*PAIR_KEY).union(
        spark.createDataFrame([("unknown", "1"), (None, "2")], PAIR_SCHEMA)
    )
    with bytes_moved(spark) as uncompressed_bytes:
        expected = attach_endpoints(
            pairs, papers, papers.select("id", "year"), "left"
        ).toArrow()
    with bytes_moved(spark) as compressed_bytes:
        actual = attach_endpoints(
            pairs, papers, papers.select("id", "year"), "left", TEXT_FIELDS
        ).toArrow()
    assert_same_table(actual, expected)
    assert compressed_bytes["shuffled"] < 0.8 * uncompressed_bytes["shuffled"]


def test_packed_bag_intersection_is_exact_with_and_without_sketch_filter(spark):
    bags = [
        None,
        [],
        [""],
        ["", "a"],
        ["a,", ",b", ",", "a"],
        ["\tC. Wu ", "\t", "a", "é𝄞"],
        ["\t", "", "x" * 99],
    ]
    cases = [(left, right) for left in bags for right in bags]
    df = spark.createDataFrame(
        cases, "one array<string>, other array<string>"
    ).coalesce(1)
    packed = df.select(
        pack("one").alias("one"),
        pack("other").alias("other"),
        sketch("other").alias("bits"),
    )
    filtered = packed.withColumn(
        "few", filter_bag_by_sketch("one", "bits", packed=True)
    )
    counts = filtered.select(
        *(shared_items(bag, "other", packed=True) for bag in ("one", "few"))
    ).collect()
    assert counts == [
        (len({*(left or ())} & {*(right or ())}),) * 2 for left, right in cases
    ]


def test_bags_are_not_unpacked_per_pair(spark, without_broadcasts, capsys):
    papers, pairs = make_synthetic_graph(spark, papers=10)
    with weighed_profiles(papers, ()) as (_, profiles):
        build_examples(pairs, profiles).explain()
    assert "split(" not in capsys.readouterr().out


def test_pairs_with_unmatched_dst_id_do_not_shuffle_tokens(spark, without_broadcasts):
    papers, pairs = make_synthetic_graph(spark)
    bags = clean_papers(papers).selectExpr("id", "abstract_tokens AS bag")
    shuffle_bytes = {}
    for num_matched in (10, 1_000):
        candidates = pairs.withColumn(
            "dst_id",
            F.expr(f"if(int(dst_id) < {num_matched}, dst_id, concat('?', dst_id))"),
        )
        with bytes_moved(spark) as comparison_bytes:
            assert (
                len(attach_for_comparison(candidates, bags, ["bag"], ["bag"]).collect())
                == num_matched
            )
        shuffle_bytes[num_matched] = comparison_bytes["shuffled"]
    assert shuffle_bytes[10] < shuffle_bytes[1_000]


def test_single_feature_column_can_be_selected(spark):
    papers, pairs = make_synthetic_graph(spark, papers=10)
    assert (
        build_examples(pairs, profile_papers(clean_papers(papers)))
        .select("common_authors")
        .collect()
        == [(1,)] * 10
    )

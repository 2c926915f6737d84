"""Test similarity search against brute force, and graph operators on worst-case topologies."""

import random
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairscore.operators import graph, joins, similarity
from pairscore.operators.sampling import range_partition_deterministically
from pairscore.queries import discovery
from pairscore.queries.text import prepared_papers
from pairscore.sources.tables import PAIR_SCHEMA, Tables
from tests import graphs
from tests.comparing import assert_rows, assert_same_table


@pytest.fixture(scope="module")
def copied_graph(tmp_path_factory):
    """Write synthetic abstracts: a third are identical, many others are near-duplicates, and one ID has many rows."""
    rng = random.Random(11)
    texts = [[f"w{rng.randrange(3_000)}" for _ in range(80)] for _ in range(200)]
    near_duplicates = [text[: -rng.randrange(1, 8)] for text in texts]
    abstracts = [" ".join(text) for text in texts + near_duplicates + texts[:1] * 200]
    papers = [
        (str(i), "2020", "", "", "", abstract) for i, abstract in enumerate(abstracts)
    ]
    versions = [("7", "2020", "", "", "", abstract) for abstract in abstracts[30:60]]
    return graphs.write_tables(
        tmp_path_factory.mktemp("copied"), {"papers": papers + versions * 2}
    )


@pytest.fixture(
    scope="module",
    params=["medium_graph", "copied_graph", "awkward_graph", "empty_graph"],
)
def folder(request):
    return request.getfixturevalue(request.param)


def exact_cosines(spark, folder):
    """Return each ID's positive cosine similarities to all other IDs, computed by brute force."""
    rows = prepared_papers(Tables(spark, folder)).collect()
    rows = [
        row
        for row in rows
        if row.id is not None and any(row.abstract_tokens) and row.tf_idf.norm(2)
    ]
    unit_vectors = np.array(
        [row.tf_idf.toArray() / row.tf_idf.norm(2) for row in rows]
    ).reshape(len(rows), 10_000)
    ids = [row.id for row in rows]
    cosines = defaultdict(dict)
    for src_id, dot_products in zip(ids, (unit_vectors @ unit_vectors.T).tolist()):
        for dst_id, cosine in zip(ids, dot_products):
            if src_id != dst_id and cosine > cosines[src_id].get(dst_id, 0):
                cosines[src_id][dst_id] = cosine
    return cosines


def check_neighbours_and_get_quality(neighbours_df, cosines):
    """Validate the neighbours and return their total cosine similarity as a fraction of the optimum."""
    neighbours = defaultdict(list)
    for row in sorted(
        neighbours_df.collect(), key=lambda row: (-row.cosine, row.neighbour_id)
    ):
        assert row.cosine == pytest.approx(cosines[row.id][row.neighbour_id], abs=1e-11)
        assert row.neighbour_id not in neighbours[row.id]
        neighbours[row.id].append(row.neighbour_id)
        assert row.place == len(neighbours[row.id]) <= 10
    optimum = sum(
        sum(sorted(similarities.values())[-10:]) for similarities in cosines.values()
    )
    return (
        sum(
            cosines[src_id][dst_id]
            for src_id in neighbours
            for dst_id in neighbours[src_id]
        )
        / optimum
        if optimum
        else 1
    )


def test_similar_pairs_match_brute_force(spark, folder):
    expected = [
        (src_id, dst_id, cosine)
        for src_id, similarities in exact_cosines(spark, folder).items()
        for dst_id, cosine in similarities.items()
        if src_id < dst_id and cosine >= 0.97
    ]
    assert_rows(discovery.similar_paper_pairs(spark, folder), expected)


def test_nearest_papers_approximate_brute_force(spark, folder):
    assert (
        check_neighbours_and_get_quality(
            discovery.nearest_papers(spark, folder), exact_cosines(spark, folder)
        )
        >= 0.95
    )


@pytest.fixture(scope="module")
def unclustered_graph(tmp_path_factory):
    """Write synthetic abstracts of independently sampled words, so that no paper has an obvious neighbour."""
    rng = random.Random(12)
    abstracts = (
        " ".join(f"w{rng.randrange(400)}" for _ in range(30)) for _ in range(150)
    )
    papers = [
        (str(i), "2020", "", "", "", abstract) for i, abstract in enumerate(abstracts)
    ]
    return graphs.write_tables(
        tmp_path_factory.mktemp("unclustered"), {"papers": papers}
    )


def test_neighbour_search_runs_extra_passes_on_unclustered_text(
    spark, unclustered_graph, monkeypatch
):
    compare_spy = Mock(wraps=similarity._compare_in_blocks)
    monkeypatch.setattr(similarity, "_compare_in_blocks", compare_spy)
    monkeypatch.setattr(similarity, "_LARGEST_BLOCK", 3)
    neighbours_df = similarity.nearest_neighbours(
        prepared_papers(Tables(spark, unclustered_graph)), block=3
    )
    assert (
        check_neighbours_and_get_quality(
            neighbours_df, exact_cosines(spark, unclustered_graph)
        )
        >= 0.93
    )
    assert compare_spy.call_count > 3


def test_neighbour_search_is_deterministic_across_runs_and_partitioning(
    spark, unclustered_graph
):
    prepared = prepared_papers(Tables(spark, unclustered_graph))
    layouts = (prepared, prepared.repartition(3, "id"))
    assert_same_table(
        *(
            similarity.nearest_neighbours(papers, quality=0, block=4)
            for papers in layouts
        )
    )


@pytest.mark.parametrize("partitions", [1, 5, 8])
def test_range_partitions_are_sorted_and_balanced(spark, partitions):
    partitioned = range_partition_deterministically(
        spark.range(5_000).selectExpr("hex(id * id) AS key"), "key", partitions
    )
    keys, partition_ids = zip(
        *partitioned.select("key", F.spark_partition_id()).collect()
    )
    assert list(keys) == sorted(f"{i**2:X}" for i in range(5_000))
    assert np.bincount(partition_ids) == pytest.approx(
        [5_000 / partitions] * partitions, rel=0.5
    )


def test_neighbour_search_raises_when_quality_target_is_unreachable(
    spark, unclustered_graph, monkeypatch
):
    monkeypatch.setattr(similarity, "_LARGEST_BLOCK", 1)
    monkeypatch.setattr(similarity, "_FRUITLESS_PASSES", 1)
    with pytest.raises(RuntimeError, match="of the best"):
        similarity.nearest_neighbours(
            prepared_papers(Tables(spark, unclustered_graph)), block=1
        )


def test_cosine_computation_for_skewed_ids_is_balanced_across_tasks(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 20)
    vectors = spark.range(400).selectExpr(
        "string(id % 2) AS id", "array(int(id / 2)) AS slots", "array(1D) AS values"
    )
    cosines = similarity._compute_pair_cosines(
        spark.createDataFrame([("0", "1")], PAIR_SCHEMA), vectors
    )
    partition_stats = (
        cosines.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("cosine"))
        .collect()
    )
    _, counts, totals = zip(*partition_stats)
    assert (sum(counts), sum(totals)) == (200 * 200, 200) and max(counts) < 0.4 * sum(
        counts
    )


def test_neighbour_features_count_common_neighbours_of_hub_nodes(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 20)
    papers = [str(i) for i in range(200)]
    edges = [(paper, hub) for paper in papers for hub in "ab"] + [("a", "b")]
    pairs = spark.createDataFrame([(paper, "a") for paper in papers], PAIR_SCHEMA)
    features = graph.compute_neighbour_features(
        pairs, spark.createDataFrame(edges, PAIR_SCHEMA)
    )
    assert_rows(
        features,
        [(paper, "a", 2, 201, 1, 1 / 202, float(1 / np.log(201))) for paper in papers],
    )


def test_pagerank_matches_exact_solution_with_relay_nodes(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(graph, "LINKS_PER_RELAY", 7)
    n_nodes, damping = 60, 0.5
    edges = (
        {(0, cited) for cited in range(1, 50)}
        | {(citing, 0) for citing in range(30, 58)}
        | {(58, 59), (59, 58)}
    )
    transitions = np.zeros((n_nodes, n_nodes))
    transitions[tuple(zip(*edges))] = 1
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(
        np.eye(n_nodes) - damping * transitions.T,
        np.full(n_nodes, (1 - damping) / n_nodes),
    )

    citations = spark.createDataFrame(
        [(str(citing), str(cited)) for citing, cited in edges], PAIR_SCHEMA
    )
    ranks = graph.compute_pagerank(citations, damping).select("id", "influence")
    assert_rows(ranks, [(str(paper), float(rank)) for paper, rank in enumerate(exact)])


def test_long_chain_and_large_star_each_form_one_connected_component(spark):
    chain = spark.range(3_000).selectExpr(
        "concat('c', id) AS src_id", "concat('c', id + 1) AS dst_id"
    )
    star = spark.range(5_000).selectExpr("concat('s', id)", "'star'")
    components = (
        graph.connected_components(chain.union(star))
        .groupBy("component", "component_size")
        .count()
    )
    assert_rows(components, [("c0", 3_001, 3_001), ("s0", 5_001, 5_001)])


def test_pagerank_converges_on_closed_cycle_after_pruning_rest_of_graph(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "MIN_NODES_TO_NARROW", 20)
    monkeypatch.setattr(graph, "LINKS_PER_RELAY", 2)
    calls, propagate = [], graph._pass_on
    monkeypatch.setattr(
        graph,
        "_pass_on",
        lambda masses, flows: calls.append(flows) or propagate(masses, flows),
    )
    n_nodes, damping = 40, 0.4
    edges = {(citing, citing // 3) for citing in range(3, n_nodes)} | {
        (0, 1),
        (1, 0),
        (1, 2),
        (2, 0),
        (1, 3),
    }
    transitions = np.zeros((n_nodes, n_nodes))
    transitions[tuple(zip(*edges))] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(
        np.eye(n_nodes) - damping * transitions.T,
        np.full(n_nodes, (1 - damping) / n_nodes),
    )

    citations = spark.createDataFrame(
        [(str(citing), str(cited)) for citing, cited in edges], PAIR_SCHEMA
    )
    ranks = graph.compute_pagerank(citations, damping).select("id", "influence")
    assert_rows(ranks, [(str(paper), float(rank)) for paper, rank in enumerate(exact)])
    assert sum(flows is calls[0] for flows in calls) == 9

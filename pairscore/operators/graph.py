"""Citation graph features for papers and pairs. Duplicate edges and self-citations are ignored."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.functions.measures import safe_divide_sql
from pairscore.operators.joins import grid_join, salted_join
from pairscore.operators.pairs import attach_endpoints
from pairscore.sources.scratch import Scratch, materialize
from pairscore.sources.tables import PAIR_KEY
from pairscore.tasks import label_connected_components

# A paper with more outgoing edges than this is split into relay nodes to spread its edges across tasks.
LINKS_PER_RELAY = 10_000
# Number of PageRank iterations between checkpoints.
_STEPS_PER_CHECKPOINT = 8
# Below this graph size, an iteration costs the same regardless of how many nodes have converged.
MIN_NODES_TO_NARROW = 20_000


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct directed edges, excluding self-loops."""
    return edges.select(*PAIR_KEY).filter("src_id != dst_id").distinct()


def compute_neighbour_features(pairs: DataFrame, citations: DataFrame) -> DataFrame:
    """Compute undirected neighbourhood features for each distinct pair, excluding self-pairs.

    Returns both degrees, ``common_neighbours``, ``jaccard`` and ``weighted_neighbours`` (the Adamic-Adar
    index). Only the neighbours of the lower-degree endpoint are enumerated and checked against the other
    endpoint, so the cost of a pair is bounded by its smaller degree even if one paper is highly cited.
    """
    neighbours = materialize(
        deduplicate_edges(_symmetrize_edges(citations)).toDF("id", "via"), "neighbours"
    )
    degrees = materialize(
        neighbours.groupBy("id").agg(F.count("*").alias("degree")), "degrees"
    )
    pair_degrees = attach_endpoints(
        deduplicate_edges(pairs), degrees, how="left"
    ).fillna(0)
    pair_degrees = materialize(
        pair_degrees.toDF(*PAIR_KEY, "src_degree", "dst_degree"), "pair-degrees"
    )

    src_is_smaller = "src_degree <= dst_degree"
    endpoints = pair_degrees.selectExpr(
        *PAIR_KEY,
        f"if({src_is_smaller}, src_id, dst_id) AS id",
        f"if({src_is_smaller}, dst_id, src_id) AS far",
    )
    wedges = materialize(
        grid_join(endpoints, neighbours, ["id"]).filter("via != far").drop("id"),
        "wedges",
    )
    # The join key is skewed: all papers citing the same two highly cited papers look up the same edge.
    closed_wedges = salted_join(
        wedges, neighbours.toDF("far", "via"), ["far", "via"], "left_semi"
    ).select(*PAIR_KEY, "via")
    with_degree = salted_join(
        closed_wedges, degrees.toDF("via", "degree"), ["via"], keys_of=neighbours
    )
    overlap = with_degree.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("common_neighbours"),
        F.sum(1 / F.log("degree")).alias("weighted_neighbours"),
    )

    jaccard = safe_divide_sql(
        "common_neighbours", "src_degree + dst_degree - common_neighbours"
    )
    features = pair_degrees.join(overlap, list(PAIR_KEY), "left").fillna(0)
    return features.selectExpr(
        *pair_degrees.columns,
        "common_neighbours",
        f"{jaccard} AS jaccard",
        "weighted_neighbours",
    )


def find_two_hop_candidates(citations: DataFrame) -> DataFrame:
    """Return pairs with a two-hop citation path but no direct citation, with the path count in ``paths``."""
    links = materialize(deduplicate_edges(citations), "links")
    paths = grid_join(links.toDF("src_id", "via"), links.toDF("via", "dst_id"), ["via"])
    path_counts = (
        paths.filter("src_id != dst_id")
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("paths"))
    )
    return path_counts.join(links, list(PAIR_KEY), "left_anti")


def compute_pagerank(
    citations: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute ``cited_by`` (in-degree), ``cites`` (out-degree) and ``influence`` (PageRank) per linked paper.

    Dangling nodes (papers that cite nothing) distribute their mass uniformly, which only scales the result.
    The iteration therefore solves ``mass = 1 + damping * inflow`` and normalizes at the end. It stops once no
    mass changes by more than ``tolerance``, which then also bounds every paper's relative error.
    """
    if not 0 < damping < 1:
        raise ValueError(f"The damping must lie between 0 and 1, not {damping}.")
    with Scratch(citations.sparkSession, "rank") as scratch:
        links = scratch.materialize(deduplicate_edges(citations))
        endpoints = links.selectExpr(
            "posexplode(array(src_id, dst_id)) AS (side, id)"
        ).groupBy("id")
        edge_counts = endpoints.agg(
            F.expr("sum(side) AS cited_by"), F.expr("sum(1 - side) AS cites")
        )
        degrees = scratch.materialize(
            edge_counts.withColumn("number", F.monotonically_increasing_id())
        )
        transitions = scratch.materialize(_build_transitions(links, degrees, damping))

        initial_masses = degrees.selectExpr("number AS id", "0 AS relay", "1D AS mass")
        masses = _iterate_until_converged(
            initial_masses, transitions, tolerance, scratch
        ).filter("relay = 0")
        total_mass = masses.selectExpr("sum(mass)").first()[0]
        influence = masses.select(
            F.col("id").alias("number"), (F.col("mass") / total_mass).alias("influence")
        )
        return materialize(degrees.join(influence, "number").drop("number"), "ranks")


def connected_components(citations: DataFrame) -> DataFrame:
    """Return each linked paper's weakly connected ``component`` (its smallest id) and ``component_size``.

    Each iteration merges every node into the lowest-ranked node connected to it within any batch of edges,
    then continues on the contracted graph. Ranks are hashes reseeded on every iteration, so even if no batch
    contains two adjacent edges, the graph is expected to shrink by a constant factor per iteration.
    """
    with Scratch(citations.sparkSession, "components") as scratch:
        links, levels = citations.select(*PAIR_KEY).filter("src_id != dst_id"), []
        while not (levels and links.isEmpty()):
            levels.append(
                scratch.materialize(_find_merge_targets(links, seed=len(levels)))
            )
            with_roots = attach_endpoints(links, levels[-1])
            contracted = with_roots.selectExpr(
                "least(root_from, root_to) AS src_id",
                "greatest(root_from, root_to) AS dst_id",
            )
            links = scratch.materialize(deduplicate_edges(contracted))

        roots = levels.pop()
        for level in reversed(levels):
            resolved = salted_join(level, roots.toDF("root", "final"), ["root"], "left")
            roots = scratch.materialize(
                resolved.selectExpr("id", "coalesce(final, root) AS root")
            )
        components = roots.groupBy("root").agg(
            F.expr("min(id) AS component"), F.expr("count(*) AS component_size")
        )
        return materialize(
            salted_join(roots, components, ["root"]).drop("root"), "components"
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, src_id, dst_id, dst_id, src_id) AS (src_id, dst_id)"
    )


def _find_merge_targets(links: DataFrame, seed: int) -> DataFrame:
    """Map each linked ``id`` to the ``root`` it merges into."""
    ranked = links.selectExpr(
        *PAIR_KEY,
        *(f"xxhash64({seed}, {id_col}) AS {id_col}_rank" for id_col in PAIR_KEY),
    )
    id_type = links.schema["src_id"].dataType.simpleString()
    local_roots = ranked.mapInArrow(
        lambda batches: map(_find_local_roots, batches),
        f"id {id_type}, root {id_type}, rank long",
    )
    return local_roots.groupBy("id").agg(F.expr("min(struct(rank, root)).root AS root"))


def _find_local_roots(links: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node of its connected component within this batch."""
    endpoints = pa.concat_arrays(links.columns[:2]).dictionary_encode()
    rank = np.empty(len(endpoints.dictionary), np.int64)
    rank[endpoints.indices] = np.concatenate(links.columns[2:])
    rank_order = np.argsort(rank)
    root_indices = label_connected_components(
        np.argsort(rank_order)[endpoints.indices].reshape(2, -1), len(rank)
    )
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        {
            "id": nodes,
            "root": nodes.take(root_indices),
            "rank": rank[rank_order[root_indices]],
        }
    )


def _build_transitions(
    links: DataFrame, degrees: DataFrame, damping: float
) -> DataFrame:
    """Build the transition weights (``share``) from each node (``id``, ``relay``) to (``to_id``, ``to_relay``).

    Relay 0 is the paper itself and sends its full mass to each of its other relays, if any. It also has a
    zero-weight self-loop, which keeps uncited papers in the table and carries the ``fixed`` inflow of 1.
    """
    num_relays = F.greatest(F.ceil(F.col("cites") / LINKS_PER_RELAY), F.lit(1)).cast(
        "int"
    )
    indexed_links = attach_endpoints(
        links, degrees.select("id", "number", "cites")
    ).withColumnRenamed("cites_from", "cites")
    citation_transitions = indexed_links.select(
        "number_from",
        F.pmod(F.hash("dst_id"), num_relays),
        "number_to",
        F.lit(0),
        damping / F.col("cites"),
        F.lit(0.0),
    )
    relays = degrees.select(
        "number", F.explode(F.sequence(F.lit(0), num_relays - 1)).alias("to_relay")
    )
    relay_transitions = relays.selectExpr(
        "number",
        "0",
        "number",
        "to_relay",
        "double(to_relay > 0)",
        "double(to_relay = 0)",
    )
    columns = ("id", "relay", "to_id", "to_relay", "share", "fixed")
    return citation_transitions.toDF(*columns).union(relay_transitions.toDF(*columns))


def _iterate_until_converged(
    masses: DataFrame, transitions: DataFrame, tolerance: float, scratch: Scratch
) -> DataFrame:
    """Iterate until a step over all transitions changes no mass by more than ``tolerance``.

    Most papers converge long before those in closed citation cycles. Once the majority have converged, the
    remaining subgraph is iterated to convergence before the next step over the full graph.
    """
    # Spark infers this filter for only some steps. Making it explicit lets all steps reuse one shuffle of the transitions.
    transitions = transitions.filter("isnotnull(to_id) AND isnotnull(to_relay)")
    steps = _STEPS_PER_CHECKPOINT
    is_unconverged = F.col("change") > tolerance
    is_active = F.col("change") > tolerance / 100
    while True:
        for _ in range(steps):
            masses = _pass_on(masses, transitions)
        masses = scratch.materialize(masses)
        num_unconverged, num_active, num_nodes = masses.select(
            F.count_if(is_unconverged), F.count_if(is_active), F.count("*")
        ).first()
        if not num_unconverged:
            return masses
        if (
            steps == 1
            or num_nodes < MIN_NODES_TO_NARROW
            or 2 * num_active > masses.filter("relay = 0").count()
        ):
            steps = _STEPS_PER_CHECKPOINT
            continue
        active_ids = scratch.materialize(masses.filter(is_active).select("id"))
        converged = scratch.materialize(masses.join(active_ids, "id", "left_anti"))
        active_transitions = scratch.materialize(
            _restrict_transitions(active_ids, transitions, converged)
        )
        masses = converged.union(
            _iterate_until_converged(
                masses.join(active_ids, "id", "left_semi"),
                active_transitions,
                tolerance,
                scratch,
            )
        )
        steps = 1


def _restrict_transitions(
    ids: DataFrame, transitions: DataFrame, converged: DataFrame
) -> DataFrame:
    """Restrict transitions to the subgraph of ``ids``, treating inflow from ``converged`` nodes as fixed."""
    incoming = salted_join(transitions, ids.toDF("to_id"), ["to_id"], "left_semi").join(
        converged, ["id", "relay"], "left"
    )
    redirected = incoming.selectExpr(
        "if(mass IS NULL, id, to_id) AS id",
        "if(mass IS NULL, relay, 0) AS relay",
        "to_id",
        "to_relay",
        "if(mass IS NULL, share, 0) AS share",
        "fixed + coalesce(share * mass, 0) AS fixed",
    )
    return redirected.groupBy(*redirected.columns[:-1]).agg(
        F.expr("sum(fixed) AS fixed")
    )


def _pass_on(masses: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one PageRank iteration. ``change`` is the absolute change in mass, less a floating-point tolerance."""
    inflows = transitions.join(masses.hint("shuffle_hash"), ["id", "relay"]).groupBy(
        "to_id", "to_relay"
    )
    return inflows.agg(
        F.expr("sum(share * mass + fixed) AS mass"),
        F.expr("max(mass) FILTER (WHERE share = 0) AS before"),
    ).selectExpr(
        "to_id AS id",
        "to_relay AS relay",
        "mass",
        "abs(mass - before) - 1e-12 * mass AS change",
    )

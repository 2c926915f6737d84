"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021):

1. Deduplicate identical shingle sets and assign similar documents to groups of bounded size.
2. Store each group with the union of its shingles, which forms its column of the matrix.
3. The matrix is sparse, so two groups are candidates only if their prefixes share a shingle (a matrix row).
4. A query's overlap with a group's union is an upper bound on its overlap with any member. Members are
   compared individually only if that bound reaches the threshold.

Matching pairs are never shuffled. Tasks emit a link count per document and one edge that preserves connectivity.
When only the components are needed, comparisons between groups already known to be connected are skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.llm.arrays import (
    lengths_to_offsets,
    list_column,
    lengths_to_segment_ids,
    sum_segments,
    runs,
    split_text_batches,
    align_batches_to_groups,
)
from pairscore.llm.documents import join_numeric_lookup, join_sparse, deduplicate_by_id
from pairscore.llm.shingle_prefixes import CLASS_SHIFT, ShingleOrder
from pairscore.llm.words import shingle_sets
from pairscore.operators.graph import connected_components
from pairscore.operators.joins import (
    grid_join,
    lookup_join,
    salted_join,
    shuffle_partitions,
)
from pairscore.sources.scratch import Scratch, materialize
from pairscore.tasks import label_connected_components

# Approximate shingle and document limits per group. Larger groups are split into parts that probe each other.
GROUP_SHINGLES = 1 << 18
GROUP_DOCUMENTS = 1 << 9
# Up to this many parts per anchor, comparing all of them is cheaper than an extra pass to prune comparisons.
FEW_GROUPS = 64

_COLUMN_BATCH_SIZE = 4096
_GROUP_SCHEMA = "group_id long, doc_ids array<long>, copies array<long>, sizes array<long>, shingles array<long>, places array<int>"
_LINK_SCHEMA = "doc_id long, linked_id long, n_links long"


class _DocumentGroup(NamedTuple):
    """Group members, the sorted union of their ``shingles``, and their concatenated indices into it (``places``)."""

    doc_ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray
    places: np.ndarray


def link_documents(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    count_links: bool = True,
) -> DataFrame:
    """Link documents with a Jaccard similarity of at least ``min_percent`` percent and find connected components.

    Each document is represented by the distinct shingles of its full text, with A-Z lowercased, compared by
    64-bit hash. A text shorter than a shingle counts as one shingle. Null or blank texts have no links.

    Returns one row per document after ``deduplicate_by_id``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in its component, possibly its own) and ``n_links`` (the number of documents it is linked to).

    Counting links is quadratic in the number of distinct texts in a near-duplicate cluster. Disabling
    ``count_links`` omits ``n_links``, gives the same components, and processes dense clusters in linear time.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "A shingle needs at least one word, and min_percent must lie from 1 to 100."
        )
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    shingle_order = ShingleOrder.of(texts, shingle_words, min_percent)
    with Scratch(documents.sparkSession, "jaccard") as scratch:
        doc_summaries = scratch.materialize(shingle_order.describe(texts))
        distinct_sets = scratch.materialize(_deduplicate_sets(doc_summaries))
        distinct_texts = join_numeric_lookup(
            texts, distinct_sets.select("doc_id"), "doc_id", "left_semi"
        )
        anchored = _with_anchor(
            scratch.materialize(
                shingle_order.shared_prefixes(
                    distinct_texts, distinct_sets.drop("digest")
                )
            )
        )
        search = _SimilaritySearch(texts, shingle_words, min_percent, scratch)
        links = (
            search.all_links(anchored)
            if count_links
            else search.connecting_links(anchored)
        )

        degrees = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
        linked_docs = degrees.join(
            _find_components(links).select("doc_id", "component"), "doc_id"
        )
        duplicate_sets = distinct_sets.join(linked_docs, "doc_id", "left").filter(
            "copies > 1 OR n_links > 0"
        )
        set_components = duplicate_sets.selectExpr(
            "digest",
            "coalesce(component, doc_id) AS component_id",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
        joined = salted_join(
            doc_summaries.select("doc_id", "n_shingles", "digest"),
            set_components,
            ["digest"],
            "left",
        )
        columns = [
            "doc_id",
            "n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
        ]
        if count_links:
            columns.append("coalesce(n_links, 0) AS n_links")
        return materialize(joined.selectExpr(*columns), "components")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each component found by ``link_documents``."""
    duplicates = link_documents(
        documents, shingle_words, min_percent, count_links=False
    ).filter("doc_id != component_id")
    return join_numeric_lookup(
        deduplicate_by_id(documents), duplicates.select("doc_id"), "doc_id", "left_anti"
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    """Finds links among documents with a ``prefix`` and an ``anchor``, materialized as ``_LINK_SCHEMA`` rows."""

    texts: DataFrame
    shingle_words: int
    percent: int
    scratch: Scratch

    def all_links(self, anchored: DataFrame) -> DataFrame:
        """Find all links, counting each exactly once."""
        members = _assign_groups(anchored)
        return self._compare(members, self._all_visits(members))

    def connecting_links(self, anchored: DataFrame) -> DataFrame:
        """Find enough links to produce the same components as ``all_links``. The link counts are not meaningful.

        The first pass compares the groups of each skewed anchor along a binary tree, and the tree roots with each
        other. Large clusters found this way get their own groups, which are compared only with groups outside them.
        """
        skewed_members = _assign_groups(anchored).filter("parts > 1")
        if skewed_members.filter(f"parts > {FEW_GROUPS}").isEmpty():
            return self.all_links(anchored)
        initial_links = self._compare(
            skewed_members,
            self._all_visits(skewed_members.filter("part = 0"))
            .union(_plan_tree_probes(skewed_members))
            .distinct(),
        )

        large_components = _find_components(initial_links).filter(
            f"component_size > {GROUP_DOCUMENTS}"
        )
        clusters = self.scratch.materialize(
            large_components.selectExpr("doc_id", "component AS cluster")
        )
        clustered = join_numeric_lookup(anchored, clusters, "doc_id", "left")
        members = _assign_groups(
            clustered.withColumn("anchor", F.xxhash64("anchor", "cluster"))
        )
        prefix_matrix = self.scratch.materialize(
            _build_prefix_matrix(members, "cluster")
        )
        probes = _plan_group_probes(
            self.scratch.materialize(_with_connected(prefix_matrix)), self.percent
        )
        return initial_links.union(self._compare(members, probes))

    def _all_visits(self, members: DataFrame) -> DataFrame:
        return _plan_group_probes(
            self.scratch.materialize(_build_prefix_matrix(members)).withColumn(
                "connected", F.lit(False)
            ),
            self.percent,
        )

    def _compare(self, members: DataFrame, probes: DataFrame) -> DataFrame:
        groups = self.scratch.materialize(
            _build_group_unions(self.texts, members, self.shingle_words)
        )
        return self.scratch.materialize(
            _links(groups, self.scratch.materialize(probes), self.percent)
        )


def _find_components(links: DataFrame) -> DataFrame:
    edges = links.selectExpr("doc_id AS src_id", "linked_id AS dst_id")
    return connected_components(edges).withColumnRenamed("id", "doc_id")


def _deduplicate_sets(doc_summaries: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with its smallest id and its number of ``copies``."""
    set_columns = (
        F.first(name).alias(name)
        for name in ("n_shingles", "rare_beyond_prefix", "common_prefix")
    )
    by_digest = doc_summaries.filter("n_shingles > 0").groupBy("digest")
    return by_digest.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *set_columns
    )


def _with_anchor(prefixes: DataFrame) -> DataFrame:
    """Add ``anchor``, the prefix's first shingle in its highest frequency class. Near duplicates tend to share it."""
    in_last_class = f"shiftright(rank, {CLASS_SHIFT}) = shiftright(element_at(prefix, -1), {CLASS_SHIFT})"
    return prefixes.withColumn(
        "anchor", F.expr(f"filter(prefix, rank -> {in_last_class})[0]")
    )


def _assign_groups(anchored: DataFrame) -> DataFrame:
    """Hash-partition each anchor's documents into ``parts`` groups, adding ``part`` and ``group_id``."""
    num_parts = F.expr(
        f"ceil(greatest(sum(n_shingles) / {GROUP_SHINGLES}, count(*) / {GROUP_DOCUMENTS})) AS parts"
    )
    skewed_anchors = anchored.groupBy("anchor").agg(num_parts).filter("parts > 1")
    assigned = lookup_join(anchored, skewed_anchors, ["anchor"], "left").fillna(
        1, "parts"
    )
    assigned = assigned.withColumn("part", F.expr("pmod(xxhash64(doc_id), parts)"))
    return assigned.withColumn("group_id", F.xxhash64("anchor", "part"))


def _build_group_unions(
    texts: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Return one row per group, with the fields of ``_DocumentGroup``."""

    def aggregate_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in align_batches_to_groups(split_text_batches(batches), "group_id"):
            hashes, sizes = shingle_sets(chunk["text"], shingle_words)
            group_starts, doc_counts = runs(chunk["group_id"].to_numpy())
            shingle_counts = sum_segments(sizes, doc_counts)
            hashes_by_group = np.split(
                hashes.view(np.int64), lengths_to_offsets(shingle_counts)[1:-1]
            )
            unions, union_indices = zip(
                *(
                    np.unique(group_hashes, return_inverse=True)
                    for group_hashes in hashes_by_group
                )
            )
            yield pa.record_batch(
                {
                    "group_id": chunk["group_id"].take(group_starts),
                    "doc_ids": list_column(chunk["doc_id"], doc_counts),
                    "copies": list_column(chunk["copies"], doc_counts),
                    "sizes": list_column(sizes, doc_counts),
                    "shingles": list_column(
                        np.concatenate(unions), [len(union) for union in unions]
                    ),
                    "places": list_column(
                        np.concatenate(union_indices).astype(np.int32), shingle_counts
                    ),
                }
            )

    member_texts = join_numeric_lookup(
        texts, members.select("doc_id", "group_id", "copies"), "doc_id"
    )
    return (
        member_texts.repartition("group_id")
        .sortWithinPartitions("group_id")
        .mapInArrow(aggregate_groups, _GROUP_SCHEMA)
    )


def _build_prefix_matrix(members: DataFrame, *group_columns: str) -> DataFrame:
    """Return one entry per prefix shingle and group, with its member count and minimum and maximum set size."""
    entries = members.withColumn("rank", F.explode("prefix")).groupBy(
        "rank", "group_id", *group_columns
    )
    return entries.agg(
        *map(
            F.expr,
            (
                "count(*) AS holders",
                "min(n_shingles) AS least",
                "max(n_shingles) AS most",
            ),
        )
    )


def _with_connected(matrix: DataFrame) -> DataFrame:
    """Replace ``cluster`` with ``connected``, which flags the entries of each matrix row's most frequent cluster."""
    dominant_clusters = (
        matrix.filter("cluster IS NOT NULL")
        .groupBy("rank")
        .agg(F.mode("cluster", True).alias("largest"))
    )
    joined = lookup_join(matrix, dominant_clusters, ["rank"], "left")
    return joined.selectExpr(
        "* EXCEPT (cluster, largest)", "(cluster = largest) IS TRUE AS connected"
    )


def _plan_group_probes(matrix: DataFrame, min_percent: int) -> DataFrame:
    """Plan which groups probe each ``host_id``. The smaller group probes the larger; hosts also map to themselves.

    Two ``connected`` entries in the same matrix row are never paired.
    """
    other_matrix = matrix.withColumnsRenamed(
        {name: f"other_{name}" for name in matrix.columns if name != "rank"}
    )
    size_filter = f"100 * most >= {min_percent} * other_least AND 100 * other_most >= {min_percent} * least"
    candidates = grid_join(matrix.filter("NOT connected"), other_matrix, ["rank"])
    candidates = candidates.filter(
        f"(other_connected OR group_id < other_group_id) AND {size_filter}"
    )
    pairs = candidates.groupBy("group_id", "other_group_id").agg(
        F.expr(
            "if(sum(holders) >= sum(other_holders), group_id, other_group_id) AS host_id"
        )
    )
    return pairs.selectExpr(
        "host_id", "explode(array(group_id, other_group_id)) AS group_id"
    ).distinct()


def _plan_tree_probes(members: DataFrame) -> DataFrame:
    """Plan a probe from part n of each anchor to its parent, part n div 2, unless the parent is empty."""
    groups = members.selectExpr(
        "group_id", "xxhash64(anchor, part DIV 2) AS host_id"
    ).distinct()
    groups_with_parent = groups.join(
        groups.selectExpr("group_id AS host_id"), "host_id", "left_semi"
    )
    return groups_with_parent.selectExpr(
        "host_id", "explode(array(host_id, group_id)) AS group_id"
    )


def _links(groups: DataFrame, probes: DataFrame, min_percent: int) -> DataFrame:
    """Find links within each group, and between each host and its probe groups, one probe group at a time."""

    def find_links(
        batches: Iterator[pa.RecordBatch], within_group: bool
    ) -> Iterator[pa.RecordBatch]:
        host = None
        for batch in batches:
            link_arrays = [np.empty((3, 0), np.int64)]
            for row, is_probe in enumerate(batch["visiting"].to_pylist()):
                group = _DocumentGroup(
                    *(
                        batch[name][row].values.to_numpy()
                        for name in _DocumentGroup._fields
                    )
                )
                host = host if is_probe else group
                if is_probe or within_group:
                    link_arrays.append(_open(host, group, min_percent))
            yield pa.record_batch(
                list(np.hstack(link_arrays)), ["doc_id", "linked_id", "n_links"]
            )

    multi_doc_groups = groups.filter("size(doc_ids) > 1").withColumn(
        "visiting", F.lit(False)
    )
    joined = join_sparse(groups, probes, "group_id").withColumn(
        "visiting", F.expr("group_id != host_id")
    )
    partitioned = joined.repartition(shuffle_partitions(groups.sparkSession), "host_id")
    cross_group_links = partitioned.sortWithinPartitions(
        "host_id", "visiting"
    ).mapInArrow(partial(find_links, within_group=False), _LINK_SCHEMA)
    return multi_doc_groups.mapInArrow(
        partial(find_links, within_group=True), _LINK_SCHEMA
    ).union(cross_group_links)


def _open(
    host: _DocumentGroup, queries: _DocumentGroup, min_percent: int
) -> np.ndarray:
    """Compare two groups and return three rows: linked document ids, their cluster representatives and link counts."""
    within_group = host is queries
    host_indices = np.searchsorted(host.shingles, queries.shingles, side="right") - 1
    is_shared = (
        np.bincount(host.places) > 1
        if within_group
        else host.shingles[host_indices] == queries.shingles
    )
    overlap_bounds = sum_segments(is_shared[queries.places], queries.sizes)
    candidates = np.flatnonzero(
        100 * overlap_bounds
        >= min_percent * np.maximum(queries.sizes, host.sizes.min())
    )
    if not len(candidates):
        return np.empty((3, 0), np.int64)

    shared_indices = np.flatnonzero(is_shared)
    overlaps = np.zeros((len(candidates), len(host.sizes)), np.int32)
    for start in range(0, len(shared_indices), _COLUMN_BATCH_SIZE):
        columns = shared_indices[start : start + _COLUMN_BATCH_SIZE]
        overlaps += (
            _build_incidence_matrix(queries, columns)[candidates]
            @ _build_incidence_matrix(host, host_indices[columns]).T
        ).astype(np.int32)
    # The size of the union of two sets is the sum of their sizes minus their overlap.
    is_link = (
        np.int64(100 + min_percent) * overlaps - min_percent * host.sizes
        >= min_percent * queries.sizes[candidates, None]
    )

    if within_group:
        is_link[np.arange(len(candidates)), candidates] = False
        ids = host.doc_ids
        rows = candidates
        n_links = host.copies[candidates] @ is_link
    else:
        ids = np.append(host.doc_ids, queries.doc_ids[candidates])
        rows = len(host.sizes) + np.arange(len(candidates))
        n_links = np.append(queries.copies[candidates] @ is_link, is_link @ host.copies)
    return np.stack(
        [ids, ids[_label_matrix_components(is_link, rows, len(ids))], n_links]
    )[:, n_links > 0]


def _label_matrix_components(
    is_link: np.ndarray, rows: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Run ``label_connected_components`` on an adjacency matrix from the nodes in ``rows`` to nodes 0, 1, 2, ...

    The first link of each row and column connects a dense matrix. A second pass adds only links between components.
    """
    linked_rows = np.flatnonzero(is_link.any(axis=1))
    linked_columns = np.flatnonzero(is_link.any(axis=0))
    row_edges = [rows[linked_rows], is_link.argmax(axis=1)[linked_rows]]
    column_edges = [rows[is_link.argmax(axis=0)[linked_columns]], linked_columns]
    labels = label_connected_components(np.hstack([row_edges, column_edges]), num_nodes)
    row, column = np.nonzero(
        is_link & (labels[rows, None] != labels[: is_link.shape[1]])
    )
    return label_connected_components(labels[np.stack([rows[row], column])], num_nodes)[
        labels
    ]


def _build_incidence_matrix(
    group: _DocumentGroup, union_indices: np.ndarray
) -> np.ndarray:
    """Build a binary member-by-shingle matrix for the given indices into the group's shingle union."""
    column_lookup = np.full(len(group.shingles), len(union_indices))
    column_lookup[union_indices] = np.arange(len(union_indices))
    matrix = np.zeros((len(group.sizes), len(union_indices) + 1), np.float32)
    matrix[lengths_to_segment_ids(group.sizes), column_lookup[group.places]] = 1
    return matrix[:, :-1]

"""Joins of (citing, cited) pairs with paper attributes and known citations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairscore.functions.bags import (
    keys_as_bag,
    pack,
    filter_bag_by_sketch,
    filter_map_by_sketch,
    sketch,
    unpack,
)
from pairscore.functions.deflating import Deflater
from pairscore.operators.joins import (
    salted_join,
    with_membership_flag,
    with_unique_match,
)
from pairscore.sources.tables import PAIR_KEY

# Maximum number of pairs whose ids are broadcast, as two 8-byte hashes per pair.
MAX_BROADCAST_PAIRS = 1_000_000


def attach_endpoints(
    pairs: DataFrame,
    citing: DataFrame,
    cited: DataFrame | None = None,
    how: str = "inner",
    texts: Sequence[str] = (),
) -> DataFrame:
    """Join each pair with the columns of its two papers, suffixed ``_from`` and ``_to``.

    ``citing`` and ``cited`` (by default the same table) should have an ``id`` and only the required
    columns, since those of ``citing`` are shuffled once per pair. Ids are matched as exact strings. An
    unmatched id drops the pair unless ``how`` is ``left``, and a duplicate id yields one row per match.
    String columns of ``citing`` listed in ``texts`` are compressed for the shuffle, which helps for long text.
    """
    cited = citing if cited is None else cited
    if texts:
        deflater = Deflater.fit(citing, texts)
        return deflater.inflate(
            attach_endpoints(pairs, deflater.deflate(citing), cited, how), "_from"
        )
    sources = _select_endpoint_columns(citing, "src_id", "from")
    destinations = _select_endpoint_columns(cited, "dst_id", "to")
    # Both joins salt the same ids, so Spark counts them once and can reuse one shuffle of the papers.
    ids = pairs.selectExpr("explode(array(src_id, dst_id))")
    with_source = salted_join(
        pairs, sources, ["src_id"], how, keys_of=ids.toDF("src_id")
    )
    with_endpoints = salted_join(
        with_source, destinations, ["dst_id"], how, keys_of=ids.toDF("dst_id")
    )
    return with_endpoints.selectExpr(
        *pairs.columns, *sources.columns[1:], *destinations.columns[1:]
    )


def attach_for_comparison(
    pairs: DataFrame,
    papers: DataFrame,
    citing_cols: Sequence[str],
    bags: Sequence[str],
    maps: Sequence[str] = (),
    keep_packed: bool = False,
) -> DataFrame:
    """Attach ``citing_cols`` and all cited-paper columns as in ``attach_endpoints``, for intersecting ``bags``.

    To avoid shuffling full bags once per pair, each pair is first joined with a small sketch of its cited
    paper, which is used to prefilter the citing paper's items. The filter never drops a shared item.
    Bags are packed into strings for every shuffle, and are returned packed if ``keep_packed`` is set.
    The citing paper's ``maps`` are also prefiltered, by key.
    """
    if not bags and not maps:
        return attach_endpoints(pairs, papers.select("id", *citing_cols), papers)
    sketched = papers.withColumn("_sketch", sketch(*bags, *map(keys_as_bag, maps)))
    packed = sketched.withColumns({bag: pack(bag) for bag in bags})
    sources = _select_endpoint_columns(packed, "src_id", "from")
    destinations = _select_endpoint_columns(packed, "dst_id", "to")
    ids = pairs.selectExpr("explode(array(src_id, dst_id))")
    source_cols = [f"{name}_from" for name in citing_cols]

    cited_sketch = _depend_on_all_columns(destinations, F.col("_sketch_to"))
    with_sketch = with_unique_match(
        pairs, destinations, "dst_id", "_sketch", cited_sketch, ids.toDF("dst_id")
    )
    with_source = salted_join(
        with_sketch, sources, ["src_id"], keys_of=ids.toDF("src_id")
    )
    filtered_cols = {
        f"{bag}_from": filter_bag_by_sketch(f"{bag}_from", "_sketch", packed=True)
        for bag in bags
    }
    filtered_cols |= {
        f"{name}_from": filter_map_by_sketch(f"{name}_from", "_sketch") for name in maps
    }
    prefiltered = with_source.withColumn(
        "_sketch", _depend_on_all_columns(sources, F.col("_sketch"))
    ).withColumns(filtered_cols)
    projected = prefiltered.select(*pairs.columns, *source_cols)
    with_endpoints = salted_join(
        projected, destinations, ["dst_id"], keys_of=ids.toDF("dst_id")
    )
    cited_bags = {
        f"{bag}_to": _depend_on_all_columns(destinations, F.col(f"{bag}_to"))
        for bag in bags
    }
    unpacked_bags = (
        {}
        if keep_packed
        else {
            f"{bag}_{suffix}": unpack(f"{bag}_{suffix}")
            for bag in bags
            for suffix in ("from", "to")
        }
    )
    joined = with_endpoints.withColumns(cited_bags).withColumns(unpacked_bags)
    return joined.select(*projected.columns, *destinations.columns[1:]).drop(
        "_sketch_to"
    )


def papers_named_by(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Return a superset of the papers referenced by ``pairs``, so a few pairs need a full scan but no full shuffle."""
    if pairs.count() > MAX_BROADCAST_PAIRS:
        return papers
    id_hashes = pairs.selectExpr(
        "explode(array(xxhash64(src_id), xxhash64(dst_id))) AS named"
    )
    return papers.join(
        F.broadcast(id_hashes), F.expr("xxhash64(id) = named"), "left_semi"
    )


def label_candidates(candidates: DataFrame, citations: DataFrame) -> DataFrame:
    """Add ``label``: 1 if the directed pair appears in ``citations`` at least once, else 0."""
    return with_membership_flag(candidates, citations.select(*PAIR_KEY), "label")


def binarize_label(pairs: DataFrame) -> DataFrame:
    """Map label 1 to 1.0 and any other number to 0.0, preserving nulls."""
    return pairs.withColumn("label", F.expr("double(label = 1)"))


def _select_endpoint_columns(papers: DataFrame, key: str, suffix: str) -> DataFrame:
    attributes = [
        f"{name} AS {name}_{suffix}" for name in papers.columns if name != "id"
    ]
    return papers.filter("id IS NOT NULL").selectExpr(f"id AS {key}", *attributes)


def _depend_on_all_columns(papers: DataFrame, value: Column) -> Column:
    """Make ``value`` depend on all paper attributes, preventing column pruning so that joins reuse one shuffle."""
    return F.transform(F.array(F.struct(*papers.columns[1:])), lambda _: value)[0]

"""Operations on bags (multisets): unordered collections that allow duplicates.

Numbering duplicate items once per paper turns a bag into a set, so each of the many pairs needs only a set
intersection. Joins place a paper's pairs in adjacent rows, so the intersections run on Arrow batches, where
each packed bag is split and hashed once rather than once per pair.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to this length, a linear scan finds an item's first occurrence faster than binary search.
_SHORT_LIST_THRESHOLD = 200
_BINARY_SEARCH_STEPS = ", ".join(str(2**power) for power in reversed(range(30)))
# Sketches are capped at this size, so larger bags have a higher false positive rate.
_MAX_SKETCH_LONGS = 64
_UNBOUNDED_LENGTH = 1 << 30
_FULL_SKETCH = b"\xff" * 8
# Tabulation hashing: one random number per byte value at each of 32 positions, summed over an item's bytes.
_BYTE_HASH_TABLE = np.random.SeedSequence(0).generate_state(32 * 256, np.uint64)


class _Bags(NamedTuple):
    """A batch of bags: flattened items, bag offsets and each row's bag index. Null bags are treated as empty."""

    items: pa.Array
    bounds: np.ndarray
    of_row: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array) -> "_Bags":
        """Build a batch from a column of lists or packed bags. Identical packed bags are deduplicated."""
        if pa.types.is_nested(column.type):
            return cls(
                column.flatten(),
                _sizes_to_offsets(column.value_lengths().fill_null(0)),
                np.arange(len(column)),
            )
        encoded = column.fill_null("").dictionary_encode()
        parts = pc.split_pattern(encoded.dictionary, "\t")
        has_tabs = pc.starts_with(encoded.dictionary, ",")
        if has_tabs.true_count:
            parts = pc.if_else(
                has_tabs, pc.split_pattern(encoded.dictionary, ",\t"), parts
            )
        return cls.from_arrow(pc.list_slice(parts, 1))._replace(
            of_row=encoded.indices.to_numpy().astype(np.int64)
        )

    def by_row(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's item count and its indices into ``items``, concatenated in row order."""
        sizes = np.diff(self.bounds)[self.of_row]
        return sizes, np.arange(sizes.sum()) + np.repeat(
            self.bounds[self.of_row + 1] - np.cumsum(sizes), sizes
        )


def to_bag(items_col: str) -> Column:
    """Number the duplicates in a string array: ``["x", "y", "x"]`` becomes ``["x", "x, 1", "y"]``.

    Items must not contain a comma followed by a space. Tokens have no spaces, and names have no commas.
    """
    linear_scan = "at + 1 - array_position(ordered, item)"
    binary_search = f"""aggregate(array({_BINARY_SEARCH_STEPS}), 0,
        (copies, step) -> if(get(ordered, at - copies - step) = item, copies + step, copies))"""
    occurrence_index = (
        f"if(size(ordered) <= {_SHORT_LIST_THRESHOLD}, {linear_scan}, {binary_search})"
    )
    numbered = f"if(get(ordered, at - 1) = item, concat(item, ', ', string({occurrence_index})), item)"
    # The outer transform binds the sorted array to a variable to avoid re-sorting it for every item.
    return F.expr(
        f"transform(array(sort_array({items_col})), ordered -> transform(ordered, (item, at) -> {numbered}))[0]"
    )


def shared_items(left_bag: str, right_bag: str, packed: bool = False) -> Column:
    """Return the multiset intersection size, or 0 if either bag is null. Set ``packed`` if both bags are packed."""
    if not packed:
        return F.expr(
            f"coalesce(array_size(array_intersect({right_bag}, {left_bag})), 0)"
        )

    @F.arrow_udf("int")
    def count_shared_items(left_bags: pa.Array, right_bags: pa.Array) -> pa.Array:
        left = _Bags.from_arrow(left_bags)
        right = _Bags.from_arrow(right_bags)
        codes = (
            pa.concat_arrays([left.items, right.items])
            .dictionary_encode()
            .indices.to_numpy()
        )
        right_bag_ids = np.repeat(
            np.arange(len(right.bounds) - 1), np.diff(right.bounds)
        )
        right_keys = pa.array(right_bag_ids * len(codes) + codes[len(left.items) :])
        sizes, item_indices = left.by_row()
        is_shared = pc.is_in(
            np.repeat(right.of_row * len(codes), sizes) + codes[item_indices],
            right_keys,
        )
        return pa.array(
            np.diff(_sizes_to_offsets(is_shared)[_sizes_to_offsets(sizes)]), pa.int32()
        )

    return F.coalesce(count_shared_items(left_bag, right_bag), F.lit(0))


def pack(bag_col: str) -> Column:
    """Serialize a bag to a string, halving its shuffle size. Items must not contain a comma followed by a tab.

    Items are prefixed with a tab, as splitting on one character is much faster, or with comma-tab if any contain tabs.
    """
    items = f"array_prepend({bag_col}, '')"
    return F.expr(
        rf"array_join({items}, if(contains(array_join({bag_col}, ''), '\t'), ',\t', '\t'))"
    )


def unpack(packed: str) -> Column:
    """Deserialize a string produced by ``pack`` into an array."""
    parts = (
        rf"if(startswith({packed}, ','), split({packed}, ',\t'), split({packed}, '\t'))"
    )
    return F.slice(F.expr(parts), 2, _UNBOUNDED_LENGTH).cast("array<string>")


def sketch(*bag_cols: str) -> Column:
    """Build a blocked Bloom filter of the bags' items as binary: one byte per item, each setting 4 bits in one long."""

    @F.arrow_udf("binary")
    def build_sketches(lists: pa.Array) -> pa.Array:
        items, bag_offsets, _ = _Bags.from_arrow(lists)
        sizes = np.diff(bag_offsets)
        sketch_offsets = _sizes_to_offsets(
            np.minimum(sizes // 8 + 1, _MAX_SKETCH_LONGS)
        )
        blocks, (hashes, masks) = np.zeros(
            sketch_offsets[-1], np.uint64
        ), _hash_to_sketch_bits(items)
        np.bitwise_or.at(
            blocks, _get_sketch_indices(hashes, sizes, sketch_offsets), masks
        )
        buffers = [
            None,
            pa.py_buffer(8 * sketch_offsets.astype(np.int32)),
            pa.py_buffer(blocks),
        ]
        return pa.Array.from_buffers(pa.binary(), len(lists), buffers)

    # Referencing each bag twice stops Spark from inlining ``to_bag`` into the UDF argument, a plan it cannot execute.
    return build_sketches(
        F.concat(*(F.expr(f"if({bag} IS NULL, array(), {bag})") for bag in bag_cols))
    )


def filter_bag_by_sketch(
    bag_col: Column | str, sketch_col: str, packed: bool = False
) -> Column:
    """Keep the items that match a Bloom filter sketch. False positives are possible, false negatives are not.

    A null sketch matches every item. A ``packed`` bag stays packed.
    """

    @F.arrow_udf("string" if packed else "array<string>")
    def filter_items(column: pa.Array, sketches: pa.Array) -> pa.Array:
        bags, (offsets, filters) = _Bags.from_arrow(column), _get_offsets_and_bytes(
            sketches.fill_null(_FULL_SKETCH)
        )
        sizes, item_indices = bags.by_row()
        hashes, masks = (
            values[item_indices] for values in _hash_to_sketch_bits(bags.items)
        )
        matches = np.flatnonzero(
            filters.view(np.uint64)[_get_sketch_indices(hashes, sizes, offsets // 8)]
            & masks
            == masks
        )
        list_offsets = np.searchsorted(matches, _sizes_to_offsets(sizes))
        lists = pa.ListArray.from_arrays(
            list_offsets, bags.items.take(item_indices[matches]), mask=column.is_null()
        )
        return _repack_lists(column, lists) if packed else lists

    return filter_items(bag_col, sketch_col)


def keys_as_bag(map_col: str) -> str:
    """Return SQL that converts a map's keys to the string array ``sketch`` expects."""
    return f"cast(map_keys({map_col}) AS array<string>)"


def filter_map_by_sketch(map_col: str, sketch_col: str) -> Column:
    """Keep the map entries whose keys pass ``filter_bag_by_sketch``."""

    def filter_entries(keys: Column) -> Column:
        return F.map_filter(
            map_col, lambda key, _: F.array_contains(keys, key.cast("string"))
        )

    return F.transform(
        F.array(filter_bag_by_sketch(F.expr(keys_as_bag(map_col)), sketch_col)),
        filter_entries,
    )[0]


def _hash_to_sketch_bits(items: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each item, a 32-bit hash that selects its sketch block and its bitmask within that block."""
    offsets, data = _get_offsets_and_bytes(items)
    byte_positions = (
        np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    ) & 31
    hashes = np.diff(
        np.r_[np.uint64(0), np.cumsum(_BYTE_HASH_TABLE[byte_positions * 256 + data])][
            offsets
        ]
    )
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << (hashes >> shift & 63) for shift in (0, 6, 12, 18)]
    )
    return (hashes >> 32).astype(np.int64), masks


def _get_sketch_indices(
    hashes: np.ndarray, sizes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each item's 64-bit block index, given the per-row item counts and sketch offsets in blocks."""
    return np.repeat(offsets[:-1], sizes) + (
        hashes * np.repeat(np.diff(offsets), sizes) >> 32
    )


def _repack_lists(packed: pa.Array, lists: pa.Array) -> pa.Array:
    separators = pc.if_else(pc.starts_with(packed, ","), ",\t", "\t").cast(packed.type)
    empty_string = pa.scalar("", packed.type)
    prefixes = pc.if_else(
        pc.greater(lists.value_lengths(), 0), separators, empty_string
    )
    return pc.binary_join_element_wise(
        prefixes, pc.binary_join(lists, separators), empty_string
    )


def _get_offsets_and_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the value offsets and concatenated bytes of a string or binary column."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _sizes_to_offsets(sizes: np.ndarray | pa.Array) -> np.ndarray:
    return np.r_[0, np.cumsum(np.asarray(sizes), dtype=np.int64)]

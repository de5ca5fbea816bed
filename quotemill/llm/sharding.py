"""K-d tree sharding: partition documents by metadata ranges into shards of nearly equal byte size.

The tree is built one level at a time. Each node is split along its widest dimension at the weighted
median of its rows, or at the corresponding quantile if it covers an odd number of shards. All medians
of a level are computed together by iterative histogram refinement, so rows are neither sorted nor
shuffled and only one row per node is collected.

Along each dimension, rows are ordered by a packed key: coordinate, then text hash, then id hash.
Rows with identical text and metadata are therefore adjacent, and a split separates them only if
keeping them together would unbalance the shards.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    floor,
    from_json,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from quotemill.llm.salting import slice_count
from quotemill.llm.text import row_hash, text_or_empty, uniform
from quotemill.sources.scratch import materialize

_COORDINATE_BITS = 14
_TEXT_BITS = 24
_ROW_BITS = 24
_TIE_BITS = _TEXT_BITS + _ROW_BITS
_MAX_KEY = (1 << _COORDINATE_BITS + _TIE_BITS) - 1
_HISTOGRAM_BITS = 12
_LEVELS_SCHEMA = "array<struct<axes array<int>, cuts array<bigint>>>"

# Bytes per document for its id, counted in addition to the text.
RECORD_OVERHEAD = 8


def category(name: str) -> Column:
    """Hash a categorical column to a numeric dimension. Equal values, including nulls, share a coordinate."""
    return uniform(name)


class _TreeLevel(NamedTuple):
    """Node ``i`` routes a row to ``2i + 1`` if its key along ``axes[i]`` exceeds ``cuts[i]``, otherwise to ``2i``."""

    axes: list[int]
    cuts: list[int]


class _SplitSearch(NamedTuple):
    """Search state for a split point ``offset`` bytes into the key range from ``low`` to ``high``."""

    low: int
    high: int
    offset: int

    @property
    def shift(self) -> int:
        """Number of low key bits dropped when binning. Duplicate texts are separated only as a last resort."""
        differing_bits = (self.low ^ self.high).bit_length()
        return max(
            differing_bits - _HISTOGRAM_BITS,
            _ROW_BITS if differing_bits > _ROW_BITS else 0,
        )


def _array_literal(values: Sequence, schema: str) -> Column:
    """Encode a list of any length as a single literal in the query plan."""
    return from_json(lit(json.dumps(values)), schema)


def _lookup_by_node(values: Sequence[int], element_type: str = "bigint") -> Column:
    return get(_array_literal(values, f"array<{element_type}>"), col("node"))


def _split_key(axis: Column) -> Column:
    return shiftleft(get("point", axis), _TIE_BITS) + col("tie")


def _child_node(node: Column, level: Column) -> Column:
    return 2 * node + (
        _split_key(get(level["axes"], node)) > get(level["cuts"], node)
    ).cast("int")


def _find_median_bins(
    points: DataFrame, axes: Sequence[int], searches: dict[int, _SplitSearch]
) -> list:
    """Return the histogram bin containing each search's split point, with the total bytes of the preceding bins."""
    node_searches = [
        searches.get(node, _SplitSearch(1, 0, 0)) for node in range(len(axes))
    ]
    low, high, offset = (_lookup_by_node(values) for values in zip(*node_searches))
    shift = _lookup_by_node([search.shift for search in node_searches], "int")
    return (
        points.withColumns(
            {"key": _split_key(_lookup_by_node(axes, "int")), "shift": shift}
        )
        .filter(col("key").between(low, high))
        .groupBy("node", expr("shiftright(key, shift)"))
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("size"),
        )
        .withColumn(
            "before",
            F.sum("size").over(Window.partitionBy("node").orderBy("low")) - col("size"),
        )
        .filter(col("before") <= greatest(offset, lit(0)))
        .groupBy("node")
        .agg(F.max(struct("before", "size", "low", "high")).alias("bin"))
        .select("node", "bin.*")
        .collect()
    )


def _split_nodes(
    points: DataFrame,
    n_axes: int,
    target_offsets: Sequence[int | None],
    tolerance_bytes: float,
) -> tuple[_TreeLevel, list[int]]:
    """Split each node at its target byte offset (None skips it). Return the level and each left child's byte size."""
    extents = [
        array(F.min(get("point", axis)), F.max(get("point", axis)))
        for axis in range(n_axes)
    ]
    level = _TreeLevel([0] * len(target_offsets), [_MAX_KEY] * len(target_offsets))
    left_sizes = [0] * len(target_offsets)
    searches = {}
    for node, bounds in points.groupBy("node").agg(array(*extents)).collect():
        if target_offsets[node] is not None:
            level.axes[node], (low, high) = max(
                enumerate(bounds), key=lambda item: item[1][1] - item[1][0]
            )
            searches[node] = _SplitSearch(
                low << _TIE_BITS, (high + 1 << _TIE_BITS) - 1, target_offsets[node]
            )
    while searches:
        for node, preceding_bytes, bin_size, low, high in _find_median_bins(
            points, level.axes, searches
        ):
            offset = searches.pop(node).offset - preceding_bytes
            left_sizes[node] += preceding_bytes
            if bin_size > tolerance_bytes and low < high:
                searches[node] = _SplitSearch(low, high, offset)
            elif 2 * offset >= bin_size:
                level.cuts[node] = high
                left_sizes[node] += bin_size
            else:
                level.cuts[node] = low - 1
    return level, left_sizes


class _KdTree(NamedTuple):
    """A fitted k-d tree: the value range of each dimension, the splits per level and the leaf-to-shard mapping."""

    ranges: list[tuple[float, float]]
    levels: list[_TreeLevel]
    shards: list[int]

    def locate(self, features: DataFrame) -> DataFrame:
        """Add each row's quantized ``point`` and its leaf ``node``. Nulls sort before all other values."""
        n_cells = (1 << _COORDINATE_BITS) - 2
        coordinates = [
            coalesce(
                floor((get("metadata", axis) - low) / (high - low or 1.0) * n_cells)
                + 1,
                lit(0),
            )
            for axis, (low, high) in enumerate(self.ranges)
        ]
        levels = _array_literal(
            [level._asdict() for level in self.levels], _LEVELS_SCHEMA
        )
        return features.withColumn("point", array(*coordinates)).withColumn(
            "node", aggregate(levels, lit(0), _child_node)
        )

    def place(self, features: DataFrame) -> DataFrame:
        """Add ``shard`` and ``strip``, a hash sub-partition of the shard small enough to number in one task."""
        n_strips = ceil(slice_count(features.sparkSession) / len(set(self.shards)))
        return self.locate(features).withColumns(
            {
                "shard": _lookup_by_node(self.shards).cast("int"),
                "strip": pmod("row_hash", lit(n_strips)),
            }
        )


def _assign_shard_positions(sharded: DataFrame, count_source: DataFrame) -> DataFrame:
    """Number each shard's rows using per-strip offsets. The broadcast offset table has at most shards + slices rows."""
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("strip")
    ) - col("count")
    offsets = (
        count_source.groupBy("shard", "strip")
        .count()
        .select("shard", "strip", preceding_rows.alias("first_slot"))
    )
    row_index = (
        row_number().over(
            Window.partitionBy("shard", "strip").orderBy("row_hash", "doc_id")
        )
        - 1
    )
    return sharded.join(broadcast(offsets), ["shard", "strip"], "left").withColumn(
        "slot", col("first_slot") + row_index
    )


@dataclass(frozen=True, eq=False)
class KdSharding:
    """Partition documents (``doc_id``, ``text``) into shards of nearly equal byte size.

    ``dimensions`` are numeric columns, min-max scaled so their widths are comparable. Specify either
    ``n_shards`` or ``target_bytes``. A shard deviates from the mean size by at most ``tolerance``
    times the mean or one document, whichever is larger. Within a shard, slots are ordered by hash.

    A document's size is the UTF-8 byte length of its full text (0 if null) plus ``RECORD_OVERHEAD``.
    Null or non-finite metadata sorts first, and ties are broken by text and ``doc_id``, either of
    which may be null. Duplicate rows are assigned together, as one larger document, but get separate
    slots. With fewer rows than shards, some shards are empty; an empty input returns an empty
    result. Additional input columns never collide with internal ones.
    """

    dimensions: Sequence[Column]
    n_shards: int | None = None
    target_bytes: int | None = None
    tolerance: float = 0.005

    def __post_init__(self):
        if (self.n_shards is None) == (self.target_bytes is None) or (
            self.n_shards or self.target_bytes or 0
        ) < 1:
            raise ValueError(
                "Give either n_shards or target_bytes, as a positive number."
            )
        if not self.dimensions:
            raise ValueError("Give at least one dimension.")

    def assignments(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and contiguous zero-based ``slot``."""
        features = materialize(docs.select(*self._measure()), "shard-points")
        sharded = self._grow(features).place(features)
        return _assign_shard_positions(sharded, sharded).select(
            "doc_id", "size", "text_crc32", "shard", "slot"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add ``shard`` and ``slot`` to ``docs``, replacing any existing columns with those names."""
        features = materialize(docs.select(*self._measure()), "shard-points")
        tree = self._grow(features)
        sharded_docs = tree.place(
            docs.select(struct("*").alias("row"), *self._measure())
        )
        row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
        return (
            _assign_shard_positions(sharded_docs, tree.place(features))
            .select(row.alias("row"))
            .select("row.*")
        )

    def write(self, docs: DataFrame, path: str) -> None:
        """Write a new Parquet table partitioned by shard, with each file sorted by slot."""
        df = (
            self.apply(docs)
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard", "slot")
        )
        df.write.partitionBy("shard").parquet(path)

    def _measure(self) -> list[Column]:
        text = text_or_empty()
        values = (dimension.cast("double") for dimension in self.dimensions)
        text_bits = shiftleft(
            shiftrightunsigned(xxhash64(text), 64 - _TEXT_BITS), _ROW_BITS
        )
        return [
            col("doc_id"),
            (octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
            crc32(text.cast("binary")).alias("text_crc32"),
            array(
                *(when(F.abs(value) < float("inf"), value) for value in values)
            ).alias("metadata"),
            (text_bits + shiftrightunsigned(row_hash(), 64 - _ROW_BITS)).alias("tie"),
            row_hash().alias("row_hash"),
        ]

    def _grow(self, features: DataFrame) -> _KdTree:
        """Build the tree. Splits target global offsets at multiples of the mean shard size, so errors do not accumulate."""
        values = [get("metadata", axis) for axis in range(len(self.dimensions))]
        ranges = array(*(array(F.min(value), F.max(value)) for value in values))
        total_bytes, max_doc_bytes, ranges = features.agg(
            F.sum("size"), F.max("size"), ranges
        ).first()
        tree = _KdTree([(low or 0.0, high or 0.0) for low, high in ranges], [], [0])
        if total_bytes is None:
            return tree
        n_shards = self.n_shards or ceil(total_bytes / self.target_bytes)
        tolerance_bytes = max(max_doc_bytes, self.tolerance * total_bytes / n_shards)
        nodes = [(range(n_shards), 0)]
        while any(len(shards) > 1 for shards, _ in nodes):
            midpoints = [ceil(len(shards) / 2) for shards, _ in nodes]
            target_offsets = [
                (
                    total_bytes * shards[mid] // n_shards - start
                    if len(shards) > 1
                    else None
                )
                for (shards, start), mid in zip(nodes, midpoints)
            ]
            level, left_sizes = _split_nodes(
                tree.locate(features), len(values), target_offsets, tolerance_bytes
            )
            tree.levels.append(level)
            nodes = [
                child
                for (shards, start), mid, left_size in zip(nodes, midpoints, left_sizes)
                for child in ((shards[:mid], start), (shards[mid:], start + left_size))
            ]
        return tree._replace(
            shards=[min(shards.start, n_shards - 1) for shards, _ in nodes]
        )

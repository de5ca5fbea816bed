"""Near-duplicate detection using SimHash fingerprints and tiled exact comparison.

Distinct fingerprints are ordered by popcount and split into tiles of bounded size. Tile pairs are
compared by Hamming distance (NumPy XOR and bit count). Pairs whose popcounts differ by more than
the radius cannot contain a match and are pruned.

Pruning alone reduces the quadratic cost only by a constant factor, so tiles are built within buckets:
two fingerprints within the radius agree on all bits of at least one of a few masks. The masks get
wider as the corpus grows, which keeps each bucket to a few tiles. Neither optimization loses matches.
A skewed bucket just has more tiles, whose pairs are distributed across tasks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, combinations, islice, repeat
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from quotemill.llm.salting import HotKeys
from quotemill.llm.text import (
    ROW_KEY,
    id_or_zero,
    make_scalar_udf,
    row_hash,
    row_key,
    text_or_empty,
)
from quotemill.operators.components import find_connected_components
from quotemill.session import get_shuffle_partitions
from quotemill.sources.scratch import broadcast_if_small, materialize

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15
_ROW_BATCH_SIZE = 32
_TILES_PER_BUCKET = 8
_BUCKET_KEY = ["mask", "bits"]


def _compute_simhash(shingle_words: int, text: bytes) -> int:
    """Return the bitwise majority of all shingle hashes as a signed 64-bit integer."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id``, ``row_hash`` and the 64-bit SimHash ``fingerprint`` for each row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words`` words
    is hashed with XXH64. A shorter text forms a single shingle, and a text with no words has fingerprint 0.
    """
    fingerprint = make_scalar_udf(partial(_compute_simhash, shingle_words), "bigint")(
        text_or_empty().cast("binary")
    )
    return docs.select(
        "doc_id", row_hash().alias("row_hash"), fingerprint.alias("fingerprint")
    )


def build_bucket_masks(radius: int, target_bits: int) -> list[int]:
    """Build masks of about ``target_bits`` bits such that any ``radius`` bit flips leave at least one unaffected.

    At least ``k`` of ``radius + k`` disjoint bit fields are unaffected, so each combination of ``k`` fields is a mask.
    """
    fields_per_mask = next(
        (k for k in range(1, 5) if k * (64 // (radius + k)) >= target_bits), 1
    )
    width = min(ceil(target_bits / fields_per_mask), 64 // (radius + fields_per_mask))
    fields = [(1 << width) - 1 << width * i for i in range(radius + fields_per_mask)]
    masks = {sum(subset) for subset in combinations(fields, fields_per_mask)}
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()


def build_candidate_tile_pairs(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return tile pairs (``left``, ``right``) that may contain a match. Expects distinct, materialized ``fingerprints``."""
    n_buckets = max(fingerprints.count() / (tile_size * _TILES_PER_BUCKET), radius + 1)
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in build_bucket_masks(radius, ceil(log2(n_buckets)))
        )
    )
    bucketed = fingerprints.select(
        "fingerprint", explode(masks).alias("mask")
    ).selectExpr(
        "fingerprint",
        "mask",
        "fingerprint & mask as bits",
        "bit_count(fingerprint) as ones",
    )

    # Fingerprints with the same popcount are hashed into a contiguous range of positions in their bucket.
    # ``reach`` is the exclusive end of the positions whose popcount is at most ``radius`` higher.
    popcount_window = Window.partitionBy(*_BUCKET_KEY).orderBy("ones")
    popcount_ranges = (
        bucketed.groupBy(*_BUCKET_KEY, "ones")
        .count()
        .select(
            "*",
            (F.sum("count").over(popcount_window) - col("count")).alias("before"),
            F.sum("count")
            .over(popcount_window.rangeBetween(Window.unboundedPreceding, radius))
            .alias("reach"),
        )
    )
    position = col("before") + pmod(xxhash64("fingerprint"), "count")
    tiles = materialize(
        bucketed.join(
            broadcast_if_small(materialize(popcount_ranges, "bit-counts")),
            [*_BUCKET_KEY, "ones"],
        )
        .groupBy(*_BUCKET_KEY, floor(position / tile_size).alias("tile"))
        .agg(
            collect_list("fingerprint").alias("members"),
            floor((F.max("reach") - 1) / tile_size).alias("last"),
        ),
        "tiles",
    )
    left = tiles.selectExpr(
        *_BUCKET_KEY,
        "tile",
        "members as left",
        "explode(sequence(tile, last)) as partner",
    )
    right = tiles.selectExpr(*_BUCKET_KEY, "tile as partner", "members as right")
    pairs = left.join(right, [*_BUCKET_KEY, "partner"])
    return pairs.repartition(
        get_shuffle_partitions(fingerprints.sparkSession),
        *_BUCKET_KEY,
        "tile",
        "partner",
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Run union-find on the edges ``(src[i], dst[i])`` and return each node's root, the smallest index in its component."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each tile pair's matches, reduced to one edge per non-root fingerprint while preserving connectivity."""
    for batch in batches:
        for pair in zip(batch["left"], batch["right"]):
            left, right = (tile.values.to_numpy() for tile in pair)
            fingerprints, inverse = np.unique(
                np.concatenate([left, right]), return_inverse=True
            )
            roots = np.arange(len(fingerprints))
            for start in range(0, len(left), _ROW_BATCH_SIZE):
                differing_bits = (
                    left[start : start + _ROW_BATCH_SIZE, None] ^ right
                ).view(np.uint64)
                rows, columns = np.divmod(
                    np.flatnonzero(np.bitwise_count(differing_bits) <= radius),
                    len(right),
                )
                roots = _union_components(
                    roots, inverse[start + rows], inverse[len(left) + columns]
                )
            is_non_root = fingerprints != fingerprints[roots]
            if is_non_root.any():
                yield pa.record_batch(
                    {
                        "a": fingerprints[is_non_root],
                        "b": fingerprints[roots[is_non_root]],
                    }
                )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile_size: int = 2048
) -> DataFrame:
    """Return the output of ``compute_fingerprints`` with each component's ``root`` fingerprint and ``component_id``.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. ``tile_size`` affects performance only, not the result.

    Null and empty texts have fingerprint 0 and are matched like any other; long texts are never
    truncated. Duplicate rows get the same result, and rows that share a ``doc_id`` are each grouped by
    their own text. Rows with a null ``doc_id`` are grouped too; ``component_id`` is null only if all ids
    in the component are null. Other columns are ignored, and an empty input returns an empty result.
    """
    doc_fingerprints = materialize(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "fingerprints",
    )
    pairs = build_candidate_tile_pairs(fingerprints, radius, tile_size).select(
        "left", "right"
    )
    edges = materialize(
        pairs.mapInArrow(partial(_compare_tiles, radius), "a bigint, b bigint"), "links"
    )

    roots = (
        find_connected_components(edges)
        .selectExpr("explode(array(node, root)) as fingerprint", "root")
        .distinct()
    )
    matched = materialize(fingerprints.join(roots, "fingerprint"), "components")
    component_ids = materialize(
        matched.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "components",
    )
    labeled = matched.join(broadcast_if_small(component_ids), "root").drop("first_id")
    components = fingerprints.join(labeled, "fingerprint", "left").selectExpr(
        "fingerprint",
        "coalesce(root, fingerprint) as root",
        "coalesce(component_id, first_id) as component_id",
    )
    return HotKeys(doc_fingerprints, "fingerprint").join(
        doc_fingerprints, components, col("row_hash")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row with the smallest ``doc_id`` per ``find_near_duplicates`` component.

    The lookup table holds only the keys of rows to drop and of retained rows that have exact duplicates.
    """
    members = find_near_duplicates(docs, shingle_words, radius).withColumn(
        "doc", id_or_zero()
    )
    key_counts = members.groupBy(
        *ROW_KEY, "root", expr("doc_id <=> component_id as is_first")
    ).count()
    tiebreak_window = Window.partitionBy("root", "doc", "is_first")
    flagged = key_counts.withColumn(
        "stays",
        col("is_first") & (col("row_hash") == F.min("row_hash").over(tiebreak_window)),
    )
    duplicate_keys = materialize(
        flagged.filter("not stays or count > 1").select(*ROW_KEY, "stays"),
        "near-duplicates",
    )

    keyed_docs = docs.select(struct("*").alias("row"), *row_key())
    unique_docs = keyed_docs.join(broadcast_if_small(duplicate_keys), ROW_KEY, "anti")
    exact_duplicates = keyed_docs.join(
        broadcast_if_small(duplicate_keys.filter("stays")), ROW_KEY, "semi"
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(ROW_KEY)).select("row.*")

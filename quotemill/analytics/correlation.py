"""Find coins with correlated daily returns.

Each pair is correlated over exactly its overlapping days, so a coin has no fixed vector that an
index could use for pruning without missing pairs. The correlation matrix is therefore computed, but
never stored or shuffled: it is split into tiles of bounded size, each tile takes a few matrix
multiplications in one task, and the task emits only results that meet the threshold.

Coins with identical sets of days do have fixed vectors, and their correlation is the cosine similarity
of those vectors. Within a tile they are sorted by angle to a pivot. Pairs of patches (sub-blocks) whose
angles differ too much are pruned losslessly, and the rest need one multiplication instead of six.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from quotemill.analytics.return_vectors import MIN_RETURNS, return_vectors, to_matrix
from quotemill.operators.components import find_connected_components
from quotemill.session import get_shuffle_partitions
from quotemill.sources.scratch import broadcast_if_small, materialize

MIN_CORRELATION = 0.9

# Min and max coins per side of a tile. Larger tiles reduce shuffle size; smaller ones improve parallelism.
BLOCK_COINS = (256, 16_384)

# Bound task memory by processing one patch of a tile and one batch of candidate pairs at a time.
_PATCH_COINS = 256
_PAIR_BATCH_SIZE = 2048


class _VectorGroup(NamedTuple):
    """A patch of a tile: row indices, centred unit vectors, angles to the pivot and shared ``calendar`` ID, if any."""

    rows: np.ndarray
    units: np.ndarray
    angles: np.ndarray
    calendar: int | None


def _group_vectors(
    matrix: np.ndarray, *side_masks: np.ndarray
) -> list[list[_VectorGroup]]:
    """Split each side's rows into patches, sorted by set of days and then by angle to the tile's mean direction."""
    calendar_ids = np.unique(
        np.packbits(np.isnan(matrix), axis=1), axis=0, return_inverse=True
    )[1]
    unit_vectors = np.nan_to_num(matrix - np.nanmean(matrix, 1, keepdims=True))
    unit_vectors /= np.maximum(
        np.linalg.norm(unit_vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )
    pivot = unit_vectors.sum(axis=0)
    angles = np.arccos(
        (unit_vectors @ pivot / (np.linalg.norm(pivot) or 1)).clip(-1, 1)
    )
    order = np.lexsort((angles, calendar_ids))

    def build_group(rows: np.ndarray) -> _VectorGroup:
        first, last = calendar_ids[rows[[0, -1]]]
        return _VectorGroup(
            rows, unit_vectors[rows], angles[rows], first if first == last else None
        )

    return [
        [build_group(rows) for rows in _pieces(order[mask[order]], _PATCH_COINS)]
        for mask in side_masks
    ]


@dataclass(frozen=True)
class _CorrelationRule:
    """Criteria for linking two coins as correlated, applied to return matrices with NaN for missing days."""

    min_days: int
    threshold: float

    def screen(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of candidate pairs, including any that floating-point error makes inconclusive."""
        has_x = 1.0 * ~np.isnan(left)
        has_y = 1.0 * ~np.isnan(right.T)
        x, y = np.nan_to_num(left), np.nan_to_num(right.T)
        days = has_x @ has_y
        sum_x = x @ has_y
        sum_y = has_x @ y
        square_x = days * (x**2 @ has_y)
        square_y = days * (has_x @ y**2)
        scaled_var_x = square_x - sum_x**2
        scaled_var_y = square_y - sum_y**2
        meets_threshold = days * (x @ y) - sum_x * sum_y >= (
            self.threshold - 1e-6
        ) * np.sqrt(np.abs(scaled_var_x * scaled_var_y))
        ill_conditioned = (scaled_var_x < 1e-6 * square_x) | (
            scaled_var_y < 1e-6 * square_y
        )
        return np.nonzero(
            (days >= self.min_days)
            & (square_x > 0)
            & (square_y > 0)
            & (meets_threshold | ill_conditioned)
        )

    def measure(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row-wise counts of overlapping days and Pearson correlations (NaN if either series is constant)."""
        x, y = left + 0 * right, right + 0 * left
        has_variance = (np.nanmax(x, 1) > np.nanmin(x, 1)) & (
            np.nanmax(y, 1) > np.nanmin(y, 1)
        )
        x = x - np.nanmean(x, 1, keepdims=True)
        y = y - np.nanmean(y, 1, keepdims=True)
        denominator = np.where(
            has_variance, np.sqrt(np.nansum(x * x, 1) * np.nansum(y * y, 1)), np.nan
        )
        return np.sum(~np.isnan(x), 1), np.minimum(np.nansum(x * y, 1) / denominator, 1)

    def screen_aligned(
        self, left: _VectorGroup, right: _VectorGroup
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``screen``, but for coins with identical days. Prunes using the triangle inequality on angles."""
        angle_gap = max(
            left.angles.min() - right.angles.max(),
            right.angles.min() - left.angles.max(),
        )
        if angle_gap > np.arccos(self.threshold) + 1e-6:
            return np.empty(0, int), np.empty(0, int)
        return np.nonzero(left.units @ right.units.T >= self.threshold - 1e-6)

    def links(self, tile: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the tile's linked pairs in batches of (lower row index, higher row index, common days, correlation)."""
        matrix = to_matrix(tile, missing=np.nan)
        centred = matrix - np.nanmedian(matrix, 1, keepdims=True)
        block, low, high = (np.asarray(tile[name]) for name in ("block", "low", "high"))
        left_groups, right_groups = _group_vectors(centred, block == low, block == high)
        for left_index, left in enumerate(left_groups):
            for right in (
                left_groups[left_index:] if low[0] == high[0] else right_groups
            ):
                rows, columns = left.rows, right.rows
                aligned = left.calendar is not None and left.calendar == right.calendar
                i, j = (
                    self.screen_aligned(left, right)
                    if aligned
                    else self.screen(centred[rows], centred[columns])
                )
                a, b = rows[i], columns[j]
                a, b = (
                    (a[a < b], b[a < b])
                    if left is right
                    else (np.minimum(a, b), np.maximum(a, b))
                )
                for batch_a, batch_b in zip(
                    _pieces(a, _PAIR_BATCH_SIZE), _pieces(b, _PAIR_BATCH_SIZE)
                ):
                    days, correlation = self.measure(matrix[batch_a], matrix[batch_b])
                    is_linked = correlation >= self.threshold
                    yield batch_a[is_linked], batch_b[is_linked], days[
                        is_linked
                    ], correlation[is_linked]

    def pairs(self, tile: pa.Table) -> Iterator[pa.Table]:
        coin_ids = tile["coin_id"]
        for a, b, days, correlation in self.links(tile):
            yield pa.table(
                {
                    "coin_a": coin_ids.take(a),
                    "coin_b": coin_ids.take(b),
                    "common_days": days,
                    "correlation": correlation,
                }
            )

    def groups(self, tile: pa.Table) -> Iterator[pa.Table]:
        """Yield each linked coin's degree and the smallest coin ID in its connected component, within this tile."""
        degrees = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for a, b, _, _ in self.links(tile):
            np.add.at(degrees, np.concatenate([a, b]), 1)
            while np.any(roots[a] != roots[b]):
                np.minimum.at(
                    roots,
                    np.maximum(roots[a], roots[b]),
                    np.minimum(roots[a], roots[b]),
                )
                while np.any(roots != roots[roots]):
                    roots = roots[roots]
        coin_ids = tile["coin_id"]
        yield pa.table(
            {"coin_id": coin_ids, "reaches": coin_ids.take(roots), "links": degrees}
        ).filter(degrees > 0)


def _pieces(indices: np.ndarray, size: int) -> list[np.ndarray]:
    return [indices[start : start + size] for start in range(0, len(indices), size)]


def _map_tiles(
    vectors: DataFrame,
    tile_fn: Callable[[pa.Table], Iterator[pa.Table]],
    schema: str,
    block_coins: tuple[int, int],
) -> DataFrame:
    """Hash-partition coins into blocks and apply ``tile_fn`` to each block pair's rows, sorted by ``coin_id``."""
    min_block_size, max_block_size = block_coins
    n_coins = vectors.count()
    n_partitions = get_shuffle_partitions(vectors.sparkSession)
    n_blocks = max(
        1,
        ceil(n_coins / max_block_size),
        min(ceil(sqrt(4 * n_partitions)), ceil(n_coins / min_block_size)),
    )
    tiles_df = (
        vectors.withColumn("block", expr(f"int(pmod(xxhash64(coin_id), {n_blocks}))"))
        .withColumn("other", expr(f"explode(sequence(0, {n_blocks - 1}))"))
        .selectExpr(
            "* except (other)",
            "least(block, other) as low",
            "greatest(block, other) as high",
        )
        .repartition(min(n_blocks**2, n_partitions), "low", "high")
    )

    def map_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in tile_fn(pa.Table.from_batches(batches).sort_by("coin_id")):
            yield from result.to_batches()

    return tiles_df.groupBy("low", "high").applyInArrow(map_tile, schema)


def correlated_pairs(
    daily: DataFrame,
    threshold: float = MIN_CORRELATION,
    min_days: int = MIN_RETURNS,
    block_coins: tuple[int, int] = BLOCK_COINS,
) -> DataFrame:
    """Return all coin pairs with ``min_days`` or more overlapping returns and correlation of at least ``threshold``."""
    vectors_df = materialize(return_vectors(daily, min_days), "vectors")
    schema = "coin_a string, coin_b string, common_days bigint, correlation double"
    return _map_tiles(
        vectors_df, _CorrelationRule(min_days, threshold).pairs, schema, block_coins
    )


def comovement_groups(
    daily: DataFrame,
    threshold: float = MIN_CORRELATION,
    min_days: int = MIN_RETURNS,
    block_coins: tuple[int, int] = BLOCK_COINS,
) -> DataFrame:
    """Assign each coin to its connected component of ``correlated_pairs``, grouping holdings with the same exposure.

    Each tile emits one row per coin rather than per pair, so large groups of correlated coins stay cheap.
    """
    vectors_df = materialize(return_vectors(daily, min_returns=0), "vectors")
    eligible_df = vectors_df.filter(f"size(days) >= {min_days}")
    schema = "coin_id string, reaches string, links bigint"
    tile_components_df = materialize(
        _map_tiles(
            eligible_df,
            _CorrelationRule(min_days, threshold).groups,
            schema,
            block_coins,
        ),
        "links",
    )
    components_df = find_connected_components(
        tile_components_df.select("coin_id", "reaches")
    ).toDF("coin_id", "group_id")
    group_sizes_df = components_df.groupBy("group_id").agg(
        expr("count(*) + 1 as group_size")
    )
    degrees_df = tile_components_df.groupBy("coin_id").agg(expr("sum(links) as links"))
    linked_df = (
        degrees_df.join(components_df, "coin_id", "left")
        .withColumn("group_id", coalesce("group_id", "coin_id"))
        .join(broadcast_if_small(materialize(group_sizes_df, "groups")), "group_id")
    )
    return vectors_df.join(linked_df, "coin_id", "left").selectExpr(
        "coin_id",
        "coalesce(group_id, coin_id) as group_id",
        "coalesce(group_size, 1) as group_size",
        "coalesce(links, 0) as links",
    )

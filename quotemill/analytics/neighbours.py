"""Approximate nearest-neighbour search on daily returns, using locality-sensitive filtering (Becker et al., 2016).

Each pass samples random directions, whose number grows with the coin count. Each coin is assigned to the
cells of the few directions it aligns with most closely, and is compared only within these small cells.
Passes are independent, so the rate at which the top neighbours are rediscovered estimates how many are
still missing (Chao, 1987). The search continues until that estimate, over all coins, is low enough.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from quotemill.analytics.return_vectors import calendar, return_vectors, to_matrix
from quotemill.operators.ranking import top_k_per_group
from quotemill.session import get_shuffle_partitions
from quotemill.sources.scratch import Scratch, broadcast_if_small, materialize

# Mean cell size, and the number of cells each coin is assigned to per pass.
CELL_COINS = 32
CELLS_PER_COIN = 16

# Skewed cells larger than this multiple of the mean size are split into shards, with a new salt each pass.
_CELL_SKEW_FACTOR = 4

_NEIGHBOUR_SCHEMA = "coin_id string, neighbour_id string, similarity double"


def _stack_vectors(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack(batch["vector"].to_numpy(zero_copy_only=False))


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    days = calendar(vectors)

    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch, days)
            unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            yield pa.record_batch(
                {"coin_id": batch["coin_id"], "vector": list(unit_vectors)}
            )

    return vectors.mapInArrow(normalize_batches, "coin_id string, vector array<double>")


def _mean_vector(vectors: DataFrame) -> np.ndarray:
    daily_means_df = (
        vectors.selectExpr("posexplode(vector) as (day, value)")
        .groupBy("day")
        .agg(avg("value"))
    )
    return np.array([mean for _, mean in sorted(daily_means_df.collect())])


def _top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of the ``k`` highest scores in each row."""
    indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(scores, indices, axis=1)


def _assign_cells(
    mean: np.ndarray, side: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each coin to its highest-scoring cells.

    A cell's direction is the sum of one direction from each of two sets, so ``2 * side`` dot products score all cells.
    """
    directions = np.random.default_rng(seed).normal(size=(2, len(mean), side))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    for batch in batches:
        (rows, row_scores), (columns, column_scores) = (
            _top_k_per_row(scores, CELLS_PER_COIN)
            for scores in (_stack_vectors(batch) - mean) @ directions
        )
        top_indices, _ = _top_k_per_row(
            (row_scores[:, :, None] + column_scores[:, None]).reshape(len(batch), -1),
            CELLS_PER_COIN,
        )
        cells = np.take_along_axis(
            (side * rows[:, :, None] + columns[:, None]).reshape(len(batch), -1),
            top_indices,
            axis=1,
        )
        yield batch.append_column("cells", pa.array(list(cells)))


def _partition_into_cells(
    vectors: DataFrame,
    mean: np.ndarray,
    n_coins: int,
    cell_coins: int,
    seed: int,
    scratch: Scratch,
) -> DataFrame:
    """Return one row per coin and assigned ``cell`` for this pass, with the coin's ``shard`` of that cell."""
    assign_fn = partial(
        _assign_cells, mean, ceil(sqrt(n_coins * CELLS_PER_COIN / cell_coins)), seed
    )
    assigned_df = scratch.keep(
        vectors.mapInArrow(
            assign_fn, "coin_id string, vector array<double>, cells array<bigint>"
        )
    )
    members_df = assigned_df.selectExpr("coin_id", "vector", "explode(cells) as cell")
    shard_counts_df = members_df.groupBy("cell").agg(
        expr(f"ceil(count(*) / {_CELL_SKEW_FACTOR * cell_coins}) as shards")
    )
    shard_expr = f"pmod(xxhash64(coin_id, cell, {seed}), coalesce(shards, 1)) as shard"
    joined_df = members_df.join(
        broadcast_if_small(scratch.keep(shard_counts_df.filter("shards > 1"))),
        "cell",
        "left",
    )
    return joined_df.selectExpr("cell", shard_expr, "coin_id", "vector")


def _find_cell_neighbours(k: int, cell: pa.Table) -> pa.Table:
    """Return each coin's ``k`` nearest neighbours in the cell. Rounding keeps a pair's similarity equal across cells."""
    cell = cell.sort_by("coin_id")
    vectors = _stack_vectors(cell)
    coin_ids = cell["coin_id"]
    similarity = (vectors @ vectors.T).round(13).clip(-1, 1)
    np.fill_diagonal(similarity, -np.inf)
    top_indices, top_scores = _top_k_per_row(similarity, min(k, len(cell) - 1))
    query_ids = coin_ids.take(np.arange(len(cell)).repeat(top_indices.shape[1]))
    return pa.table(
        {
            "coin_id": query_ids,
            "neighbour_id": coin_ids.take(top_indices.ravel()),
            "similarity": top_scores.ravel(),
        }
    )


def _merge_top_neighbours(found: DataFrame, k: int) -> DataFrame:
    """Return each coin's top ``k`` neighbours and how many ``passes`` found them. Tied neighbours share one count."""
    pairs_df = (
        found.repartition("coin_id")
        .groupBy("coin_id", "neighbour_id")
        .agg(
            expr("max(similarity) as similarity"),
            expr("max(earlier) as earlier"),
            expr("max(fresh) as fresh"),
        )
    )
    tie_window = "over (partition by coin_id, round(similarity, 9))"
    passes_expr = f"max(earlier) {tie_window} + max(fresh) {tie_window} as passes"
    pass_counts_df = pairs_df.selectExpr(
        "coin_id", "neighbour_id", "similarity", passes_expr
    )
    return top_k_per_group(
        pass_counts_df, ["coin_id"], "similarity desc, neighbour_id", k
    )


def nearest_by_cosine(
    vectors: DataFrame, k: int = 5, recall: float = 0.86, cell_coins: int = CELL_COINS
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per ``return_vectors`` row, with estimated recall of at least ``recall``."""
    spark = vectors.sparkSession
    normalized_df = materialize(_normalize_vectors(vectors), "vectors")
    n_coins = normalized_df.count()
    mean = _mean_vector(normalized_df)
    top_k_df = None

    def search_cell(cell: pa.Table) -> pa.Table:
        return _find_cell_neighbours(k, cell)

    for n_passes in count(1):
        with Scratch(spark, "cells") as scratch:
            cells_df = _partition_into_cells(
                normalized_df, mean, n_coins, cell_coins, n_passes, scratch
            )
            grouped = cells_df.repartition(
                get_shuffle_partitions(spark), "cell", "shard"
            ).groupBy("cell", "shard")
            candidates_df = grouped.applyInArrow(
                search_cell, _NEIGHBOUR_SCHEMA
            ).selectExpr("*", "0 as earlier", "1 as fresh")
            if top_k_df is not None:
                candidates_df = candidates_df.union(
                    top_k_df.selectExpr(
                        "coin_id", "neighbour_id", "similarity", "passes", "0"
                    )
                )
            top_k_df = materialize(
                _merge_top_neighbours(candidates_df, k), "neighbours"
            )
        n_pairs, n_singletons, n_doubletons = top_k_df.selectExpr(
            "count(*)", "count_if(passes = 1)", "count_if(passes = 2)"
        ).first()
        estimated_missing = (
            (n_passes - 1) / n_passes * n_singletons**2 / (2 * (n_doubletons + 1))
        )
        if (
            n_passes > 1
            and n_pairs == n_coins * min(k, n_coins - 1)
            and n_pairs >= recall * (n_pairs + estimated_missing)
        ):
            return top_k_df.select("coin_id", "rank", "neighbour_id", "similarity")


def similar_coins(daily: DataFrame, **search_options: float) -> DataFrame:
    """Run ``nearest_by_cosine`` on all coins that have enough returns, at least one of them non-zero."""
    vectors_df = materialize(
        return_vectors(daily).filter("exists(returns, value -> value <> 0)"), "vectors"
    )
    return nearest_by_cosine(vectors_df, **search_options)

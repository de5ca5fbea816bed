"""Deadband downsampling: keep a quote when its price leaves a band around the last kept price.

Each decision depends on the previous one, but the slices of a long series can still be processed in
parallel. A slice only needs its *anchor*, the last quote kept before it:

1. For each slice, list the quotes that could be kept first under some anchor. Pair each with its
   *exit*, the quote that would then be kept last. Such a pair is a *route*.
2. Link each exit to the next. Traversing these links from a coin's first exit by pointer doubling
   gives the actual anchor of every slice. No task processes more than two slices of quotes.
3. Downsample each slice from its anchor with a fold in the JVM. A short series needs only this step.
"""

from bisect import insort
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from math import isqrt
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotemill.functions.times import from_epoch_micros
from quotemill.marts.prices import prepare_quote_series
from quotemill.operators.paths import find_reachable_nodes
from quotemill.operators.series import (
    MAX_SLICES,
    SLICE_COLUMN,
    Slicing,
    with_window_lookups,
    last_non_null,
)
from quotemill.operators.walks import map_series_rows
from quotemill.sources.scratch import broadcast_if_small, materialize

_COLUMNS = ("coin_id", SLICE_COLUMN, "id", "moment", "current_price", "covers")
_QUOTE_SCHEMA = f"coin_id string, {SLICE_COLUMN} int, id bigint, moment bigint, current_price decimal(20,8)"
_ROUTE_SCHEMA = f"{_QUOTE_SCHEMA}, first_moment bigint, first_price decimal(20,8)"

# Each slice is folded as a single array, so longer series are split. Kept quotes are accumulated per chunk so that
# the fold runs in linear time.
_SLICE_QUOTES = 200_000
_CHUNK_QUOTES = 64
_BLOCK_SLICES = isqrt(MAX_SLICES)


@dataclass(frozen=True)
class _PriceBand:
    """A deadband that drops prices strictly between ``low`` and ``high`` times the anchor price."""

    low: Decimal
    high: Decimal

    def routes(self, slice_rows: Iterator[tuple]) -> Iterator[tuple]:
        """Yield the last kept quote for each candidate first quote in a slice.

        Only a new high or low can be kept first, and only while all earlier prices fit in one band.
        Candidate paths are tracked in a single pass, sorted by price, and merged when they keep the same quote.
        """
        paths: deque = deque()
        min_price = max_price = None
        for *quote, _ in slice_rows:
            timestamp, price = quote[-2:]
            start_groups = []
            if min_price is None or (
                max_price * self.low < min_price * self.high
                and not min_price <= price <= max_price
            ):
                start_groups.append([(timestamp, price)])
                min_price = min(price, min_price or price)
                max_price = max(price, max_price or price)
            while paths and price >= paths[0][0] * self.high:
                start_groups.append(paths.popleft()[2])
            while paths and price <= paths[-1][0] * self.low:
                start_groups.append(paths.pop()[2])
            if start_groups:
                *smaller_groups, starts = sorted(start_groups, key=len)
                starts.extend(start for group in smaller_groups for start in group)
                insort(paths, (price, quote, starts), key=itemgetter(0))
        yield from (
            (*exit_quote, *start) for _, exit_quote, starts in paths for start in starts
        )

    def first_break(self, spans: str, after: str) -> str:
        """Build SQL for the first span number greater than ``after`` whose price range breaches the row's band."""
        breach_condition = f"span.lowest <= current_price * {self.low:f} or span.highest >= current_price * {self.high:f}"
        return f"get(filter({spans}, span -> span.number > {after} and ({breach_condition})), 0).number"


def _find_target_slices(
    exits: DataFrame, price_ranges: DataFrame, band: _PriceBand
) -> DataFrame:
    """Find each exit's ``target``, the next slice that would keep a quote, using a block-level min/max index."""
    spans = expr("sort_array(collect_list(struct(number, lowest, highest))) as spans")
    block_ranges = materialize(
        price_ranges.withColumnRenamed(SLICE_COLUMN, "number")
        .groupBy("coin_id", expr(f"number div {_BLOCK_SLICES} as block"))
        .agg(spans, expr("min(lowest) as lowest"), expr("max(highest) as highest")),
        "price-ranges",
    )
    coin_ranges = materialize(
        block_ranges.withColumnRenamed("block", "number").groupBy("coin_id").agg(spans),
        "price-ranges",
    )
    current_block_sql = f"{SLICE_COLUMN} div {_BLOCK_SLICES}"
    return (
        exits.join(broadcast_if_small(coin_ranges), "coin_id")
        .selectExpr(
            *exits.columns,
            f"explode(array({current_block_sql}, {band.first_break('spans', current_block_sql)})) as block",
        )
        .join(broadcast_if_small(block_ranges), ["coin_id", "block"])
        .groupBy(*exits.columns)
        .agg(expr(f"min({band.first_break('spans', SLICE_COLUMN)}) as target"))
        .filter("target is not null")
    )


def _link_next_exits(
    exit_targets: DataFrame, routes: DataFrame, band: _PriceBand
) -> DataFrame:
    """Return ``(moment, next)`` edges from each exit to the exit of the first route outside its band.

    Band bounds and routes are sorted together, once per price direction. A window partition holds the exits of
    one slice and the routes of another, so it is limited to two slices even if all exits share a target.
    """
    slice_pair_key = ["coin_id", SLICE_COLUMN, "target"]

    def explode_sides(upper: str, lower: str) -> str:
        return f"posexplode(array({upper}, -{lower})) as (side, level)"

    bounds_sql = explode_sides(
        f"current_price * {band.high:f}", f"current_price * {band.low:f}"
    )
    target_routes = routes.selectExpr(
        "coin_id",
        f"{SLICE_COLUMN} as target",
        "struct(first_moment, moment) as route",
        explode_sides(*["first_price"] * 2),
    ).join(exit_targets.select(*slice_pair_key).distinct(), ["coin_id", "target"])
    return (
        exit_targets.selectExpr(*slice_pair_key, "moment", bounds_sql)
        .unionByName(target_routes, allowMissingColumns=True)
        .withColumn(
            "route",
            expr(
                f"min(route) over (partition by {', '.join(slice_pair_key)}, side order by level desc)"
            ),
        )
        .filter("moment is not null")
        .groupBy("coin_id", "moment")
        .agg(expr("min(route).moment as next"))
    )


def _find_slice_anchors(routes: DataFrame, band: _PriceBand) -> DataFrame:
    """Return an anchor row with ``covers = 0`` for every slice except each coin's first."""
    exits = routes.drop("first_moment", "first_price").distinct()
    price_ranges = routes.groupBy("coin_id", SLICE_COLUMN).agg(
        expr("min(first_price) lowest"), expr("max(first_price) highest")
    )
    edges = _link_next_exits(
        materialize(_find_target_slices(exits, price_ranges, band), "departures"),
        routes,
        band,
    )
    reachable = find_reachable_nodes(
        routes.groupBy("coin_id").agg(expr("min_by(moment, first_moment) as moment")),
        edges,
    )
    reachable_exits = exits.join(reachable, reachable.columns).selectExpr(
        "coin_id", SLICE_COLUMN, "struct(id, moment, current_price) as quote"
    )
    anchors = with_window_lookups(
        price_ranges.join(reachable_exits, ["coin_id", SLICE_COLUMN], "left"),
        Slicing("coin_id", SLICE_COLUMN),
        last=last_non_null("quote"),
    )
    return anchors.filter("last is not null").selectExpr(
        "coin_id", SLICE_COLUMN, "last.*", "0L as covers"
    )


def _downsample_slices(
    quotes: DataFrame, slicing: Slicing, min_change: Decimal
) -> DataFrame:
    """Downsample each slice, adding the ``covers`` of dropped rows to the preceding kept row."""
    slice_key = slicing.groups
    last_price_sql = "element_at(kept, -1).current_price"
    quote_sql = "struct(moment, id, current_price, before)"
    step_sql = f"if(abs(quote.current_price - {last_price_sql}) >= {last_price_sql} * {min_change:f}, array_append(kept, quote), kept)"
    fold_sql = f"""
        aggregate(chunks, array(slice(chunks[0], 1, 1)), (done, chunk) -> array_append(
            done, aggregate(chunk, slice(element_at(done, -1), -1, 1), (kept, quote) -> {step_sql})
        ))"""
    return (
        quotes.selectExpr(
            "*", f"sum(covers) over ({slicing.series}) - covers as before"
        )
        .groupBy(*slice_key, expr(f"before div {_CHUNK_QUOTES}"))
        .agg(
            expr(f"sort_array(collect_list({quote_sql})) as chunk"),
            expr("sum(covers) as n"),
        )
        .groupBy(*slice_key)
        .agg(expr("sort_array(collect_list(chunk)) as chunks"), expr("sum(n) as total"))
        .selectExpr(*slice_key, "total", f"inline(flatten({fold_sql}))")
        .selectExpr(
            "*",
            f"coalesce(lead(before) over ({slicing.series}), total) - before as covers",
        )
        .filter("covers > 0")
    )


def thinned_series(
    history: DataFrame, min_change: Decimal = Decimal("0.01")
) -> DataFrame:
    """Keep each coin's first quote and those whose relative change from the last kept one is at least ``min_change``."""
    band = _PriceBand(1 - min_change, 1 + min_change)
    quotes, slicing = prepare_quote_series(history, _SLICE_QUOTES)
    quotes = slicing.assign(quotes).withColumn("covers", expr("1L")).select(*_COLUMNS)
    if slicing.cuts:
        routes = map_series_rows(
            quotes.filter(slicing.is_long),
            slicing.groups,
            "moment",
            band.routes,
            _ROUTE_SCHEMA,
        )
        quotes = quotes.union(_find_slice_anchors(materialize(routes, "routes"), band))
    downsampled = _downsample_slices(quotes, slicing, min_change)
    if slicing.cuts:
        downsampled = downsampled.groupBy(
            "id", "coin_id", "moment", "current_price"
        ).agg(expr("sum(covers) as covers"))
    return downsampled.select(
        "id",
        "coin_id",
        from_epoch_micros("moment").alias("extraction_timestamp"),
        "current_price",
        "covers",
    )

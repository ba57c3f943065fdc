"""Rolling statistics over long windows, computed from partial aggregates over short ones.

Spark recomputes a sliding frame for every row, so the cost is proportional to the frame size. This module
aggregates a single short frame, the *tile*, and builds longer windows by combining lagged copies of it.
A result is null unless its window is full and contains no nulls.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundtide.operators.series import Layers, Series


def rolling_max(
    series: Series, column: str, windows: Mapping[str, int], tile_rows: int
) -> Layers:
    """Build layers for the trailing maximum, current row included. ``windows`` maps output names to row counts."""
    layers, tile_maxima = _build_tile_aggregates(
        series, column, F.max, windows, tile_rows
    )

    def combine_tiles(tiles: list[Column]) -> Column:
        return F.when(reduce(and_, map(F.isnotnull, tiles)), reduce(F.greatest, tiles))

    return [*layers, {name: combine_tiles(tile_maxima[name]) for name in windows}]


def rolling_stddev(
    series: Series, column: str, windows: Mapping[str, int], tile_rows: int
) -> Layers:
    """Build layers for the trailing sample standard deviation. ``windows`` maps output names to row counts."""
    mean_layers, means = _build_tile_aggregates(
        series, column, F.avg, windows, tile_rows
    )
    variance_layers, variances = _build_tile_aggregates(
        series, column, F.var_pop, windows, tile_rows
    )

    def combine_tiles(name: str, size: int) -> Column:
        num_tiles = size // tile_rows
        between_tile_variance = (
            sum((a - b) ** 2 for a, b in combinations(means[name], 2)) / num_tiles**2
        )
        return F.sqrt(
            (sum(variances[name]) / num_tiles + between_tile_variance)
            * (size / (size - 1))
        )

    layers = [
        mean | variance
        for mean, variance in zip(mean_layers, variance_layers, strict=True)
    ]
    return [
        *layers,
        {name: combine_tiles(name, size) for name, size in windows.items()},
    ]


def _build_tile_aggregates(
    series: Series,
    column: str,
    agg_func: Callable[[Column], Column],
    windows: Mapping[str, int],
    tile_rows: int,
) -> tuple[Layers, dict[str, list[Column]]]:
    """Return the layers that compute per-tile aggregates, and the tile columns for each window."""
    if any(size % tile_rows for size in windows.values()):
        raise ValueError(
            f"Every window must be a multiple of {tile_rows} rows long: {dict(windows)}"
        )
    names = [
        f"_{column}_{agg_func.__name__}_{offset}"
        for offset in range(max(windows.values()) // tile_rows)
    ]
    current_layer = {names[0]: series.trailing(agg_func, F.col(column), tile_rows)}
    lagged_layer = {
        name: series.lag(names[0], offset * tile_rows)
        for offset, name in enumerate(names)
        if offset
    }
    tiles = [F.col(name) for name in names]
    return [current_layer, lagged_layer], {
        name: tiles[: size // tile_rows] for name, size in windows.items()
    }

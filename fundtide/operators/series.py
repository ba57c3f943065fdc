"""Skew-tolerant, row-based window functions over time series.

A standard window processes each series in one task. One fund can hold a third of all rows, and because it
grows by subclasses, even a single date can be too large. Skewed series are therefore split into blocks:

1. Rows are counted per *cell*: one date and one narrow range of the unique line number. The range width
   bounds the cell's row count.
2. Prefix aggregates over the cells give each cell's row offset in its series and its initial forward-fill
   values. They are computed hierarchically, from whole dates down to progressively narrower ranges, so
   window size does not grow with the number of cells per date.
3. Each cell is assigned to the block that covers its offsets, and replicated to any neighbouring block
   whose window frames overlap it.
4. Windows are evaluated per block, and the overlap rows are dropped afterwards.

Non-skewed series are not split and share the same shuffle. Without skew, the plan is that of a standard
window. Results are exact for any unique line numbers; denser line numbers produce fewer cells.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain, zip_longest

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundtide.operators.joins import (
    fits_broadcast,
    find_skewed_keys,
    lookup_join,
    with_skewed_key_counts,
)
from fundtide.operators.moments import Moments
from fundtide.operators.ranges import range_partition
from fundtide.settings import compute_chunk_size
from fundtide.sources.scratch import materialize

# Column definitions applied in order; each layer may reference columns from earlier ones. Names with a
# leading underscore are helper columns and are dropped from the result.
Layers = list[dict[str, Column]]

_CELLS_PER_BLOCK = 4
_MIN_RANGES_PER_LEVEL = 4096
_UNSPLIT_BLOCK_ID = -1


@dataclass(frozen=True)
class SeriesOrder:
    """Partition keys and sort columns of a series.

    The ``tiebreak`` columns must be non-null and jointly unique, and the last must be an integer. Omit
    them only if a series has at most one row per date.
    """

    keys: tuple[str, ...]
    date: str
    tiebreak: tuple[str, ...] = ()


@dataclass(frozen=True)
class Series:
    """A DataFrame prepared for window functions. Create it with :meth:`of`, add layers, then call :meth:`result`."""

    rows: DataFrame
    order: SeriesOrder
    behind: int
    ahead: int
    block_rows: int | None = None
    helpers: tuple[str, ...] = ()
    is_stored: bool = False
    is_ordered: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order: SeriesOrder,
        *,
        behind: int = 0,
        ahead: int = 0,
        fill: Sequence[str] = (),
    ) -> "Series":
        """Create a series from a materialized DataFrame with non-null keys and dates.

        ``behind`` and ``ahead`` are the maximum lookback and lookahead in rows, summed across chained
        windows. ``fill`` lists the columns that :meth:`filled` may forward-fill over any distance.
        """
        skewed_key_counts = find_skewed_keys(df, order.keys) if order.tiebreak else {}
        if not skewed_key_counts:
            return cls(df, order, behind, ahead)
        block_rows = compute_chunk_size(
            df.sparkSession, max(skewed_key_counts.values())
        )
        blocks_df = _split_into_blocks(
            df, order, skewed_key_counts, block_rows, behind, ahead, fill
        )
        helpers = tuple(name for name in blocks_df.columns if name not in df.columns)
        return cls(blocks_df, order, behind, ahead, block_rows, helpers)

    def ordered(self, num_rows: int) -> "Series":
        """Reuse the window shuffle and sort to order a result of about ``num_rows`` rows. Call before :meth:`add`."""
        return replace(
            self,
            rows=range_partition(self.rows, self._partition, num_rows),
            is_ordered=True,
        )

    def add(self, *layer_groups: Layers) -> "Series":
        """Add independent groups of layers, merging layers at the same depth into a single pass."""
        if self.is_cut and "_own" not in self.helpers:
            layer_groups = (*layer_groups, [{"_own": self._is_own}])
        df, helpers = self.rows, list(self.helpers)
        for layers in zip_longest(*layer_groups, fillvalue={}):
            merged_layer = {
                name: expr for layer in layers for name, expr in layer.items()
            }
            df = df.withColumns(merged_layer)
            helpers += [name for name in merged_layer if name.startswith("_")]
        return replace(self, rows=df, helpers=tuple(helpers))

    def with_moments(
        self, column: str, prefix: str, keep: Collection[str], *, to_date: bool = False
    ) -> "Series":
        """Add ``Moments.named(prefix)`` for an added column, over the whole series or cumulatively if ``to_date``.

        Moments span blocks, so a split series is materialized here and no further windows may be applied. Only
        ``column``, the ``keep`` columns and the key and sort columns are guaranteed to remain. An ordered series
        is not materialized; the column is computed twice for skewed series instead.
        """
        frame_end = Window.currentRow if to_date else Window.unboundedFollowing
        frame = self._window.rowsBetween(Window.unboundedPreceding, frame_end)
        if self.is_cut and self.is_ordered:
            if to_date:
                raise ValueError("An ordered series has moments only over all its rows")
            df = self._moments_from_second_pass(column, prefix, frame)
            return replace(
                self,
                rows=df,
                helpers=(*self.helpers, *df.columns[-len(Moments._fields) :]),
            )
        if self.is_cut:
            df = self._moments_across_blocks(column, prefix, keep, frame, to_date)
        else:
            df = self.rows.select(
                "*", *Moments.of(F.col(column), frame).columns(prefix)
            )
        helpers = (*self.helpers, *df.columns[-len(Moments._fields) :])
        return replace(
            self,
            rows=df,
            behind=0,
            ahead=0,
            block_rows=None,
            helpers=helpers,
            is_stored=self.is_cut,
        )

    def result(self) -> DataFrame:
        """Return every input row exactly once, with the added columns."""
        flagged = self.add()
        df = flagged.rows.where("_own") if self.is_cut else flagged.rows
        if self.is_ordered:
            df = df.sortWithinPartitions(
                *self._partition, self.order.date, *self.order.tiebreak
            )
        return df.drop(*flagged.helpers)

    @property
    def is_cut(self) -> bool:
        """Whether any skewed series was split into blocks."""
        return self.block_rows is not None

    @property
    def position(self) -> Column:
        """The zero-based row index within the series."""
        index_in_block = F.row_number().over(self._window) - 1
        return (
            index_in_block + F.first("_rows_before").over(self._so_far)
            if self.is_cut
            else index_in_block
        )

    @property
    def first_date(self) -> Column:
        """The date of the series' first row."""
        block_first_date = F.first(self.order.date).over(self._so_far)
        return (
            F.coalesce("_first_date", block_first_date)
            if self.is_cut
            else block_first_date
        )

    def filled(self, column: str) -> Column:
        """Forward-fill the column with its last non-null value."""
        last_in_block = F.last(column, ignorenulls=True).over(self._so_far)
        return (
            F.coalesce(last_in_block, _carry_column_name(column))
            if self.is_cut
            else last_in_block
        )

    def lag(self, column: str, offset: int) -> Column:
        """Return the column's value ``offset`` rows before the current row."""
        _validate_window_size(offset, self.behind)
        return F.lag(column, offset).over(self._window)

    def lead(self, column: str, offset: int) -> Column:
        """Return the column's value ``offset`` rows after the current row."""
        _validate_window_size(offset, self.ahead)
        return F.lead(column, offset).over(self._window)

    def trailing(
        self, agg_func: Callable[[Column], Column], value: Column, size: int
    ) -> Column:
        """Aggregate the last ``size`` rows, current row included; null unless all are present and non-null."""
        _validate_window_size(size - 1, self.behind)
        frame = self._window.rowsBetween(1 - size, Window.currentRow)
        return F.when(F.count(value).over(frame) == size, agg_func(value).over(frame))

    @property
    def _is_own(self) -> Column:
        """Whether a row belongs to its block rather than being an overlap row from another."""
        block_id = F.col("_block")
        return (block_id == _UNSPLIT_BLOCK_ID) | (
            block_id == _int_div(self.position, self.block_rows)
        )

    @property
    def _partition(self) -> list[str]:
        return [*self.order.keys, "_block"] if self.is_cut else list(self.order.keys)

    @cached_property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(
            self.order.date, *self.order.tiebreak
        )

    @cached_property
    def _so_far(self) -> WindowSpec:
        return self._window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _moments_across_blocks(
        self,
        column: str,
        prefix: str,
        keep: Collection[str],
        frame: WindowSpec,
        to_date: bool,
    ) -> DataFrame:
        """Pool the per-block moments of each skewed series and join them to the materialized window results."""
        value = F.when(F.col("_own"), F.col(column))
        required_cols = {
            column,
            *keep,
            *self.order.keys,
            self.order.date,
            *self.order.tiebreak,
        }
        output_cols = [name for name in self.rows.columns if name in required_cols]
        moments_df = self.rows.select(
            *output_cols,
            "_block",
            "_own",
            *Moments.of(value, frame).columns("_in_block"),
        )
        owned_df = materialize(moments_df.where("_own").drop("_own"), "windows")

        pooled_df = self._pooled_moments(owned_df, column, to_date)
        block_moments = Moments.named("_in_block")
        pooled = Moments.named("_pooled")
        combined = (
            pooled.plus(block_moments)
            if to_date
            else Moments(*map(F.coalesce, pooled, block_moments))
        )
        df = lookup_join(
            owned_df,
            materialize(pooled_df, "moments"),
            self._partition,
            "left",
            self.order.tiebreak,
        )
        return df.select(*output_cols, *combined.columns(prefix))

    def _moments_from_second_pass(
        self, column: str, prefix: str, frame: WindowSpec
    ) -> DataFrame:
        """Broadcast-join the moments of skewed series to preserve row order. The number of such series is bounded."""
        keys = list(self.order.keys)
        pooled_df = self._pooled_moments(self.rows.where("_own"), column, to_date=False)
        per_series_df = materialize(
            pooled_df.drop("_block").dropDuplicates(keys), "moments"
        )
        block_moments = Moments.of(F.when(F.col("_own"), F.col(column)), frame)
        df = self.rows.select("*", *block_moments.columns("_in_block")).join(
            F.broadcast(per_series_df), keys, "left"
        )
        combined = Moments(
            *map(F.coalesce, Moments.named("_pooled"), Moments.named("_in_block"))
        )
        return df.select(*self.rows.columns, *combined.columns(prefix))

    def _pooled_moments(
        self, owned_df: DataFrame, column: str, to_date: bool
    ) -> DataFrame:
        """For each block of a skewed series, pool the moments of all blocks, or of preceding ones if ``to_date``."""
        block_window = Window.partitionBy(*self.order.keys).orderBy("_block")
        full_frame = block_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        pooling_frame = (
            block_window.rowsBetween(Window.unboundedPreceding, -1)
            if to_date
            else full_frame
        )
        block_moments = Moments.named("_in_block")
        return (
            owned_df.where(F.col("_block") != _UNSPLIT_BLOCK_ID)
            .groupBy(*self._partition)
            .agg(*Moments.of(F.col(column)).columns("_in_block"))
            .withColumn(
                "_centre",
                F.first(block_moments.mean, ignorenulls=True).over(full_frame),
            )
            .select(
                *self._partition,
                *block_moments.pooled(pooling_frame, F.col("_centre")).columns(
                    "_pooled"
                ),
            )
        )


def _split_into_blocks(
    df: DataFrame,
    order: SeriesOrder,
    skewed_key_counts: dict[int, int],
    block_rows: int,
    behind: int,
    ahead: int,
    fill: Sequence[str],
) -> DataFrame:
    """Replicate each row of a skewed series to every block that needs it; other series get a single block."""
    cell_width = max(1, block_rows // _CELLS_PER_BLOCK)
    binned_df = df.withColumn("_range", _int_div(F.col(order.tiebreak[-1]), cell_width))
    counted_df = with_skewed_key_counts(
        binned_df, order.keys, skewed_key_counts, "_length"
    )
    skewed_df = counted_df.where(F.isnotnull("_length"))
    non_skewed_df = counted_df.where(F.isnull("_length"))
    cell_keys = [*order.keys, order.date, *order.tiebreak[:-1], "_range"]
    range_levels = _build_range_hierarchy(
        binned_df, max(block_rows, _MIN_RANGES_PER_LEVEL)
    )
    cells_df = materialize(
        _compute_cell_offsets(skewed_df, order, cell_keys, range_levels, fill), "cells"
    )
    if fits_broadcast(cells_df):
        joined_df = binned_df.join(F.broadcast(cells_df), cell_keys, "left")
    else:
        joined_df = skewed_df.join(cells_df, cell_keys).unionByName(
            non_skewed_df, allowMissingColumns=True
        )

    offset = F.col("_rows_before")
    size = F.col("_rows")
    first_block = _int_div(F.greatest(offset - ahead, F.lit(0)), block_rows)
    last_block = _int_div(offset + size - 1 + behind, block_rows)
    block_ids = F.when(size.isNull(), F.array(F.lit(_UNSPLIT_BLOCK_ID))).otherwise(
        F.sequence(first_block, last_block)
    )
    return joined_df.select(
        *df.columns,
        *map(_carry_column_name, fill),
        "_first_date",
        F.coalesce(offset, F.lit(0)).alias("_rows_before"),
        F.explode(block_ids).alias("_block"),
    )


def _build_range_hierarchy(df: DataFrame, fan_out: int) -> dict[str, Column]:
    """Build the range levels above ``_range``, coarsest first, each range covering ``fan_out`` child ranges.

    Dense line numbers need no extra levels.
    """
    min_range, max_range = df.agg(F.min("_range"), F.max("_range")).first()
    levels, width = {}, fan_out
    while width <= max_range - min_range:
        levels = {f"_range_{width}": _int_div(F.col("_range"), width), **levels}
        width *= fan_out
    return levels


def _compute_cell_offsets(
    df: DataFrame,
    order: SeriesOrder,
    cell_keys: list[str],
    range_levels: dict[str, Column],
    fill: Sequence[str],
) -> DataFrame:
    """Return one row per cell with its row count, offset, series start date and initial forward-fill values."""
    cells_df = df.groupBy(*cell_keys).agg(
        F.count("*").alias("_rows"),
        *(_last_non_null(name, F.col(order.tiebreak[-1])) for name in fill),
    )
    coarsest_col, *finer_cols = *range_levels, "_range"
    levels = [
        [order.date],
        [*order.tiebreak[:-1], coarsest_col],
        *([name] for name in finer_cols),
    ]
    return _with_prefix_aggregates(
        cells_df.withColumns(range_levels), order, levels, fill
    ).drop(*range_levels, *fill)


def _with_prefix_aggregates(
    groups_df: DataFrame,
    order: SeriesOrder,
    levels: list[list[str]],
    fill: Sequence[str],
) -> DataFrame:
    """Add the series start date, row offset and initial forward-fill values to each group.

    The last level orders groups within their parent; the preceding levels identify and order the parents.
    """
    *parents, sort_cols = levels
    keys = [*order.keys, *chain.from_iterable(parents)]
    preceding_frame = _preceding_rows_window(keys, sort_cols)
    rows_before = F.coalesce(F.sum("_rows").over(preceding_frame), F.lit(0))
    carry_cols = {
        _carry_column_name(name): F.last(name, ignorenulls=True).over(preceding_frame)
        for name in fill
    }
    if not parents:
        first_date = F.coalesce(F.first(order.date).over(preceding_frame), order.date)
        return groups_df.withColumns(
            {"_first_date": first_date, "_rows_before": rows_before, **carry_cols}
        )

    totals_df = groups_df.groupBy(*keys).agg(
        F.sum("_rows").alias("_rows"),
        *(_last_non_null(name, F.struct(*sort_cols)) for name in fill),
    )
    joined_df = groups_df.join(
        _with_prefix_aggregates(totals_df, order, parents, fill).drop("_rows", *fill),
        keys,
    )
    carry_cols = {name: F.coalesce(expr, name) for name, expr in carry_cols.items()}
    return joined_df.withColumns(
        {"_rows_before": F.col("_rows_before") + rows_before, **carry_cols}
    )


def _last_non_null(column: str, order_by: Column) -> Column:
    return F.max_by(column, F.when(F.isnotnull(column), order_by)).alias(column)


def _preceding_rows_window(
    partition_cols: Sequence[str], sort_cols: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _carry_column_name(column: str) -> str:
    return f"_carried_{column}"


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _validate_window_size(requested_rows: int, max_rows: int) -> None:
    if requested_rows > max_rows:
        raise ValueError(
            f"A window reaches {requested_rows} rows, but the series was laid out for {max_rows}"
        )

"""Forward fill, backward fill and linear interpolation over gaps of any length.

Within a block, a window function finds the nearest non-null value. For series split into multiple
blocks, one summary row per block propagates that value across block boundaries.
"""

import operator
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from stationcast.operators.joins import Lookup
from stationcast.operators.series import BLOCK, Layout, unbounded_window


def add_nearest_values(
    layout: Layout, earlier: Sequence[str] = (), later: Sequence[str] = ()
) -> Layout:
    """Add the nearest non-null value before or after each row, excluding the current row.

    The output columns are named ``<name>_earlier`` and ``<name>_later``.
    """
    layout = layout.without_copies()
    window = layout.window
    nearest = {f"{name}_earlier": _earlier(name, window) for name in earlier}
    nearest |= {f"{name}_later": _later(name, window) for name in later}
    if layout.maybe_cut is not None:
        cross_block_lookup = _cross_block_fill_values(layout, earlier, later)
        layout = replace(layout, df=cross_block_lookup.attach(layout.df, "left"))
        nearest = {
            name: F.coalesce(in_block, name) for name, in_block in nearest.items()
        }
    return layout.with_columns(nearest)


def forward_fill(layout: Layout, names: Sequence[str]) -> Layout:
    """Replace each null with the previous non-null value."""
    filled = {name: F.coalesce(name, f"{name}_earlier") for name in names}
    return _restore_original_columns(
        layout, add_nearest_values(layout, earlier=names).with_columns(filled)
    )


def backward_fill(layout: Layout, names: Sequence[str]) -> Layout:
    """Replace each null with the next non-null value."""
    filled = {name: F.coalesce(name, f"{name}_later") for name in names}
    return _restore_original_columns(
        layout, add_nearest_values(layout, later=names).with_columns(filled)
    )


def backfill_warm_up(layout: Layout, names: Sequence[str]) -> Layout:
    """Backfill window features of complete data, which are null only at the start of a series.

    The first block contains the entire warm-up period, so no cross-block fill is needed.
    """
    block_window = unbounded_window(layout.window)
    return layout.with_columns(
        {n: F.coalesce(n, F.first(n, True).over(block_window)) for n in names}
    )


def interpolate(
    layout: Layout, names: Sequence[str], drop_unfilled: bool = False
) -> Layout:
    """Interpolate linearly by row position; leading and trailing nulls take the nearest value.

    Interpolated values depend on later rows, so filling before a train/test split can leak data.
    A column that is entirely null in a series stays null; ``drop_unfilled`` drops such series.
    """
    anchored = add_interpolation_anchors(layout, names, "idx")
    if drop_unfilled:
        # Use one predicate per column: Spark's planning time is exponential in the width of each.
        has_value = (
            F.coalesce(n, f"{n}_earlier", f"{n}_later").isNotNull() for n in names
        )
        anchored = replace(
            anchored, df=anchored.df.where(reduce(operator.and_, has_value))
        )
    filled = {
        name: F.coalesce(name, interpolate_linear(name, F.col("idx"))) for name in names
    }
    return _restore_original_columns(layout, anchored.with_columns(filled))


def add_interpolation_anchors(
    layout: Layout, names: Sequence[str], position_col: str
) -> Layout:
    """Add the nearest non-null values on both sides, with their positions in ``<name>_at_*``."""
    position = F.col(position_col).cast("double")
    positions = {f"{name}_at": F.when(F.isnotnull(name), position) for name in names}
    anchor_cols = [*names, *positions]
    return add_nearest_values(layout.with_columns(positions), anchor_cols, anchor_cols)


def interpolate_linear(name: str, position: Column) -> Column:
    """Interpolate between two anchors at ``position``, or return the only anchor's value."""
    left = F.col(f"{name}_earlier")
    right = F.col(f"{name}_later")
    left_pos = F.col(f"{name}_at_earlier")
    right_pos = F.col(f"{name}_at_later")
    interpolated = left + (right - left) * (
        (position - left_pos) / (right_pos - left_pos)
    )
    return F.coalesce(interpolated, left, right)


def _earlier(name: str, window: WindowSpec) -> Column:
    return F.last(name, True).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _later(name: str, window: WindowSpec) -> Column:
    # first() over the following rows would be recomputed for every row; lead() makes one pass.
    return F.expr(f"lead(`{name}`) IGNORE NULLS").over(window)


def _cross_block_fill_values(
    layout: Layout, earlier: Sequence[str], later: Sequence[str]
) -> Lookup:
    """For each block of a multi-block series, find the nearest non-null values in other blocks."""
    block_keys = [*layout.series.keys, BLOCK]
    series_window = Window.partitionBy(*layout.series.keys).orderBy(BLOCK)
    boundary_aggs, fill_values = [], []
    for names, suffix, agg_fn, nearest_fn in (
        (earlier, "earlier", F.max_by, _earlier),
        (later, "later", F.min_by, _later),
    ):
        for name in names:
            output_col = f"{name}_{suffix}"
            boundary_aggs.append(
                agg_fn(name, F.when(F.isnotnull(name), F.col("idx"))).alias(output_col)
            )
            fill_values.append(nearest_fn(output_col, series_window).alias(output_col))
    multi_block_df = layout.df.where(layout.maybe_cut & F.isnotnull(BLOCK))
    summary = multi_block_df.groupBy(*block_keys).agg(*boundary_aggs)
    return Lookup(
        summary.select(*block_keys, *fill_values), block_keys, has_hot_keys=False
    )


def _restore_original_columns(original: Layout, widened: Layout) -> Layout:
    return replace(widened, df=widened.df.select(*original.df.columns))

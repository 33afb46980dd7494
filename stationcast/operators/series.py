"""Skew-resistant window operations on keyed time series of any length.

Partitioning a window by the series key alone would put an entire series in one task. Instead,
``partition_series`` splits long series into blocks of consecutive days and replicates the overlap
rows that a sliding window needs across block boundaries. A single shuffle then covers row numbering
and any number of windows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from stationcast.functions.clock import STEP_SECONDS, steps_between
from stationcast.operators.joins import Lookup
from stationcast.workspace import materialize, compute_task_count

BLOCK = "_block"
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 16_384, 262_144
BLOCKS_PER_CORE, PIECES_PER_BLOCK = 16, 32
MIN_TASK_ROWS, MAX_TASK_ROWS = 4_096, 1_048_576

# With fewer long series than this, an IN filter on their keys lets block planning skip the rest.
MOST_NAMED_SERIES = 256

_CELL = "_cell"
_IS_COPY = "_is_copy"


@dataclass(frozen=True)
class SeriesSpec:
    """The key and ordering columns of a time series.

    These columns must not be null. ``tiebreak`` is an integer id that orders rows with equal
    timestamps. ``block_rows`` overrides the block size derived from the table and cluster size.
    """

    keys: tuple[str, ...] = ("station",)
    time: str = "datetime"
    tiebreak: str = "obs_id"
    block_rows: int | None = None

    @property
    def order(self) -> tuple[str, str]:
        return self.time, self.tiebreak


@dataclass(frozen=True)
class WindowFeature:
    """A window expression that reads at most ``before`` preceding and ``after`` following rows."""

    over: Callable[[WindowSpec], Column]
    before: int = 0
    after: int = 0


@dataclass(frozen=True)
class Layout:
    """Time series partitioned into sorted blocks.

    ``df`` includes ``idx`` (zero-based position in the series), ``series_rows`` (series length) and
    ``series_start`` (earliest timestamp). ``BLOCK`` is null for series that were not split.
    ``maybe_cut`` is a cheap predicate matching a superset of the split series, if there are any.
    """

    df: DataFrame
    series: SeriesSpec
    maybe_cut: Column | None
    before: int = 0
    after: int = 0

    @property
    def window(self) -> WindowSpec:
        """The ordered window over a single block."""
        return _block_window(self.series)

    def with_columns(self, columns: Mapping[str, Column]) -> "Layout":
        """Add or replace columns."""
        return replace(self, df=self.df.withColumns(dict(columns)))

    def with_moving(self, features: Mapping[str, WindowFeature]) -> "Layout":
        """Add window features, whose frames must fit within the layout's overlap."""
        for feature in features.values():
            self.require_reach(feature.before, feature.after)
        window = self.window
        return self.with_columns(
            {name: feature.over(window) for name, feature in features.items()}
        )

    def require_reach(self, before: int, after: int = 0) -> None:
        """Raise ``ValueError`` unless the overlap covers ``before`` and ``after`` rows."""
        if before > self.before or after > self.after:
            raise ValueError(
                f"Lay the series out with before={before} and after={after} or more"
            )

    def own_range(self) -> tuple[Column, Column]:
        """Return the min and max ``idx`` of a block's non-overlap rows, or null if it has none."""
        owned_idx = F.when(~F.col(_IS_COPY), F.col("idx"))
        block_window = unbounded_window(self.window)
        return F.min(owned_idx).over(block_window), F.max(owned_idx).over(block_window)

    def without_copies(self) -> "Layout":
        """Drop the replicated overlap rows so that every input row appears once."""
        return replace(self, df=self.df.where(~F.col(_IS_COPY)), before=0, after=0)

    def rows(self) -> DataFrame:
        """Return every input row once, with the columns added so far."""
        return self.without_copies().df.drop(BLOCK, _IS_COPY)


def partition_series(
    df: DataFrame,
    series: SeriesSpec = SeriesSpec(),
    before: int = 0,
    after: int = 0,
    most_task_rows: int = MAX_TASK_ROWS,
) -> Layout:
    """Partition series into blocks that overlap by ``before`` preceding and ``after`` following rows.

    Row counts are computed eagerly; the rest is lazy. The first block of a series always contains
    either more than ``before`` non-overlap rows or the entire series.
    """
    spark = df.sparkSession
    top_counts = (
        df.rollup(*series.keys).count().orderBy(F.desc("count")).take(MOST_NAMED_SERIES)
    )
    total_rows = top_counts[0]["count"] if top_counts else 0
    target_rows = total_rows // (
        BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    block_rows = series.block_rows or min(
        max(target_rows, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS
    )
    block_rows = max(block_rows, before + 1)
    n_partitions = compute_task_count(spark, total_rows, MIN_TASK_ROWS, most_task_rows)

    window = _block_window(series)
    full_window = unbounded_window(window)
    position = F.row_number().over(window).cast("long") - 1
    length = F.count("*").over(full_window)
    start = F.min(series.time).over(full_window)
    long_series_filter = _long_series_filter(top_counts, series, block_rows)
    if long_series_filter is not None:
        tagged, cells = _assign_cells(df, long_series_filter, series, block_rows)
        block_map = _map_cells_to_blocks(cells, series, block_rows, before, after)
        block_map = Lookup(block_map, [*series.keys, _CELL], has_hot_keys=False)
        blocks = (
            block_map.attach(tagged, "left")
            .drop(_CELL)
            .repartition(n_partitions, *series.keys, BLOCK)
        )
        columns = {
            "idx": F.coalesce("_offset", F.lit(0)) + position,
            "series_rows": F.coalesce("_length", length),
            "series_start": F.coalesce("_start", start),
            _IS_COPY: F.coalesce(_IS_COPY, F.lit(False)),
        }
    else:
        blocks = df.repartition(n_partitions, *series.keys).withColumn(
            BLOCK, F.lit(None).cast("long")
        )
        columns = {
            "idx": position,
            "series_rows": length,
            "series_start": start,
            _IS_COPY: F.lit(False),
        }
    indexed = blocks.withColumns(columns).drop("_offset", "_length", "_start")
    return Layout(indexed, series, long_series_filter, before, after)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Extend a window frame to the whole partition, keeping its ordering to avoid an extra sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def add_window_features(
    df: DataFrame,
    features: Mapping[str, WindowFeature],
    series: SeriesSpec = SeriesSpec(),
) -> Layout:
    """Partition series with enough overlap for the given window features, then add them."""
    before = max(feature.before for feature in features.values())
    after = max(feature.after for feature in features.values())
    return partition_series(df, series, before, after).with_moving(features)


def add_row_index(df: DataFrame, series: SeriesSpec = SeriesSpec()) -> DataFrame:
    """Add ``idx``, ``series_rows`` and ``series_start``."""
    return partition_series(df, series).rows()


def add_time_index(
    df: DataFrame, series: SeriesSpec = SeriesSpec(), step_seconds: int = STEP_SECONDS
) -> DataFrame:
    """Add ``series_start``, ``time_idx`` (whole time steps since the start) and ``last_time_idx``.

    Unlike ``idx``, this index has gaps for missing reports and repeats for reports in the same step.
    """
    min_time = F.min(series.time)
    max_time = F.max(series.time)
    bounds = df.groupBy(*series.keys).agg(
        min_time.alias("series_start"),
        steps_between(min_time, max_time, step_seconds).alias("last_time_idx"),
    )
    time_idx = steps_between(F.col("series_start"), F.col(series.time), step_seconds)
    return Lookup(bounds, series.keys).attach(df).withColumn("time_idx", time_idx)


def sort_by_time(df: DataFrame, series: SeriesSpec = SeriesSpec()) -> DataFrame:
    """Sort by series and time, range partitioning long series across multiple tasks.

    The source partition id acts as a salt, so that duplicate rows can also span tasks.
    """
    salted = df.withColumn("_source", F.spark_partition_id())
    return salted.orderBy(*series.keys, *series.order, "_source").drop("_source")


def get_earliest_rows(
    df: DataFrame, n: int, series: SeriesSpec = SeriesSpec()
) -> DataFrame:
    """Return the ``n`` earliest rows of each series, numbered by ``idx``.

    For limits of up to 1,000 rows, Spark applies the limit per input partition before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*series.keys).orderBy(*series.order)
    )
    earliest = df.withColumn("idx", row_number).where(F.col("idx") <= n)
    return earliest.withColumn("idx", F.col("idx").cast("long") - 1)


def get_latest_rows(
    df: DataFrame, n: int, series: SeriesSpec = SeriesSpec(), *tiebreak_cols: str
) -> DataFrame:
    """Return the ``n`` latest rows per series, with the limit pushdown of ``get_earliest_rows``."""
    desc_order = [F.desc(name) for name in (*series.order, *tiebreak_cols)]
    row_number = F.row_number().over(
        Window.partitionBy(*series.keys).orderBy(*desc_order)
    )
    return df.withColumn("_age", row_number).where(F.col("_age") <= n).drop("_age")


def _block_window(series: SeriesSpec) -> WindowSpec:
    return Window.partitionBy(*series.keys, BLOCK).orderBy(*series.order)


def _long_series_filter(
    top_counts: Sequence[Row], series: SeriesSpec, block_rows: int
) -> Column | None:
    """Build a long-series predicate from the top rollup counts; the grand total has a null key."""
    long_keys = [row[0] for row in top_counts if row["count"] > block_rows]
    if len(long_keys) == MOST_NAMED_SERIES:
        return F.lit(True)
    non_null_keys = [key for key in long_keys if key is not None]
    return F.col(series.keys[0]).isin(non_null_keys) if non_null_keys else None


def _assign_cells(
    df: DataFrame, long_series_filter: Column, series: SeriesSpec, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Bucket rows into small, order-preserving cells and compute cell statistics for long series.

    Cells start as calendar days. Any cell larger than a block is subdivided, repeatedly if needed.
    """
    cell_keys = [*series.keys, _CELL]
    time = F.col(series.time)
    tiebreak = F.col(series.tiebreak)
    cell_stats = [
        F.count("*").alias("_size"),
        F.min(time).alias("_first_time"),
        F.max(time).alias("_last_time"),
        F.min(tiebreak).alias("_first_id"),
        F.max(tiebreak).alias("_last_id"),
    ]
    is_splittable = F.expr("_first_time < _last_time OR _first_id < _last_id")

    tagged = df.withColumn(_CELL, time.cast("date"))
    while True:
        cells = materialize(
            tagged.where(long_series_filter).groupBy(*cell_keys).agg(*cell_stats)
        )
        oversized = cells.where((F.col("_size") > block_rows) & is_splittable)
        if oversized.isEmpty():
            return tagged, cells
        subcell = F.struct(
            _CELL, F.zeroifnull(_subcell_index(series, block_rows)).alias("piece")
        )
        joined = Lookup(oversized, cell_keys).attach(tagged, "left")
        tagged = joined.select(*df.columns, subcell.alias(_CELL))


def _subcell_index(series: SeriesSpec, block_rows: int) -> Column:
    """Bucket the rows of an oversized cell by time, or by id if they all share one timestamp."""
    n_buckets = F.ceil(F.col("_size") / block_rows) * PIECES_PER_BLOCK

    def bucketize(value: Column, lower: Column, upper: Column) -> Column:
        return F.width_bucket(value - lower, lower - lower, upper - lower, n_buckets)

    # Cast to decimal so that differences between 64-bit ids neither overflow nor round to zero.
    ids = (
        F.col(name).cast("decimal(20)")
        for name in (series.tiebreak, "_first_id", "_last_id")
    )
    times = map(F.col, (series.time, "_first_time", "_last_time"))
    return F.coalesce(bucketize(*times), bucketize(*ids))


def _map_cells_to_blocks(
    cells: DataFrame, series: SeriesSpec, block_rows: int, before: int, after: int
) -> DataFrame:
    """Map each cell of a long series to its target blocks, with each block's starting ``idx``.

    A cell is owned by the block containing its first row. It is replicated to the blocks that own
    the next ``before`` rows or the previous ``after`` cells.
    """

    def get_block_id(position: Column) -> Column:
        return F.call_function("div", position, F.lit(block_rows))

    cell_window = Window.partitionBy(*series.keys).orderBy(_CELL)
    cell_offsets = cells.withColumns(
        {
            "start": F.sum("_size").over(cell_window) - F.col("_size"),
            "series_rows": F.sum("_size").over(unbounded_window(cell_window)),
            "series_start": F.min("_first_time").over(unbounded_window(cell_window)),
        }
    ).where(F.col("series_rows") > block_rows)

    owner_block = get_block_id(F.col("start"))
    end = F.col("start") + F.col("_size")
    blocks = F.collect_set(owner_block).over(cell_window.rowsBetween(-after, 0))
    if before:
        blocks = F.array_union(
            blocks, F.array(get_block_id(end), get_block_id(end + (before - 1)))
        )
    cell_blocks = cell_offsets.withColumn(BLOCK, blocks).withColumn(
        BLOCK, F.explode(BLOCK)
    )
    return cell_blocks.select(
        *series.keys,
        _CELL,
        BLOCK,
        F.min("start").over(Window.partitionBy(*series.keys, BLOCK)).alias("_offset"),
        F.col("series_rows").alias("_length"),
        F.col("series_start").alias("_start"),
        (F.col(BLOCK) != owner_block).alias(_IS_COPY),
    )

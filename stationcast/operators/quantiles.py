"""Approximate and exact per-group quantiles over multiple columns, for groups of any size.

Both quantile functions return one row per group and column, with ``feature``, ``n_values`` and
``quantiles`` (null if there are no values). Nulls are ignored; the input must not contain NaN.
"""

from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.operators.joins import Lookup

# Maximum group size for an in-memory sort.
MAX_SORT_ROWS = 65_536

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    names: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Estimate quantiles in one pass with mergeable sketches."""

    def build_sketch_aggs(name: str) -> list[Column]:
        estimates = F.percentile_approx(name, list(probabilities), accuracy)
        return [F.count(name).alias("n_values"), estimates.alias("quantiles")]

    return aggregate_per_feature(df, keys, names, build_sketch_aggs)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    names: Sequence[str],
    probabilities: Sequence[float],
    group_rows: str = "series_rows",
    sortable_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Compute linearly interpolated quantiles for ascending ``probabilities``.

    The ``group_rows`` column is an upper bound on the group size and determines the algorithm.
    """
    small_quantiles = _quantiles_by_sorting(
        df.where(F.col(group_rows) <= sortable_rows), keys, names, probabilities
    )
    large_df = df.where(F.col(group_rows) > sortable_rows)
    largest_group = large_df.select(group_rows).orderBy(F.desc(group_rows)).first()
    if largest_group is None:
        return small_quantiles
    # Higher accuracy means a larger sketch but fewer values left to rank exactly.
    accuracy = max(int(largest_group[0] ** 0.5), 10)
    return small_quantiles.unionByName(
        _quantiles_by_bracketing(large_df, keys, names, probabilities, accuracy)
    )


def aggregate_per_feature(
    df: DataFrame,
    keys: Sequence[str],
    names: Sequence[str],
    build_aggs: Callable[[str], list[Column]],
) -> DataFrame:
    """Apply the same aggregations to each column, returning one row per group and ``feature``."""
    entries = [
        F.struct(F.lit(name).alias("feature"), *build_aggs(name)) for name in names
    ]
    grouped = df.groupBy(*keys).agg(F.array(*entries).alias("entries"))
    return grouped.select(*keys, F.inline_outer("entries"))


def _quantiles_by_sorting(
    df: DataFrame,
    keys: Sequence[str],
    names: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    values, count = F.col("values"), F.size("values")

    def interpolate_quantile(probability: float) -> Column:
        position = (count - 1) * probability
        lower = values[F.floor(position)]
        upper = values[F.ceil(position)]
        return lower + (upper - lower) * (position - F.floor(position))

    collected = aggregate_per_feature(
        df, keys, names, lambda name: [F.collect_list(name).alias("values")]
    )
    return collected.withColumn("values", F.sort_array(values)).select(
        *keys,
        "feature",
        count.cast("long").alias("n_values"),
        F.when(count > 0, F.array(*map(interpolate_quantile, probabilities))).alias(
            "quantiles"
        ),
    )


def _quantiles_by_bracketing(
    df: DataFrame,
    keys: Sequence[str],
    names: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int,
) -> DataFrame:
    """Bracket each quantile with a sketch, then rank only the values inside the brackets.

    All other values are clamped to a bracket edge. This preserves the order, and therefore the
    quantiles, but leaves few distinct values, which are pre-aggregated before the shuffle.
    """
    margin = 3 / accuracy
    edge_probs = [
        min(max(p + offset, 0.0), 1.0)
        for p in probabilities
        for offset in (-margin, margin)
    ]
    sketches = df.groupBy(*keys).agg(
        *(F.count(name).alias(f"{name}_count") for name in names),
        *(
            F.percentile_approx(name, edge_probs, accuracy).alias(name)
            for name in names
        ),
    )
    bounds = {
        f"{name}_edge_{i}": F.col(name)[i]
        for name in names
        for i in range(len(edge_probs))
    }
    brackets = Lookup(sketches.withColumns(bounds).drop(*names), keys)

    def clamp_to_brackets(name: str) -> Column:
        value = F.col(name)
        edges = [F.col(f"{name}_edge_{i}") for i in range(len(edge_probs))]
        # Skip clamping below this count, where the margin is smaller than the rank rounding error.
        clamped = F.when(
            value.isNull() | (F.col(f"{name}_count") < 2 * accuracy), value
        )
        for low, high in batched(edges, 2):
            clamped = clamped.when(value <= high, F.greatest(value, low))
        return clamped.otherwise(edges[-1]).alias(name)

    # Join the brackets (one row per group) before unpivoting multiplies the row count.
    feature_keys = [*keys, "feature"]
    joined = brackets.attach(df.select(*keys, *names))
    unpivoted = joined.unpivot(
        list(keys), list(map(clamp_to_brackets, names)), "feature", "value"
    )
    frequencies = (
        unpivoted.where(F.isnotnull("value")).groupBy(*feature_keys, "value").count()
    )
    quantiles = F.percentile("value", list(probabilities), F.col("count")).alias(
        "quantiles"
    )
    n_values = [F.col(f"{name}_count").alias(name) for name in names]
    counts = brackets.table.unpivot(list(keys), n_values, "feature", "n_values")
    return counts.join(
        frequencies.groupBy(*feature_keys).agg(quantiles), feature_keys, "left"
    )

"""Mix data sources to target weights using capped water-filling.

Each source is allocated a word budget proportional to its weight, capped at ``max_epochs`` times
its size; the excess is redistributed to the other sources by weight. All of a source's documents
are included once per full epoch, and the rest of its budget is sampled in a seeded random order.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.columns import document_key, text_or_empty, words
from stationcast.llm.storage import store
from stationcast.operators.joins import Lookup

DRAW_BITS = 60
# Number of bits of ``draw`` resolved per pass when searching for a source's sampling threshold.
BITS_PER_PASS = 12

Weights = Mapping[str | None, float] | Sequence[float]


class SourceMixture:
    """A sampling plan that mixes documents by their ``source`` column.

    ``weights`` maps sources to weights, and unlisted sources get weight 0. If it is a sequence, its
    values are assigned round-robin to the sources in code point order. The mixture targets
    ``share`` times the corpus word count, and falls short only if all weighted sources reach
    ``max_epochs``. Each source is within half a document of its target, regardless of partitioning.

    A null source is treated as a separate source and sorts last. Null and empty texts have size 0,
    and a source with no words contributes no rows. Duplicate rows are all counted and are sampled
    together, and null ids are sampled like any other. Texts have no length limit and are never
    truncated. Empty input yields an empty mixture.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        max_epochs: int = 3,
        share: float = 1.0,
        seed: int = 42,
    ):
        self._docs, self._seed = docs, seed
        size = F.size(words(text_or_empty())).cast("long").alias("size")
        self._sizes = store(
            docs.select("doc_id", "source", size, *self._lots()), "mix-sizes"
        )

        totals = self._sizes.groupBy("source", "source_key").agg(
            F.sum("size").alias("source_size")
        )
        self.targets = _allocate_quotas(
            _assign_weights(totals, weights), max_epochs, share
        )

        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        quota = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
        thresholds = _find_sampling_thresholds(
            self._sizes, self.targets.select("source_key", quota.alias("quota"))
        )
        plan = self.targets.join(thresholds, "source_key", "left").fillna({"cut": 0})
        plan = plan.select(
            "source_key", "source_size", "target", epochs.alias("epochs"), "cut"
        )
        self._plan = Lookup(plan, ["source_key"])

    def ledger(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``."""
        with_plan = self._plan.attach(self._sizes)
        return with_plan.select(
            "doc_id", "source", "size", "source_size", "target", _copy_count()
        )

    def documents(self) -> DataFrame:
        """Return each row, with all its columns, repeated as many times as it is sampled."""
        with_plan = self._plan.attach(
            self._docs.select(F.struct("*").alias("row"), *self._lots())
        )
        repeats = F.explode(F.array_repeat(F.lit(0), _copy_count()))
        return with_plan.select("row", repeats).select("row.*")

    def _lots(self) -> list[Column]:
        """Return a fixed-width join key for the source and a seeded hash for the sampling order."""
        source_key = F.coalesce(F.unhex(F.md5("source")), F.lit(b""))
        draw = F.shiftrightunsigned(
            F.xxhash64(F.lit(self._seed), document_key()), 64 - DRAW_BITS
        )
        return [source_key.alias("source_key"), draw.alias("draw")]


def _copy_count() -> Column:
    extra_copy = (F.col("draw") < F.col("cut")).cast("int")
    return (F.col("epochs") + extra_copy).cast("int").alias("copies")


def _assign_weights(totals: DataFrame, weights: Weights) -> DataFrame:
    """Materialize the per-source totals and add a ``weight`` column."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative one")
    weight_array = F.lit([float(value) for value in values])
    if isinstance(weights, Mapping):
        names = F.array(*(F.array(F.lit(name).cast("string")) for name in weights))
        position = F.array_position(names, F.array("source")).cast("int")
        weight = F.coalesce(F.get(weight_array, position - 1), F.lit(0.0))
        return store(totals, "mix-sources").withColumn("weight", weight)

    # Rank sources within sorted partitions and add offsets, so no task has to hold them all.
    sorted_totals = totals.orderBy(F.asc_nulls_last("source")).withColumns(
        {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
    )
    sources = store(sorted_totals, "mix-sources")
    partitions = sorted(
        sources.groupBy("part").agg(F.min("place"), F.count("*")).collect()
    )
    start_ranks = accumulate((count for _, _, count in partitions), initial=0)
    offsets = {
        part: start - min_id
        for (part, min_id, _), start in zip(partitions, start_ranks)
    }
    offset_array = F.lit(
        [offsets.get(part, 0) for part in range(max(offsets, default=0) + 1)]
    )
    rank = F.col("place") + offset_array[F.col("part")]
    weight = weight_array[(rank % len(values)).cast("int")]
    return sources.withColumn("weight", weight).drop("part", "place")


def _allocate_quotas(sources: DataFrame, max_epochs: int, share: float) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    The level (words per unit of weight) is raised until uncapped sources use the remaining budget.
    """
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        remaining = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), level * weight)
            )
        level = next_level


def _find_sampling_thresholds(sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find each source's ``draw`` threshold, below which the total size is closest to its quota.

    Each pass sums the sizes into a few thousand buckets of ``draw`` and narrows the search to the
    bucket where the running total reaches the quota. Documents are never sorted, so this tolerates
    skew where one source holds most of them.
    """
    quota, size = F.col("quota"), F.col("size")
    ranges = quotas.withColumns({"low": F.lit(0), "high": F.lit(2**DRAW_BITS)})
    range_lookup = Lookup(ranges, ["source_key"])
    for shift in range(DRAW_BITS - BITS_PER_PASS, -1, -BITS_PER_PASS):
        in_range = range_lookup.attach(sizes).where("draw between low and high")
        buckets = in_range.groupBy(
            "source_key", "quota", F.shiftright("draw", shift)
        ).agg(
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
            F.sum(size).alias("size"),
        )
        preceding_size = (
            F.sum(size).over(Window.partitionBy("source_key").orderBy("low")) - size
        )
        boundary = buckets.withColumn("quota", quota - preceding_size).where(
            quota.between(1, size)
        )
        threshold = F.when(2 * quota >= size, F.col("high") + 1).otherwise(F.col("low"))
        ranges = boundary.select(
            "source_key", "quota", "low", "high", threshold.alias("cut")
        )
        range_lookup = Lookup(ranges, ["source_key"])
        if range_lookup.table.where("low < high").isEmpty():
            break
    return range_lookup.table.select("source_key", "cut")

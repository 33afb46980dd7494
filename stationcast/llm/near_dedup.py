"""Near-duplicate detection with MinHash LSH, without enumerating all pairs in a bucket.

1. Documents with identical shingle sets are deduplicated, keeping the smallest document key.
2. Each bucket member is compared with the bucket's pivot (its smallest id). This links a cluster of
   any size with one comparison per member, and the number of tasks scales with the cluster size.
3. Buckets that still span multiple components are resolved exactly. Members with too many unique
   shingles to reach the threshold are pruned, and those outside the largest component are compared
   with all other members, in tiles of bounded size.
4. If that would replicate a text to many tiles, outlines (parity bitmaps) are shuffled instead as a
   prefilter. Only surviving pairs are compared in full, once each, even if they share many buckets.

Each comparison checks the signatures first and then the full shingle sets. Connected components are
computed from the resulting edges in Spark.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm import records
from stationcast.llm.batches import Batches, map_texts, slice_batches
from stationcast.llm.columns import (
    KEY_TYPE,
    NULL_ID_SENTINEL,
    document_key,
    exclude_documents,
)
from stationcast.llm.components import connected_components
from stationcast.llm.minhash import SKETCH_TYPE, DocumentKey, Candidate, MinHash
from stationcast.llm.outlines import outline, find_candidate_pairs
from stationcast.llm.salting import join_salted, salt, collect_salts
from stationcast.llm.storage import ScratchDir, prevent_broadcast, store

# Approximate maximum number of shingles on each side of a tile.
TILE_SHINGLES = 100_000
# Tiles per shuffle partition needed to spread a very large pivot group roughly evenly.
TILES_PER_PARTITION = 8
# Unresolved buckets with more members than this are worth pruning by shingle counts first.
CROWDED = 32
# An outline tile covers this many times as many shingles per side as a text tile.
OUTLINE_SCALE = 8
# Above this many candidate pairs per tile member, shuffling the tile's texts is cheaper.
PAIRS_PER_SEAT = 4


def find_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster documents transitively linked by a Jaccard similarity of at least ``percent``.

    Returns, for every row, its key ``doc``, ``doc_id``, ``n_shingles``, the smallest id in its
    cluster as ``component_id``, and a ``kept`` flag. Words are compared after ASCII lowercasing.
    There are no false positives, and a pair exactly at the threshold is missed with a probability
    of about two in a million.

    Null texts and texts without words never match. ``component_id`` is null only if the cluster has
    no non-null id. Duplicate rows get the same result; if similar texts share the smallest id, one
    is kept. Long texts are not truncated, other columns are ignored, and empty input returns no
    rows.
    """
    family = MinHash(percent, shingle_words, seed)
    texts = docs.select(document_key().alias("doc"), "doc_id", "text")
    with ScratchDir(docs.sparkSession, "minhash") as scratch:
        sketch = map_texts(family.sketch, SKETCH_TYPE, "text").alias("sketch")
        sketches = scratch.store(texts.select("doc", "doc_id", sketch))
        sketches = sketches.select("doc", "doc_id", "sketch.*", salt("doc"))
        distinct_sets = (
            sketches.where("size > 0")
            .groupBy("digest", "size")
            .agg(
                F.min("doc").alias("doc"),
                F.first("signature").alias("signature"),
                F.first("buckets").alias("buckets"),
                collect_salts(),
            )
        )
        distinct_sets = scratch.store(distinct_sets)
        roots = _find_components(distinct_sets, texts.drop("doc_id"), family, scratch)

        digest_components = _with_component(
            distinct_sets.select("digest", "doc", "salts"), roots
        ).drop("doc")
        component = F.coalesce("component", "doc")
        has_component_id = (component.id != NULL_ID_SENTINEL) | F.isnotnull("doc_id")
        clusters = join_salted(sketches, digest_components, ["digest"], "left").select(
            "doc",
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.when(has_component_id, component.id).alias("component_id"),
            (component == F.col("doc")).alias("kept"),
        )
        return store(clusters, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Return exactly one row per near-duplicate cluster, with all its columns.

    Ties on id and text are broken by the remaining columns, compared as strings.
    """
    return exclude_documents(
        docs, find_near_duplicates(docs, percent, shingle_words).where("not kept")
    )


def _find_components(
    distinct_sets: DataFrame, texts: DataFrame, family: MinHash, scratch: ScratchDir
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is connected to a smaller node."""
    members = scratch.store(_shared_buckets(distinct_sets))
    signatures = prevent_broadcast(distinct_sets.select("doc", "signature"))
    candidates = members.select("doc").distinct().join(signatures, "doc")
    bodies = scratch.store(
        texts.dropDuplicates(["doc"]).join(prevent_broadcast(candidates), "doc")
    )
    roots = connected_components(
        _find_similar_pairs(_build_star_tiles(members), bodies, family), scratch
    )

    members = scratch.store(
        _unresolved_bucket_members(_with_component(members.drop("pivot"), roots))
    )
    max_bucket_size = members.agg(F.max("n_members")).first()[0]
    if max_bucket_size is None:
        return roots
    if max_bucket_size > CROWDED:
        members = scratch.store(
            _unresolved_bucket_members(
                scratch.store(_prune_crowded_buckets(members, bodies, family))
            )
        )
    if members.where(_spans_many_tiles()).isEmpty():
        assignments = _build_cross_component_tiles(members)
    else:
        assignments = _screened(members, bodies, family, scratch)
    edges = _find_similar_pairs(assignments, bodies, family)
    return connected_components(roots.toDF("a", "b").union(edges), scratch)


def _shared_buckets(distinct_sets: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's smallest id as ``pivot``."""
    members = distinct_sets.select(
        "doc", "size", salt("doc"), F.explode("buckets").alias("bucket")
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("doc.id").alias("pivot"), collect_salts()
    )
    return join_salted(members, bucket_stats.where("n > 1").drop("n"), ["bucket"])


def _with_component(members: DataFrame, roots: DataFrame) -> DataFrame:
    joined = members.join(
        prevent_broadcast(roots.withColumnRenamed("node", "doc")), "doc", "left"
    )
    return joined.withColumn("component", F.coalesce("root", "doc")).drop("root")


def _build_star_tiles(members: DataFrame) -> DataFrame:
    """Build tiles with each bucket's pivot on the left and its other members on the right.

    A small pivot group fits in one tile, so its pivot is shuffled once. A large group is spread
    across all partitions, where its members are streamed against a copy of the pivot.
    """
    pivots = (
        members.where("doc.id = pivot").groupBy("pivot").agg(F.min("doc").alias("doc"))
    )
    non_pivots = (
        members.where("doc.id != pivot")
        .select("pivot", "salt", "doc", "size")
        .distinct()
    )
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    required_tiles = F.ceil(F.sum("size") / _tile_width(F.max("size")))
    n_tiles = F.least(required_tiles, F.lit(TILES_PER_PARTITION * n_partitions)).alias(
        "n_tiles"
    )
    tile_counts = non_pivots.groupBy("pivot").agg(n_tiles, collect_salts())

    def assign_tiles(docs: DataFrame, part: Column, is_left: bool) -> DataFrame:
        tile = F.xxhash64("pivot", "part").alias("tile")
        side = F.lit(is_left).alias("is_left")
        with_part = docs.withColumn("part", part)
        return with_part.select(tile, side, "doc", F.col("doc").alias("component"))

    all_parts = F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    hashed_part = F.pmod(F.xxhash64("doc"), "n_tiles")
    left = assign_tiles(
        tile_counts.join(prevent_broadcast(pivots), "pivot"), all_parts, True
    )
    return left.union(
        assign_tiles(
            join_salted(non_pivots, tile_counts, ["pivot"]), hashed_part, False
        )
    )


def _tile_width(left_shingles: Column) -> Column:
    """Return the target size of a tile's right side, in shingles.

    A small left side is cheap to replicate, so it gets narrower tiles.
    """
    return F.least(
        F.greatest(2 * left_shingles, F.lit(TILE_SHINGLES // 10)), F.lit(TILE_SHINGLES)
    )


def _unresolved_bucket_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, with per-bucket statistics."""
    members = members.select("bucket", "salt", "doc", "size", "component")
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("n"),
        F.sum("size").alias("weight"),
        F.min("size").alias("least"),
        collect_salts(),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("n").alias("n_members"),
        F.sum("weight").alias("weight"),
        F.min("least").alias("least"),
        F.max(F.struct("weight", "component")).alias("main"),
        F.bit_or("salts").alias("salts"),
    )
    return join_salted(members, bucket_stats.where("weight > main.weight"), ["bucket"])


def _prune_crowded_buckets(
    members: DataFrame, bodies: DataFrame, family: MinHash
) -> DataFrame:
    """Drop members of crowded buckets that provably cannot match any other member.

    Documents that share a template hash to the same buckets without being near duplicates. The
    number of shingles unique to a document gives an upper bound on its overlap with any other.
    """
    crowded_docs = (
        members.where(F.col("n_members") > CROWDED).select("doc", "size").distinct()
    )
    route = records.ShuffleRoute.to(
        math.ceil(crowded_docs.agg(F.sum("size")).first()[0] / records.SHARD_RECORDS)
    )
    texts = bodies.join(prevent_broadcast(crowded_docs), "doc").select("doc", "text")
    blocks = texts.mapInArrow(
        partial(_send_shingles, family, route), records.BLOCK_SCHEMA
    )
    partial_counts = route.deliver(blocks).mapInArrow(
        _count_unshared_shingles, f"doc {KEY_TYPE}, n long"
    )
    unshared_counts = partial_counts.groupBy("doc").agg(F.sum("n").alias("unshared"))

    size, percent = F.col("size"), family.percent
    max_intersection = size - F.coalesce("unshared", F.lit(0))
    min_union = size + F.greatest(F.col("least") - max_intersection, F.lit(0))
    can_match = 100 * max_intersection >= percent * min_union
    with_counts = members.join(prevent_broadcast(unshared_counts), "doc", "left")
    return with_counts.where(can_match | (F.col("n_members") <= CROWDED))


def _send_shingles(
    family: MinHash, route: records.ShuffleRoute, batches: Batches
) -> Batches:
    """Emit shuffle blocks holding each shingle, its count and the sum of its documents' keys."""

    def iter_occurrences() -> Iterator[records.Records]:
        for batch in slice_batches(batches):
            shingle_sets = family.shingle_sets(batch["text"])
            sizes = [len(shingles) for shingles in shingle_sets]
            key_columns = (
                np.repeat(field.to_numpy().view(np.uint64), sizes)
                for field in batch["doc"].flatten()
            )
            yield [
                np.concatenate(shingle_sets),
                np.ones(sum(sizes), np.uint8),
                *key_columns,
            ]

    for shingles, *values in records.coalesce_parts(iter_occurrences()):
        aggregated = records.sum_by(shingles, [shingles], values)
        yield route.send(aggregated, records.shard_of(aggregated[0], route.n_shards))


def _count_unshared_shingles(batches: Batches) -> Batches:
    totals = [np.zeros(0, np.uint64)] * 4
    for chunk in records.unpack_batches(batches):
        shingles, *values = records.concatenate([totals, chunk])
        totals = records.sum_by(shingles, [shingles], values)
    ids, tags = (column[totals[1] == 1].astype(np.uint64) for column in totals[2:])
    *key_columns, counts = records.sum_by(ids ^ tags, [ids, tags], [np.ones_like(ids)])
    doc = pa.StructArray.from_arrays(
        [field.view(np.int64) for field in key_columns], ["id", "tag"]
    )
    yield pa.record_batch({"doc": doc, "n": counts.astype(np.int64)})


def _spans_many_tiles() -> Column:
    return F.col("weight") - F.col("main.weight") > TILE_SHINGLES


def _screened(
    members: DataFrame, bodies: DataFrame, family: MinHash, scratch: ScratchDir
) -> DataFrame:
    """Build tiles for full-text comparison, prefiltering large buckets by their outlines.

    Each candidate pair gets its own tile. If there are too many pairs to enumerate, their documents
    stay in the bucket and are compared in full.
    """

    def compute_outlines(texts: pa.Array) -> pa.Array:
        return pa.array(map(outline, family.shingle_sets(texts)), pa.binary())

    large_buckets = members.where(_spans_many_tiles())
    texts = bodies.join(
        prevent_broadcast(large_buckets.select("doc").distinct()), "doc"
    )
    outlines = texts.select(
        "doc", map_texts(compute_outlines, "binary", "text").alias("outline")
    )
    tiled_outlines = _build_cross_component_tiles(
        large_buckets, OUTLINE_SCALE, "bucket", "size"
    ).join(prevent_broadcast(outlines), "doc")
    # Outlines are small but CPU-intensive, so their partitions must not be coalesced by size.
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = tiled_outlines.repartition(n_partitions, "tile").groupBy("tile")
    schema = f"bucket long, doc {KEY_TYPE}, partner {KEY_TYPE}"
    candidates = scratch.store(
        tiles.applyInArrow(lambda tile: _prefilter_tile(tile, family.percent), schema)
    )

    endpoints = F.least("doc", "partner").alias("a"), F.greatest(
        "doc", "partner"
    ).alias("b")
    pairs = candidates.where(F.isnotnull("partner")).select(*endpoints).distinct()
    pair_tiles = pairs.withColumn("doc", F.explode(F.array("a", "b"))).select(
        F.xxhash64("a", "b").alias("tile"),
        (F.col("doc") == F.col("a")).alias("is_left"),
        "doc",
        F.col("doc").alias("component"),
    )
    dense_members = large_buckets.join(
        prevent_broadcast(candidates.where(F.isnull("partner"))),
        ["bucket", "doc"],
        "left_semi",
    )
    remaining = scratch.store(
        members.where(~_spans_many_tiles()).unionByName(dense_members)
    )
    return pair_tiles.unionByName(
        _build_cross_component_tiles(_unresolved_bucket_members(remaining))
    )


def _prefilter_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return a tile's cross-component candidate pairs.

    If there are too many, return only the documents involved, with a null ``partner``.
    """
    sizes = tile["size"].to_numpy()
    is_left = tile["is_left"].to_numpy()
    components = np.stack(
        [field.to_numpy() for field in tile["component"].flatten()], axis=1
    )
    pairs = [np.zeros((2, 0), int)]
    is_paired = np.zeros(len(tile), bool)
    pair_budget = PAIRS_PER_SEAT * len(tile)
    for block in find_candidate_pairs(
        tile["outline"].to_pylist(), sizes, is_left, percent
    ):
        block = block[:, (components[block[0]] != components[block[1]]).any(axis=1)]
        is_paired[block] = True
        pair_budget -= block.shape[1]
        if pair_budget >= 0:
            pairs.append(block)
    members = tile.select(["bucket", "doc"])
    if pair_budget < 0:
        paired_members = members.filter(is_paired)
        return paired_members.append_column(
            "partner", pa.nulls(len(paired_members), tile["doc"].type)
        )
    left, right = np.hstack(pairs)
    return members.take(left).append_column("partner", tile["doc"].take(right))


def _build_cross_component_tiles(
    members: DataFrame, scale: int = 1, *extra_columns: str
) -> DataFrame:
    """Build tiles that compare members outside a bucket's largest component with all its members.

    The former go on the left side and the latter on the right.
    """
    left_shingles = (F.col("weight") - F.col("main.weight")) / scale
    n_rows = F.ceil(left_shingles / TILE_SHINGLES)
    n_columns = F.ceil(F.col("weight") / scale / _tile_width(left_shingles))
    doc_row, doc_column = (F.pmod(F.xxhash64("doc"), n) for n in (n_rows, n_columns))

    def assign_tile(row: Column, column: Column, is_left: bool) -> Column:
        tile = F.xxhash64("bucket", row, column)
        return F.struct(tile.alias("tile"), F.lit(is_left).alias("is_left"))

    left = F.transform(
        F.sequence(F.lit(0), n_columns - 1), lambda i: assign_tile(doc_row, i, True)
    )
    right = F.transform(
        F.sequence(F.lit(0), n_rows - 1), lambda i: assign_tile(i, doc_column, False)
    )
    is_outside_main = F.col("component") != F.col("main.component")
    assignments = F.when(is_outside_main, F.concat(left, right)).otherwise(right)
    return members.select(F.inline(assignments), "doc", "component", *extra_columns)


def _find_similar_pairs(
    assignments: DataFrame, bodies: DataFrame, family: MinHash
) -> DataFrame:
    """Compare the left and right documents of every tile, and return edges between components."""
    tiled_docs = assignments.join(prevent_broadcast(bodies), "doc")
    # Edge selection depends on row order, so sort to keep task retries deterministic.
    tiles = tiled_docs.repartition("tile").sortWithinPartitions(
        "tile", F.desc("is_left"), "doc"
    )
    return tiles.mapInArrow(
        partial(_compare_tiles, family), f"a {KEY_TYPE}, b {KEY_TYPE}"
    )


def _compare_tiles(family: MinHash, batches: Batches) -> Batches:
    def iter_keys(column: pa.StructArray) -> Iterator[DocumentKey]:
        return zip(*(field.to_pylist() for field in column.flatten()))

    def iter_assignments() -> Iterator[tuple[int, bool, Candidate]]:
        for batch in slice_batches(batches):
            signatures = (
                np.frombuffer(buffer, np.uint8)
                for buffer in batch["signature"].to_pylist()
            )
            shingle_sets = family.shingle_sets(batch["text"])
            candidates = map(
                Candidate,
                iter_keys(batch["doc"]),
                iter_keys(batch["component"]),
                signatures,
                shingle_sets,
            )
            yield from zip(
                batch["tile"].to_pylist(), batch["is_left"].to_pylist(), candidates
            )

    def iter_edges() -> Iterator[tuple[DocumentKey, DocumentKey]]:
        left_tile, left = None, []
        for (tile, is_left), group in groupby(
            iter_assignments(), key=lambda row: row[:2]
        ):
            candidates = (candidate for _, _, candidate in group)
            if is_left:
                left_tile, left = tile, list(candidates)
            elif tile == left_tile:
                yield from family.links(left, candidates)

    key_type = pa.struct([("id", pa.int64()), ("tag", pa.int64())])
    for edges in batched(iter_edges(), 10_000):
        yield pa.record_batch(
            [pa.array(endpoints, key_type) for endpoints in zip(*edges)], ["a", "b"]
        )

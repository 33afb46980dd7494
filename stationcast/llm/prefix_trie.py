"""Build a prefix trie of conversations and compute the savings from prefix caching.

The implementation is a burst trie (Heinz, Zobel and Williams, 2002). Conversations are stored in
*containers* under *heads* (access trie nodes), initially under the root. A container that exceeds
its capacity bursts: it becomes a head, and its conversations are split into new containers by their
next turn. The remaining containers are small, so a single task sorts each one and converts it to
nodes. Head statistics are then aggregated from the containers, regardless of how many conversations
share a head.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from stationcast.llm.batches import Batches
from stationcast.llm.columns import text_or_empty
from stationcast.llm.storage import ScratchDir, store
from stationcast.operators.joins import Lookup

# Maximum number of conversations per container.
CAPACITY = 256
# Conversations that end at a head are collected in chunks of ids differing only in these low bits.
ID_BITS_PER_PIECE = 16

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
COLUMNS = ("conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256")

_NO_ENDS = hashlib.sha256().hexdigest()
_ROOT = "struct(0 AS depth, struct(0L AS high, 0L AS low) AS node, 0L AS n_chars)"
_ROWS_AT_ONCE = 256


def fingerprint_turns(conversations: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to ``build_trie`` input.

    Each row gets a zero-based ``position``, a ``turn_id`` hash of its role and text, and the text
    length ``n_chars``. Texts may be of any length. A null role or text is treated as empty.

    Rows are ordered by turn (nulls first), then by role and text. Duplicate rows count as separate
    turns. Rows with a null ``conv_id`` and extra columns are ignored. Text is shuffled only when
    it is needed to break a tie.
    """
    role = F.col("role")
    text = F.col("text")
    turn_keys = ["conv_id", "has_turn", "turn"]
    rows = conversations.where(F.isnotnull("conv_id")).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.isnotnull("turn").alias("has_turn"),
        F.zeroifnull("turn").alias("turn"),
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    ties = rows.groupBy(*turn_keys).count().where("count > 1")
    ties = Lookup(
        ties, turn_keys, has_hot_keys=False, store=partial(store, purpose="tied-turns")
    )
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256))
    turn_window = Window.partitionBy("conv_id").orderBy(*turn_keys[1:], "tiebreak")
    turns = ties.attach(rows, "left").select(
        *turn_keys,
        F.when(F.isnotnull("count"), F.struct(role, text)).alias("tiebreak"),
        F.substring(digest, 1, 16).alias("turn_id"),
        F.length(text).cast("long").alias("n_chars"),
    )
    position = (F.row_number().over(turn_window) - 1).alias("position")
    return turns.select("conv_id", position, "turn_id", "n_chars")


def build_trie(turns: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Return one row per distinct conversation prefix, including the root at ``depth`` 0.

    ``turns`` is the output of ``fingerprint_turns``; positions may have gaps. A row with a null
    position adds no turn, so it can represent an empty conversation. Empty input yields no rows,
    not even a root.

    A node is identified by its depth and ``conv_id``, the minimum id of the ``n_convs``
    conversations that share its prefix. ``parent_conv_id`` identifies its parent. ``n_leaves`` and
    ``saved_tokens`` cover the node's whole subtree: a shared turn saves its character count once
    for every conversation after the first. ``ends_sha256`` is the hash of the sorted,
    comma-separated ids of the conversations that end at the node.

    Each conversation is stored as one row of 28 bytes per turn. No task holds more than
    ``capacity`` conversations at a time.
    """
    with ScratchDir(turns.sparkSession, "burst") as scratch:
        assigned = _burst_containers(
            scratch.store(_build_paths(turns)), capacity, scratch
        )
        has_suffix = F.size("path") > F.col("head") + 1
        container_nodes = store(
            _sweep_containers(assigned.where(has_suffix)), "trie-nodes"
        )
        container_roots = container_nodes.where(F.isnull("parent_conv_id"))
        branches = scratch.store(
            _aggregate_branches(container_roots, assigned.where(~has_suffix))
        )
        heads = Lookup(
            _aggregate_heads(branches, scratch), ["node"], store=scratch.store
        )

        keyed_roots = container_roots.select(
            _last_node(), F.struct(*COLUMNS).alias("top")
        )
        linked_root = (
            F.col("top").withField("parent_conv_id", F.col("conv_id")).alias("top")
        )
        upper_nodes = heads.attach(keyed_roots).select(linked_root).select("top.*")
        upper_nodes = store(
            upper_nodes.union(heads.table.select(*COLUMNS)), "trie-nodes"
        )
    return upper_nodes.union(
        container_nodes.where(F.isnotnull("parent_conv_id")).select(*COLUMNS)
    )


@dataclass(slots=True)
class _Node:
    """A trie node on the ``sweep`` stack, with the output rows of its completed children."""

    step: dict
    ends: list[int] = field(default_factory=list)
    children: list[dict] = field(default_factory=list)

    def row(self) -> dict:
        def sum_children(name: str) -> int:
            return sum(child[name] for child in self.children)

        n_convs = len(self.ends) + sum_children("n_convs")
        return {
            "conv_id": min(
                self.ends[:1] + [child["conv_id"] for child in self.children]
            ),
            "depth": self.step["depth"],
            "n_convs": n_convs,
            "n_children": len(self.children),
            "n_leaves": sum_children("n_leaves") or 1,
            "saved_tokens": sum_children("saved_tokens")
            + (n_convs - 1) * self.step["n_chars"],
            "ends_sha256": hashlib.sha256(
                ",".join(map(str, self.ends)).encode()
            ).hexdigest(),
        }


def sweep(
    members: Iterable[tuple[Sequence[dict], Sequence[dict], int]],
) -> Iterator[dict]:
    """Yield trie nodes from ``(head path, suffix, conv_id)`` tuples in a single pass.

    The input must be sorted, so that a node is complete as soon as a suffix no longer shares its
    prefix. The root node of each container gets the ``path`` of its head instead of a parent id.
    """
    stack, path = [], None
    for next_path, suffix, conv_id in chain(members, [((), (), None)]):
        n_common = 0
        while (
            n_common < min(len(stack), len(suffix))
            and stack[n_common].step == suffix[n_common]
        ):
            n_common += 1
        while len(stack) > n_common:
            node = stack.pop()
            row = node.row()
            yield from (
                child | {"parent_conv_id": row["conv_id"]} for child in node.children
            )
            if stack:
                stack[-1].children.append(row)
            else:
                yield row | {"path": path}
        stack += map(_Node, suffix[n_common:])
        path = next_path
        if stack:
            stack[-1].ends.append(conv_id)


def _build_paths(turns: DataFrame) -> DataFrame:
    """Build each conversation's path from the root. ``node`` is a cumulative hash of the turns."""
    turn_window = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("position"))
    prefix_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    hash_halves = (
        F.bit_xor(F.xxhash64(F.lit(half), "depth", "turn_id"))
        .over(prefix_window)
        .alias(half)
        for half in ("high", "low")
    )
    step = F.when(F.isnotnull("position"), F.struct("depth", "node", "n_chars"))
    path = F.concat(F.array(F.expr(_ROOT)), F.sort_array(F.collect_list(step))).alias(
        "path"
    )
    numbered = turns.withColumn("depth", F.row_number().over(turn_window))
    return (
        numbered.withColumn("node", F.struct(*hash_halves)).groupBy("conv_id").agg(path)
    )


def _burst_containers(
    paths: DataFrame, capacity: int, scratch: ScratchDir
) -> DataFrame:
    """Burst oversized containers and add ``head``, the depth of each conversation's final head.

    Each iteration revisits only conversations whose container burst. The lookahead grows
    exponentially, so many duplicates of a long conversation need only a few iterations.
    """
    active = paths.withColumn("head", F.lit(0))
    finished = []
    depth = 0
    lookahead = 1
    while True:
        by_node = active.select(
            F.inline(F.slice("path", depth + 2, lookahead))
        ).groupBy("node", "depth")
        oversized = by_node.count().where(F.col("count") > capacity).drop("count")
        heads = Lookup(oversized, ["node"], store=scratch.store)
        max_depth = heads.table.agg(F.max("depth")).first()[0] or depth
        active = _descend_to_deepest_head(active, heads, max_depth - depth)
        if not heads.is_small:
            active = scratch.store(active)
        if max_depth < depth + lookahead:
            return reduce(DataFrame.union, finished, active)
        finished.append(active.where(F.col("head") < max_depth))
        active = active.where(F.col("head") == max_depth)
        depth = max_depth
        lookahead = 8 * lookahead


def _descend_to_deepest_head(
    paths: DataFrame, heads: Lookup, max_turns: int
) -> DataFrame:
    """Binary search for each conversation's deepest head; all ancestors of a head are heads."""
    for bit in reversed(range(max_turns.bit_length())):
        probe_depth = F.least(F.col("head") + 2**bit, F.size("path") - 1)
        joined = heads.attach(
            paths.withColumn("node", F.get("path", probe_depth)["node"]), "left"
        )
        paths = joined.select(
            "conv_id", "path", F.greatest("head", "depth").alias("head")
        )
    return paths


def _sweep_containers(assigned: DataFrame) -> DataFrame:
    extra_fields = {
        "ends_sha256": pa.string(),
        "path": to_arrow_type(assigned.schema["path"].dataType),
    }
    schema = pa.schema(dict.fromkeys(COLUMNS, pa.int64()) | extra_fields)
    path = F.slice("path", 1, F.col("head") + 1).alias("path")
    suffix = F.slice("path", F.col("head") + 2, F.size("path")).alias("suffix")
    container_key = F.col("suffix")[0]["node"]["high"]
    shards = assigned.select(path, suffix, "conv_id").repartition(container_key)
    return _map_rows(
        shards.sortWithinPartitions(container_key, "suffix", "conv_id"), sweep, schema
    )


def _aggregate_branches(
    container_roots: DataFrame, ended_convs: DataFrame
) -> DataFrame:
    """Aggregate, per head, its containers and the conversations that end at it.

    The ids of those conversations are sorted and concatenated in chunks. SHA-256 is sequential, so
    one task streams a head's chunks through the hash without buffering them.
    """
    ended_id = F.when(F.isnull("depth"), F.col("conv_id"))
    aggregates = {
        "members": F.sum(F.coalesce("n_convs", F.lit(1))),
        "containers": F.count("depth"),
        "leaves": F.zeroifnull(F.sum("n_leaves")),
        "saved": F.zeroifnull(F.sum("saved_tokens")),
    }
    names = list(aggregates)

    def merge_chunks(rows: Iterable[tuple]) -> Iterator[dict]:
        for path, chunks in groupby(rows, itemgetter(0)):
            branch, hasher, sep = (
                {"path": path} | dict.fromkeys(names, 0),
                hashlib.sha256(),
                "",
            )
            for _, min_id, ids, *counts in chunks:
                branch.setdefault("branch", min_id)
                branch |= {
                    name: branch[name] + count for name, count in zip(names, counts)
                }
                if ids:
                    hasher.update(f"{sep}{ids}".encode())
                    sep = ","
            yield branch | {"ends": hasher.hexdigest()}

    chunks = (
        container_roots.unionByName(ended_convs, allowMissingColumns=True)
        .groupBy("path", F.shiftright("conv_id", ID_BITS_PER_PIECE).alias("piece"))
        .agg(
            F.min("conv_id").alias("smallest"),
            F.array_join(
                F.sort_array(F.collect_list(ended_id)).cast("array<string>"), ","
            ),
            *(total.alias(name) for name, total in aggregates.items()),
        )
    )
    sorted_chunks = (
        chunks.repartition("path")
        .sortWithinPartitions(_last_node(), "piece")
        .drop("piece")
    )
    fields = {
        "path": to_arrow_type(container_roots.schema["path"].dataType),
        "ends": pa.string(),
    }
    fields |= dict.fromkeys(["branch", *names], pa.int64())
    return _map_rows(sorted_chunks, merge_chunks, pa.schema(fields), at_once=1)


def _aggregate_heads(branches: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return ``COLUMNS`` and ``node`` for every head.

    A branch contributes to every head on its path. A head's own contribution is propagated to its
    ancestors exactly once, by the branch that contains its minimum conversation id.
    """
    is_last_step = (F.col("depth") == F.size("path") - 1).alias("rests_here")
    steps = (
        branches.select("*", F.inline("path")).select("*", is_last_step).drop("path")
    )

    def when_last_step(name: str, default: object = 0) -> Column:
        return F.when(F.col("rests_here"), F.col(name)).otherwise(default)

    totals = steps.groupBy("node").agg(
        F.min("branch").alias("conv_id"),
        F.sum("members").alias("n_convs"),
        (F.sum(when_last_step("containers", 1)) == 0).alias("is_leaf"),
        F.coalesce(F.max(when_last_step("ends", None)), F.lit(_NO_ENDS)).alias(
            "ends_sha256"
        ),
    )
    is_min_branch = (F.col("branch") == F.col("conv_id")).cast("long")
    saved = when_last_step("saved") + is_min_branch * (F.col("n_convs") - 1) * F.col(
        "n_chars"
    )
    bottom_up = Window.partitionBy("branch").orderBy(F.desc("depth"))
    contributions = {
        "n_children": F.coalesce(F.lag(is_min_branch).over(bottom_up), "containers"),
        "n_leaves": F.sum(
            when_last_step("leaves") + F.col("is_leaf").cast("long")
        ).over(bottom_up),
        "saved_tokens": F.sum(saved).over(bottom_up),
    }
    return (
        Lookup(totals, ["node"], store=scratch.store)
        .attach(steps)
        .withColumns(
            contributions | {"parent_conv_id": F.lead("conv_id").over(bottom_up)}
        )
        .groupBy(
            *totals.columns,
            F.col("depth").cast("long").alias("depth"),
            "parent_conv_id",
        )
        .agg(*(F.sum(name).alias(name) for name in contributions))
    )


def _last_node() -> Column:
    return F.element_at("path", -1)["node"].alias("node")


def _map_rows(
    df: DataFrame,
    func: Callable[[Iterable[tuple]], Iterator[dict]],
    schema: pa.Schema,
    at_once: int = _ROWS_AT_ONCE,
) -> DataFrame:
    """Stream each partition through ``func``, converting ``at_once`` rows to Python at a time."""

    def map_partition(batches: Batches) -> Batches:
        chunks = (
            batch.slice(i, at_once)
            for batch in batches
            for i in range(0, len(batch), at_once)
        )
        rows = chain.from_iterable(zip(*chunk.to_pydict().values()) for chunk in chunks)
        for results in batched(func(rows), 16 * _ROWS_AT_ONCE):
            yield pa.RecordBatch.from_pylist(list(results), schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))

"""The trie of all beginnings of conversations: how much of them is shared, and where they part.

Conversations are sorted by their turns, so that every beginning is a run of
neighbours, and dealt out by range. Each task sorts its conversations as
padded matrices of turn numbers; a mask of where neighbours differ, carried on
from left to right, marks where the run of each depth starts, and the depths
are summed up from the deepest to the root.

Only the runs at the edge of a range can go on in the next one: the prefixes of
its first and of its last conversation. Neighbouring ranges hand these over, a
fixed number of ranges to one task, until a single range is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mercato.llm.source_mix import count_words
from mercato.llm.texts import coded, spans
from mercato.plans.storage import saved

#: Turns that are compared in one padded matrix; longer conversations go on in further ones.
COLUMNS = 16
#: Neighbouring ranges whose edges meet in one task.
FAN = 64

#: What is known of a beginning at the edge of a range: whether the range's ``first`` and ``last`` conversation start with it, and the sums over its complete children.
EDGE_SCHEMA = pa.schema(
    [("part", pa.int64()), ("first", pa.bool_()), ("last", pa.bool_()), ("complete", pa.bool_()), ("key", pa.binary()), ("parent_key", pa.binary())]
    + [(name, pa.int64()) for name in ("depth", "conv_id", "n_convs", "words", "n_children", "n_leaves", "saved_tokens")]
)
RANGE_SCHEMA = pa.schema([f for f in EDGE_SCHEMA if f.name != "complete"] + [pa.field("parent_conv_id", pa.int64()), pa.field("ends", pa.list_(pa.int64()))])
EDGE_COLUMNS, RANGE_COLUMNS = from_arrow_schema(EDGE_SCHEMA), from_arrow_schema(RANGE_SCHEMA)


class Trie(NamedTuple):
    """``nodes``: one row for each beginning. ``ends``: the conversations that hold nothing more, in parts by ``part``."""

    nodes: DataFrame
    ends: DataFrame


def sort_turns(turns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of conversations by their turn numbers, and how many first turns each shares with the one before it.

    ``turns`` holds the numbers of all conversations, one after another. Equal
    conversations keep their order.
    """
    offsets = np.cumsum(lengths) - lengths
    order, shared = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
    group = np.zeros(len(lengths), np.int64)
    start = 0
    while True:
        sizes = np.bincount(group, minlength=1)
        live = np.flatnonzero((sizes[group] > 1) & (lengths[order] >= start))
        if not len(live):
            return order, shared
        rows = order[live]
        held = np.clip(lengths[rows] - start, 0, COLUMNS)
        matrix = np.full((len(rows), COLUMNS), -1, np.int64)
        matrix[np.repeat(np.arange(len(rows)), held), spans(np.zeros(len(rows), np.int64), held)] = turns[spans(offsets[rows] + start, held)]
        sort = np.lexsort((*matrix.T[::-1], group[live]))
        matrix, order[live] = matrix[sort], rows[sort]
        changed = np.ones((len(rows), COLUMNS), bool)
        changed[1:] = matrix[1:] != matrix[:-1]
        changed = np.logical_or.accumulate(changed, axis=1)
        inner = np.flatnonzero(np.diff(group[live]) == 0) + 1
        shared[live[inner]] = start + (~changed[inner]).sum(1)
        shared[live] = np.minimum(shared[live], lengths[order[live]])
        # Conversations that are equal so far stay in one group.
        opens = np.ones(len(group), bool)
        opens[1:] = group[1:] != group[:-1]
        opens[live[inner]] |= changed[inner, -1]
        # Those that have ended are equal altogether and need no further look.
        group = np.cumsum(opens) - 1
        start += COLUMNS


def _keys(turns: list[bytes]) -> list[bytes]:
    """A key for each beginning of a conversation, the empty one first."""
    state, keys = hashlib.blake2b(digest_size=16), [b""]
    for turn in turns:
        state.update(turn)
        keys.append(state.digest())
    return keys


def range_nodes(part: int, table: pa.Table) -> pa.Table:
    """All beginnings in one range of conversations (``conv_id``, ``turns``, ``words``), with sums over what lies below.

    Those at an edge of the range are not complete: they have a key, and what
    other edge nodes add to them is still missing.
    """
    table = table.sort_by("conv_id").combine_chunks()
    ids = table["conv_id"].to_numpy()
    lengths = pc.list_value_length(table["turns"]).to_numpy().astype(np.int64)
    words = pc.list_flatten(table["words"]).to_numpy()
    codes, names = coded(pa.chunked_array(pc.list_flatten(table["turns"])).combine_chunks())
    rank = pc.rank(names, sort_keys="ascending").to_numpy().astype(np.int64)
    order, shared = sort_turns(rank[codes], lengths)
    starts = (np.cumsum(lengths) - lengths)[order]
    ids, lengths = ids[order], lengths[order]
    paths = [_keys(names.take(pa.array(codes[starts[i] : starts[i] + lengths[i]])).to_pylist()) for i in (0, -1)]

    children, leaves, saved_below = (np.zeros(len(ids), np.int64) for _ in range(3))
    longest = np.argsort(-lengths, kind="stable")
    reaching = np.cumsum(np.bincount(lengths)[::-1])[::-1]
    levels = []
    for depth in range(int(lengths.max()), -1, -1):
        alive = np.sort(longest[: reaching[depth]])
        begins = np.flatnonzero(shared[alive] < depth) if depth else np.zeros(1, np.int64)
        rows = alive[begins]
        total = lambda values: np.add.reduceat(values[alive].astype(np.int64), begins)
        n, kids, below, kept = total(np.ones(len(ids))), total(children), total(leaves), total(saved_below)
        last_words = words[starts[rows] + depth - 1] if depth else np.zeros(1, np.int64)
        first, last = rows == 0, np.zeros(len(rows), bool)
        last[-1] = alive[-1] == len(ids) - 1
        inner = ~(first | last)
        below = np.where(inner & (kids == 0), 1, below)
        kept = np.where(inner, kept + (n - 1) * last_words, kept)
        children[alive], leaves[alive], saved_below[alive] = 0, 0, 0
        children[rows[inner]], leaves[rows[inner]], saved_below[rows[inner]] = 1, below[inner], kept[inner]
        # Conversations that end here stand first in their run, by id.
        ended = total(lengths == depth)
        levels.append(
            {
                "depth": np.full(len(rows), depth), "row": rows, "first": first, "last": last, "n_convs": n, "words": last_words, "n_children": kids,
                "conv_id": np.minimum.reduceat(ids[alive], begins), "n_leaves": below, "saved_tokens": kept, "ended": ended,
            }
        )
    for level, above in zip(levels, levels[1:] + levels[-1:]):
        depth, parent = level["depth"][0], np.searchsorted(above["row"], level["row"], side="right") - 1
        open_parent = above["first"][parent] | above["last"][parent]
        level["parent_conv_id"] = np.where(open_parent, 0, above["conv_id"][parent])
        path = lambda flags, down: [None if not (f or l) else paths[0 if f else 1][down] for f, l in zip(*flags)]
        level["key"] = np.array([*path((level["first"], level["last"]), depth), None], object)[:-1]
        above_flags = (above["first"][parent], above["last"][parent]) if depth else (np.zeros(1, bool),) * 2
        level["parent_key"] = np.array([*path(above_flags, depth - 1), None], object)[:-1]
        level["open_parent"] = open_parent
    column = {name: np.concatenate([level[name] for level in levels]) for name in levels[0]}
    ends = pa.array(np.concatenate([[0], np.cumsum(column["ended"])]).astype(np.int32))
    column["ends"] = pa.ListArray.from_arrays(ends, pa.array(ids[spans(column["row"], column["ended"])]))
    column["parent_conv_id"] = pa.array(column["parent_conv_id"], mask=column["open_parent"])
    column["part"] = np.full(len(column["row"]), part)
    return pa.table({f.name: pa.array(column[f.name], f.type) if isinstance(column[f.name], np.ndarray) else column[f.name] for f in RANGE_SCHEMA})


class _Edges:
    """The open beginnings of neighbouring ranges, joined from left to right."""

    def __init__(self, leftmost: bool):
        self.leftmost = leftmost
        self.open: list[dict] = []  # by depth: the beginnings of the last conversation so far
        self.waiting: list[dict] = []  # over on the right, but ranges further left may share them
        self.done: list[dict] = []

    def close(self, depth: int) -> None:
        """End all open beginnings of at least ``depth`` turns, the deepest first."""
        while len(self.open) > depth:
            node = self.open.pop()
            if node["first"]:
                self.waiting.append(node | {"last": False})
                continue
            node["n_leaves"] = node["n_leaves"] if node["n_children"] else 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
            parent = self.open[-1] if self.open else None
            if parent:
                parent["n_children"] += 1
                parent["n_leaves"] += node["n_leaves"]
                parent["saved_tokens"] += node["saved_tokens"]
            self.done.append(node | {"parent_key": parent and parent["key"]})

    def add(self, nodes: list[dict], leftmost: bool) -> None:
        """Go on with the next range's edge nodes."""
        left = sorted((n for n in nodes if n["first"]), key=lambda n: n["depth"])
        right = sorted((n for n in nodes if not n["first"]), key=lambda n: n["depth"])
        common = 0
        while common < min(len(left), len(self.open)) and left[common]["key"] == self.open[common]["key"]:
            common += 1
        self.close(common)
        for node, more in zip(self.open, left):
            node["conv_id"] = min(node["conv_id"], more["conv_id"])
            for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[name] += more[name]
        self.open += [node | {"first": leftmost and not self.leftmost} for node in left[common:]]
        self.close(sum(node["last"] for node in left))
        self.open += right


def join_edges(whole: bool) -> Callable[[pa.Table], pa.Table]:
    """A function from the edge nodes of neighbouring ranges to those of one range and the nodes that this completes.

    ``whole``: no other ranges are left, so all nodes are complete.
    """

    def join(table: pa.Table) -> pa.Table:
        edges, parts = _Edges(whole), {}
        for node in table.to_pylist():
            parts.setdefault(node["part"], []).append(node)
        for i, part in enumerate(sorted(parts)):
            edges.add(parts[part], leftmost=i == 0)
        if whole:
            edges.close(0)
        group = min(parts) // FAN
        rows = [node | {"part": group, "complete": True} for node in edges.done]
        rows += [node | {"part": group, "last": True} for node in edges.open] + [node | {"part": group} for node in edges.waiting]
        return pa.Table.from_pylist(rows, EDGE_SCHEMA)

    return join


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """All distinct beginnings of the conversations in ``turns`` (``conv_id`` long, ``turn``, ``role``, ``text``).

    A beginning of depth d is a sequence of d turns, equal in role and text,
    from the empty one (the root) on; its parent lacks the last turn. Each is
    named by the smallest ``conv_id`` that starts with it and its ``depth``.
    ``nodes`` has ``parent_conv_id`` (NULL for the root), ``n_convs`` that
    start so, ``n_children``, ``n_leaves`` (childless nodes in its subtree,
    itself included) and ``saved_tokens``: the words of last turns that need
    not be read again, summed over its subtree. ``ends`` lists the
    conversations that are exactly a node (``members``, ascending, going on
    in the next higher ``part``).

    Turns go by number, NULL first; turns of one number by a digest of role
    and text, and repeated rows are turns of their own. A NULL role or text is
    empty. Rows with a NULL ``conv_id`` belong to no conversation and don't
    count. ``conversations`` (``conv_id``) adds those without any turn. Without
    conversations there is no node, not even the root. Other columns are
    ignored.
    """
    spark = turns.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)), 1, 16)
    turn = F.struct("turn", digest.alias("digest"), count_words(text).alias("words"))
    rows = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).alias("t")))
    held = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    held = held.select("conv_id", F.col("t.digest").alias("turns"), F.col("t.words").alias("words"))

    def of_range(batches):
        batches = [batch for batch in batches if batch.num_rows]
        if batches:
            yield from range_nodes(TaskContext.get().partitionId(), pa.Table.from_batches(batches)).to_batches()

    found = saved(held.repartitionByRange(ranges, "turns", "conv_id").mapInArrow(of_range, RANGE_COLUMNS), "trie-ranges")
    names = [field.name for field in EDGE_SCHEMA]
    at_edge = found.where("key IS NOT NULL")
    edges = at_edge.withColumn("complete", F.lit(False)).select(names)
    joined, whole = [], False
    while not whole:
        whole = ranges <= FAN
        near = edges.groupBy(F.floor(F.col("part") / FAN))
        level = saved(near.applyInArrow(join_edges(whole), EDGE_COLUMNS), "trie-edges")
        joined.append(level.where("complete"))
        edges, ranges = level.where("NOT complete"), -(-ranges // FAN)
    outer = joined[0]
    for level in joined[1:]:
        outer = outer.union(level)

    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    named = outer.select("key", F.col("conv_id").alias("named"))
    # Each range looks up its own edge nodes, so the root's many children stay spread.
    own = saved(at_edge.select("part", "key", "depth", "ends").join(named, "key"), "trie-edge-names")
    parents = own.select("part", F.col("key").alias("parent_key"), "named")
    inner = found.where("key IS NULL")
    nodes = inner.join(parents, ["part", "parent_key"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "named"))
    above = outer.join(named.withColumnsRenamed({"key": "parent_key", "named": "parent_conv_id"}), "parent_key", "left")
    ends = inner.select("conv_id", "depth", "part", F.col("ends").alias("members"))
    ends = ends.union(own.select(F.col("named").alias("conv_id"), "depth", "part", F.col("ends").alias("members"))).where(F.size("members") > 0)
    return Trie(nodes.select(result).union(above.select(result)), ends)


def ends_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's own conversations, joined by commas (``conv_id``, ``depth``, ``ends_sha256``).

    Reads the parts of a node one after another, so a task holds one part at a
    time, however many conversations are equal.
    """

    def digest(batches):
        node, state = None, None
        for batch in batches:
            found = []
            for conv_id, depth, members in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "members"))):
                text = ",".join(map(str, members)).encode()
                if node == (conv_id, depth):
                    state.update(b"," + text)
                    continue
                if node:
                    found.append((*node, state.hexdigest()))
                node, state = (conv_id, depth), hashlib.sha256(text)
            yield rows(found)
        yield rows([(*node, state.hexdigest())] if node else [])

    def rows(found):
        columns = list(zip(*found)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())], names=["conv_id", "depth", "ends_sha256"])

    # A node's key decides the task, so all its parts meet there, in order.
    sorted_parts = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
    return sorted_parts.mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``prefix_trie`` with a digest of the conversations that end at each."""
    trie = prefix_trie(turns, conversations)
    none = hashlib.sha256(b"").hexdigest()
    return trie.nodes.join(ends_digests(trie.ends), ["conv_id", "depth"], "left").fillna(none, ["ends_sha256"])

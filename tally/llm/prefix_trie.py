"""Trie of the turns with which conversations begin.

Conversations are sorted by their turns and dealt to range shards. A shard gives
its distinct turns small numbers in order and puts the conversations into a
ternary search tree, the middle one first, which keeps it shallow. Walking the
tree gives the nodes' members, leaves and savings. Only nodes on the first and
the last path of a shard can continue in its neighbours; they are merged at the
end, in order.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import materialize

_NONE = 2**63 - 1
_FIGURES = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_TURNS = "array<struct<turn: binary, length: long>>"
#: What a shard knows of a node. ``edge`` marks nodes that may continue in other shards; these hold the sums over the
#: other nodes below them, and the ids that end there.
_PARTS = ("shard int, place long, up long, edge boolean, depth long, turn binary, length long, conv_id long, "
          "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string, ends_sha256 string")
_MERGED = ("conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
           "parts array<struct<shard: int, place: long>>, shard int, up long")


def turns_of(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order: digest of role and text, and the text's length in code points.

    NULL turn numbers come first; equal ones are ordered by role, then by the text's digest."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    return (conversations.where(F.col("conv_id").isNotNull())
            .select("conv_id", F.struct("turn", role.alias("role"), digest.alias("digest"), F.length(text).cast("long").alias("length")).alias("row"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
            .select("conv_id", F.transform("rows", lambda r: F.struct(r["digest"].alias("turn"), r["length"].alias("length")))
                    .cast(_TURNS).alias("turns")))


def with_shared_opening(conversations: DataFrame, every: int = 100, most: int = 5) -> DataFrame:
    """Turns (see ``turns_of``) of conversations that begin as the first one of their block of ``every`` ids does.

    The first h turns of a conversation, up to ``most`` by a hash of its id, are replaced by those of the block's first
    conversation, or dropped if there is none."""
    own = materialize(turns_of(conversations), "conversation-turns")
    head = F.pmod(F.crc32(F.col("conv_id").cast("string")), F.lit(most + 1)).cast("int")
    openings = own.where(F.col("conv_id") % every == 0).select(
        F.col("conv_id").alias("block"), F.slice("turns", 1, most).alias("opening"))
    rest = F.slice("turns", head + 1, F.greatest(F.size("turns"), F.lit(1)))
    return (own.withColumn("block", F.col("conv_id") - F.col("conv_id") % every).join(openings, "block", "left")
            .select("conv_id", F.concat(F.coalesce(F.slice("opening", F.lit(1), head), F.array().cast(_TURNS)), rest).alias("turns")))


class SearchTree:
    """Ternary search tree: a cell has a turn, cells with smaller and larger ones, and the cells that follow it."""

    def __init__(self):
        self.turn, self.low, self.next, self.high = [-1], [-1], [-1], [-1]  # cell 0 is the root, before any turn

    def insert(self, turns: list[int]) -> int:
        """Add a sequence and return its last cell."""
        at = 0
        for turn in turns:
            links, cell = self.next, self.next[at]
            while cell >= 0 and self.turn[cell] != turn:
                links, at = (self.low, cell) if turn < self.turn[cell] else (self.high, cell)
                cell = links[at]
            if cell < 0:
                cell = links[at] = len(self.turn)
                self.turn.append(turn)
                for links in (self.low, self.next, self.high):
                    links.append(-1)
            at = cell
        return at

    def walk(self) -> tuple[list[int], list[int], list[int]]:
        """Cells in order, each after the one that it follows, with that one's place and their depth."""
        cells, ups, depths = [0], [-1], [0]
        stack = [(self.next[0], 0, False)]
        while stack:
            cell, up, open_ = stack.pop()
            if cell < 0:
                continue
            if not open_:
                stack += [(self.high[cell], up, False), (cell, up, True), (self.low[cell], up, False)]
                continue
            stack.append((self.next[cell], len(cells), False))
            cells.append(cell)
            ups.append(up)
            depths.append(depths[up] + 1)
        return cells, ups, depths


def _middle_first(n: int) -> Iterator[int]:
    parts = deque([(0, n)])
    while parts:
        start, end = parts.popleft()
        if start < end:
            middle = (start + end) // 2
            yield middle
            parts += [(start, middle), (middle + 1, end)]


def _grow(shard: int, ids: list[int], turns: pa.ListArray) -> pa.RecordBatch:
    """Nodes of the conversations of one shard, which come sorted by turns and id."""
    flat = turns.flatten()
    coded = flat.field("turn").dictionary_encode()
    found = coded.dictionary.to_pylist()
    order = sorted(range(len(found)), key=found.__getitem__)
    number = np.empty(len(found), np.int64)
    number[order] = np.arange(len(found))
    codes = number[coded.indices.to_numpy()]
    length = np.empty(len(found), np.int64)
    length[codes] = flat.field("length").to_numpy()
    starts = np.concatenate([[0], np.cumsum(turns.value_lengths().to_numpy())]).tolist()

    tree, last, codes = SearchTree(), [0] * len(ids), codes.tolist()
    for i in _middle_first(len(ids)):
        last[i] = tree.insert(codes[starts[i]:starts[i + 1]])
    cells, ups, depths = tree.walk()
    size, place = len(cells), {cell: at for at, cell in enumerate(cells)}
    ends: list[list[int]] = [[] for _ in cells]
    for conv_id, cell in zip(ids, last):
        ends[place[cell]].append(conv_id)
    edge = [at == 0 for at in range(size)]
    for at in (place[last[0]], place[last[-1]]):
        while at > 0:
            edge[at], at = True, ups[at]

    turn = [tree.turn[cell] for cell in cells]
    lengths = [0] + length[turn[1:]].tolist()
    least = [min(held, default=_NONE) for held in ends]
    members, children, leaves, saved = list(map(len, ends)), [0] * size, [0] * size, [0] * size
    for at in range(size - 1, 0, -1):  # nodes follow their parents, so their sums are complete here
        up = ups[at]
        members[up] += members[at]
        least[up] = min(least[up], least[at])
        if not edge[at]:
            leaves[at] += not children[at]
            saved[at] += (members[at] - 1) * lengths[at]
            children[up] += 1
            leaves[up] += leaves[at]
            saved[up] += saved[at]
    texts = [",".join(map(str, held)) for held in ends]
    return pa.RecordBatch.from_pydict({
        "shard": pa.array([shard] * size, pa.int32()), "place": range(size), "up": ups, "edge": edge, "depth": depths,
        "turn": pa.array([found[order[t]] if e and t >= 0 else None for t, e in zip(turn, edge)], pa.binary()),
        "length": lengths, "conv_id": least,
        "parent_conv_id": pa.array([None if edge[up] else least[up] for up in ups], pa.int64()),
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends": pa.array([text if e else None for text, e in zip(texts, edge)], pa.string()),
        "ends_sha256": pa.array([None if e else hashlib.sha256(text.encode()).hexdigest() for text, e in zip(texts, edge)], pa.string())})


def _grow_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if held := [batch for batch in batches if batch.num_rows]:
        rows = pa.Table.from_batches(held).combine_chunks()
        yield _grow(rows["shard"][0].as_py(), rows["conv_id"].to_pylist(), rows["turns"].chunk(0))


class _Open:
    """A node of the current path whose parts are being merged."""

    def __init__(self, part: dict):
        self.turn, self.length, self.up = part["turn"], part["length"], (part["shard"], part["up"])
        self.conv_id, self.members, self.children, self.leaves, self.saved = _NONE, 0, 0, 0, 0
        self.hash, self.ended, self.parts = hashlib.sha256(), False, []

    def add(self, part: dict) -> None:
        self.conv_id = min(self.conv_id, part["conv_id"])
        self.members += part["n_convs"]
        self.children += part["n_children"]
        self.leaves += part["n_leaves"]
        self.saved += part["saved_tokens"]
        if part["ends"]:
            self.hash.update(("," * self.ended + part["ends"]).encode())
            self.ended = True
        self.parts.append((part["shard"], part["place"]))


def merge_edges(parts: Iterator[dict]) -> Iterator[tuple]:
    """Whole nodes from their parts, which come by shard and place. Only the current path is held."""
    path: list[_Open] = []

    def close(depth: int) -> Iterator[tuple]:
        while len(path) > depth:
            node = path.pop()
            leaves, saved = node.leaves + (not node.children), node.saved + (node.members - 1) * node.length
            if path:
                path[-1].children += 1
                path[-1].leaves += leaves
                path[-1].saved += saved
            yield (node.conv_id, len(path), node.members, node.children, leaves, saved, node.hash.hexdigest(), node.parts, *node.up)

    for part in parts:
        if len(path) > part["depth"] and path[part["depth"]].turn != part["turn"]:
            yield from close(part["depth"])
        if len(path) == part["depth"]:
            path.append(_Open(part))
        path[part["depth"]].add(part)
    yield from close(0)


def build(sequences: DataFrame, shard_turns: int = 200_000) -> DataFrame:
    """All nodes of the trie over ``sequences`` (``conv_id``, unique, and ``turns`` as ``turns_of`` gives them).

    A node stands for a distinct sequence of first turns; the root, for none. A conversation is a member of the nodes
    that it begins with. Returns per node

    * ``conv_id``: smallest member, and ``parent_conv_id``: that of the parent (root: NULL)
    * ``depth``: number of turns; ``n_convs``: members; ``n_children``
    * ``n_leaves``: nodes without children in its subtree, itself included
    * ``saved_tokens``: over its subtree, the code points of each node's last text times its members but one, which
      is what storing or computing shared beginnings once saves
    * ``ends_sha256``: SHA-256 of the ids, by size and joined by commas, of members without further turns

    Shards hold about ``shard_turns`` turns, also where one conversation recurs very often. What goes through one task
    are the nodes on the shards' edges, a first and a last path for each, as a stream. No conversations give no rows;
    one without turns is a member of the root only.
    """
    stored = materialize(sequences.select("conv_id", "turns"), "trie-sequences")
    total = stored.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    sharded = (stored.repartitionByRange(total // shard_turns + 1, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
               .select(F.spark_partition_id().alias("shard"), "conv_id", "turns"))
    parts = materialize(sharded.mapInArrow(_grow_shard, _PARTS), "trie-parts")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*_FIGURES, "parts", "shard", "up"]
        types = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.struct([("shard", pa.int32()), ("place", pa.int64())])), pa.int32(), pa.int64()]
        nodes = merge_edges(part for batch in batches for part in batch.to_pylist())
        while block := list(islice(nodes, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*block), types)], names=names)

    merged = materialize(parts.where("edge").repartition(1).sortWithinPartitions("shard", "place").mapInArrow(merge, _MERGED), "trie-edges")
    parents = merged.select(F.explode("parts").alias("part"), F.col("conv_id").alias("edge_conv_id")) \
        .select(F.col("part.shard").alias("shard"), F.col("part.place").alias("up"), "edge_conv_id")
    return (parts.where("NOT edge").select("shard", "up", "parent_conv_id", *_FIGURES)
            .unionByName(merged.select("shard", "up", F.lit(None).cast("long").alias("parent_conv_id"), *_FIGURES))
            .join(parents, ["shard", "up"], "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "edge_conv_id").alias("parent_conv_id"), *_FIGURES[2:]))

"""The prefix trie of a set of conversations.

A node is a distinct sequence of first turns; its members are the conversations
that start with it. Every node gets its members, children, leaves and the words
that sharing its subtree saves.

Nodes are found by peeling truncated conversations. From the greatest depth down,
the conversations that end at a depth join the nodes that are left from below.
Equal ones merge, with their sums, and are a node of that depth. Then the last
turn is stripped and the rest is grouped again, down to the root. So each node is
met once, with all that its subtree has gathered.

To spread this over a cluster, conversations are sorted by their turns and cut
into parts of about ``PART_TURNS`` turns. Each part is peeled by itself, so a
beginning that a third of all conversations share is dealt out to many parts.
Only the nodes at a part's edges can go on in the next one. These few are added
up, less what neighbouring parts have both counted.

Turns are taken in the order of ``turn``, missing ones first and equal ones in a
fixed order of their content. A missing role or text counts as empty. Rows
without ``conv_id`` are left out; rows with equal ids are one conversation.
Repeated rows are turns of their own. Conversations without turns belong to the
root; an empty table has no nodes. Texts of any length are reduced to a digest
and a number of words before they are shuffled. A conversation keeps 20 bytes for
each turn in one row, and each level of a part takes a small step of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genosurv.llm.store import stored
from genosurv.llm.words import mix, text_batches

#: Turns that are peeled at a time, about.
PART_TURNS = 500_000
#: Ids in each piece of a list that is hashed across parts.
PIECE = 4096
#: Nodes that go on from part to part up to which they are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Parts into which the children of one node are dealt in that shuffle.
SALTS = 16
WORD = r"[^\x20\x09-\x0D]+"
DIGEST = 16
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_LONGS = ("depth", "h1", "h2", "p1", "p2", "conv_id", "parent_conv_id", *_SUMS, "words")
_FLAGS = ("first", "last", "ended")
NODES = f"part long{''.join(f', {c} long' for c in _LONGS)}{''.join(f', {c} boolean' for c in _FLAGS)}, ends_sha256 string, ends array<string>"
NODE = ["depth", "h1", "h2"]
NOTHING = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, the digests of its turns on end (``path``) and the ``words`` of each, for every conversation.

    ``conversations`` may list ids that have no turns.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = turns.select("conv_id", turn.alias("one"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    every = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("every"))
    return every.select("conv_id", F.unhex(F.array_join("every.digest", "")).alias("path"), F.col("every.words").alias("words"))


def beginnings(paths: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each conversation's first turns, for every number of them."""
    counts = np.diff(starts)
    place = np.arange(len(paths)) - np.repeat(starts[:-1], counts)
    hashes = []
    with np.errstate(over="ignore"):
        for k, base in enumerate((0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)):
            powers = np.cumprod(np.full(int(counts.max(initial=0)), np.uint64(base)), dtype=np.uint64)
            total = np.concatenate([[np.uint64(0)], np.cumsum(paths[:, k] * powers[place], dtype=np.uint64)])
            hashes.append(mix(total[1:] - np.repeat(total[starts[:-1]], counts)).view(np.int64))
    return hashes[0], hashes[1]


def peel(ids: np.ndarray, starts: np.ndarray, paths: np.ndarray, words: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    """The nodes of each depth, from the greatest down, for conversations in the order of their turns and ids.

    ``begin`` is a node's first conversation and ``n_ended`` tells how many end there; they come first.
    """
    counts, n = np.diff(starts), len(ids)
    h1, h2 = beginnings(paths, starts)
    by_length = np.argsort(counts, kind="stable")
    lengths = counts[by_length]
    below = None
    for depth in range(int(counts.max(initial=0)), -1, -1):
        ended = by_length[np.searchsorted(lengths, depth) : np.searchsorted(lengths, depth, "right")]
        left = below["begin"] if below else np.zeros(0, np.int64)
        begin = np.concatenate([ended, left])
        order = np.argsort(begin, kind="stable")
        begin, whole = begin[order], order < len(ended)
        at = starts[begin] + depth - 1
        one, two = (h[at] if depth else np.zeros(len(at), np.int64) for h in (h1, h2))
        first = np.flatnonzero(np.concatenate([[True], (one[1:] != one[:-1]) | (two[1:] != two[:-1])]))

        def added(name: str, alone: np.ndarray, how: np.ufunc = np.add) -> np.ndarray:
            values = np.concatenate([alone, below[name] if below else np.zeros(0, np.int64)])
            return how.reduceat(values[order], first)

        none = np.zeros(len(ended), np.int64)
        node = {
            "depth": np.full(len(first), depth), "h1": one[first], "h2": two[first], "begin": begin[first],
            "conv_id": added("conv_id", ids[ended], np.minimum), "n_convs": added("n_convs", none + 1),
            "n_ended": np.add.reduceat(whole.astype(np.int64), first), "n_children": np.add.reduceat((~whole).astype(np.int64), first),
        }
        own = words[at[first]].astype(np.int64) if depth else np.zeros(1, np.int64)
        node |= {"words": own, "n_leaves": added("n_leaves", none) + (node["n_children"] == 0)}
        node["saved_tokens"] = added("saved_tokens", none) + (node["n_convs"] - 1) * own
        node["first"], node["last"] = node["begin"] == 0, node["begin"] + node["n_convs"] == n
        node["ended"] = node["last"] & (counts[-1] == depth)
        if below:
            parent = (np.searchsorted(first, np.flatnonzero(~whole), "right") - 1)
            edge = (node["first"] | node["last"])[parent]
            yield below | {"parent_conv_id": node["conv_id"][parent], "p1": node["h1"][parent], "p2": node["h2"][parent], "open": edge}
        below = node
    yield below | {"parent_conv_id": np.zeros(1, np.int64), "p1": np.zeros(1, np.int64), "p2": np.zeros(1, np.int64), "open": np.zeros(1, bool)}


def part_nodes(part: int, conversations: pa.Table) -> Iterator[pa.RecordBatch]:
    """Peel one part. Nodes at its edges list their ended conversations as text, for they may go on in the next part."""
    ids = conversations["conv_id"].to_numpy()
    paths = conversations["path"].to_pylist()
    starts = np.concatenate([[0], np.cumsum([len(p) // DIGEST for p in paths])]).astype(np.int64)
    words = pa.concat_arrays(c.flatten() for c in conversations["words"].chunks).to_numpy()
    for node in peel(ids, starts, np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2), words):
        edge, digests, ends = node["first"] | node["last"], [], []
        for begin, n, listed in zip(node["begin"].tolist(), node["n_ended"].tolist(), edge.tolist(), strict=True):
            texts = list(map(str, ids[begin : begin + n].tolist())) if n else []
            digests.append(None if listed else hashlib.sha256(",".join(texts).encode()).hexdigest() if n else NOTHING)
            ends.append([",".join(texts[k : k + PIECE]) for k in range(0, n, PIECE)] if listed else None)
        missing = {"p1": ~node["open"], "p2": ~node["open"], "parent_conv_id": node["depth"] == 0}
        columns = [pa.array(np.full(len(edge), part)), *(pa.array(node[c], pa.int64(), mask=missing.get(c)) for c in _LONGS)]
        columns += [*(pa.array(node[c]) for c in _FLAGS), pa.array(digests, pa.string()), pa.array(ends, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, ["part", *_LONGS, *_FLAGS, "ends_sha256", "ends"])


def peeled_parts(paths: DataFrame, most: int) -> DataFrame:
    """Store the nodes of all parts; parts are numbered in the order of their conversations."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        held, size = [], 0
        for batch in batches:
            turns = np.cumsum(batch.column(2).value_lengths().to_numpy())
            at = 0
            while at < batch.num_rows:
                done = int(turns[at - 1]) if at else 0
                to = min(batch.num_rows, max(at + 1, int(np.searchsorted(turns, done + most - size, "right"))))
                held.append(batch.slice(at, to - at))
                size += int(turns[to - 1]) - done + to - at
                at = to
                if size >= most:
                    yield from part_nodes(part, pa.Table.from_batches(held))
                    part, held, size = part + 1, [], 0
        if held:
            yield from part_nodes(part, pa.Table.from_batches(held))

    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return stored(text_batches(ordered).mapInArrow(run, NODES), "nodes")


def counted_twice(edges: DataFrame) -> DataFrame:
    """What two neighbouring parts have both counted for the nodes that they share, to be added to these nodes' sums.

    Each shared node is a child of the one above. The deepest is a leaf of the
    earlier part if that part's last conversation ends there. And its words were
    spared once less than there are members.
    """
    following = edges.select("part").distinct().withColumn("next", F.lead("part").over(Window.orderBy("part")))
    begun = edges.where("first").select(F.col("part").alias("next"), *NODE)
    shared = edges.where("last").join(F.broadcast(following), "part").join(begun, ["next", *NODE])
    upwards = Window.partitionBy("part").orderBy(F.desc("depth"))
    return shared.select(
        *NODE, F.lit(0).cast("long").alias("n_convs"),
        F.when(F.row_number().over(upwards) == 1, 0).otherwise(-1).cast("long").alias("n_children"),
        F.when(F.first("ended").over(upwards), -1).otherwise(0).cast("long").alias("n_leaves"),
        F.sum("words").over(upwards).alias("saved_tokens"),
    )


def joined_digests(edges: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node at an edge: its pieces are hashed in order, one after another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            found = []
            for *own, text in zip(*(batch.column(k).to_pylist() for k in (0, 1, 2, 5)), strict=True):
                if own == node:
                    state.update(b"," + text.encode())
                    continue
                if node:
                    found.append((*node, state.hexdigest()))
                node, state = own, hashlib.sha256(text.encode())
            yield rows(found)
        yield rows([(*node, state.hexdigest())] if node else [])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        columns = zip(*found, strict=True) if found else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [*NODE, "ends_sha256"])

    pieces = edges.select(*NODE, "part", F.posexplode("ends").alias("piece", "text"))
    dealt = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "part", "piece")
    return text_batches(dealt).mapInArrow(run, "depth long, h1 long, h2 long, ends_sha256 string")


def trie_nodes(turns: DataFrame, conversations: DataFrame | None = None, part_turns: int = PART_TURNS) -> DataFrame:
    """Every node with its smallest member, ``depth``, its parent's smallest member and the sums over its subtree."""
    nodes = peeled_parts(stored(conversation_paths(turns, conversations), "paths"), part_turns)
    edges = nodes.where(F.col("first") | F.col("last"))
    sums = edges.select(*NODE, *_SUMS, "p1", "p2", "conv_id", "parent_conv_id", F.lit(1).alias("parts"))
    sums = sums.unionByName(counted_twice(edges), allowMissingColumns=True).groupBy(*NODE).agg(
        *(F.sum(c).alias(c) for c in _SUMS), *(F.min(c).alias(c) for c in ("p1", "p2", "conv_id", "parent_conv_id")), F.sum("parts").alias("parts"))
    whole = stored(sums.join(joined_digests(edges), NODE, "left").fillna(NOTHING, ["ends_sha256"]), "edges")

    spread = whole.where("parts > 1").select((F.col("depth") + 1).alias("depth"), F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("conv_id").alias("least"))
    every = nodes.where(~F.col("first") & ~F.col("last")).select(*whole.drop("parts").columns).unionByName(whole.drop("parts"))
    keys = ["depth", "p1", "p2"]
    if spread.count() <= BROADCAST_ROWS:
        every = every.join(F.broadcast(spread), keys, "left")
    else:  # most nodes may have the root as their parent
        spread = spread.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
        every = every.withColumn("salt", F.pmod("h1", F.lit(SALTS))).join(spread, [*keys, "salt"], "left")
    parent = F.coalesce("least", "parent_conv_id").alias("parent_conv_id")
    return every.select("conv_id", "depth", parent, *_SUMS[:3], "saved_tokens", "ends_sha256")

"""Prefix trie of conversations: which beginnings they share, and what sharing them saves.

A node is a distinct sequence of first turns. Nodes are found from the longest
conversations up: at each depth, the conversations that end there join the nodes left
over from below, equal prefixes merge into one node, and each node loses its last turn
and goes on to the next depth. What it has gathered so far goes with it.

Conversations are sorted by their prefixes over all tasks, and each task peels its own
range in batches. Only nodes on the first or last path of a range can go on in
another: what is known of them is handed on, at most two paths for each task, and
peeled once more. So a beginning that millions share is never gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelvec.session import materialize

_COUNTS = ("least", "members", "children", "leaves", "saved")
_NODE = pa.schema([("key", pa.binary()), ("parent", pa.binary()), ("depth", pa.int32()),
                   *[(name, pa.int64()) for name in _COUNTS], ("ends", pa.string()),
                   ("path", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int32()))])
_NODE_SQL = ("key binary, parent binary, depth int, least long, members long, children long, leaves long, "
             "saved long, ends string, path array<binary>, sizes array<int>")


def ordered_turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """One row for each ``conversation``: its ``turns`` as ``array<struct<digest, size>>``, in order.

    ``digest`` tells role and text, null being empty, and ``size`` counts the text's code
    points. Turns without a number come first; equal numbers are ordered by digest.
    Texts stay where they are read. Rows without a conversation are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    small = turns.select(F.col(conversation).cast("long").alias("conversation"), F.struct(
        F.col(turn).alias("turn"), digest.alias("digest"), F.char_length(text).alias("size")).alias("t"))
    return small.where("conversation is not null").groupBy("conversation").agg(
        F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["digest"], t["size"])).alias("turns"))


def _prefix_keys(digests: pa.Array) -> pa.Array:
    """A key for each prefix of a sequence; equal keys stand for equal prefixes."""
    rows = []
    for digest_list in digests.to_pylist():
        key, keys = b"", []
        for digest in digest_list:
            key = blake2b(key + digest, digest_size=16).digest()
            keys.append(key)
        rows.append(keys)
    return pa.array(rows, pa.list_(pa.binary()))


def _listed(batches: Iterator[pa.RecordBatch], most: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """Sorted (key, id) as texts of comma-joined ids, each with its first id and their number."""
    key, ids = None, []

    def line() -> pa.RecordBatch:
        return pa.record_batch([pa.array([key], pa.binary()), [ids[0]], [len(ids)], [",".join(map(str, ids))]],
                               ["key", "least", "members", "ids"])

    for batch in batches:
        done = []
        for k, i in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if ids and (k != key or len(ids) == most):
                done.append(line())
                ids = []
            key = k
            ids.append(i)
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
    if ids:
        yield line()


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of each key, sorted by first id, as one digest; only its state is held."""
    names, now = ["key", "least", "members", "ends"], None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if now and now[0] == row["key"]:
                now[2] += row["members"]
                now[3].update(b"," + row["ids"].encode())
                continue
            if now:
                done.append((*now[:3], now[3].hexdigest()))
            now = [row["key"], row["least"], row["members"], sha256(row["ids"].encode())]
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], names)
    if now:
        yield pa.record_batch([[x] for x in (*now[:3], now[3].hexdigest())], names)


def _peeled(rows: pa.Table, still_open: set[bytes] | None) -> tuple[pa.Table, pa.Table]:
    """Nodes of some sorted rows, and rows that stand for the nodes in ``still_open``.

    A row is a path with what is known of its last node. The root is open too, unless
    ``still_open`` is None.
    """
    paths = rows["path"].combine_chunks()
    keys = paths.flatten().dictionary_encode()
    code, names = keys.indices.to_numpy(), keys.dictionary.to_pylist()
    sizes = rows["sizes"].combine_chunks().flatten().to_numpy()
    start = np.append(0, np.cumsum(paths.value_lengths().to_numpy())).astype(np.int64)
    depth_of, ends = np.diff(start), rows["ends"].to_pylist()
    counts = {name: rows[name].to_numpy().copy() for name in _COUNTS}
    is_open = np.array([name in (still_open or ()) for name in names], bool)
    nodes, left, alive = [], [], np.zeros(0, np.int64)
    for depth in range(int(depth_of.max(initial=0)), -1, -1):
        at = np.concatenate([alive, np.flatnonzero(depth_of == depth)])
        own = code[start[at] + depth - 1] if depth else np.zeros(len(at), np.int64)
        _, first, group = np.unique(own, return_index=True, return_inverse=True)
        merged = {name: np.zeros(len(first), np.int64) for name in _COUNTS}
        for name in _COUNTS[1:]:
            np.add.at(merged[name], group, counts[name][at])
        merged["least"] += np.iinfo(np.int64).max
        np.minimum.at(merged["least"], group, counts["least"][at])
        ended = [None] * len(first)
        for g, i in zip(group[len(alive):], at[len(alive):]):
            ended[g] = ends[i] or ended[g]
        node = at[first]
        closed = ~is_open[own[first]] if depth else np.full(len(first), still_open is None)
        text = sizes[start[node] + depth - 1].astype(np.int64) if depth else 0
        merged["leaves"] = np.where(closed & (merged["children"] == 0), 1, merged["leaves"])
        merged["saved"] += np.where(closed, (merged["members"] - 1) * text, 0)
        for n in range(len(first)):
            i, whole = node[n], closed[n]
            path = code[start[i]:start[i] + depth] if not whole else ()
            (nodes if whole else left).append((
                names[own[first[n]]] if depth else b"",
                names[code[start[i] + depth - 2]] if depth > 1 else b"" if depth else None, depth,
                *[merged[name][n] for name in _COUNTS], ended[n],
                None if whole else [names[c] for c in path], None if whole else sizes[start[i]:start[i] + depth]))
        alive = node[closed]
        for name in _COUNTS:
            counts[name][alive] = 1 if name == "children" else merged[name][closed]
    return tuple(pa.table([pa.array(column, field.type) for column, field in zip(zip(*some), _NODE)], schema=_NODE)
                 if some else _NODE.empty_table() for some in (nodes, left[::-1]))


def _peel(whole: bool):
    """Peels the sorted rows of a task; the open nodes at its ends follow, unless it has the ``whole`` table."""
    def peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, head = None, set()
        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows = pa.Table.from_batches([batch])
            if left is None and not whole:
                head = set(rows["path"][0].as_py())
            if left is not None:
                rows = pa.concat_tables([left.select(rows.column_names), rows.cast(left.select(rows.column_names).schema)])
            nodes, left = _peeled(rows, head | set(rows["path"][-1].as_py()))
            yield from nodes.combine_chunks().to_batches()
        if left is not None:
            yield from (_peeled(left, None)[0] if whole else left).combine_chunks().to_batches()

    return peel


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of all ``conversations``, given as by :func:`ordered_turns`, one without turns included.

    For each node: ``conversation``, the smallest that begins with it; ``depth``, its
    number of turns; ``parent_conversation``; ``members``, the conversations that begin
    with it; ``children``; ``leaves``, the nodes without children in its subtree, itself
    included; ``saved``, the code points that needn't be read again if every text of the
    subtree is read once; ``ends``, the SHA-256 of the comma-joined conversations that end
    there, or null. No conversations give no nodes.
    """
    paths = materialize(conversations.select(
        "conversation", F.arrow_udf(_prefix_keys, "array<binary>")(F.col("turns.digest")).alias("path"), F.col("turns.size").alias("sizes")), "paths")
    last = F.coalesce(F.try_element_at("path", F.lit(-1)), F.lit(b""))
    listed = paths.select(last.alias("key"), "conversation").repartitionByRange("key", "conversation") \
        .sortWithinPartitions("key", "conversation").mapInArrow(_listed, "key binary, least long, members long, ids string")
    ends = listed.repartition("key").sortWithinPartitions("key", "least").mapInArrow(
        _digested, "key binary, least long, members long, ends string").withColumnRenamed("least", "conversation")
    none = F.lit(0).cast("long")
    branches = materialize(paths.join(ends, "conversation").select(
        "path", "sizes", F.col("conversation").alias("least"), "members", none.alias("children"), none.alias("leaves"),
        none.alias("saved"), "ends"), "branches")
    peeled = materialize(branches.repartitionByRange("path").sortWithinPartitions("path")
                         .mapInArrow(_peel(False), _NODE_SQL), "trie-nodes")
    # Two paths for each task of the step before.
    rest = peeled.where("path is not null").select(branches.columns).repartition(1).sortWithinPartitions("path")
    nodes = materialize(peeled.where("path is null").union(rest.mapInArrow(_peel(True), _NODE_SQL))
                        .drop("path", "sizes"), "trie-nodes")
    return _with_parents(nodes)


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Adds each node's parent. The few with very many children, less than 1,000, are sent to all tasks."""
    parents = nodes.select(F.col("key").alias("parent"), F.col("least").alias("parent_conversation"), "children")
    crowded = F.broadcast(parents.where(F.col("children") * 1000 > nodes.count()).drop("children"))
    found = nodes.join(crowded, "parent").unionByName(
        nodes.join(crowded, "parent", "left_anti").join(parents.drop("children"), "parent", "left"))
    return found.select(F.col("least").alias("conversation"), "depth", "parent_conversation", "members", "children",
                        "leaves", "saved", "ends")

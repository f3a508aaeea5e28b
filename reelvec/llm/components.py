"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelvec.session import materialize

LINKS = pa.schema([("node", pa.int64()), ("root", pa.int64())])


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components in one link for each node but the smallest, which it leads to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
        if (low == high).all():
            break
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def contracted(links: Iterable[tuple[np.ndarray, np.ndarray]], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Links of one task as forests, so that a dense group costs a row a node, not a row a pair."""
    a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for more in links:
        a, b = np.concatenate([a, more[0]]), np.concatenate([b, more[1]])
        if len(a) > most:
            a, b = forest(a, b)
            if len(a) > most // 2:
                yield pa.record_batch([pa.array(a), pa.array(b)], schema=LINKS)
                a, b = a[:0], b[:0]
    a, b = forest(a, b)
    yield pa.record_batch([pa.array(a), pa.array(b)], schema=LINKS)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each linked node but roots.

    ``links`` has the long columns ``node`` and ``root``, in any direction. Each
    round hangs every node's neighbours on the smallest of them, first those above
    it and then those below, until all hang on one root. The number of rounds
    grows with the logarithm of the longest path. Each is written to the shared
    folder, so a lost executor repeats no earlier one. A hub with many links is a
    skewed join, which Spark splits; no group is gathered in one task.
    """
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return contracted((x.column(0).to_numpy(), x.column(1).to_numpy()) for x in batches)

    def seal(edges: DataFrame) -> tuple[DataFrame, tuple]:
        edges = materialize(edges.where("node <> root").distinct(), "components")
        return edges, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())

    edges, state = seal(links.select("node", "root").mapInArrow(contract, "node long, root long"))
    while state[0]:
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        up = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), "root")
        up = up.where("node <> root").distinct()
        least = up.groupBy("node").agg(F.min("root").alias("least"))
        down = up.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")),
            F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("x")).select("x.*")
        edges, after = seal(down)
        if after == state:
            break
        state = after
    return edges

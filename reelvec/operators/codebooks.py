"""Product quantisation: vectors as one small number for each slice of them.

Each slice of a vector is replaced by the nearest entry of its own codebook.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelvec.session import ensure_importable


def nearest_entries(slices: np.ndarray, entries: np.ndarray, chunk: int = 4096) -> np.ndarray:
    """Number of the nearest entry for each slice, the lower one of equals."""
    return np.concatenate([np.zeros(0, np.int64)] + [
        ((slices[i:i + chunk, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)
        for i in range(0, len(slices), chunk)])


def learn_entries(slices: np.ndarray, size: int, rounds: int = 25) -> np.ndarray:
    """Up to ``size`` entries fitted to the slices by k-means.

    It starts from distinct slices spread over the data; an entry that no slice
    is nearest to moves to the slice that is worst served.
    """
    distinct = np.unique(slices, axis=0)
    if len(distinct) <= size:
        return distinct
    entries = distinct[np.random.default_rng(3).permutation(len(distinct))[:size]]
    for _ in range(rounds):
        code = nearest_entries(slices, entries)
        count = np.bincount(code, minlength=size)
        total = np.stack([np.bincount(code, slices[:, i], minlength=size) for i in range(slices.shape[1])], axis=1)
        entries = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], entries)
        empty = np.flatnonzero(count == 0)
        worst = ((slices - entries[code]) ** 2).sum(axis=1).argsort()[::-1][:len(empty)]
        entries[empty] = slices[worst]
    return entries


def learn_codebooks(vectors: DataFrame, key: str, vector: str, width: int = 2, size: int = 256,
                    sample: int = 20_000) -> np.ndarray:
    """Codebooks (slice, entry, component) from ``sample`` vectors drawn by their key's hash."""
    rows = vectors.orderBy(F.xxhash64(key)).limit(sample).select(vector).collect()
    if not rows:
        return np.zeros((0, 0, width), np.float32)
    values = np.array([r[0] for r in rows], np.float64)
    books = [learn_entries(values[:, i:i + width], size) for i in range(0, values.shape[1], width)]
    most = max(map(len, books))  # shorter books repeat their last entry, which is never chosen
    return np.stack([np.vstack([b, np.repeat(b[-1:], most - len(b), axis=0)]) for b in books]).astype(np.float32)


def encode(vectors: DataFrame, key: str, vector: str, books: np.ndarray) -> DataFrame:
    """``key``, ``codes`` (an entry's number for each slice) and ``approx``, what they stand for."""
    ensure_importable(vectors.sparkSession)
    kind = vectors.schema[key].dataType.simpleString()

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(1).flatten().to_numpy().astype(np.float64).reshape(batch.num_rows, len(books), -1)
            codes = np.stack([nearest_entries(values[:, i], book.astype(np.float64))
                              for i, book in enumerate(books)], axis=1)
            approx = np.stack([book[codes[:, i]] for i, book in enumerate(books)], axis=1)
            yield pa.record_batch({
                key: batch.column(0), "codes": pa.array(list(codes.astype(np.int16)), pa.list_(pa.int16())),
                "approx": pa.array(list(approx.reshape(batch.num_rows, -1)), pa.list_(pa.float32()))})

    return vectors.select(key, vector).mapInArrow(run, f"{key} {kind}, codes array<smallint>, approx array<float>")

"""Document fingerprints: the smallest hashes of a text's word shingles.

Such a bottom-k sketch estimates how much two texts share, how much of one is in
the other, and how many different shingles one has. The sketch of several parts
is the smallest hashes of their sketches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelvec.llm.words import mix, slices, word_hashes

SIZE, SHINGLE = 128, 5


def bottom_hashes(texts: pa.Array, size: int = SIZE, shingle: int = SHINGLE) -> list[np.ndarray]:
    """For each text, up to ``size`` smallest distinct shingle hashes in ascending order.

    A text of fewer words than a shingle is one shingle; one without words has none.
    """
    words, bounds = word_hashes(texts)

    def joined(first: np.ndarray, length: int) -> np.ndarray:
        total = np.zeros(len(first), np.uint64)
        for step in range(length):
            total = mix(total + words[first + step])
        return total

    hashes = joined(np.arange(max(0, len(words) - shingle + 1)), shingle)
    found = []
    for begin, end in zip(bounds[:-1], bounds[1:]):
        if end - begin >= shingle:
            found.append(np.unique(hashes[begin:end - shingle + 1])[:size])
        else:
            found.append(joined(np.array([begin]), end - begin)[:end - begin])
    return found


def sketch(text: Column | str, size: int = SIZE, shingle: int = SHINGLE) -> Column:
    """``bottom_hashes`` of a text column as binary, eight bytes a hash; null has none."""
    @F.arrow_udf("binary")
    def sketches(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for low, high in slices(texts)
                         for s in bottom_hashes(texts[low:high], size, shingle)], pa.binary())

    return sketches(F.col(text) if isinstance(text, str) else text)


def _read(value: bytes | None) -> np.ndarray:
    return np.frombuffer(value or b"", np.uint64)


def merged(a: bytes | None, b: bytes | None, size: int = SIZE) -> bytes:
    """Sketch of two parts together. Shingles across their border are in neither."""
    return np.union1d(_read(a), _read(b))[:size].tobytes()


def distinct(a: bytes | None, size: int = SIZE) -> float:
    """Estimated number of different shingles; exact below ``size``."""
    hashes = _read(a)
    return float(len(hashes)) if len(hashes) < size else (size - 1) / (float(hashes[size - 1]) / 2**64)


def resemblance(a: bytes | None, b: bytes | None, size: int = SIZE) -> float:
    """Estimated share of two texts' shingles that both have; 1 for two texts without words."""
    x, y = _read(a), _read(b)
    both = np.union1d(x, y)[:size]
    return float((np.isin(both, x) & np.isin(both, y)).mean()) if len(both) else 1.0


def containment(a: bytes | None, b: bytes | None, size: int = SIZE) -> float:
    """Estimated share of the first text's shingles that are in the second."""
    own = distinct(a, size)
    return min(1.0, resemblance(a, b, size) * distinct(merged(a, b, size), size) / own) if own else 1.0


def likeness(a: Column | str, b: Column | str, size: int = SIZE) -> Column:
    """``resemblance`` of two columns of sketches."""
    @F.arrow_udf("double")
    def shares(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array([resemblance(x, y, size) for x, y in zip(first.to_pylist(), second.to_pylist())], pa.float64())

    return shares(*(F.col(c) if isinstance(c, str) else c for c in (a, b)))


def with_next_text(docs: DataFrame, key: str, text: str, block_rows: int = 4000) -> DataFrame:
    """``key``, ``text`` and ``next_text``, that of the row with the next key; the last has the first's.

    Keys are integers. They are cut into ranges of about ``block_rows`` rows, and the
    first row of each range is also sent to the range before it, so each text is
    shuffled once and no task sees the whole order. A null key comes first; rows
    with equal keys follow each other by text.
    """
    low, high, rows = docs.agg(F.min(key), F.max(key), F.count("*")).first()
    low, high = low or 0, high or 0
    # At most 100,000 ranges, so that the table of their first rows stays small.
    width = max(1, -(-(high - low + 2) * max(block_rows, rows // 100_000) // max(1, rows)))
    docs = docs.select(F.coalesce(F.col(key), F.lit(low - 1)).alias("place"), F.col(key).alias("key"),
                       F.coalesce(text, F.lit("")).alias("text"))
    block = F.floor((F.col("place") - (low - 1)) / width)
    heads = docs.groupBy(block.alias("block")).agg(F.min("place").alias("place"))
    order = Window.orderBy("block")
    heads = heads.select("place", F.coalesce(
        F.lag("block").over(order), F.max("block").over(Window.partitionBy())).alias("before"))
    sent = docs.join(F.broadcast(heads), "place", "left").select("place", "key", "text", F.explode(F.when(
        F.col("before").isNull(), F.array(F.struct(block.alias("block"), F.lit(0).alias("turn")))).otherwise(
        F.array(F.struct(block.alias("block"), F.lit(0).alias("turn")),
                F.struct(F.col("before").alias("block"), F.lit(1).alias("turn"))))).alias("to"))
    following = F.lead("text").over(Window.partitionBy("to.block").orderBy("to.turn", "place", "text"))
    return sent.withColumn("next", following).where("to.turn = 0").select(
        F.col("key").alias(key), F.col("text").alias(text), F.col("next").alias("next_text"))

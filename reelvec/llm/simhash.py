"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

A fingerprint of 64 bits is cut into two segments. If two fingerprints differ in
at most three bits, one of their segments differs in at most one. Each segment is
therefore indexed once for each of its bits with that bit left out: near
fingerprints share such a variant, which an equality shuffle finds, and the
distance of those that meet is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelvec.llm.components import components, contracted
from reelvec.session import materialize

MOST_BITS = 3


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the lower-cased words, as a signed 64-bit integer; 0 without words.

    A bit is set if more than half of the word shingles' hashes have it. A text of
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        some = hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column | str, shingle: int = 3, seed: int = 42) -> Column:
    """``fingerprint`` of a text column."""
    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle, seed) for t in texts.to_pylist()], pa.int64())

    return prints(F.col(text) if isinstance(text, str) else text)


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= MOST_BITS


def spanning_links(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all of one group's prints that near steps lead to, one a print."""
    left = prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = _near(left, at)
            if near.any():
                found, left = left[near], left[~near]
                yield np.full(len(found), at), found
                reached.extend(found)


def _key_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the prints of each key; rows (key, print) come sorted by key."""
    def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys = prints = np.zeros(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is None:
                end = len(keys)
            else:
                keys = np.concatenate([keys, batch.column(0).to_numpy()])
                prints = np.concatenate([prints, batch.column(1).to_numpy()])
                end = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on
            yield from _group_links(keys[:end], prints[:end])
            keys, prints = keys[end:], prints[end:]

    return contracted(found())


def _group_links(keys: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else keys
    sizes = np.diff(np.append(begins, len(keys)))
    small = np.flatnonzero(np.repeat(sizes <= 32, sizes))
    for step in range(1, 32):  # small groups all at once, each row with the one so many steps on
        small = small[small + step < len(keys)]
        small = small[keys[small + step] == keys[small]]
        if not len(small):
            break
        near = small[_near(prints[small], prints[small + step])]
        yield prints[near], prints[near + step]
    for at in np.flatnonzero(sizes > 32):
        yield from spanning_links(prints[begins[at]:begins[at] + sizes[at]])


def _variant(segment: Column, bit: Column) -> Column:
    """A segment without one bit, marked with the bit's place."""
    return segment.bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("long"), bit)))


def near_links(prints: DataFrame, crowded: int = 1 << 14) -> DataFrame:
    """Links that connect all fingerprints at most ``MOST_BITS`` apart, possibly by way of others.

    ``prints`` has distinct values in ``print``. A variant that more than
    ``crowded`` prints share is divided by the segment that it leaves free: of that
    segment's halves, again one differs in at most one bit. Such a finer variant
    leaves 18 bits free, so at most 2**18 prints meet under it, however many
    near copies there are.
    """
    low, high = F.col("print").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("print", 32)
    keys = prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).select(
        "print", "bit", (F.shiftleft(F.col("bit").cast("long"), 32) + F.when(
            F.col("bit") < 32, _variant(low, F.col("bit"))).otherwise(
            _variant(high, F.col("bit") - 32))).alias("key"))
    # A crowded variant has a crowded half without the left-out bit. Few values tell whether there is any.
    place = F.pmod(F.floor(F.col("bit") / 16) + 1, F.lit(2)) + 2 * F.floor(F.col("bit") / 32)
    value = F.call_function("shiftrightunsigned", F.col("print"), (16 * F.col("half")).cast("int")).bitwiseAND(0xFFFF)
    halves = materialize(prints.select("print", F.explode(F.array(*map(F.lit, range(4)))).alias("half")).groupBy(
        "half", value.alias("value")).count().where(F.col("count") > crowded).select("half", "value"), "crowded-halves")
    full = keys.withColumn("half", place.cast("int")).withColumn("value", value).join(
        F.broadcast(halves), ["half", "value"], "left_semi").groupBy("key").count().where(F.col("count") > crowded)
    full = halves.select(F.col("value").alias("key")) if halves.isEmpty() else materialize(
        full.select("key"), "crowded-variants")
    if full.isEmpty():
        every = keys.select("key", "print")
    else:
        half = F.call_function("shiftright", F.when(F.col("bit") < 32, high).otherwise(low),
                               F.when(F.col("more") < 16, 0).otherwise(16))
        finer = keys.join(full, "key", "left_semi").withColumn(
            "more", F.explode(F.sequence(F.lit(0), F.lit(31)))).select(
            (F.shiftleft("key", 21) + F.shiftleft(F.col("more").cast("long"), 16)
             + _variant(half.bitwiseAND(0xFFFF), F.col("more") % 16)).alias("key"), "print")
        every = keys.join(full, "key", "left_anti").select((-1 - F.col("key")).alias("key"), "print").union(finer)
    return every.repartition("key").sortWithinPartitions("key").mapInArrow(_key_links, "node long, root long")


def near_duplicate_groups(docs: DataFrame, key: str, text: str, shingle: int = 3) -> DataFrame:
    """Each row's ``key``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest key that near fingerprints lead to, directly
    or by way of others. Null and empty texts have fingerprint 0. Repeated rows
    stay; a row without a key is grouped, but names no group.
    """
    prints = materialize(docs.select(F.col(key).alias("id"), simhash(text, shingle).alias("print")), "prints")
    unique = materialize(prints.groupBy("print").agg(F.min("id").alias("first")), "distinct-prints")
    roots = components(near_links(unique.select("print"))).toDF("print", "root")
    groups = unique.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = groups.join(groups.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(named.select("print", "component_id"), "print").select(
        F.col("id").alias(key), F.col("print").alias("fingerprint"), "component_id")

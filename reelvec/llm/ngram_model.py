"""Interpolated modified Kneser-Ney bigram model of a corpus of any size.

Spark counts words and then word pairs. Counts are summed in each task before
they are shuffled, in compressed blocks of sorted keys, so a frequent word or
pair costs no more than a rare one. The model is a set of sorted arrays in the
shared folder, cut into ranges; workers map them into memory and look up the
sorted words and pairs of many texts at a time.

Ranges of the vocabulary, by word hash, give each known word a number. A pair is
stored as the numbers of its two words. Every text ends in an end token and is
preceded by a start context.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelvec.llm.arrays import Ranges, mapped, packed, stored, summed, tallied, unpacked
from reelvec.llm.words import slices, word_hashes
from reelvec.session import materialize, shared_dir

_END = np.uint64(0)  # stands for the end of a text among the hashes of words
SCORES = "struct<n_tokens:long,n_known:long,base_score:double,score:double>"


def _values(array: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Entries of an array, 0 beyond its end."""
    return array[np.minimum(at, len(array) - 1)] * (at < len(array)).reshape(-1, *[1] * (array.ndim - 1))


@dataclass(frozen=True)
class BigramModel:
    words: Ranges       # by first hash: hashes, counts
    numbers: np.ndarray  # of the first word in each part of ``words``
    pairs: Ranges       # by number of the first word: pairs, counts, and pairs seen once, twice, more
    follows: Ranges     # by number: how many different words stand before a word
    tokens: int
    vocabulary: int
    texts: int
    discounts: np.ndarray        # of pairs by count 0, 1, 2 and more
    lower_discounts: np.ndarray  # the same for ``follows``
    distinct_pairs: int
    lower_rest: float            # probability that the lower order leaves to all words alike

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers (-1 if unknown) and counts of ascending hashes."""
        number, count = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        for part, own in self.words.parts(hashes):
            keys, counts = (mapped(f, k) for f, k in zip(self.words.files[part], ("<u8", "<i8")))
            if len(keys):
                at = np.minimum(np.searchsorted(keys, hashes[own]), len(keys) - 1)
                known = keys[at] == hashes[own]
                number[own] = np.where(known, at + self.numbers[part], -1)
                count[own] = np.where(known, counts[at], 0)
        return number, count

    def pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        """Counts of ascending pairs."""
        count = np.zeros(len(pairs))
        for part, own in self.pairs.parts(pairs >> 32):
            keys, counts = (mapped(f, k) for f, k in zip(self.pairs.files[part], ("<i8", "<f4")))
            if len(keys):
                at = np.minimum(np.searchsorted(keys, pairs[own]), len(keys) - 1)
                count[own] = np.where(keys[at] == pairs[own], counts[at], 0)
        return count

    def left_over(self, numbers: np.ndarray) -> np.ndarray:
        """What discounting takes from the counts after each context, by ascending number."""
        rest = np.zeros(len(numbers))
        for part, own in self.pairs.parts(numbers):
            seen = mapped(self.pairs.files[part][2], "<u4").reshape(-1, 3)
            rest[own] = _values(seen, numbers[own] - self.pairs.first[part]) @ self.discounts[1:]
        return rest

    def lower(self, numbers: np.ndarray) -> np.ndarray:
        """Probability of words, by ascending number, without their context; -1 is any unknown word."""
        before, known = np.zeros(len(numbers), np.int64), int(np.searchsorted(numbers, 0))
        for part, own in self.follows.parts(numbers[known:]):
            values = mapped(self.follows.files[part][0], "<i8")
            before[known:][own] = _values(values, numbers[known:][own] - self.follows.first[part])
        share = np.maximum(before - self.lower_discounts[np.minimum(before, 3)], 0) / max(1, self.distinct_pairs)
        return share + self.lower_rest / (self.vocabulary + 1)

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """For each text: tokens, known tokens, log10 probability by single words and by the model."""
        hashes, bounds = tokens(texts)
        distinct, at = np.unique(hashes, return_inverse=True)
        number, count = self.find(distinct)
        order = np.argsort(number, kind="stable")
        lower, rest = np.zeros(len(number)), np.zeros(len(number))
        lower[order] = self.lower(number[order])
        some = order[np.searchsorted(number[order], 0):]
        rest[some] = self.left_over(number[some])

        def context(values: np.ndarray, start: float) -> np.ndarray:
            before = np.roll(values[at], 1)
            before[bounds[:-1]] = start
            return before

        first, word = context(number, self.vocabulary), number[at]
        known = np.flatnonzero((first >= 0) & (word >= 0))
        pairs, place = np.unique((first[known] << 32) | word[known], return_inverse=True)
        seen = np.zeros(len(word))
        seen[known] = self.pair_counts(pairs)[place]
        total = context(count, self.texts)
        left = context(rest, self.left_over(np.array([self.vocabulary]))[0] if self.texts else 0)
        chance = lower[at]
        chance = np.where(total > 0, (np.maximum(seen - self.discounts[np.minimum(seen, 3).astype(np.int64)], 0)
                                      + left * chance) / np.maximum(total, 1), chance)
        base = np.log10((count[at] + 1) / (self.tokens + self.vocabulary + 1))
        return [np.diff(bounds), *(np.add.reduceat(x, bounds[:-1]) for x in (
            (count[at] > 0).astype(np.int64), base, np.log10(chance)))]


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and where each text begins."""
    words, bounds = word_hashes(texts)
    text = np.arange(len(texts))
    hashes = np.full(len(words) + len(texts), _END)
    hashes[np.arange(len(words)) + np.repeat(text, np.diff(bounds))] = words
    return hashes, bounds + np.arange(len(texts) + 1)


def _discounts(seen: np.ndarray) -> np.ndarray:
    """Discounts of counts 0, 1, 2, and 3 or more, from how many counts are 1, 2, 3 and 4.

    Too few texts for the estimate get a half for each step. No discount is 0, so
    that words never seen after a context keep a chance.
    """
    if (seen == 0).any():
        return np.array([0, 0.5, 1, 1.5])
    steps = np.arange(1, 4)
    share = seen[0] / (seen[0] + 2 * seen[1])
    return np.append(0, np.clip(steps - (steps + 1) * share * seen[1:] / seen[:-1], 0.05, steps))


def _seen(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def _blocks(keys: np.ndarray, counts: np.ndarray, part: np.ndarray) -> Iterator[dict]:
    """Ascending keys as one packed row for each part."""
    for own in np.split(np.arange(len(keys)), np.flatnonzero(part[1:] != part[:-1]) + 1):
        if len(own):
            # Small differences of high halves and separate low halves compress well.
            high, low = keys[own] >> 32, keys[own] & 0xFFFFFFFF
            yield {"part": int(part[own[0]]), "block": packed(
                np.diff(high, prepend=high.dtype.type(0)).astype(np.uint32), low.astype(np.uint32),
                counts[own])}


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All blocks of one part: ascending 64-bit keys and their counts."""
    parts = []
    for value in table["block"]:
        high, low, counts = unpacked(value)
        parts.append(((np.cumsum(high, dtype=np.uint64) << np.uint64(32)) | low, counts))
    return summed(parts)


_BLOCK = pa.schema([("part", pa.int32()), ("block", pa.binary())])
_PART = "part int, files array<string>, sizes array<long>, target int, block binary"
_PART_SCHEMA = pa.schema([("part", pa.int32()), ("files", pa.list_(pa.string())), ("sizes", pa.list_(pa.int64())),
                          ("target", pa.int32()), ("block", pa.binary())])


def _tally(texts: DataFrame, keys: Callable[[pa.Array], np.ndarray],
           part: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Rows (part, block) with the counts of the keys of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = (keys(b.column(0)[low:high]) for b in batches for low, high in slices(b.column(0)))
        for found, counts in tallied(some):
            for row in _blocks(found, counts, part(found)):
                yield pa.RecordBatch.from_pylist([row], _BLOCK)

    return texts.mapInArrow(count, "part int, block binary")


def train(docs: DataFrame, text: str) -> BigramModel:
    """Count all texts of a table; null texts count as empty. At most 2**32 different words."""
    spark = docs.sparkSession
    texts, folder = docs.select(text), shared_dir(spark, "bigram-model")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def store_words(table: pa.Table) -> pa.Table:
        keys, counts = _merged(table)
        ends = int(counts[0]) if len(keys) and keys[0] == _END else 0
        return pa.Table.from_pylist([{
            "part": table["part"][0].as_py(), "files": [stored(folder, keys), stored(folder, counts)],
            "sizes": [len(keys), int(counts.sum()), ends]}], _PART_SCHEMA)

    first_hash = np.array([(i << 64) // n for i in range(n)], np.uint64)
    found = {r.part: r for r in _tally(
        texts, lambda x: tokens(x)[0], lambda keys: np.searchsorted(first_hash, keys, "right") - 1
    ).groupBy("part").applyInArrow(store_words, _PART).collect()}
    parts = sorted(found)
    sizes = np.array([found[p].sizes for p in parts], np.int64).reshape(-1, 3)
    words = Ranges(first_hash[parts], [found[p].files for p in parts])
    size, total, ends = (int(x) for x in sizes.sum(axis=0))
    numbers = np.cumsum(sizes[:, 0]) - sizes[:, 0]
    model = BigramModel(words, numbers, None, None, total, size, ends, None, None, 0, 1.0)
    if not total:
        none = Ranges(np.zeros(0, np.int64), [])
        return BigramModel(words, numbers, none, none, 0, 0, 0, _discounts(np.zeros(4)), _discounts(np.zeros(4)), 0, 1.0)

    first_number = np.unique(np.arange(n) * (size + 1) // n)
    limits = np.append(first_number, size + 1)

    def pairs(some: pa.Array) -> np.ndarray:
        hashes, bounds = tokens(some)
        distinct, at = np.unique(hashes, return_inverse=True)
        number = model.find(distinct)[0][at]
        before = np.roll(number, 1)
        before[bounds[:-1]] = size
        return (before << 32) | number

    def store_pairs(table: pa.Table) -> pa.Table:
        keys, counts = _merged(table)
        part, keys = table["part"][0].as_py(), keys.astype(np.int64)
        context = (keys >> 32) - limits[part]
        width = int(limits[part + 1] - limits[part])
        seen = np.stack([np.bincount(context[kind], minlength=width) for kind in (
            counts == 1, counts == 2, counts > 2)], axis=1).astype("<u4")
        rows = [{"part": part, "sizes": [len(keys), *_seen(counts)], "files": [
            stored(folder, keys), stored(folder, counts.astype("<f4")), stored(folder, seen)]}]
        word, before = np.unique(keys & 0xFFFFFFFF, return_counts=True)
        rows += [{"target": row["part"], "block": row["block"]} for row in _blocks(
            word, before, np.searchsorted(first_number, word, "right") - 1)]
        return pa.Table.from_pylist(rows, _PART_SCHEMA)

    stage = materialize(_tally(
        texts, pairs, lambda keys: np.searchsorted(first_number, keys >> 32, "right") - 1
    ).groupBy("part").applyInArrow(store_pairs, _PART), "bigram-parts")

    def store_follows(table: pa.Table) -> pa.Table:
        word, before = _merged(table)
        part = table["part"][0].as_py()
        values = np.zeros(int(limits[part + 1] - limits[part]), np.int64)
        values[word.astype(np.int64) - limits[part]] = before
        return pa.Table.from_pylist([{"part": part, "files": [stored(folder, values)], "sizes": [
            *_seen(values), int((values > 2).sum())]}], _PART_SCHEMA)

    def ranges(rows: list) -> tuple[Ranges, np.ndarray]:
        rows = sorted(rows, key=lambda r: r.part)
        return (Ranges(first_number[[r.part for r in rows]], [r.files for r in rows]),
                np.sum([r.sizes for r in rows], axis=0))

    pair_parts, (distinct, *seen) = ranges(stage.where("files is not null").drop("block").collect())
    follows, (*before, many) = ranges(stage.where("files is null").select(
        F.col("target").alias("part"), "block").groupBy("part").applyInArrow(store_follows, _PART).collect())
    lower = _discounts(np.array(before))
    rest = float(lower[1:] @ [before[0], before[1], many]) / int(distinct)
    return BigramModel(words, numbers, pair_parts, follows, total, size, ends,
                       _discounts(np.array(seen)), lower, int(distinct), rest)


def log_probability(text: Column | str, model: BigramModel) -> Column:
    """``SCORES`` of a text column, null as empty.

    ``score`` is the text's log10 probability under the model, ``base_score`` under
    single words with one added to each count; ``-score / n_tokens`` is the log10
    perplexity.
    """
    names = ("n_tokens", "n_known", "base_score", "score")

    @F.arrow_udf(SCORES)
    def scores(texts: pa.Array) -> pa.Array:
        parts = [model.score(texts[low:high]) for low, high in slices(texts)]
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0)] * 4
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return scores(F.col(text) if isinstance(text, str) else text)

"""Documents that resemble a target collection, chosen by importance resampling.

Words and word pairs are hashed into buckets. Two generative models, one of the
target and one of all raw text, give each bucket a probability. A text's weight is
the mean log ratio of the two over its words and pairs. Times ``PASSAGE`` this is the
expected log importance of a passage of so many words and pairs, so a long text
doesn't count for more than a short one. Adding standard Gumbel noise to it and taking
the top k draws k documents without replacement, each time in proportion to the
importance of such a passage.

A few toxic words hardly move the mean of a long text. So a second ratio compares
toxic with clean labelled texts, and a text's most toxic word alone decides whether
it is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelvec.llm.words import mix, slices, text_buffer, word_hashes
from reelvec.llm.workers import release
from reelvec.session import materialize

BUCKETS = 1 << 18
TOXIC_BUCKETS = 1 << 20  # more, as one clean word in its bucket can hide a toxic one
PASSAGE = 20  # words and pairs of the passages by whose importance texts are drawn
_ROWS = 1 << 16  # of counts in a batch
# ASCII bytes other than letters and digits become spaces.
_PLAIN = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def buckets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words, then of the pairs, of all texts, and the text of each."""
    words, bounds = word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pairs = np.flatnonzero(text[1:] == text[:-1])
    hashes = np.concatenate([words, mix(words[pairs] * np.uint64(3) + words[pairs + 1])])
    return (hashes % np.uint64(size)).astype(np.int64), np.concatenate([text, text[pairs]])


def plain_buckets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words without punctuation, each once a text, and the text of each.

    Pairs are left out: most are rare, so many look toxic by chance.
    """
    data, offsets = text_buffer(texts)
    words, bounds = word_hashes(pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(_PLAIN[data])))
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    once = np.unique(text_of * size + (words % np.uint64(size)).astype(np.int64))
    return once % size, once // size


def _bucket_counts(docs: DataFrame, text: str, target: Column, size: int, cut: Callable) -> np.ndarray | None:
    """Count of each bucket over all texts, and over those where ``target`` is true.

    Each task sends on the buckets that occur in its texts. Spark adds them up, and the
    driver gets one row a bucket at most, whatever the number of texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        total = np.zeros((2, size), np.int64)
        for batch in batches:
            for low, high in slices(batch.column(0)):
                at, text_of = cut(batch.column(0)[low:high], size)
                chosen = batch.column(1)[low:high].to_numpy(zero_copy_only=False)[text_of]
                for counts, found in zip(total, (at, at[chosen])):
                    np.add.at(counts, found, 1)
        occurring = np.flatnonzero(total[0])
        for some in np.array_split(occurring, len(occurring) // _ROWS + 1):
            yield pa.record_batch([some.astype(np.int32), *total[:, some]], ["bucket", "both", "found"])

    rows = docs.select(text, F.coalesce(target, F.lit(False)).alias("target")).mapInArrow(
        count, "bucket int, both long, found long")
    sums = rows.groupBy("bucket").agg(F.sum("both"), F.sum("found")).toArrow()
    if not sums.num_rows:
        return None
    total = np.zeros((2, size), np.int64)
    total[:, sums["bucket"]] = sums.column(1), sums.column(2)
    return total


def log_ratios(docs: DataFrame, text: str, target: Column, size: int = BUCKETS) -> np.ndarray:
    """Log ratio of target to raw probability of each bucket, over all texts.

    Rows where ``target`` is true are the target collection.
    """
    counts = _bucket_counts(docs, text, target, size, buckets)
    if counts is None:
        return np.zeros(size)
    raw, chosen = counts + 0.5
    return np.log(chosen / chosen.sum()) - np.log(raw / raw.sum())


def toxic_ratios(docs: DataFrame, text: str, toxic: Column, size: int = TOXIC_BUCKETS) -> np.ndarray:
    """Log ratio of the share of toxic to that of clean texts with each bucket; 0 if it tells nothing."""
    counts = _bucket_counts(docs, text, toxic, size, plain_buckets)
    if counts is None or not 0 < counts[1].sum() < counts[0].sum():
        return np.zeros(size)
    (both, found), share = counts, counts[1].sum() / counts[0].sum()
    return np.log((found + share) / share) - np.log((both - found + 1 - share) / (1 - share))


def importance(text: Column | str, ratios: np.ndarray) -> Column:
    """Weight of each text: its mean log ratio; null for a text without words."""
    shared = ratios.astype(np.float32)

    @F.arrow_udf("double")
    def weights(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for low, high in slices(texts):
            at, text_of = buckets(texts[low:high], len(shared))
            sizes = np.bincount(text_of, minlength=high - low)
            with np.errstate(invalid="ignore"):
                found.append(np.bincount(text_of, shared[at], minlength=high - low) / sizes)
        found = np.concatenate(found)
        return pa.array(found, mask=np.isnan(found))

    return weights(F.col(text) if isinstance(text, str) else text)


def toxicity(text: Column | str, ratios: np.ndarray) -> Column:
    """The largest of a text's toxic ratios, at least 0."""
    shared = ratios.astype(np.float32)

    @F.arrow_udf("double")
    def strongest(texts: pa.Array) -> pa.Array:
        found = np.zeros(len(texts))
        for low, high in slices(texts):
            at, text_of = plain_buckets(texts[low:high], len(shared))
            np.maximum.at(found[low:high], text_of, shared[at])
        return pa.array(found)

    return strongest(F.col(text) if isinstance(text, str) else text)


def gumbel(key: Column | str, seed: int = 0) -> Column:
    """Standard Gumbel noise that depends only on the key, so repeated tasks draw the same."""
    share = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + 0.5) / 2.0**53
    return -F.log(-F.log(share))


def top_k_cutoff(scores: DataFrame, score: str, k: int) -> int:
    """The k-th largest of a column of integers, exactly; rows tied with it are in the top too.

    Each round counts the rows in 4,096 equal ranges and goes on in the one that
    holds the k-th, so nothing is sorted and the driver sees few numbers.
    """
    low, high, rows = scores.agg(F.min(score), F.max(score), F.count(score)).first()
    if k <= 0 or not rows:
        return (high or 0) + 1
    k = min(k, rows)
    while low < high:
        width = -(-(high - low + 1) // 4096)
        counts = dict(scores.where(F.col(score).between(low, high)).groupBy(
            F.floor((F.col(score) - low) / width)).count().collect())
        for part in sorted(counts, reverse=True):
            if counts[part] >= k:
                break
            k -= counts[part]
        low, high = low + part * width, min(high, low + (part + 1) * width - 1)
    return low


@dataclass(frozen=True)
class Resampling:
    """A fitted choice of documents."""
    ratios: np.ndarray
    passage: int
    cutoff: int
    toxic: np.ndarray
    most_toxic: float

    def score(self, key: Column | str, weight: Column) -> Column:
        """Log importance of a passage with noise, in billionths, so that it can be counted in ranges."""
        return F.round((weight * self.passage + gumbel(key)) * 1e9).cast("long")

    def clean(self, toxicity: Column) -> Column:
        return toxicity <= self.most_toxic

    def chosen(self, key: Column | str, weight: Column, toxicity: Column) -> Column:
        return F.coalesce((self.score(key, weight) >= self.cutoff) & self.clean(toxicity), F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str, text: str, most_labels: int = 20_000,
                keep: float = 0.998, passage: int = PASSAGE, keep_clean: float = 0.99) -> tuple[Resampling, DataFrame]:
    """Fit the choice of good documents; also returns each row's ``key``, ``weight`` and ``toxicity``.

    ``labels`` has ``key``, ``quality`` and ``toxic`` (0 or 1). Good documents have
    quality and aren't toxic; contradicting labels count as bad. Of at most
    ``most_labels`` labelled documents, drawn by the hash of their key, one half
    is the target. The other half tells how many documents look like the target:
    as many as weigh no less than all but ``1 - keep`` of its good ones. That
    number is drawn. Without such documents, every text with words is chosen.

    Toxic and clean documents of the first half tell which words are toxic. Texts
    with a more toxic word than all but ``1 - keep_clean`` of the other half's clean
    documents aren't drawn.
    """
    good = (F.min("quality") == 1) & (F.max("toxic") == 0)
    order = F.xxhash64(key)
    sample = labels.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.coalesce(good, F.lit(False)).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    sample = sample.orderBy(order).limit(most_labels).select(
        F.col(key).alias("id"), "good", "toxic", (F.pmod(order, F.lit(2)) == 0).alias("fitted"))
    marked = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id", "left")
    ratios = log_ratios(marked, "text", F.col("fitted") & F.col("good"))
    toxic = toxic_ratios(marked.where("fitted and toxic is not null"), "text", F.col("toxic"))
    weights = materialize(marked.select("id", "good", "toxic", "fitted", importance("text", ratios).alias("weight"),
                                        toxicity("text", toxic).alias("toxicity")), "weights")
    floor, most = weights.where("not fitted").agg(
        F.percentile(F.when(F.col("good"), F.col("weight")), 1 - keep),
        F.percentile(F.when(~F.col("toxic"), F.col("toxicity")), keep_clean)).first()
    draw = Resampling(ratios, passage, 0, toxic, float("inf") if most is None else most)
    clean = weights.where(draw.clean(F.col("toxicity")))
    enough = F.col("weight") >= (float("-inf") if floor is None else floor)
    cutoff = top_k_cutoff(clean.select(draw.score("id", F.col("weight")).alias("score")), "score",
                          clean.where(enough).count())
    return replace(draw, cutoff=cutoff), weights.select(F.col("id").alias(key), "weight", "toxicity")

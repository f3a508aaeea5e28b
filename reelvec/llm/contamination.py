"""Benchmark passages in a corpus, found with one automaton in one scan of each text.

Texts and items are brought to words of ASCII digits, lower-cased letters and
all characters beyond ASCII. Every run of ``window`` words of an item, or a whole
shorter item, is a pattern. All patterns are in one Aho-Corasick automaton, so a
text is read once, however many items there are.
"""

from __future__ import annotations

import re
from collections import defaultdict

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelvec.llm.workers import kept

WINDOW = 13
MATCHES = "struct<n_words:long,n_hit:long,items:array<string>,spans:array<struct<start:int,end:int>>>"

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_LETTERS).split()


def _line(words: list[bytes]) -> str:
    """Words between single spaces, one character a byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


class Automaton:
    """Finds which items' windows occur in a text, and the words that they cover."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        found: dict[str, tuple[int, set[str]]] = defaultdict(lambda: (0, set()))
        for item, text in items:
            words = normal_words(text)
            for at in range(max(1, len(words) - window + 1) if words else 0):
                part = words[at:at + window]
                name = _line(part)
                found[name] = (len(part), found[name][1] | ({item} if item is not None else set()))
        self.search = ahocorasick.Automaton()
        for name, value in found.items():
            self.search.add_word(name, value)
        self.search.make_automaton()
        self.empty = not found

    def scan(self, line: str) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges (end exclusive) of all occurrences, and their items."""
        ranges, items, at, word = [], set(), 0, -1
        for end, (length, names) in () if self.empty else self.search.iter(line):
            word += line.count(" ", at, end + 1)  # spaces before the end, less one: words so far
            at = end + 1
            ranges.append((word - length, word))
            items |= names
        return ranges, items


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    joined: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def load_items(items: DataFrame, key: str, text: str, most_mb: int = 16) -> list[Broadcast]:
    """The items for all executors, in blocks of about ``most_mb`` MB of text.

    A benchmark fits in one block. Of a larger table, the driver and the executors
    hold one block's automaton at a time, and texts are scanned once for each.
    """
    items = items.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // (most_mb << 20)
    place = F.pmod(F.xxhash64("key", "text"), F.lit(blocks))
    context = items.sparkSession.sparkContext
    return [context.broadcast([tuple(r) for r in items.where(place == n).collect()]) for n in range(blocks)]


def _automaton(items: list, window: int) -> Automaton:
    """The automaton of a block; a Python worker keeps the last one."""
    return kept(("items", window), items, lambda block: Automaton(block, window))


def benchmark_matches(text: Column | str, items: list[Broadcast], window: int = WINDOW) -> Column:
    """What of a text column occurs in the items, as ``MATCHES``.

    ``n_words`` and ``n_hit`` count the text's words and those inside any
    occurrence, ``items`` lists the keys of the items in ascending order, and
    ``spans`` has the hit passages as code points of the original text, ends
    exclusive. A null text has no words; an item without a key hits, but isn't listed.
    """
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                      ("spans", pa.list_(span))])

    @F.arrow_udf(MATCHES)
    def matches(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        lines = [_line(normal_words(t)) for t in texts]
        ranges: list[list[tuple[int, int]]] = [[] for _ in texts]
        names: list[set[str]] = [set() for _ in texts]
        for block in items:
            automaton = _automaton(block.value, window)
            for n, line in enumerate(lines):
                found, keys = automaton.scan(line)
                ranges[n] += found
                names[n] |= keys
        rows = []
        for text, line, found, keys in zip(texts, lines, ranges, names):
            found = _joined(found)
            words = [m.span() for m in _WORD.finditer(text)] if found else []
            rows.append({"n_words": max(0, line.count(" ") - 1), "n_hit": sum(b - a for a, b in found), "items": sorted(keys),
                         "spans": [{"start": words[a][0], "end": words[b - 1][1]} for a, b in found]})
        return pa.array(rows, kind)

    return matches(F.col(text) if isinstance(text, str) else text)


def is_contaminated(matches: Column) -> Column:
    """At least one word in twenty lies in a benchmark passage."""
    return (matches["n_hit"] > 0) & (20 * matches["n_hit"] >= matches["n_words"])

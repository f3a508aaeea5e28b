"""Token counts of greedy longest-match tokenizers, without building the tokens.

The vocabulary is a trie. Where a word leaves the trie, the automaton must drop
the longest tokens so far and go on in what remains. Both are known beforehand
for each node: how many tokens are popped, and the node of the remainder. So
each byte of a word is read once, and only a counter changes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelvec.llm.bpe import byte_tokens
from reelvec.llm.workers import kept

# A word or a punctuation mark with the space before it; any other byte alone.
_WORDS = re.compile(rb" ?(?:[0-9A-Za-z\x80-\xff]+|[!-/:-@\[-`{-~])|.", re.DOTALL)


class LongestMatch:
    """Counts the tokens that greedy longest match cuts a word into."""

    def __init__(self, vocabulary: Iterable[bytes], remembered: int = 300_000):
        self.next: list[dict[int, int]] = [{}]
        whole = [False]
        for token in vocabulary:
            node = 0
            for byte in token:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][byte]
            whole[node] = bool(token)
        self.failure = [-1] * len(self.next)  # where what remains after popping leads; -1: no tokens fit
        self.popped = [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in self.next[parent].items():
                    below.append(node)
                    if whole[node]:
                        self.failure[node], self.popped[node] = 0, 1
                        continue
                    at, popped = self.failure[parent], self.popped[parent]
                    while at >= 0 and byte not in self.next[at]:
                        popped += self.popped[at]
                        at = self.failure[at]
                    if at >= 0:
                        self.failure[node], self.popped[node] = self.next[at][byte], popped
            level = below
        self.known: dict[bytes, int] = {}
        self.remembered = remembered

    def count(self, word: bytes) -> int:
        """Tokens of a word; one, standing for the unknown, if tokens can't cover it."""
        node = count = 0
        for byte in word:
            while byte not in self.next[node]:
                count += self.popped[node]
                node = self.failure[node]
                if node < 0:
                    return 1
            node = self.next[node][byte]
        while node > 0:
            count += self.popped[node]
            node = self.failure[node]
        return count if node == 0 else 1

    def counts(self, text: str) -> tuple[int, int]:
        """Words and tokens of a text; short words are remembered, in bounded memory."""
        total, known = 0, self.known
        words = _WORDS.findall(text.encode())
        for word in words:
            found = known.get(word)
            if found is None:
                found = self.count(word)
                if len(word) < 64:
                    if len(known) >= self.remembered:
                        known.clear()
                    known[word] = found
            total += found
        return len(words), total


def _counter(source: Broadcast) -> LongestMatch:
    """One automaton for each Python worker, kept between its tasks."""
    return kept("longest match", source.value, lambda text: LongestMatch(byte_tokens(text).values()))


def piece_counts(text: Column | str, vocabulary: Broadcast) -> Column:
    """``struct<n_words, n_pieces>`` of a text column under a byte-level vocabulary file.

    Null and empty texts have no words.
    """
    kind = pa.struct([("n_words", pa.int64()), ("n_pieces", pa.int64())])

    @F.arrow_udf("struct<n_words:long,n_pieces:long>")
    def counts(texts: pa.Array) -> pa.Array:
        counter = _counter(vocabulary)
        rows = [counter.counts(t or "") for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(2)],
                                          fields=list(kind))

    return counts(F.col(text) if isinstance(text, str) else text)

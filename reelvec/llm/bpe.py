"""Byte-level BPE as a stream: tokens leave as soon as no later text can change them.

A merge list bounds how far ahead an encoder must look. Suppose two texts share
a beginning and differ after it. Their tokens can differ before that point only
through a chain of merges of rising rank, each taking up the token to its left
because of what an earlier one did on its right. ``lookahead`` finds the longest
such chain. A token that ends further than this from the end of the text so far
is final, so a piece of any length is encoded with a buffer of constant size.
"""

from __future__ import annotations

import codecs
import json
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelvec.llm.workers import kept

# Where byte-level tokenizers part a text before merging.
PIECES = regex.compile(
    r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_WORD_END = regex.compile(r"(?<=\S)\s")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def byte_tokens(text: str) -> dict[int, bytes]:
    """Tokens by id of the JSON file of a byte-level tokenizer, special ones left out."""
    spec, letters = json.loads(text), _byte_letters()
    special = {t["content"] for t in spec.get("added_tokens") or []}
    return {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items() if t not in special}


class MergeList:
    """Byte tokens by id, and the merges in order of rank as (left id, right id, new id)."""

    def __init__(self, tokens: dict[int, bytes], merges: Iterable[tuple[int, int, int]],
                 special: dict[str, int] | None = None):
        self.tokens = tokens
        self.merges = list(merges)
        self.special = special or {}
        self.rank = {(a, b): i for i, (a, b, _) in enumerate(self.merges)}
        self.joined = [c for _, _, c in self.merges]
        self.byte_id = {t[0]: i for i, t in tokens.items() if len(t) == 1}
        self.lookahead = self._lookahead()

    @classmethod
    def from_json(cls, text: str) -> MergeList:
        """Read the JSON file of a byte-level BPE tokenizer."""
        spec = json.loads(text)
        vocab = spec["model"]["vocab"]
        pairs = [p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]]
        special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        return cls(byte_tokens(text) | {i: t.encode() for t, i in special.items()},
                   [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], special)

    def _lookahead(self) -> int:
        """Most bytes before a change in the text whose tokens can still depend on it.

        A merge (a, b) depends on what follows if b, or the token that b grew
        from, could have merged to its right instead. The reach of that earlier
        merge then extends to the left by the length of a.
        """
        reach: dict[int, int] = {}  # by the left token of a merge, over the merges so far
        grew_from = {c: a for a, _, c in reversed(self.merges)}
        for a, b, _ in self.merges:
            most, begin = 0, b
            while begin is not None:
                most, begin = max(most, reach.get(begin, 0)), grew_from.get(begin)
            reach[a] = max(reach.get(a, 0), len(self.tokens[a]) + most)
        return max([*reach.values(), *map(len, self.tokens.values())])

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Tokens of one short piece: the merge of least rank first, leftmost of equals."""
        ids, rank, joined, none = [*map(self.byte_id.__getitem__, piece)], self.rank.get, self.joined, len(self.joined)
        ranks = [*map(rank, zip(ids, ids[1:]), repeat(none)), none]  # of the pair that begins at each token
        while (best := min(ranks)) < none:
            at = ranks.index(best)
            new = ids[at] = joined[best]
            del ids[at + 1], ranks[at + 1]
            ranks[at] = rank((new, ids[at + 1]), none) if at + 1 < len(ids) else none
            if at:
                ranks[at - 1] = rank((ids[at - 1], new), none)
        return tuple(ids)


class Transducer:
    """Encodes one text after another with a bounded memory of short pieces."""

    def __init__(self, merges: MergeList, remembered: int = 150_000):
        self.merges, self.remembered = merges, remembered
        self.known: dict[str, tuple[int, ...]] = {}
        self.window = 2 * merges.lookahead
        names = "|".join(regex.escape(t) for t in sorted(merges.special, key=len, reverse=True))
        self.special = regex.compile(f"({names})") if names else None

    def stable(self, chunks: Iterable[bytes]) -> Iterator[tuple[int, ...]]:
        """Tokens of one piece that arrives in chunks, each token once it is final."""
        held = b""
        for chunk in chunks:
            held += chunk
            if len(held) < self.window:
                continue
            ids, end = self.merges.merge(held), 0
            for n, i in enumerate(ids):
                if end + len(self.merges.tokens[i]) > len(held) - self.merges.lookahead:
                    break
                end += len(self.merges.tokens[i])
            else:
                n = len(ids)
            yield ids[:n]
            held = held[end:]
        yield self.merges.merge(held)

    def _piece(self, piece: str) -> tuple[int, ...]:
        if len(piece) > self.merges.lookahead:
            data, step = piece.encode(), self.merges.lookahead
            return tuple(chain.from_iterable(self.stable(data[i:i + step] for i in range(0, len(data), step))))
        if len(self.known) >= self.remembered:
            self.known.clear()
        return self.known.setdefault(piece, self.merges.merge(piece.encode()))

    def _ordinary(self, text: str, chunk: int) -> Iterator[list[int]]:
        at = 0
        while at < len(text):
            # White space after another character always begins a piece.
            cut = _WORD_END.search(text, at + chunk)
            end = cut.start() if cut else len(text)
            known, ids = self.known, []
            for piece in PIECES.findall(text[at:end] if end - at < len(text) else text):
                ids += known.get(piece) or self._piece(piece)
            yield ids
            at = end

    def encode(self, text: str, chunk: int = 1 << 16) -> Iterator[list[int]]:
        """Token ids of a text in lists that follow each other, about ``chunk`` characters each."""
        if self.special is None or not self.special.search(text):
            yield from self._ordinary(text, chunk)
            return
        for part in self.special.split(text):
            if part in self.merges.special:
                yield [self.merges.special[part]]
            elif part:
                yield from self._ordinary(part, chunk)

    def decode(self, ids: Iterable[list[int]]) -> Iterator[str]:
        """Text of token lists that follow each other.

        A character may begin in one token and end in a later one: its bytes wait
        in the decoder's state. Bytes that form no character become U+FFFD.
        """
        state = codecs.getincrementaldecoder("utf-8")("replace")
        token = self.merges.tokens.__getitem__
        for some in ids:
            yield state.decode(b"".join(map(token, some)))
        yield state.decode(b"", True)


def load_merges(spark: SparkSession, path: str) -> Broadcast:
    """The merge list of a tokenizer file, for all executors; they need not see the file."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def _transducer(source: Broadcast) -> Transducer:
    """One transducer for each Python worker, kept between its tasks."""
    return kept("transducer", source.value, lambda text: Transducer(MergeList.from_json(text)))


def encode_text(text: Column | str, merges: Broadcast) -> Column:
    """Token ids of a text column and whether they decode to the same text.

    ``struct<ids:array<int>,lossless:boolean>``; null and empty texts have no ids.
    """
    @F.arrow_udf("struct<ids:array<int>,lossless:boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        # One growing buffer of ids: as Python numbers, those of a whole batch would fill the memory.
        coder, ids, ends, lossless = _transducer(merges), array("i"), [0], []
        for text in texts:
            text = text.as_py() or ""
            ids.extend(chain.from_iterable(coder.encode(text)))
            lossless.append("".join(coder.decode([ids[ends[-1]:]])) == text)
            ends.append(len(ids))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
        return pa.StructArray.from_arrays([lists, pa.array(lossless, pa.bool_())], ["ids", "lossless"])

    return encode(F.col(text) if isinstance(text, str) else text)


def decode_ids(ids: Column | str, merges: Broadcast) -> Column:
    """The text of a column of token ids; null has an empty text."""
    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        coder = _transducer(merges)
        return pa.array(["".join(coder.decode([r.as_py() or []])) for r in rows], pa.string())

    return decode(F.col(ids) if isinstance(ids, str) else ids)


def round_trip_digests(text: Column | str, merges: Broadcast) -> Column:
    """Encode a text column, decode it again, and return digests of both.

    ``struct<n_tokens, ids_sha256, decoded_sha256>``: ids are digested as decimals
    joined by commas, text as UTF-8. Neither ids nor decoded text are held whole.
    """
    from hashlib import sha256

    kind = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    @F.arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digests(texts: pa.Array) -> pa.Array:
        coder, rows = _transducer(merges), []
        names = {i: str(i) for i in coder.merges.tokens}.__getitem__
        for text in texts.to_pylist():
            count, listed, decoded = 0, sha256(), sha256()

            def passing() -> Iterator[list[int]]:
                nonlocal count
                for ids in coder.encode(text or ""):
                    if ids:
                        listed.update(("," * bool(count) + ",".join(map(names, ids))).encode())
                        count += len(ids)
                        yield ids

            for part in coder.decode(passing()):
                decoded.update(part.encode())
            rows.append((count, listed.hexdigest(), decoded.hexdigest()))
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], kind[i].type) for i in range(3)], fields=list(kind))

    return digests(F.col(text) if isinstance(text, str) else text)

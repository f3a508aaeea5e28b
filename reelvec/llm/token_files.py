"""Token ids of a corpus in files of fixed-width integers, for training jobs to map or read in part.

A file holds the ids of consecutive documents end to end, each in the fewest bits
that the vocabulary needs. ``BLOCK`` ids make a block, which fills whole bytes at any
width. Behind the blocks lie the documents' keys, the position after each document's
last id, the offset of each block, and the sizes needed to find all this from the end
of the file. So any document is read from the blocks it touches, without the rest.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelvec.llm.arrays import new_file, place
from reelvec.llm.words import slices, text_buffer
from reelvec.llm.workers import kept
from reelvec.session import materialize, shared_dir

BLOCK = 1 << 13
_TAIL = struct.Struct("<QQQ8s")  # documents, ids, bits of an id, name of the format
_NAME = b"tokbits1"
_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
_VISIBLE = np.isin(np.arange(256), range(33, 127))


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Each id in ``bits`` bits, highest first."""
    spread = np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)
    return np.packbits(spread[:, 32 - bits:]).tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    spread = np.zeros((count, 32), np.uint8)
    spread[:, 32 - bits:] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    return np.packbits(spread, axis=1).view(">u4")[:, 0].astype(np.uint32)


class TokenWriter:
    """Writes documents one after another, holding less than a block of ids."""

    def __init__(self, out, vocabulary: int):
        self.out, self.bits = out, max(1, (vocabulary - 1).bit_length())
        self.held, self.ids = np.zeros(0, np.uint32), 0
        self.keys, self.ends, self.offsets = [], [], [0]

    def add(self, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Documents with their keys, their numbers of ids, and their ids end to end."""
        if len(ids) and int(ids.max()) >> self.bits:
            raise ValueError(f"id {ids.max()} needs more than {self.bits} bits")
        self.keys.append(keys.astype("<i8"))
        self.ends.append((self.ids + np.cumsum(sizes)).astype("<u8"))
        self.ids += len(ids)
        self.held = np.concatenate([self.held, ids])
        whole = len(self.held) - len(self.held) % BLOCK
        for at in range(0, whole, BLOCK):
            self._block(self.held[at:at + BLOCK])
        self.held = self.held[whole:]

    def _block(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self.out.write(data)
        self.offsets.append(self.offsets[-1] + len(data))

    def close(self) -> None:
        if len(self.held):
            self._block(self.held)
        for part in (*self.keys, *self.ends, np.array(self.offsets, "<u8")):
            self.out.write(part.tobytes())
        self.out.write(_TAIL.pack(sum(map(len, self.keys)), self.ids, self.bits, _NAME))


class TokenFile:
    """Reads documents of a file that can seek; only the blocks that they touch."""

    def __init__(self, source):
        self.source = source
        size = source.seek(0, os.SEEK_END)
        documents, self.ids, self.bits, name = _TAIL.unpack(self._bytes(size - _TAIL.size, _TAIL.size))
        if name != _NAME:
            raise ValueError("not a file of token ids")
        blocks = -(-self.ids // BLOCK) + 1
        at = size - _TAIL.size - 8 * (2 * documents + blocks)
        self.keys = np.frombuffer(self._bytes(at, 8 * documents), "<i8")
        self.ends = np.frombuffer(self._bytes(at + 8 * documents, 8 * documents), "<u8").astype(np.int64)
        self.offsets = np.frombuffer(self._bytes(at + 16 * documents, 8 * blocks), "<u8").astype(np.int64)

    def _bytes(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids at positions ``start`` to ``end`` of the file, end exclusive."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, -(-end // BLOCK)
        data = self._bytes(int(self.offsets[first]), int(self.offsets[last] - self.offsets[first]))
        ids = unpack(data, self.bits, min(last * BLOCK, self.ids) - first * BLOCK)
        return ids[start - first * BLOCK:end - first * BLOCK]

    def document(self, number: int) -> np.ndarray:
        return self.read(int(self.ends[number - 1]) if number else 0, int(self.ends[number]))

    def documents(self, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Keys, first positions (one more than there are keys) and ids of some documents after others.

        Each step holds about ``most`` ids, or one longer document.
        """
        starts, low = np.append(0, self.ends), 0
        while low < len(self.keys):
            high = max(low + 1, int(np.searchsorted(self.ends, starts[low] + most, "right")))
            yield self.keys[low:high], starts[low:high + 1], self.read(int(starts[low]), int(starts[high]))
            low = high


class WordEncoder:
    """Token ids of whole text columns from a byte-level tokenizer, each distinct word encoded once.

    White space after a visible ASCII character always begins a piece of its own, so
    texts are parted there. ``remembered`` words keep their ids between batches.
    """

    def __init__(self, tokenizer: str, remembered: int = 1_000_000):
        self.tokenizer, self.remembered = Tokenizer.from_str(tokenizer), remembered
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.vocabulary = self.tokenizer.get_vocab_size()
        special = self.tokenizer.get_added_tokens_decoder()
        # A letter of an ordinary token stands for one byte.
        self.bytes = np.array([len(special[i].content.encode()) if i in special else len(self.tokenizer.id_to_token(i))
                               for i in range(self.vocabulary)])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        # Words that begin with white space and end visibly can be encoded in one go.
        joined = [w for w in words if w[0] in " \t\n\v\f\r" and "!" <= w[-1] <= "~"]
        chosen = set(joined)
        single = [w for w in words if w not in chosen]
        ids = self._encoded(single)
        sizes = [np.array([len(i) for i in ids], np.int64)]
        for at in range(0, len(joined), 5000):
            some = joined[at:at + 5000]
            ids += self._encoded(["".join(some)])
            last = np.searchsorted(np.cumsum(self.bytes[ids[-1]]), np.cumsum([len(w.encode()) for w in some]))
            sizes.append(np.diff(last + 1, prepend=0))
        self.known.update(zip(single + joined, range(len(self.known), len(self.known) + len(words))))
        self.ids = [np.concatenate([*self.ids, *ids])]
        self.ends = [np.concatenate([*self.ends, self.ends[-1][-1] + np.cumsum(np.concatenate(sizes))])]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and all ids end to end; null is empty."""
        data, offsets = text_buffer(texts)
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = _SPACE[data[1:]] & _VISIBLE[data[:-1]]
        begins[offsets] = True
        cuts = np.flatnonzero(begins)
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) > self.remembered:
            self._forget()
        place = [*map(self.known.get, distinct)]
        if None in place:
            self._learn([w for w, known in zip(distinct, place) if known is None])
            place = [*map(self.known.get, distinct)]
        word = np.array(place, np.int64)[words.indices.to_numpy()]
        start, size = self.ends[0][word], self.ends[0][word + 1] - self.ends[0][word]
        end = np.append(0, np.cumsum(size))
        ids = self.ids[0][np.repeat(start - end[:-1], size) + np.arange(end[-1])]
        return np.diff(end[np.searchsorted(cuts, offsets)]), ids


def _encoder(source: Broadcast) -> WordEncoder:
    """One encoder for each Python worker, kept between its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
    return kept("words", source.value, WordEncoder)


@dataclass(frozen=True)
class TokenCorpus:
    """The files of a corpus: ``uri``, ``start`` (ids in all files before it), ``documents``, ``ids``."""
    files: DataFrame

    def read(self) -> DataFrame:
        """Each document's ``key``, ``start`` and ``ids`` as little-endian unsigned 32-bit integers."""
        schema = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for uri, start in zip(*(batch[name].to_pylist() for name in ("uri", "start"))):
                    system, path = place(uri)
                    with system.open_input_file(path) as source:
                        for keys, at, ids in TokenFile(source).documents():
                            data = pa.py_buffer(ids.astype("<u4"))
                            found = pa.BinaryArray.from_buffers(pa.binary(), len(keys), [
                                None, pa.py_buffer((4 * (at - at[0])).astype(np.int32)), data])
                            yield pa.record_batch([pa.array(keys), pa.array(start + at[:-1]), found], schema=schema)

        tasks = max(1, self.files.count())
        return self.files.select("uri", "start").repartition(tasks).mapInArrow(
            read, "key long, start long, ids binary")


def write_tokens(docs: DataFrame, key: str, text: str, tokenizer: Broadcast, end: int) -> TokenCorpus:
    """Encode a column of texts and write the ids to new files in the shared folder, in order of ``key``.

    ``key`` is a unique integer, ``tokenizer`` the JSON text of a byte-level tokenizer.
    ``end`` follows the ids of each document. A null or empty text has only this id. Rows
    without a key are left out; rows that share one stay together, in the order of their texts.

    Each task writes one file, under a name of its own: what a lost or repeated task
    leaves behind is never read, as the table of files names only those that were finished.
    """
    folder = shared_dir(docs.sparkSession, "tokens")
    schema = pa.schema([("part", pa.int32()), ("uri", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encoder, (uri, out) = _encoder(tokenizer), new_file(folder)
        with out:
            writer = TokenWriter(out, encoder.vocabulary)
            for batch in chain([first], batches):
                for low, high in slices(batch.column(1), 1 << 22):
                    sizes, ids = encoder.encode(batch.column(1)[low:high])
                    writer.add(batch.column(0)[low:high].to_numpy(), sizes + 1, np.insert(ids, np.cumsum(sizes), end))
            writer.close()
        yield pa.record_batch([[TaskContext.get().partitionId()], [uri], [sum(map(len, writer.keys))], [writer.ids]],
                              schema=schema)

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null")
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key", "text")
    files = materialize(ordered.mapInArrow(write, "part int, uri string, documents long, ids long"), "token-files")
    # One row for each file: few enough for one task to add up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return TokenCorpus(files.select("uri", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"),
                                    "documents", "ids"))

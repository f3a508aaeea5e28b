"""Lines that occur more than once in a corpus, exactly or with a few edits.

Of equal lines the first is kept, by document key and place. Of different lines
that are near each other, one goes if an earlier one is near it. How far apart near
lines may be grows with the shorter one: an edit of a character for every 20
characters, up to ``edits``, and in lines of many words edits of whole words, one
for every 20 words: twice ``edits``. Lines without letters, such as brackets
and rows of figures, and lines of a single character always stay.

To find near lines, each line is cut into one more segment than edits. A line within
that many edits has one of them unchanged, at most shifted a little. So every
line is indexed under its segments with its length, and looks up those parts of
itself that could be a segment of a line as long or a little shorter. Lines that
meet compare which character pairs or words they have, and the few that are left
their text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from copy import copy
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelvec.llm.arrays import Ranges, mapped, stored
from reelvec.llm.words import mix, prefix_hashes, slices
from reelvec.llm.workers import release
from reelvec.session import materialize, shared_dir

EDITS = 2
LEAST_PER_EDIT = 20  # code points of a near line for each edit
WORDS_PER_EDIT = 20  # words of a long line for each edited word


_ODD = np.uint64(0xFFFFFFFE)
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)


class Lines:
    """The lines with letters of some texts in one array of code points, with their hashes."""

    def __init__(self, texts: list[str | None], least: int = 2):
        joined = "\n".join(t or "" for t in texts)
        self.codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        ends = np.append(np.flatnonzero(self.codes == 10), len(self.codes))
        starts = np.append(0, ends[:-1] + 1)
        counts = np.array([(t or "").count("\n") + 1 for t in texts], np.int64)
        text = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        letter = np.append((self.codes > 127) | ((self.codes | 32) - 97 < 26), False)
        long = (ends - starts >= max(2, least)) & np.logical_or.reduceat(letter, starts)
        self.start, self.size = starts[long], (ends - starts)[long]
        self.text, self.place = text[long], place[long]
        self.part = prefix_hashes(self.codes)
        self.hash = mix(self.part(self.start, self.size) + self.size.astype(np.uint64))
        pairs = (self.codes[:-1] * np.uint32(0x9E3779B1) ^ self.codes[1:]) * np.uint32(0x85EBCA6B) >> np.uint32(26)
        self._describe(pairs, self.size - 1)  # an edit changes four pairs at most

    def _describe(self, kinds: np.ndarray, counts: np.ndarray) -> None:
        """Describe each line by which of 64 kinds occur an odd number of times from its start on."""
        odd = np.append(np.uint64(0), np.bitwise_xor.accumulate(_BITS[kinds]))
        self.odd = odd[self.start + counts] ^ odd[self.start]
        # Half of each in one integer names a line among those that may be near. Its last bit is free.
        folded = (self.odd ^ (self.odd >> np.uint64(32))) & _ODD
        self.name = ((self.hash >> np.uint64(32) << np.uint64(32)) | folded).view(np.int64)

    def in_words(self) -> Lines:
        """The same lines as sequences of words, which are what lies between single spaces."""
        found = copy(self)
        borders = np.flatnonzero((self.codes == 32) | (self.codes == 10))
        starts, ends = np.append(0, borders + 1), np.append(borders, len(self.codes))
        words = mix(self.part(starts, ends - starts))
        found.start = np.searchsorted(borders, self.start)
        found.size = np.searchsorted(borders, self.start + self.size) - found.start + 1
        found.part = prefix_hashes(words)
        found._describe(words & np.uint64(63), found.size)  # an edited word changes two at most
        return found

    def only(self, chosen: np.ndarray) -> Lines:
        found = copy(self)
        for name in ("start", "size", "text", "place", "hash", "odd", "name"):
            setattr(found, name, getattr(self, name)[chosen])
        return found

    def by_length(self, edits: int) -> list[tuple[Lines, np.ndarray]]:
        """Long lines in words, the others in code points, each with which of all lines they are."""
        words, least = self.in_words(), 2 * edits * WORDS_PER_EDIT
        long, short = words.size >= least, (words.size < least + edits) & (self.size >= LEAST_PER_EDIT)
        return [(words.only(long), np.flatnonzero(long)), (self.only(short), np.flatnonzero(short))]

    def by_edits(self, edits: int) -> Iterator[tuple[Lines, int]]:
        """The lines that may have near ones, by the edits allowed; with a few that others allow fewer for."""
        (long, _), (short, _) = self.by_length(edits)
        yield long, 2 * edits
        for allowed in range(1, edits + 1):
            most = (allowed + 1) * LEAST_PER_EDIT + allowed if allowed < edits else np.inf
            yield short.only((short.size >= allowed * LEAST_PER_EDIT) & (short.size < most)), allowed

    def keys(self, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Keys under which near lines meet, the lines that have them, and whether as their own segments."""
        parts = edits + 1
        for shorter in range(parts):
            size = self.size - shorter  # of the lines looked for
            base, longer = size // parts, size % parts
            for n in range(parts):
                length = base + (n >= parts - longer)
                begin = n * base + np.maximum(0, n - (parts - longer))
                # With more edits than these on one side of the segment, another segment is unchanged.
                for shift in range(max(-n, shorter - (edits - n)), min(n, shorter + (edits - n)) + 1):
                    at = begin + shift
                    lines = np.flatnonzero((at >= 0) & (at + length <= self.size))
                    found = self.part(self.start[lines] + at[lines], length[lines])
                    yield mix(found + mix((size[lines] * parts + n).astype(np.uint64))), lines, not shorter and not shift


def near(a: Sequence[str], b: Sequence[str], edits: int) -> bool:
    """Whether two texts or lists of words are at most so many insertions, deletions and replacements apart.

    Bits stand for the places of ``b`` around the current one of ``a``, in one
    integer for each number of edits so far.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    a, b = a[start:], b[start:]
    band = range(2 * edits + 1)
    inside = (1 << len(band)) - 1
    reached = [((1 << (e + 1)) - 1) << edits for e in range(edits + 1)]  # e places ahead by e insertions
    for i, letter in enumerate(a):
        same = sum(1 << d for d in band if 0 <= i + d - edits < len(b) and b[i + d - edits] == letter)
        before, reached = reached, []
        for e, state in enumerate(before):
            now = state & same
            if e:
                now |= before[e - 1] | before[e - 1] >> 1 | reached[-1] << 1
            reached.append(now & inside)
        if not reached[-1]:
            return False
    return bool(reached[-1] >> (len(b) - len(a) + edits) & 1)


def alike(a: str, b: str, edits: int) -> bool:
    """Whether two lines are as near as the shorter one allows."""
    if min(a.count(" "), b.count(" ")) + 1 >= 2 * edits * WORDS_PER_EDIT:
        return near(a.split(" "), b.split(" "), 2 * edits)
    allowed = min(edits, len(a) // LEAST_PER_EDIT, len(b) // LEAST_PER_EDIT)
    return allowed > 0 and near(a, b, allowed)


def _close(keys: np.ndarray, names: np.ndarray, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the rows with equal keys whose character pairs or words differ little; keys are sorted."""
    left, step = np.arange(len(keys)), 1
    while len(left):
        left = left[left + step < len(keys)]
        left = left[keys[left + step] == keys[left]]
        odd = (names[left] ^ names[left + step]).view(np.uint64) & _ODD
        close = left[np.bitwise_count(odd) <= 4 * edits]
        yield close, close + step
        step += 1


def _by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by key, in tables that end where a key ends."""
    held = None
    for batch in batches:
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if held.num_rows:
            keys = held["key"].to_numpy()
            end = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
            if end:
                yield held.slice(0, end)
                held = held.slice(end)
    if held is not None and held.num_rows:
        yield held


def _meeting(rows: pa.Table, edits: int) -> pa.RecordBatch:
    """The lines of each key that another line may be near to, one of the two with its own segment."""
    keys, names = rows["key"].to_numpy(), rows["name"].to_numpy()
    same = keys[1:] == keys[:-1]
    shared = np.append(False, same) | np.append(same, False)  # most keys have one line
    keys, names = keys[shared[:len(keys)]], names[shared[:len(keys)]]
    order = np.lexsort((names ^ 1, keys))  # of one line's rows, first the one for its own segment
    keys, names, own = keys[order], names[order] & ~1, (names[order] & 1).astype(bool)
    new = np.append(True, (keys[1:] != keys[:-1]) | (names[1:] != names[:-1]))[:len(keys)]
    keys, names, own = keys[new], names[new], own[new]
    met = np.zeros(len(keys), bool)
    for a, b in _close(keys, names, edits):
        some = own[a] | own[b]
        met[a[some]] = met[b[some]] = True
    keys, names = keys[met], names[met]
    # Near lines mostly meet under several keys. The same lines get the same new key each time.
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    group = mix(np.add.reduceat(mix(names.view(np.uint64)), first)) if len(first) else keys.view(np.uint64)
    return pa.record_batch({"key": np.repeat(group, np.diff(first, append=len(keys))).view(np.int64), "name": names})


def _repeating(rows: pa.Table, edits: int) -> list[pa.RecordBatch]:
    """Lines that are near an earlier one of their key; the rows of a key come in order."""
    lines, gone = rows["line"].to_pylist(), np.zeros(rows.num_rows, bool)
    for pairs in _close(rows["key"].to_numpy(), rows["name"].to_numpy(), edits):
        for a, b in zip(*pairs):
            gone[b] = gone[b] or alike(lines[a], lines[b], edits)
    return rows.select(["doc", "place"]).filter(pa.array(gone)).combine_chunks().to_batches()


def maybe_among(rows: DataFrame, key: str, wanted: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose key may be in ``wanted``, found without a shuffle.

    Only hashes of 20 bits are broadcast, at most a million whatever the size of
    ``wanted``. With ``left_anti``, the rows whose key surely isn't.
    """
    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(1 << 20))

    places = F.broadcast(wanted.select(place(key).alias("_place")).distinct())
    return rows.join(places, place(key) == F.col("_place"), how)


def repeated_lines(docs: DataFrame, key: str, text: str, edits: int = EDITS) -> DataFrame:
    """``key`` and ``place`` (from 0) of each line that repeats an earlier one."""
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, lines in _lines(batches):
            yield pa.record_batch({"doc": own.take(pa.array(lines.text)), "place": lines.place.astype(np.int32),
                                   "id": lines.hash.view(np.int64), "odd": lines.odd.view(np.int64)})

    lines = materialize(docs.mapInArrow(listed, "doc long, place int, id long, odd long"), "lines")
    first = lines.groupBy("id", "odd").agg(F.min(F.struct("doc", "place")).alias("first"))
    again = lines.join(first, ["id", "odd"]).where(F.struct("doc", "place") != F.col("first")).select("doc", "place")
    if edits:
        again = again.union(_near_lines(docs, edits))
    return again.distinct().select(F.col("doc").alias(key), "place")


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Lines]]:
    """Documents of rows (doc, text) with their lines, about a MB of text at a time."""
    release()
    for batch in batches:
        for low, high in slices(batch.column(1)):
            yield batch.column(0)[low:high], Lines(batch.column(1)[low:high].to_pylist())


def _near_lines(docs: DataFrame, edits: int) -> DataFrame:
    """``doc`` and ``place`` of the first of equal lines, where an earlier line is near."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines, allowed in chain.from_iterable(found.by_edits(edits) for _, found in _lines(batches)):
            lines = lines.only(np.unique(lines.name, return_index=True)[1])
            keys, names = zip(*((keys, lines.name[own] | segment) for keys, own, segment in lines.keys(allowed)))
            yield pa.record_batch({"key": np.concatenate(keys).view(np.int64), "name": np.concatenate(names)})

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_meeting(rows, edits) for rows in _by_key(batches))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(_repeating(rows, edits) for rows in _by_key(batches))

    rows = docs.mapInArrow(keyed, "key long, name long").repartition("key").sortWithinPartitions("key")
    met = materialize(rows.mapInArrow(meet, "key long, name long").distinct(), "near-lines")
    names = met.select("name").distinct()
    # 20 bits of each name tell which lines' text is needed: at most a million numbers, however many lines.
    wanted = np.zeros(1 << 20, bool)
    wanted[[r[0] for r in names.select(F.shiftrightunsigned("name", 44).cast("int")).distinct().collect()]] = True

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, lines in _lines(batches):
            lines = lines.only(wanted[lines.hash >> np.uint64(44)])
            for some, at in lines.by_length(edits):
                text = [lines.codes[a:a + n].tobytes().decode("utf-32-le", "surrogatepass")
                        for a, n in zip(lines.start[at], lines.size[at])]
                yield pa.record_batch({"name": some.name, "doc": own.take(pa.array(some.text)),
                                       "place": some.place.astype(np.int32), "line": pa.array(text, pa.string())})

    texts = docs.mapInArrow(picked, "name long, doc long, place int, line string").join(names, "name", "left_semi")
    first = texts.groupBy("name").agg(F.min(F.struct("doc", "place", "line")).alias("first"))
    return (met.join(first, "name").select("key", "name", "first.*").repartition("key")
            .sortWithinPartitions("key", "doc", "place").mapInArrow(verify, "doc long, place int"))


def _stored(lines: DataFrame, key: str) -> Ranges:
    """Rows (key, place) as sorted arrays in the shared folder, cut into ranges of keys."""
    folder = shared_dir(lines.sparkSession, "repeated-lines")

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [[c.to_numpy() for c in batch.columns] for batch in batches if batch.num_rows]
        if rows:
            docs, places = (np.concatenate(c) for c in zip(*rows))
            yield pa.record_batch({"first": docs[:1], "files": pa.array([[stored(folder, docs), stored(folder, places)]])})

    parts = sorted(lines.select(key, "place").repartitionByRange(key).sortWithinPartitions(key, "place")
                   .mapInArrow(store, "first long, files array<string>").collect())
    return Ranges(np.array([p.first for p in parts], np.int64), [p.files for p in parts])


def without_repeated_lines(docs: DataFrame, key: str, text: str, edits: int = EDITS) -> DataFrame:
    """The rows with repeated lines taken out of ``text``, and their number in ``n_removed``.

    The lines to remove are looked up where a text is read, so texts aren't
    shuffled. Null texts and rows without a key stay as they are. Rows with equal
    keys count as one document. A document may end up empty.
    """
    gone = _stored(repeated_lines(docs, key, text, edits), key)
    kind = pa.struct([("text", pa.string()), ("n_removed", pa.int64())])

    @F.arrow_udf("struct<text:string,n_removed:long>")
    def cut(keys: pa.Array, texts: pa.Array) -> pa.Array:
        rows = np.flatnonzero(keys.is_valid().to_numpy(zero_copy_only=False) & texts.is_valid().to_numpy(zero_copy_only=False))
        wanted = keys.take(pa.array(rows)).to_numpy()
        order = np.argsort(wanted, kind="stable")
        rows, wanted = rows[order], wanted[order]
        found: list[dict] = [{"text": None, "n_removed": 0}] * len(keys)
        for part, own in gone.parts(wanted):
            docs, places = (mapped(f, k) for f, k in zip(gone.files[part], ("<i8", "<i4")))
            begins, ends = (np.searchsorted(docs, wanted[own], side) for side in ("left", "right"))
            for row, begin, end in zip(rows[own], begins, ends):
                if begin < end:
                    lines = np.array(texts[row].as_py().split("\n"), object)
                    gone_here = places[begin:end][places[begin:end] < len(lines)]  # another row of this key may be longer
                    found[row] = {"text": "\n".join(np.delete(lines, gone_here)), "n_removed": len(gone_here)}
        return pa.array(found, kind)

    own = max(docs.columns, key=len) + "_cut"  # no column of the input
    done = docs.withColumn(own, cut(F.col(key).cast("long"), F.col(text)))
    return done.withColumn(text, F.when(F.col(own).n_removed > 0, F.col(own).text).otherwise(F.col(text))).withColumn(
        "n_removed", F.col(own).n_removed).drop(own)

"""Frames of uncompressed AVI files, read in parallel from within each file.

A first job reads only the headers and frame index of every file, and cuts the frames
to sample into ranges of bounded size. A second job deals the ranges out and reads
just those frames, so a long recording spreads over many tasks and no task holds more
than one batch of frames. A file that can't be read gives one row with its ``error``.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelvec.session import ensure_importable, materialize, tasks_for
from reelvec.sources.clips import FRAMES_SCHEMA, BatchBuilder
from reelvec.sources.files import located

RANGE_BYTES = 32 << 20  # of frames that one task reads from a file
HEADERS_PER_TASK = 1000
_CHUNK = struct.Struct("<4sI")


@dataclass(frozen=True)
class Footage:
    """The first video stream of a file: size, exact frame rate, and where each frame lies."""
    width: int
    height: int
    top_down: bool
    rate: Fraction
    offsets: np.ndarray

    @property
    def row_bytes(self) -> int:
        return -(-self.width * 3 // 4) * 4

    def sampled(self, fps: Fraction) -> np.ndarray:
        """Offsets of the frames that constant-rate sampling shows, the last source frame of each slot."""
        count = int(len(self.offsets) * fps / self.rate)
        step = self.rate / fps
        shown = -(-np.arange(1, count + 1, dtype=object) * step.numerator // step.denominator) - 1
        return self.offsets[shown.astype(np.int64)]


def _chunks(source, at: int, end: int) -> Iterator[tuple[bytes, int, int]]:
    """Name, start and size of the chunks between two places; a last one cut off counts as it is."""
    while at + _CHUNK.size <= end:
        source.seek(at)
        name, size = _CHUNK.unpack(source.read(_CHUNK.size))
        yield name, at + _CHUNK.size, min(size, end - at - _CHUNK.size)
        at += _CHUNK.size + size + size % 2


def _header(source, at: int, end: int) -> tuple[int, bytes, bytes]:
    """Number, stream header and format of the first video stream."""
    number = -1
    for name, start, size in _chunks(source, at, end):
        source.seek(start)
        if name == b"LIST" and source.read(4) == b"strl":
            number += 1
            parts = {}
            for part, place, length in _chunks(source, start + 4, start + size):
                source.seek(place)
                parts[part] = source.read(length)
            if parts.get(b"strh", b"")[:4] == b"vids":
                return number, parts[b"strh"], parts.get(b"strf", b"")
    raise ValueError("no video stream")


def _frame_offsets(source, stream: bytes, movie: tuple[int, int], index: tuple[int, int] | None, size: int) -> np.ndarray:
    """Where the frames of a stream lie, from the file's index or else from the chunks themselves."""
    names = (stream + b"db", stream + b"dc")
    if index:
        source.seek(index[0])
        entries = np.frombuffer(source.read(index[1] // 16 * 16), np.dtype("S4, <u4, <u4, <u4"))
        entries = entries[np.isin(entries["f0"], names)]
        for base in (movie[0], 0):  # offsets count from the list of frames, or from the file's start
            if len(entries):
                source.seek(base + int(entries["f2"][0]))
                if source.read(4) != entries["f0"][0]:
                    continue
            if (entries["f3"] != size).any():
                raise ValueError("frames of another size than the header tells")
            return base + entries["f2"].astype(np.int64) + _CHUNK.size
    whole = [start for name, start, length in _chunks(source, movie[0] + 4, movie[0] + movie[1])
             if name in names and length == size]
    return np.array(whole, np.int64)


def read_footage(source) -> Footage:
    """Header and frame index of an open AVI file; raises ValueError for what isn't one."""
    size = source.seek(0, 2)
    source.seek(0)
    if size == 0:
        raise ValueError("empty file")
    if size < 12 or (start := source.read(12))[:4] != b"RIFF" or start[8:] != b"AVI ":
        raise ValueError("not an AVI file")
    header = movie = index = None
    for name, at, length in _chunks(source, 12, size):
        source.seek(at)
        kind = source.read(4) if name == b"LIST" else name
        if kind == b"hdrl":
            header = _header(source, at + 4, at + length)
        elif kind == b"movi":
            movie = (at, length)
        elif kind == b"idx1":
            index = (at, length)
    if header is None or movie is None or len(header[1]) < 28 or len(header[2]) < 20:
        raise ValueError("file ends within its header")
    number, stream, form = header
    width, height, _, bits, codec = struct.unpack_from("<iiHHI", form, 4)
    if bits != 24 or codec or width <= 0 or height == 0:
        raise ValueError(f"no decoder for {bits}-bit frames with codec {codec}")
    scale, rate = struct.unpack_from("<II", stream, 20)
    if not scale or not rate:
        raise ValueError("no frame rate")
    found = Footage(width, abs(height), height < 0, Fraction(rate, scale), np.zeros(0, np.int64))
    offsets = _frame_offsets(source, b"%02d" % number, movie, index, found.row_bytes * found.height)
    return Footage(found.width, found.height, found.top_down, found.rate, offsets)


def _pixels(data: bytes, width: int, height: int, top_down: bool) -> np.ndarray:
    """Rows of blue, green and red bytes as a (3, height, width) array of red, green and blue."""
    rows = np.frombuffer(data, np.uint8).reshape(height, -1)[:, :width * 3].reshape(height, width, 3)
    return np.ascontiguousarray((rows if top_down else rows[::-1])[:, :, ::-1].transpose(2, 0, 1))


def frame_ranges(files: DataFrame, fps: int | Fraction = 1, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The frames to read of each file (``uri``, ``video_path``), in ranges of about ``range_bytes``.

    One row for each range, or for a file that can't be read, with its ``error``. A file
    with less than a frame to show has a range without offsets.
    """
    schema = pa.schema([("uri", pa.string()), ("video_path", pa.string()), ("width", pa.int32()), ("height", pa.int32()),
                        ("top_down", pa.bool_()), ("first", pa.int32()), ("offsets", pa.list_(pa.int64())),
                        ("error", pa.string())])

    def plan(batches):
        for batch in batches:
            for uri, path in zip(*(batch[c].to_pylist() for c in ("uri", "video_path"))):
                own = {"uri": uri, "video_path": path}
                try:
                    system, place = located(uri)
                    with system.open_input_file(place) as source:
                        footage = read_footage(source)
                    shown = footage.sampled(Fraction(fps))
                except Exception as exc:
                    yield pa.RecordBatch.from_pylist([{**own, "error": f"{type(exc).__name__}: {exc}"}], schema)
                    continue
                step = max(1, range_bytes // (footage.row_bytes * footage.height))
                yield pa.RecordBatch.from_pylist([
                    {**own, "width": footage.width, "height": footage.height, "top_down": footage.top_down, "first": at,
                     "offsets": shown[at:at + step]} for at in range(0, max(len(shown), 1), step)], schema)

    ensure_importable(files.sparkSession)
    tasks = tasks_for(files.sparkSession, files.count(), HEADERS_PER_TASK)
    return materialize(files.select("uri", "video_path").repartition(tasks).mapInArrow(
        plan, "uri string, video_path string, width int, height int, top_down boolean, first int, "
              "offsets array<long>, error string"), "frame-ranges")


def range_frames(batches) -> Iterator[dict]:
    """Each frame of some ranges as a dict with its ``frame``; an ``error`` ends a range."""
    for batch in batches:
        for row in batch.to_pylist():
            size = -(-row["width"] * 3 // 4) * 4 * row["height"]
            number = row["first"]
            try:
                system, place = located(row["uri"])
                with system.open_input_file(place) as source:
                    for number, offset in enumerate(row["offsets"], row["first"]):
                        source.seek(offset)
                        frame = _pixels(source.read(size), row["width"], row["height"], row["top_down"])
                        yield {"video_path": row["video_path"], "frame_id": number, "frame": frame}
            except Exception as exc:
                yield {"video_path": row["video_path"], "frame_id": number, "error": f"{type(exc).__name__}: {exc}"}


def dealt_out(ranges: DataFrame) -> DataFrame:
    """The ranges to read, dealt out so that a task reads one large range or many small ones."""
    ranges = ranges.where("error is null and size(offsets) > 0")
    count, size = ranges.agg(F.count("*"), F.sum(F.expr("3D * width * height * size(offsets)"))).first()
    each = max(1, int(count * RANGE_BYTES / size)) if count else 1
    return ranges.repartition(tasks_for(ranges.sparkSession, count, each))


def decode_files(files: DataFrame, fps: int | Fraction = 1, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Channel-planar frames of AVI files at a constant rate, and one ``error`` row for each unreadable file."""
    schema = pa.schema([("video_path", pa.string()), ("frame_id", pa.int32()), ("ts", pa.float64()), ("height", pa.int32()),
                        ("width", pa.int32()), ("pixels", pa.binary()), ("error", pa.string())])
    ranges = frame_ranges(files, fps, range_bytes)

    def decode(batches):
        out = BatchBuilder(schema)
        for row in range_frames(batches):
            frame = row.pop("frame", None)
            if frame is not None:
                row |= {"ts": float(row["frame_id"] / Fraction(fps)), "height": frame.shape[1], "width": frame.shape[2],
                        "pixels": frame.tobytes()}
            if (full := out.add(row, 64 if frame is None else frame.nbytes)) is not None:
                yield full
        if (rest := out.flush()) is not None:
            yield rest

    failed = ranges.where("error is not null").select("video_path", F.lit(0).alias("frame_id"), "error")
    return dealt_out(ranges).mapInArrow(decode, FRAMES_SCHEMA).unionByName(failed, allowMissingColumns=True)

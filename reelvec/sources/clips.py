"""Raw RGB24 clips: validation and decoding into frames.

A clip row holds ``width``, ``height``, ``src_fps``, ``start_time`` and the
frames back to back in ``rgb`` (row, column, channel order). A clip is valid
when its buffer is a non-zero whole number of frames and every row that
carries its path is identical.

Duplicate detection never shuffles pixel buffers: rows are fingerprinted
with SHA-256 where they are read, and only the fingerprints are grouped.
Decoding runs in ``mapInArrow``; each clip is cut frame by frame with NumPy
views and output batches are flushed by size, so a task holds one clip's
buffer plus one bounded batch of frames.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelvec.operators import frames as FR
from reelvec.operators.isolation import isolated
from reelvec.session import ensure_importable, materialize

CLIP_COLUMNS = ("video_path", "width", "height", "src_fps", "start_time", "duration")
OUTPUT_BATCH_BYTES = 16 << 20


def fingerprints(clips: DataFrame) -> DataFrame:
    """The clips without their pixels: ``_fp`` (SHA-256 of the buffer), ``n_bytes``
    and ``frame_bytes``, written once for all checks of a job."""
    return materialize(clips.select(
        *CLIP_COLUMNS, F.sha2("rgb", 256).alias("_fp"), F.octet_length("rgb").cast("bigint").alias("n_bytes"),
        (F.col("height").cast("bigint") * F.col("width") * 3).alias("frame_bytes")), "clip_fingerprints")


def _row_key():
    return F.struct(*[F.col(c) for c in CLIP_COLUMNS], F.col("_fp"))


def integrity(clips: DataFrame) -> DataFrame:
    """One row per distinct clip row with its copies and the first problem found."""
    distinct = fingerprints(clips).groupBy(*CLIP_COLUMNS, "_fp", "n_bytes", "frame_bytes").agg(
        F.count(F.lit(1)).alias("copies"))
    w = Window.partitionBy("video_path")
    d = distinct.withColumn("_variants", F.count(F.lit(1)).over(w))
    fb = F.col("frame_bytes")
    whole = F.when(fb > 0, F.expr("n_bytes DIV frame_bytes"))
    rem = F.when(fb > 0, F.col("n_bytes") % fb)
    problem = (F.when(F.col("_variants") > 1, "conflict")
               .when(F.col("n_bytes") == 0, "empty")
               .when(rem > 0, "truncated")
               .when(F.col("duration").isNull(), "no_duration"))
    return d.select("video_path", "copies", "frame_bytes", whole.alias("whole_frames"),
                    rem.alias("remainder"), problem.alias("problem"))


def validated(fp: DataFrame, with_metadata: bool = False) -> DataFrame:
    """Every path with its validity: (video_path, valid, reason).

    ``fp`` is the table of :func:`fingerprints`. With ``with_metadata`` the clip's metadata columns and ``n_src`` are
    included, taken from its (single distinct) row, so jobs that need no pixels
    get everything from one aggregate over small columns.
    """
    meta = ([F.first(c).alias(c) for c in ("width", "height", "src_fps", "start_time",
                                           "duration")] if with_metadata else [])
    per = fp.groupBy("video_path").agg(
        F.count_distinct(_row_key()).alias("_variants"),
        F.first("n_bytes").alias("_n"), F.first("frame_bytes").alias("_fb"), *meta)
    reason = (F.when(F.col("_variants") > 1, "conflicting rows")
              .when(F.col("_n") == 0, "empty buffer")
              .when((F.col("_fb") <= 0) | (F.col("_n") % F.col("_fb") != 0), "truncated buffer"))
    meta_cols = ["width", "height", "src_fps", "start_time", "duration"] if with_metadata else []
    n_src = ([F.when(reason.isNull(), F.expr("CAST(_n DIV _fb AS INT)")).alias("n_src")]
             if with_metadata else [])
    return per.select("video_path", reason.isNull().alias("valid"), reason.alias("reason"),
                      *meta_cols, *n_src)


def valid_clip_metadata(clips: DataFrame) -> DataFrame:
    """Metadata and frame count of each valid clip, without carrying pixels."""
    return validated(fingerprints(clips), with_metadata=True).where("valid").drop("valid", "reason")


def valid_clips(clips: DataFrame, fp: DataFrame) -> DataFrame:
    """One row per valid clip (exact copies collapsed), with ``n_src`` frames.

    A path with one row is decided on that row, where it is read. Only paths with
    several rows move their pixels. The two are told apart by 20 bits of the
    path's hash, at most a million values whatever the number of paths.
    """
    def place(path: str):
        return F.pmod(F.xxhash64(path), F.lit(1 << 20))

    repeated = materialize(fp.groupBy("video_path").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct(_row_key()).alias("_variants"))
        .where("_rows > 1"), "clip_copies")
    places = F.broadcast(repeated.select(place("video_path").alias("_place")).distinct())
    size = F.octet_length("rgb")
    frame = F.col("height").cast("bigint") * F.col("width") * 3
    whole = clips.where((size > 0) & (frame > 0)).where(size % frame == 0).withColumn(
        "n_src", (size / frame).cast("int"))
    shared = place("video_path") == F.col("_place")
    moved = (whole.join(places, shared, "left_semi").join(repeated, "video_path", "left")
             .where("_variants IS NULL OR _variants = 1").select(whole.columns)
             .dropDuplicates(["video_path"]))
    return whole.join(places, shared, "left_anti").unionByName(moved)


def invalid_clips(fp: DataFrame) -> DataFrame:
    return validated(fp).where(~F.col("valid")).select("video_path", "reason")


# ------------------------------------------------------------------ decoding

def frame_hwc(rgb: bytes | memoryview, f: int, h: int, w: int) -> np.ndarray:
    """Source frame ``f`` as an (h, w, 3) uint8 view of the buffer."""
    size = h * w * 3
    return np.frombuffer(rgb, dtype=np.uint8, count=size, offset=f * size).reshape(h, w, 3)


def to_chw(frame: np.ndarray) -> np.ndarray:
    """Pixel-interleaved (h, w, 3) to channel-planar (3, h, w)."""
    return np.ascontiguousarray(frame.transpose(2, 0, 1))


def sampled_sources(n_src: int, src_fps: float, fps: float | None) -> Iterator[tuple[int, int]]:
    """(output frame, source frame) pairs of constant-rate sampling; all frames if no fps."""
    if fps is None:
        yield from ((i, i) for i in range(n_src))
        return
    for k in range(int(np.floor(n_src * fps / src_fps))):
        yield k, min(int(np.ceil((k + 1) * src_fps / fps)), n_src) - 1


def iter_clip_rows(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        cols = batch.to_pydict()
        for i in range(batch.num_rows):
            yield {k: v[i] for k, v in cols.items()}


class BatchBuilder:
    """Collects output rows and flushes Arrow batches once they reach a size."""

    def __init__(self, schema: pa.Schema, max_bytes: int = OUTPUT_BATCH_BYTES):
        self.schema = schema
        self.max_bytes = max_bytes
        self.rows = {f.name: [] for f in schema}
        self.bytes = 0

    def add(self, row: dict, nbytes: int) -> pa.RecordBatch | None:
        for k in self.rows:
            self.rows[k].append(row.get(k))
        self.bytes += nbytes
        if self.bytes >= self.max_bytes:
            return self.flush()
        return None

    def flush(self) -> pa.RecordBatch | None:
        if not next(iter(self.rows.values())):
            return None
        batch = pa.RecordBatch.from_pydict(self.rows, schema=self.schema)
        self.rows = {f.name: [] for f in self.schema}
        self.bytes = 0
        return batch


FRAMES_SCHEMA = ("video_path string, frame_id int, ts double, height int, width int, "
                 "pixels binary, error string")


def frames_or_error(row: dict, fps: float | None, result) -> Iterator[tuple[dict, int]]:
    """``result(k, frame)`` of a clip's frames as output rows with their sizes.

    What fails, be it the frame rate, the buffer or the result, ends this clip with
    a row that has the ``error``; the frames before it and the other clips stay.
    """
    k = 0
    try:
        for k, i in sampled_sources(row["n_src"], row["src_fps"], fps):
            values, size = result(k, to_chw(frame_hwc(row["rgb"], i, row["height"], row["width"])))
            yield {"video_path": row["video_path"], "frame_id": k, **values}, size
    except Exception as exc:
        yield {"video_path": row["video_path"], "frame_id": k, "error": f"{type(exc).__name__}: {exc}"}, 64


def decode_frames(clips: DataFrame, fp: DataFrame, fps: float | None = 1.0) -> DataFrame:
    """Decode valid clips to channel-planar frames; ``error`` tells why a clip ended early.

    ``fps`` samples at a constant rate (None keeps every source frame).
    ``ts`` is ``start_time + k / fps`` for sampled frames, or spread evenly
    over ``duration`` when ``fps`` is None. ``fp`` is the clips' table of
    :func:`fingerprints`.
    """
    arrow_schema = pa.schema([("video_path", pa.string()), ("frame_id", pa.int32()),
                              ("ts", pa.float64()), ("height", pa.int32()),
                              ("width", pa.int32()), ("pixels", pa.binary()), ("error", pa.string())])

    def run(batches):
        out = BatchBuilder(arrow_schema)
        for row in iter_clip_rows(batches):
            def frame(k, chw, row=row):
                if fps is not None:
                    ts = row["start_time"] + k * (1.0 / fps)
                elif row["duration"] is None:
                    ts = None
                else:
                    ts = row["start_time"] + k * row["duration"] / max(row["n_src"] - 1, 1)
                return {"ts": ts, "height": row["height"], "width": row["width"], "pixels": chw.tobytes()}, chw.nbytes

            for values, size in frames_or_error(row, fps, frame):
                if (b := out.add(values, size)) is not None:
                    yield b
        if (b := out.flush()) is not None:
            yield b

    ensure_importable(clips.sparkSession)
    cols = ["video_path", "height", "width", "src_fps", "start_time", "duration", "rgb", "n_src"]
    return valid_clips(clips, fp).select(*cols).mapInArrow(run, FRAMES_SCHEMA)


def static_frames(clips: DataFrame, fp: DataFrame, fps: float = 1.0, limit: float = 10.0) -> DataFrame:
    """Which sampled frames differ enough from the last encoded one to be encoded.

    ``difference`` is the mean absolute difference of pixel bytes to that frame. A
    clip's frames are compared where its buffer is read; no pixels leave the task.
    """
    arrow_schema = pa.schema([
        ("video_path", pa.string()), ("frame_id", pa.int32()), ("difference", pa.float64()),
        ("encode", pa.bool_()), ("vectors_from", pa.int32()), ("error", pa.string())])

    def run(batches):
        out = BatchBuilder(arrow_schema)
        for row in iter_clip_rows(batches):
            last: list = []  # the last encoded frame and its number

            def compare(k, chw, last=last):
                difference = None
                if last:
                    difference = float(np.abs(chw.astype(np.int16) - last[0]).sum(dtype=np.int64) / chw.size)
                encode = difference is None or difference > limit
                if encode:
                    last[:] = [chw.astype(np.int16), k]
                return {"difference": difference, "encode": encode, "vectors_from": last[1]}, 32

            for values, size in frames_or_error(row, fps, compare):
                if (b := out.add(values, size)) is not None:
                    yield b
        if (b := out.flush()) is not None:
            yield b

    ensure_importable(clips.sparkSession)
    cols = ["video_path", "height", "width", "src_fps", "rgb", "n_src"]
    return valid_clips(clips, fp).select(*cols).mapInArrow(
        run, "video_path string, frame_id int, difference double, encode boolean, vectors_from int, error string")


def frame_brightness(clips: DataFrame) -> DataFrame:
    """Mean luma (0.299 R + 0.587 G + 0.114 B) of every source frame of valid clips."""
    arrow_schema = pa.schema([("video_path", pa.string()), ("frame_id", pa.int32()),
                              ("luma", pa.float64())])
    weights = np.array([0.299, 0.587, 0.114])

    def run(batches):
        out = BatchBuilder(arrow_schema)
        for row in iter_clip_rows(batches):
            h, w, n = row["height"], row["width"], row["n_src"]
            frames = np.frombuffer(row["rgb"], dtype=np.uint8).reshape(n, h * w, 3)
            step = max(1, (4 << 20) // max(h * w * 3, 1))   # about 4 MB of pixels at a time
            for lo in range(0, n, step):
                luma = (frames[lo:lo + step].astype(np.float64) @ weights).mean(axis=1)
                for j, value in enumerate(luma):
                    b = out.add({"video_path": row["video_path"], "frame_id": lo + j,
                                 "luma": float(value)}, 24)
                    if b is not None:
                        yield b
        b = out.flush()
        if b is not None:
            yield b

    ensure_importable(clips.sparkSession)
    return (valid_clips(clips, fingerprints(clips)).select("video_path", "height", "width", "rgb", "n_src")
            .mapInArrow(run, "video_path string, frame_id int, luma double")
            .withColumn("dark", F.col("luma") < 16))


def resample_index_table(clips: DataFrame, fps: float = 1.0) -> DataFrame:
    """Output frame -> source frame of constant-rate sampling, from clip metadata only."""
    v = valid_clip_metadata(clips).select("video_path", "n_src", "src_fps").where("src_fps > 0")
    count = FR.resampled_count(F.col("n_src"), F.col("src_fps"), fps)
    return (v.select("video_path", "src_fps", "n_src",
                     F.explode(FR.output_frames(count)).alias("out_frame"))
            .select("video_path", "out_frame",
                    FR.source_index(F.col("out_frame"), F.col("src_fps"), fps, F.col("n_src")).alias("src_frame")))


def timestamp_table(clips: DataFrame, fps: float = 1.0) -> DataFrame:
    """Frame time labels in both modes: 'fps' (fixed step) and 'spread' (over duration)."""
    v = materialize(valid_clip_metadata(clips).select(
        "video_path", "n_src", "src_fps", "start_time", "duration"), "clip_metadata")
    k = FR.resampled_count(F.col("n_src"), F.col("src_fps"), fps)
    fixed = (v.select("video_path", "start_time", F.explode(FR.output_frames(k)).alias("frame_id"))
             .select("video_path", F.lit("fps").alias("mode"), "frame_id",
                     (F.col("start_time") + F.col("frame_id") * F.lit(1.0 / fps)).alias("ts")))
    spread = (v.select("video_path", "start_time", "duration", "n_src",
                       F.explode(FR.output_frames(F.col("n_src"))).alias("frame_id"))
              .select("video_path", F.lit("spread").alias("mode"), "frame_id",
                      F.when(F.col("duration").isNotNull(),
                             FR.spread_timestamp(F.col("start_time"), F.col("duration"),
                                                 F.col("frame_id"), F.col("n_src")))
                      .alias("ts")))
    return fixed.unionByName(spread)


def decode_isolated(clips: DataFrame, decoder) -> tuple[DataFrame, DataFrame]:
    """Decode all clips with a ``decoder`` that may end its process; returns videos and frames.

    ``decoder`` takes a clip's row as a dict and yields frames as (frame_id, pixels). Every
    clip is handed to it, in a process apart from Spark's. A video is ``crashed`` if one of
    its clips ends the decoder, else ``failed`` if the clips aren't valid or the decoder
    reports an error, else ``ok``. Frames are those of the ``ok`` videos.
    """
    schema = pa.schema([("video_path", pa.string()), ("clip", pa.int64()), ("frame_id", pa.int32()),
                        ("pixels", pa.binary()), ("status", pa.string()), ("error", pa.string())])

    def run(batches):
        rows, out = [], BatchBuilder(schema)

        def taken():
            for row in iter_clip_rows(batches):
                rows[:] = [row]  # the one that is being decoded
                yield row

        for _, status, value in isolated(taken(), decoder):
            row = {"video_path": rows[0]["video_path"], "clip": rows[0]["clip"]}
            if status == "result":
                row |= {"frame_id": value[0], "pixels": value[1]}
            else:
                row |= {"status": status, "error": value}
            if (full := out.add(row, len(row.get("pixels", b"")) + 64)) is not None:
                yield full
        if (rest := out.flush()) is not None:
            yield rest

    ensure_importable(clips.sparkSession)
    decoded = materialize(clips.withColumn("clip", F.monotonically_increasing_id()).mapInArrow(
        run, "video_path string, clip long, frame_id int, pixels binary, status string, error string"), "isolated")
    ended = decoded.where("status is not null").groupBy("video_path").agg(
        F.min("clip").alias("clip"), F.min(F.when(F.col("status") == "crashed", F.col("error"))).alias("crash"),
        F.min("error").alias("error"))
    # Copies of a clip are decoded each; the frames of one of them stay.
    counts = decoded.where("frame_id is not null").groupBy("video_path", "clip").agg(F.count("*").alias("n_frames"))
    videos = ended.join(validated(fingerprints(clips)), "video_path").join(counts, ["video_path", "clip"], "left")
    error = F.coalesce("crash", "reason", "error")
    videos = materialize(videos.select(
        "video_path", "clip", F.when(F.col("crash").isNotNull(), "crashed").when(error.isNotNull(), "failed")
        .otherwise("ok").alias("status"), error.alias("error"),
        F.when(error.isNull(), F.coalesce("n_frames", F.lit(0))).otherwise(0).cast("long").alias("n_frames")), "videos")
    frames = decoded.where("frame_id is not null").join(
        videos.where("status = 'ok'"), ["video_path", "clip"], "left_semi").select("video_path", "frame_id", "pixels")
    return videos.select("video_path", "status", "n_frames", "error"), frames

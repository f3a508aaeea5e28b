"""Pluggable frame encoders run inside Spark tasks.

An encoder is described by a small picklable spec and built lazily on the
executor; :func:`load_encoder` caches the built model per Python worker, so
it is loaded once per worker, not once per frame or per batch.

An encoder maps one channel-planar uint8 frame ``(3, h, w)`` to a result:

* patch encoders return ``(grid_rows, grid_cols, vectors)`` with one vector
  per grid cell, row-major;
* token encoders return ``(tokens, pooler)``: a fixed-length token sequence
  (summary token first) and the model's own summary vector.

The built-in :class:`PatchProjection` and :class:`TokenProjection` are small
deterministic NumPy encoders. They exercise the data flow end to end; they
are not trained vision models and their vectors mean nothing. Real models
plug in through the same interface (see :class:`OnnxPatchEncoder`).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelvec.session import ensure_importable
from reelvec.sources import clips as CL

_CACHE: dict = {}


def load_encoder(spec):
    """Build ``spec`` once per Python worker process and reuse it."""
    enc = _CACHE.get(spec)
    if enc is None:
        enc = spec.build()
        _CACHE[spec] = enc
    return enc


def projection_weights(patch_values: int = 12, dim: int = 8, modulus: int = 17) -> np.ndarray:
    """Fixed integer projection: weight[j, d] = ((j+1)*(d+2)) mod 17 - 8."""
    j = np.arange(patch_values)[:, None] + 1
    d = np.arange(dim)[None, :] + 2
    return ((j * d) % modulus - 8).astype(np.float64)


def patch_values(frame: np.ndarray, patch: int = 2) -> np.ndarray:
    """Cut a (3, h, w) frame into patch x patch cells; each cell flattened in
    (channel, dy, dx) order. Returns (rows*cols, 3*patch*patch)."""
    c, h, w = frame.shape
    rows, cols = h // patch, w // patch
    x = frame[:, :rows * patch, :cols * patch].reshape(c, rows, patch, cols, patch)
    return x.transpose(1, 3, 0, 2, 4).reshape(rows * cols, c * patch * patch)


def resize_nearest(frame: np.ndarray, new_h: int, new_w: int) -> np.ndarray:
    """Nearest-neighbour resize of a (3, h, w) frame: source index i*old div new."""
    _, h, w = frame.shape
    ys = (np.arange(new_h) * h) // new_h
    xs = (np.arange(new_w) * w) // new_w
    return frame[:, ys][:, :, xs]


@lru_cache(maxsize=16)
def _cubic_weights(old: int, new: int, sharpness: float = 0.6) -> np.ndarray:
    """Share of each of ``old`` pixels in each of ``new`` ones, by a cubic curve around its centre.

    When a side shrinks, the curve widens with it, so that every source pixel counts.
    Beyond the border the outermost pixel is repeated.
    """
    wide = max(1.0, old / new)
    centre = (np.arange(new) + 0.5) * old / new - 0.5
    near = np.floor(centre - 2 * wide).astype(int)[:, None] + np.arange(int(np.ceil(4 * wide)) + 2)
    x = np.abs(near - centre[:, None]) / wide
    inner = (2 - sharpness) * x ** 3 - (3 - sharpness) * x ** 2 + 1
    outer = sharpness * (-x ** 3 + 5 * x ** 2 - 8 * x + 4)
    share = np.where(x < 1, inner, np.where(x < 2, outer, 0))
    weights = np.zeros((new, old), np.float32)
    np.add.at(weights, (np.arange(new)[:, None], np.clip(near, 0, old - 1)), share / share.sum(axis=1, keepdims=True))
    return weights


def resize_bicubic(frame: np.ndarray, new_h: int, new_w: int) -> np.ndarray:
    """Bicubic resize of a (3, h, w) frame, first its columns and then its rows."""
    _, h, w = frame.shape
    values = _cubic_weights(h, new_h) @ (frame.astype(np.float32) @ _cubic_weights(w, new_w).T)
    return np.clip(np.rint(values), 0, 255).astype(np.uint8)


RESIZERS = {"bicubic": resize_bicubic, "nearest": resize_nearest}


class _Projection:
    def __init__(self, patch: int, dim: int, scale: float):
        self.patch = patch
        self.weights = projection_weights(3 * patch * patch, dim) / scale

    def project(self, frame: np.ndarray) -> np.ndarray:
        vals = patch_values(frame, self.patch).astype(np.float64)
        return (vals @ self.weights).astype(np.float32)


@dataclass(frozen=True)
class PatchProjection:
    """Stand-in patch encoder: 2x2 patches, 8-dimensional integer projection / 256."""
    patch: int = 2
    dim: int = 8
    scale: float = 256.0

    def build(self):
        proj = _Projection(self.patch, self.dim, self.scale)

        def encode(frame: np.ndarray):
            _, h, w = frame.shape
            return h // self.patch, w // self.patch, proj.project(frame)
        return encode


@dataclass(frozen=True)
class TokenProjection:
    """Stand-in token encoder: resize to 4x4, four patch tokens after a summary
    token that is their element-wise maximum; the pooler output is that maximum."""
    size: int = 4
    patch: int = 2
    dim: int = 8
    scale: float = 256.0

    def build(self):
        proj = _Projection(self.patch, self.dim, self.scale)

        def encode(frame: np.ndarray):
            small = resize_nearest(frame, self.size, self.size)
            patches = proj.project(small)
            summary = patches.max(axis=0)
            return np.vstack([summary[None, :], patches]), summary
        return encode


@dataclass(frozen=True)
class OnnxPatchEncoder:
    """A user-supplied ONNX vision model on CPU or GPU via onnxruntime.

    The model takes a float32 batch ``(1, 3, h, w)`` scaled to [0, 1] and returns
    ``(1, rows*cols, dim)`` patch vectors; ``patch`` gives the grid cell size.
    """
    model_path: str
    patch: int = 14
    providers: tuple = ("CPUExecutionProvider",)

    def build(self):
        import onnxruntime as ort
        session = ort.InferenceSession(self.model_path, providers=list(self.providers))
        name = session.get_inputs()[0].name

        def encode(frame: np.ndarray):
            _, h, w = frame.shape
            x = frame[None].astype(np.float32) / 255.0
            out = session.run(None, {name: x})[0][0]
            return h // self.patch, w // self.patch, out.astype(np.float32)
        return encode


@dataclass(frozen=True)
class OnnxPatchModel:
    """An ONNX model of patch values, given as the file's bytes.

    It takes ``(frames, patches, 3*patch*patch)`` float32 values scaled to [0, 1],
    each patch in (channel, dy, dx) order, and returns one vector per patch.
    """
    model: bytes
    patch: int = 2

    def build(self):
        import onnxruntime as ort
        options = ort.SessionOptions()
        options.intra_op_num_threads = 1  # Spark runs one task per core
        session = ort.InferenceSession(self.model, options, providers=["CPUExecutionProvider"])
        return _PatchModel(session, session.get_inputs()[0].name, self.patch)


class _PatchModel:
    """Encodes one frame, or several frames with equal numbers of patches in one call."""

    def __init__(self, session, name: str, patch: int):
        self.session, self.name, self.patch = session, name, patch

    def __call__(self, frame: np.ndarray):
        return self.batch([frame])[0]

    def batch(self, frames: list[np.ndarray]) -> list[tuple[int, int, np.ndarray]]:
        values = np.stack([patch_values(f, self.patch) for f in frames]).astype(np.float32) / 255.0
        vectors = self.session.run(None, {self.name: values})[0]
        return [(f.shape[1] // self.patch, f.shape[2] // self.patch, v) for f, v in zip(frames, vectors, strict=True)]


BATCH_BYTES = 4 << 20  # of pixels in the frames that wait for the encoder


def encode_in_batches(rows: Iterator[dict], encoder, most_bytes: int = BATCH_BYTES) -> Iterator[tuple[dict, int]]:
    """Rows with a ``frame`` get its grid and vectors instead, or the ``error`` of this frame.

    Frames with equal numbers of patches are encoded together, up to ``most_bytes`` of
    pixels, if the encoder has a ``batch`` method. If a batch fails, its frames are tried
    one by one, so that only the bad one fails. Rows come out in the order they went in,
    each with the size of its vectors.
    """
    def one(frame: np.ndarray):
        try:
            return encoder(frame)
        except Exception as exc:
            return f"{type(exc).__name__}: {exc}"

    def flush(held: list[dict]) -> Iterator[tuple[dict, int]]:
        alike, found = {}, {}
        for n, row in enumerate(held):
            if "frame" in row:
                alike.setdefault(row["frame"].shape, []).append(n)
        for numbers in alike.values():
            frames = [held[n]["frame"] for n in numbers]
            try:
                results = encoder.batch(frames)
            except Exception:
                results = [one(f) for f in frames]
            found.update(zip(numbers, results))
        for n, row in enumerate(held):
            row.pop("frame", None)
            if isinstance(found.get(n), str):
                row["error"] = found[n]
            elif n in found:
                grid_rows, grid_cols, vectors = found[n]
                yield {**row, "grid_rows": grid_rows, "grid_cols": grid_cols, "embeddings": vectors.tolist()}, vectors.nbytes
                continue
            yield row, 64

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += row["frame"].nbytes if "frame" in row else 64
        if size >= most_bytes:
            yield from flush(held)
            held, size = [], 0
    yield from flush(held)


def feature_batches(rows: Iterator[dict], spec) -> Iterator[pa.RecordBatch]:
    """Frames as Arrow batches of ``FEATURES_SCHEMA``, from an encoder loaded once a worker."""
    out = CL.BatchBuilder(pa.schema([
        ("video_path", pa.string()), ("frame_id", pa.int32()), ("grid_rows", pa.int32()),
        ("grid_cols", pa.int32()), ("embeddings", pa.list_(pa.list_(pa.float32()))), ("error", pa.string())]))
    for row, size in encode_in_batches(rows, load_encoder(spec)):
        if (full := out.add(row, size)) is not None:
            yield full
    if (rest := out.flush()) is not None:
        yield rest


FEATURES_SCHEMA = ("video_path string, frame_id int, grid_rows int, grid_cols int, "
                   "embeddings array<array<float>>, error string")
TOKENS_SCHEMA = ("video_path string, frame_id int, tokens array<array<float>>, "
                 "pooler array<float>, error string")


def encode_clips(clips: DataFrame, spec, fps: float | None = None) -> DataFrame:
    """Decode valid clips and run a patch encoder on every frame, in one Python stage.

    Frames never become rows of their own, so pixels are not shuffled or
    stored. A frame that the encoder fails on is returned with its ``error``; the
    others are kept.
    """
    ensure_importable(clips.sparkSession)

    def run(batches):
        frames = (values for row in CL.iter_clip_rows(batches)
                  for values, _ in CL.frames_or_error(row, fps, lambda k, frame: ({"frame": frame}, 0)))
        return feature_batches(frames, spec)

    cols = ["video_path", "height", "width", "src_fps", "rgb", "n_src"]
    return CL.valid_clips(clips, CL.fingerprints(clips)).select(*cols).mapInArrow(run, FEATURES_SCHEMA)


def encode_clip_tokens(clips: DataFrame, spec, fps: float | None = None) -> DataFrame:
    """Like :func:`encode_clips` for token encoders: tokens and pooler per frame."""
    arrow_schema = pa.schema([
        ("video_path", pa.string()), ("frame_id", pa.int32()),
        ("tokens", pa.list_(pa.list_(pa.float32()))), ("pooler", pa.list_(pa.float32())),
        ("error", pa.string())])

    ensure_importable(clips.sparkSession)

    def run(batches):
        encoder = load_encoder(spec)

        def encoded(k, frame):
            tokens, pooler = encoder(frame)
            return {"tokens": tokens.tolist(), "pooler": pooler.tolist()}, tokens.nbytes

        out = CL.BatchBuilder(arrow_schema)
        for row in CL.iter_clip_rows(batches):
            for values, size in CL.frames_or_error(row, fps, encoded):
                if (b := out.add(values, size)) is not None:
                    yield b
        b = out.flush()
        if b is not None:
            yield b

    cols = ["video_path", "height", "width", "src_fps", "rgb", "n_src"]
    return CL.valid_clips(clips, CL.fingerprints(clips)).select(*cols).mapInArrow(run, TOKENS_SCHEMA)


def encode_frames(frames: DataFrame, spec) -> DataFrame:
    """Run a patch encoder over an existing frames table (pixels, height, width)."""
    arrow_schema = pa.schema([
        ("video_path", pa.string()), ("frame_id", pa.int32()), ("grid_rows", pa.int32()),
        ("grid_cols", pa.int32()), ("embeddings", pa.list_(pa.list_(pa.float32()))),
        ("error", pa.string())])

    ensure_importable(frames.sparkSession)

    def run(batches):
        encoder = load_encoder(spec)
        out = CL.BatchBuilder(arrow_schema)
        for row in CL.iter_clip_rows(batches):
            frame = np.frombuffer(row["pixels"], dtype=np.uint8).reshape(
                3, row["height"], row["width"])
            try:
                rows, cols, vecs = encoder(frame)
                rec = {"video_path": row["video_path"], "frame_id": row["frame_id"],
                       "grid_rows": rows, "grid_cols": cols, "embeddings": vecs.tolist()}
                size = vecs.nbytes
            except Exception as exc:
                rec = {"video_path": row["video_path"], "frame_id": row["frame_id"],
                       "error": f"{type(exc).__name__}: {exc}"}
                size = 64
            b = out.add(rec, size)
            if b is not None:
                yield b
        b = out.flush()
        if b is not None:
            yield b

    return frames.select("video_path", "frame_id", "height", "width", "pixels") \
        .mapInArrow(run, FEATURES_SCHEMA)


def resize_frames(frames: DataFrame, method: str = "bicubic") -> DataFrame:
    """Rescale channel-planar frames to ``new_height`` x ``new_width`` (columns of the
    input), only where the size changes. ``method`` is one of ``RESIZERS``."""
    resize = RESIZERS[method]
    schema = ("video_path string, frame_id int, ts double, height int, width int, "
              "pixels binary, resized boolean")
    arrow_schema = pa.schema([("video_path", pa.string()), ("frame_id", pa.int32()),
                              ("ts", pa.float64()), ("height", pa.int32()),
                              ("width", pa.int32()), ("pixels", pa.binary()),
                              ("resized", pa.bool_())])

    def run(batches):
        for batch in batches:
            d = batch.to_pydict()
            px, hs, ws, changed = [], [], [], []
            for p, h, w, nh, nw in zip(d["pixels"], d["height"], d["width"],
                                       d["new_height"], d["new_width"]):
                if (h, w) == (nh, nw) or not nh or not nw:
                    px.append(p), hs.append(h), ws.append(w), changed.append(False)
                else:
                    f = np.frombuffer(p, dtype=np.uint8).reshape(3, h, w)
                    px.append(resize(f, nh, nw).tobytes())
                    hs.append(nh), ws.append(nw), changed.append(True)
            yield pa.RecordBatch.from_pydict(
                {"video_path": d["video_path"], "frame_id": d["frame_id"], "ts": d["ts"],
                 "height": hs, "width": ws, "pixels": px, "resized": changed},
                schema=arrow_schema)

    ensure_importable(frames.sparkSession)
    cols = ["video_path", "frame_id", "ts", "height", "width", "pixels", "new_height",
            "new_width"]
    return frames.select(*cols).mapInArrow(run, schema)


def split_errors(encoded: DataFrame):
    """(features without errors, error rows)."""
    ok = encoded.where(F.col("error").isNull()).drop("error")
    bad = encoded.where(F.col("error").isNotNull()).select("video_path", "frame_id", "error")
    return ok, bad

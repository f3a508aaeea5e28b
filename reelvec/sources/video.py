"""Probing and decoding real video files with ffprobe / ffmpeg on the executors.

Both run as subprocesses inside ``mapInArrow`` tasks, one file at a time. A
file that cannot be probed or decoded yields a row with its ``error``; the
rest of the partition carries on. Decoded frames are read from the decoder's
pipe one frame at a time, so memory stays bounded by one output batch.
"""

from __future__ import annotations

import json
import shutil
import subprocess
import tempfile
import threading
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelvec.functions import probes as PR
from reelvec.operators import frames as FR
from reelvec.session import ensure_importable, tasks_for
from reelvec.sources.clips import BatchBuilder


def ffprobe_args(path: str, binary: str = "ffprobe") -> list[str]:
    return [binary, "-v", "error", "-print_format", "json", "-show_format", "-show_streams",
            path]


def ffmpeg_args(path: str, fps: float | None, width: int | None, height: int | None,
                scale: bool, start: float | None, duration: float | None,
                precise_time: bool = False, binary: str = "ffmpeg") -> list[str]:
    """Decoder command: optional seek and length, constant-rate sampling rounded
    down, optional scale, raw RGB24 frames on stdout.

    Without ``precise_time`` the seek goes before the input (fast, keyframe
    based); with it, after the input (frame accurate).
    """
    args = [binary, "-v", "error", "-nostdin"]
    seek = ["-ss", f"{start:.6f}"] if start is not None else []
    if not precise_time:
        args += seek
    args += ["-i", path]
    if precise_time:
        args += seek
    if duration is not None:
        args += ["-t", f"{duration:.6f}"]
    filters = []
    if fps is not None:
        filters.append(f"fps=fps={fps}:round=down")
    if scale and width and height:
        filters.append(f"scale={width}:{height}")
    if filters:
        args += ["-vf", ",".join(filters)]
    return args + ["-f", "rawvideo", "-pix_fmt", "rgb24", "pipe:1"]


def probe_videos(paths: DataFrame, binary: str = "ffprobe", timeout_s: float = 120) -> DataFrame:
    """Probe every ``path``; returns path, probed_at, probe (JSON text), error,
    plus the typed fields of :func:`reelvec.functions.probes.with_probe_fields`."""
    ensure_importable(paths.sparkSession)
    schema = pa.schema([("path", pa.string()), ("probed_at", pa.timestamp("us", tz="UTC")),
                        ("probe", pa.string()), ("error", pa.string())])

    def run(batches):
        exe = shutil.which(binary)
        for batch in batches:
            out = {"path": [], "probed_at": [], "probe": [], "error": []}
            for p in batch.column("path").to_pylist():
                probe, err = None, None
                if exe is None:
                    err = f"{binary} not found"
                else:
                    try:
                        res = subprocess.run(ffprobe_args(p, exe), capture_output=True,
                                             timeout=timeout_s, check=False)
                        if res.returncode == 0:
                            probe = res.stdout.decode("utf-8", "replace")
                            json.loads(probe)
                        else:
                            err = res.stderr.decode("utf-8", "replace").strip() or "probe failed"
                    except Exception as exc:
                        probe, err = None, f"{type(exc).__name__}: {exc}"
                out["path"].append(p)
                out["probed_at"].append(int(time.time() * 1e6))
                out["probe"].append(probe)
                out["error"].append(err)
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    raw = paths.select("path").mapInArrow(
        run, "path string, probed_at timestamp, probe string, error string")
    return PR.with_probe_fields(raw)


VIDEOS_PER_TASK = 100  # at most, so that a lost task costs minutes

DECODED_SCHEMA = ("video_path string, frame_id int, ts double, height int, width int, "
                  "pixels binary, error string")


def decode_videos(videos: DataFrame, fps: float | None = 1.0, size: int | None = None,
                  multiple: int = 1, start: float | None = None, end: float | None = None,
                  precise_time: bool = False, binary: str = "ffmpeg",
                  timeout_s: float = 3600) -> DataFrame:
    """Decode probed videos into channel-planar frames.

    ``videos`` holds the typed probe fields (``path``, ``duration``,
    ``start_time``, ``width``, ``height``). The trim window and decode size are
    computed as columns first (an empty window or a zero size becomes an
    error), then each file is decoded in its own subprocess.
    """
    ensure_importable(videos.sparkSession)
    t_start, t_len = FR.trim_window(F.col("duration"), F.col("start_time"), start, end)
    new_w, new_h = FR.target_size(F.col("width"), F.col("height"), size, multiple)
    plan = videos.select(
        F.col("path").alias("video_path"), t_start.alias("t_start"), t_len.alias("t_len"),
        new_w.alias("w"), new_h.alias("h"), "width", "height",
        F.when(t_len <= 0, "empty window")
        .when((new_w <= 0) | (new_h <= 0), "zero size").alias("plan_error"))
    trimmed = start is not None or end is not None
    arrow_schema = pa.schema([("video_path", pa.string()), ("frame_id", pa.int32()),
                              ("ts", pa.float64()), ("height", pa.int32()),
                              ("width", pa.int32()), ("pixels", pa.binary()),
                              ("error", pa.string())])

    def decoded(row, exe):
        """Rows of one video with their sizes: its frames, then the error if it failed."""
        args = ffmpeg_args(row["video_path"], fps, row["w"], row["h"],
                           (row["w"], row["h"]) != (row["width"], row["height"]),
                           row["t_start"] if trimmed else None, row["t_len"] if trimmed else None,
                           precise_time, exe)
        size, k, base = row["w"] * row["h"] * 3, 0, row["t_start"] or 0.0
        # What the decoder says goes to a file: a full pipe would block it.
        with tempfile.TemporaryFile() as said:
            proc = subprocess.Popen(args, stdout=subprocess.PIPE, stderr=said)
            late = threading.Event()
            watch = threading.Timer(timeout_s, lambda: (late.set(), proc.kill()))
            watch.start()
            try:
                while len(buf := proc.stdout.read(size)) == size:
                    chw = np.frombuffer(buf, np.uint8).reshape(row["h"], row["w"], 3).transpose(2, 0, 1)
                    yield {"frame_id": k, "ts": base + k / fps if fps else None, "height": row["h"],
                           "width": row["w"], "pixels": np.ascontiguousarray(chw).tobytes()}, size
                    k += 1
                code = proc.wait()
            finally:
                watch.cancel()
                proc.kill()
                proc.wait()
            if late.is_set():
                yield {"frame_id": k, "error": f"decoder stopped after {timeout_s:g} s"}, 64
            elif code:
                said.seek(0)
                message = said.read().decode("utf-8", "replace").strip()
                yield {"frame_id": k, "error": message or f"decoder exited with status {code}"}, 64

    def run(batches):
        exe = shutil.which(binary)
        out = BatchBuilder(arrow_schema)
        for batch in batches:
            for row in batch.to_pylist():
                err = row["plan_error"] or (None if exe else f"{binary} not found")
                for values, size in [({"error": err}, 64)] if err else decoded(row, exe):
                    if (b := out.add({"video_path": row["video_path"], **values}, size)) is not None:
                        yield b
        if (b := out.flush()) is not None:
            yield b

    # Videos are few bytes here but long work: deal them out by number, not by size.
    tasks = tasks_for(plan.sparkSession, plan.count(), VIDEOS_PER_TASK)
    return plan.repartition(tasks).mapInArrow(run, DECODED_SCHEMA)

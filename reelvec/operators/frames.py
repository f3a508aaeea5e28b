"""Frame arithmetic: trim windows, decode sizes, resampling and time labels.

These are column expressions on one row per video (or per frame) and follow
the decoder's conventions: a requested window is clamped to the stream, the
short side is scaled to a target and both sides are floored to a multiple of
the patch size, and constant-rate resampling keeps the last source frame of
each output slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trim_window(duration: Column, s0: Column, a: float | None, b: float | None):
    """Clamped (start, duration) for a requested window [a, b) in seconds.

    start = max(s0, a); d1 = D - (start - a); duration = min(d1, b - start).
    The clamp, not the request offset, is subtracted from D, as the decoder
    seeks to ``start`` and reads ``D`` minus what it skipped past ``a``.
    """
    if a is None:
        start = s0
        d1 = duration
    else:
        start = F.greatest(s0, F.lit(float(a)))
        d1 = duration - (start - F.lit(float(a)))
    length = d1 if b is None else F.least(d1, F.lit(float(b)) - start)
    return start, length


def target_size(width: Column, height: Column, size: int | None, multiple: int):
    """Decode size: short side scaled to ``size`` (half-to-even rounding), then
    both sides floored to a multiple of ``multiple``."""
    m = F.lit(multiple)
    if size is None:
        return (F.floor(width / m) * m).cast("int"), (F.floor(height / m) * m).cast("int")
    short = F.least(width, height).cast("double")
    # A side of 0 has no scale; it stays 0 and is reported as such.
    k = F.when(short > 0, F.lit(float(size)) / short).otherwise(F.lit(0.0))
    new_w = (F.floor(F.bround(width.cast("double") * k, 0) / m) * m).cast("int")
    new_h = (F.floor(F.bround(height.cast("double") * k, 0) / m) * m).cast("int")
    return new_w, new_h


def resampled_count(n_src: Column, src_fps: Column, fps: float) -> Column:
    """Output frames of constant-rate sampling: floor(n * fps / src_fps)."""
    return F.floor(n_src.cast("double") * F.lit(float(fps)) / src_fps).cast("int")


def source_index(k: Column, src_fps: Column, fps: float, n_src: Column) -> Column:
    """Source frame shown by output frame k: ceil((k+1) * src_fps / fps) - 1.

    Rounding of rates such as 24000/1001 can lead past the last frame, which is
    then the one shown.
    """
    index = F.ceil((k + 1).cast("double") * src_fps / F.lit(float(fps))) - 1
    return F.least(index, n_src - 1).cast("int")


def output_frames(count: Column) -> Column:
    """0..count-1 as an array, empty for count <= 0 (``sequence(0, -1)`` is not empty)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>"))


def spread_timestamp(start: Column, duration: Column, i: Column, n: Column) -> Column:
    """Evenly spread labels over the clip, end included; ``start`` when n = 1."""
    return F.when(n == 1, start).otherwise(start + i.cast("double") * duration / (n - 1))


def trim_frames(frames, start: Column, duration: Column, ts_col: str = "ts"):
    """Keep frames whose time label lies in [start, start + duration)."""
    ts = F.col(ts_col)
    return frames.where((ts >= start) & (ts < start + duration))


def whole_seconds(ticks: Column, rate: Column) -> Column:
    """floor(ticks / rate), free of the rounding errors of a division."""
    near = F.floor(ticks / rate)
    return F.when(near * rate > ticks, near - 1).when((near + 1) * rate <= ticks, near + 1).otherwise(near)


def resample_by_times(frames: DataFrame, rate: str, block: int = 4096) -> DataFrame:
    """1 frame/s sampling of videos by their frames' own times.

    ``frames`` has ``video_path``, ``src_frame``, ``begins`` and ``shown``, the last two in
    units of which ``rate`` make a second. Output frame k shows the last source frame that
    begins before k + 1 seconds, up to the last whole second of the video.

    A frame covers the seconds from its own to that of the next frame with another one.
    The next one is looked up among ``block`` seconds, and across blocks among one row for
    each of them, so no task sees a whole video.
    """
    second = whole_seconds(F.col("begins"), F.col(rate))
    end = whole_seconds(F.col("begins") + F.col("shown"), F.col(rate))
    last = frames.groupBy("video_path", second.alias("second")).agg(
        F.max("src_frame").alias("src_frame"), F.max(end).alias("end")).withColumn("block", F.floor(F.col("second") / block))
    blocks = last.groupBy("video_path", "block").agg(F.min("second").alias("first"), F.max("end").alias("end"))
    later = Window.partitionBy("video_path").orderBy("block")
    blocks = blocks.select("video_path", "block", F.lead("first").over(later).alias("next_first"),
                           F.max("end").over(Window.partitionBy("video_path")).alias("video_end"))
    inside = F.lead("second").over(Window.partitionBy("video_path", "block").orderBy("second"))
    shown = last.drop("end").withColumn("next", inside).join(blocks, ["video_path", "block"]).withColumn(
        "until", F.coalesce("next", "next_first", "video_end"))
    return shown.where("until > second").select(
        "video_path", F.explode(F.sequence("second", F.col("until") - 1)).alias("out_frame"), "src_frame"
    ).withColumn("out_frame", F.col("out_frame").cast("int"))

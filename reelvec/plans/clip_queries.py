"""Queries over the raw proxy clips: integrity, decoding, brightness, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelvec.operators import encoders as EN
from reelvec.operators import frames as FR
from reelvec.session import shared_dir
from reelvec.sources import clips as CL
from reelvec.sources.tables import read_table


def _clips(spark, folder):
    return read_table(spark, folder, "raw_clips")


def _decoded(spark, clips, fps):
    """Frames decoded once into the run's folder; invalid and failed clips go to tables beside them."""
    run = shared_dir(spark, "decode")
    fp = CL.fingerprints(clips)
    CL.invalid_clips(fp).write.parquet(f"{run}/invalid_clips")
    CL.decode_frames(clips, fp, fps).write.parquet(f"{run}/frames")
    frames = spark.read.parquet(f"{run}/frames")
    frames.where("error IS NOT NULL").select("video_path", "frame_id", "error").write.parquet(f"{run}/errors")
    return frames.where("error IS NULL").drop("error")


def clip_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct clip row: copies, frame size and the first problem found."""
    return CL.integrity(_clips(spark, folder))


def split_clip_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Every source frame of each valid clip, channel-planar; invalid clips are reported."""
    return (_decoded(spark, _clips(spark, folder), None)
            .select("video_path", "frame_id", "height", "width", "pixels"))


def resample_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Source frame shown by each output frame of 1 frame/s sampling."""
    return CL.resample_index_table(_clips(spark, folder), fps=1.0)


def frame_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Frame time offsets at a fixed 1 s step and spread over the clip duration."""
    return CL.timestamp_table(_clips(spark, folder), fps=1.0)


def decode_clip_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Frames at one per second, native size, no trim, with time labels."""
    return _decoded(spark, _clips(spark, folder), 1.0)


def skip_static_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Which 1 frame/s frames the encoder needs; the others reuse the last encoded frame's vectors."""
    run, clips = shared_dir(spark, "static_frames"), _clips(spark, folder)
    CL.static_frames(clips, CL.fingerprints(clips)).write.parquet(f"{run}/frames")
    frames = spark.read.parquet(f"{run}/frames")
    frames.where("error IS NOT NULL").select("video_path", "frame_id", "error").write.parquet(f"{run}/errors")
    return frames.where("error IS NULL").drop("error")


def frame_brightness(spark: SparkSession, folder: str) -> DataFrame:
    """Mean luma of every source frame; dark frames are below 16."""
    return CL.frame_brightness(_clips(spark, folder))


def resize_frames(spark: SparkSession, folder: str, size: int = 4,
                  multiple: int = 2, method: str = "bicubic") -> DataFrame:
    """1 frame/s frames rescaled to each clip's target size where it differs."""
    frames = _decoded(spark, _clips(spark, folder), 1.0)
    w, h = FR.target_size(F.col("width"), F.col("height"), size, multiple)
    return EN.resize_frames(frames.withColumn("new_width", w).withColumn("new_height", h), method)


def _encoded(spark, clips, spec, tokens=False):
    """Encode once into the run folder; failed frames go to an errors table."""
    run = shared_dir(spark, "encode")
    enc = (EN.encode_clip_tokens(clips, spec) if tokens else EN.encode_clips(clips, spec))
    enc.write.parquet(f"{run}/encoded")
    written = spark.read.parquet(f"{run}/encoded")
    ok, bad = EN.split_errors(written)
    bad.write.parquet(f"{run}/errors")
    return ok


def embed_clip_patches(spark: SparkSession, folder: str) -> DataFrame:
    """One vector per 2x2 patch of every frame, from the stand-in patch encoder."""
    ok = _encoded(spark, _clips(spark, folder), EN.PatchProjection())
    return ok.select("video_path", "frame_id", "grid_rows", "grid_cols", "embeddings")


def embed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Summary token then four patch tokens per frame, one row per token."""
    ok = _encoded(spark, _clips(spark, folder), EN.TokenProjection(), tokens=True)
    return ok.select("video_path", "frame_id",
                     F.posexplode("tokens").alias("patch_id", "embeddings"))


def embed_pooler(spark: SparkSession, folder: str) -> DataFrame:
    """The stand-in encoder's own summary vector per frame."""
    ok = _encoded(spark, _clips(spark, folder), EN.TokenProjection(), tokens=True)
    return ok.select("video_path", "frame_id", F.col("pooler").alias("hidden_state"))


# ---------------------------------------------------------------- check SQL
# DuckDB statements over the input tables registered as views under their own
# names; tests compare them with the Spark queries.

_VALID_CLIPS = """d AS (
    SELECT video_path, width, height, src_fps, start_time, duration, rgb, count(*) AS copies
    FROM raw_clips GROUP BY ALL),
v AS (
    SELECT *, CAST(octet_length(rgb) // (height * width * 3) AS INTEGER) AS n
    FROM d
    WHERE octet_length(rgb) > 0 AND height * width > 0
      AND octet_length(rgb) % (height * width * 3) = 0
      AND video_path IN (SELECT video_path FROM d GROUP BY video_path HAVING count(*) = 1))"""

CLIP_INTEGRITY_SQL = """
WITH d AS (
    SELECT video_path, width, height, src_fps, start_time, duration, rgb, count(*) AS copies
    FROM raw_clips GROUP BY ALL),
x AS (SELECT *, CAST(height AS BIGINT) * width * 3 AS fb, octet_length(rgb) AS nb,
             count(*) OVER (PARTITION BY video_path) AS variants FROM d)
SELECT video_path, copies, fb AS frame_bytes,
       CASE WHEN fb > 0 THEN nb // fb END AS whole_frames,
       CASE WHEN fb > 0 THEN nb % fb END AS remainder,
       CASE WHEN variants > 1 THEN 'conflict' WHEN nb = 0 THEN 'empty'
            WHEN fb > 0 AND nb % fb > 0 THEN 'truncated'
            WHEN duration IS NULL THEN 'no_duration' END AS problem
FROM x
"""

RESAMPLE_INDEXES_SQL = f"""
WITH {_VALID_CLIPS},
k AS (SELECT video_path, src_fps, unnest(range(CAST(floor(n * 1.0 / src_fps) AS BIGINT))) AS k
      FROM v)
SELECT video_path, CAST(k AS INTEGER) AS out_frame,
       CAST(ceil((k + 1) * src_fps / 1.0) - 1 AS INTEGER) AS src_frame
FROM k
"""

FRAME_TIMESTAMPS_SQL = f"""
WITH {_VALID_CLIPS},
f AS (SELECT video_path, start_time,
             unnest(range(CAST(floor(n * 1.0 / src_fps) AS BIGINT))) AS k FROM v),
s AS (SELECT video_path, start_time, duration, n, unnest(range(n)) AS k FROM v)
SELECT video_path, 'fps' AS mode, CAST(k AS INTEGER) AS frame_id, start_time + k * 1.0 AS ts
FROM f
UNION ALL
SELECT video_path, 'spread', CAST(k AS INTEGER),
       CASE WHEN duration IS NULL THEN NULL WHEN n = 1 THEN start_time
            ELSE start_time + k * duration / (n - 1) END
FROM s
"""

"""Reshaping between per-frame vector lists and per-patch rows.

All three are ``posexplode`` on a column already in the row: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_patch_grid(frames: DataFrame) -> DataFrame:
    """One row per grid cell, row-major: cell (r, c) takes vector ``r*grid_cols + c``.

    Frames with fewer vectors than cells give no rows; extra vectors are ignored.
    Input columns: video_path, frame_id, grid_rows, grid_cols, embeddings (+ any
    others, which are dropped).
    """
    g = F.col("grid_rows") * F.col("grid_cols")
    return (
        frames.where(F.size("embeddings") >= g)
        .select("video_path", "frame_id", "grid_cols",
                F.posexplode(F.slice("embeddings", 1, F.greatest(g, F.lit(0))))
                .alias("_pos", "embeddings"))
        .select("video_path", "frame_id",
                (F.col("_pos") / F.col("grid_cols")).cast("int").alias("row_idx"),
                (F.col("_pos") % F.col("grid_cols")).cast("int").alias("col_idx"),
                "embeddings")
    )


def flatten_tokens(frames: DataFrame, vectors_col: str = "embeddings") -> DataFrame:
    """One row per vector of each frame, numbered by its position (``patch_id``)."""
    return frames.select("video_path", "frame_id",
                         F.posexplode(vectors_col).alias("patch_id", "embeddings"))


def explode_frame_vectors(pooled: DataFrame, vec_col: str = "pooled") -> DataFrame:
    """A video's pooled vectors, ordered by frame, to rows numbered 0, 1, 2, ...

    The number is the position in the video's list, so rejected or missing
    frames close the gap. The position is computed with a two-level prefix
    count instead of collecting each video's list into one row.
    """
    from reelvec.operators.positions import position_within

    ranked = position_within(pooled.withColumn("_one", F.lit(1)), ["video_path"],
                             "frame_id", "_one", out="_pos")
    return ranked.select("video_path", F.col("_pos").cast("int").alias("frame_id"),
                         F.col(vec_col).alias("frame_embeddings"))

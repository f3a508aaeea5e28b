"""Streaming queries: each runs its stream over the available input, then
returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelvec.session import shared_dir
from reelvec.streaming import jobs as SJ


def stream_frame_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per-video frame arrival progress kept by a streaming query."""
    return SJ.frame_progress(spark, folder, shared_dir(spark, "stream_frame_progress"))


def stream_dedupe_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each frame once, at its latest version, from the message stream."""
    return SJ.dedupe_messages(spark, folder, shared_dir(spark, "stream_dedupe"))


def stream_run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Live per-video run status kept from the log stream."""
    return SJ.run_status(spark, folder, shared_dir(spark, "stream_run_status"))


def stream_patch_append(spark: SparkSession, folder: str) -> DataFrame:
    """Patch rows appended by the streaming form of the extraction job."""
    return SJ.patch_append(spark, folder, shared_dir(spark, "stream_patch_append"))


# ---------------------------------------------------------------- check SQL
# Batch answers the streaming queries must reach once all input has arrived.

STREAM_FRAME_PROGRESS_SQL = """
SELECT video_path, count(DISTINCT frame_id) AS frames, count(*) AS messages,
       max(emitted_at) AS last_emitted, max(frame_id) AS max_frame
FROM frame_features GROUP BY video_path
"""

STREAM_DEDUPE_MESSAGES_SQL = """
SELECT video_path, frame_id, grid_rows, grid_cols, embeddings, emitted_at
FROM frame_features
QUALIFY row_number() OVER (PARTITION BY video_path, frame_id ORDER BY emitted_at DESC) = 1
"""

"""Named input tables stored as Parquet files in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "video_files", "video_probes", "raw_clips", "frame_features", "patch_store",
    "collection_fields", "worker_log", "search_requests", "video_labels",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; columns are pruned by the callers' selects."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

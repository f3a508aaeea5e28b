"""Whole extraction runs over folders of delivered video files, into one lasting collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelvec.operators import collection as C
from reelvec.operators import encoders as EN
from reelvec.operators import messages as M
from reelvec.operators.lasting import LastingCollection
from reelvec.session import ensure_importable, shared_dir
from reelvec.sources import avi
from reelvec.sources.files import scan_files, video_files


def patch_collection(spark: SparkSession, root: str, fields: DataFrame) -> LastingCollection:
    """The patch collection under ``root``, which runs add to; made as declared if absent."""
    collection = LastingCollection(
        spark, root, C.PATCH_COLLECTION, C.require_declared(fields, C.PATCH_COLLECTION, C.PATCH_FIELDS))
    collection.create()
    return collection


def patch_rows(frames: DataFrame) -> DataFrame:
    """One row for each grid cell of encoded frames, without ids."""
    cells = F.slice("embeddings", F.lit(1), F.greatest(F.col("grid_rows") * F.col("grid_cols"), F.lit(0)))
    return frames.select("video_path", "frame_id", "grid_cols", F.posexplode(cells).alias("at", "embeddings")).select(
        "video_path", F.col("frame_id").cast("smallint"), F.expr("smallint(at div grid_cols)").alias("row_idx"),
        F.expr("smallint(at % grid_cols)").alias("col_idx"), "embeddings")


def extract_delivery(spark: SparkSession, folder: str, run: str, collection: LastingCollection, fields: DataFrame,
                     encoder, fps: int = 1) -> DataFrame:
    """Find, decode and encode the videos of a folder and append their patch vectors as ``run``.

    Paths are kept relative to the folder. A run that was stopped can be started again
    under its name: its rows get into the collection together, and once. Returns one row
    with ``videos_found``, ``frames_loaded``, ``errors`` and ``rows_appended``. It is also
    written as a table, beside one with the reason for each failed file and rejected frame.
    """
    specs = C.declared_fields(fields, C.PATCH_COLLECTION)
    place = shared_dir(spark, "delivery")
    folder = folder.rstrip("/")
    videos = video_files(scan_files(spark, folder)).select(
        F.col("path").alias("uri"), F.expr(f"substring(path, {len(folder) + 2})").alias("video_path"))
    ranges = avi.frame_ranges(videos, fps)
    ensure_importable(spark)
    avi.dealt_out(ranges).mapInArrow(
        lambda batches: EN.feature_batches(avi.range_frames(batches), encoder), EN.FEATURES_SCHEMA).withColumn(
        "error", F.coalesce("error", M.patch_reject_reason(C.field_option(specs, "embeddings", "dim"),
                                                           C.field_option(specs, "video_path", "max_length")))
    ).write.parquet(f"{place}/frames")
    frames = spark.read.parquet(f"{place}/frames")
    frames.where("error is not null").select("video_path", "frame_id", F.col("error").alias("reason")).union(
        ranges.where("error is not null").select("video_path", F.lit(None).cast("int"), "error")).write.parquet(
        f"{place}/problems")
    collection.append(patch_rows(frames.where("error is null")), run)
    rows = next(e["rows"] for e in collection.events() if e.get("append") == run)
    found = [videos.count(), frames.where("embeddings is not null").count(),
             spark.read.parquet(f"{place}/problems").count(), rows]
    report = spark.createDataFrame([(run, *found)], "run string, videos_found long, frames_loaded long, errors long, "
                                                    "rows_appended long")
    report.write.parquet(f"{place}/report")
    return spark.read.parquet(f"{place}/report")

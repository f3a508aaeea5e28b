"""End-to-end pipelines from decodable input to collection rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelvec.operators import collection as C
from reelvec.operators import encoders as EN
from reelvec.plans import archive_queries as AQ
from reelvec.plans import jobs as J
from reelvec.session import shared_dir
from reelvec.sources import video as VD
from reelvec.sources.tables import read_table


def extract_from_video_files(spark: SparkSession, folder: str, start: float | None = 3.0,
                             end: float | None = 20.0, size: int | None = 224,
                             multiple: int = 14) -> DataFrame:
    """Decode listed, successfully probed video files at 1 frame/s, trimmed and
    resized for a 14-pixel patch encoder, with ffmpeg on the executors.

    Returns the frames plus one row with an ``error`` for every video that
    could not be decoded (where no decoder is installed, every video reports it).
    """
    files = AQ.video_listing(spark, folder).select("path")
    probed = (AQ.probed(spark, folder)
              .where(F.col("error").isNull() & F.col("has_video") & F.col("duration").isNotNull()))
    videos = files.join(probed, "path")
    return VD.decode_videos(videos, fps=1.0, size=size, multiple=multiple, start=start, end=end)


def extract_clip_patch_collection(spark: SparkSession, folder: str) -> DataFrame:
    """The whole extraction path from raw clips: decode at 1 frame/s, run the
    patch encoder once (one model per worker), and from that single encoding
    append checked patch rows and then mean-pooled frame rows to their
    collections, with rejected frames and encoder failures quarantined.
    Returns the patch rows.

    The bundled encoder is the fixed NumPy projection, widened to the
    collection's declared 16 dimensions.
    """
    fields = read_table(spark, folder, "collection_fields")
    specs = C.require_declared(fields, C.PATCH_COLLECTION, C.PATCH_FIELDS)
    dim = C.field_option(specs, "embeddings", "dim")
    run = shared_dir(spark, "clip_extract")
    encoded = EN.encode_clips(read_table(spark, folder, "raw_clips"),
                              EN.PatchProjection(dim=dim), fps=1.0)
    encoded.withColumn("emitted_at", F.current_timestamp()).write.parquet(f"{run}/encoded")
    written = spark.read.parquet(f"{run}/encoded")
    messages, errors = EN.split_errors(written)
    errors.write.parquet(f"{run}/encoder_errors")
    store = read_table(spark, folder, "patch_store")
    existing = {C.PATCH_COLLECTION: [store], C.POOLED_COLLECTION: [store]}
    # One encoding feeds both features: patch rows first, then pooled frame vectors.
    result = J.run_phases(spark, messages, existing, fields, f"{run}/collections",
                          [J.Phase("video_embedding"), J.Phase("video_embedding_pooling")])
    return result[0].appended

"""Encoding proxy clips with released models, comparing models, compressing their vectors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelvec.functions import vectors as V
from reelvec.operators import codebooks as CB
from reelvec.operators import encoders as EN
from reelvec.operators import messages as M
from reelvec.plans import vector_queries as VQ
from reelvec.session import materialize, shared_dir
from reelvec.sources.tables import read_table


def _encoded(clips: DataFrame, model: bytes, name: str) -> DataFrame:
    return materialize(EN.encode_clips(clips, EN.OnnxPatchModel(bytes(model)), fps=1.0), name)


def newest_encoder(models: DataFrame) -> EN.OnnxPatchModel | None:
    """The version released last, of equal times the highest; None if there is none."""
    model = models.orderBy(F.col("released_at").desc(), F.col("version").desc()).first()
    return model and EN.OnnxPatchModel(bytes(model["model"]))


def extract_with_neural_encoder(spark: SparkSession, folder: str) -> DataFrame:
    """Patch vectors of each clip's 1 frame/s frames from the newest released encoder.

    Frames that the encoder fails on are written to a table of errors; the others stay.
    """
    encoder, clips = newest_encoder(read_table(spark, folder, "encoder_models")), read_table(spark, folder, "raw_clips")
    if encoder is None:
        encoder, clips = EN.PatchProjection(), clips.limit(0)
    run = shared_dir(spark, "neural_encoder")
    EN.encode_clips(clips, encoder, fps=1.0).write.parquet(f"{run}/frames")
    frames, errors = EN.split_errors(spark.read.parquet(f"{run}/frames"))
    errors.write.parquet(f"{run}/errors")
    return frames.select("video_path", "frame_id", "grid_cols", F.posexplode("embeddings").alias("at", "embeddings")).select(
        "video_path", "frame_id", F.expr("int(at div grid_cols)").alias("row_idx"),
        F.expr("int(at % grid_cols)").alias("col_idx"), "embeddings")


def mean_similarities(vectors: DataFrame) -> DataFrame:
    """Mean cosine over all pairs of rows (label, vec) with equal and with different labels.

    The dot products of all pairs add up to half of the squared length of the
    unit vectors' sum, less their own squares. So no pair is ever formed.
    """
    unit = vectors.select("label", V.normalize(F.col("vec")).alias("u"))
    sums = unit.groupBy("label").agg(F.count("*").alias("n"), *[
        F.sum(F.get("u", F.lit(i))).alias(f"s{i}") for i in range(M.DIM)], F.sum(V.dot(F.col("u"), F.col("u"))).alias("own"))
    squares = reduce(lambda a, b: a + b, [F.col(f"s{i}") * F.col(f"s{i}") for i in range(M.DIM)])
    total = sums.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("videos"), F.sum((squares - F.col("own")) / 2).alias("same"),
        F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("same_pairs"), F.sum("own").alias("own"),
        *[F.sum(f"s{i}").alias(f"s{i}") for i in range(M.DIM)])
    pairs = F.col("videos") * (F.col("videos") - 1) / 2
    return total.select(
        "videos", F.try_divide("same", "same_pairs").alias("same_label"),
        F.try_divide((squares - F.col("own")) / 2 - F.col("same"), pairs - F.col("same_pairs")).alias("other_label"))


def compare_encoder_models(spark: SparkSession, folder: str) -> DataFrame:
    """How alike each encoder version finds videos with the same label, and with different ones."""
    labels = materialize(VQ.usable_labels(spark, folder).where("label IS NOT NULL"), "labels")
    clips = read_table(spark, folder, "raw_clips").join(
        labels.select("video_path"), "video_path", "left_semi")
    results = []
    for model in read_table(spark, folder, "encoder_models").collect():  # a handful of released versions
        patches = _encoded(clips, model["model"], "compared_clips").where("error IS NULL").select(
            "video_path", F.explode("embeddings").alias("vec"))
        videos = M.mean_vectors(patches, ["video_path"], "vec", M.DIM, "_n").where(~V.is_zero(F.col("vec"))).join(
            labels, "video_path")
        results.append(mean_similarities(videos).select(F.lit(model["version"]).cast("long").alias("version"), "*"))
    none = spark.createDataFrame([], "version long, videos long, same_label double, other_label double")
    return reduce(DataFrame.unionByName, results or [none])


def compress_patch_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Stored patch vectors as eight one-byte codes, with the vectors that these stand for.

    The codebooks are written as a table (slice, code, entry) beside the codes.
    """
    e = F.col("embeddings")
    finite = ~F.exists(e, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = read_table(spark, folder, "patch_store").where((F.size(e) == M.DIM) & finite)
    books, run = CB.learn_codebooks(rows, "id", "embeddings"), shared_dir(spark, "codebooks")
    spark.createDataFrame(
        [(i, code, [float(x) for x in entry]) for i, book in enumerate(books) for code, entry in enumerate(book)],
        "slice int, code int, entry array<float>").write.parquet(f"{run}/codebooks")
    return CB.encode(rows, "id", "embeddings", books)

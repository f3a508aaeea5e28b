"""Streaming jobs over encoder messages and worker logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelvec.functions import logs as L
from reelvec.operators import collection as C
from reelvec.operators import messages as M
from reelvec.plans import jobs as J
from reelvec.plans.log_queries import video_status
from reelvec.streaming.changelog import batch_folder, latest, run_changelog, stream_table


def frame_progress(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Per video: distinct frames, messages, latest emission and largest frame id.

    Two stateful queries: counts over all messages, and distinct frames after
    a streaming dedupe keyed on (video_path, frame_id). No watermark is set, so
    late and repeated rows always count.
    """
    stream = stream_table(spark, folder, "frame_features")
    counts = stream.groupBy("video_path").agg(
        F.count(F.lit(1)).alias("messages"), F.max("emitted_at").alias("last_emitted"),
        F.max("frame_id").alias("max_frame"))
    run_changelog(counts, f"{work}/counts", f"{work}/_checkpoints/counts")
    frames = (stream.select("video_path", "frame_id").dropDuplicates()
              .groupBy("video_path").agg(F.count(F.lit(1)).alias("frames")))
    run_changelog(frames, f"{work}/frames", f"{work}/_checkpoints/frames")
    a = latest(spark, f"{work}/counts", ["video_path"])
    b = latest(spark, f"{work}/frames", ["video_path"])
    return (a.join(b, "video_path")
            .select("video_path", "frames", "messages", "last_emitted", "max_frame"))


def newer_messages(batch: DataFrame, batch_id: int, log: str) -> DataFrame:
    """The batch's latest message per frame, if none so late came in an earlier batch.

    ``log`` holds the earlier batches' rows with their frame and ``emitted_at``. Only
    these columns are read, so no vectors are kept as state.
    """
    spark = batch.sparkSession
    latest = M.latest_messages(batch)
    if batch_id == 0 or not C.table_exists(spark, log):
        return latest
    before = spark.read.parquet(log).where(F.col("batch_id") < batch_id).groupBy(*M.FRAME_KEY).agg(
        F.max("emitted_at").alias("_before"))
    return (latest.join(before, [*M.FRAME_KEY], "left")
            .where("_before IS NULL OR emitted_at > _before").drop("_before"))


def dedupe_messages(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Latest message per frame, however late or often its copies arrive."""
    out = f"{work}/latest"

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        newer_messages(batch_df, batch_id, out).write.mode("overwrite").parquet(batch_folder(out, batch_id))

    run_changelog(stream_table(spark, folder, "frame_features"), out, f"{work}/_checkpoints/latest",
                  mode="append", handler=handle)
    return latest(spark, out, ["video_path", "frame_id"]).select(
        "video_path", "frame_id", "grid_rows", "grid_cols", "embeddings", "emitted_at")


def run_status(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Live per-video status from the log stream; late lines are never dropped."""
    stream = stream_table(spark, folder, "worker_log")
    lines = stream.dropDuplicates(["logged_at", "level", "message"])
    parsed = L.parse_lines(lines, dedupe=False)
    status = video_status(parsed, finalize=False)
    run_changelog(status, f"{work}/status", f"{work}/_checkpoints/status")
    return video_status_final(latest(spark, f"{work}/status", ["path"]))


def video_status_final(agg: DataFrame) -> DataFrame:
    status = (F.when(F.col("error_count") > 0, "failed")
              .when(F.col("finished"), "finished").otherwise("running"))
    return (agg.where(F.col("started_at").isNotNull()).withColumn("status", status)
            .select("path", "started_at", F.col("loaded_frames").cast("bigint"), "error_count",
                    "last_error", "finished", "status"))


def patch_append(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Streaming patch extraction with exactly-once batches.

    Each micro-batch takes the messages that are newer than what earlier batches
    had of their frame, checks them like the batch job, and writes accepted rows,
    rejected frames and per-frame decisions into its own batch folders. A copy of
    a message adds nothing, however late. Ids continue after every id already
    stored. The collection is the accepted rows of each frame's latest decision.
    """
    fields = spark.read.parquet(f"{folder}/collection_fields.parquet")
    specs = C.require_declared(fields, C.PATCH_COLLECTION, C.PATCH_FIELDS)
    dim = C.field_option(specs, "embeddings", "dim")
    max_len = C.field_option(specs, "video_path", "max_length")
    store = spark.read.parquet(f"{folder}/patch_store.parquet")
    rows_dir, decision_dir, quarantine_dir = (f"{work}/collection", f"{work}/decisions",
                                             f"{work}/quarantine")

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        s = batch_df.sparkSession
        stage = batch_folder(f"{work}/staged", batch_id)
        (newer_messages(batch_df, batch_id, decision_dir)
         .withColumn("patch_reason", M.patch_reject_reason(dim, max_len))
         .withColumn("n_cells", F.col("grid_rows") * F.col("grid_cols"))
         .write.mode("overwrite").parquet(stage))
        staged = s.read.parquet(stage)
        prior = [store]
        if batch_id and C.table_exists(s, rows_dir):
            prior.append(s.read.parquet(rows_dir).where(F.col("batch_id") < batch_id).select("id"))
        base = J._max_existing_id(prior)
        J.patch_rows(staged, base).write.mode("overwrite").parquet(batch_folder(rows_dir, batch_id))
        (staged.where(F.col("patch_reason").isNotNull())
         .select("video_path", "frame_id", F.col("patch_reason").alias("reason"))
         .write.mode("overwrite").parquet(batch_folder(quarantine_dir, batch_id)))
        (staged.select("video_path", "frame_id", "emitted_at", F.col("patch_reason").isNull().alias("accepted"))
         .write.mode("overwrite").parquet(batch_folder(decision_dir, batch_id)))

    run_changelog(stream_table(spark, folder, "frame_features"), rows_dir, f"{work}/_checkpoints/append",
                  mode="append", handler=handle)
    w = Window.partitionBy("video_path", "frame_id").orderBy(F.col("batch_id").desc())
    current = (spark.read.parquet(decision_dir).withColumn("_rn", F.row_number().over(w))
               .where("_rn = 1 AND accepted")
               # Not narrowed to the collection's type: rejected frames may have larger numbers.
               .select("video_path", "frame_id", "batch_id"))
    return (spark.read.parquet(rows_dir)
            .join(current, ["video_path", "frame_id", "batch_id"], "left_semi")
            .select("id", "video_path", "frame_id", "row_idx", "col_idx", "embeddings"))

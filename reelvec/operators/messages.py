"""Encoder frame messages: one row per sampled frame with its patch-vector grid.

Messages can arrive twice or late, so most jobs first keep, per
``(video_path, frame_id)``, the message with the latest ``emitted_at``. The
dedupe is a ``row_number() = 1`` window, which Spark plans with a map-side
group limit: each task keeps one row per frame before the shuffle, and the
shuffle is keyed on the frame, so one very long video still spreads evenly.

Jobs that only need a small summary of each message (a pooled vector, a few
flags) compute it row-locally *before* the dedupe so that the shuffle moves
16 numbers per frame instead of the whole grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelvec.functions import vectors as V
from reelvec.functions.paths import utf8_length

FRAME_KEY = ("video_path", "frame_id")
DIM = 16                 # declared vector width of the collection
MAX_INT16 = 32767        # frame_id, row_idx and col_idx are stored as INT16
MAX_PATH_BYTES = 512     # declared max_length of video_path


def latest_per_key(df: DataFrame, keys=FRAME_KEY, order_col: str = "emitted_at") -> DataFrame:
    """Keep one row per key: the one with the largest ``order_col``."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_messages(ff: DataFrame) -> DataFrame:
    return latest_per_key(ff)


def cells(df: DataFrame) -> Column:
    return F.col("grid_rows") * F.col("grid_cols")


def patch_reject_reason(dim: int = DIM, max_path_bytes: int = MAX_PATH_BYTES) -> Column:
    """Why a frame cannot go to the patch collection; null when it can.

    A frame needs at least ``grid_rows*grid_cols`` vectors, the first that many
    of the declared width, a frame_id and grid that fit INT16, and a path within
    the declared byte length.
    """
    g = F.col("grid_rows") * F.col("grid_cols")
    used = F.slice(F.col("embeddings"), 1, F.greatest(g, F.lit(0)))
    return (F.when((F.col("grid_rows") < 0) | (F.col("grid_cols") < 0), "bad_grid")
            .when(F.size("embeddings") < g, "too_few_vectors")
            .when(~V.all_width(used, dim), "bad_dim")
            .when((F.col("frame_id") > MAX_INT16) | (F.col("frame_id") < -MAX_INT16 - 1),
                  "frame_id_range")
            .when(utf8_length(F.col("video_path")) > max_path_bytes, "path_too_long")
            .when((F.col("grid_rows") > MAX_INT16 + 1) | (F.col("grid_cols") > MAX_INT16 + 1),
                  "index_range"))


def pooled_reject_reason(dim: int = DIM, max_path_bytes: int = MAX_PATH_BYTES) -> Column:
    """Why a frame cannot go to the pooled collection; null when it can."""
    return (F.when(F.size("embeddings") < 1, "no_vectors")
            .when(~V.all_width(F.col("embeddings"), dim), "bad_dim")
            .when((F.col("frame_id") > MAX_INT16) | (F.col("frame_id") < -MAX_INT16 - 1),
                  "frame_id_range")
            .when(utf8_length(F.col("video_path")) > max_path_bytes, "path_too_long"))


def stats_patch_reason(max_path_bytes: int = MAX_PATH_BYTES) -> Column:
    """:func:`patch_reject_reason` from precomputed message statistics."""
    g = F.col("grid_rows") * F.col("grid_cols")
    return (F.when((F.col("grid_rows") < 0) | (F.col("grid_cols") < 0), "bad_grid")
            .when(F.col("n_vectors") < g, "too_few_vectors")
            .when(~F.col("used_width_ok"), "bad_dim")
            .when((F.col("frame_id") > MAX_INT16) | (F.col("frame_id") < -MAX_INT16 - 1),
                  "frame_id_range")
            .when(utf8_length(F.col("video_path")) > max_path_bytes, "path_too_long")
            .when((F.col("grid_rows") > MAX_INT16 + 1) | (F.col("grid_cols") > MAX_INT16 + 1),
                  "index_range"))


def stats_pooled_reason(max_path_bytes: int = MAX_PATH_BYTES) -> Column:
    """:func:`pooled_reject_reason` from precomputed message statistics."""
    return (F.when(F.col("n_vectors") < 1, "no_vectors")
            .when(~F.col("width_ok"), "bad_dim")
            .when((F.col("frame_id") > MAX_INT16) | (F.col("frame_id") < -MAX_INT16 - 1),
                  "frame_id_range")
            .when(utf8_length(F.col("video_path")) > max_path_bytes, "path_too_long"))


def pooled_messages(ff: DataFrame, dim: int = DIM) -> DataFrame:
    """Latest message per frame reduced to its mean vector and acceptance flags.

    Columns: video_path, frame_id, n_vectors, width_ok, has_nan, pooled
    (array<double>, null unless every vector has width ``dim``), reason
    (pooled-collection rejection reason). The statistics are computed on each
    message before the dedupe (vectorised, see ``message_stats``), so the
    shuffle carries 16 numbers per frame instead of the grid.
    """
    from reelvec.operators.message_stats import with_message_stats

    small = with_message_stats(
        ff.select("video_path", "frame_id", "emitted_at", "embeddings"), dim)
    small = small.select("video_path", "frame_id", "emitted_at", "n_vectors", "width_ok",
                         "has_nan", "pooled", stats_pooled_reason().alias("reason"))
    return latest_messages(small).drop("emitted_at")


def frame_vectors(ff: DataFrame, dim: int = DIM) -> DataFrame:
    """Frame vectors for analytics: latest message per frame, skipping frames with
    no vectors, a vector of another width, or any NaN; the element-wise mean in double.

    Columns: video_path, frame_id, vec (array<double>).
    """
    return (pooled_messages(ff, dim)
            .where(F.col("width_ok") & ~F.col("has_nan"))
            .select("video_path", "frame_id", F.col("pooled").alias("vec")))


def mean_vectors(df: DataFrame, group_cols, vec_col: str, dim: int = DIM,
                 count_name: str = "n", out: str | None = None) -> DataFrame:
    """Element-wise mean of ``vec_col`` per group, in double, with the row count.

    A plain hash aggregate of ``dim`` sums, so partial aggregation happens
    before the shuffle and a hot group costs no more than any other.
    """
    sums = [F.sum(F.get(F.col(vec_col), i).cast("double")).alias(f"_s{i}") for i in range(dim)]
    agg = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(count_name), *sums)
    return agg.select(*group_cols, count_name,
                      F.array(*[F.col(f"_s{i}") / F.col(count_name) for i in range(dim)])
                      .alias(out or vec_col))

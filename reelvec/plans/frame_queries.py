"""Queries over the encoder's frame messages: pooling, reshaping, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelvec.functions import vectors as V
from reelvec.functions.paths import utf8_length
from reelvec.operators import messages as M
from reelvec.operators import reshape as R
from reelvec.sources.tables import read_table


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "frame_features")


def mean_pool_frames(spark: SparkSession, folder: str) -> DataFrame:
    """One mean vector per frame (latest message, all vectors of width 16)."""
    p = M.pooled_messages(_messages(spark, folder)).where("width_ok")
    return p.select("video_path", "frame_id", V.to_float(F.col("pooled")).alias("pooled"))


def round_bfloat16(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled frame vectors rounded to bfloat16 precision."""
    p = mean_pool_frames(spark, folder)
    return p.select("video_path", "frame_id",
                    V.round_bfloat16_vector(F.col("pooled")).alias("pooled_bf16"))


def explode_patch_grid(spark: SparkSession, folder: str) -> DataFrame:
    """One row per grid cell of each frame's latest message."""
    return R.explode_patch_grid(M.latest_messages(_messages(spark, folder)))


def flatten_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector of each frame's latest message, numbered by position."""
    return R.flatten_tokens(M.latest_messages(_messages(spark, folder)))


def explode_frame_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each video's pooled vectors as rows numbered by position in the video."""
    from reelvec.session import materialize
    p = materialize(mean_pool_frames(spark, folder), "pooled_frames")
    return R.explode_frame_vectors(p, "pooled")


def validate_frame_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Frames whose message repeats or would break the patch collection."""
    from reelvec.operators.message_stats import with_message_stats
    ff = _messages(spark, folder).select(
        "video_path", "frame_id", "emitted_at", "grid_rows", "grid_cols", "embeddings")
    g = F.col("grid_rows") * F.col("grid_cols")
    small = with_message_stats(ff, M.DIM).select(
        "video_path", "frame_id", "emitted_at", "n_vectors",
        (F.col("n_vectors") < g).alias("too_few"),
        (F.col("n_vectors") > g).alias("too_many"),
        (~F.col("width_ok") & (F.col("n_vectors") >= 1)).alias("bad_width"),
        "has_nan",
        (F.col("frame_id") > M.MAX_INT16).alias("id_overflow"),
        (utf8_length(F.col("video_path")) > M.MAX_PATH_BYTES).alias("path_too_long"),
    )
    from pyspark.sql import Window
    w = Window.partitionBy("video_path", "frame_id")
    ranked = small.withColumn("copies", F.count(F.lit(1)).over(w))
    latest = M.latest_per_key(ranked)
    flags = ["too_few", "too_many", "bad_width", "has_nan", "id_overflow", "path_too_long"]
    cond = F.col("copies") > 1
    for f in flags:
        cond = cond | F.col(f)
    return latest.where(cond).select("video_path", "frame_id", "copies", "n_vectors", *flags)


def embedding_dimension_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-dimension count, mean, sample stddev, min and max of accepted patch vectors."""
    latest = M.latest_messages(_messages(spark, folder))
    g = F.col("grid_rows") * F.col("grid_cols")
    used = F.slice("embeddings", 1, F.greatest(g, F.lit(0)))
    ok = latest.where((F.size("embeddings") >= g) & V.all_width(used, M.DIM))
    vecs = ok.select(F.explode(used).alias("v"))
    # One global aggregate with five statistics per dimension: no per-value rows.
    aggs = []
    for i in range(M.DIM):
        x = F.get(F.col("v"), i).cast("double")
        x = F.when(~F.isnan(x), x)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"),
                 F.stddev_samp(x).alias(f"sd{i}"), F.min(x).alias(f"min{i}"),
                 F.max(x).alias(f"max{i}")]
    wide = vecs.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("dim"), F.col(f"n{i}").alias("n"),
                              F.col(f"mean{i}").alias("mean"), F.col(f"sd{i}").alias("stddev"),
                              F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
                     for i in range(M.DIM)])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


# ---------------------------------------------------------------- check SQL
# DuckDB statements over the input tables registered as views under their own
# names. Tests run them beside the Spark queries and compare the results.

LATEST_MESSAGES_CTE = """
latest AS (
    SELECT * FROM frame_features
    QUALIFY row_number() OVER (PARTITION BY video_path, frame_id
                               ORDER BY emitted_at DESC) = 1)"""

MEAN_POOL_FRAMES_SQL = f"""
WITH {LATEST_MESSAGES_CTE}
SELECT video_path, frame_id,
       list_transform(range(16), lambda i:
           CAST(list_sum(list_transform(embeddings, lambda v: CAST(v[i + 1] AS DOUBLE)))
                / len(embeddings) AS FLOAT)) AS pooled
FROM latest
WHERE len(embeddings) >= 1
  AND list_bool_and(list_transform(embeddings, lambda v: len(v) = 16))
"""

EXPLODE_PATCH_GRID_SQL = f"""
WITH {LATEST_MESSAGES_CTE},
cells AS (
    SELECT video_path, frame_id, grid_cols, embeddings,
           unnest(range(grid_rows * grid_cols)) AS p
    FROM latest WHERE len(embeddings) >= grid_rows * grid_cols)
SELECT video_path, frame_id, CAST(p // grid_cols AS INTEGER) AS row_idx,
       CAST(p % grid_cols AS INTEGER) AS col_idx, embeddings[p + 1] AS embeddings
FROM cells
"""

FLATTEN_TOKENS_SQL = f"""
WITH {LATEST_MESSAGES_CTE},
toks AS (SELECT video_path, frame_id, embeddings, unnest(range(len(embeddings))) AS p
         FROM latest)
SELECT video_path, frame_id, CAST(p AS INTEGER) AS patch_id, embeddings[p + 1] AS embeddings
FROM toks
"""

EXPLODE_FRAME_VECTORS_SQL = f"""
WITH pooled AS ({MEAN_POOL_FRAMES_SQL})
SELECT video_path,
       CAST(row_number() OVER (PARTITION BY video_path ORDER BY frame_id) - 1 AS INTEGER)
           AS frame_id,
       pooled AS frame_embeddings
FROM pooled
"""

VALIDATE_FRAME_MESSAGES_SQL = """
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY video_path, frame_id) AS copies
    FROM frame_features
    QUALIFY row_number() OVER (PARTITION BY video_path, frame_id
                               ORDER BY emitted_at DESC) = 1),
flags AS (
    SELECT video_path, frame_id, copies, CAST(len(embeddings) AS INTEGER) AS n_vectors,
           len(embeddings) < grid_rows * grid_cols AS too_few,
           len(embeddings) > grid_rows * grid_cols AS too_many,
           NOT list_bool_and(list_transform(embeddings, lambda v: len(v) = 16)) AS bad_width,
           list_bool_or(list_transform(embeddings,
               lambda v: list_bool_or(list_transform(v, lambda x: isnan(x))))) AS has_nan,
           frame_id > 32767 AS id_overflow,
           octet_length(encode(video_path)) > 512 AS path_too_long
    FROM counted)
SELECT * FROM flags
WHERE copies > 1 OR too_few OR too_many OR bad_width OR coalesce(has_nan, false)
   OR id_overflow OR path_too_long
"""

EMBEDDING_DIMENSION_STATS_SQL = f"""
WITH {LATEST_MESSAGES_CTE},
ok AS (SELECT list_slice(embeddings, 1, grid_rows * grid_cols) AS used FROM latest
       WHERE len(embeddings) >= grid_rows * grid_cols
         AND list_bool_and(list_transform(list_slice(embeddings, 1, grid_rows * grid_cols),
                                          lambda v: len(v) = 16))),
vecs AS (SELECT unnest(used) AS v FROM ok),
vals AS (SELECT CAST(d AS INTEGER) AS dim, CAST(v[d + 1] AS DOUBLE) AS x
         FROM vecs, range(16) t(d))
SELECT dim, count(x) FILTER (WHERE NOT isnan(x)) AS n,
       avg(x) FILTER (WHERE NOT isnan(x)) AS mean,
       stddev_samp(x) FILTER (WHERE NOT isnan(x)) AS stddev,
       min(x) FILTER (WHERE NOT isnan(x)) AS min,
       max(x) FILTER (WHERE NOT isnan(x)) AS max
FROM vals GROUP BY dim
"""

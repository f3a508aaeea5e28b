"""Queries over frame and video vectors: summaries, search, similarity, labels."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelvec.functions import vectors as V
from reelvec.operators import collection as C
from reelvec.operators import messages as M
from reelvec.operators import search as S
from reelvec.operators.positions import BLOCK, position_within
from reelvec.operators.reshape import explode_patch_grid
from reelvec.session import materialize
from reelvec.sources.tables import read_table

DIM = M.DIM


def frame_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return M.frame_vectors(read_table(spark, folder, "frame_features"))


def video_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """video_path, n_frames, vec (mean of frame vectors, double)."""
    return M.mean_vectors(frame_vectors(spark, folder), ["video_path"], "vec", DIM, "n_frames")


def video_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One summary vector per video with its frame count."""
    v = video_vectors(spark, folder)
    return v.select("video_path", "n_frames", V.to_float(F.col("vec")).alias("embedding"))


def segment_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One mean vector per ten-second window of each video."""
    f = frame_vectors(spark, folder).withColumn("window", F.expr("CAST(frame_id DIV 10 AS INT)"))
    m = M.mean_vectors(f, ["video_path", "window"], "vec", DIM, "n_frames")
    return m.select("video_path", "window", "n_frames", V.to_float(F.col("vec")).alias("embedding"))


def outlier_frames(spark: SparkSession, folder: str, min_cosine: float = 0.5) -> DataFrame:
    """Frames whose cosine to their video's mean vector is below ``min_cosine``."""
    f = materialize(frame_vectors(spark, folder), "frame_vectors")
    means = M.mean_vectors(f, ["video_path"], "vec", DIM, "_n", out="mean").where(F.col("_n") > 1)
    cos = F.coalesce(V.cosine(F.col("vec"), F.col("mean")), F.lit(0.0))
    return (f.join(means, "video_path")
            .select("video_path", "frame_id", cos.alias("cosine"))
            .where(F.col("cosine") < min_cosine))


def scene_segments(spark: SparkSession, folder: str, min_cosine: float = 0.8) -> DataFrame:
    """Scenes of each video: a new one starts where consecutive frames stop resembling.

    Each frame is compared with its predecessor; a scene's number is a two-level
    prefix count of the starts before it. No step sees a whole video at once.
    """
    # Inside blocks of frames the previous vector is at hand; only a block's last one goes to the next block.
    block = F.floor(F.col("frame_id") / BLOCK).alias("_block")
    f = materialize(frame_vectors(spark, folder), "frame_vectors").select("video_path", "frame_id", "vec", block)
    inside = Window.partitionBy("video_path", "_block").orderBy("frame_id")
    borders = f.groupBy("video_path", "_block").agg(F.max_by("vec", "frame_id").alias("_last")).select(
        "video_path", "_block", F.lag("_last").over(Window.partitionBy("video_path").orderBy("_block")).alias("_border"))
    j = f.withColumn("_prev", F.lag("vec").over(inside)).join(borders, ["video_path", "_block"])
    sim = F.coalesce(V.cosine(F.col("vec"), F.coalesce("_prev", "_border")), F.lit(-2.0))
    starts = j.select("video_path", "frame_id", F.when(sim < min_cosine, 1).otherwise(0).alias("_start"))
    starts = materialize(starts, "scene_starts")
    seg = position_within(starts, ["video_path"], "frame_id", "_start", out="_before")
    seg = seg.withColumn("segment", (F.col("_before") + F.col("_start") - 1).cast("int"))
    return seg.groupBy("video_path", "segment").agg(
        F.min("frame_id").alias("first_frame"), F.max("frame_id").alias("last_frame"),
        F.count(F.lit(1)).alias("n_frames"))


def encoder_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine between stored and new patch vectors of the same cell, per video."""
    stored = read_table(spark, folder, "patch_store").select(
        "video_path", F.col("frame_id").cast("int").alias("frame_id")).distinct()
    new = explode_patch_grid(M.latest_messages(read_table(spark, folder, "frame_features").join(
        stored, ["video_path", "frame_id"], "left_semi")))
    old = C.dedupe_rows(read_table(spark, folder, "patch_store")).select(
        "video_path", F.col("frame_id").cast("int"), F.col("row_idx").cast("int"),
        F.col("col_idx").cast("int"), F.col("embeddings").alias("_old"))

    def usable(c):
        return ((F.size(c) == DIM) & ~F.exists(c, lambda x: F.isnan(x))
                & F.exists(c, lambda x: x != 0))
    pairs = (new.join(old, ["video_path", "frame_id", "row_idx", "col_idx"])
             .where(usable(F.col("embeddings")) & usable(F.col("_old")))
             .select("video_path", V.cosine(F.col("embeddings"), F.col("_old")).alias("_cos")))
    return pairs.groupBy("video_path").agg(F.count(F.lit(1)).alias("n_cells"),
                                           F.avg("_cos").alias("mean_cosine"),
                                           F.min("_cos").alias("min_cosine"))


def _clean_label(c):
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def label_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned label per video, with annotators and a conflict flag."""
    labels = (read_table(spark, folder, "video_labels").where(F.col("label").isNotNull())
              .withColumn("_clean", _clean_label(F.col("label"))))
    agg = labels.groupBy("video_path").agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.count_distinct("_clean").alias("_variants"),
        F.min("_clean").alias("_label"),
        F.array_sort(F.collect_set("labeled_by")).alias("annotators"))
    return agg.select("video_path", "n_labels",
                      F.when(F.col("_variants") == 1, F.col("_label")).alias("label"),
                      (F.col("_variants") > 1).alias("conflict"), "annotators")


def usable_labels(spark: SparkSession, folder: str) -> DataFrame:
    return (label_cleanup(spark, folder).where(~F.col("conflict"))
            .select("video_path", "label"))


def _count(spark, folder, table):
    """Row count from Parquet metadata: a cheap upper bound for sizing blocks."""
    return read_table(spark, folder, table).count()


def nearest_label_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Label unlabeled videos with the nearest centroid of manually labeled videos."""
    vids = materialize(video_vectors(spark, folder).where(~V.is_zero(F.col("vec"))),
                       "video_vectors")
    labels = materialize(usable_labels(spark, folder), "usable_labels")
    labeled = vids.join(labels, "video_path")
    unit = labeled.select("label", V.normalize(F.col("vec")).alias("u"))
    cents = M.mean_vectors(unit, ["label"], "u", DIM, "_n")
    queries = (vids.join(labels, "video_path", "left_anti")
               .select("video_path", F.col("vec").alias("qvec"), F.lit(1).alias("_k"),
                       F.array(F.lit(0)).alias("_blocks")))
    cands = cents.select(F.lit(0).alias("_block"), F.col("u").alias("cvec"), "label")
    part = S.block_search(queries, cands, q_key="video_path", payload=["label"],
                          tie_cols=["label"], k_col="_k",
                          q_blocks=S.query_blocks(_count(spark, folder, "frame_features")))
    best = S.merge_topk(part, "video_path", F.lit(1), [F.col("label")])
    return best.select("video_path", F.col("label").alias("predicted"), "score")


def _requests(spark, folder):
    r = read_table(spark, folder, "search_requests")
    ok = (F.col("embedding").isNotNull() & (F.size("embedding") == DIM)
          & ~F.exists("embedding", lambda x: F.isnan(x)))
    return (r.where(ok).withColumn("k", F.coalesce(F.col("k"), F.lit(10)))
            .where(F.col("k") > 0)
            .select("request_id", V.to_double(F.col("embedding")).alias("qvec"), "k",
                    "path_prefix"))


def _exact(queries, cands, n_cands, n_queries, **kw):
    blocks = S.exact_blocks(n_cands)
    q = queries.withColumn("_blocks", F.sequence(F.lit(0), F.lit(blocks - 1)))
    c = cands.withColumn("_block", F.pmod(F.xxhash64(*kw.pop("block_by")), F.lit(blocks))
                         .cast("int"))
    return S.block_search(q, c, q_blocks=S.query_blocks(n_queries), **kw)


def frame_search_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Top-k frames per request by cosine, optionally within a path prefix."""
    req = _requests(spark, folder)
    frames = (frame_vectors(spark, folder).where(~V.is_zero(F.col("vec")))
              .select("video_path", "frame_id", F.col("vec").alias("cvec")))
    part = _exact(req, frames, _count(spark, folder, "frame_features"),
                  _count(spark, folder, "search_requests"),
                  block_by=["video_path", "frame_id"], q_key="request_id",
                  payload=["video_path", "frame_id"], tie_cols=["video_path", "frame_id"],
                  k_col="k", prefix_col="path_prefix", path_col="video_path")
    top = S.merge_topk(part.join(req.select("request_id", "k"), "request_id"), "request_id",
                       F.col("k"), [F.col("video_path"), F.col("frame_id")])
    return top.select("request_id", F.col("rank").cast("int"), "video_path", "frame_id", "score")


def patch_search_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Top-k stored patch vectors per request by cosine."""
    req = _requests(spark, folder)
    e = F.col("embeddings")
    store = (read_table(spark, folder, "patch_store")
             .where((F.size(e) == DIM) & ~F.exists(e, lambda x: F.isnan(x))
                    & F.exists(e, lambda x: x != 0))
             .select("id", "video_path", "frame_id", "row_idx", "col_idx",
                     V.to_double(e).alias("cvec")))
    part = _exact(req, store, _count(spark, folder, "patch_store"),
                  _count(spark, folder, "search_requests"), block_by=["id"],
                  q_key="request_id",
                  payload=["id", "video_path", "frame_id", "row_idx", "col_idx"],
                  tie_cols=["id"], k_col="k", prefix_col="path_prefix", path_col="video_path")
    top = S.merge_topk(part.join(req.select("request_id", "k"), "request_id"), "request_id",
                       F.col("k"), [F.col("id")])
    return top.select("request_id", F.col("rank").cast("int"), "id", "video_path", "frame_id",
                      "row_idx", "col_idx", "score")


def patch_localisation(spark: SparkSession, folder: str) -> DataFrame:
    """For each request's top frames, the grid cell that matches the request best."""
    top = materialize(frame_search_exact(spark, folder), "top_frames")
    req = _requests(spark, folder).select("request_id", "qvec")
    # Only the found frames' messages are needed with their vectors.
    messages = read_table(spark, folder, "frame_features").join(
        top.select("video_path", "frame_id").distinct(), ["video_path", "frame_id"], "left_semi")
    latest = M.latest_messages(messages).select(
        "video_path", "frame_id", "grid_cols",
        F.slice("embeddings", 1, F.greatest(F.col("grid_rows") * F.col("grid_cols"), F.lit(0)))
        .alias("_cells"))
    j = top.join(latest, ["video_path", "frame_id"]).join(req, "request_id")
    cos = F.transform("_cells", lambda v: V.cosine(v, F.col("qvec")))
    best = F.array_max(F.filter(F.col("_cos"), lambda x: x.isNotNull()))
    pos = F.array_position(F.col("_cos"), F.col("_best")) - 1
    return (j.withColumn("_cos", cos).withColumn("_best", best)
            .withColumn("_pos", F.when(F.col("_best").isNotNull(), pos))
            .select("request_id", "rank", "video_path", "frame_id",
                    F.expr("CAST(_pos DIV grid_cols AS INT)").alias("row_idx"),
                    F.expr("CAST(_pos % grid_cols AS INT)").alias("col_idx"),
                    F.col("_best").alias("cell_score")))


def _video_pairs_input(spark, folder):
    vids = materialize(video_vectors(spark, folder).where(~V.is_zero(F.col("vec"))),
                       "video_vectors")
    return vids, vids.count()


def similar_videos_topk(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For every video, the ``k`` most similar other videos by summary vector."""
    vids, n = _video_pairs_input(spark, folder)
    q = vids.select("video_path", F.col("vec").alias("qvec"), F.lit(k).alias("_k"))
    c = vids.select(F.col("video_path").alias("other_path"), F.col("vec").alias("cvec"))
    part = _exact(q, c, n, n, block_by=["other_path"], q_key="video_path",
                  payload=["other_path"], tie_cols=["other_path"], k_col="_k",
                  exclude_self="other_path")
    top = S.merge_topk(part, "video_path", F.lit(k), [F.col("other_path")])
    return top.select("video_path", F.col("rank").cast("int"), "other_path", "score")


def near_pairs(vids: DataFrame, threshold: float, axes: int = 4) -> DataFrame:
    """Every pair of rows (video_path, vec) whose cosine is at least ``threshold``.

    Unit vectors of such a pair differ by at most r = sqrt(2 - 2 * threshold), and so
    does each of their components. On the ``axes`` components that vary most, cells
    of width 2r are laid. A vector meets those in the cells that it reaches by r,
    two for each axis, so only neighbours are compared and none is missed.
    """
    unit = materialize(vids.select("video_path", "vec", V.normalize(F.col("vec")).alias("_u")), "unit_vectors")
    spread = unit.agg(*[F.coalesce(F.stddev_pop(F.get("_u", F.lit(i))), F.lit(0.0)) for i in range(DIM)]).first()
    chosen = sorted(range(DIM), key=lambda i: -spread[i])[:axes]
    reach = math.sqrt(2 - 2 * threshold) * (1 + 1e-9) + 1e-9

    def cell(steps):
        return F.array(*[F.floor((F.get("_u", F.lit(i)) + F.lit(step)) / F.lit(2 * reach))
                         for i, step in zip(chosen, steps)])

    near = F.array_distinct(F.array(*[cell(s) for s in itertools.product((-reach, reach), repeat=axes)]))
    a = unit.select(F.col("video_path").alias("path_a"), F.col("vec").alias("_va"), F.explode(near).alias("_cell"))
    b = unit.select(F.col("video_path").alias("path_b"), F.col("vec").alias("_vb"), cell([0.0] * axes).alias("_cell"))
    return (a.join(b, "_cell").where(F.col("path_a") < F.col("path_b"))
            .select("path_a", "path_b", V.cosine(F.col("_va"), F.col("_vb")).alias("score"))
            .where(F.col("score") >= threshold))


def near_duplicate_videos(spark: SparkSession, folder: str,
                          threshold: float = 0.995) -> DataFrame:
    """Every pair of videos whose summary vectors have cosine >= ``threshold``."""
    return near_pairs(video_vectors(spark, folder).where(~V.is_zero(F.col("vec"))), threshold)


def approx_distinct_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate count of videos with frame messages (HyperLogLog++, 1% error)."""
    ff = read_table(spark, folder, "frame_features")
    return ff.agg(F.approx_count_distinct("video_path", 0.01).cast("bigint").alias("n_videos"))


def sample_frames_for_review(spark: SparkSession, folder: str, per_video: int = 5,
                             seed: int = 17) -> DataFrame:
    """A uniform random sample of up to ``per_video`` distinct frames per video.

    Frames are ordered by a seeded hash and the first ``per_video`` are kept;
    Spark applies that limit on the map side before the shuffle, so a video
    with millions of frames sends only a few rows per task.
    """
    frames = read_table(spark, folder, "frame_features").select("video_path", "frame_id").distinct()
    key = F.xxhash64(F.lit(seed), "video_path", "frame_id")
    w = Window.partitionBy("video_path").orderBy(key, "frame_id")
    return (frames.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= per_video).select("video_path", "frame_id"))


# ---------------------------------------------------------------- check SQL
# DuckDB statements over the input tables registered as views under their own
# names; tests compare them with the Spark queries.

FRAME_VECTORS_CTE = """fv AS (
    SELECT video_path, frame_id,
           list_transform(range(16), lambda i:
               list_sum(list_transform(embeddings, lambda v: CAST(v[i + 1] AS DOUBLE)))
               / len(embeddings)) AS vec
    FROM frame_features
    WHERE len(embeddings) >= 1
      AND list_bool_and(list_transform(embeddings, lambda v: len(v) = 16))
      AND NOT list_bool_or(list_transform(embeddings,
                                          lambda v: list_bool_or(list_transform(v, lambda x: isnan(x)))))
    QUALIFY row_number() OVER (PARTITION BY video_path, frame_id ORDER BY emitted_at DESC) = 1)"""

_LATEST_OK = """lf AS (
    SELECT * FROM frame_features
    QUALIFY row_number() OVER (PARTITION BY video_path, frame_id ORDER BY emitted_at DESC) = 1),
fv AS (
    SELECT video_path, frame_id,
           list_transform(range(16), lambda i:
               list_sum(list_transform(embeddings, lambda v: CAST(v[i + 1] AS DOUBLE)))
               / len(embeddings)) AS vec
    FROM lf
    WHERE len(embeddings) >= 1
      AND list_bool_and(list_transform(embeddings, lambda v: len(v) = 16))
      AND NOT list_bool_or(list_transform(embeddings,
                                          lambda v: list_bool_or(list_transform(v, lambda x: isnan(x))))))"""

_VIDEO_VECTORS = """vv AS (
    SELECT video_path, count(*) AS n_frames,
           list_transform(range(16), lambda i:
               list_sum(list_transform(list(vec), lambda v: v[i + 1])) / count(*)) AS vec
    FROM fv GROUP BY video_path)"""

VIDEO_EMBEDDINGS_SQL = f"""
WITH {_LATEST_OK}, {_VIDEO_VECTORS}
SELECT video_path, n_frames, CAST(vec AS FLOAT[]) AS embedding FROM vv
"""

SEGMENT_EMBEDDINGS_SQL = f"""
WITH {_LATEST_OK},
w AS (SELECT video_path, CAST(frame_id // 10 AS INTEGER) AS "window", count(*) AS n_frames,
             list_transform(range(16), lambda i:
                 list_sum(list_transform(list(vec), lambda v: v[i + 1])) / count(*)) AS vec
      FROM fv GROUP BY 1, 2)
SELECT video_path, "window", n_frames, CAST(vec AS FLOAT[]) AS embedding FROM w
"""

OUTLIER_FRAMES_SQL = f"""
WITH {_LATEST_OK}, {_VIDEO_VECTORS},
c AS (SELECT fv.video_path, fv.frame_id,
             coalesce(CASE WHEN list_dot_product(fv.vec, fv.vec) > 0
                            AND list_dot_product(vv.vec, vv.vec) > 0
                       THEN list_dot_product(fv.vec, vv.vec)
                            / (sqrt(list_dot_product(fv.vec, fv.vec))
                               * sqrt(list_dot_product(vv.vec, vv.vec))) END, 0.0) AS cosine
      FROM fv JOIN vv USING (video_path) WHERE vv.n_frames > 1)
SELECT * FROM c WHERE cosine < 0.5
"""

SCENE_SEGMENTS_SQL = f"""
WITH {_LATEST_OK},
p AS (SELECT video_path, frame_id, vec,
             lag(vec) OVER (PARTITION BY video_path ORDER BY frame_id) AS prev FROM fv),
s AS (SELECT video_path, frame_id,
             CASE WHEN prev IS NULL THEN 1
                  WHEN list_dot_product(vec, vec) = 0 OR list_dot_product(prev, prev) = 0 THEN 1
                  WHEN list_dot_product(vec, prev) / (sqrt(list_dot_product(vec, vec))
                       * sqrt(list_dot_product(prev, prev))) < 0.8 THEN 1 ELSE 0 END AS st
      FROM p),
g AS (SELECT *, CAST(sum(st) OVER (PARTITION BY video_path ORDER BY frame_id) - 1 AS INTEGER)
                 AS segment FROM s)
SELECT video_path, segment, min(frame_id) AS first_frame, max(frame_id) AS last_frame,
       count(*) AS n_frames
FROM g GROUP BY video_path, segment
"""

ENCODER_DRIFT_SQL = """
WITH lf AS (
    SELECT * FROM frame_features
    QUALIFY row_number() OVER (PARTITION BY video_path, frame_id ORDER BY emitted_at DESC) = 1),
cells AS (SELECT video_path, frame_id, grid_cols, embeddings,
                 unnest(range(grid_rows * grid_cols)) AS p
          FROM lf WHERE len(embeddings) >= grid_rows * grid_cols),
new AS (SELECT video_path, frame_id, p // grid_cols AS row_idx, p % grid_cols AS col_idx,
               CAST(embeddings[p + 1] AS DOUBLE[]) AS a FROM cells),
old AS (SELECT video_path, frame_id, row_idx, col_idx, CAST(embeddings AS DOUBLE[]) AS b
        FROM patch_store
        QUALIFY row_number() OVER (PARTITION BY video_path, frame_id, row_idx, col_idx
                                   ORDER BY id) = 1),
pairs AS (SELECT n.video_path, list_dot_product(a, b) / (sqrt(list_dot_product(a, a))
                                                         * sqrt(list_dot_product(b, b))) AS c
          FROM new n JOIN old o ON n.video_path = o.video_path AND n.frame_id = o.frame_id
                               AND n.row_idx = o.row_idx AND n.col_idx = o.col_idx
          WHERE len(a) = 16 AND len(b) = 16
            AND NOT list_bool_or(list_transform(a, lambda x: isnan(x)))
            AND NOT list_bool_or(list_transform(b, lambda x: isnan(x)))
            AND list_bool_or(list_transform(a, lambda x: x <> 0))
            AND list_bool_or(list_transform(b, lambda x: x <> 0)))
SELECT video_path, count(*) AS n_cells, avg(c) AS mean_cosine, min(c) AS min_cosine
FROM pairs GROUP BY video_path
"""

LABEL_CLEANUP_SQL = r"""
WITH l AS (SELECT video_path, labeled_by,
                  lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS c
           FROM video_labels WHERE label IS NOT NULL)
SELECT video_path, count(*) AS n_labels,
       CASE WHEN count(DISTINCT c) = 1 THEN min(c) END AS label,
       count(DISTINCT c) > 1 AS conflict,
       list_sort(list_distinct(list(labeled_by))) AS annotators
FROM l GROUP BY video_path
"""

_COS = """(list_dot_product({a}, {b}) / (sqrt(list_dot_product({a}, {a}))
                                         * sqrt(list_dot_product({b}, {b}))))"""

_REQUESTS = """rq AS (
    SELECT request_id, CAST(embedding AS DOUBLE[]) AS q, coalesce(k, 10) AS k, path_prefix
    FROM search_requests
    WHERE embedding IS NOT NULL AND len(embedding) = 16
      AND NOT list_bool_or(list_transform(embedding, lambda x: isnan(x)))
      AND coalesce(k, 10) > 0
      AND list_bool_or(list_transform(embedding, lambda x: x <> 0)))"""

FRAME_SEARCH_EXACT_SQL = f"""
WITH {_LATEST_OK}, {_REQUESTS},
c AS (SELECT * FROM fv WHERE list_bool_or(list_transform(vec, lambda x: x <> 0))),
s AS (SELECT rq.request_id, rq.k, c.video_path, c.frame_id, {_COS.format(a="rq.q", b="c.vec")} AS score
      FROM rq JOIN c ON rq.path_prefix IS NULL OR starts_with(c.video_path, rq.path_prefix)),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id
                                   ORDER BY score DESC, video_path, frame_id) AS rank FROM s)
SELECT request_id, CAST(rank AS INTEGER) AS rank, video_path, frame_id, score
FROM r WHERE rank <= k
"""

PATCH_SEARCH_EXACT_SQL = f"""
WITH {_REQUESTS},
c AS (SELECT id, video_path, frame_id, row_idx, col_idx, CAST(embeddings AS DOUBLE[]) AS v
      FROM patch_store
      WHERE len(embeddings) = 16
        AND NOT list_bool_or(list_transform(embeddings, lambda x: isnan(x)))
        AND list_bool_or(list_transform(embeddings, lambda x: x <> 0))),
s AS (SELECT rq.request_id, rq.k, c.id, c.video_path, c.frame_id, c.row_idx, c.col_idx,
             {_COS.format(a="rq.q", b="c.v")} AS score
      FROM rq JOIN c ON rq.path_prefix IS NULL OR starts_with(c.video_path, rq.path_prefix)),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, id) AS rank
      FROM s)
SELECT request_id, CAST(rank AS INTEGER) AS rank, id, video_path, frame_id, row_idx, col_idx,
       score
FROM r WHERE rank <= k
"""

SIMILAR_VIDEOS_TOPK_SQL = f"""
WITH {_LATEST_OK}, {_VIDEO_VECTORS},
nz AS (SELECT * FROM vv WHERE list_bool_or(list_transform(vec, lambda x: x <> 0))),
s AS (SELECT a.video_path, b.video_path AS other_path, {_COS.format(a="a.vec", b="b.vec")} AS score
      FROM nz a JOIN nz b ON a.video_path <> b.video_path),
r AS (SELECT *, row_number() OVER (PARTITION BY video_path ORDER BY score DESC, other_path)
                AS rank FROM s)
SELECT video_path, CAST(rank AS INTEGER) AS rank, other_path, score FROM r WHERE rank <= 5
"""

NEAR_DUPLICATE_VIDEOS_SQL = f"""
WITH {_LATEST_OK}, {_VIDEO_VECTORS},
nz AS (SELECT * FROM vv WHERE list_bool_or(list_transform(vec, lambda x: x <> 0))),
s AS (SELECT a.video_path AS path_a, b.video_path AS path_b,
             {_COS.format(a="a.vec", b="b.vec")} AS score
      FROM nz a JOIN nz b ON a.video_path < b.video_path)
SELECT * FROM s WHERE score >= 0.995
"""

NEAREST_LABEL_CENTROID_SQL = fr"""
WITH {_LATEST_OK}, {_VIDEO_VECTORS},
nz AS (SELECT * FROM vv WHERE list_bool_or(list_transform(vec, lambda x: x <> 0))),
l AS (SELECT video_path, min(c) AS label FROM (
          SELECT video_path, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS c
          FROM video_labels WHERE label IS NOT NULL)
      GROUP BY video_path HAVING count(DISTINCT c) = 1),
u AS (SELECT l.label, list_transform(nz.vec, lambda x: x / sqrt(list_dot_product(nz.vec, nz.vec)))
                 AS u
      FROM nz JOIN l USING (video_path)),
cen AS (SELECT label, list_transform(range(16), lambda i:
                   list_sum(list_transform(list(u), lambda v: v[i + 1])) / count(*)) AS c
        FROM u GROUP BY label),
q AS (SELECT * FROM nz WHERE video_path NOT IN (SELECT video_path FROM l)),
s AS (SELECT q.video_path, cen.label, {_COS.format(a="q.vec", b="cen.c")} AS score
      FROM q, cen),
r AS (SELECT *, row_number() OVER (PARTITION BY video_path ORDER BY score DESC, label) AS rn
      FROM s)
SELECT video_path, label AS predicted, score FROM r WHERE rn = 1
"""

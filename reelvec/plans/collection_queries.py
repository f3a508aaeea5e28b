"""Queries that write to or inspect the vector collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelvec.functions.paths import utf8_length
from reelvec.operators import collection as C
from reelvec.operators import messages as M
from reelvec.operators.positions import first_ids, max_id
from reelvec.operators.reshape import explode_patch_grid
from reelvec.plans import jobs as J
from reelvec.session import materialize, shared_dir
from reelvec.sources.tables import read_table


def _read(spark, folder, name):
    return read_table(spark, folder, name)


def create_collections(spark: SparkSession, folder: str, collections: str | None = None) -> DataFrame:
    """Typed schemas for the declared fields, with invalid declarations flagged.

    Also creates every valid collection that is absent under ``collections``, by
    default a new folder, and fails if one there has another schema.
    """
    fields = _read(spark, folder, "collection_fields")
    C.create_collections(spark, fields, collections or shared_dir(spark, "collections"))
    return C.validate_declarations(fields)


def conform_patch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Patch rows held to the declared limits, with a reason for each rejection.

    All rows are written once; the quarantine table is the rejected part of
    that output.
    """
    fields = _read(spark, folder, "collection_fields")
    specs = C.require_declared(fields, C.PATCH_COLLECTION, C.PATCH_FIELDS)
    rows = explode_patch_grid(M.latest_messages(_read(spark, folder, "frame_features")))
    out = C.conform_rows(rows, specs).select(
        "video_path", "frame_id", "row_idx", "col_idx", "accepted", "reason")
    run = shared_dir(spark, "conform")
    out.write.parquet(f"{run}/rows")
    written = spark.read.parquet(f"{run}/rows")
    written.where(~F.col("accepted")).write.parquet(f"{run}/quarantine")
    return written


def assign_patch_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh ids, above every stored id, for each grid cell of each frame."""
    g = F.col("grid_rows") * F.col("grid_cols")
    latest = M.latest_messages(_read(spark, folder, "frame_features").select(
        "video_path", "frame_id", "emitted_at", "grid_rows", "grid_cols", F.size("embeddings").alias("n_vectors")))
    frames = materialize(latest.where((g > 0) & (F.col("n_vectors") >= g)).select(
        "video_path", "frame_id", "grid_cols", g.alias("n_cells")), "grid_frames")
    base = max_id(_read(spark, folder, "patch_store"))
    ids = first_ids(frames, "n_cells", base)
    return (ids.select("video_path", "frame_id", "grid_cols", "first_id",
                       F.explode(F.sequence(F.lit(0), F.col("n_cells") - 1)).alias("_pos"))
            .select((F.col("first_id") + F.col("_pos")).alias("id"), "video_path", "frame_id",
                    F.expr("CAST(_pos DIV grid_cols AS INT)").alias("row_idx"),
                    F.expr("CAST(_pos % grid_cols AS INT)").alias("col_idx")))


def append_batches(spark: SparkSession, folder: str, client_factory=None) -> DataFrame:
    """Write plan for an external store: per accepted frame, batches of <= 1000 rows.

    With a ``client_factory`` (see ``VectorStoreClient``) the batches are also sent,
    into a collection that is created from its declaration if absent.
    """
    if client_factory is not None:
        specs = C.require_declared(_read(spark, folder, "collection_fields"), C.PATCH_COLLECTION, C.PATCH_FIELDS)
        client = client_factory()
        if not client.has_collection(C.PATCH_COLLECTION):
            client.create_collection(C.PATCH_COLLECTION, specs)
        client.close()
        return C.send_batches(extract_patch_collection(spark, folder), C.PATCH_COLLECTION, client_factory)
    from reelvec.operators.message_stats import with_message_stats
    ff = _read(spark, folder, "frame_features").select(
        "video_path", "frame_id", "emitted_at", "grid_rows", "grid_cols", "embeddings")
    latest = M.latest_messages(with_message_stats(ff, M.DIM))
    frames = latest.where(M.stats_patch_reason().isNull()).select(
        "video_path", "frame_id", (F.col("grid_rows") * F.col("grid_cols")).alias("n_cells"))
    return C.batch_plan(frames, 1000)


def pool_stored_patches(spark: SparkSession, folder: str) -> DataFrame:
    """One pooled vector per stored frame, from the collection's own patch rows."""
    kept = C.dedupe_rows(_read(spark, folder, "patch_store"))
    per = kept.groupBy("video_path", "frame_id").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.min((F.size("embeddings") == M.DIM).cast("int")).alias("_ok"),
        *[F.sum(F.get(F.col("embeddings"), i).cast("double")).alias(f"_s{i}")
          for i in range(M.DIM)])
    return per.where("_ok = 1").select(
        "video_path", "frame_id", "n_cells",
        F.array(*[(F.col(f"_s{i}") / F.col("n_cells")).cast("float") for i in range(M.DIM)])
        .alias("pooled"))


def _phases(spark, folder, features, collections=None):
    """Run phases into the collections under ``collections``, by default a new folder.

    The stored patches must have the declared types, or nothing is written.
    """
    fields = _read(spark, folder, "collection_fields")
    store = _read(spark, folder, "patch_store")
    C.require_types(store, C.declared_fields(fields, C.PATCH_COLLECTION))
    existing = {C.PATCH_COLLECTION: [store], C.POOLED_COLLECTION: [store]}
    return J.run_phases(spark, _read(spark, folder, "frame_features"), existing, fields,
                        collections or shared_dir(spark, "extract"), [J.Phase(f) for f in features])


def extract_patch_collection(spark: SparkSession, folder: str, collections: str | None = None) -> DataFrame:
    """The shipped job: checked patch rows appended to the patch collection.

    ``collections`` names the folder of lasting collections that runs append to.
    """
    return _phases(spark, folder, ["video_embedding"], collections)[0].appended


def extract_pooled_collection(spark: SparkSession, folder: str, collections: str | None = None) -> DataFrame:
    """One mean-pooled vector per accepted frame, appended to the pooled collection."""
    return _phases(spark, folder, ["video_embedding_pooling"], collections)[0].appended


def run_phases(spark: SparkSession, folder: str) -> DataFrame:
    """Patch phase, then pooled phase, with what each appended per video."""
    results = _phases(spark, folder, ["video_embedding", "video_embedding_pooling"])
    return J.phase_summary(results)


def dedupe_collection(spark: SparkSession, folder: str) -> DataFrame:
    """The collection without rows that reruns appended twice (earliest id kept)."""
    store = _read(spark, folder, "patch_store")
    run = shared_dir(spark, "dedupe")
    C.dedupe_rows(store).write.parquet(f"{run}/collection")
    kept = spark.read.parquet(f"{run}/collection")
    C.removed_per_video(store, kept).write.parquet(f"{run}/removed_per_video")
    return kept


def purge_removed_videos(spark: SparkSession, folder: str) -> DataFrame:
    """The collection without rows of videos that are no longer listed."""
    store = _read(spark, folder, "patch_store")
    run = shared_dir(spark, "purge")
    C.purge_unlisted(store, _read(spark, folder, "video_files")).write.parquet(f"{run}/collection")
    kept = spark.read.parquet(f"{run}/collection")
    C.removed_per_video(store, kept).write.parquet(f"{run}/removed_per_video")
    return kept


def upsert_collection(spark: SparkSession, folder: str) -> DataFrame:
    """The collection after a rerun replaced the rows of every re-extracted video.

    The merged table is written as a new version in one job, so readers see
    either the old or the new rows of a video, never a mix.
    """
    fields = _read(spark, folder, "collection_fields")
    specs = C.require_declared(fields, C.PATCH_COLLECTION, C.PATCH_FIELDS)
    dim = C.field_option(specs, "embeddings", "dim")
    max_len = C.field_option(specs, "video_path", "max_length")
    store = _read(spark, folder, "patch_store")
    run = shared_dir(spark, "upsert")
    staged = J.stage_messages(spark, _read(spark, folder, "frame_features"),
                              f"{run}/staged",
                              {"patch_reason": M.stats_patch_reason(max_len)}, dim)
    base = spark.range(1).select(max_id(store).alias("m")).first()["m"]
    new_rows = J.patch_rows(staged, base)
    # Videos with at least one new row, from the small staged columns.
    replaced = (staged.where(F.col("patch_reason").isNull() & (F.col("n_cells") > 0))
                .select("video_path").distinct())
    kept = store.join(replaced, "video_path", "left_anti").select(*store.columns)
    J.run_concurrently(
        lambda: kept.unionByName(new_rows.select(*store.columns))
        .write.parquet(f"{run}/collection"),
        lambda: (staged.where(F.col("patch_reason").isNotNull())
                 .select("video_path", "frame_id", F.col("patch_reason").alias("reason"))
                 .write.parquet(f"{run}/quarantine")))
    return spark.read.parquet(f"{run}/collection")


def preview_collection(spark: SparkSession, folder: str,
                       collection: str = C.PATCH_COLLECTION) -> DataFrame:
    """Up to ten rows with the smallest ids of a declared collection."""
    fields = _read(spark, folder, "collection_fields")
    if fields.where(F.col("collection") == collection).limit(1).count() == 0:
        raise ValueError(f"collection {collection!r} is not declared")
    return C.preview(_read(spark, folder, "patch_store"), 10)


def check_existing_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Declared vs stored column types, and rows breaking the declared options."""
    fields = _read(spark, folder, "collection_fields")
    specs = C.declared_fields(fields, C.PATCH_COLLECTION)
    store = _read(spark, folder, "patch_store")
    actual = {f.name: f.dataType.simpleString() for f in store.schema}
    checks = []
    for s in specs:
        cond = None
        if s.dim is not None and s.name in actual and actual[s.name].startswith("array"):
            cond = F.size(s.name) != s.dim
        if s.max_length is not None and actual.get(s.name) == "string":
            cond = utf8_length(F.col(s.name)) > s.max_length
        checks.append(F.count(F.when(cond, 1) if cond is not None else F.lit(None))
                      .alias(f"_v{len(checks)}"))
    counts = store.agg(*checks) if checks else None
    rows = F.array(*[F.struct(
        F.lit(s.name).alias("field"),
        F.lit(C.DTYPE_TO_SPARK.get(s.dtype)).cast("string").alias("declared_type"),
        F.lit(actual.get(s.name)).cast("string").alias("actual_type"),
        F.lit(C.DTYPE_TO_SPARK.get(s.dtype) is not None
              and C.DTYPE_TO_SPARK.get(s.dtype) == actual.get(s.name)).alias("type_matches"),
        F.when(F.col(f"_v{i}") > 0, F.col(f"_v{i}")).otherwise(F.lit(0)).cast("bigint")
        .alias("violating_rows"))
        for i, s in enumerate(specs)])
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def store_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """What the collection holds per video, and whether the file is still listed."""
    return C.coverage(_read(spark, folder, "patch_store"), _read(spark, folder, "video_files"))


# ---------------------------------------------------------------- check SQL
# DuckDB statements over the input tables registered as views under their own
# names; tests compare them with the Spark queries.

_LATEST = """latest AS (
    SELECT * FROM frame_features
    QUALIFY row_number() OVER (PARTITION BY video_path, frame_id
                               ORDER BY emitted_at DESC) = 1)"""

_ACCEPTED_FRAME = """len(embeddings) >= grid_rows * grid_cols
    AND list_bool_and(list_transform(list_slice(embeddings, 1, grid_rows * grid_cols),
                                     lambda v: len(v) = 16))
    AND frame_id <= 32767 AND octet_length(encode(video_path)) <= 512"""

CONFORM_PATCH_ROWS_SQL = f"""
WITH {_LATEST},
cells AS (SELECT video_path, frame_id, grid_cols, embeddings,
                 unnest(range(grid_rows * grid_cols)) AS p
          FROM latest WHERE len(embeddings) >= grid_rows * grid_cols),
rows AS (SELECT video_path, frame_id, CAST(p // grid_cols AS INTEGER) AS row_idx,
                CAST(p % grid_cols AS INTEGER) AS col_idx, embeddings[p + 1] AS v FROM cells),
r AS (SELECT *, CASE
        WHEN frame_id NOT BETWEEN -32768 AND 32767 THEN 'frame_id_range'
        WHEN row_idx NOT BETWEEN -32768 AND 32767 OR col_idx NOT BETWEEN -32768 AND 32767
            THEN 'index_range'
        WHEN octet_length(encode(video_path)) > 512 THEN 'path_too_long'
        WHEN len(v) <> 16 THEN 'bad_dim' END AS reason FROM rows)
SELECT video_path, frame_id, row_idx, col_idx, reason IS NULL AS accepted, reason FROM r
"""

APPEND_BATCHES_SQL = f"""
WITH {_LATEST},
acc AS (SELECT video_path, frame_id, grid_rows * grid_cols AS g FROM latest
        WHERE {_ACCEPTED_FRAME} AND grid_rows * grid_cols > 0),
b AS (SELECT video_path, frame_id, g, unnest(range((g + 999) // 1000)) AS batch_no FROM acc)
SELECT video_path, frame_id, CAST(batch_no AS INTEGER) AS batch_no,
       CAST(least(1000, g - batch_no * 1000) AS INTEGER) AS n_rows FROM b
"""

POOL_STORED_PATCHES_SQL = """
WITH kept AS (
    SELECT * FROM patch_store
    QUALIFY row_number() OVER (PARTITION BY video_path, frame_id, row_idx, col_idx
                               ORDER BY id) = 1),
per AS (SELECT video_path, frame_id, count(*) AS n_cells,
               bool_and(len(embeddings) = 16) AS ok, list(embeddings) AS vs
        FROM kept GROUP BY video_path, frame_id)
SELECT video_path, frame_id, n_cells,
       list_transform(range(16), lambda i: CAST(
           list_sum(list_transform(vs, lambda v: CAST(v[i + 1] AS DOUBLE))) / n_cells AS FLOAT))
           AS pooled
FROM per WHERE ok
"""

DEDUPE_COLLECTION_SQL = """
SELECT * FROM patch_store
QUALIFY row_number() OVER (PARTITION BY video_path, frame_id, row_idx, col_idx ORDER BY id) = 1
"""

PURGE_REMOVED_VIDEOS_SQL = """
SELECT * FROM patch_store WHERE video_path IN (SELECT path FROM video_files)
"""

PREVIEW_COLLECTION_SQL = """
SELECT * FROM patch_store ORDER BY id LIMIT 10
"""

STORE_COVERAGE_SQL = """
WITH frames AS (
    SELECT video_path, frame_id, count(*) AS n_rows,
           count(DISTINCT (row_idx, col_idx)) AS n_cells
    FROM patch_store GROUP BY video_path, frame_id),
v AS (SELECT video_path, sum(n_rows) AS rows, count(*) AS frames,
             CAST(max(frame_id) AS INTEGER) AS max_frame,
             sum(n_rows) - sum(n_cells) AS repeated_rows,
             CAST(max(n_cells) AS INTEGER) AS cells_per_frame
      FROM frames GROUP BY video_path)
SELECT v.video_path, CAST(rows AS BIGINT) AS rows, frames, max_frame,
       CAST(repeated_rows AS BIGINT) AS repeated_rows, cells_per_frame,
       (SELECT count(*) FROM frames f WHERE f.video_path = v.video_path
                                        AND f.n_cells < v.cells_per_frame) AS incomplete_frames,
       v.video_path IN (SELECT path FROM video_files) AS listed
FROM v
"""

CREATE_COLLECTIONS_SQL = """
WITH t AS (
    SELECT collection, position, name, dtype, dim, max_length, is_primary,
           CASE dtype
             WHEN 'BOOL' THEN 'boolean' WHEN 'INT8' THEN 'tinyint' WHEN 'INT16' THEN 'smallint'
             WHEN 'INT32' THEN 'int' WHEN 'INT64' THEN 'bigint' WHEN 'FLOAT' THEN 'float'
             WHEN 'DOUBLE' THEN 'double' WHEN 'STRING' THEN 'string' WHEN 'VARCHAR' THEN 'string'
             WHEN 'JSON' THEN 'variant' WHEN 'GEOMETRY' THEN 'binary'
             WHEN 'BINARY_VECTOR' THEN 'binary' WHEN 'FLOAT_VECTOR' THEN 'array<float>'
             WHEN 'FLOAT16_VECTOR' THEN 'array<float>' WHEN 'BFLOAT16_VECTOR' THEN 'array<float>'
             WHEN 'SPARSE_FLOAT_VECTOR' THEN 'map<bigint,float>' END AS spark_type
    FROM collection_fields),
r AS (SELECT *, CASE
        WHEN spark_type IS NULL THEN 'unknown or incomplete type ' || dtype
        WHEN dtype IN ('FLOAT_VECTOR', 'FLOAT16_VECTOR', 'BFLOAT16_VECTOR', 'BINARY_VECTOR')
             AND dim IS NULL THEN 'vector field without dim'
        WHEN dtype = 'VARCHAR' AND max_length IS NULL THEN 'VARCHAR without max_length'
      END AS reason FROM t)
SELECT collection, position, name, spark_type, reason IS NULL AS valid, reason,
       bool_and(reason IS NULL) OVER (PARTITION BY collection)
       AND sum(CASE WHEN coalesce(is_primary, false) THEN 1 ELSE 0 END)
           OVER (PARTITION BY collection) = 1 AS collection_valid
FROM r
"""

_POOL_OK = """len(embeddings) >= 1
    AND list_bool_and(list_transform(embeddings, lambda v: len(v) = 16))
    AND frame_id <= 32767 AND octet_length(encode(video_path)) <= 512"""

RUN_PHASES_SQL = f"""
WITH {_LATEST},
v AS (SELECT video_path,
             sum(CASE WHEN {_ACCEPTED_FRAME} THEN grid_rows * grid_cols ELSE 0 END) AS p_rows,
             count(*) FILTER (WHERE NOT ({_ACCEPTED_FRAME})) AS p_rej,
             count(*) FILTER (WHERE {_POOL_OK}) AS q_rows,
             count(*) FILTER (WHERE NOT ({_POOL_OK})) AS q_rej
      FROM latest GROUP BY video_path)
SELECT 1 AS phase, 'video_embedding_collection' AS collection, video_path,
       CAST(p_rows AS BIGINT) AS rows_written, p_rej AS frames_rejected FROM v
UNION ALL
SELECT 2, 'video_embedding_pooling_collection', video_path, CAST(q_rows AS BIGINT), q_rej FROM v
"""

# The appended rows without their ids, which are assigned freely above the stored ones.
EXTRACTED_PATCH_ROWS_SQL = f"""
WITH {_LATEST},
cells AS (SELECT video_path, frame_id, grid_cols, embeddings,
                 unnest(range(grid_rows * grid_cols)) AS p
          FROM latest WHERE {_ACCEPTED_FRAME})
SELECT video_path, CAST(frame_id AS SMALLINT) AS frame_id,
       CAST(p // grid_cols AS SMALLINT) AS row_idx, CAST(p % grid_cols AS SMALLINT) AS col_idx,
       embeddings[p + 1] AS embeddings
FROM cells
"""

EXTRACTED_POOLED_ROWS_SQL = f"""
WITH {_LATEST}
SELECT video_path, CAST(frame_id AS SMALLINT) AS frame_id,
       list_transform(range(16), lambda i:
           CAST(list_sum(list_transform(embeddings, lambda v: CAST(v[i + 1] AS DOUBLE)))
                / len(embeddings) AS FLOAT)) AS frame_embeddings
FROM latest WHERE {_POOL_OK}
"""

UPSERTED_COLLECTION_SQL = f"""
WITH new AS ({EXTRACTED_PATCH_ROWS_SQL})
SELECT video_path, frame_id, row_idx, col_idx, embeddings FROM patch_store
WHERE video_path NOT IN (SELECT video_path FROM new)
UNION ALL
SELECT * FROM new
"""


def rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Why frames would be kept out of the patch collection: per reason, the
    frames and videos affected and the largest frame id seen.

    Uses the limits declared for the patch collection; reasons are computed on
    each message before the latest-message dedupe, so only small columns move.
    """
    fields = _read(spark, folder, "collection_fields")
    specs = C.require_declared(fields, C.PATCH_COLLECTION, C.PATCH_FIELDS)
    dim = C.field_option(specs, "embeddings", "dim")
    max_len = C.field_option(specs, "video_path", "max_length")
    from reelvec.operators.message_stats import with_message_stats
    ff = _read(spark, folder, "frame_features").select(
        "video_path", "frame_id", "emitted_at", "grid_rows", "grid_cols", "embeddings")
    small = with_message_stats(ff, dim).select(
        "video_path", "frame_id", "emitted_at", M.stats_patch_reason(max_len).alias("reason"))
    latest = M.latest_per_key(small).where(F.col("reason").isNotNull())
    return latest.groupBy("reason").agg(
        F.count(F.lit(1)).alias("frames"), F.count_distinct("video_path").alias("videos"),
        F.max("frame_id").alias("max_frame_id"))


REJECTION_SUMMARY_SQL = f"""
WITH {_LATEST},
r AS (SELECT video_path, frame_id, CASE
        WHEN grid_rows < 0 OR grid_cols < 0 THEN 'bad_grid'
        WHEN len(embeddings) < grid_rows * grid_cols THEN 'too_few_vectors'
        WHEN NOT list_bool_and(list_transform(list_slice(embeddings, 1, grid_rows * grid_cols),
                                              lambda v: len(v) = 16)) THEN 'bad_dim'
        WHEN frame_id NOT BETWEEN -32768 AND 32767 THEN 'frame_id_range'
        WHEN octet_length(encode(video_path)) > 512 THEN 'path_too_long'
        WHEN grid_rows > 32768 OR grid_cols > 32768 THEN 'index_range' END AS reason
      FROM latest)
SELECT reason, count(*) AS frames, count(DISTINCT video_path) AS videos,
       max(frame_id) AS max_frame_id
FROM r WHERE reason IS NOT NULL GROUP BY reason
"""

"""Queries over the archive listing and container probes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelvec.functions import paths as P
from reelvec.functions import probes as PR
from reelvec.operators import frames as FR
from reelvec.operators import messages as M
from reelvec.operators.positions import position_within
from reelvec.session import materialize, shared_dir
from reelvec.sources.tables import read_table

log = logging.getLogger("reelvec.run")


def _files(spark, folder):
    return read_table(spark, folder, "video_files")


def probed(spark: SparkSession, folder: str) -> DataFrame:
    """Latest probe per path with its typed fields."""
    probes = read_table(spark, folder, "video_probes")
    return PR.with_probe_fields(PR.latest_probe(probes))


def _usable_duration(p: DataFrame) -> DataFrame:
    """Paths whose latest probe has no error, a video stream and a numeric duration."""
    return p.where(F.col("error").isNull() & F.col("has_video") & F.col("duration").isNotNull())


def video_listing(spark: SparkSession, folder: str) -> DataFrame:
    files = _files(spark, folder)
    return files.where(P.is_video_file(F.col("path")))


def list_video_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listed files whose name carries a video extension, in any letter case."""
    return video_listing(spark, folder).select("path", "length")


def parse_probes(spark: SparkSession, folder: str) -> DataFrame:
    """Typed metadata from each path's latest probe."""
    return probed(spark, folder).select(
        "path", "probed_at", "duration", "width", "height", "start_time", "has_video", "error")


def trim_windows(spark: SparkSession, folder: str, a: float | None = 3.0,
                 b: float | None = 20.0) -> DataFrame:
    """Start and length to decode for the window [a, b), clamped to each video."""
    p = _usable_duration(probed(spark, folder))
    start, length = FR.trim_window(F.col("duration"), F.col("start_time"), a, b)
    trimmed = a is not None or b is not None
    return p.select("path", start.alias("start"), length.alias("duration"),
                    F.lit(trimmed).alias("trimmed"),
                    F.when(length <= 0, F.lit("empty window")).alias("error"))


def target_sizes(spark: SparkSession, folder: str, size: int | None = 224,
                 multiple: int = 14) -> DataFrame:
    """Decode size of each probed video for the encoder's patch size."""
    p = probed(spark, folder).where("has_video")
    w, h = FR.target_size(F.col("width"), F.col("height"), size, multiple)
    return (p.select("path", "width", "height", w.alias("new_width"), h.alias("new_height"))
            .withColumn("resize", (F.col("new_width") != F.col("width"))
                        | (F.col("new_height") != F.col("height")))
            .withColumn("error", F.when((F.col("new_width") == 0) | (F.col("new_height") == 0),
                                        F.lit("zero size"))))


def new_files_to_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty video files never probed, or modified after their last probe."""
    files = video_listing(spark, folder).where(F.col("length") > 0)
    last = (read_table(spark, folder, "video_probes").groupBy("path")
            .agg(F.max("probed_at").alias("_last")))
    j = files.join(last, "path", "left")
    reason = (F.when(F.col("_last").isNull(), "never_probed")
              .when(F.col("_last") < F.col("modified"), "changed"))
    return (j.select("path", "length", "modified", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def probe_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Video files counted by probe outcome, with their bytes."""
    files = video_listing(spark, folder).select("path", "length")
    j = files.join(probed(spark, folder), "path", "left")
    return (j.groupBy(PR.probe_outcome().alias("outcome"))
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("total_bytes")))


def listing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The listing summarised by extension: files, bytes, empty and hidden files."""
    files = _files(spark, folder)
    return (files.groupBy(P.extension(F.col("path")).alias("ext"))
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.sum("length").alias("total_bytes"),
                 F.count(F.when(F.col("length") == 0, True)).alias("zero_byte_files"),
                 F.count(F.when(P.is_hidden_name(F.col("path")), True)).alias("hidden_files")))


UNIT_NAME_RE = r"^unit_[0-9]{4}_[0-9]{8}"


def device_daily_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of readable video per camera unit and recording day."""
    files = video_listing(spark, folder).select("path")
    ok = _usable_duration(probed(spark, folder)).select("path", "duration")
    name = F.regexp_replace(P.last_segment(F.col("path")), r"^(\._|_)", "")
    j = (files.join(ok, "path").withColumn("_name", name)
         .where(F.col("_name").rlike(UNIT_NAME_RE))
         .withColumn("unit", F.substring("_name", 1, 9))
         .withColumn("day", F.try_to_date(F.substring("_name", 11, 8), "yyyyMMdd"))
         .where(F.col("day").isNotNull()))
    return (j.groupBy("unit", "day")
            .agg(F.count(F.lit(1)).alias("n_videos"), (F.sum("duration") / 3600.0).alias("hours")))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of probed durations (exact count)."""
    p = probed(spark, folder).where(F.col("error").isNull() & F.col("duration").isNotNull())
    q = p.agg(F.count(F.lit(1)).alias("n"),
              F.percentile_approx("duration", [0.5, 0.9, 0.99], 10000).alias("_q"))
    return q.select("n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def frame_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Frames delivered per video against the frames its probed duration implies.

    The first missing frame is the length of the leading run 0, 1, 2, ... of
    delivered frames, found by ranking frames with the two-level position
    helper instead of scanning each video in one task.
    """
    ff = read_table(spark, folder, "frame_features")
    expected = (probed(spark, folder)
                .where(F.col("error").isNull() & F.col("duration").isNotNull())
                .select(F.col("path").alias("video_path"),
                        F.floor("duration").cast("bigint").alias("expected")))
    frames = materialize(ff.select("video_path", "frame_id").distinct()
                         .join(expected, "video_path", "left"), "received_frames")
    in_range = (F.col("frame_id") >= 0) & (F.col("frame_id") < F.col("expected"))
    ranked = position_within(frames.where(in_range).withColumn("_one", F.lit(1)),
                             ["video_path"], "frame_id", "_one", out="_pos")
    run = ranked.groupBy("video_path").agg(
        F.count(F.when(F.col("_pos") == F.col("frame_id"), True)).alias("_lead"))
    per = frames.groupBy("video_path").agg(
        F.first("expected").alias("expected"),
        F.count(F.lit(1)).alias("received"),
        F.max("frame_id").alias("max_frame"),
        F.count(F.when(in_range, True)).alias("_in"),
        F.count(F.when(~in_range, True)).alias("_out"))
    j = per.join(run, "video_path", "left").withColumn("_lead", F.coalesce("_lead", F.lit(0)))
    has = F.col("expected").isNotNull()
    return j.select(
        "video_path", "expected", "received", "max_frame",
        F.when(has, F.col("expected") - F.col("_in")).alias("missing"),
        F.when(has & (F.col("_lead") < F.col("expected")), F.col("_lead").cast("int"))
        .alias("first_missing"),
        F.when(has, F.col("_out")).alias("extra"))


def frame_wallclock_times(spark: SparkSession, folder: str) -> DataFrame:
    """Wall-clock time of each received frame from the container's creation time."""
    p = (probed(spark, folder)
         .where(F.col("creation_time").isNotNull() & F.col("start_time").isNotNull())
         .select(F.col("path").alias("video_path"),
                 F.try_to_timestamp("creation_time").alias("_created"), "start_time")
         .where(F.col("_created").isNotNull()))
    frames = read_table(spark, folder, "frame_features").select("video_path", "frame_id").distinct()
    offset_us = F.bround((F.col("start_time") + F.col("frame_id")) * F.lit(1e6), 0).cast("bigint")
    return (frames.join(p, "video_path")
            .select("video_path", "frame_id",
                    F.timestamp_micros(F.unix_micros("_created") + offset_us).alias("wall_time")))


def _frame_decisions(spark, folder):
    """Per video: distinct frames received and frames the patch job would write.

    The decision is computed on each message before the dedupe, so only a few
    small columns are shuffled.
    """
    from reelvec.operators.message_stats import with_message_stats
    ff = read_table(spark, folder, "frame_features").select(
        "video_path", "frame_id", "emitted_at", "grid_rows", "grid_cols", "embeddings")
    small = with_message_stats(ff, M.DIM).select(
        "video_path", "frame_id", "emitted_at", M.stats_patch_reason().isNull().alias("_ok"))
    latest = M.latest_per_key(small)
    return latest.groupBy("video_path").agg(
        F.count(F.lit(1)).alias("frames_received"),
        F.count(F.when(F.col("_ok"), True)).alias("frames_written"))


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far the run got for every listed video file; written as a table."""
    files = video_listing(spark, folder).select("path")
    p = probed(spark, folder).select("path", "probed_at", "error", "has_video", "duration")
    status = (F.when(F.col("probed_at").isNull(), "missing")
              .when(F.col("error").isNotNull(), "error")
              .when(~F.col("has_video"), "no_video")
              .otherwise("ok"))
    v = _frame_decisions(spark, folder).withColumnRenamed("video_path", "path")
    j = (files.join(p, "path", "left").withColumn("probe_status", status)
         .withColumn("duration", F.when(F.col("probe_status") == "ok", F.col("duration")))
         .join(v, "path", "left")
         .select("path", "probe_status", "duration",
                 F.floor("duration").cast("bigint").alias("expected_frames"),
                 F.coalesce("frames_received", F.lit(0)).cast("bigint").alias("frames_received"),
                 F.coalesce("frames_written", F.lit(0)).cast("bigint").alias("frames_written")))
    st = (F.when((F.col("probe_status") != "ok")
                 | (F.col("frames_written") < F.col("frames_received")), "failed")
          .when(F.col("frames_received") == 0, "pending")
          .when(F.col("expected_frames").isNull()
                | (F.col("frames_received") < F.col("expected_frames")), "partial")
          .otherwise("complete"))
    out = shared_dir(spark, "run_report")
    j.withColumn("status", st).write.parquet(out)
    report = spark.read.parquet(out)
    totals = report.agg(F.count(F.lit(1)).alias("videos"),
                        F.sum("frames_received").alias("frames"),
                        F.count(F.when(F.col("status") == "failed", True)).alias("failed")).first()
    log.info("Found %s videos, loaded %s frames, %s failed", totals["videos"],
             totals["frames"], totals["failed"])
    return report


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Video files still lacking a complete set of patch rows; the next run's work list."""
    files = video_listing(spark, folder).where(F.col("length") > 0).select("path")
    e = (_usable_duration(probed(spark, folder))
         .select("path", F.floor("duration").cast("bigint").alias("_e")))
    store = read_table(spark, folder, "patch_store")
    per_frame = (store.groupBy("video_path", "frame_id")
                 .agg(F.count_distinct("row_idx", "col_idx").alias("_cells")))
    per_video = per_frame.groupBy(F.col("video_path").alias("path")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("frame_id").alias("_lo"),
        F.max("frame_id").alias("_hi"), F.min("_cells").alias("_cmin"),
        F.max("_cells").alias("_cmax"))
    j = files.join(e, "path", "left").join(per_video, "path", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    complete = (F.col("_e").isNotNull() & (n == F.col("_e"))
                & ((n == 0) | ((F.col("_lo") == 0) & (F.col("_hi") == F.col("_e") - 1)
                               & (F.col("_cmin") == F.col("_cmax")))))
    reason = (F.when(F.col("_e").isNull(), "not_probed")
              .when(F.col("_n").isNull(), "absent")
              .otherwise("partial"))
    out = (j.where(~complete)
           .select("path", reason.alias("reason"), n.cast("bigint").alias("stored_frames"),
                   F.col("_e").alias("expected_frames")))
    target = shared_dir(spark, "work_list")
    out.write.parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- check SQL
# DuckDB statements over the input tables registered as views under their own
# names; tests compare them with the Spark queries.

_VIDEO_FILE = """regexp_matches(lower(regexp_extract(path, '[^/]*$')), '\\.(mp4|avi|mov|mkv)$')"""

_PROBED = """probed AS (
    SELECT path, probed_at, error, probe,
           TRY_CAST(json_extract_string(probe, '$.format.duration') AS DOUBLE) AS dur_raw,
           list_filter(from_json(json_extract(probe, '$.streams'),
                                 '[{"codec_type":"VARCHAR","width":"BIGINT","height":"BIGINT",
                                    "start_time":"VARCHAR"}]'),
                       lambda s: s.codec_type = 'video')[1] AS vs,
           json_extract_string(probe, '$.format.tags.creation_time') AS creation_time
    FROM video_probes
    QUALIFY row_number() OVER (PARTITION BY path
                               ORDER BY probed_at DESC, probe IS NULL) = 1),
typed AS (
    SELECT path, probed_at, error, creation_time,
           CASE WHEN isfinite(dur_raw) THEN dur_raw END AS duration,
           CAST(vs.width AS INTEGER) AS width, CAST(vs.height AS INTEGER) AS height,
           TRY_CAST(vs.start_time AS DOUBLE) AS start_time,
           coalesce(vs IS NOT NULL, false) AS has_video
    FROM probed)"""

_LATEST_FOR_REPORTS = """decision AS (
    SELECT video_path, frame_id,
           len(embeddings) >= grid_rows * grid_cols
           AND list_bool_and(list_transform(list_slice(embeddings, 1, grid_rows * grid_cols),
                                            lambda v: len(v) = 16))
           AND frame_id <= 32767 AND octet_length(encode(video_path)) <= 512 AS accepted
    FROM frame_features
    QUALIFY row_number() OVER (PARTITION BY video_path, frame_id
                               ORDER BY emitted_at DESC) = 1)"""

LIST_VIDEO_FILES_SQL = f"""
SELECT path, length FROM video_files WHERE {_VIDEO_FILE}
"""

PARSE_PROBES_SQL = f"""
WITH {_PROBED}
SELECT path, probed_at, duration, width, height, start_time, has_video, error FROM typed
"""

TRIM_WINDOWS_SQL = f"""
WITH {_PROBED},
w AS (SELECT path, duration AS d, greatest(start_time, 3.0) AS start FROM typed
      WHERE error IS NULL AND has_video AND duration IS NOT NULL),
x AS (SELECT path, start, least(d - (start - 3.0), 20.0 - start) AS duration FROM w)
SELECT path, start, duration, true AS trimmed,
       CASE WHEN duration <= 0 THEN 'empty window' END AS error FROM x
"""

TARGET_SIZES_SQL = f"""
WITH {_PROBED},
k AS (SELECT path, width, height, 224.0 / least(width, height) AS k FROM typed WHERE has_video),
s AS (SELECT path, width, height,
             CAST(CAST(round_even(width * k, 0) AS BIGINT) // 14 * 14 AS INTEGER) AS new_width,
             CAST(CAST(round_even(height * k, 0) AS BIGINT) // 14 * 14 AS INTEGER) AS new_height
      FROM k)
SELECT *, new_width <> width OR new_height <> height AS resize,
       CASE WHEN new_width = 0 OR new_height = 0 THEN 'zero size' END AS error FROM s
"""

NEW_FILES_TO_PROBE_SQL = f"""
WITH last AS (SELECT path, max(probed_at) AS last FROM video_probes GROUP BY path),
c AS (SELECT f.path, f.length, f.modified,
             CASE WHEN l.last IS NULL THEN 'never_probed'
                  WHEN l.last < f.modified THEN 'changed' END AS reason
      FROM video_files f LEFT JOIN last l USING (path)
      WHERE f.length > 0 AND {_VIDEO_FILE.replace('path', 'f.path')})
SELECT * FROM c WHERE reason IS NOT NULL
"""

PROBE_QUALITY_REPORT_SQL = f"""
WITH {_PROBED},
o AS (SELECT f.length, CASE WHEN t.probed_at IS NULL THEN 'not_probed'
                            WHEN t.error IS NOT NULL THEN 'error'
                            WHEN NOT t.has_video THEN 'no_video_stream'
                            WHEN t.duration IS NULL THEN 'no_duration'
                            ELSE 'ok' END AS outcome
      FROM video_files f LEFT JOIN typed t USING (path)
      WHERE {_VIDEO_FILE.replace('path', 'f.path')})
SELECT outcome, count(*) AS n_files, sum(length) AS total_bytes FROM o GROUP BY outcome
"""

LISTING_INVENTORY_SQL = """
WITH f AS (SELECT length, regexp_extract(path, '[^/]*$') AS name FROM video_files),
e AS (SELECT length, name, lower(regexp_extract(name, '^.+(\\.[^.]*)$', 1)) AS ext FROM f)
SELECT ext, count(*) AS n_files, sum(length) AS total_bytes,
       count(*) FILTER (WHERE length = 0) AS zero_byte_files,
       count(*) FILTER (WHERE starts_with(name, '.') OR starts_with(name, '_')) AS hidden_files
FROM e GROUP BY ext
"""

DEVICE_DAILY_HOURS_SQL = f"""
WITH {_PROBED},
ok AS (SELECT f.path, t.duration,
              regexp_replace(regexp_extract(f.path, '[^/]*$'), '^(\\._|_)', '') AS name
       FROM video_files f JOIN typed t USING (path)
       WHERE {_VIDEO_FILE.replace('path', 'f.path')}
         AND t.error IS NULL AND t.has_video AND t.duration IS NOT NULL),
u AS (SELECT substr(name, 1, 9) AS unit, try_strptime(substr(name, 11, 8), '%Y%m%d') AS ts,
             duration FROM ok WHERE regexp_matches(name, '^unit_[0-9]{{4}}_[0-9]{{8}}'))
SELECT unit, CAST(ts AS DATE) AS day, count(*) AS n_videos, sum(duration) / 3600.0 AS hours
FROM u WHERE ts IS NOT NULL GROUP BY unit, day
"""

FRAME_COMPLETENESS_SQL = f"""
WITH {_PROBED},
e AS (SELECT path AS video_path, CAST(floor(duration) AS BIGINT) AS expected FROM typed
      WHERE error IS NULL AND duration IS NOT NULL),
fr AS (SELECT DISTINCT video_path, frame_id FROM frame_features),
j AS (SELECT fr.*, e.expected FROM fr LEFT JOIN e USING (video_path)),
per AS (SELECT video_path, any_value(expected) AS expected, count(*) AS received,
               max(frame_id) AS max_frame,
               count(*) FILTER (WHERE frame_id >= 0 AND frame_id < expected) AS inr,
               count(*) FILTER (WHERE NOT (frame_id >= 0 AND frame_id < expected)) AS outr,
               list(frame_id) AS ids
        FROM j GROUP BY video_path)
SELECT video_path, expected, received, max_frame,
       CASE WHEN expected IS NOT NULL THEN expected - inr END AS missing,
       CASE WHEN expected IS NOT NULL THEN
           CAST(list_min(list_filter(range(expected), lambda x: NOT list_contains(ids, x)))
                AS INTEGER) END AS first_missing,
       CASE WHEN expected IS NOT NULL THEN outr END AS extra
FROM per
"""

FRAME_WALLCLOCK_TIMES_SQL = f"""
WITH {_PROBED},
p AS (SELECT path AS video_path, CAST(creation_time AS TIMESTAMPTZ) AS created, start_time
      FROM typed WHERE creation_time IS NOT NULL AND start_time IS NOT NULL),
fr AS (SELECT DISTINCT video_path, frame_id FROM frame_features)
SELECT fr.video_path, fr.frame_id,
       make_timestamptz(epoch_us(p.created)
                        + CAST(round_even((p.start_time + fr.frame_id) * 1e6, 0) AS BIGINT))
           AS wall_time
FROM fr JOIN p USING (video_path)
"""

RUN_REPORT_SQL = f"""
WITH {_PROBED},
{_LATEST_FOR_REPORTS},
v AS (SELECT video_path AS path, count(*) AS received,
             count(*) FILTER (WHERE accepted) AS written FROM decision GROUP BY video_path),
r AS (SELECT f.path,
             CASE WHEN t.probed_at IS NULL THEN 'missing' WHEN t.error IS NOT NULL THEN 'error'
                  WHEN NOT t.has_video THEN 'no_video' ELSE 'ok' END AS probe_status,
             t.duration, coalesce(v.received, 0) AS frames_received,
             coalesce(v.written, 0) AS frames_written
      FROM video_files f LEFT JOIN typed t USING (path) LEFT JOIN v USING (path)
      WHERE {_VIDEO_FILE.replace('path', 'f.path')}),
s AS (SELECT path, probe_status, CASE WHEN probe_status = 'ok' THEN duration END AS duration,
             frames_received, frames_written FROM r)
SELECT path, probe_status, duration, CAST(floor(duration) AS BIGINT) AS expected_frames,
       frames_received, frames_written,
       CASE WHEN probe_status <> 'ok' OR frames_written < frames_received THEN 'failed'
            WHEN frames_received = 0 THEN 'pending'
            WHEN duration IS NULL OR frames_received < floor(duration) THEN 'partial'
            ELSE 'complete' END AS status
FROM s
"""

RESUME_AFTER_STOP_SQL = f"""
WITH {_PROBED},
e AS (SELECT path, CAST(floor(duration) AS BIGINT) AS e FROM typed
      WHERE error IS NULL AND has_video AND duration IS NOT NULL),
pf AS (SELECT video_path, frame_id, count(DISTINCT (row_idx, col_idx)) AS cells
       FROM patch_store GROUP BY video_path, frame_id),
pv AS (SELECT video_path AS path, count(*) AS n, min(frame_id) AS lo, max(frame_id) AS hi,
              min(cells) AS cmin, max(cells) AS cmax FROM pf GROUP BY video_path),
c AS (SELECT f.path, e.e, pv.n, pv.lo, pv.hi, pv.cmin, pv.cmax
      FROM video_files f LEFT JOIN e USING (path) LEFT JOIN pv USING (path)
      WHERE f.length > 0 AND {_VIDEO_FILE.replace('path', 'f.path')})
SELECT path, CASE WHEN e IS NULL THEN 'not_probed' WHEN n IS NULL THEN 'absent'
                  ELSE 'partial' END AS reason,
       coalesce(n, 0) AS stored_frames, e AS expected_frames
FROM c
WHERE NOT (e IS NOT NULL AND coalesce(n, 0) = e
           AND (coalesce(n, 0) = 0 OR (lo = 0 AND hi = e - 1 AND cmin = cmax)))
"""

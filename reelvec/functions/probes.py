"""Typed access to container-probe JSON (ffprobe ``-show_format -show_streams`` shape)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

STREAM = T.StructType([
    T.StructField("codec_type", T.StringType()),
    T.StructField("width", T.LongType()),
    T.StructField("height", T.LongType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("r_frame_rate", T.StringType()),
])

PROBE_SCHEMA = T.StructType([
    T.StructField("streams", T.ArrayType(STREAM)),
    T.StructField("format", T.StructType([
        T.StructField("duration", T.StringType()),
        T.StructField("tags", T.StructType([
            T.StructField("creation_time", T.StringType()),
        ])),
    ])),
])


def latest_probe(probes: DataFrame) -> DataFrame:
    """One probe per path: the latest ``probed_at``, preferring a non-null probe on ties."""
    w = Window.partitionBy("path").orderBy(F.col("probed_at").desc(),
                                           F.col("probe").isNull().asc())
    return (probes.withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1").drop("_rn"))


def parsed(probe: Column) -> Column:
    return F.from_json(probe, PROBE_SCHEMA, {"mode": "PERMISSIVE"})


def video_stream(js: Column) -> Column:
    """The first stream whose codec_type is 'video', wherever it sits; null if none."""
    return F.get(F.filter(js["streams"], lambda s: s["codec_type"] == "video"), 0)


def to_number(s: Column) -> Column:
    """Decimal text to double; null for 'N/A' and other non-numbers."""
    v = s.try_cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def with_probe_fields(df: DataFrame, probe_col: str = "probe") -> DataFrame:
    """Adds duration, width, height, start_time, has_video and creation_time."""
    js = parsed(F.col(probe_col))
    vs = video_stream(F.col("_js"))
    return (
        df.withColumn("_js", js)
        .withColumn("_vs", vs)
        .withColumn("duration", to_number(F.col("_js.format.duration")))
        .withColumn("width", F.col("_vs.width").cast("int"))
        .withColumn("height", F.col("_vs.height").cast("int"))
        .withColumn("start_time", to_number(F.col("_vs.start_time")))
        .withColumn("has_video", F.coalesce(F.col("_vs").isNotNull(), F.lit(False)))
        .withColumn("creation_time", F.col("_js.format.tags.creation_time"))
        .drop("_js", "_vs")
    )


def probe_outcome() -> Column:
    """'not_probed' / 'error' / 'no_video_stream' / 'no_duration' / 'ok', first match."""
    return (F.when(F.col("probed_at").isNull(), "not_probed")
            .when(F.col("error").isNotNull(), "error")
            .when(~F.col("has_video"), "no_video_stream")
            .when(F.col("duration").isNull(), "no_duration")
            .otherwise("ok"))

"""Vector collections as typed Parquet tables.

A collection is declared as a list of fields (name, dtype and options such as
``dim`` or ``max_length``), the way vector stores declare them. This module
turns declarations into Spark schemas, holds rows to the declared limits, and
maintains the stored table: append, dedupe, purge, upsert and preview.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelvec.functions.paths import utf8_length
from reelvec.operators.repeats import choose_among_repeats
from reelvec.session import ensure_importable, materialize

# Declared type name -> Spark type name (simpleString). Matched case-sensitively;
# ARRAY is declared without an element type, so it has no Spark type.
DTYPE_TO_SPARK = {
    "BOOL": "boolean",
    "INT8": "tinyint",
    "INT16": "smallint",
    "INT32": "int",
    "INT64": "bigint",
    "FLOAT": "float",
    "DOUBLE": "double",
    "STRING": "string",
    "VARCHAR": "string",
    "JSON": "variant",
    "GEOMETRY": "binary",
    "BINARY_VECTOR": "binary",
    "FLOAT_VECTOR": "array<float>",
    "FLOAT16_VECTOR": "array<float>",
    "BFLOAT16_VECTOR": "array<float>",
    "SPARSE_FLOAT_VECTOR": "map<bigint,float>",
}
DIM_REQUIRED = ("FLOAT_VECTOR", "FLOAT16_VECTOR", "BFLOAT16_VECTOR", "BINARY_VECTOR")
INT_RANGES = {"INT8": (-128, 127), "INT16": (-32768, 32767),
              "INT32": (-2 ** 31, 2 ** 31 - 1), "INT64": (-2 ** 63, 2 ** 63 - 1)}

PATCH_COLLECTION = "video_embedding_collection"
POOLED_COLLECTION = "video_embedding_pooling_collection"
# Field names and types the patch and pooled writers fill in.
PATCH_FIELDS = (("id", "INT64"), ("video_path", "VARCHAR"), ("frame_id", "INT16"),
                ("row_idx", "INT16"), ("col_idx", "INT16"), ("embeddings", "FLOAT_VECTOR"))
POOLED_FIELDS = (("id", "INT64"), ("video_path", "VARCHAR"), ("frame_id", "INT16"),
                 ("frame_embeddings", "FLOAT_VECTOR"))


def spark_type_name(dtype: Column) -> Column:
    expr = F.lit(None).cast("string")
    for name, spark_name in DTYPE_TO_SPARK.items():
        expr = F.when(dtype == name, spark_name).otherwise(expr)
    return expr


def validate_declarations(fields: DataFrame) -> DataFrame:
    """One row per declared field with its Spark type and whether it is usable.

    Columns: collection, position, name, spark_type, valid, reason, collection_valid.
    """
    st = spark_type_name(F.col("dtype"))
    reason = (F.when(st.isNull(), F.concat(F.lit("unknown or incomplete type "), F.col("dtype")))
              .when(F.col("dtype").isin(*DIM_REQUIRED) & F.col("dim").isNull(),
                    F.lit("vector field without dim"))
              .when((F.col("dtype") == "VARCHAR") & F.col("max_length").isNull(),
                    F.lit("VARCHAR without max_length")))
    rows = fields.dropDuplicates(["collection", "position"]).select(
        "collection", "position", "name", st.alias("spark_type"),
        reason.isNull().alias("valid"), reason.alias("reason"),
        F.coalesce(F.col("is_primary"), F.lit(False)).alias("_pk"))
    per = rows.groupBy("collection").agg(
        (F.min(F.col("valid").cast("int")) == 1).alias("_all_valid"),
        F.sum(F.col("_pk").cast("int")).alias("_n_pk"))
    return (rows.join(per, "collection")
            .withColumn("collection_valid", F.col("_all_valid") & (F.col("_n_pk") == 1))
            .drop("_pk", "_all_valid", "_n_pk"))


@dataclass(frozen=True)
class FieldSpec:
    name: str
    dtype: str
    dim: int | None = None
    max_length: int | None = None
    is_primary: bool = False
    auto_id: bool = False

    def struct_field(self) -> T.StructField:
        spark_name = DTYPE_TO_SPARK.get(self.dtype)
        if spark_name is None:
            raise ValueError(f"field {self.name}: type {self.dtype!r} has no Spark type")
        meta = {k: v for k, v in (("dtype", self.dtype), ("dim", self.dim),
                                  ("max_length", self.max_length)) if v is not None}
        return T.StructField(self.name, T._parse_datatype_string(spark_name),
                             nullable=not self.is_primary, metadata=meta)


def declared_fields(fields: DataFrame, collection: str) -> list[FieldSpec]:
    """The declared fields of one collection, in position order.

    Declarations are configuration (they do not grow with the data), so they
    are brought to the driver.
    """
    rows = (fields.where(F.col("collection") == collection)
            .dropDuplicates(["collection", "position"]).orderBy("position").collect())
    return [FieldSpec(r["name"], r["dtype"], r["dim"], r["max_length"],
                      bool(r["is_primary"]), bool(r["auto_id"])) for r in rows]


def collection_schema(specs: list[FieldSpec]) -> T.StructType:
    return T.StructType([s.struct_field() for s in specs])


def require_declared(fields: DataFrame, collection: str, expected) -> list[FieldSpec]:
    """Fail unless the collection is declared with exactly the expected names and types."""
    specs = declared_fields(fields, collection)
    if not specs:
        raise ValueError(f"collection {collection!r} is not declared")
    got = tuple((s.name, s.dtype) for s in specs)
    if got != tuple(expected):
        raise ValueError(f"collection {collection!r} declares {got}, writer needs {tuple(expected)}")
    return specs


def field_option(specs: list[FieldSpec], name: str, option: str):
    for s in specs:
        if s.name == name:
            return getattr(s, option)
    return None


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def create_collection(spark: SparkSession, root: str, name: str,
                      specs: list[FieldSpec], write_empty: bool = True) -> str:
    """Create an empty Parquet table for the collection unless it exists.

    An existing table must have the declared schema (names and types),
    otherwise this raises instead of appending rows of another shape. With
    ``write_empty=False`` an absent table is left for the first append to
    create.
    """
    path = f"{root.rstrip('/')}/{name}"
    schema = collection_schema(specs)
    if _exists(spark, path):
        actual = spark.read.parquet(path).schema
        want = [(f.name, f.dataType.simpleString()) for f in schema]
        got = [(f.name, f.dataType.simpleString()) for f in actual]
        if want != got:
            raise ValueError(f"existing collection {name!r} has schema {got}, declared {want}")
        return path
    if write_empty:
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return path


def table_exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)


def require_types(table: DataFrame, specs: list[FieldSpec]) -> None:
    """Fail unless a stored table has the declared columns with the declared types."""
    want = {s.name: DTYPE_TO_SPARK.get(s.dtype) for s in specs}
    got = {f.name: f.dataType.simpleString() for f in table.schema}
    wrong = {name: got.get(name) for name, kind in want.items() if got.get(name) != kind}
    if wrong:
        raise ValueError(f"stored columns {wrong} differ from the declaration {want}")


def create_collections(spark: SparkSession, fields: DataFrame, root: str) -> dict[str, str]:
    """Create every valid declared collection that is absent; skip invalid ones."""
    checked = validate_declarations(fields)
    names = [r["collection"] for r in checked.where("collection_valid")
             .select("collection").distinct().collect()]
    return {n: create_collection(spark, root, n, declared_fields(fields, n)) for n in sorted(names)}


def conform_reason(specs: list[FieldSpec], vec_col: str = "embeddings") -> Column:
    """First declared limit a patch row breaks: 'frame_id_range', 'index_range',
    'path_too_long' or 'bad_dim'; null when the row fits."""
    def in_range(col, dtype):
        lo, hi = INT_RANGES[dtype]
        return (F.col(col) >= lo) & (F.col(col) <= hi)

    fid = field_option(specs, "frame_id", "dtype") or "INT16"
    rid = field_option(specs, "row_idx", "dtype") or "INT16"
    cid = field_option(specs, "col_idx", "dtype") or "INT16"
    max_len = field_option(specs, "video_path", "max_length")
    dim = field_option(specs, vec_col, "dim")
    path_ok = utf8_length(F.col("video_path")) <= max_len if max_len is not None else F.lit(True)
    dim_ok = F.size(vec_col) == dim if dim is not None else F.lit(True)
    return (F.when(~in_range("frame_id", fid), "frame_id_range")
            .when(~(in_range("row_idx", rid) & in_range("col_idx", cid)), "index_range")
            .when(~path_ok, "path_too_long")
            .when(~dim_ok, "bad_dim"))


def conform_rows(rows: DataFrame, specs: list[FieldSpec]) -> DataFrame:
    reason = conform_reason(specs)
    return rows.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def dedupe_rows(collection: DataFrame,
                key=("video_path", "frame_id", "row_idx", "col_idx")) -> DataFrame:
    """Keep the smallest id per patch cell. Keyed on the cell, so no video
    lands in one task. Only rows of repeated cells are shuffled with their vectors."""
    w = Window.partitionBy(*key).orderBy("id")
    return choose_among_repeats(collection, key, lambda rows: rows.withColumn(
        "_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn"))


def removed_per_video(before: DataFrame, after: DataFrame) -> DataFrame:
    b = before.groupBy("video_path").agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.groupBy("video_path").agg(F.count(F.lit(1)).alias("rows_after"))
    return (b.join(a, "video_path", "left")
            .select("video_path", (F.col("rows_before") - F.coalesce("rows_after", F.lit(0)))
                    .alias("rows_removed"))
            .where("rows_removed > 0"))


def purge_unlisted(collection: DataFrame, listing: DataFrame) -> DataFrame:
    """Keep rows whose video_path equals a listed path byte for byte."""
    paths = listing.select(F.col("path").alias("video_path")).distinct()
    return collection.join(paths, "video_path", "left_semi").select(*collection.columns)


def replace_videos(collection: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Every video with new rows has all its old rows replaced by them."""
    videos = new_rows.select("video_path").distinct()
    kept = collection.join(videos, "video_path", "left_anti").select(*collection.columns)
    return kept.unionByName(new_rows.select(*collection.columns))


def preview(collection: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest ids (a bounded top-k, not a sort of the table)."""
    return collection.orderBy("id").limit(n)


def coverage(collection: DataFrame, listing: DataFrame) -> DataFrame:
    """Per video: rows, frames, repeated cells, grid completeness and listing status.

    Built only from hash aggregates: per cell, per frame, per (video, cells)
    histogram and per video, so a very long video never sits in one task.
    """
    cells = collection.groupBy("video_path", "frame_id", "row_idx", "col_idx").agg(
        F.count(F.lit(1)).alias("_copies"))
    frames = cells.groupBy("video_path", "frame_id").agg(
        F.count(F.lit(1)).alias("_cells"), F.sum("_copies").alias("_rows"))
    hist = frames.groupBy("video_path", "_cells").agg(
        F.count(F.lit(1)).alias("_frames"), F.sum("_rows").alias("_rows"),
        F.sum("_cells").alias("_distinct"), F.max("frame_id").alias("_max_frame"))
    per_video = hist.groupBy("video_path").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_frames").alias("frames"),
        F.max("_max_frame").alias("max_frame"),
        (F.sum("_rows") - F.sum("_distinct")).alias("repeated_rows"),
        F.max("_cells").cast("int").alias("cells_per_frame"),
        (F.sum("_frames") - F.max_by("_frames", "_cells")).alias("incomplete_frames"))
    listed = listing.select(F.col("path").alias("video_path")).distinct() \
        .withColumn("listed", F.lit(True))
    return (per_video.join(listed, "video_path", "left")
            .withColumn("listed", F.coalesce("listed", F.lit(False)))
            .select("video_path", "rows", "frames", F.col("max_frame").cast("int"),
                    "repeated_rows", "cells_per_frame", "incomplete_frames", "listed"))


def batch_plan(frames: DataFrame, batch_size: int = 1000) -> DataFrame:
    """Cut each frame's ``n_cells`` rows into consecutive batches of ``batch_size``."""
    nb = F.expr(f"CAST((n_cells + {batch_size} - 1) DIV {batch_size} AS INT)")
    return (frames.where(F.col("n_cells") > 0)
            .select("video_path", "frame_id", "n_cells",
                    F.explode(F.sequence(F.lit(0), nb - 1)).alias("batch_no"))
            .select("video_path", "frame_id", "batch_no",
                    F.least(F.lit(batch_size), F.col("n_cells") - F.col("batch_no") * batch_size)
                    .cast("int").alias("n_rows")))


# ---------------------------------------------------------------- external stores

class VectorStoreClient:
    """What a vector-store client must offer to receive batches.

    ``insert`` must raise on failure; the writer retries and then fails the job.
    """

    def has_collection(self, name: str) -> bool:
        raise NotImplementedError

    def create_collection(self, name: str, fields: list[FieldSpec]) -> None:
        raise NotImplementedError

    def insert(self, name: str, rows: pa.RecordBatch) -> None:
        """Store all rows of a batch or none."""
        raise NotImplementedError

    def contains(self, name: str, key: int) -> bool:
        """Whether a row with this ``id`` is stored. A client that can't tell may get a batch again."""
        return False

    def close(self) -> None:
        pass


def send_batches(rows: DataFrame, collection: str, client_factory, batch_size: int = 1000,
                 retries: int = 3, backoff_s: float = 0.5) -> DataFrame:
    """Send rows to an external store, one client per task, in batches of at
    most ``batch_size`` rows that never span frames.

    Rows are clustered by frame and sorted by cell inside each task, and reach the
    client as Arrow batches. Before each, the client is asked for the batch's first
    ``id``. So a repeated task, or a call whose answer was lost, stores nothing twice,
    as long as the rows come from a written table, with lasting ids. A batch that keeps failing after ``retries`` attempts
    fails the task (and, after Spark's own task retries, the job). Returns what
    was sent: a row (video_path, frame_id, batch_no, n_rows) for each batch.
    """
    schema = pa.schema([("video_path", pa.string()), ("frame_id", pa.int32()), ("batch_no", pa.int32()),
                        ("n_rows", pa.int32())])

    def frames(batches):
        """The rows of one frame after another."""
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables(
                [held, pa.Table.from_batches([batch])])
            keys = list(zip(table["video_path"].to_pylist(), table["frame_id"].to_pylist()))
            start = 0
            for end in range(1, len(keys)):
                if keys[end] != keys[start]:
                    yield table.slice(start, end - start)
                    start = end
            held = table.slice(start)
        if held is not None and held.num_rows:
            yield held

    def send(batches):
        client = client_factory()
        try:
            for frame in frames(batches):
                sent = []
                for number, start in enumerate(range(0, frame.num_rows, batch_size)):
                    part = frame.slice(start, batch_size).combine_chunks().to_batches()[0]
                    _insert_with_retry(client, collection, part, retries, backoff_s)
                    sent.append({"video_path": frame["video_path"][0].as_py(), "frame_id": frame["frame_id"][0].as_py(),
                                 "batch_no": number, "n_rows": part.num_rows})
                yield pa.RecordBatch.from_pylist(sent, schema)
        finally:
            client.close()

    ensure_importable(rows.sparkSession)
    return materialize(rows.repartition("video_path", "frame_id")
                       .sortWithinPartitions("video_path", "frame_id", "row_idx", "col_idx")
                       .mapInArrow(send, "video_path string, frame_id int, batch_no int, n_rows int"), "sent_batches")


def _insert_with_retry(client, collection, batch, retries, backoff_s):
    for attempt in range(retries):
        try:
            if "id" not in batch.schema.names or not client.contains(collection, batch["id"][0].as_py()):
                client.insert(collection, batch)
            return
        except Exception:
            if attempt == retries - 1:
                raise
            time.sleep(backoff_s * (2 ** attempt))

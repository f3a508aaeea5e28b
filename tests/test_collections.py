"""Collections: declared types, creation rules and id continuity across appends."""

import tempfile

import pytest
from pyspark.sql import functions as F

from reelvec.operators import collection as C
from reelvec.plans import jobs as J

ALL_TYPES = [
    C.FieldSpec("id", "INT64", is_primary=True, auto_id=True),
    C.FieldSpec("flag", "BOOL"), C.FieldSpec("level", "INT8"), C.FieldSpec("frame_id", "INT16"),
    C.FieldSpec("n", "INT32"), C.FieldSpec("score", "FLOAT"), C.FieldSpec("ts", "DOUBLE"),
    C.FieldSpec("note", "STRING"), C.FieldSpec("video_path", "VARCHAR", max_length=512),
    C.FieldSpec("meta", "JSON"), C.FieldSpec("shape", "GEOMETRY"),
    C.FieldSpec("vec", "FLOAT_VECTOR", dim=4), C.FieldSpec("sig", "BINARY_VECTOR", dim=64),
    C.FieldSpec("half", "FLOAT16_VECTOR", dim=4), C.FieldSpec("brain", "BFLOAT16_VECTOR", dim=4),
    C.FieldSpec("sparse", "SPARSE_FLOAT_VECTOR"),
]


def test_every_declared_type_round_trips(spark):
    root = tempfile.mkdtemp(prefix="reelvec-coll-")
    path = C.create_collection(spark, root, "all_types", ALL_TYPES)
    schema = C.collection_schema(ALL_TYPES)
    assert [f.dataType.simpleString() for f in spark.read.parquet(path).schema] == \
        [C.DTYPE_TO_SPARK[s.dtype] for s in ALL_TYPES]
    row = spark.range(1).select(
        F.lit(1).cast("bigint"), F.lit(True), F.lit(3).cast("tinyint"), F.lit(7).cast("smallint"),
        F.lit(9), F.lit(1.5).cast("float"), F.lit(2.5), F.lit("n"), F.lit("/v/a.mp4"),
        F.parse_json(F.lit('{"a": 1}')), F.lit(b"\x01\x02"),
        F.array(*[F.lit(x).cast("float") for x in (1, 2, 3, 4)]), F.lit(b"\xff" * 8),
        F.array(*[F.lit(0.5).cast("float")] * 4), F.array(*[F.lit(0.25).cast("float")] * 4),
        F.create_map(F.lit(3).cast("bigint"), F.lit(0.5).cast("float")))
    spark.createDataFrame(row.rdd, schema).write.mode("append").parquet(path)
    back = spark.read.parquet(path).first()
    assert back["frame_id"] == 7 and back["sparse"] == {3: 0.5} and list(back["vec"]) == [1, 2, 3, 4]
    # Creating again is a no-op; a different declaration for the same table fails.
    assert C.create_collection(spark, root, "all_types", ALL_TYPES) == path
    with pytest.raises(ValueError):
        C.create_collection(spark, root, "all_types", ALL_TYPES[:-1])


def test_invalid_declarations_are_flagged(spark):
    rows = [("c", 0, "id", "INT64", None, None, True, True),
            ("c", 1, "v", "FLOAT_VECTOR", None, None, None, None),
            ("d", 0, "id", "INT64", None, None, True, True),
            ("d", 1, "p", "VARCHAR", None, 10, None, None),
            ("e", 0, "id", "int64", None, None, True, True)]
    fields = spark.createDataFrame(rows, "collection string, position int, name string, "
                                         "dtype string, dim int, max_length int, "
                                         "is_primary boolean, auto_id boolean")
    out = {(r.collection, r.position): r for r in C.validate_declarations(fields).collect()}
    assert not out[("c", 1)].valid and not out[("c", 0)].collection_valid
    assert out[("d", 1)].valid and out[("d", 0)].collection_valid
    assert out[("e", 0)].spark_type is None and not out[("e", 0)].collection_valid
    root = tempfile.mkdtemp(prefix="reelvec-coll-")
    assert set(C.create_collections(spark, fields, root)) == {"d"}


def test_two_runs_append_with_fresh_ids(spark, sf001):
    fields = spark.read.parquet(f"{sf001}/collection_fields.parquet")
    msgs = spark.read.parquet(f"{sf001}/frame_features.parquet")
    store = spark.read.parquet(f"{sf001}/patch_store.parquet")
    root = tempfile.mkdtemp(prefix="reelvec-runs-")
    existing = {C.PATCH_COLLECTION: [store]}
    first = J.run_phases(spark, msgs, existing, fields, root, [J.Phase("video_embedding")])
    n1 = first[0].appended.count()
    second = J.run_phases(spark, msgs, existing, fields, root, [J.Phase("video_embedding")])
    n2 = second[0].appended.count()
    table = spark.read.parquet(f"{root}/{C.PATCH_COLLECTION}")
    stats = table.agg(F.count("id").alias("n"), F.count_distinct("id").alias("d")).first()
    assert n1 == n2 > 0 and stats["n"] == stats["d"] == n1 + n2


def test_work_list_limits_the_next_run(spark, sf001):
    from reelvec.plans import archive_queries as AQ
    work = AQ.resume_after_stop(spark, sf001)
    msgs = spark.read.parquet(f"{sf001}/frame_features.parquet")
    kept = J.only_listed(msgs, work).select("video_path").distinct()
    listed = {r.path for r in work.collect()}
    assert {r.video_path for r in kept.collect()} <= listed

"""Property checks for queries whose exact output is not fixed."""

import math
import os
import shutil
import tempfile
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelvec.operators import collection as C
from reelvec.plans import archive_queries as AQ
from reelvec.plans import collection_queries as CQ
from reelvec.plans import vector_queries as VQ


def _frame_vectors(spark, folder):
    return {(r.video_path, r.frame_id): np.array(r.vec)
            for r in VQ.frame_vectors(spark, folder).collect()}


@pytest.fixture()
def planted_folder(sf001):
    """Made-up frame messages: 60 random videos plus near copies of ten of them."""
    folder = tempfile.mkdtemp(prefix="reelvec-dups-")
    for name in ("collection_fields", "patch_store", "video_files", "video_probes"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), folder)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    rows = []
    t0 = datetime(2026, 3, 2)
    for i, v in enumerate(base):
        rows.append((f"/made/up/v{i:03d}.mp4", v))
        if i < 10:
            rows.append((f"/made/up/copy of v{i:03d}.mp4", v + rng.normal(scale=0.002, size=16)))
    table = pa.table({
        "video_path": [p for p, _ in rows],
        "frame_id": pa.array([0] * len(rows), pa.int32()),
        "grid_rows": pa.array([1] * len(rows), pa.int32()),
        "grid_cols": pa.array([1] * len(rows), pa.int32()),
        "embeddings": pa.array([[list(map(float, v))] for _, v in rows],
                               pa.list_(pa.list_(pa.float32()))),
        "emitted_at": pa.array([t0 + timedelta(seconds=i) for i in range(len(rows))],
                               pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, os.path.join(folder, "frame_features.parquet"))
    return folder


def test_near_duplicates_find_planted_copies(spark, planted_folder):
    assert VQ.near_duplicate_videos(spark, planted_folder).count() == 10


@pytest.mark.parametrize("threshold", [0.995, 0.9])
def test_near_pairs_equal_all_pairs(spark, threshold):
    random = np.random.default_rng(4)
    centres = random.normal(size=(12, 16))
    rows = [(f"v{n}", centres[n % 12] * (1 + n) + random.normal(size=16) * random.choice([0.02, 0.1, 0.4]) * (1 + n))
            for n in range(150)]
    found = VQ.near_pairs(spark.createDataFrame([(p, v.tolist()) for p, v in rows],
                                                "video_path string, vec array<double>"), threshold).collect()
    want = {}
    for a, x in rows:
        for b, y in rows:
            cosine = x @ y / np.linalg.norm(x) / np.linalg.norm(y)
            if a < b and cosine >= threshold:
                want[a, b] = cosine
    assert {(r.path_a, r.path_b) for r in found} == set(want) and len(found) == len(want) > 100
    assert all(abs(r.score - want[r.path_a, r.path_b]) < 1e-9 for r in found)


def test_sample_frames_counts_and_seeds(spark, sf001):
    a = VQ.sample_frames_for_review(spark, sf001, seed=1)
    b = VQ.sample_frames_for_review(spark, sf001, seed=2)
    a2 = VQ.sample_frames_for_review(spark, sf001, seed=1)
    eligible = (spark.read.parquet(f"{sf001}/frame_features.parquet")
                .groupBy("video_path").agg(F.count_distinct("frame_id").alias("n")).collect())
    want = {r.video_path: min(5, r.n) for r in eligible}
    got = {r.video_path: r["count"] for r in a.groupBy("video_path").count().collect()}
    assert got == want
    sa, sb = set(map(tuple, a.collect())), set(map(tuple, b.collect()))
    assert sa == set(map(tuple, a2.collect())) and sa != sb


def test_approximate_counts(spark, sf001):
    n = VQ.approx_distinct_videos(spark, sf001).first()["n_videos"]
    exact = spark.read.parquet(f"{sf001}/frame_features.parquet").select("video_path").distinct().count()
    assert abs(n - exact) <= 0.05 * exact
    q = AQ.approx_duration_quantiles(spark, sf001).first()
    p = AQ.probed(spark, sf001).where("error IS NULL AND duration IS NOT NULL")
    durs = sorted(r.duration for r in p.select("duration").collect())
    assert q["n"] == len(durs)
    for prob, val in ((0.5, q["p50"]), (0.9, q["p90"]), (0.99, q["p99"])):
        target = math.ceil(prob * len(durs))
        ranks = [i + 1 for i, d in enumerate(durs) if d == val]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(durs) + 1


class RecordingClient(C.VectorStoreClient):
    """Keeps the batch sizes it receives in a file, one line per call; can fail at first or always."""

    def __init__(self, path, failures):
        self.path, self.failures = path, failures

    def has_collection(self, name):
        return os.path.exists(self.path)

    def create_collection(self, name, fields):
        open(self.path, "w").close()

    def insert(self, name, rows):
        if self.failures:
            self.failures -= 1
            raise ConnectionError("made-up failure")
        keys = set(zip(rows["video_path"].to_pylist(), rows["frame_id"].to_pylist()))
        with open(self.path, "a") as fh:
            fh.write(f"{rows.num_rows} {len(keys)}\n")


class Recording:
    def __init__(self, path, failures=0):
        self.path, self.failures = path, failures

    def __call__(self):
        return RecordingClient(self.path, self.failures)


def test_batches_never_span_frames(spark):
    rows = [("big.mp4", 0, i // 50, i % 50, [0.0]) for i in range(2500)]
    rows += [("small.mp4", f, 0, 0, [0.0]) for f in range(3)]
    df = spark.createDataFrame(rows, "video_path string, frame_id int, row_idx int, "
                                     "col_idx int, embeddings array<float>").coalesce(1)
    path = tempfile.mktemp(prefix="reelvec-batches-")
    sent = C.send_batches(df, "c", Recording(path, failures=1), batch_size=1000)
    calls = [tuple(map(int, line.split())) for line in open(path)]
    assert sorted(n for n, _ in calls) == [1, 1, 1, 500, 1000, 1000]
    assert all(k == 1 for _, k in calls)
    assert sorted((r.video_path, r.frame_id, r.batch_no, r.n_rows) for r in sent.collect()) == [
        ("big.mp4", 0, 0, 1000), ("big.mp4", 0, 1, 1000), ("big.mp4", 0, 2, 500),
        *[("small.mp4", f, 0, 1) for f in range(3)]]
    with pytest.raises(Exception, match="made-up failure"):
        C.send_batches(df, "c", Recording(path, failures=99), backoff_s=0.01)


def test_sent_batches_are_the_planned_ones(spark, sf001):
    path = tempfile.mktemp(prefix="reelvec-batches-")
    sent = CQ.append_batches(spark, sf001, Recording(path))
    planned = CQ.append_batches(spark, sf001)
    assert sent.exceptAll(planned.select(sent.columns)).isEmpty() and sent.count() == planned.count()
    assert len(open(path).readlines()) == sent.count()


def test_runs_append_to_a_named_collection(spark, sf001):
    root = tempfile.mkdtemp(prefix="reelvec-lasting-")
    first = CQ.extract_patch_collection(spark, sf001, root).select("id").collect()
    second = CQ.extract_patch_collection(spark, sf001, root).select("id").collect()
    assert len(first) == len(second) > 0 and max(first) < min(second)
    assert spark.read.parquet(f"{root}/{C.PATCH_COLLECTION}").count() == 2 * len(first)
    other = tempfile.mkdtemp(prefix="reelvec-lasting-")
    spark.range(3).write.parquet(f"{other}/{C.PATCH_COLLECTION}")
    with pytest.raises(ValueError, match="schema"):
        CQ.extract_patch_collection(spark, sf001, other)
    with pytest.raises(ValueError, match="differ"):
        C.require_types(spark.range(3), C.declared_fields(
            spark.read.parquet(f"{sf001}/collection_fields.parquet"), C.PATCH_COLLECTION))


def test_an_empty_grid_gets_no_ids(spark, sf001):
    folder = tempfile.mkdtemp(prefix="reelvec-grid-")
    messages = pq.read_table(f"{sf001}/frame_features.parquet").slice(0, 40)
    grid = pa.array([0] + messages["grid_rows"].to_pylist()[1:], pa.int32())
    pq.write_table(messages.set_column(messages.schema.get_field_index("grid_rows"), "grid_rows", grid),
                   f"{folder}/frame_features.parquet")
    shutil.copyfile(f"{sf001}/patch_store.parquet", f"{folder}/patch_store.parquet")
    ids = [r.id for r in CQ.assign_patch_ids(spark, folder).collect()]
    store = set(pq.read_table(f"{sf001}/patch_store.parquet")["id"].to_pylist())
    assert len(ids) == len(set(ids)) and not store & set(ids)

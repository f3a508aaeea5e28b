"""Streaming jobs: resume from their checkpoint and agree with the batch answers."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelvec.plans import collection_queries as CQ
from reelvec.plans import stream_queries as SQ
from reelvec.streaming import jobs as SJ
from tests.compare import assert_same, duck, rows


@pytest.fixture()
def split_folder(sf001):
    """A copy of the tables whose messages and log are folders that get a second file later."""
    folder = tempfile.mkdtemp(prefix="reelvec-stream-")
    held_back = {}
    for name in os.listdir(sf001):
        if name not in ("frame_features.parquet", "worker_log.parquet"):
            if name.endswith(".parquet"):
                shutil.copyfile(os.path.join(sf001, name), os.path.join(folder, name))
            continue
        t = pq.read_table(os.path.join(sf001, name))
        cut = t.num_rows * 2 // 3
        os.mkdir(os.path.join(folder, name))
        pq.write_table(t.slice(0, cut), os.path.join(folder, name, "part-0.parquet"))
        held_back[name] = t.slice(cut)
    return folder, held_back


def _arrive(folder, held_back):
    for table, rest in held_back.items():
        pq.write_table(rest, os.path.join(folder, table, "part-1.parquet"))


def test_a_table_of_one_file_is_read_without_its_neighbours(spark, sf001):
    folder = tempfile.mkdtemp(prefix="reelvec-stream-")
    for name in ("frame_features.parquet", "frame_features_old.parquet"):
        shutil.copyfile(os.path.join(sf001, "frame_features.parquet"), os.path.join(folder, name))
    work = tempfile.mkdtemp(prefix="reelvec-stream-work-")
    assert_same(SJ.frame_progress(spark, folder, work), duck(sf001), SQ.STREAM_FRAME_PROGRESS_SQL)


def test_stream_patch_append_equals_batch_job(spark, sf001, split_folder):
    folder, held_back = split_folder
    work = tempfile.mkdtemp(prefix="reelvec-stream-work-")
    SJ.patch_append(spark, folder, work)
    _arrive(folder, held_back)
    streamed = SJ.patch_append(spark, folder, work)
    batch = CQ.extract_patch_collection(spark, sf001)
    cols = ["video_path", "frame_id", "row_idx", "col_idx", "embeddings"]
    assert rows(streamed.select(*cols).collect()) == rows(batch.select(*cols).collect())
    ids = streamed.agg(F.count("id").alias("n"), F.count_distinct("id").alias("d"),
                       F.min("id").alias("lo")).first()
    store_max = spark.read.parquet(f"{sf001}/patch_store.parquet").agg(F.max("id")).first()[0]
    assert ids["n"] == ids["d"] and ids["lo"] > store_max


def _messages(rows):
    """Made-up encoder messages: (path, frame, n_vectors, width, emitted hour)."""
    import pyarrow as pa
    from datetime import datetime, timedelta
    t0 = datetime(2026, 3, 2)
    return pa.table({
        "video_path": [r[0] for r in rows],
        "frame_id": pa.array([r[1] for r in rows], pa.int32()),
        "grid_rows": pa.array([1] * len(rows), pa.int32()),
        "grid_cols": pa.array([2] * len(rows), pa.int32()),
        "embeddings": pa.array([[[float(r[4])] * r[3]] * r[2] for r in rows],
                               pa.list_(pa.list_(pa.float32()))),
        "emitted_at": pa.array([t0 + timedelta(hours=r[4]) for r in rows],
                               pa.timestamp("us", tz="UTC")),
    })


def test_latest_version_wins_however_late(spark, sf001):
    folder = tempfile.mkdtemp(prefix="reelvec-late-")
    for name in ("collection_fields", "patch_store"):
        shutil.copyfile(os.path.join(sf001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    table = os.path.join(folder, "frame_features.parquet")
    os.mkdir(table)
    work = tempfile.mkdtemp(prefix="reelvec-late-work-")
    # Frames 0 and 1 are accepted at hour 1.
    first = _messages([("/made/up/a.mp4", 0, 2, 16, 1), ("/made/up/a.mp4", 1, 2, 16, 1)])
    pq.write_table(first, os.path.join(table, "part-0.parquet"))
    assert SJ.patch_append(spark, folder, work).count() == 4
    # The same messages again add no row, not even to the stored files.
    pq.write_table(first, os.path.join(table, "part-1.parquet"))
    assert SJ.patch_append(spark, folder, work).count() == 4
    assert spark.read.parquet(f"{work}/collection").count() == 4
    # A newer version of frame 0 is rejected (too few vectors), and an older copy of
    # frame 1 must not replace the newer one already stored.
    pq.write_table(_messages([("/made/up/a.mp4", 0, 1, 16, 5), ("/made/up/a.mp4", 1, 2, 15, 0)]),
                   os.path.join(table, "part-2.parquet"))
    out = SJ.patch_append(spark, folder, work).collect()
    assert sorted((r.frame_id, r.col_idx) for r in out) == [(1, 0), (1, 1)]
    assert all(len(r.embeddings) == 16 for r in out)


def test_a_frame_number_beyond_the_collection_is_rejected_alone(spark, sf001):
    folder = tempfile.mkdtemp(prefix="reelvec-range-")
    for name in ("collection_fields", "patch_store"):
        shutil.copyfile(os.path.join(sf001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    pq.write_table(_messages([("/made/up/a.mp4", 7, 2, 16, 1), ("/made/up/a.mp4", 40_000, 2, 16, 1)]),
                   os.path.join(folder, "frame_features.parquet"))
    work = tempfile.mkdtemp(prefix="reelvec-range-work-")
    assert sorted((r.frame_id, r.col_idx) for r in SJ.patch_append(spark, folder, work).collect()) == [(7, 0), (7, 1)]
    assert [tuple(r) for r in spark.read.parquet(f"{work}/quarantine").drop("batch_id").collect()] == [
        ("/made/up/a.mp4", 40_000, "frame_id_range")]

"""Jobs compared with values computed here, one row at a time."""

import numpy as np
import pyarrow.parquet as pq

from reelvec.plans import clip_queries as KQ
from reelvec.plans import collection_queries as CQ
from reelvec.plans import pipeline_queries as PQ
from reelvec.plans import vector_queries as VQ


def test_patch_localisation_points_to_the_best_cell(spark, sf001):
    requests = {r["request_id"]: np.array(r["embedding"], float) for r in
                pq.read_table(f"{sf001}/search_requests.parquet").to_pylist() if r["embedding"]}
    latest = {}
    for m in pq.read_table(f"{sf001}/frame_features.parquet").to_pylist():
        key = m["video_path"], m["frame_id"]
        if key not in latest or m["emitted_at"] > latest[key]["emitted_at"]:
            latest[key] = m
    found = VQ.patch_localisation(spark, sf001).collect()
    top = {(r.request_id, r.rank): (r.video_path, r.frame_id) for r in VQ.frame_search_exact(spark, sf001).collect()}
    assert {(r.request_id, r.rank): (r.video_path, r.frame_id) for r in found} == top and found
    for r in found:
        m, q = latest[r.video_path, r.frame_id], requests[r.request_id]
        cells = np.array(m["embeddings"][:m["grid_rows"] * m["grid_cols"]], float)
        norms = np.linalg.norm(cells, axis=1)
        cosines = np.where(norms > 0, cells @ q / np.where(norms > 0, norms, 1) / np.linalg.norm(q), -2)
        assert abs(cosines.max() - r.cell_score) < 1e-9
        assert abs(cosines[r.row_idx * m["grid_cols"] + r.col_idx] - r.cell_score) < 1e-9


def test_existing_collection_is_held_to_its_declaration(spark, sf001):
    fields = {f["name"]: f for f in pq.read_table(f"{sf001}/collection_fields.parquet").to_pylist()
              if f["collection"] == "video_embedding_collection"}
    store = pq.read_table(f"{sf001}/patch_store.parquet").to_pylist()
    found = {r.field: r for r in CQ.check_existing_collection(spark, sf001).collect()}
    assert set(found) == set(fields)
    assert all(r.type_matches and r.declared_type == r.actual_type for r in found.values())
    wrong = {"embeddings": sum(len(r["embeddings"]) != fields["embeddings"]["dim"] for r in store),
             "video_path": sum(len(r["video_path"].encode()) > fields["video_path"]["max_length"] for r in store)}
    assert {name: r.violating_rows for name, r in found.items()} == {name: wrong.get(name, 0) for name in fields}


def test_resized_frames_take_the_nearest_source_pixel(spark, sf001):
    source = {(r.video_path, r.frame_id): r for r in KQ.decode_clip_frames(spark, sf001).collect()}
    found = KQ.resize_frames(spark, sf001, size=4, multiple=2, method="nearest").collect()
    assert len(found) == len(source) and any(r.resized for r in found)
    for r in found:
        s = source[r.video_path, r.frame_id]
        pixels = np.frombuffer(s.pixels, np.uint8).reshape(3, s.height, s.width)
        want = [[[pixels[c, y * s.height // r.height, x * s.width // r.width] for x in range(r.width)]
                 for y in range(r.height)] for c in range(3)]
        assert (np.frombuffer(r.pixels, np.uint8).reshape(3, r.height, r.width) == want).all()
        assert r.resized == ((r.height, r.width) != (s.height, s.width))


def test_each_readable_video_is_decoded_or_reported(spark, sf001):
    found = PQ.extract_from_video_files(spark, sf001)
    videos = {r.path for r in CQ._read(spark, sf001, "video_files").select("path").collect()}
    assert {r.video_path for r in found.select("video_path").distinct().collect()} <= videos
    assert found.where("pixels IS NULL AND error IS NULL").isEmpty() and not found.isEmpty()

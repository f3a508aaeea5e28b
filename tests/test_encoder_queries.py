"""Encoder models, static footage and compressed vectors against plain computations."""

import numpy as np
import pyarrow.parquet as pq

from reelvec.operators import encoders as EN
from reelvec.plans import clip_queries as KQ
from reelvec.plans import encoder_queries as EQ


def test_static_frames_are_compared_with_the_last_encoded_one(spark, sf001):
    frames = {}
    for r in KQ.decode_clip_frames(spark, sf001).collect():
        frames.setdefault(r.video_path, {})[r.frame_id] = np.frombuffer(r.pixels, np.uint8).astype(int)
    found = {(r.video_path, r.frame_id): r for r in KQ.skip_static_frames(spark, sf001).collect()}
    assert len(found) == sum(map(len, frames.values()))
    for path, clip in frames.items():
        last = None
        for k in sorted(clip):
            r = found[path, k]
            if last is None:
                assert r.difference is None and r.encode
            else:
                difference = np.abs(clip[k] - clip[last]).mean()
                assert abs(r.difference - difference) < 1e-9 and r.encode == (difference > 10)
            last = k if r.encode else last
            assert r.vectors_from == last


def test_newest_encoder_gives_its_own_vectors(spark, sf001):
    import onnxruntime as ort
    models = pq.read_table(f"{sf001}/encoder_models.parquet").to_pylist()
    session = ort.InferenceSession(max(models, key=lambda m: m["released_at"])["model"])
    frame = KQ.decode_clip_frames(spark, sf001).orderBy("video_path", "frame_id").first()
    pixels = np.frombuffer(frame.pixels, np.uint8).reshape(3, frame.height, frame.width)
    want = session.run(None, {"pixel_values": (EN.patch_values(pixels) / np.float32(255))[None].astype(np.float32)})[0][0]
    rows = EQ.extract_with_neural_encoder(spark, sf001).collect()
    got = {(r.row_idx, r.col_idx): r.embeddings for r in rows
           if (r.video_path, r.frame_id) == (frame.video_path, frame.frame_id)}
    columns = frame.width // 2
    assert sorted(got) == [(n // columns, n % columns) for n in range(len(want))]
    assert np.allclose([got[k] for k in sorted(got)], want, atol=1e-5)
    frames = KQ.decode_clip_frames(spark, sf001).selectExpr("sum((height div 2) * (width div 2))").first()[0]
    assert len(rows) == len({r[:4] for r in rows}) == frames


class Counting:
    """An encoder that counts its calls and fails on black frames."""

    def __init__(self):
        self.calls = 0

    def batch(self, frames):
        self.calls += 1
        if any(not f.any() for f in frames):
            raise ValueError("black")
        return [(1, 1, f.mean(axis=(1, 2))[None]) for f in frames]

    def __call__(self, frame):
        return self.batch([frame])[0]


def test_batches_give_what_single_frames_give():
    random = np.random.default_rng(2)
    frames = [random.integers(1, 9, (3, 2, int(w))) for w in random.integers(1, 4, 60)]
    frames[20] = frames[20] * 0
    rows = [{"frame_id": n, "frame": f} for n, f in enumerate(frames)]
    rows.insert(10, {"frame_id": -1, "error": "unreadable"})
    encoder = Counting()
    found = [row for row, _ in EN.encode_in_batches(map(dict, rows), encoder, most_bytes=5000)]
    assert [r["frame_id"] for r in found] == [r["frame_id"] for r in rows] and encoder.calls < 40
    for row, got in zip(rows, found):
        if row["frame_id"] in (-1, 20):
            assert got["error"] == row.get("error", "ValueError: black")
        else:
            assert np.allclose(got["embeddings"], row["frame"].mean(axis=(1, 2)))


def test_mean_similarities_equal_all_pairs(spark):
    random = np.random.default_rng(1)
    rows = [("ab"[n % 3 == 0], random.normal(size=16)) for n in range(20)]
    table = spark.createDataFrame([(label, v.tolist()) for label, v in rows], "label string, vec array<double>")
    same, other = [], []
    for i, (a, x) in enumerate(rows):
        for b, y in rows[:i]:
            (same if a == b else other).append(x @ y / np.linalg.norm(x) / np.linalg.norm(y))
    found = EQ.mean_similarities(table).first()
    assert found.videos == 20
    assert np.allclose([found.same_label, found.other_label], [np.mean(same), np.mean(other)])
    assert tuple(EQ.mean_similarities(table.limit(0)).first()) == (0, None, None)


def test_every_encoder_version_is_compared(spark, sf001):
    found = EQ.compare_encoder_models(spark, sf001).collect()
    versions = pq.read_table(f"{sf001}/encoder_models.parquet")["version"].to_pylist()
    assert sorted(r.version for r in found) == sorted(versions) and len({r.videos for r in found}) == 1


def test_compressed_vectors_stay_close(spark, sf001):
    store = {r["id"]: r["embeddings"] for r in pq.read_table(f"{sf001}/patch_store.parquet").to_pylist()
             if len(r["embeddings"]) == 16 and np.isfinite(r["embeddings"]).all()}
    found = EQ.compress_patch_vectors(spark, sf001).collect()
    assert {r.id for r in found} == set(store)
    vectors, approx = (np.array(x) for x in zip(*((store[r.id], r.approx) for r in found)))
    assert ((vectors - approx) ** 2).sum() <= 0.02 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    codes = np.array([r.codes for r in found])
    assert codes.shape == (len(found), 8) and codes.min() >= 0 and codes.max() <= 255
    for i in range(8):
        entries = {c: tuple(a) for c, a in zip(codes[:, i], approx[:, 2 * i:2 * i + 2])}
        assert all(entries[c] == tuple(a) for c, a in zip(codes[:, i], approx[:, 2 * i:2 * i + 2]))
        table = np.array(list(entries.values()))
        best = ((vectors[:, None, 2 * i:2 * i + 2] - table[None]) ** 2).sum(axis=2).min(axis=1)
        assert np.allclose(best, ((vectors - approx)[:, 2 * i:2 * i + 2] ** 2).sum(axis=1), rtol=1e-6, atol=1e-12)


def test_no_models_give_no_comparison(spark, sf001, tmp_path):
    for name in ("raw_clips", "video_labels", "video_files", "video_probes", "frame_features"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf001}/{name}.parquet")
    models = pq.read_table(f"{sf001}/encoder_models.parquet")
    pq.write_table(models.slice(0, 0), tmp_path / "encoder_models.parquet")
    found = EQ.compare_encoder_models(spark, str(tmp_path))
    assert found.columns == ["version", "videos", "same_label", "other_label"] and found.count() == 0

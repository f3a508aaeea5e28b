"""Decoding and encoding of raw clips, checked against direct NumPy loops."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelvec.operators import encoders as EN
from reelvec.sources import clips as CL

SCHEMA = ("video_path string, width int, height int, src_fps double, start_time double, "
          "duration double, rgb binary")


def pixel(v, f, y, x, c):
    return (31 * v + 17 * f + 7 * y + 3 * x + 11 * c) % 256


def clip(v, w, h, n, fps=1.0, drop_last=False):
    buf = bytes(pixel(v, f, y, x, c) for f in range(n) for y in range(h)
                for x in range(w) for c in range(3))
    if drop_last:
        buf = buf[:-1]
    return (f"clips/{v}.mp4", w, h, fps, 0.0, n / fps, buf)


@pytest.fixture(scope="module")
def clips(spark):
    rows = [clip(1, 4, 6, 3), clip(2, 6, 4, 5, fps=2.0), clip(3, 4, 4, 2, drop_last=True),
            clip(4, 2, 2, 1), clip(4, 2, 2, 1),          # exact copy counts once
            clip(5, 2, 2, 2), clip(5, 2, 2, 3),          # conflicting rows: invalid
            ("clips/6.mp4", 2, 2, 1.0, 0.0, None, b"")]  # empty buffer
    return spark.createDataFrame(rows, SCHEMA)


def test_split_frames_layout(spark):
    df = spark.createDataFrame([("v", 2, 1, 1.0, 0.0, 2.0, bytes(range(12)))], SCHEMA)
    frames = CL.decode_frames(df, CL.fingerprints(df), fps=None).orderBy("frame_id").collect()
    assert [list(r.pixels) for r in frames] == [[0, 3, 1, 4, 2, 5], [6, 9, 7, 10, 8, 11]]


def test_validity_and_integrity(clips):
    valid = {r.video_path for r in CL.valid_clips(clips, CL.fingerprints(clips)).collect()}
    assert valid == {"clips/1.mp4", "clips/2.mp4", "clips/4.mp4"}
    problems = [(r.video_path, r.problem, r.copies) for r in CL.integrity(clips).collect()]
    assert ("clips/4.mp4", None, 2) in problems
    assert ("clips/3.mp4", "truncated", 1) in problems
    assert ("clips/6.mp4", "conflict", 1) not in problems
    assert ("clips/6.mp4", "empty", 1) in problems
    assert sum(1 for p in problems if p[0] == "clips/5.mp4" and p[1] == "conflict") == 2


def test_decode_at_one_fps_matches_loops(clips):
    got = {(r.video_path, r.frame_id): (r.ts, bytes(r.pixels))
           for r in CL.decode_frames(clips, CL.fingerprints(clips), fps=1.0).collect()}
    # clip 2: 5 frames at 2 fps -> 2 output frames showing source frames 1 and 3
    for k, i in [(0, 1), (1, 3)]:
        want = bytes(pixel(2, i, y, x, c) for c in range(3) for y in range(4) for x in range(6))
        assert got[("clips/2.mp4", k)] == (float(k), want)
    assert ("clips/2.mp4", 2) not in got


def _stand_in(frame):
    c, h, w = frame.shape
    out = []
    for r in range(h // 2):
        for col in range(w // 2):
            p = [int(frame[ch, 2 * r + dy, 2 * col + dx])
                 for ch in range(3) for dy in range(2) for dx in range(2)]
            out.append([sum(p[j] * ((((j + 1) * (d + 2)) % 17) - 8) for j in range(12)) / 256
                        for d in range(8)])
    return out


def test_patch_encoder_matches_definition(clips):
    got = {(r.video_path, r.frame_id): r for r in
           EN.split_errors(EN.encode_clips(clips, EN.PatchProjection()))[0].collect()}
    frame = np.array([[[pixel(1, 2, y, x, c) for x in range(4)] for y in range(6)]
                      for c in range(3)], dtype=np.uint8)
    r = got[("clips/1.mp4", 2)]
    assert (r.grid_rows, r.grid_cols) == (3, 2)
    assert [list(v) for v in r.embeddings] == _stand_in(frame)


def test_token_encoder_summary_is_max_of_patches(clips):
    rows = EN.encode_clip_tokens(clips, EN.TokenProjection()).collect()
    for r in rows:
        toks = np.array(r.tokens)
        assert toks.shape == (5, 8)
        assert np.array_equal(toks[0], toks[1:].max(axis=0))
        assert list(r.pooler) == list(toks[0])


class FailsOnFrame:
    """An encoder that breaks on one particular frame, to test failure isolation."""

    def __init__(self, bad_value):
        self.bad_value = bad_value
        self.inner = EN.PatchProjection().build()

    def __call__(self, frame):
        if int(frame[0, 0, 0]) == self.bad_value:
            raise RuntimeError("encoder failed")
        return self.inner(frame)


class FailingSpec:
    def __hash__(self):
        return 1

    def __eq__(self, other):
        return isinstance(other, FailingSpec)

    def build(self):
        return FailsOnFrame(pixel(9, 2, 0, 0, 0))


def test_failed_frame_keeps_the_others(spark):
    df = spark.createDataFrame([clip(9, 2, 2, 4)], SCHEMA)
    out = EN.encode_clips(df, FailingSpec()).orderBy("frame_id").collect()
    assert [(r.frame_id, r.error is None) for r in out] == [(0, True), (1, True), (2, False), (3, True)]


def test_clip_pipeline_writes_every_cell_of_every_sampled_frame(spark, sf001):
    from reelvec.plans import clip_queries as KQ
    from reelvec.plans import pipeline_queries as PQ
    frames = KQ.decode_clip_frames(spark, sf001)
    cells = frames.select(((F.col("height") / 2).cast("int") * (F.col("width") / 2).cast("int"))
                          .alias("g")).agg(F.sum("g")).first()[0]
    rows = PQ.extract_clip_patch_collection(spark, sf001)
    stats = rows.agg(F.count("id").alias("n"), F.count_distinct("id").alias("d"),
                     F.min(F.size("embeddings")).alias("w")).first()
    assert stats["n"] == cells == stats["d"] and stats["w"] == 16


def test_brightness_matches_direct_mean(clips):
    got = {(r.video_path, r.frame_id): (r.luma, r.dark) for r in CL.frame_brightness(clips).collect()}
    for v, w, h, n in [(1, 4, 6, 3), (2, 6, 4, 5), (4, 2, 2, 1)]:
        for f in range(n):
            px = [(pixel(v, f, y, x, 0), pixel(v, f, y, x, 1), pixel(v, f, y, x, 2))
                  for y in range(h) for x in range(w)]
            luma = sum(0.299 * r + 0.587 * g + 0.114 * b for r, g, b in px) / len(px)
            value, dark = got[(f"clips/{v}.mp4", f)]
            assert abs(value - luma) < 1e-9 and dark == (luma < 16)
    assert len(got) == 3 + 5 + 1


def test_a_rounded_frame_rate_stays_within_the_clip_and_failures_stay_apart(spark):
    # Made-up clips: a long one at 24000/1001 frames/s, one without a usable rate, and a plain one.
    n, rate = 120_000, 24000 / 1001
    rows = [("long", 1, 1, rate, 0.0, None, bytes(3 * n)), ("no rate", 1, 1, 0.0, 0.0, None, bytes(30)),
            ("plain", 1, 1, 1.0, 0.0, None, bytes(range(6)))]
    clips = spark.createDataFrame(rows, "video_path string, width int, height int, src_fps double, "
                                        "start_time double, duration double, rgb binary")
    frames = CL.decode_frames(clips, CL.fingerprints(clips), fps=1.0)
    counts = {r.video_path: (r["frames"], r.errors) for r in frames.groupBy("video_path").agg(
        F.count("pixels").alias("frames"), F.count("error").alias("errors")).collect()}
    assert counts == {"long": (5005, 0), "no rate": (0, 1), "plain": (2, 0)}
    last = CL.resample_index_table(clips).where("video_path = 'long'").agg(F.max("src_frame")).first()[0]
    assert last == n - 1 == list(CL.sampled_sources(n, rate, 1.0))[-1][1]

"""Formula and edge-case tests on small rows built here."""

import math
import struct

import numpy as np
from pyspark.sql import functions as F

from reelvec.functions import vectors as V
from reelvec.operators import frames as FR
from reelvec.operators import messages as M
from reelvec.operators import reshape as R
from reelvec.operators.positions import first_ids, position_within


def bf16_by_bits(x: float) -> float:
    """Round-to-nearest-even to bfloat16 by bit manipulation of the float32."""
    bits = struct.unpack("<I", struct.pack("<f", x))[0]
    if (bits & 0x7F800000) == 0x7F800000:
        return x
    bits = (bits + 0x7FFF + ((bits >> 16) & 1)) & 0xFFFF0000
    return struct.unpack("<f", struct.pack("<I", bits))[0]


def test_round_bfloat16_edges(spark):
    values = [0.0, -0.0, 1.0, 1.00390625, 1.01171875, -1.00390625, 3.4e38, -3.39e38,
              1e-40, -1e-41, 1.17549435e-38, 123.456, float("inf"), float("-inf"),
              float("nan"), 2.0 ** -133, 3.0 * 2.0 ** -134, 65504.0, 0.1]
    rng = np.random.default_rng(7)
    values += [float(np.float32(v)) for v in rng.normal(0, 1000, 300)]
    values += [float(np.float32(v)) for v in rng.normal(0, 1e-39, 50)]
    df = spark.createDataFrame([(float(np.float32(v)),) for v in values], "x float")
    got = [r[0] for r in df.select(V.round_bfloat16(F.col("x"))).collect()]
    for v, g in zip(values, got):
        want = bf16_by_bits(float(np.float32(v)))
        if math.isnan(want):
            assert math.isnan(g)
        else:
            assert g == want, (v, g, want)
            assert math.copysign(1, g) == math.copysign(1, want)


def test_patch_grid_non_square_and_short_frames(spark):
    vecs = [[float(i)] for i in range(7)]
    df = spark.createDataFrame(
        [("a", 0, 2, 3, vecs), ("b", 0, 2, 3, vecs[:5]), ("c", 0, 0, 3, vecs)],
        "video_path string, frame_id int, grid_rows int, grid_cols int, "
        "embeddings array<array<float>>")
    rows = {(r.video_path, r.row_idx, r.col_idx): r.embeddings[0]
            for r in R.explode_patch_grid(df).collect()}
    assert len(rows) == 6  # 7th vector ignored, short frame and empty grid give nothing
    assert rows[("a", 1, 0)] == 3.0 and rows[("a", 0, 2)] == 2.0


def test_mean_pool_is_per_frame_and_unweighted(spark):
    df = spark.createDataFrame([("v", 0, [[1.0, 2.0], [3.0, 6.0]])],
                               "video_path string, frame_id int, embeddings array<array<float>>")
    got = df.select(V.elementwise_mean(F.col("embeddings"), 2).alias("m")).first()["m"]
    assert got == [2.0, 4.0]


def test_latest_message_wins(spark):
    from datetime import datetime
    rows = [("v", 0, 1, 1, [[1.0] * 16], datetime(2026, 3, 2, 10)),
            ("v", 0, 1, 1, [[3.0] * 16], datetime(2026, 3, 2, 12)),
            ("v", 0, 1, 1, [[3.0] * 16], datetime(2026, 3, 2, 12))]
    df = spark.createDataFrame(rows, "video_path string, frame_id int, grid_rows int, "
                                     "grid_cols int, embeddings array<array<float>>, "
                                     "emitted_at timestamp")
    out = M.pooled_messages(df).collect()
    assert len(out) == 1 and out[0]["pooled"][0] == 3.0


def test_trim_window_cases(spark):
    # (D, s0, a, b) -> (start, duration); d1 subtracts only the clamp.
    cases = [(10, 0, None, None, 0, 10), (10, 0, 3, None, 3, 10), (10, 0, 3, 5, 3, 2),
             (10, 1.5, 0, None, 1.5, 8.5), (10, 1.5, None, 4, 1.5, 2.5), (10, 0, 5, 3, 5, -2)]
    for d, s0, a, b, start, dur in cases:
        df = spark.createDataFrame([(float(d), float(s0))], "D double, s0 double")
        st, ln = FR.trim_window(F.col("D"), F.col("s0"), a, b)
        r = df.select(st.alias("s"), ln.alias("l")).first()
        assert (r["s"], r["l"]) == (start, dur)


def test_target_size_cases(spark):
    cases = [(1920, 1080, 224, 1, 398, 224), (1920, 1080, 224, 14, 392, 224),
             (1920, 1080, None, 14, 1918, 1078), (5, 2, 1, 1, 2, 1), (7, 2, 1, 1, 4, 1),
             (640, 480, 10, 14, 0, 0)]
    for w, h, size, m, nw, nh in cases:
        df = spark.createDataFrame([(w, h)], "w int, h int")
        a, b = FR.target_size(F.col("w"), F.col("h"), size, m)
        r = df.select(a.alias("a"), b.alias("b")).first()
        assert (r["a"], r["b"]) == (nw, nh), (w, h, size, m)


def test_resample_source_indexes(spark):
    cases = [(90, 30.0, 1.0, [29, 59, 89]), (10, 4.0, 1.0, [3, 7]),
             (2, 1.0, 2.0, [0, 0, 1, 1]), (2, 4.0, 1.0, [])]
    for n, src, fps, want in cases:
        df = spark.createDataFrame([(n, src)], "n int, src double")
        k = FR.resampled_count(F.col("n"), F.col("src"), fps)
        got = (df.select(F.explode(FR.output_frames(k)).alias("k"), "src")
               .select(FR.source_index(F.col("k"), F.col("src"), fps, F.lit(10**6)).alias("i"))
               .collect())
        assert [r["i"] for r in got] == want


def test_spread_timestamps(spark):
    df = spark.createDataFrame([(0.0, 10.0, i, 3) for i in range(3)] + [(0.0, 10.0, 0, 1)],
                               "s double, d double, i int, n int")
    got = [r[0] for r in df.select(FR.spread_timestamp(F.col("s"), F.col("d"), F.col("i"),
                                                       F.col("n"))).collect()]
    assert got == [0.0, 5.0, 10.0, 0.0]


def test_position_within_matches_row_number(spark):
    rng = np.random.default_rng(3)
    rows = [("hot", int(f)) for f in rng.choice(20000, 9000, replace=False)]
    rows += [(f"v{i}", int(f)) for i in range(20) for f in rng.choice(50, 7, replace=False)]
    df = spark.createDataFrame(rows, "video_path string, frame_id int").withColumn("w", F.lit(1))
    got = position_within(df, ["video_path"], "frame_id", "w", out="pos", block=64).collect()
    by = {}
    for r in got:
        by.setdefault(r.video_path, []).append((r.frame_id, r.pos))
    for lst in by.values():
        lst.sort()
        assert [p for _, p in lst] == list(range(len(lst)))


def test_first_ids_are_unique_contiguous_and_above_base(spark):
    rows = [(f"v{i % 13}", i, (i % 5) + 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "video_path string, frame_id int, n int")
    out = first_ids(df, "n", F.lit(1000), block=16, buckets=8).collect()
    ranges = sorted((r.first_id, r.first_id + r.n) for r in out)
    assert ranges[0][0] == 1001
    for (a, b), (c, _) in zip(ranges, ranges[1:]):
        assert b == c
    assert ranges[-1][1] - 1001 == sum(r[2] for r in rows)

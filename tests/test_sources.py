"""Directory scans and the argument building of the external decoders."""

import os
import tempfile

from reelvec.sources import files as FS
from reelvec.sources import video as VD


def test_scan_lists_every_file_of_a_folder(spark):
    root = tempfile.mkdtemp(prefix="reelvec-scan-")
    names = {"a.mp4": 10, "B.MP4": 10, "sub/c.mkv": 10, "g h.mp4": 10, "k=1/z.avi": 10,
             "n.txt": 10, "_d.mp4": 10, ".e.mp4": 10, "_dir/.deep/f.mov": 10, "empty.avi": 0,
             "x.mp4.part": 10}
    for name, size in names.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(b"\0" * size)
    os.mkdir(os.path.join(root, "no files"))
    os.symlink(root, os.path.join(root, "loop"))
    listing = FS.scan_files(spark, root)
    assert {os.path.relpath(r.path, root): r.length for r in listing.collect()} == names
    videos = {os.path.relpath(r.path, root) for r in FS.video_files(listing).collect()}
    assert videos == set(names) - {"n.txt", "x.mp4.part"}


def test_ffmpeg_arguments():
    args = VD.ffmpeg_args("/v/a b.mp4", 1.0, 392, 224, True, 3.0, 17.0)
    assert args[:6] == ["ffmpeg", "-v", "error", "-nostdin", "-ss", "3.000000"]
    assert args[6:8] == ["-i", "/v/a b.mp4"] and "-t" in args
    assert args[args.index("-vf") + 1] == "fps=fps=1.0:round=down,scale=392:224"
    precise = VD.ffmpeg_args("/v/a.mp4", 1.0, None, None, False, 3.0, None, precise_time=True)
    assert precise.index("-ss") > precise.index("-i") and "-vf" in precise
    plain = VD.ffmpeg_args("/v/a.mp4", None, None, None, False, None, None)
    assert "-vf" not in plain and "-ss" not in plain and plain[-1] == "pipe:1"


def test_missing_decoder_is_a_per_video_error(spark):
    videos = spark.createDataFrame(
        [("/nowhere/a.mp4", 10.0, 0.0, 64, 48), ("/nowhere/b.mp4", 10.0, 0.0, 640, 480)],
        "path string, duration double, start_time double, width int, height int")
    out = VD.decode_videos(videos, fps=1.0, size=10, multiple=14,
                           binary="reelvec-no-such-decoder").collect()
    assert len(out) == 2 and all(r.error for r in out)
    assert {r.error for r in out if r.video_path == "/nowhere/b.mp4"} == {"zero size"}
    probes = VD.probe_videos(videos.select("path"), binary="reelvec-no-such-probe").collect()
    assert all(r.error and not r.has_video for r in probes)


DECODER = """#!/usr/bin/env python3
import sys, time
path = sys.argv[sys.argv.index("-i") + 1]
sys.stderr.write("x" * 200000)  # more than a pipe holds
sys.stdout.buffer.write(bytes(range(12)) * 2)
sys.stdout.flush()
if "hang" in path:
    time.sleep(60)
if "broken" in path:
    sys.exit("bad stream")
"""


def test_decoding_keeps_videos_apart(spark):
    # A made-up decoder that writes two frames of 2x2 pixels, then ends, fails or hangs.
    script = os.path.join(tempfile.mkdtemp(prefix="reelvec-decoder-"), "decoder")
    with open(script, "w") as fh:
        fh.write(DECODER)
    os.chmod(script, 0o755)
    videos = spark.createDataFrame([(f"/v/{n}.mp4", 10.0, 1.5, 2, 2) for n in ("good", "broken", "hang")],
                                   "path string, duration double, start_time double, width int, height int")
    frames = VD.decode_videos(videos.coalesce(1), binary=script, timeout_s=5)
    assert frames.rdd.getNumPartitions() == 3
    found = {}
    for r in frames.collect():
        found.setdefault(r.video_path, []).append(r)
    for name, error in (("good", None), ("broken", "bad stream"), ("hang", "decoder stopped after 5 s")):
        rows = sorted(found[f"/v/{name}.mp4"], key=lambda r: r.frame_id)
        assert [(r.frame_id, r.ts) for r in rows[:2]] == [(0, 1.5), (1, 2.5)]
        assert bytes(rows[0].pixels) == bytes([0, 3, 6, 9, 1, 4, 7, 10, 2, 5, 8, 11])
        assert [r.error[-len(error):] for r in rows[2:]] == [error] if error else len(rows) == 2


def test_many_videos_share_decoding_tasks(spark):
    videos = spark.range(3000).selectExpr("concat('/made/up/', id, '.mp4') AS path", "9D AS duration", "0D AS start_time",
                                          "64 AS width", "48 AS height")
    assert VD.decode_videos(videos).rdd.getNumPartitions() == 8 * spark.sparkContext.defaultParallelism

"""AVI files that the tests write, read back frame by frame."""

import io
import struct
from fractions import Fraction

import numpy as np
import pytest

from reelvec.sources import avi
from reelvec.sources.files import scan_files


def chunk(name, data):
    return name + struct.pack("<I", len(data)) + data + b"\0" * (len(data) % 2)


def avi_file(frames, rate=(1, 1), sound_first=False, index=True, absolute=False):
    """The bytes of a file with frames given as (height, width, 3) arrays of red, green and blue."""
    height, width = frames[0].shape[:2] if len(frames) else (2, 2)
    video = chunk(b"strh", b"vidsDIB " + struct.pack("<12xIIII12xhhhh", rate[1], rate[0], 0, len(frames), 0, 0, width, height)) \
        + chunk(b"strf", struct.pack("<IiiHHIIiiII", 40, width, height, 1, 24, 0, 0, 0, 0, 0, 0))
    sound = chunk(b"strh", b"auds" + bytes(52)) + chunk(b"strf", bytes(16))
    streams = [sound, video] if sound_first else [video]
    header = chunk(b"LIST", b"hdrl" + chunk(b"avih", bytes(56)) + b"".join(chunk(b"LIST", b"strl" + s) for s in streams))
    name, movie, entries = b"%02ddb" % sound_first, b"movi", []
    for frame in frames:
        if sound_first:
            movie += chunk(b"00wb", b"odd")
        rows = np.zeros((height, -(-width * 3 // 4) * 4), np.uint8)
        rows[:, :width * 3] = frame[::-1, :, ::-1].reshape(height, -1)
        entries.append((len(movie) + (12 + len(header) + 8 if absolute else 0), rows.size))
        movie += chunk(name, rows.tobytes())
    rest = chunk(b"idx1", b"".join(name + struct.pack("<III", 16, *e) for e in entries)) if index else b""
    body = b"AVI " + header + chunk(b"LIST", movie) + rest
    return b"RIFF" + struct.pack("<I", len(body)) + body


def footage(count, height=3, width=5, seed=0):
    return np.random.default_rng(seed).integers(0, 256, (count, height, width, 3), np.uint8)


@pytest.mark.parametrize("options", [{}, {"sound_first": True}, {"index": False}, {"absolute": True},
                                     {"index": False, "sound_first": True}])
def test_every_frame_is_found(options):
    frames = footage(7)
    source = io.BytesIO(avi_file(frames, (25, 1), **options))
    found = avi.read_footage(source)
    assert (found.width, found.height, found.rate, len(found.offsets)) == (5, 3, 25, 7)
    for frame, offset in zip(frames, found.offsets):
        source.seek(offset)
        assert np.array_equal(avi._pixels(source.read(48), 5, 3, False), frame.transpose(2, 0, 1))


@pytest.mark.parametrize("rate", [(1, 1), (2, 1), (5, 2), (1, 2), (25, 1), (24000, 1001)])
def test_sampling_is_exact(rate):
    found = avi.Footage(1, 1, False, Fraction(*rate), np.arange(2000))
    step = Fraction(*rate)
    want = [-(-(k + 1) * step.numerator // step.denominator) - 1 for k in range(int(2000 / step))]
    assert found.sampled(Fraction(1)).tolist() == want


def test_delivered_files(spark, tmp_path):
    """Made-up deliveries: odd names, sound, several ranges a file, and files that can't be read."""
    good = {"a b/ü 日本.avi": ((2, 1), 11), "_x/.hidden.AVI": ((1, 2), 3), "a b/100%41.mov": ((1, 1), 4), "short.avi": ((25, 1), 9)}
    frames = {name: footage(count, seed=n) for n, (name, (_, count)) in enumerate(good.items())}
    files = {name: avi_file(frames[name], rate, sound_first=n % 2 == 1) for n, (name, (rate, _)) in enumerate(good.items())}
    whole = files["a b/ü 日本.avi"]
    files |= {"empty.avi": b"", "text.avi": b"not a video at all", "cut.avi": whole[:90], "cut2.avi": whole[:300]}
    for name, data in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(data)
    root = f"file:{tmp_path}"
    listed = scan_files(spark, root).selectExpr("path as uri", f"substring(path, {len(root) + 2}) as video_path")
    found, errors = {}, {}
    for r in avi.decode_files(listed, range_bytes=100).collect():
        if r.error:
            errors[r.video_path] = r.error
        else:
            found[r.video_path, r.frame_id] = np.frombuffer(r.pixels, np.uint8).reshape(3, r.height, r.width)
            assert r.ts == r.frame_id
    want = {(name, k): frames[name][-(-(k + 1) * rate[0] // rate[1]) - 1].transpose(2, 0, 1)
            for name, (rate, count) in good.items() for k in range(count * rate[1] // rate[0])}
    assert found.keys() == want.keys() and all(np.array_equal(found[k], want[k]) for k in want)
    assert errors.keys() == {"empty.avi", "text.avi", "cut.avi"} and "empty" in errors["empty.avi"]


def test_many_small_files_share_tasks_and_large_ranges_do_not(spark):
    def ranges(count, width):
        return avi.dealt_out(spark.sql(
            f"SELECT {width} AS width, {width} AS height, array(0L) AS offsets, string(null) AS error FROM range({count})"))

    assert ranges(5000, 16).rdd.getNumPartitions() == 8 * spark.sparkContext.defaultParallelism
    assert ranges(300, 4000).rdd.getNumPartitions() == 300

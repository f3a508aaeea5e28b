"""Frames rescaled by a cubic filter, against a loop over pixels."""

import numpy as np
import pytest

from reelvec.operators.encoders import resize_bicubic
from reelvec.plans import clip_queries as KQ


def curve(x, a=-0.6):
    x = abs(x)
    if x < 1:
        return (a + 2) * x ** 3 - (a + 3) * x ** 2 + 1
    return a * (x ** 3 - 5 * x ** 2 + 8 * x - 4) if x < 2 else 0


def plain(plane, new_h, new_w):
    h, w = plane.shape

    def shares(new, old):
        wide = max(1, old / new)
        for n in range(new):
            centre = (n + 0.5) * old / new - 0.5
            some = [(min(max(i, 0), old - 1), curve((i - centre) / wide)) for i in range(-3 * old - 9, 4 * old + 9)]
            total = sum(s for _, s in some)
            yield [(i, s / total) for i, s in some if s]

    across = [*shares(new_w, w)]
    return np.array([[sum(a * b * float(plane[y, x]) for y, a in row for x, b in column) for column in across]
                     for row in shares(new_h, h)]).clip(0, 255)


@pytest.mark.parametrize("old, new", [((9, 7), (4, 2)), ((4, 6), (10, 6)), ((1, 1), (3, 2)), ((5, 8), (1, 1)), ((2, 13), (6, 5))])
def test_pixels_equal_a_plain_double_loop(old, new):
    frame = np.random.default_rng(1).integers(0, 256, (3, *old), np.uint8)
    found = resize_bicubic(frame, *new)
    assert found.dtype == np.uint8 and found.shape == (3, *new)
    assert all(np.abs(f - plain(p, *new)).max() <= 0.51 for f, p in zip(found.astype(float), frame))


def test_even_frames_stay_even():
    assert (resize_bicubic(np.full((3, 1080, 1920), 77, np.uint8), 224, 392) == 77).all()


def test_frames_of_clips_are_rescaled_where_their_size_differs(spark, sf001):
    source = {(r.video_path, r.frame_id): r for r in KQ.decode_clip_frames(spark, sf001).collect()}
    found = KQ.resize_frames(spark, sf001).collect()
    assert len(found) == len(source) and any(r.resized for r in found)
    for r in found:
        s = source[r.video_path, r.frame_id]
        pixels = np.frombuffer(s.pixels, np.uint8).reshape(3, s.height, s.width)
        assert r.pixels == (resize_bicubic(pixels, r.height, r.width).tobytes() if r.resized else s.pixels)

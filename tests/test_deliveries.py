"""Runs over delivered files, writers side by side, and frames with times of their own."""

import numpy as np
import pytest

from reelvec.operators import encoders as EN
from reelvec.operators.frames import resample_by_times
from reelvec.plans import deliveries as D
from reelvec.plans.writers import append_in_parallel
from reelvec.sources.tables import read_table
from tests.test_avi import avi_file, footage


@pytest.fixture()
def collection(spark, sf001, tmp_path):
    return lambda: D.patch_collection(spark, f"file:{tmp_path}/store", read_table(spark, sf001, "collection_fields"))


def test_a_stopped_run_is_started_again(spark, sf001, tmp_path, collection, monkeypatch):
    """Made-up deliveries; the second run is stopped before its rows are in the collection."""
    for folder, names in (("one", "ab"), ("two", "cd")):
        (tmp_path / folder).mkdir()
        for n, name in enumerate(names):
            (tmp_path / folder / f"{name}.avi").write_bytes(avi_file(footage(3 + n, 4, 6)))
        (tmp_path / folder / "bad.mp4").write_bytes(b"nothing")
    fields, encoder = read_table(spark, sf001, "collection_fields"), EN.PatchProjection(dim=16)

    def run(name, opened):
        return D.extract_delivery(spark, f"file:{tmp_path}/{name}", name, opened, fields, encoder).first()

    assert tuple(run("one", collection())) == ("one", 3, 7, 1, 42)
    stopped = collection()
    monkeypatch.setattr(stopped, "append", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        run("two", stopped)
    assert collection().read().count() == 42
    for _ in range(2):  # again after it was stopped, and once more by mistake
        assert tuple(run("two", collection())) == ("two", 3, 7, 1, 42)
    rows = collection().read().collect()
    assert len(rows) == len({r[1:5] for r in rows}) == len({r.id for r in rows}) == 84
    assert max(r.id for r in rows if r.video_path < "c") < min(r.id for r in rows if r.video_path > "c")
    frame = footage(4, 4, 6)[3].transpose(2, 0, 1)
    want = encoder.build()(frame)[2]
    got = sorted((r.row_idx, r.col_idx, r.embeddings) for r in rows if (r.video_path, r.frame_id) == ("b.avi", 3))
    assert [g[:2] for g in got] == [(r, c) for r in range(2) for c in range(3)]
    assert np.allclose([g[2] for g in got], want)


@pytest.mark.parametrize("writers", [1, 5])
def test_stopped_writers_lose_and_repeat_nothing(spark, tmp_path, collection, writers):
    frames = spark.range(40).selectExpr(
        "concat('v', id % 3) as video_path", "int(id) as frame_id", "1 as grid_rows", "2 as grid_cols",
        "array_repeat(array_repeat(float(id), 16), 3) as embeddings")
    stops = []

    def stored(writer, portion):
        stops.append((writer, portion))
        if len(stops) % 2:
            raise ConnectionError("stopped")

    append_in_parallel(spark, frames, f"file:{tmp_path}/run", collection, writers, 2, 20, stored)
    rows = collection().read().collect()
    assert len({r.id for r in rows}) == 80
    assert sorted(tuple(r[1:5]) for r in rows) == sorted((f"v{n % 3}", n, 0, c) for n in range(40) for c in range(2))


@pytest.mark.parametrize("block", [1, 3, 4096])
def test_sampling_by_irregular_times(spark, block):
    random = np.random.default_rng(block)
    rows, want = [], []
    for video in range(12):
        rate = float(random.choice([0.5, 1, 2.5, 10]))
        shown = random.integers(0, 40, random.integers(1, 30))
        begins = np.append(0, np.cumsum(shown))
        rows += [(str(video), n, int(begins[n]), int(shown[n]), rate) for n in range(len(shown))]
        for k in range(int(begins[-1] // rate)):
            want.append((str(video), k, max(n for n in range(len(shown)) if begins[n] < (k + 1) * rate)))
    table = spark.createDataFrame(rows, "video_path string, src_frame int, begins long, shown long, rate double")
    assert sorted(map(tuple, resample_by_times(table, "rate", block).collect())) == sorted(want)

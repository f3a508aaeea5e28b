"""Collections with several runs and writers at a time."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelvec.operators.collection import FieldSpec
from reelvec.operators.lasting import LastingCollection, create_once

SPECS = [FieldSpec("id", "INT64", is_primary=True), FieldSpec("name", "VARCHAR", max_length=9)]


@pytest.fixture()
def opened(spark, tmp_path):
    return lambda specs=SPECS: LastingCollection(spark, f"file:{tmp_path}", "things", specs)


def table(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "name string")


def test_a_file_is_created_once(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        made = [*pool.map(lambda n: create_once(spark, f"file:{tmp_path}/a b/one", str(n)), range(8))]
    assert sum(made) == 1 and (tmp_path / "a b" / "one").read_text() == str(made.index(True))
    assert [f.name for f in (tmp_path / "a b").iterdir()] == ["one"]


def test_writers_at_the_same_time_get_their_own_ids(spark, opened):
    assert opened().read().count() == 0 and opened().largest_id() == 0
    assert opened().append(spark.createDataFrame([(7, "old")], "id long, name string"), "first")
    with ThreadPoolExecutor(4) as pool:
        assert all(pool.map(lambda n: opened().append(table(spark, f"{n}a", f"{n}b"), f"run {n}"), range(4)))
    rows = opened().read().collect()
    assert sorted(r.name for r in rows) == sorted([f"{n}{x}" for n in range(4) for x in "ab"] + ["old"])
    assert len({r.id for r in rows}) == 9 and min(r.id for r in rows if r.name != "old") > 7
    later = max(r.id for r in rows)
    opened().append(table(spark, "last"), "run 5")
    assert opened().read().where("name = 'last'").first().id > later


def test_a_stopped_append_leaves_nothing_and_a_repeated_one_counts_once(spark, opened, monkeypatch):
    collection = opened()
    collection.append(table(spark, "a"), "one")
    failing, add = opened(), LastingCollection._add

    def stop(self, event):
        if "append" in (event(self.events()) or {}):
            raise KeyboardInterrupt  # after the rows are written
        return add(self, event)

    monkeypatch.setattr(LastingCollection, "_add", stop)
    with pytest.raises(KeyboardInterrupt):
        failing.append(table(spark, "b"), "two")
    monkeypatch.undo()
    assert [r.name for r in opened().read().collect()] == ["a"]
    assert opened().append(table(spark, "b"), "two") and not opened().append(table(spark, "b"), "two")
    assert sorted(r.name for r in collection.read().collect()) == ["a", "b"]


def test_other_columns_are_refused_before_any_write(spark, opened, tmp_path):
    opened().append(table(spark, "a"), "one")
    before = sorted(tmp_path.rglob("*"))
    with pytest.raises(ValueError, match="declared"):
        opened([*SPECS, FieldSpec("more", "INT16")]).append(table(spark, "b"), "two")
    assert sorted(tmp_path.rglob("*")) == before


def test_preview_reads_only_the_files_it_needs(spark, opened):
    for n in range(4):
        opened().append(table(spark, *[f"{n}{m}" for m in range(3)]), str(n))
    found = opened().preview(4)
    everything = opened().read().orderBy("id").limit(4)
    assert found.collect() == everything.collect()
    assert len({f.rsplit("/", 2)[-2] for f in found.inputFiles()}) == 2

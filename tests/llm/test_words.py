import random

import numpy as np
import pyarrow as pa
import pytest

from reelvec.llm.arrays import mapped, packed, stored, tallied, unpacked
from reelvec.llm.words import slices, word_hashes

TEXTS = [None, "", " ", "Hello hello HELLO\x00 hello\x00", "é É a b", "日本 日本\ta\n\x0bb"]


@pytest.mark.parametrize("chunk", [1, 7, 64, 1 << 20])
def test_equal_words_have_equal_hashes_and_others_differ(chunk):
    random.seed(1)
    texts = TEXTS + ["".join(random.choice("abAB \n\té") for _ in range(random.randrange(60))) for _ in range(500)]
    hashes, bounds = word_hashes(pa.array(texts), chunk)
    known = {}
    for n, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        assert bounds[n + 1] - bounds[n] == len(words)
        for word, value in zip(words, hashes[bounds[n]:bounds[n + 1]]):
            assert known.setdefault(word, value) == value
    assert len(set(known.values())) == len(known)


def test_a_slice_of_a_column_counts_from_its_own_start():
    texts = pa.array(["a b", "c", None, "d e f"])
    whole, _ = word_hashes(texts)
    part, bounds = word_hashes(texts[1:])
    assert (part == whole[2:]).all() and bounds.tolist() == [0, 1, 1, 4]
    assert list(slices(texts, 3)) == [(0, 1), (1, 3), (3, 4)]


def test_tallies_hold_every_key_whatever_the_bound():
    random.seed(2)
    keys = [np.array([random.randrange(50) for _ in range(30)], np.uint64) for _ in range(40)]
    for most in (1, 40, 10_000):
        total = {}
        for found, counts in tallied(iter(keys), most):
            assert (np.diff(found.astype(np.int64)) > 0).all()
            for k, c in zip(found, counts):
                total[k] = total.get(k, 0) + c
        assert total == dict(zip(*np.unique(np.concatenate(keys), return_counts=True)))


def test_arrays_survive_packing_and_storing(spark, tmp_path):
    numbers = np.arange(5, dtype=np.int64)
    assert (unpacked(pa.scalar(packed(numbers, numbers * 2)))[1] == numbers * 2).all()
    for folder in (str(tmp_path / "a"), f"file://{tmp_path}/b", f"file:{tmp_path}/c"):
        assert (mapped(stored(folder, numbers), "<i8") == numbers).all()
        assert len(mapped(stored(folder, numbers[:0]), "<i8")) == 0

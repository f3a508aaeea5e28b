"""Batches for an external store arrive once, whatever is repeated."""

import json
import os

import pytest

from reelvec.operators import collection as C


class Store(C.VectorStoreClient):
    """A made-up store in a folder, one file for each batch. Some calls fail after the batch is stored."""

    def __init__(self, path, lost):
        self.path, self.lost = path, lost

    def contains(self, name, key):
        return any(key in json.load(open(f"{self.path}/{f}")) for f in os.listdir(self.path))

    def insert(self, name, rows):
        number = len(os.listdir(self.path))
        with open(f"{self.path}/{number}", "x") as f:
            json.dump(rows["id"].to_pylist(), f)
        if number in self.lost:
            raise ConnectionError("the answer was lost")


@pytest.mark.parametrize("retries", [1, 3])
def test_no_batch_is_stored_twice(spark, tmp_path, retries):
    rows = spark.range(1, 26).selectExpr("id", "'v' as video_path", "int(id div 10) as frame_id", "int(id) as row_idx",
                                         "0 as col_idx").coalesce(1)
    path = str(tmp_path)

    def send(lost):
        return C.send_batches(rows, "c", lambda: Store(path, lost), batch_size=4, retries=retries, backoff_s=0.01)

    if retries == 1:  # the task fails in the middle, and the job is started again
        with pytest.raises(Exception, match="the answer was lost"):
            send([2])
    sent = send([2])
    assert sent.selectExpr("sum(n_rows)").first()[0] == 25
    stored = [i for f in os.listdir(path) for i in json.load(open(f"{path}/{f}"))]
    assert sorted(stored) == list(range(1, 26))

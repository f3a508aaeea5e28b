"""Work that ends, hangs or fails in its own process."""

import os
import time

from reelvec.operators.isolation import isolated


def test_each_item_ends_on_its_own():
    def work(item):
        for n in range(item % 4):
            print("noise on the way out")
            yield bytes([n]) * 100_000
        if item == 2:
            os._exit(3)
        if item == 5:
            raise ValueError("odd")
        if item == 6:
            time.sleep(60)

    found = {}
    for number, status, value in isolated(range(9), work, timeout_s=5):
        found.setdefault(number, []).append(value if status == "result" else status)
    ends = ["ok"] * 9
    ends[2], ends[5], ends[6] = "crashed", "failed", "crashed"
    assert found == {n: [bytes([m]) * 100_000 for m in range(n % 4)] + [ends[n]] for n in range(9)}
    assert list(isolated([], work)) == []

"""JSON records, made up for each declared type, against their declarations."""

import base64
import json

import pytest

from reelvec.operators.collection import FieldSpec
from reelvec.operators.records import load_records

BYTES = base64.b64encode(b"\xff" * 8).decode()
# For each type: its options, then values to accept with what they become, and values to reject.
CASES = {
    "BOOL": ({}, [(True, True), (False, False)], [[1], "maybe"]),
    "INT8": ({}, [(-128, -128), (127, 127)], [128, "x", [1]]),
    "INT16": ({}, [(32767, 32767)], [32768, -40000]),
    "INT32": ({}, [(-2**31, -2**31)], [2**31]),
    "INT64": ({}, [(2**63 - 1, 2**63 - 1)], [2**63, {}]),
    "FLOAT": ({}, [(1.5, 1.5), (2, 2.0)], ["one"]),
    "DOUBLE": ({}, [(0.1, 0.1)], [[0.1]]),
    "STRING": ({}, [("", ""), ("é" * 999, "é" * 999)], [None]),
    "VARCHAR": ({"max_length": 4}, [("éé", "éé")], ["ééé", "abcde"]),
    "JSON": ({}, [({"a": [1, None]}, {"a": [1, None]}), ("x", "x")], [None]),
    "GEOMETRY": ({}, [(BYTES, b"\xff" * 8)], ["%%%"]),
    "BINARY_VECTOR": ({"dim": 64}, [(BYTES, b"\xff" * 8)], [BYTES[:4], 7]),
    "FLOAT_VECTOR": ({"dim": 2}, [([1, 2.5], [1.0, 2.5])], [[1], [1, 2, 3], [1, None], "12", [1, "x"]]),
    "FLOAT16_VECTOR": ({"dim": 2}, [([1, 65504], [1.0, 65504.0])], [[1, 65505], [1]]),
    "BFLOAT16_VECTOR": ({"dim": 2}, [([1.00390625, 3], [1.0, 3.0])], [[1], {}]),
    "SPARSE_FLOAT_VECTOR": ({}, [({"7": 0.5, "0": 1}, {7: 0.5, 0: 1.0}), ({}, {})], [{"x": 1}, {"-1": 1}, {"1": None}, [1]]),
}


@pytest.mark.parametrize("dtype", CASES)
def test_each_type_accepts_and_rejects(spark, dtype):
    options, good, bad = CASES[dtype]
    specs = [FieldSpec("id", "INT64", is_primary=True, auto_id=True), FieldSpec("a b", dtype, **options)]
    values = [v for v, _ in good] + bad
    table = spark.createDataFrame([(n, json.dumps({"a b": v, "more": 1})) for n, v in enumerate(values)], "n int, record string")
    found = load_records(table.coalesce(1).orderBy("n"), "record", specs).collect()
    for (_, want), row in zip(good, found):
        got = row["a b"]
        assert row.reason is None and (got.toPython() if dtype == "JSON" else got) == want
    for value, row in zip(bad, found[len(good):], strict=True):
        assert row.reason and row.reason.startswith("a b: "), (value, row)


def test_whole_records(spark):
    specs = [FieldSpec("x", "INT8"), FieldSpec("y", "INT8")]
    rows = ["{", "[1]", None, "", "3", '{"x": 1}', '{"x": 999}', '{"x": 1, "y": 2}']
    found = load_records(spark.createDataFrame([(r,) for r in rows], "record string").coalesce(1), "record", specs)
    assert [r.reason for r in found.collect()] == ["not a JSON object"] * 5 + ["y: missing", "x: not INT8", None]
    with pytest.raises(ValueError, match="ARRAY"):
        load_records(found, "reason", [FieldSpec("tags", "ARRAY")])

"""JSON records into the columns of any declared collection.

Each field's declaration becomes one expression for its value and one for what is wrong
with it, so a whole collection is loaded in a single pass without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelvec.functions.vectors import round_bfloat16_vector
from reelvec.operators.collection import DTYPE_TO_SPARK, FieldSpec

_LARGEST_HALF = 65504.0  # of a 16-bit float


def field_value(record: Column, spec: FieldSpec) -> tuple[Column, Column]:
    """The typed value of a field in a parsed record, and the reason if the record breaks its declaration.

    Binary values are Base64 text, sparse vectors objects from position to value.
    """
    kind = DTYPE_TO_SPARK.get(spec.dtype)
    if kind is None:
        raise ValueError(f"field {spec.name}: type {spec.dtype!r} can't be loaded")
    path = "$['" + spec.name + "']"
    given = F.try_variant_get(record, path, "variant")
    present = given.isNotNull() & ~F.is_variant_null(given)
    limit = None
    if kind == "variant":
        value = given
    elif kind == "binary":
        value = F.try_to_binary(F.try_variant_get(record, path, "string"), F.lit("base64"))
        if spec.dim is not None:  # counts bits
            limit = F.when(F.octet_length(value) * 8 != spec.dim, "wrong size")
    elif kind == "map<bigint,float>":
        entries = F.map_entries(F.try_variant_get(record, path, "map<string,float>"))
        places = F.transform(entries, lambda e: e["key"].try_cast("bigint"))
        value = F.when(F.forall(places, lambda p: p.isNotNull() & (p >= 0)) & (F.size(F.array_distinct(places)) == F.size(places)),
                       F.map_from_arrays(places, F.transform(entries, lambda e: e["value"])))
        limit = F.when(F.exists(F.map_values(value), lambda x: x.isNull()), "missing value")
    elif kind == "array<float>":
        value = F.try_variant_get(record, path, kind)
        if spec.dtype == "BFLOAT16_VECTOR":
            value = round_bfloat16_vector(value)
        limit = F.when(F.size(value) != spec.dim, "wrong size").when(F.exists(value, lambda x: x.isNull()), "missing value")
        if spec.dtype == "FLOAT16_VECTOR":
            limit = limit.when(F.exists(value, lambda x: F.abs(x) > _LARGEST_HALF), "out of range")
    else:
        value = F.try_variant_get(record, path, kind)
        if spec.max_length is not None:
            limit = F.when(F.octet_length(value) > spec.max_length, "too long")
    reason = F.when(~F.coalesce(present, F.lit(False)), "missing").when(value.isNull(), f"not {spec.dtype}")
    return value, reason if limit is None else reason.otherwise(limit)


def load_records(records: DataFrame, record: str, specs: list[FieldSpec]) -> DataFrame:
    """Typed columns of JSON records as declared, and ``reason`` for those that break the declaration.

    ``reason`` names the first such field and is null for rows to accept. Fields that the
    store fills in itself (``auto_id``) are left out, and so is what isn't declared. A
    text that is no JSON object is rejected as a whole.
    """
    given = [s for s in specs if not s.auto_id]
    parsed = records.select(F.col(record).alias("record"), F.try_parse_json(record).alias("parsed"))
    checked = [(s.name, *field_value(F.col("parsed"), s)) for s in given]
    whole = F.schema_of_variant("parsed").startswith("OBJECT")
    reasons = [F.when(~F.coalesce(whole, F.lit(False)), "not a JSON object"),
               *[F.when(reason.isNotNull(), F.concat(F.lit(f"{name}: "), reason)) for name, _, reason in checked]]
    return parsed.select(*[value.alias(name) for name, value, _ in checked], F.coalesce(*reasons).alias("reason"))

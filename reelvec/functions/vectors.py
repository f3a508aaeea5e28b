"""Vector arithmetic on ``array<float>`` / ``array<double>`` columns.

Built from higher-order functions (``transform``, ``aggregate``, ``zip_with``)
so that it stays inside whole-stage code generation instead of Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _zero() -> Column:
    return F.lit(0.0).cast("double")


def elementwise_mean(vectors: Column, dim: int) -> Column:
    """Element-wise mean of an ``array<array<float>>`` as ``array<double>``.

    Sums in double, in list order. NaN components propagate.
    """
    n = F.size(vectors)
    return F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda i: F.aggregate(vectors, _zero(),
                              lambda acc, v: acc + F.get(v, i).cast("double")) / n,
    )


def to_float(v: Column) -> Column:
    return F.transform(v, lambda x: x.cast("float"))


def to_double(v: Column) -> Column:
    return F.transform(v, lambda x: x.cast("double"))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       _zero(), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, _zero(),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity in double; null when either vector has zero length."""
    denom = norm(a) * norm(b)
    return F.when(denom > 0, dot(a, b) / denom)


def normalize(a: Column) -> Column:
    n = norm(a)
    return F.transform(a, lambda x: x.cast("double") / n)


def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double"))
                                  * (x.cast("double") - y.cast("double"))),
                       _zero(), lambda acc, x: acc + x)


def all_width(vectors: Column, dim: int) -> Column:
    """True when every vector in an ``array<array<...>>`` has ``dim`` elements."""
    return F.forall(vectors, lambda v: F.size(v) == dim)


def any_nan(vectors: Column) -> Column:
    return F.exists(vectors, lambda v: F.exists(v, lambda x: F.isnan(x)))


def is_zero(v: Column) -> Column:
    return F.forall(v, lambda x: x == 0)


def round_bfloat16(x: Column) -> Column:
    """Round a float to the nearest bfloat16 value (8-bit significand), ties to even.

    Zeros keep their sign, NaN and infinities pass through, finite values past
    the largest bfloat16 become infinity, and subnormals round on the fixed
    2^-133 grid. Computed in double, where every step is exact.
    """
    ax = F.abs(x.cast("double"))
    e0 = F.floor(F.log2(ax))
    # log2 can be off by one ulp next to powers of two; correct the exponent.
    e1 = (F.when(F.pow(F.lit(2.0), e0) > ax, e0 - 1)
          .when(F.pow(F.lit(2.0), e0 + 1) <= ax, e0 + 1)
          .otherwise(e0))
    e = F.greatest(e1, F.lit(-126))
    unit = F.pow(F.lit(2.0), e - 7)
    r = F.rint(ax / unit) * unit
    inf = F.lit(float("inf"))
    signed = F.when(x < 0, -r).otherwise(r)
    return (F.when(F.isnan(x) | (x == 0) | (ax == inf), x)
            .when(r >= F.lit(2.0 ** 128), F.when(x < 0, -inf).otherwise(inf).cast("float"))
            .otherwise(signed.cast("float")))


def round_bfloat16_vector(v: Column) -> Column:
    return F.transform(v, round_bfloat16)

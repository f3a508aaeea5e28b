"""Per-message vector statistics computed on Arrow buffers.

Spark's higher-order functions (``transform``, ``aggregate``, ``exists``)
are evaluated interpreted, with one boxed lambda call per element. A message
carries a grid of vectors, so checking widths, looking for NaN and averaging
would cost hundreds of such calls per row. Here the nested list column is
flattened once per Arrow batch and every statistic is a NumPy reduction over
the flat buffers (``bincount`` over row indexes), so the cost is a few
nanoseconds per element.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelvec.session import ensure_importable

STATS_COLUMNS = ("n_vectors int, width_ok boolean, used_width_ok boolean, has_nan boolean, "
                 "pooled array<double>")


def _stats(batch: pa.RecordBatch, dim: int) -> dict:
    emb = batch.column("embeddings")
    n = batch.num_rows
    n_vec = pc.list_value_length(emb).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    inner = emb.flatten()
    vec_len = pc.list_value_length(inner).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = inner.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row_of_vec = np.repeat(np.arange(n), n_vec)
    vec_ok = vec_len == dim
    bad = np.bincount(row_of_vec, weights=~vec_ok, minlength=n)
    width_ok = (n_vec >= 1) & (bad == 0)
    if "grid_rows" in batch.schema.names:
        g = np.maximum(batch.column("grid_rows").to_numpy(zero_copy_only=False).astype(np.int64)
                       * batch.column("grid_cols").to_numpy(zero_copy_only=False)
                       .astype(np.int64), 0)
    else:
        g = n_vec   # no grid given: every vector is used
    vec_start = np.repeat(np.cumsum(n_vec) - n_vec, n_vec)
    pos = np.arange(len(row_of_vec)) - vec_start
    used_bad = np.bincount(row_of_vec, weights=(~vec_ok) & (pos < g[row_of_vec]), minlength=n)
    row_of_val = np.repeat(row_of_vec, vec_len)
    has_nan = np.bincount(row_of_val, weights=np.isnan(values), minlength=n) > 0
    # Element-wise sums over the vectors of rows whose vectors all have width dim.
    val_start = np.repeat(np.cumsum(vec_len) - vec_len, vec_len)
    d_idx = np.arange(len(values)) - val_start
    keep = width_ok[row_of_val]
    sums = np.bincount(row_of_val[keep] * dim + d_idx[keep], weights=values[keep],
                       minlength=n * dim).reshape(n, dim)
    with np.errstate(invalid="ignore", divide="ignore"):
        pooled = sums / np.where(n_vec > 0, n_vec, 1)[:, None]
    pooled_arr = pa.ListArray.from_arrays(
        pa.array(np.arange(n + 1, dtype=np.int32) * dim), pa.array(pooled.reshape(-1)),
        mask=pa.array(~width_ok))
    return {"n_vectors": pa.array(n_vec.astype(np.int32)), "width_ok": pa.array(width_ok),
            "used_width_ok": pa.array(used_bad == 0), "has_nan": pa.array(has_nan),
            "pooled": pooled_arr}


def with_message_stats(messages: DataFrame, dim: int, keep_vectors: bool = False) -> DataFrame:
    """Adds n_vectors, width_ok (at least one vector and all of width ``dim``),
    used_width_ok (the first grid_rows*grid_cols vectors have width ``dim``),
    has_nan and pooled (element-wise mean in double, null unless width_ok).

    The ``embeddings`` column is passed through only with ``keep_vectors``.
    """
    ensure_importable(messages.sparkSession)
    fields = [f for f in messages.schema if keep_vectors or f.name != "embeddings"]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in fields]
                       + [STATS_COLUMNS])
    names = [f.name for f in fields]

    def run(batches):
        for batch in batches:
            stats = _stats(batch, dim)
            cols = [batch.column(nm) for nm in names] + list(stats.values())
            yield pa.RecordBatch.from_arrays(cols, names=names + list(stats))

    return messages.mapInArrow(run, schema)

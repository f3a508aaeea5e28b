"""Plan shape: steps that must not shuffle, and scans that must not read pixels."""

from pyspark.sql import functions as F

from reelvec.functions import vectors as V
from reelvec.operators import reshape as R


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _frames(spark):
    return spark.createDataFrame(
        [("v", i, 2, 3, [[float(i)] * 16] * 6) for i in range(20)],
        "video_path string, frame_id int, grid_rows int, grid_cols int, "
        "embeddings array<array<float>>")


def test_patch_grid_explode_does_not_shuffle(spark):
    assert "Exchange" not in _plan(R.explode_patch_grid(_frames(spark)))


def test_array_mean_pool_does_not_shuffle(spark):
    df = _frames(spark).select(V.elementwise_mean(F.col("embeddings"), 16).alias("m"))
    plan = _plan(df)
    assert "Exchange" not in plan and "Python" not in plan


def test_message_dedupe_limits_before_the_shuffle(spark, sf001):
    from reelvec.plans import frame_queries as FQ
    plan = _plan(FQ.mean_pool_frames(spark, sf001))
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "grid_rows" not in scan   # columns the query does not use are not read

"""The extraction jobs: content against check SQL, ids against their rules."""

import pytest
from pyspark.sql import functions as F

from reelvec.plans import collection_queries as CQ
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def _store_max(spark, folder):
    return spark.read.parquet(f"{folder}/patch_store.parquet").agg(F.max("id")).first()[0]


def _ids_fresh(df, above):
    s = df.agg(F.count("id").alias("n"), F.count_distinct("id").alias("d"),
               F.min("id").alias("lo")).first()
    return s["n"] == s["d"] and (s["n"] == 0 or s["lo"] > above)


def test_run_phases_summary(spark, sf001, con):
    assert_same(CQ.run_phases(spark, sf001), con, CQ.RUN_PHASES_SQL)


def test_patch_job_rows_and_ids(spark, sf001, con):
    rows = CQ.extract_patch_collection(spark, sf001)
    assert _ids_fresh(rows, _store_max(spark, sf001))
    assert_same(rows.drop("id"), con, CQ.EXTRACTED_PATCH_ROWS_SQL)


def test_pooled_job_rows_and_ids(spark, sf001, con):
    rows = CQ.extract_pooled_collection(spark, sf001)
    assert _ids_fresh(rows, _store_max(spark, sf001))
    assert_same(rows.drop("id"), con, CQ.EXTRACTED_POOLED_ROWS_SQL)


def test_upsert_replaces_whole_videos(spark, sf001, con):
    merged = CQ.upsert_collection(spark, sf001)
    assert merged.select("id").distinct().count() == merged.count()
    assert_same(merged.drop("id"), con, CQ.UPSERTED_COLLECTION_SQL)


def test_assign_ids_unique_and_above_store(spark, sf001):
    ids = CQ.assign_patch_ids(spark, sf001)
    assert _ids_fresh(ids, _store_max(spark, sf001))

import pytest

from reelvec.session import ensure_importable

SCHEMA = "doc_id long, text string, id string, print int, key string, place string, n_removed string"


@pytest.fixture()
def documents(spark):
    """Builds documents from (doc_id, text), with more columns whose names operators use too."""
    ensure_importable(spark)
    return lambda rows: spark.createDataFrame([(i, t, "x", 1, None, "y", "z") for i, t in rows], SCHEMA)

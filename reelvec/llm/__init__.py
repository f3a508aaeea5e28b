"""Preparation of text corpora for training language models.

Each module holds one operator over a DataFrame of texts; ``queries`` applies
them to the tables of a folder. Nothing outside this package imports it.
"""

from pyspark.sql import SparkSession

from reelvec.session import ensure_importable


def prepare(spark: SparkSession) -> None:
    """Make a session ready for the operators of this package.

    Texts are long rows. A Python worker gets them in batches of at most 1,000 rows
    and 4 MB, instead of 10,000 rows, so that a task needs little memory whatever
    the texts' length.
    """
    ensure_importable(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))

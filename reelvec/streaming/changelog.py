"""Running a streaming DataFrame into an idempotent per-batch changelog."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of files, on any file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(place).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str,
                 files_per_trigger: int = 256) -> DataFrame:
    """Read the table ``<folder>/<name>.parquet`` as a stream.

    A table stored as a folder also yields the files that arrive in it later. A
    micro-batch takes at most ``files_per_trigger`` files, so that the first one
    doesn't hold the whole table.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = (spark.readStream.schema(spark.read.parquet(path).schema)
              .option("maxFilesPerTrigger", files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    # A file source watches folders: watch the parent for this one name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def batch_folder(out: str, batch_id: int) -> str:
    return f"{out}/batch_id={batch_id}"


def run_changelog(stream: DataFrame, out: str, checkpoint: str, mode: str = "update",
                  handler: Callable[[DataFrame, int], None] | None = None) -> None:
    """Run ``stream`` over all available input and stop.

    Without a handler each micro-batch's rows are written to ``<out>/batch_id=<n>``
    (overwrite). With one, the handler receives ``(batch_df, batch_id)`` and
    must write idempotently itself.
    """
    def write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(batch_folder(out, batch_id))

    query = (stream.writeStream.outputMode(mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handler or write)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def latest(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The latest row per key across all batch folders of a changelog."""
    log = spark.read.parquet(out)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .drop("_rn", "batch_id"))

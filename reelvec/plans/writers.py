"""Several writers that append to one collection at the same time, and may be stopped and started again."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelvec.operators.collection import table_exists
from reelvec.operators.lasting import LastingCollection, create_once
from reelvec.plans.deliveries import patch_rows


def share_out(frames: DataFrame, place: str, writers: int, portions: int) -> None:
    """Write encoded frames so that each writer finds its own, in portions that it appends one by one."""
    share = F.pmod(F.xxhash64("video_path", "frame_id"), F.lit(writers * portions))
    frames.withColumn("writer", (share % writers).cast("int")).withColumn(
        "portion", F.floor(share / writers).cast("int")).write.partitionBy("writer", "portion").parquet(f"{place}/frames")


def run_writer(spark: SparkSession, place: str, writer: int, portions: int, collection: LastingCollection,
               stored: Callable[[int, int], None]) -> None:
    """Append a writer's portions, each a Spark job of its own, and note those that are stored.

    A writer that is started again begins with the first portion it hasn't noted. If that
    was stored after all, the collection knows its name and doesn't take it twice.
    """
    for portion in range(portions):
        note = f"{place}/notes/{writer}-{portion}"
        frames = f"{place}/frames/writer={writer}/portion={portion}"
        if table_exists(spark, note) or not table_exists(spark, frames):
            continue
        collection.append(patch_rows(spark.read.parquet(frames)), f"{place} {writer}-{portion}")
        stored(writer, portion)
        create_once(spark, note, "")


def append_in_parallel(spark: SparkSession, frames: DataFrame, place: str, opened: Callable[[], LastingCollection],
                       writers: int = 8, portions: int = 2, restarts: int = 3,
                       stored: Callable[[int, int], None] = lambda writer, portion: None) -> None:
    """Append the patch rows of encoded ``frames`` with several writers at a time.

    ``opened`` opens the collection for each start of a writer. A writer that fails is
    started again up to ``restarts`` times. ``stored`` is called after each append, before
    the writer notes it.
    """
    share_out(frames, place, writers, portions)

    def work(writer: int) -> None:
        for left in reversed(range(restarts + 1)):
            try:
                return run_writer(spark, place, writer, portions, opened(), stored)
            except Exception:
                if not left:
                    raise

    with ThreadPoolExecutor(writers) as pool:
        list(pool.map(work, range(writers)))

"""Running counts and primary keys without funnelling a group into one task.

A plain ``row_number()`` over ``partitionBy(video_path)`` sends a whole video
to one task, and one over no partition at all sends the whole table. Both
break on an archive where one overnight recording holds a third of all rows.
These helpers compute exclusive prefix sums in two levels instead:

1. rows are cut into blocks of ``block`` consecutive order values, and the
   per-block totals (one small row per block) get a running sum;
2. inside a block (at most ``block`` rows) a window adds the local running sum.

Every window therefore sees a bounded number of rows, and the result depends
only on the data, so a retried task recomputes the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
HASH_BUCKETS = 1024
_UNBOUNDED = Window.unboundedPreceding


def position_within(df: DataFrame, group_cols, order_col: str, weight_col: str,
                    out: str = "offset", block: int = BLOCK) -> DataFrame:
    """Exclusive running sum of ``weight_col`` within each group, ordered by the
    integer ``order_col`` (unique within the group). With weight 1 it is the
    0-based position of the row in its group.
    """
    group_cols = list(group_cols)
    d = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block)))
    totals = d.groupBy(*group_cols, "_blk").agg(F.sum(weight_col).alias("_bw"))
    wb = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(_UNBOUNDED, -1)
    offs = totals.select(*group_cols, "_blk",
                         F.coalesce(F.sum("_bw").over(wb), F.lit(0)).alias("_boff"))
    wi = Window.partitionBy(*group_cols, "_blk").orderBy(order_col).rowsBetween(_UNBOUNDED, -1)
    d = d.withColumn("_ioff", F.coalesce(F.sum(weight_col).over(wi), F.lit(0)))
    return (d.join(offs, [*group_cols, "_blk"])
            .withColumn(out, (F.col("_boff") + F.col("_ioff")).cast("bigint"))
            .drop("_blk", "_boff", "_ioff"))


def first_ids(frames: DataFrame, weight_col: str, base: Column,
              out: str = "first_id", block: int = BLOCK,
              buckets: int = HASH_BUCKETS) -> DataFrame:
    """Give each (video_path, frame_id) row a range of ``weight_col`` fresh ids.

    ``out`` is the first id of the row's range; ranges follow each other
    without gaps in the order (hash bucket of the path, path, frame_id) and
    start right after ``base`` (typically the largest id already stored).
    The bucket level has a constant number of rows, the block level one row
    per ``block`` frames, and the innermost windows at most ``block`` rows.
    """
    d = (frames
         .withColumn("_h", F.pmod(F.xxhash64("video_path"), F.lit(buckets)))
         .withColumn("_blk", F.floor(F.col("frame_id") / F.lit(block))))
    blocks = d.groupBy("_h", "video_path", "_blk").agg(F.sum(weight_col).alias("_bw"))
    wb = Window.partitionBy("_h").orderBy("video_path", "_blk").rowsBetween(_UNBOUNDED, -1)
    blocks = blocks.withColumn("_boff", F.coalesce(F.sum("_bw").over(wb), F.lit(0)))
    hb = blocks.groupBy("_h").agg(F.sum("_bw").alias("_hw"))
    # At most `buckets` rows: a single ordered window over them is bounded.
    wh = Window.orderBy("_h").rowsBetween(_UNBOUNDED, -1)
    hb = hb.select("_h", F.coalesce(F.sum("_hw").over(wh), F.lit(0)).alias("_hoff"))
    blocks = (blocks.join(F.broadcast(hb), "_h")
              .select("video_path", "_blk", (F.col("_hoff") + F.col("_boff")).alias("_start")))
    wi = Window.partitionBy("video_path", "_blk").orderBy("frame_id").rowsBetween(_UNBOUNDED, -1)
    d = d.withColumn("_ioff", F.coalesce(F.sum(weight_col).over(wi), F.lit(0)))
    return (d.join(blocks, ["video_path", "_blk"])
            .withColumn(out, (base + F.lit(1) + F.col("_start") + F.col("_ioff")).cast("bigint"))
            .drop("_h", "_blk", "_start", "_ioff"))


def max_id(*tables: DataFrame, id_col: str = "id") -> Column:
    """Scalar subquery: the largest id over the given tables, 0 when all are empty."""
    ids = None
    for t in tables:
        part = t.select(F.col(id_col).cast("bigint").alias("id"))
        ids = part if ids is None else ids.unionByName(part)
    return ids.select(F.coalesce(F.max("id"), F.lit(0).cast("bigint"))).scalar()

"""Choosing among repeated rows, while all others stay in their task."""

import random

from pyspark.sql import functions as F

from reelvec.operators.collection import dedupe_rows
from reelvec.operators.messages import latest_messages
from reelvec.operators.repeats import choose_among_repeats

KEY = ("video_path", "frame_id")


def test_only_repeated_frames_are_shuffled(spark):
    frames = spark.range(0, 4000, 1, 4).select(
        F.lit("v").alias("video_path"), F.when(F.col("id") % 100 == 0, 7).otherwise(F.col("id")).alias("frame_id"),
        F.col("id").alias("emitted_at"))
    found = choose_among_repeats(frames, KEY, latest_messages).withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == 3960 and [r.emitted_at for r in found if r.frame_id == 7] == [3900]
    assert all(r.task == r.emitted_at // 1000 for r in found if r.frame_id != 7)


def test_chosen_rows_equal_those_of_a_plain_loop(spark):
    random.seed(3)
    rows = [(random.choice(["a", "A", "a ", None]), random.choice([*range(40), None]), n, "own") for n in range(300)]
    rows += [("once", n, 1000 + n, None) for n in range(50)]
    latest = {}
    for row in rows:
        latest[row[:2]] = max(latest.get(row[:2], row), row, key=lambda r: r[2])
    # The last column has a name that the method uses itself.
    table = spark.createDataFrame(rows, "video_path string, frame_id int, emitted_at long, word string")
    found = choose_among_repeats(table, KEY, latest_messages).collect()
    assert sorted(map(tuple, found), key=lambda r: r[2]) == sorted(latest.values(), key=lambda r: r[2])
    assert choose_among_repeats(table.limit(0), KEY, latest_messages).count() == 0


def test_the_smallest_id_of_a_cell_stays(spark):
    rows = [(9, "v", 1, 0, 0), (3, "v", 1, 0, 0), (4, "v", 1, 0, 1), (5, "w", 1, 0, 0), (3, "v", 1, 0, 0)]
    found = dedupe_rows(spark.createDataFrame(rows, "id long, video_path string, frame_id int, row_idx int, col_idx int"))
    assert sorted(r.id for r in found.collect()) == [3, 4, 5]

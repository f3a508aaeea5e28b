"""Merkle trees over the rows of a dataset: one digest for all, and a proof for each row.

Every eight consecutive nodes of a tree have a parent, whose digest covers theirs. So
a row and its siblings on the way up are enough to compute the root again, and a
changed row gives another root.

A proof isn't collected by walking up from each row. Every inner node first holds one
segment, the run of its own children, and points at its parent. Each round joins the
table of nodes with itself: a node takes over the segments of the node it points at,
and that node's pointer. This doubles the distance covered, so the number of rounds is
the logarithm of the height. The rows then take over their parents' segments.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelvec.session import materialize

_BITS = 3  # of a node's place among its siblings
_DIGEST = 32  # bytes


def hexadecimal(digest: Column | str) -> Column:
    return F.lower(F.hex(digest))


def digest_of(digests: Column) -> Column:
    """SHA-256 of digests end to end, taken in their hexadecimal form."""
    return F.unhex(F.sha2(hexadecimal(digests), 256))


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each led by its size in UTF-8 so that no two rows read alike."""
    texts = [f.cast("string") for f in fields]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def _numbered(rows: DataFrame) -> DataFrame:
    """Adds each row's ``position`` in its ``tree``, by ``key``, and the tree's ``size``.

    Rows are sorted over all tasks and written. Only the counts of each task's part of
    a tree are then added up, so no tree is gathered in one task.
    """
    order = ["tree", "key", "digest"]
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The highest bits tell the task, the lower 33 the row's place in it.
    sorted_rows = materialize(sorted_rows.withColumn("place", F.monotonically_increasing_id()), "leaves")
    task = F.shiftright("place", 33).alias("task")
    counts = sorted_rows.groupBy("tree", task).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")
    before = F.sum("rows").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    shifts = counts.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("rows").over(whole).alias("size"))
    return sorted_rows.withColumn("task", task).join(shifts, ["tree", "task"]).select(
        "tree", (F.col("place") + F.col("shift")).alias("position"), "size", "digest", "payload")


def _grown(leaves: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Inner nodes with the ``run`` of their children, the root of each tree, and the greatest height."""
    nodes, roots, inner = leaves.select("tree", "position", "size", "digest"), [], []
    while True:
        roots.append(nodes.where("size = 1").select("tree", "digest"))
        children = F.array_sort(F.collect_list(F.struct("position", "digest")))
        runs = nodes.where("size > 1").groupBy(
            "tree", F.shiftright("position", _BITS).alias("parent"), F.ceil(F.col("size") / (1 << _BITS)).alias("size"),
        ).agg(F.aggregate(children, F.lit(b""), lambda run, child: F.concat(run, child["digest"])).alias("run"))
        nodes = materialize(runs.select(
            "tree", F.lit(len(inner) + 1).alias("level"), F.col("parent").alias("position"), "size",
            digest_of(F.col("run")).alias("digest"), "run"), "tree-level")
        inner.append(nodes)
        if nodes.isEmpty():
            return reduce(DataFrame.union, inner), reduce(DataFrame.union, roots), len(inner) - 1


def _with_segments(inner: DataFrame, height: int) -> DataFrame:
    """Parents of leaves with the ``runs`` from their own children up to those of the root."""
    nodes = inner.select("tree", "level", "position", F.array("run").alias("runs"), (F.col("level") + 1).alias("to_level"),
                         F.shiftright("position", _BITS).alias("to_position"))
    covered = 1
    while covered < height:
        ahead = nodes.where(F.col("level") > covered).select(
            "tree", F.col("level").alias("to_level"), F.col("position").alias("to_position"), F.col("runs").alias("more"),
            F.col("to_level").alias("next_level"), F.col("to_position").alias("next_position"))
        nodes = materialize(nodes.join(ahead, ["tree", "to_level", "to_position"], "left").select(
            "tree", "level", "position", F.when(F.col("more").isNull(), F.col("runs")).otherwise(
                F.concat("runs", "more")).alias("runs"),
            F.coalesce("next_level", "to_level").alias("to_level"),
            F.coalesce("next_position", "to_position").alias("to_position")), "tree-segments")
        covered *= 2
    return nodes.where("level = 1").select("tree", F.col("position").alias("parent"), "runs")


def _proved(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each row's ``proof`` within its tree, and the root of each tree."""
    leaves = _numbered(rows)
    inner, roots, height = _grown(leaves)

    def siblings(run: Column, level: Column) -> Column:
        place = F.call_function("shiftright", F.col("position"), level * _BITS).bitwiseAND((1 << _BITS) - 1) * _DIGEST
        place = place.cast("int")
        return F.struct(F.substring(run, F.lit(1), place).alias("left"),
                        F.substring(run, place + _DIGEST + 1, F.octet_length(run)).alias("right"))

    runs = F.coalesce("runs", F.array().cast("array<binary>"))
    proved = leaves.withColumn("parent", F.shiftright("position", _BITS)).join(
        _with_segments(inner, height), ["tree", "parent"], "left")
    return proved.select("tree", "digest", "payload", F.transform(runs, siblings).alias("proof")), roots


def folded(digest: Column | str, proof: Column | str) -> Column:
    """The root that a row's digest and the siblings of its proof lead to."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, start, lambda below, s: digest_of(F.concat(s["left"], below, s["right"])))


def manifest(rows: DataFrame, tree: Column, key: Column, digest: Column, payload: Column) -> DataFrame:
    """One tree for each value of the text ``tree``, and a tree of their roots above them.

    Leaves are ordered by ``key``, and by digest where keys are equal; repeated rows are
    leaves of their own. Null comes first among keys and trees, texts in the order of
    their UTF-8 bytes. Returns ``payload``, ``digest``, the tree's root as ``subroot``, the
    ``root`` of all, and ``proof``: the siblings to the ``left`` and ``right`` on each level,
    from the leaf's own to those of the last nodes below the root. No rows give no tree.
    """
    named = F.coalesce(F.concat(F.lit("="), tree), F.lit(""))  # null gets a name before all others
    proved, subroots = _proved(rows.select(
        named.alias("tree"), key.alias("key"), digest.alias("digest"), payload.alias("payload")))
    above, root = _proved(subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.col("tree").alias("payload")))
    above = materialize(above.join(root.select("tree", F.col("digest").alias("root")), "tree").select(
        F.col("payload").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("above")),
        "subroots")
    return proved.join(above, "tree").select(
        "payload", "digest", "subroot", "root", F.concat("proof", "above").alias("proof"))

"""The extraction jobs: frame messages in, checked collection rows out.

A run reads the encoder's frame messages once, keeps the latest message per
frame and stages it, together with each phase's decision (why a frame cannot
go to that phase's collection, or null), in the run's folder. Each phase then

* appends the accepted rows to its collection (Parquet, append mode),
* writes every rejected frame with its reason to a quarantine table, and
* writes per-video counts of rows written and frames rejected.

Messages stay where they are read, but for those of frames that have several. A lost
executor never forces the dedupe to run again. Ids continue after the largest id already
stored (one writer per collection is assumed, as for any auto-increment key).
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelvec.functions import vectors as V
from reelvec.operators import collection as C
from reelvec.operators import messages as M
from reelvec.operators.repeats import choose_among_repeats


@dataclass
class PhaseResult:
    phase: int
    collection: str
    appended: DataFrame      # rows this run appended
    quarantine: DataFrame    # rejected frames with their reason
    counts: DataFrame        # video_path, rows_written, frames_rejected


def run_concurrently(*actions) -> None:
    """Submit independent Spark jobs from threads so their scheduling overlaps."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        for f in [pool.submit(a) for a in actions]:
            f.result()


def _max_existing_id(existing: list[DataFrame]) -> int:
    """Largest id over the tables already holding a collection's rows (0 if none)."""
    from reelvec.operators.positions import max_id
    if not existing:
        return 0
    spark = existing[0].sparkSession
    return spark.range(1).select(max_id(*existing).alias("m")).first()["m"]


def stage_messages(spark: SparkSession, messages: DataFrame, path: str,
                   reasons: dict, dim: int | None = None) -> DataFrame:
    """Latest message per frame, with one rejection-reason column per entry of
    ``reasons`` (name -> column expression), written once to ``path``.

    Phases then read only the small columns they need to split accepted from
    rejected frames; the vectors are read once more, by the phase that writes them.
    Only frames with several messages are shuffled.
    """
    latest = choose_among_repeats(messages, M.FRAME_KEY, M.latest_messages)
    if dim is not None:
        # Vector statistics from the Arrow kernel; the reasons then read them.
        from reelvec.operators.message_stats import with_message_stats
        latest = with_message_stats(
            latest.select("video_path", "frame_id", "grid_rows", "grid_cols", "embeddings"),
            dim, keep_vectors=True)
    latest = latest.select(
        "video_path", "frame_id", "grid_rows", "grid_cols", "embeddings",
        *(["pooled"] if dim is not None else []),
        *[expr.alias(name) for name, expr in reasons.items()],
        (F.col("grid_rows") * F.col("grid_cols")).alias("n_cells"))
    latest.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _counts(staged: DataFrame, reason_col: str, rows_expr) -> DataFrame:
    return staged.groupBy("video_path").agg(
        F.sum(F.when(F.col(reason_col).isNull(), rows_expr).otherwise(0))
        .cast("bigint").alias("rows_written"),
        F.count(F.when(F.col(reason_col).isNotNull(), True)).alias("frames_rejected"))


def run_patch_phase(spark: SparkSession, staged: DataFrame, base_id: int, dest: str,
                    quarantine: str, counts: str, phase: int = 1,
                    reason_col: str = "patch_reason") -> PhaseResult:
    """Append one row per grid cell of every accepted frame."""
    rows = patch_rows(staged, base_id, reason_col)
    run_concurrently(
        lambda: rows.write.mode("append").parquet(dest),
        lambda: (staged.where(F.col(reason_col).isNotNull())
                 .select("video_path", "frame_id", F.col(reason_col).alias("reason"))
                 .write.mode("append").parquet(quarantine)),
        lambda: _counts(staged, reason_col, F.col("n_cells"))
        .write.mode("overwrite").parquet(counts))
    appended = spark.read.parquet(dest).where(F.col("id") > base_id)
    return PhaseResult(phase, C.PATCH_COLLECTION, appended, spark.read.parquet(quarantine),
                       spark.read.parquet(counts))


def fresh_id(base_id: int):
    """A unique id above ``base_id`` for each row of a table that is written once.

    Ids follow the order of rows in a task and have gaps between tasks. They end
    at 2**63, where the addition fails instead of starting again.
    """
    return F.lit(base_id + 1).cast("bigint") + F.monotonically_increasing_id()


def patch_rows(staged: DataFrame, base_id: int, reason_col: str = "patch_reason") -> DataFrame:
    """Collection rows (with fresh ids above ``base_id``) of the accepted staged frames."""
    cells = F.slice("embeddings", 1, F.greatest(F.col("n_cells"), F.lit(0)))
    return (staged.where(F.col(reason_col).isNull())
            .select("video_path", "frame_id", "grid_cols", F.posexplode(cells).alias("_pos", "embeddings"))
            .select(fresh_id(base_id).alias("id"), "video_path",
                    F.col("frame_id").cast("smallint"),
                    F.expr("CAST(_pos DIV grid_cols AS SMALLINT)").alias("row_idx"),
                    F.expr("CAST(_pos % grid_cols AS SMALLINT)").alias("col_idx"),
                    "embeddings"))


def run_pooled_phase(spark: SparkSession, staged: DataFrame, base_id: int, dest: str,
                     quarantine: str, counts: str, dim: int, phase: int = 2,
                     reason_col: str = "pooled_reason") -> PhaseResult:
    """Append one mean-pooled vector per accepted frame."""
    accepted = staged.where(F.col(reason_col).isNull())
    # The staging kernel already averaged the vectors when it knew the width.
    mean = (F.col("pooled") if "pooled" in staged.columns
            else V.elementwise_mean(F.col("embeddings"), dim))
    rows = accepted.select(fresh_id(base_id).alias("id"), "video_path", F.col("frame_id").cast("smallint"),
                           V.to_float(mean).alias("frame_embeddings"))
    run_concurrently(
        lambda: rows.write.mode("append").parquet(dest),
        lambda: (staged.where(F.col(reason_col).isNotNull())
                 .select("video_path", "frame_id", F.col(reason_col).alias("reason"))
                 .write.mode("append").parquet(quarantine)),
        lambda: _counts(staged, reason_col, F.lit(1))
        .write.mode("overwrite").parquet(counts))
    appended = spark.read.parquet(dest).where(F.col("id") > base_id)
    return PhaseResult(phase, C.POOLED_COLLECTION, appended, spark.read.parquet(quarantine),
                       spark.read.parquet(counts))


@dataclass(frozen=True)
class Phase:
    """One configured phase: which feature to extract and where it goes."""
    feature: str              # 'video_embedding' (patches) or 'video_embedding_pooling'

    @property
    def collection(self) -> str:
        return f"{self.feature}_collection"


FEATURES = {"video_embedding": C.PATCH_FIELDS, "video_embedding_pooling": C.POOLED_FIELDS}


def run_phases(spark: SparkSession, messages: DataFrame, existing: dict[str, list[DataFrame]],
               fields: DataFrame, root: str, phases: list[Phase]) -> list[PhaseResult]:
    """Run the phases in order; each finishes writing before the next starts.

    ``existing`` maps a collection name to tables already holding its rows (their
    ids must not be reused). A phase that raises stops the run.
    """
    for p in phases:
        if p.feature not in FEATURES:
            raise ValueError(f"unknown feature {p.feature!r}")
    specs = {p.collection: C.require_declared(fields, p.collection, FEATURES[p.feature])
             for p in phases}
    results = []
    # Collections live under root and persist across runs; staging, quarantine
    # and counts of this run go to a folder of its own.
    run_root = f"{root}/_runs/{uuid.uuid4().hex[:12]}"
    limits, reasons = {}, {}
    for number, p in enumerate(phases, start=1):
        sp = specs[p.collection]
        vec_field = FEATURES[p.feature][-1][0]
        dim = C.field_option(sp, vec_field, "dim")
        max_len = C.field_option(sp, "video_path", "max_length")
        if dim is None or max_len is None:
            raise ValueError(f"{p.collection}: declaration lacks dim or max_length")
        limits[number] = (dim, max_len)
    shared = len({d for d, _ in limits.values()}) == 1
    for number, p in enumerate(phases, start=1):
        dim, max_len = limits[number]
        patch = p.feature == "video_embedding"
        if shared:
            check = M.stats_patch_reason if patch else M.stats_pooled_reason
            reasons[f"reason_{number}"] = check(max_len)
        else:
            check = M.patch_reject_reason if patch else M.pooled_reject_reason
            reasons[f"reason_{number}"] = check(dim, max_len)
    # The messages are deduplicated and staged once; every phase reads the staged table.
    staged = stage_messages(spark, messages, f"{run_root}/staged", reasons,
                            limits[1][0] if shared else None)
    for number, p in enumerate(phases, start=1):
        sp = specs[p.collection]
        dim = limits[number][0]
        base = f"{run_root}/phase{number}"
        dest = C.create_collection(spark, root, p.collection, sp, write_empty=False)
        prior = list(existing.get(p.collection, []))
        if C.table_exists(spark, dest):
            prior.append(spark.read.parquet(dest))
        base_id = _max_existing_id(prior)
        if p.feature == "video_embedding":
            r = run_patch_phase(spark, staged, base_id, dest, f"{base}/quarantine",
                                f"{base}/counts", number, f"reason_{number}")
        else:
            r = run_pooled_phase(spark, staged, base_id, dest, f"{base}/quarantine",
                                 f"{base}/counts", dim, number, f"reason_{number}")
        results.append(r)
    return results


def only_listed(messages: DataFrame, work_list: DataFrame) -> DataFrame:
    """Restrict a run to the videos of a work list (``path`` column), such as
    the one ``resume_after_stop`` writes after a stopped run."""
    return messages.join(work_list.select(F.col("path").alias("video_path")).distinct(),
                         "video_path", "left_semi")


def phase_summary(results: list[PhaseResult]) -> DataFrame:
    """One row per (phase, video) with rows appended and frames rejected."""
    out = None
    for r in results:
        part = r.counts.select(F.lit(r.phase).alias("phase"), F.lit(r.collection).alias("collection"),
                               "video_path", "rows_written", "frames_rejected")
        out = part if out is None else out.unionByName(part)
    return out

"""Session construction and the shared working folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` so that every executor sees them and
a lost executor never loses finished work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Clip and frame rows are large: cap Arrow batches sent to Python by bytes too.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (seen frames, log lines, latest messages) grows with the
    # data; RocksDB keeps it on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app: str = "reelvec",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: a machine-local fallback would break
    as soon as a task runs on another host.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach")
    return root.rstrip("/")


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/reelvec/{name}-{uuid.uuid4().hex[:12]}"


def tasks_for(spark: SparkSession, pieces: int, at_most: int) -> int:
    """Tasks to deal ``pieces`` of work out to, of which a task gets ``at_most``.

    Few pieces get a task each. Many don't, as starting a task can take longer than a
    piece; then every core still gets several tasks, which evens out long pieces.
    """
    return max(1, min(pieces, max(8 * spark.sparkContext.defaultParallelism, -(-pieces // at_most))))


def ensure_importable(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Stages that run Python inside tasks (decoding, encoding, search scoring)
    pickle functions by module name from this package. When the package is not
    installed on the executors, it is zipped once per SparkContext and shipped
    with ``addPyFile``, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    if getattr(sc, "_reelvec_shipped", False):
        return
    import os
    import tempfile
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="reelvec-pyfiles-")
    archive = os.path.join(out_dir, "reelvec.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    sc._reelvec_shipped = True


def materialize(df, name: str):
    """Write ``df`` once to the shared folder and return the table read back.

    Used for small derived tables (one row per frame or video) that a job
    reads several times: the big input is scanned and shuffled once, the
    lineage is cut, and a lost executor does not force the upstream work to
    run again.
    """
    spark = df.sparkSession
    path = shared_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)

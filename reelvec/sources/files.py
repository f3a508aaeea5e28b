"""Listing the files of a video archive.

Folders are listed by tasks, one level of the tree after another, so neither the
driver nor a single task walks the archive. Every file appears, as in a plain
recursive walk: hidden and underscore-named ones, those in such folders, and
empty ones. Linked folders are not followed.
"""

from __future__ import annotations

import os
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelvec.functions.paths import is_video_file
from reelvec.session import ensure_importable, materialize

_LISTED = pa.schema([("path", pa.string()), ("length", pa.int64()),
                     ("modified", pa.timestamp("us", tz="UTC")), ("folder", pa.bool_())])


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it.

    File names may hold characters that a URI would have to escape.
    """
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    host, _, inner = rest.lstrip("/").partition("/")
    system, base = fs.FileSystem.from_uri(f"{scheme}://{host}/")
    return system, f"{base.rstrip('/')}/{inner}"


def _list_folders(batches):
    for batch in batches:
        for folder in batch.column("path").to_pylist():
            system, place = located(folder)
            rows = []
            for entry in system.get_file_info(fs.FileSelector(place)):
                is_folder = entry.type == fs.FileType.Directory
                if is_folder and isinstance(system, fs.LocalFileSystem) and os.path.islink(entry.path):
                    continue
                rows.append({"path": f"{folder.rstrip('/')}/{entry.base_name}", "length": 0 if is_folder else entry.size,
                             "modified": entry.mtime, "folder": is_folder})
            yield pa.RecordBatch.from_pylist(rows, _LISTED)


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``: path, length, modified."""
    ensure_importable(spark)
    folders = spark.createDataFrame([(root.rstrip("/") or "/",)], "path string")
    levels = []
    while True:
        tasks = spark.sparkContext.defaultParallelism * (4 if levels else 1)
        level = materialize(folders.repartition(tasks).mapInArrow(
            _list_folders, "path string, length long, modified timestamp, folder boolean"), "listing")
        levels.append(level.where("NOT folder").drop("folder"))
        folders = level.where("folder").select("path")
        if folders.isEmpty():
            return reduce(DataFrame.unionByName, levels)


def video_files(listing: DataFrame) -> DataFrame:
    """Files whose name ends with a video extension, in any letter case."""
    return listing.where(is_video_file(F.col("path")))

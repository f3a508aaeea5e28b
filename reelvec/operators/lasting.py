"""Collections that many runs and writers append to, each append whole or not at all.

Beside its data files a collection has a log, one small file for each event: the
declared schema, ids handed out, rows appended. An event's file is created only if no
other writer has taken its number, so all writers agree on the order of events. Rows
are written first and count from the moment their event is in the log. What a stopped
run leaves behind is in no event, and no reader sees it.

An append has a name. A writer that doesn't know whether its last append arrived does
it again under the same name, and the second one is ignored.
"""

from __future__ import annotations

import json
import os
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelvec.operators.collection import FieldSpec, collection_schema
from reelvec.sources.files import located

_TASK_IDS = 1 << 33  # that monotonically_increasing_id sets apart for each task


def create_once(spark: SparkSession, uri: str, text: str) -> bool:
    """Create a small file with its whole content, unless there is one; tells whether it did."""
    draft = f"{uri}.{uuid.uuid4().hex}"
    system, path = located(uri)
    if isinstance(system, fs.LocalFileSystem):
        own = located(draft)[1]
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(own, "x", encoding="utf-8") as f:
            f.write(text)
        try:
            os.link(own, path)
            return True
        except FileExistsError:
            return False
        finally:
            os.unlink(own)
    jvm = spark.sparkContext._jvm
    draft, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (draft, uri))
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = store.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    # Never replaces a file on HDFS. A store that does so can't hold a collection with several writers.
    return store.rename(draft, target) or not store.delete(draft, False)


class LastingCollection:
    """A collection in the folder ``root/name``, made with the first append if absent."""

    def __init__(self, spark: SparkSession, root: str, name: str, specs: list[FieldSpec]):
        self.spark, self.folder, self.name = spark, f"{root.rstrip('/')}/{name}", name
        self.schema, self.key = collection_schema(specs), next(s.name for s in specs if s.is_primary)
        self._events: list[dict] = []

    def events(self) -> list[dict]:
        """All events so far, in order."""
        system, log = located(f"{self.folder}/log")
        known = {os.path.basename(f.path) for f in system.get_file_info(fs.FileSelector(log, allow_not_found=True))}
        while self._file(len(self._events)) in known:
            with system.open_input_stream(f"{log}/{self._file(len(self._events))}") as f:
                self._events.append(json.loads(f.read()))
        return self._events

    @staticmethod
    def _file(number: int) -> str:
        return f"{number:012}.json"

    def _add(self, event) -> dict | None:
        """Add what ``event`` makes of all earlier events, unless that is None."""
        while True:
            before = self.events()
            new = event(before)
            if new is None or create_once(self.spark, f"{self.folder}/log/{self._file(len(before))}", json.dumps(new)):
                return new

    def create(self) -> None:
        """Declare the collection if absent. Fails if it exists with other columns."""
        columns = [[f.name, f.dataType.simpleString()] for f in self.schema]
        self._add(lambda before: None if before else {"columns": columns})
        if (found := self.events()[0]["columns"]) != columns:
            raise ValueError(f"collection {self.name!r} has columns {found}, declared are {columns}")

    def largest_id(self) -> int:
        """The largest id in the collection or handed out for it, without reading any row."""
        return max((e["last"] for e in self.events() if e.get("last") is not None), default=0)

    def appended(self, name: str) -> bool:
        return any(e.get("append") == name for e in self.events())

    def append(self, rows: DataFrame, name: str) -> bool:
        """Append rows under ``name``; tells whether they hadn't been appended before.

        Rows without the primary key get new ones, above all that any writer has got.
        ``rows`` should read stored tables only, as they are planned twice.
        """
        self.create()
        if self.appended(name):
            return False
        if self.key not in rows.columns:
            size = max(1, rows.rdd.getNumPartitions()) * _TASK_IDS

            def ids(before: list[dict]) -> dict:
                first = self.largest_id() + 1
                return {"first": first, "last": first + size - 1}

            rows = rows.withColumn(self.key, F.lit(self._add(ids)["first"]) + F.monotonically_increasing_id())
        data = f"{self.folder}/data/{uuid.uuid4().hex}"
        rows.select([F.col(f.name).cast(f.dataType) for f in self.schema]).write.parquet(data)
        first, last, count = self.spark.read.schema(self.schema).parquet(data).agg(
            F.min(self.key), F.max(self.key), F.count("*")).first()
        done = self._add(lambda before: None if any(e.get("append") == name for e in before) else {
            "append": name, "data": data, "rows": count, "first": first, "last": last})
        return done is not None

    def read(self, appends: list[dict] | None = None) -> DataFrame:
        """All rows, or those of some events."""
        appends = [e for e in self.events() if e.get("rows")] if appends is None else appends
        if not appends:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[e["data"] for e in appends])

    def preview(self, n: int = 10) -> DataFrame:
        """The ``n`` rows with the smallest ids, from the appends that can hold them."""
        appends, chosen, held = sorted((e for e in self.events() if e.get("rows")), key=lambda e: e["last"]), [], 0
        for event in appends:
            if held < n:
                chosen, held = [*chosen, event], held + event["rows"]
        bound = max((e["last"] for e in chosen), default=0)
        return self.read([e for e in appends if e["first"] <= bound]).orderBy(self.key).limit(n)

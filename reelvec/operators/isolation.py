"""Work that may end its process, such as native decoders on damaged files.

Each task hands its items to a child process, one after another. If the child dies, the
item it was working on has failed, and a new child goes on with the next. The Spark
worker and the job are never affected.
"""

from __future__ import annotations

import os
import pickle
import subprocess
import sys
import threading
from collections.abc import Callable, Iterable, Iterator
from typing import Any

from pyspark import cloudpickle

_SERVE = "from reelvec.operators.isolation import serve; serve()"


def serve() -> None:
    """The child: takes the work, then items, and sends back the results of each and how it ended."""
    out, source = os.fdopen(os.dup(1), "wb"), sys.stdin.buffer
    os.dup2(2, 1)  # what the work prints must not get between the results
    work = pickle.load(source)
    while True:
        try:
            item = pickle.load(source)
        except EOFError:
            return
        end = None
        try:
            for result in work(item):
                pickle.dump((True, result), out)
                out.flush()
        except Exception as exc:
            end = f"{type(exc).__name__}: {exc}"
        pickle.dump((False, end), out)
        out.flush()


class _Child:
    def __init__(self, work: bytes):
        self.process = subprocess.Popen(
            [sys.executable, "-c", _SERVE], stdin=subprocess.PIPE, stdout=subprocess.PIPE,
            env={**os.environ, "PYTHONPATH": os.pathsep.join(p for p in sys.path if p)})
        self.process.stdin.write(work)

    def results(self, item: Any) -> Iterator[tuple[bool, Any]]:
        pickle.dump(item, self.process.stdin)
        self.process.stdin.flush()
        more = True
        while more:
            more, result = pickle.load(self.process.stdout)
            yield more, result

    def stop(self) -> int:
        self.process.kill()
        for pipe in (self.process.stdin, self.process.stdout):
            try:
                pipe.close()
            except OSError:  # what was still to be sent has no reader
                pass
        return self.process.wait()


def isolated(items: Iterable[Any], work: Callable[[Any], Iterable[Any]], timeout_s: float = 600
             ) -> Iterator[tuple[int, str, Any]]:
    """Results of ``work`` on each item as (item's number, ``result``, value), in order.

    Each item ends with ``ok``, or with ``failed`` and the message of an exception, or with
    ``crashed`` if its process died or took longer than ``timeout_s``. Results that came
    before stay. Only one result is held at a time.
    """
    source, child = cloudpickle.dumps(work), None
    try:
        for number, item in enumerate(items):
            child = child or _Child(source)
            watch = threading.Timer(timeout_s, child.process.kill)
            watch.start()
            try:
                for more, result in child.results(item):
                    if more:
                        yield number, "result", result
                    else:
                        yield number, "ok" if result is None else "failed", result
            except (EOFError, OSError, pickle.UnpicklingError):
                status, child = child.stop(), None
                yield number, "crashed", f"the process ended with status {status}"
            finally:
                watch.cancel()
    finally:
        if child:
            child.stop()

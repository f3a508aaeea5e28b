"""What a Python worker keeps in memory between its tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_KEPT: list[tuple[Hashable, Any, Any]] = []


def kept(kind: Hashable, source: Any, build: Callable[[Any], Any]) -> Any:
    """What ``build`` makes of ``source``, made once for the tasks of this worker.

    A worker keeps one such thing. The next one takes its place, so the memory of a job
    with many stages doesn't add up.
    """
    if not _KEPT or _KEPT[0][0] != kind or not (_KEPT[0][1] is source or _KEPT[0][1] == source):
        release()
        _KEPT.append((kind, source, build(source)))
    return _KEPT[0][2]


def release() -> None:
    """Give back what an earlier stage kept."""
    _KEPT.clear()
    pa.default_memory_pool().release_unused()

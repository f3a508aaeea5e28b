"""Numeric arrays between tasks: packed into rows, or stored in the shared folder and mapped."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs


def packed(*arrays: np.ndarray) -> bytes:
    """Arrays of equal length as one compressed value."""
    batch = pa.record_batch([pa.array(a) for a in arrays], [str(i) for i in range(len(arrays))])
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def unpacked(value: pa.Scalar) -> list[np.ndarray]:
    with pa.ipc.open_stream(value.as_buffer()) as reader:
        return [column.to_numpy() for column in reader.read_next_batch().columns]


def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, with the sum of their counts."""
    keys = np.concatenate([k for k, _ in parts])
    counts = np.concatenate([c for _, c in parts])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def tallied(keys: Iterable[np.ndarray], most: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Counts of all keys, in blocks of distinct ascending keys; about ``most`` are held at once."""
    held, size = [], 0
    for some in keys:
        held.append(np.unique(some, return_counts=True))
        size += len(held[-1][0])
        if size > most:
            held = [summed(held)]
            size = len(held[0][0])
            if size > most // 2:
                yield held.pop()
                size = 0
    if held:
        yield summed(held)


def place(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared path, and the path within it."""
    return fs.FileSystem.from_uri("file://" + uri[5:] if uri.startswith("file:/") and uri[6:7] != "/" else uri)


def new_file(folder: str) -> tuple[str, pa.NativeFile]:
    """A new file of a shared folder, open for writing; a repeated task gets another."""
    system, path = place(folder)
    system.create_dir(path)
    name = f"{uuid.uuid4().hex}.bin"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}")


def stored(folder: str, array: np.ndarray) -> str:
    """Write an array to a new file of a shared folder."""
    uri, out = new_file(folder)
    with out:
        out.write(pa.py_buffer(np.ascontiguousarray(array)))
    return uri


@lru_cache(maxsize=1 << 14)
def mapped(uri: str, kind: str) -> np.ndarray:
    """A stored array, mapped into memory.

    A file on a mounted folder is mapped in place. From another store it is first
    copied to a file without a name, which goes with the process.
    """
    system, path = place(uri)
    if system.get_file_info(path).size == 0:
        return np.zeros(0, kind)
    if isinstance(system, fs.LocalFileSystem):
        return np.asarray(np.memmap(path, kind, "r"))
    with tempfile.TemporaryFile() as copy, system.open_input_stream(path) as source:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.asarray(np.memmap(copy, kind, "r"))


@dataclass(frozen=True)
class Ranges:
    """An array or table in consecutive parts: for each, its first position and its files."""
    first: np.ndarray
    files: list[list[str]]

    def parts(self, at: np.ndarray) -> Iterator[tuple[int, slice]]:
        """The parts that hold ascending positions, each with the slice of ``at`` it holds."""
        cuts = np.append(np.searchsorted(at, self.first), len(at))
        for part in np.flatnonzero(cuts[1:] > cuts[:-1]):
            yield int(part), slice(cuts[part], cuts[part + 1])

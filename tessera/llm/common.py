"""Helpers shared by the corpus operators: per-worker caches, Arrow rows, shared files."""

from __future__ import annotations

import sys
import types
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def worker_cache(name: str) -> dict:
    """A dict that lives as long as the Python worker, so later tasks of the same worker reuse it."""
    return sys.modules.setdefault(f"_tessera_{name}", types.SimpleNamespace(kept={})).kept


def remainder(key: str, divisor: int) -> Column:
    """crc32 of the key written as text, modulo ``divisor``: a repeatable split of the rows."""
    return F.crc32(F.col(key).cast("string")) % divisor


def texts(column: pa.Array) -> list[str]:
    """The strings of an Arrow column, null read as empty."""
    return [x or "" for x in column.to_pylist()]


def small(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in short batches, so that a task holds few texts as Python objects at once."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow schema of columns listed as in SQL; for the driver, tasks get the result."""
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(StructType.fromDDL(columns))


def with_columns_of(rows: DataFrame, key: str, columns: str) -> StructType:
    """The schema of a result that keeps the key column, of whatever type, before new columns listed as in SQL."""
    return StructType([rows.schema[key], *StructType.fromDDL(columns)])


def letters(text: str) -> np.ndarray:
    """Code points of a text as an array."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an integer array; bytes of equal weight lie together, which packs small numbers well."""
    planes = values.reshape(-1, 1).view(np.uint8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    """The array that :func:`pack` got."""
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _file_system(url: str):
    if url.startswith("file:"):
        url = "/" + url[5:].lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(url)


def create_file(folder: str, name: str):
    """Open a new file in a shared folder for writing, creating the folder."""
    system, path = _file_system(folder)
    system.create_dir(path, recursive=True)
    return system.open_output_stream(f"{path}/{name}")


def open_file(url: str):
    """Open a file of a shared folder for reading from start to end."""
    system, path = _file_system(url)
    return system.open_input_stream(path)


_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Keys for pairs of keys, order counting."""
    return mix(left * _MULTIPLY + right)

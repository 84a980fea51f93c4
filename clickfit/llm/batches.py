"""Running NumPy and Arrow kernels over whole texts in bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from clickfit.session import ensure_checkpoint_dir, ship_package, table_path

#: Bytes of text that a kernel gets at once (a longer text comes alone).
SLICE_BYTES = 1 << 20

#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = (9, 10, 11, 12, 13, 32)

Kernel = Callable[[pa.RecordBatch], pa.RecordBatch | dict]


def slices(batch: pa.RecordBatch, column: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows that hold about ``most`` bytes in ``column``."""
    if not batch.num_rows:
        return
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // most
    edges = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *edges], [*edges, batch.num_rows], strict=True):
        yield batch.slice(a, b - a)


def map_batches(df: DataFrame, kernel: Kernel, schema: T.StructType, sliced_by: int = 1, most: int = SLICE_BYTES) -> DataFrame:
    """Apply ``kernel`` to slices of ``df``; it returns the columns of ``schema`` by name.

    A slice has about ``most`` bytes in column number ``sliced_by``.
    """
    ship_package(df.sparkSession)
    target = to_arrow_schema(schema)

    def run(stream):
        for batch in stream:
            for piece in slices(batch, sliced_by, most):
                out = kernel(piece)
                arrays = [x if isinstance(x := out[f.name], pa.Array) else pa.array(x, f.type) for f in target]
                yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, target, strict=True)], schema=target)

    return df.mapInArrow(run, schema)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text of ``docs``, a missing text as an empty one."""
    return docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def id_field(docs: DataFrame, id_col: str = "doc_id") -> T.StructField:
    """The schema entry of the id column, type kept."""
    return T.StructField(id_col, docs.schema[id_col].dataType, True)


def drawn(rows: DataFrame, about: int, *key: str) -> DataFrame:
    """About so many of ``rows``, chosen by a hash of ``key`` and so the same in every run."""
    limit = (about << 32) // max(rows.count(), about)
    return rows.where(F.shiftrightunsigned(F.xxhash64(*key), 32) < limit)


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with its columns named by place, so that added columns can't clash with them."""
    return df.toDF(*(f"c{i}" for i in range(len(df.columns))))


def one_of_each(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with one row for each value of ``key``, the same in every run.

    Only rows that share their key are moved, and they are merged before that, so
    a row may repeat without limit.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    repeated = rows.groupBy(key).count().where("count > 1").select(key).checkpoint()
    if repeated.isEmpty():
        return rows
    whole = F.struct(*rows.columns)
    merged = rows.join(repeated, key, "left_semi").groupBy(key).agg(F.min_by(whole, F.xxhash64(F.to_json(whole))).alias("one"))
    return rows.join(repeated, key, "left_anti").select(*rows.columns).union(merged.select("one.*"))


def documents(spark, base_dir: str) -> DataFrame:
    """The stored table of documents."""
    return spark.read.parquet(table_path(base_dir, "documents"))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets at which each begins (and the end)."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_edges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of words before it.

    A word is a run of bytes other than :data:`SPACES` within one text.
    """
    inside = np.ones(len(data) + 1, bool)
    inside[-1] = False
    table = np.ones(256, bool)
    table[list(SPACES)] = False
    inside[:-1] = table[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | first))
    ends = np.flatnonzero(before & (~inside | first))
    return starts, ends, np.searchsorted(starts, offsets)


_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_POWERS: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(2 * n, 1 << 16)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]`` for every given range.

    They come from one running polynomial sum, so their cost does not
    depend on the lengths of the ranges.
    """
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def byte_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit code for each byte."""
    return _BYTE_CODES[data]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return range_hashes(byte_hashes(data), starts, ends)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every ``n`` consecutive entries of ``hashes``, by starting place."""
    starts = np.arange(max(0, len(hashes) - n + 1))
    return range_hashes(hashes, starts, starts + n)

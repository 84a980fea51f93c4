"""Examples packed into blocks, for jobs that pass over the same rows many times.

A block holds the rows of up to 2^16 stored entries as a few binary columns: the distinct
features and values once, and for each entry its places among them.  A pass then hands
NumPy whole buffers instead of converting arrays row by row, looks a weight up once for
each distinct feature of a block, and can serve several models.  Every entry is kept as it
is stored, repeats and zeros included.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfit.operators.kernels import sigmoid, softplus
from clickfit.operators.model import WeightVector
from clickfit.session import ship_package

#: Stored entries of a block, at most; a row with more has a block of its own.
BLOCK_ENTRIES = 1 << 16

SCHEMA = ("part int, n_rows long, n_entries long, top int, labels binary, sizes binary, features binary, "
          "counts binary, places binary, numbers binary, codes binary")

#: Sums that belong to no feature: the bias, the loss and the number of rows.
BIAS_SUM, LOSS_SUM, ROW_SUM = -1, -2, -3


class Block:
    """The arrays of one block."""

    def __init__(self, columns: dict, at: int):
        def read(name: str, dtype) -> np.ndarray:
            return np.frombuffer(columns[name][at].as_buffer(), dtype)

        self.part = columns["part"][at].as_py()
        self.labels, self.sizes = read("labels", np.float64), read("sizes", np.int64)
        self.features, self.counts = read("features", np.int32), read("counts", np.int64)
        places = columns["places"][at].as_buffer()
        entries = int(self.sizes.sum())
        narrow = len(places) == 2 * entries
        self.places = np.frombuffer(places, np.uint16 if narrow else np.uint32).astype(np.intp)
        self.vals = read("numbers", np.float64)[read("codes", np.uint16 if narrow else np.uint32)]
        self.filled = np.flatnonzero(self.sizes)
        self.starts = (np.cumsum(self.sizes) - self.sizes)[self.filled]

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sums of one term for each entry over the entries of each row."""
        out = np.zeros(self.sizes.size)
        if self.filled.size:
            out[self.filled] = np.add.reduceat(terms, self.starts)
        return out

    def feature_sums(self, terms: np.ndarray) -> np.ndarray:
        """The same over the entries of each of the block's features."""
        return np.bincount(self.places, weights=terms, minlength=self.features.size)

    def margins(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Margins of the rows; ``weights`` belong to the block's features."""
        return bias + self.row_sums(weights[self.places] * self.vals)

    def losses(self, margins: np.ndarray) -> float:
        return float(softplus(np.where(self.labels == 0, margins, -margins)).sum())


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """The blocks of a partition."""
    for batch in batches:
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        for at in range(batch.num_rows):
            yield Block(columns, at)


def _pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("part", pa.int32()), ("n_rows", pa.int64()), ("n_entries", pa.int64()), ("top", pa.int32()), *(
        (name, pa.binary()) for name in ("labels", "sizes", "features", "counts", "places", "numbers", "codes"))])
    for batch in batches:
        for part in pc.unique(batch.column("part")).to_pylist():
            rows = batch.filter(pc.equal(batch.column("part"), part))
            sizes = pc.list_value_length(rows.column("indices")).to_numpy(zero_copy_only=False).astype(np.int64)
            labels = rows.column("label").to_numpy(zero_copy_only=False).astype(np.float64)
            idx = pc.list_flatten(rows.column("indices")).to_numpy(zero_copy_only=False)
            vals = pc.list_flatten(rows.column("vals")).to_numpy(zero_copy_only=False).astype(np.float64)
            ends = np.cumsum(sizes)
            first = 0
            while first < sizes.size:
                begin = int(ends[first] - sizes[first])
                stop = max(first + 1, int(np.searchsorted(ends, begin + BLOCK_ENTRIES, "right")))
                end = int(ends[stop - 1])
                features, places, counts = np.unique(idx[begin:end], return_inverse=True, return_counts=True)
                numbers, codes = np.unique(vals[begin:end], return_inverse=True)
                small = np.uint16 if end - begin <= 1 << 16 else np.uint32
                arrays = (labels[first:stop], sizes[first:stop], features.astype(np.int32), counts.astype(np.int64),
                          places.astype(small), numbers, codes.astype(small))
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (
                    part, stop - first, end - begin, int(features[-1]) if features.size else None, *(a.tobytes() for a in arrays)), strict=True))], schema)
                first = stop


def pack(examples: DataFrame, part=None) -> DataFrame:
    """The blocks of ``examples`` (``label, indices, vals``); all rows of a block have the same ``part``."""
    ship_package(examples.sparkSession)
    part = (F.lit(0) if part is None else part).cast("int").alias("part")
    return examples.select("label", "indices", "vals", part).mapInArrow(_pack_partition, SCHEMA)


@contextmanager
def packed(examples: DataFrame, part=None) -> Iterator[DataFrame]:
    """The blocks of ``examples``, spread evenly over the task slots and cached for the ``with`` block."""
    tasks = max(2 * examples.sparkSession.sparkContext.defaultParallelism, examples.rdd.getNumPartitions())
    blocks = pack(examples, part).repartition(tasks).persist()
    try:
        yield blocks
    finally:
        blocks.unpersist()


def is_packed(table: DataFrame) -> bool:
    return "places" in table.columns


def shape(blocks: DataFrame) -> tuple[int, int | None, int]:
    """Rows, largest feature and stored entries."""
    n, top, entries = blocks.agg(F.sum("n_rows"), F.max("top"), F.sum("n_entries")).first()
    return int(n or 0), top, int(entries or 0)


def feature_counts(blocks: DataFrame) -> DataFrame:
    """``(feature, count)``: the stored entries of each feature."""
    def count(batches):
        for block in unpack(batches):
            yield pa.RecordBatch.from_arrays([pa.array(block.features), pa.array(block.counts)], names=["feature", "count"])

    return blocks.mapInArrow(count, "feature int, count long").groupBy("feature").agg(F.sum("count").alias("count"))


def feature_sums(blocks: DataFrame, features: np.ndarray, columns: int, kernel, shared) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Sums over all blocks: an array (``columns``, features), and those that belong to no feature.

    ``kernel(block, at, sums, rest, shared)`` adds a block's terms to the partition's
    ``sums[:, at]`` (``at``: the places of the block's features in the sorted
    ``features``) and to the arrays ``rest[BIAS_SUM]``, ``rest[LOSS_SUM]`` and
    ``rest[ROW_SUM]``.  ``shared`` is broadcast.
    """
    spark = blocks.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast((features, shared))

    def run(batches):
        features, shared = sent.value
        sums, seen = np.zeros((columns, features.size)), np.zeros(features.size, bool)
        rest = {key: np.zeros(columns) for key in (BIAS_SUM, LOSS_SUM, ROW_SUM)}
        for block in unpack(batches):
            at = np.searchsorted(features, block.features)
            seen[at] = True
            kernel(block, at, sums, rest, shared)
        found = np.flatnonzero(seen)
        place = pa.array(np.concatenate([found, list(rest)]).astype(np.int32))
        values = [pa.array(np.append(sums[i, found], [rest[key][i] for key in rest])) for i in range(columns)]
        yield pa.RecordBatch.from_arrays([place, *values], names=["place", *(f"v{i}" for i in range(columns))])

    try:
        parts = blocks.mapInArrow(run, "place int, " + ", ".join(f"v{i} double" for i in range(columns)))
        table = parts.groupBy("place").agg(*(F.sum(f"v{i}").alias(f"v{i}") for i in range(columns))).toArrow()
    finally:
        sent.destroy()
    place = table["place"].to_numpy()
    values = np.stack([table[f"v{i}"].to_numpy() for i in range(columns)])
    sums = np.zeros((columns, features.size))
    sums[:, place[place >= 0]] = values[:, place >= 0]
    return sums, {key: values[:, place == key].sum(axis=1) for key in (BIAS_SUM, LOSS_SUM, ROW_SUM)}


def _add_gradients(block: Block, at: np.ndarray, sums: np.ndarray, rest: dict, shared) -> None:
    for i, (weights, bias, l2, left_out) in enumerate(shared):
        if block.part == left_out:
            continue
        w = weights[at]
        z = block.margins(w, bias)
        r = sigmoid(z) - block.labels
        sums[i, at] += block.feature_sums(np.repeat(r, block.sizes) * block.vals) + l2 * block.counts * w
        rest[BIAS_SUM][i] += r.sum()
        rest[LOSS_SUM][i] += block.losses(z)
        rest[ROW_SUM][i] += r.size


def gradients(blocks: DataFrame, features: np.ndarray, models: Sequence[tuple]) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Gradient sums, loss and rows of several models in one pass (see :func:`feature_sums`).

    A model is ``(weights over features, bias, l2, part)``: ``l2`` is the penalty for each
    stored entry, and the blocks of ``part`` are left out for it.
    """
    return feature_sums(blocks, features, len(models), _add_gradients, list(models))


def loss_partition(batches: Iterator[pa.RecordBatch], models: list[WeightVector], parts: list[int] | None) -> Iterator[pa.RecordBatch]:
    """Each model's loss sum and row count, over the blocks of its part if ``parts`` are given."""
    total, rows = np.zeros(len(models)), np.zeros(len(models), np.int64)
    for block in unpack(batches):
        for i, model in enumerate(models):
            if parts is None or parts[i] == block.part:
                total[i] += block.losses(block.margins(model.lookup(block.features), model.bias))
                rows[i] += block.labels.size
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(models), dtype=np.int32)), pa.array(total), pa.array(rows)],
                                     names=["model", "loss_sum", "rows"])

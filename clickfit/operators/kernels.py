"""Per-partition NumPy kernels run by ``mapInArrow``.

Each kernel receives Arrow batches of examples (``label``, ``indices``,
``vals`` and optional ``draws``) and a broadcast :class:`WeightVector`.
Stored entries are flattened once per batch; margins are summed back to
their rows with ``bincount``, so no row is ever densified and no data
leaves its partition except one partial sum per feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickfit.operators.model import BIAS, WeightVector

# Extra rows a gradient partial carries next to the per-feature sums.
ROWS_KEY = -2   # value = sum of the loss under the weights, entries = rows (draws)


def _flat(batch: pa.RecordBatch):
    idx_arr = batch.column("indices")
    val_arr = batch.column("vals")
    parent = pc.list_parent_indices(idx_arr).to_numpy(zero_copy_only=False)
    idx = pc.list_flatten(idx_arr).to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
    vals = pc.list_flatten(val_arr).to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return parent, idx, vals


def sigmoid(z: np.ndarray) -> np.ndarray:
    out = np.empty_like(z)
    pos = z >= 0
    out[pos] = 1.0 / (1.0 + np.exp(-z[pos]))
    ez = np.exp(z[~pos])
    out[~pos] = ez / (1.0 + ez)
    return out


def softplus(s: np.ndarray) -> np.ndarray:
    return np.maximum(s, 0.0) + np.log1p(np.exp(-np.abs(s)))


def margins(batch: pa.RecordBatch, wv: WeightVector):
    """Margins ``z = b + sum x*w`` of a batch, plus the flattened entries."""
    parent, idx, vals = _flat(batch)
    w_e = wv.lookup(idx)
    z = wv.bias + np.bincount(parent, weights=vals * w_e, minlength=batch.num_rows)
    return z, parent, idx, vals, w_e


def score_partition(batches: Iterator[pa.RecordBatch], wv: WeightVector,
                    keep: list[str], entry_weights: bool = False) -> Iterator[pa.RecordBatch]:
    """Pass ``keep`` columns through and add ``margin``, and ``weights`` (one for each entry) if asked for."""
    names = keep + ["margin"] + (["weights"] if entry_weights else [])
    for batch in batches:
        z, parent, _, _, w_e = margins(batch, wv)
        cols = [batch.column(c) for c in keep] + [pa.array(z, type=pa.float64())]
        if entry_weights:
            ends = np.searchsorted(parent, np.arange(batch.num_rows + 1)).astype(np.int32)
            cols.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(w_e)))
        yield pa.RecordBatch.from_arrays(cols, names=names)


# Partial sums held apart, beyond twice the distinct features, before they are merged.
FOLD_AT = 1 << 18


class _FeatureSums:
    """Sums and entry counts per feature, dense when the range is small.

    Otherwise each batch adds a sparse part, and parts are merged as they pile
    up, so that memory follows the distinct features and not the rows.
    """

    def __init__(self, dense_size: int | None):
        self.dense_size = dense_size
        if dense_size is not None:
            self.sums = np.zeros(dense_size, dtype=np.float64)
            self.counts = np.zeros(dense_size, dtype=np.int64)
        else:
            self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            self.held = self.merged = 0

    def add(self, idx: np.ndarray, terms: np.ndarray, weights: np.ndarray | None = None):
        if idx.size == 0:
            return
        cnt_w = None if weights is None else weights
        if self.dense_size is not None and int(idx.max()) < self.dense_size:
            self.sums += np.bincount(idx, weights=terms, minlength=self.dense_size)
            self.counts += np.bincount(idx, weights=cnt_w, minlength=self.dense_size).astype(np.int64)
            return
        if self.dense_size is not None:
            self._to_sparse()
        uniq, inv = np.unique(idx, return_inverse=True)
        self.parts.append((
            uniq,
            np.bincount(inv, weights=terms, minlength=uniq.size),
            np.bincount(inv, weights=cnt_w, minlength=uniq.size).astype(np.int64),
        ))
        self.held += uniq.size
        if self.held > 2 * self.merged + FOLD_AT:
            self.parts = [self.result()]
            self.held = self.merged = self.parts[0][0].size

    def _to_sparse(self):
        nz = np.flatnonzero(self.counts)
        self.parts = [(nz.astype(np.int64), self.sums[nz], self.counts[nz])]
        self.held = self.merged = nz.size
        self.dense_size = None
        del self.sums, self.counts

    def result(self):
        if self.dense_size is not None:
            nz = np.flatnonzero(self.counts)
            return nz.astype(np.int64), self.sums[nz], self.counts[nz]
        if not self.parts:
            return (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
        idx = np.concatenate([p[0] for p in self.parts])
        uniq, inv = np.unique(idx, return_inverse=True)
        sums = np.bincount(inv, weights=np.concatenate([p[1] for p in self.parts]), minlength=uniq.size)
        counts = np.bincount(inv, weights=np.concatenate([p[2] for p in self.parts]), minlength=uniq.size)
        return uniq, sums, counts.astype(np.int64)


def gradient_partition(batches: Iterator[pa.RecordBatch], wv: WeightVector, l2: float,
                       per_entry_penalty: bool, dense_size: int | None,
                       with_loss: bool = False) -> Iterator[pa.RecordBatch]:
    """One partial gradient per partition.

    Per stored entry the term is ``k*(r*x + l2*w)`` with the per-entry
    penalty, or ``k*r*x`` without it (the per-feature penalty is then
    added once by the caller).  ``k`` is the ``draws`` column when
    present, else 1; ``r = p - y``.  Emits one row per feature present,
    the bias at ``feature = -1`` and, at ``feature = -2``, the loss sum
    (when asked) and the number of rows counted with their draws.
    ``entries`` counts stored entries (times draws) per feature.
    """
    sums = _FeatureSums(dense_size)
    bias_sum = 0.0
    loss_sum = 0.0
    rows = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        z, parent, idx, vals, w_e = margins(batch, wv)
        y = batch.column("label").to_numpy(zero_copy_only=False).astype(np.float64)
        r = sigmoid(z) - y
        if "draws" in batch.schema.names:
            k = batch.column("draws").to_numpy(zero_copy_only=False).astype(np.float64)
        else:
            k = None
        r_row = r if k is None else r * k
        terms = r_row[parent] * vals
        if per_entry_penalty and l2 != 0.0:
            pen = l2 * w_e
            terms = terms + (pen if k is None else pen * k[parent])
        sums.add(idx, terms, None if k is None else k[parent])
        bias_sum += float(r_row.sum())
        rows += int(batch.num_rows if k is None else k.sum())
        if with_loss:
            s = np.where(y == 0, z, -z)
            loss_sum += float(softplus(s).sum())
    feats, vals_out, counts = sums.result()
    feature = np.concatenate([feats, [BIAS, ROWS_KEY]]).astype(np.int32)
    value = np.concatenate([vals_out, [bias_sum, loss_sum]])
    entries = np.concatenate([counts, [rows, rows]]).astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(feature), pa.array(value, type=pa.float64()), pa.array(entries)],
        names=["feature", "value", "entries"],
    )


def loss_partition(batches: Iterator[pa.RecordBatch], models: list[WeightVector]) -> Iterator[pa.RecordBatch]:
    """Each model's sum of the log loss over a partition, and the partition's row count."""
    total = np.zeros(len(models))
    rows = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        parent, idx, vals = _flat(batch)
        y = batch.column("label").to_numpy(zero_copy_only=False).astype(np.float64)
        for i, wv in enumerate(models):
            z = wv.bias + np.bincount(parent, weights=vals * wv.lookup(idx), minlength=batch.num_rows)
            total[i] += float(softplus(np.where(y == 0, z, -z)).sum())
        rows += batch.num_rows
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(len(models), dtype=np.int32)), pa.array(total),
         pa.array(np.full(len(models), rows, dtype=np.int64))],
        names=["model", "loss_sum", "rows"],
    )


def score_models_partition(batches: Iterator[pa.RecordBatch], models: dict[int, WeightVector],
                           keep: list[str]) -> Iterator[pa.RecordBatch]:
    """The ``keep`` columns and ``margin`` of every row under every model, with its ``run_id``."""
    for batch in batches:
        parent, idx, vals = _flat(batch)
        kept = [batch.column(c) for c in keep]
        for run_id, wv in models.items():
            z = wv.bias + np.bincount(parent, weights=vals * wv.lookup(idx), minlength=batch.num_rows)
            run = pa.array(np.full(batch.num_rows, run_id, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([run, *kept, pa.array(z)], names=["run_id", *keep, "margin"])


def _click_variance(z: np.ndarray) -> np.ndarray:
    """``p * (1 - p)`` of each row, the curvature of its loss in the margin."""
    p = sigmoid(z)
    return p * (1 - p)


# Pairs of stored entries that are multiplied at once.
PAIRS_AT_ONCE = 1 << 20


def curvature_blocks_partition(batches: Iterator[pa.RecordBatch], wv: WeightVector,
                               common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The partition's share of the Hessian's diagonal, and of its block for ``common`` features and the bias.

    Rows are (``feature``, ``other``, ``value``); on the diagonal both are equal, and the
    bias is -1.
    """
    k, diagonal = len(common) + 1, _FeatureSums(None)
    block = np.zeros(k * k)
    for batch in batches:
        if not batch.num_rows:
            continue
        z, parent, idx, vals, _ = margins(batch, wv)
        s = _click_variance(z)
        # Repeated indices add up within a row, and only then are squared.
        code, inverse = np.unique(parent * (np.int64(1) << 31) + idx, return_inverse=True)
        x = np.bincount(inverse, weights=vals, minlength=code.size)
        parent, idx = code >> 31, code & ((1 << 31) - 1)
        diagonal.add(idx, s[parent] * x * x)
        at = np.searchsorted(common, idx)
        held = np.flatnonzero((at < k - 1) & (common[np.minimum(at, k - 2)] == idx)) if k > 1 else np.zeros(0, np.int64)
        row = np.concatenate([parent[held], np.arange(batch.num_rows)])
        order = np.argsort(row, kind="stable")
        row, place = row[order], np.concatenate([at[held], np.full(batch.num_rows, k - 1)])[order]
        x = np.concatenate([x[held], np.ones(batch.num_rows)])[order]
        first = np.searchsorted(row, np.arange(batch.num_rows + 1))
        partners = np.diff(first)[row]
        ends = np.cumsum(partners)
        start = 0
        while start < len(row):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PAIRS_AT_ONCE, "right")))
            n = partners[start:stop]
            left = np.repeat(np.arange(start, stop), n)
            right = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[row[left]]
            block += np.bincount(place[left] * k + place[right], weights=s[row[left]] * x[left] * x[right], minlength=k * k)
            start = stop
    features, values, _ = diagonal.result()
    names = np.append(common, BIAS)
    filled = np.flatnonzero(block)
    filled = filled[(filled // k != filled % k) | (filled == k * k - 1)]  # the diagonal is there already, but for the bias
    yield pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([features, names[filled // k]]).astype(np.int32)),
        pa.array(np.concatenate([features, names[filled % k]]).astype(np.int32)),
        pa.array(np.concatenate([values, block[filled]])),
    ], names=["feature", "other", "value"])

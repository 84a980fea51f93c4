"""Removing passages that occur more than once in a corpus, whatever their place.

A window is a run of so many symbols (words or bytes) of one document.  Every
window is filed under its anchor, the least hash among the short runs of symbols
inside it, so equal windows always meet.  Neighbouring windows mostly share their
anchor and travel together as one piece of text.

1. Anchors are counted over the corpus; only those that occur twice or more matter.
2. The pieces of such anchors are cut from the texts.  Equal pieces are merged, with
   their number and the earliest place, and sorted into shards by anchor.
3. Within a shard an index of the pieces whose anchors have several tells which windows stay.
4. Each document loses the windows of shared anchors that were not told to stay.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickfit.llm.batches import gram_hashes, id_and_text, map_batches
from clickfit.session import ensure_checkpoint_dir, ship_package

#: Bits of a gram's hash that give way to its place while the least is sought.
PLACE_BITS = np.uint64((1 << 20) - 1)

#: Bytes of pieces that a shard's index holds, about; the pieces of one anchor stay together.
SHARD_BYTES = 1 << 19


@dataclass
class Symbols:
    """The symbols of some texts in a row."""

    hashes: np.ndarray  # one for each symbol
    edges: np.ndarray  # number of the first symbol of each text, and the total
    data: np.ndarray  # bytes
    starts: np.ndarray  # first byte of each symbol
    ends: np.ndarray


class Rule(ABC):
    """What a symbol is, how long a window, and which windows stay."""

    window: int
    gram: int

    @abstractmethod
    def symbols(self, texts: pa.Array) -> Symbols: ...

    @abstractmethod
    def windows(self, piece: bytes) -> int:
        """Number of windows in a piece."""

    @abstractmethod
    def alone(self, count: int) -> bool:
        """Whether the windows of a piece stay if no other piece has its anchor; it occurs ``count`` times."""

    @abstractmethod
    def staying(self, pieces: list[bytes], counts: np.ndarray, documents: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
        """For each distinct piece, which windows stay at the piece's earliest place.

        ``counts`` tells how often a piece occurs, ``documents`` (in order) and
        ``places`` where it occurs first.
        """


@dataclass
class Runs:
    """Neighbouring windows with one anchor: text, first window (symbol number in the slice) and count."""

    owner: np.ndarray
    first: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` consecutive values, from minima over powers of two."""
    span, low = 1, values
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    return np.minimum(low[: len(low) - rest], low[rest:])


def least_places(grams: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive hashes the first place that holds the least one.

    Places share 64 bits with the hashes and so start again after 2^20.  The few
    windows that hold such a point are judged by places that start again elsewhere.
    """
    count = np.arange(len(grams), dtype=np.uint64)

    def places(shift: int) -> np.ndarray:
        shift = np.uint64(shift)
        low = sliding_least((grams & ~PLACE_BITS) | ((count + shift) & PLACE_BITS), width)
        first = count[: len(low)]
        return (first + ((low - first - shift) & PLACE_BITS)).astype(np.int64)

    found = places(0)
    if len(grams) > PLACE_BITS:
        parted = np.flatnonzero((count[: len(found)] & PLACE_BITS) + np.uint64(width - 1) > PLACE_BITS)
        found[parted] = places(1 << 19)[parted]
    return found


def anchored_runs(s: Symbols, window: int, gram: int) -> Runs:
    """All windows of the texts, in runs of neighbours with the same anchor.

    Anchors are told apart by place too: a text that repeats itself from one window
    to the next has as many runs.
    """
    sizes = np.maximum(np.diff(s.edges) - window + 1, 0)
    total = int(sizes.sum())
    if not total:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(total) + np.repeat(s.edges[:-1] - (np.cumsum(sizes) - sizes), sizes)
    grams = gram_hashes(s.hashes, gram)
    chosen = least_places(grams, window - gram + 1)[at]
    new = np.ones(total, bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])
    begin = np.flatnonzero(new)
    return Runs(owner[begin], at[begin], np.diff(np.append(begin, total)), grams[chosen[begin]].view(np.int64))


def _among(runs: Runs, anchors: pa.Array) -> np.ndarray:
    """Which runs have an anchor that is listed for their own text."""
    listed = np.asarray(anchors.flatten())
    owner = np.repeat(np.arange(len(anchors)), np.diff(np.asarray(anchors.offsets)))
    salt = lambda a, o: a ^ (o * np.int64(0x9E3779B97F4A7C1))
    return np.isin(salt(runs.anchor, runs.owner), salt(listed, owner))


KEYS = ("id", "version")


def cut_repeats(docs: DataFrame, rule: Rule, id_col: str, text_col: str) -> DataFrame:
    """Each document's id, number of symbols, removed symbols, removed runs and the bytes of what is left.

    Columns: the id, ``n_symbols``, ``n_removed``, ``n_spans`` and ``kept``, an
    array of the remaining stretches of text.  A document is a row; rows that agree
    in id and text are one document, and rows with one id but different texts
    follow each other in a fixed order.  Rows without an id come first.
    """
    ship_package(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)
    texts = id_and_text(docs, id_col, text_col).toDF("id", "text").withColumn("version", F.hash("text")).select(*KEYS, "text")
    keys = [texts.schema["id"], T.StructField("version", T.IntegerType())]
    long = lambda name: T.StructField(name, T.LongType())

    def anchors(batch: pa.RecordBatch) -> dict:
        runs = anchored_runs(rule.symbols(batch.column(2)), rule.window, rule.gram)
        owner = pa.array(runs.owner)
        return {"id": batch.column(0).take(owner), "version": batch.column(1).take(owner), "anchor": runs.anchor}

    found = map_batches(texts, anchors, T.StructType([*keys, long("anchor")]), sliced_by=2)
    shared = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    listed = found.join(shared, "anchor").groupBy(*KEYS).agg(F.collect_set("anchor").alias("anchors")).checkpoint()
    same = lambda a, b: a["id"].eqNullSafe(b["id"]) & (a["version"] == b["version"])

    def pieces(batch: pa.RecordBatch) -> dict:
        s = rule.symbols(batch.column(2))
        runs = anchored_runs(s, rule.window, rule.gram)
        mine = np.flatnonzero(_among(runs, batch.column(3)))
        owner, first = runs.owner[mine], runs.first[mine]
        raw, a, b = s.data.tobytes(), s.starts[first].tolist(), s.ends[first + runs.count[mine] + rule.window - 2].tolist()
        take = pa.array(owner)
        return {
            "id": batch.column(0).take(take),
            "version": batch.column(1).take(take),
            "anchor": runs.anchor[mine],
            "place": first - s.edges[owner],
            "piece": [raw[x:y] for x, y in zip(a, b, strict=True)],
        }

    known = texts.join(listed, same(texts, listed)).select(texts["id"], texts["version"], "text", "anchors")
    cut = map_batches(known, pieces, T.StructType([*keys, long("anchor"), long("place"), T.StructField("piece", T.BinaryType())]), sliced_by=2)
    merged = cut.groupBy("anchor", "piece").agg(F.count("*").alias("n"), F.min(F.struct(*KEYS, "place")).alias("head"))
    shards = merged.select("anchor", "piece", "n", "head.*").repartition("anchor").sortWithinPartitions("anchor")

    def judge(stream):
        for rows in _shards(stream):
            yield _stays(rows, rule)

    stay_schema = T.StructType([*keys, long("first"), long("count")])
    stays = shards.mapInArrow(judge, stay_schema).groupBy(*KEYS).agg(F.collect_list(F.struct("first", "count")).alias("stays"))
    told = listed.join(stays, same(listed, stays), "left").select(listed["id"], listed["version"], "anchors", "stays")

    def remove(batch: pa.RecordBatch) -> dict:
        s = rule.symbols(batch.column(2))
        runs = anchored_runs(s, rule.window, rule.gram)
        runs_of = np.flatnonzero(_among(runs, batch.column(3).fill_null([])))
        change = np.zeros(len(s.hashes) + 1, np.int64)
        np.add.at(change, runs.first[runs_of], 1)
        np.add.at(change, runs.first[runs_of] + runs.count[runs_of], -1)
        kept = batch.column(4).fill_null([])
        owner, flat = np.repeat(np.arange(len(kept)), np.diff(np.asarray(kept.offsets))), kept.flatten()
        first = np.asarray(flat.field(0), np.int64) + s.edges[owner]
        np.add.at(change, first, -1)
        np.add.at(change, first + np.asarray(flat.field(1), np.int64), 1)
        windows = np.flatnonzero(np.cumsum(change)[:-1] > 0)
        cover = np.bincount(windows, minlength=len(s.hashes) + 1) - np.bincount(windows + rule.window, minlength=len(s.hashes) + 1)
        gone = np.cumsum(cover)[:-1] > 0
        return {"id": batch.column(0)} | _remains(s, gone)

    out = T.StructType([keys[0], long("n_symbols"), long("n_removed"), long("n_spans"), T.StructField("kept", T.ArrayType(T.BinaryType()))])
    final = texts.join(told, same(texts, told), "left").select(texts["id"], texts["version"], "text", "anchors", "stays")
    return map_batches(final, remove, out, sliced_by=2).withColumnRenamed("id", id_col)


def _remains(s: Symbols, gone: np.ndarray) -> dict:
    """Counts and remaining stretches of each text; a stretch ends where removed symbols or the text begin."""
    n = len(gone)
    first = np.zeros(n + 1, bool)
    first[s.edges] = True
    before = np.concatenate([[False], gone[:-1]])
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[s.edges])
    left = ~gone
    begin = np.flatnonzero(left & (first[:-1] | before))
    end = np.flatnonzero(left & (first[1:] | np.append(gone[1:], True)))
    raw = s.data.tobytes()
    stretches = [raw[a:b] for a, b in zip(s.starts[begin].tolist(), s.ends[end].tolist(), strict=True)]
    ends = np.searchsorted(begin, s.edges).astype(np.int32)
    return {
        "n_symbols": np.diff(s.edges),
        "n_removed": total(gone),
        "n_spans": total(gone & (first[:-1] | ~before)),
        "kept": pa.ListArray.from_arrays(pa.array(ends), pa.array(stretches, pa.binary())),
    }


def _shards(stream):
    """Runs of rows sorted by anchor, of about :data:`SHARD_BYTES`, that never part an anchor's rows."""
    held, size = [], 0
    for batch in stream:
        anchor = batch.column(0).to_numpy()
        edges = np.append(np.flatnonzero(np.diff(anchor)) + 1, len(anchor))
        sizes = np.cumsum([len(x) for x in batch.column(1).to_pylist()])
        at = 0
        if held and len(anchor) and held[-1].column(0)[-1].as_py() != anchor[0] and size >= SHARD_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
        for edge in edges:
            if size + sizes[edge - 1] - (sizes[at - 1] if at else 0) >= SHARD_BYTES and edge < len(anchor):
                yield pa.Table.from_batches([*held, batch.slice(at, edge - at)])
                held, size, at = [], 0, int(edge)
        if at < len(anchor):
            held.append(batch.slice(at))
            size += int(sizes[-1] - (sizes[at - 1] if at else 0))
    if held:
        yield pa.Table.from_batches(held)


def _stays(rows: pa.Table, rule: Rule) -> pa.RecordBatch:
    """The windows that stay, as runs (``first``, ``count``) of a document."""
    rows = rows.combine_chunks()
    order = pc.sort_indices(rows, [("id", "ascending"), ("version", "ascending")], null_placement="at_start")
    rows = rows.take(order).combine_chunks()
    ids, version = rows["id"].combine_chunks(), rows["version"].to_numpy()
    code = np.asarray(ids.dictionary_encode().indices.fill_null(-1))
    documents = np.concatenate([[0], np.cumsum((code[1:] != code[:-1]) | (version[1:] != version[:-1]))])
    places = rows["place"].to_numpy()
    pieces, counts, anchor = rows["piece"].to_pylist(), rows["n"].to_numpy(), rows["anchor"].to_numpy()
    _, code, size = np.unique(anchor, return_inverse=True, return_counts=True)
    flags = [None if rivals > 1 else np.full(rule.windows(p), rule.alone(n)) for p, n, rivals in zip(pieces, counts, size[code], strict=True)]
    rest = np.flatnonzero(size[code] > 1)  # only these need an index
    if len(rest):
        for i, own in zip(rest, rule.staying([pieces[i] for i in rest], counts[rest], documents[rest], places[rest]), strict=True):
            flags[i] = own
    sizes = np.array([len(f) for f in flags])
    flat = np.concatenate([np.append(f, False) for f in flags]).astype(np.int8)
    change = np.diff(np.concatenate([[0], flat]))
    first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    begin = np.cumsum(sizes + 1) - sizes - 1
    owner = np.searchsorted(begin, first, "right") - 1
    take = pa.array(owner)
    return pa.RecordBatch.from_arrays(
        [ids.take(take), pa.array(version[owner]), pa.array(places[owner] + first - begin[owner]), pa.array(last - first)], names=["id", "version", "first", "count"]
    )

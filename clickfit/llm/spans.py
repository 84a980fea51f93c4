"""Passages found in texts, as kind, start and end in code points (end exclusive)."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickfit.llm.batches import id_and_text, id_field, map_batches, numbered, text_bytes, word_edges

#: ``base`` tells spans that a fixed pattern found from those that a model added.
SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
    T.StructField("base", T.BooleanType()),
]))

Span = tuple[str, int, int, bool]

#: Makes the function that finds the spans of every text of a list; called once in each worker.
Finder = Callable[[list[str]], list[list[Span]]]


def texts_with(texts: pa.Array, codes: Iterable[int], long_word: int = 0) -> np.ndarray:
    """Places of the texts that hold any of the byte ``codes``, or a word of ``long_word`` bytes."""
    data, offsets = text_bytes(texts)
    table = np.zeros(256, bool)
    table[list(codes)] = True
    found = np.flatnonzero(table[data])
    if long_word:
        starts, ends, _ = word_edges(data, offsets)
        found = np.concatenate([found, starts[ends - starts >= long_word]])
    return np.unique(np.searchsorted(offsets, found, "right") - 1)


def touches(spans: list[Span]) -> Callable[[int, int], bool]:
    """A test whether a passage from start to end overlaps any of ``spans``."""
    ordered = sorted((s[1], s[2]) for s in spans)
    starts = [a for a, _ in ordered]
    reach = list(accumulate((b for _, b in ordered), max))

    def test(start: int, end: int) -> bool:
        i = bisect_left(starts, end)
        return i > 0 and reach[i - 1] > start

    return test


def find_spans(docs: DataFrame, finder: Finder, codes: bytes, long_word: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``spans`` for every row.

    Only texts with one of the bytes ``codes`` or with a word of ``long_word``
    bytes are searched; the caller knows that no other can hold a span.
    """

    def kernel(batch: pa.RecordBatch) -> dict:
        spans: list[list] = [[] for _ in range(len(batch))]
        places = texts_with(batch.column(1), codes, long_word)
        for i, found in zip(places, finder(batch.column(1).take(pa.array(places)).to_pylist()), strict=True):
            spans[i] = [dict(zip(("kind", "start", "end", "base"), s, strict=True)) for s in found]
        return {id_col: batch.column(0), "spans": spans}

    schema = T.StructType([id_field(docs, id_col), T.StructField("spans", SPANS)])
    return map_batches(id_and_text(docs, id_col, text_col), kernel, schema)


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_spans(docs: DataFrame, finder: Finder, codes: bytes, text_col: str = "text") -> DataFrame:
    """``docs``, all rows and columns kept, with the spans in its texts replaced by their kinds."""
    rows, place = numbered(docs), docs.columns.index(text_col)

    def kernel(batch: pa.RecordBatch) -> dict:
        texts = batch.column(place).to_pylist()
        places = texts_with(batch.column(place).fill_null(""), codes)
        for i, found in zip(places, finder([texts[i] for i in places]), strict=True):
            texts[i] = masked(texts[i], found)
        return dict(zip(batch.schema.names, batch.columns, strict=True)) | {f"c{place}": texts}

    return map_batches(rows, kernel, rows.schema, sliced_by=place).toDF(*docs.columns)


def span_digests(found: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Number of base spans of each kind, a digest of them, and all spans as one string."""
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in kinds), F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))

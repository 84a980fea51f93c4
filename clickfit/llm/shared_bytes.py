"""Removing byte strings that a corpus had before.

The pieces of text that may repeat are joined in shards and sorted into a suffix
array.  Its Burrows-Wheeler transform gives the common prefixes of neighbouring
suffixes in increasing length: intervals of suffixes that start alike are extended
by one byte to the left, breadth first, and the border of a new interval has the
length reached.  The search stops at the window's length; suffixes without a border
between them then begin with the same window, and only the earliest stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfit.llm.batches import byte_hashes, documents, text_bytes
from clickfit.llm.passages import Rule, Symbols, cut_repeats


def suffix_array(text: np.ndarray, longest: int) -> np.ndarray:
    """Starts of all suffixes in order.

    ``text`` holds small numbers; each 0 ends a piece and differs from every other,
    the first being least.  No piece has more than ``longest`` symbols.  Ranks by
    the first symbols are combined three at a time.
    """
    n, stops = len(text), np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(stops)
    rank[stops] = np.arange(len(stops))
    known, bits = 1, np.int64(max(n, int(rank.max()) + 1, 2)).item().bit_length()
    while True:
        ahead = lambda d: np.concatenate([rank[d:], np.zeros(min(d, n), np.int64)])
        key = (rank << bits | ahead(known)) if 3 * bits > 63 else (rank << 2 * bits | ahead(known) << bits | ahead(2 * known))
        known *= 2 if 3 * bits > 63 else 3
        order = np.argsort(key)
        key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        if known > longest:
            return order


def unlike_neighbours(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in order, whether it shares fewer than ``length`` symbols with the one before."""
    n = len(text)
    before = text[order - 1]  # the transform
    by_symbol = np.argsort(before, kind="stable")
    moved = np.empty(n, np.int64)  # where a suffix goes when it grows by the symbol before it
    moved[by_symbol] = np.arange(n)
    last_of_all = np.append(before[by_symbol][1:] != before[by_symbol][:-1], True)
    first_of_all = np.append(True, last_of_all[:-1])
    following, previous = np.append(by_symbol[1:], n), np.append(-1, by_symbol[:-1])
    border = np.zeros(n + 1, bool)
    border[[0, n]] = True
    counts = np.bincount(text)
    high = np.cumsum(counts)[counts > 0]
    low = high - counts[counts > 0]
    for _ in range(length):  # [low, high) are the suffixes that start with one string of the length reached
        new = ~border[high]
        new |= high == n  # the last border is there from the start, but its interval still grows
        border[high] = True
        low, high = low[new], high[new]
        sizes = high - low
        if not len(low):
            break
        rows = np.arange(int(sizes.sum())) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)
        to = moved[rows]
        inner = before[rows] != 0  # nothing grows beyond its piece
        ends = inner & (last_of_all[to] | (following[to] >= np.repeat(high, sizes)))
        begins = inner & (first_of_all[to] | (previous[to] < np.repeat(low, sizes)))
        low, high = np.sort(to[begins]), np.sort(to[ends]) + 1
    return border[:n]


class RepeatedBytes(Rule):
    """Windows of ``window`` bytes; the earliest of equal ones stays."""

    def __init__(self, window: int = 100, gram: int = 24):
        self.window, self.gram = window, min(gram, window)

    def symbols(self, texts: pa.Array) -> Symbols:
        data, offsets = text_bytes(texts)
        places = np.arange(len(data) + 1)
        return Symbols(byte_hashes(data), offsets, data, places[:-1], places[1:])

    def windows(self, piece):
        return len(piece) - self.window + 1

    def alone(self, count):
        return True

    def staying(self, pieces, counts, documents, places):
        sizes = np.array([len(p) for p in pieces])
        begin = np.cumsum(sizes + 1) - sizes - 1
        text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int16) + 1
        text[begin + sizes] = 0
        order = suffix_array(text, int(sizes.max()) + 1)
        unlike = unlike_neighbours(text, order, self.window)
        owner = np.repeat(np.arange(len(pieces)), sizes + 1)
        place = np.arange(len(text)) - begin[owner]
        when = documents[owner] << 32 | (places[owner] + place)
        whole = place + self.window <= sizes[owner]  # a window begins here
        when[~whole] = np.iinfo(np.int64).max
        group = np.cumsum(unlike) - 1
        earliest = np.minimum.reduceat(when[order], np.flatnonzero(unlike))
        stays = np.zeros(len(text), bool)
        stays[order] = when[order] == earliest[group]
        stays &= whole
        return [stays[a : a + n - self.window + 1] for a, n in zip(begin.tolist(), sizes.tolist(), strict=True)]


def remove_repeated_bytes(docs: DataFrame, window: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the bytes of any string of ``window`` bytes that started before.

    Before means in a document with a smaller id, or earlier in the same one; a
    null id is smallest.  Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``text``, the remaining bytes (binary, as characters may be cut).  Null and
    shorter texts lose nothing; rows that repeat an id and its text are one
    document, each returned with the same result.
    """
    cut = cut_repeats(docs, RepeatedBytes(window), id_col, text_col)
    text = F.array_join(F.col("kept").cast("array<string>"), "").cast("binary")
    return cut.select(id_col, F.col("n_symbols").alias("n_bytes"), "n_removed", "n_spans", text.alias("text"))


def documents_without_repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents after removing strings of 100 bytes seen before, as counts and digests."""
    left = remove_repeated_bytes(documents(spark, base_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))

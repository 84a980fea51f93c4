"""Quality rules on how much of a text repeats itself.

Rolling hashes of word sequences of several lengths show which words lie in
sequences that the text has had before; the rules bound the share of characters
in such sequences and in repeated lines.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickfit.llm.batches import (
    documents,
    gram_hashes,
    id_and_text,
    map_batches,
    mix,
    numbered,
    range_hashes,
    text_bytes,
    word_edges,
    word_hashes,
)

#: Largest share of a text's word characters in repeated sequences of so many words.
REPEAT_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

#: Largest share of word characters in lines that the text has had before.
LINE_LIMIT = 0.20

#: Largest share of word characters that are marks rather than letters, digits or sentence punctuation.
MARK_LIMIT = 0.05

#: Words of the window whose repeats fail a text outright, and the percentage of words in them.
WINDOW_WORDS, WINDOW_PERCENT, LEAST_WORDS = 8, 30, 20

SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
MARKS = np.frombuffer(b"#*$%&|<>!@^~+=_\\{}[]`", np.uint8)


def _among(codes: np.ndarray) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[codes] = 1
    return table


def sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring ``edges``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[edges[1:]] - total[edges[:-1]]


def repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur more than once, and which repeat an earlier one."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    again, more = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    again[order[1:]] = same
    more[order[:-1]] = same
    return more | again, again


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a sequence of ``length`` from one of ``starts``."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + length, minlength=n + 1)[: n + 1]
    return np.cumsum(change[:n]) > 0


def measure(texts: pa.Array, lengths: Iterable[int] = tuple(REPEAT_LIMITS)) -> dict[str, np.ndarray]:
    """Counts and repetition measures of whole texts, all texts of a slice at once.

    ``lengths`` are the numbers of words whose repeated sequences are measured.
    """
    data, offsets = text_bytes(texts)
    starts, ends, edges = word_edges(data, offsets)
    n, n_texts = len(starts), len(offsets) - 1
    visible = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = visible[ends] - visible[starts]
    owner = np.repeat(np.arange(n_texts), np.diff(edges))
    words = word_hashes(data, starts, ends) + mix(owner.astype(np.uint64) + np.uint64(1))  # equal only within a text
    out = {"n_words": np.diff(edges), "word_chars": sums(chars, edges), "n_symbols": sums(_among(SYMBOLS)[data], offsets), "n_marks": sums(_among(MARKS)[data], offsets)}
    for size in lengths:
        places = np.arange(max(0, n - size + 1))
        places = places[owner[places] == owner[places + size - 1]] if len(places) else places
        grams = gram_hashes(words, size)[places]
        more, again = repeats(grams)
        out[f"chars_{size}"] = sums(chars * covered(places[again], size, n), edges)
        if size == WINDOW_WORDS:
            out["n_repeat_words"] = sums(covered(places[more], size, n), edges)
    cut = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    line_owner = np.searchsorted(offsets, cut[:-1], "right") - 1
    stop = cut[1:] - (data[np.maximum(cut[1:] - 1, 0)] == 10)
    line_chars = sums(chars, np.searchsorted(starts, cut))
    full = np.flatnonzero(line_chars)
    _, again = repeats(range_hashes(data.astype(np.uint64) + np.uint64(1), cut[:-1][full], stop[full]) + mix(line_owner[full].astype(np.uint64)))
    full = full[again]
    out["n_dup_lines"] = np.bincount(line_owner[full], minlength=n_texts)
    out["dup_line_chars"] = np.bincount(line_owner[full], line_chars[full], n_texts).astype(np.int64)
    return out


MEASURES = ("n_words", "word_chars", "n_symbols", "n_marks", "n_dup_lines", "dup_line_chars", "n_repeat_words", *(f"chars_{n}" for n in REPEAT_LIMITS))


def _measured(rows: DataFrame, text: int) -> DataFrame:
    """``rows`` with the measures of the text in column number ``text``."""

    def kernel(batch: pa.RecordBatch) -> dict:
        return dict(zip(batch.schema.names, batch.columns, strict=True)) | measure(batch.column(text).fill_null(""))

    schema = T.StructType([*rows.schema.fields, *(T.StructField(x, T.LongType()) for x in MEASURES)])
    return map_batches(rows, kernel, schema, sliced_by=text)


def base_failed() -> Column:
    """Whether the measures fail the base rule: too few words, or too many in repeated windows."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > WINDOW_PERCENT * F.col("n_words"))


def within_limits() -> Column:
    """Whether no share of repeated sequences, repeated lines or marks passes its limit."""
    shares = [(f"chars_{n}", limit) for n, limit in REPEAT_LIMITS.items()] + [("dup_line_chars", LINE_LIMIT), ("n_marks", MARK_LIMIT)]
    fine = F.lit(True)
    for name, limit in shares:
        fine &= F.col(name) <= limit * F.col("word_chars")
    return fine


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures of every whole text, whether it fails the base rule, and the verdict ``kept``.

    Words are runs of anything but ASCII white space.  Texts that are null or
    without words have zero everywhere and fail for having too few words.
    Repeated rows and null ids are judged like others; other columns are left out.
    """
    rows = id_and_text(docs, id_col, text_col).toDF(id_col, "text")
    found = _measured(rows, 1).drop("text")
    return found.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & within_limits())


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the quality rules, columns as they were.

    Null and empty texts go, for having too few words.
    """
    rows = numbered(docs)
    good = _measured(rows, docs.columns.index(text_col)).where(~base_failed() & within_limits())
    return good.select(*rows.columns).toDF(*docs.columns)


def quality_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return quality_report(documents(spark, base_dir)).select(*columns, "dup_line_chars", "n_marks", *(f"chars_{n}" for n in REPEAT_LIMITS))

"""Removing long word sequences that a corpus has more than once.

The pieces of text that may repeat are indexed in suffix automata, one for each
shard.  Pieces stream through the automaton of their shard: the state reached after
each word stands for the longest match, and its count tells how often the last
words occur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfit.llm.batches import documents, text_bytes, word_edges, word_hashes
from clickfit.llm.passages import Rule, Symbols, cut_repeats


class Automaton:
    """A suffix automaton of several word sequences, with the number of places of each state."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]

    def _state(self, after: dict, link: int, length: int) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.link) - 1

    def add(self, words: list, times: int) -> None:
        """Add a sequence that occurs ``times`` times."""
        follow, link, length, count = self.next, self.link, self.length, self.count
        last = 0
        for word in words:
            p, q = last, follow[last].get(word)
            if q is None:
                state = self._state({}, 0, length[last] + 1)
                while p >= 0 and word not in follow[p]:
                    follow[p][word] = state
                    p = link[p]
                if p >= 0:
                    link[state] = self._split(p, word)
                last = state
            else:
                last = self._split(p, word)
            count[last] += times

    def _split(self, p: int, word) -> int:
        """The state for ``word`` after ``p`` whose longest sequence is just one word longer."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(self.next[q].copy(), self.link[q], self.length[p] + 1)
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def finish(self) -> None:
        """Pass counts on from longer to shorter sequences."""
        for state in np.argsort(self.length, kind="stable")[:0:-1].tolist():
            self.count[self.link[state]] += self.count[state]

    def counts(self, words: list, window: int) -> list[int]:
        """How often each run of ``window`` words of a sequence occurs in all."""
        state, matched, out = 0, 0, []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while self.length[self.link[state]] >= window:
                state = self.link[state]
                matched = self.length[state]
            out.append(self.count[state] if matched >= window else 0)
        return out[window - 1 :]


class RepeatedWords(Rule):
    """Windows of ``window`` words; those that occur only once stay."""

    def __init__(self, window: int = 35, gram: int = 6):
        self.window, self.gram = window, min(gram, window)

    def symbols(self, texts: pa.Array) -> Symbols:
        """Words, with one space between them."""
        data, offsets = text_bytes(texts)
        starts, ends, edges = word_edges(data, offsets)
        hashes, sizes = word_hashes(data, starts, ends), ends - starts
        inside = np.zeros(len(data) + 1, np.int8)
        inside[starts] += 1
        np.add.at(inside, ends, -1)
        stops = np.cumsum(sizes + 1) - 1
        spaced = np.full(int((sizes + 1).sum()), 32, np.uint8)
        word = np.ones(len(spaced), bool)
        word[stops] = False
        spaced[word] = data[np.cumsum(inside[:-1]) > 0]
        return Symbols(hashes, edges, spaced, stops - sizes, stops)

    def windows(self, piece):
        return piece.count(b" ") + 2 - self.window

    def alone(self, count):
        return count == 1

    def staying(self, pieces, counts, documents, places):
        automaton, split = Automaton(), [p.split(b" ") for p in pieces]
        for words, times in zip(split, counts.tolist(), strict=True):
            automaton.add(words, times)
        automaton.finish()
        return [np.array(automaton.counts(words, self.window)) == 1 for words in split]


def remove_repeated_words(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without any run of ``window`` words that also starts elsewhere, in the same document or another.

    Returns the id, ``n_words``, ``n_removed``, ``n_spans`` and ``text``, the words
    left with one space between them.  Null and shorter texts lose nothing; rows
    that repeat an id and its text count as two places and so lose their windows.
    """
    cut = cut_repeats(docs, RepeatedWords(window), id_col, text_col)
    return cut.select(id_col, F.col("n_symbols").alias("n_words"), "n_removed", "n_spans", F.array_join(F.col("kept").cast("array<string>"), " ").alias("text"))


def documents_without_repeated_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents after removing runs of 35 words that occur more than once, as counts and digests."""
    left = remove_repeated_words(documents(spark, base_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "n_spans")

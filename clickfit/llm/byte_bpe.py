"""Byte-level BPE encoding and decoding with a public vocabulary.

Texts are cut into words by the vocabulary's split pattern.  The distinct new
words of a batch go to an in-process DuckDB table; each round of a recursive query unfolds
them into rows (word, position, pair of tokens), joins these with the merge table
and contracts each word's leftmost pair of least rank, until none is left.  Ordered
aggregation then gives the bytes that each word's ids stand for.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickfit.llm.batches import documents, id_and_text, id_field, map_batches

#: White space as the split pattern's ``\s`` means it (Unicode's White_Space).
BLANK = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

#: How the vocabulary's texts are cut into words before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + BLANK + r"\p{L}\p{N}]+|[" + BLANK + r"]+(?![^" + BLANK + r"])|[" + BLANK + r"]+"
)

#: Contracts the leftmost pair of least rank of every word until none is left.
#: Each round unfolds the words' tokens into rows (word, position, pair) and joins
#: them with the merge table; ``best`` packs a pair's merged token and position.
MERGE_WORDS = """
WITH RECURSIVE s AS (
  SELECT w, ts, true AS live FROM symbols
  UNION ALL
  SELECT s.w,
         CASE WHEN best IS NULL THEN ts ELSE ts[:(best & 511) - 1] || [(best >> 9)::INT] || ts[(best & 511) + 2:] END,
         best IS NOT NULL
  FROM s LEFT JOIN (
    SELECT w, min((merged::BIGINT << 9) | p) AS best
    FROM (SELECT w, unnest(range(1, len(ts))) AS p, unnest(ts[:-2]) AS l, unnest(ts[2:]) AS r FROM s WHERE live)
    JOIN merges USING (l, r) GROUP BY w) b ON b.w = s.w
  WHERE live
)
SELECT w, any_value(ts) AS ids, list(v.piece ORDER BY p) AS pieces
FROM (SELECT w, ts, unnest(range(len(ts))) AS p, unnest(ts) AS t FROM s WHERE NOT live) JOIN vocabulary v ON v.id = t
GROUP BY w ORDER BY w
"""

#: Words over this many bytes are merged by a heap: a query's steps would grow with their length.
LONG_WORD = 256

#: Words whose ids a worker remembers; beyond that it forgets those that it used least.
REMEMBERED = 150_000

#: Words that one query merges at most.
WORDS_AT_ONCE = 5_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary file: one base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


def vocabulary_digest(ranks: dict[bytes, int]) -> str:
    """A name for a vocabulary that depends on its tokens and ranks alone."""
    return hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()


class Merger:
    """Merges words under one vocabulary; kept for as long as a Python worker lives.

    ``words`` gives a word's place in ``ids`` (its token ids) and ``decoded`` (the
    bytes that these stand for); ``uses`` counts how often it came up.
    """

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self.ranks = ranks
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (left, right, merged)
            for token, merged in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        ]
        columns = np.array(pairs, np.int32).reshape(-1, 3).T
        self.tables = {
            "merges": pa.table(dict(zip(("l", "r", "merged"), columns, strict=True))),
            "vocabulary": pa.table({"id": pa.array(ranks.values(), pa.int32()), "piece": list(ranks)}),
        }
        self.words: dict[str, int] = {}
        self.ids = pa.array([], pa.list_(pa.int32()))
        self.decoded = pa.array([], pa.binary())
        self.uses = np.zeros(0, np.int64)

    def merge(self, words: list[bytes]) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Ids of each word, and the pieces of text that they stand for, for :data:`WORDS_AT_ONCE` words at a time.

        The database lives for this call only: an open one holds on to memory that the
        worker's other tasks need.
        """
        import duckdb

        # No folder for spilling: a worker's own disk is neither shared nor cleared.
        with duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""}) as db:
            for name, rows in self.tables.items():
                db.register("rows_in", rows)
                db.execute(f"CREATE TABLE {name} AS SELECT * FROM rows_in")
            for at in range(0, len(words), WORDS_AT_ONCE):
                part = words[at : at + WORDS_AT_ONCE]
                ends = np.cumsum([0, *map(len, part)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(self.single[np.frombuffer(b"".join(part), np.uint8)]))
                db.register("symbols", pa.table({"w": np.arange(len(part), dtype=np.int32), "ts": tokens}))
                found = db.sql(MERGE_WORDS).to_arrow_table().combine_chunks()
                yield found["ids"].combine_chunks().cast(self.ids.type), found["pieces"].combine_chunks()

    def learn(self, new: list[str]) -> None:
        """Remember the ids and decoded bytes of new words."""
        coded = {w: w.encode() for w in new}
        long = [w for w in new if len(coded[w]) > LONG_WORD]
        short = [w for w in new if len(coded[w]) <= LONG_WORD]
        found = list(self.merge([coded[w] for w in short])) if short else []
        if long:
            pieces = [merge_long(coded[w], self.ranks) for w in long]
            found.append((pa.array([[self.ranks[p] for p in x] for x in pieces], self.ids.type), pa.array(pieces, pa.list_(pa.binary()))))
        self.words.update(zip(short + long, range(len(self.ids), len(self.ids) + len(new)), strict=True))
        for ids, pieces in found:
            self.ids = pa.concat_arrays([self.ids, ids])
            self.decoded = pa.concat_arrays([self.decoded, joined(pieces.flatten(), np.asarray(pieces.offsets) - pieces.offsets[0].as_py())])
        self.uses = np.append(self.uses, np.zeros(len(self.ids) - len(self.uses), np.int64))
        del found
        pa.default_memory_pool().release_unused()

    def forget(self) -> None:
        """Keep the half of the words that came up most."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: REMEMBERED // 2])
        names = np.fromiter(self.words, object, len(self.words))  # in the order of their places
        self.words = dict(zip(names[kept].tolist(), range(len(kept)), strict=True))
        self.ids, self.decoded, self.uses = self.ids.take(pa.array(kept)), self.decoded.take(pa.array(kept)), self.uses[kept]

    def texts(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """Token ids of each text, and the bytes that they decode to."""
        if len(self.words) > REMEMBERED:
            self.forget()
        words, ends = [], [0]
        for text in texts:
            words += self.split(text)
            ends.append(len(words))
        self.learn(sorted(set(words).difference(self.words)))
        places = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        self.uses += np.bincount(places, minlength=len(self.uses))
        ids, ends = self.ids.take(pa.array(places)), np.array(ends)
        return pa.ListArray.from_arrays(pa.array(np.asarray(ids.offsets)[ends]), ids.values), joined(self.decoded.take(pa.array(places)), ends)


def joined(pieces: pa.Array, ends: np.ndarray) -> pa.Array:
    """One string of bytes for each run of ``pieces``; ``ends`` has the runs' borders, from 0."""
    pieces = pa.concat_arrays([pieces])  # from offset 0
    _, offsets, data = pieces.buffers()
    offsets = np.frombuffer(offsets, np.int32)[ends] if len(pieces) else np.zeros(len(ends), np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets)), data or pa.py_buffer(b"")])


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The pieces of one word, merged pair by pair from a heap of ranks."""
    pieces: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
    after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
    heap = [(r, i, 2) for i in range(len(word) - 1) if (r := ranks.get(word[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, size = heapq.heappop(heap)
        j = after[i] if pieces[i] is not None else len(word)
        if j >= len(word) or len(pieces[i]) + len(pieces[j]) != size:
            continue  # one of the two has been merged meanwhile
        pieces[i], pieces[j] = pieces[i] + pieces[j], None
        after[i] = k = after[j]
        if k < len(word):
            before[k] = i
        for a, b in ((before[i], i), (i, k)):
            if a >= 0 and b < len(word) and (r := ranks.get(pieces[a] + pieces[b])) is not None:
                heapq.heappush(heap, (r, a, len(pieces[a]) + len(pieces[b])))
    return [p for p in pieces if p is not None]


_MERGERS: dict[str, Merger] = {}


def merger(ranks: dict[bytes, int], name: str) -> Merger:
    """This worker's merger of the vocabulary called ``name``, the last one that it used."""
    if name not in _MERGERS:
        _MERGERS.clear()
        _MERGERS[name] = Merger(ranks)
    return _MERGERS[name]


def encode_decode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, and the bytes that these ids decode to.

    Returns the id column, ``ids`` (array of int) and ``decoded`` (binary).
    Special tokens are not known: their strings are ordinary text.  A null text
    counts as empty and gives no ids.  Repeated rows and null ids are kept;
    other columns are left out.
    """
    packed = docs.sparkSession.sparkContext.broadcast(ranks)  # of the vocabulary's size

    name = vocabulary_digest(ranks)

    def kernel(batch: pa.RecordBatch) -> dict:
        ids, decoded = merger(packed.value, name).texts(batch.column(1).to_pylist())
        return {id_col: batch.column(0), "ids": ids, "decoded": decoded}

    schema = T.StructType([id_field(docs, id_col), T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())])
    return map_batches(id_and_text(docs, id_col, text_col), kernel, schema)


def vocabulary_path() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Number of tokens, and digests of the ids and of the decoded bytes."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents and decode them again, to compare both by digest."""
    return token_digests(encode_decode(documents(spark, base_dir), read_ranks(vocabulary_path())))

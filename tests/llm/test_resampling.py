"""Importance resampling against brute force, on texts made up for these tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickfit.llm import resampling


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, longest, buckets, least, seed):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = (Counter(bucket(f) for text in texts for f in features(text, longest)[1]) for texts in ((x for _, x in docs), target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for doc_id, text in docs:
        words, found = features(text, longest)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(found), weight, score, len(words) >= least))
    order = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = [(*r[:4], i + 1) for i, r in enumerate(order[: percent * len(order) // 100])]
    return Counter(drawn), Counter(r[:4] for r in rows)


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_brute_force(spark, longest):
    r = random.Random(3)
    text = lambda letters: " ".join("".join(r.choice(letters) for _ in range(r.randint(1, 3))) for _ in range(r.randint(0, 40)))
    docs = [(i, text("abÄß1") if i % 3 else text("xyz").upper() + "!") for i in range(300)]
    docs += [(7, "one row\n" * 20)] * 150 + [(None, "no id " * 12), (500, None), (501, ""), (502, "-- ..")]
    target = [text("xy") for _ in range(30)] + [None]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, weight int, rank string").repartition(5)
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(table, aims, 30, longest=longest, buckets=97, least_words=10, seed=5).collect()
    drawn, rows = expected(docs, target, 30, longest, 97, 10, 5)
    assert Counter(tuple(r) for r in found if r.rank) == drawn
    assert Counter(tuple(r)[:4] for r in found) == rows


def test_ranks_do_not_depend_on_partitions(spark):
    rows = spark.range(5000).select((F.col("id") % 40).alias("id"), (F.col("id") % 7).alias("score"))
    order = sorted(((-(i % 7), i % 40) for i in range(5000)))
    for parts in (1, 9):
        found = resampling.with_ranks(rows.repartition(parts), "score", "id", 1234).where("rank IS NOT NULL").orderBy("rank").collect()
        assert [(r.rank, -r.score, r.id) for r in found] == [(i + 1, *x) for i, x in enumerate(order[:1234])]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c " * 10)], "doc_id long, text string")
    assert resampling.resample(none, some).count() == 0
    assert resampling.resample(some, none, 100).first().rank == 1

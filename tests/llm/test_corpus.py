"""Operations on text corpora against brute force, on texts made up for these tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickfit.llm import byte_bpe, credentials, discriminant, mixing, near_duplicates, neighbours, personal, repetition, shared_bytes, shared_words

SCHEMA = "doc_id long, text string, source string, n_words int, id string, anchors string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Texts that share passages, with nulls, empty ones, a long one, copies and periodic ones."""
    r = random.Random(4)
    passages = [" ".join(r.choice("abcdé") for _ in range(30)) for _ in range(5)]
    make = lambda: " \n".join(r.choice([*passages, "x", "y z"]) if r.random() < 0.7 else " ".join(r.choice("ab") for _ in range(12)) for _ in range(r.randint(0, 4)))
    texts = [make() for _ in range(150)] + [None, "", " \t", "a " * 300, "ab" * 200, passages[0], passages[0], " ".join(str(i) for i in range(30_000))]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts as a table whose further columns have the names of results."""
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 4}", 1, "x", "y") for i, t in rows], SCHEMA)


def test_repeated_words_go(docs, rows):
    count = Counter(tuple(w[i : i + 9]) for _, t in rows for w in [words(t)] for i in range(len(w) - 8))
    found = {r.doc_id: r for r in shared_words.remove_repeated_words(docs, 9).collect()}
    for i, text in rows:
        w, gone = words(text), set()
        for at in range(len(w) - 8):
            if count[tuple(w[at : at + 9])] > 1:
                gone.update(range(at, at + 9))
        assert (found[i].n_words, found[i].n_removed, found[i].text) == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))


def test_bytes_seen_before_go(docs, rows):
    found, seen = {r.doc_id: r for r in shared_bytes.remove_repeated_bytes(docs, 20).collect()}, set()
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 19):
            if data[at : at + 20] in seen:
                gone[at : at + 20] = True
            seen.add(data[at : at + 20])
        assert (found[i].n_bytes, found[i].n_removed, bytes(found[i].text)) == (len(data), gone.sum(), np.frombuffer(data, np.uint8)[~gone].tobytes())


def test_similar_documents_are_linked(docs, rows):
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, t in rows if (w := words(t))}
    links = Counter(a for a in sets for b in sets if a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    found = {r.doc_id: r for r in near_duplicates.similar_documents(docs).collect()}
    assert {i: found[i].n_links for i, _ in rows} == {i: links[i] for i, _ in rows}
    assert near_duplicates.keep_one(docs).count() == len({r.class_id for r in found.values()})


def test_repeated_rows_make_no_links(spark):
    """One row is stored often, and one id has two texts."""
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, text("a"))] * 50 + [(2, text("a") + " end"), (3, text("b")), (3, text("c")), (4, text("c")), (5, text("c") + " end")]
    found = near_duplicates.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).distinct().collect()
    assert {r.doc_id: (r.class_id, r.n_links, r.n_copies) for r in found} == {1: (1, 1, 0), 2: (1, 1, 0), 3: (3, 2, 1), 4: (3, 2, 1), 5: (3, 2, 0)}


def test_one_row_of_each_group_of_copies_stays(spark):
    """Repeated rows, rows without an id, and ids with two texts."""
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    near = text("a") + " end"
    rows = [(1, text("a"), "x"), (1, text("a"), "x"), (1, text("a"), "y"), (2, near, "x"), (2, text("b"), "x"), (3, text("c"), "x"), (3, text("c"), "x")]
    rows += [(None, text("d"), "x"), (None, text("d"), "x"), (None, text("b"), "x"), (None, text("e"), "x"), (4, "", "x"), (5, "", "x")]
    left = near_duplicates.keep_one(spark.createDataFrame(rows, "doc_id long, text string, row string"))
    assert left.columns == ["doc_id", "text", "row"]
    expected = [(1, text("a")), (2, text("b")), (3, text("c")), (4, ""), (5, ""), (None, text("d")), (None, text("e"))]
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(expected)


def test_mix_meets_its_targets(docs, rows):
    found = mixing.mix_plan(docs).collect()
    assert {r.doc_id: r["size"] for r in found} == {i: len(words(t)) for i, t in rows}
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)
    assert abs(sum({r.source: r.target for r in found}.values()) - 1.5 * sum(r["size"] for r in found)) < 1e-6
    assert mixing.mix(docs).count() == sum(r.copies for r in found)


def test_a_mix_with_one_row_many_times_meets_its_target(spark):
    """One row holds most of its source; it also takes the names of columns that the mix uses."""
    rows = [(i, "w " * 50, "a", 0, 0) for i in range(400)] + [(999, "v " * 50, "a", 0, 0)] * 600 + [(1000 + i, "u " * 50, "b", 0, 0) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, key int, epochs int").repartition(7)
    weights = {r.source: (r.target, r.taken) for r in mixing.mix_plan(docs).groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()}
    assert all(abs(taken - target) <= 50 for target, taken in weights.values())
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts == {s: taken // 50 for s, (_, taken) in weights.items()}


def test_tokens_are_those_of_the_library(docs, rows):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.encode_decode(docs, ranks).collect():
        text = rows[r.doc_id][1] or ""
        assert (r.ids, bytes(r.decoded)) == (library.encode_ordinary(text), text.encode())


def test_quality_measures(rows):
    texts = [t or "" for _, t in rows]
    found = repetition.measure(pa.array(texts))
    for i, text in enumerate(texts):
        w, inside = words(text), set()
        count = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        for k in range(len(w) - 7):
            if count[tuple(w[k : k + 8])] > 1:
                inside.update(range(k, k + 8))
        assert (found["n_words"][i], found["n_repeat_words"][i]) == (len(w), len(inside))


def test_personal_data_and_credentials(spark):
    """Addresses, numbers and keys below are invented."""
    card, phone = "4539 1488 0343 6467", "+1 (555) 010-7788"
    texts = [f"write to a.b@mail.example.org or call {phone}", f"card {card} from 10.0.0.1", "password = hunter2secret", "nothing here", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    field = personal.fit_field([t for t in texts if t] * 20)
    spans = {r.doc_id: [s.kind for s in r.spans if s.base] for r in personal.find_personal(docs, field).collect()}
    assert spans == {0: ["email", "phone"], 1: ["ip", "card"], 2: [], 3: [], 4: [], 5: []}
    masked = {r.doc_id: r.text for r in personal.mask_personal(docs, field).collect()}
    assert masked[1] == "card [CARD] from [IP]" and masked[4] is None
    found = {r.doc_id: [s.kind for s in r.spans] for r in credentials.find_secrets(docs, byte_bpe.read_ranks(byte_bpe.vocabulary_path())).collect()}
    assert found == {0: [], 1: [], 2: ["assign"], 3: [], 4: [], 5: []}


def test_the_field_learns_from_long_texts(spark):
    """The addresses are invented."""
    text = "write to a.b@mail.example.org today or never " * 1000
    field = personal.learn_field(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert field.unary.any()


@pytest.mark.parametrize("alphabet", ["a-z0-9", "A-Z0-9", "a-z", "A-Z", "a-zA-Z", "a-zA-Z0-9", "a-zA-Z0-9+/", "a-zA-Z0-9_-"])
def test_random_keys_of_every_alphabet_are_found(alphabet):
    """The keys are random strings made up for this test."""
    import tiktoken

    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(byte_bpe.vocabulary_path()), special_tokens={})
    count_tokens = lambda text: len(encoding.encode_ordinary(text))
    symbols, r = re.findall(f"[{alphabet}]", "".join(map(chr, range(128)))), random.Random(5)
    for prefix, size in (("", 20), ("", 32), ("", 40), ("service_token_", 24)):
        keys = [prefix + "".join(r.choices(symbols, k=size)) for _ in range(500)]
        assert sum(credentials.random_string(k, count_tokens) for k in keys) >= 0.95 * len(keys)
    for name in ("getUserNameById2024", "MODULE_CTYPES_TEST_STATE", "_new_node_name_prefix_12", "com/python/cpython/pull/112717", "sum_of_x_and_y_by_day_7"):
        assert not credentials.random_string(name, count_tokens)


def test_neighbours_are_mostly_the_true_ones(spark):
    x = np.random.default_rng(1).normal(size=(600, 16))
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0])]
    vectors = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0")).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = {(q, int(i)) for q in range(0, 600, 50) for i in np.argsort(-(unit @ unit[q]))[1:6]}
    assert len(found) == 60 and len(true & {(r.query_id, r.vec_id) for r in found}) >= 54


def test_a_repeated_id_leaves_room_for_other_neighbours(spark):
    """One id has the nearest vector many times, and many others nearly as near."""
    r = np.random.default_rng(3)
    x = r.normal(size=(40, 16))
    near = x[0] + 0.01 * r.normal(size=(400, 16))
    rows = [*enumerate(x.tolist()), *[(99, x[0].tolist())] * 50, *((99, v.tolist()) for v in near)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert [r.vec_id for r in found] == [99, *np.argsort(-(unit @ unit[0]))[1:5]]
    assert abs(found[0].score - 1) < 1e-9


def test_classifier_on_held_out_texts(spark):
    r = random.Random(2)
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8)))
    good = lambda: " ".join(word() for _ in range(80)) + "."
    bad = lambda: " ".join([word().upper() + "$$$"] * 80)
    rows = [(i, good() if i % 2 else bad(), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    vectors = discriminant.text_statistics(docs)
    model = discriminant.fit(vectors.join(docs.where("doc_id < 300").select("doc_id", "label"), "doc_id"))
    scores = discriminant.score(vectors, model).where("doc_id >= 300")
    assert scores.where((F.col("score") >= 0.5).cast("int") == F.col("doc_id") % 2).count() >= 98


def test_empty_tables(docs):
    none = docs.limit(0)
    for found in (shared_words.remove_repeated_words(none), near_duplicates.similar_documents(none), mixing.mix_plan(none), repetition.quality_report(none), repetition.keep_good(none)):
        assert found.count() == 0

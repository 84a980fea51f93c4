import pytest
from pyspark.sql import functions as F

from clickfit.sources import lines as L
from tests.conftest import make_lines


def parsed(spark, texts):
    rows = L.parse_lines(make_lines(spark, texts)).orderBy("line_id").collect()
    return {r["value"]: r for r in rows}


def test_valid_forms_are_accepted_as_written(spark):
    got = parsed(spark, ["1 0:1 3:2", "1 3:1 1:2", "1 2:1 2:2", "1 2:0", "+1 1:1e-3",
                         "0 1:1 ", "1.0 5:.5 6:3E2 7:-2.5", "-0 4:1", "1"])
    for text, row in got.items():
        assert row["status"] == L.VALID, text
    assert got["1 3:1 1:2"]["indices"] == [3, 1]
    assert got["1 2:1 2:2"]["indices"] == [2, 2]
    assert got["1 2:0"]["vals"] == [0.0]
    assert got["+1 1:1e-3"]["vals"] == [0.001]
    assert got["1.0 5:.5 6:3E2 7:-2.5"]["vals"] == [0.5, 300.0, -2.5]
    assert got["-0 4:1"]["label"] == 0.0
    assert got["1"]["indices"] == [] and got["1"]["label"] == 1.0


def test_any_ascii_whitespace_separates(spark):
    got = parsed(spark, ["0  4:1\t5:2\r", "\t1 2:1 \x0b"])
    assert all(r["status"] == L.VALID for r in got.values())
    assert got["0  4:1\t5:2\r"]["indices"] == [4, 5]


def test_blank_lines_are_not_errors(spark):
    got = parsed(spark, ["", "   ", "\t"])
    assert {r["status"] for r in got.values()} == {L.BLANK}


@pytest.mark.parametrize("text", [
    "# note", "1 a:1", "1 5", "1 1.5:1", "1 1:2:3", "1 -1:1", "-1 1:1", "2 1:1",
    "1 2147483648:1", "1 8:nan", "1 8:inf", "1 1:1e400", "1 0x1f:1", "1 5:1,0", "1 9:", "1 :4",
    # Made-up dirty lines: byte order mark, no-break space, full-width digit.
    "﻿1 2:1", "1 2:1", "1 ２:1", "yes 1:1",
])
def test_invalid_lines_get_a_reason(spark, text):
    row = parsed(spark, [text])[text]
    assert row["status"] == L.INVALID
    assert row["reason"]
    assert row["label"] is None and row["indices"] is None


def test_long_lines_parse(spark):
    text = "1 " + " ".join(f"{i}:1.5" for i in range(1, 3000))
    row = parsed(spark, [text])[text]
    assert row["status"] == L.VALID and len(row["indices"]) == 2999


def test_copies_count_once_and_sets_partition_lines(spark):
    texts = ["1 1:1", "", "bad line", "0 2:1", "1 3:1"]
    lines = make_lines(spark, texts, copies=(0, 2))
    ex = L.libsvm_examples(lines)
    assert ex.count() == 3
    q = L.quarantine(lines)
    assert q.count() == 1
    rep = L.validation_report(lines).collect()[0]
    assert rep["records"] == 7 and rep["lines"] == 5 and rep["redelivered"] == 2
    assert rep["blank_lines"] + rep["valid_lines"] + rep["invalid_lines"] == rep["lines"]


def test_text_files_round_trip(spark, tmp_path):
    from clickfit.sources.text import read_libsvm_text

    texts = [f"{i % 2} {i + 1}:1 {i + 2}:0.5" for i in range(300)]
    for k in range(3):
        (tmp_path / f"part-{k}.svm").write_text("\n".join(texts[k * 100:(k + 1) * 100]) + "\n")
    lines = read_libsvm_text(spark, str(tmp_path))
    rows = lines.orderBy("file_name", "line_no").collect()
    assert len(rows) == 300
    assert [r["value"] for r in rows] == texts
    per_file = lines.groupBy("file_name").agg(F.min("line_no"), F.max("line_no"), F.count("*")).collect()
    assert all(r[1] == 0 and r[2] == 99 and r[3] == 100 for r in per_file)
    assert lines.select("line_id").distinct().count() == 300


def test_a_bzip2_file_read_in_parts_keeps_every_line(spark, tmp_path):
    import bz2
    import random

    from clickfit.sources.text import read_libsvm_text

    rng = random.Random(5)
    texts = [f"{i % 2} " + " ".join(f"{rng.randrange(10**6)}:{rng.random()}" for _ in range(8)) for i in range(12000)]
    ends = [rng.choice(["\n", "\r", "\r\n"]) for _ in texts]
    whole = "\ufeff" + "".join(t + e for t, e in zip(texts, ends))
    (tmp_path / "b.svm.bz2").write_bytes(bz2.compress(whole.encode(), 1))   # many small blocks
    (tmp_path / "a.svm.bz2").write_bytes(bz2.compress(b"1 1:1\n\n1 1:1"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        lines = read_libsvm_text(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 3
        rows = sorted(lines.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r["line_id"] for r in rows] == list(range(len(texts) + 3))
    assert [r["value"] for r in rows] == ["1 1:1", "", "1 1:1", *texts]


def test_partial_sums_stay_as_small_as_the_features():
    import numpy as np

    from clickfit.operators.kernels import FOLD_AT, _FeatureSums

    sums, features = _FeatureSums(None), np.arange(0, 2**31, 2**17)
    for _ in range(100):
        sums.add(features, np.ones(features.size))
        assert sum(part[0].size for part in sums.parts) <= 3 * features.size + FOLD_AT
    assert (sums.result()[1] == 100).all() and (sums.result()[2] == 100).all()


def test_a_filter_on_the_status_does_not_parse_again(spark):
    examples = L.examples_from_parsed(L.parse_lines(make_lines(spark, ["1 2:3", "", "broken"])))
    plan = examples._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1
    assert [tuple(r) for r in examples.collect()] == [(0, 1.0, [2], [3.0])]


def test_plain_and_odd_spellings_are_valid(spark):
    texts = ["1 2:3 2147483:0.25", "0", None, "", "1 2:1e3", " 1 2:1", "1  2:1", "0 5:1 ", "1 1234567890:1", "0 7:1\n", "0 7:12.5"]
    got = parsed(spark, texts)
    assert [got[text]["status"] for text in texts] == [L.VALID, L.VALID, L.BLANK, L.BLANK, *[L.VALID] * 7]
    assert (got[texts[0]]["indices"], got[texts[0]]["vals"], got["0 7:12.5"]["vals"]) == ([2, 2147483], [3.0, 0.25], [12.5])


def test_parts_grow_with_the_stored_lines(spark, tmp_path, monkeypatch):
    make_lines(spark, [f"1 {i}:1" for i in range(200)], copies=(3, 4)).write.parquet(str(tmp_path / "lines"))
    lines = spark.read.parquet(str(tmp_path / "lines"))
    monkeypatch.setattr(L, "PART_BYTES", 256)
    rows = L.distinct_parsed(lines)
    assert rows.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert rows.count() == 200


def test_only_lines_that_fail_the_check_are_searched_for_bad_tokens(spark):
    # The lines that end in a separator other than a space, or have an index too long for any integer, are made up.
    long_index = "1 2:1 123456789012345678901234:1"
    lines = make_lines(spark, ["1 2:1\u0085", "1 2:1 ", "1 2:1 x", long_index, "1 000000000000000000000000007:1", "0 1:1 2:.5e-3 "])
    parsed_lines = L.parse_lines(lines)
    assert "THEN regexp_replace(_rest" in parsed_lines._jdf.queryExecution().optimizedPlan().toString()
    got = parsed_lines.orderBy("line_id").collect()
    assert [row["status"] for row in got] == [L.INVALID] * 4 + [L.VALID] * 2
    assert got[2]["reason"] == "malformed index:value token: x" and got[3]["reason"] == "index outside 0..2147483647"
    assert got[4]["indices"] == [7] and got[5]["vals"] == [1.0, 0.0005]

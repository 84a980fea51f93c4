"""Repeated passages at places where counters start again."""

from clickfit.llm import shared_bytes, shared_words

LIMIT = 1 << 20


def test_a_ruler_line_across_the_limit_is_removed(spark):
    text = "".join(f"{i:07d}" for i in range(LIMIT // 7 - 5))
    text += "x" * (LIMIT - 60 - len(text)) + "-" * 130 + " end"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert shared_bytes.remove_repeated_bytes(docs, 100).first().n_removed == 129


def test_equal_words_across_the_limit_are_removed(spark):
    words = [*map(str, range(LIMIT - 20)), *["same"] * 40, "end"]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    found = shared_words.remove_repeated_words(docs, 35).first()
    assert (found.n_words, found.n_removed) == (len(words), 40)

"""Finding credentials in texts.

Fixed patterns find assigned passwords and tokens, access keys and long
hexadecimal strings.  A second test needs no pattern: a vocabulary of common
byte sequences spends few tokens on words and many on random strings, so a long
string with few characters to a token is taken for a key, unless it has the
form of a known digest, a universal id or an identifier made of words.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from clickfit.llm.batches import documents
from clickfit.llm.byte_bpe import SPLIT_PATTERN, read_ranks, vocabulary_path
from clickfit.llm.spans import Span, find_spans, span_digests, touches

KINDS = ("assign", "access", "hex")

ASSIGNED = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Characters of the shortest access key, and of the shortest string that the token test looks at.
LEAST_STRING = 20
STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}+")

#: Digests of common lengths, and universal ids.
DIGEST = re.compile(r"(?:[0-9a-f]+|[0-9A-F]+)|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
DIGEST_LENGTHS = (32, 36, 40, 56, 64, 96, 128)

#: What may be words joined by marks or by capitals; a single letter stands between marks.
IDENTIFIER = re.compile(r"[_/=+-]*+(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]{1,4}+|(?<![A-Za-z0-9])[A-Za-z](?![A-Za-z0-9]))[_/=+-]*+)++")
MARKS, WORD = re.compile("[_/=+-]+"), re.compile("[A-Z]?[a-z]+|[A-Z]+")

#: A string with fewer characters to a token than this is taken for random.
CHARS_PER_TOKEN = 2.0


def made_of_words(text: str, count_tokens) -> bool:
    """Whether ``text`` has the form of an identifier and its letters are cheap in tokens, as those of words are.

    Many random strings have the form too.  Words are counted as in a sentence: in
    small letters, after a space.
    """
    words = WORD.findall(text)
    return bool(IDENTIFIER.fullmatch(text)) and sum(map(len, words)) >= CHARS_PER_TOKEN * sum(count_tokens(f" {w.lower()}") for w in words)


def random_string(text: str, count_tokens) -> bool:
    """Whether ``text``, or a part between marks that is long enough, has letters, is no known form and costs many tokens."""

    def costly(part: str) -> bool:
        known = len(part) in DIGEST_LENGTHS and DIGEST.fullmatch(part)
        return not known and bool(re.search("[A-Za-z]", part)) and len(part) < CHARS_PER_TOKEN * count_tokens(part) and not made_of_words(part, count_tokens)

    return costly(text) or any(costly(p) for p in MARKS.split(text) if LEAST_STRING <= len(p) < len(text))


def secret_spans(text: str, count_tokens) -> list[Span]:
    """All spans of one text, by start and then kind; added ones never touch base ones."""
    found = [("assign", m.start(), m.end(), True) for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span(), True) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span(), True) for m in HEX.finditer(text)]
    known = touches(found)
    for m in STRING.finditer(text):
        if not known(*m.span()) and random_string(m[0], count_tokens):
            found.append(("random", *m.span(), False))
    order = (*KINDS, "random")
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


_COUNTERS: dict[str, object] = {}


def find_secrets(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``spans`` of credentials in every whole text.

    ``ranks`` is a byte-level vocabulary.  Null and empty texts have no spans.
    Repeated rows and null ids are kept; other columns are left out.
    """
    packed = docs.sparkSession.sparkContext.broadcast(ranks)  # of the vocabulary's size

    def finder(texts: list[str]) -> list[list[Span]]:
        if "encoding" not in _COUNTERS:
            import tiktoken

            _COUNTERS["encoding"] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=packed.value, special_tokens={})
        encode = _COUNTERS["encoding"].encode_ordinary
        return [secret_spans(t, lambda s: len(encode(s))) for t in texts]

    return find_spans(docs, finder, b":=", LEAST_STRING, id_col, text_col)


def secrets_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in all documents: counts, a digest of the pattern matches, all spans."""
    return span_digests(find_secrets(documents(spark, base_dir), read_ranks(vocabulary_path())), KINDS)

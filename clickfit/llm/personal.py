"""Finding personal data with patterns and a skip-chain conditional random field.

Patterns find e-mail and network addresses, card numbers and phone numbers in
their usual forms.  The random field labels every word that holds a digit or an
at sign.  Neighbouring words share potentials, and so do words of one text that
have the same letters and digits, however far apart; passing messages along both
kinds of edges lets a clear mention settle an unclear one, such as a phone number
repeated without its country code.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfit.llm.batches import documents, drawn, id_and_text
from clickfit.llm.spans import Span, find_spans, mask_spans, span_digests, touches

KINDS = ("email", "ip", "card", "phone")

#: Bytes without which a text holds none of the kinds.
CODES = b"@0123456789"

# A match can only begin where a run of its characters begins, so the patterns
# look back instead of trying every place of a long run.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CORE = re.compile(r"[+(]?[A-Za-z0-9](?:.*[A-Za-z0-9)])?", re.DOTALL)


def luhn(number: str) -> bool:
    """Whether the last digit is the right check digit."""
    digits = [int(c) for c in reversed(number)]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """E-mail addresses, leftmost first, without overlap."""
    out, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        m = DOMAIN.match(text, at) if start < at else None
        if m:
            out.append((start, m.end()))
        last = m.end() if m else at + 1
        at = text.find("@", last)
    return out


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and then start."""
    found = [("email", a, b) for a, b in emails(text)]
    found += [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) < 256 for x in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(n := digits(m[0])) <= 19 and luhn(n)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return [(*s, True) for s in found]


#: What a word looks like; each is one feature of a label's weight.
SHAPES = (
    lambda w: True,
    lambda w: "@" in w,
    lambda w: w.count(".") == 3,
    lambda w: "." in w,
    lambda w: "-" in w,
    lambda w: w[0] == "+",
    lambda w: w[0] == "(",
    lambda w: w.isdigit(),
    lambda w: any(c.isalpha() for c in w),
    lambda w: len(digits(w)) <= 2,
    lambda w: 3 <= len(digits(w)) <= 4,
    lambda w: 5 <= len(digits(w)) <= 8,
    lambda w: 9 <= len(digits(w)) <= 12,
    lambda w: len(digits(w)) >= 13,
    lambda w: len(digits(w)) >= 13 and luhn(digits(w)),
)


@dataclass
class Graph:
    """The words of some texts that may be personal data, and the edges between them."""

    owner: np.ndarray  # text of each word
    start: np.ndarray
    end: np.ndarray
    shape: np.ndarray  # words by features
    chain: np.ndarray  # pairs of neighbouring words
    skip: np.ndarray  # pairs of equal words, each with its next mention in the text


def graph(texts: list[str]) -> Graph:
    """Candidate words of ``texts``; as many edges at most as two for each word."""
    owner, start, end, shape, chain, skip = [], [], [], [], [], []
    for i, text in enumerate(texts):
        last, before = {}, -1
        for place, m in enumerate(WORD.finditer(text)):
            if not re.search("[0-9@]", m[0]) or not (core := CORE.search(m[0])):
                continue
            node, word = len(owner), core[0]
            owner.append(i)
            start.append(m.start() + core.start())
            end.append(m.start() + core.end())
            shape.append([f(word) for f in SHAPES])
            if before == place - 1 and before >= 0:
                chain.append((node - 1, node))
            before = place
            key = re.sub("[^a-z0-9]", "", word.lower())
            if key in last and len(key) > 3:
                skip.append((last[key], node))
            last[key] = node
    pairs = lambda x: np.array(x, np.int64).reshape(-1, 2)
    return Graph(np.array(owner, np.int64), np.array(start, np.int64), np.array(end, np.int64), np.array(shape, float).reshape(-1, len(SHAPES)), pairs(chain), pairs(skip))


def pattern_labels(texts: list[str], g: Graph) -> np.ndarray:
    """For each word the number of the kind (from 1) that a pattern gave it, or 0."""
    label = np.zeros(len(g.owner), np.int64)
    first = np.searchsorted(g.owner, np.arange(len(texts) + 1))
    for i, text in enumerate(texts):
        a, b = first[i], first[i + 1]
        for kind, s, e, _ in pattern_spans(text):
            label[a + np.searchsorted(g.end[a:b], s, "right") : a + np.searchsorted(g.start[a:b], e)] = 1 + KINDS.index(kind)
    return label


@dataclass
class Field:
    """Weights of the random field: features by labels, and labels by labels for either kind of edge."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, g: Graph, rounds: int = 10) -> np.ndarray:
        """Probability of each label of each word, by loopy message passing."""
        n, m = len(g.owner), len(self.unary[0])
        score = g.shape @ self.unary
        source = np.concatenate([g.chain[:, 0], g.chain[:, 1], g.skip[:, 0], g.skip[:, 1]])
        target = np.concatenate([g.chain[:, 1], g.chain[:, 0], g.skip[:, 1], g.skip[:, 0]])
        if not len(source):
            return _softmax(score)
        c, s = len(g.chain), len(g.skip)
        back = np.concatenate([np.arange(c) + c, np.arange(c), 2 * c + s + np.arange(s), 2 * c + np.arange(s)])
        edge = np.repeat(np.stack([self.chain, self.chain.T, self.skip, self.skip.T]), [c, c, s, s], axis=0)
        message = np.zeros((len(source), m))
        for _ in range(rounds):
            belief = score + _gathered(message, target, n)
            sent = (belief[source] - message[back])[:, :, None] + edge
            top = sent.max(axis=1, keepdims=True)
            new = np.log(np.exp(sent - top).sum(axis=1)) + top[:, 0]
            message = 0.5 * message + 0.5 * (new - new.max(axis=1, keepdims=True))
        return _softmax(score + _gathered(message, target, n))


def _softmax(score: np.ndarray) -> np.ndarray:
    p = np.exp(score - score.max(axis=1, keepdims=True, initial=-1e300))
    return p / p.sum(axis=1, keepdims=True)


def _gathered(values: np.ndarray, target: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(target, v, n) for v in values.T], axis=1)


def fit_field(texts: list[str], steps: int = 300, rate: float = 1.0, l2: float = 1e-3) -> Field:
    """Weights that make each word's pattern label likely, given those of its neighbours."""
    g, m = graph(texts), len(KINDS) + 1
    field = Field(np.zeros((len(SHAPES), m)), np.zeros((m, m)), np.zeros((m, m)))
    n = len(g.owner)
    if not n:
        return field
    label = np.eye(m)[pattern_labels(texts, g)]
    (a, b), (c, d) = g.chain.T, g.skip.T
    left, right = _gathered(label[a], b, n), _gathered(label[b], a, n)
    same = _gathered(label[c], d, n) + _gathered(label[d], c, n)
    for _ in range(steps):
        off = (label - _softmax(g.shape @ field.unary + left @ field.chain + right @ field.chain.T + same @ field.skip)) / n
        field.unary += rate * (g.shape.T @ off - l2 * field.unary)
        field.chain += rate * (left.T @ off + off.T @ right - l2 * field.chain)
        push = same.T @ off
        field.skip += rate * ((push + push.T) / 2 - l2 * field.skip)
    return field


#: Probability from which the random field's label counts.
SURE = 0.9


def personal_spans(texts: list[str], field: Field) -> list[list[Span]]:
    """Spans of each text by kind and start: all that patterns find, and what the field adds elsewhere."""
    out = [pattern_spans(t) for t in texts]
    g = graph(texts)
    if not len(g.owner):
        return out
    p = field.marginals(g)
    label = np.where(p.max(axis=1) >= SURE, p.argmax(axis=1), 0)
    joined = np.zeros(len(label), bool)
    joined[g.chain[:, 1]] = label[g.chain[:, 0]] == label[g.chain[:, 1]]
    known: dict[int, object] = {}
    added: dict[int, list] = {}
    for i in np.flatnonzero(label):
        text = int(g.owner[i])
        if text not in known:
            known[text] = touches(out[text])
        if known[text](int(g.start[i]), int(g.end[i])):
            continue
        kind, mine = KINDS[label[i] - 1], added.setdefault(text, [])
        if mine and joined[i] and mine[-1][4] == i - 1:
            mine[-1] = (kind, mine[-1][1], int(g.end[i]), False, i)
        else:
            mine.append((kind, int(g.start[i]), int(g.end[i]), False, i))
    for text, spans in added.items():
        out[text] = sorted(out[text] + [s[:4] for s in spans], key=lambda s: (KINDS.index(s[0]), s[1]))
    return out


#: Passages from which the random field learns, about, and the most characters of one.
TRAINING_PASSAGES, PASSAGE = 1000, 20_000


def learn_field(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", passages: int = TRAINING_PASSAGES, longest: int = PASSAGE) -> Field:
    """Fit the random field to the pattern labels of a fixed draw of about ``passages`` passages that hold digits or at signs.

    A text is one passage, or several if it has more than ``longest`` characters, so
    texts of every length take part and the draw has about ``passages * longest``
    characters at most.
    """
    rows = id_and_text(docs, id_col, text_col).where(F.col("text").rlike("[@0-9]"))
    parts = F.when(F.length("text") <= longest, F.array("text")).otherwise(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{longest}}}"), F.lit(0)))
    rows = rows.select(id_col, F.explode(parts).alias("text")).where(F.col("text").rlike("[@0-9]"))
    return fit_field(sorted(r.text for r in drawn(rows, passages, id_col, "text").select("text").collect()))


def find_personal(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``spans`` of personal data in every whole text.

    Null and empty texts have none.  Repeated rows and null ids are kept; other
    columns are left out.
    """
    return find_spans(docs, lambda texts: personal_spans(texts, field), CODES, 0, id_col, text_col)


def mask_personal(docs: DataFrame, field: Field, text_col: str = "text") -> DataFrame:
    """``docs``, all rows and columns kept, with personal data in its texts replaced by its kind."""
    return mask_spans(docs, lambda texts: personal_spans(texts, field), CODES, text_col)


def personal_data_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in all documents: counts, a digest of the pattern matches, all spans."""
    docs = documents(spark, base_dir)
    return span_digests(find_personal(docs, learn_field(docs)), KINDS)

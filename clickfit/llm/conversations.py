"""Repairing conversations whose turns are blank, repeated, cut short or out of order.

A well-formed conversation is ``(system? (user assistant)+)?``.  The cheapest edits that
make one are found by dynamic programming over its turns.  Edit sequences are linked
nodes that share their beginnings; equally cheap ones are compared at the first
edit where they differ, which their ancestors' rolling hashes find by bisection.

Turns of one conversation are spread by turn, so a long one is ordered by many tasks;
only one letter for each turn comes together before the texts are edited in a stream.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from clickfit.session import ensure_checkpoint_dir, ship_package

#: Costs of the edits; keeping a turn costs nothing.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: Turns as letters: four kinds of role (user, assistant, system, other) in four conditions.
ROLES, CONDITIONS = "uaso", ("fine", "truncated", "duplicate", "blank")
LETTERS = "ABCDEFGHIJKLMNOP"

#: What a well-formed conversation has had so far: nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)

#: The role that an added turn gets in each state, and the state that a role leads to.
NEXT_ROLE = {NOTHING: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
LEADS_TO = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}

#: Neighbouring roles that are in order.
IN_ORDER = ("su", "ua", "au")

HASH_BASE, HASH_MODULUS = 1_000_003, (1 << 61) - 1


class Edits:
    """A sequence of edits: its last letter, linked to the edits before it.

    ``up[i]`` is the sequence without its last 2^i letters.
    """

    __slots__ = ("letter", "size", "hash", "up")

    def __init__(self, before: Edits | None = None, letter: str = ""):
        self.letter, self.up = letter, []
        self.size, self.hash = (0, 0) if before is None else (before.size + 1, (before.hash * HASH_BASE + ord(letter)) % HASH_MODULUS)
        i = 0
        while before is not None:
            self.up.append(before)
            before = before.up[i] if i < len(before.up) else None
            i += 1

    def first(self, size: int) -> Edits:
        """The sequence of the first ``size`` letters."""
        node = self
        while node.size > size:
            node = node.up[(node.size - size).bit_length() - 1]
        return node

    def text(self) -> str:
        letters, node = [], self
        while node.size:
            letters.append(node.letter)
            node = node.up[0]
        return "".join(reversed(letters))


def precedes(a: Edits, b: Edits) -> bool:
    """Whether ``a`` comes before ``b`` in the order of their letters."""
    same, unlike = 0, min(a.size, b.size) + 1  # lengths of equal beginnings, and of ones that differ
    while unlike - same > 1:
        middle = (same + unlike) // 2
        if a.first(middle).hash == b.first(middle).hash:
            same = middle
        else:
            unlike = middle
    x, y, differs = a.first(same), b.first(same), None
    while x is not y and x.size:  # equal hashes are only trusted back to a common node
        differs = (x.letter, y.letter) if x.letter != y.letter else differs
        x, y = x.up[0], y.up[0]
    if differs is not None:
        return differs[0] < differs[1]
    if same == min(a.size, b.size):
        return a.size < b.size
    return a.first(same + 1).letter < b.first(same + 1).letter


Best = dict[int, tuple[int, Edits]]


def _offer(best: Best, state: int, cost: int, before: Edits, letter: str) -> bool:
    """Take the edits into ``best`` if they are the cheapest for ``state``, or come first among these."""
    known = best.get(state)
    if known is not None and known[0] < cost:
        return False
    edits = Edits(before, letter)
    if known is not None and known[0] == cost and not precedes(edits, known[1]):
        return False
    best[state] = (cost, edits)
    return True


def _with_inserts(best: Best) -> Best:
    """``best`` after turns may have been added."""
    waiting = sorted(best)
    while waiting:
        state = waiting.pop()
        cost, edits = best[state]
        after = LEADS_TO[state, NEXT_ROLE[state]]
        if _offer(best, after, cost + INSERT, edits, "I"):
            waiting.append(after)
    return best


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters (K, R, D, I) of the cheapest edits of ``turns``, the first ones in order of letters if several are.

    ``turns`` has a letter of :data:`LETTERS` for each turn.
    """
    best: Best = {NOTHING: (0, Edits())}
    for turn in turns:
        role, condition = divmod(LETTERS.index(turn), len(CONDITIONS))
        role, condition = ROLES[role], CONDITIONS[condition]
        after: Best = {}
        for state, (cost, edits) in _with_inserts(best).items():
            _offer(after, state, cost + DELETE, edits, "D")
            if condition in ("fine", "truncated"):
                extra = TRUNCATED if condition == "truncated" else 0
                if (state, role) in LEADS_TO:
                    _offer(after, LEADS_TO[state, role], cost + extra, edits, "K")
                _offer(after, LEADS_TO[state, NEXT_ROLE[state]], cost + REROLE + extra, edits, "R")
        best = after
    ends = [found for state, found in _with_inserts(best).items() if state in (NOTHING, ASSISTANT)]
    cost = min(c for c, _ in ends)
    final, *others = [e for c, e in ends if c == cost]
    for other in others:
        final = other if precedes(other, final) else final
    return cost, final.text()


def audit(turns: str) -> tuple:
    """Blank, duplicate, truncated turns and illegal neighbours; cost and letters of the edits that repair them."""
    blank, duplicate, truncated = (sum(turns.count(x) for x in LETTERS[CONDITIONS.index(c) :: len(CONDITIONS)]) for c in ("blank", "duplicate", "truncated"))
    roles = "".join(ROLES[LETTERS.index(t) // len(CONDITIONS)] for t in turns)
    illegal = sum(roles[i : i + 2] not in IN_ORDER for i in range(len(roles) - 1))
    return blank, duplicate, truncated, illegal, *cheapest_edits(turns)


FOUND = ("blank", "duplicate", "truncated", "illegal", "cost")


@dataclass(frozen=True)
class Names:
    """Columns of a table of turns."""

    conversation: str = "conv_id"
    turn: str = "turn"
    role: str = "role"
    text: str = "text"


#: Columns that order the turns of a conversation.
ORDER = ("turn", "role", "start", "digest")


def _turns(table: DataFrame, names: Names) -> DataFrame:
    """The turns under fixed names, a missing role or text as one space, and what orders turns with one number."""
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    own = F.col(names.conversation).alias("conv_id")
    rows = table.select(own, F.col(names.turn).cast("long").alias("turn"), filled(names.role).alias("role"), filled(names.text).alias("text"))
    return rows.withColumns({"start": F.substring("text", 1, 64), "digest": F.xxhash64("role", "text")})


def _letter(seen: Column) -> Column:
    """A turn's letter; ``seen`` tells whether an earlier turn is equal."""
    last = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), -1, 1)
    role = F.instr(F.lit(ROLES[:3]), F.substring("role", 1, 1))
    role = F.when((role == 0) | (F.col("role") == ""), len(ROLES)).otherwise(role) - 1
    condition = F.when(last == "", 3).when(seen, 2).when(~last.isin(*".!?"), 1).otherwise(0)
    return F.substring(F.lit(LETTERS), role * len(CONDITIONS) + condition + 1, F.lit(1))


def _letters_in_order(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` of every conversation: the letters of its turns in order.

    Sorted partitions are cut into runs of one conversation, so a long conversation
    is ordered by several tasks and only its letters meet.
    """
    rows = rows.repartitionByRange("conv_id", *ORDER).sortWithinPartitions("conv_id", *ORDER)
    rows = rows.select("conv_id", F.monotonically_increasing_id().alias("at"), "letter")

    def runs(stream):
        for batch in stream:
            if batch.num_rows:
                ends = pc.run_end_encode(batch.column(0)).run_ends.to_numpy()
                first = pa.array([0, *ends[:-1]])
                letters = "".join(batch.column(2).to_pylist())
                parts = [letters[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(first), batch.column(1).take(first), pa.array(parts)], names=["conv_id", "at", "part"])

    schema = T.StructType([*rows.schema.fields[:2], T.StructField("part", T.StringType())])
    parts = F.sort_array(F.collect_list(F.struct("at", "part")))
    return rows.mapInArrow(runs, schema).groupBy("conv_id").agg(F.array_join(F.transform(parts, lambda x: x["part"]), "").alias("turns"))


def audits(table: DataFrame, names: Names = Names()) -> DataFrame:
    """For every conversation its faults, and the cheapest edits that repair it.

    Columns: ``conv_id``, ``gaps`` (turn numbers left out), the ``blank``, ``duplicate``
    and ``truncated`` turns (each counts for its first fault), ``illegal`` neighbours,
    ``cost``, and ``audit``, a letter for each edit: K keep, R change the role, D delete,
    I add an empty turn.

    Turns follow each other by number, null first, then by role and text.  A null role
    or text is one space.  Turns without a conversation id make up one conversation.
    """
    ensure_checkpoint_dir(table.sparkSession)
    ship_package(table.sparkSession)
    rows = _turns(table, names)
    earlier = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn")) > 1
    short = rows.withColumn("letter", _letter(F.lit(False))).withColumn("again", _letter(F.lit(True))).drop("text")  # whole texts stay where they are
    small = short.select("conv_id", *ORDER, F.when(earlier, F.col("again")).otherwise(F.col("letter")).alias("letter")).checkpoint()
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    numbers = small.groupBy("conv_id").agg(gaps.alias("gaps")).withColumnRenamed("conv_id", "own")
    whole = _letters_in_order(small).join(numbers, F.col("conv_id").eqNullSafe(F.col("own"))).select("conv_id", "gaps", "turns")

    def judge(stream):
        known = lru_cache(maxsize=1 << 14)(audit)  # most conversations are short and alike
        for batch in stream:
            found = [(known if len(t) <= 64 else audit)(t) for t in batch.column(2).to_pylist()]
            columns = [pa.array(x) for x in zip(*found, strict=True)] or [*[pa.array([], pa.int64())] * len(FOUND), pa.array([], pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["conv_id", "gaps", *FOUND, "audit"])

    longs = [T.StructField(c, T.LongType()) for c in FOUND]
    return whole.mapInArrow(judge, T.StructType([*whole.schema.fields[:2], *longs, T.StructField("audit", T.StringType())])).checkpoint()


ROLE_NAMES = {"u": "user", "a": "assistant"}


def _edited(letters: str):
    """The edits of one conversation, turn by turn: for each turn sent in, the turns that take its place.

    Yields lists of (edit, role, text); the first answers no turn, but holds what is added before all.
    """
    state, place, out = NOTHING, 0, []
    while True:
        while letters[place : place + 1] == "I":
            role = NEXT_ROLE[state]
            out.append(("I", ROLE_NAMES[role], ""))
            state, place = LEADS_TO[state, role], place + 1
        role, text = yield out
        edit, out = letters[place], []
        place += 1
        if edit != "D":
            new = role[:1] if edit == "K" else NEXT_ROLE[state]
            out.append((edit, role if edit == "K" else ROLE_NAMES[new], text))
            state = LEADS_TO[state, new]


def repaired(table: DataFrame, found: DataFrame, names: Names = Names()) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` (from 1), ``edit``, ``role``, ``text``.

    ``found`` has the :func:`audits` of the same table.  Every conversation lies in one
    partition, in order; it is read as a stream behind its edits and never held as a whole.
    """
    turns = _turns(table, names).select("conv_id", F.lit(1).alias("kind"), *ORDER, "text")
    first = found.select("conv_id", F.lit(0), F.lit(None).cast("long"), F.lit(""), F.lit(""), F.lit(0).cast("long"), "audit").toDF(*turns.columns)
    rows = first.union(turns).repartition("conv_id").sortWithinPartitions("conv_id", "kind", *ORDER).select("conv_id", "kind", "role", "text")
    fields = "place long, edit string, role string, text string"
    schema = T.StructType([rows.schema["conv_id"], *T.StructType.fromDDL(fields).fields])
    target = to_arrow_schema(schema)

    def edit(stream):
        edits, place = None, 0
        for batch in stream:
            out = []
            for own, kind, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if kind == 0:
                    edits, place = _edited(text), 0
                for turn in next(edits) if kind == 0 else edits.send((role, text)):
                    place += 1
                    out.append((own, place, *turn))
            columns = list(zip(*out, strict=True)) or [[]] * len(target)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, target, strict=True)], schema=target)

    return rows.mapInArrow(edit, schema)


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from the rows of :func:`repaired` as they lie."""
    schema = T.StructType([turns.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])

    def digest(stream):
        own, total = None, None
        for batch in stream:
            done = []
            for conv_id, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text")), strict=True):
                if place == 1:
                    if total is not None:
                        done.append((own, total.hexdigest()))
                    own, total = conv_id, hashlib.sha256()
                total.update(("\n" if place > 1 else "").encode() + f"{role}:{text}".encode())
            yield _digest_rows(done, schema)
        if total is not None:
            yield _digest_rows([(own, total.hexdigest())], schema)

    return turns.mapInArrow(digest, schema)


def _digest_rows(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    target = to_arrow_schema(schema)
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(target)], schema=target)


def repair_report(table: DataFrame, names: Names = Names()) -> DataFrame:
    """:func:`audits` of every conversation, with ``repaired_sha256``, a digest of its repaired turns."""
    found = audits(table, names)
    own = digests(repaired(table, found, names)).withColumnRenamed("conv_id", "own")
    joined = found.join(own, F.col("conv_id").eqNullSafe(F.col("own")), "left")
    return joined.select(*found.columns, F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))

"""Conversation repair against a search over all edits; all turns are made up for these tests."""

import hashlib
import heapq
import random

from clickfit.llm import conversations as C


def cheapest(turns):
    """Cheapest edits of (role, condition) pairs, by a search in the order of cost and letters."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, letters, at, have = heapq.heappop(heap)
        state = have[-1:]  # the last role is all that matters, apart from a first system turn
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in ("", "a"):
            return cost, letters, have
        new = "a" if state == "u" else "u"
        heapq.heappush(heap, (cost + 2, letters + "I", at, have + new))
        if at < len(turns):
            role, condition = turns[at]
            heapq.heappush(heap, (cost + 3, letters + "D", at + 1, have))
            if condition in ("fine", "truncated"):
                extra = int(condition == "truncated")
                if role == new or (role == "s" and not state):
                    heapq.heappush(heap, (cost + extra, letters + "K", at + 1, have + role))
                heapq.heappush(heap, (cost + 2 + extra, letters + "R", at + 1, have + new))


def expected(rows):
    """Counts, edits and digest of one conversation's turns (turn, role, text)."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        left = text.rstrip(" \t\n\v\f\r")
        condition = "blank" if not left else "duplicate" if (role, text) in seen else "truncated" if left[-1] not in ".!?" else "fine"
        seen.add((role, text))
        turns.append((role[0] if role[0] in "uas" else "o", condition))
    cost, letters, roles = cheapest(turns)
    lines, left = [], iter(rows)
    kept = iter(roles)
    for edit in letters:
        row = None if edit == "I" else next(left)
        if edit != "D":
            role = {"u": "user", "a": "assistant"}.get(next(kept))
            lines.append(f"{row[1] if edit == 'K' else role}:{'' if row is None else row[2]}")
    numbers = [t for t, *_ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    count = lambda c: sum(x == c for _, x in turns)
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_up(r, size):
    texts = ["Hello there.", "What?", "cut off", "", " \n", None, "Yes. ", "Größe!\n", "a" * 100 + "."]
    return [(r.choice([None, *range(size + 2)]), r.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), r.choice(texts)) for _ in range(size)]


def test_repair_equals_a_search_over_all_edits(spark):
    r = random.Random(8)
    talks = {i: made_up(r, r.randint(1, 9)) for i in range(300)} | {None: made_up(r, 5), 900: [(i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(700)]}
    rows = [(i, *turn, "x") for i, turns in talks.items() for turn in turns]
    r.shuffle(rows)
    table = spark.createDataFrame(rows, "talk long, turn int, role string, text string, letter string").repartition(6)
    found = C.repair_report(table, C.Names("talk")).collect()
    assert {row[0]: tuple(row)[1:] for row in found} == {i: expected(turns) for i, turns in talks.items()}


def test_equal_costs_take_the_first_letters():
    r = random.Random(1)
    for _ in range(3000):
        turns = "".join(r.choice(C.LETTERS) for _ in range(r.randint(0, 8)))
        pairs = [(C.ROLES[i // 4], C.CONDITIONS[i % 4]) for i in map(C.LETTERS.index, turns)]
        assert C.cheapest_edits(turns) == cheapest(pairs)[:2]


def test_a_clash_of_hashes_is_noticed(monkeypatch):
    monkeypatch.setattr(C, "HASH_MODULUS", 2)
    a, b = C.Edits(), C.Edits()
    for x, y in zip("KKDKRKK", "KKIKRKD", strict=True):
        a, b = C.Edits(a, x), C.Edits(b, y)
    assert C.precedes(a, b) and not C.precedes(b, a)


def test_an_empty_table(spark):
    assert C.repair_report(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0

"""Turn repair, vector codes and exact copies against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import Counter

import numpy as np
import pytest

from hireflow.llm.exact_index import exact_copies, text_index
from hireflow.llm.part_codes import code_digests, compressed
from hireflow.llm.turn_repair import repair_digests, repaired_conversations

SPACE = " \t\n\x0b\x0c\r"
TURNS = "conv_id long, turn long, role string, text string, cost string, signature string"


def grammar_allows(initials, role, ending=False):
    """Whether ``role`` may come after ``initials``, or whether they may end there; roles are initials."""
    last = initials[-1] if initials else ""
    return last in ("", "a") if ending else role in {"": "su", "s": "u", "u": "a", "a": "u"}[last]


def plain_repair(turns):
    """Faults and cheapest repair by a search that keeps whole audits and results."""
    seen, faults = set(), []
    for _, role, text in turns:
        body = text.strip(SPACE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(heap)
        if at == len(turns) and grammar_allows(last, "", ending=True):
            return faults, cost, audit, list(out)
        if (at, last) in done:
            continue
        done.add((at, last))
        for role in ("user", "assistant"):
            if grammar_allows(last, role[0]):
                heapq.heappush(heap, (cost + 5, audit + "I", at, role[0], (*out, (role, ""))))
        if at == len(turns):
            continue
        _, role, text = turns[at]
        heapq.heappush(heap, (cost + 2, audit + "D", at + 1, last, out))
        if faults[at] not in ("blank", "duplicate"):
            extra = 5 * (faults[at] == "truncated")
            for new, price in ((role, 0), ("user", 1), ("assistant", 1)):
                if new and grammar_allows(last, new[0]):
                    letter = "R" if price else "K"
                    heapq.heappush(heap, (cost + extra + price, audit + letter, at + 1, new[0], (*out, (new, text))))


def made_up_turns():
    """Invented turns with every fault, odd roles, ties, repeats, NULLs and one very long conversation."""
    rng = random.Random(5)
    rows = []
    for conv in range(250):
        for turn in range(rng.randrange(9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", "User", None])
            text = rng.choice(["Fine.", "Well? ", "Yes!\n", "cut off", "", " \t", "other.", None, "é.", "x. y"])
            rows.append((conv, rng.choice([turn, turn, turn, turn + 3, None]), role, text, "c", None))
    rows += [(900, n, "user" if n % 2 else "assistant", f"{n}." if n % 7 else "x", None, "s") for n in range(3000)]
    return rows + rows[:20] + [(None, 0, "user", "Hi.", None, None)]


def test_repairs_are_the_cheapest(spark):
    rows = made_up_turns()
    ids = spark.createDataFrame([(r[0],) for r in rows] + [(901,)], "conv_id long")
    got = {r["conv_id"]: r for r in repair_digests(spark.createDataFrame(rows, TURNS).repartition(5), ids).collect()}
    chats = {r[0]: [] for r in rows} | {901: []}
    for conv, turn, role, text, *_ in rows:
        chats[conv].append((turn, role or "", text or ""))
    assert got.keys() == chats.keys()
    for conv, turns in chats.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        faults, cost, audit, out = plain_repair(turns)
        numbers = {t[0] for t in turns if t[0] is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        digest = hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()
        expected = (conv, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)
        assert tuple(got[conv]) == expected


def test_repair_returns_the_turns(spark):
    rows = [(1, 0, "user", "Hello.", "", ""), (1, 1, "user", "Hi there.", "", "")]
    row = repaired_conversations(spark.createDataFrame(rows, TURNS)).first()
    assert (row["audit"], row["cost"], [tuple(t) for t in row["repaired"]]) == ("KR", 1, [("user", "Hello."), ("assistant", "Hi there.")])
    assert repaired_conversations(spark.createDataFrame([], TURNS)).count() == 0


VECTORS = "vec_id long, embedding array<float>, label int, x string, code string"


def plain_codes(rows, parts, entries, rounds):
    """Lloyd's rounds in whole numbers with every distance computed."""
    kept = sorted(((i, np.floor(np.array(v, np.float64) * 256).astype(int).tolist(), label) for i, v, label in rows), key=lambda r: r[:2])
    x = np.array([r[1] for r in kept]).reshape(len(kept), parts, -1)
    books = x[:entries].copy()
    for turn in range(rounds + 1):
        far = ((x[:, None] - books[None]) ** 2).sum(axis=3)
        found, least = far.argmin(axis=1), far.min(axis=1)
        if turn < rounds:
            for p in range(parts):
                for e in range(len(books)):
                    if (found[:, p] == e).any():
                        books[e, p] = np.floor_divide(x[found[:, p] == e, p].sum(axis=0), (found[:, p] == e).sum())
    errors = Counter()
    for (_, _, label), error in zip(kept, least.sum(axis=1).tolist()):
        errors[label] += error
    digest = hashlib.sha256(",".join(map(str, books.swapaxes(0, 1).ravel().tolist())).encode()).hexdigest()
    return Counter((i, "".join(f"{c:02x}" for c in code), error, errors[label], digest) for (i, _, label), code, error in zip(kept, found.tolist(), least.sum(axis=1).tolist()))


@pytest.mark.parametrize("n", [5, 700])
def test_codes_equal_those_with_all_distances(spark, n):
    rng = np.random.default_rng(n)
    rows = [(int(i), rng.normal(scale=0.2, size=32).astype(np.float32).tolist(), int(i) % 3 or None) for i in rng.permutation(n)]
    rows += [(n + i, rows[0][1], 1) for i in range(n // 3)] + rows[:4]
    odd = [(-1, None, 1), (-2, [None] + [0.0] * 31, 1), (-3, [float("nan")] * 32, 1), (-4, [float("inf")] * 32, 2), (-5, [], 1), (n * 2, [0.5] * 16, 1)]
    df = spark.createDataFrame([(*r, "x", None) for r in rows + odd], VECTORS).repartition(6)
    assert Counter(tuple(r) for r in code_digests(df).collect()) == plain_codes(rows, 16, 64, 2)


def test_no_vectors_and_huge_components(spark):
    assert code_digests(spark.createDataFrame([], VECTORS)).count() == 0
    rows = [(i, [3e38 * (-1) ** i] * 16, 1, "", "") for i in range(3)]
    codes, books = compressed(spark.createDataFrame(rows, VECTORS))
    assert books.shape == (16, 3, 1) and [r["error"] for r in codes.collect()] == [0, 0, 0]


DOCS = "doc_id long, text string, key string, bucket string, keep_id string"


@pytest.mark.parametrize("key_bits, entries", [(63, 1_000_000), (63, 20), (4, 20)])
def test_copies_equal_a_plain_grouping(spark, key_bits, entries):
    """With keys of 4 bits nearly all texts share their key with another one."""
    rng = random.Random(8)
    texts = [None, "", " ", "A", "a", "é", "é", "x" * 400_000, "x" * 399_999 + "y", *(f"text {rng.randrange(120)}" for _ in range(300)), *["hot"] * 200]
    rows = [(i, t, "k", "b", None) for i, t in enumerate(texts)]
    rows += [(None, "only without id", "", "", ""), (None, "hot", "", "", "")]
    df = spark.createDataFrame(rows, DOCS).repartition(5)
    size, last = Counter(t or "" for _, t, *_ in rows), {}
    for i, t, *_ in rows:
        last[t or ""] = max(last.get(t or "", -1), -1 if i is None else i)
    expected = Counter()
    for i, t, *_ in rows:
        keep = last[t or ""] if last[t or ""] >= 0 else None
        expected[i, keep, size[t or ""], i == keep, hashlib.sha256((t or "").encode()).hexdigest()] += 1
    assert Counter(tuple(r) for r in exact_copies(df, key_bits, entries).collect()) == expected
    index = text_index(df, key_bits, entries)
    if key_bits == 63:
        assert index.groupBy("bucket").count().agg({"count": "max"}).first()[0] <= entries
        assert index.filter("chain > 1").isEmpty()
    else:
        assert not index.filter("chain > 1").isEmpty()
    assert index.count() == len(size)
    assert exact_copies(df.limit(0)).count() == 0

"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from tests.llm.texts import odd_texts, table
from tickvault.llm.periodic_runs import find_runs, periodic_runs, run_summary
from tickvault.llm.recompression import common_extensions, rewrite


def all_runs(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(least, 2 * p):
                found.setdefault((i, j - i + p), p)
            i = max(j, i + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random) -> list[int]:
    words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.choice([0, 1, 5, 30, 90]))]
    if words:
        a = rng.randrange(len(words))
        words += [words[a + i % (len(words) - a)] for i in range(rng.randrange(120))]
    return words


def test_runs_of_repetitive_texts():
    rng = random.Random(1)
    for _ in range(150):
        texts = [repetitive(rng) for _ in range(rng.randint(1, 8))]
        text, *runs = find_runs([np.array(t, np.int64) for t in texts])
        got = [[] for _ in texts]
        for t, *r in zip(text, *runs):
            got[t].append(tuple(map(int, r)))
        assert got == [all_runs(t) for t in texts]


def test_common_extensions():
    rng = random.Random(2)
    for _ in range(60):
        words = [0, *(w + 2 for w in repetitive(rng)), 1]
        levels = rewrite(np.array(words), 2)
        pairs = [(i, j) for i in range(len(words)) for j in range(len(words)) if i != j][:4000]
        got = common_extensions(levels, *np.array(pairs).T)
        for (i, j), n in zip(pairs, got):
            assert words[i: i + n] == words[j: j + n] and words[i + n: i + n + 1] != words[j + n: j + n + 1]


def test_periodic_texts(spark):
    # Made up: sentences that say the same again and again.
    loops = ["so it goes " * 40, "a b\ta b\na b " * 2, "start " + "x y z Ä 日 " * 3 + "end", "one two " * 5, "w " * 12, "w " * 11, "A a " * 6, None, "", "  \n"]
    texts = [*odd_texts(60), *loops]
    docs = table(spark, texts)
    want = {}
    for r in docs.collect():
        words = (r.text or "").encode().split()
        runs, kept = all_runs(words), [True] * len(words)
        for s, n, p in runs:
            kept[s + p: s + n] = [False] * (n - p)
        want[r.doc_id] = runs, b" ".join(w for w, k in zip(words, kept) if k).decode()
    found = periodic_runs(docs)
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(want) and any(runs for runs, _ in want.values())
    for r in run_summary(found).collect():
        runs, left = want[r.doc_id]
        assert [tuple(x) for x in rows[r.doc_id].runs] == runs and rows[r.doc_id].collapsed_text == left
        top = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *top)
        assert r.exponent_milli == (1000 * top[1] // top[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()


def test_rows_without_id_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "x " * 12, "clash"), (None, None, "clash")], "doc_id long, text string, runs string")
    assert sorted(len(r.runs) for r in periodic_runs(docs).collect()) == [0, 1]
    assert run_summary(periodic_runs(docs.limit(0))).collect() == []

"""Periodic runs against a search of every lag."""

from __future__ import annotations

import random
import re

import numpy as np

from kasira.llm import periodic


def runs_of(words):
    """All runs, by comparing the words at every lag."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(periodic.MIN_WORDS, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def samples(draw):
    yield from ([], [0], [0] * 12, [0] * 11, [0, 1] * 40)
    short, long = [0], [0, 1]
    while len(long) < 200:
        short, long = long, long + short   # squares of every Fibonacci length
    yield long
    for _ in range(600):
        words = []
        while len(words) < draw.randint(0, 90):
            words += [draw.randint(0, 2) for _ in range(draw.randint(1, 14))] * draw.randint(1, 6)
        yield words


def test_runs_equal_search_of_every_lag():
    for words in samples(random.Random(4)):
        found = periodic.find_runs(np.array(words, np.int64))
        assert list(zip(*(c.tolist() for c in found), strict=True)) == runs_of(words)


def test_collapsed_texts(spark):
    texts = [None, "", " \n\t ", "one", "a b c d " * 5, " x  a b\na b a b a b a b  a b a b end", "é " * 13 + "z",
             "all words of this text differ so nothing is dropped from it at all"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "k " * 20, None), (3, "one", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = periodic.collapse_runs(docs).collect()
    assert len(got) == len(rows)
    for (doc_id, text, _), row in zip(rows, got, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert (row.doc_id, [tuple(r) for r in row.runs]) == (doc_id, runs)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    digests = {r.doc_id: r for r in periodic.run_digests(periodic.collapse_runs(docs)).collect()}
    assert digests[0].n_runs == 0 and digests[0].start is None
    assert (digests[4].start, digests[4].length, digests[4].period, digests[4].exponent_milli) == (0, 20, 4, 5000)
    assert periodic.collapse_runs(docs.limit(0)).count() == 0

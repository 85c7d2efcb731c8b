"""Runs against a plain search over every period, on words built to hold many of them."""

import random
import re

import numpy as np
import pytest

from eventide.llm.periodic_runs import periodic_runs, range_successor

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(words):
    """All (start, length, period) with the smallest period repeated four times or more."""
    n, found = len(words), []
    for p in range(1, n // 4 + 1):
        i = 0
        while i < n - p:
            if words[i] != words[i + p]:
                i += 1
                continue
            end = i
            while end < n - p and words[end] == words[end + p]:
                end += 1
            length = end - i + p
            smaller = any(all(words[k] == words[k + q] for k in range(i, i + length - q)) for q in range(1, p))
            if length >= max(6, 4 * p) and not smaller:
                found.append((i, length, p))
            i = end
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_texts(seed, n):
    """Words of small alphabets, with repeated stretches of every period and partial ones at their edges."""
    r = random.Random(seed)
    out = []
    for _ in range(n):
        words = []
        for _ in range(r.randint(0, 5)):
            letters = r.choice(["ab", "abc", "a", "abcdefghijklmnop"])
            unit = [r.choice(letters) for _ in range(r.choice([1, 2, 3, 4, 5, 7, 8, 9, 13, 16, 17, 25]))]
            words += [r.choice(letters) for _ in range(r.randint(0, 9))]
            words += (unit * 8)[r.randint(0, 3):r.randint(3, 5) * len(unit) + r.randint(0, 4)]
        out.append(r.choice(["", "\n"]) + r.choice([" ", "\n", " \t"]).join(words))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_brute_force(spark, seed):
    texts = made_texts(seed, 400) + [None, "", " ", "a " * 5, "a " * 6, "é " * 3000, "x y " * 2 + "x", "a\u0085 " * 9]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = periodic_runs(docs.repartition(3)).collect()
    assert len(got) == len(texts)
    for row in got:
        words = WORD.findall(texts[row.doc_id] or "")
        want = brute_force(words) if len(words) < 2000 else [(0, len(words), 1)]
        assert [tuple(r) for r in row.runs] == want, texts[row.doc_id]
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a " * 8), (1, "a " * 8), (None, "b")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, len(r.runs), r.collapsed) for r in periodic_runs(docs).collect())
    assert got == [(0, 0, "b"), (1, 1, "a"), (1, 1, "a")]
    assert periodic_runs(docs.limit(0)).collect() == []


def test_range_successor():
    r = np.random.default_rng(5)
    values = r.permutation(200)
    low = r.integers(0, 200, 500)
    high = np.minimum(low + r.integers(0, 60, 500), 200)
    over = r.integers(0, 200, 500)
    want = [min((v for v in values[a:b] if v > o), default=-1) for a, b, o in zip(low, high, over, strict=True)]
    assert range_successor(values, low, high, over).tolist() == want

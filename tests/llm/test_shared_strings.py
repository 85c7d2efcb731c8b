"""Removed bytes against a plain count of every string of the given length."""

import random
from collections import Counter

import pytest

from eventide.llm import shared_strings as S


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


def made_texts(seed, n, length):
    """Random prose with passages that are cut, changed by a character or repeated in one text."""
    r = random.Random(seed)
    letters = lambda k: "".join(r.choice("abcdeß \n") for _ in range(k))
    passages = [letters(r.choice([length - 1, length, length + 1, 2 * length, 5 * length])) for _ in range(8)]
    passages += ["a" * 3 * length, "abc" * length]
    out = []
    for _ in range(n):
        text = ""
        for _ in range(r.randint(0, 4)):
            p = r.choice(passages)[r.choice([0, 0, 1, 7]):]
            if r.random() < .4:
                i = r.randrange(len(p))
                p = p[:i] + r.choice("xy") + p[i + 1:]
            text += letters(r.choice([0, 1, 30, length])) + p
        out.append(text)
    return out


@pytest.mark.parametrize("seed,length,crowded", [(1, 32, 99), (2, 32, 3), (3, 40, 10), (4, 96, 0), (5, 400, 5000)])
def test_equals_brute_force(spark, monkeypatch, seed, length, crowded):
    monkeypatch.setattr(S, "CROWDED_ROWS", crowded)
    monkeypatch.setattr(S.W, "BATCH_BYTES", 3000)
    monkeypatch.setattr(S, "COMPARED_ROWS", 50)
    texts = made_texts(seed, 120, length) + [None, "", "a" * length, "é" * 4 * length, "unlike " + "z" * (length - 2)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in S.remove_shared_strings(docs.repartition(5), length).collect()}
    want = brute_force(texts, length)
    assert [got[i] for i in range(len(texts))] == want
    assert 0 < sum(w[1] for w in want) < sum(w[0] for w in want)


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    r = random.Random(9)
    a, b, c = ("".join(r.choice("abcdef") for _ in range(50)) for _ in range(3))
    docs = spark.createDataFrame([(1, a), (1, a), (2, b), (2, c), (None, c + "!"), (None, "x" + b)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, bytes(r.kept)) for r in S.remove_shared_strings(docs, 40).collect())
    assert got == [(0, b"!"), (0, b"x"), (1, b""), (1, b""), (2, b""), (2, b"")]
    assert S.remove_shared_strings(docs.limit(0), 40).collect() == []
    with pytest.raises(ValueError):
        S.remove_shared_strings(docs, 50)

"""Removed words against a brute-force search for windows of earlier documents."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import words as W
from eventide.llm.recompression import LENGTH, picked_symbols, remove_repeats, shared_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_texts(seed, n):
    """Random prose from a few words, with copied passages, runs and periodic stretches."""
    r = random.Random(seed)
    vocabulary = ["a", "b", "the", "ß", "zz", "of"] + [f"w{i}" for i in range(200)]
    prose = lambda k: [r.choice(vocabulary) for _ in range(k)]
    passages = [prose(r.choice([12, 13, 14, 30, 60])) for _ in range(8)] + [["a"] * 40, ["a", "b"] * 20, ["x"] * 13]
    out = []
    for _ in range(n):
        words = []
        for _ in range(r.randint(0, 4)):
            words += prose(r.randint(0, 40)) + r.choice(passages)[r.randint(0, 3):]
        out.append(r.choice(["", " ", "\n"]) + r.choice([" ", "\n", " \t"]).join(words) + r.choice(["", " "]))
    return out + [None, "", out[0], "a " * 500]


def brute_force(rows):
    first = {}
    key = lambda d: float("inf") if d is None else d
    for d, text in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - LENGTH + 1):
            w = tuple(words[i:i + LENGTH])
            first[w] = min(first.get(w, float("inf")), key(d))
    out = []
    for d, text in rows:
        words = WORD.findall(text or "")
        gone = {i + j for i in range(len(words) - LENGTH + 1) for j in range(LENGTH)
                if first[tuple(words[i:i + LENGTH])] < key(d)}
        out.append((d, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    texts = made_texts(seed, 150)
    random.Random(seed).shuffle(texts)
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, texts[9]), (7, texts[7]), (None, texts[3]), (None, "new " * 20)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string").repartition(5)
    got = [tuple(r) for r in remove_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(brute_force(rows), key=str)


def test_equal_windows_pick_equal_symbols():
    texts = [t or "" for t in made_texts(3, 400)]
    data, offsets = W.text_bytes(pa.array(texts))
    starts, ends = W.spans(data, offsets, W.SPACE)
    h, owner = W.hash_spans(data, starts, ends), W.owners(starts, offsets)
    at, symbol = picked_symbols(h, owner, LENGTH)
    window = W.windows(h, LENGTH)[at]
    pairs = np.unique(np.stack([window, symbol]), axis=1)
    assert pairs.shape[1] == len(np.unique(window))


@pytest.mark.parametrize("size", [1, 2, 3, 100])
def test_shared_rows_do_not_depend_on_the_batches(size):
    # symbol 1 may go on from the range before, and 5 into the next
    rows = [(1, 7)] * 5 + [(2, 1), (3, 1), (3, 1), (3, 4), (3, 6), (4, 2), (4, 2), (5, 9), (5, 9)]
    table = pa.table({"symbol": [s for s, _ in rows], "doc": [d for _, d in rows]})
    found = {(s, d) for batch in shared_rows(table.to_batches(max_chunksize=size))
             for s, d in zip(*(c.to_pylist() for c in batch.columns), strict=True)}
    assert found == {(1, 7), (3, 1), (3, 4), (3, 6), (5, 9)}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0

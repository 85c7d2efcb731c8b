"""Repetition measures against a plain-Python statement of the rules."""

import re
from collections import Counter

import pytest

from eventide.llm.repetition import repetition_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# texts made up for the test
TEXTS = [
    None, "", " \n\t ", "one", "a b c a b c", "a a a a a a",
    "line one here\nline one here\n\n \nline one here \nline one here",
    "é über 日本 #tag *x* <b> |\r\nü\r\nü\r\n", "x" * 5000, "no\x0bbreak\x0cthere is one",
    " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i % 30}" for i in range(60)),
    "\n".join(["the same long line of a page footer"] * 3 + [f"word{i} and" for i in range(80)]),
    " ".join(f"w{i}" for i in range(300)) + " alpha beta gamma delta eps zeta" * 2,
]


def state(text, limits, line_limit):
    words = WORD.findall(text or "")
    size = max(1, sum(map(len, words)))

    def covered(n):
        grams = Counter(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
        return {i + j for i in range(len(words) - n + 1) if grams[tuple(words[i:i + n])] > 1 for j in range(n)}

    seen, dup, dup_chars = set(), 0, 0
    for line in (text or "").split("\n"):
        found = WORD.findall(line)
        if found and line in seen:
            dup += 1
            dup_chars += sum(map(len, found))
        seen.add(line)
    repeat = len(covered(3))
    failed = len(words) < 50 or 100 * repeat > 50 * len(words)
    shares = {n: sum(len(words[i]) for i in covered(n)) / size for n in limits}
    kept = not failed and dup_chars / size <= line_limit and all(shares[n] <= m for n, m in limits.items())
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, repeat, failed, kept)


@pytest.mark.parametrize("parts", [1, 3])
def test_measures_equal_the_plain_statement(spark, parts):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(3, TEXTS[4], None)]
    limits = {5: 0.15, 7: 0.13, 10: 0.10}
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(parts)
    got = repetition_rules(docs, ngram_limits=limits).collect()
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r[c] for c in columns) == state(r["text"], limits, 0.20), r["text"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repetition_rules(docs).count() == 0

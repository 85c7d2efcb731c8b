"""Quality rules on repetition: characters inside duplicated n-grams and lines.

Each task hashes the words of a batch of texts in numpy and finds, per text,
the word windows of several lengths that occur more than once.  Texts are
judged alone, so the job has no shuffle.

Edge cases: a null or empty text has no words and fails the length rule; rows
with equal ids are judged one by one; a column of the input that is named like
a result column is replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventide.llm import words as W
from eventide.llm.stages import prepare
from eventide.session import table_path

# Largest share of a text's word characters inside n-grams that occur twice or
# more, by n-gram length, and inside repeated lines.
NGRAM_LIMITS = {5: 0.15, 7: 0.13, 10: 0.10}
LINE_LIMIT = 0.20
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

METRICS = [("n_words", T.LongType(), pa.int64()), ("word_chars", T.LongType(), pa.int64()),
           ("n_symbols", T.LongType(), pa.int64()), ("n_dup_lines", T.LongType(), pa.int64()),
           ("n_repeat_words", T.LongType(), pa.int64()), ("base_failed", T.BooleanType(), pa.bool_()),
           ("kept", T.BooleanType(), pa.bool_()), ("dup_line_share", T.DoubleType(), pa.float64()),
           ("dup_ngram_share", T.DoubleType(), pa.float64())]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur more than once."""
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _covered(h: np.ndarray, owner: np.ndarray, salt: np.ndarray, n: int) -> np.ndarray:
    """Marks the words inside an n-word window that its own text holds twice or more."""
    inside = W.within(owner, n)
    change = np.zeros(len(h) + 1, np.int64)
    if inside.any():
        at = np.flatnonzero(inside)
        at = at[_repeated(W.mix(W.windows(h, n)[at] ^ salt[at]))]
        change[at] += 1
        change[at + n] -= 1
    return np.cumsum(change[:-1]) > 0


def measure(texts: pa.Array, ngram_limits: dict[int, float], line_limit: float) -> dict[str, np.ndarray]:
    """All repetition measures of a batch of texts."""
    data, offsets = W.text_bytes(texts)
    rows = len(offsets) - 1
    starts, ends = W.spans(data, offsets, W.SPACE)
    owner = W.owners(starts, offsets)
    count = lambda which, weights=None: np.bincount(which, weights, rows).astype(np.int64)
    chars_to = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    chars = chars_to[ends] - chars_to[starts]
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    h = W.hash_spans(data, starts, ends)
    salt = W.mix(np.arange(1, rows + 1, dtype=np.uint64))
    out = {"n_words": count(owner), "word_chars": count(owner, chars),
           "n_symbols": count(W.owners(np.flatnonzero(symbol[data]), offsets)),
           "n_repeat_words": count(owner[_covered(h, owner, salt[owner], 3)])}

    # lines that hold a word and equal an earlier line of their text
    ls, le = W.spans(data, offsets, W.NEWLINE)
    first_word, next_word = np.searchsorted(starts, ls), np.searchsorted(starts, le)
    full = next_word > first_word
    ls, le, first_word, next_word = ls[full], le[full], first_word[full], next_word[full]
    line_owner = W.owners(ls, offsets)
    keys = W.mix(W.hash_spans(data, ls, le) ^ salt[line_owner])
    _, first = np.unique(keys, return_index=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    word_chars_to = np.concatenate(([0], np.cumsum(chars)))
    line_chars = word_chars_to[next_word] - word_chars_to[first_word]
    out["n_dup_lines"] = count(line_owner[later])

    size = np.maximum(out["word_chars"], 1)
    out["dup_line_share"] = count(line_owner[later], line_chars[later]) / size
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (
        100 * out["n_repeat_words"] > MAX_REPEAT_PERCENT * out["n_words"])
    good = ~out["base_failed"] & (out["dup_line_share"] <= line_limit)
    worst = np.zeros(rows)
    for n, limit in ngram_limits.items():
        hit = _covered(h, owner, salt[owner], n)
        share = count(owner[hit], chars[hit]) / size
        good &= share <= limit
        worst = np.maximum(worst, share)
    return out | {"dup_ngram_share": worst, "kept": good}


def repetition_rules(docs: DataFrame, text: str = "text", carry: list[str] | None = None,
                     ngram_limits: dict[int, float] = NGRAM_LIMITS,
                     line_limit: float = LINE_LIMIT) -> DataFrame:
    """The ``carry`` columns of ``docs`` (default: all) and the repetition measures of each row.

    ``kept`` is false for texts under 50 words, with over half of their words
    in repeated three-word windows, or over one of the limits.
    """
    names = [m[0] for m in METRICS]
    carry = [c for c in (docs.columns if carry is None else carry) if c not in names]
    prepare(docs.sparkSession)
    source = docs.select(*carry, docs[text].alias("__text"))

    def run(batches):
        for batch in batches:
            for part in W.slices(batch, "__text"):
                got = measure(part.column("__text"), ngram_limits, line_limit)
                yield pa.RecordBatch.from_arrays(
                    part.columns[:len(carry)] + [pa.array(got[n], t) for n, _, t in METRICS],
                    carry + names)

    schema = T.StructType(source.schema.fields[:len(carry)] + [T.StructField(n, t) for n, t, _ in METRICS])
    return source.mapInArrow(run, schema)


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and the keep decision for every document."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return repetition_rules(docs, carry=["doc_id"])

"""Find and collapse periodic stretches of words, such as a phrase said over and over.

A run is a stretch of words that repeats with its smallest period at least four
times and cannot be longer on either side.  Each text is searched by internal
pattern matching:

1. A suffix array orders the places whose next ``SHORT`` words occur again in
   the same text.  Doubling the compared width sorts it; places that have become
   unique need no further sorting.
2. At every width, each block of that many words asks for its next occurrence.
   Equal blocks are one interval of the suffix array, and a wavelet tree over the
   array finds the least place in it behind the block (a range successor).
3. An occurrence within a block's own width overlaps or touches it, so their
   distance is a period.  Blocks of one run give the same distance in a
   progression, which is joined, extended word by word and then measured.

Blocks start at every half width.  A run of period ``p`` and four repeats always
holds a block of a width from ``p`` to ``2 * p`` whose next occurrence is ``p``
words on, so no run is missed.

Edge cases: a null or empty text has no words and no runs; equal rows and equal
ids are searched row by row; a text of any length is searched as a whole; other
columns are not read; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm import words as W
from eventide.llm.stages import prepare

REPEATS = 4
LEAST_WORDS = 6
SHORT = 4
SALT = np.uint64(0x9E6C63D0876A9A67)


def block_intervals(h: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, ...]:
    """The suffix array of repeated places, and per block its place, width and interval in the array."""
    n = len(h)
    at = np.flatnonzero(W.within(owner, SHORT))
    name = W.mix(W.windows(h, SHORT)[at] ^ (owner[at].astype(np.uint64) * SALT))
    order = np.argsort(name)
    name, place = name[order], at[order]
    same = name[1:] == name[:-1]
    again = np.zeros(len(place), bool)
    again[1:] |= same
    again[:-1] |= same
    name, place = name[again], place[again]
    suffixes = place.copy()
    slot = np.arange(len(place))
    # places that occur once keep a rank of their own
    rank = len(place) + np.arange(n + 1)
    new = np.ones(len(place), bool)
    new[1:] = name[1:] != name[:-1]
    asked, width = [(place[:0],) * 4], SHORT
    while len(place):
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(place)))
        low = np.repeat(slot[first], size)
        rank[place] = low
        size = np.repeat(size, size)
        suffixes[slot] = place
        go_on = size > 1
        slot, place, low, size = slot[go_on], place[go_on], low[go_on], size[go_on]
        block = place % (width // 2) == 0
        asked.append((place[block], np.full(block.sum(), width), low[block], (low + size)[block]))
        after = rank[place + width]
        order = np.lexsort((after, low))
        place, after = place[order], after[order]
        new = np.ones(len(place), bool)
        new[1:] = (low[1:] != low[:-1]) | (after[1:] != after[:-1])
        width *= 2
    return suffixes, *(np.concatenate(x) for x in zip(*asked, strict=True))


def _levels(values: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """A wavelet tree from its highest bit: per level, how many zeros precede each entry, and all zeros."""
    for bit in range(bits - 1, -1, -1):
        one = (values >> bit) & 1 == 1
        zeros = np.concatenate(([0], np.cumsum(~one)))
        yield bit, zeros, int(zeros[-1])
        values = np.concatenate((values[~one], values[one]))


def range_successor(values: np.ndarray, low: np.ndarray, high: np.ndarray, over: np.ndarray) -> np.ndarray:
    """The least of ``values[low:high]`` greater than ``over``, for every query; -1 where there is none."""
    bits = int(max(values.max(initial=0), over.max(initial=0)) + 1).bit_length()
    least, a, b, skip = over + 1, low, high, np.zeros(len(low), np.int64)
    for bit, zeros, total in _levels(values, bits):
        one = (least >> bit) & 1 == 1
        za, zb = zeros[a], zeros[b]
        skip += np.where(one, zb - za, 0)
        a, b = np.where(one, total + a - za, za), np.where(one, total + b - zb, zb)
    none = skip >= high - low
    a, b, found = low, high, np.zeros(len(low), np.int64)
    for bit, zeros, total in _levels(values, bits):
        za, zb = zeros[a], zeros[b]
        one = skip >= zb - za
        skip = skip - np.where(one, zb - za, 0)
        found |= one.astype(np.int64) << bit
        a, b = np.where(one, total + a - za, za), np.where(one, total + b - zb, zb)
    return np.where(none, -1, found)


def _extended(h: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray, first: np.ndarray,
              last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Widen stretches whose words equal those ``period`` further on, as far as their text allows."""
    start, end = start.copy(), end.copy()
    going = np.arange(len(start))
    while len(going):
        going = going[start[going] > first[going]]
        going = going[h[start[going] - 1] == h[start[going] - 1 + period[going]]]
        start[going] -= 1
    going = np.arange(len(start))
    while len(going):
        going = going[end[going] + period[going] < last[going]]
        going = going[h[end[going]] == h[end[going] + period[going]]]
        end[going] += 1
    return start, end


def runs(h: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs, in order of start and period; starts count from the first text."""
    suffixes, place, width, low, high = block_intervals(h, owner)
    if not len(place):
        return np.zeros((0, 3), np.int64)
    period = range_successor(suffixes, low, high, place) - place
    close = (period > 0) & (period <= width)
    place, width, period = place[close], width[close], period[close]
    if not len(place):
        return np.zeros((0, 3), np.int64)
    # blocks of one period that overlap or touch are one stretch
    order = np.lexsort((place, period))
    place, width, period = place[order], width[order], period[order]
    shift = period * (len(h) + 1)
    reach = np.maximum.accumulate(shift + place + width)
    new = np.ones(len(place), bool)
    new[1:] = (period[1:] != period[:-1]) | ((shift + place)[1:] > reach[:-1])
    first = np.flatnonzero(new)
    start, period, end = place[first], period[first], (reach - shift)[np.append(first[1:], len(place)) - 1]
    text = owner[start]
    start, end = _extended(h, start, end, period, np.searchsorted(owner, text), np.searchsorted(owner, text, "right"))
    length = end - start + period
    found = np.stack((start, length, period), 1)[length >= np.maximum(LEAST_WORDS, REPEATS * period)]
    found = np.unique(found, axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch, "text"):
            data, offsets = W.text_bytes(part.column("text"))
            starts, ends = W.spans(data, offsets, W.SPACE)
            owner = W.owners(starts, offsets)
            found = runs(W.hash_spans(data, starts, ends), owner)
            start, length, period = found.T
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            kept = np.cumsum(change[:-1]) == 0
            text = owner[start]
            rows = pa.StructArray.from_arrays([pa.array(start - np.searchsorted(owner, text)), pa.array(length),
                                               pa.array(period)], ["start", "length", "period"])
            lists = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=part.num_rows))))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(lists, pa.int32()), rows),
                 W.joined(data, starts[kept], ends[kept], owner[kept], part.num_rows)], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed) for every row.

    ``runs`` lists (start, length, period) in words, by start and period;
    ``collapsed`` is the text's words, joined by single spaces, with only the
    first period of each run.
    """
    prepare(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(_search, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its longest run, and digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("size"), r["start"].alias("start"), r["period"].alias("period"))))
    said = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).select("*", longest.alias("longest"))
    length = -F.col("longest.size")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        length.alias("length"), F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(said, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

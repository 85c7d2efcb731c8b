"""Remove every long byte string that occurs more than once, found by merging suffix orders.

1. Each string of ``length`` bytes picks an anchor in its first half: the place
   with the least hash.  Equal strings pick the same one, so anchors, about one
   in ``length / 4`` bytes, stand for all strings.
2. Every shard of texts sorts the suffixes at its anchors, in symbols of
   ``length / 8`` bytes, and keeps with each the symbol before it, as a
   Burrows-Wheeler transform does.  Suffixes whose whole surroundings are equal
   within a shard are settled there; one of them goes on.
3. The sorted shards are merged by ranges.  A task starts with the shards side by
   side and refines this interleave symbol by symbol: suffixes stay together as
   long as their prefix is common, and one that is left alone drops out.  What
   remains are the repeated intervals, which the symbol before and the symbols
   behind them divide once more.
4. Only there can equal strings lie.  The bytes around these anchors are compared
   for each string, and all bytes of repeated strings go.  Where very many
   anchors share an interval, their strings are shared out one by one instead.

Edge cases: a null or empty text has no bytes; a text shorter than ``length`` is
kept; rows with equal ids, or without one, are texts of their own, so repeated
rows remove each other; a text of any length is searched as a whole; other
columns are not read; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import words as W
from eventide.llm.stages import prepare, stored
from eventide.operators.broadcast import broadcast_if_small
from eventide.session import table_path

LENGTH = 400
GRAM = 16
#: Rows whose surroundings are compared at once, and rows in a group from which its strings are dealt out by name.
COMPARED_ROWS, CROWDED_ROWS = 8192, 1 << 16
LEFT, RIGHT = np.uint64(0x8F14D8A1C9C2B3E7), np.uint64(0xC2B0E5A94D1F7763)
ANCHORS = ("first long, second long, third long, fourth long, before long, behind long, extent long, "
           "doc long, version long, at int, low int, high int, settled boolean")


class Strings:
    """Hashes of any substrings of some bytes."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * W._powers(len(data)), out=self.sums[1:])
        self.inverse = W._powers(len(data) + 1, pow(W.BASE, -1, 1 << 64))

    def hashes(self, start: np.ndarray | slice, end: np.ndarray | slice, size: np.ndarray | int) -> np.ndarray:
        return W.mix((self.sums[end] - self.sums[start]) * self.inverse[start] + np.uint64(size))


def anchors(strings: Strings, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors, each with the first and the last start of the strings that pick it."""
    total, half = int(offsets[-1]), length // 2
    if total < length:
        return (np.zeros(0, np.int64),) * 3
    count = total - GRAM + 1
    gram = strings.hashes(slice(0, count), slice(GRAM, total + 1), GRAM)
    # the place is part of the value, so that the last one of equal grams wins
    low_bits = np.uint64(0xFFFFFFFF)
    least = (gram & ~low_bits) | (low_bits - np.arange(count, dtype=np.uint64))
    width = 1
    while 2 * width <= half:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < half:
        least = np.minimum(least[:width - half], least[half - width:])
    size = np.diff(offsets)
    inside = np.zeros(total + 1, np.int8)
    long = size >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - length + 1, -1)
    start = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    at = (low_bits - (least[start] & low_bits)).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = at[1:] != at[:-1]
    first = np.flatnonzero(new)
    return at[first], start[first], start[np.append(first[1:], len(start)) - 1]


def _repeated(*names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of sorted columns begin a new value, and which share theirs with a neighbour."""
    new = np.ones(len(names[0]), bool)
    new[1:] = False
    for name in names:
        new[1:] |= name[1:] != name[:-1]
    shared = ~new
    shared[:-1] |= ~new[1:]
    return new, shared


def shard_order(length: int):
    """The anchors of each shard of texts in the order of their suffixes."""
    symbol, half = length // 8, length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                data, offsets = W.text_bytes(part.column("text"))
                strings = Strings(data)
                at, low, high = anchors(strings, offsets, length)
                names = [strings.hashes(at + k * symbol, at + (k + 1) * symbol, symbol) for k in range(4)]
                # strings that begin a symbol or more before the anchor hold the one before it,
                # and all others hold the three symbols behind the first four
                left, right = low <= at - symbol, high > at - symbol
                before, behind = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
                before[left] = strings.hashes(at[left] - symbol, at[left], symbol) | np.uint64(1)
                behind[right] = strings.hashes(at[right] + half, at[right] + half + 3 * symbol, 3 * symbol) | np.uint64(1)
                extent = W.mix(strings.hashes(low, high + length, (high + length - low).astype(np.uint64))
                               ^ (at - low).astype(np.uint64))
                order = np.lexsort((extent, *names[::-1]))
                new, settled = _repeated(*(n[order] for n in names), extent[order])
                owner = np.searchsorted(offsets, at, "right") - 1
                place = offsets[owner]
                columns = [x[order].view(np.int64) for x in (*names, before, behind, extent)]
                columns += [part.column(c).to_numpy()[owner[order]] for c in ("doc", "version")]
                columns += [(x - place)[order].astype(np.int32) for x in (at, low, high)]
                # a settled suffix other than the first of its kind is not merged
                columns[0] = pa.array(columns[0], mask=~new)
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(settled)],
                                                 [c.split()[0] for c in ANCHORS.split(", ")])
    return run


def merge_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the shards' suffixes of one range, and keep those that share half a string or more."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    column = {c: table.column(c).to_numpy() for c in table.column_names}
    names = [column[c] for c in ("first", "second", "third", "fourth")]
    # an interval at the edge of the range may go on in the next one
    edge = (names[0] == names[0].min()) | (names[0] == names[0].max())
    together, block = np.arange(table.num_rows), np.zeros(table.num_rows, np.int64)
    for name in names:
        order = np.lexsort((name[together], block))
        together, block = together[order], block[order]
        new, shared = _repeated(block, name[together])
        keep = shared | edge[together]
        together, block = together[keep], np.cumsum(new)[keep]
    extent = column["extent"][together]
    order = np.lexsort((extent, block))
    together, block = together[order], block[order]
    new, settled = _repeated(block, extent[order])
    settled |= column["settled"][together]
    core = W.mix(names[0].view(np.uint64) ^ W.mix(names[1].view(np.uint64) ^ W.mix(
        names[2].view(np.uint64) ^ W.mix(names[3].view(np.uint64)))))[together]
    sides = []
    for name, salt in (("before", LEFT), ("behind", RIGHT)):
        symbol = column[name][together]
        order = np.flatnonzero(new & (symbol != 0))
        order = order[np.lexsort((symbol[order], block[order]))]
        _, shared = _repeated(block[order], symbol[order])
        order = order[shared | edge[together[order]]]
        group = W.mix(core ^ W.mix(symbol.view(np.uint64) ^ salt)).view(np.int64)
        alone = np.ones(len(together), bool)
        alone[order] = False
        sides.append(pa.array(group, mask=alone))
    rows = {c: column[c][together] for c in ("doc", "version", "at", "low", "high")}
    out = pa.table({**rows, "settled": settled, "left": sides[0], "right": sides[1]})
    yield from out.filter(pa.compute.or_(out["settled"], pa.compute.or_(
        out["left"].is_valid(), out["right"].is_valid()))).to_batches()


def named_strings(strings: Strings, start: np.ndarray, end: np.ndarray, length: int):
    """All strings that begin from ``start`` to ``end`` by name; of equal ones only the first keeps its name."""
    size = end - start + 1
    at = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
    name = strings.hashes(at, at + length, length)
    order = np.argsort(name)
    new, shared = _repeated(name[order])
    return pa.array(name[order].view(np.int64), mask=~new), at[order], np.repeat(np.arange(len(start)), size)[order], shared


def surroundings(length: int):
    """Per anchor and side, the bytes in which strings of one group can differ.

    Strings of crowded groups are rows of their own, in groups of equal ones; those
    that are repeated in one shard of texts come without a group, too.
    """
    symbol, half = length // 8, length // 2
    names = ["group", "doc", "version", "start", "ahead", "strings", "bytes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                data, offsets = W.text_bytes(part.column("text"))
                asked = part.column("asked")
                strings = Strings(data)
                owner = np.repeat(np.arange(part.num_rows), asked.value_lengths().to_numpy())
                asked = asked.flatten()
                at, low, high = (asked.field(i).to_numpy() + offsets[owner] for i in range(3))
                for side, start, end, from_, to in (
                        (3, low, np.minimum(high, at - symbol), at - symbol, at + half),
                        (4, np.maximum(low, at - symbol + 1), high, at, at + half + 3 * symbol)):
                    group, crowded = asked.field(side), asked.field(side + 2).is_valid().to_numpy(zero_copy_only=False)
                    on = group.is_valid().to_numpy(zero_copy_only=False) & ~crowded
                    if crowded.any():
                        name, place, row, again = named_strings(strings, start[crowded], end[crowded], length)
                        own = owner[crowded][row]
                        for group_, chosen in ((name, name.is_valid().to_numpy(zero_copy_only=False)), (None, again)):
                            rows = int(chosen.sum())
                            yield pa.RecordBatch.from_arrays(
                                [pa.nulls(rows, pa.int64()) if group_ is None else group_.filter(pa.array(chosen)),
                                 part.column("doc").take(pa.array(own[chosen])),
                                 part.column("version").take(pa.array(own[chosen])),
                                 pa.array((place - offsets[own])[chosen].astype(np.int32)), pa.array(np.zeros(rows, np.int32)),
                                 pa.array(np.ones(rows, np.int32)), pa.array([b""] * rows, pa.binary())], names)
                    a, b, c, d = start[on], from_[on], to[on], end[on] + length
                    # the bytes from a to b and from c to d, one after the other
                    sizes = np.stack((b - a, d - c), 1).ravel()
                    begins = np.stack((a, c), 1).ravel()
                    ends = np.cumsum(sizes)
                    taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)
                    to_bytes = np.concatenate(([0], ends[1::2])).astype(np.int64)
                    pieces = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), len(a), [None, pa.py_buffer(to_bytes), pa.py_buffer(data[taken])])
                    own = owner[on]
                    yield pa.RecordBatch.from_arrays(
                        [group.filter(pa.array(on)), part.column("doc").take(pa.array(own)),
                         part.column("version").take(pa.array(own)), pa.array((a - offsets[own]).astype(np.int32)),
                         pa.array((at[on] - a).astype(np.int32)),
                         pa.array((end[on] - a + 1).astype(np.int32)), pieces.cast(pa.binary())], names)
    return run


def equal_strings(table: pa.Table) -> pa.Table:
    """First and last start of the strings that occur more than once in their group."""
    pieces = table.column("bytes").combine_chunks().cast(pa.large_binary())
    data, offsets = W.text_bytes(pieces.view(pa.large_string()))
    count = table.column("strings").to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(count)), count)
    step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    size = (np.diff(offsets) - count + 1)[row]
    start = offsets[row] + step
    # equal strings lie equally far before the anchor
    ahead = table.column("ahead").to_numpy()[row] - step
    group = table.column("group").to_numpy().view(np.uint64)[row]
    name = W.mix(Strings(data).hashes(start, start + size, size.astype(np.uint64)) ^ W.mix(group + ahead.astype(np.uint64)))
    order = np.argsort(name)
    found = np.zeros(len(name), bool)
    found[order] = _repeated(name[order])[1]
    edge = np.ones(len(name) + 1, bool)
    edge[1:-1] = row[1:] != row[:-1]
    first = np.flatnonzero(found & (edge[:-1] | ~np.append(False, found[:-1])))
    last = np.flatnonzero(found & (edge[1:] | ~np.append(found[1:], False)))
    own, begin = row[first], table.column("start").to_numpy()
    return pa.table({"doc": table.column("doc").to_numpy()[own], "version": table.column("version").to_numpy()[own],
                     "low": begin[own] + step[first].astype(np.int32), "high": begin[own] + step[last].astype(np.int32)})


def cut_strings(length: int):
    """Every text without the bytes of its repeated strings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                data, offsets = W.text_bytes(part.column("text"))
                lists = part.column("repeated")
                owner = np.repeat(np.arange(part.num_rows), lists.value_lengths().fill_null(0).to_numpy())
                low, high = (lists.flatten().field(i).to_numpy() + offsets[owner] for i in range(2))
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, low, 1)
                np.add.at(change, high + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                before = np.concatenate(([0], np.cumsum(gone)))
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                edges = offsets[:-1][offsets[:-1] < len(data)]
                begins[edges] = gone[edges]
                spans = np.concatenate(([0], np.cumsum(begins)))
                removed = np.diff(before[offsets])
                kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), part.num_rows, [
                    None, pa.py_buffer(offsets - before[offsets]), pa.py_buffer(data[~gone])])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed),
                     pa.array(np.diff(spans[offsets])), kept.cast(pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_shared_strings(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row.

    ``length`` is a multiple of 8 and at least 32.  ``kept`` holds the remaining
    bytes; a cut can split a character.
    """
    if length % 8 or length < 2 * GRAM:
        raise ValueError(f"length must be a multiple of 8 and at least {2 * GRAM}, not {length}")
    prepare(docs.sparkSession)
    key = ["doc", "version"]
    texts = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(doc_id).cast("long"), F.lit(-1)).alias("doc"),
        F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    suffixes = stored(texts.select(*key, "text").mapInArrow(shard_order(length), ANCHORS), "suffixes")
    merged = stored(suffixes.where("first is not null").repartitionByRange("first", "second", "third", "fourth", "extent")
                    .mapInArrow(merge_orders, "doc long, version long, at int, low int, high int, settled boolean, "
                                              "left long, right long"), "merged")
    crowded = broadcast_if_small(stored(
        merged.select(F.explode(F.array("left", "right")).alias("group")).where("group is not null")
        .groupBy("group").count().where(F.col("count") > CROWDED_ROWS), "crowded"))
    asked = merged.where("left is not null or right is not null")
    for side in ("left", "right"):
        asked = asked.join(crowded.select(F.col("group").alias(side), F.col("count").alias(f"{side}_rows")), side, "left")
    asked = asked.groupBy(*key).agg(F.collect_list(
        F.struct("at", "low", "high", "left", "right", "left_rows", "right_rows")).alias("asked"))
    around = stored(texts.join(asked, key).select(*key, "text", "asked").mapInArrow(
        surroundings(length), "group long, doc long, version long, start int, ahead int, strings int, bytes binary"), "around")
    buckets = around.count() // COMPARED_ROWS + 1
    equal = around.where("group is not null").groupBy(F.pmod("group", F.lit(buckets))).applyInArrow(
        equal_strings, "doc long, version long, low int, high int")
    settled = suffixes.where("settled").select(*key, "low", "high").union(
        merged.where("settled").select(*key, "low", "high")).union(
        around.where("group is null").select(*key, "start", "start")).union(equal)
    repeated = stored(settled.groupBy(*key).agg(F.collect_set(F.struct("low", "high")).alias("repeated")), "repeated")
    return texts.join(repeated, key, "left").select("doc_id", "text", "repeated").mapInArrow(
        cut_strings(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_shared_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is repeated anywhere, and a digest of what is left."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return remove_shared_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

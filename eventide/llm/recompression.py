"""Remove passages that repeat across documents, found by recompression.

Recompression rewrites a word sequence in levels: runs of one symbol become
one symbol, then pairs of a left-hand and a right-hand symbol do.  A new
symbol is named by a hash of what it replaces, so all tasks name equal runs
and pairs alike without talking to each other.  Whether a symbol forms depends
only on the words around it; wherever a long passage repeats, its interior is
rewritten to the same symbols.

0. Texts that equal an earlier document's as a whole are set aside.
1. Every window of ``length`` words picks one symbol that its own words fully
   determine; equal windows pick the same.  (A window inside a long run may
   have none and stands for itself.)  Symbols go by the words they depend on.
2. One range-partitioned sort finds the symbols that several documents share.
   It splits a symbol that very many documents hold over several tasks.
3. Only windows with a shared symbol are compared, by their hash, to find the
   first document that each starts in.
4. Each document drops the words inside windows that start in an earlier one.

Edge cases: a null or empty text has no words; rows with equal ids count as
one document, so they never remove each other's words; a null id counts as the
last document; other columns are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import words as W
from eventide.llm.components import with_total
from eventide.llm.stages import passing, prepare, stored
from eventide.operators.broadcast import broadcast_if_small
from eventide.session import table_path

LENGTH = 13
LEVELS = 2
LAST = (1 << 63) - 1
BROADCAST_BYTES = 128 << 20
RUN, PAIR = np.uint64(0x8CB92BA72F3D8DD7), np.uint64(0xAEF17502108EF2D9)


def recompress(h: np.ndarray, owner: np.ndarray, levels: int = LEVELS):
    """First and last+1 word that each symbol of the highest level depends on, in order."""
    n = len(h)
    doc_start = np.searchsorted(owner, owner, "left")
    doc_end = np.searchsorted(owner, owner, "right")
    name, own, begin = h, owner, np.arange(n)
    needs_from, needs_to = begin, begin + 1
    for _ in range(levels):
        new_run = np.ones(len(name), bool)
        new_run[1:] = (name[1:] != name[:-1]) | (own[1:] != own[:-1])
        first = np.flatnonzero(new_run)
        last = np.append(first[1:], len(name)) - 1
        side = (name[first] >> np.uint64(23)) & np.uint64(1)
        count = (last - first).astype(np.uint64)
        run = np.where(count > 0, W.mix(name[first] * RUN + count), name[first])
        opens = np.zeros(len(first), bool)
        opens[:-1] = (side[:-1] == 0) & (side[1:] == 1) & (own[first[1:]] == own[first[:-1]])
        at = np.flatnonzero(opens)
        run[at] = W.mix(run[at] * PAIR + run[at + 1])
        last[at] = last[at + 1]
        keep = np.ones(len(first), bool)
        keep[at + 1] = False
        first, last, name = first[keep], last[keep], run[keep]
        # a symbol also depends on both neighbours; beyond a document's edge there is none
        before, after = np.maximum(first - 1, 0), np.minimum(last + 1, len(own) - 1)
        word = begin[first]
        alone = (first == 0) | (own[before] != own[first])
        needs_from = np.where(alone, doc_start[word] - 1, needs_from[before])
        alone = (last == len(own) - 1) | (own[after] != own[last])
        needs_to = np.where(alone, doc_end[word] + 1, needs_to[after])
        own, begin = own[first], word
    return needs_from, needs_to


def picked_symbols(h: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows inside one text, and the symbol that each picks."""
    at = np.flatnonzero(W.within(owner, length))
    if not len(at):
        return at, np.zeros(0, np.uint64)
    needs_from, needs_to = recompress(h, owner)
    low = np.searchsorted(needs_from, at, "left")
    high = np.searchsorted(needs_to, at + length, "right")
    powers, inverse = W._powers(len(h)), W._powers(len(h) + 1, pow(W.BASE, -1, 1 << 64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(h * powers)))
    a, b = np.clip(needs_from, 0, len(h)), np.clip(needs_to, 0, len(h))
    symbol = W.mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
    best = W.mix(W.windows(h, length)[at] ^ RUN)
    for j in range(int((high - low).max())):
        seen = np.flatnonzero(low + j < high)
        found = symbol[low[seen] + j]
        best[seen] = found if j == 0 else np.minimum(best[seen], found)
    return at, best


def _read(texts: pa.Array):
    data, offsets = W.text_bytes(texts)
    starts, ends = W.spans(data, offsets, W.SPACE)
    return data, offsets, starts, ends, W.hash_spans(data, starts, ends), W.owners(starts, offsets)


def _listed(values: np.ndarray, owner: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Which values stand in the list of their own row."""
    salt = W.mix(np.arange(1, len(lists) + 1, dtype=np.uint64))
    rows = np.repeat(np.arange(len(lists)), pa.compute.fill_null(pa.compute.list_value_length(lists), 0))
    listed = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    return np.isin(W.mix(values ^ salt[owner]), W.mix(listed ^ salt[rows]))


def _pairs(values: np.ndarray, docs: np.ndarray, name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(docs)], [name, "doc"])


def shared_rows(batches):
    """The rows of sorted (symbol, doc) batches whose symbol several documents hold.

    The ends of a task's range may go on in the next, so they count as shared.
    """
    held_symbol, held_doc = np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = None
    for batch in batches:
        symbol = np.concatenate((held_symbol, batch.column("symbol").to_numpy()))
        doc = np.concatenate((held_doc, batch.column("doc").to_numpy()))
        new = np.ones(len(symbol), bool)
        new[1:] = (symbol[1:] != symbol[:-1]) | (doc[1:] != doc[:-1])
        symbol, doc = symbol[new], doc[new]
        same = symbol[1:] == symbol[:-1]
        shared = np.zeros(len(symbol), bool)
        shared[1:] |= same
        shared[:-1] |= same
        if edge is None and len(symbol):
            edge = symbol[0]
        # the range's first symbol can fill many batches, and its row can still be held after them
        shared |= symbol == edge
        # the last row waits for the next batch; one row stands for all before it
        if len(symbol) > 1:
            yield _pairs(symbol[:-1][shared[:-1]].view(np.uint64), doc[:-1][shared[:-1]], "symbol")
            if shared[-1]:
                yield _pairs(symbol[-1:].view(np.uint64), doc[-1:], "symbol")
        held_symbol, held_doc = symbol[-1:], doc[-1:]
    if len(held_symbol):
        yield _pairs(held_symbol.view(np.uint64), held_doc, "symbol")


def shared_symbols(texts: DataFrame, length: int) -> DataFrame:
    """(doc, symbols): the picked symbols of each document that another one may hold too."""
    def pick(batches):
        for batch in batches:
            for part in W.slices(batch, "text"):
                *_, h, owner = _read(part.column("text"))
                at, symbol = picked_symbols(h, owner, length)
                own = owner[at]
                new = np.ones(len(at), bool)
                new[1:] = (symbol[1:] != symbol[:-1]) | (own[1:] != own[:-1])
                yield _pairs(symbol[new], part.column("doc").to_numpy()[own[new]], "symbol")

    with passing(texts.mapInArrow(pick, "symbol long, doc long"), "symbols") as picked:
        return stored(picked.repartitionByRange("symbol", "doc").sortWithinPartitions("symbol", "doc")
                      .mapInArrow(shared_rows, "symbol long, doc long")
                      .groupBy("doc").agg(F.collect_set("symbol").alias("symbols")), "shared-symbols")


def later_copies(texts: DataFrame) -> DataFrame:
    """(doc, digest) of the texts that an earlier document holds as a whole."""
    digests = texts.where("text is not null").select("doc", F.md5("text").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    return digests.join(first.where("first < last"), "digest").where("first < doc").select(
        "doc", "digest", F.lit(True).alias("copy")).distinct()


def remove_repeats(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept): every text without the repeated passages of earlier documents.

    ``kept`` holds the remaining words, joined by single spaces.
    """
    prepare(docs.sparkSession)
    texts = docs.select(F.coalesce(doc_id, F.lit(LAST)).cast("long").alias("doc"), F.col(text).alias("text"))

    def hashed(batches):
        for batch in batches:
            for part in W.slices(batch, "text"):
                *_, h, owner = _read(part.column("text"))
                at, symbol = picked_symbols(h, owner, length)
                hit = _listed(symbol, owner[at], part.column("symbols"))
                yield _pairs(W.windows(h, length)[at[hit]], part.column("doc").to_numpy()[owner[at[hit]]], "window")

    def cut(batches):
        for batch in batches:
            for part in W.slices(batch, "text"):
                data, offsets, starts, ends, h, owner = _read(part.column("text"))
                at = np.flatnonzero(W.within(owner, length))
                copy = part.column("digest").is_valid().to_numpy(zero_copy_only=False)
                at = at[copy[owner[at]] | _listed(W.windows(h, length)[at], owner[at], part.column("windows"))]
                change = np.zeros(len(h) + 1, np.int64)
                change[at] += 1
                change[at + length] -= 1
                kept = np.cumsum(change[:-1]) == 0
                n = np.bincount(owner, minlength=part.num_rows)
                s, e, own = starts[kept], ends[kept], owner[kept]
                # each kept word with the byte after it, except a text's last one
                more = np.zeros(len(s), np.int64)
                more[:-1] = own[1:] == own[:-1]
                edge = np.zeros(len(data) + 1, np.int8)
                edge[s] += 1
                np.add.at(edge, e + more, -1)
                taken = np.cumsum(edge[:-1], dtype=np.int8) > 0
                clean = np.where(W.SPACE[data], np.uint8(0x20), data)[taken]
                to = np.concatenate(([0], np.cumsum(np.bincount(own, e - s + more, part.num_rows)))).astype(np.int64)
                texts = pa.LargeStringArray.from_buffers(part.num_rows, pa.py_buffer(to), pa.py_buffer(clean))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(n), pa.array(n - np.bincount(own, minlength=part.num_rows)),
                     texts.cast(pa.string())], ["doc", "n_words", "n_removed", "kept"])

    copies = broadcast_if_small(stored(later_copies(texts), "copies"), BROADCAST_BYTES)
    digested = texts.withColumn("digest", F.md5("text"))
    single = digested.join(copies, ["doc", "digest"], "left_anti").select("doc", "text")
    found = stored(single.join(shared_symbols(single, length), "doc").select("doc", "text", "symbols")
                   .mapInArrow(hashed, "window long, doc long"), "windows")
    repeated = stored(with_total(found, "window", F.min("doc").alias("first"), found.count()).where("first < doc")
                      .groupBy("doc").agg(F.collect_set("window").alias("windows")), "repeated")
    marked = digested.join(copies, ["doc", "digest"], "left")
    return (marked.join(repeated, "doc", "left")
            .select("doc", "text", F.when(F.col("copy"), F.col("digest")).alias("digest"), "windows")
            .mapInArrow(cut, "doc long, n_words long, n_removed long, kept string")
            .select(F.nullif("doc", F.lit(LAST)).alias("doc_id"), "n_words", "n_removed", "kept"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of what is left."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

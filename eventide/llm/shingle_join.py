"""Exact Jaccard join on word shingles, as components of linked documents.

Two sets whose similarity reaches the threshold differ in few shingles, and
their sizes lie close together.  Documents therefore meet in size-banded
tiles: a band pair fixes how many shingles may differ, the hash range is cut
into one slice more than that, and any linked pair has an equal slice.

1. Each document gets its set's id and one hash per slice and band.  Equal
   sets are one node from here on.
2. Range-partitioned sorts, each of a part of the slices, chain the sets that
   share a slice; components of these chains are the candidate families.  Hot
   slices are split.
3. Families are compared in blocks of bounded size: hashed bitmaps bound each
   overlap from above, and sorted-array intersection decides what is left.
   Large families share some members among all blocks, so that copies connect
   at once; then only members outside the main component meet all others.

No link is lost, and no step gathers a family of unbounded size.

Edge cases: a text without words has no shingles and no links; one or two
words count as one shingle; rows with equal ids are joined row by row; a null
id never names a component unless all ids in it are null; other columns are
not read.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import words as W
from eventide.llm.components import connected_components, join_groups, with_total
from eventide.llm.stages import passing, prepare, stored
from eventide.operators.broadcast import broadcast_if_small
from eventide.session import table_path

WIDTH, PERCENT = 3, 90
# A block holds sets of about this many shingles in all; a set counts as LEAST at least.
BLOCK = 1 << 23
LEAST = 128
PIVOT_SHARE = 8
BROADCAST_BYTES = 32 << 20
ORDERS = 8
# Slices are sorted in this many parts, one after another, so that only one part's shuffle files are on disk.
PARTS = 4
LAST = (1 << 63) - 1
SALT = np.uint64(0xC2B2AE3D27D4EB4F)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted shingle hashes of every text, words compared without A-Z case."""
    data, offsets = W.text_bytes(texts)
    data = W.LOWER[data]
    starts, ends = W.spans(data, offsets, W.SPACE)
    h, owner = W.hash_spans(data, starts, ends), W.owners(starts, offsets)
    grams = W.windows(h, width)
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if 0 < b - a < width:
            out.append(W.mix(W.windows(h[a:b], b - a) ^ SALT))
        else:
            out.append(np.unique(grams[a:max(a, b - width + 1)]))
    return out


def set_id(s: np.ndarray) -> int:
    return int(W.mix(np.array([W.mix(s ^ SALT).sum() + np.uint64(len(s))], np.uint64)).view(np.int64)[0])


def band_slices(size: int, percent: int) -> tuple[int, list[tuple[int, int, int]]]:
    """The band of a set of this size, and its two tiles: (number, slices, slices that may be thin)."""
    low, band, out = 1, 0, []
    below = 1
    while len(out) < 2:
        high = low * 100 // percent
        if high >= size:
            # sets of a tile lie in its band or the one below, and differ in so many shingles at most
            slices = 2 * high * (100 - percent) // (100 + percent) + 1
            mean = below / slices
            thin = slices * math.exp(-mean) * (1 + (mean if _least(percent) == 2 else 0))
            spare = 0 if slices == 1 else math.ceil(thin + 2 * math.sqrt(thin))
            out.append((band, slices + spare, spare))
        below, low, band = low, high + 1, band + 1
    return out[0][0], out


def _least(percent: int) -> int:
    """Shingles that a slice must hold to say something; looser thresholds have smaller slices."""
    return 2 if percent >= 90 else 1


def slice_hashes(s: np.ndarray, tile: tuple[int, int, int], percent: int) -> np.ndarray:
    """One hash per slice of the set in one of its tiles.

    A thin slice would gather unrelated sets and is left out.  Linked sets
    agree in one slice more than may be thin.  A set with more thin slices is
    cut again in another order; two such sets both are, and meet there.
    """
    number, slices, spare = tile
    if slices == 1:
        return np.zeros(0, np.uint64)  # only equal sets can link, and they are one node already
    out = []
    for order in range(ORDERS):
        values = s if order == 0 else np.sort(W.mix(s + np.uint64(order) * SALT))
        part = ((values >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)
        sums, count = np.zeros(slices, np.uint64), np.bincount(part.astype(np.int64), minlength=slices)
        full = count > 0
        sums[full] = np.add.reduceat(W.mix(values ^ SALT), (np.cumsum(count) - count)[full])
        place = np.uint64((number * ORDERS + order) << 32) + np.arange(slices, dtype=np.uint64)
        good = (count >= _least(percent)) | (order == ORDERS - 1)
        out.append(W.mix(sums + W.mix(place ^ SALT))[good])
        if slices - int(good.sum()) <= spare:
            break
    return np.concatenate(out)


def _describe(width: int, percent: int):
    bands = {}

    def run(batches):
        for batch in batches:
            for part in W.slices(batch, "text"):
                sets = shingle_sets(part.column("text"), width)
                for n in {len(s) for s in sets} - bands.keys():
                    bands[n] = band_slices(max(n, 1), percent)
                columns = []
                for side in (0, 1):
                    hashes = [slice_hashes(s, bands[len(s)][1][side], percent) if len(s) else s for s in sets]
                    ends = np.cumsum([0] + [len(x) for x in hashes]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(
                        pa.array(ends), pa.array(np.concatenate(hashes).view(np.int64))))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([bands[len(s)][0] for s in sets], pa.int32()), *columns],
                    ["doc_id", "n_shingles", "set_id", "band", "slices", "next_slices"])
    return run


def _chain(batches):
    """Link neighbours with an equal slice.  Rows come sorted by slice; the first and the last
    slice of a task's range may go on in another task, so one of their sets is reported."""
    empty = np.zeros(0, np.int64)
    key, node = empty, empty
    batch_of = lambda at, a, b: pa.RecordBatch.from_arrays(
        [pa.array(x, pa.int64()) for x in (at, a, b)], ["slice", "a", "b"])
    first = True
    for batch in batches:
        key = np.concatenate((key[-1:], batch.column("slice").to_numpy()))
        node = np.concatenate((node[-1:], batch.column("set_id").to_numpy()))
        if first and len(key):
            yield batch_of(key[:1], node[:1], node[:1])
            first = False
        linked = (key[1:] == key[:-1]) & (node[1:] != node[:-1])
        a, b = node[:-1][linked], node[1:][linked]
        yield batch_of([None] * len(a), a, b)
    if len(key):
        yield batch_of(key[-1:], node[-1:], node[-1:])


def compare_block(width: int, percent: int):
    """Links of a block of texts as (set_id, least linked set_id in the block)."""
    def run(table: pa.Table) -> pa.Table:
        found = {}
        for batch in table.to_batches():
            for part in W.slices(batch, "text"):
                for wanted, s in zip(part.column("set_id").to_pylist(),
                                     shingle_sets(part.column("text"), width), strict=True):
                    if len(s) and set_id(s) == wanted:
                        found[wanted] = s
        ids = sorted(found, key=lambda i: len(found[i]))
        sets = [found[i] for i in ids]
        sizes = np.array([len(s) for s in sets], np.int64)
        bits = 1 << min(16, max(10, int(sizes.max(initial=1)).bit_length()))
        maps = np.zeros((len(sets), bits // 64), np.uint64)
        for row, s in zip(maps, sets, strict=True):
            full = np.zeros(bits, bool)
            full[(s % np.uint64(bits)).astype(np.int64)] = True
            row[:] = np.packbits(full).view(np.uint64)
        label = np.arange(len(sets))
        for i in range(len(sets)):
            end = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
            others = np.arange(i + 1, end)
            others = others[label[others] != label[i]]
            if not len(others):
                continue
            # every bit that only one side has is a shingle that the other lacks
            only_i = np.bitwise_count(maps[i] & ~maps[others]).sum(1, dtype=np.int64)
            only_j = np.bitwise_count(~maps[i] & maps[others]).sum(1, dtype=np.int64)
            most = np.minimum(sizes[i] - only_i, sizes[others] - only_j)
            for j in others[100 * most >= percent * (sizes[i] + sizes[others] - most)].tolist():
                if label[j] != label[i]:
                    at = np.minimum(np.searchsorted(sets[j], sets[i]), len(sets[j]) - 1)
                    same = int((sets[j][at] == sets[i]).sum())
                    if 100 * same >= percent * (len(sets[i]) + len(sets[j]) - same):
                        label[label == label[j]] = label[i]
        least = {}
        for i, lab in zip(ids, label.tolist(), strict=True):
            least[lab] = min(i, least.get(lab, i))
        return pa.table({"a": pa.array(ids, pa.int64()),
                         "b": pa.array([least[lab] for lab in label.tolist()], pa.int64())})
    return run


def _node(step: int):
    """A set is one node in each of its tiles, so that families keep to a range of sizes."""
    return F.xxhash64("set_id", F.col("band") + step)


def shared_slices(cut: DataFrame, part: int = 0, parts: int = 1) -> DataFrame:
    """Chains of nodes with an equal slice; many copies of one set are dealt to several tasks.

    Equal slices are in the same one of the ``parts``.
    """
    tiles = cut.where("set_id is not null").select(
        F.hash("doc_id").alias("spread"), F.explode(F.array(
            F.struct(_node(0).alias("node"), "slices"),
            F.struct(_node(1).alias("node"), F.col("next_slices").alias("slices")))).alias("x"))
    return (tiles.select(F.explode("x.slices").alias("slice"), F.col("x.node").alias("set_id"), "spread")
            .where(F.pmod("slice", F.lit(parts)) == part)
            .repartitionByRange("slice", "set_id", "spread").select("slice", "set_id")
            .sortWithinPartitions("slice", "set_id")
            .mapInArrow(_chain, "slice long, a long, b long").distinct())


def linked_sets(docs: DataFrame, described: DataFrame, chained: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b): links that connect all sets of a component."""
    ends = chained.where("slice is not null")
    across = ends.join(ends.groupBy("slice").agg(F.min("a").alias("least")), "slice").select("a", "least")
    families = connected_components(chained.where("slice is null").select("a", "b").union(across))
    known = described.where("set_id is not null").groupBy("set_id", "band").agg(
        F.min(F.coalesce("doc_id", F.lit(LAST))).alias("doc"),
        F.greatest(F.first("n_shingles"), F.lit(LEAST)).alias("weight")).select(
        F.explode(F.array(_node(0), _node(1))).alias("node"), "set_id", "doc", "weight")
    members = stored(families.join(known, "node"))
    members = stored(with_total(members, "component", F.sum("weight").alias("size"), members.count()))
    texts = docs.select(F.coalesce("doc_id", F.lit(LAST)).alias("doc"), "text")

    def compared(blocks: DataFrame) -> DataFrame:
        """``blocks`` has set_id, doc and the columns that name a block."""
        keys = [c for c in blocks.columns if c not in ("set_id", "doc")]
        return (texts.join(broadcast_if_small(blocks, BROADCAST_BYTES), "doc").select(*keys, "set_id", "text")
                .groupBy(*keys).applyInArrow(compare_block(width, percent), "a long, b long"))

    # a large family is dealt to blocks; its pivots are in all of them
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    pivot = F.pmod(F.xxhash64("node"), F.greatest(F.lit(1), F.floor(F.col("size") * PIVOT_SHARE / BLOCK))) == 0
    own = F.pmod(F.hash("node"), blocks)
    dealt = members.select("set_id", "doc", "component", F.explode(F.when(
        (F.col("size") > BLOCK) & pivot, F.sequence(F.lit(0), blocks - 1)).when(
        F.col("size") > BLOCK, F.array(own)).otherwise(F.array(F.lit(0)))).alias("block"))
    links = stored(compared(dealt))

    large = members.where(F.col("size") > BLOCK)
    if large.isEmpty():
        return links
    joined = connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("part"))
    placed = stored(large.join(joined, "set_id", "left").withColumn("part", F.coalesce("part", "set_id")))
    parts = placed.groupBy("component", "part").agg(F.sum("weight").alias("n"))
    main = parts.groupBy("component").agg(F.max_by("part", F.struct("n", "part")).alias("main"),
                                          (F.sum("n") - F.max("n")).alias("outside")).where("outside > 0")
    # few families are large, however many members they have
    placed = placed.join(broadcast_if_small(stored(main), BROADCAST_BYTES), "component")
    half = BLOCK // 2
    outer, inner = F.ceil(F.col("outside") / half).cast("int"), F.ceil(F.col("size") / half).cast("int")
    row, column = F.pmod(F.xxhash64("node"), outer), F.pmod(F.hash("node"), inner)
    rest = placed.select("set_id", "doc", "component", F.explode(F.sequence(F.lit(0), outer - 1)).alias("row"),
                         column.alias("column")).union(
        placed.where("part != main").select("set_id", "doc", "component", row.cast("int").alias("row"), F.explode(
            F.sequence(F.lit(0), inner - 1)).alias("column")))
    return links.union(compared(rest.distinct()))


def shingle_components(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT,
                       doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row; the component's id is its least doc_id."""
    prepare(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    with passing(docs.mapInArrow(
            _describe(width, percent), "doc_id long, n_shingles long, set_id long, band int, "
            "slices array<long>, next_slices array<long>"), "slices") as cut:
        described = stored(cut.drop("slices", "next_slices"), "sets")
        chained = reduce(DataFrame.union, [stored(shared_slices(cut, i, PARTS), "chains") for i in range(PARTS)])
    groups = connected_components(linked_sets(docs, described, chained, width, percent))
    total = described.count()
    sets = described.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc"), F.count("*").alias("n")).join(
        groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "doc", F.col("n").alias("copies"), F.coalesce("component", "set_id").alias("component"))
    named = with_total(sets, "component", F.min("doc").alias("component_id"), total).select(
        "set_id", "component_id", F.col("copies").alias("n"))
    return join_groups(described.select("doc_id", "n_shingles", "set_id"), named, "set_id", total).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles and the component of near copies it is in."""
    return shingle_components(spark.read.parquet(table_path(folder, "documents")))

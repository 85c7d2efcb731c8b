"""Mine hard negatives for contrastive training: rows of other labels nearly as close as a true match.

Components become integers, so every score is an exact integer inner product.
It is worked out by table lookups (the method of the Four Russians) instead of
multiplications:

1. For every eight dimensions, an anchor's 256 subset sums are laid down once.
2. The other vectors are cut into bit planes; a plane of eight dimensions is one
   byte, which is the index into such a table.
3. The entries of one plane are added over all groups of dimensions, and planes
   are added from the highest to the lowest, doubling in between.

Anchors and other rows meet in blocks of bounded size, so a label that holds
most rows is shared out like any other.  A first pass scores rows of the
anchor's own label and keeps its positives; a second one scores all rows and
keeps, per positive, the best rows of other labels inside the wanted band.

Edge cases: rows take no part when id or label is null, or the vector is null,
empty or holds a null or non-finite component; of rows with equal ids the least
(by label, then vector) counts; vectors meet only those of their own length;
equal scores go by the smaller id; integers are limited to 2**28 in size, which
keeps scores in 64 bits; other columns are not read; an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.stages import prepare, stored

SCALE, LARGEST = 256, 1 << 28
POSITIVES, NEGATIVES = 5, 3
#: A negative's score lies between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 50, 95
ANCHOR_ROWS, OTHER_ROWS, CHUNK = 4096, 16384, 128


def integers(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of whole numbers, with zeros up to a multiple of eight columns."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.clip(np.floor(SCALE * flat), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), -1)
    return np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8)))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Per group of eight columns, the sums of all 256 choices of them, for each anchor."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    table = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        table[:, 1 << bit:2 << bit] = table[:, :1 << bit] + groups[:, bit, None]
    return table


def bit_planes(rows: np.ndarray) -> tuple[int, np.ndarray]:
    """The least number, and the bits of all others above it: one byte per plane, row and eight columns."""
    least = int(rows.min(initial=0))
    above = rows - least
    planes = [np.packbits((above >> bit & 1).astype(bool), axis=1, bitorder="little")
              for bit in range(int(above.max(initial=0)).bit_length())]
    return least, np.stack(planes) if planes else np.zeros((0, len(rows), rows.shape[1] // 8), np.uint8)


def scores(anchors: np.ndarray, least: int, planes: np.ndarray) -> np.ndarray:
    """Inner products of every anchor with every row given as bit planes."""
    largest = np.abs(anchors).sum(1).max(initial=0) * (abs(least) + (1 << len(planes)))
    table = subset_sums(anchors.astype(np.int32 if largest < 1 << 31 else np.int64))
    total = np.zeros((planes.shape[1], len(anchors)), table.dtype)
    for plane in planes[::-1]:
        total <<= 1
        for group, sums in enumerate(table):
            total += sums[plane[:, group]]
    return total.T.astype(np.int64) + least * anchors.sum(1)[:, None]


def _scored(pick: Callable) -> Callable[[pa.Table], pa.Table]:
    """Score a block's anchors with its other rows, and keep what ``pick`` chooses for each anchor."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("vec_id")
        anchor = table.column("anchor").to_numpy()
        x = integers(table.column("embedding").combine_chunks())
        mine, others = np.flatnonzero(anchor), np.flatnonzero(~anchor)
        vec_id = table.column("vec_id").to_numpy()
        label = table.column("label").combine_chunks().dictionary_encode().indices.to_numpy()
        positives = table.column("positives").to_pylist() if "positives" in table.column_names else None
        least, planes = bit_planes(x[others])
        out = [np.zeros((0, 5), np.int64)]
        for start in range(0, len(mine), CHUNK):
            part = mine[start:start + CHUNK]
            for row, score in zip(part, scores(x[part], least, planes), strict=True):
                for positive, at in pick(score, vec_id[others] != vec_id[row], label[others] != label[row],
                                         positives and positives[row]):
                    known = positive or (0, 0)
                    out.append(np.stack((np.full(len(at), vec_id[row]), np.full(len(at), known[0]),
                                         np.full(len(at), known[1]), vec_id[others[at]], score[at]), 1))
        found = np.concatenate(out)
        return pa.table(dict(zip(["anchor_id", "positive_id", "positive_score", "other_id", "score"], found.T, strict=True)))
    return run


def best(score: np.ndarray, at: np.ndarray, count: int) -> np.ndarray:
    """The places among ``at`` with the highest scores; equal ones in their order."""
    if len(at) > count:
        at = at[score[at] >= np.partition(score[at], -count)[-count]]
    return at[np.argsort(-score[at], kind="stable")][:count]


def _in_blocks(anchors: DataFrame, rows: DataFrame, group: list[str], pick: Callable) -> DataFrame:
    """Bring every anchor together with every row of its group, in blocks of bounded size."""
    blocks = (anchors.groupBy(*group).agg(F.ceil(F.count("*") / ANCHOR_ROWS).cast("int").alias("anchor_blocks"))
              .join(rows.groupBy(*group).agg(F.ceil(F.count("*") / OTHER_ROWS).cast("int").alias("row_blocks")), group))
    deal = lambda count: F.pmod(F.hash("vec_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    mine = anchors.join(blocks, group).withColumns({"anchor": F.lit(True), "i": deal("anchor_blocks")})
    other = rows.join(blocks, group).withColumns({"anchor": F.lit(False), "j": deal("row_blocks")})
    met = mine.withColumn("j", every("row_blocks")).unionByName(
        other.withColumn("i", every("anchor_blocks")), allowMissingColumns=True).drop("anchor_blocks", "row_blocks")
    # a block is little data but much work, so blocks must not be gathered into few tasks by their size
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return met.repartition(tasks, *group, "i", "j").groupBy(*group, "i", "j").applyInArrow(
        _scored(pick), "anchor_id long, positive_id long, positive_score long, other_id long, score long")


def _ranked(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   percent: tuple[int, int] = (LEAST_PERCENT, MOST_PERCENT), vec_id: str = "vec_id",
                   embedding: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` is a condition on ``vec_id`` that names the anchors.  Each one's
    positives are the best ``positives`` rows of its label; every positive gets up
    to ``negatives`` rows of other labels with a score within ``percent`` of its own.
    """
    prepare(vectors.sparkSession, 10_000)
    low, high = percent

    def positive(score, other, differs, known):
        yield None, best(score, np.flatnonzero(other & ~differs), positives)

    def negative(score, other, differs, known):
        for match in known:
            limit = match["score"]
            fits = differs & (low * limit <= 100 * score) & (100 * score <= high * limit)
            yield (match["other_id"], limit), best(score, np.flatnonzero(fits), negatives)

    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"),
                          F.col(embedding).alias("embedding"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
                      & F.forall("embedding", number))
    rows = stored(rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select(
        "vec_id", "row.*", F.size("row.embedding").alias("dim")), "vectors")
    chosen = rows.where(anchors)
    close = _ranked(_in_blocks(chosen, rows, ["dim", "label"], positive), ["anchor_id"], positives)
    close = close.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("other_id", "score")).alias("positives"))
    found = _in_blocks(stored(chosen.join(close, "vec_id"), "positives"), rows, ["dim"], negative)
    return _ranked(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))

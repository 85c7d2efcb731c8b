"""Exact range join of embeddings: all pairs of a label with a cosine at or over a threshold.

On unit vectors a cosine threshold is a distance.  Pivots divide each label's
vectors into cells of the nearest pivot.  By the triangle inequality, a vector
can only have partners in a cell whose border is within that distance; it is
copied there, and every cell finds the links of its own vectors alone.  Cells
are cut into blocks of bounded size.  Equal vectors are joined once and
counted with their number, so a very common vector costs no more than others.

Edge cases: a vector that is null, empty, zero or holds a null or a non-finite
number, or whose label is null, has no links; vectors of different lengths
never link; rows with equal ids are joined row by row; a null id never names a
component unless all ids in it are null; other columns are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.components import connected_components
from eventide.llm.stages import prepare, stored
from eventide.session import table_path

COSINE = 0.93
#: Vectors per pivot, and the most pivots there are about; beyond that, cells have more blocks.
CELL, MOST_PIVOTS = 4096, 2000
OWN_ROWS, OTHER_ROWS, CHUNK = 4096, 8192, 256


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as unit rows in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells(pivots: dict[tuple, np.ndarray], reach: float):
    """For each vector its own cell, and all cells that may hold a partner."""
    def run(batches):
        for batch in batches:
            out = []
            keys = list(zip(batch.column("label").to_pylist(), batch.column("dim").to_pylist(), strict=True))
            for key in set(keys):
                rows = np.array([i for i, k in enumerate(keys) if k == key])
                centres = pivots.get(key)
                if centres is None:
                    out += [(i, 0, [0]) for i in rows.tolist()]
                    continue
                x = unit_rows(batch.column("embedding").take(pa.array(rows)))
                squares = 2 - 2 * x @ centres.T
                own = squares.argmin(1)
                apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-18))
                # distance to the border between the own cell and each other one
                border = (squares - squares[np.arange(len(x)), own][:, None]) / (2 * apart[own])
                near = border <= reach + 1e-9
                near[np.arange(len(x)), own] = True
                out += [(i, c, np.flatnonzero(n).tolist()) for i, c, n in zip(rows.tolist(), own.tolist(), near, strict=True)]
            out.sort()
            yield pa.RecordBatch.from_arrays(
                batch.columns + [pa.array([o[1] for o in out], pa.int32()), pa.array([o[2] for o in out], pa.list_(pa.int32()))],
                batch.schema.names + ["cell", "cells"])
    return run


def _links(cosine: float):
    """Links of a block's own vectors to its others, and the components they form in it."""
    def run(table: pa.Table) -> pa.Table:
        node, own = table.column("node").to_numpy(), table.column("own").to_numpy(zero_copy_only=False)
        copies = table.column("copies").to_numpy()
        x = unit_rows(table.column("embedding").combine_chunks())
        mine, others = np.flatnonzero(own), np.flatnonzero(~own)
        ids, at = np.unique(node, return_inverse=True)
        label = np.arange(len(ids))
        links = np.zeros(len(mine), np.int64)
        for start in range(0, len(mine), CHUNK):
            part = mine[start:start + CHUNK]
            i, j = np.nonzero(x[part] @ x[others].T >= cosine)
            links[start:start + CHUNK] = np.bincount(i, copies[others[j]], len(part)).astype(np.int64)
            a, b = at[part[i]], at[others[j]]
            while len(a):
                a, b = a[label[a] != label[b]], b[label[a] != label[b]]
                if len(a):
                    old, new = max(label[a[0]], label[b[0]]), min(label[a[0]], label[b[0]])
                    label[label == old] = new
        joined = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"node": np.concatenate((node[mine], ids[joined])),
                         "links": np.concatenate((links, np.zeros(len(joined), np.int64))),
                         "root": np.concatenate((node[mine], ids[label[joined]]))})
    return run


def vector_links(vectors: DataFrame, cosine: float = COSINE, vec_id: str = "vec_id",
                 embedding: str = "embedding", label: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row; ``kept`` marks the least id of a component."""
    prepare(vectors.sparkSession, 10_000)
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = F.col("label").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"), F.col(label).alias("label"))
    rows = rows.select("vec_id", "embedding", "label", F.when(good, F.xxhash64("label", "embedding")).alias("node"))
    nodes = stored(rows.where("node is not null").groupBy("label", "embedding").agg(
        F.first("node").alias("node"), F.count("*").alias("copies")).withColumn("dim", F.size("embedding")), "vectors")

    every = max(CELL, nodes.count() // MOST_PIVOTS)
    pivots = {}
    for p in nodes.where(F.pmod(F.hash("node"), F.lit(every)) == 0).select("label", "dim", "embedding").collect():
        pivots.setdefault((p.label, p.dim), []).append(p.embedding)
    pivots = {k: unit_rows(pa.array(v, pa.list_(pa.float64()))) for k, v in pivots.items()}
    schema = T.StructType([*nodes.schema, T.StructField("cell", T.IntegerType()),
                           T.StructField("cells", T.ArrayType(T.IntegerType()))])
    placed = stored(nodes.mapInArrow(_cells(pivots, (2 - 2 * cosine) ** 0.5), schema), "cells")

    group = ["label", "dim", "cell"]
    own_blocks = placed.groupBy(*group).agg(F.ceil(F.count("*") / OWN_ROWS).cast("int").alias("own_blocks"))
    copied = placed.select("label", "dim", F.explode("cells").alias("cell"), "node", "copies", "embedding")
    blocks = stored(copied.groupBy(*group).agg(F.ceil(F.count("*") / OTHER_ROWS).cast("int").alias("other_blocks"))
                    .join(own_blocks, group), "blocks")
    deal = lambda count: F.pmod(F.hash("node"), F.col(count)).cast("int")
    every_block = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    shape = [*group, "node", "copies", "embedding"]
    own = placed.join(blocks, group).select(
        *shape, F.lit(True).alias("own"), deal("own_blocks").alias("i"), every_block("other_blocks").alias("j"))
    other = copied.join(blocks, group).select(
        *shape, F.lit(False).alias("own"), every_block("own_blocks").alias("i"), deal("other_blocks").alias("j"))
    found = stored(own.union(other).groupBy(*group, "i", "j").applyInArrow(
        _links(cosine), "node long, links long, root long"), "links")

    groups = connected_components(found.select("node", "root"))
    # each vector also met itself once
    counted = found.groupBy("node").agg((F.sum("links") - 1).alias("n_links")).join(groups, "node", "left")
    out = rows.select("vec_id", "node").join(counted, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = out.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    component = F.coalesce("least", "vec_id").cast("long")
    return out.join(least, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all embeddings of a label."""
    return vector_links(spark.read.parquet(table_path(folder, "embeddings")))

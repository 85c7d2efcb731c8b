"""Connected components as a few joins per round, and joins that no hot key slows down."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import cut_lineage

#: A key with over one in this many rows is hot; there are always fewer hot keys than this.
HOT = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` with the columns of their key's row in ``groups``, nulls where it has none.

    ``groups`` has one row per key, and in ``n`` how many of the ``total`` rows
    hold it.  The few hot keys are broadcast and their rows dealt evenly, as
    are rows with a null key, so that no task gets all rows of a key.
    """
    values = F.struct(*[c for c in groups.columns if c not in (key, "n")])
    hot = groups.where(F.col("n") > total / HOT).select(key, values.alias("__hot"))
    # always 0, but no constant, which the optimizer would take out of the join's keys
    none = F.pmod(F.hash(key), F.lit(1))
    others = groups.select(key, none.alias("__deal"), values.alias("__other"))
    apart = F.col("__hot").isNotNull() | F.col(key).isNull()
    dealt = rows.join(F.broadcast(hot), key, "left").withColumn(
        "__deal", F.when(apart, 1 + F.pmod(F.hash(*rows.columns), F.lit(1 << 20))).otherwise(0))
    return (dealt.join(others, [key, "__deal"], "left")
            .withColumn("__found", F.coalesce("__hot", "__other")).select(*rows.columns, "__found.*"))


def with_total(rows: DataFrame, key: str, value: Column, total: int) -> DataFrame:
    """``rows`` with an aggregate over all rows of their key beside them; ``total`` is their number."""
    return join_groups(rows, rows.groupBy(key).agg(value, F.count("*").alias("n")), key, total)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the least node that each linked node can reach.

    ``edges`` has two columns of one orderable type.  Every round links the
    larger neighbours of a node to its least neighbour, then the smaller ones
    and the node itself; the edges end as stars around the least nodes.  The
    number of edges never grows, a node with very many edges is summed before
    the shuffle, and each round is written to the checkpoint folder.  Null
    ends and self-links are ignored; an edgeless graph gives an empty table.
    """
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b))
    flat = cut_lineage(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct())
    state = None
    while True:
        seen = flat.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near")), F.sum(
            F.xxhash64("near", "node").cast("decimal(38,0)"))).first()
        if seen[0] == 0 or tuple(seen) == state:
            return flat.select("node", F.col("near").alias("component")).union(
                flat.select("near", "near").distinct())
        state = tuple(seen)
        both = flat.union(flat.select("near", "node"))
        least = F.min("near").alias("least")
        large = with_total(both, "node", least, 2 * seen[0]).where("near > node").select(
            F.col("near").alias("node"), F.least("least", "node").alias("near")).distinct()
        small = with_total(large, "node", least, seen[0])
        flat = cut_lineage(small.select(F.when(F.col("near") == F.col("least"), F.col("node"))
                                        .otherwise(F.col("near")).alias("node"),
                                        F.col("least").alias("near")).distinct())

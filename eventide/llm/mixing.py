"""Mix sources, languages and topics to target token shares.

Tokens are summed per (source, language, topic) cell.  Iterative proportional
fitting rescales the cells to each set of target totals in turn until all
three hold at once.  A cell's rate is its fitted tokens by its own, scaled to
the mixture's token budget.  Documents of a cell below 1 are kept with that
probability, and those of a cell above 1 are repeated, so a rare group never
shrinks the others.  A hash decides, so a rerun keeps the same documents.

The documents are only read, summed before the shuffle, and filtered in place;
the fitting works on the cells, however many there are.

Edge cases: a null source or language is a group of its own; a null text
counts one token; equal rows get equally many copies; columns of the
input stay as they are, whatever their names.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.stages import prepare, stored
from eventide.operators.broadcast import broadcast_if_small
from eventide.session import table_path

SIDES = ["source", "lang", "topic"]
#: Without given targets, a group's share follows its tokens to this power, which lifts small groups.
TEMPER = 0.7
TOLERANCE, ROUNDS = 1e-3, 30
BROADCAST_BYTES = 32 << 20
BYTES_PER_TOKEN = 4

# Topics where the documents have none of their own: the first whose pattern a text holds, else prose.
TOPICS = {
    "legal": r"(?i)licen[cs]e|copyright|all rights reserved|warranty|pursuant to",
    "contact": r"@[A-Za-z0-9-]+\.|\+[0-9][0-9 ()-]{7}|<(?:EMAIL|PHONE|IP|CARD)>",
    "markup": r"</?[a-z]+[^<>]*>|[{};]\s*\n|\b(?:def|function|class|import) \w+",
}


def topic_of(text: Column) -> Column:
    found = F.lit("prose")
    for name, pattern in reversed(TOPICS.items()):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return found


def tempered(cells: DataFrame, side: str, power: float = TEMPER) -> DataFrame:
    """Target tokens of each group of a side, proportional to a power of its tokens."""
    groups = cells.groupBy(side).agg(F.sum("tokens").alias("tokens"))
    total = groups.agg(F.sum("tokens").alias("all"), F.sum(F.pow("tokens", F.lit(power))).alias("powers")).first()
    scale = (total["all"] or 0) / (total["powers"] or 1)
    return groups.select(side, (F.pow("tokens", F.lit(power)) * scale).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Cells with a ``weight`` whose sums meet every side's (group, target) table.

    ``cells`` has the sides' columns and ``tokens``.  Ends when no group is off
    its target by more than a thousandth.  Targets that contradict each other
    cannot all hold: after 30 rounds a warning says how far off the worst group is.
    """
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(ROUNDS):
        off = F.lit(0.0)
        for side, target in targets.items():
            totals = fitted.groupBy(side).agg(F.sum("weight").alias("total")).join(target, side)
            scale = F.col("target") / F.col("total")
            fitted = (fitted.withColumn("off", off).join(totals, side)
                      .withColumn("weight", F.col("weight") * scale)
                      .withColumn("off", F.greatest("off", F.abs(scale - 1))).drop("total", "target"))
            off = F.col("off")
        fitted = stored(fitted, "raked")
        worst = fitted.agg(F.max("off")).first()[0] or 0
        fitted = fitted.drop("off")
        if worst <= TOLERANCE:
            break
    else:
        warnings.warn(f"a group is still {worst:.1%} off its target after {ROUNDS} rounds", stacklevel=2)
    return fitted.select(*cells.columns, "weight")


def mix_documents(docs: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 0,
                  budget: int | None = None, most_copies: int | None = None,
                  topic: str | None = None) -> DataFrame:
    """``docs`` (doc_id, text, source, lang, ...) with a struct column ``__mix``, mixed to the targets.

    ``__mix`` holds the document's source, lang, topic, tokens and the
    probability that it is kept at all.  The mixture has about ``budget``
    tokens, by default as many as ``docs``, and one row per copy of a document.
    With ``most_copies``, small groups stay below their target and the mixture
    below its budget where more copies would be needed; other groups stay the same.
    ``topic`` names the column with each document's topic, such as a classifier's
    answer; without it, patterns tell legal, contact and markup texts from prose.
    """
    prepare(docs.sparkSession)
    named = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("(none)"))
    size = F.greatest(F.lit(1), F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / BYTES_PER_TOKEN)).cast("long")
    about = F.struct(named("source").alias("source"), named("lang").alias("lang"),
                     (named(topic) if topic else topic_of(F.coalesce("text", F.lit("")))).alias("topic"), size.alias("tokens"))
    cells = stored(docs.select(about.alias("m")).groupBy(*[F.col(f"m.{s}").alias(s) for s in SIDES]).agg(
        F.sum("m.tokens").alias("tokens")), "cells")
    fitted = rake(cells, targets or {side: stored(tempered(cells, side), "target") for side in SIDES})
    total = fitted.agg(F.sum("tokens").alias("tokens"), F.sum("weight").alias("weight")).first()
    scale = (total["tokens"] if budget is None else budget) / total["weight"] if total["weight"] else 0.0
    rate = F.col("weight") / F.col("tokens") * scale
    rates = fitted.select(F.struct(*SIDES).alias("__cell"),
                          (rate if most_copies is None else F.least(rate, F.lit(float(most_copies)))).alias("__rate"))
    # a uniform number from 0 to 1 that only depends on the document
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) / float(1 << 52)
    known = docs.withColumn("__mix", about).withColumn("__cell", F.struct(*[F.col(f"__mix.{s}") for s in SIDES]))
    # the whole part of the rate is certain, the rest is one more copy by chance
    copies = F.ceil(F.col("__rate") - draw).cast("int")
    kept = known.join(broadcast_if_small(rates, BROADCAST_BYTES), "__cell").where(draw < F.col("__rate"))
    if most_copies != 1:
        kept = kept.withColumn("__copy", F.explode(F.array_repeat(F.lit(True), copies)))
    return (kept.withColumn("__mix", F.col("__mix").withField("probability", F.least(F.lit(1.0), "__rate")))
            .select(*[F.col(f"`{c}`") for c in docs.columns], "__mix"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the mixture, a row per copy, with the probability each was kept with."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return mix_documents(docs).select("doc_id", "__mix.*")

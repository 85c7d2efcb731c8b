"""Licence scan: ordered signature rules over whole texts.

Texts become lower-case words.  A text is looked at closely only when it holds
one of the rules' rarer keyword words; there, each place where a keyword
stands is tried against that keyword's patterns.  A detection that lies inside
one of at least its own priority is dropped.  The scan works row by row inside
Spark's own functions, without a shuffle.

Edge cases: a null or empty text has no words and no labels; repeated rows and
ids are scanned one by one; other columns are not read.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.license_rules import PHRASES, signature_rules
from eventide.session import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words from a keyword on that a pattern may cover.
REACH = 24
#: How much one detection of a priority adds to the score, as a share of what is missing to 1.
WEIGHTS = {3: 0.9, 2: 0.6, 1: 0.25, 0: 0.5}


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and hand it to ``body``."""
    return F.transform(F.array(value), body)[0]


def scan_licenses(docs: DataFrame, rules: list[tuple[int, str, str, str]] | None = None,
                  phrases: dict[str, str] = PHRASES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: its word count, phrase places, labels and a score from 0 to 1."""
    rules = signature_rules() if rules is None else rules
    by_keyword = defaultdict(list)
    for phrase, label in phrases.items():
        by_keyword[" ".join(phrase.split()[:2])].append((0, label, phrase))
    for priority, label, keyword, pattern in rules:
        by_keyword[keyword].append((priority, label, pattern))
    single = sorted(k for k in by_keyword if " " not in k)
    double = sorted(k for k in by_keyword if " " in k)
    first_words = sorted({k.split()[0] for k in double})
    gate = sorted({max(k.split(), key=len) for k in by_keyword})
    # detections that can contain a given one start at most REACH words before it
    near = REACH * sum(max((len(by_keyword[k]) for k in kind), default=0) for kind in (single, double))

    patterns = F.create_map(*[x for keyword, found in by_keyword.items() for x in (
        F.lit(keyword), F.array(*[F.struct(
            F.lit(p).alias("priority"), F.lit(label).alias("label"), F.lit(rf"^{pattern}(?= |\z)").alias("pattern"))
            for p, label, pattern in found]))])

    def places(words):
        keyword = lambda w, i: F.concat(w, F.lit(" "), F.get(words, i + 1))
        return F.filter(F.transform(words, lambda w, i: F.when(
            w.isin(single) | (w.isin(first_words) & keyword(w, i).isin(double)),
            F.struct(i.alias("at"), F.array(w, keyword(w, i)).alias("keywords"),
                     F.array_join(F.slice(words, i + 1, REACH), " ").alias("said")))), lambda x: x.isNotNull())

    def matched(place, rule):
        return F.call_function("regexp_extract", place.said, rule.pattern, F.lit(0))

    def detections(place):
        rules = F.flatten(F.filter(F.transform(place["keywords"], lambda k: patterns[k]), lambda r: r.isNotNull()))
        tried = F.transform(rules, lambda r: F.struct(
            place.at.alias("start"), (-F.size(F.split(matched(place, r), " "))).alias("size"),
            (-r.priority).alias("rank"), r.label.alias("label"),
            matched(place, r).alias("said")))
        return F.filter(tried, lambda d: d.said != "")

    def kept(found):
        """Sorted detections without those inside another signature of at least their priority."""
        inside = lambda d, i: F.exists(
            F.slice(found, F.greatest(i + 1 - near, F.lit(1)), F.least(i, F.lit(near))),
            lambda o: (o["rank"] < 0) & (o["rank"] <= d["rank"]) & (o["start"] - o["size"] >= d["start"] - d["size"]))
        return F.filter(found, lambda d, i: (d["rank"] == 0) | ~inside(d, i))

    words = F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))
    empty = "array<struct<start:int,size:int,rank:int,label:string,said:string>>"
    found = F.when(F.arrays_overlap("words", F.array(*map(F.lit, gate))), _let(F.col("words"), lambda w: _let(
        F.sort_array(F.flatten(F.transform(places(w), detections))), kept))).otherwise(F.array().cast(empty))
    scanned = docs.select(F.col(doc_id).alias("doc_id"), words.alias("words")).select(
        "doc_id", F.size("words").cast("long").alias("n_words"), found.alias("found"))
    base = F.filter("found", lambda d: d["rank"] == 0)
    starts = F.transform(base, lambda d: d["start"])
    names = lambda x: F.array_join(F.sort_array(F.array_distinct(F.transform(x, lambda d: d["label"]))), ",")
    weight = F.create_map(*[x for p, w in WEIGHTS.items() for x in (F.lit(-p), F.lit(1 - w))])
    return scanned.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        names(base).alias("base_labels"), names(F.col("found")).alias("labels"),
        (1 - F.aggregate("found", F.lit(1.0), lambda left, d: left * weight[d["rank"]])).alias("score"),
        F.transform("found", lambda d: F.struct(
            d["start"].alias("first_word"), (-d["size"]).alias("n_words"), d["label"].alias("label"),
            (-d["rank"]).alias("priority"))).alias("detections"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels and phrase places of every document."""
    return scan_licenses(spark.read.parquet(table_path(folder, "documents")))

"""Find and mask personal data by weak supervision.

Broad patterns propose spans.  Three labelers vote on each: its strict shape,
gazetteers of prefixes and endings, and cue words in the text before it.
Expectation-maximisation over the counts of vote patterns estimates how
reliable each labeler is, without labelled data; a naive Bayes classifier over
votes, kind and length, trained on those estimates, decides on the spans.
E-mail addresses, IP addresses, card numbers and phone numbers are reported if,
and only if, they are valid by their own rules, such as a card's check digit.

Everything on texts runs row by row in Spark's own functions.  The driver only
sees one count per (kind, votes, length class), at most 256 rows.

Edge cases: a null or empty text has no spans (masking keeps a null); repeated
rows and ids are handled one by one; masking replaces only the text column.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import table_path

LOCAL, DOMAIN = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]"


@dataclass(frozen=True)
class Kind:
    """A sort of personal data: what proposes spans, and the labelers' patterns."""

    name: str
    pattern: str        # proposes spans, leftmost first, without overlap
    shape: str          # the whole span in its strict form
    gazetteer: str      # well-known beginnings or endings of a span
    cues: str           # words that announce such a span
    always: bool = False


# Patterns start only where a run of their characters starts (or where the
# last match ended), and never give characters back: long runs cost one pass.
KINDS = [
    Kind("email", rf"(?:(?<!{LOCAL})|\G){LOCAL}++@{DOMAIN}++(?:\.{DOMAIN}++)++",
         rf"^[A-Za-z0-9].*@.*\.[A-Za-z]{{2,}}$", r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
         "mail|contact|write|reach|from|kontakt|correo|courriel", True),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
         r"^(?:[1-9][0-9]?|1[0-9]{2}|2[0-2][0-9])(?:\.[0-9]{1,3}){3}$", r"^(?:10|127|172|192)\.",
         "ip|host|server|address|client|login", True),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){12,}+", r"^(?:[0-9]{15,16}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})$",
         r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)", "card|visa|credit|debit|pay|karte|carte|tarjeta", True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"^\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9][0-9 .-]{4,}$",
         r"^\+(?:1|3[0-9]|4[0-9]|5[0-8]|6[0-6]|7|8[1246]|9[0-58])", "phone|call|tel|mobile|fax|whatsapp", True),
    Kind("secret", r"(?:(?<![A-Za-z0-9_+/-])|\G)[A-Za-z0-9_+/-]{16,}+={0,2}",
         r"^(?=[^0-9]*[0-9])(?=[^a-zA-Z]*[a-zA-Z])(?:[0-9a-f]+|[0-9A-F]+|[A-Za-z0-9_+/-]{20,}=*)$",
         r"^(?:AKIA|ASIA|ghp_|gho_|sk-|sk_|pk_|xox|AIza|eyJ)",
         "password|passwd|pwd|secret|token|key|auth|bearer|credential"),
    Kind("account", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
         r"^[A-Z]{2}[0-9]{2}(?: ?[0-9]{4}){3,}", r"^(?:DE|FR|ES|IT|GB|NL|BE|AT|CH|PT|IE|PL)",
         "iban|account|bank|konto|compte|cuenta"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
         r"^[0-7]", "ssn|social|security|insurance|tax"),
    Kind("person", r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?",
         r"^\p{Lu}\p{Ll}+\.? \p{Lu}\p{Ll}{2,}", r" (?:James|John|Mary|Anna|Maria|Peter|Hans|Marie|Jean|Jose|Juan|David)\b",
         "dear|sincerely|name|signed|patient|client|liebe|sehr geehrte|cher|estimad"),
]
BASE = [k.name for k in KINDS if k.always]
LENGTHS = (12, 20, 32)
BEFORE = 40
STEPS = 50
BLOCK = 256


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and hand it to ``body``."""
    return F.transform(F.array(value), body)[0]


def running_totals(numbers: Column) -> Column:
    """Sums up to each element; in blocks, so that long arrays stay cheap."""
    def short(xs):
        return F.slice(F.aggregate(xs, F.array(F.lit(0)), lambda got, x: F.concat(
            got, F.array(F.element_at(got, -1) + x))), 2, 1 << 30)

    def joined(blocks):
        total = lambda xs: F.aggregate(xs, F.lit(0), lambda a, x: a + x)
        return _let(short(F.transform(blocks, total)), lambda upto: F.flatten(F.transform(
            blocks, lambda xs, i: F.transform(short(xs), lambda x: x + upto[i] - total(xs)))))

    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(BLOCK))
    return F.when(F.size(numbers) <= BLOCK, short(numbers)).otherwise(
        _let(F.transform(starts, lambda i: F.slice(numbers, i, BLOCK)), joined))


def _valid(kind: Kind, said: Column) -> Column:
    """The rule that a span of an always-reported kind must pass."""
    digits = F.regexp_replace(said, "[^0-9]", "")
    if kind.name == "ip":
        # compared without leading zeros, as a part may have any number of digits
        return F.forall(F.split(said, r"\."), lambda p: _let(F.regexp_replace(p, "^0+(?=.)", ""), lambda x: (
            F.length(x) < 3) | ((F.length(x) == 3) & (x <= "255"))))
    if kind.name == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind.name == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(kind.always)


def _key(kind: Kind, said: Column, gap: Column) -> Column:
    """Kind, votes and length class of a span, as one string."""
    vote = lambda hit: F.when(hit, "1").otherwise("0")
    size = sum((F.length(said) > n).cast("int") for n in LENGTHS)
    return F.concat(F.lit(kind.name + ":"), vote(said.rlike(kind.shape)), vote(said.rlike(kind.gazetteer)),
                    vote(F.right(gap, F.lit(BEFORE)).rlike(f"(?i)(?:{kind.cues})")), F.lit(":"), size.cast("string"))


def spans_of(text: Column, kind: Kind) -> Column:
    """All proposed spans of a kind: start, end (exclusive), base and the classifier's key."""
    def located(said, gaps):
        steps = F.transform(said, lambda m, i: F.length(gaps[i]) + F.when(
            i > 0, F.length(F.get(said, i - 1))).otherwise(0))
        return _let(running_totals(steps), lambda at: F.transform(said, lambda m, i: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), at[i].alias("start"), (at[i] + F.length(m)).alias("end"),
            _valid(kind, m).alias("base"), _key(kind, m, gaps[i]).alias("key"))))

    pattern = F.lit(kind.pattern)
    return _let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda said: F.when(
        F.size(said) > 0, _let(F.split(text, kind.pattern, -1), lambda gaps: located(said, gaps))).otherwise(
        F.array().cast("array<struct<kind:int,start:int,end:int,base:boolean,key:string>>")))


def all_spans(text: Column) -> Column:
    return F.concat(*[spans_of(text, k) for k in KINDS])


def fit_labelers(counts: dict[str, int]) -> tuple[dict[str, float], list[tuple[float, float]]]:
    """EM over vote counts: the chance that a span of each key is personal data, and
    per labeler how often it says yes to true and to false spans."""
    keys = {k: tuple(map(int, k.split(":")[1])) for k in counts}
    kinds = {k: k.split(":")[0] for k in counts}
    chance = {k: (sum(v) + 0.5) / 4 for k, v in keys.items()}
    rates = [(0.5, 0.5)] * 3
    for _ in range(STEPS):
        weigh = lambda pick, side: sum(
            n * (chance[k] if side else 1 - chance[k]) for k, n in counts.items() if pick(k))
        # one mild pseudo-count for a labeler that is better than chance keeps the sides apart
        rates = [tuple((weigh(lambda k, j=j: keys[k][j], side) + (2 if side else 1))
                       / (weigh(lambda k: True, side) + 3) for side in (1, 0)) for j in range(3)]
        prior = {kind: (weigh(lambda k, kind=kind: kinds[k] == kind, 1) + 1)
                 / (weigh(lambda k, kind=kind: kinds[k] == kind, 1)
                    + weigh(lambda k, kind=kind: kinds[k] == kind, 0) + 2) for kind in set(kinds.values())}
        for k, votes in keys.items():
            odds = math.log(prior[kinds[k]] / (1 - prior[kinds[k]]))
            odds += sum(math.log((t if v else 1 - t) / (f if v else 1 - f))
                        for v, (t, f) in zip(votes, rates, strict=True))
            chance[k] = 1 / (1 + math.exp(-odds))
    return chance, rates


def train_classifier(counts: dict[str, int], chance: dict[str, float]) -> list[str]:
    """Naive Bayes on the estimated labels; returns the keys that it accepts.

    Kinds with a rule of their own have none: the rule decides on them.
    """
    accepted = []
    for kind in (k.name for k in KINDS if not k.always):
        own = {tuple(k.split(":")[1]) + (k.split(":")[2],): (n * chance[k], n * (1 - chance[k]))
               for k, n in counts.items() if k.startswith(f"{kind}:")}
        totals = [sum(x[side] for x in own.values()) for side in (0, 1)]
        for features in product("01", "01", "01", "0123"):
            odds = math.log((totals[0] + 0.5) / (totals[1] + 0.5))
            for j, value in enumerate(features):
                seen = [sum(x[side] for f, x in own.items() if f[j] == value) for side in (0, 1)]
                odds += math.log((seen[0] + 0.5) / (totals[0] + 1)) - math.log((seen[1] + 0.5) / (totals[1] + 1))
            # without a cue or a gazetteer entry, shape alone is no evidence of a person
            if odds > 0 and "1" in features[:3] and own:
                accepted.append(f"{kind}:{''.join(features[:3])}:{features[3]}")
    return accepted


def learn(docs: DataFrame, text: str = "text") -> list[str]:
    """Fit labelers and classifier on all texts; returns the accepted keys."""
    seen = docs.select(F.explode(all_spans(F.col(text))).alias("span")).groupBy("span.key").count()
    counts = {r["key"]: r["count"] for r in seen.collect()}
    return train_classifier(counts, fit_labelers(counts)[0])


def find_personal_data(docs: DataFrame, accepted: list[str], doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """(doc_id, spans): the accepted spans of every text by kind, then start."""
    spans = F.filter(all_spans(F.coalesce(text, F.lit(""))), lambda s: s.base | s.key.isin(accepted))
    return docs.select(F.col(doc_id).alias("doc_id"), spans.alias("spans"))


def mask_personal_data(docs: DataFrame, accepted: list[str], text: str = "text") -> DataFrame:
    """``docs`` with each accepted span replaced by its kind, such as ``<EMAIL>``."""
    def masked(source, kind):
        said = F.regexp_extract_all(source, F.lit(kind.pattern), F.lit(0))
        tag = F.lit(f"<{kind.name.upper()}>")
        joined = lambda m, gaps: F.array_join(F.transform(gaps, lambda gap, i: F.when(
            i == F.size(m), gap).otherwise(F.concat(gap, F.when(
                _valid(kind, m[i]) if kind.always else _key(kind, m[i], gap).isin(accepted), tag).otherwise(m[i])))), "")
        return _let(said, lambda m: F.when(F.size(m) > 0, _let(
            F.split(source, kind.pattern, -1), lambda gaps: joined(m, gaps))).otherwise(source))

    def from_kind(source, kinds):
        return source if not kinds else _let(masked(source, kinds[0]), lambda out: from_kind(out, kinds[1:]))

    return docs.withColumn(text, from_kind(F.col(text), KINDS))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    found = find_personal_data(docs, learn(docs))
    names = F.array(*[F.lit(k.name) for k in KINDS])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s.kind], s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda i: F.size(F.filter("spans", lambda s: s.base & (s.kind == i))).cast("long")
    return found.select(
        "doc_id", *[count(i).alias(f"n_{name}") for i, name in enumerate(BASE)],
        F.sha2(written(F.filter("spans", lambda s: s.base)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))

"""Raked weights meet all targets, and the sample follows them."""

import random

import numpy as np
import pytest

from eventide.llm.mixing import mix_documents, rake


def test_rake_equals_plain_fitting(spark):
    rng = np.random.default_rng(1)
    cube = rng.integers(1, 1000, (4, 3, 2)).astype(float)
    goals = [cube.sum((1, 2)) ** 0.5, cube.sum((0, 2)) ** 0.5, cube.sum((0, 1)) ** 0.5]
    goals = [g / g.sum() * cube.sum() for g in goals]
    cells = spark.createDataFrame([(f"s{i}", f"l{j}", f"t{k}", int(cube[i, j, k])) for i in range(4)
                                   for j in range(3) for k in range(2)], "source string, lang string, topic string, tokens long")
    targets = {side: spark.createDataFrame([(f"{side[0]}{i}", float(x)) for i, x in enumerate(g)], f"{side} string, target double")
               for side, g in zip(["source", "lang", "topic"], goals, strict=True)}
    fitted = rake(cells, targets).toPandas()
    for side, goal in zip(["source", "lang", "topic"], goals, strict=True):
        assert np.allclose(fitted.groupby(side)["weight"].sum().to_numpy(), goal, rtol=2e-3)
    # cross-ratios of the cells are those of the data
    w = fitted.sort_values(["source", "lang", "topic"])["weight"].to_numpy().reshape(4, 3, 2)
    ratio = lambda a: a[0, 0, 0] * a[1, 1, 0] / a[0, 1, 0] / a[1, 0, 0]
    assert np.isclose(ratio(w), ratio(cube))


def test_sample_follows_the_probabilities(spark):
    r = random.Random(2)
    rows = [(i, "word " * r.randint(1, 60), r.choice(["big"] * 9 + ["small", None]), r.choice(["en", "en", "de"]), i)
            for i in range(8000)] + [(None, None, None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, tokens long")
    kept = mix_documents(docs).select("tokens", "__mix.*").toPandas()
    kept.columns = ["own", "source", "lang", "topic", "tokens", "probability"]
    total = sum(max(1, -(-len(t or "") // 4)) for _, t, *_ in rows)
    share = {s: sum(max(1, -(-len(t or "") // 4)) for _, t, x, *_ in rows if (x or "(none)") == s) / total
             for s in ("big", "small", "(none)")}
    wanted = {s: x ** 0.7 for s, x in share.items()}
    for s, x in wanted.items():
        got = kept[kept.source == s].tokens.sum() / kept.tokens.sum()
        assert abs(got - x / sum(wanted.values())) < 0.04
    assert kept.probability.max() == 1.0 or kept.probability.max() > 0.9


def test_a_source_with_one_document_does_not_shrink_the_rest(spark):
    rows = [(i, f"word{i} " * 50, "big" if i % 4 else "small", "en") for i in range(4000)]
    columns = "doc_id long, text string, source string, lang string"
    docs = spark.createDataFrame(rows, columns)
    more = spark.createDataFrame([*rows, (-1, "rare " * 20, "tiny", "en")], columns)
    for most in (None, 1):
        before, after = (mix_documents(d, most_copies=most).select("doc_id", "__mix.*").toPandas() for d in (docs, more))
        assert after.doc_id.nunique() > 0.97 * before.doc_id.nunique() > 0.8 * 0.97 * len(rows)
        assert after.probability.max() == 1.0
        copies = after.doc_id.value_counts()
        assert copies[-1] == 1 if most else copies[-1] > 5
    assert copies.max() == 1


def test_budget_sets_the_tokens_of_the_mixture(spark):
    rows = [(i, f"word{i} " * 50, "big" if i % 4 else "small", "en") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    for budget in (100_000, 900_000):
        got = mix_documents(docs, budget=budget).select("__mix.tokens").toPandas().tokens.sum()
        assert abs(got / budget - 1) < 0.05


def test_topics_can_come_from_a_column(spark):
    rows = [(i, f"word{i} " * 50, "a", "en", None if i % 10 == 0 else "news" if i % 10 < 3 else "law") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, subject string")
    target = spark.createDataFrame([("news", 5e5), ("law", 3e5), ("(none)", 2e5)], "topic string, target double")
    sides = {side: spark.createDataFrame([(x, 1e6)], f"{side} string, target double") for side, x in (("source", "a"), ("lang", "en"))}
    got = mix_documents(docs, {**sides, "topic": target}, topic="subject").select("subject", "__mix.*").toPandas()
    assert (got.subject.fillna("(none)") == got.topic).all()
    shares = got.groupby("topic").tokens.sum() / got.tokens.sum()
    assert np.allclose(shares[["news", "law", "(none)"]], [0.5, 0.3, 0.2], atol=0.03)


def test_contradicting_targets_give_a_warning(spark):
    cells = spark.createDataFrame([("a", "x", 5), ("b", "y", 5)], "source string, lang string, tokens long")
    targets = {"source": spark.createDataFrame([("a", 8.0), ("b", 2.0)], "source string, target double"),
               "lang": spark.createDataFrame([("x", 2.0), ("y", 8.0)], "lang string, target double")}
    with pytest.warns(UserWarning, match="off its target"):
        assert rake(cells, targets).count() == 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert mix_documents(docs).count() == 0

"""Joins with hot keys give the rows of a plain join, and deal hot keys evenly."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from eventide.llm.components import join_groups, with_total


def test_with_total_equals_plain_grouping(spark):
    r = random.Random(4)
    rows = [(r.choice([0] * 500 + [None] * 500 + list(range(1, 3000))), i) for i in range(9000)]
    rows += rows[:50]
    least = defaultdict(lambda: 1 << 40)
    for key, value in rows:
        least[key] = min(least[key], value)
    table = spark.createDataFrame(rows, "key long, value long")
    got = with_total(table, "key", F.min("value").alias("least"), len(rows))
    assert got.columns == ["key", "value", "least"]
    want = Counter((k, v, None if k is None else least[k]) for k, v in rows)
    assert Counter(map(tuple, got.collect())) == want


def test_hot_and_null_keys_are_dealt_to_all_tasks(spark):
    rows = spark.range(40_000).select(F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id")).alias(
        "key"), F.col("id").alias("value"))
    groups = rows.groupBy("key").agg(F.max("value").alias("most"), F.count("*").alias("n"))
    joined = join_groups(rows, groups, "key", 40_000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # reading the joined column keeps the join in the plan
        tasks = joined.groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows"), F.max("most")).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [x["rows"] for x in tasks]
    assert sum(sizes) == 40_000 and max(sizes) < 1.2 * 40_000 / len(sizes)


def test_empty_tables(spark):
    rows = spark.createDataFrame([], "key long, value long")
    assert with_total(rows, "key", F.min("value").alias("least"), 0).count() == 0

"""The merged schema of a topic's JSON values, found without declaring any field."""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.codec import is_json_columns, tolerate_repeated_keys
from eventide.plans.tables import Tables
from eventide.sources.records import distinct_records

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Members(list):
    """The (key, value) pairs of a JSON object, repeated keys included."""


def paths(text: str) -> set[tuple[str, str]]:
    """Every (path, type) in a JSON text.

    ``$`` is the whole value; a step down adds ``.key``, or ``[]`` for the elements
    of an array.  In keys, ``.``, ``[`` and the backslash have a backslash before them.
    """
    # numbers are only told apart, so that any length of digits will do
    value = json.loads(text, object_pairs_hook=Members, parse_int=lambda _: 0, parse_float=lambda _: 0.5)
    found, todo = set(), [("$", value)]
    while todo:
        path, value = todo.pop()
        if isinstance(value, Members):
            found.add((path, "object"))
            for key, inner in value:
                for mark in "\\.[":
                    key = key.replace(mark, "\\" + mark)
                todo.append((f"{path}.{key}", inner))
        elif isinstance(value, list):
            found.add((path, "array"))
            todo += [(f"{path}[]", inner) for inner in value]
        else:
            kinds = {str: "string", bool: "boolean", int: "integer", float: "number", type(None): "null"}
            found.add((path, kinds[type(value)]))
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(p for text in batch.column("raw").to_pylist() for p in paths(text))
        found = [(*p, n) for p, n in counts.items()]
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate(
            (pa.string(), pa.string(), pa.int64()))], ["path", "type", "records"])


def merged_topic_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Each field path of the topic's JSON values with its types, and how many records have them.

    Python reads the values, because Spark's own JSON types keep only one value of
    a repeated key.  Each batch is counted where it is read.
    """
    tolerate_repeated_keys(spark)
    records = distinct_records(Tables(spark, folder).keyed_records())
    view = is_json_columns(F.col("value"))
    texts = records.select(view["raw"].alias("raw"), view["is_json"].alias("is_json")).where("is_json").select("raw")
    return texts.mapInArrow(_count, "path string, type string, records bigint").groupBy("path", "type").agg(
        F.sum("records").alias("records"))

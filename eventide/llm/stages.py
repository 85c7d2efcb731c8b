"""Intermediate tables of multi-step jobs, in the shared scratch folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from eventide.session import scratch_path


def prepare(spark: SparkSession, rows: int = 1000) -> None:
    """Session settings of the jobs on texts.

    Python workers get at most ``rows`` documents at once, which bounds their
    memory, and shuffle files go as soon as the step that wrote them ends.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` as Parquet and read it back, so that later steps never repeat its work."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing(df: DataFrame, name: str = "step") -> Iterator[DataFrame]:
    """Like ``stored``, for a table that is only needed inside the block; its folder goes afterwards."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        at = spark._jvm.org.apache.hadoop.fs.Path(path)
        at.getFileSystem(spark._jsc.hadoopConfiguration()).delete(at, True)

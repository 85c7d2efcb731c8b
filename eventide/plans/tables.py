"""Loading the input tables of a folder: topic records, lookup data, commits."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from eventide.session import table_path
from eventide.sources import records as src
from eventide.sources.records import dealt, spread, tasks_for


class Tables:
    """The tables of one folder, each read with its schema enforced."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def records(self) -> DataFrame:
        return spread(src.read_landed_records(self.spark, self.path("topic_records")))

    @cached_property
    def tasks(self) -> int:
        """Tasks that share the records evenly without any of them holding too many."""
        return tasks_for(self.raw_records())

    def keyed_records(self) -> DataFrame:
        """Records for plans that drop copies: those of a record are in one task, and no task has too many."""
        return dealt(self.raw_records(), self.tasks)

    def raw_records(self) -> DataFrame:
        """Records without spreading, for plans that push filters into the scan."""
        return src.read_landed_records(self.spark, self.path("topic_records"))

    def lookup(self) -> DataFrame:
        return src.read_lookup_entries(self.spark, self.path("lookup_entries"))

    def replies(self) -> DataFrame:
        return src.read_lookup_replies(self.spark, self.path("lookup_replies"))

    def commits(self) -> DataFrame:
        return src.read_offset_commits(self.spark, self.path("offset_commits"))

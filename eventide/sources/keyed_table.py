"""A Parquet table of keyed rows that is changed in place, bucket by bucket.

Rows lie in buckets by the hash of their first key column.  A change writes new
files only for the buckets it touches; a manifest then names the current files
of every bucket, so readers see either all of a change or nothing.  The files a
change replaces are removed one change later, if this object wrote them;
readers of the version before can finish.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.broadcast import broadcast_if_small
from eventide.session import cut_lineage

BUCKETS = 64


class KeyedTable:
    """Rows of ``schema``, each known by its ``keys``, under ``path``.

    ``buckets`` counts for a new table; an old one keeps its own number.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: tuple[str, ...] = ("id",),
                 buckets: int = BUCKETS) -> None:
        self.spark, self.path, self.schema, self.keys = spark, path.rstrip("/"), schema, keys
        self._new_buckets = buckets
        self._written: set[str] = set()
        self._replaced: list[str] = []

    def _hadoop(self, path: str):
        at = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return at, at.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def version(self) -> int:
        """Number of the newest complete manifest; 0 for a table without any."""
        at, files = self._hadoop(f"{self.path}/manifest")
        if not files.exists(at):
            return 0
        names = [s.getPath() for s in files.listStatus(at)]
        return max((int(p.getName()) for p in names if p.getName().isdigit()
                    and files.exists(self._hadoop(f"{p}/_SUCCESS")[0])), default=0)

    def files(self) -> dict[int, str | None]:
        """The current folder of every bucket; none for an empty one."""
        version = self.version()
        if not version:
            return dict.fromkeys(range(self._new_buckets))
        return {r.bucket: r.folder for r in self.spark.read.parquet(f"{self.path}/manifest/{version}").collect()}

    def bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(buckets)).cast("int")

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders])

    def read(self) -> DataFrame:
        """All current rows."""
        return self._rows([f for f in self.files().values() if f])

    def near(self, rows: DataFrame) -> DataFrame:
        """The current rows of all buckets that the keys of ``rows`` fall into."""
        files = self.files()
        touched = rows.select(self.bucket(len(files)).alias("bucket")).distinct().collect()
        return self._rows([files[r.bucket] for r in touched if files[r.bucket]])

    def upsert(self, rows: DataFrame) -> None:
        """Add ``rows``, which have distinct keys, in place of current ones with the same keys."""
        files, version = self.files(), self.version() + 1
        rows = cut_lineage(rows.select(*self._rows([]).columns))
        touched = [r.bucket for r in rows.select(self.bucket(len(files)).alias("bucket")).distinct().collect()]
        if not touched:
            return
        kept = self._rows([files[b] for b in touched if files[b]]).join(
            broadcast_if_small(rows.select(*self.keys)), list(self.keys), "left_anti")
        # an attempt that failed may have left files of this version behind, so they are written anew
        (kept.unionByName(rows).withColumn("bucket", self.bucket(len(files))).hint("rebalance", "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/rows/{version}"))
        new = {b: f"rows/{version}/bucket={b}" for b in touched}
        (self.spark.createDataFrame([*{**files, **new}.items()], "bucket int, folder string").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/manifest/{version}"))
        for folder in self._replaced:
            at, system = self._hadoop(f"{self.path}/{folder}")
            system.delete(at, True)
        self._replaced = [files[b] for b in touched if files[b] in self._written]
        self._written = self._written - set(self._replaced) | set(new.values())

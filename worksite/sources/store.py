"""Writing job outputs.

Every run writes into a folder of its own under the storage root (see
:func:`worksite.session.new_run_dir`), never over a path it reads, so a
snapshot is immutable once written and readers never see a half-written one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worksite.session import new_run_dir


def write_parquet(df: DataFrame, path: str, layout: list[str] | None = None,
                  partitions: int | None = None) -> str:
    """Write ``df`` to a new folder.  ``layout`` range-partitions and sorts
    the files by those columns, so readers filtering on them skip files by
    their min/max statistics (the file-layout stand-in for an index)."""
    if layout:
        df = (df.repartitionByRange(partitions, *layout) if partitions
              else df.repartitionByRange(*layout)).sortWithinPartitions(*layout)
    df.write.mode("errorifexists").parquet(path)
    return path


class JobOutputs:
    """Named outputs of one job run, each a Parquet folder under the run dir."""

    def __init__(self, spark: SparkSession, job: str, run_dir: str | None = None):
        self.spark = spark
        self.job = job
        self.run_dir = run_dir or new_run_dir(spark, job)
        self.paths: dict[str, str] = {}

    def path(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    def write(self, name: str, df: DataFrame, layout: list[str] | None = None) -> str:
        self.paths[name] = write_parquet(df, self.path(name), layout)
        return self.paths[name]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.paths[name])

    def write_result(self, df: DataFrame, layout: list[str] | None = None) -> DataFrame:
        """Store the job's main result and return it read back, so the
        caller's action does not recompute the plan."""
        self.write("result", df, layout)
        return self.read("result")


class Scratch:
    """Intermediate tables of one job, in a folder of its own under the
    shared storage root.

    Writing a table cuts the lineage: an executor lost later costs a re-read,
    not a recomputation, and the planner sees real sizes.  Results may read
    these tables lazily, so they stay until :meth:`release` is called, once
    the results are stored.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.dir = new_run_dir(spark, job)
        self.tables: list[str] = []
        self.steps = 0

    def _next(self) -> str:
        self.steps += 1
        return f"{self.dir}/step-{self.steps:05d}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Store ``df`` and return it read back."""
        path = self._next()
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_bucketed(self, df: DataFrame, key: str, buckets: int) -> DataFrame:
        """Store ``df`` in buckets of ``key``, so that grouping or joining on
        ``key`` later needs no shuffle, and return it read back."""
        path = self._next()
        name = "scratch_" + path.rsplit("/", 2)[-2].replace("-", "_").lower() + f"_{self.steps}"
        (df.write.mode("errorifexists").format("parquet").option("path", path)
         .bucketBy(buckets, key).sortBy(key).saveAsTable(name))
        self.tables.append(name)
        return self.spark.table(name)

    def release(self) -> None:
        """Remove everything this object has stored."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.tables = []
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self.dir)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)

"""Dropping exact copies with a persistent index of digests.

The index is a table with one row per distinct text seen so far, bucketed and
sorted by digest.  A new batch is reduced to one row per distinct text, joined
against the index with a sort-merge anti-join that shuffles only the batch, and
what is new is appended.  The texts themselves are never shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worksite.sources.store import Scratch


#: The index lies in a folder named for its number of buckets.
BUCKETS = "buckets-"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z in lower case; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), 256)


def _open_index(spark: SparkSession, index: str, path: str | None, buckets: int, id_type: str) -> None:
    """Make the table ``index`` known to the session.  Digests that an earlier
    session left at ``path`` are taken over, in the buckets that they have."""
    if spark.catalog.tableExists(index):
        return
    where = ""
    if path:
        context = spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(context._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        buckets = next((int(n.removeprefix(BUCKETS)) for n in sorted(names) if n.startswith(BUCKETS)), buckets)
        where = f"LOCATION '{path.rstrip('/')}/{BUCKETS}{buckets}'"
    spark.sql(f"CREATE TABLE {index} (digest BINARY, keep_id {id_type}, batch STRING) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS {where}")


def drop_copies(texts: DataFrame, index: str, batch: str, path: str | None = None,
                buckets: int | None = None, scratch: Scratch | None = None) -> DataFrame:
    """Decide for each row of ``texts(id, text)`` whether it stays.

    ``index`` names the digest table; it is made at ``path`` (or in the
    warehouse) when missing.  With a ``path``, later sessions find the digests
    there, whatever their catalogue knows and their number of partitions is.  ``batch`` names this delivery: running the same
    one again gives the same answer, so a run that broke off can be repeated.

    Returns ``id``, ``digest``, ``group_size`` (rows of this batch with the
    text), ``keep_id`` and ``kept``.  Of equal texts the greatest id stays,
    unless an earlier batch had the text; then none does and ``keep_id`` is the
    earlier one's.  Ids can be of any type that orders; null orders first.  A
    null text equals an empty one.  Rows repeated with their id are all marked
    alike, so callers that need one row give unique ids.
    """
    spark = texts.sparkSession
    scratch = scratch or Scratch(spark, "exact-copies")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    digests = scratch.keep(texts.select("id", F.unhex(text_digest(F.col("text"))).alias("digest")))
    groups = digests.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = scratch.keep(groups)
    new = groups.select("digest", "keep_id", F.lit(batch).alias("batch"))
    _open_index(spark, index, path, buckets, new.schema["keep_id"].dataType.simpleString())
    new.join(spark.table(index).select("digest"), "digest", "left_anti").write.insertInto(index)

    # only texts with copies, here or in earlier batches, need an answer from the index
    known = spark.table(index).select("digest", F.col("keep_id").alias("first_id"), "batch")
    copies = scratch.keep(groups.join(known, "digest").filter((F.col("group_size") > 1) | (F.col("batch") != batch))
                          .select("digest", "group_size", "first_id", (F.col("batch") == batch).alias("here")))
    alone = F.col("group_size").isNull()
    return digests.join(copies, "digest", "left").select(
        "id", F.lower(F.hex("digest")).alias("digest"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.when(alone, F.col("id")).otherwise(F.col("first_id")).alias("keep_id"),
        (alone | (F.col("here") & F.col("id").eqNullSafe(F.col("first_id")))).alias("kept"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays; the documents are
    the first delivery to an index of their own."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scratch = Scratch(spark, "exact-copies")
    index = "digests_" + scratch.dir.rsplit("/", 1)[-1].replace("-", "_").lower()
    found = drop_copies(docs.select(F.col("doc_id").alias("id"), "text"), index, "documents",
                        path=f"{scratch.dir}/index", scratch=scratch)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.col("digest").alias("text_sha256"))

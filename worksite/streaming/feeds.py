"""Streaming jobs over the report feeds.

Reports arrive as Parquet files in a folder.  Each job reads the folder as a
stream with the declared schema, keeps its running state in Spark's state
store (checkpointed under the job folder, so a restarted job resumes where
it stopped without losing or double counting a report) and appends every
micro-batch's changed rows to an update log.  Readers take, per key, the row
of the latest batch; a batch retried after a failure is written again under
a new attempt id and only one attempt per batch is read.

No watermark is set: a report may arrive arbitrarily late and still counts,
and copies are removed by streaming de-duplication on the whole report.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worksite.functions.dates import is_invalid_date, open_end, parse_date, utc_date
from worksite.session import new_run_dir
from worksite.sources.schemas import RAW_SCHEMAS
from worksite.sources.tables import table_path

ABSENCE_COLS = ["employee_id", "substitute_id", "start_date", "end_date", "recorded_at"]
OUTAGE_COLS = ["item_id", "start_date", "end_date", "recorded_at"]


def feed_stream(spark: SparkSession, source_dir: str, table: str,
                files_per_batch: int | None = None) -> DataFrame:
    """The feed under ``source_dir``, read as a stream with the declared
    schema: the files in the folder ``{table}.parquet`` if there is one, else
    the files named ``{table}*.parquet``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(table_path(source_dir, table))
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    if files.exists(folder) and files.getFileStatus(folder).isDirectory():
        return reader.parquet(table_path(source_dir, table))
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(source_dir)


class UpdateLog:
    """foreachBatch sink appending each batch's rows with (batch_id,
    attempt), one folder per batch_id so readers can skip compacted ones.  An
    attempt is listed beside the log once all its rows are stored, so readers
    never take a broken one."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .withColumn("attempt", F.lit(attempt))
         .write.mode("append").partitionBy("batch_id").parquet(self.path))
        (df.sparkSession.createDataFrame([(batch_id, attempt)], "batch_id bigint, attempt string")
         .write.mode("append").parquet(complete_attempts(self.path)))


def complete_attempts(path: str) -> str:
    return path.rstrip("/") + "-complete"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_update_log(updates: DataFrame, path: str, key: list[str],
                    base_path: str | None = None) -> DataFrame:
    """Current rows of an update log: the latest compacted base (if any),
    then one attempt per later batch, then per key the row of the latest
    batch.  ``updates`` is the stream behind it, whose columns an empty log has."""
    spark = updates.sparkSession
    log = _read_or_none(spark, path)
    if log is None:  # no report has arrived yet
        return spark.createDataFrame([], updates.schema)
    attempts = (spark.read.parquet(complete_attempts(path)).groupBy("batch_id")
                .agg(F.max("attempt").alias("attempt")))
    rows = log.join(attempts, ["batch_id", "attempt"]).drop("attempt")
    base = _read_or_none(spark, base_path) if base_path else None
    if base is not None:
        upto = base.agg(F.max("base_id")).first()[0]
        rows = rows.filter(F.col("batch_id") > F.lit(upto)).unionByName(
            base.filter(F.col("base_id") == F.lit(upto)).drop("base_id"))
    payload = [c for c in rows.columns if c not in key + ["batch_id"]]
    best = rows.groupBy(*key).agg(F.max_by(F.struct(*payload), "batch_id").alias("r"))
    return best.select(*key, *[F.col(f"r.{c}").alias(c) for c in payload])


def compact_update_log(updates: DataFrame, path: str, key: list[str], base_path: str) -> int | None:
    """Write the current rows as a new base (partition ``base_id`` = the
    latest batch folded in), so later reads skip every older batch folder.
    Returns that batch id, or None when there is nothing to fold."""
    spark = updates.sparkSession
    if _read_or_none(spark, path) is None:
        return None
    current = read_update_log(updates, path, key, base_path)
    log = spark.read.parquet(complete_attempts(path))
    upto = log.agg(F.max("batch_id")).first()[0]
    # rows keep the batch they came from; the base stands for all batches <= upto
    with_batch = current.withColumn("batch_id", F.lit(upto).cast("bigint"))
    with_batch.withColumn("base_id", F.lit(upto).cast("bigint")).write.mode("append") \
        .partitionBy("base_id").parquet(base_path)
    return int(upto)


def invalid_dates() -> Column:
    return (F.col("start_date").isNull() | is_invalid_date("start_date")
            | is_invalid_date("end_date"))


def finish(queries) -> None:
    for q in queries:
        q.awaitTermination()


def job_dir(spark: SparkSession, job: str, state_dir: str | None) -> str:
    return state_dir or new_run_dir(spark, job)


def absence_feed_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                        files_per_batch: int | None = None, compact: bool = False) -> DataFrame:
    """Current absence per (employee_id, start date) from the report feed.

    The latest recorded_at wins; ties keep the later end (null = ongoing
    counts as latest), then the greater substitute (null least).  Reports
    with invalid dates are quarantined.  Run again with the same
    ``state_dir`` to resume from the last committed batch; ``compact``
    folds the update log into a new base afterwards.
    """
    root = job_dir(spark, "absence_feed_upsert", state_dir)
    src = feed_stream(spark, data_dir, "absences", files_per_batch)
    quarantine = (src.filter(invalid_dates()).withColumn("reason", F.lit("date"))
                  .writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{root}/_checkpoints/quarantine")
                  .trigger(availableNow=True).start(f"{root}/quarantine"))
    good = (src.filter(~invalid_dates()).dropDuplicates(ABSENCE_COLS)
            .withColumn("start", parse_date("start_date"))
            .withColumn("end", parse_date("end_date")))
    order = F.struct(F.col("recorded_at").alias("o0"), open_end("end").alias("o1"),
                     F.col("substitute_id").isNotNull().alias("o2"),
                     F.coalesce("substitute_id", F.lit("")).alias("o3"),
                     F.col("substitute_id"), F.col("end"), F.col("recorded_at").alias("rec"))
    agg = good.groupBy("employee_id", "start").agg(F.max(order).alias("b"),
                                                    F.count(F.lit(1)).alias("report_count"))
    current = agg.select("employee_id", F.col("start").alias("start_date"),
                         F.col("b.end").alias("end_date"),
                         F.col("b.substitute_id").alias("substitute_id"),
                         F.col("b.rec").alias("recorded_at"), "report_count")
    upsert = (current.writeStream.outputMode("update")
              .foreachBatch(UpdateLog(f"{root}/current_log"))
              .option("checkpointLocation", f"{root}/_checkpoints/current")
              .trigger(availableNow=True).start())
    finish([quarantine, upsert])
    key = ["employee_id", "start_date"]
    if compact:
        compact_update_log(current, f"{root}/current_log", key, f"{root}/current_base")
    return read_update_log(current, f"{root}/current_log", key, f"{root}/current_base").select(
        "employee_id", "start_date", "end_date", "substitute_id", "recorded_at", "report_count")


def outage_feed_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                       files_per_batch: int | None = None, compact: bool = False) -> DataFrame:
    """Current outage per (item_id, start date) from the report feed; the
    latest recorded_at wins, ties keep the later end (null latest)."""
    root = job_dir(spark, "outage_feed_upsert", state_dir)
    src = feed_stream(spark, data_dir, "machine_outages", files_per_batch)
    quarantine = (src.filter(invalid_dates()).withColumn("reason", F.lit("date"))
                  .writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{root}/_checkpoints/quarantine")
                  .trigger(availableNow=True).start(f"{root}/quarantine"))
    good = (src.filter(~invalid_dates()).dropDuplicates(OUTAGE_COLS)
            .withColumn("start", parse_date("start_date"))
            .withColumn("end", parse_date("end_date")))
    order = F.struct(F.col("recorded_at").alias("o0"), open_end("end").alias("o1"),
                     F.col("end"), F.col("recorded_at").alias("rec"))
    agg = good.groupBy("item_id", "start").agg(F.max(order).alias("b"),
                                                F.count(F.lit(1)).alias("report_count"))
    current = agg.select("item_id", F.col("start").alias("start_date"),
                         F.col("b.end").alias("end_date"), F.col("b.rec").alias("recorded_at"),
                         "report_count")
    upsert = (current.writeStream.outputMode("update")
              .foreachBatch(UpdateLog(f"{root}/current_log"))
              .option("checkpointLocation", f"{root}/_checkpoints/current")
              .trigger(availableNow=True).start())
    finish([quarantine, upsert])
    key = ["item_id", "start_date"]
    if compact:
        compact_update_log(current, f"{root}/current_log", key, f"{root}/current_base")
    return read_update_log(current, f"{root}/current_log", key, f"{root}/current_base").select(
        "item_id", "start_date", "end_date", "recorded_at", "report_count")


def absence_report_lag(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Per month of recorded_at (UTC): distinct reports, those recorded
    after the leave began, and the largest such lag in days."""
    root = job_dir(spark, "absence_report_lag", state_dir)
    src = feed_stream(spark, data_dir, "absences", files_per_batch).dropDuplicates(ABSENCE_COLS)
    rec_day = utc_date("recorded_at")
    start = parse_date("start_date")
    backdated = start.isNotNull() & (start < rec_day)
    agg = (src.groupBy(F.trunc(rec_day, "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("n_reports"),
                F.count_if(backdated).alias("n_backdated"),
                F.max(F.when(backdated, F.datediff(rec_day, start))).cast("bigint")
                .alias("max_lag_days")))
    q = (agg.writeStream.outputMode("update").foreachBatch(UpdateLog(f"{root}/log"))
         .option("checkpointLocation", f"{root}/_checkpoints/lag")
         .trigger(availableNow=True).start())
    finish([q])
    return read_update_log(agg, f"{root}/log", ["month"]).select(
        "month", "n_reports", "n_backdated", "max_lag_days")


def outage_reports_daily(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Per UTC day of recorded_at: distinct reports opening an outage (no
    end) and closing one, and distinct items reported."""
    root = job_dir(spark, "outage_reports_daily", state_dir)
    src = feed_stream(spark, data_dir, "machine_outages",
                      files_per_batch).dropDuplicates(OUTAGE_COLS)
    agg = (src.groupBy(utc_date("recorded_at").alias("day"))
           .agg(F.count_if(F.col("end_date").isNull()).alias("n_open"),
                F.count_if(F.col("end_date").isNotNull()).alias("n_closed"),
                F.size(F.collect_set("item_id")).cast("bigint").alias("n_items")))
    q = (agg.writeStream.outputMode("update").foreachBatch(UpdateLog(f"{root}/log"))
         .option("checkpointLocation", f"{root}/_checkpoints/daily")
         .trigger(availableNow=True).start())
    finish([q])
    return read_update_log(agg, f"{root}/log", ["day"]).select(
        "day", "n_open", "n_closed", "n_items")

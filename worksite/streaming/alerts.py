"""Alerts for bookings that an outage hits, kept current while reports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksite.functions.dates import open_end, parse_date
from worksite.operators.availability import horizon_of, overlapping_pairs
from worksite.operators.machines import reservation_intervals
from worksite.sources.tables import RawTables
from worksite.streaming import feeds

OUTAGE, ALERT = ["item_id", "outage_start", "end_key"], ["item_id", "outage_start", "requirement_id"]


def alerts_of(told: DataFrame, bookings: DataFrame) -> DataFrame:
    """The alerts of some outages, from all that was told about them.

    told:     item_id, outage_start, outage_end and when this end was first
              and last told (first_told, last_told)
    bookings: item_id, requirement_id, subproject_id, start, end
    An alert is raised by the earliest report that hits the booking.  It is
    open while the current report (the latest, on ties the later end) does.
    """
    told = told.select("item_id", "outage_start", "outage_end", "first_told",
                       F.struct("last_told", open_end("outage_end").alias("until")).alias("rank"))
    current = told.groupBy("item_id", "outage_start").agg(F.max("rank").alias("current"))
    horizon = horizon_of((told, "outage_start"), (bookings, "start"))
    hits = overlapping_pairs(told.join(current, ["item_id", "outage_start"]), bookings, ["item_id"],
                             "outage_start", "outage_end", "start", "end", horizon)
    return hits.groupBy(*ALERT).agg(
        F.first("subproject_id").alias("subproject_id"), F.min("first_told").alias("raised_at"),
        F.when(F.max(F.col("rank") == F.col("current")), "open").otherwise("withdrawn").alias("status"))


class AlertLog:
    """foreachBatch sink: stores what the batch told about outages, then
    the alerts of just these outages as they stand now.  An alert once raised
    never vanishes, so the latest batch that holds it has its state."""

    def __init__(self, root: str, data_dir: str):
        self.told, self.alerts, self.data_dir = f"{root}/told_log", f"{root}/alert_log", data_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        feeds.UpdateLog(self.told)(batch, batch_id)
        spark = batch.sparkSession
        touched = (spark.read.parquet(self.told).filter(F.col("batch_id") == batch_id)
                   .select("item_id", "outage_start").distinct())
        told = feeds.read_update_log(batch, self.told, OUTAGE).join(touched, ["item_id", "outage_start"], "left_semi")
        tables = RawTables(spark, self.data_dir)
        bookings = reservation_intervals(tables.machine_reservations, tables.machine_requirements).select(
            "item_id", "requirement_id", "subproject_id", "start", "end")
        feeds.UpdateLog(self.alerts)(alerts_of(told, bookings), batch_id)


def outage_alerts(spark: SparkSession, data_dir: str, state_dir: str | None = None, files_per_batch: int | None = None,
                  feed_dir: str | None = None) -> DataFrame:
    """(item_id, outage_start, requirement_id, subproject_id, raised_at,
    status) for every booking that a report about an outage has ever hit.

    Reads the outage feed under ``feed_dir`` (by default ``data_dir``) as a
    stream and the bookings under ``data_dir`` as stored.  Order, batching and
    repeated reports change nothing.  Reports with invalid dates go to
    ``quarantine``.  Run again with the same ``state_dir`` to go on from the
    last batch.  State grows with the distinct ends told per outage.
    """
    root = feeds.job_dir(spark, "outage_alerts", state_dir)
    source = feeds.feed_stream(spark, feed_dir or data_dir, "machine_outages", files_per_batch)
    quarantine = (source.filter(feeds.invalid_dates()).withColumn("reason", F.lit("date"))
                  .writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{root}/_checkpoints/quarantine")
                  .trigger(availableNow=True).start(f"{root}/quarantine"))
    end = parse_date("end_date")
    told = (source.filter(~feeds.invalid_dates() & F.col("item_id").isNotNull())
            .groupBy("item_id", parse_date("start_date").alias("outage_start"), open_end(end).alias("end_key"))
            .agg(F.min(end).alias("outage_end"), F.min("recorded_at").alias("first_told"),
                 F.max("recorded_at").alias("last_told")))
    alerts = (told.writeStream.outputMode("update").foreachBatch(AlertLog(root, data_dir))
              .option("checkpointLocation", f"{root}/_checkpoints/alerts").trigger(availableNow=True).start())
    feeds.finish([quarantine, alerts])
    empty = spark.createDataFrame([], "item_id long, outage_start date, requirement_id long, subproject_id long, "
                                      "raised_at timestamp, status string")
    return feeds.read_update_log(empty, f"{root}/alert_log", ALERT).select(*empty.columns)

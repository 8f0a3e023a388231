"""Feed jobs give the batch answer in any order and batching, and resume
after a stop without losing or double counting reports."""

import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import diff, normalized
from worksite.operators.feeds import current_absences, current_outages
from worksite.plans import machines, reference_sql
from worksite.sources.tables import read_table
from worksite.streaming import alerts, feeds


def _write_file(df, path):
    """One Parquet file (not a folder), timestamps marked as UTC."""
    table = pa.Table.from_pandas(df.toPandas(), preserve_index=False)
    if "recorded_at" in table.column_names:
        i = table.column_names.index("recorded_at")
        table = table.set_column(i, "recorded_at",
                                 table.column("recorded_at").cast(pa.timestamp("us", tz="UTC")))
    pq.write_table(table, path)


def _split_feed(spark, small_dir, table, parts):
    """Copy a feed into ``parts`` files with rows in shuffled order."""
    df = read_table(spark, small_dir, table).withColumn("_r", F.rand(5))
    folder = tempfile.mkdtemp(prefix="worksite-feed-")
    names = []
    for i in range(parts):
        name = f"{folder}/{table}-{i:02d}.parquet"
        _write_file(df.filter((F.col("_r") * parts).cast("int") == i).drop("_r")
                    .orderBy(F.rand(i)), name)
        names.append(name)
    return folder, names


def test_absence_feed_resumes(spark, small_dir):
    folder, _ = _split_feed(spark, small_dir, "absences", 4)
    state = tempfile.mkdtemp(prefix="worksite-state-")
    first = feeds.absence_feed_upsert(spark, folder, state_dir=state, files_per_batch=1)
    assert first.count() > 0
    # a resent copy of everything arrives later
    _write_file(read_table(spark, small_dir, "absences"), f"{folder}/absences-99.parquet")
    again = feeds.absence_feed_upsert(spark, folder, state_dir=state, files_per_batch=2,
                                      compact=True)
    want = current_absences(read_table(spark, small_dir, "absences"), with_report_count=True)
    cols = ["employee_id", "start_date", "end_date", "substitute_id", "recorded_at",
            "report_count"]
    assert normalized(again.select(cols).collect()) == normalized(want.select(cols).collect())


def test_outage_feed_any_batching(spark, small_dir):
    folder, _ = _split_feed(spark, small_dir, "machine_outages", 3)
    got = feeds.outage_feed_upsert(spark, folder, files_per_batch=1)
    want = current_outages(read_table(spark, small_dir, "machine_outages"), with_report_count=True)
    cols = ["item_id", "start_date", "end_date", "recorded_at", "report_count"]
    assert normalized(got.select(cols).collect()) == normalized(want.select(cols).collect())


def test_report_counts_any_batching(spark, small_dir):
    folder, _ = _split_feed(spark, small_dir, "machine_outages", 3)
    one = feeds.outage_reports_daily(spark, folder, files_per_batch=1)
    whole = feeds.outage_reports_daily(spark, small_dir)
    assert normalized(one.collect()) == normalized(whole.collect())
    folder, _ = _split_feed(spark, small_dir, "absences", 3)
    one = feeds.absence_report_lag(spark, folder, files_per_batch=1)
    whole = feeds.absence_report_lag(spark, small_dir)
    assert normalized(one.collect()) == normalized(whole.collect())


def test_compacted_log_reads_the_same(spark, small_dir):
    folder, names = _split_feed(spark, small_dir, "machine_outages", 3)
    state = tempfile.mkdtemp(prefix="worksite-state-")
    feeds.outage_feed_upsert(spark, folder, state_dir=state, files_per_batch=1, compact=True)
    # later reports arrive after the compaction
    _write_file(read_table(spark, small_dir, "machine_outages").limit(50),
                f"{folder}/machine_outages-50.parquet")
    got = feeds.outage_feed_upsert(spark, folder, state_dir=state, files_per_batch=1)
    want = current_outages(read_table(spark, small_dir, "machine_outages"), with_report_count=True)
    cols = ["item_id", "start_date", "end_date", "recorded_at", "report_count"]
    assert normalized(got.select(cols).collect()) == normalized(want.select(cols).collect())


def test_feeds_stored_as_folders_and_without_rows(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="worksite-feed-")
    read_table(spark, small_dir, "machine_outages").repartition(3).write.parquet(f"{folder}/machine_outages.parquet")
    read_table(spark, small_dir, "absences").limit(0).write.parquet(f"{folder}/absences.parquet")
    assert feeds.outage_feed_upsert(spark, folder).count() == current_outages(
        read_table(spark, small_dir, "machine_outages")).count()
    assert feeds.absence_feed_upsert(spark, folder, compact=True).count() == 0
    assert feeds.absence_report_lag(spark, folder).columns == ["month", "n_reports", "n_backdated", "max_lag_days"]


def test_alerts_resume_and_ignore_order(spark, small_dir):
    folder, names = _split_feed(spark, small_dir, "machine_outages", 3)
    late = tempfile.mkdtemp(prefix="worksite-feed-")
    state = tempfile.mkdtemp(prefix="worksite-state-")
    for name in (names[2], names[0]):
        shutil.copy(name, late)
    alerts.outage_alerts(spark, small_dir, state_dir=state, files_per_batch=1, feed_dir=late)
    shutil.copy(names[1], late)
    shutil.copy(names[0], f"{late}/machine_outages-resent.parquet")
    got = alerts.outage_alerts(spark, small_dir, state_dir=state, files_per_batch=1, feed_dir=late)
    assert diff(got, small_dir, reference_sql("outage_alerts")) == ""
    assert {r.status for r in got.select("status").distinct().collect()} == {"open", "withdrawn"}
    hit = machines.outage_impact(spark, small_dir).select("item_id", "outage_start", "requirement_id")
    assert normalized(got.filter("status = 'open'").select(hit.columns).collect()) == normalized(hit.collect())

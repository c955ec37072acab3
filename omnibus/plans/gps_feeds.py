"""Lateness of GPS feeds: rows that arrive in a later day's file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEED_FILE = r"^gps_(\d{8})_f(\d{3})\.csv\z"


def ping_day(time: str) -> F.Column:
    """The date of a ping's time text ``yyyyMMddHHmmss``, null if that is faulty."""
    return F.when(F.col(time).rlike(r"^\d{14}\z"), F.to_date(F.try_to_timestamp(time, F.lit("yyyyMMddHHmmss"))))


def feed_lateness(raw: DataFrame) -> DataFrame:
    """Late rows per feed file and delay in days, next to the rows of the same day that came in time.

    Feed files are named ``gps_yyyyMMdd_fNNN.csv``; others are left out. A row's
    delay is the file's day minus its own. ``on_time_rows`` is 0 if the whole day
    came late. Rows are counted by file and day first, and only the counts are joined.
    """
    name = lambda i: F.regexp_extract("source_file", FEED_FILE, i)
    counts = (raw.groupBy("source_file", ping_day("gps_time").alias("gps_date")).agg(F.count(F.lit(1)).alias("rows"))
              .withColumns({"feed": name(2), "file_date": F.to_date(F.try_to_timestamp(name(1), F.lit("yyyyMMdd")))})
              .where("file_date is not null"))
    sizes = counts.groupBy("source_file").agg(F.sum("rows").alias("feed_rows"))
    in_time = counts.where("file_date = gps_date").select("feed", "gps_date", F.col("rows").alias("in_time"))
    late = counts.withColumn("delay_days", F.date_diff("file_date", "gps_date")).where("delay_days >= 1")
    return late.join(in_time, ["feed", "gps_date"], "left").join(sizes, "source_file").select(
        "source_file", "delay_days", "gps_date", F.col("rows").alias("late_rows"), F.coalesce("in_time", F.lit(0)).alias("on_time_rows"), "feed_rows")

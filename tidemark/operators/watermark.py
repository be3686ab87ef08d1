"""The safe watermark: the instant up to which the change log is complete.

Changes of a transaction that is still open are not in the log yet, so the
watermark stays one second before the oldest open transaction began, or one
second before the observation instant when none is open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.instants import instant

# Transaction start times as the source reports them: MM/DD/YY HH24:MI:SS.
START_TIME_PATTERN = r"^(\d{2})/(\d{2})/(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def one_second() -> Column:
    return F.expr("INTERVAL 1 SECOND")


def parse_start_time(text: Column) -> Column:
    """``MM/DD/YY HH24:MI:SS`` as a timestamp; years 00-99 are 2000-2099.

    Anything that is not a real date and time gives NULL.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, START_TIME_PATTERN, i).try_cast("int")

    stamp = F.try_make_timestamp_ntz(
        part(3) + 2000, part(1), part(2), part(4), part(5), part(6)
    )
    return F.when(text.rlike(START_TIME_PATTERN) & (part(6) < 60), stamp)


def whole_seconds(ts: Column) -> Column:
    return F.date_trunc("second", ts).cast("timestamp_ntz")


def _watermark(oldest: Column, now: Column) -> Column:
    cut = whole_seconds(now)
    return F.least(F.coalesce(oldest, cut), cut) - one_second()


def safe_watermark(open_txns: DataFrame, now) -> DataFrame:
    """One row (now, open_count, watermark) for the observation at ``now``."""
    now_col = instant(now)
    parsed = open_txns.filter(F.col("observed_at") == now_col).select(
        parse_start_time(F.col("start_time")).alias("start")
    )
    return parsed.agg(
        F.min("start").alias("_oldest"), F.count("start").alias("open_count")
    ).select(
        now_col.alias("now"),
        F.col("open_count").cast("long").alias("open_count"),
        _watermark(F.col("_oldest"), now_col).alias("watermark"),
    )


def watermarks(open_txns: DataFrame) -> DataFrame:
    """(now, open_count, watermark) for every observation instant."""
    return (
        open_txns.select("observed_at", parse_start_time(F.col("start_time")).alias("start"))
        .groupBy("observed_at")
        .agg(F.min("start").alias("_oldest"), F.count("start").alias("open_count"))
        .select(
            F.col("observed_at").alias("now"),
            F.col("open_count").cast("long").alias("open_count"),
            _watermark(F.col("_oldest"), F.col("observed_at")).alias("watermark"),
        )
    )

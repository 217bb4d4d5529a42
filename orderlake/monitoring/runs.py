"""Load job monitoring based on the run log. A run is logged when it ends, whether it succeeded or failed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    lag,
    lit,
    substring_index,
    when,
)

from orderlake import demo
from orderlake.functions.times import time_literal
from orderlake.operators.groups import get_latest_records
from orderlake.plans.loads import INCREMENTAL_JOB
from orderlake.plans.polling import TODAY_JOB
from orderlake.warehouse.schema import LOAD_RUNS
from orderlake.warehouse.store import EXTRACT, STOPPED_SUFFIX, STREAM

STALE_SECONDS = 900


def load_freshness(
    spark: SparkSession, folder: str, now: datetime = demo.DEMO_NOW
) -> DataFrame:
    """Check whether the incremental load has stalled, based on the age of its latest logged run."""
    return check_freshness(LOAD_RUNS.read(spark, folder), now)


def check_freshness(
    runs: DataFrame, now: datetime, threshold_seconds: int = STALE_SECONDS
) -> DataFrame:
    """Return the start time and age of the latest incremental run, and whether the age exceeds the threshold.

    The result is empty if no incremental run has been logged.
    """
    return (
        runs.filter(col("report").contains(INCREMENTAL_JOB))
        .agg(F.max("start_time").alias("start_time"))
        .filter(col("start_time").isNotNull())
        .withColumn(
            "age_seconds", (time_literal(now) - col("start_time")).cast("bigint")
        )
        .withColumn("blocked", col("age_seconds") > threshold_seconds)
    )


def watchdog_verdicts(
    spark: SparkSession, folder: str, now: datetime = demo.DEMO_NOW
) -> DataFrame:
    """Return each logged job's last run and last success, and whether it is leaving warehouse data stale."""
    return check_job_health(LOAD_RUNS.read(spark, folder), now)


def check_job_health(
    runs: DataFrame, now: datetime, threshold_seconds: int = STALE_SECONDS
) -> DataFrame:
    """Return each job's latest run (``last_start``, ``failing``, ``error_message``), ``last_success`` and ``stale``.

    Unlike ``check_freshness``, this also detects jobs that keep starting and failing. A job is *overdue* if no
    successful run started in the last ``threshold_seconds``. It is stale if it is

    * the incremental load, and overdue;
    * the extraction of today's orders, and both overdue and failing; or
    * a stream that has failed, or that is overdue without having been stopped.
    """
    job = col("job")
    is_failing = col("failing")
    last_success = col("last_success")
    job_runs = runs.withColumnsRenamed(
        {"start_time": "last_start", "failed": "failing"}
    ).withColumns(
        {
            "job": substring_index("report", " - ", 1),
            "stopped": col("report").endswith(STOPPED_SUFFIX),
        }
    )
    run_columns = ["last_start", "failing", "stopped", "error_message"]
    latest_runs = get_latest_records(
        job_runs,
        ["job"],
        run_columns,
        run_columns,
        last_success=F.max(when(~is_failing, col("last_start"))),
    )
    is_overdue = last_success.isNull() | (
        (time_literal(now) - last_success).cast("bigint") > threshold_seconds
    )
    is_stale = (
        when(job.startswith(STREAM), is_failing | (is_overdue & ~col("stopped")))
        .when(job == f"{EXTRACT} {TODAY_JOB}", is_failing & is_overdue)
        .otherwise(job.contains(INCREMENTAL_JOB) & is_overdue)
    )
    return latest_runs.select(
        "job",
        "last_start",
        "failing",
        "error_message",
        "last_success",
        is_stale.alias("stale"),
    )


def load_gaps(
    spark: SparkSession, folder: str, threshold_seconds: int = STALE_SECONDS
) -> DataFrame:
    """Return every gap longer than ``threshold_seconds`` between the starts of consecutive incremental runs."""
    runs = LOAD_RUNS.read(spark, folder)
    return find_time_gaps(
        runs.filter(col("report").contains(INCREMENTAL_JOB)),
        "start_time",
        threshold_seconds,
    )


def find_time_gaps(
    df: DataFrame, time_column: str, threshold_seconds: int
) -> DataFrame:
    """Return ``gap_start``, ``gap_end`` and ``gap_seconds`` for consecutive times over ``threshold_seconds`` apart.

    The search is partitioned by day, so only one row per day goes through the unpartitioned window.
    """
    epoch_seconds = (col(time_column) - lit("1970-01-01").cast("timestamp_ntz")).cast(
        "bigint"
    )
    # A time bucket is too short to contain a gap, so only its min and max timestamps are needed.
    bucketed = df.withColumns(
        {
            "day": col(time_column).cast("date"),
            "slot": floor(epoch_seconds / max(threshold_seconds, 1)),
        }
    )
    slot_bounds = bucketed.groupBy("day", "slot").agg(
        F.min(time_column).alias("opened"), F.max(time_column).alias("closed")
    )
    day_bounds = bucketed.groupBy("day").agg(
        F.min(time_column).alias("opened"), F.max(time_column).alias("closed")
    )
    within_days = slot_bounds.select(
        lag("closed").over(Window.partitionBy("day").orderBy("slot")), "opened"
    )
    across_days = day_bounds.select(lag("closed").over(Window.orderBy("day")), "opened")
    return (
        within_days.union(across_days)
        .toDF("gap_start", "gap_end")
        .withColumn("gap_seconds", (col("gap_end") - col("gap_start")).cast("bigint"))
        .filter(col("gap_seconds") > threshold_seconds)
    )


def run_health(
    spark: SparkSession, folder: str, threshold_seconds: int = STALE_SECONDS
) -> DataFrame:
    """Aggregate run counts, failures, record volume and duration per day and job. Duplicate log rows count once."""
    runs = LOAD_RUNS.read(spark, folder).distinct()
    run_date = col("start_time").cast("date")
    job = substring_index("report", " - ", 1)
    return runs.groupBy(run_date.alias("run_date"), job.alias("job")).agg(
        count("*").alias("runs"),
        count_if("failed").alias("failed_runs"),
        count_if(~col("failed") & (col("records") == 0)).alias("empty_runs"),
        F.sum("records").alias("records"),
        avg("execution_time").alias("mean_seconds"),
        F.max("execution_time").alias("max_seconds"),
        count_if(col("execution_time") > threshold_seconds).alias("slow_runs"),
    )

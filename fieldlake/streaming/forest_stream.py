"""Incrementally maintain daily alert counts from a stream of alert pixels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.dates import (
    DEFAULT_LOOKBACK_MONTHS,
    DEFAULT_TODAY,
    date_literal,
    lookback_start,
    strict_date,
    utc_date,
)
from fieldlake.run import Run
from fieldlake.sources.landing import Source
from fieldlake.streaming.increments import process_available_batches

LATE_AFTER_DAYS = 14

_DAY_KEY = ["dataset_id", "alert_day"]
_PIXEL_KEY = [*_DAY_KEY, "latitude", "longitude"]
_PIXELS_SCHEMA = "dataset_id bigint, alert_day date, latitude double, longitude double, first_landed date"
_DAYS_SCHEMA = (
    "dataset_id bigint, alert_day date, total_alerts bigint, late_alerts bigint"
)


def stream_forest_daily_counts(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
    lookback_months: int | None = DEFAULT_LOOKBACK_MONTHS,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Count distinct alert pixels per area and day, and how many arrived over two weeks late.

    Each micro-batch recomputes only the affected days from the pixel state table. That table is
    partitioned by month, so months before the lookback window are never read again. Days after
    ``today`` are also counted, but are excluded from the result until ``today`` reaches them.
    """
    run = Run(spark, "stream_forest_daily_counts", source, destination)
    start_date = date_literal(lookback_start(today, lookback_months))
    month_partition = F.year("alert_day") * 100 + F.month("alert_day")
    pixel_state = run.state("pixels", _PIXELS_SCHEMA, _PIXEL_KEY, month_partition)
    daily_state = run.state("days", _DAYS_SCHEMA, _DAY_KEY)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        pixels_df = batch_df.groupBy(*_PIXEL_KEY).agg(
            F.min("landed").alias("first_landed")
        )
        pixel_state.merge(
            pixels_df, lambda new, old: new["first_landed"] < old["first_landed"]
        )
        is_late = F.datediff("first_landed", "alert_day") > LATE_AFTER_DAYS
        affected_df = pixel_state.read(batch_df.select(*_DAY_KEY).distinct())
        daily_state.put(
            affected_df.groupBy(*_DAY_KEY).agg(
                F.count("*").alias("total_alerts"),
                F.count_if(is_late).alias("late_alerts"),
            )
        )

    stream_df = (
        run.landing.stream("forest_alerts", files_per_increment)
        .withColumn("alert_day", strict_date("alert_date"))
        .filter("latitude IS NOT NULL AND longitude IS NOT NULL")
        .filter(F.col("alert_day") >= start_date)
        .select(*_PIXEL_KEY, utc_date("landed_at").alias("landed"))
    )
    process_available_batches(run, stream_df, process_batch)
    return daily_state.read().filter(F.col("alert_day").between(start_date, today))

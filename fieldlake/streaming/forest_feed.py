"""Deduplicated feed of satellite alerts, with state evicted after the look-back window.

Spark's state store counts the deliveries of each alert, after partial aggregation in each task. An
alert is new in the micro-batch that contains all of its deliveries so far. Its state is evicted
when the watermark passes ``forget_at``, the earliest time at which another delivery would be
expired anyway.

The input rows pass through the same query with a watermark on their landing time. Spark uses the
minimum of the two watermarks, so an alert dated years ahead cannot evict the state of other alerts.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.dates import strict_date, utc_date
from fieldlake.functions.expressions import is_true, alias_columns
from fieldlake.functions.text import finite_or_null
from fieldlake.operators.faults import accepted, flag_faults, rejected
from fieldlake.operators.latest import hash_prefixed_keys
from fieldlake.operators.projection import union_all
from fieldlake.run import Run
from fieldlake.sources.landing import Source
from fieldlake.storage import create_empty_df, stage
from fieldlake.streaming.increments import append_idempotent, process_available_batches

logger = logging.getLogger(__name__)

_COORDINATE_COLUMNS = ["latitude", "longitude"]
_ALERT_KEY = ["dataset_id", *_COORDINATE_COLUMNS, "alert_date"]
_DELIVERY_COLUMNS = ["landed_at", "seq", "confidence", "landed_day", "horizon"]
_DAY_KEY = ["dataset_id", "landed_day", "horizon"]
_COUNTS_SCHEMA = """
    dataset_id bigint, landed_day date, horizon date, fresh_alerts bigint, repeated_rows bigint,
    expired_rows bigint, invalid_rows bigint"""
_WATERMARK_POLICY = "spark.sql.streaming.multipleWatermarkPolicy"


def _flag_rejected_rows(df: DataFrame, lookback_months: int) -> DataFrame:
    alert_date = strict_date("alert_date")
    landed_day = utc_date("landed_at")
    expiry_date = F.add_months(F.trunc(alert_date, "month"), lookback_months + 1)
    enriched_df = df.withColumns(
        {
            "landed_day": landed_day,
            "horizon": F.add_months(F.trunc(landed_day, "month"), -lookback_months),
            "forget_at": F.timestamp_seconds(
                F.unix_date(expiry_date).cast("long") * 86400
            ),
            # Adding zero normalizes -0.0 to 0.0.
            **{axis: F.col(axis) + 0.0 for axis in _COORDINATE_COLUMNS},
        }
    )
    has_coordinates = (
        finite_or_null("latitude").isNotNull() & finite_or_null("longitude").isNotNull()
    )
    return flag_faults(
        enriched_df,
        invalid=alert_date.isNull() | ~has_coordinates,
        expired=alert_date < F.col("horizon"),
    )


def _union_delivery_counts(df: DataFrame) -> DataFrame:
    """Union the input with one row per alert holding its running ``deliveries`` count."""
    delivery_counts_df = (
        accepted(df)
        .withWatermark("forget_at", "0 seconds")
        .groupBy(*_ALERT_KEY, "forget_at")
        .agg(F.count("*").alias("deliveries"))
    )
    watermarked_df = df.withWatermark("landed_at", "0 seconds")
    return union_all(
        [watermarked_df.drop("forget_at"), delivery_counts_df.drop("forget_at")]
    )


def _get_new_alerts(rows_df: DataFrame, delivery_counts_df: DataFrame) -> DataFrame:
    """Return the first row of each alert whose deliveries are all in ``rows_df``.

    An alert with a single delivery needs no deduplication. Only duplicated alerts are joined to
    their counts and aggregated, since that requires a sort on both sides of a shuffle.
    """
    duplicates_df = delivery_counts_df.filter("deliveries > 1").select(
        *_ALERT_KEY, "deliveries"
    )
    # Coordinates come first in the join key, because a sort is fast only if its first key differs.
    join_conditions = [
        F.col(f"row.{name}") == F.col(f"tally.{name}")
        for name in (*_COORDINATE_COLUMNS, "alert_date")
    ]
    same_dataset = F.col("row.dataset_id").eqNullSafe(F.col("tally.dataset_id"))
    joined_df = stage(
        rows_df.select(*_ALERT_KEY, *_DELIVERY_COLUMNS)
        .alias("row")
        .join(duplicates_df.alias("tally"), [*join_conditions, same_dataset], "left")
        .select("row.*", "deliveries")
    )
    deduped_df = stage(
        joined_df.filter("deliveries IS NOT NULL")
        .groupBy(*hash_prefixed_keys(_ALERT_KEY), "deliveries")
        .agg(
            *alias_columns(first=F.min(F.struct(*_DELIVERY_COLUMNS)), rows=F.count("*"))
        )
        .filter("rows = deliveries")
        .select(*_ALERT_KEY, "first.*")
    )
    return (
        joined_df.filter("deliveries IS NULL")
        .drop("deliveries")
        .unionByName(deduped_df)
    )


def _write_micro_batch(run: Run, batch_df: DataFrame, batch_id: int) -> None:
    delivery_counts_df = batch_df.filter("deliveries IS NOT NULL")
    rows_df = batch_df.filter("deliveries IS NULL").drop("deliveries")
    # An alert without a count arrived so late that its month's state was already evicted. Months
    # are evicted oldest first, so these alerts are dated before every alert that has a count.
    min_alert_date = delivery_counts_df.agg(F.min("alert_date")).first()[0]
    has_state = is_true(F.col("alert_date") >= F.lit(min_alert_date))
    new_alerts_df = _get_new_alerts(
        accepted(rows_df).filter(has_state), delivery_counts_df
    )
    rows_df = flag_faults(rows_df, expired=~has_state & F.col("dataset_id").isNotNull())

    statuses_df = rows_df.select(*_DAY_KEY, "fault").union(
        new_alerts_df.select(*_DAY_KEY, F.lit("fresh"))
    )
    status_counts = {
        status: F.count_if(F.col("fault") == status)
        for status in ("fresh", "expired", "invalid")
    }
    counts_df = statuses_df.groupBy(*_DAY_KEY).agg(
        *alias_columns(
            fresh_alerts=status_counts["fresh"],
            repeated_rows=F.count_if(F.col("fault").isNull()) - status_counts["fresh"],
            expired_rows=status_counts["expired"],
            invalid_rows=status_counts["invalid"],
        )
    )
    rejected_df = rejected(rows_df).select(
        *_ALERT_KEY, *rows_df.drop(*_ALERT_KEY).columns
    )
    run.together(
        lambda: append_idempotent(
            run.versions("outbox", "feed"), batch_id, new_alerts_df.write.parquet
        ),
        lambda: append_idempotent(
            run.versions("quarantine", "rejects"), batch_id, rejected_df.write.parquet
        ),
        lambda: append_idempotent(
            run.versions("reports", "counts"), batch_id, counts_df.write.parquet
        ),
    )


def stream_forest_alert_feed(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    lookback_months: int = 3,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Append each alert to the feed on first arrival, and return daily row counts by status.

    A row's ``horizon`` is the start of the month ``lookback_months`` before its landing date. A row
    is invalid if it lacks valid coordinates or a valid date, expired if it is dated before its
    horizon, repeated if its dataset, coordinates and date were already seen, and fresh otherwise.
    Invalid and expired rows are quarantined.

    Micro-batches must arrive in landing order, though rows within a batch may be in any order. A
    row that arrives after its month's state was evicted counts as expired. Keep ``lookback_months``
    the same across runs.
    """
    if spark.conf.get(_WATERMARK_POLICY) != "min":
        raise ValueError(
            f"The feed needs {_WATERMARK_POLICY} to be min, as it is by default"
        )
    run = Run(spark, "stream_forest_alert_feed", source, destination)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            _write_micro_batch(run, batch_df, batch_id)

    stream_df = _flag_rejected_rows(
        run.landing.stream("forest_alerts", files_per_increment), lookback_months
    )
    for progress in process_available_batches(
        run, _union_delivery_counts(stream_df), process_batch, mode="update"
    ):
        for state in progress.stateOperators:
            logger.info(
                "Alerts remembered: %d, forgotten: %d",
                state.numRowsTotal,
                state.numRowsRemoved,
            )

    counts_df = create_empty_df(spark, _COUNTS_SCHEMA)
    if report_paths := run.versions("reports", "counts").complete():
        counts_df = spark.read.schema(_COUNTS_SCHEMA).parquet(*report_paths)
    return counts_df.groupBy(*_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in counts_df.drop(*_DAY_KEY).columns)
    )

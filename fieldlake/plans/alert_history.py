"""Load and summarise the provider's monthly alert totals."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.dates import (
    DEFAULT_LOOKBACK_MONTHS,
    DEFAULT_TODAY,
    lookback_start,
    month_on_or_after,
)
from fieldlake.functions.expressions import collect_in_order
from fieldlake.functions.identifiers import table_name
from fieldlake.functions.ids import fingerprint
from fieldlake.functions.text import is_empty, to_float, to_integer
from fieldlake.operators.faults import accepted, flag_faults
from fieldlake.operators.latest import latest
from fieldlake.operators.projection import compute_once
from fieldlake.plans.change_alerts import ALERTS_TABLE, PROVIDER
from fieldlake.run import Run
from fieldlake.sinks.warehouse import Warehouse
from fieldlake.sources.landing import Landing, Source
from fieldlake.storage import stage

_to_smallint = partial(to_integer, data_type="smallint")
_REQUIRED_CASTS = {
    "territory_id": to_integer,
    "alert_year": _to_smallint,
    "alert_month": _to_smallint,
}
_OPTIONAL_CASTS = {
    "confidence": to_float,
    "type_alert": _to_smallint,
    "total_alerts": to_integer,
}

# Lines that match on these columns are versions of the same record.
_NATURAL_KEY = [
    "territory_id",
    "alert_year",
    "alert_month",
    "description_alerts",
    "confidence",
]
_COLUMN_RENAMES = {"alert_year": "year", "alert_month": "month"}


def validate_history_lines(history: DataFrame) -> DataFrame:
    """Add a ``typed`` struct of cast numeric columns and a fault naming the first invalid one."""
    casts = _REQUIRED_CASTS | _OPTIONAL_CASTS
    typed = F.struct(*(cast_fn(name).alias(name) for name, cast_fn in casts.items()))

    def is_invalid(name: str) -> Column:
        is_null = F.col("typed")[name].isNull()
        return is_null if name in _REQUIRED_CASTS else is_null & F.col(name).isNotNull()

    lines = compute_once(history, typed=typed)
    return flag_faults(lines, **{f"bad_{name}": is_invalid(name) for name in casts})


def filter_recent_lines(
    validated: DataFrame, start: date, territory: int | None
) -> DataFrame:
    """Return valid lines from the month of ``start`` onward, optionally for one territory."""
    typed = accepted(validated).select("seq", "description_alerts", "typed.*")
    if territory is not None:
        typed = typed.filter(F.col("territory_id") == territory)
    return typed.filter(
        month_on_or_after(F.col("alert_year"), F.col("alert_month"), start)
    )


def latest_history_rows(lines: DataFrame, provider: str = PROVIDER) -> DataFrame:
    """Keep the latest line per natural key. Ids hash that key, so a revised total keeps its id."""
    return latest(lines, _NATURAL_KEY, "seq").select(
        fingerprint(*_NATURAL_KEY).alias("row_id"),
        *_NATURAL_KEY,
        "type_alert",
        "total_alerts",
        F.lit(provider).alias("data_source"),
    )


def match_stored_rows(rows: DataFrame, warehouse: Warehouse, table: str) -> DataFrame:
    """Conform rows to the schema of the alerts' metadata table and add ``is_new``.

    A row whose natural key is already stored reuses the stored id, however that id was generated.
    """
    metadata_table = table_name(F.lit(table), "__metadata")
    key_cells = {
        name: F.col("cells")[_COLUMN_RENAMES.get(name, name)] for name in _NATURAL_KEY
    }
    confidence = to_float(key_cells["confidence"])
    integer_keys = [
        cast_fn(key_cells[name]) for name, cast_fn in _REQUIRED_CASTS.items()
    ]
    stored_ids = (
        warehouse.rows_matching(
            rows.sparkSession.range(1).select(metadata_table.alias("table_name"))
        )
        .filter(confidence.isNotNull() | is_empty(key_cells["confidence"]))
        .groupBy(
            fingerprint(
                *integer_keys, key_cells["description_alerts"], confidence
            ).alias("subject")
        )
        .agg(F.min("row_id").alias("stored_id"))
    )
    return (
        rows.join(stored_ids, F.col("row_id") == F.col("subject"), "left")
        .withColumns(
            {
                "table_name": metadata_table,
                "row_id": F.coalesce("stored_id", "row_id"),
                "is_new": F.col("stored_id").isNull(),
            }
        )
        .drop("subject", "stored_id")
        .withColumnsRenamed(_COLUMN_RENAMES)
    )


def history_statistics(lines: DataFrame) -> DataFrame:
    """Return the alert total, descriptions and ``period`` of each territory's latest month."""
    group_keys = ["territory_id", "alert_year", "alert_month"]
    totals_by_description = lines.groupBy(*group_keys, "description_alerts").agg(
        F.sum("total_alerts").alias("total_alerts"), F.min("seq").alias("first_seen")
    )
    descriptions = collect_in_order("description_alerts", "first_seen")
    statistics = totals_by_description.groupBy(*group_keys).agg(
        F.coalesce(F.sum("total_alerts"), F.lit(0)).alias("total_alerts"),
        F.concat_ws("/", "alert_month", "alert_year").alias("alert_date"),
        F.translate(F.array_join(descriptions, ", "), "_", " ").alias(
            "description_alerts"
        ),
        F.array("alert_year", "alert_month", F.lit(0))
        .cast("array<bigint>")
        .alias("period"),
    )
    return latest(
        statistics.drop("alert_year", "alert_month"), ["territory_id"], "period"
    )


def alert_history_load(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
    lookback_months: int | None = DEFAULT_LOOKBACK_MONTHS,
    territory: int | None = None,
    table: str = ALERTS_TABLE,
    provider: str = PROVIDER,
) -> DataFrame:
    """Upsert the monthly totals in the lookback window into the alerts' typed metadata table."""
    run = Run(spark, "alert_history_load", source, destination)
    validated = validate_history_lines(run.landing.table("alert_history"))

    def upsert_totals() -> DataFrame:
        lines = filter_recent_lines(
            validated, lookback_start(today, lookback_months), territory
        )
        rows = stage(latest_history_rows(lines, provider))
        run.warehouse.upsert_typed(
            stage(match_stored_rows(rows, run.warehouse, table).drop("is_new"))
        )
        return rows

    return run.together(upsert_totals, lambda: run.quarantine(validated.drop("typed")))[
        0
    ]


def alert_history_statistics(
    spark: SparkSession,
    source: Source,
    *,
    today: date = DEFAULT_TODAY,
    lookback_months: int | None = DEFAULT_LOOKBACK_MONTHS,
    territory: int | None = None,
) -> DataFrame:
    """Summarise each territory's latest month from the monthly totals, without deduplicating."""
    validated = validate_history_lines(Landing.of(spark, source).table("alert_history"))
    lines = filter_recent_lines(
        validated, lookback_start(today, lookback_months), territory
    )
    return history_statistics(lines).drop("period")

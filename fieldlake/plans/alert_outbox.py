"""Build payloads for stored alerts and write them to each mapping project's outbox."""

from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import geo, json_nodes
from fieldlake.functions.dates import strict_date
from fieldlake.functions.expressions import alias_columns
from fieldlake.operators.faults import accepted, flag_faults
from fieldlake.run import Run
from fieldlake.sinks.lines import write_parts
from fieldlake.sources.landing import Landing, Source
from fieldlake.storage import stage

# Alerts only have a date, but the receiving app requires a timestamp.
_TIME_OF_DAY = "T15:00:00Z"


def read_routes(landing: Landing) -> DataFrame:
    """Return the ``(table_name, project_key)`` pairs that route alert tables to projects."""
    projects = F.explode(F.array_distinct(F.array_compact("post_to")))
    return landing.table("datasets").select("table_name", projects.alias("project_key"))


def posted_alerts(landing: Landing) -> DataFrame:
    """Return the distinct ``(project_key, source_id)`` pairs of alerts already posted."""
    return stage(
        landing.table("posted_alerts").select("project_key", "source_id").distinct()
    )


def unposted_alerts(rows: DataFrame, routes: DataFrame, posted: DataFrame) -> DataFrame:
    """Return a row per stored alert and project missing it; flag unsendable alerts with a fault."""
    cells_col = F.col("cells")

    def to_iso_timestamp(column: str) -> Column:
        return F.concat(
            strict_date(cells_col[column]).cast("string"), F.lit(_TIME_OF_DAY)
        )

    alerts = rows.join(routes, "table_name").select(
        "project_key",
        "table_name",
        "row_id",
        cells_col["alert_id"].alias("source_id"),
        cells_col["alert_type"].alias("alert_type"),
        cells_col[geo.TYPE_COLUMN].alias("geometry_type"),
        cells_col[geo.COORDINATES_COLUMN].alias("coordinates"),
        to_iso_timestamp("date_start_t0").alias("detection_start"),
        to_iso_timestamp("date_end_t0").alias("detection_end"),
    )
    return flag_faults(
        alerts.join(posted, posted.columns, "left_anti").select(*alerts.columns),
        bad_date=F.col("detection_start").isNull() | F.col("detection_end").isNull(),
        bad_coordinates=~json_nodes.is_array(json_nodes.parse("coordinates")),
    )


def payload() -> Column:
    """Build the JSON request body for posting a sendable alert."""
    geometry = geo.geometry(
        F.col("geometry_type"), json_nodes.text(json_nodes.parse("coordinates"))
    )
    return F.format_string(
        '{"detectionDateStart":"%s","detectionDateEnd":"%s","geometry":%s,'
        '"metadata":{"alert_type":%s},"sourceId":%s}',
        "detection_start",
        "detection_end",
        geo.geometry_json(geometry),
        json_nodes.quote("alert_type"),
        json_nodes.quote("source_id"),
    )


def write_outbox(run: Run) -> DataFrame:
    """Write each project's payloads as a new version of its outbox; return all unposted alerts.

    Projects come from configuration, so there are few enough to collect. Each is written separately
    and can fail independently.
    """
    routes = read_routes(run.landing)
    rows = run.warehouse.rows_matching(routes.select("table_name").distinct())
    unposted = unposted_alerts(rows, routes, posted_alerts(run.landing))
    # Partition by project hash so that each write below reads only its own alerts.
    rebalanced = unposted.withColumn("shelf", F.xxhash64("project_key")).hint(
        "rebalance", "shelf"
    )
    partitioned = stage(rebalanced, "shelf")
    alerts = partitioned.drop("shelf")

    def write_project(project: str) -> None:
        in_project = (F.col("shelf") == F.xxhash64(F.lit(project))) & (
            F.col("project_key") == project
        )
        lines = (
            accepted(partitioned)
            .filter(in_project)
            .select(*alias_columns(dataset=F.lit("alerts"), line=payload()))
        )
        with run.versions(
            "outbox", f"project={quote(project, safe='')}"
        ).new() as folder:
            write_parts(lines, folder, "jsonl")

    projects = routes.select("project_key").distinct().collect()
    run.together(
        lambda: run.quarantine(alerts, name="unsendable"),
        *(partial(write_project, *row) for row in projects),
    )
    return alerts


def alert_outbox(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Prepare payloads for the stored alerts each mapping project is missing. Nothing is posted."""
    alerts = write_outbox(Run(spark, "alert_outbox", source, destination))
    return alerts.withColumn("sendable", F.col("fault").isNull()).drop("fault")

"""Load observations and their attributes from ranger patrol exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import cells
from fieldlake.functions.identifiers import unique_table_name
from fieldlake.functions.text import to_double
from fieldlake.operators.faults import accepted
from fieldlake.operators.latest import latest
from fieldlake.operators.projection import explode_numbered
from fieldlake.run import Run
from fieldlake.sources.landing import Landing, Source
from fieldlake.sources.patrols import CONTEXT_COLUMNS, read_patrols
from fieldlake.storage import stage

DATA_SOURCE = "SMART"
_ROW_KEY = ["target_name", "row_id"]


def _observations(landing: Landing) -> DataFrame:
    files = landing.uploads("patrol").select(
        "file_id", "target_name", "file_text", "file_uri"
    )
    return read_patrols(files).withColumn("position", F.struct("file_id", "written_at"))


def patrol_observations_load(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Load patrol files as one point per observation, with its patrol, leg, day and waypoint.

    Observation attributes are stored as additional columns in the target table.
    """
    run = Run(spark, "patrol_observations_load", source, destination)
    columns = [*CONTEXT_COLUMNS, "lon", "lat"]
    observations = stage(
        _observations(run.landing).select(
            *_ROW_KEY,
            *columns,
            "geometry",
            "properties",
            "literals",
            "position",
            "fault",
        )
    )
    features = accepted(observations).withColumns(
        {
            "table_name": unique_table_name("target_name"),
            "properties": cells.merge_cells(
                "properties", cells.of(data_source=F.lit(DATA_SOURCE))
            ),
        }
    )
    run.together(
        lambda: run.load_features(features),
        lambda: run.land_uploads(run.landing.uploads("patrol")),
        lambda: run.quarantine(observations, "position.file_id", "target_name"),
    )
    latest_features = latest(
        features.select(*_ROW_KEY, *columns, "position"), _ROW_KEY, "position"
    )
    return latest_features.select(
        *_ROW_KEY, *columns, F.lit(DATA_SOURCE).alias("data_source")
    )


def patrol_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest typed attribute value for each patrol observation and attribute key."""
    observations = _observations(Landing.of(spark, source))
    attributes = explode_numbered(
        observations, "attributes", "attribute_no", "attribute"
    ).select(
        *_ROW_KEY,
        F.col("attribute.key").alias("attribute_key"),
        F.col("attribute.kind").alias("value_kind"),
        "attribute.value",
        F.struct("position", "attribute_no").alias("written"),
    )
    number_value = F.when(F.col("value_kind") == "number", to_double("value"))
    return (
        latest(attributes, [*_ROW_KEY, "attribute_key"], "written")
        .drop("written")
        .withColumn("number_value", number_value)
    )

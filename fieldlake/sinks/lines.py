"""Writers for line-delimited lake files, partitioned by dataset in a single write."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions import geo, json_nodes
from fieldlake.functions.identifiers import folder_name
from fieldlake.storage import Location


def write_parts(lines: DataFrame, folder: str, ending: str) -> None:
    """Write ``(dataset, line)`` rows, already sorted by dataset, to one file per task and dataset.

    The folder must not exist yet. Spark's text writer always uses ``.txt``, which GIS tools and
    spreadsheets do not recognise, so the part files get the extension ``ending`` after the commit.
    """
    lines.select("dataset", "line").write.partitionBy("dataset").text(
        folder, compression="none"
    )
    Location(lines.sparkSession, folder).change_endings("dataset=*/part-*.txt", ending)


def write_lines(lines: DataFrame, folder: str, ending: str = "jsonl") -> None:
    """Write ``(dataset, line)`` rows under ``folder/dataset=NAME``; empty input writes no files.

    Rebalancing coalesces a small dataset into one file and splits a large one across many tasks.
    """
    df = lines.select(folder_name("dataset").alias("dataset"), "line")
    write_parts(
        df.hint("rebalance", "dataset").sortWithinPartitions("dataset"), folder, ending
    )


def feature_line(features: DataFrame) -> Column:
    """Serialize ``row_id``, ``geometry`` and ``properties`` as a GeoJSON feature.

    If a ``literals`` column is present, it determines the JSON types of the properties.
    """
    has_literals = "literals" in features.columns
    properties = (
        geo.properties_json("properties", "literals")
        if has_literals
        else F.to_json("properties")
    )
    return geo.feature_to_json(
        json_nodes.quote("row_id"), geo.geometry_json("geometry"), properties
    )


def write_geojson(features: DataFrame, folder: str) -> None:
    """Write the features of each ``dataset`` as newline-delimited GeoJSON."""
    write_lines(
        features.select("dataset", feature_line(features).alias("line")),
        folder,
        "geojsonl",
    )

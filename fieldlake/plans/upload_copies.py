"""Serialize records into lines for the parsed and transformed copies of an upload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions import cells, geo, json_nodes
from fieldlake.functions.cells import ID_COLUMN
from fieldlake.functions.csv_text import join_cells_minimal_quoting
from fieldlake.functions.expressions import let, alias_columns
from fieldlake.operators.faults import accepted
from fieldlake.plans.tabular_uploads import has_chosen_coordinates
from fieldlake.sinks.documents import LINES_PER_PART
from fieldlake.sinks.lines import feature_line

PARSED_CSV_SUFFIX = "_parsed.csv"
PARSED_GEOJSON_SUFFIX = "_parsed.geojson"
TRANSFORMED_CSV_SUFFIX = "_transformed.csv"
TRANSFORMED_GEOJSON_SUFFIX = "_transformed.geojson"


def _copy_struct(suffix: str, line: Column, header: Column | None = None) -> Column:
    header_line = (
        F.lit(None) if header is None else F.when(F.col("row_no") == 1, header)
    )
    return F.struct(
        *alias_columns(suffix=F.lit(suffix), lines=F.array(header_line, line))
    )


def _csv_copy_struct(suffix: str, header: Column, values: Column) -> Column:
    return _copy_struct(
        suffix, join_cells_minimal_quoting(values), join_cells_minimal_quoting(header)
    )


def table_copies(rows: DataFrame) -> Column:
    """Build the parsed and transformed output lines for each tabular row.

    Column order is preserved. The transformed CSV takes its header from the first row.
    """
    parsed_values = F.transform("header", lambda _, i: F.get("values", i))
    is_form = F.col("dataset_name").isNotNull()
    cells_with_id = F.map_concat(
        cells.of(_id="row_id"), cells.drop_keys("properties", ID_COLUMN)
    )
    flattened_cells = cells.merge_cells(
        cells_with_id, F.when(is_form, geo.geometry_to_cells("geometry"))
    )
    csv_copy = let(
        flattened_cells,
        lambda row: _csv_copy_struct(
            TRANSFORMED_CSV_SUFFIX, F.map_keys(row), F.map_values(row)
        ),
    )
    geojson_copy = _copy_struct(TRANSFORMED_GEOJSON_SUFFIX, feature_line(rows))
    transformed_copy = F.when(has_chosen_coordinates(), geojson_copy).otherwise(
        csv_copy
    )
    return F.array(
        _csv_copy_struct(PARSED_CSV_SUFFIX, F.col("header"), parsed_values),
        transformed_copy,
    )


def feature_copies(features: DataFrame) -> Column:
    """Build the parsed and transformed GeoJSON lines for each feature.

    The ``parsed`` column holds the untransformed properties. For GeoJSON input, the parsed copy
    preserves the original properties and IDs verbatim.
    """
    id_json = json_nodes.quote("row_id")
    properties_json = F.to_json("parsed")
    if "properties_json" in features.columns:
        id_json = F.coalesce("id_json", id_json)
        properties_json = F.col("properties_json")
    elif "literals" in features.columns:
        properties_json = geo.properties_json("parsed", "literals")
    parsed_line = geo.feature_to_json(
        id_json, geo.geometry_json("geometry"), properties_json
    )
    return F.array(
        _copy_struct(PARSED_GEOJSON_SUFFIX, parsed_line),
        _copy_struct(TRANSFORMED_GEOJSON_SUFFIX, feature_line(features)),
    )


def explode_copy_lines(records: DataFrame) -> DataFrame:
    """Explode the ``copies`` of valid records into one row per line for ``write_documents``."""
    source_position = F.col("position.written_at")
    return (
        accepted(records)
        .select("copy_stem", "position", F.inline("copies"))
        .select("*", F.posexplode("lines").alias("nth", "line"))
        .filter("line IS NOT NULL")
        .select(
            "line",
            *alias_columns(
                path=F.concat("copy_stem", "suffix"),
                part=F.floor(source_position[0] / LINES_PER_PART),
                position=F.array_append(source_position, F.col("nth")),
            ),
        )
    )

"""Read KML placemarks at any folder depth."""

from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fieldlake.functions import cells, geo
from fieldlake.functions import xml_paths as xml
from fieldlake.functions.expressions import let
from fieldlake.functions.text import WHITE_SPACE, last_segment, strip, to_double
from fieldlake.operators.faults import flag_faults
from fieldlake.operators.projection import explode_numbered
from fieldlake.sources.gpx import clean_properties
from fieldlake.sources.xml_documents import RecordSpec, read_documents

_AXES = ("lon", "lat", "altitude")
_SIMPLE_GEOMETRY_TYPES = ("Point", "LineString", "Polygon")
_GEOMETRY_TYPES = (*_SIMPLE_GEOMETRY_TYPES, "MultiGeometry")
# Standard child elements that are extracted as properties.
_PROPERTY_TAGS = ("name", "description", "visibility", "styleUrl")
_CHILD = xml.record(key=xml.LOCAL_NAME, value=xml.text())
_DATA = xml.record(key=xml.attribute("name"), value=xml.text("value"))
_PART = xml.record(
    kind=xml.LOCAL_NAME, lines=xml.extract_each(".//coordinates", xml.text())
)


def _read_simple_parts(shape: Element) -> list:
    return [
        _PART.read(element)
        for element in shape.iter()
        if element.tag in _SIMPLE_GEOMETRY_TYPES
    ]


_GEOMETRY = xml.record(
    tag=xml.LOCAL_NAME,
    members=xml.extract_each("*", xml.LOCAL_NAME, _GEOMETRY_TYPES),
    parts=xml.Extractor(ArrayType(_PART.data_type), _read_simple_parts),
)
_PLACEMARK = xml.record(
    children=xml.extract_each("*", _CHILD, _PROPERTY_TAGS),
    view=xml.extract_each("LookAt/*", _CHILD),
    data=xml.extract_each("ExtendedData/Data", _DATA),
    attachments=xml.extract_each(".//attachment", xml.text()),
    time=xml.text("TimeStamp/when"),
    shapes=xml.extract_each("*", _GEOMETRY, _GEOMETRY_TYPES),
)


def _extract_properties(placemark: Column) -> Column:
    def to_lookat_entry(child: Column) -> Column:
        return cells.entry(F.concat(F.lit("lookat_"), child["key"]), child["value"])

    lookat_entries = F.transform(placemark["view"], to_lookat_entry)
    data_entries = F.filter(placemark["data"], lambda entry: entry["key"] != "")
    file_names = F.transform(
        placemark["attachments"], lambda path: last_segment(strip(path))
    )
    attachments = F.filter(
        F.array(
            cells.entry(
                F.lit("attachments"), F.array_join(F.array_remove(file_names, ""), ", ")
            )
        ),
        lambda entry: entry["value"] != "",
    )
    return clean_properties(
        F.concat(placemark["children"], lookat_entries, data_entries, attachments)
    )


def _parse_vertices(coordinates: Column) -> Column:
    """Parse a ``coordinates`` element into vertices; tuples without a finite lon and lat are null."""

    def to_vertex(numbers: Column) -> Column:
        vertex = F.struct(
            *(F.get(numbers, index).alias(axis) for index, axis in enumerate(_AXES))
        )
        return F.when(
            F.get(numbers, 0).isNotNull() & F.get(numbers, 1).isNotNull(), vertex
        )

    tuples = F.regexp_extract_all(coordinates, F.lit(f"[^{WHITE_SPACE}]+"), 0)
    numbers = F.transform(
        tuples, lambda text: F.transform(F.split(text, ","), to_double)
    )
    return F.transform(numbers, to_vertex)


def _get_geometry_type(shape: Column) -> Column:
    member_types = F.array_join(F.array_distinct(shape["members"]), ",")
    homogeneous_type = F.when(
        member_types.isin(*_SIMPLE_GEOMETRY_TYPES),
        F.concat(F.lit("Multi"), member_types),
    )
    multipart_type = homogeneous_type.otherwise("GeometryCollection")
    return F.when(shape["tag"] == "MultiGeometry", multipart_type).otherwise(
        shape["tag"]
    )


def _geometry(geometry_type: Column, part_types: Column, part_lines: Column) -> Column:
    def combine_parts(parts: Column) -> Column:
        members = geo.json_array(F.transform(parts, geo.geometry_json))
        collection = geo.geometry(geometry_type, F.lit(None).cast("string"), members)
        multi_geometry = geo.geometry(
            geometry_type, geo.json_array(parts["coordinates"])
        )
        return (
            F.when(F.size(parts) == 0, None)
            .when(geometry_type == "GeometryCollection", collection)
            .when(geometry_type.startswith("Multi"), multi_geometry)
            .otherwise(F.get(parts, 0))
        )

    part_geometries = F.zip_with(
        part_types,
        part_lines,
        lambda part_type, lines: geo.geometry_from_lines(part_type, lines, _AXES),
    )
    return let(F.array_compact(part_geometries), combine_parts)


def read_kml(files: DataFrame, points_only: bool = False) -> DataFrame:
    """Return one row per placemark, numbered by ``feature_no`` in document order.

    Each row has ``geometry_type`` (null without geometry), ``geometry`` and ``properties``, plus
    the source fields ``children`` (untrimmed, keyed by tag), ``time``, ``attachments`` and ``lines``.
    """
    path = ".//Placemark[Point]" if points_only else ".//Placemark"
    parsed_df = flag_faults(
        read_documents(
            files,
            xml.extract_each(path, _PLACEMARK),
            RecordSpec(["Placemark"], counted=[path]),
        ),
        malformed=F.col("document").isNull(),
        no_features=F.size("document") == 0,
    )
    placemark = F.col("placemark")
    shape = F.get(placemark["shapes"], 0)
    geometry = _geometry(F.col("geometry_type"), shape["parts"]["kind"], F.col("parts"))
    return (
        explode_numbered(parsed_df, "document", "feature_no", "placemark", outer=True)
        .withColumns(
            {
                "feature_no": F.col("counted_before") + F.col("feature_no"),
                "geometry_type": _get_geometry_type(shape),
                "children": cells.from_entries(placemark["children"]),
                "time": placemark["time"],
                "attachments": placemark["attachments"],
                "properties": _extract_properties(placemark),
                "parts": F.transform(
                    shape["parts"]["lines"],
                    lambda lines: F.transform(lines, _parse_vertices),
                ),
            }
        )
        .withColumns({"lines": F.flatten("parts"), "geometry": geometry})
        .drop("counted_before", "document", "placemark", "parts")
    )

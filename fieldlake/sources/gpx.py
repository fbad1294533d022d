"""Read GPX waypoints, routes and tracks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions import cells, geo
from fieldlake.functions import xml_paths as xml
from fieldlake.functions.expressions import let, lookup_value
from fieldlake.functions.text import WHITE_SPACE, strip, to_double
from fieldlake.operators.faults import flag_faults
from fieldlake.operators.projection import explode_numbered
from fieldlake.sources.xml_documents import RecordSpec, read_documents

# Standard GPX child elements that are extracted as properties.
_PROPERTY_TAGS = ("name", "desc", "type", "time", "ele", "cmt", "sym")
_VERTEX = xml.record(lon=xml.attribute("lon"), lat=xml.attribute("lat"))
_EXTENSION = xml.record(
    prefix=xml.PREFIX, tag=xml.LOCAL_NAME, text=xml.text(), nested=xml.HAS_CHILDREN
)

# Maps each GPX tag to its geometry type and the extractor for its vertex lists.
_GEOMETRY_BY_TAG = {
    "wpt": ("Point", xml.extract_each(".", xml.extract_each(".", _VERTEX))),
    "rte": ("LineString", xml.extract_each(".", xml.extract_each("rtept", _VERTEX))),
    "trk": (
        "MultiLineString",
        xml.extract_each("trkseg", xml.extract_each("trkpt", _VERTEX)),
    ),
}


def _build_feature_shape(tag: str) -> xml.Extractor:
    extractor = xml.record(
        tag=xml.LOCAL_NAME,
        children=xml.extract_each(
            "*", xml.record(key=xml.LOCAL_NAME, value=xml.text()), _PROPERTY_TAGS
        ),
        extensions=xml.extract_each("extensions/*", _EXTENSION),
        links=xml.extract_each("link[@href]", xml.attribute("href")),
        lines=_GEOMETRY_BY_TAG[tag][1],
    )
    return xml.extract_each(tag, extractor)


def clean_properties(entries: Column) -> Column:
    """Trim property values, dropping empty ones and the ``None`` placeholder some apps write."""
    trimmed = F.transform_values(
        cells.from_entries(entries), lambda _, value: strip(value)
    )
    return F.map_filter(trimmed, lambda _, value: ~value.isin("", "None"))


def _extract_properties(element: Column) -> Column:
    def extension_to_entry(extension: Column) -> Column:
        normalized_text = F.regexp_replace(extension["text"], f"[{WHITE_SPACE}]+", " ")
        value = F.when(extension["nested"], normalized_text).otherwise(
            extension["text"]
        )
        return cells.entry(
            F.concat_ws(":", extension["prefix"], extension["tag"]), value
        )

    def join_links(links: Column) -> Column:
        last_link = F.try_element_at(links, F.lit(-1))
        return F.array_join(F.array_distinct(F.array_prepend(links, last_link)), ", ")

    link = cells.entry(
        F.lit("link"), let(F.array_remove(element["links"], ""), join_links)
    )
    extensions = F.transform(element["extensions"], extension_to_entry)
    return clean_properties(F.concat(element["children"], extensions, F.array(link)))


def _parse_vertices(line: Column) -> Column:
    return F.transform(
        line,
        lambda vertex: geo.place(to_double(vertex["lon"]), to_double(vertex["lat"])),
    )


def read_gpx(files: DataFrame, waypoints_only: bool = False) -> DataFrame:
    """Return one row per waypoint, route and track, numbered by ``feature_no`` in that order.

    Each row has ``geometry_type``, ``geometry`` and ``properties``, plus their source columns:
    ``children`` (untrimmed, keyed by tag), ``links``, and ``lines`` of vertices. A vertex is null
    if its coordinates are invalid.
    """
    tags = ["wpt"] if waypoints_only else list(_GEOMETRY_BY_TAG)
    extractor = xml.record(**{tag: _build_feature_shape(tag) for tag in tags})
    elements = F.concat(*(F.col("document")[tag] for tag in tags))
    parsed = flag_faults(
        read_documents(files, extractor, RecordSpec(tags, counted=tags)),
        malformed=F.col("document").isNull(),
        no_features=F.size(elements) == 0,
    )
    element = F.col("element")
    geometry_types = {
        tag: geometry_type for tag, (geometry_type, _) in _GEOMETRY_BY_TAG.items()
    }
    return (
        explode_numbered(parsed, elements, "feature_no", "element", outer=True)
        .withColumns(
            {
                "feature_no": F.col("counted_before") + F.col("feature_no"),
                "geometry_type": lookup_value(geometry_types, element["tag"]),
                "children": cells.from_entries(element["children"]),
                "links": element["links"],
                "lines": F.transform(element["lines"], _parse_vertices),
                "properties": _extract_properties(element),
            }
        )
        .withColumn(
            "geometry", geo.geometry_from_lines(F.col("geometry_type"), F.col("lines"))
        )
        .drop("counted_before", "document", "element")
    )

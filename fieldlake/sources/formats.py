"""Detect a file's format from its extension and, for ``.json`` and ``.xml``, from its content."""

from xml.etree.ElementTree import Element
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions import json_nodes
from fieldlake.functions import xml_paths as xml
from fieldlake.functions.expressions import ColumnOrName, let
from fieldlake.functions.text import ending, has_extension
from fieldlake.operators.projection import compute_once
from fieldlake.sources.geojson import is_feature_collection
from fieldlake.sources.json_ranges import cut_documents, with_instalment
from fieldlake.sources.pieces import split_inline_and_external
from fieldlake.storage import stage
from fieldlake.task_io import iter_chunks, open_file

TABULAR_FORMATS = ("csv", "json")
SPATIAL_FORMATS = ("geojson", "gpx", "kml", "smart", "cybertracker")
UNREADABLE_FORMATS = ("xml", "unsupported")

# JSON keys that identify a session backup.
_SESSION_KEYS = ["sessionId", "schemaHash", "deviceId"]


def _is_session_backup(first: Column) -> Column:
    has_keys = F.size(F.array_except(F.lit(_SESSION_KEYS), F.map_keys(first))) == 0
    return (
        has_keys
        & json_nodes.is_array(first["records"])
        & json_nodes.is_object(first["db"])
    )


def _detect_root_format(root: Column) -> Column:
    first_element = json_nodes.members(F.get(json_nodes.elements(root), 0))
    is_collection = json_nodes.is_object(root) & is_feature_collection(
        json_nodes.get_member(root, "type")
    )
    is_backup = json_nodes.is_array(root) & let(first_element, _is_session_backup)
    return (
        F.when(is_collection, "geojson")
        .when(is_backup, "cybertracker")
        .otherwise("json")
    )


def _detect_json_format(text: ColumnOrName) -> Column:
    return let(json_nodes.parse(text), _detect_root_format)


def _detect_stored_json_formats(external: DataFrame) -> DataFrame:
    """Detect each file's format from its first chunk, or use json if any chunk is malformed."""
    chunks = with_instalment(cut_documents(external.select("file_id", "file_uri")))
    parsed = compute_once(chunks, root=json_nodes.parse("file_text"))
    first_chunk_format = F.max(
        F.when(F.col("start") == 0, _detect_root_format(F.col("root")))
    )
    file_format = F.when(
        F.bool_and(F.col("root").isNotNull()), first_chunk_format
    ).otherwise("json")
    return stage(parsed.groupBy("file_id").agg(file_format.alias("stored_format")))


def _with_format(files: DataFrame, default_format: Column) -> DataFrame:
    _, external = split_inline_and_external(
        files.filter(has_extension("file_path", "json"))
    )
    if external is None:
        return files.withColumn("file_format", default_format)
    return (
        files.join(_detect_stored_json_formats(external), "file_id", "left")
        .withColumn("file_format", F.coalesce("stored_format", default_format))
        .drop("stored_format")
    )


def plain_json_files(uploads: DataFrame) -> DataFrame:
    """Return the ``.json`` uploads that are neither feature collections nor session backups."""
    classified = _with_format(uploads, _detect_json_format("file_text"))
    return classified.filter("file_format = 'json'").drop("file_format")


def _has_patrol_elements(text: str | None, uri: str | None) -> bool:
    parser, names = xml.create_parser("utf-8"), set()
    parser.StartElementHandler = lambda name, _: names.add(name)
    try:
        for chunk in (
            iter_chunks(open_file(uri)) if text is None and uri else [text or ""]
        ):
            parser.Parse(chunk)
        parser.Parse(b"", True)
    except expat.ExpatError:
        return False
    elements = (xml.with_local_name(Element(name)) for name in names)
    return any(xml.NAMESPACE.read(element).endswith("/patrol") for element in elements)


def _detect_patrol_files(texts: pa.Array, uris: pa.Array) -> pa.Array:
    results = (
        _has_patrol_elements(text.as_py(), uri.as_py())
        for text, uri in zip(texts, uris)
    )
    return pa.array(results, pa.bool_())


def with_file_format(files: DataFrame) -> DataFrame:
    """Add ``file_format``, detected from ``file_path`` and either ``file_text`` or ``file_uri``.

    The value is one of csv, json, geojson, gpx, kml, smart, cybertracker, xml or unsupported.
    """
    extension = ending("file_path")
    xml_inputs = (
        F.when(extension == "xml", F.col(name)) for name in ("file_text", "file_uri")
    )
    is_patrol = F.arrow_udf(_detect_patrol_files, "boolean")(*xml_inputs)
    file_format = (
        F.when(extension.isin("csv", "geojson", "gpx", "kml"), extension)
        .when(extension == "json", _detect_json_format("file_text"))
        .when(extension == "xml", F.when(is_patrol, "smart").otherwise("xml"))
        .otherwise("unsupported")
    )
    return _with_format(files, file_format)


def output_format(input_format: Column) -> Column:
    """Return the default output format for an input format, or null if it is unreadable."""
    is_readable = ~input_format.isin(*UNREADABLE_FORMATS)
    return F.when(input_format.isin(*TABULAR_FORMATS), "csv").when(
        is_readable, "geojson"
    )

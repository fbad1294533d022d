"""Land uploads in the lake as user-facing files: parsed copies, bundles and attachments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import csv_text, geo, json_nodes
from fieldlake.functions.expressions import first_true_name, alias_columns
from fieldlake.functions.identifiers import identifier
from fieldlake.functions.text import has_extension, last_segment, is_path_traversal
from fieldlake.operators.faults import accepted, flag_faults
from fieldlake.operators.projection import compute_once, explode_numbered
from fieldlake.operators.unique_names import assign_unique_names
from fieldlake.plans.importer import read_importer_uploads
from fieldlake.plans.upload_copies import (
    PARSED_CSV_SUFFIX,
    PARSED_GEOJSON_SUFFIX,
    explode_copy_lines,
)
from fieldlake.run import Run
from fieldlake.sources.archives import read_members
from fieldlake.sources.formats import SPATIAL_FORMATS, TABULAR_FORMATS
from fieldlake.sources.landing import Source
from fieldlake.sources.plain_files import (
    ARCHIVE_EXTENSIONS,
    decode_file_bytes,
    list_entries,
    read_folder_contents,
    with_exists_flag,
)
from fieldlake.storage import stage

BUNDLE_CHANNELS = ("camera", "acoustic", "layers")
_BUNDLE_KEY = ["channel", "upload_id", "target_name"]


def _land_parsed_copies(run: Run, formats: Sequence[str], suffix: str) -> DataFrame:
    """Write parsed copies of the uploads in the given formats and read the files back."""
    outcomes, records = read_importer_uploads(run, formats=formats)
    folder = run.folder("lake", "copies")
    run.together(
        lambda: run.land_documents(
            explode_copy_lines(records).filter(F.col("path").endswith(suffix)), folder
        ),
        lambda: run.quarantine(outcomes, "file_id", "target_name", "file_format"),
    )
    path = F.concat("copy_stem", F.lit(suffix))
    files = accepted(outcomes).select(
        "file_id",
        "file_format",
        *alias_columns(path=path, file_name=last_segment(path)),
    )
    return read_folder_contents(files, folder).filter("size_bytes IS NOT NULL")


def parsed_csv_landing(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Land each tabular upload as a single CSV file, preserving its column order.

    Returns each file's header, data row count, size and checksum, as read back from the lake.
    Rejected uploads are quarantined and produce no file.
    """
    run = Run(spark, "parsed_csv_landing", source, destination)
    delimiter = F.lit(",")
    return _land_parsed_copies(run, TABULAR_FORMATS, PARSED_CSV_SUFFIX).select(
        "file_id",
        "file_name",
        csv_text.first_row("file_text", delimiter).alias("header"),
        (F.size(csv_text.split_rows("file_text", delimiter)) - 1)
        .cast("bigint")
        .alias("data_rows"),
        "size_bytes",
        F.col("file_md5").alias("md5_hex"),
    )


def feature_collection_landing(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Land each spatial upload as a GeoJSON FeatureCollection, preserving property types.

    Returns one row per feature, as read back from the lake: its vertex count, first vertex and,
    for GeoJSON uploads, its properties. Rejected uploads are quarantined and produce no file.
    """
    run = Run(spark, "feature_collection_landing", source, destination)
    files = _land_parsed_copies(run, SPATIAL_FORMATS, PARSED_GEOJSON_SUFFIX)
    feature_array = json_nodes.objects(json_nodes.parse("file_text"), "features")
    features = explode_numbered(files, feature_array, "feature_no", "feature")
    feature = F.col("feature")
    vertices = geo.extract_vertices(geo.geometry_from_node(feature["geometry"]))
    first_vertex = F.get("places", 0)
    return compute_once(features, places=vertices).select(
        "file_id",
        "feature_no",
        "file_name",
        *alias_columns(
            vertices=F.coalesce(F.array_size("places"), F.lit(0)),
            lon=first_vertex["lon"],
            lat=first_vertex["lat"],
            properties=F.when(
                F.col("file_format") == "geojson",
                json_nodes.compact(feature["properties"]),
            ),
        ),
    )


def _assign_bundle_folders(files: DataFrame, lake_root: str) -> DataFrame:
    """Assign each bundle a unique ``folder``: the first unused name of NAME, NAME_1, ..."""
    base_name = F.regexp_replace("name", r"[_\d]+\z", "")
    requested_names = (
        files.groupBy(*_BUNDLE_KEY)
        .agg(F.min("file_id").alias("arrival"))
        .withColumn("name", F.concat_ws("/", "channel", identifier("target_name")))
    )
    existing_names = list_entries(files.sparkSession, lake_root, BUNDLE_CHANNELS).toDF(
        "name"
    )
    assigned_names = assign_unique_names(
        requested_names.withColumn("family", base_name),
        existing_names.withColumn("family", base_name),
        family=["family"],
        order=["arrival"],
        numbered="{}_{}".format,
    )
    return assigned_names.select(*_BUNDLE_KEY, F.col("name").alias("folder"))


def bundle_landing(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    channel: str = "camera",
) -> DataFrame:
    """Land each uploaded bundle in a new, unique folder, preserving its directory structure.

    Returns each file's status, plus the size and checksum of the written files. Camera catalog
    backups are skipped. ``channel`` is the default for files that have no channel.
    """
    if channel not in BUNDLE_CHANNELS:
        raise ValueError(f"channel must be one of {BUNDLE_CHANNELS}")
    run = Run(spark, "bundle_landing", source, destination)
    files = (
        run.landing.uploads()
        .fillna({"channel": channel})
        .filter(F.col("channel").isin(*BUNDLE_CHANNELS))
        .withColumn("content", decode_file_bytes("file_path"))
    )
    path, status = F.col("file_path"), F.col("status")
    skip_reason = first_true_name(
        unsafe=path.rlike(r"(?:\A|/)\.{0,2}(?:/|\z)"),
        backup=(F.col("channel") == "camera") & path.rlike(r"(?:\A|/)Backups(?:/|\z)"),
        missing=F.col("content").isNull() & F.col("file_uri").isNull(),
    )
    folders, file_statuses = run.together(
        lambda: stage(_assign_bundle_folders(files, run.lake)),
        lambda: stage(
            files.select("file_id", *_BUNDLE_KEY, path, skip_reason.alias("status"))
        ),
    )
    valid_files = file_statuses.filter(status.isNull())
    first_per_path = valid_files.groupBy(*_BUNDLE_KEY, path).agg(
        F.min("file_id").alias("file_id")
    )
    manifest = stage(
        file_statuses.join(
            first_per_path.select("file_id", F.lit("landed").alias("first")),
            "file_id",
            "left",
        )
        .join(folders, _BUNDLE_KEY)
        .withColumn("status", F.coalesce(status, "first", F.lit("repeated")))
        .withColumn(
            "path", F.when(status == "landed", F.concat_ws("/", "folder", path))
        )
        .select("file_id", "folder", status, "path")
    )
    run.land_files(files.join(manifest.filter(status == "landed"), "file_id"), run.lake)
    written_files = read_folder_contents(manifest, run.lake, with_text=False)
    return written_files.select(
        "file_id",
        "folder",
        status,
        *alias_columns(lake_path="path", size_bytes="size_bytes", md5_hex="file_md5"),
    )


def map_export_attachments(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Extract attachments from zipped map-app exports into their dataset's lake folder.

    Existing lake files are never overwritten and get the status ``exists``. Archives that are
    corrupt or have no top-level CSV, GPX or KML file are quarantined.
    """
    run = Run(spark, "map_export_attachments", source, destination)
    archives = run.landing.uploads(None, *ARCHIVE_EXTENSIONS)
    members = stage(
        read_members(archives.select("file_id", "target_name", "file_uri", "file_text"))
    )
    safe_path = F.when(~is_path_traversal("member_path"), F.col("member_path"))
    is_export = ~safe_path.contains("/") & has_extension(safe_path, "csv", "gpx", "kml")
    is_attachment = safe_path.rlike(r"\A(?:files|[^/]*-attachments)/")
    folder = F.min_by(
        F.substring_index(safe_path, "/", 1), F.when(is_attachment, F.col("member_no"))
    )
    exports = members.groupBy("file_id").agg(
        *alias_columns(
            fault=F.min("fault"), exports=F.count_if(is_export), folder=folder
        )
    )
    exports = flag_faults(exports, no_export_file=F.col("exports") == 0)

    file_name = last_segment("member_path")
    sort_key = F.struct("file_id", "member_no")
    attachments = (
        accepted(members)
        .join(accepted(exports), "file_id")
        .filter(safe_path == F.concat("folder", F.lit("/"), file_name))
        .withColumn("path", F.concat_ws("/", identifier("target_name"), file_name))
    )
    first_per_path = attachments.groupBy("path").agg(F.min(sort_key).alias("first"))
    if run.landing.has("lake_files"):
        first_per_path = first_per_path.join(
            run.landing.table("lake_files"),
            F.col("path") == F.col("file_path"),
            "left_anti",
        )
    # Materialize before copying, because the existence check must reflect the lake's prior state.
    new_paths = stage(with_exists_flag(first_per_path, run.lake).filter("NOT exists"))
    manifest = attachments.join(new_paths, "path", "left")
    should_copy = sort_key == F.col("first")
    run.together(
        lambda: run.land_members(archives, manifest.filter(should_copy), run.lake),
        lambda: run.quarantine(exports, "file_id"),
    )
    return manifest.select(
        "file_id",
        "member_no",
        *alias_columns(
            lake_path="path",
            status=F.when(should_copy, "copied").otherwise("exists"),
            size_bytes=F.when(should_copy, F.col("size_bytes")),
            md5_hex=F.when(should_copy, F.col("md5_hex")),
        ),
    )

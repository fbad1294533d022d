"""Read shapefiles and GeoPackages, standalone or zipped, into numbered features per upload."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.expressions import is_true
from fieldlake.functions.text import from_base64, has_extension, stem
from fieldlake.operators.faults import accepted, flag_faults, rejected
from fieldlake.operators.latest import latest
from fieldlake.operators.projection import union_all
from fieldlake.operators.row_streams import expand_rows
from fieldlake.sources.archives import read_members
from fieldlake.sources.geopackages import read_geopackages
from fieldlake.sources.layer_records import FILE_KEYS
from fieldlake.sources.shapefiles import read_shapefiles
from fieldlake.storage import stage
from fieldlake.task_io import LONGEST_VALUE_BYTES, open_file

_DATASET_EXTENSIONS = ("shp", "gpkg")
_SHAPEFILE_EXTENSIONS = ("shp", "shx", "dbf", "cpg")


def _first_dataset_indices(paths: list[str]) -> set[int | None]:
    """Return the archive indices of the first shapefile's components and the first GeoPackage."""
    split_paths = {
        i: (path.rpartition(".")[0], path.rpartition(".")[2].lower())
        for i, path in enumerate(paths)
        if "." in path and not path.startswith("__MACOSX/")
    }
    shp_name = next((name for name, ext in split_paths.values() if ext == "shp"), None)
    indices = {
        i
        for i, (name, ext) in split_paths.items()
        if name == shp_name and ext in _SHAPEFILE_EXTENSIONS
    }
    return indices | {
        next((i for i, (_, ext) in split_paths.items() if ext == "gpkg"), None)
    }


def _load_content(uri: str | None, content: bytes | None) -> Iterator[tuple]:
    if not uri:
        yield content, None
        return
    with open_file(uri) as file:
        yield (
            (file.read(), None)
            if file.size() <= LONGEST_VALUE_BYTES
            else (None, "too_large")
        )


def _parts(uploads: DataFrame) -> DataFrame:
    """Return the component files of each layer. Files of the same layer share a ``layer_path``.

    Additional datasets in an archive are also listed, with ``is_read`` set to false.
    """
    files = uploads.select("file_id", "upload_id", "file_path", "file_uri", "file_text")
    zipped = (
        read_members(
            files.filter(has_extension("file_path", "zip")), _first_dataset_indices
        )
        .withColumn("fault", F.coalesce("fault", "content_fault"))
        .withColumn("is_read", F.expr("content IS NOT NULL OR fault IS NOT NULL"))
        .filter(F.col("is_read") | has_extension("member_path", *_DATASET_EXTENSIONS))
    )
    standalone = expand_rows(
        files.filter(has_extension("file_path", "gpkg", *_SHAPEFILE_EXTENSIONS)),
        _load_content,
        ["file_uri", from_base64("file_text")],
        "content binary, fault string",
        dropped=["file_text"],
    ).withColumn("is_read", F.lit(True))
    path = F.coalesce("member_path", "file_path")
    # Group standalone files by upload, and archive members by the archive's file ID.
    upload_key = F.when(
        F.col("member_no").isNull(), F.concat(F.lit("upload "), "upload_id")
    )
    group_key = F.coalesce(upload_key, F.col("file_id").cast("string"))
    return union_all([zipped, standalone]).select(
        "file_id",
        F.coalesce("member_no", F.lit(0)).alias("member_no"),
        path.alias("path"),
        F.concat_ws("/", group_key, stem(path)).alias("layer_path"),
        "content",
        "fault",
        "is_read",
    )


def read_binary_layers(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each upload's features, and the ``path`` of each skipped dataset in an archive.

    A feature has ``feature_no``, ``geometry``, non-null ``properties`` and ``literals``. For an
    archive, the first shapefile is used if it is readable, otherwise the first GeoPackage. A
    rejected upload produces one row with its fault. Coordinates are not reprojected.
    """
    parts = stage(_parts(uploads))
    readable = accepted(parts).filter("is_read")
    fault = F.col("fault")
    gpkg_records = read_geopackages(readable.filter(has_extension("path", "gpkg")))
    records = stage(union_all([read_shapefiles(readable), gpkg_records]))
    dataset_stats = records.groupBy(*FILE_KEYS).agg(
        F.count("row_no").alias("rows"), F.min(fault).alias("fault")
    )
    datasets = (
        accepted(parts)
        .filter(has_extension("path", *_DATASET_EXTENSIONS))
        .drop("content")
    )
    priority = (
        F.when(has_extension("path", "gpkg"), 2)
        .when(fault.isNull() | (fault == "null_shape"), 1)
        .otherwise(3)
    )
    candidates = [
        datasets.filter("is_read")
        .join(dataset_stats, FILE_KEYS, "left")
        .withColumn("rank", priority),
        rejected(parts).withColumn("rank", F.lit(0)),
    ]
    selected = latest(
        union_all(candidates).select(*FILE_KEYS, "rows", "fault", "rank"),
        ["file_id"],
        -F.col("rank"),
    )
    files = uploads.filter(
        has_extension("file_path", "zip", *_DATASET_EXTENSIONS)
    ).drop("file_text")
    validated = stage(
        flag_faults(
            files.join(selected, "file_id", "left"),
            no_features=~is_true(F.col("rows") > 0),
        )
    )
    features = (
        records.filter("row_no IS NOT NULL")
        .join(accepted(validated), FILE_KEYS)
        .withColumn("feature_no", F.col("row_no").cast("int"))
    )
    skipped = datasets.join(validated, FILE_KEYS, "left_anti").select("file_id", "path")
    return union_all([features, rejected(validated)]), skipped

"""Read mapping projects, their presets, and the documents synced to them from devices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions import cells, json_nodes
from fieldlake.functions.text import last_segment, stem
from fieldlake.operators.latest import latest
from fieldlake.sources.landing import Landing
from fieldlake.storage import stage

DOCUMENT_KEY = ["dataset_id", "doc_id"]
PRESET_KEY = ["dataset_id", "preset_doc_id"]


def read_active_projects(landing: Landing) -> DataFrame:
    """Return the mapping projects that are not blocked."""
    return landing.datasets("mapping").filter("blocked IS NOT TRUE")


def filter_by_projects(documents_df: DataFrame, projects_df: DataFrame) -> DataFrame:
    return documents_df.join(projects_df, "dataset_id", "left_semi")


def get_latest_documents(documents_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` from the latest synced version of each document, including deleted ones."""
    return latest(
        documents_df.select(*DOCUMENT_KEY, "seq", *columns), DOCUMENT_KEY, "seq"
    )


def read_presets(datasets_df: DataFrame) -> DataFrame:
    """Return ``category``, ``terms``, ``color`` and ``icon_url`` of the last preset for each ID."""

    def to_preset_entry(preset: Column) -> Column:
        terms = F.transform(json_nodes.elements(preset["terms"]), json_nodes.text)
        details = F.struct(
            json_nodes.text(preset["name"]).alias("category"),
            F.array_join(terms, ", ").alias("terms"),
            json_nodes.text(preset["color"]).alias("color"),
            json_nodes.text(json_nodes.get_member(preset["iconRef"], "url")).alias(
                "icon_url"
            ),
        )
        return cells.entry(json_nodes.text(preset["docId"]), details)

    entries = F.transform(
        json_nodes.objects(json_nodes.parse("definition_json"), "presets"),
        to_preset_entry,
    )
    presets_by_id = cells.from_entries(
        F.filter(entries, lambda entry: entry["key"] != "")
    )
    presets_df = datasets_df.select(
        "dataset_id", F.explode(presets_by_id).alias("preset_doc_id", "preset")
    )
    return presets_df.select(*PRESET_KEY, "preset.*")


def list_project_files(
    lake_files_df: DataFrame, projects_df: DataFrame, subfolder: str
) -> DataFrame:
    """List lake files directly in each project's subfolder, with ``file_name`` and ``file_stem``."""
    file_name = last_segment("file_path")
    folders_df = projects_df.select(
        "dataset_id", F.concat("table_name", F.lit(f"/{subfolder}/")).alias("folder")
    )
    return (
        lake_files_df.withColumn(
            "folder", F.left("file_path", F.length("file_path") - F.length(file_name))
        )
        .join(folders_df, "folder")
        .select(
            "dataset_id",
            "file_path",
            "size_bytes",
            file_name.alias("file_name"),
            stem(file_name).alias("file_stem"),
        )
    )


def resolve_stored_names(
    lake_files_df: DataFrame, projects_df: DataFrame, subfolder: str
) -> DataFrame:
    """Return one ``stored_name`` per project and ``file_stem``: the file name that sorts first."""
    files_df = list_project_files(lake_files_df, projects_df, subfolder)
    min_file_name = F.min("file_name").alias("stored_name")
    return stage(files_df.groupBy("file_stem", "dataset_id").agg(min_file_name))

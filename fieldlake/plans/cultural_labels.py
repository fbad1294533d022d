"""Load biocultural (BC) and traditional knowledge (TK) labels and apply them to datasets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import cells, json_nodes
from fieldlake.functions.expressions import is_true
from fieldlake.functions.identifiers import identifier, table_name
from fieldlake.functions.text import empty_to_null, url_file_name
from fieldlake.operators.faults import accepted, flag_faults
from fieldlake.operators.latest import final_non_empty_cells
from fieldlake.operators.projection import explode_numbered
from fieldlake.run import Run
from fieldlake.sources.landing import Landing, Source
from fieldlake.storage import stage

DATA_SOURCE = "Local Contexts"

# The JSON key of each category's label array, and the label fields that are copied unchanged.
_CATEGORIES = {"BC": "bc_labels", "TK": "tk_labels"}
_MEDIA_FIELDS = ("img_url", "svg_url", "audiofile")
_COPIED_FIELDS = (
    "name",
    "label_type",
    "language_tag",
    "language",
    "label_text",
    "label_page",
    *_MEDIA_FIELDS,
    "created",
    "updated",
)
# Translation fields mapped to column prefixes. The language tag is appended to each prefix.
_TRANSLATED_FIELDS = {
    "translated_name": "name_",
    "translated_text": "label_text_",
    "language": "language_",
}


def _labels(label_sets: DataFrame) -> DataFrame:
    """Return one row per label with ``label_category``, ``option_no`` and a ``label`` field map."""
    definition = F.col("definition")
    labels_by_category = cells.of(
        **{category: definition[json_key] for category, json_key in _CATEGORIES.items()}
    )
    label_arrays = (
        label_sets.withColumn(
            "definition", json_nodes.members(json_nodes.parse("definition_json"))
        )
        .withColumn("title", json_nodes.text(definition["title"]))
        .select(
            "dataset_id",
            "table_name",
            "title",
            F.explode(labels_by_category).alias("label_category", "listed"),
        )
    )
    return explode_numbered(
        label_arrays, json_nodes.objects("listed"), "option_no", "label"
    )


def _translation_entries(translation: Column) -> Column:
    language_tag = translation["language_tag"]
    entries = [
        cells.entry(F.concat(F.lit(prefix), language_tag), translation[field])
        for field, prefix in _TRANSLATED_FIELDS.items()
    ]
    return F.filter(
        F.array(*entries), lambda entry: (language_tag != "") & (entry["value"] != "")
    )


def _label_cells() -> Column:
    label = F.col("label")
    text = F.col("text")
    community = F.col("community")
    base_cells = cells.of(
        "label_category",
        "project_title",
        **{name: text[name] for name in _COPIED_FIELDS},
        community_id=community["id"],
        community_name=community["name"],
        data_source=F.lit(DATA_SOURCE),
    )
    translations = json_nodes.rows(label["translations"])
    return cells.merge_cells(
        base_cells,
        cells.from_entries(F.flatten(F.transform(translations, _translation_entries))),
    )


def cultural_labels_load(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Load each community's labels into its label table, with a column per translated field.

    Also reports the labels' image and audio files to fetch. Returns one row per non-empty field.
    """
    run = Run(spark, "cultural_labels_load", source, destination)
    label_sets = run.landing.datasets("labels")
    parsed_labels = _labels(label_sets).withColumns(
        {
            "text": json_nodes.nodes_to_cells("label"),
            "community": json_nodes.cells(F.col("label")["community"]),
            "project_title": identifier("title"),
        }
    )
    records = parsed_labels.select(
        "dataset_id",
        "table_name",
        empty_to_null(F.col("text")["unique_id"]).alias("row_id"),
        _label_cells().alias("cells"),
        F.struct("label_category", "option_no").alias("position"),
    )
    labels = stage(flag_faults(records, no_id=F.col("row_id").isNull()))
    media_files = (
        accepted(labels)
        .select(
            "table_name",
            F.explode(F.array(*(F.col("cells")[name] for name in _MEDIA_FIELDS))).alias(
                "url"
            ),
        )
        .withColumn("file_name", url_file_name("url"))
        .filter("file_name != ''")
        .distinct()
    )
    run.together(
        lambda: run.warehouse.upsert(accepted(labels)),
        lambda: run.land_definitions(label_sets),
        lambda: run.report(media_files, "to_fetch"),
        lambda: run.quarantine(labels, "dataset_id", "position.*"),
    )
    return final_non_empty_cells(accepted(labels), ["dataset_id", "row_id"])


def cultural_label_options(spark: SparkSession, source: Source) -> DataFrame:
    """List the labels available in each dataset's label set and flag those that are applied."""
    landing = Landing.of(spark, source)
    label = F.col("label")
    options = _labels(landing.datasets("labels")).select(
        F.col("table_name").alias("label_set"),
        "label_category",
        "option_no",
        json_nodes.text(label["name"]).alias("option_label"),
        json_nodes.text(label["label_type"]).alias("option_value"),
    )
    is_applied = is_true(F.array_contains("applied_labels", F.col("option_value")))
    return (
        landing.table("datasets")
        .join(options, "label_set")
        .select("dataset_id", *options.columns[1:], is_applied.alias("applied"))
    )


def cultural_labels_apply(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Overwrite the labels of each dataset with a new selection and return all current labels.

    An empty ``chosen_labels`` array removes all labels. A null leaves the dataset unchanged.
    """
    run = Run(spark, "cultural_labels_apply", source, destination)
    datasets = run.landing.table("datasets").select(
        "dataset_id",
        table_name("table_name", "__lc_labels").alias("label_table"),
        F.coalesce("chosen_labels", "applied_labels").alias("in_force"),
        F.col("chosen_labels").isNotNull().alias("replaced"),
    )
    exploded_labels = datasets.select(
        "*", F.posexplode("in_force").alias("place", "label")
    ).select(
        "dataset_id",
        F.col("place").cast("string").alias("row_id"),
        "label_table",
        "label",
        "replaced",
    )
    labels = flag_faults(exploded_labels, null_label=F.col("label").isNull())
    table = F.col("label_table").alias("table_name")
    replacement_rows = (
        accepted(labels)
        .filter("replaced")
        .select(table, "row_id", cells.of("label").alias("cells"))
    )
    run.together(
        lambda: run.warehouse.replace(
            datasets.filter("replaced").select(table), replacement_rows
        ),
        lambda: run.quarantine(labels, "dataset_id", "row_id", "label_table"),
    )
    return accepted(labels)

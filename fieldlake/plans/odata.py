"""Load form submissions pulled through OData, in either API or export format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import cells, geo, json_nodes
from fieldlake.functions.expressions import is_true, let
from fieldlake.functions.text import empty_to_null, is_empty
from fieldlake.operators.faults import accepted
from fieldlake.operators.projection import explode_non_empty_cells
from fieldlake.plans.form_sources import ODATA_SOURCE, split_location_place
from fieldlake.plans.paged_loads import RECORD_KEY, current_records, load_submissions
from fieldlake.run import Run
from fieldlake.sources.landing import Source
from fieldlake.sources.pages import read_records
from fieldlake.storage import stage

_API_ID, _EXPORT_ID = "__id", "KEY"


def odata_submissions_load(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Load each submission's latest version into its form's table, normalizing its ID and location.

    Also reports the submissions with attachments to fetch. Returns one row per non-empty
    field.
    """
    run = Run(spark, "odata_submissions_load", source, destination)
    forms = run.landing.datasets("odata").select(
        "dataset_id", "table_name", "source_key"
    )
    records = read_records(run.landing.table("api_pages"), forms, "odata")
    id_candidates = [
        json_nodes.text(json_nodes.get_member("record", key))
        for key in (_API_ID, _EXPORT_ID)
    ]
    latest_records = current_records(
        records, F.coalesce(*map(empty_to_null, id_candidates))
    )

    nodes, answers = F.col("nodes"), F.col("answers")
    api_location = let(
        F.transform(
            json_nodes.elements(nodes["location"], "coordinates"), json_nodes.number
        ),
        lambda coords: geo.place(F.get(coords, 0), F.get(coords, 1)),
    )
    id_key = F.when(is_empty(answers[_API_ID]), _EXPORT_ID).otherwise(_API_ID)
    fields = F.map_filter(answers, lambda key, _: key != id_key)
    source_tags = cells.of(data_source=F.lit(ODATA_SOURCE), dataset_name="source_key")
    attachment_count = json_nodes.number(
        json_nodes.get_member(nodes["__system"], "attachmentsPresent")
    )
    submissions = stage(
        latest_records.withColumn("nodes", json_nodes.members("record"))
        .withColumn("answers", json_nodes.nodes_to_cells(nodes))
        .withColumn("place", F.coalesce(api_location, split_location_place(answers)))
        .select(
            *RECORD_KEY,
            "table_name",
            cells.merge_cells(fields, source_tags).alias("cells"),
            "place.*",
            is_true(attachment_count != 0).alias("has_attachments"),
            "position",
            "fault",
        )
    )
    valid_submissions = accepted(submissions)
    run.together(
        lambda: load_submissions(run, submissions),
        lambda: run.report(
            valid_submissions.filter("has_attachments").select(*RECORD_KEY), "to_fetch"
        ),
    )
    return explode_non_empty_cells(
        valid_submissions, *RECORD_KEY, repeat=["lon", "lat", "has_attachments"]
    )

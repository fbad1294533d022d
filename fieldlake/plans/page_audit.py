"""Health checks for paginated API pulls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import json_nodes
from fieldlake.functions.text import to_integer
from fieldlake.sources.landing import Landing, Source
from fieldlake.sources.pages import FEATURES_PATH, RECORD_PATHS


def _extract_records(root: Column) -> Column:
    records = json_nodes.elements(root, *FEATURES_PATH)
    for source_kind, path in RECORD_PATHS.items():
        records_at_path = json_nodes.elements(root, *path)
        records = F.when(
            F.col("source_kind") == source_kind, records_at_path
        ).otherwise(records)
    return records


def page_pull_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the unreadable, duplicate and missing pages in each pull.

    Species pulls use ID-based cursor pagination. For these, ``max_id`` is the cursor to resume
    from, and ``stalled`` indicates that two different pages ended on the same ID.
    """
    landing = Landing.of(spark, source)
    uses_id_cursor = F.col("source_kind") == "species"
    record_ids = F.transform(
        "listed", lambda x: to_integer(json_nodes.text(json_nodes.get_member(x, "id")))
    )
    pages = (
        landing.table("api_pages")
        .join(
            landing.table("datasets").select("dataset_id", "source_kind"), "dataset_id"
        )
        .withColumn("root", json_nodes.parse("page_json"))
        .withColumn("listed", _extract_records(F.col("root")))
        .withColumn("records", F.array_size("listed"))
        .withColumn("cursor", F.when(uses_id_cursor, F.array_max(record_ids)))
    )
    page_no = F.col("page_no")
    distinct_page_count = F.count_distinct(F.when(page_no >= 1, page_no))
    is_stalled = F.count_distinct("cursor", page_no) > F.count_distinct("cursor")
    return (
        pages.groupBy("dataset_id", "pull_id", "source_kind")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(F.col("records").isNull()).alias("unreadable_pages"),
            (F.count("*") - F.count_distinct(page_no)).alias("repeated_pages"),
            (F.greatest(F.max(page_no), F.lit(0)) - distinct_page_count).alias(
                "missing_pages"
            ),
            F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
            F.max("cursor").alias("max_id"),
            F.when(uses_id_cursor, is_stalled).alias("stalled"),
        )
        .drop("source_kind")
    )

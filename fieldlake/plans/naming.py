"""Normalize user-entered names into table, column and file names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.identifiers import (
    MAX_NAME_LENGTH,
    identifier,
    is_tileset_id,
    slug,
    snake_case,
    table_name,
)
from fieldlake.run import Run
from fieldlake.sources.landing import Landing, Source
from fieldlake.storage import stage


def _user_entered_names(landing: Landing) -> DataFrame:
    upload_names = F.explode(F.array("target_name", "file_path")).alias("original")
    return (
        landing.uploads()
        .select(upload_names)
        .union(landing.table("datasets").select("dataset_name"))
    )


def normalize_identifiers(
    spark: SparkSession,
    source: Source,
    *,
    max_length: int = MAX_NAME_LENGTH,
    snake: bool = True,
    leading_letter: bool = True,
) -> DataFrame:
    """Return the snake case and identifier forms of every upload name, dataset name and record key.

    The options are passed to ``identifier`` to support systems with different naming rules.
    """
    landing = Landing.of(spark, source)
    options = {
        "max_length": max_length,
        "snake": snake,
        "leading_letter": leading_letter,
    }
    record_keys = landing.table("incoming_records").select(
        F.explode(F.map_keys("cells"))
    )
    return (
        _user_entered_names(landing)
        .union(record_keys)
        .dropna()
        .distinct()
        .select(
            "original",
            snake_case("original").alias("snake"),
            identifier("original", **options).alias("identifier"),
            identifier("original", separator="", **options).alias("compact"),
        )
    )


def slugify_names(spark: SparkSession, source: Source) -> DataFrame:
    """Slugify every upload and dataset name, and check whether each slug is a valid tileset ID."""
    return (
        _user_entered_names(Landing.of(spark, source))
        .fillna("")
        .distinct()
        .withColumns(
            {
                "slug": slug("original"),
                "unicode_slug": slug("original", ascii_only=False),
            }
        )
        .withColumn("is_tileset_id", is_tileset_id("slug"))
    )


def dataset_name_resolve(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Resolve importer dataset names to table names, reporting existing tables and collisions."""
    run = Run(spark, "dataset_name_resolve", source, destination)
    target_names = run.landing.uploads("importer").select("target_name").distinct()
    resolved_names = target_names.withColumn("sql_name", identifier("target_name"))
    name_counts = resolved_names.groupBy("sql_name").agg(
        F.count("*").alias("names_sharing")
    )
    tables = run.warehouse.tables().withColumnRenamed("table_name", "sql_name")
    return (
        resolved_names.join(
            stage(name_counts.join(tables, "sql_name", "left")), "sql_name"
        )
        .fillna({"stored_rows": 0})
        .select(
            "target_name",
            "sql_name",
            (F.col("stored_rows") > 0).alias("table_exists"),
            "stored_rows",
            "names_sharing",
            table_name("sql_name", "__labels").alias("labels_table"),
            table_name("sql_name", "__columns").alias("columns_table"),
        )
    )

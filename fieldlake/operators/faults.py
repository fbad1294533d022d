"""Flag and filter invalid rows. ``fault`` holds the rejection reason, or null for a valid row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.expressions import first_true_name


def flag_faults(df: DataFrame, **conditions: Column) -> DataFrame:
    """Set ``fault`` to the name of the first matching condition, keeping any existing fault."""
    existing_fault = [F.col("fault")] if "fault" in df.columns else []
    return df.withColumn(
        "fault", F.coalesce(*existing_fault, first_true_name(**conditions))
    )


def accepted(df: DataFrame) -> DataFrame:
    return df.filter("fault IS NULL").drop("fault")


def rejected(df: DataFrame) -> DataFrame:
    return df.filter("fault IS NOT NULL")

"""Shared helpers for corpus operators: table reads, text expressions, row keys and staging."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.expressions import ColumnOrName, as_column
from fieldlake.storage import scratch_scope, create_temp_folder

# On the JVM, \S matches everything except space and U+0009 to U+000D, like ``bytes.split``.
WORD = r"\S+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(as_column(text), F.lit(""))


def utf8_bytes(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return null_to_empty(text).cast("binary")


def ascii_lower(text: ColumnOrName) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: ColumnOrName) -> Column:
    return F.regexp_count(null_to_empty(text), F.lit(WORD)).cast("long")


def digest(value: ColumnOrName) -> Column:
    """Return the first 128 bits of the SHA-256 hash, for use as a compact join or grouping key."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def row_key(*columns: ColumnOrName) -> Column:
    """Hash the columns into a non-null key that matches for equal values, including nulls."""
    return digest(
        F.to_json(F.array(*(as_column(column).cast("string") for column in columns)))
    )


def numbers(count: ColumnOrName) -> Column:
    """Return the array 0, 1, ..., count - 1, or an empty array if count is not positive."""
    count = as_column(count)
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays, which must not contain nulls."""
    matches = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return (F.array_position(F.concat(matches, F.array(F.lit(False))), False) - 1).cast(
        "int"
    )


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide using integer arithmetic, which stays exact beyond 2^53."""
    return F.call_function(
        "div", as_column(dividend).cast("long"), F.lit(divisor).cast("long")
    )


def _write_and_reread(frame: DataFrame, folder: str) -> DataFrame:
    conf = frame.sparkSession.conf
    cleanup_was_disabled = conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        frame.write.parquet(folder, "append")
    finally:
        if cleanup_was_disabled:
            conf.unset(_SHUFFLE_CLEANUP_CONF)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def stage(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage, delete its shuffle files, and read it back.

    The staged copy survives executor loss, so the shuffle files are never needed again. Peak disk
    usage of a multi-step operator is therefore that of its largest step, not the sum of all steps.
    """
    return _write_and_reread(frame, create_temp_folder(frame.sparkSession, "stage"))


def stage_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the DataFrame returned by ``build_fn`` and delete any intermediate data it staged."""
    folder = create_temp_folder(spark, "stage")
    with scratch_scope():
        return _write_and_reread(build_fn(), folder)

"""Write many tables to CSV in one pass, each with its own header.

Spark's CSV writer takes one schema per job, so it would need a job and a scan per table. Instead,
rows are serialized with column expressions, and the header is a row that sorts first in each file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.cells import ID_COLUMN, values_at
from fieldlake.functions.csv_text import join_cells, join_sparse_cells
from fieldlake.functions.identifiers import folder_name
from fieldlake.operators.faults import accepted
from fieldlake.operators.key_lookup import MAX_NARROW_KEYS, with_lookup_map
from fieldlake.operators.projection import explode_numbered
from fieldlake.sinks.lines import write_parts
from fieldlake.sources.csv_files import read_csv
from fieldlake.storage import stage

TARGET_FILE_BYTES = 32 << 20
# Datasets too small for one full file per core are still split for parallelism, down to this size.
_MIN_PARTITION_BYTES = 4 << 20


def _layouts(rows: DataFrame, id_column: str, file_bytes: int) -> DataFrame:
    """Return each dataset's sorted ``columns`` and its number of ``files``, by estimated size."""
    id_entry = F.array(
        F.struct(
            F.lit(None).cast("string").alias("key"), F.col("row_id").alias("value")
        )
    )
    entries = F.coalesce(F.concat(id_entry, F.map_entries("cells")), id_entry)
    column_stats = (
        rows.select("dataset", F.inline(entries))
        .groupBy("dataset", "key")
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.octet_length("value") + 2).alias("bytes"),
        )
    )
    estimated_bytes = F.coalesce(F.sum("bytes"), F.lit(0)) + F.max("rows") * F.count(
        "*"
    )
    parallelism = F.lit(rows.sparkSession.sparkContext.defaultParallelism)
    num_files = F.greatest(
        estimated_bytes / file_bytes,
        F.least(estimated_bytes / _MIN_PARTITION_BYTES, parallelism),
    )
    return column_stats.groupBy("dataset").agg(
        F.array_remove(F.sort_array(F.collect_list("key")), id_column).alias("columns"),
        F.ceil(num_files).alias("files"),
    )


def _with_indexed_cells(
    rows: DataFrame, layouts: DataFrame, id_cell: Column
) -> DataFrame:
    """Add ``placed``: the id and non-null cells with column indexes, for ``join_sparse_cells``."""

    def make_indexed_cell(index: Column, value: Column) -> Column:
        return F.struct(index.alias("place"), value.alias("value"))

    column_indexes = explode_numbered(layouts, "columns", "place", "key").select(
        "dataset", "key", "place"
    )
    indexed_cells = F.zip_with(
        values_at("places", F.map_keys("cells")),
        F.map_values("cells"),
        make_indexed_cell,
    )
    non_null_cells = F.filter(
        indexed_cells,
        lambda cell: cell["place"].isNotNull() & cell["value"].isNotNull(),
    )
    id_entry = F.array(make_indexed_cell(F.lit(0), id_cell))
    sparse_cells = F.coalesce(
        F.concat(id_entry, F.sort_array(non_null_cells)), id_entry
    )
    return with_lookup_map(rows, column_indexes, "places").withColumn(
        "placed", sparse_cells
    )


def write_csv(
    rows: DataFrame,
    folder: str,
    id_column: str = ID_COLUMN,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write ``(dataset, row_id, cells, position)`` rows as CSV under ``folder/dataset=NAME``.

    The header is ``id_column`` followed by the dataset's other keys in code point order.
    ``position`` must be unique within a dataset; rows are hash-partitioned into files and sorted by
    it. Returns the datasets written, for ``read_written_csv``.
    """
    layouts = stage(_layouts(rows, id_column, file_bytes))
    layouts = layouts.withColumn("width", F.size("columns") + 1)
    max_files, max_width = layouts.agg(F.max("files"), F.max("width")).first()
    num_partitions = max(
        max_files or 1, rows.sparkSession.sparkContext.defaultParallelism
    )

    def get_partition_id(file_no: Column) -> Column:
        """Map each of a dataset's files to a distinct partition, so it gets exactly one header."""
        return (
            F.pmod(F.hash("dataset") + file_no, num_partitions)
            .cast("int")
            .alias("task")
        )

    file_numbers = F.explode(F.sequence(F.lit(0), F.col("files") - 1))
    headers = (
        layouts.withColumn("line", join_cells(F.array_prepend("columns", id_column)))
        .withColumn("file_no", file_numbers)
        .select("dataset", get_partition_id(F.col("file_no")), "line")
    )
    id_cell = F.coalesce("row_id", F.lit(""))
    line = F.col("line")
    if (max_width or 0) > MAX_NARROW_KEYS:
        # Shuffle and sort only non-null cells; delimiters for null cells are added at write time.
        rows = _with_indexed_cells(rows, layouts, id_cell)
        content_columns = ["placed", "width"]
        line = F.coalesce(line, join_sparse_cells(*content_columns))
    else:
        values = F.array_prepend(values_at("cells", "columns"), id_cell)
        content_columns = [join_cells(values).alias("line")]
    data_rows = rows.join(layouts, "dataset").select(
        "dataset",
        get_partition_id(F.pmod(F.xxhash64("position"), F.col("files"))),
        *content_columns,
        "position"
    )
    sorted_rows = (
        headers.unionByName(data_rows, allowMissingColumns=True)
        .withColumn("dataset", folder_name("dataset"))
        .repartitionById(num_partitions, "task")
        .sortWithinPartitions("dataset", F.asc_nulls_first("position"))
    )
    write_parts(sorted_rows.withColumn("line", line), folder, "csv")
    return layouts.select("dataset")


def read_written_csv(datasets: DataFrame, folder: str) -> DataFrame:
    """Read back the output of ``write_csv`` as ``(dataset, header, values)`` per data row."""
    raw_files = datasets.sparkSession.read.text(
        folder, wholetext=True, recursiveFileLookup=True
    )
    files = raw_files.select(
        F.regexp_extract("_metadata.file_path", r"/dataset=([^/]++)/[^/]++\z", 1).alias(
            "folder"
        ),
        F.col("value").alias("file_text"),
    )
    dataset_files = files.join(
        datasets.withColumn("folder", folder_name("dataset")), "folder"
    )
    return accepted(read_csv(dataset_files, bare_empty_is_null=True)).select(
        "dataset", "header", "values"
    )

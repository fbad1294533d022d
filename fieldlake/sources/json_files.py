"""Read JSON arrays of objects with varying keys as string tables, in the same layout as CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions import cells, json_nodes
from fieldlake.functions.text import strip
from fieldlake.operators.faults import accepted, flag_faults
from fieldlake.operators.projection import explode_numbered, union_all
from fieldlake.sources.json_ranges import fetch_judged, judge_ranges
from fieldlake.sources.pieces import split_inline_and_external

_FAULTS = ("malformed", "not_an_array", "no_data_rows", "not_records")


def _parse_records(texts: DataFrame) -> DataFrame:
    """Parse ``file_text`` into ``records`` (maps of JSON nodes), or set ``fault`` if it is invalid."""
    parsed_df = flag_faults(
        texts.withColumn("root", json_nodes.parse("file_text")).withColumn(
            "records", json_nodes.objects("root")
        ),
        malformed=F.col("root").isNull(),
        not_an_array=F.col("records").isNull(),
        no_data_rows=F.size("records") == 0,
        not_records=F.exists(
            "records", lambda record: record.isNull() | (F.size(record) == 0)
        ),
    )
    valid_records = F.when(F.col("fault").isNull(), F.col("records"))
    return parsed_df.withColumn("records", valid_records).drop("file_text", "root")


def _collect_sorted_keys() -> Column:
    keys = F.flatten(F.transform("records", lambda record: F.map_keys(record)))
    return F.sort_array(F.array_distinct(keys))


def _summarize(texts: DataFrame) -> DataFrame:
    summary_columns = {"items": F.array_size("records"), "keys": _collect_sorted_keys()}
    return _parse_records(texts).withColumns(summary_columns).drop("records")


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Split external files into chunks, keeping each inline file as a single chunk.

    The ``header`` needs a separate pass because a key may first appear in a file's last record.
    """
    inline_df, external_df = split_inline_and_external(files)
    inline_defaults = {
        "items_before": F.lit(0),
        "header": F.lit(None).cast("array<string>"),
    }
    inline_chunks_df = inline_df.withColumns(inline_defaults)
    if external_df is None:
        return inline_chunks_df
    ranges_df = judge_ranges(external_df, _summarize, _FAULTS)
    headers_df = (
        accepted(ranges_df)
        .select("file_id", F.explode("keys").alias("key"))
        .groupBy("file_id")
        .agg(F.sort_array(F.collect_set("key")).alias("header"))
    )
    external_chunks_df = fetch_judged(
        ranges_df.drop("keys").join(headers_df, "file_id", "left")
    )
    return union_all(
        [
            inline_chunks_df,
            external_chunks_df.select(*inline_chunks_df.columns, "fault"),
        ]
    )


def read_json_records(files: DataFrame) -> DataFrame:
    """Return one row per record with ``header`` (the file's sorted keys), ``row_no`` and ``values``.

    Strings are trimmed, JSON nulls become null, and missing keys become empty strings. A file
    that has only a ``file_uri`` can be of any size and is parsed in parallel.
    """
    chunks_df = _parse_records(_split_into_chunks(files)).withColumn(
        "header", F.coalesce("header", _collect_sorted_keys())
    )

    # A node is never empty, so the empty string is a safe sentinel for a JSON null.
    filled_record = F.transform_values(
        "record", lambda _, node: F.coalesce(node, F.lit(""))
    )

    def to_cell_value(node: Column) -> Column:
        return F.when(node.isNull(), "").when(node != "", strip(json_nodes.text(node)))

    return (
        explode_numbered(chunks_df, "records", "row_no", "record", outer=True)
        .withColumn("row_no", F.col("items_before") + F.col("row_no"))
        .withColumn(
            "values",
            F.transform(cells.values_at(filled_record, "header"), to_cell_value),
        )
        .drop("items_before", "records", "record")
    )

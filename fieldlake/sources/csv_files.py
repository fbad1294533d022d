"""Read CSV files as string tables with a ``header``, a 1-based ``row_no`` and the row's ``values``.

A file with no inline ``file_text`` is read in parallel from its ``file_uri``, even if quoted cells
contain line breaks (Ge et al., 2019). Each split starts either at a row boundary or inside a quoted
cell, so the first pass counts its rows for both cases. A scan over these counts resolves which case
applies, where each split's first row starts and how many rows precede it. The second pass reads the
resulting row-aligned byte ranges. No text is shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions import csv_text
from fieldlake.functions.expressions import is_true, let, alias_columns
from fieldlake.functions.text import is_blank, strip_bom
from fieldlake.operators.faults import accepted, flag_faults, rejected
from fieldlake.operators.projection import compute_once, explode_numbered, union_all
from fieldlake.sources import pieces
from fieldlake.storage import stage
from fieldlake.task_io import LONGEST_VALUE_BYTES

# Faults for a file that is unreadable but may contain rows, as opposed to one with no rows.
READ_FAULTS = ("not_utf8", "too_large")


def _delimiter(sniffed: bool) -> Column:
    return F.col("delimiter") if sniffed else F.lit(",")


def _with_csv_dialect(files: DataFrame, text: Column, sniffed: bool) -> DataFrame:
    """Add ``blank_header`` and, if ``sniffed``, the ``delimiter`` inferred from the first line."""
    if not sniffed:
        return files.withColumn("blank_header", F.lit(False))
    first_line = csv_text.first_line(text)
    return files.withColumns(
        {
            "delimiter": csv_text.sniff_delimiter(text),
            "blank_header": is_blank(first_line),
        }
    )


def _inline_file_chunks(files: DataFrame, sniffed: bool) -> DataFrame:
    text = F.col("file_text")
    delimiter = _delimiter(sniffed)
    with_dialect = _with_csv_dialect(
        files.withColumn("file_text", strip_bom(text)), text, sniffed
    )
    validated = flag_faults(
        with_dialect.withColumn("lines", csv_text.split_rows(text, delimiter)),
        empty_file=is_blank(text),
        blank_header=F.col("blank_header"),
        no_data_rows=F.size("lines") < 2,
    )
    return validated.drop("file_text", "blank_header").withColumns(
        {
            "header": csv_text.split_cells(F.get("lines", 0), delimiter),
            "rows_before": F.lit(0),
        }
    )


def _row_stats(text: Column, delimiter: Column) -> Column:
    """Return the row count, the first row's size in bytes, and whether the text ends in quotes."""

    def build_stats(rows: Column) -> Column:
        ends_open = is_true(F.try_element_at(rows, F.lit(-1)).endswith("\n"))
        return F.struct(
            *alias_columns(
                rows=F.size(rows),
                first=F.octet_length(F.get(rows, 0)),
                ends_open=ends_open,
            )
        )

    return let(csv_text.split_rows(text, delimiter), build_stats)


def _with_quote_state(split_stats: DataFrame) -> DataFrame:
    """Add ``starts_open``, which is true if a split starts inside a quoted cell.

    Each split either resets the quote state to a fixed value, preserves it or toggles it. The state
    after a split is therefore the value of the last reset, inverted once for each toggle since.
    """
    from_closed = F.col("closed.ends_open")
    from_open = F.col("open.ends_open")
    flipped, (_, running_window) = F.col("flipped"), pieces.get_file_windows()
    toggle_count = F.count_if(from_closed & ~from_open).over(running_window)
    last_reset = F.last(
        F.when(from_closed == from_open, from_closed != flipped), ignorenulls=True
    )
    return (
        split_stats.withColumn("flipped", toggle_count % 2 == 1)
        .withColumn("ends_open", is_true(last_reset.over(running_window)) != flipped)
        .withColumn(
            "starts_open", F.lag("ends_open", default=False).over(running_window)
        )
    )


def _row_ranges(files: DataFrame, sniffed: bool) -> DataFrame:
    """Return each file's row-aligned ranges (``start``, ``end``, ``rows_before``) or one fault."""
    text = F.col("content").cast("string")
    delimiter = _delimiter(sniffed)
    prepared = pieces.with_first_line(files) if sniffed else files
    prepared = _with_csv_dialect(
        prepared, F.col("first_line").cast("string"), sniffed
    ).drop("first_line")
    split_stats = compute_once(
        pieces.read_splits(prepared),
        closed=_row_stats(text, delimiter),
        open=_row_stats(F.concat(F.lit('"'), text), delimiter),
        is_utf8=F.is_valid_utf8(text),
        is_blank=is_blank(text),
    )
    starts_open = F.col("starts_open")
    row_count = F.col("rows")
    file_window, running_window = pieces.get_file_windows()
    resolved_splits = _with_quote_state(split_stats.drop("content")).withColumns(
        {
            "rows": F.when(starts_open, F.col("open.rows") - 1).otherwise(
                F.col("closed.rows")
            ),
            "skipped": F.when(starts_open, F.col("open.first") - 1).otherwise(0),
        }
    )
    validated_splits = flag_faults(
        resolved_splits,
        too_large=F.bool_or(F.col("is_utf8").isNull()).over(file_window),
        not_utf8=~F.bool_and("is_utf8").over(file_window),
        empty_file=F.bool_and("is_blank").over(file_window),
        blank_header=F.col("blank_header"),
        no_data_rows=F.sum(row_count).over(file_window) < 2,
    ).withColumns(
        {
            "end": F.max("end").over(file_window),
            "nth": F.row_number().over(running_window),
        }
    )
    start = F.col("start") + F.col("skipped")
    ranges = validated_splits.filter((row_count > 0) | (F.col("nth") == 1)).select(
        *prepared.drop("blank_header").columns,
        "fault",
        "nth",
        row_count,
        *alias_columns(
            start=start,
            end=F.coalesce(F.lead(start).over(running_window), "end"),
            rows_before=F.sum(row_count).over(running_window) - row_count,
        ),
    )
    max_range_bytes = F.max(F.col("end") - F.col("start")).over(file_window)
    validated_ranges = flag_faults(
        ranges, too_large=max_range_bytes > LONGEST_VALUE_BYTES
    )
    return validated_ranges.filter("if(fault IS NULL, rows > 0, nth = 1)").drop(
        "rows", "nth"
    )


def _stored_file_chunks(files: DataFrame, sniffed: bool) -> DataFrame:
    text = F.col("content").cast("string")
    delimiter = _delimiter(sniffed)
    ranges = stage(_row_ranges(files, sniffed))
    first_chunks = pieces.read_ranges(accepted(ranges).filter("rows_before = 0"))
    header = let(
        csv_text.first_row(text, delimiter),
        lambda row: csv_text.split_cells(row, delimiter),
    )
    headers = stage(first_chunks.select("file_id", header.alias("header")))
    chunks = pieces.read_ranges(accepted(ranges).join(headers, "file_id"))
    with_lines = chunks.withColumn("lines", csv_text.split_rows(text, delimiter))
    return union_all([with_lines, rejected(ranges)]).drop("content", "start", "end")


def read_csv_chunks(files: DataFrame, sniffed: bool = False) -> DataFrame:
    """Read files as chunks of raw ``lines``, each with the ``header`` and a ``rows_before`` count."""
    inline, external = pieces.split_inline_and_external(files)
    chunks = _inline_file_chunks(inline, sniffed)
    return (
        chunks
        if external is None
        else union_all([chunks, _stored_file_chunks(external, sniffed)])
    )


def data_rows(
    chunks: DataFrame, sniffed: bool = False, bare_empty_is_null: bool = False
) -> DataFrame:
    """Explode the output of ``read_csv_chunks`` into data rows, plus one row per rejected file."""
    lines = F.when(F.col("fault").isNull(), F.col("lines"))
    return (
        explode_numbered(chunks, lines, "row_no", "line", outer=True)
        .withColumn("row_no", F.col("rows_before") + F.col("row_no") - 1)
        .filter("row_no IS DISTINCT FROM 0")
        .withColumn(
            "values",
            csv_text.split_cells("line", _delimiter(sniffed), bare_empty_is_null),
        )
        .drop("lines", "line", "rows_before")
    )


def read_csv(files: DataFrame, bare_empty_is_null: bool = False) -> DataFrame:
    """Read the data rows of comma-separated files. Rows are not padded or truncated."""
    return data_rows(read_csv_chunks(files), bare_empty_is_null=bare_empty_is_null)


def read_sniffed_csv(files: DataFrame) -> DataFrame:
    """Like ``read_csv``, but infer each file's ``delimiter`` from its first line."""
    return data_rows(read_csv_chunks(files, sniffed=True), sniffed=True)

"""Read text files of any size in parallel, as splits aligned to line boundaries.

Spark's built-in readers take their paths from the driver and skip names that start with ``_`` or
``.``, which a table name may do. Here, files and their splits are DataFrame rows that Spark
distributes, and each task reads only the bytes of its own splits.
"""

import codecs
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fieldlake.functions.text import strip_bom
from fieldlake.operators.faults import accepted, flag_faults, rejected
from fieldlake.operators.projection import explode_numbered, union_all
from fieldlake.operators.row_streams import repartition_evenly, expand_rows
from fieldlake.storage import stage
from fieldlake.task_io import LONGEST_VALUE_BYTES, open_file

# Approximate split size held in memory at a time. Affects parallelism but not results.
PIECE_BYTES = 8 << 20
_SEARCH_BYTES = 64 << 10


def get_file_windows() -> tuple[WindowSpec, WindowSpec]:
    """Return windows over all splits of a file and over those up to the current split.

    A terabyte has about 130,000 splits.
    """
    file_window = Window.partitionBy("file_id")
    return file_window, file_window.orderBy("start")


def split_inline_and_external(files: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the inline files (``file_text``) and the external files (``file_uri``), if any."""
    if (
        "file_uri" not in files.columns
        or files.filter("file_uri IS NOT NULL").isEmpty()
    ):
        return files, None
    is_external = F.col("file_text").isNull() & F.col("file_uri").isNotNull()
    external_df = files.filter(is_external).drop("file_text")
    return (
        (files, None)
        if external_df.isEmpty()
        else (files.filter(~is_external), external_df)
    )


def _find_line_end(file: pa.NativeFile, start: int, stop: int) -> int | None:
    """Return the offset just after the first line feed in ``[start, stop)``, or ``None``."""
    for offset in range(start, stop, _SEARCH_BYTES):
        if (
            index := file.read_at(min(_SEARCH_BYTES, stop - offset), offset).find(b"\n")
        ) >= 0:
            return offset + index + 1
    return None


def _find_text_start(file: pa.NativeFile) -> int:
    bom = codecs.BOM_UTF8
    return len(bom) if file.read_at(len(bom), 0) == bom else 0


def _read_byte_range(file: pa.NativeFile, start: int, end: int) -> bytes | None:
    return (
        file.read_at(end - start, start) if end - start <= LONGEST_VALUE_BYTES else None
    )


def _read_first_line(uri: str) -> Iterator[tuple]:
    with open_file(uri) as file:
        end = _find_line_end(file, 0, file.size()) or file.size()
        yield (_read_byte_range(file, _find_text_start(file), end),)


def _plan_byte_ranges(piece_bytes: int, uri: str) -> Iterator[tuple]:
    with open_file(uri) as file:
        for start in range(0, file.size() or 1, piece_bytes):
            yield start, min(start + piece_bytes, file.size())


def _read_aligned_lines(uri: str, start: int, end: int) -> Iterator[tuple]:
    with open_file(uri) as file:
        aligned_start = (
            _find_line_end(file, start - 1, end - 1)
            if start
            else _find_text_start(file)
        )
        if aligned_start is not None:
            aligned_end = (
                _find_line_end(file, max(end - 1, 0), file.size()) or file.size()
            )
            yield aligned_start, aligned_end, _read_byte_range(
                file, aligned_start, aligned_end
            )


def _read_range_content(uri: str, start: int, end: int) -> Iterator[tuple]:
    with open_file(uri) as file:
        yield (_read_byte_range(file, start, end),)


def with_first_line(files: DataFrame) -> DataFrame:
    """Add each file's ``first_line`` as bytes, excluding any byte-order mark."""
    return expand_rows(
        repartition_evenly(files), _read_first_line, ["file_uri"], "first_line binary"
    )


def read_splits(files: DataFrame) -> DataFrame:
    """Return one row per split of each ``file_uri``, with ``start``, ``end`` and ``content``.

    Splits contain whole lines and exclude the byte-order mark. An empty file has one empty split.
    ``content`` is null if a line exceeds the maximum value size.
    """
    range_schema = "start bigint, end bigint"
    input_columns = ["file_uri", "start", "end"]
    ranges_df = expand_rows(
        files, partial(_plan_byte_ranges, PIECE_BYTES), ["file_uri"], range_schema
    )
    return expand_rows(
        repartition_evenly(ranges_df),
        _read_aligned_lines,
        input_columns,
        f"{range_schema}, content binary",
    )


def read_ranges(ranges_df: DataFrame) -> DataFrame:
    """Add the ``content`` of each ``file_uri`` from ``start`` to ``end``."""
    return expand_rows(
        repartition_evenly(ranges_df),
        _read_range_content,
        ["file_uri", "start", "end"],
        "content binary",
    )


def _read_numbered_lines(
    uri: str, start: int, end: int, lines_before: int
) -> Iterator[tuple]:
    for (content,) in _read_range_content(uri, start, end):
        for line_no, line in enumerate(
            content.removesuffix(b"\n").split(b"\n"), lines_before + 1
        ):
            yield line_no, line.removesuffix(b"\r")


def read_lines(files: DataFrame) -> DataFrame:
    """Return one row per ``line`` with its ``line_no``, from ``file_text`` or else ``file_uri``.

    Lines end in LF or CRLF; the last line may be unterminated. A line with invalid UTF-8 is flagged
    ``not_utf8`` and has its invalid bytes replaced. A file with a line over 2 GB is rejected as
    ``too_large``.
    """
    inline_df, external_df = split_inline_and_external(files)
    lines = F.regexp_extract_all(strip_bom("file_text"), F.lit(r"(?!\z)([^\n]*+)\n?"))
    inline_lines_df = explode_numbered(inline_df, lines, "line_no", "line").withColumns(
        {
            "line_no": F.col("line_no").cast("bigint"),
            "line": F.regexp_replace("line", r"\r\z", ""),
        }
    )
    result_dfs = [inline_lines_df.drop("file_text")]
    if external_df is not None:
        text, (file_window, running_window) = (
            F.col("content").cast("string"),
            get_file_windows(),
        )
        newline_count = F.octet_length(text) - F.octet_length(
            F.replace(text, F.lit("\n"))
        )
        line_counts_df = (
            read_splits(external_df).withColumn("feeds", newline_count).drop("content")
        )
        window_columns = {
            "lines_before": F.sum("feeds").over(running_window) - F.col("feeds"),
            "fault": F.max(F.when(F.col("feeds").isNull(), "too_large")).over(
                file_window
            ),
        }
        splits_df = stage(
            line_counts_df.withColumns(window_columns).filter("start < end")
        )
        input_columns = ["file_uri", "start", "end", "lines_before"]
        external_lines_df = expand_rows(
            repartition_evenly(accepted(splits_df)),
            _read_numbered_lines,
            input_columns,
            "line_no bigint, line binary",
        )
        result_dfs += [
            external_lines_df.select(
                *external_df.columns, "line_no", F.col("line").cast("string")
            ),
            rejected(splits_df)
            .filter("feeds IS NULL")
            .select(*external_df.columns, "fault"),
        ]
    flagged_df = flag_faults(union_all(result_dfs), not_utf8=~F.is_valid_utf8("line"))
    return flagged_df.withColumn("line", F.make_valid_utf8("line"))

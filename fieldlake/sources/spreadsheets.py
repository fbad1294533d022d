"""Read Office Open XML workbooks (``.xlsx``) as text tables with the same schema as CSV files."""

import re
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fieldlake.functions import cells, geo
from fieldlake.functions import xml_paths as xml
from fieldlake.functions.expressions import is_true, let, lookup_value, alias_columns
from fieldlake.functions.text import empty_to_null, strip, to_double
from fieldlake.operators.faults import flag_faults
from fieldlake.operators.projection import compute_once
from fieldlake.sources.archives import convert_members

# Row limit of the XLSX format.
_MAX_ROWS = 1 << 20
# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = [str(number) for number in (*range(14, 23), 45, 46, 47)]
# Matches custom formats with a date or time token outside quotes, brackets and escapes.
_DATE_FORMAT_CODE = r'^(?:"[^"]*+"|\[[^\]]*+\]|\\.|[^ymdhsYMDHS])*+.'

_TEXT_RUNS = xml.record(
    plain=xml.extract_each("t", xml.text()), rich=xml.extract_each("r/t", xml.text())
)
_CELL = xml.record(
    address=xml.attribute("r"),
    kind=xml.attribute("t"),
    style=xml.attribute("s"),
    value=xml.text("v"),
    inline=xml.first("is", _TEXT_RUNS),
)
_ROW = xml.record(number=xml.attribute("r"), cells=xml.extract_each("c", _CELL))
_NUMBER_FORMAT = xml.record(
    id=xml.attribute("numFmtId"), code=xml.attribute("formatCode")
)
_WORKBOOK = xml.record(
    sheets=xml.extract_each("sheets/sheet", xml.attribute("name")),
    from_1904=xml.attribute("date1904", "workbookPr"),
)
_STYLES = xml.record(
    used=xml.extract_each("cellXfs/xf", xml.attribute("numFmtId")),
    custom=xml.extract_each("numFmts/numFmt", _NUMBER_FORMAT),
)
_PARTS = {
    "workbook": (r"xl/workbook\.xml", xml.document_reader(_WORKBOOK)),
    "sheet": (
        r"xl/worksheets/[^/]+\.xml",
        xml.streaming_list_reader("sheetData/row", _ROW),
    ),
    "strings": (r"xl/sharedStrings\.xml", xml.streaming_list_reader("si", _TEXT_RUNS)),
    "styles": (r"xl/styles\.xml", xml.document_reader(_STYLES)),
}
# Estimated size of a parsed workbook, excluding its cells and strings.
_WORKBOOK_BYTES = 128 << 10


def _find_part_indices(paths: list[str]) -> set[int | None]:
    return {
        next((i for i, path in enumerate(paths) if re.fullmatch(pattern, path)), None)
        for pattern, _ in _PARTS.values()
    }


def _parts(members: list[tuple[str, bytes]]) -> Iterator:
    for pattern, reader in _PARTS.values():
        yield reader.read(
            next(
                (content for path, content in members if re.fullmatch(pattern, path)),
                b"",
            )
        )


def _with_parsed_parts(files_df: DataFrame) -> DataFrame:
    """Deduplicate workbooks and add their parsed ``_PARTS``. Files stay compressed until parsed."""
    repartitioned_df = files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "file_id"
    )
    deduped_df = repartitioned_df.dropDuplicates(files_df.drop("file_text").columns)
    parts_schema = StructType(
        [StructField(name, reader.data_type) for name, (_, reader) in _PARTS.items()]
    )
    return convert_members(
        deduped_df, _find_part_indices, _parts, parts_schema, _WORKBOOK_BYTES
    )


def _join_text_runs(runs: Column) -> Column:
    return F.array_join(F.concat(runs["plain"], runs["rich"]), "")


def _is_date_format(format_id: Column) -> Column:
    is_custom_date = F.exists(
        "styles.custom",
        lambda fmt: (fmt["id"] == format_id) & fmt["code"].rlike(_DATE_FORMAT_CODE),
    )
    return format_id.isin(_DATE_FORMAT_IDS) | is_custom_date


def _serial_to_timestamp(days: Column) -> Column:
    """Format a serial date (days since the workbook's epoch) as ``YYYY-MM-DD HH:MM:SS``."""
    epoch = F.when(
        F.col("workbook.from_1904").isin("1", "true"), "1904-01-01"
    ).otherwise("1899-12-30")
    elapsed = F.make_dt_interval(secs=F.round(days * 86400).cast("decimal(18,6)"))
    return F.when(
        days.between(0, 2_900_000),
        (epoch.cast("timestamp_ntz") + elapsed).cast("string"),
    )


def _number(value: Column) -> Column:
    """Format a number as its shortest plain decimal, omitting the decimal point for integers."""
    formatted = let(to_double(value), geo.plain_decimal)
    return F.coalesce(F.regexp_replace(formatted, r"\.0\z", ""), value)


def _parse_cell(cell: Column, index: Column) -> Column:
    """Parse a cell into ``column`` (1-based), untrimmed ``text``, ``moment`` and ``is_error``."""
    letters = F.regexp_extract_all(cell["address"], F.lit("[A-Z]"), 0)
    column_no = F.aggregate(
        F.slice(letters, 1, 3),
        F.lit(0),
        lambda acc, letter: acc * 26 + F.ascii(letter) - 64,
    )
    cell_type = F.coalesce(cell["kind"], F.lit("n"))
    value = cell["value"]
    is_date = F.get("date_styles", cell["style"].try_cast("int")) & (cell_type == "n")
    text = (
        F.when(
            cell_type == "s", _join_text_runs(F.get("strings", value.try_cast("int")))
        )
        .when(cell_type == "inlineStr", _join_text_runs(cell["inline"]))
        .when(cell_type == "b", lookup_value({"0": "False", "1": "True"}, value))
        .when(cell_type == "n", _number(value))
        .when(cell_type != "e", value)
    )
    fields = alias_columns(
        column=F.coalesce(column_no, index + 1),
        text=let(text, empty_to_null),
        moment=F.when(is_date, _serial_to_timestamp(value.try_cast("double"))),
        is_error=cell_type == "e",
    )
    return F.struct(*fields)


def _get_non_empty_rows(sheet_col: str) -> Column:
    """Return the non-empty rows in order, as structs of row ``number`` and non-empty ``cells``."""

    def parse_row(row: Column, index: Column) -> Column:
        non_empty_cells = F.filter(
            F.transform(row["cells"], _parse_cell),
            lambda cell: cell["text"].isNotNull() | cell["is_error"],
        )
        return F.struct(
            *alias_columns(
                number=F.coalesce(row["number"].try_cast("int"), index + 1),
                cells=non_empty_cells,
            )
        )

    return F.sort_array(
        F.filter(
            F.transform(sheet_col, parse_row), lambda row: F.size(row["cells"]) > 0
        )
    )


def _align_to_columns(
    row_cells: Column, get_value: Callable[[Column], Column]
) -> Column:
    """Apply ``get_value`` to a row's sparse cells and return one element per table column."""
    values_by_column = cells.from_entries(
        F.transform(
            row_cells, lambda cell: cells.entry(cell["column"], get_value(cell))
        )
    )
    return cells.values_at(values_by_column, F.sequence(F.lit(1), "width"))


def _build_header(row_cells: Column) -> Column:
    def deduplicate_names(names: Column) -> Column:
        def add_suffix(name: Column, index: Column) -> Column:
            prior_count = index - F.size(F.array_remove(F.slice(names, 1, index), name))
            return F.concat_ws(".", name, F.when(prior_count > 0, prior_count))

        return F.transform(names, add_suffix)

    raw_names = _align_to_columns(
        row_cells, lambda cell: F.coalesce(cell["moment"], cell["text"])
    )
    column_names = F.transform(
        raw_names,
        lambda name, index: F.coalesce(name, F.format_string("Unnamed: %d", index)),
    )
    return let(column_names, deduplicate_names)


def _format_cell_value(cell: Column) -> Column:
    date_only = F.when(
        ~F.array_contains("timed_columns", cell["column"]),
        F.substring(cell["moment"], 1, 10),
    )
    return F.coalesce(date_only, cell["moment"], strip(cell["text"]))


def read_spreadsheets(files_df: DataFrame) -> DataFrame:
    """Return ``header``, ``row_no`` and trimmed ``values`` for each data row of the workbooks.

    The table spans A1 to the last non-empty row and column, including empty ones in between. Row 1
    is the header. Unnamed columns become ``Unnamed: N`` (0-based), and duplicate names get the
    suffixes ``.1``, ``.2`` and so on. Error cells are null, and timestamps are formatted as dates
    if every value in the column is at midnight. A workbook is rejected if it has multiple sheets or
    no data rows.
    """

    def with_gap_start(row: Column, index: Column) -> Column:
        gap_start = F.greatest(F.get("rows", index - 1)["number"] + 1, F.lit(2))
        return row.withField("first", F.least(gap_start, row["number"]))

    parsed_df = _with_parsed_parts(files_df)
    styled_df = compute_once(
        parsed_df, date_styles=F.transform("styles.used", _is_date_format)
    )
    last_row_no = F.array_max("rows.number")
    validated_df = flag_faults(
        compute_once(styled_df, rows=_get_non_empty_rows("sheet")),
        malformed=F.col("workbook").isNull()
        | F.col("sheet").isNull()
        | (last_row_no > _MAX_ROWS),
        several_sheets=F.size("workbook.sheets") > 1,
        no_data_rows=~is_true(last_row_no > 1),
    )
    header_row = F.get(F.filter("rows", lambda row: row["number"] == 1), 0)
    data_rows = F.filter(
        F.transform("rows", with_gap_start), lambda row: row["number"] > 1
    )
    non_midnight_cells = F.filter(
        F.flatten(data_rows["cells"]),
        lambda cell: cell["text"].isNotNull()
        & ~is_true(cell["moment"].endswith(" 00:00:00")),
    )
    tables_df = compute_once(
        validated_df.withColumn(
            "width", F.array_max(F.flatten("rows.cells")["column"])
        ),
        header=_build_header(header_row["cells"]),
        timed_columns=F.array_distinct(non_midnight_cells["column"]),
    )
    row, row_no = F.col("row"), F.col("row_no")
    return (
        tables_df.withColumn(
            "row", F.explode_outer(F.when(F.col("fault").isNull(), data_rows))
        )
        .withColumn(
            "row_no", F.explode_outer(F.sequence(row["first"] - 1, row["number"] - 1))
        )
        .withColumn(
            "values",
            _align_to_columns(
                F.when(row_no == row["number"] - 1, row["cells"]), _format_cell_value
            ),
        )
        .drop(
            "members", *_PARTS, "date_styles", "rows", "width", "timed_columns", "row"
        )
    )

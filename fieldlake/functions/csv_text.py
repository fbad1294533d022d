"""Parse and serialize CSV stored in a string column.

``from_csv`` requires a fixed schema and one line per row. Here each document has its own header
and delimiter, and quoted cells may span multiple lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlake.functions.expressions import ColumnOrName, apply_sql, as_column, let

# Listed in tie-break order for delimiters that are equally frequent.
DELIMITERS = (",", ";", "\t")

# Patterns assume a comma delimiter. An unclosed quote extends to the end of the text.
_QUOTED = r'(?:[^"]+|"")*+'
_CELL = rf'(?:"{_QUOTED}"?)?+[^,\r\n]*'
_ROW = rf"(?=[^\r\n]){_CELL}(?:,{_CELL})*+"

# Any text after the closing quote is appended to the cell verbatim.
_UNQUOTE = f"""cells -> transform(cells, cell -> CASE
    WHEN NOT startswith(cell, '"') THEN cell
    WHEN locate('"', cell, 2) = length(cell) THEN substr(cell, 2, length(cell) - 2)
    ELSE replace(regexp_extract(cell, '^"({_QUOTED})'), repeat('"', 2), '"')
        || regexp_replace(cell, '^"{_QUOTED}"?', '')
    END)"""


def _pattern_for_delimiter(pattern: str, delimiter: Column) -> Column:
    return F.replace(F.lit(pattern), F.lit(","), delimiter)


def first_line(text: ColumnOrName) -> Column:
    return F.substring_index(text, "\n", 1)


def sniff_delimiter(text: ColumnOrName) -> Column:
    """Return the most frequent of ``DELIMITERS`` in the first line."""

    def pick_most_frequent(line: Column) -> Column:
        candidates = [
            F.struct(
                F.octet_length(F.replace(line, F.lit(delimiter))).alias("remaining"),
                F.lit(rank).alias("rank"),
                F.lit(delimiter).alias("delimiter"),
            )
            for rank, delimiter in enumerate(DELIMITERS)
        ]
        return F.least(*candidates)["delimiter"]

    return let(first_line(text), pick_most_frequent)


def split_rows(text: ColumnOrName, delimiter: Column) -> Column:
    """Split a document into raw, unparsed rows, skipping empty lines."""
    return F.regexp_extract_all(text, _pattern_for_delimiter(_ROW, delimiter), 0)


def first_row(text: ColumnOrName, delimiter: Column) -> Column:
    """Return the first raw row without scanning the rest, or an empty string if there is none."""
    return F.call_function(
        "regexp_extract",
        as_column(text),
        _pattern_for_delimiter(_ROW, delimiter),
        F.lit(0),
    )


def split_cells(
    row: ColumnOrName, delimiter: Column, bare_empty_is_null: bool = False
) -> Column:
    """Split a row from ``split_rows`` into unquoted cell values."""
    row = as_column(row)
    matches = F.regexp_extract_all(
        F.concat(delimiter, row), _pattern_for_delimiter(f",({_CELL})", delimiter)
    )
    raw_cells = F.when(row.contains('"'), matches).otherwise(F.split(row, delimiter))
    if bare_empty_is_null:
        raw_cells = F.transform(raw_cells, lambda cell: F.when(cell != "", cell))
    return apply_sql(raw_cells, _UNQUOTE)


def _quote_cell(value: Column) -> Column:
    quote = F.lit('"')
    return F.concat(quote, F.replace(value, quote, F.lit('""')), quote)


def join_cells(values: ColumnOrName) -> Column:
    """Serialize a CSV row, quoting every non-null value so empty strings and nulls differ."""
    return F.array_join(F.transform(values, _quote_cell), ",", "")


def join_sparse_cells(entries: ColumnOrName, width: ColumnOrName) -> Column:
    """Serialize a sparse row of ``width`` cells like ``join_cells``, without visiting each null.

    ``entries`` holds the non-null cells in order, as structs of zero-based ``place`` and ``value``.
    """

    def pad_commas(prev_index: Column, end: Column) -> Column:
        return F.repeat(
            F.lit(","), end - F.coalesce(F.get(entries, prev_index)["place"], F.lit(0))
        )

    parts = F.transform(
        entries,
        lambda x, i: F.concat(pad_commas(i - 1, x["place"]), _quote_cell(x["value"])),
    )
    return F.concat(
        F.array_join(parts, ""), pad_commas(F.size(entries) - 1, as_column(width) - 1)
    )


def join_cells_minimal_quoting(values: ColumnOrName) -> Column:
    """Serialize a spreadsheet-style CSV row: nulls are empty, cells are quoted only if needed."""

    def quote_if_needed(value: Column) -> Column:
        return F.when(value.rlike('[,"\r\n]'), join_cells(F.array(value))).otherwise(
            value
        )

    # Also quote a single empty cell, since the row would otherwise be an empty line.
    row = F.array_join(F.transform(values, quote_if_needed), ",", "")
    return let(row, lambda line: F.when(line != "", line).otherwise('""'))

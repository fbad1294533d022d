"""Parse the fixed-width rows of dBASE tables (shapefile attributes) with column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions import cells, geo
from fieldlake.functions.expressions import is_true, let, lookup_value, alias_columns
from fieldlake.functions.text import empty_to_null, to_double, to_integer
from fieldlake.operators.faults import flag_faults
from fieldlake.operators.projection import compute_once, explode_numbered
from fieldlake.sources.layer_records import spread

# Size of each field descriptor, and also of the file header that precedes them.
_FIELD_DESCRIPTOR_BYTES = 32
_BOOLEAN_VALUES = {"T": "true", "Y": "true", "F": "false", "N": "false"}


def _slice_bytes(data: Column, start: Column | int, length: Column | int) -> Column:
    return F.substr(data, F.lit(start) + 1, F.lit(length))


def _read_little_endian(data: Column, start: int, length: int) -> Column:
    hex_digits = F.concat(
        *(F.hex(_slice_bytes(data, start + i, 1)) for i in reversed(range(length)))
    )
    return F.conv(hex_digits, 16, 10).try_cast("bigint")


def _decode_text(raw: Column) -> Column:
    utf8 = F.when(
        F.col("encoding").rlike("(?i)utf-?8|65001"),
        F.make_valid_utf8(raw.cast("string")),
    )
    return F.trim(
        F.substring_index(utf8.otherwise(F.decode(raw, "ISO-8859-1")), "\0", 1)
    )


def _parse_field_descriptors(table: Column) -> Column:
    """Parse each field's name, type, offset, width and decimals. Row byte 0 is the deletion flag."""

    def append_field(fields: Column, descriptor: Column) -> Column:
        previous = F.try_element_at(fields, F.lit(-1))
        field = alias_columns(
            name=_decode_text(_slice_bytes(descriptor, 0, 11)),
            kind=_slice_bytes(descriptor, 11, 1).cast("string"),
            start=F.coalesce(previous["start"] + previous["width"], F.lit(1)),
            width=_read_little_endian(descriptor, 16, 1),
            decimals=_read_little_endian(descriptor, 17, 1),
        )
        return F.array_append(fields, F.struct(*field))

    indices = F.sequence(
        F.lit(1), F.floor((F.col("header_bytes") - 1) / _FIELD_DESCRIPTOR_BYTES) - 1
    )
    descriptors = F.transform(
        indices,
        lambda i: _slice_bytes(
            table, i * _FIELD_DESCRIPTOR_BYTES, _FIELD_DESCRIPTOR_BYTES
        ),
    )
    field_type = (
        "struct<name:string, kind:string, start:bigint, width:bigint, decimals:bigint>"
    )
    return F.aggregate(
        descriptors, F.array().cast(f"array<{field_type}>"), append_field
    )


def _number(text: Column, decimals: Column) -> Column:
    """Format an integer exactly, and any other number as its shortest plain decimal."""
    integer_text = F.when(decimals == 0, to_integer(text, "decimal(38)").cast("string"))
    return F.coalesce(integer_text, let(to_double(text), geo.plain_decimal))


def _parse_cell(field: Column) -> Column:
    def parse_value(text: Column) -> Column:
        field_type = field["kind"]
        is_number = field_type.isin("N", "F") & to_double(text).isNotNull()
        iso_date = F.when(
            text.rlike("[1-9]"), F.regexp_replace(text, r"\A(\d{4})(\d\d)", "$1-$2-")
        )
        value = (
            F.when(field_type == "L", lookup_value(_BOOLEAN_VALUES, F.upper(text)))
            .when(field_type == "D", iso_date)
            .when(is_number, _number(text, field["decimals"]))
            .when((field_type == "C") | ~text.startswith("*"), empty_to_null(text))
        )
        is_literal = (field_type == "L") | is_number
        return F.struct(
            *alias_columns(
                entry=cells.entry(field["name"], value), is_literal=is_literal
            )
        )

    return let(
        _decode_text(_slice_bytes(F.col("row.value"), field["start"], field["width"])),
        parse_value,
    )


def read_dbase(tables: DataFrame) -> DataFrame:
    """Parse each ``table`` with its ``encoding`` into non-null ``properties`` and ``literals`` per row.

    Rows marked as deleted are dropped. ``record_no`` is the 1-based position among all ``records``,
    and ``row_no`` the position among the returned rows. Text is decoded as UTF-8 or, if no encoding
    is given, as ISO-8859-1.
    """
    table = F.col("table")
    row_bytes = F.col("row_bytes")
    with_header = compute_once(
        tables,
        records=_read_little_endian(table, 4, 4),
        header_bytes=_read_little_endian(table, 8, 2),
        row_bytes=_read_little_endian(table, 10, 2),
    )
    is_complete = F.col("header_bytes") + F.col("records") * row_bytes <= F.length(
        table
    )
    validated = flag_faults(
        with_header,
        malformed=~is_true(
            is_complete
            & (F.col("header_bytes") > 2 * _FIELD_DESCRIPTOR_BYTES)
            & (row_bytes > 0)
        ),
        unsupported_encoding=~F.col("encoding").rlike(
            r"(?i)utf-?8|65001|8859-?1\b|latin-?1\b|1252"
        ),
    )
    is_parsable = F.col("fault").isNull() & (F.col("records") > 0)
    rows = F.transform(
        F.when(is_parsable, F.sequence(F.lit(1), "records")),
        lambda i: cells.entry(
            i,
            _slice_bytes(table, F.col("header_bytes") + (i - 1) * row_bytes, row_bytes),
        ),
    )
    active_rows = F.filter(
        rows, lambda row: _slice_bytes(row["value"], 0, 1) != F.lit(b"*")
    )
    with_fields = validated.withColumn(
        "fields", F.when(is_parsable, _parse_field_descriptors(table))
    )
    non_null_cells = F.filter(
        F.transform("fields", _parse_cell),
        lambda cell: cell["entry"]["value"].isNotNull(),
    )
    keys = tables.drop("table", "encoding").columns
    raw_rows = explode_numbered(
        with_fields, active_rows, "row_no", "row", outer=True
    ).drop("table")
    return (
        spread(raw_rows, keys, "row_no")
        .withColumn("filled", non_null_cells)
        .select(
            *keys,
            "records",
            "row_no",
            "fault",
            *alias_columns(
                record_no="row.key",
                properties=cells.from_entries("filled.entry"),
                literals=cells.from_entries(
                    F.filter("filled", lambda cell: cell["is_literal"])["entry"]
                ),
            ),
        )
    )

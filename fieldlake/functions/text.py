"""Column functions for trimming, strict numeric parsing, and path and URL parsing."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlake.functions.expressions import ColumnOrName, apply_sql, as_column

# Unicode whitespace plus the four ASCII separator control characters.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
_BYTE_ORDER_MARK = "\ufeff"
_PADDING = f"[{WHITE_SPACE}]*+"
_DECIMAL = rf"^{_PADDING}([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){_PADDING}\z"
_INTEGER = rf"^{_PADDING}([+-]?\d++)(?:\.0*+)?{_PADDING}\z"


def strip(text: ColumnOrName) -> Column:
    """Remove all leading and trailing whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def is_empty(text: ColumnOrName) -> Column:
    """Return true if the string is null or empty."""
    return F.coalesce(text, F.lit("")) == ""


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the string is null, empty or only whitespace."""
    return F.coalesce(text, F.lit("")).rlike(rf"^{_PADDING}\z")


def strip_bom(text: ColumnOrName) -> Column:
    text = as_column(text)
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def from_base64(text: ColumnOrName) -> Column:
    """Decode a base64 string to binary, returning null for invalid input."""
    return F.try_to_binary(text, F.lit("base64"))


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return apply_sql(number, "number -> if(abs(number) < double('inf'), number, NULL)")


def to_double(text: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double, returning null for any other input.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal floats.
    """
    return finite_or_null(F.regexp_extract(text, _DECIMAL, 1).try_cast("double"))


def to_float(text: ColumnOrName) -> Column:
    """Parse a float like ``to_double``, also returning null on single-precision overflow."""
    return finite_or_null(F.regexp_extract(text, _DECIMAL, 1).try_cast("float"))


def to_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an integer (``9``, ``09``, ``9.0``), returning null if invalid or out of range."""
    return F.regexp_extract(text, _INTEGER, 1).try_cast(data_type)


def last_segment(path: ColumnOrName) -> Column:
    return F.substring_index(path, "/", -1)


def stem(path: ColumnOrName) -> Column:
    """Return the path without its final file extension."""
    return F.regexp_replace(path, r"\.[^./]*+\z", "")


def ending(path: ColumnOrName) -> Column:
    """Return the lowercase file extension without the dot, or an empty string if there is none."""
    return F.lower(F.regexp_extract(path, r"\.([^./]*+)\z", 1))


def has_extension(path: ColumnOrName, *extensions: str) -> Column:
    return as_column(path).rlike(rf"(?i)\.(?:{'|'.join(map(re.escape, extensions))})\z")


def is_path_traversal(path: ColumnOrName) -> Column:
    """Return true if the path is absolute or contains a ``..`` segment."""
    return as_column(path).rlike(r"^/|(?:^|/)\.\.(?:/|\z)")


def url_file_name(url: ColumnOrName) -> Column:
    """Return the last segment of a URL's path, excluding the host, query and fragment."""
    return last_segment(
        F.regexp_extract(url, r"^(?:[^:/?#]++://[^/?#]*+)?([^?#]*+)", 1)
    )


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """URL-decode the first non-empty value of a query parameter, preserving any stray ``%``."""
    value = F.regexp_extract(
        url, rf"^[^?#]*+\?(?:[^#]*?&)??{re.escape(name)}=([^&#]++)", 1
    )
    return empty_to_null(
        F.url_decode(F.regexp_replace(value, r"%(?!\p{XDigit}{2})", "%25"))
    )

"""Parse schemaless JSON in the JVM, preserving member order and number formatting.

Stored values must keep their member order and number formatting (``1.50``, ``0.0001``), and the
string ``"7"`` must stay distinguishable from the number ``7``. Spark's ``variant`` sorts members
and ``from_json`` reformats numbers, so ``parse`` adds type markers before calling ``from_json``:

* a space is inserted after every double quote, so every string starts with a space;
* every number is wrapped in double quotes, without the space.

The result is a *node*: a string column whose first character identifies its type. ``members`` and
``elements`` return child nodes; ``text``, ``string``, ``number`` and ``compact`` strip the
markers. A JSON null inside a document becomes a SQL null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlake.functions.cells import LAST_PER_KEY_SQL
from fieldlake.functions.expressions import (
    ColumnOrName,
    apply_sql,
    as_column,
    is_true,
    let,
)
from fieldlake.functions.text import strip_bom

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_STRING_TOKEN = r'"(?:[^"\\]+|\\.)*+"'
_NUMBER_TOKEN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_NUMBER = rf'\G((?:[^"\d-]+|{_STRING_TOKEN})*+)({_NUMBER_TOKEN})(?!\s*:)'

# Normalize Unicode-escaped double quotes first, so that they also get the space marker.
_MARK_STRINGS_SQL = rf"""json -> regexp_replace(
    replace(
        if(contains(json, r'\u0022'),
           regexp_replace(json, r'(?<!\\)((?:\\\\)*+)\\u0022', r'$1\\"'),
           json),
        '"', '" '),
    r'{_NEXT_NUMBER}', '$1"$2"')"""

# Spark writes non-BMP characters as escaped surrogate pairs when it copies a nested value.
_UNESCAPE_PAIRS = r"""array_join(transform(
    regexp_extract_all(node, r'\\uD[89AB]..\\uD[C-F]..|\\.|[^\\]+', 0),
    piece -> if(startswith(piece, r'\u') AND length(piece) = 12,
                decode(unhex(replace(piece, r'\u', '')), 'UTF-16BE'),
                piece)), '')"""

_STRING_VALUE = """replace(substr(node, 2), '" ', '"')"""

_TEXT_VALUE = rf"""CASE
    WHEN startswith(node, ' ') THEN {_STRING_VALUE}
    WHEN NOT contains(node, '" ') THEN replace(node, '"', '')
    ELSE replace(
        regexp_replace(
            if(contains(node, r'\uD'), {_UNESCAPE_PAIRS}, node), r'"([-\d][^"]*)"', '$1'),
        '" ', '"')
    END"""

_NUMBER_VALUE = """node -> if(
    NOT startswith(node, ' ') AND abs(try_cast(node AS double)) < double('inf'),
    try_cast(node AS double),
    NULL)"""

_UNMARK_KEYS = f"""marked -> map_from_entries(transform(
    {LAST_PER_KEY_SQL.format(entries="marked")},
    member -> struct(replace(substr(member.key, 2), '" ', '"'), member.value)))"""


def parse(json: ColumnOrName) -> Column:
    """Parse JSON into its root node; null if the input is null or not a single valid document."""
    # ``from_json`` stops after the first value. The "end" sentinel has no marker, so the input
    # cannot forge it; finding it as the second element proves there is no trailing content.
    wrapped = F.concat(
        F.lit("["), apply_sql(strip_bom(json), _MARK_STRINGS_SQL), F.lit(',"end"]')
    )
    return apply_sql(
        F.from_json(wrapped, "array<string>", _OPTIONS),
        "values -> if(get(values, 1) = 'end', coalesce(values[0], 'null'), NULL)",
    )


def is_object(node: ColumnOrName) -> Column:
    return is_true(as_column(node).startswith("{"))


def is_array(node: ColumnOrName) -> Column:
    return is_true(as_column(node).startswith("["))


def equals_string(node: ColumnOrName, expected: str) -> Column:
    """Check whether the node is a JSON string equal to ``expected``."""
    return as_column(node).eqNullSafe(" " + expected.replace('"', '" '))


def is_json_number(text: ColumnOrName) -> Column:
    """Check whether plain text is a valid JSON number literal."""
    return as_column(text).rlike(rf"\A{_NUMBER_TOKEN}\z")


def _read(node: ColumnOrName, path: tuple[str, ...], schema: str) -> Column:
    """Parse the value at ``path`` as ``schema`` in a single pass.

    A schema mismatch returns null but throws an exception internally, so check the type first
    where mismatches are common.
    """
    for name in reversed(path):
        schema = f"struct<` {name}`:{schema}>"
    value = F.from_json(node, schema, _OPTIONS)
    for name in path:
        value = value[f" {name}"]
    return value


def get_member(node: ColumnOrName, name: str, *subpath: str) -> Column:
    """Return the node at a path of member names, or null if it is missing."""
    return _read(node, (name, *subpath), "string")


def members(node: ColumnOrName, *path: str) -> Column:
    """Return the object at ``path`` as a map of nodes in source order; null for non-objects."""
    return apply_sql(
        F.map_entries(_read(node, path, "map<string,string>")), _UNMARK_KEYS
    )


def elements(node: ColumnOrName, *path: str) -> Column:
    """Return the array at ``path`` as an array of nodes; null for non-arrays."""
    return _read(node, path, "array<string>")


def nested_elements(node: ColumnOrName, depth: int) -> Column:
    """Parse nested arrays down to the nodes at ``depth``; null if the nesting is shallower."""
    return _read(node, (), "array<" * depth + "string" + ">" * depth)


def objects(node: ColumnOrName, *path: str) -> Column:
    """Apply ``members`` to each element of the array at ``path``."""
    return F.transform(elements(node, *path), lambda element: members(element))


def text(node: ColumnOrName) -> Column:
    """Convert a node to a cell value: strings verbatim, null as null, others as compact JSON."""
    return apply_sql(node, f"node -> {_TEXT_VALUE}")


def nodes_to_cells(nodes: ColumnOrName) -> Column:
    """Convert a map of nodes to a cells map."""
    return F.call_function(
        "transform_values", as_column(nodes), F.expr(f"(key, node) -> {_TEXT_VALUE}")
    )


def literals(nodes: ColumnOrName) -> Column:
    """Apply ``nodes_to_cells`` to the non-string nodes only, so every value is valid JSON."""
    return nodes_to_cells(F.map_filter(nodes, lambda _, node: ~node.startswith(" ")))


def cells(node: ColumnOrName, *path: str) -> Column:
    """Return the object at ``path`` as a cells map; null for non-objects."""
    return nodes_to_cells(members(node, *path))


def rows(node: ColumnOrName, *path: str) -> Column:
    """Apply ``cells`` to each element of the array at ``path``."""
    return F.transform(elements(node, *path), lambda element: cells(element))


def string(node: ColumnOrName) -> Column:
    """Return the value of a JSON string; null for any other node."""
    return apply_sql(node, f"node -> if(startswith(node, ' '), {_STRING_VALUE}, NULL)")


def number(node: ColumnOrName) -> Column:
    """Return a finite JSON number as a double; null for other nodes, including numeric strings."""
    return apply_sql(node, _NUMBER_VALUE)


def quote(value: ColumnOrName) -> Column:
    """Encode text as a JSON string with minimal escaping. Null is encoded as ``null``."""
    return apply_sql(
        F.to_json(F.array(value)), "json -> substr(json, 2, length(json) - 2)"
    )


def compact(node: ColumnOrName) -> Column:
    """Serialize a node as JSON without whitespace between tokens."""

    def serialize(bound: Column) -> Column:
        return let(
            text(bound),
            lambda value: F.when(~bound.startswith(" "), value).otherwise(quote(value)),
        )

    return let(node, serialize)

"""Parse an XML column into nested Spark types using path-based extractors.

Spark's ``from_xml`` cannot match elements at arbitrary depth, preserve the order of differently
named siblings or expose a tag's prefix, and map formats need all three. Extractors only locate
values; Spark expressions interpret them. Paths are ElementTree paths over local names::

    from_xml("file_text", extract_each("wpt", record(lat=attribute("lat"), name=text("name"))))
"""

from collections.abc import Callable, Collection, Iterable, Iterator
from typing import Any, NamedTuple
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from fieldlake.functions.expressions import ColumnOrName

# Both characters are illegal in XML, so they cannot collide with names in a document.
_NAME_SEPARATOR = "\x01"
_FULL_NAME = "\x02"

_MALFORMED = (expat.ExpatError, LookupError, ValueError)
# Python objects use far more memory than the source XML, so convert to Arrow after this much input.
_SLICE_BYTES = 64 << 10


class Extractor(NamedTuple):
    data_type: DataType
    read: Callable[[Element], Any]


class DocumentReader(NamedTuple):
    """A document parsing function and its output type. Malformed documents produce null."""

    data_type: DataType
    read: Callable[[str | bytes], Any]


def _split_qualified_name(full_name: str) -> list[str]:
    """Return the namespace, local name and prefix, with empty strings for missing parts."""
    parts = full_name.split(_NAME_SEPARATOR)
    return ["", full_name, ""] if len(parts) == 1 else [*parts, ""][:3]


def create_parser(encoding: str | None = None) -> "expat.XMLParserType":
    parser = expat.ParserCreate(encoding, namespace_separator=_NAME_SEPARATOR)
    parser.namespace_prefixes = parser.buffer_text = True
    return parser


def with_local_name(element: Element) -> Element:
    """Set the tag of an element from ``create_parser`` to its local name, as extractors expect."""
    element.attrib[_FULL_NAME] = parts = _split_qualified_name(element.tag)
    element.tag = parts[1]
    return element


def _parse(document: str | bytes) -> Element | None:
    builder, parser = TreeBuilder(), create_parser()
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(document, True)
    except _MALFORMED:
        return None
    root = builder.close()
    for element in root.iter():
        with_local_name(element)
    return root


def first(path: str, item: Extractor) -> Extractor:
    """Extract ``item`` from the first element matching ``path``, or null if none matches."""
    if path == ".":
        return item

    def read(element: Element) -> Any:
        match = element.find(path)
        return None if match is None else item.read(match)

    return Extractor(item.data_type, read)


def extract_each(path: str, item: Extractor, tags: Collection[str] = ()) -> Extractor:
    """Extract ``item`` from each match of ``path`` in document order, optionally filtered by tag."""

    def read(element: Element) -> list:
        return [
            item.read(match)
            for match in element.findall(path)
            if not tags or match.tag in tags
        ]

    return Extractor(ArrayType(item.data_type), read)


def record(**fields: Extractor) -> Extractor:
    data_type = StructType(
        [StructField(name, field.data_type) for name, field in fields.items()]
    )
    readers = [field.read for field in fields.values()]
    return Extractor(
        data_type, lambda element: tuple([read(element) for read in readers])
    )


def text(path: str = ".") -> Extractor:
    """Extract all text inside the first element matching ``path``, without trimming."""
    return first(
        path, Extractor(StringType(), lambda element: "".join(element.itertext()))
    )


def attribute(name: str, path: str = ".") -> Extractor:
    return first(path, Extractor(StringType(), lambda element: element.get(name)))


LOCAL_NAME = Extractor(StringType(), lambda element: element.tag)
NAMESPACE = Extractor(StringType(), lambda element: element.get(_FULL_NAME)[0])
PREFIX = Extractor(StringType(), lambda element: element.get(_FULL_NAME)[2] or None)
HAS_CHILDREN = Extractor(BooleanType(), lambda element: len(element) > 0)


def _concat_to_arrow(slices: Iterable[list], arrow_type: pa.DataType) -> pa.Array:
    return pa.concat_arrays([pa.array(values, arrow_type) for values in slices])


def document_reader(extractor: Extractor) -> DocumentReader:
    """Create a reader that applies ``extractor`` to a document's root element."""

    def read(document: str | bytes) -> Any:
        root = _parse(document)
        return None if root is None else extractor.read(root)

    return DocumentReader(extractor.data_type, read)


def streaming_list_reader(path: str, item: Extractor) -> DocumentReader:
    """Create a streaming version of ``extract_each`` that builds one item's tree at a time.

    ``path`` must consist of plain tag names. The list is returned as a single-element Arrow array.
    """
    path_tags = path.split("/")
    data_type = ArrayType(item.data_type)
    arrow_type = to_arrow_type(data_type)

    def iter_slices(document: str | bytes) -> Iterator[list]:
        builder, parser, ancestors, values = TreeBuilder(), create_parser(), [], []

        def handle_start(name: str, attributes: dict) -> None:
            ancestors.append(with_local_name(builder.start(name, attributes)))

        def handle_end(name: str) -> None:
            builder.end(name)
            element = ancestors.pop()
            if 0 < len(ancestors) <= len(path_tags):
                if [node.tag for node in (*ancestors[1:], element)] == path_tags:
                    values.append(item.read(element))
                del ancestors[-1][-1]

        parser.StartElementHandler, parser.EndElementHandler = handle_start, handle_end
        parser.CharacterDataHandler = builder.data
        for offset in range(0, len(document), _SLICE_BYTES):
            parser.Parse(document[offset : offset + _SLICE_BYTES])
            yield values
            values = []
        parser.Parse(b"", True)
        yield values

    def read(document: str | bytes) -> pa.Array:
        try:
            items = _concat_to_arrow(iter_slices(document), arrow_type.value_type)
        except _MALFORMED:
            return pa.array([None], arrow_type)
        return pa.ListArray.from_arrays([0, len(items)], items, arrow_type)

    return DocumentReader(data_type, read)


def from_xml(document: ColumnOrName, extractor: Extractor) -> Column:
    """Apply ``extractor`` to the root of string or binary XML; null or malformed XML gives null."""
    reader = document_reader(extractor)
    arrow_type = to_arrow_type(extractor.data_type)

    def iter_slices(documents: pa.Array) -> Iterator[list]:
        values, size = [], 0
        for item in documents:
            content = item.as_py() or ""
            values.append(reader.read(content))
            size += len(content)
            if size >= _SLICE_BYTES:
                yield values
                values, size = [], 0
        yield values

    @F.arrow_udf(extractor.data_type)
    def read_xml(documents: pa.Array) -> pa.Array:
        return _concat_to_arrow(iter_slices(documents), arrow_type)

    return read_xml(document)

"""Read XML files of any size in chunks, each a small document with a batch of records.

XML is not splittable, so a single task streams each file. It holds at most one chunk in memory, and
the chunks are repartitioned across tasks for all downstream processing.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from xml.etree.ElementTree import Element, SubElement, TreeBuilder
from xml.parsers import expat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldlake.functions import xml_paths as xml
from fieldlake.operators.row_streams import repartition_evenly, expand_rows
from fieldlake.sources.pieces import split_inline_and_external
from fieldlake.task_io import iter_chunks, open_file

# Chunk size. Affects how work is distributed, but not the results.
RECORDS_PER_INSTALMENT = 1000
_FEED_BYTES = 256 << 10


@dataclass(frozen=True)
class RecordSpec:
    """Specifies the repeating record elements of an XML format.

    ``tags`` lists the record tags, which are read one tag at a time. ``counted`` lists the paths of
    the elements that a reader numbers. If ``context`` is set, a record's ancestors retain the
    children that contain no records; otherwise they retain only their attributes.
    """

    tags: Sequence[str]
    counted: Sequence[str]
    context: bool = False


def _stream_elements(
    uri: str, tags: Collection[str], context: bool
) -> Iterator[tuple[tuple, Element]]:
    """Yield ``(ancestors, element)`` for each outermost element that matches ``tags``.

    Matching elements are detached from the tree. Each ancestor is a ``(byte offset, element)``
    pair. Other elements are retained only if ``context`` is set.
    """
    builder, parser = TreeBuilder(), xml.create_parser("utf-8")
    ancestors, container_offsets, parsed_records, depth = [], set(), [], 0

    def handle_start(name: str, attributes: dict) -> None:
        nonlocal depth
        element = xml.with_local_name(builder.start(name, attributes))
        if depth or (ancestors and element.tag in tags):
            depth += 1
        else:
            ancestors.append((parser.CurrentByteIndex, element))

    def handle_end(name: str) -> None:
        nonlocal depth
        element = builder.end(name)
        if depth > 1:
            depth -= 1
            return
        if depth:
            parsed_records.append((tuple(ancestors), element))
        contains_records, depth = depth or ancestors.pop()[0] in container_offsets, 0
        if ancestors and (contains_records or not context):
            offset, parent = ancestors[-1]
            del parent[-1]
            if context:
                container_offsets.add(offset)

    parser.StartElementHandler, parser.EndElementHandler = handle_start, handle_end
    parser.CharacterDataHandler = builder.data
    for chunk in iter_chunks(open_file(uri), _FEED_BYTES):
        parser.Parse(chunk)
        yield from parsed_records
        parsed_records.clear()
    parser.Parse(b"", True)
    yield from parsed_records


def _build_chunk(ancestors: Sequence[Element], records: Sequence[Element]) -> Element:
    wrapper = parent = Element("")
    for ancestor in ancestors:
        parent = SubElement(parent, ancestor.tag, ancestor.attrib)
        parent.extend(ancestor)
    parent.extend(records)
    return wrapper[0]


def _read_chunks(
    shape: xml.Extractor, records: RecordSpec, size: int, uri: str
) -> Iterator[tuple]:
    # The first pass checks that the file is well-formed and collects context that follows a record.
    ancestors_by_offset, seen_tags = {}, set()
    try:
        for ancestors, record in _stream_elements(uri, records.tags, records.context):
            seen_tags.add(record.tag)
            ancestors_by_offset.update(ancestors if records.context else ())
    except expat.ExpatError:
        yield None, 0
        return

    running_count = 0
    for tag in filter(seen_tags.__contains__, records.tags):
        matches = (
            item
            for item in _stream_elements(uri, records.tags, context=False)
            if item[1].tag == tag
        )
        for ancestors, siblings in groupby(matches, itemgetter(0)):
            chunk_ancestors = [
                ancestors_by_offset.get(offset, Element(elem.tag, elem.attrib))
                for offset, elem in ancestors
            ]
            while batch := [record for _, record in islice(siblings, size)]:
                root = _build_chunk(chunk_ancestors, batch)
                if count := sum(len(root.findall(path)) for path in records.counted):
                    yield shape.read(root), running_count
                    running_count += count
    if not running_count:
        yield shape.read(Element("")), 0


def read_documents(
    files: DataFrame, shape: xml.Extractor, records: RecordSpec
) -> DataFrame:
    """Replace ``file_text`` with a ``document`` parsed by ``shape``, or null if it is malformed.

    A file that has only a ``file_uri`` produces one row per chunk. ``counted_before`` is the number
    of counted elements in the preceding chunks. A chunk with no counted elements is emitted only if
    the whole file has none.
    """
    inline_df, external_df = split_inline_and_external(files)
    document_cols = {
        "document": xml.from_xml("file_text", shape),
        "counted_before": F.lit(0),
    }
    documents_df = inline_df.withColumns(document_cols).drop("file_text")
    if external_df is None:
        return documents_df
    read_file = partial(_read_chunks, shape, records, RECORDS_PER_INSTALMENT)
    chunk_schema = (
        StructType().add("document", shape.data_type).add("counted_before", "integer")
    )
    chunks_df = expand_rows(
        repartition_evenly(external_df),
        read_file,
        ["file_uri"],
        chunk_schema,
        row_bytes=1 << 20,
    )
    return documents_df.unionByName(repartition_evenly(chunks_df))

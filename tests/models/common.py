import csv
import io
import json
import math
import re
import unicodedata
from datetime import date
from xml.etree import ElementTree

BOM = "\N{BYTE ORDER MARK}"
MALFORMED = object()


class RawNumber:
    """A JSON number that preserves its source text."""

    def __init__(self, literal):
        self.written = literal


def _reject_constant(constant):
    raise ValueError(constant)


def parse_json(document):
    try:
        content = document.removeprefix(BOM)
        return json.loads(
            content,
            parse_int=RawNumber,
            parse_float=RawNumber,
            parse_constant=_reject_constant,
        )
    except (AttributeError, ValueError):
        return MALFORMED


def compact(value):
    if isinstance(value, RawNumber):
        return value.written
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(item)}" for key, item in value.items())
            + "}"
        )
    return json.dumps(value, ensure_ascii=False)


def text(value):
    return value if value is None or isinstance(value, str) else compact(value)


def get_nested(value, *path):
    for key in path:
        if isinstance(key, int):
            value = value[key] if isinstance(value, list) and key < len(value) else None
        else:
            value = value.get(key) if isinstance(value, dict) else None
    return value


def get_array(value, *path):
    node = get_nested(value, *path)
    return node if isinstance(node, list) else []


def members(value, *path):
    node = get_nested(value, *path)
    return node if isinstance(node, dict) else {}


def number(value):
    return decimal(value.written) if isinstance(value, RawNumber) else None


def decimal(value):
    literal = (text(value) or "").strip()
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", literal):
        return float(literal) if math.isfinite(float(literal)) else None
    return None


def integer(value, bits=64):
    match = re.fullmatch(r"([+-]?[0-9]+)(\.0*)?", (text(value) or "").strip())
    return (
        int(match[1])
        if match and -(2 ** (bits - 1)) <= int(match[1]) < 2 ** (bits - 1)
        else None
    )


def both(lon, lat):
    return (None, None) if lon is None or lat is None else (lon, lat)


def parse_iso_date(date_string):
    try:
        return date.fromisoformat(re.fullmatch(r"\d{4}-\d\d-\d\d", date_string)[0])
    except (TypeError, ValueError):
        return None


def snake(name):
    name = re.sub(r"([A-Z])([A-Z][a-z])", r"\1_\2", name)
    return re.sub(r"([a-z])([A-Z])", r"\1_\2", name).lower()


def strip_accents(name):
    return "".join(
        char
        for char in unicodedata.normalize("NFD", name)
        if not 0x300 <= ord(char) <= 0x36F
    )


def keep_word_characters(name, original):
    cleaned = "".join(
        char for char in name if char == "_" or unicodedata.category(char)[0] in "LNM"
    )
    cleaned = unicodedata.normalize("NFC", cleaned)
    cleaned = cleaned if original.startswith("_") else cleaned.lstrip("_")
    cleaned = cleaned if original.endswith("_") else cleaned.rstrip("_")
    return cleaned if cleaned.strip("_") else "_"


def identifier(name, separator="_"):
    cleaned = keep_word_characters(
        re.sub("[ ./-]", separator, snake(strip_accents(name))), name
    )
    return (cleaned if cleaned[0].isalpha() or cleaned[0] == "_" else "_" + cleaned)[
        :63
    ]


def last_segment(path):
    return path.rpartition("/")[2]


def stem(name):
    return name.rpartition(".")[0] if "." in last_segment(name) else name


def deduplicate_rows(rows):
    """Return the rows deduplicated and sorted by ``seq``."""
    return sorted(
        {row["seq"]: row for row in rows}.values(), key=lambda row: row["seq"]
    )


def datasets(tables, source_kind):
    return [row for row in tables["datasets"] if row["source_kind"] == source_kind]


def uploads(tables, channel=None, *extensions):
    return [
        file
        for file in sorted(tables["upload_files"], key=lambda row: row["file_id"])
        if channel in (None, file["channel"])
        and file["file_path"].lower().endswith(extensions or "")
    ]


def parse_csv_table(document, delimiter=","):
    """Return the header and the data rows, truncated or padded to the header's length."""
    content = (document or "").removeprefix(BOM)
    rows = [
        row
        for row in csv.reader(io.StringIO(content, newline=""), delimiter=delimiter)
        if row
    ]
    if not content.strip():
        return [], []
    header = rows[0]
    return header, [(row + [None] * len(header))[: len(header)] for row in rows[1:]]


def parse_xml_root(document):
    """Return the root element with tags reduced to local names, or None if the XML is malformed.

    Each element gets a ``written`` attribute (prefixed name) and a ``namespace`` attribute (URI).
    """
    prefixes = {}
    parser = ElementTree.XMLPullParser(["start-ns", "start"])
    try:
        parser.feed(document or "")
        parser.close()
        events = list(parser.read_events())
    except ElementTree.ParseError:
        return None
    for event, item in events:
        if event == "start-ns":
            prefixes[item[1]] = item[0]
        else:
            namespace, _, item.tag = item.tag.lstrip("{").rpartition("}")
            item.set(
                "written", ":".join(filter(None, [prefixes.get(namespace), item.tag]))
            )
            item.set("namespace", namespace)
    return next(item for event, item in events if event == "start")


def extract_geometry_fields(feature):
    return {
        "g__type": get_nested(feature, "geometry", "type"),
        "g__coordinates": get_nested(feature, "geometry", "coordinates"),
    }


def filled(rows):
    """Unpivot ``{key: {field: value}}`` to ``(*key, field, text)``, dropping null or empty cells."""
    return [
        (*key, field, text(value))
        for key, cells in rows.items()
        for field, value in cells.items()
        if text(value)
    ]

"""Test column expressions against fixed cases and against Python references on random input."""

import csv
import io
import json
import random
import uuid
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldlake.functions import (
    cells,
    csv_text,
    dates,
    geo,
    identifiers,
    ids,
    json_nodes,
    text,
)
from fieldlake.functions import xml_paths as xml
from tests.models import common

# Characters with special meaning in JSON, CSV or the JSON node markers.
TEXT_FRAGMENTS = [
    '"',
    '" ',
    "\\",
    "\\u",
    "0022",
    "D83C",
    " ",
    ",",
    ":",
    "[",
    "{",
    "1",
    "-",
    "e",
    "\n",
    "\r",
    "é",
    "🌳",
]


@pytest.fixture
def evaluate(spark):
    def run(function, inputs):
        df = spark.createDataFrame(pa.table({"given": list(inputs)}))
        return [row[0] for row in df.select(function(F.col("given"))).collect()]

    return run


@pytest.fixture
def check(evaluate):
    def run(function, cases):
        assert dict(zip(cases, evaluate(function, cases))) == cases

    return run


def random_text(rng):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6)))


def random_json(rng, depth=3):
    def random_string():
        return json.dumps(random_text(rng), ensure_ascii=rng.random() < 0.5)

    kind = rng.randrange(5 if depth else 3)
    size = rng.randrange(4)
    if kind == 0:
        return random_string()
    if kind == 1:
        return rng.choice(
            ["0", "-0", "1.50", "0.00001", "1E400", "12345678901234567890.10"]
        )
    if kind == 2:
        return rng.choice(["true", "false", "null"])
    if kind == 3:
        return (
            "[ " + " ,\n".join(random_json(rng, depth - 1) for _ in range(size)) + "]"
        )
    keys = {
        json.loads(key): key for key in (random_string() for _ in range(size))
    }.values()
    return (
        "{" + ",".join(f"{key} : {random_json(rng, depth - 1)}" for key in keys) + " }"
    )


def test_json_round_trip_is_lossless(evaluate):
    rng = random.Random(1)
    documents = [random_json(rng) for _ in range(3000)]
    actual = evaluate(lambda col: json_nodes.compact(json_nodes.parse(col)), documents)
    assert actual == [
        common.compact(common.parse_json(document)) for document in documents
    ]


def test_json_cells_match_reference_parser(evaluate):
    rng = random.Random(2)
    documents = [
        doc for doc in (random_json(rng) for _ in range(5000)) if doc.startswith("{")
    ]
    expected = [
        {key: common.text(value) for key, value in common.parse_json(doc).items()}
        for doc in documents
    ]
    assert (
        evaluate(lambda col: json_nodes.cells(json_nodes.parse(col)), documents)
        == expected
    )


def test_json_parse_returns_null_exactly_for_invalid_input(evaluate):
    rng = random.Random(3)
    documents = ['1,"end"', '1,"end"]', "{1: 2}", "", "1 2", "NaN", "'a'"]
    # Synthetic documents, each mutated at one position.
    for document in (random_json(rng) for _ in range(5000)):
        pos = rng.randrange(len(document))
        documents.append(
            document[:pos]
            + rng.choice(["", *TEXT_FRAGMENTS, "]", "}", "."])
            + document[pos + 1 :]
        )
    is_rejected = evaluate(lambda col: json_nodes.parse(col).isNull(), documents)
    assert is_rejected == [
        common.parse_json(document) is common.MALFORMED for document in documents
    ]


def test_duplicate_json_keys_keep_last_value(check):
    check(
        lambda col: json_nodes.cells(json_nodes.parse(col)),
        {'{"a": 1, "b": 2, "a": null}': {"a": None, "b": "2"}},
    )


def test_large_documents_are_not_truncated(evaluate):
    long_text = 'a "b" \\ ' * 200_000
    document = json.dumps(
        {"text": long_text, "numbers": [1.5] * 200_000, "words": ["x"] * 200_000}
    )
    assert evaluate(
        lambda col: json_nodes.cells(json_nodes.parse(col))["text"], [document]
    ) == [long_text]
    row = csv_text.join_cells(F.array("given"))
    cell = csv_text.split_cells(csv_text.split_rows(row, F.lit(","))[0], F.lit(","))[0]
    assert evaluate(lambda _: cell, [long_text]) == [long_text]


@pytest.mark.parametrize("delimiter", csv_text.DELIMITERS)
def test_csv_parsing_matches_stdlib(evaluate, delimiter):
    rng = random.Random(4)
    alphabet = ['"', '"', ",", ";", "\t", "\n", "\r\n", "a", " ", "\\"]
    documents = [
        "".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(4000)
    ]

    def parse_with_spark(document):
        rows = csv_text.split_rows(document, F.lit(delimiter))
        return F.transform(
            rows, lambda row: csv_text.split_cells(row, F.lit(delimiter))
        )

    def parse_with_stdlib(document):
        return [
            row
            for row in csv.reader(
                io.StringIO(document, newline=""), delimiter=delimiter
            )
            if row
        ]

    assert evaluate(parse_with_spark, documents) == [*map(parse_with_stdlib, documents)]


def test_sniff_delimiter_picks_most_frequent_in_first_line(check):
    check(
        csv_text.sniff_delimiter,
        {"a": ",", "a;b,c": ",", "a\tb;c": ";", "a\tb\n1,2,3": "\t"},
    )


def test_identifiers(check):
    check(
        identifiers.identifier,
        {
            "XMLHttpRequest": "xml_http_request",
            "river-bank.2": "river_bank_2",
            "2025 nests": "_2025_nests",
            "Vigilância do Rio": "vigilancia_do_rio",
            "Plot 1 / North": "plot_1___north",
            "__kept__": "__kept__",
            " dropped ": "dropped",
            "ชื่อลำห้วย": "ชื่อลำห้วย",
            "?!": "_",
            "": "_",
            "x" * 70: "x" * 63,
            None: None,
        },
    )


def test_slugs(check):
    check(
        identifiers.slug,
        {" Trilhas & Roças -- ½_": "trilhas-rocas-12", "样地": "unnamed"},
    )
    check(lambda col: identifiers.slug(col, ascii_only=False), {"样地 Ａ.é": "样地-aé"})


def test_folder_names_are_unique_single_path_segments(evaluate):
    names = ["plain_1", "..", "../a", "a/b", "a b", "a_b", "", "ชื่อ" * 80, "样地"]
    folders = evaluate(identifiers.folder_name, names)
    assert folders[0] == "plain_1"
    assert len(set(folders)) == len(names)
    assert all(
        name.isascii() and 0 < len(name) < 200 and not set(name) & set("/.")
        for name in folders
    )


def test_numbers_are_parsed_strictly(check):
    invalid_cases = dict.fromkeys(
        ["NaN", "Infinity", "1d", "0x1p3", "1,5", "1e999", "", "."]
    )
    check(text.to_double, {" 1e2\n": 100.0, "-.5": -0.5, "+2.": 2.0, **invalid_cases})
    check(
        text.to_integer,
        {"09": 9, "1.0": 1, "1.5": None, "9223372036854775808": None, "some": None},
    )


def test_plain_decimal_uses_shortest_form_without_exponent(evaluate):
    rng = random.Random(5)
    numbers = [round(rng.uniform(-180, 180), rng.randrange(10)) for _ in range(5000)]
    numbers += [0.0, 1e-5, -1.05e-4, 1e7, -12345678.9, 1.5e10, 1e-30]
    assert evaluate(geo.plain_decimal, numbers) == [
        np.format_float_positional(number, trim="0") for number in numbers
    ]


def test_uuid5_matches_stdlib(check):
    names = ["", "é🌳", *map(str, range(200))]
    expected = {name: str(uuid.uuid5(uuid.NAMESPACE_DNS, name)) for name in names}
    check(lambda col: ids.uuid5(uuid.NAMESPACE_DNS, col), expected)


def test_fingerprint_distinguishes_nulls_and_field_boundaries(evaluate):
    pairs = [["a", "b"], ["ab", ""], ["ab", None], [None, "ab"], ["null", "ab"]]
    assert len(
        set(evaluate(lambda col: ids.fingerprint(col[0], col[1]), pairs))
    ) == len(pairs)


def test_dates(check):
    invalid_cases = dict.fromkeys(
        ["2023-02-29", "2024-2-1", "2024-02-01T00:00", "2024-02-01\n", "0000-01-01"]
    )
    check(dates.strict_date, {"2024-02-29": date(2024, 2, 29), **invalid_cases})
    timestamps = [
        "2025-05-16",
        "2025-05-16T00:00",
        "2025-05-16 23:59:59.9",
        "2025-05-17T00:30+01:00",
    ]
    check(
        lambda col: dates.utc_date(dates.parse_iso_timestamp(col)),
        dict.fromkeys(timestamps, date(2025, 5, 16)),
    )
    assert dates.lookback_start(date(2025, 6, 15), 18) == date(2023, 12, 1)
    assert dates.lookback_start(date(2025, 1, 31), 0) == date(2025, 1, 1)


def test_merge_cells_distinguishes_missing_key_from_null(check):
    base_cells = cells.of(a=F.lit("old"), b=F.lit("old"))
    check(
        lambda col: cells.merge_cells(
            base_cells, F.from_json(col, "map<string,string>")
        ),
        {
            '{"a": null, "c": "new"}': {"a": None, "b": "old", "c": "new"},
            None: {"a": "old", "b": "old"},
        },
    )


def test_xml_parsing_blocks_xxe_and_entity_expansion_attacks(check):
    # Synthetic malicious payloads: an external entity (XXE) and a billion laughs attack.
    xxe_payload = '<!DOCTYPE a [<!ENTITY e SYSTEM "file:///etc/hostname">]><a>&e;</a>'
    entities = "".join(f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(9))
    xml_bomb = f'<!DOCTYPE a [<!ENTITY e0 "ha">{entities}]><a>&e9;</a>'
    check(
        lambda col: xml.from_xml(col, xml.text()),
        {xxe_payload: "", xml_bomb: None, "<a>1</a>": "1", None: None},
    )


def test_column_name_collisions_are_resolved_in_input_order(spark):
    rng = random.Random(3)
    stems = ["aB", "a-b", "a_b", "a", "id", "x" * 61, "x" * 64]
    suffixes = ["", "", "_1", "_2", "_2_2", "2"]
    tags = [
        [rng.choice(stems) + rng.choice(suffixes) for _ in range(n % 25)]
        for n in range(300)
    ]
    names_df = spark.createDataFrame(
        [(keys,) for keys in tags], "keys array<string>"
    ).select("keys", identifiers.snake_case_columns("keys", reserved=["id"]))
    for keys, names in names_df.collect():
        used_names = ["id"]
        for base in (common.snake(key).replace("-", "_") for key in keys):
            prefix, preferred = (
                (base[:61], f"{base[:61]}_1") if len(base) > 63 else (base, base)
            )
            candidates = [preferred, *(f"{prefix}_{number}" for number in range(2, 30))]
            used_names.append(
                next(name for name in candidates if name not in used_names)
            )
        assert names == used_names[1:]

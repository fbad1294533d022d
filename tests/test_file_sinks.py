import csv

import pytest
from pyspark.errors import AnalysisException

from fieldlake.sinks.csv_tables import read_written_csv, write_csv
from fieldlake.sinks.files import write_files
from fieldlake.sinks.lines import write_lines, write_parts

ROW_SCHEMA = "dataset string, row_id string, cells map<string,string>, position bigint"


def test_each_csv_part_file_has_full_header(spark, tmp_path):
    value = ' "a",\r\n\\ '
    rows = [
        ("big", str(n), {"b": value, "B": ""} if n else {"a\nb": "1"}, n)
        for n in range(300)
    ]
    df = spark.createDataFrame([*rows, ("../small", None, None, 0)], ROW_SCHEMA)
    datasets = write_csv(df, str(tmp_path / "out"), file_bytes=300)

    files = list(tmp_path.glob("out/dataset=big/part-*"))
    actual_rows = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as stream:
            header, *data = csv.reader(stream)
        assert header == ["_id", "B", "a\nb", "b"]
        actual_rows += data
    assert len(files) > 10
    assert sorted(actual_rows) == sorted(
        [["0", "", "1", ""]] + [[str(n), "", "", value] for n in range(1, 300)]
    )
    assert [path.name for path in tmp_path.iterdir()] == ["out"]

    rows_by_id = {
        row["values"][0]: row
        for row in read_written_csv(datasets, str(tmp_path / "out")).collect()
    }
    assert rows_by_id["1"]["values"] == ["1", "", None, value]
    assert rows_by_id[""] == ("../small", ["_id"], [""])


def test_wide_table_values_align_with_header(spark, tmp_path):
    keys = [f"k{n:03d}" for n in range(400)]
    rows = [
        ("wide", "1", dict.fromkeys(keys), 1),
        ("wide", "2", {"k399": "", "_id": "ignored", "k000": 'a,"b"', "k007": None}, 2),
        ("wide", None, None, 3),
        ("wide", "4", {"k002": "c"}, 4),
        ("narrow", "5", {"k002": "d"}, 1),
    ]
    write_csv(spark.createDataFrame(rows, ROW_SCHEMA), str(tmp_path / "out"))
    written = {
        part.parent.name: part.read_text().splitlines()
        for part in tmp_path.rglob("part-*")
    }
    assert written == {
        "dataset=wide": [
            ",".join(f'"{name}"' for name in ["_id", *keys]),
            '"1"' + "," * 400,
            '"2","a,""b"""' + "," * 399 + '""',
            '""' + "," * 400,
            '"4",,,"c"' + "," * 397,
        ],
        "dataset=narrow": ['"_id","k002"', '"5","d"'],
    }


def test_preserves_header_and_row_order_with_constant_partition_column(spark, tmp_path):
    df = spark.range(500).selectExpr(
        "'plots' AS dataset",
        "string(id) AS row_id",
        "map('a', 'b') AS cells",
        "-id AS position",
    )
    write_csv(df, str(tmp_path / "out"))
    (file,) = tmp_path.glob("out/dataset=plots/part-*")
    ids = [row[0] for row in csv.reader(file.read_text().splitlines())]
    assert file.suffix == ".csv" and ids == ["_id", *map(str, reversed(range(500)))]


def test_extension_is_applied_only_to_new_part_files(spark, tmp_path):
    output_dir = tmp_path / "the lake.txt"
    lines_df = spark.range(6).selectExpr(
        "concat('set_', id % 2) AS dataset", "string(id) AS line"
    )
    write_lines(lines_df, str(output_dir), "geojsonl")
    written = {
        (part.parent.name, part.suffix): sorted(part.read_text().split())
        for part in output_dir.rglob("part-*")
    }
    assert written == {
        ("dataset=set_0", ".geojsonl"): ["0", "2", "4"],
        ("dataset=set_1", ".geojsonl"): ["1", "3", "5"],
    }
    (existing_file := output_dir / "dataset=set_0" / "part-one.txt").touch()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_lines(lines_df, str(output_dir))
    assert existing_file.exists()


def test_failed_write_leaves_no_part_files(spark, tmp_path):
    lines_df = spark.range(0, 40, 1, 20).selectExpr(
        "'plots' AS dataset",
        "if(id < 39, string(id), raise_error('broken row')) AS line",
    )
    with pytest.raises(Exception, match="broken row"):
        write_parts(lines_df, str(tmp_path / "out"), "jsonl")
    assert not list(tmp_path.glob("out/dataset=*/*"))


def test_write_files_rejects_unsafe_and_invalid_paths(spark, tmp_path):
    expected_errors = {
        "../out": "unsafe_path",
        "/out": "unsafe_path",
        "./": "unsafe_path",
        "x" * 300 + "/a": "unusable_name",
    }
    files = [
        (path, None, b"\x00\xff")
        for path in ("a b/ชื่อ%20.gz", "a..b", *expected_errors)
    ]
    errors_df = write_files(
        spark.createDataFrame(files, "path string, file_uri string, content binary"),
        str(tmp_path / "the lake"),
    )
    assert dict(errors_df.collect()) == expected_errors
    written = {
        str(path.relative_to(tmp_path)): path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert written == {
        "the lake/a b/ชื่อ%20.gz": b"\x00\xff",
        "the lake/a..b": b"\x00\xff",
    }

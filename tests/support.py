"""Helpers for building small landing zones and inspecting job outputs."""

import json
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldlake.sinks.keyed_table import KeyedTable
from fieldlake.sources.landing import SCHEMAS


def write_landing_tables(folder, **tables):
    """Append rows, given as dicts, to the landing tables in ``folder``, one new file per table."""
    for name, rows in tables.items():
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(list(rows), schema), file)
    return str(folder)


def _group_by_exact_values(rows):
    """Group the float values of each row by the row's non-float values."""
    groups = defaultdict(list)
    for row in map(tuple, rows):
        key = tuple(float if isinstance(value, float) else value for value in row)
        groups[key].append([value for value in row if isinstance(value, float)])
    return groups


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, allowing for floating-point error."""
    actual = _group_by_exact_values(actual)
    expected = _group_by_exact_values(expected)
    extra = actual.keys() - expected.keys()
    missing = expected.keys() - actual.keys()
    assert not (extra or missing), (
        f"{len(extra)} unexpected: {sorted(extra, key=str)[:3]}\n"
        f"{len(missing)} missing: {sorted(missing, key=str)[:3]}"
    )
    for key, float_rows in actual.items():
        assert len(float_rows) == len(expected[key]), key
        for got, want in zip(sorted(float_rows), sorted(expected[key])):
            assert got == want or got == pytest.approx(want, rel=1e-12, abs=1e-8), key


def versions(folder):
    return sorted(marker.parent for marker in Path(folder).glob("*/_COMPLETE"))


def read_latest_rows(folder):
    """Read the rows of the latest version of a Parquet output."""
    return pq.read_table(versions(folder)[-1], partitioning=None).to_pylist()


def read_appended_rows(folder):
    """Read the rows of all versions of a Parquet output."""
    return [row for path in versions(folder) for row in pq.read_table(path).to_pylist()]


def read_json_output(folder, version=-1):
    """Parse one version of a JSON Lines output, grouping the records by parent folder."""
    records_by_dataset = {}
    for file in sorted(versions(folder)[version].rglob("part-*")):
        assert file.suffix in (".jsonl", ".geojsonl")
        lines = file.read_bytes().splitlines()
        records_by_dataset.setdefault(
            file.parent.name.removeprefix("dataset="), []
        ).extend(map(json.loads, lines))
    return records_by_dataset


def write_files(folder, files):
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return folder


def files_below(folder):
    return {
        str(p.relative_to(folder)): p.read_bytes()
        for p in folder.rglob("*")
        if p.is_file()
    }


def inject_write_failure(monkeypatch, folder):
    """Make writes to the keyed table in ``folder`` fail without affecting background jobs."""
    original_write = KeyedTable._write

    def failing_write(table, *args):
        if table._folder == str(folder):
            raise InterruptedError
        return original_write(table, *args)

    monkeypatch.setattr(KeyedTable, "_write", failing_write)

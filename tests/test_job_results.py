"""Compare each job that has an exact result with its SQL or a brute-force reference."""

import json
import re
from pathlib import Path

import duckdb
import pytest

from fieldlake import plans, streaming
from fieldlake.cli import find_jobs
from fieldlake.sources.landing import SCHEMAS
from tests.awkward_rows import JSON_EDGE_CASES
from tests.models import (
    alerts,
    binary_uploads,
    bundles,
    cultural_labels,
    field_mapping,
    map_files,
    pages,
    records,
    upload_landing,
    uploads,
)
from tests.support import assert_same_rows

SQL_FILES = {
    file.stem: file
    for package in (plans, streaming)
    for file in sorted(Path(package.__file__).parent.glob("*.sql"))
}
JOB_MODULES = {
    name: getattr(module, name)
    for name in find_jobs()
    for module in (
        alerts,
        binary_uploads,
        bundles,
        cultural_labels,
        field_mapping,
        map_files,
        pages,
        records,
        upload_landing,
        uploads,
    )
    if hasattr(module, name)
}
# These jobs may generate their own row IDs, so the reference implementations omit row_id.
JOBS_WITH_OWN_IDS = {"alert_history_load", "map_export_load"}


@pytest.fixture(scope="module")
def database(landing):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{landing}/{name}.parquet/*.parquet").create_view(name)
    return connection


@pytest.mark.parametrize("job", JOB_MODULES)
def test_result_matches_reference_implementation(job, outcome_of, tables):
    result = outcome_of(job)
    compared_columns = [
        name
        for name in result.columns
        if name != "row_id" or job not in JOBS_WITH_OWN_IDS
    ]
    assert result.rows
    assert_same_rows(
        ([row[name] for name in compared_columns] for row in result.rows),
        JOB_MODULES[job](tables),
    )


def test_json_edge_cases_are_valid_json():
    """The edge cases must parse, or documents containing them would only test quarantining."""
    assert json.loads(f"{{{JSON_EDGE_CASES}}}")["n"] == 1.5

import os
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fieldlake import cli
from fieldlake.run import Run
from fieldlake.session import get_session
from fieldlake.sources.landing import SCHEMAS
from tests.awkward_rows import make_edge_case_rows
from tests.support import write_landing_tables


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="the folder below TEST_DATA_DIR to test on"
    )


def pytest_configure(config):
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables."
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Block imports from the working directory to simulate executors without this package.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def main(spark, monkeypatch, tmp_path):
    """Return a function that runs the CLI with ``tmp_path/out`` as the destination."""
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    return lambda *args: cli.main([*map(str, args), "--destination", f"{tmp_path}/out"])


@pytest.fixture(scope="session")
def tables(request):
    """Return the sample tables as lists of dicts, with the edge-case rows appended."""
    sample_dir = Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--sample"))
    edge_case_rows = make_edge_case_rows()
    rows_by_table = {}
    for name in SCHEMAS:
        table = pq.read_table(sample_dir / f"{name}.parquet")
        rows_by_table[name] = (
            table.to_pylist()
            + table.from_pylist(edge_case_rows.get(name, []), table.schema).to_pylist()
        )
    return rows_by_table


@pytest.fixture(scope="session")
def landing(spark, tables, tmp_path_factory):
    """Write ``tables`` to a landing zone, splitting each table across two files, out of order."""
    landing_dir = tmp_path_factory.mktemp("landing")
    for offset in (1, 0):
        write_landing_tables(
            landing_dir, **{name: rows[offset::2] for name, rows in tables.items()}
        )
    return str(landing_dir)


@dataclass
class JobResult:
    """The collected result and output location of a job run."""

    run: Run
    columns: list[str]
    rows: list

    def folder(self, area, name):
        return Path(self.run.folder(area, name))


@pytest.fixture(scope="session")
def outcome_of(request, spark, landing, tmp_path_factory):
    """Run each job on ``landing`` once per session, submitting parametrized jobs up front."""
    jobs = cli.find_jobs()
    root = tmp_path_factory.mktemp("runs")
    futures = dict[str, Future]()

    def run_job(name):
        run = Run(spark, name, landing, str(root / name))
        has_destination = "destination" in jobs[name].__annotations__
        result_df = jobs[name](
            spark, landing, *([run.destination] if has_destination else [])
        )
        return JobResult(run, result_df.columns, result_df.collect())

    def submit_job(name):
        if name not in futures:
            futures[name] = pool.submit(run_job, name)
        return futures[name]

    pool = ThreadPoolExecutor(4)
    for item in request.session.items:
        if "outcome_of" in item.fixturenames and "job" in item.fixturenames:
            submit_job(item.callspec.params["job"])
    yield lambda name: submit_job(name).result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session", autouse=True)
def start_jobs_early(request):
    """Start the shared job runs in the background so they overlap with earlier, lighter tests."""
    if any("outcome_of" in item.fixturenames for item in request.session.items):
        request.getfixturevalue("outcome_of")

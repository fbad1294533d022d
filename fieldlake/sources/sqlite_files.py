"""SQLite files, opened inside a task."""

import csv
import io
import sqlite3
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager
from urllib.parse import quote

from fieldlake.task_io import open_file

_ROWS_PER_CHUNK = 10_000


@contextmanager
def open_sqlite(content: bytes) -> Iterator[sqlite3.Connection]:
    with closing(sqlite3.connect(":memory:")) as file:
        # Bytes 18 and 19 may ask for a write-ahead log, which a copy in memory cannot have.
        file.deserialize(content[:18] + b"\x01\x01" + content[20:])
        file.row_factory = sqlite3.Row
        yield file


def open_sqlite_uri(uri: str) -> AbstractContextManager[sqlite3.Connection]:
    """SQLite reads a mounted file where it lies, and one in any other store only from memory."""
    if uri.startswith("file:"):
        return closing(
            sqlite3.connect(f"{quote(uri, safe=':/')}?immutable=1", uri=True)
        )
    with open_file(uri) as file:
        return open_sqlite(file.read())


def table_rows(file: sqlite3.Connection, table: str) -> sqlite3.Cursor:
    """The rows as they are stored, which is by integer primary key where there is one."""
    quoted = table.replace('"', '""')
    return file.execute(f'SELECT * FROM "{quoted}" NOT INDEXED')


def list_table_names(file: sqlite3.Connection) -> list[str]:
    return [
        name
        for (name,) in file.execute(
            "SELECT name FROM sqlite_master WHERE type = 'table'"
        )
    ]


def iter_csv_chunks(rows: sqlite3.Cursor) -> Iterator[bytes]:
    """The header and the rows as CSV, a few at a time."""
    batch = [[column[0] for column in rows.description]]
    while batch:
        csv.writer(text := io.StringIO()).writerows(batch)
        yield text.getvalue().encode()
        batch = rows.fetchmany(_ROWS_PER_CHUNK)

"""Write files from the executors, preserving their exact names and bytes."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.text import is_path_traversal
from fieldlake.operators.row_streams import expand_rows
from fieldlake.storage import Location
from fieldlake.task_io import iter_chunks, open_file, put


def is_unsafe_path(path: str) -> Column:
    """Return true if the path does not resolve to a file inside its base folder."""
    return is_path_traversal(path) | F.col(path).rlike(r"\x00|^[./]*+\z")


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each distinct ``path`` under ``folder``, from ``file_uri`` if set, else ``content``.

    Writes are lazy and happen when the returned DataFrame is evaluated. That DataFrame lists the
    rejected paths with their ``fault``. Task retries are idempotent, since they write the same
    bytes to the same paths.
    """
    root_uri = Location(files.sparkSession, folder).uri()

    def write_file(
        path: str, is_unsafe: bool, uri: str | None, content: bytes | None
    ) -> Iterator[tuple]:
        if is_unsafe:
            yield ("unsafe_path",)
        elif not put(root_uri, path, iter_chunks(open_file(uri)) if uri else [content]):
            yield ("unusable_name",)

    files_with_data = files.select("path", "file_uri", "content").dropna(
        "all", subset=["file_uri", "content"]
    )
    input_columns = ["path", is_unsafe_path("path"), "file_uri", "content"]
    return expand_rows(
        files_with_data,
        write_file,
        input_columns,
        "fault string",
        dropped=["file_uri", "content"],
    )

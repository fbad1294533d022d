"""Write custom-format files to shared storage from Spark tasks.

Each task attempt writes to unique file names and returns those names as rows. Spark commits the
rows of only one attempt, so a file is valid if and only if a committed table lists it. Orphaned
files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterable

from pyspark import TaskContext

from fieldlake.task_io import put


def write_task_file(
    folder_uri: str, file_index: int, suffix: str, chunks: Iterable[bytes]
) -> str:
    """Write a task output file and return its name. Names sort by partition id, then file index."""
    file_name = f"{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex}{suffix}"
    if not put(folder_uri, file_name, chunks):
        raise OSError(f"Cannot create files in {folder_uri}")
    return file_name

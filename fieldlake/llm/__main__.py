"""The command line: ``python -m fieldlake.llm QUERY --source FOLDER --destination FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from fieldlake.llm import queries
from fieldlake.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "fieldlake.llm",
        description="Run one corpus query and write its result as Parquet.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and "folder" in query.__annotations__:
            command = subparsers.add_parser(
                name, help=inspect.getdoc(query).replace("%", "%%")
            )
            command.add_argument(
                "--source", required=True, help="folder with the input tables"
            )
            command.add_argument(
                "--destination", required=True, help="a new folder for the output"
            )
            command.set_defaults(query=query)
    args = parser.parse_args(argv)
    query, destination = args.query, args.destination
    extra_args = (
        [f"{destination}/files"] if "destination" in query.__annotations__ else []
    )
    query(get_session(), args.source, *extra_args).write.parquet(
        f"{destination}/result"
    )


if __name__ == "__main__":
    main()

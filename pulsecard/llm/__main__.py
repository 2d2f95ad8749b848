"""Apply one corpus operator to a folder of tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pulsecard.llm import queries
from pulsecard.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected on the command line."""
    parser = argparse.ArgumentParser(prog="pulsecard.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if inspect.getmodule(query) is queries and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument(
                "--data", required=True, help="folder of the corpus tables"
            )
            subparser.add_argument(
                "--save", required=True, help="new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()

"""Run one corpus query on a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from undersold.catalog import get_module_queries
from undersold.llm import queries
from undersold.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected query."""
    queries_by_name = get_module_queries(queries)
    parser = argparse.ArgumentParser(prog="undersold.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("tables", help="the folder of input tables")
    parser.add_argument("out", help="a new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](get_session(), args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()

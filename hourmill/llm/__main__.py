"""Run one corpus query over a snapshot folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from hourmill.llm import queries
from hourmill.named_queries import discover_queries
from hourmill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(prog="hourmill.llm", description=__doc__)
    parser.add_argument("name", choices=discover_queries(queries))
    parser.add_argument("data_dir", help="a folder of NAME.parquet tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    query = discover_queries(queries)[args.name]
    query(build_session(args.name), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

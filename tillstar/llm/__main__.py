"""CLI for the corpus operators: ``python -m tillstar.llm QUERY TABLES OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tillstar.llm import queries, settings
from tillstar.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a predefined query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tillstar.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument("tables", help="a folder of Parquet tables")
            subparser.add_argument("output", help="a new folder for the result")
            for option in list(inspect.signature(query).parameters)[2:]:
                subparser.add_argument(f"--{option.replace('_', '-')}")
            if query is queries.pseudonymized_documents:
                settings.add_trial_option(subparser)
            subparser.set_defaults(query=query)
    options = vars(parser.parse_args(argv))
    query, tables_dir, output_dir = map(options.pop, ("query", "tables", "output"))
    spark = build_session()
    if "trial" in options:
        settings.require_secret_key(spark, parser, options.pop("trial"))
    query(spark, tables_dir, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()

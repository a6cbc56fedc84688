"""Run one corpus operator with its default settings: ``python -m callweave.llm QUERY TABLES OUTPUT``."""

import argparse
from collections.abc import Sequence

from callweave.llm.queries import QUERIES
from callweave.session import build_session
from callweave.sources import folders, scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Write the query result as Parquet, then clean up its scratch tables."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m callweave.llm",
        epilog="\n".join(
            f"{name}: {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=queries_by_name, metavar="query", help="one of those below"
    )
    parser.add_argument("tables", help="the folder of the corpus tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)

    spark = build_session(f"callweave {args.query}")
    folders.require_absent(spark, args.output)
    with scratch.scope(spark):
        queries_by_name[args.query](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Run a predefined query: ``python -m firmweave QUERY DATA_DIR [OUTPUT_DIR]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from firmweave.plans.catalog import QUERIES
from firmweave.session import build_session
from firmweave.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    query_help = "\n".join(
        f"  {name:30}{q.__doc__.splitlines()[0]}" for name, q in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="firmweave",
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of the queries below"
    )
    parser.add_argument("data_dir", help="folder with the input tables as Parquet")
    parser.add_argument(
        "output_dir",
        nargs="?",
        help="folder for the table `result` and whatever else the query stores; "
        "without it the first rows are shown",
    )
    args = parser.parse_args(argv)

    query = QUERIES[args.query]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    query_kwargs = {"output_dir": args.output_dir} if accepts_output_dir else {}
    result = query(
        build_session(f"firmweave-{args.query}"), args.data_dir, **query_kwargs
    )
    if args.output_dir:
        write_table(result, f"{args.output_dir}/result")
    else:
        result.show()


if __name__ == "__main__":
    main()

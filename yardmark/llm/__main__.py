"""Run with ``python -m yardmark.llm <query> --data <folder> --output <new folder>``, or via spark-submit."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from yardmark.llm.queries import QUERIES
from yardmark.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query and write its full result as Parquet."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="yardmark.llm")
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="folder of the <table>.parquet inputs"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--master", help='as in "local[*]"; by default the one given to spark-submit'
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session(args.master)
    queries_by_name[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Run a ready-made query on a corpus folder and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from newsgauge import scratch
from newsgauge.llm import queries
from newsgauge.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if inspect.getmodule(query) is queries
    }
    parser = argparse.ArgumentParser(prog="newsgauge.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir", help="a folder of corpus tables")
    parser.add_argument("output", help="a new folder to write the result to")
    args = parser.parse_args(argv)

    spark = build_session(f"newsgauge {args.query}")
    try:
        queries_by_name[args.query](spark, args.data_dir).write.parquet(args.output)
    finally:
        scratch.release(spark)


if __name__ == "__main__":
    main()

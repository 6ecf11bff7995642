"""Run a corpus query over a data folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from flowglass.llm.queries import QUERIES
from flowglass.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m flowglass.llm", description=__doc__
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir", help="folder with the Parquet tables")
    parser.add_argument(
        "output", help="folder for the result, which must not exist yet"
    )
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

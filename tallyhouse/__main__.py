"""CLI entry point: `python -m tallyhouse list` and `python -m tallyhouse run NAME DATA_DIR`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tallyhouse.registry import discover_analyses
from tallyhouse.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Data analysis on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the analyses and what they do")
    run = commands.add_parser("run", help="run one analysis")
    run.add_argument("name", help="one of the names that `list` shows")
    run.add_argument("data_dir", help="the folder of input tables")
    run.add_argument(
        "--out-dir", help="where a job keeps its tables, models and progress"
    )
    run.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )
    run.add_argument(
        "--explain", action="store_true", help="print the plan of the result"
    )
    run.add_argument("--master", help="the Spark master, unless spark-submit sets it")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    analyses = discover_analyses()
    if args.command == "list":
        for name, analysis in analyses.items():
            print(f"{name:28}{inspect.getdoc(analysis).splitlines()[0]}")
        return

    if args.name not in analyses:
        parser.error(f"unknown analysis {args.name}; `list` shows the names")
    analysis = analyses[args.name]
    options = {"out_dir": args.out_dir} if args.out_dir else {}
    if options and "out_dir" not in inspect.signature(analysis).parameters:
        parser.error(f"{args.name} keeps no tables; use --save to write its result")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result = analysis(build_session(args.master), args.data_dir, **options)
    if args.explain:
        result.explain("formatted")
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()

"""Command line: run the full analysis, or one analysis over a data folder.

    python -m spreadlens run --tweets PATH --out DIR [--outputs polarity,communities]
    python -m spreadlens run --format CONNECTOR --option database=posts --option collection=may --out DIR
    python -m spreadlens query NAME --data DIR [--show 20] [--save PATH [--overwrite]]
    python -m spreadlens list
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from spreadlens.plans import jobs
from spreadlens.plans.run_all import OUTPUTS, run_all
from spreadlens.session import build_session
from spreadlens.sources import read_tweets, save_table


def _query_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__ and name != "tweets_of")


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spreadlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", help="Spark master (default: from the environment)")
    parser.add_argument("--shuffle-partitions", type=int)
    parser.add_argument("--checkpoint-dir", help="shared folder, used only if the cluster sets none")
    parser.add_argument("--log-level", default="ERROR", help="Spark log level (default ERROR)")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="write the eight tables and five chart files (resumable)")
    run.add_argument("--tweets", help="path of the posts; not needed if --option says where they are")
    run.add_argument("--format", default="parquet", help="format of --tweets (parquet, json, ...)")
    run.add_argument("--option", type=_setting, action="append", default=[], metavar="NAME=VALUE",
                     help="setting for the reader, such as a connector's address or collection; may be repeated")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--outputs", help=f"comma-separated subset of: {', '.join(OUTPUTS)}")

    query = sub.add_parser("query", help="run one analysis over a folder of <table>.parquet files")
    query.add_argument("name", choices=_query_names())
    query.add_argument("--data", required=True)
    query.add_argument("--show", type=int, default=20)
    query.add_argument("--save", help="also save the result as Parquet here (fails if it exists)")
    query.add_argument("--overwrite", action="store_true", help="let --save replace an existing table")

    sub.add_parser("list", help="list the analyses")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_query_names()))
        return 0

    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions,
                          checkpoint_dir=args.checkpoint_dir)
    spark.sparkContext.setLogLevel(args.log_level)
    if args.command == "run":
        outputs = args.outputs.split(",") if args.outputs else None
        tweets = read_tweets(spark, fmt=args.format, **{"path": args.tweets, **dict(args.option)})

        def report(oid: str, rows: int, skipped: bool) -> None:
            print(f"{oid}: {rows} rows{' (already complete)' if skipped else ''}", flush=True)

        run_all(spark, tweets, args.out, outputs, on_output=report)
        return 0

    jobs.reports.handlers = [logging.StreamHandler(sys.stdout)]
    jobs.reports.setLevel(logging.INFO)
    result = getattr(jobs, args.name)(spark, args.data)
    if args.save:
        save_table(result, args.save, mode="overwrite" if args.overwrite else "errorifexists")
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

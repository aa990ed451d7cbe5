"""Run the retention job from the command line.

    python -m churnwise --tables /data/tables --out /shared/retention \\
        --as-of 2016-06-15 --horizon 2016-07-15 --folds 10

Writes every stage table below ``--out`` (a new version per run) and prints
the one-row churn report.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt

from churnwise.config import DEFAULT, RetentionConfig
from churnwise.plans.workspace import run_retention_job
from churnwise.session import build_session


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def config_from(args: argparse.Namespace) -> RetentionConfig:
    return dataclasses.replace(
        DEFAULT,
        as_of=args.as_of,
        horizon_day=args.horizon,
        since_day=args.since,
        long_days=args.long_window and tuple(args.long_window),
        short_days=args.short_window and tuple(args.short_window),
        folds=args.folds,
        sample_pattern=args.sample,
    )


def argument_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="churnwise", description=__doc__.split("\n\n")[0])
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet source tables")
    parser.add_argument("--out", required=True, help="shared folder for the stage tables")
    parser.add_argument("--as-of", type=_day, default=DEFAULT.as_of, help="cut-off day")
    parser.add_argument("--horizon", type=_day, default=None, help="churn horizon day (default: a month after the cut-off)")
    parser.add_argument("--since", type=_day, default=None, help="first day of activity (default: first of the month before)")
    window = {"type": _day, "nargs": 2, "default": None, "metavar": ("FIRST", "LAST")}
    parser.add_argument("--long-window", **window, help="long look-back window (default: the month before the cut-off)")
    parser.add_argument("--short-window", **window, help="short look-back window (default: the week before the cut-off)")
    parser.add_argument("--folds", type=int, default=DEFAULT.folds, help="cross-validation folds")
    parser.add_argument("--sample", default=None, help="optional user id pattern to sample")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = argument_parser().parse_args(argv)
    cfg = config_from(args)
    spark = build_session(args.master)
    run_retention_job(spark, args.tables, args.out, cfg).show(truncate=False)


if __name__ == "__main__":
    main()

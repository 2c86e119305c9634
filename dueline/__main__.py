"""Command-line entry point for quoting an input folder: ``python -m dueline INPUT INTERMEDIATE OUTPUT``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from dueline.functions.dates import parse_today
from dueline.operators.sequencing import SEQUENCING_RULES
from dueline.plans.quote_run import QuoteRules, run_quotes
from dueline.plans.snapshots import SNAPSHOT_FORMATS
from dueline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="dueline", description="Promise a delivery date for every order line."
    )
    parser.add_argument(
        "input", help="folder with the factory tables as CSV, workbooks or Parquet"
    )
    parser.add_argument(
        "intermediate",
        nargs="?",
        help="folder for the stage snapshots; none are kept without it",
    )
    parser.add_argument("output", help="folder for the quotes")
    parser.add_argument(
        "--today", help="the planning day as dd-MM-yyyy (default: the clock's date)"
    )
    parser.add_argument(
        "--mode",
        choices=["direct", "bom"],
        default="direct",
        help="where loads come from",
    )
    parser.add_argument(
        "--sequence",
        choices=SEQUENCING_RULES,
        default="file_order",
        help="the order of every queue",
    )
    parser.add_argument(
        "--own-routes", action="store_true", help="queue an item on its own routes only"
    )
    parser.add_argument(
        "--gaps-as-zero",
        action="store_true",
        help="count a missing load or backlog as zero",
    )
    parser.add_argument(
        "--cold-start", action="store_true", help="start every queue empty"
    )
    parser.add_argument(
        "--check-routes",
        action="store_true",
        help="set aside orders with a route mismatch",
    )
    parser.add_argument("--snapshot-format", choices=SNAPSHOT_FORMATS, default="csv")
    args = parser.parse_args(argv)
    try:
        today = parse_today(args.today)
        rules = QuoteRules(
            bom_active=args.mode == "bom",
            sequence=args.sequence,
            own_routes=args.own_routes,
            gaps_as_zero=args.gaps_as_zero,
            cold_start=args.cold_start,
            check_routes=args.check_routes,
        )
    except ValueError as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("dueline").setLevel(logging.INFO)
    folders = args.input, args.intermediate, args.output
    run_quotes(
        build_session(), *folders, rules, today, snapshot_format=args.snapshot_format
    )


if __name__ == "__main__":
    main()

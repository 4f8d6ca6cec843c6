"""Load, check and query a ride-hail trip warehouse."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from hailhouse import commands
from hailhouse.directory import QUERIES
from hailhouse.models.specs import TRIP_MODELS
from hailhouse.operators.constraints import ConstraintError
from hailhouse.sources.parquet import InputError
from hailhouse.warehouse.store import MissingStep


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hailhouse").setLevel(logging.INFO)
    try:
        args.run(args)
    except (InputError, ConstraintError, MissingStep) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="hailhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[Namespace], None], *options: ArgumentParser
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            run.__name__, parents=options, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    warehouse, trip_file, landing, model, result = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    trip_file.add_argument("trips", help="Parquet file or folder of trips")
    landing.add_argument("landing", help="folder in which Parquet trip files land")
    landing.add_argument(
        "--tagged",
        action="store_true",
        help="the rows carry their delivery's id, dataset and time",
    )
    model.add_argument("--model", required=True, choices=TRIP_MODELS)
    result.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    result.add_argument(
        "--rows", type=int, default=50, help="rows to show (default: %(default)s)"
    )

    command = add(commands.build, warehouse)
    command.add_argument(
        "--trips", required=True, help="Parquet file or folder of trips"
    )
    command.add_argument("--zones", required=True, help="zone list, as CSV or Parquet")

    add(commands.profile, trip_file, result)

    command = add(commands.ingest, warehouse, trip_file)
    command.add_argument(
        "--dataset", help="name in the run log (default: the file's name)"
    )
    command.add_argument(
        "--replace",
        action="store_true",
        help="replace earlier ingests of the same dataset",
    )
    command.add_argument(
        "--older-layout",
        action="store_true",
        help="the file lacks the central district fee",
    )

    command = add(commands.zones, warehouse)
    command.add_argument("zones", help="zone list, as CSV or Parquet")
    command.add_argument(
        "--merge",
        action="store_true",
        help="keep the zones that the CSV file no longer lists",
    )

    command = add(commands.edition, warehouse)
    command.add_argument("zones", help="zone list, as CSV or Parquet")
    command.add_argument(
        "--first-day",
        type=date.fromisoformat,
        help="default: in force from the beginning",
    )

    add(commands.clean, warehouse)
    add(commands.star, warehouse)

    command = add(commands.deliveries, warehouse, landing)
    command.add_argument(
        "--retract",
        action="store_true",
        help="take out the earlier trips of files sent again",
    )

    add(commands.gate, warehouse, landing, result)

    command = add(commands.expire, warehouse)
    command.add_argument(
        "--keep-from",
        required=True,
        type=date.fromisoformat,
        help="first date that stays live",
    )

    for follower in (commands.merge, commands.summarize):
        add(follower, warehouse, landing).add_argument(
            "--monthly", help="monthly trip file to take in first"
        )
    add(commands.quarantine, warehouse, trip_file)

    command = add(commands.stream, warehouse, landing)
    command.add_argument(
        "--job",
        choices=commands.STREAMS,
        default="stage_trips",
        help="default: %(default)s",
    )
    command.add_argument(
        "--files-per-batch", type=int, help="most files to take in one micro-batch"
    )
    command.add_argument(
        "--once",
        action="store_true",
        help="stop after the files that have landed so far",
    )

    for upkeep in (
        commands.dedupe,
        commands.readmit,
        commands.compact,
        commands.status,
        commands.audit,
    ):
        add(upkeep, warehouse)
    add(commands.sql, warehouse, result).add_argument(
        "statement", help="such as: SELECT * FROM analytics.v_peak_hours"
    )
    add(commands.layouts, warehouse, result)

    command = add(commands.train, warehouse, model, trip_file)
    command.add_argument(
        "--cutoff",
        required=True,
        type=date.fromisoformat,
        help="first date held out for evaluation",
    )
    add(commands.score, warehouse, model, trip_file, result)

    command = add(commands.forecast, warehouse, trip_file)
    command.add_argument(
        "--first-day",
        required=True,
        type=date.fromisoformat,
        help="first date of the week",
    )

    command = add(commands.query, result)
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the queries command"
    )
    command.add_argument("--data", required=True, help="folder of input tables")
    add(commands.queries)
    return parser

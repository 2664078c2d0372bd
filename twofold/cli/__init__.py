"""Run the rain and sentiment jobs from the command line."""

import argparse
import logging
import sys
from collections.abc import Sequence

from twofold.cli import rain, sentiment, streams
from twofold.cli.experiments import expand_experiment_args
from twofold.cluster import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. The parsed options expose the selected job's function as ``command``."""
    parser = argparse.ArgumentParser(
        prog="twofold", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for module in (rain, sentiment, streams):
        for command, option_groups in module.COMMANDS.items():
            name = command.__name__.replace("_", "-")
            job_parser = subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            )
            job_parser.add_argument(
                "--output",
                required=True,
                help="folder for everything that the job writes",
            )
            job_parser.set_defaults(command=command)
            for add_options in option_groups:
                add_options(job_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its summary, if any."""
    options = build_parser().parse_args(
        expand_experiment_args(sys.argv[1:] if argv is None else argv)
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("twofold").setLevel(logging.INFO)
    summary_df = options.command(build_session(), options)
    if summary_df is not None:
        summary_df.show(n=1000, truncate=False)

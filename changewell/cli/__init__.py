"""Command-line interface. Run ``python -m changewell --help`` for the list of commands."""

import argparse
import logging
from collections.abc import Sequence

from changewell.cli import flow, inspection, maintenance, monitors
from changewell.cli.arguments import key_and_value
from changewell.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="changewell",
        description="Ingest and analyse wiki change events. @FILE reads further arguments, one per line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--conf",
        type=key_and_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (flow, inspection, maintenance, monitors):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("changewell").setLevel(logging.INFO)
    args.run(build_session(f"changewell {args.command}", dict(args.conf)), args)

"""Command-line interface: ``python -m flowsentry {run,query,list,stream}``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from flowsentry.cli import queries, stages, streams


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="flowsentry",
        description="Prepare network flows, and train and evaluate intrusion classifiers.",
    )
    parser.add_argument("--master", help="Spark master; default: that of spark-submit")
    subparsers = parser.add_subparsers(required=True)
    for module in (stages, queries, streams):
        module.add_commands(subparsers.add_parser)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flowsentry").setLevel(logging.INFO)
    options.carry_out(options)

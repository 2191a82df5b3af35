"""Command-line interface. Loads, tests and checks exit with status 1 on any failure."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from faregauge.cli.arguments import build_parser
from faregauge.cli.commands import SUCCESS
from faregauge.session import create_cluster_session, create_local_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or a new one, and return its exit status."""
    args = build_parser(__doc__).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("faregauge").setLevel(logging.INFO)
    args.spark = spark or (
        create_local_session(args.local) if args.local else create_cluster_session()
    )
    return args.command(args) or SUCCESS

"""Command-line interface. Failed steps raise, so the process exits with a non-zero status."""

import logging
from collections.abc import Sequence

from skyledger.cli.arguments import make_parser
from skyledger.session import get_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = make_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    spark = get_session(options.master, dict(options.conf))
    return options.command(spark, options) or 0

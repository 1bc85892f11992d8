"""Command-line interface."""

import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tidemark.cli.arguments import build_parser
from tidemark.session import build_session

USAGE_ERROR = 2


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    try:
        return arguments.command(spark or build_session(), arguments) or 0
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return USAGE_ERROR

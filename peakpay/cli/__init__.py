"""The ``peakpay`` CLI. Exit codes: 0 for success, 1 for failure, 2 for a usage error and 3 for invalid input."""

import sys
from collections.abc import Sequence

from pyspark.errors import PySparkException

from peakpay.cli.arguments import build_parser
from peakpay.schemas import SchemaError
from peakpay.session import build_session
from peakpay.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    spark_conf = dict(args.pop("conf"))
    spark = build_session(f"peakpay {command.__name__}", spark_conf)
    try:
        with scratch_scope(spark):
            return command(spark, **args) or 0
    except (FileExistsError, FileNotFoundError, SchemaError, PySparkException) as error:
        print(f"peakpay: {error}", file=sys.stderr)
        return 1

"""CLI argument definitions. Each argument is passed to its command as a keyword argument of the same name."""

from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable

from pyspark.sql.types import StructType

from peakpay.cli import commands
from peakpay.queries import get_query_registry
from peakpay.schemas import EMPLOYEE_SALARY, FIELD_TYPES, SchemaError, declare
from peakpay.sources.parquet import PLAIN, SNAPPY, Encoding

_TEXT_FILES_HELP = "text file, folder or pattern"
_SALARY_TABLE_HELP = "Parquet table of salary records"
_DELIVERIES_HELP = "Parquet table of delivered records"
_JOB_FOLDER_HELP = "folder for the job's tables and checkpoints; use it again to resume"


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="peakpay",
        description="Load salary records and report on them with Apache Spark.",
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, **path_args: str) -> ArgumentParser:
        summary = _get_docstring_summary(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return _add_path_arguments(subparser, **path_args)

    for add_group in (
        _add_reports,
        _add_loads,
        _add_maintenance,
        _add_streams,
        _add_query,
    ):
        add_group(add)
    return parser


def _add_reports(add: Callable[..., ArgumentParser]) -> None:
    report = add(
        commands.report,
        source=_SALARY_TABLE_HELP,
        intermediate="new folder for the per-employee table",
        output="new folder for the text report",
    )
    report.add_argument(
        "--resume",
        action="store_true",
        help="finish an interrupted run in the same folders",
    )
    text_report = add(
        commands.text_report, source=_TEXT_FILES_HELP, folder="new folder"
    )
    export = add(commands.export, source="Parquet table", target="new folder")
    export.add_argument(
        "--columns", nargs="+", help="the columns to write, in order (default: all)"
    )
    for parser in (report, text_report, export):
        parser.add_argument(
            "--separator", default="\t", help="text between values (default: a tab)"
        )


def _add_loads(add: Callable[..., ArgumentParser]) -> None:
    load = _add_schema_argument(
        add(commands.load, source=_TEXT_FILES_HELP, target="new folder")
    )
    load.add_argument(
        "--encoding",
        type=lambda name: PLAIN if name == "plain" else Encoding(name),
        default=SNAPPY,
        help="a Parquet codec (default: snappy), or 'plain' for neither compression nor dictionaries",
    )
    error_mode = load.add_mutually_exclusive_group()
    error_mode.add_argument(
        "--skip-bad-files",
        action="store_true",
        help="leave out each file with a bad line",
    )
    error_mode.add_argument(
        "--quarantine",
        metavar="FOLDER",
        help="leave out only bad lines, and store them here",
    )
    load_new = _add_schema_argument(
        add(commands.load_new, source=_TEXT_FILES_HELP, target="folder of the table")
    )
    load_new.add_argument(
        "--batches",
        type=int,
        default=1,
        help="save progress this many times (default: once)",
    )
    _add_schema_argument(add(commands.check, source=_TEXT_FILES_HELP))


def _add_maintenance(add: Callable[..., ArgumentParser]) -> None:
    compact = add(
        commands.compact,
        source=_SALARY_TABLE_HELP,
        target="folder of the compacted table",
    )
    compact.add_argument(
        "--year", type=int, help="replace only this year of an existing table"
    )
    for command in (commands.merge, commands.apply):
        update = add(
            command, deliveries=_DELIVERIES_HELP, folder="folder of the stored table"
        )
        update.add_argument(
            "--start-from",
            metavar="HISTORY",
            help="first create the table from this salary table",
        )
    add(
        commands.preview,
        deliveries=_DELIVERIES_HELP,
        folder="folder of the stored table",
    )
    withdraw = add(commands.withdraw, folder="folder of the stored table")
    withdraw.add_argument(
        "delivery_ids", type=int, nargs="+", help="the deliveries to undo"
    )


def _add_streams(add: Callable[..., ArgumentParser]) -> None:
    stream_load = _add_schema_argument(
        add(
            commands.stream_load,
            source="folder that text files arrive in",
            folder=_JOB_FOLDER_HELP,
        )
    )
    stream = add(commands.stream)
    watch = add(commands.watch)
    stream.add_argument("job", choices=commands.DELIVERY_STREAMS)
    watch.add_argument("job", choices=commands.HISTORY_STREAMS)
    _add_path_arguments(stream, deliveries=_DELIVERIES_HELP, folder=_JOB_FOLDER_HELP)
    _add_path_arguments(
        watch,
        source=_SALARY_TABLE_HELP,
        deliveries=_DELIVERIES_HELP,
        folder=_JOB_FOLDER_HELP,
    )
    for parser in (stream_load, stream, watch):
        parser.add_argument(
            "--interval",
            help="keep running, as in '1 minute' (default: stop when caught up)",
        )


def _add_query(add: Callable[..., ArgumentParser]) -> None:
    query = add(commands.query)
    jobs = get_query_registry()
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "jobs:\n" + "\n".join(
        f"  {name}\n      {_get_docstring_summary(job)}" for name, job in jobs.items()
    )
    query.add_argument(
        "name", choices=jobs, metavar="name", help="one of the jobs below"
    )
    query.add_argument(
        "data_dir", help="folder that holds the tables as <name>.parquet"
    )
    query.add_argument(
        "--output",
        metavar="FOLDER",
        help="store the whole result as a new Parquet table",
    )


def _add_path_arguments(parser: ArgumentParser, **path_args: str) -> ArgumentParser:
    for name, help_text in path_args.items():
        parser.add_argument(name, help=help_text)
    return parser


def _add_schema_argument(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--schema",
        type=_schema,
        default=EMPLOYEE_SALARY,
        help=f"the fields in line order, as in 'id:long,note:string?' where '?' allows an empty one; "
        f"types are {', '.join(FIELD_TYPES)} (default: salary records)",
    )
    return parser


def _schema(text: str) -> StructType:
    columns = (column.strip().partition(":") for column in text.split(","))
    try:
        return declare(
            (name, dtype.removesuffix("?"), not dtype.endswith("?"))
            for name, _, dtype in columns
        )
    except SchemaError as error:
        raise ArgumentTypeError(str(error)) from error


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"Expected KEY=VALUE, not {text}")
    return key, value


def _get_docstring_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0]

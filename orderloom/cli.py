"""Marketplace analytics on Apache Spark: refresh all outputs, or run one query."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderloom import catalog
from orderloom.plans import refresh
from orderloom.session import build_session, configure_shuffle_partitions
from orderloom.sources.csv_files import WRITE_OPTIONS
from orderloom.sources.files import MissingInputError
from orderloom.sources.outputs import Outputs
from orderloom.sources.raw import RawTables
from orderloom.warehouse.facts import GrainError
from orderloom.warehouse.views import run_sql


class UsageError(Exception):
    """Raised for an unknown query, an unknown option or an invalid option value."""


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text}")
    return name, value


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    """Show the first rows, or write the full result to a path that must not already exist."""
    if args.save is None:
        df.show(args.rows, truncate=60)
    elif args.save.endswith(".csv"):
        df.write.options(**WRITE_OPTIONS).csv(args.save)
    else:
        df.write.parquet(args.save)


def _open_raw_tables(
    data_dir: str, file_names: Sequence[tuple[str, str]] = ()
) -> RawTables:
    raw = RawTables(build_session(), data_dir, dict(file_names))
    sizes = raw.sizes()
    raw.validate(sizes)
    configure_shuffle_partitions(raw.spark, max(sizes.values(), default=0))
    return raw


def _cmd_refresh(args: argparse.Namespace) -> None:
    raw = _open_raw_tables(args.input, args.file_name)
    refresh.refresh(raw, Outputs(raw.spark, args.output), args.stage, args.resume)
    _cmd_status(args)


def _cmd_status(args: argparse.Namespace) -> None:
    refresh.status(Outputs(build_session(), args.output)).show(truncate=False)


def _cmd_list(_: argparse.Namespace) -> None:
    for name in catalog.QUERIES:
        options = ", ".join(catalog.options(name))
        print(
            f"{name}: {catalog.get_description(name)}"
            + (f" [{options}]" if options else "")
        )


def _parse_query_options(
    name: str, raw_options: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Convert each option to the type of its default. Tuple values are comma-separated."""
    if name not in catalog.QUERIES:
        raise UsageError(f"there is no query {name}; the list command shows them all")
    defaults, parsed = catalog.options(name), {}
    for option, text in raw_options:
        if option not in defaults:
            raise UsageError(f"{name} has no option {option}")
        option_type = str if defaults[option] is None else type(defaults[option])
        try:
            parsed[option] = option_type(
                text.split(",") if option_type is tuple else text
            )
        except ValueError as error:
            raise UsageError(f"option {option}: {error}") from error
    return parsed


def _cmd_query(args: argparse.Namespace) -> None:
    options = _parse_query_options(args.name, args.set)
    raw = _open_raw_tables(args.input)
    _output_result(catalog.QUERIES[args.name](raw.spark, raw.folder, **options), args)


def _cmd_sql(args: argparse.Namespace) -> None:
    _output_result(run_sql(Outputs(build_session(), args.output), args.statement), args)


def _build_parser() -> argparse.ArgumentParser:
    input_parser, output_parser, result_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    input_parser.add_argument("--input", required=True, help="folder of raw exports")
    output_parser.add_argument(
        "--output", required=True, help="folder of the refresh's outputs"
    )
    result_parser.add_argument(
        "--rows", type=int, default=10, help="rows to show (default: 10)"
    )
    result_parser.add_argument(
        "--save", metavar="PATH", help="save all rows, as CSV if PATH ends in .csv"
    )
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}

    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name, handler, help_text, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command(
        "refresh",
        _cmd_refresh,
        "run the stages from exports to dashboard",
        input_parser,
        output_parser,
    )
    refresh_parser.add_argument(
        "--stage",
        type=int,
        nargs="+",
        choices=[stage.number for stage in refresh.STAGES],
        help="run only these stages",
    )
    refresh_parser.add_argument(
        "--resume", action="store_true", help="skip stages that are up to date"
    )
    refresh_parser.add_argument(
        "--file-name",
        metavar="TABLE=NAME",
        help="a table's name in the input folder",
        **key_value_kwargs,
    )
    add_command(
        "status", _cmd_status, "show which stages are up to date", output_parser
    )
    add_command("list", _cmd_list, "list the named queries and their options")
    query_parser = add_command(
        "query",
        _cmd_query,
        "run a named query on the raw exports",
        input_parser,
        result_parser,
    )
    query_parser.add_argument("name")
    query_parser.add_argument(
        "--set",
        metavar="OPTION=VALUE",
        help="an option of the query",
        **key_value_kwargs,
    )
    sql_parser = add_command(
        "sql", _cmd_sql, "run SQL on the published tables", output_parser, result_parser
    )
    sql_parser.add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        args.run(args)
    except (UsageError, MissingInputError, GrainError) as error:
        raise SystemExit(f"orderloom: {error}") from error

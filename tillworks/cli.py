"""Command-line interface to generate, clean and publish a dataset, show its dashboard, or run a retail query."""

import argparse
import dataclasses
import importlib
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.dashboard.filters import Filters
from tillworks.dashboard.loading import DATE_FORMATS
from tillworks.dashboard.page import load_page
from tillworks.dashboard.view import PANELS, sort_for_display
from tillworks.functions.draws import DEFAULT_SEED
from tillworks.plans.clean import clean_dataset, publish_dataset
from tillworks.plans.generate import DatasetSize, generate_dataset
from tillworks.session import build_session
from tillworks.sources.csv_tables import CsvFormat, write_tables
from tillworks.sources.published import INPUT_PATHS, MULTILINE_INPUTS
from tillworks.sources.scratch import checkpoint

QUERY_PACKAGES = (
    "campaigns",
    "catalog",
    "cleaning",
    "dashboard",
    "exports",
    "insights",
    "inventory",
    "loads",
    "models",
    "plans",
    "synthetic",
)
MAX_DISPLAY_ROWS = 1000

_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}
_OUTPUT_DIR_PARAMS = ("out_dir", "run_dir")

Results = Mapping[str, DataFrame]


def _get_optional_parameters(target: Callable) -> list[inspect.Parameter]:
    """Return the parameters of a function or dataclass that have default values."""
    return [
        param
        for param in inspect.signature(target).parameters.values()
        if param.default is not param.empty
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add a CLI option for each optional parameter, expanding dataclass parameters into their fields."""
    for param in _get_optional_parameters(target):
        flag = "--" + param.name.replace("_", "-")
        param_type = (typing.get_args(param.annotation) or [param.annotation])[0]
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=param.default
            )
        else:
            parser.add_argument(
                flag,
                type=_PARSERS[param_type],
                default=param.default,
                help="default: %(default)s",
            )


def _get_option_values(args: argparse.Namespace, target: Callable) -> dict:
    """Build keyword arguments for ``target`` from the options registered by ``_add_options``."""
    return {
        param.name: (
            param.annotation(**_get_option_values(args, param.annotation))
            if dataclasses.is_dataclass(param.annotation)
            else getattr(args, param.name)
        )
        for param in _get_optional_parameters(target)
    }


def _generate(spark: SparkSession, args: argparse.Namespace) -> Results:
    return {
        "written": generate_dataset(
            spark,
            args.data_dir,
            args.seed,
            DatasetSize(**_get_option_values(args, DatasetSize)),
        )
    }


def _clean(spark: SparkSession, args: argparse.Namespace) -> Results:
    return {
        "rows": clean_dataset(
            spark, args.data_dir, **_get_option_values(args, clean_dataset)
        )
    }


def _publish(spark: SparkSession, args: argparse.Namespace) -> Results:
    print(
        *publish_dataset(
            spark,
            args.data_dir,
            args.root,
            CsvFormat(**_get_option_values(args, CsvFormat)),
        ),
        sep="\n",
    )
    return {}


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> Results:
    load_options = {
        "date_formats": [*DATE_FORMATS, *args.date_format],
        "multiline": args.multiline,
    }
    page = load_page(
        spark, args.root, Filters(**_get_option_values(args, Filters)), **load_options
    )
    panels = checkpoint(page.pop("panels"))
    return {
        name: sort_for_display(panels.filter(panels.panel == name)).drop("panel")
        for name in PANELS
    } | page


def _query(spark: SparkSession, args: argparse.Namespace) -> Results:
    options = _get_option_values(args, args.query)
    options |= {
        name: options[name] or args.save_to
        for name in _OUTPUT_DIR_PARAMS
        if name in options
    }
    return {"result": args.query(spark, args.data_dir, **options)}


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each retail package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (
            importlib.import_module(f"tillworks.{package}.queries")
            for package in QUERY_PACKAGES
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    parser.set_defaults(save_to=None, shown_rows=MAX_DISPLAY_ROWS)
    commands = parser.add_subparsers(required=True)
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save-to",
        metavar="FOLDER",
        help="write all rows as CSV, and any stored tables, to FOLDER",
    )
    output_parser.add_argument(
        "--shown-rows",
        type=int,
        default=MAX_DISPLAY_ROWS,
        help="rows to print of each table",
    )

    def add_command(
        subparsers, name: str, handler: Callable, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    generate = add_command(
        commands, "generate", _generate, "write a deliberately dirty data set as CSV"
    )
    generate.add_argument("data_dir", help="folder to write the raw tables to")
    generate.add_argument("--seed", type=int, default=DEFAULT_SEED)
    _add_options(generate, DatasetSize)

    clean = add_command(
        commands,
        "clean",
        _clean,
        "write clean tables and an issue log to DATA_DIR/clean",
    )
    clean.add_argument("data_dir", help="folder of raw CSV tables")
    _add_options(clean, clean_dataset)

    publish = add_command(
        commands,
        "publish",
        _publish,
        "write the dashboard's inputs from a cleaned folder",
    )
    publish.add_argument("data_dir", help="folder that has been cleaned")
    publish.add_argument(
        "root", help="folder under which the dashboard looks for its inputs"
    )
    _add_options(publish, CsvFormat)

    dashboard = add_command(
        commands,
        "dashboard",
        _dashboard,
        "compute the whole page for one selection",
        output_parser,
    )
    dashboard.add_argument("root", help="folder under which the dashboard's inputs are")
    _add_options(dashboard, Filters)
    dashboard.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="a further format, such as dd/MM/yyyy",
    )
    dashboard.add_argument(
        "--multiline",
        nargs="*",
        choices=INPUT_PATHS,
        default=MULTILINE_INPUTS,
        help="inputs whose values span lines",
    )

    queries = commands.add_parser("query", help="run one query on a folder of tables")
    query_commands = queries.add_subparsers(required=True, metavar="name")
    for name, function in sorted(all_queries().items()):
        query = add_command(
            query_commands,
            name,
            _query,
            inspect.getdoc(function).splitlines()[0],
            output_parser,
        )
        query.set_defaults(query=function)
        query.add_argument("data_dir", help="folder of tables")
        _add_options(query, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and print or save its result tables."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    try:
        results = args.run(spark, args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"tillworks: {error}") from error
    if args.save_to:
        print(*write_tables(spark, results, args.save_to).values(), sep="\n")
        return
    for name, result in results.items():
        print(name)
        result.show(args.shown_rows, truncate=False)

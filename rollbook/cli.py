"""Command-line interface. See ``python -m rollbook --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from rollbook.analysis.residence import write_event_homes
from rollbook.analysis.shapes import area_outlines_in_degrees
from rollbook.network.municipal import municipal_networks
from rollbook.network.publishing import publish_network, verify_network
from rollbook.plans import jobs, updates
from rollbook.plans.panel import run_panel, write_node_files
from rollbook.plans.releases import publish_release
from rollbook.plans.study import Edition
from rollbook.quality.deliveries import require_deliveries
from rollbook.queries import available_queries
from rollbook.session import build_session
from rollbook.sources import ingest
from rollbook.sources.catalog import Catalog
from rollbook.sources.files import exists
from rollbook.stages.education import CodingPeriod
from rollbook.years import Years, year_range


def parse_years(text: str) -> list[int]:
    """Parse a string such as ``2015`` or ``2009-2012,2020`` into sorted, distinct years."""
    spans = [part.split("-") for part in text.split(",")]
    return sorted(
        {year for span in spans for year in year_range(int(span[0]), int(span[-1]))}
    )


def read_catalog(path: str) -> Catalog:
    return Catalog.from_settings(json.loads(Path(path).read_text()))


def read_eras(path: str) -> list[CodingPeriod]:
    return [CodingPeriod(**config) for config in json.loads(Path(path).read_text())]


def read_editions(path: str) -> dict[int, Edition]:
    return {
        int(year): Edition(**config)
        for year, config in json.loads(Path(path).read_text()).items()
    }


def check_deliveries(
    spark: SparkSession, data_dir: str, start_year: int, end_year: int
) -> None:
    """Validate that each year has its required deliveries, and fail listing all missing ones."""
    require_deliveries(spark, data_dir, year_range(start_year, end_year))


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str,
    years: Years | None = None,
    network_dir: str | None = None,
    panel_dir: str | None = None,
) -> None:
    """Run a named query (see `list`) and write the result to a new Parquet directory."""
    query = available_queries()[name]
    options = {"years": years, "network_dir": network_dir, "panel_dir": panel_dir}
    query_kwargs = {option: value for option, value in options.items() if value}
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(f"{name} takes no {', '.join(sorted(unsupported))}")
    if exists(spark, path := f"{output_dir}/{name}"):
        raise FileExistsError(f"{path} exists already")
    query(spark, data_dir, **query_kwargs).write.parquet(path)


COMMANDS: dict[str, Callable] = {
    "check": check_deliveries,
    "run": run_panel,
    "release": publish_release,
    "mapping": jobs.run_mapping,
    "base": jobs.run_base,
    "residents": jobs.run_residents,
    "income": jobs.run_income,
    "education": jobs.run_education,
    "locations": jobs.run_locations,
    "homes": jobs.run_homes,
    "neighbourhoods": jobs.run_neighbourhoods,
    "municipalities": jobs.run_municipalities,
    "codebook": jobs.run_codebook,
    "combine": jobs.run_combine,
    "keep-buckets": jobs.keep_buckets,
    "node-files": write_node_files,
    "network": publish_network,
    "verify-network": verify_network,
    "municipal-networks": municipal_networks,
    "outlines": area_outlines_in_degrees,
    "event-homes": write_event_homes,
    "load-yearly": ingest.load_yearly,
    "load-incomes": ingest.load_incomes,
    "load-shapes": ingest.load_shapes,
    "load-region-sheets": ingest.load_region_sheets,
    "load-code-list": ingest.load_code_list,
    "load-cumulative": ingest.load_cumulative,
    "update-mapping": updates.update_mapping,
    "update-earner-incomes": updates.update_earner_incomes,
    "update-address-history": updates.update_address_history,
    "restate-base": updates.restate_base,
    "follow": updates.follow_landing,
    "query": run_query,
}

# Maps each command parameter to the type converter and help text of its CLI option.
OPTIONS = {
    "data_dir": (str, "folder of the register tables"),
    "work_dir": (
        str,
        "working folder, for outputs and the stored outputs of earlier stages",
    ),
    "input_dir": (str, "working folder that holds the mapping"),
    "output_dir": (str, "folder for the output"),
    "network_dir": (str, "folder of a stored network, whose ids and ties are used"),
    "panel_dir": (str, "working folder of a run, whose ids and node tables are used"),
    "single_files": (bool, "also write each year as one file in yearly_node_files"),
    "buckets": (int, "into how many buckets to divide the person tables"),
    "start_year": (int, "first year of the range that the ids cover"),
    "end_year": (int, "last year of the range that the ids cover"),
    "year": (int, "the year to process"),
    "years": (parse_years, "the years to process, such as 2009-2012,2020"),
    "years_per_pass": (int, "how many years to build and publish at a time"),
    "redo": (parse_years, "published years to build again"),
    "allow_absent": (bool, "go on even if a year lacks a delivery"),
    "editions": (
        read_editions,
        "JSON file with the year and path of each year's address edition",
    ),
    "recorded_by": (
        date.fromisoformat,
        "ignore spells and deaths recorded after this day",
    ),
    "delivery_dir": (str, "folder in which the deliveries are found by name"),
    "eras": (
        read_eras,
        "JSON file with the first_year, column and by_course of each era",
    ),
    "register": (str, "name of the register table"),
    "list_name": (str, "name of the code list"),
    "catalog": (read_catalog, "JSON file that says where the deliveries are"),
    "edition": (date.fromisoformat, "the day of the delivery, as YYYY-MM-DD"),
    "store_dir": (str, "folder of the stored tables that are updated"),
    "landing_dir": (
        str,
        "folder with a subfolder per register in which Parquet files arrive",
    ),
    "stream": (str, "name of the stream"),
    "every": (str, 'keep running and look for files this often, such as "10 minutes"'),
    "borders_of": (int, "the year whose municipal borders to use"),
    "events": (str, "Parquet table with a label and a day per event"),
    "day_column": (str, "column of the events that holds dates or yyyyMMdd texts"),
    "name": (str, "name of the query"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollbook")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="Show the queries.")
    for command, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            command, help=_docstring_summary(job), description=inspect.getdoc(job)
        )
        parameters = inspect.signature(job).parameters
        for name, parameter in parameters.items():
            # Without an explicit directory, the output would be lost when the command exits.
            is_required_output = name == "output_dir" and "input_dir" not in parameters
            if name in OPTIONS:
                arg_type, help_text = OPTIONS[name]
                subparser.add_argument(
                    "--" + name.replace("_", "-"),
                    **(
                        {"action": "store_true"}
                        if arg_type is bool
                        else {"type": arg_type}
                    ),
                    help=help_text,
                    required=parameter.default is parameter.empty or is_required_output,
                    default=argparse.SUPPRESS,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    if command == "list":
        for name, query in available_queries().items():
            print(f"{name:34} {_docstring_summary(query)}")
    elif command == "query" and arguments["name"] not in available_queries():
        parser.error(f"there is no query {arguments['name']}; see `rollbook list`")
    else:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("rollbook").setLevel(logging.INFO)
        COMMANDS[command](build_session(), **arguments)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")

"""The command line: load a warehouse, run a query or SQL on it, or export it to a database."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from newsloom.jobs.daily import DAILY, run_daily
from newsloom.jobs.export import export_dimensions, export_facts, load_database
from newsloom.jobs.loading import release_quarantined
from newsloom.jobs.setup import copy_missing_tables
from newsloom.learning.tagger import Tagger
from newsloom.operators.constraints import LengthPolicy
from newsloom.operators.english_names import with_recognised_names
from newsloom.operators.facts import LoadSettings
from newsloom.plans.catalog import all_queries
from newsloom.session import get_spark_session
from newsloom.sources.database import Database, WithLocalDimensions
from newsloom.sources.defaults import Defaults
from newsloom.sources.landing import Landing
from newsloom.sources.table import read_published
from newsloom.sources.warehouse import Tables, Warehouse, open_tables
from newsloom.streaming.intake import PageLoader

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, exiting with a non-zero status on failure."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("newsloom").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.command(args)


def _load(args: Arguments) -> None:
    """Load a landing folder into a warehouse, which is created if it does not exist."""
    spark = get_spark_session(web_ui=args.web_ui)
    landing = Landing(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    if not landing.location.exists():
        raise SystemExit(f"there is no landing folder {args.landing}")
    settings = _build_load_settings(spark, args)
    if args.database:
        database = _open_database(spark, args.database, args)
        load_database(landing.read(), database, settings, warehouse.quarantine)
        return
    copy_missing_tables(Defaults(spark, args.settings), warehouse)
    if args.new_files_only:
        PageLoader(landing, warehouse, settings).catch_up(landing.read_stream())
    else:
        run_daily(landing, warehouse, settings, args.run_id)


def _release(args: Arguments) -> None:
    """Load the quarantined items whose topic and source are known by now."""
    spark = get_spark_session(web_ui=args.web_ui)
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.exists():
        raise SystemExit(f"there is no warehouse in {args.warehouse}")
    release_quarantined(warehouse, _build_load_settings(spark, args))


def _list(_args: Arguments) -> None:
    """List the ready-to-run queries."""
    for name, query in all_queries().items():
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")


def _run(args: Arguments) -> None:
    """Run a query on a folder of Parquet tables, a warehouse, or a database's JDBC URL."""
    query = all_queries().get(args.query)
    if query is None:
        raise SystemExit(f"there is no query {args.query}; see 'newsloom list'")
    options = _parse_query_options(query, args.options)
    spark = get_spark_session(web_ui=args.web_ui)
    _save_or_show(query(spark, _resolve_data_source(spark, args), **options), args)


def _sql(args: Arguments) -> None:
    """Run a Spark SQL statement on the five tables of the star schema."""
    spark = get_spark_session(web_ui=args.web_ui)
    open_tables(spark, _resolve_data_source(spark, args)).create_views()
    _save_or_show(spark.sql(args.statement), args)


def _show(args: Arguments) -> None:
    """Print a table that a query has published, such as a model's quality report."""
    _save_or_show(
        read_published(get_spark_session(web_ui=args.web_ui), args.table), args
    )


def _export(args: Arguments) -> None:
    """Append to a SQL database the dimension and fact rows that it lacks."""
    spark = get_spark_session(web_ui=args.web_ui)
    database = _open_database(spark, args.url, args)
    if args.create_tables:
        database.create_tables()
    source = open_tables(spark, args.data_dir)
    print(
        json.dumps(
            {**export_dimensions(source, database), **export_facts(source, database)}
        )
    )


def _open_database(spark: SparkSession, url: str, args: Arguments) -> Database:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return Database(spark, url, properties, args.connections, args.length_factor)


def _resolve_data_source(spark: SparkSession, args: Arguments) -> str | Tables:
    if args.data_dir.startswith("jdbc:") and not args.months:
        return WithLocalDimensions(_open_database(spark, args.data_dir, args))
    if not args.months:
        return args.data_dir
    if (
        args.data_dir.startswith("jdbc:")
        or not Warehouse(spark, args.data_dir).exists()
    ):
        raise SystemExit(
            f"there is no warehouse in {args.data_dir} to take months from"
        )
    return Warehouse(spark, args.data_dir, args.months.split(","))


def _build_load_settings(spark: SparkSession, args: Arguments) -> LoadSettings:
    """Build load settings. Entity recognition prefers a tagger, then a gazetteer, then rules."""
    defaults = Defaults(spark, args.settings)
    settings = LoadSettings.read(defaults, LengthPolicy(args.overlong))
    if args.tagger:
        return replace(settings, find_names=Tagger.load(spark, args.tagger).with_names)
    if defaults.read("gazetteer").isEmpty():
        return replace(settings, find_names=with_recognised_names)
    return settings


def _parse_query_options(query: Callable, options: Sequence[str]) -> dict[str, object]:
    """Parse 'name=value' options into kwargs, cast to the type of each parameter's default."""
    optional_params = list(inspect.signature(query).parameters.values())[2:]
    types = {
        p.name: str if p.default is None else type(p.default) for p in optional_params
    }
    kwargs = {}
    for option in options:
        name, _, raw_value = option.partition("=")
        if name not in types:
            raise SystemExit(
                f"{query.__name__} has no option {name}; it has {sorted(types)}"
            )
        kwargs[name] = types[name](raw_value)
    return kwargs


def _save_or_show(result: DataFrame, args: Arguments) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="newsloom", description=__doc__)
    parser.add_argument(
        "--web-ui", action="store_true", help="turn on Spark's web interface"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    load_options = argparse.ArgumentParser(add_help=False)
    load_options.add_argument(
        "--settings", help="folder of tables that replace the built-in ones"
    )
    load_options.add_argument("--tagger", help="folder of a trained name tagger")
    load_options.add_argument(
        "--overlong", choices=[p.value for p in LengthPolicy], default="cut"
    )

    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--save", help="new folder for the whole result, as Parquet"
    )
    output_options.add_argument(
        "--show", type=int, default=20, help="rows to print unless it is saved"
    )

    jdbc_options = argparse.ArgumentParser(add_help=False)
    jdbc_options.add_argument(
        "--properties", type=Path, help="JSON file of JDBC properties"
    )
    jdbc_options.add_argument(
        "--connections", type=int, default=4, help="connections per table"
    )
    jdbc_options.add_argument(
        "--length-factor", type=int, default=1, help="storage units per character"
    )

    month_options = argparse.ArgumentParser(add_help=False)
    month_options.add_argument(
        "--months", help="read only these months of a warehouse: 2024-03,2024-04"
    )

    load_parser = add_command("load", _load, load_options, jdbc_options)
    load_parser.add_argument("landing")
    load_parser.add_argument("warehouse")
    load_mode = load_parser.add_mutually_exclusive_group()
    load_mode.add_argument(
        "--run-id", default=DAILY, help="name under which a stopped run resumes"
    )
    load_mode.add_argument(
        "--new-files-only", action="store_true", help="keep a bookmark of files"
    )
    load_mode.add_argument(
        "--database", help="JDBC URL to load into; the warehouse gets rejects"
    )

    add_command("release", _release, load_options).add_argument("warehouse")
    add_command("list", _list)

    run_parser = add_command("run", _run, output_options, jdbc_options, month_options)
    run_parser.add_argument("query")
    run_parser.add_argument("data_dir")
    run_parser.add_argument("options", nargs="*", metavar="name=value")

    sql_parser = add_command("sql", _sql, output_options, jdbc_options, month_options)
    sql_parser.add_argument("data_dir")
    sql_parser.add_argument("statement")

    add_command("show", _show, output_options).add_argument("table")

    export_parser = add_command("export", _export, jdbc_options)
    export_parser.add_argument("data_dir")
    export_parser.add_argument("url", help="JDBC URL of the database")
    export_parser.add_argument("--create-tables", action="store_true")
    return parser

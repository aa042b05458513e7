"""Load, model, audit and analyse film catalogues with Spark."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from filmlake.audits import keys, profiles, unpacking
from filmlake.jobs import (
    convert,
    detection,
    ingest,
    merging,
    modeling,
    normalizing,
    publishing,
    refresh,
    updating,
)
from filmlake.learning import director_links, gross_model, rating_model
from filmlake.network import collaboration
from filmlake.reports import (
    cast,
    comparison,
    crew,
    genres,
    known_for,
    linking,
    ratings,
    regional,
    staging,
)
from filmlake.session import start_session
from filmlake.sources.datasets import RATING_FEED
from filmlake.sources.delivery import Delivery
from filmlake.storage.columns import to_schema_ddl
from filmlake.streaming.arrivals import Arrivals
from filmlake.streaming.ratings import (
    follow_daily_activity,
    follow_genre_ratings,
    follow_latest_ratings,
)
from filmlake.streaming.roles import follow_roles
from filmlake.warehouse import LAYER_NAMES, Warehouse


def _discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions whose first parameters are ``spark`` and ``source``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


REPORTS = {
    **_discover_jobs(
        staging, genres, ratings, crew, known_for, cast, regional, comparison, linking
    ),
    **_discover_jobs(
        profiles,
        keys,
        unpacking,
        collaboration,
        rating_model,
        gross_model,
        director_links,
    ),
}
TABLE_JOBS = _discover_jobs(modeling, normalizing)
INGEST_JOBS = {
    "main": ingest.ingest_main_catalogue,
    "regional": ingest.ingest_regional_catalogue,
    "detected": detection.ingest_detected_schemas,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and show its result or write it to Parquet."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if not (args.warehouse or args.local):
        parser.error(
            "name a --warehouse folder that the whole cluster can reach, or run with --local"
        )
    if args.run is _report:
        try:
            args.options = _parse_report_options(REPORTS[args.name], args.options)
        except (TypeError, ValueError) as error:
            parser.error(f"{args.name}: {error}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("filmlake").setLevel(logging.INFO)

    spark = start_session(local_cores=args.local)
    result = args.run(
        Warehouse(spark, args.warehouse or "warehouse", args.prefix, args.buckets), args
    )
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=60)


def _delivery(
    warehouse: Warehouse,
    args: argparse.Namespace,
    folder: str,
    file_format: str = "csv",
) -> Delivery:
    return Delivery(
        warehouse.spark, folder, file_format, skip_unrecognised=args.skip_unrecognised
    )


def _convert(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Convert tab-separated dumps into CSV files for the loaders."""
    dumps = _delivery(warehouse, args, args.dumps, "tsv")
    return (
        convert.convert_dumps_to_csv(warehouse.spark, dumps, args.csv_folder)
        .groupBy("dataset")
        .count()
    )


def _infer(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Infer the schemas of delivered CSV files."""
    delivery = _delivery(warehouse, args, args.delivery)
    return ingest.infer_csv_schemas(warehouse.spark, delivery).orderBy(
        "dataset", "field_no"
    )


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load a catalogue's CSV files into staging, or load any dataset using inferred schemas."""
    loaded = INGEST_JOBS[args.catalogue](
        warehouse.spark, _delivery(warehouse, args, args.delivery), warehouse.staging
    )
    return loaded.groupBy("status").count() if args.catalogue == "regional" else loaded


def _rebuild(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Convert and stage tab-separated dumps, and rebuild the main catalogue from them."""
    namespaces = {"target": warehouse.main, "staging": warehouse.staging}
    return updating.dumps_to_catalogue(
        warehouse.spark, args.dumps, csv_folder=args.csv_folder, **namespaces
    )


def _update(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Update the entire main catalogue from a newer CSV delivery."""
    delivery = _delivery(warehouse, args, args.delivery)
    staged = warehouse.staging
    return updating.update_main_catalogue(
        warehouse.spark, staged, warehouse.main, staging=staged, delivery=delivery
    )


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Rebuild and audit all tables of a catalogue."""
    job = (
        refresh.refresh_main_catalogue
        if args.catalogue == "main"
        else refresh.refresh_regional_catalogue
    )
    source = (
        _delivery(warehouse, args, args.delivery)
        if args.delivery
        else args.source or warehouse.staging
    )
    target = getattr(warehouse, args.catalogue)
    return job(
        warehouse.spark,
        source,
        target,
        staging=warehouse.staging,
        refresh_id=args.refresh_id,
    )


def _build(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Rebuild and audit a single table of a catalogue from staging."""
    return TABLE_JOBS[args.job](
        warehouse.spark,
        args.source or warehouse.staging,
        getattr(warehouse, args.catalogue),
    )


def _publish(warehouse: Warehouse, _: argparse.Namespace) -> DataFrame:
    """Publish the six reporting views and the title profiles."""
    spark = warehouse.spark
    publishing.publish_main_reports(spark, warehouse.catalogue(), warehouse.main)
    publishing.title_profiles(spark, warehouse.catalogue(), warehouse.reporting)
    namespaces = {"main_target": warehouse.main, "regional_target": warehouse.regional}
    return publishing.publish_cross_reports(
        spark, warehouse.catalogue(), warehouse.reporting, **namespaces
    )


def _merge(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Merge a CSV delivery into the staged titles, or upsert ratings from Parquet files."""
    spark = warehouse.spark
    if args.table == "titles":
        delivery = _delivery(warehouse, args, args.folder)
        merged = merging.merge_title_delivery(
            spark, warehouse.staging, warehouse.staging, delivery=delivery
        )
    else:
        rating_updates = spark.read.schema(to_schema_ddl(RATING_FEED.columns)).parquet(
            args.folder
        )
        merged = merging.upsert_ratings(
            spark, warehouse.catalogue(), warehouse.main, readings=rating_updates
        )
    return merged.groupBy("outcome").count()


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a streaming query that updates a table from incoming Parquet files."""
    source = Arrivals(args.folder, args.interval, args.max_bytes)
    if args.table in ("roles", "genre-ratings"):
        start_query = follow_roles if args.table == "roles" else follow_genre_ratings
        query = start_query(source, warehouse.catalogue(), warehouse.live)
    else:
        start_query = (
            follow_latest_ratings
            if args.table == "latest-ratings"
            else follow_daily_activity
        )
        query = start_query(source, warehouse.live)
    query.awaitTermination()


def _report(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Run a report, an audit, a network analysis or a model."""
    return REPORTS[args.name](
        warehouse.spark, args.source or warehouse.catalogue(), **args.options
    )


def _show(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Show rows from a stored table or view, or list the tables and views in a layer."""
    namespace = getattr(warehouse, args.layer)
    return (
        namespace.read(args.table)
        if args.table
        else warehouse.spark.sql(f"SHOW TABLES IN {namespace.name}")
    )


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query over the stored tables, which are named <prefix>_<layer>.<table>."""
    for layer in LAYER_NAMES:
        getattr(warehouse, layer)
    return warehouse.spark.sql(args.query)


def _parse_report_options(
    report: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict:
    """Parse ``name=value`` strings into keyword arguments. Values are JSON unless the report expects a string."""
    signature = inspect.signature(report)
    raw_options = dict(assignment.partition("=")[::2] for assignment in assignments)
    signature.bind(None, None, **raw_options)
    return {
        name: (
            value
            if signature.parameters[name].annotation in (str, str | None)
            else json.loads(value)
        )
        for name, value in raw_options.items()
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filmlake", description=__doc__)
    parser.add_argument(
        "--warehouse",
        help="folder of all stored tables (default with --local: ./warehouse)",
    )
    parser.add_argument(
        "--prefix",
        default="films",
        help="prefix of the namespace names (default: %(default)s)",
    )
    parser.add_argument(
        "--buckets",
        type=int,
        help="bucket the tables of titles and people by id, to spare shuffles",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="result rows to show (default: %(default)s)",
    )
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )
    parser.add_argument(
        "--skip-unrecognised",
        action="store_true",
        help="pass over delivered files of no dataset",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(fn: Callable, **kwargs) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            fn.__name__.lstrip("_"), help=fn.__doc__, description=fn.__doc__, **kwargs
        )
        subparser.set_defaults(run=fn)
        return subparser

    catalogues = ("main", "regional")
    source_help = "read this folder of staged Parquet tables instead of the warehouse"

    command = add_command(_convert)
    command.add_argument("dumps")
    command.add_argument("csv_folder")

    add_command(_infer).add_argument("delivery")

    command = add_command(_ingest)
    command.add_argument("catalogue", choices=INGEST_JOBS)
    command.add_argument("delivery")

    command = add_command(_rebuild)
    command.add_argument("dumps")
    command.add_argument("--csv-folder", help="keep the converted files in this folder")

    add_command(_update).add_argument("delivery")

    command = add_command(_refresh)
    command.add_argument("catalogue", choices=catalogues)
    command.add_argument("--source", help=source_help)
    command.add_argument(
        "--delivery", help="first load the CSV files in this folder into staging"
    )
    command.add_argument(
        "--refresh-id",
        help="name the refresh; repeat the name to resume it after a stop",
    )

    command = add_command(_build)
    command.add_argument("catalogue", choices=catalogues)
    command.add_argument("job", choices=TABLE_JOBS)
    command.add_argument("--source", help=source_help)

    add_command(_publish)

    command = add_command(_merge)
    command.add_argument("table", choices=("titles", "ratings"))
    command.add_argument("folder")

    command = add_command(_stream)
    command.add_argument(
        "table", choices=("roles", "latest-ratings", "daily-activity", "genre-ratings")
    )
    command.add_argument("folder")
    command.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, stop when the folder is worked off",
    )
    command.add_argument("--max-bytes", type=int, help="the most input for one batch")

    summaries = "\n".join(
        f"  {name}\n      {report.__doc__.splitlines()[0]}"
        for name, report in REPORTS.items()
    )
    command = add_command(
        _report,
        epilog=f"reports:\n{summaries}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.add_argument("name", choices=REPORTS, metavar="NAME")
    command.add_argument("options", nargs="*", metavar="OPTION=VALUE")
    command.add_argument("--source", help=source_help)

    command = add_command(_show)
    command.add_argument("layer", choices=LAYER_NAMES)
    command.add_argument("table", nargs="?")

    add_command(_sql).add_argument("query")
    return parser

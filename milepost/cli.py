"""Run the jobs from a shell: `python -m milepost --help`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from milepost.catalog import get_named_queries
from milepost.functions.quoting import sql_literal
from milepost.plans.customers.analysis import run_customer_analysis
from milepost.plans.customers.preparation import prepare_export
from milepost.plans.customers.segmentation import label_export
from milepost.plans.roads import deliveries
from milepost.plans.roads.publishing import (
    ENRICHED_NAME,
    compute_run_counts,
    prepare_folder,
    run_enrichment,
)
from milepost.schemas import FEEDS
from milepost.session import build_session
from milepost.sources.batch_store import BatchStore
from milepost.sources.dialects import LATIN_1, ROAD_DIALECT, UTF_8, Dialect
from milepost.sources.sinks import validate_output_paths, write_table, write_tables
from milepost.streaming.survey_folder import watch_survey_folder

_FOLDER_REPORTS = {
    "files": deliveries.report_files,
    "header_names": deliveries.map_header_names,
    "schema": deliveries.compare_with_schema,
    "column_types": deliveries.infer_file_types,
    "first_keys": deliveries.preview_keys,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, logging its counts and warnings to standard error."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("milepost").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    if options.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
    else:
        options.run(
            SparkSession.getActiveSession()
            or build_session(f"milepost {options.command}"),
            options,
        )


def _enrich(spark: SparkSession, options: argparse.Namespace) -> None:
    """Attach road surveys to accidents and publish the result as CSV."""
    run_enrichment(
        spark,
        options.accident_folder,
        options.survey_folder,
        options.output,
        options.name,
        dialect=_build_road_dialect(options),
        separator=options.separator,
        match_null_keys=not options.known_keys_only,
    )


def _inspect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish reports on the two delivery folders, without enriching anything."""
    inputs = [options.accident_folder, options.survey_folder]
    folders = deliveries.open_folders(spark, *inputs, _build_road_dialect(options))
    reports = {
        name: deliveries.union_folder_reports(folders, report)
        for name, report in _FOLDER_REPORTS.items()
    }
    reports["run_counts"] = compute_run_counts(*folders.values())
    validate_output_paths(spark, inputs, options.output, reports)
    write_tables(reports, options.output)


def _prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish one folder of CSV files as a clean, typed table."""
    feeds = {feed.name: feed for feed in FEEDS}
    if options.kind in feeds:
        prepare_folder(
            spark,
            options.folder,
            feeds[options.kind],
            options.output,
            _build_road_dialect(options),
        )
    else:
        prepare_export(spark, options.folder, options.output)


def _customers(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate a customer export and publish the segmentation, satisfaction and engagement tables."""
    run_customer_analysis(spark, options.folder, options.output)


def _label(spark: SparkSession, options: argparse.Namespace) -> None:
    """Label a customer export with a saved segmentation, without learning again."""
    label_export(spark, options.folder, options.segmentation_folder, options.output)


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add each file that lands in the survey folder to a stored table."""
    every = (
        spark.sql(f"SELECT INTERVAL {sql_literal(options.every)}").first()[0]
        if options.every
        else None
    )
    watch_survey_folder(
        options.folder,
        BatchStore(spark, options.store),
        _build_road_dialect(options),
        every=every,
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a data folder and publish its result as `<output>/<name>`."""
    validate_output_paths(spark, [options.data_dir], options.output, [options.name])
    query = get_named_queries()[options.name]
    further = (
        {"output": options.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    write_table(query(spark, options.data_dir, **further), options.output, options.name)


def _build_road_dialect(options: argparse.Namespace) -> Dialect:
    dates = {"date_formats": tuple(options.date_format), "keep_time": options.keep_time}
    return replace(
        ROAD_DIALECT,
        encoding=options.encoding,
        title_lines=options.title_lines,
        **dates,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="milepost")
    parser.add_argument("--quiet", action="store_true", help="log warnings only")
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run, *positional: str, reads_road_files: bool = True
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in positional:
            added.add_argument(name)
        if reads_road_files:
            added.add_argument(
                "--encoding",
                choices=[LATIN_1, UTF_8],
                default=LATIN_1,
                help="of the road files",
            )
            added.add_argument(
                "--title-lines",
                type=int,
                default=0,
                help="above each road file's header",
            )
            added.add_argument(
                "--date-format",
                action="append",
                default=[],
                help="a further one, such as d.M.yy",
            )
            added.add_argument(
                "--keep-time", action="store_true", help="match on the time of day too"
            )
        return added

    enrich = command(_enrich, "accident_folder", "survey_folder", "output")
    enrich.add_argument(
        "--name", default=ENRICHED_NAME, help="of the result within the output folder"
    )
    enrich.add_argument("--separator", default=";", help="of the published CSV")
    enrich.add_argument(
        "--known-keys-only",
        action="store_true",
        help="never match rows with a null key",
    )
    command(_inspect, "accident_folder", "survey_folder", "output")
    prepare = command(_prepare, "folder", "output")
    prepare.add_argument(
        "--kind", required=True, choices=[*(feed.name for feed in FEEDS), "customers"]
    )
    command(_customers, "folder", "output", reads_road_files=False)
    command(_label, "folder", "segmentation_folder", "output", reads_road_files=False)
    watch = command(_watch, "folder", "store")
    watch.add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )
    query = command(_query, reads_road_files=False)
    query.add_argument("name", choices=get_named_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("output")
    commands.add_parser("list", help="List the named queries.")
    return parser

"""Command-line interface. See ``python -m flowglass --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from flowglass.functions.text import TAB
from flowglass.jobs import (
    cluster_discovery,
    exploration,
    loading,
    signal_discovery,
    traffic_summary,
)
from flowglass.plans import catalog
from flowglass.session import build_session
from flowglass.sources.delimited import write_table
from flowglass.sources.filesystem import require_source_outside_output
from flowglass.sources.lines import read_line_table, stream_data_lines
from flowglass.sources.tables import store_table
from flowglass.streaming import summaries


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query on a data directory and print the first rows, or write the full result to OUTPUT/result."""
    query = catalog()[name]
    accepts_output = "output" in inspect.signature(query).parameters
    result = (
        query(spark, data_dir, output) if accepts_output else query(spark, data_dir)
    )
    if output:
        store_table(result, f"{output}/result")
    else:
        result.show(truncate=60)


def archive_lines(spark: SparkSession, source: str, output: str) -> None:
    """Archive text files as the line table OUTPUT/lines.parquet, the format data directories use for raw files."""
    require_source_outside_output(spark, source, output)
    store_table(read_line_table(spark, source), f"{output}/lines.parquet")


def report_types(spark: SparkSession, source: str, output: str, **options: str) -> None:
    """Infer column types from a full scan of flow files with header rows, and write them to OUTPUT/column_types."""
    require_source_outside_output(spark, source, output)
    column_types = loading.infer_types(spark, source, **options).orderBy(
        "field_position"
    )
    write_table(column_types, f"{output}/column_types", single_file=True)


def watch_labels(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> None:
    """Incrementally update a stored label frequency table as CSV files arrive in a directory."""
    summaries.label_counts(
        stream_data_lines(spark, source), output, interval
    ).result().show(truncate=60)


def _delimiter(text: str) -> str:
    return TAB if text in ("tab", r"\t") else text


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Options become keyword arguments to the command's handler; omitted ones use its defaults."""
    parser = argparse.ArgumentParser(
        prog="flowglass", description="Analyse labelled network flows with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable | None, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(action=action)
        return subparser

    def add_file_job(
        name: str, action: Callable, doc_source: object = None, **options: Callable
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, action, _docstring_summary(doc_source or action))
        subparser.add_argument("source", help="input file, folder or pattern")
        subparser.add_argument("output", help="folder under which results are written")
        for option, option_type in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", type=option_type)
        return subparser

    column_options = dict.fromkeys(
        ["label_column", "port_column", "duration_column"], str
    )
    add_file_job(
        "summarize",
        traffic_summary.run,
        traffic_summary,
        top_ports=int,
        **column_options,
    )
    add_file_job(
        "explore",
        exploration.run,
        exploration,
        delimiter=_delimiter,
        sample_size=int,
        seed=int,
        top_ports=int,
    )
    cluster_options = dict.fromkeys(
        ["entity_field", "token_field", "outcome_field", "min_edges", "min_fields"], int
    )
    clusters_parser = add_file_job(
        "clusters", cluster_discovery.run, cluster_discovery, **cluster_options
    )
    clusters_parser.add_argument(
        "--substring",
        action="store_true",
        help="keep edges that contain a significant entity",
    )
    signals_parser = add_file_job("signals", signal_discovery.run, signal_discovery)
    signals_parser.add_argument(
        "--realign",
        action="store_true",
        help="clean by turning runs of white space into tabs",
    )
    add_file_job("load", loading.load_typed, delimiter=_delimiter)
    add_file_job("convert", loading.convert_files, delimiter=_delimiter)
    add_file_job("infer-types", report_types, delimiter=_delimiter)
    add_file_job("archive", archive_lines)
    add_file_job("watch-labels", watch_labels, interval=str)

    query_parser = add_command("query", run_query, _docstring_summary(run_query))
    query_parser.add_argument(
        "name", choices=sorted(catalog()), metavar="name", help="see the list command"
    )
    query_parser.add_argument("data_dir", help="folder with the Parquet tables")
    query_parser.add_argument("--output")
    add_command("list", None, "List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    action = options.pop("action")
    if action is None:
        for name, query in sorted(catalog().items()):
            print(f"{name:30} {_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("flowglass").setLevel(logging.INFO)
    action(SparkSession.getActiveSession() or build_session(), **options)

"""Command-line interface: ``python -m skyledger COMMAND``.

Each job is a subcommand, with options generated from its function signature and help text from its docstring.
"""

import argparse
import inspect
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.locations import (
    TABLE_LOCATION_FORMATS,
    TOPIC_LOCATION_FORMATS,
    open_table,
    open_topic,
)
from skyledger.operators import measures as layouts
from skyledger.operators.windows import Windows
from skyledger.plans import discover_plans
from skyledger.plans.archive import derived_tables, readings, repair, retention
from skyledger.plans.ingest import codecs, salvage
from skyledger.plans.models import orphans
from skyledger.plans.streams import migrations
from skyledger.session import build_session
from skyledger.sinks.base import Table
from skyledger.sinks.folder_tables import FolderTable, Partitioning
from skyledger.sources.topics import Topic
from skyledger.streaming import (
    bridge,
    corrections,
    cutover,
    delivery,
    measures,
    station_state,
    upgrade,
    window_jobs,
)
from skyledger.streaming.runtime import Job, RunSettings

JOBS = {
    "bridge": bridge.start_bridge,
    "bridge-from-commits": bridge.start_bridge_from_commits,
    "bridge-with-progress": bridge.start_bridge_with_progress,
    "cutover": cutover.start_cutover,
    "upgrade-schema": upgrade.start_schema_upgrade,
    "validate": bridge.start_validation,
    "forward": bridge.start_forwarding,
    "measures": measures.start_measures,
    "end-to-end": measures.start_end_to_end,
    "corrected-measures": corrections.start_corrected_measures,
    "snapshots": measures.start_snapshots,
    "archive": delivery.start_archiving,
    "change-feed": window_jobs.start_change_feed,
    "distinct-stats": window_jobs.start_distinct_stats,
    "cutoff-stats": window_jobs.start_cutoff_stats,
    "bounded-stats": window_jobs.start_bounded_stats,
    "country-hours": window_jobs.start_country_hours,
    "conditions": station_state.start_latest_conditions,
    "sessions": station_state.start_sessions,
    "frost-alerts": station_state.start_frost_alerts,
    "replay": codecs.replay_archive,
    "repartition": migrations.repartition_topic,
    "match-orphans": orphans.match_orphans,
    "load-archive": readings.load_archive,
    "merge-archive": readings.merge_into_archive,
    "backfill": derived_tables.backfill_measures,
    "refresh-hours": derived_tables.apply_daily_loads,
    "salvage": salvage.salvage_messages,
    "repair": repair.repair_archive,
    "store-raw": retention.store_raw,
    "thin-archive": retention.thin_archive,
}
LAYOUTS = {
    "measures": layouts.MEASURES_LAYOUT,
    "counted": layouts.COUNTED_MEASURES_LAYOUT,
    "legacy": layouts.LEGACY_MEASURES_LAYOUT,
    "documents": layouts.DOCUMENTS_LAYOUT,
}

_HELP_BY_TYPE = {
    Topic: TOPIC_LOCATION_FORMATS,
    Table: TABLE_LOCATION_FORMATS,
    FolderTable: "a folder",
    DataFrame: "a Parquet table",
    date: "YYYY-MM-DD",
}
_PARSERS_BY_TYPE = {int: int, date: date.fromisoformat, date | None: date.fromisoformat}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not key or not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text}")
    return key, value


def _add_options(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    default = parameter.default
    if param_type is RunSettings:
        subparser.add_argument(
            "--checkpoint", required=True, help="folder from which a restart goes on"
        )
        subparser.add_argument(
            "--interval",
            default="1 second",
            help="how often to look for input (%(default)s)",
        )
        subparser.add_argument(
            "--once",
            action="store_true",
            help="work off the input that is there, and end",
        )
        subparser.add_argument(
            "--limit", type=int, help="most messages per micro-batch"
        )
        subparser.add_argument(
            "--rows-per-file",
            type=int,
            help="most messages in a file of a folder topic",
        )
        subparser.add_argument(
            "--state-partitions",
            type=int,
            help="partitions of the job's state, fixed at first start",
        )
        subparser.add_argument(
            "--jdbc-driver",
            metavar="CLASS",
            help="JDBC driver, if it does not register itself",
        )
        for side in ("source", "target"):
            subparser.add_argument(
                f"--{side}-option",
                action="append",
                type=_parse_key_value,
                metavar="KEY=VALUE",
                help=f"option of the Kafka connector for the {side}, such as kafka.group.id; can be repeated",
            )
        subparser.add_argument(
            "--writers",
            type=int,
            help="parallel writers (one per task for a plain folder, else 3)",
        )
        subparser.add_argument(
            "--partition-seconds",
            type=int,
            default=Partitioning.seconds,
            help="length of the periods that an upsert into a folder rewrites (%(default)s)",
        )
        subparser.add_argument(
            "--buckets",
            type=int,
            help="parts of such a period by station (1; without periods 16)",
        )
    elif param_type is Windows:
        subparser.add_argument(
            "--window",
            type=int,
            default=default.size,
            help="window size in seconds (%(default)s)",
        )
        subparser.add_argument(
            "--slide",
            type=int,
            default=default.slide,
            help="slide in seconds (%(default)s)",
        )
    elif param_type is layouts.TableLayout:
        subparser.add_argument(
            "--layout",
            choices=LAYOUTS,
            default="measures",
            help="columns to write (%(default)s)",
        )
    elif param_type is bool:
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}", action="store_true"
        )
    elif param_type is not SparkSession:
        is_required = default is parameter.empty
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_PARSERS_BY_TYPE.get(param_type, str),
            required=is_required,
            default=None if is_required else default,
            help=_HELP_BY_TYPE.get(
                param_type, "a folder" if is_required else "default: %(default)s"
            ),
        )


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: argparse.Namespace
):
    param_type, value = parameter.annotation, vars(options).get(parameter.name)
    if param_type is SparkSession:
        return spark
    if param_type is RunSettings:
        interval = None if options.once else options.interval
        return RunSettings(
            options.checkpoint, interval, options.limit, options.state_partitions
        )
    if param_type is Windows:
        return Windows(options.window, options.slide)
    if param_type is layouts.TableLayout:
        return LAYOUTS[value]
    if param_type is Topic:
        connector_options = vars(options).get(
            "source_option" if parameter.name == "source" else "target_option"
        )
        return open_topic(
            value, vars(options).get("rows_per_file"), dict(connector_options or [])
        )
    if param_type in (Table, FolderTable):
        partitioning = Partitioning(options.partition_seconds, options.buckets)
        if param_type is Table:
            return open_table(
                spark, value, options.writers, options.jdbc_driver, partitioning
            )
        return FolderTable(
            spark, value, writers=options.writers, partitioning=partitioning
        )
    if param_type is DataFrame:
        return spark.read.parquet(value)
    return value


def _get_docstring_summary(function: Callable) -> str:
    return (
        inspect.getdoc(function).split("\n\n")[0].replace("\n", " ").replace("``", "")
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "skyledger", description="Jobs and reports for a weather-station feed."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the plans that 'run' offers.")
    run_parser = subparsers.add_parser(
        "run", help="Run a plan over a folder of tables."
    )
    run_parser.add_argument("plan", choices=discover_plans(), metavar="PLAN")
    run_parser.add_argument(
        "--data-dir", required=True, help="folder that holds the tables"
    )
    run_parser.add_argument(
        "--output",
        help="new Parquet folder for the result; without it, the first rows are shown",
    )
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job).replace("``", ""),
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_options(subparser, parameter)
    return parser


@contextmanager
def _handle_stop_signals() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM, allowing a graceful shutdown instead of exiting mid-write."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def execute(spark: SparkSession, options: argparse.Namespace) -> None:
    """Execute a parsed command. A streaming job runs until it exhausts its input, fails or receives a stop signal."""
    if options.command == "run":
        result_df = discover_plans()[options.plan](spark, options.data_dir)
        if options.output:
            result_df.write.parquet(options.output)
        else:
            result_df.show(truncate=False)
        return
    job = JOBS[options.command]
    job_result = job(
        *(
            _resolve_argument(spark, parameter, options)
            for parameter in inspect.signature(job).parameters.values()
        )
    )
    if isinstance(job_result, Job):
        with _handle_stop_signals() as stop_event:
            job_result.wait(stop_event.is_set)
    elif isinstance(job_result, list):
        for line in job_result:
            print(line)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    if options.command == "list":
        for name, plan in discover_plans().items():
            print(f"{name:28}{_get_docstring_summary(plan)}")
        return
    with build_session(options.master) as spark:
        execute(spark, options)

"""Command-line interface for listing and running jobs, running the streaming service, and maintaining the stores."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from curbflow import catalog
from curbflow.plans.loads import backfill, compact_facts
from curbflow.plans.pricing import publish_current_prices
from curbflow.plans.zones import publish_current_zones
from curbflow.session import get_or_create_session
from curbflow.sinks.stores import Stores
from curbflow.sources.feeds import FEEDS
from curbflow.sources.tables import read_archive
from curbflow.sources.topics import create_kafka_source, create_file_source
from curbflow.streaming.handover import ArchiveSnapshot, open_service
from curbflow.streaming.service import Service

_DATA_DIR_HELP = "the folder that holds the tables, each as <name>.parquet"
_OUT_DIR_HELP = "the folder of the lake, the keyed tables and the checkpoints"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, configure logging and run the selected subcommand."""
    options = _parser().parse_args(argv)
    handlers = [
        logging.StreamHandler(),
        *([logging.FileHandler(options.log_file)] if options.log_file else []),
    ]
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    logging.getLogger("curbflow").setLevel(logging.INFO)
    options.command(options)


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in catalog.jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = catalog.jobs()[options.job]
    if options.out_dir and not catalog.writes_output(job):
        raise SystemExit(
            f"{options.job} keeps no tables of its own; use --save to keep its result."
        )
    dir_args = (
        [options.data_dir, options.out_dir] if options.out_dir else [options.data_dir]
    )
    result = job(get_or_create_session(options.master, dict(options.conf)), *dir_args)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)


def _serve(options: argparse.Namespace) -> None:
    stores = _open_stores(options)
    source_options = dict(options.option)
    if options.broker:
        source = create_kafka_source(stores.spark, options.broker, source_options)
    else:
        source = create_file_source(stores.spark, options.data_dir, source_options)
    if options.history:
        ArchiveSnapshot(stores).load(options.history)
    service = open_service(stores)
    optional_streams = [
        catalog.OPTIONAL_STREAMS[name](stores) for name in dict.fromkeys(options.also)
    ]
    service.run(
        source, live=not options.backlog, console=options.console, also=optional_streams
    )
    service.summary().show(truncate=False)


def _backfill(options: argparse.Namespace) -> None:
    stores = _open_stores(options)
    for feed in FEEDS:
        backfill(
            stores,
            feed,
            read_archive(stores.spark, options.data_dir, feed),
            options.day,
        )


def _compact(options: argparse.Namespace) -> None:
    stores = _open_stores(options)
    for feed in FEEDS:
        print(feed.fact_table)
        compact_facts(stores, feed, options.before).orderBy(
            "year", "month", "day", ascending=False
        ).show()


def _publish_current(options: argparse.Namespace) -> None:
    stores = _open_stores(options)
    publish_current_prices(stores)
    publish_current_zones(stores)


def _audit(options: argparse.Namespace) -> None:
    Service(_open_stores(options)).agreement().show(truncate=False)


def _open_stores(options: argparse.Namespace) -> Stores:
    return Stores.open(
        get_or_create_session(options.master, dict(options.conf)), options.out_dir
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="curbflow", description="Ride-hailing analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting, such as spark.jars.packages for a connector or spark.checkpoint.dir",
    )
    parser.add_argument("--log-file", help="also write the log to this file")
    subparsers = parser.add_subparsers(required=True)

    jobs_cmd = subparsers.add_parser("jobs", help="list the jobs")
    jobs_cmd.set_defaults(command=_list_jobs)

    run_cmd = subparsers.add_parser("run", help="run one job over a folder of tables")
    run_cmd.add_argument(
        "job",
        choices=catalog.jobs(),
        metavar="job",
        help="a name from the list of jobs",
    )
    run_cmd.add_argument("data_dir", help=_DATA_DIR_HELP)
    run_cmd.add_argument("--out-dir", help=_OUT_DIR_HELP)
    run_cmd.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new Parquet folder instead of showing it",
    )
    run_cmd.add_argument("--rows", type=int, default=20, help="how many rows to show")
    run_cmd.set_defaults(command=_run_job)

    serve_cmd = subparsers.add_parser(
        "serve", help="run both ingests, surge pricing and the zone ranking"
    )
    source_group = serve_cmd.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--broker", metavar="HOST:PORT", help="read the topics from Kafka"
    )
    source_group.add_argument(
        "--data-dir",
        help="read the topics from Parquet files as they arrive in this folder",
    )
    serve_cmd.add_argument(
        "--history",
        metavar="DIR",
        help="first fill new stores from the archives in this folder",
    )
    serve_cmd.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        help="KEY=VALUE for the source",
    )
    serve_cmd.add_argument(
        "--also",
        choices=catalog.OPTIONAL_STREAMS,
        nargs="+",
        default=[],
        help="further streams",
    )
    serve_cmd.add_argument(
        "--backlog",
        action="store_true",
        help="stop when the present backlog is worked off",
    )
    serve_cmd.add_argument(
        "--console", action="store_true", help="also print every batch"
    )
    serve_cmd.set_defaults(command=_serve)

    backfill_cmd = subparsers.add_parser(
        "backfill", help="rebuild the lake's facts from the archives"
    )
    backfill_cmd.add_argument("data_dir", help=_DATA_DIR_HELP)
    backfill_cmd.add_argument(
        "--day", type=date.fromisoformat, help="reload this day only"
    )
    backfill_cmd.set_defaults(command=_backfill)

    compact_cmd = subparsers.add_parser(
        "compact", help="merge the small files of the lake's finished days"
    )
    today = datetime.now(UTC).date()
    compact_cmd.add_argument(
        "--before",
        type=date.fromisoformat,
        default=today,
        help="the first day to leave alone",
    )
    compact_cmd.set_defaults(command=_compact)

    current_cmd = subparsers.add_parser(
        "current", help="reduce the price and zone histories to their current rows"
    )
    current_cmd.set_defaults(command=_publish_current)

    audit_cmd = subparsers.add_parser(
        "audit", help="compare the fact tables of warehouse and lake"
    )
    audit_cmd.set_defaults(command=_audit)

    for command in (serve_cmd, backfill_cmd, compact_cmd, current_cmd, audit_cmd):
        command.add_argument("--out-dir", required=True, help=_OUT_DIR_HELP)
    return parser

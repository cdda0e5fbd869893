"""Command-line interface: ``python -m meritline COMMAND ...``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from meritline.jobs import changes, erasure, loads, maintenance, publishing, readback
from meritline.plans.registry import REPORTS
from meritline.session import build_session, create_local_dataframe
from meritline.sources import catalog
from meritline.sources.partitioning import PartitionGranularity
from meritline.sources.store import Store
from meritline.sources.tables import read_table
from meritline.streaming.ingest import follow_all_dumps


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if ``spark`` is not provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "reports":
        for name, report in REPORTS.items():
            print(f"{name:30}{report.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meritline").setLevel(logging.INFO)
    args.run(spark or build_session(args.master, dict(args.conf)), args)


def _load_dumps(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the dumps named in a configuration file, and print control totals."""
    store = loads.run_full_load(spark, loads.LoadConfig.from_file(spark, args.config))
    readback.control_totals(store.snapshot()).orderBy("table_name").show(truncate=False)


def _import_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a store from a folder of typed input tables."""
    table_names = ("forum_posts", "forum_votes", "forum_users", "project_members")
    grain = (
        loads.LoadConfig.from_file(spark, args.config).grain
        if args.config
        else PartitionGranularity()
    )
    tables = [read_table(spark, args.data, name) for name in table_names]
    loads.import_history(Store(spark, args.store, grain), *tables)


def _stream_dumps(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the dumps named in a configuration file into the store as they land."""
    config = loads.LoadConfig.from_file(spark, args.config)
    follow_all_dumps(spark, config, args.every).awaitTermination()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute daily vote counts for a date range, and update all dependent tables."""
    store = Store(spark, args.store)
    votes = store.read(catalog.VOTE_DELIVERIES)
    post_index = store.read(catalog.POST_INDEX)
    maintenance.backfill_daily_votes(
        store, votes, post_index, args.first_day, args.last_day
    )


def _print_profiles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the stored profiles of the given accounts, one JSON object per line."""
    profiles = publishing.fetch_profiles(Store(spark, args.store), *args.account)
    for (json_line,) in profiles.selectExpr("to_json(struct(*))").collect():
        print(json_line)


def _print_topics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the stored askers, answerers and votes of the given tags, one JSON object per line."""
    topics = readback.fetch_topics(Store(spark, args.store).snapshot(), *args.tag)
    sorted_json = topics.orderBy("tag", "table_name", "pos").selectExpr(
        "to_json(struct(*))"
    )
    for (json_line,) in sorted_json.toLocalIterator():
        print(json_line)


def _list_unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of a store that its latest revision no longer uses."""
    for path in maintenance.unused_folders(Store(spark, args.store)):
        print(path)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the revisions of each table into one, so that reads open fewer files."""
    maintenance.compact(Store(spark, args.store))


def _erase_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase forum users, and list the folders that retain their data until manually deleted."""
    users = create_local_dataframe(
        spark, [{"user_id": user_id} for user_id in args.user_id], "user_id bigint"
    )
    for path in erasure.erase_users(Store(spark, args.store), users):
        print(path)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new loads from a folder of typed input tables, and publish each load's changes."""
    tables = [
        read_table(spark, args.data, name) for name in ("forum_posts", "forum_votes")
    ]
    changes.publish_changes(Store(spark, args.store), *tables)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on a folder of input tables, and show or save it."""
    result = REPORTS[args.name](spark, args.data)
    if args.out:
        result.write.format(args.format).save(args.out)
    else:
        result.show(truncate=60)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meritline")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name, handler, requires_store=True):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if requires_store:
            subparser.add_argument(
                "--store", required=True, help="root folder of the store"
            )
        return subparser

    add_command("load", _load_dumps, requires_store=False).add_argument(
        "config", help="TOML file"
    )

    import_parser = add_command("import", _import_tables)
    import_parser.add_argument("--data", required=True, help="folder of input tables")
    import_parser.add_argument(
        "--config", help="TOML file of later loads, for its grain"
    )

    follow_parser = add_command("follow", _stream_dumps, requires_store=False)
    follow_parser.add_argument("config", help="TOML file")
    follow_parser.add_argument(
        "--every", help='such as "5 minutes"; without it, stop when caught up'
    )

    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument("first_day", type=date.fromisoformat)
    backfill_parser.add_argument("last_day", type=date.fromisoformat)

    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument("--data", required=True, help="folder of input tables")

    add_command("profile", _print_profiles).add_argument("account", nargs="+")
    add_command("topic", _print_topics).add_argument("tag", nargs="+")
    add_command("erase", _erase_users).add_argument("user_id", type=int, nargs="+")
    add_command("compact", _compact)
    add_command("unused", _list_unused_folders)

    subparsers.add_parser("reports", help="List the reports.")
    report_parser = add_command("report", _run_report, requires_store=False)
    report_parser.add_argument("name", choices=REPORTS, metavar="name")
    report_parser.add_argument("--data", required=True, help="folder of input tables")
    report_parser.add_argument("--out", help="new folder for the result")
    report_parser.add_argument(
        "--format", default="parquet", choices=("parquet", "orc", "json")
    )
    return parser

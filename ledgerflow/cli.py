"""The command line: ``python -m ledgerflow <command>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from decimal import Decimal
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.tiers import DEFAULT_TIERS, Tiers
from ledgerflow.plans.bulk_load import bulk_load
from ledgerflow.plans.snapshots import AccountHistory, refresh_star_incrementally
from ledgerflow.plans.warehouse import (
    land_relational,
    read_raw_zone,
    report_from_raw_zone,
    run_warehouse,
)
from ledgerflow.schemas import EVENTS_TABLE, OUTBOUND_PAYMENT_SCHEMA, RELATIONAL_TABLES
from ledgerflow.session import build_session
from ledgerflow.sources import catalog
from ledgerflow.sources.documents import read_documents
from ledgerflow.sources.files import export_csv, overwrite_parquet
from ledgerflow.sources.relational import Database
from ledgerflow.sources.tables import read_bank_tables, read_table
from ledgerflow.streaming.activity import HighValueBursts, UserSessions
from ledgerflow.streaming.aggregates import MessageArchive, PayingUsers
from ledgerflow.streaming.consumer import (
    DEFAULT_MAX_MESSAGES,
    PaymentStore,
    consume_queue,
)
from ledgerflow.streaming.maintenance import redrive_text_amounts, retier
from ledgerflow.streaming.monitoring import DeliveryCounters
from ledgerflow.streaming.publisher import BULK_MESSAGES, publish, start_publisher
from ledgerflow.streaming.queue import read_queue, stream_files
from ledgerflow.streaming.runtime import DEFAULT_INTERVAL, UNTIL_DRAINED
from ledgerflow.streaming.totals import HourlyVolume, TierTotals

_JOB_PACKAGES = (
    "sources",
    "plans",
    "quality",
    "privacy",
    "analytics",
    "fraud",
    "streaming",
    "models",
)
_VIEWS = {
    "tier-totals": TierTotals,
    "hourly-volume": HourlyVolume,
    "sessions": UserSessions,
    "bursts": HighValueBursts,
    "archive": MessageArchive,
    "paying-users": PayingUsers,
    "counters": DeliveryCounters,
}


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every area's ``queries`` module, by name."""
    modules = [import_module(f"ledgerflow.{area}.queries") for area in _JOB_PACKAGES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.parquet:
        overwrite_parquet(result, args.parquet)
    elif args.csv:
        export_csv(result, args.csv)
    else:
        result.show(truncate=40)


def _load_database_config(args: argparse.Namespace) -> Database:
    return Database(
        **json.loads(Path(args.connection_file).read_text(encoding="utf-8"))
    )


def _salt(args: argparse.Namespace) -> str | None:
    return (
        Path(args.salt_file).read_text(encoding="utf-8").strip()
        if args.salt_file
        else None
    )


def _tiers_from_args(args: argparse.Namespace) -> Tiers:
    return Tiers(args.high, args.medium, args.inclusive)


def _get_trigger_interval(args: argparse.Namespace) -> timedelta | None:
    return UNTIL_DRAINED if args.once else timedelta(seconds=args.interval)


def _list(_: argparse.Namespace) -> None:
    """list the ready-made jobs"""
    for name, job in discover_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """run a ready-made job on a data folder"""
    job = discover_jobs().get(args.job)
    if job is None:
        raise SystemExit(f"there is no job named {args.job!r}; see `ledgerflow list`")
    _output_result(job(_get_or_create_session(), args.data_dir), args)


def _warehouse(args: argparse.Namespace) -> None:
    """land a data folder, rebuild the star and export the customer report"""
    run_warehouse(
        read_bank_tables(_get_or_create_session(), args.data_dir),
        args.output_root,
        args.database,
        _salt(args),
    )


def _refresh(args: argparse.Namespace) -> None:
    """take a landed snapshot and a document export to the star and the customer report"""
    documents = (
        read_documents(_get_or_create_session(), args.documents)
        if args.documents
        else None
    )
    report_from_raw_zone(
        _get_or_create_session(),
        args.raw_root,
        documents,
        args.output_root,
        args.database,
        _salt(args),
    )


def _update(args: argparse.Namespace) -> None:
    """apply to a stored star what changed from one landed snapshot to the next"""
    events = args.events or f"{args.earlier_raw_root}/{EVENTS_TABLE}"
    banks = [
        read_raw_zone(_get_or_create_session(), root, events)
        for root in (args.earlier_raw_root, args.later_raw_root)
    ]
    refresh_star_incrementally(args.star_root, *banks, _salt(args))


def _history(args: argparse.Namespace) -> None:
    """add a landed snapshot of the accounts to their history"""
    accounts = _get_or_create_session().read.parquet(args.accounts_table)
    AccountHistory(_get_or_create_session(), args.history_table).load(
        accounts, date.fromisoformat(args.taken_on)
    )


def _sql(args: argparse.Namespace) -> None:
    """answer SQL over the tables under a zone's root folder"""
    spark = _get_or_create_session()
    database = catalog.create_scratch_database(spark)
    catalog.crawl(spark, args.zone_root, database)
    _output_result(catalog.run_sql(spark, database, args.text), args)


def _snapshot(args: argparse.Namespace) -> None:
    """copy the relational tables into the raw zone"""
    land_relational(
        _get_or_create_session(), _load_database_config(args), args.raw_root
    )


def _load(args: argparse.Namespace) -> None:
    """append a data folder's staged rows to the relational tables"""
    staged = {
        table.name: read_table(
            _get_or_create_session(), args.data_dir, table.staged_name
        )
        for table in RELATIONAL_TABLES
    }
    outcomes = bulk_load(staged, _load_database_config(args), args.journal_root)
    outcomes.groupBy("target_table", "outcome").count().orderBy(
        "target_table", "outcome"
    ).show()


def _publish(args: argparse.Namespace) -> None:
    """send the rows of a Parquet table to a queue folder, or follow a folder of payments"""
    options = {"max_messages": args.max_messages, "counter_path": args.counter}
    if args.follow:
        payments = stream_files(
            _get_or_create_session(),
            args.table,
            OUTBOUND_PAYMENT_SCHEMA,
            args.max_files,
        )
        sending = start_publisher(
            payments,
            args.queue,
            args.unsent,
            args.follow,
            interval=_get_trigger_interval(args),
            **options,
        )
        sending.awaitTermination()
    else:
        publish(
            _get_or_create_session().read.parquet(args.table),
            args.queue,
            args.unsent,
            **options,
        )


def _consume(args: argparse.Namespace) -> None:
    """store the payments that arrive in a queue folder"""
    pace = {
        "max_messages": args.max_messages,
        "max_files": args.max_files,
        "interval": _get_trigger_interval(args),
    }
    consume_queue(
        _get_or_create_session(),
        args.queue,
        args.store,
        args.checkpoint,
        tiers=_tiers_from_args(args),
        **pace,
    ).awaitTermination()


def _view(args: argparse.Namespace) -> None:
    """keep a live view of a queue folder up to date"""
    view = _VIEWS[args.name](_get_or_create_session(), args.view_root)
    view.start(
        read_queue(_get_or_create_session(), args.queue, args.max_files),
        interval=_get_trigger_interval(args),
    ).awaitTermination()
    _output_result(view.read(), args)


def _compact(args: argparse.Namespace) -> None:
    """fold the writes of a store's keyed table into one"""
    PaymentStore(_get_or_create_session(), args.store).table.compact()


def _export(args: argparse.Namespace) -> None:
    """export the current payments of a store as CSV"""
    PaymentStore(_get_or_create_session(), args.store).export(args.path)


def _redrive(args: argparse.Namespace) -> None:
    """reprocess quarantined payments whose amount came as text"""
    print(
        redrive_text_amounts(
            PaymentStore(_get_or_create_session(), args.store), _tiers_from_args(args)
        ).count(),
        "payments repaired",
    )


def _retier(args: argparse.Namespace) -> None:
    """bring a store's payments in line with new tier thresholds"""
    print(
        retier(
            PaymentStore(_get_or_create_session(), args.store), _tiers_from_args(args)
        ).count(),
        "payments changed tier",
    )


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    formats = output.add_mutually_exclusive_group()
    formats.add_argument(
        "--parquet", metavar="PATH", help="replace this folder by the result as Parquet"
    )
    formats.add_argument(
        "--csv", metavar="PATH", help="replace this folder by the result as quoted CSV"
    )

    tiers = argparse.ArgumentParser(add_help=False)
    tiers.add_argument(
        "--high",
        type=Decimal,
        default=DEFAULT_TIERS.high,
        help="threshold of high value",
    )
    tiers.add_argument(
        "--medium",
        type=Decimal,
        default=DEFAULT_TIERS.medium,
        help="threshold of medium value",
    )
    tiers.add_argument(
        "--inclusive",
        action="store_true",
        help="put an amount on a threshold in the upper tier",
    )

    pace = argparse.ArgumentParser(add_help=False)
    pace.add_argument(
        "--interval",
        type=float,
        default=DEFAULT_INTERVAL.total_seconds(),
        help="in seconds",
    )
    pace.add_argument("--max-files", type=int, help="most files to open at a time")
    pace.add_argument(
        "--once", action="store_true", help="stop when the queue is empty"
    )

    secret = argparse.ArgumentParser(add_help=False)
    secret.add_argument(
        "--salt-file", help="protect personal data with the secret in this file"
    )

    parser = argparse.ArgumentParser(
        prog="ledgerflow", description="Data jobs for a bank's transactions."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        handler: Callable[[argparse.Namespace], None], *operands: str, shared=()
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__, parents=shared
        )
        for operand in operands:
            command.add_argument(operand)
        command.set_defaults(handler=handler)
        return command

    add(_list)
    add(_run, "job", "data_dir", shared=[output])
    add(_warehouse, "data_dir", "output_root", "database", shared=[secret])
    refresh = add(_refresh, "raw_root", "output_root", "database", shared=[secret])
    refresh.add_argument(
        "--documents",
        metavar="PATH",
        help="land this JSON Lines export of the events first",
    )
    update = add(
        _update, "star_root", "earlier_raw_root", "later_raw_root", shared=[secret]
    )
    update.add_argument(
        "--events",
        metavar="PATH",
        help="the landed events, by default those of the earlier zone",
    )
    add(_history, "accounts_table", "history_table", "taken_on")
    add(_sql, "zone_root", "text", shared=[output])
    add(_snapshot, "connection_file", "raw_root")
    add(_load, "data_dir", "connection_file", "journal_root")
    sender = add(_publish, "table", "queue", "unsent", shared=[pace])
    sender.add_argument(
        "--max-messages",
        type=int,
        default=BULK_MESSAGES,
        help="most messages per queue file",
    )
    sender.add_argument(
        "--counter",
        metavar="PATH",
        help="the counter that all publishers to one store share",
    )
    sender.add_argument(
        "--follow",
        metavar="CHECKPOINT",
        help="keep sending new files, and record progress here",
    )
    consumer = add(_consume, "queue", "store", "checkpoint", shared=[tiers, pace])
    consumer.add_argument(
        "--max-messages",
        type=int,
        default=DEFAULT_MAX_MESSAGES,
        help="most messages per batch",
    )
    add(_view, "queue", "view_root", shared=[pace, output]).add_argument(
        "name", choices=_VIEWS
    )
    add(_compact, "store")
    add(_export, "store", "path")
    add(_redrive, "store", shared=[tiers])
    add(_retier, "store", shared=[tiers])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ledgerflow").setLevel(logging.INFO)
    args.handler(args)

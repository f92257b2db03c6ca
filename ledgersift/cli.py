"""The command line. Every command is a thin call into ``plans``, ``streaming`` or ``queries``."""

from __future__ import annotations

import argparse
import dataclasses
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgersift import schemas
from ledgersift.models import HOLDOUT_START_STEP
from ledgersift.operators.investigate import FOUND
from ledgersift.plans import extras, full_run, maintenance, retention, stages
from ledgersift.plans.investigation import Investigation, TypedCase, export_dossiers
from ledgersift.plans.overview import build_run_overview
from ledgersift.queries.catalog import get_all_queries
from ledgersift.session import build_session
from ledgersift.settings import DEFAULT_SETTINGS, InvalidSettingError, RuleSettings
from ledgersift.sources import tables
from ledgersift.sources.exports import HiddenExportError, stream_exports
from ledgersift.sources.inputs import read_parquet, stream_parquet
from ledgersift.sources.published import EARLIER_VERSIONS_DIR, PublishedTables
from ledgersift.sources.warehouse import MissingTableError, Warehouse
from ledgersift.streaming import cases, intake, patterns, runner, windows

Command = Callable[[SparkSession, argparse.Namespace], int | None]

_STAGES = {stage.name: stage for stage in (*full_run.RULE_STAGES, *extras.EXTRA_STAGES)}
_STREAMING_JOBS = {
    "signals": cases.balance_signals_job,
    "velocity": windows.velocity_alerts_job,
    "cases": windows.balance_cases_job,
    "queue": cases.enriched_queue_job,
    "notices": cases.case_notices_job,
    "bursts": patterns.outgoing_bursts_job,
    "cash-outs": patterns.transfer_cash_out_job,
    "novelty": patterns.counterparty_novelty_job,
    "watch": patterns.queued_subject_watch_job,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status: 1 if a case was not found, 2 for missing or bad input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return args.command(spark or build_session(), args) or 0
    except (
        FileNotFoundError,
        HiddenExportError,
        MissingTableError,
        InvalidSettingError,
    ) as error:
        print(error, file=sys.stderr)
        return 2


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the input, if any is named, and bring all rule tables up to date. Finished stages are skipped."""
    warehouse = Warehouse(spark, args.warehouse)
    settings = _resolve_settings(warehouse, args)
    loaded = {}
    if args.exports:
        loaded = full_run.build_load_stage(warehouse, args.exports).run(warehouse)
    elif args.log:
        with warehouse.update() as update:
            loaded = stages.store_transactions(
                update, read_parquet(spark, args.log, schemas.TRANSACTIONS)
            )
    print(
        json.dumps(
            loaded
            if args.load_only
            else loaded | full_run.run_rules(warehouse, settings)
        )
    )


def stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one stage alone on the stored tables."""
    warehouse = Warehouse(spark, args.warehouse)
    print(
        json.dumps(
            _STAGES[args.name].run(
                warehouse, _resolve_settings(warehouse, args), force=True
            )
        )
    )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the counts, the self-check and the top rows of the stored tables."""
    warehouse = Warehouse(spark, args.warehouse)
    for title, rows in build_run_overview(
        warehouse, full_run.read_last_settings(warehouse)
    ).items():
        _show_rows(title, rows)


def investigate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print a queued case with its evidence and the account's largest outgoing transactions of that day."""
    warehouse = Warehouse(spark, args.warehouse)
    settings = _resolve_settings(warehouse, args)
    case = Investigation(warehouse, TypedCase(args.account, args.day), settings)
    if (status := case.answers.first().status) != FOUND:
        print(
            f"{status}: the queue has no case for account {args.account!r} on day {args.day!r}."
        )
        return 1
    _show_rows("Case", case.answers.drop("request_id", "status"))
    _show_rows(
        "Evidence",
        case.evidence().drop("request_id").orderBy("evidence_rank"),
        settings.evidence_limit,
    )
    _show_rows(
        "Context",
        case.context().drop("request_id").orderBy("context_rank"),
        settings.context_limit,
    )
    return 0


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge corrections into the stored log and rebuild the days that they change."""
    warehouse = Warehouse(spark, args.warehouse)
    corrections = read_parquet(spark, args.source, schemas.CORRECTIONS)
    counts = (
        retention.record_versions(warehouse, corrections) if args.keep_versions else {}
    )
    counts |= maintenance.merge_corrections(
        warehouse, corrections, full_run.read_last_settings(warehouse)
    )
    print(json.dumps(counts))


def add(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the delivered transactions that the stored log lacks and rebuild the days that they change."""
    warehouse = Warehouse(spark, args.warehouse)
    delivered = read_parquet(spark, args.source, schemas.TRANSACTIONS)
    print(
        json.dumps(
            maintenance.add_transactions(
                warehouse, delivered, full_run.read_last_settings(warehouse)
            )
        )
    )


def dossiers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export one JSON document per queued case, and print the folders, one per day."""
    warehouse = Warehouse(spark, args.warehouse)
    print(
        *export_dossiers(
            warehouse,
            _get_published_tables(warehouse, args),
            _resolve_settings(warehouse, args),
        ),
        sep="\n",
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the six result tables as plain Parquet folders under fixed names."""
    warehouse = Warehouse(spark, args.warehouse)
    print(
        json.dumps(
            retention.publish_results(warehouse, _get_published_tables(warehouse, args))
        )
    )


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move aged transactions to the archive, except those that queued cases need."""
    warehouse = Warehouse(spark, args.warehouse)
    print(
        json.dumps(
            retention.archive_aged(
                warehouse, args.before, full_run.read_last_settings(warehouse)
            )
        )
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the models on the stored log, and print how they compare with the rules on the held-out days."""
    warehouse = Warehouse(spark, args.warehouse)
    print(
        json.dumps(
            extras.train_models(
                warehouse, full_run.read_last_settings(warehouse), args.until
            )
        )
    )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a trained model to the stored log."""
    warehouse = Warehouse(spark, args.warehouse)
    _write_or_show(
        args,
        extras.apply_model(
            warehouse, args.name, full_run.read_last_settings(warehouse), args.since
        ),
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files in a folder, from where it last stopped."""
    warehouse = Warehouse(spark, args.warehouse)
    job = _build_streaming_job(warehouse, full_run.read_last_settings(warehouse), args)
    if args.every:
        runner.run_at_interval(job, args.every)
    else:
        runner.run_available_now(job)


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the first rows of a stored table, or copy all of it to plain Parquet."""
    _write_or_show(
        args,
        Warehouse(spark, args.warehouse).read(
            tables.TABLES_BY_NAME[args.name], args.days
        ),
    )


def tidy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the stored tables, and print the folders and commit files that are no longer used."""
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.update() as update:
        for table in tables.TABLES_BY_NAME.values():
            update.compact(table)
    folders = [
        folder
        for table in tables.TABLES_BY_NAME.values()
        for folder in update.unused_folders(table)
    ]
    published = _get_published_tables(warehouse, args).folder
    folders += [
        published.path(f"{EARLIER_VERSIONS_DIR}/{name}")
        for name in published.children(EARLIER_VERSIONS_DIR)
    ]
    for path in folders + warehouse.superseded_commits():
        print(path)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a ledger folder."""
    _write_or_show(args, get_all_queries()[args.name](spark, args.ledger))


def _build_streaming_job(
    warehouse: Warehouse, settings: RuleSettings, args: argparse.Namespace
) -> runner.Job:
    spark = warehouse.spark
    if args.name == "exports":
        return intake.csv_ingest_job(
            stream_exports(spark, args.source, args.batch_bytes), warehouse
        )
    if args.name == "corrections":
        corrections = stream_parquet(
            spark, args.source, schemas.CORRECTIONS, args.batch_bytes
        )
        return cases.corrected_cases_job(corrections, warehouse, settings)
    feed = stream_parquet(spark, args.source, schemas.FEED, args.batch_bytes)
    if args.name == "health":
        return intake.feed_health_job(feed, warehouse)
    return _STREAMING_JOBS[args.name](feed, warehouse, settings)


def _get_published_tables(
    warehouse: Warehouse, args: argparse.Namespace
) -> PublishedTables:
    return PublishedTables(
        warehouse.spark, args.published or warehouse.folder.path("published")
    )


def _resolve_settings(warehouse: Warehouse, args: argparse.Namespace) -> RuleSettings:
    given = {
        name: value
        for name in vars(DEFAULT_SETTINGS)
        if (value := getattr(args, name, None)) is not None
    }
    return dataclasses.replace(full_run.read_last_settings(warehouse), **given)


def _write_or_show(args: argparse.Namespace, rows: DataFrame) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        _show_rows(args.name, rows, args.rows)


def _show_rows(title: str, rows: DataFrame, limit: int = 20) -> None:
    print(title)
    rows.show(limit, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ledgersift", description="Turns a payment log into a daily review queue."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        function: Command, on_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            function.__name__, help=function.__doc__, description=function.__doc__
        )
        options.set_defaults(command=function)
        if on_warehouse:
            options.add_argument(
                "-w", "--warehouse", required=True, help="folder of the stored tables"
            )
        return options

    list_lengths = ["evidence_limit", "context_limit"]
    rule_parameters = [
        name for name in vars(DEFAULT_SETTINGS) if name not in list_lengths
    ]

    options = _add_settings_arguments(command(run), rule_parameters)
    source = options.add_mutually_exclusive_group()
    source.add_argument("--exports", help="folder of CSV exports to load")
    source.add_argument("--log", help="Parquet table of typed transactions to load")
    options.add_argument("--load-only", action="store_true", help="stop after the load")

    _add_settings_arguments(command(stage), rule_parameters).add_argument(
        "name", choices=_STAGES
    )
    command(report)

    options = _add_settings_arguments(command(investigate), list_lengths)
    options.add_argument("account")
    options.add_argument("day", help="first step of the day")

    options = command(merge)
    options.add_argument("source", help="Parquet table of corrections")
    options.add_argument(
        "--keep-versions", action="store_true", help="first add them to the audit trail"
    )

    command(add).add_argument("source", help="Parquet table of transactions")
    command(archive).add_argument(
        "--before",
        type=int,
        default=retention.ARCHIVE_CUTOFF,
        help="first step that stays",
    )
    for options in (
        _add_settings_arguments(command(dossiers), list_lengths),
        command(publish),
        command(tidy),
    ):
        options.add_argument(
            "--published",
            help="folder of the tables for other tools; by default in the warehouse",
        )
    command(train).add_argument(
        "--until", type=int, default=HOLDOUT_START_STEP, help="first held-out step"
    )

    options = _add_output_arguments(command(score))
    options.add_argument("name", choices=extras.MODEL_NAMES)
    options.add_argument(
        "--since", type=int, default=HOLDOUT_START_STEP, help="first step to score"
    )

    options = command(stream)
    options.add_argument(
        "name", choices=["exports", "corrections", "health", *_STREAMING_JOBS]
    )
    options.add_argument("source", help="folder in which the files land")
    options.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '5 minutes'",
    )
    options.add_argument(
        "--batch-bytes", type=int, help="size of the files to take in one batch"
    )

    options = _add_output_arguments(command(show))
    options.add_argument(
        "name",
        choices=tables.TABLES_BY_NAME,
        metavar="TABLE",
        help="one of: %(choices)s",
    )
    options.add_argument(
        "--days",
        type=int,
        nargs="+",
        help="read only the days that start at these steps",
    )

    options = _add_output_arguments(command(query, on_warehouse=False))
    options.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    options.add_argument("ledger", help="folder of the input tables, or a warehouse")
    return parser


def _add_settings_arguments(
    options: argparse.ArgumentParser, names: Sequence[str]
) -> argparse.ArgumentParser:
    group = options.add_argument_group(
        "parameters", "Those not given stay as in the warehouse's last run."
    )
    for name in names:
        default = getattr(DEFAULT_SETTINGS, name)
        kind = {"nargs": "+"} if isinstance(default, tuple) else {"type": type(default)}
        group.add_argument(
            f"--{name.replace('_', '-')}", help=f"at first {default}", **kind
        )
    return options


def _add_output_arguments(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
    options.add_argument("--rows", type=int, default=20, help="rows to print")
    options.add_argument("--output", help="new folder to write all rows to, as Parquet")
    return options

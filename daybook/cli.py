"""Command-line interface for the scheduled issue jobs: `python -m daybook --help`."""

from __future__ import annotations

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.plans.feeds import ISSUES, Layers
from daybook.plans.history.erasure import erase_accounts
from daybook.plans.history.retention import expire_snapshots
from daybook.plans.ingest.daily import ingest_days, load_and_stage, runs_of_days
from daybook.plans.ingest.migrate import migrate_landing
from daybook.plans.ingest.tasks import TASKS, DailyTasks, Status
from daybook.session import build_session
from daybook.sources.live import RestServiceConfig, record_responses
from daybook.sources.protocol import MAX_RETRIES
from daybook.sources.tables import RESPONSES, RUNS
from daybook.stores.jdbc import URL_SETTING, Database


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a run failed or a day could not be loaded."""
    args = _build_parser(datetime.now(UTC)).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    return args.run(build_session(), args)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    runs = _get_run_requests(spark, args)
    layers = _build_layers(spark, args)
    responses = _load_or_fetch_responses(spark, runs, args)
    report = ingest_days(
        runs,
        responses,
        args.days,
        args.loaded_at,
        layers,
        args.base_url,
        args.max_retries,
    )
    return int(not report.succeeded)


def _run_tasks(spark: SparkSession, args: argparse.Namespace) -> int:
    tasks = DailyTasks(
        _build_layers(spark, args), args.loaded_at, args.base_url, args.max_retries
    )
    steps = {"land": tasks.land, "load": tasks.load, "stage": tasks.stage}
    if "fetch" in args.only:
        if not (args.base_url and (args.runs or args.repositories)):
            raise SystemExit("fetching needs --base-url, and --runs or --repositories")
        runs = _get_run_requests(spark, args)
        steps["fetch"] = partial(
            tasks.fetch,
            runs=runs,
            responses=_load_or_fetch_responses(spark, runs, args),
        )
    selected_steps = [steps[name] for name in TASKS if name in args.only]
    statuses = [step(day) for day in sorted(args.days) for step in selected_steps]
    return int(Status.FAILED in statuses)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> int:
    return int(
        not load_and_stage(
            args.days, args.loaded_at, _build_layers(spark, args)
        ).succeeded
    )


def _run_erase(spark: SparkSession, args: argparse.Namespace) -> int:
    layers = _build_layers(spark, args)
    erase_accounts(spark.read.parquet(args.accounts), layers.landing, layers.warehouse)
    return 0


def _run_expire(spark: SparkSession, args: argparse.Namespace) -> int:
    expire_snapshots(_build_layers(spark, args).warehouse, ISSUES.model, args.keep_days)
    return 0


def _run_migrate(spark: SparkSession, args: argparse.Namespace) -> int:
    migrate_landing(args.old_paths, _build_layers(spark, args).landing, ISSUES.record)
    return 0


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    args.query(spark, args.data_dir).write.parquet(args.output)
    return 0


def _build_layers(spark: SparkSession, args: argparse.Namespace) -> Layers:
    layers = Layers.under(spark, ISSUES, args.root, args.database)
    if getattr(args, "jdbc_table", None):
        return layers.in_database(
            Database(spark, spark.conf.get(URL_SETTING)), args.jdbc_table
        )
    return layers


def _get_run_requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the `--runs` table, or build one request per repository for the latest requested day."""
    if args.runs:
        return spark.read.schema(RUNS.schema).parquet(args.runs)
    started_at = datetime.combine(max(args.days), datetime.min.time())
    rows = [
        (run_id, owner, repo, None, None, started_at)
        for run_id, (owner, repo) in enumerate(args.repositories, start=1)
    ]
    return spark.createDataFrame(rows, RUNS.schema)


def _load_or_fetch_responses(
    spark: SparkSession, runs: DataFrame, args: argparse.Namespace
) -> DataFrame:
    """Load recorded responses if provided; otherwise fetch them from the live service."""
    if args.responses:
        return spark.read.schema(RESPONSES.schema).parquet(args.responses)
    service_config = RestServiceConfig(
        args.base_url,
        connections=args.connections,
        requests_per_hour=args.requests_per_hour,
        max_retries=args.max_retries,
    )
    responses = record_responses(runs_of_days(runs, args.days), service_config)
    if args.keep_responses:
        responses.write.parquet(args.keep_responses)
    return responses


def _parse_repository(text: str) -> tuple[str, str]:
    owner, _, repo = text.partition("/")
    if not owner or not repo:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form OWNER/REPO")
    return owner, repo


def _resolve_query(text: str) -> Callable[[SparkSession, str], DataFrame]:
    area, _, name = text.partition(".")
    package = "daybook.streaming" if area == "streaming" else f"daybook.plans.{area}"
    try:
        return getattr(importlib.import_module(f"{package}.queries"), name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"there is no query {text!r}: {error}"
        ) from error


def _build_parser(now: datetime) -> argparse.ArgumentParser:
    storage_parser = argparse.ArgumentParser(add_help=False)
    storage_parser.add_argument(
        "--root", required=True, help="folder that holds all layers"
    )
    storage_parser.add_argument(
        "--database", default="daybook", help="catalog database of table and view"
    )
    # Both defaults use the same `now`, so a run that crosses midnight lands and loads the same day.
    daily_parser = argparse.ArgumentParser(add_help=False, parents=[storage_parser])
    daily_parser.add_argument(
        "--days", nargs="+", type=date.fromisoformat, default=[now.date()]
    )
    daily_parser.add_argument(
        "--loaded-at", type=datetime.fromisoformat, default=now, help="UTC time"
    )
    jdbc_help = (
        f"keep the history in this table, such as raw.issue_history, at {URL_SETTING}"
    )
    daily_parser.add_argument("--jdbc-table", help=jdbc_help)

    parser = argparse.ArgumentParser(
        prog="daybook", description="Daily snapshots of issues."
    )
    subparsers = parser.add_subparsers(required=True)

    ingest = subparsers.add_parser(
        "ingest", parents=[daily_parser], help="run the whole daily job"
    )
    _add_fetch_arguments(ingest, required=True)
    ingest.set_defaults(run=_run_ingest)

    tasks = subparsers.add_parser(
        "tasks", parents=[daily_parser], help="run its tasks, with a ledger"
    )
    tasks.add_argument("--only", nargs="+", choices=TASKS, default=TASKS)
    _add_fetch_arguments(tasks, required=False)
    tasks.set_defaults(run=_run_tasks)

    load = subparsers.add_parser(
        "load", parents=[daily_parser], help="load and stage landed days again"
    )
    load.set_defaults(run=_run_load)

    erase = subparsers.add_parser(
        "erase", parents=[storage_parser], help="erase accounts from all snapshots"
    )
    erase.add_argument("accounts", help="Parquet table with the column account_id")
    erase.set_defaults(run=_run_erase)

    expire = subparsers.add_parser(
        "expire", parents=[storage_parser], help="expire old snapshots"
    )
    expire.add_argument("--keep-days", type=int, required=True)
    expire.set_defaults(run=_run_expire)

    migrate = subparsers.add_parser(
        "migrate", parents=[storage_parser], help="take over old landing folders"
    )
    migrate.add_argument("old_paths", nargs="+", metavar="OLD_PATH")
    migrate.set_defaults(run=_run_migrate)

    query = subparsers.add_parser(
        "query", help="store the result of a ready-made query"
    )
    query.add_argument(
        "query", type=_resolve_query, help="area and name, such as marts.weekly_flow"
    )
    query.add_argument(
        "--data-dir", required=True, help="folder that holds the input tables"
    )
    query.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    query.set_defaults(run=_run_query)
    return parser


def _add_fetch_arguments(parser: argparse.ArgumentParser, *, required: bool) -> None:
    request_group = parser.add_mutually_exclusive_group(required=required)
    request_group.add_argument("--runs", help="Parquet table of fetch requests")
    request_group.add_argument(
        "--repositories", nargs="+", type=_parse_repository, metavar="OWNER/REPO"
    )
    response_group = parser.add_mutually_exclusive_group()
    response_group.add_argument(
        "--responses", help="recording to read in place of the service"
    )
    response_group.add_argument(
        "--keep-responses", help="new folder for this fetch's recording"
    )
    parser.add_argument(
        "--base-url", required=required, help="root URL of the REST service"
    )
    parser.add_argument(
        "--connections", type=int, default=RestServiceConfig.connections
    )
    parser.add_argument(
        "--requests-per-hour", type=float, default=RestServiceConfig.requests_per_hour
    )
    parser.add_argument(
        "--max-retries", type=int, default=MAX_RETRIES, help="when throttled"
    )
